"""Convert prices and cash flows to USD using rates from the account's own fills.

A buy quoted in BTC is assumed to spend BTC that the account just bought, and a sell to yield BTC
that it is about to sell. Buys therefore use the account's previous price for the quote currency and
sells use its next price, with no limit on the time gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillbook.operators.timeline import Timeline, following, previous
from fillbook.rules import DEFAULT_RULES, Rules


def with_rates(fills: Timeline, rules: Rules = DEFAULT_RULES) -> Timeline:
    """Add the as-of rates for each fill's quote currency.

    ``prev_rate`` and ``next_rate`` are null for stablecoin quotes. ``rate`` is the rate applied to
    the fill (1 for a stablecoin), and ``rate_at`` is the timestamp of the fill that supplied it.

    Fills that supply a currency's rate and fills that need it share a partition key, so a single
    scan handles all currencies.
    """
    is_rate_source = rules.gives_rate()
    needs_rate = ~rules.is_stable()
    price = F.when(is_rate_source, F.col("price"))
    timestamp = F.when(is_rate_source, F.col("created_at"))
    rate_lookups = {
        "prev_rate": previous(price),
        "next_rate": following(price),
        "prev_rate_at": previous(timestamp),
        "next_rate_at": following(timestamp),
    }
    return (
        fills.with_columns(
            rated=F.when(is_rate_source, F.col("coin")).otherwise(F.col("quote"))
        )
        .scan("rated", **rate_lookups)
        .with_columns(
            **{name: F.when(needs_rate, F.col(name)) for name in rate_lookups}
        )
        .with_columns(
            rate=F.when(rules.is_stable(), 1.0).otherwise(
                _select_by_side("prev_rate", "next_rate")
            ),
            rate_at=_select_by_side("prev_rate_at", "next_rate_at"),
        )
        .drop("rated", "prev_rate_at", "next_rate_at")
    )


def with_cash(fills: Timeline) -> Timeline:
    """Add ``price_usd`` and ``cash_usd`` (negative for buys). Requires the ``rate`` column."""
    price_usd = F.col("price") * F.col("rate")
    return fills.with_columns(
        price_usd=price_usd, cash_usd=-F.col("quantity") * price_usd
    )


def price_fills(fills: Timeline, rules: Rules = DEFAULT_RULES) -> Timeline:
    """Add rates, ``price_usd`` and ``cash_usd``. Nulls in rate, price or quantity propagate."""
    return with_cash(with_rates(fills, rules))


def price_with_fallback(fills: Timeline, rules: Rules = DEFAULT_RULES) -> Timeline:
    """Like :func:`price_fills`, but fall back to ``market_rate`` when the account has no rate.

    ``is_fallback`` flags the fills whose ``cash_usd`` was computed from the fallback rate.
    """
    fills_with_rates = with_rates(fills, rules).with_columns(
        is_fallback=F.col("rate").isNull(), rate=F.coalesce("rate", "market_rate")
    )
    return with_cash(fills_with_rates).with_columns(
        is_fallback=F.col("is_fallback") & F.col("cash_usd").isNotNull()
    )


def _select_by_side(buy_col: str, sell_col: str) -> Column:
    return F.when(F.col("is_buy"), F.col(buy_col)).otherwise(F.col(sell_col))
