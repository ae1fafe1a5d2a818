"""Incremental refresh of a stored ledger from new fills, balances and mark prices.

Trades depend on later data: their boundaries are derived from the current balance, and a sale is
priced at a later rate. New input can therefore invalidate closed trades in four ways:

* A late-arriving fill falls within or before them.
* A new rate reprices older fills that are quoted in its currency.
* The balance changed by more than the new fills explain, which shifts every position in the coin.
* The coin is used as a quote currency for the first time, which excludes it from reporting.

A coin's trades before the first potentially affected one are settled and are not recomputed. That
trade resumes from its stored aggregates at the start of the month of the change, so a trade that
never closes does not require rereading its full history. The result equals a full rebuild.

Resume points are derived from the ledger and from a monthly summary of each account's pairs, which
also holds each month's last rate. Stored fills are read afterwards, and only for the months needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import total
from fillbook.functions.times import utc_midnight, utc_month
from fillbook.operators.currencies import get_quote_currencies
from fillbook.operators.positions import POSITION_KEY, anchor_positions
from fillbook.operators.pricing import price_fills
from fillbook.operators.relational import first_per_key, fits_broadcast, lookup_join
from fillbook.operators.trades import (
    aggregate_trade_months,
    max_metric,
    merge_trade_months,
    mark_to_market,
    open_trades,
)
from fillbook.rules import Rules
from fillbook.sources.fills import FILL_ORDER, fill_timeline

ACTIVITY_SCHEMA = (
    "account_id BIGINT, coin STRING, quote STRING, month DATE, first_at TIMESTAMP,"
    " last_buy_at TIMESTAMP, last_sell_at TIMESTAMP,"
    " last_rate STRUCT<created_at: TIMESTAMP, fill_id: BIGINT, price: DOUBLE>"
)

_QUOTE_KEY = ["account_id", "quote"]

# Balance discrepancies up to this fraction of all amounts involved are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-14


def summarize_pair_activity(fills: DataFrame, rules: Rules) -> DataFrame:
    """Summarize the first fill and the last buy, sell and rate per account, pair and month.

    Summaries of separate batches of fills can be unioned and used without re-aggregation.
    """
    created_at = F.col("created_at")
    is_buy = F.col("is_buy")
    per_fill = fills.select(
        *POSITION_KEY,
        "quote",
        utc_month(created_at).alias("month"),
        created_at.alias("first_at"),
        F.when(is_buy, created_at).alias("last_buy_at"),
        F.when(~is_buy, created_at).alias("last_sell_at"),
        F.when(rules.gives_rate(), F.struct(*FILL_ORDER, "price")).alias("last_rate"),
    )
    return combine_activity(per_fill)


def combine_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity summaries into one row per account, pair and month."""
    min_agg = F.min("first_at").alias("first_at")
    max_aggs = (
        F.max(name).alias(name) for name in ("last_buy_at", "last_sell_at", "last_rate")
    )
    return activity.groupBy(*POSITION_KEY, "quote", "month").agg(min_agg, *max_aggs)


def find_affected_coins(
    ledger: DataFrame,
    activity: DataFrame,
    new_fills: DataFrame,
    balances: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return one row per account and coin whose trades may have changed.

    ``activity`` covers the fills ingested before ``new_fills``. ``first_change`` is at or before
    the coin's first new or repriced fill. ``start_over`` means all its trades must be rebuilt.
    """
    # The place struct forces a sort aggregate, so pre-aggregate the fills with a hash aggregate.
    change_inputs = new_fills.groupBy(*POSITION_KEY).agg(
        _place(F.min("created_at")).alias("place"),
        total("quantity").alias("quantity"),
        total(F.abs("quantity")).alias("turnover"),
    )
    for source_df in (
        _find_repricing_starts(activity, new_fills, rules),
        get_quote_currencies(new_fills).withColumn("is_quote", F.lit(True)),
        ledger.select(
            *POSITION_KEY, "trade_no", F.col("balance").alias("stored_balance")
        ),
        balances,
    ):
        change_inputs = change_inputs.unionByName(source_df, allowMissingColumns=True)
    # A coin's last trade is rewritten on every balance change, so it holds the latest balance.
    old_balance = F.max_by("stored_balance", "trade_no")
    new_balance = total("balance")
    scale = F.abs(old_balance) + total("turnover") + F.abs(new_balance)
    has_drift = (
        F.abs(old_balance + total("quantity") - new_balance)
        > _ROUNDING_TOLERANCE * scale
    )
    needs_rebuild = old_balance.isNotNull() & (has_drift | (F.count("is_quote") > 0))
    return (
        change_inputs.groupBy(*POSITION_KEY)
        .agg(
            F.min("place").alias("first_change"),
            needs_rebuild.alias("start_over"),
            F.count("trade_no").alias("stored_trades"),
        )
        .where(F.col("first_change").isNotNull() | F.col("start_over"))
    )


def find_stale_trades(ledger: DataFrame, affected_coins: DataFrame) -> DataFrame:
    """Return the stored trades that may have changed and must be replaced."""
    closed_before_change = F.col("close_time") < F.col("first_change.created_at")
    is_settled = F.coalesce(closed_before_change & ~F.col("start_over"), F.lit(False))
    stale_trades = lookup_join(ledger, affected_coins, POSITION_KEY, "inner").where(
        ~is_settled
    )
    return stale_trades.select(
        *POSITION_KEY, "trade_no", "open_fill_id", "open_time", "months"
    )


def resume_points(stale_trades: DataFrame, affected_coins: DataFrame) -> DataFrame:
    """Return each affected coin's ``settled_trades`` count and ``resume_from`` sort key.

    If a trade is open at the resume point, ``carried`` holds the aggregates of its earlier months.
    """
    first_stale = first_per_key(stale_trades, POSITION_KEY, "trade_no")
    trade_start = F.when(
        F.col("trade_no").isNotNull(), _place("open_time", "open_fill_id")
    )
    month_start = F.when(~F.col("start_over"), _month_start("first_change.created_at"))
    resume_from = F.greatest(F.least(trade_start, "first_change"), month_start)
    resume_month = utc_month(resume_from["created_at"])
    return affected_coins.join(first_stale, list(POSITION_KEY), "left").select(
        *POSITION_KEY,
        F.coalesce(F.col("trade_no") - 1, "stored_trades").alias("settled_trades"),
        resume_from.alias("resume_from"),
        F.filter("months", lambda summary: summary["month"] < resume_month).alias(
            "carried"
        ),
    )


def plan_read_ranges(
    resume_df: DataFrame, activity: DataFrame, rules: Rules
) -> DataFrame:
    """Return resume points for reported coins and the intermediate currencies that price them.

    Each row lists the ``fill_months`` to read. An intermediate currency has null ``settled_trades``
    and includes its last prior rate as ``earlier_rate``. ``activity`` covers all fills.
    """
    reported = resume_df.join(
        get_quote_currencies(activity), list(POSITION_KEY), "left_anti"
    )
    resume_at = F.col("resume_from.created_at")
    is_needed = F.greatest("last_buy_at", "last_sell_at") >= resume_at
    intermediate_currencies = (
        activity.where(~rules.is_stable())
        .join(reported, list(POSITION_KEY))
        .where(is_needed)
        .groupBy("account_id", F.col("quote").alias("coin"))
        .agg(_month_start(F.min(resume_at)).alias("resume_from"))
    )
    earlier_rate = F.when(
        F.col("settled_trades").isNull() & ~is_needed, F.col("last_rate")
    )
    return (
        reported.unionByName(intermediate_currencies, allowMissingColumns=True)
        .join(activity, list(POSITION_KEY))
        .groupBy(*POSITION_KEY, "settled_trades", "resume_from")
        .agg(
            F.first("carried").alias("carried"),
            F.collect_set(F.when(is_needed, F.col("month"))).alias("fill_months"),
            F.max(earlier_rate).alias("earlier_rate"),
        )
    )


def rebuild_trades(
    fills: DataFrame, read_ranges: DataFrame, balances: DataFrame, rules: Rules
) -> DataFrame:
    """Rebuild trades from each resume point, numbering them after the settled trades.

    ``read_ranges`` must be materialized, and ``fills`` must cover all its ``fill_months``.
    """
    settled_count = F.col("settled_trades")
    rate_id = F.col("earlier_rate.fill_id").alias("rate_id")
    bounds = read_ranges.select(*POSITION_KEY, settled_count, "resume_from", rate_id)
    is_in_range = _place(*FILL_ORDER) >= F.col("resume_from")
    is_needed = is_in_range | (F.col("fill_id") == F.col("rate_id"))
    earlier_rates = read_ranges.where(F.col("earlier_rate").isNotNull()).select(
        *POSITION_KEY, "earlier_rate.*", F.lit(rules.rate_quote).alias("quote")
    )
    df = fills.unionByName(earlier_rates, allowMissingColumns=True)
    if fits_broadcast(bounds):
        df = lookup_join(df, F.broadcast(bounds), POSITION_KEY, "inner").where(
            is_needed
        )
        timeline = fill_timeline(df, "settled_trades", measure_on=fills)
    else:
        # Join and filter after the timeline's shuffle to avoid an extra shuffle of the fills.
        with_bounds = fill_timeline(df, measure_on=fills).join(
            bounds, "coin", how="inner"
        )
        timeline = with_bounds.where(is_needed).drop("resume_from", "rate_id")
    priced = price_fills(timeline, rules)
    anchored = anchor_positions(priced.where(settled_count.isNotNull()), balances)
    recent_months = aggregate_trade_months(
        anchored, rules, settled_trades=max_metric(settled_count)
    )
    prior_months = read_ranges.select(
        *POSITION_KEY, settled_count, F.lit(1).alias("trade_no"), F.inline("carried")
    )
    months = recent_months.unionByName(prior_months, allowMissingColumns=True)
    return merge_trade_months(
        months.withColumn("trade_no", F.col("trade_no") + settled_count)
    )


def revalued_trades(
    ledger: DataFrame, affected_coins: DataFrame, marks: DataFrame
) -> DataFrame:
    """Return unaffected open trades whose PnL changes at the new marks, without reading fills."""
    unaffected = open_trades(ledger).join(
        affected_coins, list(POSITION_KEY), "left_anti"
    )
    revalued = mark_to_market(unaffected.withColumnRenamed("pnl", "stored_pnl"), marks)
    return revalued.where(~F.col("pnl").eqNullSafe(F.col("stored_pnl")))


def _find_repricing_starts(
    activity: DataFrame, new_fills: DataFrame, rules: Rules
) -> DataFrame:
    """Find the sort key (``place``) from which a new rate may reprice a coin's stored fills.

    A new rate can apply to buys after it and to sells since the preceding stored rate.
    """
    new_rates = (
        new_fills.where(rules.gives_rate())
        .groupBy("account_id", F.col("coin").alias("quote"))
        .agg(F.min("created_at").alias("since"))
    )
    buys_from, sells_from = (
        F.greatest("first_at", name) for name in ("since", "earlier_rate_at")
    )
    reprice_from = F.least(
        F.when(F.col("last_buy_at") >= buys_from, buys_from),
        F.when(F.col("last_sell_at") >= sells_from, sells_from),
    )
    return (
        activity.where(~rules.is_stable())
        .join(_with_earlier_rate(new_rates, activity), _QUOTE_KEY)
        .where(reprice_from.isNotNull())
        .select(*POSITION_KEY, _place(reprice_from).alias("place"))
    )


def _with_earlier_rate(quotes: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the timestamp of each quote currency's last rate in ``activity`` before ``since``.

    This may predate the closest actual rate, which causes extra work but never changes the result.
    """
    rate_at = F.col("last_rate.created_at")
    rates = activity.where(rate_at.isNotNull()).withColumn("quote", F.col("coin"))
    return (
        quotes.join(rates, _QUOTE_KEY, "left")
        .groupBy(*_QUOTE_KEY, "since")
        .agg(F.max(F.when(rate_at < F.col("since"), rate_at)).alias("earlier_rate_at"))
    )


def _month_start(timestamp: Column | str) -> Column:
    return _place(utc_midnight(utc_month(timestamp)))


def _place(timestamp: Column | str, fill_id: str | None = None) -> Column:
    """Build a fill sort key. Without an ID, it sorts before all fills with the same timestamp."""
    sort_key = F.struct(timestamp, fill_id or F.lit(None))
    return sort_key.cast("struct<created_at: timestamp, fill_id: bigint>")
