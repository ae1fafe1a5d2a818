"""PnL attribution per trade: fees, intermediary currency effects and price excursions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.operators.marks import MarkIndex
from fillbook.operators.timeline import Timeline
from fillbook.operators.trades import (
    TRADE_KEY,
    first_fill_metric,
    counted,
    aggregate_trades,
    filter_fully_priced,
    max_metric,
    lowest,
    mark_to_market,
    sum_metric,
)
from fillbook.rules import DEFAULT_RULES, Rules


def pnl_after_fees(
    anchored_fills: Timeline, marks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each trade's PnL net of fees, converting each fee to USD at its fill's rate."""
    fee_usd = F.col("fee") * F.col("rate")
    trades = aggregate_trades(
        anchored_fills,
        rules,
        fees_usd=sum_metric(fee_usd),
        unknown_fees=counted(fee_usd.isNull()),
    )
    net_pnl = (F.col("pnl") - F.col("fees_usd")).alias("net_pnl")
    return mark_to_market(trades, marks).select(
        *TRADE_KEY, "pnl", "fees_usd", "unknown_fees", net_pnl
    )


def cross_rate_pnl_split(
    anchored_fills: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose the PnL of trades quoted in a single intermediary currency into two effects.

    ``coin_effect`` is the PnL with the intermediary currency held constant at its entry rate.
    ``rate_effect`` is the remainder.
    """
    trades = aggregate_trades(
        anchored_fills,
        rules,
        quote=lowest("quote"),
        other_quote=max_metric("quote"),
        pnl_in_quote=sum_metric(-F.col("quantity") * F.col("price")),
        entry_rate=first_fill_metric("rate"),
    )
    coin_effect = F.col("pnl_in_quote") * F.col("entry_rate")
    return (
        filter_fully_priced(trades)
        .where((F.col("quote") == F.col("other_quote")) & ~rules.is_stable())
        .select(*TRADE_KEY, "quote", "pnl", "pnl_in_quote", "entry_rate")
        .withColumns(
            {"coin_effect": coin_effect, "rate_effect": F.col("pnl") - coin_effect}
        )
    )


def compute_price_excursions(
    anchored_fills: Timeline, marks: MarkIndex, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the highest and lowest mark while each trade was open, relative to its entry price."""
    trades = aggregate_trades(
        anchored_fills, rules, entry_usd=first_fill_metric("price_usd")
    )
    mark_ranges = marks.with_range(trades, F.col("open_time"), F.col("close_time"))
    entry_price = F.when(F.col("entry_usd") > 0, F.col("entry_usd"))
    return (
        marks.extremes(
            mark_ranges.select(*TRADE_KEY, "entry_usd", "marks_before", "mark_count")
        )
        .withColumn("max_rise", F.col("high_usd") / entry_price - 1)
        .withColumn("max_fall", F.col("low_usd") / entry_price - 1)
        .drop("marks_before")
    )
