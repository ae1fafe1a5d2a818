"""Price audits: validate fill prices and conversion rates against market prices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.times import to_micros, micros_between, seconds_between
from fillbook.operators.marks import MarkIndex
from fillbook.operators.trades import open_trades
from fillbook.rules import DEFAULT_RULES, Rules

# A fill is flagged if the ratio of its USD price to the mark is above this or below its reciprocal.
OFF_MARKET_FACTOR = 2.0


def with_recent_mark(
    fills: DataFrame, marks: MarkIndex, max_age: timedelta
) -> DataFrame:
    """As-of join fills to their coin's mark, keeping those with a mark at most ``max_age`` old."""
    joined = marks.as_of(
        fills, "coin", "created_at", marked_at="marked_at", mark_usd="mark_usd"
    )
    return joined.where(micros_between("marked_at", "created_at") <= to_micros(max_age))


def off_market_fills(
    priced_fills: DataFrame, marks: MarkIndex, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return fills whose USD price is far from the mark, indicating a bad price or rate."""
    ratio = F.col("price_usd") / F.col("mark_usd")
    return (
        with_recent_mark(priced_fills, marks, max_age)
        .where(~ratio.between(1 / OFF_MARKET_FACTOR, OFF_MARKET_FACTOR))
        .select(
            "fill_id",
            "account_id",
            "coin",
            "quote",
            "created_at",
            "price_usd",
            "marked_at",
            "mark_usd",
            ratio.alias("price_ratio"),
        )
    )


def cross_rate_quality(
    priced_fills: DataFrame,
    marks: MarkIndex,
    max_time_gap: timedelta = timedelta(hours=1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize the quality of fill-derived conversion rates per non-stable quote and side.

    Reports missing rates, the time gap between fill and rate, and the deviation from the mark.
    """
    cross_fills = priced_fills.where(~rules.is_stable())
    joined = marks.as_of(cross_fills, "quote", "created_at", mark="mark_usd")
    gap_seconds = F.abs(seconds_between("created_at", "rate_at"))
    return joined.groupBy("quote", "is_buy").agg(
        F.count("*").alias("fill_count"),
        F.count_if(F.col("rate").isNull()).alias("unrated"),
        F.count_if(gap_seconds > max_time_gap.total_seconds()).alias("distant"),
        F.avg(gap_seconds).alias("mean_distance_seconds"),
        F.max(gap_seconds).alias("max_distance_seconds"),
        F.avg(F.abs(F.col("rate") / F.col("mark") - 1)).alias("mean_deviation"),
    )


def open_coin_marks(
    trades: DataFrame, current_marks: DataFrame, mark_history: DataFrame
) -> DataFrame:
    """Return the current and last known mark for each coin that has open trades.

    Open trades in a coin without a current ``mark_usd`` report no PnL. ``last_marked_at`` and
    ``last_mark_usd`` hold the latest mark from the price service, if there is one.
    """
    latest_marks = mark_history.where(F.col("valid_to").isNull()).select(
        "coin",
        F.col("marked_at").alias("last_marked_at"),
        F.col("mark_usd").alias("last_mark_usd"),
    )
    return (
        open_trades(trades)
        .groupBy("coin")
        .agg(F.count("*").alias("open_trades"))
        .join(current_marks.select("coin", "mark_usd"), "coin", "left")
        .join(latest_marks, "coin", "left")
    )
