"""Holdings audits: infer transfers and short positions, which are not recorded in any input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import total
from fillbook.operators.currencies import drop_quote_coins
from fillbook.operators.timeline import Timeline, following, previous, running_sum
from fillbook.rules import EPSILON


def infer_transfers(events: Timeline, quotes: DataFrame) -> DataFrame:
    """Return balance changes between consecutive wallet polls that fills do not account for.

    ``events`` interleaves fills and polls. A positive ``transferred`` is a deposit. Quote
    currencies are excluded because every trade changes their balance.
    """
    to_time = F.coalesce("polled_at", "next_poll")
    events_between_polls = (
        drop_quote_coins(events, quotes)
        .scan(
            "coin",
            from_time=previous("polled_at"),
            from_balance=previous("polled_balance"),
            next_poll=following("polled_at"),
        )
        .rows.where(F.col("from_time").isNotNull() & to_time.isNotNull())
    )
    return (
        events_between_polls.groupBy(
            "account_id",
            F.col("coin").alias("currency"),
            "from_time",
            to_time.alias("to_time"),
        )
        .agg(
            F.max(F.col("polled_balance") - F.col("from_balance")).alias(
                "balance_change"
            ),
            total("quantity").alias("traded"),
        )
        .withColumn("transferred", F.col("balance_change") - F.col("traded"))
        .where(F.abs("transferred") > EPSILON)
    )


def short_spells(anchored_timeline: Timeline) -> DataFrame:
    """Return one row per run of consecutive fills that leave a coin's holding negative."""
    holding = F.col("holding")
    starts_short = F.col("starts_spell")
    is_short = holding < -EPSILON
    previous_holding = F.coalesce("holding_before", F.lit(0.0))
    return (
        anchored_timeline.where(holding.isNotNull())
        .scan(
            "coin",
            holding_before=previous(holding),
            ended_at=following(F.when(~is_short, F.col("created_at"))),
        )
        .where(is_short)
        .with_columns(starts_spell=previous_holding >= -EPSILON)
        .scan("coin", spell_no=running_sum(starts_short.cast("int")))
        .rows.groupBy("account_id", "coin", "spell_no")
        .agg(
            F.max(F.when(starts_short, F.col("fill_id"))).alias("first_fill_id"),
            F.min("created_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.count("*").alias("fill_count"),
            F.min(holding).alias("lowest_holding"),
            F.bool_or(previous_holding > EPSILON).alias("from_long"),
        )
        .select(
            "first_fill_id",
            "account_id",
            "coin",
            "started_at",
            "ended_at",
            "fill_count",
            "lowest_holding",
            "from_long",
        )
    )
