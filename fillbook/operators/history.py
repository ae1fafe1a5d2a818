"""Determine the time range of each account's history that a run reads."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.times import (
    timestamp_literal,
    micros_between,
    count_whole_intervals,
)
from fillbook.operators.relational import lookup_join

# The exchange returns history in windows of this length.
HISTORY_STEP = timedelta(days=7)


def history_start(
    fills: DataFrame, as_of: datetime, step: timedelta = HISTORY_STEP
) -> DataFrame:
    """Find the start of each account's contiguous trading history.

    The lookback from ``as_of`` stops at the first interval of length ``step`` with no fills.
    ``start_at`` is the time of the first fill after that gap, or ``as_of`` if the latest step is
    empty. ``fills`` must be deduplicated. The window runs over one row per account and step.
    """
    end = timestamp_literal(as_of)
    step_index = count_whole_intervals(micros_between("created_at", end) - 1, step)
    step_stats = fills.groupBy(
        "account_id", F.when(F.col("created_at") < end, step_index).alias("step")
    ).agg(
        F.min(F.struct("created_at", "fill_id")).alias("first"),
        F.count("*").alias("fills"),
    )
    step_window = Window.partitionBy("account_id").orderBy(F.asc_nulls_last("step"))
    is_contiguous = F.col("unbroken")
    first_fill = F.min(F.when(is_contiguous, F.col("first")))
    return (
        step_stats.withColumn(
            "unbroken", F.col("step") == F.row_number().over(step_window) - 1
        )
        .groupBy("account_id")
        .agg(
            F.coalesce(first_fill["created_at"], end).alias("start_at"),
            first_fill["fill_id"].alias("first_fill_id"),
            F.count_if(is_contiguous).alias("active_weeks"),
            F.sum(F.when(is_contiguous, F.col("fills")).otherwise(0)).alias(
                "fill_count"
            ),
        )
    )


def filter_fills_in_range(
    fills: DataFrame, start_times: DataFrame, end: datetime
) -> DataFrame:
    """Return the fills from each account's ``start_at`` (inclusive) to ``end`` (exclusive).

    Accounts missing from ``start_times`` are dropped.
    """
    fills_before_end = fills.where(F.col("created_at") < timestamp_literal(end))
    joined = lookup_join(
        fills_before_end,
        start_times.select("account_id", "start_at"),
        ["account_id"],
        "inner",
    )
    return joined.where(F.col("created_at") >= F.col("start_at"))
