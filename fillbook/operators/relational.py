"""Skew-tolerant joins and top-k selections."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tens of megabytes for narrow rows with a few key and numeric columns.
MAX_BROADCAST_ROWS = 500_000

TASK_ROWS_CONF = "spark.fillbook.taskRows"
DEFAULT_TASK_ROWS = 250_000


def spread(df: DataFrame, keys: Sequence[str], estimated_rows: int) -> DataFrame:
    """Repartition by ``keys``, sized for downstream steps that hold ``estimated_rows`` in total.

    Spark sizes tasks by compressed input bytes. That yields far too few tasks when rows are later
    exploded or buffered by several sorts at once.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        estimated_rows / int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    )
    if num_tasks <= 1:
        return df.repartition(*keys)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    *order_by: Column | str,
    number: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in column ``number``.

    Spark applies the limit both before and after the shuffle, so each input task shuffles at most
    ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(number, row_number).where(F.col(number) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(df, keys, 1, *order_by, number="_place").drop("_place")


def lookup_join(
    df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with few rows per key, keeping AQE skew join handling applicable.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregation on the same keys, before or
    after, would prevent that. Packing the join keys into one struct gives the join dedicated
    shuffles. If ``side`` turns out to be small, Spark broadcasts it as usual.

    ``how`` is "inner", "left", "left_semi" or "left_anti". Null keys match each other.
    """
    join_key = F.struct(*keys)
    side = side.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(side, "_key", how).drop("_key")


def join_within_group(
    df: DataFrame,
    side: DataFrame,
    group_by: Sequence[str],
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on ``group_by`` and ``keys``, reusing the ``group_by`` partitioning of ``df``.

    ``side`` has a few rows per group. Only the group columns are equi-join keys. The other ``keys``
    are matched with range predicates, because plain equalities would reshuffle all rows.
    """
    aliases = {name: f"_side_{name}" for name in (*group_by, *keys)}
    conditions = [
        *(F.col(name) == F.col(aliases[name]) for name in group_by),
        *(
            F.col(name).between(F.col(aliases[name]), F.col(aliases[name]))
            for name in keys
        ),
    ]
    return df.join(side.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame with narrow rows is small enough to broadcast.

    Uses the row count, because repetitive data compresses to a deceptively small size on disk.
    """
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is low enough."""
    return F.broadcast(df) if fits_broadcast(df) else df


def repartitioned_lookup(
    df: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    partition_by: Sequence[str],
    estimated_rows: int,
) -> DataFrame:
    """Run :func:`lookup_join` on a materialized ``side``, keeping :func:`spread` partitioning."""
    if fits_broadcast(side):
        return lookup_join(df, F.broadcast(side), keys, how)
    return spread(lookup_join(df, side, keys, how), partition_by, estimated_rows)
