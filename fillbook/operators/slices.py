"""Split skewed groups into ordered slices small enough for one task to sort.

Sampling identifies the skewed groups and their slice boundaries. Boundaries use the full sort key,
so even a burst of rows within one millisecond can be split. The sample affects only load balancing:
every row is assigned to exactly one slice regardless of where the boundaries fall.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fillbook.storage.scratch import materialize

SLICE_ROWS_SETTING = "spark.fillbook.sliceRows"
DEFAULT_SLICE_ROWS = 125_000

# Splitting requires extra passes, so it applies to groups larger than an average shuffle partition.
# That threshold, measured in slices, is clamped to these bounds.
EARLIEST_CUT, LATEST_CUT = 3, 16

# Slice size grows to keep the slice count within this limit. For any input size, this caps the
# sample at about two million rows and the broadcast boundary table at a few megabytes.
MAX_SLICES = 1 << 17
SAMPLES_PER_SLICE = 16

# Maximum number of skewed group keys to list in an IN filter.
MAX_FILTER_KEYS = 256

SLICE = "_slice"


def get_slice_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never worth splitting."""
    return EARLIEST_CUT * _get_rows_per_slice(spark)


def _get_rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for skewed groups, as one row per group with a sorted ``_cuts`` array.

    ``has_long_tie`` means two boundaries are equal: more than a slice's worth of rows share a sort
    key and cannot be split. ``cut_rows`` estimates the total row count of the skewed groups.
    ``may_be_cut`` is a predicate that is true for all those rows. Unlike a join, it is pushed down
    to the scan, so the steps before the split do not also run on the other groups.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame
    most_cuts: int
    has_long_tie: bool
    cut_rows: int
    may_be_cut: Column

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> SliceBoundaries | None:
        """Compute slice boundaries for ``df``, or return None if no group needs splitting."""
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        if row_count <= get_slice_threshold(spark):
            return None
        slice_rows = max(_get_rows_per_slice(spark), math.ceil(row_count / MAX_SLICES))
        avg_partition_rows = row_count / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        min_slices = min(
            max(math.ceil(avg_partition_rows / slice_rows), EARLIEST_CUT), LATEST_CUT
        )
        samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
        boundaries = materialize(
            df.select(*group_by, F.struct(*order_by).alias("_at"))
            .sample(samples_per_slice / slice_rows, seed=0)
            .withColumn(
                "_rank",
                F.row_number().over(Window.partitionBy(*group_by).orderBy("_at")),
            )
            .where(F.col("_rank") % samples_per_slice == 0)
            .groupBy(*group_by)
            .agg(
                F.sort_array(F.collect_set("_at")).alias("_cuts"),
                F.count("*").alias("_slices"),
            )
            .where(F.col("_slices") >= min_slices),
            "cuts",
        )
        num_bounds = F.size("_cuts")
        num_slices = F.col("_slices")
        max_bounds, has_tie, total_slices = boundaries.agg(
            F.max(num_bounds), F.some(num_bounds < num_slices), F.sum(num_slices)
        ).first()
        if max_bounds is None:
            return None
        key_filter = _skewed_key_filter(boundaries, group_by[0])
        boundaries = F.broadcast(boundaries.drop("_slices"))
        return cls(
            tuple(group_by),
            tuple(order_by),
            boundaries,
            max_bounds,
            has_tie,
            total_slices * slice_rows,
            key_filter,
        )

    def uncut(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-skewed groups."""
        return df.join(self.cuts, list(self.group), "left_anti")

    def oversized(self, df: DataFrame) -> DataFrame:
        """Return the rows of skewed groups."""
        return df.where(self.may_be_cut).join(self.cuts, list(self.group), "left_semi")

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the rows of skewed groups, each with its slice number."""
        df = df.where(self.may_be_cut).join(self.cuts, list(self.group))
        df = df.withColumn(SLICE, F.lit(0))
        # Binary search for the number of boundaries at or before the row, one bit per step.
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            reached_boundary = F.get("_cuts", F.col(SLICE) + (step - 1)) <= F.struct(
                *self.order
            )
            df = df.withColumn(
                SLICE, F.col(SLICE) + F.when(reached_boundary, step).otherwise(0)
            )
        return df.drop("_cuts")


def _skewed_key_filter(boundaries: DataFrame, key: str) -> Column:
    """Build an IN filter on skewed keys, or a true literal if they are non-integer or too many."""
    if not isinstance(boundaries.schema[key].dataType, IntegralType):
        return F.lit(True)
    ids = [row[key] for row in boundaries.select(key).take(MAX_FILTER_KEYS + 1)]
    return F.col(key).isin(ids) if len(ids) <= MAX_FILTER_KEYS else F.lit(True)
