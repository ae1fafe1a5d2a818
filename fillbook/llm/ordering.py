"""Global row numbers and prefix sums without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.llm.columns import json_literal, materialize_rows

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with zero-based row numbers in ``output_col``, and the total row count."""
    sorted_df = _sort_and_materialize(df, order_by, output_col)
    partition_offset, row_count = compute_partition_offsets(
        sorted_df, F.shiftright(output_col, _ROW_BITS), F.lit(1)
    )
    return (
        sorted_df.withColumn(
            output_col, partition_offset + F.col(output_col) % 2**_ROW_BITS
        ),
        row_count,
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of ``weight`` over all preceding rows."""
    sorted_df = _sort_and_materialize(df, order_by, output_col)
    partition_id = F.shiftright(output_col, _ROW_BITS)
    partition_offset, _ = compute_partition_offsets(sorted_df, partition_id, weight)
    running_window = (
        Window.partitionBy(partition_id)
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumn(
        output_col, partition_offset + F.sum(weight).over(running_window) - weight
    )


def compute_partition_offsets(
    df: DataFrame, partition_id: Column, weight: Column
) -> tuple[Column, int]:
    """Return a column with the total weight of all preceding partitions, and the grand total.

    ``partition_id`` identifies the partition that wrote the row, so only one value per partition
    is collected to the driver.
    """
    totals = dict(df.groupBy(partition_id).agg(F.sum(weight)).collect())
    partition_ids = range(max(totals, default=0) + 1)
    offsets = list(accumulate((totals.get(i, 0) for i in partition_ids), initial=0))
    return (
        F.get(json_literal(offsets, "array<long>"), partition_id.cast("int")),
        offsets[-1],
    )


def _sort_and_materialize(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort and materialize ``df``. Range bounds are sampled, so recomputing could change them."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize_rows(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()), "ordered"
    )
