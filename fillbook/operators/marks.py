"""Look up historical mark prices without per-coin sorts or cross joins.

Fills and trades are heavily skewed towards a few coins, so they are never grouped by coin here.
Each lookup is an equi-join against a table derived from the mark history, with a few candidates per
row. Spark broadcasts that table when it is small enough and uses a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.times import shift_micros
from fillbook.operators.relational import first_per_key, lookup_join
from fillbook.storage.scratch import materialize

# Approximate number of polls per fixed-width cell of the time grid.
_POLLS_PER_CELL = 4

# Blocks of marks form a segment tree in which each parent has 2**_BLOCK_BITS children.
_BLOCK_BITS = 3
_FAN_OUT = 1 << _BLOCK_BITS


@dataclass(frozen=True)
class MarkIndex:
    """A materialized mark history indexed for as-of and range lookups. Create with :meth:`of`."""

    history: DataFrame
    most_marks: int
    first_micros: int
    last_micros: int
    _grid: range

    @classmethod
    def of(cls, history: DataFrame) -> MarkIndex:
        """Materialize :func:`fillbook.sources.prices.mark_history` output and build a time grid."""
        history = materialize(history, "marks")
        micros = F.unix_micros("marked_at")
        max_marks, first_micros, last_micros, quartiles = history.agg(
            F.max("mark_no"),
            F.min(micros),
            F.max(micros),
            F.percentile_approx(micros, [0.25, 0.75], 100),
        ).first()
        if max_marks is None:
            return cls(history, 0, 0, 0, range(0))
        # Outlier timestamps are clamped to the edge cells so that they don't widen the grid.
        margin = 3 * (quartiles[1] - quartiles[0])
        start = max(first_micros, quartiles[0] - margin)
        stop = min(last_micros, quartiles[1] + margin)
        cell_width = max(1, (stop - start) * _POLLS_PER_CELL // max_marks)
        return cls(
            history,
            max_marks,
            first_micros,
            last_micros,
            range(start, stop, cell_width),
        )

    def as_of(
        self, df: DataFrame, coin: str, time_col: Column | str, **fields: str
    ) -> DataFrame:
        """As-of join the mark valid for ``coin`` at ``time_col``. Unmatched rows get nulls.

        ``fields`` maps each output column to its history column, e.g. ``price="mark_usd"``.
        """
        time_col = F.col(time_col) if isinstance(time_col, str) else time_col
        valid_to = F.coalesce("valid_to", self._last_time)
        intervals = self.history.select(
            F.col("coin").alias("_coin"),
            F.col("marked_at").alias("_from"),
            F.col("valid_to").alias("_to"),
            F.explode(
                F.sequence(self._cell(F.col("marked_at")), self._cell(valid_to))
            ).alias("_cell"),
            *(F.col(source).alias(name) for name, source in fields.items()),
        )
        same_cell = (F.col(coin) == F.col("_coin")) & (
            self._cell(time_col) == F.col("_cell")
        )
        in_interval = (F.col("_from") <= time_col) & (
            F.col("_to").isNull() | (time_col < F.col("_to"))
        )
        return df.join(intervals, same_cell & in_interval, "left").drop(
            "_coin", "_from", "_to", "_cell"
        )

    def with_range(
        self, df: DataFrame, start: Column, end: Column, **end_fields: str
    ) -> DataFrame:
        """Locate the marks for each row's ``coin`` between ``start`` and ``end``, inclusive.

        A null ``end`` is unbounded. Adds ``marks_before`` and ``mark_count``, required by
        :meth:`extremes` and :meth:`first_mark`, and the columns in ``end_fields`` as of ``end``.
        """
        df = self.as_of(df, "coin", shift_micros(start, -1), marks_before="mark_no")
        df = self.as_of(
            df, "coin", F.coalesce(end, self._last_time), _until="mark_no", **end_fields
        )
        return (
            df.fillna(0, ["marks_before", "_until"])
            .withColumn(
                "mark_count",
                F.greatest(F.col("_until") - F.col("marks_before"), F.lit(0)),
            )
            .drop("_until")
        )

    def extremes(self, ranges: DataFrame) -> DataFrame:
        """Add ``high_usd``, ``low_usd`` and their earliest timestamps to distinct ranges."""
        range_blocks = ranges.withColumn(
            "block", F.explode_outer(self._covering_blocks())
        )
        block_extremes = lookup_join(range_blocks, self._blocks, ["coin", "block"])
        return block_extremes.groupBy(*ranges.columns).agg(*_price_extreme_aggregates())

    def first_mark(
        self, ranges: DataFrame, keys: Sequence[str], condition: Column
    ) -> DataFrame:
        """Return ``keys`` and ``reached_at`` for the ranges in which a price threshold is crossed.

        ``condition`` compares a block's ``low_usd`` and ``high_usd`` with the range's columns.
        The search selects the earliest matching block and descends the tree level by level.
        """

        def find_earliest_block(df: DataFrame, candidates: Column) -> DataFrame:
            df = df.select(*ranges.columns, F.explode(candidates).alias("block"))
            matches = lookup_join(df, self._blocks, ["coin", "block"], "inner").where(
                condition
            )
            return first_per_key(matches, keys, "low_at")

        block = F.col("block")
        child_blocks = F.when(block >= self._first_leaf, F.array(block)).otherwise(
            _integer_range(block * _FAN_OUT, (block + 1) * _FAN_OUT)
        )
        earliest_blocks = find_earliest_block(ranges, self._covering_blocks())
        for _ in self._shifts[1:]:
            earliest_blocks = find_earliest_block(earliest_blocks, child_blocks)
        return earliest_blocks.select(*keys, F.col("low_at").alias("reached_at"))

    @property
    def _last_time(self) -> Column:
        return F.timestamp_micros(F.lit(self.last_micros))

    def _cell(self, time_col: Column) -> Column:
        start = F.lit(self._grid.start)
        stop = F.lit(self._grid.stop)
        clamped_micros = F.least(F.greatest(F.unix_micros(time_col), start), stop)
        return F.call_function("div", clamped_micros - start, F.lit(self._grid.step))

    @property
    def _shifts(self) -> range:
        """The right shift that maps a leaf id to its block id at each tree level."""
        return range(0, max(1, self.most_marks.bit_length()), _BLOCK_BITS)

    @property
    def _first_leaf(self) -> int:
        """The id of the first leaf (a single mark). Blocks use heap-style numbering."""
        return 1 << (self._shifts[-1] + _BLOCK_BITS)

    @cached_property
    def _blocks(self) -> DataFrame:
        """Each coin's high and low prices over aligned blocks of 1, 8, 64, ... marks."""
        leaves = self.history.select(
            "coin",
            (F.col("mark_no") + (self._first_leaf - 1)).alias("block"),
            *(F.col("mark_usd").alias(name) for name in ("high_usd", "low_usd")),
            *(F.col("marked_at").alias(name) for name in ("high_at", "low_at")),
        )
        ancestor_ids = F.array(
            *(F.shiftright("block", shift) for shift in self._shifts[1:])
        )
        ancestors = leaves.withColumn(
            "block", F.explode(ancestor_ids.cast("array<long>"))
        )
        blocks = leaves.unionByName(
            ancestors.groupBy("coin", "block").agg(*_price_extreme_aggregates())
        )
        return materialize(blocks, "mark-blocks")

    def _covering_blocks(self) -> Column:
        """Return the minimal set of blocks that exactly covers a range, preferring larger blocks."""
        start = F.col("marks_before") + self._first_leaf
        stop = start + F.col("mark_count")
        edge_blocks = []
        for shift in self._shifts:
            left = F.shiftright(start + ((1 << shift) - 1), shift)
            right = F.shiftright(stop, shift)
            inner_left = F.least(left + F.pmod(-left, F.lit(_FAN_OUT)), right)
            inner_right = F.greatest(right - right % _FAN_OUT, inner_left)
            edge_blocks += [
                _integer_range(left, inner_left),
                _integer_range(inner_right, right),
            ]
        return F.concat(*edge_blocks)


def _integer_range(start: Column, stop: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def _price_extreme_aggregates() -> list[Column]:
    """Return aggregates that merge block highs and lows, breaking ties by earliest timestamp."""
    return [
        F.max("high_usd").alias("high_usd"),
        F.min_by("high_at", F.struct(-F.col("high_usd"), "high_at")).alias("high_at"),
        F.min("low_usd").alias("low_usd"),
        F.min_by("low_at", F.struct("low_usd", "low_at")).alias("low_at"),
    ]
