"""Skew-tolerant window calculations over groups of any size.

Most ledger calculations are windows over one account's fills, and a single trading bot can produce
a third of all fills. A plain window would sort those in one task. A :class:`Timeline` computes the
same results in slices of bounded size:

1. Skewed groups are split into consecutive slices (see :mod:`fillbook.operators.slices`).
2. Each slice is aggregated to one value per measure, and a window over those partial aggregates
   gives every slice a carry value from the slices before or after it.
3. A regular window runs within each slice, and its result is combined with the carry value.

Non-skewed groups use plain windows in a separate branch of the plan, where they are shuffled once
and successive calculations only re-sort them. If no group is skewed, that is the entire plan.
A task buffers its rows once per sort, so the number of tasks scales with the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.columns import column
from fillbook.operators.relational import (
    fits_broadcast,
    join_within_group,
    lookup_join,
    spread,
)
from fillbook.operators.slices import SLICE, SliceBoundaries, get_slice_threshold
from fillbook.storage.scratch import materialize

# Slices are rematerialized after this many scan() calls. Each pass for carry values recomputes the
# pending scans, and a task holds a sort buffer and a carry table for each of them.
_MAX_PENDING_SCANS = 2

# Slices are hash-partitioned, so overprovision partitions by this factor to reduce collisions.
_SLICE_HEADROOM = 8


@dataclass(frozen=True)
class _RunningAggregate:
    """A cumulative aggregate over the rows preceding or following the current row."""

    value: Column | str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    includes_row: bool = True

    def over(
        self, name: str, keys: Sequence[str], order_by: Sequence[str], own: bool
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        frame_end = Window.currentRow if own and self.includes_row else -1
        return self.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def of_slice(self, name: str, order_by: Sequence[str]) -> Column:
        return self.aggregate(name)


@dataclass(frozen=True)
class _NearestValue:
    """The nearest non-null value preceding or following the current row."""

    value: Column | str
    looks_ahead: bool
    combine: Callable[[Column, Column], Column] = F.coalesce

    def over(
        self, name: str, keys: Sequence[str], order_by: Sequence[str], own: bool
    ) -> Column:
        # Both lead and lag run in linear time and share one sort; a frame that ends at
        # "unbounded following" would take quadratic time.
        offset_expr = F.expr(
            f"{'lead' if self.looks_ahead else 'lag'}(`{name}`) IGNORE NULLS"
        )
        return offset_expr.over(Window.partitionBy(*keys).orderBy(*order_by))

    def of_slice(self, name: str, order_by: Sequence[str]) -> Column:
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(name, F.when(F.col(name).isNotNull(), F.struct(*order_by)))


Measure = _RunningAggregate | _NearestValue


def _null_safe_add(local: Column, inherited: Column) -> Column:
    return F.coalesce(local, F.lit(0)) + F.coalesce(inherited, F.lit(0))


def running_sum(value: Column | str) -> Measure:
    """Sum up to and including the current row. All sum measures skip nulls and start at 0."""
    return _RunningAggregate(value, F.sum, _null_safe_add)


def earlier_sum(value: Column | str) -> Measure:
    """Sum over the rows before the current row."""
    return _RunningAggregate(value, F.sum, _null_safe_add, includes_row=False)


def later_sum(value: Column | str) -> Measure:
    """Sum over the rows after the current row."""
    return _RunningAggregate(
        value, F.sum, _null_safe_add, looks_ahead=True, includes_row=False
    )


def running_min(value: Column | str) -> Measure:
    """Compute the minimum up to and including the current row."""
    return _RunningAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> Measure:
    """Compute the maximum up to and including the current row."""
    return _RunningAggregate(value, F.max, F.greatest)


def position(from_end: bool = False) -> Measure:
    """Compute the 1-based row number, counting from the last row if ``from_end`` is set."""
    return _RunningAggregate(F.lit(1), F.sum, _null_safe_add, looks_ahead=from_end)


def previous(value: Column | str) -> Measure:
    """Get the last non-null value before the current row."""
    return _NearestValue(value, looks_ahead=False)


def following(value: Column | str) -> Measure:
    """Get the first non-null value after the current row."""
    return _NearestValue(value, looks_ahead=True)


@dataclass(frozen=True)
class Timeline:
    """Grouped rows with a total order within each group. Create one with :meth:`of`."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    _uncut: DataFrame
    _cut: DataFrame | None = None
    _slices: SliceBoundaries | None = None
    _is_shuffled: bool = False
    _copy_id: str | None = None
    _row_count: int = 0
    _is_cut_shuffled: bool = False
    _pending_scans: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        *,
        measure_on: DataFrame | None = None,
        longest: int | None = None,
        copy_id: str | None = None,
    ) -> Timeline:
        """Detect skewed groups in ``df`` and materialize them as slices. This triggers Spark jobs.

        Args:
            group_by: Non-null columns that identify a group.
            order_by: Columns that sort a group, ascending with nulls first, without ties.
            measure_on: A cheap DataFrame for skew detection with about the same group and order
                values, such as the source scan of ``df``. If omitted, ``df`` is materialized and
                used instead.
            longest: A known upper bound on rows per group. A low bound skips skew detection.
            copy_id: A deduplication key shared only by exact duplicate rows. Duplicates are
                dropped in the first sort, where they are adjacent, which avoids a shuffle.
        """
        group_by = tuple(group_by)
        order_by = tuple(order_by)
        boundaries = None
        row_count = 0
        if longest is None or longest > get_slice_threshold(df.sparkSession):
            if measure_on is None:
                df = measure_on = materialize(df, "timeline")
            row_count = measure_on.count()
            boundaries = SliceBoundaries.measure(
                measure_on, group_by, order_by, row_count
            )
        timeline = cls(group_by, order_by, df, _copy_id=copy_id, _row_count=row_count)
        if boundaries is None:
            return timeline
        sliced = boundaries.assign(df)
        if copy_id and boundaries.has_long_tie:
            # This many duplicates of one row require map-side deduplication before the shuffle.
            sliced = sliced.distinct()
        elif copy_id:
            sliced = _deduplicate(
                _repartition_slices(sliced, boundaries),
                [*group_by, SLICE],
                order_by,
                copy_id,
            )
        materialized = materialize(sliced, "cut")
        return replace(
            timeline, _uncut=boundaries.uncut(df), _cut=materialized, _slices=boundaries
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns computed so far."""
        unsliced = self._uncut.distinct() if self._copy_id else self._uncut
        return (
            unsliced
            if self._cut is None
            else unsliced.unionByName(self._cut.drop(SLICE))
        )

    def split(self) -> tuple[Timeline, Timeline | None]:
        """Return separate timelines for non-skewed groups and for slices, each slice as a group.

        Callers that can merge per-slice results themselves use this to skip the passes that
        compute carry values.
        """
        if self._cut is None:
            return self, None
        per_slice = Timeline(
            (*self.group, SLICE), self.order, self._by_slice(), _is_shuffled=True
        )
        return replace(self, _cut=None, _slices=None), per_slice

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns other than the group and order columns."""
        return self._each(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> Timeline:
        """Filter rows. Subsequent calculations see only the matching rows."""
        return self._each(lambda df: df.where(condition))

    def drop(self, *columns: str) -> Timeline:
        """Drop helper columns."""
        return self._each(lambda df: df.drop(*columns))

    def join(self, side: DataFrame, *keys: str, how: str = "left") -> Timeline:
        """Join a lookup table with a few rows per group on the group columns and ``keys``."""
        join_keys = [*self.group, *keys]
        unsliced = join_within_group(self._by_group(), side, self.group, keys, how)
        joined = replace(self, _uncut=unsliced, _is_shuffled=True)
        if self._cut is None:
            return joined
        # Only a few groups can be skewed, so their part of the lookup table is nearly always small.
        side = materialize(self._slices.oversized(side), "side")
        if fits_broadcast(side):
            return replace(
                joined, _cut=self._cut.join(F.broadcast(side), join_keys, how)
            )
        sliced = lookup_join(self._cut, side.hint("merge"), join_keys, how)
        return replace(joined, _cut=sliced, _is_cut_shuffled=False)

    def scan(self, *keys: str, **measures: Measure) -> Timeline:
        """Add one column per measure, over a window partitioned by the group columns and ``keys``.

        Rows with a null key receive no carry values from other slices.
        """
        if self._cut is not None and self._pending_scans >= _MAX_PENDING_SCANS:
            sliced = materialize(self._cut, "cut")
            materialized = replace(
                self, _cut=sliced, _is_cut_shuffled=False, _pending_scans=0
            )
            return materialized.scan(*keys, **measures)
        partition_by = [*self.group, *keys]
        unsliced = self._by_group()
        if self._copy_id:
            unsliced = _deduplicate(unsliced, partition_by, self.order, self._copy_id)
        unsliced = _apply_window_measures(
            unsliced, partition_by, self.order, measures, lambda name: F.lit(None)
        )
        scanned = replace(self, _uncut=unsliced, _is_shuffled=True, _copy_id=None)
        if self._cut is None:
            return scanned
        slice_keys = [*self.group, SLICE, *keys]
        with_carries = self._by_slice().join(
            self._carries(partition_by, measures), slice_keys, "left"
        )
        sliced = _apply_window_measures(
            with_carries,
            slice_keys,
            self.order,
            measures,
            lambda name: F.col(_carry(name)),
        )
        sliced = sliced.drop(*map(_carry, measures))
        pending_scans = self._pending_scans + 1
        return replace(
            scanned, _cut=sliced, _is_cut_shuffled=True, _pending_scans=pending_scans
        )

    def _by_group(self) -> DataFrame:
        if self._is_shuffled:
            return self._uncut
        return spread(self._uncut, self.group, self._row_count)

    def _by_slice(self) -> DataFrame:
        return (
            self._cut
            if self._is_cut_shuffled
            else _repartition_slices(self._cut, self._slices)
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        sliced = None if self._cut is None else transform(self._cut)
        return replace(self, _uncut=transform(self._uncut), _cut=sliced)

    def _carries(
        self, partition_by: Sequence[str], measures: dict[str, Measure]
    ) -> DataFrame:
        """Compute each slice's carry values, if any, from other slices in its window partition."""
        aggs = (
            m.of_slice(_input(name), self.order).alias(name)
            for name, m in measures.items()
        )
        summaries = (
            _with_measure_inputs(self._cut, measures)
            .groupBy(*partition_by, SLICE)
            .agg(*aggs)
        )
        carry_columns = {
            _carry(name): measure.over(name, partition_by, [SLICE], own=False)
            for name, measure in measures.items()
        }
        carries = summaries.withColumns(carry_columns).drop(*measures)
        carries = materialize(
            carries.dropna(how="all", subset=list(carry_columns)), "carries"
        )
        if fits_broadcast(carries):
            return F.broadcast(carries)
        # A sort-merge join reuses the window's shuffle. dropDuplicates tells Spark the keys are
        # unique, so it can also eliminate the join from later passes that don't use these measures.
        return carries.dropDuplicates([*partition_by, SLICE]).hint("merge")


def _repartition_slices(sliced: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
    return spread(
        sliced, [*boundaries.group, SLICE], boundaries.cut_rows * _SLICE_HEADROOM
    )


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, Measure],
    inherited: Callable[[str], Column],
) -> DataFrame:
    measure_columns = {
        name: measure.combine(
            measure.over(_input(name), keys, order_by, own=True), inherited(name)
        )
        for name, measure in measures.items()
    }
    return (
        _with_measure_inputs(df, measures)
        .withColumns(measure_columns)
        .drop(*map(_input, measures))
    )


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], copy_id: str
) -> DataFrame:
    previous_id = F.lag(copy_id).over(Window.partitionBy(*keys).orderBy(*order_by))
    flagged = df.withColumn("_is_copy", F.col(copy_id) == previous_id)
    return flagged.where("_is_copy IS NOT TRUE").drop("_is_copy")


def _with_measure_inputs(df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
    return df.withColumns(
        {_input(name): column(m.value) for name, m in measures.items()}
    )


def _input(name: str) -> str:
    return f"_{name}_input"


def _carry(name: str) -> str:
    return f"_{name}_carry"
