"""Fill storage, partitioned and sorted so that time-range reads skip unrelated data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillbook.functions.times import timestamp_literal, utc_date, utc_month
from fillbook.operators.relational import fits_broadcast
from fillbook.storage.table import Table, to_struct_type

_DAY = "fill_date"
_LANDED = "landed_date"
_MONTH = "fill_month"
_LIVE = "from_feed"


class FillTable:
    """A versioned table of rows that have a ``fill_id`` and a ``created_at``.

    Partitioned by month and by source (feed or download); downloaded fills have no ``landed_at``.
    Each file is sorted by day, so Parquet's indexes can skip days outside a queried range.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        fill_schema = to_struct_type(schema)
        self._columns = fill_schema.fieldNames()
        layout_schema = to_struct_type(
            f"{_DAY} DATE, {_LANDED} DATE, {_MONTH} DATE, {_LIVE} BOOLEAN"
        )
        storage_schema = StructType([*fill_schema, *layout_schema])
        self.table = Table(
            spark,
            path,
            storage_schema,
            partition_by=(_MONTH, _LIVE),
            tidy=_sort_within_partitions,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> FillTable:
        """Open a table published by a load job, inferring the schema from its files."""
        stored = Table.open(spark, path).read()
        return cls(spark, path, stored.drop(_DAY, _LANDED, _MONTH, _LIVE).schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all fills in the latest version, or the latest version earlier than ``before``."""
        return self.table.read(before).select(self._columns)

    def since(self, start: Column, before: int | None = None) -> DataFrame:
        """Return the fills created at or after ``start``."""
        recent = _filter_from_day(self.table.read(before), utc_date(start))
        return recent.where(F.col("created_at") >= start).select(self._columns)

    def in_months(self, months: Sequence[date], before: int | None = None) -> DataFrame:
        """Return the fills in the given UTC months, each identified by its first day."""
        return (
            self.table.read(before)
            .where(F.col(_MONTH).isin(months))
            .select(self._columns)
        )

    def downloaded(self) -> DataFrame:
        """Return the fills loaded from downloads rather than the feed."""
        return self.table.read().where(~F.col(_LIVE)).select(self._columns)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the fills created between ``start`` (inclusive) and ``end`` (exclusive)."""
        start_ts = timestamp_literal(start)
        end_ts = timestamp_literal(end)
        created_at = F.col("created_at")
        pruned = _filter_through_day(
            _filter_from_day(self.table.read(), utc_date(start_ts)), utc_date(end_ts)
        )
        return pruned.where((created_at >= start_ts) & (created_at < end_ts)).select(
            self._columns
        )

    def replace(self, fills: DataFrame) -> DataFrame:
        """Overwrite the table with ``fills`` and return the stored rows."""
        return self.table.replace(
            _sort_within_partitions(self._with_layout(fills))
        ).select(self._columns)

    def add_unseen(self, fills: DataFrame, version: int | None = None) -> DataFrame:
        """Deduplicate ``fills``, then append and return those not already stored.

        Duplicates from the feed share their event time and landing time, so the lookup is limited
        to the batch's date range for both. Unlike a watermark, this detects duplicates however
        late they arrive. Downloaded fills may have a different event time and are matched by ID only.
        An empty batch writes nothing.
        """
        batch = self._with_layout(fills)
        if self.table.version() is None:
            new_fills = None if batch.isEmpty() else batch.distinct()
        else:
            new_fills = self._unseen(batch, version)
        if new_fills is None:
            return self.table.skip(version).select(self._columns)
        return self.table.append(_sort_within_partitions(new_fills), version).select(
            self._columns
        )

    def _unseen(self, batch: DataFrame, version: int | None) -> DataFrame | None:
        """Return distinct ``batch`` rows absent from earlier versions, or None for an empty batch."""
        pruning_columns = ("fill_id", _MONTH, _DAY, _LANDED)
        min_max_exprs = (
            F.array(F.min(name), F.max(name)).alias(name) for name in pruning_columns
        )
        batch_stats = batch.agg(F.every(_LIVE).alias(_LIVE), *min_max_exprs).first()
        if batch_stats[_LIVE] is None:
            return None

        id_filter, *date_filters = (
            F.col(name).between(*batch_stats[name]) for name in pruning_columns
        )
        stored = self.table.read(before=version).where(id_filter)
        if batch_stats[_LIVE]:
            # Use two scans because the date predicates can't be pushed down through an OR.
            feed_fills = stored.where(reduce(and_, date_filters, F.col(_LIVE)))
            stored = feed_fills.union(stored.where(~F.col(_LIVE)))
        join_keys = [
            name for name in ("account_id", "fill_id") if name in self._columns
        ]
        if fits_broadcast(stored):
            return batch.join(
                F.broadcast(stored.select(join_keys)), join_keys, "left_anti"
            ).distinct()
        # Filter the stored side with a semi join first, so that a small batch can be broadcast.
        existing_fills = stored.join(
            batch.select(join_keys).distinct(), join_keys, "left_semi"
        )
        return batch.distinct().join(existing_fills, join_keys, "left_anti")

    def _with_layout(self, fills: DataFrame) -> DataFrame:
        landed_date = (
            utc_date("landed_at")
            if "landed_at" in fills.columns
            else F.lit(None).cast("date")
        )
        return fills.select(
            *self._columns,
            utc_date("created_at").alias(_DAY),
            landed_date.alias(_LANDED),
            utc_month("created_at").alias(_MONTH),
            landed_date.isNotNull().alias(_LIVE),
        )


def _sort_within_partitions(stored: DataFrame) -> DataFrame:
    return stored.sortWithinPartitions(_MONTH, _LIVE, _DAY)


def _filter_from_day(stored: DataFrame, day: Column) -> DataFrame:
    return stored.where((F.col(_MONTH) >= F.trunc(day, "month")) & (F.col(_DAY) >= day))


def _filter_through_day(stored: DataFrame, day: Column) -> DataFrame:
    return stored.where((F.col(_MONTH) <= day) & (F.col(_DAY) <= day))
