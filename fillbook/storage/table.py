"""Versioned, file-based tables with atomic commits.

Each write goes to its own directory and is committed once Spark creates the ``_SUCCESS`` marker.
Files are never overwritten, moved or deleted, so readers never see a partial write and a failed
write leaves the table unchanged. Small commits are compacted as they accumulate, which bounds the
number of directories per read however long a stream has run.

A stream uses its batch ID as the version and reads the state ``before`` it. This makes replays
idempotent: a replayed batch starts from the same state and supersedes its earlier attempt.

Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillbook.functions.columns import quoted
from fillbook.operators.relational import first_per_key
from fillbook.storage.folders import find, get_folder_size

# Compact once a read would have to combine more than this many commits.
COMPACT_AFTER = 16

_CHANGE, _SNAPSHOT = "change", "snapshot"
_DELETED = "_deleted"
_SUCCESS_MARKER = re.compile(
    rf"(.*/version=(\d+)/write=(\d+)-(\d+)-({_CHANGE}|{_SNAPSHOT})-\w+)/_SUCCESS"
)
# Versions are grouped into "era" directories of this size, so readers list only the eras they need.
_VERSIONS_PER_ERA = 100


class _Commit(NamedTuple):
    """A committed directory that covers versions ``first`` through ``version``."""

    version: int
    attempt: int
    first: int
    kind: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``.

    Attributes:
        schema: The table schema. Extra columns are dropped on write.
        key: The primary key columns. Required to read or write a table that receives upserts.
        partition_by: The partition columns within each version.
        file_format: Any file format that Spark reads and writes, configured by ``options``.
        tidy: An optional transform applied during compaction, such as a sort or an aggregation.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    tidy: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open a Parquet table whose latest version is a full snapshot, inferring its schema."""
        commits = cls(spark, path, StructType())._current_writes(None)
        if [commit.kind for commit in commits] != [_SNAPSHOT]:
            raise ValueError(
                f"{path} holds no table whose newest version was written whole"
            )
        return cls(spark, path, spark.read.parquet(commits[0].folder).schema)

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max(
            (commit.version for commit in self._current_writes(None)), default=None
        )

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def folders(self) -> list[str]:
        """Return the data directories of the latest version."""
        return [commit.folder for commit in self._current_writes(None)]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest version earlier than ``before``.

        The result is empty if no such version exists.
        """
        commits = self._current_writes(before)
        if not self.key or all(commit.kind == _SNAPSHOT for commit in commits):
            return self._scan(commits)
        snapshot = self._scan(
            [commit for commit in commits if commit.kind == _SNAPSHOT]
        )
        changes = self._scan(
            [commit for commit in commits if commit.kind == _CHANGE], as_changes=True
        )
        upserts = (
            self._newest(changes)
            .where(F.col(_DELETED).isNull())
            .select(snapshot.columns)
        )
        return upserts.unionByName(snapshot.join(changes, list(self.key), "left_anti"))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the written rows."""
        return self._write(df, _SNAPSHOT, version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        written_df = self._write(df, _CHANGE, version)
        self._fold()
        return written_df

    def skip(self, version: int | None) -> DataFrame:
        """Skip ``version``, writing an empty commit only to supersede an earlier attempt."""
        empty_df = self._scan([])
        has_prior_attempt = version is not None and self._attempts(version)
        return self.append(empty_df, version) if has_prior_attempt else empty_df

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Delete the keys in ``deleted``, then upsert ``df``. Only the changes are written."""
        if not self._current_writes(version):
            self.replace(df, version)
            return
        if deleted is not None:
            tombstones = deleted.select(*self.key, F.lit(True).alias(_DELETED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self.append(df, version)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int
    ) -> None:
        """Union ``df`` with existing rows that share its keys, apply ``combine``, and upsert.

        Only the partitions present in ``df`` are read. Partition columns must be part of the key.
        """
        existing_df = self.read(before=version)
        for name in self.partition_by:
            existing_df = existing_df.where(
                F.col(name).isin(df.agg(F.collect_set(name)).first()[0])
            )
        existing_df = existing_df.join(
            df.select(*self.key).distinct(), list(self.key), "left_semi"
        )
        self.upsert(combine(df.unionByName(existing_df)), version=version)

    def superseded(self) -> list[str]:
        """Return the directories that a retention job can delete.

        They are not needed to read the latest version or to replay it.
        """
        retained_commits = {
            *self._current_writes(None),
            *self._current_writes(self.version()),
        }
        return [
            commit.folder
            for commit in self._writes("*")
            if commit not in retained_commits
        ]

    def _fold(self) -> None:
        """Compact recent commits, skipping the oldest while it is larger than the rest combined."""
        commits = self._current_writes(None)
        if len(commits) <= COMPACT_AFTER:
            return
        sizes = [get_folder_size(self.spark, commit.folder) for commit in commits]
        while len(commits) > 2 and sizes[0] > sum(sizes[1:]):
            del commits[0], sizes[0]
        first_version = commits[0].first
        version = commits[-1].version
        if first_version == 0:
            df = self.read()
        elif self.key:
            df = self._newest(self._scan(commits, as_changes=True))
        else:
            df = self._scan(commits)
        df = df.hint("rebalance", *self.partition_by)
        kind = _CHANGE if first_version else _SNAPSHOT
        self._write(self.tidy(df) if self.tidy else df, kind, version, first_version)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(
            changes, self.key, F.desc("version"), F.asc_nulls_first(_DELETED)
        )

    def _writes(self, era: int | str, version: int | str = "*") -> list[_Commit]:
        markers = find(
            self.spark, f"{self.path}/era={era}/version={version}/write=*/_SUCCESS"
        )
        matches = filter(None, map(_SUCCESS_MARKER.fullmatch, markers))
        return sorted(
            _Commit(*map(int, m.group(2, 3, 4)), kind=m[5], folder=m[1])
            for m in matches
        )

    def _attempts(self, version: int) -> int:
        return max(
            (
                commit.attempt
                for commit in self._writes(version // _VERSIONS_PER_ERA, version)
            ),
            default=0,
        )

    def _current_writes(self, before: int | None) -> list[_Commit]:
        """Return the commits that make up a version, oldest first, ignoring superseded attempts."""
        upper_bound = math.inf if before is None else before
        commits = []
        eras = (
            int(path.rpartition("=")[2])
            for path in find(self.spark, f"{self.path}/era=*")
        )
        for era in sorted(eras, reverse=True):
            for commit in reversed(
                self._writes(era) if era * _VERSIONS_PER_ERA < upper_bound else []
            ):
                if commit.version < upper_bound:
                    commits.append(commit)
                    upper_bound = commit.first
        return commits[::-1]

    def _scan(self, commits: list[_Commit], as_changes: bool = False) -> DataFrame:
        schema = StructType(list(to_struct_type(self.schema)))
        if as_changes:
            schema.add(_DELETED, "boolean").add("version", "long")
        if not commits:
            # limit(0) marks the relation as empty, so the optimizer can prune joins and unions.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        paths = [commit.folder for commit in commits]
        if as_changes or self.partition_by:
            return (
                reader.option("basePath", self.path)
                .load(paths)
                .select(schema.fieldNames())
            )
        return reader.load(paths)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        first_version: int | None = None,
    ) -> DataFrame:
        version = self.next_version() if version is None else version
        first_version = 0 if kind == _SNAPSHOT else first_version or version
        attempt = self._attempts(version) + 1
        dir_name = f"write={attempt}-{first_version}-{kind}-{uuid4().hex[:12]}"
        commit_dir = f"{self.path}/era={version // _VERSIONS_PER_ERA}/version={version}/{dir_name}"
        columns = [
            *to_struct_type(self.schema).fieldNames(),
            *{_DELETED}.intersection(df.columns),
        ]
        (
            df.select(*map(quoted, columns))
            .write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .save(commit_dir, partitionBy=list(self.partition_by) or None)
        )
        return self._scan([_Commit(version, attempt, first_version, kind, commit_dir)])


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
