"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized instead of cached. This survives executor
loss, truncates the lineage, allows column pruning, and gives Spark an on-disk size for deciding
whether to broadcast the result.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fillbook.storage.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir(), "checkpoints").path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory that is deleted when the enclosing scope or application exits."""
    temp_dir = TemporaryFolder(spark, _get_checkpoint_dir(spark), label)
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(temp_dir)
    return temp_dir.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in long runs."""
    scoped_dirs: list[TemporaryFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.remove()
