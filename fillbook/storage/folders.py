"""Hadoop FileSystem helpers for operations that the DataFrame API doesn't provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes, including subdirectories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class TemporaryFolder:
    """A new, uniquely named directory that is deleted on request or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str) -> None:
        self.path = f"{parent_dir.rstrip('/')}/fillbook-{label}-{uuid4().hex}"
        self._store, self._location = _resolve_hadoop_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)
