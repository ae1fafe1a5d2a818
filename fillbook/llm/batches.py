"""Helpers for running NumPy and Arrow code on executors over size-bounded slices of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fillbook.llm.columns import sanitized_text

# Target slice size. Intermediate arrays use about 20x this much. A single text is never split.
SLICE_BYTES = 6_000_000

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

State = TypeVar("State")
Columns = Mapping[str, pa.Array | np.ndarray]


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous row slices containing about :data:`SLICE_BYTES` of text each.

    Unused memory is released after the last slice has been processed.
    """
    sizes = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1)).tolist()
    yield from (slice(start, end) for start, end in pairwise([*starts, len(texts)]))
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Allocators otherwise retain it, even in idle workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`SLICE_BYTES` unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def apply_text_udf(func: Callable[[pa.Array], Columns], fields: str) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, returning a struct of ``fields``.

    ``func`` must return one value per input text for each field.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.record_batch(dict(func(texts[row_slice]))).to_struct_array()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, f"struct<{fields}>")(sanitized_text())


def map_text_slices(
    documents: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of texts. It may return any number of rows per slice."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(dict(func(batch["text"][row_slice])))

    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(sanitized_text().alias("text")).mapInArrow(
        process_batches, schema
    )


def broadcast_arrow_table(df: DataFrame) -> Callable[[], pa.Table]:
    """Broadcast ``df`` and return a function that loads it as an Arrow table.

    ``df`` must be small enough to collect. The data stays compressed until a worker first reads it.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})

    parts = [
        bytes(part)
        for (part,) in df.mapInArrow(serialize_batches, "part binary").collect()
    ]
    broadcast = df.sparkSession.sparkContext.broadcast({"parts": parts})
    empty_table = to_arrow_schema(df.schema).empty_table()

    def get_table() -> pa.Table:
        if "table" not in broadcast.value:
            tables = [
                pa.ipc.open_stream(part).read_all() for part in broadcast.value["parts"]
            ]
            broadcast.value["table"] = pa.concat_tables(
                tables or [empty_table]
            ).combine_chunks()
        return broadcast.value["table"]

    return get_table


def cache_per_worker(
    spark: SparkSession, build: Callable[[], State]
) -> Callable[[], State]:
    """Return a function that lazily calls ``build`` and caches the result per Python worker.

    The cache is a broadcast value, which workers retain between tasks. New workers rebuild it.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_state() -> State:
        if "state" not in broadcast.value:
            broadcast.value["state"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["state"]

    return get_state
