"""Helpers for running micro-batch queries with ``foreachBatch``."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fillbook.storage.scratch import scratch_scope


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    job_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``job_dir``.

    After a failure, Spark replays the unfinished batch with the same ID. To stay idempotent,
    ``process_batch`` should read table versions before that ID and write with it as the version.
    """

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .foreachBatch(process_in_scope)
        .start()
    )


def stop_after_batch(query: StreamingQuery) -> None:
    """Wait for the current micro-batch to finish, then stop the query."""

    def get_last_batch_id() -> int | None:
        return getattr(query.lastProgress, "batchId", None)

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.02)
    query.stop()


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per trigger, forcing a micro-batch even without new data."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().selectExpr("value AS tick")


def run_periodically(
    spark: SparkSession, job: Callable[[], object], job_dir: str, interval: str | None
) -> StreamingQuery:
    """Run a batch job, such as a sheet refresh, immediately and then once per ``interval``."""
    return run_batches(heartbeat_stream(spark), lambda *_: job(), job_dir, interval)
