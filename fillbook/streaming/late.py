"""Detect late fills: those that arrive after a newer fill from the same account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.functions.times import seconds_between
from fillbook.operators.relational import top_n_per_key
from fillbook.operators.timeline import Timeline, running_max
from fillbook.storage.fill_table import FillTable
from fillbook.storage.scratch import materialize
from fillbook.storage.table import Table
from fillbook.streaming.batches import run_batches

_LATE_SCHEMA = (
    "fill_id BIGINT, account_id BIGINT, symbol STRING, created_at TIMESTAMP, landed_at TIMESTAMP,"
    " seen_until TIMESTAMP, behind_seconds DOUBLE"
)
_HIGH_WATERMARK_SCHEMA = (
    "account_id BIGINT, landed_at TIMESTAMP, created_at TIMESTAMP, place INT"
)


def late_fill_table(spark: SparkSession, job_dir: str) -> FillTable:
    """Return the table of distinct late fills and their lag behind the account's high watermark."""
    return FillTable(spark, f"{job_dir}/late_fills", _LATE_SCHEMA)


def flag_late_fills(
    feed: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Record every fill that arrives strictly after a newer fill from the same account.

    Batches must arrive in ascending ``landed_at`` order. The state keeps only the two deliveries
    with the latest event times per account; the second is needed when the first spans batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        watermark_table = Table(
            spark, f"{job_dir}/reach", _HIGH_WATERMARK_SCHEMA, ("account_id", "place")
        )
        accounts = batch_df.select("account_id").distinct()
        previous_watermarks = watermark_table.read(before=batch_id).join(
            accounts, "account_id", "left_semi"
        )
        fills = batch_df.select(
            "fill_id", "account_id", "symbol", "created_at", "landed_at"
        )
        combined_df = fills.unionByName(
            previous_watermarks.drop("place"), allowMissingColumns=True
        )
        late_fills = materialize(_find_late_fills(combined_df, batch_df), "late")
        late_fill_table(spark, job_dir).add_unseen(late_fills, batch_id)
        deliveries = combined_df.groupBy("account_id", "landed_at").agg(
            F.max("created_at").alias("created_at")
        )
        new_watermarks = top_n_per_key(
            deliveries, ["account_id"], 2, F.desc("created_at"), "landed_at"
        )
        watermark_table.upsert(new_watermarks, version=batch_id)

    return run_batches(feed, process_batch, job_dir, interval)


def _find_late_fills(df: DataFrame, measure_on: DataFrame) -> DataFrame:
    """Return the fills whose event time is behind their account's high watermark.

    Fills with the same arrival time are sorted by event time, so a fill can only be late relative
    to an earlier delivery.
    """
    order_by = ["landed_at", "created_at", "fill_id"]
    return (
        Timeline.of(
            df, ["account_id"], order_by, measure_on=measure_on, copy_id="fill_id"
        )
        .scan(seen_until=running_max("created_at"))
        .rows.where(
            F.col("fill_id").isNotNull() & (F.col("created_at") < F.col("seen_until"))
        )
        .withColumn("behind_seconds", seconds_between("created_at", "seen_until"))
    )
