"""Maintain a table of each wallet's latest reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.sources.wallets import AMOUNT_COLUMNS, parse_amounts
from fillbook.storage.table import Table
from fillbook.streaming.batches import run_batches

_SCHEMA = (
    "wallet_id BIGINT, account_id BIGINT, currency STRING, reading_id BIGINT, polled_at TIMESTAMP,"
    " first_polled_at TIMESTAMP, balance DOUBLE, available DOUBLE, holds DOUBLE"
)


def wallet_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table with each wallet's latest reading and first poll time."""
    return Table(spark, f"{job_dir}/wallets", _SCHEMA, ("wallet_id",))


def track_wallets(
    polls: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each wallet's latest reading. A late-arriving reading never overwrites a newer one.

    The streaming state is one row per wallet, and each batch writes only the wallets it contains.
    """
    reading = F.struct(
        "account_id", "currency", "reading_id", "polled_at", *AMOUNT_COLUMNS
    )
    latest_readings = (
        parse_amounts(polls)
        .groupBy("wallet_id")
        .agg(
            F.max_by(reading, F.struct("polled_at", "reading_id")).alias("reading"),
            F.min("polled_at").alias("first_polled_at"),
        )
        .select("wallet_id", "first_polled_at", "reading.*")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        wallet_table(batch_df.sparkSession, job_dir).upsert(batch_df, version=batch_id)

    return run_batches(
        latest_readings, process_batch, job_dir, interval, output_mode="update"
    )
