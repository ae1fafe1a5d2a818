"""Ingest downloaded fills into a table, with later fetches overriding earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.operators.relational import first_per_key
from fillbook.sources.pages import (
    ITEM_VALUE_COLUMNS,
    QUARANTINE_SCHEMA,
    parse_page_items,
    build_quarantine_rows,
    parse_replies,
)
from fillbook.storage.scratch import materialize
from fillbook.storage.table import Table
from fillbook.streaming.batches import run_batches

ACCOUNT_BUCKETS = 32

_KEY = ("account_bucket", "account_id", "fill_id")
_SCHEMA = (
    "account_id BIGINT, fill_id BIGINT, created_at TIMESTAMP, symbol STRING, side STRING,"
    " price DOUBLE, size DOUBLE, funds DOUBLE, fetch_id BIGINT, fetched_at TIMESTAMP, item_no INT,"
    " account_bucket INT"
)


def page_fills_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table with one row per account and fill, including its latest fetch and item."""
    return Table(
        spark, f"{job_dir}/page_fills", _SCHEMA, _KEY, partition_by=("account_bucket",)
    )


def quarantine_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table with one row per unparseable fetch or rejected item, and its reason."""
    return Table(spark, f"{job_dir}/page_quarantine", QUARANTINE_SCHEMA)


def ingest_pages(
    pages: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert fills from history responses, keeping the latest fetch regardless of arrival order."""

    def deduplicate_items(items: DataFrame) -> DataFrame:
        latest_items = first_per_key(
            items, _KEY, F.desc("fetched_at"), F.desc("fetch_id"), "item_no"
        )
        return latest_items.hint("rebalance", "account_bucket")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        responses = materialize(parse_replies(batch_df), "replies")
        items = materialize(parse_page_items(responses), "items")
        quarantine = quarantine_table(spark, job_dir)
        fetch_id_range = responses.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        already_quarantined = quarantine.read(before=batch_id).where(
            F.col("fetch_id").between(*fetch_id_range)
        )
        quarantine.append(
            build_quarantine_rows(responses, items).join(
                already_quarantined, "fetch_id", "left_anti"
            ),
            batch_id,
        )
        bucket = F.pmod(F.hash("account_id"), F.lit(ACCOUNT_BUCKETS)).alias(
            "account_bucket"
        )
        valid_items = items.where(F.col("reason").isNull()).select(
            bucket,
            "account_id",
            "fill_id",
            *ITEM_VALUE_COLUMNS,
            "fetch_id",
            "fetched_at",
            "item_no",
        )
        page_fills_table(spark, job_dir).merge(valid_items, deduplicate_items, batch_id)

    return run_batches(pages, process_batch, job_dir, interval)
