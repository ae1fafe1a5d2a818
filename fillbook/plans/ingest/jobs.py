"""Ingestion jobs for the feed, downloaded history, wallets and prices."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.plans.ingest.screening import validate_page_fills
from fillbook.plans.inputs import Inputs, Outputs
from fillbook.sources import fills, pages, prices, wallets
from fillbook.storage.fill_table import FillTable
from fillbook.storage.scratch import materialize

log = logging.getLogger(__name__)


def load_fills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate, sequence and store the feed, with each fill's coin, quote and quantity.

    Writes ``fills``, and ``fills_set_aside`` for executions without a symbol.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    outputs.publish("fills_set_aside", fills.get_fills_without_symbol(inputs.feed))
    numbered_fills = fills.number_fills(inputs.delivered, measure_on=inputs.feed)
    columns = ["fill_id", "account_id", "seq", *fills.FILL_COLUMNS[2:]]
    return _publish_fills(outputs, "fills", numbered_fills.select(columns))


def ingest_fill_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store downloaded history as typed fills in time order, and quarantine malformed records.

    Writes ``page_fills`` and ``page_quarantine``.
    """
    outputs = Outputs(spark, out_dir)
    page_fills = validate_page_fills(Inputs(spark, data_dir), outputs)
    return _publish_fills(outputs, "page_fills", page_fills)


def merge_pages_into_fills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the feed with downloaded history, deduplicating executions.

    Merges into ``merged_fills`` and logs how many downloaded fills were new. The next rebuild or
    refresh of the ledger in the same ``out_dir`` includes them.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    page_fills = materialize(
        pages.extract_downloaded_fills(inputs.table("fill_pages")), "downloaded"
    )
    table = outputs.merged_fills
    key_cols = ["account_id", *fills.FILL_ORDER]
    existing_fills = table.read()
    sources = (inputs.feed, page_fills, table.downloaded())
    merged_fills = fills.number_fills(
        fills.merge_fill_batches(existing_fills, inputs.feed, page_fills),
        measure_on=reduce(DataFrame.union, (df.select(key_cols) for df in sources)),
    )
    stored_fills = table.replace(merged_fills)
    backfilled = stored_fills.where(F.col("origin") == "pages")
    new_fills = backfilled.join(existing_fills, ["account_id", "fill_id"], "left_anti")
    log.info("Backfill added %d fills", new_fills.count())
    return stored_fills.select(
        "account_id",
        "fill_id",
        "seq",
        "created_at",
        "symbol",
        "is_buy",
        "price",
        "size",
        "funds",
        "landed_at",
        "origin",
    )


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's current holdings by currency."""
    return wallets.total_balances(Inputs(spark, data_dir).table("wallets"))


def wallet_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the wallet polls as one version per balance change. Writes ``wallet_history``."""
    balance_history = wallets.build_balance_history(
        Inputs(spark, data_dir).table("wallet_polls")
    )
    return Outputs(spark, out_dir).publish("wallet_history", balance_history)


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current USD price of every coin in the latest parseable price response."""
    return Inputs(spark, data_dir).marks


def mark_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every coin's price history. Writes ``mark_history`` and ``price_quarantine``."""
    polls = Inputs(spark, data_dir).table("price_polls")
    outputs = Outputs(spark, out_dir)
    outputs.publish("price_quarantine", prices.get_unreadable_polls(polls))
    return outputs.publish("mark_history", prices.mark_history(polls)).drop("mark_no")


def _publish_fills(outputs: Outputs, table_name: str, df: DataFrame) -> DataFrame:
    return FillTable(outputs.spark, outputs.path(table_name), df.schema).replace(df)
