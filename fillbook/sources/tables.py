"""Schemas and batch and streaming readers for the six raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Live execution feed. Rows may be duplicated or arrive weeks late.
    "fills": (
        "fill_id BIGINT, account_id BIGINT, created_at TIMESTAMP, symbol STRING, side STRING,"
        " price DOUBLE, size DOUBLE, funds DOUBLE, fee DOUBLE, order_id BIGINT, liquidity STRING,"
        " landed_at TIMESTAMP"
    ),
    # JSON responses from the exchange, each one page of a one-week window of account history.
    "fill_pages": (
        "fetch_id BIGINT, account_id BIGINT, window_start_ms BIGINT, page INT,"
        " fetched_at TIMESTAMP, body STRING"
    ),
    # Current snapshot of wallet balances.
    "wallets": (
        "wallet_id BIGINT, account_id BIGINT, wallet_type STRING, currency STRING, balance STRING,"
        " available STRING, holds STRING"
    ),
    # Historical wallet readings. A higher reading_id supersedes a lower one.
    "wallet_polls": (
        "reading_id BIGINT, wallet_id BIGINT, account_id BIGINT, polled_at TIMESTAMP,"
        " currency STRING, balance STRING, available STRING, holds STRING"
    ),
    # JSON responses from the price service, each mapping currency to USD price.
    "price_polls": "poll_id BIGINT, fetched_at TIMESTAMP, prices STRING",
    # The owners' spreadsheets: a header, a template row, then trades.
    "sheet_rows": "account_id BIGINT, row_no BIGINT, cells ARRAY<STRING>",
}


def read_input(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the input ``name`` from Parquet, ORC or JSON Lines files.

    Fails fast on a schema mismatch so that bad files are not mistaken for missing history.
    """
    return spark.read.load(
        path, format=file_format, schema=SCHEMAS[name], mode="FAILFAST"
    )


def stream_input(
    spark: SparkSession,
    name: str,
    folder: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read files arriving in ``folder`` as a stream, oldest first."""
    reader = (
        spark.readStream.format(file_format)
        .schema(SCHEMAS[name])
        .option("mode", "FAILFAST")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
