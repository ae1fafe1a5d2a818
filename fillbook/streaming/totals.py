"""Incremental aggregates over the feed: net positions per account and hourly candles per pair.

Fills can arrive up to a month late and may be duplicated, so these aggregates can't use a
watermark. Instead, each batch is deduplicated against a table of stored fill IDs, converted to
partial aggregates, and merged into the existing rows with matching keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.functions.numbers import total
from fillbook.functions.times import utc_hour
from fillbook.operators.positions import POSITION_KEY
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sources.fills import FILL_ORDER, normalize_fills
from fillbook.storage.fill_table import FillTable
from fillbook.storage.table import Table
from fillbook.streaming.batches import run_batches

_POSITION_SCHEMA = (
    "account_id BIGINT, coin STRING, fill_count BIGINT, net_quantity DOUBLE, stable_cash DOUBLE,"
    " last_fill_id BIGINT, last_fill_at TIMESTAMP"
)

_CANDLE_KEY = ("coin", "quote", "hour_start")
_FILL_ORDER_TYPE = "STRUCT<created_at: TIMESTAMP, fill_id: BIGINT>"
_CANDLE_SCHEMA = (
    "coin STRING, quote STRING, hour_start TIMESTAMP, open_price DOUBLE, high_price DOUBLE,"
    " low_price DOUBLE, close_price DOUBLE, mean_price DOUBLE, volume DOUBLE, fill_count BIGINT,"
    f" first_fill {_FILL_ORDER_TYPE}, last_fill {_FILL_ORDER_TYPE}"
)


def position_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table of net quantity, stablecoin cash and latest fill per account and coin."""
    return Table(spark, f"{job_dir}/positions", _POSITION_SCHEMA, POSITION_KEY)


def candle_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table with one OHLCV candle per pair and hour.

    Each candle stores its first and last fill so that late fills can update its open and close.
    """
    return Table(spark, f"{job_dir}/candles", _CANDLE_SCHEMA, _CANDLE_KEY)


def deduplicate_across_batches(
    fills: DataFrame, job_dir: str, batch_id: int
) -> DataFrame:
    """Return the distinct fills not seen in earlier batches, and record them under ``job_dir``."""
    dedup_table = FillTable(fills.sparkSession, f"{job_dir}/fills", fills.schema)
    return dedup_table.add_unseen(fills, batch_id)


def track_positions(
    feed: DataFrame,
    job_dir: str,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the net traded quantity and stablecoin cash per account and coin."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cash = F.when(rules.is_stable(), -F.col("quantity") * F.col("price"))
        columns = [
            *POSITION_KEY,
            *FILL_ORDER,
            "landed_at",
            "quantity",
            cash.alias("cash"),
        ]
        fills = normalize_fills(batch_df).select(columns)
        partial_aggregates = deduplicate_across_batches(
            fills, job_dir, batch_id
        ).select(
            *POSITION_KEY,
            F.lit(1).alias("fill_count"),
            F.col("quantity").alias("net_quantity"),
            F.col("cash").alias("stable_cash"),
            F.col("fill_id").alias("last_fill_id"),
            F.col("created_at").alias("last_fill_at"),
        )
        position_table(batch_df.sparkSession, job_dir).merge(
            partial_aggregates, _combine_positions, batch_id
        )

    return run_batches(feed, process_batch, job_dir, interval)


def track_candles(
    feed: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly OHLCV candles per pair from the fills of all accounts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = (
            F.col("quote").isNotNull() & (F.col("price") > 0) & (F.col("size") > 0)
        )
        columns = ["coin", "quote", *FILL_ORDER, "landed_at", "price", "size"]
        fills = normalize_fills(batch_df).where(is_valid).select(columns)
        price_columns = (
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "mean_price",
        )
        partial_aggregates = deduplicate_across_batches(
            fills, job_dir, batch_id
        ).select(
            "coin",
            "quote",
            utc_hour("created_at").alias("hour_start"),
            *(F.col("price").alias(name) for name in price_columns),
            F.col("size").alias("volume"),
            F.lit(1).alias("fill_count"),
            *(
                F.struct(*FILL_ORDER).alias(name)
                for name in ("first_fill", "last_fill")
            ),
        )
        candle_table(batch_df.sparkSession, job_dir).merge(
            partial_aggregates, _combine_candles, batch_id
        )

    return run_batches(feed, process_batch, job_dir, interval)


def _combine_positions(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*POSITION_KEY).agg(
        F.sum("fill_count").alias("fill_count"),
        total("net_quantity").alias("net_quantity"),
        total("stable_cash").alias("stable_cash"),
        F.max_by("last_fill_id", F.struct("last_fill_at", "last_fill_id")).alias(
            "last_fill_id"
        ),
        F.max("last_fill_at").alias("last_fill_at"),
    )


def _combine_candles(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_CANDLE_KEY).agg(
        F.min_by("open_price", "first_fill").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "last_fill").alias("close_price"),
        (F.sum(F.col("mean_price") * F.col("volume")) / F.sum("volume")).alias(
            "mean_price"
        ),
        F.sum("volume").alias("volume"),
        F.sum("fill_count").alias("fill_count"),
        F.min("first_fill").alias("first_fill"),
        F.max("last_fill").alias("last_fill"),
    )
