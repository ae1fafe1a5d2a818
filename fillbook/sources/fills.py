"""Deduplicate and normalize raw fills, deriving the coin, quote and signed quantity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import finite_or_null
from fillbook.operators.timeline import Timeline, position

FILL_ORDER = ("created_at", "fill_id")

FILL_SCHEMA = (
    "fill_id BIGINT, account_id BIGINT, created_at TIMESTAMP, symbol STRING, coin STRING,"
    " quote STRING, is_buy BOOLEAN, quantity DOUBLE, price DOUBLE, size DOUBLE, funds DOUBLE,"
    " fee DOUBLE, order_id BIGINT, liquidity STRING, landed_at TIMESTAMP"
)
FILL_COLUMNS = tuple(field.split()[0] for field in FILL_SCHEMA.split(","))

# The columns required to price fills and group them into trades.
TRADING_SCHEMA = (
    "account_id BIGINT, fill_id BIGINT, created_at TIMESTAMP, coin STRING, quote STRING,"
    " is_buy BOOLEAN, quantity DOUBLE, price DOUBLE"
)
TRADING_COLUMNS = tuple(field.split()[0] for field in TRADING_SCHEMA.split(","))

_AMOUNT_COLUMNS = ("price", "size", "funds", "fee")


def is_buy() -> Column:
    """Return whether ``side`` is exactly 'buy'. Any other value, including null, is a sell."""
    return F.col("side").eqNullSafe("buy")


def split_pair(fills: DataFrame) -> DataFrame:
    """Add ``coin`` and ``quote`` from the first two segments of a symbol such as 'XRP-BTC'."""
    second_segment = F.substring_index(F.substring_index("symbol", "-", 2), "-", -1)
    quote = F.when(F.col("symbol").contains("-"), second_segment)
    return fills.withColumns(
        {"coin": F.substring_index("symbol", "-", 1), "quote": quote}
    )


def signed_quantity(fills: DataFrame) -> DataFrame:
    """Add ``quantity``, the position change: ``size`` for buys and ``-size`` for sells."""
    size = F.col("size")
    return fills.withColumn("quantity", F.when(F.col("is_buy"), size).otherwise(-size))


def normalize_fills(raw_fills: DataFrame) -> DataFrame:
    """Normalize feed or downloaded rows without deduplicating them.

    Drops rows without a symbol and replaces non-finite amounts with null.
    """
    amounts = {
        name: finite_or_null(name)
        for name in _AMOUNT_COLUMNS
        if name in raw_fills.columns
    }
    valid_fills = raw_fills.where(F.col("symbol").isNotNull()).withColumns(
        {**amounts, "is_buy": is_buy()}
    )
    return valid_fills.transform(split_pair).transform(signed_quantity)


def to_feed_format(fills: DataFrame) -> DataFrame:
    """Restore the ``side`` column so stored fills can be reprocessed as feed rows."""
    return fills.withColumn("side", F.when(F.col("is_buy"), "buy").otherwise("sell"))


def clean_fills(feed: DataFrame) -> DataFrame:
    """Deduplicate and normalize the feed, returning one row per execution.

    Rows with the same ``fill_id`` are exact duplicates, so the extra key columns do not affect
    the result. They enable predicate pushdown on those columns and keep deduplication a hash
    aggregate with partial aggregation before the shuffle.
    """
    deduplicated = feed.dropDuplicates(
        ["fill_id", "account_id", "created_at", "symbol", "side"]
    )
    return normalize_fills(deduplicated).select(*FILL_COLUMNS)


def get_fills_without_symbol(feed: DataFrame) -> DataFrame:
    """Return the distinct executions that :func:`clean_fills` drops for having a null symbol."""
    return feed.where(F.col("symbol").isNull()).distinct()


def fill_timeline(
    fills: DataFrame, *extra_columns: str, measure_on: DataFrame | None = None
) -> Timeline:
    """Build a per-account timeline of fills with the trading columns and any ``extra_columns``.

    ``fills`` must be normalized. Rows are deduplicated by ``fill_id``.
    """
    rows = fills.select(*dict.fromkeys((*TRADING_COLUMNS, *extra_columns)))
    return Timeline.of(
        rows, ["account_id"], FILL_ORDER, measure_on=measure_on, copy_id="fill_id"
    )


def number_fills(fills: DataFrame, measure_on: DataFrame | None = None) -> DataFrame:
    """Deduplicate fills and add ``seq``, a 1-based row number per account in time order."""
    return (
        fill_timeline(fills, *fills.columns, measure_on=measure_on)
        .scan(seq=position())
        .rows
    )


def merge_fill_batches(
    existing: DataFrame, feed: DataFrame, downloaded: DataFrame
) -> DataFrame:
    """Merge feed and downloaded fills into ``existing``, keeping one row per execution.

    ``origin`` is 'feed', 'pages' or 'both'. Columns are matched by name. Existing rows take
    precedence, followed by feed rows. Rows without a symbol are dropped.
    """
    combined = to_feed_format(existing).withColumn("priority", F.lit(0))
    for priority, (name, batch) in enumerate(
        {"feed": feed, "pages": downloaded}.items(), 1
    ):
        tagged = batch.withColumns({"origin": F.lit(name), "priority": F.lit(priority)})
        combined = combined.unionByName(tagged, allowMissingColumns=True)
    key_columns = ["account_id", "fill_id"]
    values = F.struct(*(name for name in feed.columns if name not in key_columns))
    origin = F.when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
        "both"
    )
    deduplicated = (
        combined.where(F.col("symbol").isNotNull())
        .groupBy(*key_columns)
        .agg(F.min_by(values, "priority").alias("values"), origin.alias("origin"))
    )
    return normalize_fills(
        deduplicated.select(*key_columns, "values.*", "origin")
    ).select(*FILL_COLUMNS, "origin")
