"""Parse fill history from paginated JSON responses (one week per request, newest fill first)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import parse_number
from fillbook.functions.replies import (
    STRICT_JSON_OPTIONS,
    parse_json_object,
    prevent_filter_pushdown,
)
from fillbook.operators.relational import first_per_key
from fillbook.operators.timeline import Timeline, position

# The fields read from the exchange's response. Items are initially kept as strings so that one
# malformed item doesn't invalidate the whole page.
REPLY_TYPE = "struct<totalNum: bigint, totalPage: bigint, items: array<string>>"
ITEM_TYPE = (
    "struct<tradeId: bigint, createdAt: bigint, symbol: string, side: string,"
    " price: string, size: string, funds: string>"
)

PAGE_KEY = ("account_id", "window_start_ms", "page")
FETCH_COLUMNS = ("fetch_id", *PAGE_KEY, "fetched_at")
ITEM_VALUE_COLUMNS = ("created_at", "symbol", "side", "price", "size", "funds")

QUARANTINE_SCHEMA = (
    "fetch_id BIGINT, account_id BIGINT, window_start_ms BIGINT, page INT, fetched_at TIMESTAMP,"
    " item_no INT, reason STRING, content STRING"
)

# Pages list the newest fill first, so break timestamp ties by descending page and item number.
_ITEM_ORDER = ("created_at", "window_start_ms", "page_rank", "item_rank")

# The largest epoch millisecond value that fits in a timestamp.
_MAX_EPOCH_MS = (2**63 - 1) // 1000


def parse_replies(pages: DataFrame) -> DataFrame:
    """Parse each response into its pagination totals and ``items``.

    Invalid responses get a rejection ``reason`` and keep their raw body in ``content``.
    """
    response = F.col("reply")
    reason = (
        F.when(F.col("body").isNull(), "no reply")
        .when(response.isNull(), "not one JSON object")
        .when(response["items"].isNull(), "no items array")
    )
    return pages.withColumn(
        "reply", prevent_filter_pushdown(parse_json_object(F.col("body"), REPLY_TYPE))
    ).select(
        *FETCH_COLUMNS,
        response["totalNum"].alias("total_items"),
        response["totalPage"].alias("total_pages"),
        response["items"].alias("items"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("content"),
    )


def get_latest_replies(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each page."""
    valid_responses = responses.where(F.col("reason").isNull())
    return first_per_key(
        valid_responses, PAGE_KEY, F.desc("fetched_at"), F.desc("fetch_id")
    )


def parse_page_items(responses: DataFrame) -> DataFrame:
    """Explode items into typed rows, setting ``reason`` if the ID or timestamp is invalid."""
    item = F.col("item")
    has_valid_timestamp = item["createdAt"].between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)
    reason = (
        F.when(item["tradeId"].isNull(), "tradeId is not an integer")
        .when(item["createdAt"].isNull(), "createdAt is not an integer")
        .when(~has_valid_timestamp, "createdAt is out of range")
    )
    return (
        responses.select(*FETCH_COLUMNS, F.posexplode("items").alias("item_no", "text"))
        .withColumn(
            "item",
            prevent_filter_pushdown(
                F.from_json("text", ITEM_TYPE, STRICT_JSON_OPTIONS)
            ),
        )
        .select(
            *FETCH_COLUMNS,
            "item_no",
            item["tradeId"].alias("fill_id"),
            F.when(has_valid_timestamp, F.timestamp_millis(item["createdAt"])).alias(
                "created_at"
            ),
            *(item[name].alias(name) for name in ("symbol", "side")),
            *(
                parse_number(item[name]).alias(name)
                for name in ("price", "size", "funds")
            ),
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("text")).alias("content"),
        )
    )


def build_quarantine_rows(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Return rejected responses (null ``item_no``) and items with their reason and raw content."""
    combined = items.select(*FETCH_COLUMNS, "item_no", "reason", "content").unionByName(
        responses.select(*FETCH_COLUMNS, "reason", "content"), allowMissingColumns=True
    )
    return combined.where(F.col("reason").isNotNull()).distinct()


def sequence_fills(items: DataFrame) -> DataFrame:
    """Deduplicate materialized ``items`` and number them per account in ``seq``, oldest first."""
    valid_items = _select_valid_items(items)
    timeline = Timeline.of(
        _deduplicate_items(valid_items),
        ["account_id"],
        _ITEM_ORDER,
        measure_on=valid_items,
    )
    return timeline.scan(seq=position()).rows.select(
        "account_id", "fill_id", "seq", *ITEM_VALUE_COLUMNS
    )


def extract_downloaded_fills(pages: DataFrame) -> DataFrame:
    """Return deduplicated, unordered fills from the latest valid response for each page."""
    items = parse_page_items(get_latest_replies(parse_replies(pages)))
    return _deduplicate_items(_select_valid_items(items)).select(
        "account_id", "fill_id", *ITEM_VALUE_COLUMNS
    )


def _select_valid_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("reason").isNull()).select(
        "account_id",
        "fill_id",
        *ITEM_VALUE_COLUMNS,
        "window_start_ms",
        (-F.col("page").cast("long")).alias("page_rank"),
        (-F.col("item_no")).alias("item_rank"),
    )


def _deduplicate_items(valid_items: DataFrame) -> DataFrame:
    """Deduplicate items repeated across pages, keeping the first by ``_ITEM_ORDER``."""
    return first_per_key(valid_items, ["account_id", "fill_id"], *_ITEM_ORDER)
