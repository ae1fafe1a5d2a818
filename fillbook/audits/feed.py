"""Fill history audits: live feed quality, download completeness, and reconciliation of the two."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import finite_or_null
from fillbook.functions.times import to_micros, micros_between, utc_date
from fillbook.operators.history import HISTORY_STEP
from fillbook.operators.relational import lookup_join
from fillbook.sources.fills import is_buy
from fillbook.sources.pages import FETCH_COLUMNS, get_latest_replies
from fillbook.storage.scratch import materialize

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=15)
FUNDS_TOLERANCE = 0.001
NUMBER_TOLERANCE = 1e-9

# Two non-empty parts separated by a single dash, with no spaces or lowercase letters.
_VALID_SYMBOL_PATTERN = r"\A[^- a-z]+-[^- a-z]+\z"


def fill_quality(feed: DataFrame) -> DataFrame:
    """Return daily counts of delivered rows, deduplicated fills and failures per quality check."""
    price, size = (
        F.when(finite_or_null(name) > 0, F.col(name)) for name in ("price", "size")
    )
    checks = {
        "bad_symbol": F.col("symbol").isNull()
        | ~F.col("symbol").rlike(_VALID_SYMBOL_PATTERN),
        "bad_side": F.col("side").isNull() | ~F.col("side").isin("buy", "sell"),
        "bad_price": price.isNull(),
        "bad_size": size.isNull(),
        "funds_mismatch": F.abs(finite_or_null("funds") - price * size)
        > FUNDS_TOLERANCE * (price * size),
        "late": micros_between("created_at", "landed_at")
        > to_micros(LATE_ARRIVAL_THRESHOLD),
    }
    unique_fills = feed.groupBy(
        "fill_id",
        utc_date("created_at").alias("fill_date"),
        *(condition.alias(name) for name, condition in checks.items()),
    ).agg(F.count("*").alias("copies"))
    return unique_fills.groupBy("fill_date").agg(
        F.sum("copies").alias("delivered"),
        F.count("*").alias("fill_count"),
        *(F.count_if(name).alias(name) for name in checks),
    )


def page_completeness(replies: DataFrame) -> DataFrame:
    """Return the download ``status`` of each week from an account's first to last requested week.

    The status is 'not_fetched', 'unreadable', 'complete', or 'mismatch' if the page or item count
    differs from the total reported by the exchange.
    """
    week_key = ["account_id", "window_start_ms"]
    fetches = materialize(
        replies.select(
            *FETCH_COLUMNS,
            "total_items",
            "total_pages",
            "reason",
            F.size("items").alias("items"),
        ),
        "fetches",
    )
    expected_pages = F.when(F.col("total_pages") < 1, 1).otherwise(F.col("total_pages"))
    read_counts = (
        get_latest_replies(fetches)
        .groupBy(*week_key)
        .agg(
            F.min_by(expected_pages, "page").alias("expected_pages"),
            F.count("*").alias("pages_read"),
            F.min_by("total_items", "page").alias("expected_items"),
            F.sum("items").alias("items_read"),
        )
    )
    failed_id = F.when(F.col("reason").isNotNull(), F.col("fetch_id"))
    attempts = fetches.groupBy(*week_key).agg(
        F.count_distinct(failed_id).alias("failed_fetches")
    )
    step_ms = F.lit(to_micros(HISTORY_STEP) // 1000)
    expected_weeks = (
        fetches.groupBy("account_id")
        .agg(
            F.min("window_start_ms").alias("first"),
            F.max("window_start_ms").alias("last"),
        )
        .select(
            "account_id",
            F.explode(F.sequence("first", "last", step_ms)).alias(week_key[1]),
        )
    )
    is_complete = (F.col("pages_read") == F.col("expected_pages")) & (
        F.col("items_read") == F.col("expected_items")
    )
    status = (
        F.when(F.col("failed_fetches").isNull(), "not_fetched")
        .when(F.col("pages_read").isNull(), "unreadable")
        .when(is_complete, "complete")
        .otherwise("mismatch")
    )
    return (
        expected_weeks.union(attempts.select(*week_key))
        .distinct()
        .join(read_counts, week_key, "left")
        .join(attempts, week_key, "left")
        .select(
            *week_key,
            status.alias("status"),
            *read_counts.columns[2:],
            "failed_fetches",
        )
        .fillna(0, ["pages_read", "items_read", "failed_fetches"])
    )


def reconcile(fills: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Return the fills that differ between the live feed and the downloaded history.

    Only accounts present in both sources are compared. ``finding`` is 'feed_only', 'pages_only' or
    'differs', and ``differing`` lists the mismatched columns. Downloaded fills that predate the
    feed are not reported as missing. ``fills`` must be normalized and may contain duplicates.
    """
    join_keys = ["account_id", "fill_id"]
    exact_cols = ["created_at", "symbol", "is_buy"]
    numeric_cols = ["price", "size"]
    downloaded = materialize(downloaded.withColumn("is_buy", is_buy()), "downloaded")
    downloaded_accounts = downloaded.select("account_id").distinct()
    accounts = materialize(
        get_feed_start_times(fills).join(downloaded_accounts, "account_id"), "accounts"
    )

    def prepare_source(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(*exact_cols, *numeric_cols, "feed_start").alias(name)
        return (
            lookup_join(df, accounts, ["account_id"], "inner")
            .select(*join_keys, values)
            .distinct()
        )

    feed, pages = F.col("feed"), F.col("pages")
    differences = [
        F.when(~feed[name].eqNullSafe(pages[name]), name) for name in exact_cols
    ]
    differences += [
        F.when(_numbers_differ(feed[name], pages[name]), name) for name in numeric_cols
    ]
    differing = F.concat_ws(",", *differences)
    finding = (
        F.when(pages.isNull(), "feed_only")
        .when(
            feed.isNull(),
            F.when(pages["created_at"] >= pages["feed_start"], "pages_only"),
        )
        .when(differing != "", "differs")
    )
    return (
        prepare_source(fills, "feed")
        .join(prepare_source(downloaded, "pages"), join_keys, "full")
        .select(
            *join_keys,
            F.coalesce(feed["created_at"], pages["created_at"]).alias("created_at"),
            finding.alias("finding"),
            F.when(feed.isNotNull() & pages.isNotNull(), differing).alias("differing"),
        )
        .where(F.col("finding").isNotNull())
    )


def get_feed_start_times(fills: DataFrame) -> DataFrame:
    """Return each account's earliest fill time as ``account_id, feed_start``."""
    return fills.groupBy("account_id").agg(F.min("created_at").alias("feed_start"))


def _numbers_differ(left: Column, right: Column) -> Column:
    exceeds_tolerance = F.abs(left - right) > NUMBER_TOLERANCE * F.greatest(
        F.abs(left), F.abs(right)
    )
    return F.coalesce(exceeds_tolerance, left.isNull() != right.isNull())
