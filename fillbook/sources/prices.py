"""Parse price service responses into current and historical mark prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import parse_number
from fillbook.functions.replies import parse_json_object
from fillbook.operators.relational import first_per_key
from fillbook.operators.timeline import Timeline, following, position


def _parse_prices() -> Column:
    return parse_json_object(F.col("prices"), "map<string,string>")


def _explode_prices(polls: DataFrame) -> DataFrame:
    """Explode each parseable poll into one row per price entry, preserving duplicate keys."""
    entries = polls.select(
        "poll_id",
        "fetched_at",
        F.posexplode(_parse_prices()).alias("entry_no", "coin", "text"),
    )
    return entries.withColumn("mark_usd", parse_number(F.col("text"))).drop("text")


def get_unreadable_polls(polls: DataFrame) -> DataFrame:
    """Return distinct polls with a missing or malformed response, each with a ``reason``."""
    reason = F.when(F.col("prices").isNull(), "no reply").otherwise(
        "not one JSON object"
    )
    return polls.where(_parse_prices().isNull()).distinct().withColumn("reason", reason)


def get_latest_readable_poll(polls: DataFrame) -> DataFrame:
    """Return the latest parseable poll, or an empty DataFrame if there is none."""
    valid_polls = polls.where(_parse_prices().isNotNull())
    return valid_polls.orderBy(F.desc("fetched_at"), F.desc("poll_id")).limit(1)


def get_current_marks(polls: DataFrame) -> DataFrame:
    """Return ``coin, mark_usd, fetched_at`` from the latest parseable poll.

    Missing prices do not fall back to older polls, so the result is bounded by a single response.
    """
    entries = _explode_prices(get_latest_readable_poll(polls))
    return first_per_key(entries, ["coin"], F.desc("entry_no")).select(
        "coin", "mark_usd", "fetched_at"
    )


def mark_history(polls: DataFrame) -> DataFrame:
    """Return positive mark prices with their validity intervals, numbered per coin in ``mark_no``.

    A coin's intervals run from ``marked_at`` to ``valid_to`` without gaps; the last is open-ended.
    Timestamp ties are resolved by the highest ``poll_id`` with a positive price.
    """
    entries = _explode_prices(polls.distinct()).withColumnRenamed(
        "fetched_at", "marked_at"
    )
    order_by = ["marked_at", "poll_id", "entry_no"]
    return (
        Timeline.of(entries, ["coin"], order_by, longest=polls.count())
        .scan(next_poll=following("poll_id"))
        .where(
            ~F.col("poll_id").eqNullSafe(F.col("next_poll")) & (F.col("mark_usd") > 0)
        )
        .scan(valid_to=following("marked_at"))
        .where(~F.col("marked_at").eqNullSafe(F.col("valid_to")))
        .scan(mark_no=position())
        .rows.select("coin", "marked_at", "valid_to", "mark_usd", "mark_no")
    )
