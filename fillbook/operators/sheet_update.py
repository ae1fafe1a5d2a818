"""Update account sheets by retaining closed rows and replacing open rows with new trades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.cells import COLUMN_HEADERS
from fillbook.operators.currencies import get_quote_currencies
from fillbook.operators.history import history_start
from fillbook.operators.positions import POSITION_KEY
from fillbook.operators.relational import broadcast_if_small, lookup_join
from fillbook.operators.timeline import Timeline, position
from fillbook.operators.trades import aggregate_trades, is_open, price_and_anchor
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sources import sheets
from fillbook.sources.fills import TRADING_COLUMNS, fill_timeline
from fillbook.storage.scratch import materialize


def sheet_fingerprints(sheet_rows: DataFrame) -> DataFrame:
    """Compute a per-account ``fingerprint`` that detects changes to any cell of the sheet."""
    row_hash = F.xxhash64("row_no", F.to_json("cells"))
    return sheet_rows.groupBy("account_id").agg(
        F.bit_xor(row_hash).alias("fingerprint")
    )


def merge_changed_sheets(
    previous_rows: DataFrame, input_rows: DataFrame, changed_accounts: DataFrame
) -> DataFrame:
    """Use ``input_rows`` for changed accounts and the previously written rows for all others."""
    unchanged_rows = lookup_join(
        previous_rows, changed_accounts, ["account_id"], "left_anti"
    )
    return unchanged_rows.unionByName(
        lookup_join(input_rows, changed_accounts, ["account_id"], "left_semi")
    )


def resume_points(sheet_rows: DataFrame) -> DataFrame:
    """Return the timestamp from which each valid sheet's next update must read fills.

    ``resume_at`` is the earlier of the oldest open trade's open time and the latest close time, or
    null if the sheet has neither.
    """
    bounds = (
        sheets.sheet_trades(sheet_rows)
        .groupBy("account_id")
        .agg(
            F.count_if(is_open()).alias("open_rows"),
            F.count_if(~is_open()).alias("closed_rows"),
            F.min(F.when(is_open(), F.col("open_time"))).alias("first_open"),
            F.max("close_time").alias("last_close"),
        )
    )
    return (
        sheets.parse_sheet_layouts(sheet_rows)
        .select("account_id")
        .join(bounds, "account_id", "left")
        .fillna(0, ["open_rows", "closed_rows"])
        .withColumn("resume_at", F.least("first_open", "last_close"))
    )


def get_sheet_start_times(
    sheet_rows: DataFrame, executions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a materialized table of ``account_id, start_at, last_close`` for each valid sheet.

    A sheet without trades starts at the beginning of its account's history. ``executions`` is
    searched only for those accounts and does not need to be deduplicated.
    """
    resume_df = materialize(resume_points(sheet_rows), "resume")
    empty_sheets = broadcast_if_small(
        resume_df.where(F.col("resume_at").isNull()).select("account_id")
    )
    history = history_start(
        lookup_join(executions, empty_sheets, ["account_id"], "left_semi"), as_of
    )
    start_times = resume_df.join(history, "account_id", "left").select(
        "account_id",
        F.coalesce("resume_at", "start_at").alias("start_at"),
        "last_close",
    )
    return materialize(start_times, "starts")


def get_min_start_time(start_times: DataFrame) -> Column:
    """Return the earliest ``start_at`` as a literal, so predicate pushdown can skip older fills."""
    min_micros = start_times.agg(F.min(F.unix_micros("start_at"))).first()[0]
    return F.timestamp_micros(F.lit(min_micros).cast("long"))


def build_new_trades(
    recent_fills: DataFrame,
    fills: DataFrame,
    start_times: DataFrame,
    balances: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build trades from ``recent_fills`` that are open or closed after the sheet's last close.

    From the remaining ``fills``, only the rates of each account's intermediate currencies are
    included in the sort. Without them, a buy just after the start time would miss the rate from
    just before it.
    """
    accounts = broadcast_if_small(start_times.select("account_id"))
    quotes = get_quote_currencies(fills).join(accounts, "account_id", "left_semi")
    quotes = materialize(quotes, "quotes")
    balances = materialize(balances, "balances")
    intermediate_currencies = broadcast_if_small(quotes.where(~rules.is_stable("coin")))
    rates = lookup_join(
        fills.where(rules.gives_rate()),
        intermediate_currencies,
        POSITION_KEY,
        "left_semi",
    )
    df = recent_fills.select(*TRADING_COLUMNS).union(rates.select(*TRADING_COLUMNS))
    anchored = price_and_anchor(
        fill_timeline(df, measure_on=fills), balances, quotes, rules
    )
    already_listed = F.coalesce(
        F.col("close_time") <= F.col("last_close"), F.lit(False)
    )
    trades = lookup_join(
        aggregate_trades(anchored, rules), start_times, ["account_id"], "inner"
    )
    return trades.where(~already_listed).drop("start_at", "last_close")


def merge_sheet_rows(sheet_rows: DataFrame, new_trades: DataFrame) -> DataFrame:
    """Return the updated sheets as typed rows: new trades newest first, then existing closed rows.

    Retained rows include their original ``cells`` and ``old_row_no``.
    """
    recency = F.struct(
        is_open().alias("is_open"), "close_time", "open_time", "coin", "open_fill_id"
    )
    new_rows = new_trades.select(
        "account_id", *COLUMN_HEADERS, recency.alias("recency")
    )
    closed_rows = (
        sheets.sheet_trades(sheet_rows)
        .where(~is_open())
        .select(
            "account_id", *COLUMN_HEADERS, "cells", F.col("row_no").alias("old_row_no")
        )
    )
    merged_rows = new_rows.unionByName(
        closed_rows, allowMissingColumns=True
    ).withColumns(
        {"is_fresh": F.col("old_row_no").isNull(), "height": -F.col("old_row_no")}
    )
    return (
        Timeline.of(merged_rows, ["account_id"], ["is_fresh", "recency", "height"])
        .scan(from_top=position(from_end=True))
        .rows.withColumn("row_no", F.col("from_top") + sheets.TEMPLATE_ROW)
        .drop("recency", "height", "from_top")
    )


def render_sheets(sheet_rows: DataFrame, merged_rows: DataFrame) -> DataFrame:
    """Render all sheets as text cells after the update.

    Headers, template rows and all rows of invalid sheets pass through unchanged.
    """
    valid_sheets = sheets.parse_sheet_layouts(sheet_rows).select(
        "account_id", F.lit(True).alias("is_valid")
    )
    unchanged_rows = lookup_join(sheet_rows, valid_sheets, ["account_id"]).where(
        F.col("is_valid").isNull() | (F.col("row_no") < sheets.FIRST_TRADE_ROW)
    )
    cells = F.when(F.col("is_fresh"), sheets.render_new_cells()).otherwise(
        sheets.render_moved_cells()
    )
    trade_rows = lookup_join(
        merged_rows, sheets.parse_sheet_templates(sheet_rows), ["account_id"], "inner"
    )
    return unchanged_rows.drop("is_valid").unionByName(
        trade_rows.select("account_id", "row_no", cells.alias("cells"))
    )
