"""Trade audits: sheet reconciliation, restatement detection and dust threshold sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.audits.feed import get_feed_start_times
from fillbook.functions.numbers import total
from fillbook.functions.times import timestamp_literal
from fillbook.operators.positions import POSITION_KEY, compute_balance_offsets
from fillbook.operators.relational import lookup_join
from fillbook.operators.timeline import Timeline, following, previous
from fillbook.operators.trades import closed_trades, leaves_dust
from fillbook.sources.fills import clean_fills
from fillbook.storage.scratch import materialize

# Changes of one cent or less are too small to report to the account owner.
RESTATEMENT_TOLERANCE_USD = 0.01


def audit_sheets(
    sheet_trades: DataFrame, trades: DataFrame, fills: DataFrame
) -> DataFrame:
    """Compare closed trades in the sheet with those rebuilt from fills, per account and coin.

    Only the overlapping period is compared: the account's first fill to the sheet's last close.
    """
    last_closes = sheet_trades.groupBy("account_id").agg(
        F.max("close_time").alias("last_close")
    )
    periods = materialize(
        get_feed_start_times(fills).join(last_closes, "account_id"), "periods"
    )
    columns = [*POSITION_KEY, "close_time", "pnl"]
    in_sheet = F.col("in_sheet")
    valid_sheet_trades = sheet_trades.where(F.col("coin").isNotNull())
    combined_trades = valid_sheet_trades.select(
        *columns, F.lit(True).alias("in_sheet")
    ).union(closed_trades(trades).select(*columns, F.lit(False)))
    return (
        lookup_join(combined_trades, periods, ["account_id"], "inner")
        .where(F.col("close_time").between(F.col("feed_start"), F.col("last_close")))
        .groupBy(*POSITION_KEY)
        .agg(
            F.count_if(in_sheet).alias("sheet_trades"),
            F.count_if(~in_sheet).alias("rebuilt_trades"),
            F.count_if(in_sheet & F.col("pnl").isNull()).alias("unreadable_pnl"),
            total("pnl", in_sheet).alias("sheet_pnl"),
            total("pnl", ~in_sheet).alias("rebuilt_pnl"),
        )
        .withColumn("pnl_gap", F.col("sheet_pnl") - F.col("rebuilt_pnl"))
    )


def get_snapshot_as_of(
    feed: DataFrame, balances: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return feed rows landed before ``as_of``, and balances with later arrivals rolled back."""
    has_landed = F.col("landed_at") < timestamp_literal(as_of)
    offsets = compute_balance_offsets(clean_fills(feed.where(~has_landed)), balances)
    return feed.where(has_landed), offsets.select(
        *POSITION_KEY, F.col("unexplained").alias("balance")
    )


def find_restatements(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Return trades previously ``reported`` as closed that differ in the ``current`` ledger.

    ``restatement`` is 'removed', 'reopened', 'moved' (the close time changed) or 'revalued'.
    """
    join_keys = ["account_id", "open_fill_id"]
    fields = ["close_time", "pnl", "investment"]
    old = closed_trades(reported).select(
        *join_keys, "coin", F.struct(*fields).alias("old")
    )
    new = current.withColumn("pnl", F.col("net_cash")).select(
        *join_keys, F.struct(*fields).alias("new")
    )
    still_closed = F.col("new.close_time").isNotNull()

    def has_changed(field: str) -> Column:
        return (
            F.abs(F.col("new")[field] - F.col("old")[field]) > RESTATEMENT_TOLERANCE_USD
        )

    restatement = (
        F.when(F.col("new").isNull(), "removed")
        .when(~still_closed, "reopened")
        .when(F.col("new.close_time") != F.col("old.close_time"), "moved")
        .when(has_changed("pnl") | has_changed("investment"), "revalued")
    )
    comparison_cols = [
        column
        for field in fields
        for column in (
            F.col("old")[field].alias(f"old_{field}"),
            F.when(still_closed, F.col("new")[field]).alias(f"new_{field}"),
        )
    ]
    return (
        lookup_join(old, new, join_keys)
        .select(*join_keys, "coin", restatement.alias("restatement"), *comparison_cols)
        .where(F.col("restatement").isNotNull())
    )


def dust_threshold_sweep(
    anchored_timeline: Timeline, thresholds_cents: Sequence[int]
) -> DataFrame:
    """Return trade counts and realized PnL per candidate dust threshold and coin.

    Fills are sorted once for all thresholds, and no trades need to be built: a fill opens a trade
    if the previous fill closed one, and its cash is realized if it or any later fill closes one.
    """
    scan_exprs, outcomes = {}, []
    for cents in thresholds_cents:
        is_closing = leaves_dust(cents / 100)
        scan_exprs[f"after_close_{cents}"] = previous(is_closing)
        scan_exprs[f"before_close_{cents}"] = following(F.when(is_closing, True))
        outcomes.append(
            F.struct(
                F.lit(cents).alias("threshold_cents"),
                F.coalesce(f"after_close_{cents}", F.lit(True)).alias("opens"),
                is_closing.alias("closes"),
                (is_closing | F.col(f"before_close_{cents}").isNotNull()).alias(
                    "is_realized"
                ),
            )
        )
    return (
        anchored_timeline.scan("coin", **scan_exprs)
        .rows.select("coin", "cash_usd", F.inline(F.array(*outcomes)))
        .groupBy("threshold_cents", "coin")
        .agg(
            F.count_if("opens").alias("trade_count"),
            F.count_if("closes").alias("closed_trades"),
            F.count_if(F.col("opens") & F.col("closes")).alias("single_fill_trades"),
            total("cash_usd", F.col("is_realized")).alias("realized_pnl"),
        )
    )
