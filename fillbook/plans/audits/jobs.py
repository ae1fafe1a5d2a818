"""Audit jobs for the feed, downloads, prices, holdings and ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fillbook.audits import feed, holdings, prices, sheets, trades
from fillbook.ledger import build_trades
from fillbook.operators.positions import anchor_positions, interleave_polls
from fillbook.plans.inputs import Inputs
from fillbook.sources.fills import normalize_fills
from fillbook.sources.pages import extract_downloaded_fills, parse_replies
from fillbook.sources.prices import mark_history
from fillbook.sources.sheets import sheet_trades
from fillbook.sources.wallets import polled_balances


def fill_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of the feed's data quality issues that distort the ledger."""
    return feed.fill_quality(Inputs(spark, data_dir).feed)


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each week of downloaded history needs to be refetched."""
    return feed.page_completeness(
        parse_replies(Inputs(spark, data_dir).table("fill_pages"))
    )


def reconcile_feed_with_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fills that are missing or mismatched between the feed and downloaded history."""
    inputs = Inputs(spark, data_dir)
    return feed.reconcile(
        inputs.delivered, extract_downloaded_fills(inputs.table("fill_pages"))
    )


def off_market_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fills whose USD price is more than twice or less than half the market price."""
    inputs = Inputs(spark, data_dir)
    return prices.off_market_fills(inputs.priced_fills().rows, inputs.past_marks)


def cross_rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage, time gap and accuracy of rates derived from accounts' own fills."""
    inputs = Inputs(spark, data_dir)
    return prices.cross_rate_quality(inputs.priced_fills().rows, inputs.past_marks)


def open_coin_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coins with open trades and whether the price service has a mark for each."""
    inputs = Inputs(spark, data_dir)
    price_history = mark_history(inputs.table("price_polls"))
    return prices.open_coin_marks(inputs.trades(), inputs.marks, price_history)


def infer_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer when deposits and withdrawals occurred from balance changes not explained by fills."""
    inputs = Inputs(spark, data_dir)
    events = interleave_polls(
        inputs.delivered, polled_balances(inputs.table("wallet_polls"))
    )
    return holdings.infer_transfers(events, inputs.quotes)


def short_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which a holding was negative."""
    inputs = Inputs(spark, data_dir)
    return holdings.short_spells(anchor_positions(inputs.timeline(), inputs.balances))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spreadsheet amounts and timestamps that fail to parse on import."""
    return sheets.unreadable_cells(Inputs(spark, data_dir).table("sheet_rows"))


def audit_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the closed trades in the owners' spreadsheets with trades rebuilt from fills."""
    inputs = Inputs(spark, data_dir)
    imported_trades = sheet_trades(inputs.table("sheet_rows"))
    return trades.audit_sheets(imported_trades, inputs.trades(), inputs.delivered)


def restated_trades(
    spark: SparkSession, data_dir: str, *, reported_at: datetime
) -> DataFrame:
    """List the trades closed as of ``reported_at`` that were changed by fills arriving later."""
    inputs = Inputs(spark, data_dir)
    snapshot_fills, balances = trades.get_snapshot_as_of(
        inputs.feed, inputs.balances, reported_at
    )
    reported_trades = build_trades(normalize_fills(snapshot_fills), balances)
    return trades.find_restatements(reported_trades, inputs.trades())


def dust_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds_cents: Sequence[int] = (1, 10, 100, 1000),
) -> DataFrame:
    """Measure the ledger's sensitivity to the dust threshold across several values."""
    return trades.dust_threshold_sweep(
        Inputs(spark, data_dir).reported_fills(), thresholds_cents
    )
