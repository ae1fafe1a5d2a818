"""Jobs that build round-trip trades from fills, balances and marks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.functions.times import timestamp_literal
from fillbook.operators import currencies, history, positions, pricing
from fillbook.operators.timeline import Timeline
from fillbook.operators.trades import (
    TRADE_KEY,
    TRADE_COLUMNS,
    counted,
    aggregate_trades,
    max_metric,
    mark_to_market,
    number_trades,
    number_oldest_first,
    open_trades,
    price_and_anchor,
    with_running_trade_state,
)
from fillbook.plans.ingest.screening import validate_page_fills
from fillbook.plans.inputs import Inputs, Outputs
from fillbook.sources.fills import (
    TRADING_COLUMNS,
    to_feed_format,
    normalize_fills,
    fill_timeline,
)
from fillbook.sources.wallets import polled_balances
from fillbook.storage.scratch import materialize


def rebuild_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every account's trades with their PnL and invested capital.

    Writes ``trades``. If ``out_dir`` is given, also creates or rebuilds the ``ledger`` there,
    including the fills it already stores.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    if out_dir is None:
        return outputs.publish("trades", inputs.valued_trades().select(*TRADE_COLUMNS))
    outputs.ledger.rebuild(
        _with_backfills(inputs.feed, outputs), inputs.balances, inputs.marks
    )
    return outputs.publish("trades", outputs.ledger.read())


def refresh_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored ledger, recomputing only what has changed.

    Updates ``ledger``. The feed only needs the fills that have landed since the last run; fills
    that are already stored are deduplicated.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    outputs.ledger.refresh(
        _with_backfills(inputs.feed, outputs), inputs.balances, inputs.marks
    )
    return outputs.ledger.since_last_refresh()


def backfill_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Backfill the stored ledger with downloaded history and recompute the affected trades.

    Loads fills from ``since`` (inclusive) to ``until`` (exclusive), or all by default. Updates
    ``ledger`` and writes ``page_quarantine``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    page_fills = validate_page_fills(inputs, outputs)
    if since:
        page_fills = page_fills.where(F.col("created_at") >= timestamp_literal(since))
    if until:
        page_fills = page_fills.where(F.col("created_at") < timestamp_literal(until))
    outputs.ledger.refresh(
        materialize(page_fills, "downloaded"), inputs.balances, inputs.marks
    )
    return outputs.ledger.since_last_refresh()


def first_ledger_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, as_of: datetime
) -> DataFrame:
    """Build the initial ledger for newly linked accounts from their downloaded history.

    Uses each account's contiguous history up to ``as_of``. Writes ``first_ledger``, with the trades
    numbered from oldest to newest, and ``page_quarantine``. If ``out_dir`` is given, also creates
    the ``ledger`` there, which breaks timestamp ties by fill ID, as it does for the feed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    page_fills = materialize(validate_page_fills(inputs, outputs), "downloaded")
    history_starts = history.history_start(page_fills, as_of)
    fills = normalize_fills(
        history.filter_fills_in_range(page_fills, history_starts, as_of)
    )
    if out_dir is not None:
        outputs.ledger.refresh(fills, inputs.balances, inputs.marks)
    timeline = Timeline.of(
        fills.select(*TRADING_COLUMNS, "seq"),
        ["account_id"],
        ["seq"],
        measure_on=page_fills,
    )
    anchored_fills = price_and_anchor(
        timeline, inputs.balances, currencies.get_quote_currencies(fills)
    )
    trades = mark_to_market(aggregate_trades(anchored_fills), inputs.marks).select(
        *TRADE_COLUMNS
    )
    numbered_trades = number_oldest_first(trades).select(
        "account_id", "row_no", *TRADE_COLUMNS[1:]
    )
    return outputs.publish("first_ledger", numbered_trades)


def history_start(spark: SparkSession, data_dir: str, *, as_of: datetime) -> DataFrame:
    """Find the start of each account's contiguous weekly trading history."""
    return Inputs(spark, data_dir).history_starts(as_of)


def price_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's conversion rates, USD price and cash flow."""
    priced_fills = Inputs(spark, data_dir).priced_fills().rows
    return priced_fills.select(
        "fill_id",
        "account_id",
        "coin",
        "quote",
        "prev_rate",
        "next_rate",
        "price_usd",
        "cash_usd",
    )


def anchor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holding after each fill, anchored so the last one matches the current balance."""
    inputs = Inputs(spark, data_dir)
    anchored_fills = positions.anchor_positions(inputs.timeline(), inputs.balances)
    return positions.with_running_quantity(anchored_fills).rows.select(
        "fill_id", "account_id", "coin", "created_at", "running_quantity", "holding"
    )


def trade_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's trade key and the trade's running state after the fill."""
    inputs = Inputs(spark, data_dir)
    numbered_fills = number_trades(
        price_and_anchor(inputs.timeline(), inputs.balances, quotes=None)
    )
    return with_running_trade_state(numbered_fills).rows.select(
        "fill_id",
        *TRADE_KEY,
        "opens_trade",
        "closes_trade",
        "trade_cash",
        "trade_quantity",
        "held_seconds",
    )


def balance_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount of each holding that is not explained by fills."""
    inputs = Inputs(spark, data_dir)
    return positions.compute_balance_offsets(inputs.fills, inputs.balances)


def currency_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account's currencies as stablecoin quotes, intermediaries or reported coins."""
    return currencies.currency_roles(Inputs(spark, data_dir).fills)


def holding_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open trades with their balance, market value and unrealised PnL."""
    return open_trades(Inputs(spark, data_dir).valued_trades()).select(
        "account_id",
        "coin",
        "open_time",
        "net_cash",
        "balance",
        "mark_usd",
        "value_usd",
        "pnl",
    )


def quote_coin_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades the ledger excludes because the account also used their coin as a quote."""
    inputs = Inputs(spark, data_dir)
    quote_counts = materialize(currencies.count_fills_by_quote(inputs.fills), "quotes")
    quote_coin_fills = inputs.priced_fills().join(quote_counts, "coin", how="inner")
    anchored_fills = positions.anchor_positions(quote_coin_fills, inputs.balances)
    trades = aggregate_trades(anchored_fills, quote_fills=max_metric("quote_fills"))
    return mark_to_market(trades, inputs.marks).select(*TRADE_COLUMNS, "quote_fills")


def trades_with_market_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trades, falling back to market marks where an account has no rate of its own."""
    inputs = Inputs(spark, data_dir)
    fills = inputs.past_marks.as_of(
        inputs.delivered, "quote", "created_at", market_rate="mark_usd"
    )
    timeline = fill_timeline(fills, "market_rate", measure_on=inputs.feed)
    reported_fills = currencies.drop_quote_coins(
        pricing.price_with_fallback(timeline), inputs.quotes
    )
    anchored_fills = positions.anchor_positions(reported_fills, inputs.balances)
    trades = aggregate_trades(anchored_fills, fallback_fills=counted("is_fallback"))
    return mark_to_market(trades, inputs.marks).select(*TRADE_COLUMNS, "fallback_fills")


def trades_with_polled_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trades anchored at the next wallet poll, to limit the impact of transfers."""
    inputs = Inputs(spark, data_dir)
    balance_snapshots = polled_balances(inputs.table("wallet_polls"))
    events = positions.interleave_polls(inputs.delivered, balance_snapshots)
    reported_fills = currencies.drop_quote_coins(
        pricing.price_fills(events), inputs.quotes
    )
    anchored_fills = positions.anchor_at_polls(reported_fills, inputs.balances)
    trades = aggregate_trades(anchored_fills, anchored_fills=counted("is_anchored"))
    return mark_to_market(trades, inputs.marks).select(*TRADE_COLUMNS, "anchored_fills")


def _with_backfills(feed: DataFrame, outputs: Outputs) -> DataFrame:
    """Union the feed with the downloaded fills in ``merged_fills`` that it is missing."""
    if outputs.merged_fills.table.version() is None:
        return feed
    missing_fills = outputs.merged_fills.downloaded().join(
        feed, ["account_id", "fill_id"], "left_anti"
    )
    return feed.unionByName(to_feed_format(missing_fills).select(feed.columns))
