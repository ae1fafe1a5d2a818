"""Entry points for the streaming jobs.

Each streaming input is read from ``<data_dir>/<name>``. The two ``watch_*`` jobs incrementally
update the ledger and the sheets in ``out_dir``; every other job writes to its own subdirectory.
Without a trigger ``interval``, a job processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fillbook.plans.inputs import Inputs
from fillbook.streaming import late, notices, pages, revalue, totals, wallets, watch


def watch_ledger(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update the ledger as fills and prices arrive."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.stream("fills")
    polls = inputs.stream("price_polls")
    load_wallets = partial(inputs.table, "wallets")
    return watch.watch_ledger(feed, polls, load_wallets, f"{out_dir}/ledger", interval)


def watch_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    interval: str | None = None,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Update every sheet as fills arrive, reloading the current sheets for each update."""

    def load_context() -> watch.SheetUpdateContext:
        inputs = Inputs(spark, data_dir)
        return watch.SheetUpdateContext(
            clock(), inputs.table("sheet_rows"), inputs.balances, inputs.marks
        )

    return watch.watch_sheets(
        Inputs(spark, data_dir).stream("fills"), load_context, out_dir, interval
    )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert fills from history API responses, so later fetches overwrite earlier ones."""
    responses = Inputs(spark, data_dir).stream("fill_pages")
    return pages.ingest_pages(responses, f"{out_dir}/page_ingest", interval)


def stream_net_positions(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals of net quantity and stablecoin cash per account and coin."""
    feed = Inputs(spark, data_dir).stream("fills")
    return totals.track_positions(feed, f"{out_dir}/net_positions", interval)


def stream_pair_candles(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate all accounts' fills into hourly candles per trading pair."""
    feed = Inputs(spark, data_dir).stream("fills")
    return totals.track_candles(feed, f"{out_dir}/pair_candles", interval)


def stream_trade_notices(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Emit one notification per round-trip trade as soon as its closing fill arrives."""
    feed = Inputs(spark, data_dir).stream("fills")
    return notices.emit_trade_notices(feed, f"{out_dir}/trade_notices", interval)


def stream_late_fills(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Flag late-arriving fills that predate fills already received for the same account."""
    feed = Inputs(spark, data_dir).stream("fills")
    return late.flag_late_fills(feed, f"{out_dir}/late_fills", interval)


def stream_wallet_state(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track the latest reading per wallet, handling out-of-order polls."""
    polls = Inputs(spark, data_dir).stream("wallet_polls")
    return wallets.track_wallets(polls, f"{out_dir}/wallet_state", interval)


def stream_revalue_open_trades(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Mark open trades to market on every price poll and record when their PnL turns negative."""
    inputs = Inputs(spark, data_dir)
    polls = inputs.stream("price_polls")
    trades = revalue.select_open_trades(inputs.reported_fills())
    return revalue.revalue_trades(polls, trades, f"{out_dir}/revalued_trades", interval)


STREAMS = (
    watch_ledger,
    watch_sheets,
    stream_page_ingest,
    stream_net_positions,
    stream_pair_candles,
    stream_trade_notices,
    stream_late_fills,
    stream_wallet_state,
    stream_revalue_open_trades,
)
