"""Streaming jobs that update the ledger and the sheets as fills and prices arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.ledger import Ledger
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sheetbook import FillHistory, SheetBook
from fillbook.sources.prices import get_current_marks, get_latest_readable_poll
from fillbook.sources.tables import SCHEMAS
from fillbook.sources.wallets import coin_balances
from fillbook.storage.fill_table import FillTable
from fillbook.storage.table import Table
from fillbook.streaming.batches import run_batches, heartbeat_stream

# Feed columns required to update the sheets.
_SHEET_FILL_COLUMNS = (
    "fill_id",
    "account_id",
    "created_at",
    "symbol",
    "side",
    "price",
    "size",
)


def watch_ledger(
    feed: DataFrame,
    polls: DataFrame,
    read_wallets: Callable[[], DataFrame],
    output_dir: str,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Refresh the :class:`fillbook.ledger.Ledger` in ``folder`` now and after every ``interval``.

    ``read_wallets`` is called for each refresh and returns the wallet snapshot of that moment.
    Trades depend on later fills and on today's balance, so no append-only stream operator could
    maintain them; each batch is an incremental refresh instead, and no fill is too late for it.
    """
    # A file stream only triggers on new files, but the wallet snapshot can change without any.
    events = heartbeat_stream(feed.sparkSession)
    for name, stream in (("fill", feed), ("poll", polls)):
        tagged = stream.select(F.struct("*").alias(name))
        events = events.unionByName(tagged, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        fills, new_polls = (
            batch_df.where(F.col(name).isNotNull()).select(f"{name}.*")
            for name in ("fill", "poll")
        )
        prices = Table(spark, f"{output_dir}/prices", SCHEMAS["price_polls"])
        candidates = new_polls.unionByName(prices.read(before=batch_id))
        marks = get_current_marks(
            prices.replace(get_latest_readable_poll(candidates), batch_id)
        )
        # The ledger is versioned independently of batch_id because other jobs also write to it.
        # A replayed batch adds a version with the same trades.
        Ledger(spark, output_dir, rules).refresh(
            fills, coin_balances(read_wallets()), marks
        )

    return run_batches(events, process_batch, output_dir, interval)


class SheetUpdateContext(NamedTuple):
    """Point-in-time inputs for a sheet update, other than the fills."""

    as_of: datetime
    sheet_rows: DataFrame
    balances: DataFrame
    marks: DataFrame


def watch_sheets(
    feed: DataFrame,
    get_context: Callable[[], SheetUpdateContext],
    output_dir: str,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Update the :class:`fillbook.sheetbook.SheetBook` in ``output_dir`` now and each ``interval``.

    ``get_context`` is called on each update, which runs even if no new fills have arrived. Ingested
    fills and the stream's checkpoint are stored in the ``sheet_watch`` subdirectory.
    """
    state_dir = f"{output_dir}/sheet_watch"
    fill_schema = feed.select(*_SHEET_FILL_COLUMNS).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        book = SheetBook(spark, output_dir, rules)
        version = _reserve_version(
            Table(spark, f"{state_dir}/claims", "claimed BIGINT"), batch_id, book.sheets
        )
        fill_table = FillTable(spark, f"{state_dir}/fills", fill_schema)
        fill_table.add_unseen(batch_df.where(F.col("tick").isNull()), batch_id)
        as_of, sheet_rows, balances, marks = get_context()
        book.update(
            sheet_rows,
            FillHistory.of_stored_feed(fill_table),
            balances,
            marks,
            as_of,
            version,
        )

    events = feed.unionByName(
        heartbeat_stream(feed.sparkSession), allowMissingColumns=True
    )
    return run_batches(events, process_batch, state_dir, interval)


def _reserve_version(reservations: Table, batch_id: int, target: Table) -> int:
    """Reserve the ``target`` version that a batch writes. A replayed batch reuses its version."""
    if reservations.version() == batch_id:
        return reservations.read().first()["claimed"]
    version = target.next_version()
    reservations.replace(
        reservations.spark.range(version, version + 1, 1, 1).toDF("claimed"), batch_id
    )
    return version
