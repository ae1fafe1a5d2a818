"""Versioned storage and incremental updates for the owners' sheets."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.functions.cells import CellCounter
from fillbook.ledger import Ledger
from fillbook.operators import sheet_update as steps
from fillbook.operators.history import filter_fills_in_range
from fillbook.operators.relational import broadcast_if_small
from fillbook.operators.trades import mark_to_market
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sources.fills import normalize_fills
from fillbook.sources.sheets import invalid_sheets
from fillbook.sources.tables import SCHEMAS
from fillbook.storage.fill_table import FillTable
from fillbook.storage.scratch import materialize, scratch_scope
from fillbook.storage.table import Table

log = logging.getLogger(__name__)

_TRADE_ROWS_SCHEMA = (
    "account_id BIGINT, row_no BIGINT, coin STRING, investment DOUBLE, pnl DOUBLE,"
    " open_time TIMESTAMP, close_time TIMESTAMP, is_fresh BOOLEAN"
)
_INVALID_SHEETS_SCHEMA = "account_id BIGINT, missing_headings ARRAY<STRING>"
_FINGERPRINTS_SCHEMA = "account_id BIGINT, fingerprint BIGINT"


@dataclass(frozen=True)
class FillHistory:
    """The fill history available to a sheet update.

    Attributes:
        executions: All executions, including those without a symbol, which still show activity.
        fills: The normalized fills.
        since: Returns normalized fills from a literal timestamp onward, skipping older data.
    """

    executions: DataFrame
    fills: DataFrame
    since: Callable[[Column], DataFrame]

    @classmethod
    def of_feed(cls, feed: DataFrame) -> FillHistory:
        """Build a history from a DataFrame of raw feed rows."""
        fills = normalize_fills(feed)
        return cls(feed, fills, lambda start: fills.where(F.col("created_at") >= start))

    @classmethod
    def of_stored_feed(cls, table: FillTable) -> FillHistory:
        """Build a history from a table of raw feed rows partitioned by month."""
        feed = table.read()
        return cls(
            feed,
            normalize_fills(feed),
            lambda start: normalize_fills(table.since(start)),
        )

    @classmethod
    def of_ledger(cls, ledger: Ledger) -> FillHistory:
        """Build a history from the latest ledger version, including backfilled fills."""
        next_version = ledger.trades.next_version()
        if next_version == 0:
            raise FileNotFoundError(
                f"No ledger has been stored at {ledger.trades.path}"
            )
        fills = ledger.fills.read(next_version)
        return cls(fills, fills, lambda start: ledger.fills.since(start, next_version))

    def from_starts(self, start_times: DataFrame, as_of: datetime) -> DataFrame:
        """Return fills from each account's ``start_at`` in a materialized table up to ``as_of``."""
        recent_fills = self.since(steps.get_min_start_time(start_times))
        return filter_fills_in_range(
            recent_fills, broadcast_if_small(start_times), as_of
        )


class SheetBook:
    """Versioned sheet tables stored in ``folder``.

    An update writes four tables under the same version: ``updated_trades``, ``invalid_sheets``,
    the input sheet fingerprints and finally ``sheets``. The update is not committed until
    ``sheets`` is published.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.sheets = Table(spark, f"{folder}/sheets", SCHEMAS["sheet_rows"])
        self._trades = Table(spark, f"{folder}/updated_trades", _TRADE_ROWS_SCHEMA)
        self._invalid = Table(spark, f"{folder}/invalid_sheets", _INVALID_SHEETS_SCHEMA)
        self._given = Table(spark, f"{folder}/given_sheets", _FINGERPRINTS_SCHEMA)
        self._rules = rules

    def update(
        self,
        input_sheets: DataFrame,
        history: FillHistory,
        balances: DataFrame,
        marks: DataFrame,
        as_of: datetime,
        version: int | None = None,
    ) -> None:
        """Keep each sheet's closed trades, replace its open trades and insert new trades.

        Each sheet starts from its last written version. If it has changed in ``input_sheets``
        since the last update, the owner has edited it, so the input is used instead.
        """
        version = self.sheets.next_version() if version is None else version
        with scratch_scope():
            sheet_rows = self._as_they_stand(input_sheets, version)
            start_times = steps.get_sheet_start_times(
                sheet_rows, history.executions, as_of
            )
            recent_fills = history.from_starts(start_times, as_of)
            new_trades = steps.build_new_trades(
                recent_fills, history.fills, start_times, balances, self._rules
            )
            merged_rows = steps.merge_sheet_rows(
                sheet_rows, mark_to_market(new_trades, marks)
            )

            self._trades.replace(merged_rows, version)
            self._invalid.replace(invalid_sheets(sheet_rows), version)
            counter = CellCounter()
            rendered = counter.watch(
                steps.render_sheets(sheet_rows, merged_rows), F.col("cells")
            )
            self.sheets.replace(rendered, version)
        log.info(
            "Sheets written: %d rows, up to %d columns, %d cells", *counter.stats()
        )

    def trade_rows(self) -> DataFrame:
        """Return the latest sheets' typed trade rows. ``is_fresh`` flags newly added rows."""
        return self._trades.read(before=self.sheets.next_version())

    def _as_they_stand(self, input_sheets: DataFrame, version: int) -> DataFrame:
        previous_fingerprints = self._given.read(before=version)
        fingerprints = self._given.replace(
            steps.sheet_fingerprints(input_sheets), version
        )
        if version == 0:
            return input_sheets
        changed_accounts = fingerprints.join(
            previous_fingerprints, fingerprints.columns, "left_anti"
        )
        stored_sheets = self.sheets.read(before=version)
        return materialize(
            steps.merge_changed_sheets(stored_sheets, input_sheets, changed_accounts),
            "sheets",
        )
