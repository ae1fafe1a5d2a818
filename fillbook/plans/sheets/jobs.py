"""Jobs that read and update the owners' sheets and publish the CSV report."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.functions.cells import COLUMN_HEADERS
from fillbook.functions.numbers import parse_number
from fillbook.operators import sheet_update
from fillbook.operators.template import evaluate_template_columns
from fillbook.operators.trades import TRADE_COLUMNS, number_newest_first
from fillbook.plans.inputs import Inputs, Outputs
from fillbook.sheetbook import FillHistory, SheetBook
from fillbook.sources import reports, sheets
from fillbook.storage.scratch import materialize

log = logging.getLogger(__name__)


def import_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all sheets, each with its own column order, into one typed ledger.

    Writes ``sheet_trades`` and ``invalid_sheets``, which lists each invalid sheet's missing headers.
    """
    sheet_rows = Inputs(spark, data_dir).table("sheet_rows")
    outputs = Outputs(spark, out_dir)
    outputs.publish("invalid_sheets", sheets.invalid_sheets(sheet_rows))
    trades = sheets.sheet_trades(sheet_rows).select(
        "account_id", "row_no", *COLUMN_HEADERS, "is_open"
    )
    return outputs.publish("sheet_trades", trades)


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resume point for each sheet's next incremental update."""
    return sheet_update.resume_points(Inputs(spark, data_dir).table("sheet_rows"))


def fills_since_resume(
    spark: SparkSession, data_dir: str, *, as_of: datetime
) -> DataFrame:
    """Select the fills covered by each sheet's next update."""
    inputs = Inputs(spark, data_dir)
    history = FillHistory.of_feed(inputs.feed)
    start_times = sheet_update.get_sheet_start_times(
        inputs.table("sheet_rows"), history.executions, as_of
    )
    columns = [
        "fill_id",
        "account_id",
        "start_at",
        "created_at",
        "symbol",
        "quantity",
        "price",
    ]
    return history.from_starts(start_times, as_of).select(columns).distinct()


def update_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime,
    from_ledger: bool = False,
) -> DataFrame:
    """Update every sheet once: keep closed trades, replace open trades and insert new trades.

    Publishes all sheets as a new version of ``sheets``. The next update in the same ``out_dir``
    starts from that version, except for sheets whose input has changed. Sheets with an invalid
    header are left unchanged and listed in ``invalid_sheets``. With ``from_ledger``, fills are read
    from the ledger in ``out_dir`` instead of the feed. Returns the updated sheets' typed trade rows.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    if from_ledger:
        history = FillHistory.of_ledger(outputs.ledger)
    else:
        history = FillHistory.of_feed(inputs.feed)
    sheet_book = SheetBook(spark, outputs.folder)
    sheet_book.update(
        inputs.table("sheet_rows"), history, inputs.balances, inputs.marks, as_of
    )
    return sheet_book.trade_rows()


def template_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the simple arithmetic formulas in each sheet's template row for all its trades."""
    return evaluate_template_columns(Inputs(spark, data_dir).table("sheet_rows"))


def publish_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    template: reports.Template = reports.DEFAULT_TEMPLATE,
) -> DataFrame:
    """Write all trades to a CSV report with the template's columns, newest first.

    Writes ``report``. Returns each row's cell values for the default template's columns, with
    null for any column missing from ``template``.
    """
    trades = number_newest_first(
        Inputs(spark, data_dir).valued_trades().select(*TRADE_COLUMNS)
    )
    report = materialize(reports.render_report(trades, template), "report")
    stats = reports.write_report(report, Outputs(spark, out_dir).path("report"))
    log.info("Report written: %d rows, %d columns, %d cells", *stats)
    cells = {
        header: (
            F.col("cells")[header] if header in template else F.lit(None).cast("string")
        )
        for header in reports.DEFAULT_TEMPLATE
    }
    return report.select(
        "account_id",
        "row_no",
        cells["Coin"].alias("coin"),
        parse_number(cells["Investment"]).alias("investment"),
        parse_number(cells["PNL"]).alias("pnl"),
        parse_number(cells["Return"]).alias("trade_return"),
        cells["Open Time"].alias("open_text"),
        cells["Close Time"].alias("close_text"),
        cells["Notes"].alias("notes"),
    )


def import_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a generated or manually edited CSV report into typed trades.

    Writes ``report_trades``. Rows without a valid account ID go to ``rejected_report_rows``.
    """
    cells = reports.read_report(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    outputs.publish("rejected_report_rows", reports.get_rejected_rows(cells))
    return outputs.publish("report_trades", reports.parse_report(cells))
