"""Cell-level tests for account sheets and the CSV report. All sheets are synthetic."""

from __future__ import annotations

import csv
import logging
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fillbook.functions.cells import COLUMN_HEADERS
from fillbook.plans.inputs import Inputs
from fillbook.plans.sheets import jobs
from fillbook.sources import reports
from tests.builders import DAY, at, fill, poll, setting, sheet, wallets, write_inputs
from tests.comparison import assert_rows, read_latest_version, to_tuples

HEADER = ["PNL", "Coin", "Notes", "Investment", "Close Time", "Open Time", "Return"]
TEMPLATE = ["=SUM(A3:A)", "Total", "", "", "", "", "=A2/D2"]
OLD_CLOSED = [
    "$5",
    "XRP",
    'a "note",\nkept',
    "50",
    "1/1/2024 0:00:30",
    "2024-01-01T00:00:00Z",
]
OLD_OPEN = ["0", "ADA", "gone", "20", "", "1/1/2024 0:01:00"]
BOUGHT = fill(60, "ADA-USDT", "buy", 2, 10)
SOLD = fill(60, "ADA-USDT", "sell", 3, 10)
MARKS = [poll(0, {"ADA": "5"})]


def read_stored_sheet(spark, out_dir: Path, account: int) -> list[list[str]]:
    sheet_df = read_latest_version(spark, out_dir / "sheets").where(
        F.col("account_id") == account
    )
    sorted_rows = sorted(to_tuples(sheet_df.select("row_no", "cells")))
    assert [row_no for row_no, _ in sorted_rows] == list(range(1, len(sorted_rows) + 1))
    return [cells for _, cells in sorted_rows]


def test_sheet_updates_are_incremental(spark, tmp_path, caplog):
    invalid_sheet = [["Coin", "Profit", "Investment", "Open Time"], [], OLD_OPEN]
    sheets = sheet(HEADER, TEMPLATE, OLD_CLOSED, [], OLD_OPEN) + sheet(
        *invalid_sheet, account=2
    )
    out_dir = tmp_path / "out"
    format_minute = "01/01/2024 00:0{}:00.000000".format

    def run_update(name: str, fills: list[dict], balance: float) -> None:
        tables = dict(
            fills=fills,
            wallets=wallets(ADA=balance),
            price_polls=MARKS,
            sheet_rows=sheets,
        )
        jobs.update_sheets(
            spark, write_inputs(tmp_path / name, **tables), str(out_dir), as_of=at(DAY)
        )

    with caplog.at_level(logging.INFO, "fillbook"):
        run_update("first", [BOUGHT], balance=10)
    open_row = ["30.0", "ADA", None, "20.0", "", format_minute(1), "=A3/D3"]
    assert read_stored_sheet(spark, out_dir, 1) == [
        HEADER,
        TEMPLATE,
        open_row,
        OLD_CLOSED,
    ]
    assert "7 rows, up to 7 columns, 36 cells" in caplog.text

    sheets += sheet(HEADER, [], OLD_OPEN, OLD_CLOSED, account=3)
    run_update("second", [BOUGHT, SOLD], balance=0)
    # The input omits the closed trade's fills, so its row can only come from the stored sheet.
    run_update("third", [fill(120, "ADA-USDT", "buy", 4, 1)], balance=1)
    closed_row = [
        "10.0",
        "ADA",
        None,
        "5.0",
        format_minute(1),
        format_minute(1),
        "=A4/D4",
    ]
    new_open_row = ["1.0", "ADA", None, "4.0", "", format_minute(2), "=A3/D3"]
    assert read_stored_sheet(spark, out_dir, 1) == [
        HEADER,
        TEMPLATE,
        new_open_row,
        closed_row,
        OLD_CLOSED,
    ]
    assert read_stored_sheet(spark, out_dir, 2) == invalid_sheet
    assert read_stored_sheet(spark, out_dir, 3) == [HEADER, [], OLD_CLOSED]
    assert_rows(
        read_latest_version(spark, out_dir / "invalid_sheets"),
        [(2, ["PNL", "Close Time"])],
    )


def test_update_preserves_manual_edits(spark, tmp_path):
    def run_update(
        name: str, rows: list, fills: list[dict], balance: float
    ) -> list[list[str]]:
        tables = dict(
            fills=fills, wallets=wallets(ADA=balance), sheet_rows=sheet(*rows)
        )
        data_dir = write_inputs(tmp_path / name, price_polls=MARKS, **tables)
        jobs.update_sheets(spark, data_dir, str(tmp_path), as_of=at(DAY))
        return read_stored_sheet(spark, tmp_path, 1)

    header, template, open_row, closed_row = run_update(
        "first", [HEADER, TEMPLATE, OLD_CLOSED], [BOUGHT], 10
    )
    closed_row[2] = "a better note"
    edited_rows = [[*header, "Tax"], [*template, "=A2/4"], open_row, closed_row]
    new_closed_row = [
        "10.0",
        "ADA",
        None,
        "5.0",
        *["01/01/2024 00:01:00.000000"] * 2,
        "=A3/D3",
        "=A3/4",
    ]
    assert run_update("second", edited_rows, [BOUGHT, SOLD], 0) == [
        *edited_rows[:2],
        new_closed_row,
        closed_row,
    ]


def report_files(spark, out_dir: Path) -> list[Path]:
    (report_dir,) = reports.report_table(spark, str(out_dir / "report")).folders()
    return sorted(Path(urlparse(report_dir).path).glob("*.csv"))


def test_report_applies_template_and_replaces_previous_version(spark, tmp_path, caplog):
    data_dir = write_inputs(
        tmp_path, fills=[BOUGHT], wallets=wallets(ADA=10), price_polls=MARKS
    )
    template = {
        "Coin": None,
        "Close Time": None,
        "Mood": None,
        "Tax (est.)": "PNL / 4",
        "Net": "PNL - `Tax (est.)`",
    }
    jobs.publish_report(spark, data_dir, str(tmp_path))
    with caplog.at_level(logging.INFO, "fillbook"):
        jobs.publish_report(spark, data_dir, str(tmp_path), template)
    (file,) = report_files(spark, tmp_path)
    assert file.read_text().splitlines() == [",".join(template), 'ADA,"",,7.5,22.5']
    assert "1 rows, 5 columns, 4 cells" in caplog.text


def test_report_is_sorted_and_round_trips(spark, small_dir, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        report_df = jobs.publish_report(spark, small_dir, str(tmp_path))
    files = report_files(spark, tmp_path)
    csv_rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    sorted_df = report_df.orderBy("account_id", "row_no").select(
        "account_id", "coin", "open_text"
    )
    assert len(files) > 1
    assert [
        (int(row["account_id"]), row["Coin"], row["Open Time"]) for row in csv_rows
    ] == to_tuples(sorted_df)

    cells_df = reports.read_report(spark, str(files[0].parent))
    assert cells_df.where("Notes IS NOT NULL OR `Close Time` IS NULL").isEmpty()
    trades_df = (
        Inputs(spark, small_dir).valued_trades().select("account_id", *COLUMN_HEADERS)
    )
    assert set(to_tuples(reports.parse_report(cells_df).fillna({"coin": ""}))) == set(
        to_tuples(trades_df)
    )


def test_import_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "edited [1].csv").write_text(
        "PNL,Coin,account_id,Investment,Open Time,Close Time,Notes\n"
        "=SUM(A3:A),Total,,,,,\n"
        '-$5.25,ADA,7,"$1,234.5",1/1/2024 0:01:00,,"two\nlines"\n'
    )
    (tmp_path / "plain.csv").write_text(
        "account_id,Coin,Investment,PNL,Open Time,Close Time\n8,XRP,200,7,,\nTotal,,100,5,,\n"
    )
    trades_df = jobs.import_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(
        trades_df,
        [(7, "ADA", None, -5.25, at(60), None), (8, "XRP", 200.0, 7.0, None, None)],
    )
    assert_rows(
        read_latest_version(spark, tmp_path / "out" / "rejected_report_rows").select(
            "PNL", "reason"
        ),
        [("=SUM(A3:A)", "no account_id"), ("5", "account_id is not an integer")],
    )


def test_import_raises_on_missing_required_columns(spark, tmp_path):
    (tmp_path / "short.csv").write_text("Coin,Investment,PNL,Open Time\nADA,1,2,\n")
    with pytest.raises(ValueError, match="short.csv lacks account_id, Close Time"):
        jobs.import_report(spark, str(tmp_path))
