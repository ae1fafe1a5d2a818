"""Tests for running jobs from the command line."""

from __future__ import annotations

import pytest

from fillbook.cli import main
from fillbook.plans.catalog import jobs
from fillbook.streaming.batches import run_periodically
from fillbook.streaming.totals import position_table
from tests.builders import (
    DAY,
    at,
    fill,
    write_landing_file,
    sheet,
    wallets,
    write_inputs,
)
from tests.comparison import assert_rows, read_latest_version

FILLS = [fill(0, "ADA-USDT", "sell", 3, 10)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*jobs(), "watch_ledger"} <= set(capsys.readouterr().out.split())


def test_job_writes_its_output_tables(spark, tmp_path):
    main(["rebuild_trades", write_inputs(tmp_path, fills=FILLS), str(tmp_path)])
    assert_rows(
        read_latest_version(spark, tmp_path / "trades").select("pnl"), [(30.0,)]
    )


def test_report_is_written_under_job_name(spark, tmp_path):
    data_dir = write_inputs(tmp_path, fills=FILLS)
    main(["history_start", data_dir, str(tmp_path), "--as-of", "2024-01-02"])
    assert_rows(
        read_latest_version(spark, tmp_path / "history_start").select("start_at"),
        [(at(0),)],
    )


def test_update_sheets_reads_up_to_current_time(spark, tmp_path):
    header = ["Coin", "Investment", "PNL", "Open Time", "Close Time"]
    data_dir = write_inputs(
        tmp_path,
        fills=[fill(200 * DAY, "ADA-USDT", "buy", 2, 10)],
        wallets=wallets(ADA=10),
        sheet_rows=sheet(header, [], ["ADA", "20", "0", "7/19/2024 0:00:00"]),
    )
    main(["update_sheets", data_dir, str(tmp_path)])
    trades_df = (
        read_latest_version(spark, tmp_path / "sheets")
        .where("row_no > 2")
        .select("cells")
    )
    assert_rows(trades_df, [(["ADA", "20.0", None, "07/19/2024 00:00:00.000000", ""],)])


def test_date_option_without_current_time_default_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["restated_trades", "data", "out"])
    assert "--reported-at" in capsys.readouterr().err


def test_stream_without_interval_processes_available_data_and_stops(spark, tmp_path):
    write_landing_file(tmp_path, "fills", FILLS)
    main(["stream_net_positions", str(tmp_path), str(tmp_path)])
    positions_df = position_table(spark, str(tmp_path / "net_positions")).read()
    assert_rows(positions_df.select("net_quantity"), [(-10.0,)])


def test_periodic_job_runs_until_failure(spark, tmp_path):
    runs = []

    def job() -> None:
        runs.append(len(runs))
        if len(runs) == 3:
            raise RuntimeError("third run")

    with pytest.raises(Exception, match="third run"):
        run_periodically(
            spark, job, str(tmp_path), "100 milliseconds"
        ).awaitTermination(60)
    assert runs == [0, 1, 2]
