"""Check that updates avoid redundant scans, shuffles and parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from fillbook.ledger import Ledger
from fillbook.operators import relational
from fillbook.operators.slices import SLICE, SLICE_ROWS_SETTING, SliceBoundaries
from fillbook.operators.trades import TRADE_COLUMNS
from fillbook.plans.inputs import Inputs
from fillbook.sources import sheets
from fillbook.sources.tables import read_input
from fillbook.storage.fill_table import FillTable
from fillbook.storage.table import Table
from tests.builders import DAY, fill, poll, setting, sheet, write_inputs
from tests.comparison import assert_rows, get_physical_plan, to_tuples
from tests.test_query_plans import find_plan_nodes


def write_and_read_input(spark, data_dir, name: str, rows: list[dict]) -> DataFrame:
    return read_input(
        spark, name, f"{write_inputs(data_dir, **{name: rows})}/{name}.parquet"
    )


def test_skewed_account_filter_is_pushed_down(spark, tmp_path, tiny_slices):
    rows = [
        fill(n, "ADA-USDT", "buy", 2, 1, account=7 if n < 200 else n)
        for n in range(240)
    ]
    feed_df = write_and_read_input(spark, tmp_path, "fills", rows)
    slices = SliceBoundaries.measure(feed_df, ["account_id"], ["created_at", "fill_id"])
    for skewed_df in (
        slices.assign(feed_df.distinct()),
        slices.oversized(feed_df.distinct()),
    ):
        assert "EqualTo(account_id,7)" in get_physical_plan(skewed_df)
        assert skewed_df.count() == 200


def test_batch_overlapping_few_stored_fills_is_scanned_once(
    spark, tmp_path, monkeypatch
):
    old_fill, new_fill = (fill(seconds, "ADA-USDT", "buy", 2, 1) for seconds in (0, 60))
    first_df = write_and_read_input(spark, tmp_path / "first", "fills", [old_fill])
    second_df = write_and_read_input(
        spark, tmp_path / "second", "fills", [old_fill, new_fill, new_fill]
    )
    table = FillTable(spark, str(tmp_path / "kept"), first_df.schema)
    plans = []
    original_append = Table.append

    def append_spy(self, df, version):
        plans.append(get_physical_plan(df))
        return original_append(self, df, version)

    table.add_unseen(first_df, 0)
    monkeypatch.setattr(Table, "append", append_spy)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_rows(
            table.add_unseen(second_df, 1).select("fill_id"), [(new_fill["fill_id"],)]
        )
    assert plans[0].count("second/fills.parquet") == 1


def test_moved_rows_shift_formulas_without_reparsing_template(spark, tmp_path):
    header = ["Coin", "Investment", "PNL", "Open Time", "Close Time", "Return"]
    sheet_df = write_and_read_input(
        spark, tmp_path, "sheet_rows", sheet(header, [""] * 5 + ["=C2/B$2"])
    )
    trade_df = spark.sql(
        "SELECT 3 old_row_no, 9 row_no, array('', '', '', '', '', '=C3/B$2') cells"
    )
    templates_df = spark.createDataFrame(
        sheets.parse_sheet_templates(sheet_df).toArrow()
    )
    moved_df = trade_df.crossJoin(templates_df).select(
        sheets.render_moved_cells()[5].alias("formula")
    )
    assert "regexp" not in get_physical_plan(moved_df)
    assert_rows(moved_df, [("=C9/B$2",)])


@pytest.mark.parametrize("slice_rows", [9, 10_000])
def test_refresh_shuffles_fills_once_without_broadcast(
    spark, tmp_path, monkeypatch, slice_rows
):
    def make_round_trips(day: int, account: int, count: int) -> list[dict]:
        sides = ("buy", "sell") * count
        return [
            fill(day * DAY + n, "XRP-BTC", s, 1 + n, 5, account)
            for n, s in enumerate(sides)
        ]

    rate_fills = [fill(0, "BTC-USDT", "buy", 40, 1, account) for account in (1, 2)]
    old_fills = rate_fills + make_round_trips(1, 1, 3) + make_round_trips(1, 2, 2)
    old_fills += [
        fill(35 * DAY, "BTC-USDT", "sell", 50, 1, account) for account in (1, 2)
    ]
    new_fills = make_round_trips(70, 1, 40) + make_round_trips(36, 2, 1)
    tables = {"fills": old_fills + new_fills, "price_polls": [poll(0, {"XRP": "2"})]}
    full_inputs = Inputs(spark, write_inputs(tmp_path / "whole", **tables))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    plans = []
    original_upsert = Table.upsert

    def upsert_spy(self, df, *args):
        plans.append(get_physical_plan(df))
        original_upsert(self, df, *args)

    monkeypatch.setattr(Table, "upsert", upsert_spy)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, SLICE_ROWS_SETTING, str(slice_rows)),
    ):
        for name, rows in {"old": old_fills, "new": new_fills}.items():
            batch_df = write_and_read_input(spark, tmp_path / name, "fills", rows)
            ledger.refresh(batch_df, full_inputs.balances, full_inputs.marks)
    shuffles = [
        node for node in find_plan_nodes(plans[0], "Exchange") if SLICE not in node
    ]
    assert sum("quantity#" in node for node in shuffles) == 1
    assert_rows(
        ledger.read(), to_tuples(full_inputs.valued_trades().select(*TRADE_COLUMNS))
    )
