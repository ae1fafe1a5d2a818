"""Tests for the side outputs written by ingestion jobs. The malformed responses are synthetic."""

from __future__ import annotations

import json
import logging

import pytest

from fillbook.plans.ingest import jobs
from fillbook.sources.tables import read_input
from tests.builders import page_fetch, fill, item, poll, write_inputs
from tests.comparison import assert_rows, read_latest_version


def test_load_fills_quarantines_null_symbols_and_is_idempotent(spark, tmp_path):
    valid_fill = fill(0, "AB", "buy", 1, 1)
    null_symbol_fill = fill(1, None, "buy", 1, 1)
    data_dir = write_inputs(tmp_path, fills=[valid_fill, null_symbol_fill] * 2)
    for _ in range(2):
        stored_df = jobs.load_fills(spark, data_dir, str(tmp_path / "out"))
        assert_rows(stored_df.select("seq", "coin", "quote"), [(1, "AB", None)])
    quarantine_df = read_latest_version(spark, tmp_path / "out" / "fills_set_aside")
    assert_rows(quarantine_df.select("fill_id"), [(null_symbol_fill["fill_id"],)])


def test_pages_are_read_oldest_first_and_invalid_records_are_quarantined(
    spark, tmp_path, caplog
):
    pages = [
        page_fetch([item(1, 5, price="9")], page=1, seconds=1),
        page_fetch(
            [item(1, 5), item(2, 5), item("3", 5), {"tradeId": 4}], page=1, seconds=2
        ),
        page_fetch('{"items": [', page=1, seconds=3),
        page_fetch([item(2, 5, price="7"), item(5, 5)], page=2),
        page_fetch([], week=1),
        page_fetch('{"code": "429"}', week=2),
        page_fetch(None, week=3),
    ]
    data_dir = write_inputs(tmp_path, fill_pages=pages * 2)
    fills_df = jobs.ingest_fill_pages(spark, data_dir, str(tmp_path))
    assert_rows(
        fills_df.select("seq", "fill_id", "price"),
        [(1, 5, 2.0), (2, 2, 7.0), (3, 1, 2.0)],
    )
    assert_rows(
        read_latest_version(spark, tmp_path / "page_quarantine").select(
            "item_no", "reason"
        ),
        [
            (2, "tradeId is not an integer"),
            (3, "createdAt is not an integer"),
            (None, "not one JSON object"),
            (None, "no items array"),
            (None, "no reply"),
        ],
    )
    assert "3 unreadable fetches and 2 rejected items" in caplog.text


def test_backfill_does_not_modify_existing_fills(spark, tmp_path, caplog):
    existing_fill = fill(0, "ADA-USDT", "buy", None, 1)
    page = page_fetch([item(existing_fill["fill_id"], 0), item(-1, 1)])
    data_dir = write_inputs(tmp_path, fills=[existing_fill], fill_pages=[page])
    caplog.set_level(logging.INFO, "fillbook")
    for _ in range(2):
        merged_df = jobs.merge_pages_into_fills(spark, data_dir, str(tmp_path))
        assert_rows(
            merged_df.select("seq", "price", "origin"),
            [(1, None, "both"), (2, 2.0, "pages")],
        )
    assert caplog.messages == ["Backfill added 1 fills", "Backfill added 0 fills"]


def test_backfill_preserves_previously_backfilled_rows(spark, tmp_path):
    first_dir = write_inputs(
        tmp_path / "first", fill_pages=[page_fetch([item(-1, 0), item(-2, 1)])]
    )
    late_fill = fill(1, "ADA-USDT", "sell", 9, 9, fill_id=-2)
    second_dir = write_inputs(
        tmp_path / "second", fills=[late_fill], fill_pages=[page_fetch([item(-3, 2)])]
    )
    for data_dir in (first_dir, second_dir):
        merged_df = jobs.merge_pages_into_fills(spark, data_dir, str(tmp_path))
    expected = [
        (-1, True, 2.0, "pages"),
        (-2, True, 2.0, "both"),
        (-3, True, 2.0, "pages"),
    ]
    assert_rows(merged_df.select("fill_id", "is_buy", "price", "origin"), expected)


def test_unparseable_price_polls_are_quarantined(spark, tmp_path):
    polls = [
        poll(0, {"ADA": "1", "XRP": "2"}),
        poll(1, {"ADA": "0"}),
        poll(2, "{"),
        poll(3, None),
    ]
    data_dir = write_inputs(tmp_path, price_polls=polls * 2)
    assert_rows(
        jobs.load_marks(spark, data_dir).select("coin", "mark_usd"), [("ADA", 0.0)]
    )
    assert jobs.mark_history(spark, data_dir, str(tmp_path)).count() == 2
    quarantine_df = read_latest_version(spark, tmp_path / "price_quarantine")
    assert_rows(
        quarantine_df.select("reason"), [("no reply",), ("not one JSON object",)]
    )


def test_json_lines_are_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps({"wallet_id": 1, "balance": "2", "extra": 0})
    )
    (tmp_path / "cut.json").write_text('{"wallet_id": ')
    valid_df = read_input(spark, "wallets", str(tmp_path / "good.json"), "json")
    assert_rows(valid_df.select("wallet_id", "currency", "balance"), [(1, None, "2")])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_input(spark, "wallets", str(tmp_path / "cut.json"), "json").collect()
