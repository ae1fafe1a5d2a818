"""Streaming results are consistent across micro-batches, restarts, duplicates and batch replays.

All test data, including the malformed records, is synthetic.
"""

from __future__ import annotations

import shutil
import time
from functools import partial
from pathlib import Path

import pytest

from fillbook.ledger import Ledger
from fillbook.plans import streams
from fillbook.plans.inputs import Inputs
from fillbook.sheetbook import SheetBook
from fillbook.streaming import late, notices, pages, revalue, totals
from fillbook.streaming import wallets as wallet_stream
from fillbook.streaming.batches import run_batches, stop_after_batch, heartbeat_stream
from fillbook.streaming.watch import watch_ledger
from tests import plain_loops
from tests.builders import (
    DAY,
    at,
    page_fetch,
    fill,
    item,
    write_landing_file,
    poll,
    sheet,
    wallets,
    write_inputs,
)
from tests.comparison import assert_rows, get_physical_plan, to_tuples
from tests.odd_rows import generate_edge_case_inputs


@pytest.fixture
def play(spark, tmp_path):
    """Return a runner that restarts the job for each input batch, then replays the last batch.

    The replay runs on a copy of the job's output directory without that batch's commit log entry,
    simulating a crash just after the tables were written.
    """

    def run_with_replay(job, *batches: dict[str, list[dict]]) -> str:
        for batch in batches:
            for table_name, rows in batch.items():
                write_landing_file(tmp_path, table_name, rows)
            job(spark, str(tmp_path), str(tmp_path / "before")).awaitTermination()
        batch_id = len(batches) - 1

        def ignore_commit(path: str, _: list[str]) -> list[str]:
            return (
                [str(batch_id), f".{batch_id}.crc"]
                if Path(path).name == "commits"
                else []
            )

        replay_dir = shutil.copytree(
            tmp_path / "before", tmp_path / "after", ignore=ignore_commit
        )
        replay_query = job(spark, str(tmp_path), str(replay_dir))
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == batch_id
        return str(next(replay_dir.iterdir()))

    return run_with_replay


def test_micro_batches_keep_aqe_enabled_for_skew_handling(spark, tmp_path):
    plans = []

    def capture_plan(batch_df, _):
        plans.append(get_physical_plan(batch_df.groupBy("tick").count()))

    run_batches(
        heartbeat_stream(spark), capture_plan, str(tmp_path), interval=None
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_ledger_updates_on_late_fills_and_prices(spark, tmp_path, play):
    write_inputs(tmp_path, wallets=wallets(ADA=5))
    buy_fill = fill(0, "ADA-USDT", "buy", 2, 10)
    sell_fill = fill(60, "ADA-USDT", "sell", 3, 10)
    second_buy_fill = fill(40 * DAY, "ADA-USDT", "buy", 4, 5)
    output_dir = play(
        streams.watch_ledger,
        {"fills": [buy_fill, second_buy_fill], "price_polls": [poll(0, {"ADA": "5"})]},
        {"price_polls": [poll(1, {"ADA": "6"})]},
        {"fills": [sell_fill, buy_fill], "price_polls": [poll(2, '{"ADA": "9"')]},
    )
    ledger = Ledger(spark, output_dir).trades
    # Until the sell arrives, the position back-calculated from the balance is zero after the first buy.
    assert_rows(
        ledger.read(before=1).select("close_time", "pnl"), [(at(0), -20.0), (None, 5.0)]
    )
    assert_rows(
        ledger.read(before=2).select("close_time", "pnl"),
        [(at(0), -20.0), (None, 10.0)],
    )
    assert_rows(
        ledger.read().select("close_time", "pnl"), [(at(60), 10.0), (None, 10.0)]
    )


def test_ledger_refreshes_every_interval_without_new_data(spark, tmp_path):
    write_landing_file(tmp_path, "fills", [fill(0, "ADA-USDT", "buy", 2, 10)])
    write_landing_file(tmp_path, "price_polls", [poll(0, {"ADA": "5"})])
    inputs = Inputs(spark, write_inputs(tmp_path, wallets=wallets(ADA=10)))
    inputs_after_deposit = Inputs(
        spark, write_inputs(tmp_path / "later", wallets=wallets(ADA=12))
    )
    ledger = Ledger(spark, str(tmp_path / "ledger")).trades

    def read_wallet_snapshot():
        return (inputs if ledger.version() is None else inputs_after_deposit).table(
            "wallets"
        )

    fills_df = inputs.stream("fills")
    polls_df = inputs.stream("price_polls")
    query = watch_ledger(
        fills_df, polls_df, read_wallet_snapshot, str(tmp_path / "ledger"), "1 second"
    )
    deadline = time.monotonic() + 180
    while len(query.recentProgress) < 2 and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    stop_after_batch(query)
    assert not query.isActive
    assert_rows(ledger.read(before=1).select("pnl"), [(30.0,)])
    assert_rows(ledger.read().select("pnl"), [(40.0,)])


def test_each_trade_is_written_to_sheets_exactly_once(spark, tmp_path, play):
    header = ["Coin", "Investment", "PNL", "Open Time", "Close Time"]
    tables = {"wallets": wallets(DOT=5), "price_polls": [poll(0, {"DOT": "3"})]}
    write_inputs(tmp_path, sheet_rows=sheet(header), **tables)
    round_trips = [
        [
            fill(start, pair, "buy", 2, 10),
            fill(start + 60, pair, "sell", 3 + start // DAY, 10),
        ]
        for start, pair in ((0, "ADA-USDT"), (DAY, "XRP-USDT"), (2 * DAY, "ADA-USDT"))
    ]
    play(
        partial(streams.watch_sheets, clock=lambda: at(3 * DAY)),
        {"fills": [*round_trips[0], fill(30, "DOT-USDT", "buy", 2, 5)]},
        {"fills": round_trips[0] + round_trips[1]},
        {"fills": round_trips[2]},
    )
    sheet_book = SheetBook(spark, str(tmp_path / "after"))
    # The replay overwrites the third version, then the restarted query writes a new one.
    assert sheet_book.sheets.version() == 3
    assert_rows(
        sheet_book.trade_rows().select("row_no", "coin", "pnl", "is_fresh"),
        [
            (3, "DOT", 5, True),
            (4, "ADA", 30, False),
            (5, "XRP", 20, False),
            (6, "ADA", 10, False),
        ],
    )


def test_page_ingest_keeps_latest_fetch_regardless_of_arrival_order(spark, play):
    latest_fetch = page_fetch(
        [item(1, 0, price=None), item(1, 0, price="8"), {"tradeId": 7}], seconds=9
    )
    middle_fetch = page_fetch(
        [item(1, 0, price="3"), item(2, 0, price="4"), {}], seconds=5
    )
    output_dir = play(
        streams.stream_page_ingest,
        {
            "fill_pages": [
                page_fetch([item(1, 0), item(2, 0), item(3, 0)], seconds=1),
                latest_fetch,
            ]
        },
        {"fill_pages": [middle_fetch, latest_fetch]},
    )
    fills_df = pages.page_fills_table(spark, output_dir).read()
    assert_rows(fills_df.select("fill_id", "price"), [(1, None), (2, 4.0), (3, 2.0)])
    quarantine_df = pages.quarantine_table(spark, output_dir).read()
    expected_reasons = [
        ("tradeId is not an integer",),
        ("createdAt is not an integer",),
    ]
    assert_rows(quarantine_df.select("reason"), expected_reasons)


FIRST = fill(0, "ADA-USDT", "buy", 2, 3)
MIDDLE = fill(1800, "ADA-USDT", "sell", 8, 1)
LAST = fill(3599.999, "ADA-USDT", "buy", 4, 4)
OUT_OF_ORDER = (
    {
        "fills": [
            LAST,
            LAST,
            fill(60 * DAY, "ADA-BTC", "buy", 1, 2),
            fill(5, None, "buy", 1, 1),
        ]
    },
    {"fills": [MIDDLE, LAST, FIRST, fill(7, "ADA-USDT", "buy", 1, None)]},
)


def test_net_positions_deduplicate_fills(spark, play):
    output_dir = play(streams.stream_net_positions, *OUT_OF_ORDER)
    positions_df = totals.position_table(spark, output_dir).read().drop("last_fill_id")
    assert_rows(positions_df, [(1, "ADA", 5, 8.0, -14.0, at(60 * DAY))])


def test_late_fill_updates_existing_candle(spark, play):
    output_dir = play(streams.stream_pair_candles, *OUT_OF_ORDER)
    assert_rows(
        totals.candle_table(spark, output_dir).read().drop("first_fill", "last_fill"),
        [
            ("ADA", "USDT", at(0), 2.0, 8.0, 2.0, 4.0, 30 / 8, 8.0, 3),
            ("ADA", "BTC", at(60 * DAY), 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 1),
        ],
    )


def test_stale_wallet_reading_does_not_overwrite_latest(spark, play):
    def make_reading(reading_id: int, seconds: int, balance: str) -> dict:
        values = {
            "reading_id": reading_id,
            "polled_at": at(seconds),
            "balance": balance,
        }
        return {"wallet_id": 1, "account_id": 1, **values}

    output_dir = play(
        streams.stream_wallet_state,
        {"wallet_polls": [make_reading(2, 50, "5")]},
        {
            "wallet_polls": [
                make_reading(9, 10, "1"),
                make_reading(3, 50, "n/a"),
                make_reading(2, 50, "5"),
            ]
        },
    )
    state_df = wallet_stream.wallet_table(spark, output_dir).read()
    columns = ["reading_id", "polled_at", "first_polled_at", "balance"]
    assert_rows(state_df.select(columns), [(3, at(50), at(10), None)])


def test_late_fill_detection_compares_only_with_earlier_arrivals(spark, play):
    def make_fill(created_seconds: int, landed_seconds: int, account: int = 1) -> dict:
        return fill(
            created_seconds,
            None,
            None,
            None,
            None,
            account,
            landed_at=at(landed_seconds),
        )

    late_fill = make_fill(10, 200)
    other_account_fill = make_fill(1, 300, account=2)
    output_dir = play(
        streams.stream_late_fills,
        {
            "fills": [
                make_fill(50, 100),
                make_fill(40, 100),
                make_fill(90, 200),
                late_fill,
            ]
        },
        {
            "fills": [
                late_fill,
                make_fill(60, 200),
                make_fill(20, 200),
                make_fill(70, 300),
                other_account_fill,
            ]
        },
    )
    late_fills_df = late.late_fill_table(spark, output_dir).read()
    assert_rows(
        late_fills_df.select("created_at", "seen_until", "behind_seconds"),
        [(at(10), at(50), 40.0), (at(20), at(50), 30.0), (at(70), at(90), 20.0)],
    )


def test_notices_match_reference_implementation_on_edge_cases(
    spark, tmp_path, play, tiny_slices
):
    fills = generate_edge_case_inputs()["fills"]
    fills.sort(key=lambda row: (row["landed_at"], row["created_at"], row["fill_id"]))
    batches = [fills[:250], fills[240:500], fills[500:] + fills[:20]]
    output_dir = play(
        streams.stream_trade_notices, *({"fills": rows} for rows in batches)
    )
    expected = list(plain_loops.trade_notices(write_inputs(tmp_path, fills=fills)))
    assert expected
    assert_rows(notices.notice_table(spark, output_dir).read(), expected)


def test_loss_alert_fires_once_per_trade(spark, tmp_path, play):
    fills = [
        fill(10, "ADA-USDT", "buy", 10, 10),
        fill(10, "XRP-USDT", "sell", 10, 10),
        fill(10, "DOT-USDT", "buy", 10, 10),
    ]
    write_inputs(tmp_path, fills=fills, wallets=wallets(ADA=10, XRP=-10, DOT=10))
    output_dir = play(
        streams.stream_revalue_open_trades,
        {"price_polls": [poll(9, {"ADA": 1}), poll(10, {"ADA": 9, "XRP": 20})]},
        {
            "price_polls": [
                poll(11, {"ADA": 8}),
                poll(12, {"ADA": 7}),
                poll(13, {"ADA": 12}),
            ]
        },
    )
    assert_rows(
        revalue.valuation_table(spark, output_dir).read().drop("account_id"),
        [
            ("ADA", 4, at(13), 20.0, -30.0, at(11)),
            ("XRP", 1, at(10), -100.0, -100.0, None),
            ("DOT", 0, None, None, None, None),
        ],
    )
    assert to_tuples(revalue.alert_table(spark, output_dir).read()) == [
        (1, "ADA", at(11))
    ]
