"""End-to-end test of jobs sharing an output directory. API responses and sheets are synthetic."""

from __future__ import annotations

import logging

from fillbook.ledger import Ledger
from fillbook.plans import streams
from fillbook.plans.ingest.jobs import merge_pages_into_fills
from fillbook.plans.ledger import jobs
from fillbook.plans.sheets.jobs import update_sheets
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
from tests.comparison import assert_rows

HEADER = ["Coin", "Investment", "PNL", "Open Time", "Close Time"]
MARKS = [poll(0, {"ADA": "5", "XRP": "1"})]


def test_pipeline_from_initial_load_to_sheet_update(spark, tmp_path, caplog):
    out_dir = str(tmp_path / "out")
    ledger = Ledger(spark, f"{out_dir}/ledger")
    caplog.set_level(logging.INFO, "fillbook.ledger")

    def write_batch(name: str, balance: int = 0, **tables) -> str:
        return write_inputs(
            tmp_path / name, wallets=wallets(ADA=balance), price_polls=MARKS, **tables
        )

    def assert_pnl(*expected: tuple) -> None:
        assert_rows(ledger.read().select("coin", "pnl"), expected)

    buy_item = item(0, 40 * DAY, size="10")
    initial_dir = write_batch("a", 10, fill_pages=[page_fetch([buy_item])])
    jobs.first_ledger_run(spark, initial_dir, out_dir, as_of=at(41 * DAY))
    assert_pnl(("ADA", 30.0))

    # The feed duplicates the buy with a different month and price; the stored fill takes precedence.
    feed = [
        fill(0, "ADA-USDT", "buy", 9, 10, fill_id=0),
        fill(42 * DAY, "ADA-USDT", "sell", 3, 10),
    ]
    refreshed_df = jobs.refresh_ledger(spark, write_batch("b", fills=feed), out_dir)
    assert_rows(refreshed_df.select("pnl", "prior_state"), [(10.0, "open")])

    backfill_items = [item(-1, 41 * DAY), item(-2, 41.5 * DAY, side="sell", price="4")]
    jobs.backfill_ledger(
        spark,
        write_batch("c", fill_pages=[page_fetch([buy_item, *backfill_items])]),
        out_dir,
    )
    assert_pnl(("ADA", 12.0))

    for number, side in ((3, "buy"), (4, "sell")):
        late_item = item(
            -number, number, symbol="XRP-USDT", side=side, price=str(number)
        )
        merge_pages_into_fills(
            spark, write_batch(side, fill_pages=[page_fetch([late_item])]), out_dir
        )
    jobs.refresh_ledger(spark, write_batch("d"), out_dir)
    assert_pnl(("ADA", 12.0), ("XRP", 1.0))

    write_landing_file(
        tmp_path / "e", "fills", [*feed, fill(43 * DAY, "ADA-USDT", "buy", 2, 1)]
    )
    write_landing_file(tmp_path / "e", "price_polls", MARKS)
    streams.watch_ledger(spark, write_batch("e", 1), out_dir).awaitTermination()
    final_pnl = [("ADA", 12.0), ("XRP", 1.0), ("ADA", 3.0)]
    assert_pnl(*final_pnl)
    assert_rows(
        jobs.rebuild_trades(spark, write_batch("f", 1), out_dir).select("coin", "pnl"),
        final_pnl,
    )
    inserted_counts = [
        record.args[1] for record in caplog.records if record.name == "fillbook.ledger"
    ]
    assert inserted_counts == [1, 1, 2, 2, 1, 0]

    data_dir = write_batch(
        "g", 1, sheet_rows=sheet(HEADER, [], ["XRP", "", "", "1/1/2024 0:00:00"])
    )
    sheet_df = update_sheets(
        spark, data_dir, out_dir, as_of=at(50 * DAY), from_ledger=True
    )
    assert_rows(sheet_df.select("coin", "pnl"), final_pnl)
