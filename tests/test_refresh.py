"""Check that an incremental refresh matches a full rebuild and avoids unnecessary I/O."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fillbook.audits.trades import get_snapshot_as_of
from fillbook.ledger import Ledger
from fillbook.operators.trades import TRADE_COLUMNS
from fillbook.plans.inputs import Inputs
from fillbook.plans.ledger.jobs import refresh_ledger
from fillbook.plans.sql import statement
from tests.builders import DAY, at, fill, poll, unreadable, wallets, write_inputs
from tests.comparison import assert_matches_sql, assert_rows, to_tuples

ADA_TRADE = [(180, "ADA-USDT", "buy", 2, 10), (240, "ADA-USDT", "sell", 3, 10)]
XRP_BOUGHT = [
    (0, "BTC-USDT", "buy", 40_000, 0.01),
    (60, "XRP-BTC", "buy", 0.00001, 1000),
]
ADA_REOPEN = (300, "ADA-USDT", "buy", 2, 5)

# Each case holds (initial fills, initial balances), (new fills, updated balances) and the
# (coin, pnl) rows that the refresh is expected to write.
CASES = {
    "a rate from before the resume point still counts": (
        (XRP_BOUGHT, {"XRP": 1000}),
        ([(120, "XRP-USDT", "sell", 0.6, 1000)], {}),
        [("XRP", 200.0)],
    ),
    "a later rate closes an old sale": (
        ([*XRP_BOUGHT, (120, "XRP-BTC", "sell", 0.000012, 1000), *ADA_TRADE], {}),
        ([(300, "BTC-USDT", "sell", 50_000, 0.012)], {}),
        [("XRP", 200.0)],
    ),
    "a late rate reprices a closed trade": (
        ([*XRP_BOUGHT, (120, "XRP-USDT", "sell", 0.6, 1000)], {}),
        ([(30, "BTC-USDT", "buy", 10_000, 1)], {}),
        [("XRP", 500.0)],
    ),
    "a new trade leaves the settled one alone": (
        (ADA_TRADE, {}),
        ([ADA_REOPEN], {"ADA": 5}),
        [("ADA", 20.0)],
    ),
    "late fills join two closed trades": (
        ([*ADA_TRADE, ADA_REOPEN, (360, "ADA-USDT", "sell", 2, 5)], {}),
        ([(200, "ADA-USDT", "buy", 2, 1), (330, "ADA-USDT", "sell", 4, 1)], {}),
        [("ADA", 12.0)],
    ),
    "a deposit reopens a closed trade": (
        (ADA_TRADE, {}),
        ([], {"ADA": 2}),
        [("ADA", 22.0)],
    ),
    "a first use as quote hides the coin": (
        (ADA_TRADE, {}),
        ([(300, "XRP-ADA", "buy", 1, 1)], {"XRP": 1}),
        [("XRP", -2.5)],
    ),
    "a new mark alone values an open trade anew": (
        ([*ADA_TRADE, ADA_REOPEN], {"ADA": 5}),
        ([], {"ADA": 5}),
        [("ADA", 20.0)],
    ),
    "rounding is not a transfer": (
        (ADA_TRADE, {}),
        (
            [
                (300, "ADA-USDT", "buy", 100, 0.1),
                (301, "ADA-USDT", "buy", 100, 0.2),
                (302, "ADA-USDT", "sell", 110, 0.3),
            ],
            {},
        ),
        [("ADA", 3.0)],
    ),
    "nothing new, nothing written": (
        (XRP_BOUGHT, {"XRP": 1000}),
        ([], {"XRP": 1000}),
        [],
    ),
}


def assert_equals_rebuild(ledger: Ledger, data_dir: str) -> None:
    trades_df = ledger.trades.read().select(*TRADE_COLUMNS)
    assert_matches_sql(trades_df, statement("rebuild_trades"), data_dir)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Refresh on the initial, then the updated inputs; return the final input path and ledger."""
    base_dir = tmp_path_factory.mktemp("refresh")
    fills = []
    for stage, mark in enumerate(["5", "6"]):
        balances = []
        for account, case in enumerate(CASES.values()):
            executions, holdings = case[stage]
            fills += [fill(*execution, account=account) for execution in executions]
            balances += wallets(account, **holdings)
        polls = [poll(0, {"ADA": mark, "XRP": "0.5"})]
        data_dir = write_inputs(
            base_dir / str(stage), fills=fills, wallets=balances, price_polls=polls
        )
        refresh_ledger(spark, data_dir, str(base_dir))
    return data_dir, Ledger(spark, str(base_dir / "ledger"))


def test_refresh_matches_full_rebuild(refreshed):
    data_dir, ledger = refreshed
    assert_equals_rebuild(ledger, data_dir)


@pytest.mark.parametrize("case", CASES)
def test_only_affected_trades_are_written(spark, refreshed, case):
    changes_df = spark.read.parquet(refreshed[1].trades.folders()[-1])
    upserted_df = changes_df.where(
        F.col("account_id") == list(CASES).index(case)
    ).dropna(subset="coin")
    assert_rows(upserted_df.select("coin", "pnl"), CASES[case][2])


def test_refresh_reports_prior_states(refreshed):
    states_df = refreshed[1].since_last_refresh().where("account_id IN (0, 3)")
    expected = [(0, "open"), (3, "closed"), (3, "absent")]
    assert_rows(states_df.select("account_id", "prior_state"), expected)


def test_open_trade_resumes_without_reading_old_partitions(spark, tmp_path):
    fills = [
        fill(0, "BTC-USDT", "buy", 40_000, 1),
        *(fill(day * DAY, "XRP-BTC", "buy", 0.00001, 100) for day in (1, 20, 40, 70)),
        fill(80 * DAY, "XRP-USDT", "buy", None, 100),
        fill(125 * DAY, "XRP-USDT", "sell", 0.5, 100),
    ]

    def write_batch(name: str, fills: list[dict], balance: int) -> str:
        tables = {
            "wallets": wallets(XRP=balance),
            "price_polls": [poll(0, {"XRP": "1"})],
        }
        return write_inputs(tmp_path / name, fills=fills, **tables)

    refresh_ledger(spark, write_batch("old", fills, 400), str(tmp_path))
    new_fill = fill(130 * DAY, "XRP-BTC", "buy", 0.00002, 100)
    with unreadable(
        tmp_path.glob("ledger/fills/**/fill_month=2024-0[1-4]-01/**/*.parquet")
    ):
        refresh_ledger(spark, write_batch("new", [new_fill], 500), str(tmp_path))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert_equals_rebuild(ledger, write_batch("all", [*fills, new_fill], 500))

    folders_before = ledger.fills.table.folders()
    with unreadable(tmp_path.glob("ledger/fills/**/*.parquet")):
        refresh_ledger(spark, write_batch("idle", [], 500), str(tmp_path))
    assert ledger.fills.table.folders() == folders_before


def test_refresh_matches_rebuild_with_skewed_accounts(
    spark, odd_dir, tmp_path, tiny_slices
):
    inputs = Inputs(spark, odd_dir)
    ledger = Ledger(spark, str(tmp_path))
    ledger.refresh(
        *get_snapshot_as_of(inputs.feed, inputs.balances, at(140 * DAY)), inputs.marks
    )
    ledger.refresh(inputs.feed, inputs.balances, inputs.marks)
    assert_equals_rebuild(ledger, odd_dir)


def test_refresh_recovers_from_failure_and_is_idempotent(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    ledger = Ledger(spark, str(tmp_path))
    for day in (70, 160):
        ledger.refresh(
            *get_snapshot_as_of(inputs.feed, inputs.balances, at(day * DAY)),
            inputs.marks,
        )
    trades_before = to_tuples(ledger.trades.read())

    failing_marks_df = inputs.marks.withColumn(
        "mark_usd", F.raise_error("price outage").cast("double")
    )
    with pytest.raises(Exception, match="price outage"):
        ledger.refresh(inputs.feed, inputs.balances, failing_marks_df)
    assert_rows(ledger.trades.read(), trades_before)

    for _ in range(2):
        ledger.refresh(inputs.feed, inputs.balances, inputs.marks)
        assert_equals_rebuild(ledger, odd_dir)
    assert spark.read.parquet(ledger.trades.folders()[-1]).isEmpty()
    assert ledger.fills.read().count() == inputs.fills.count()
