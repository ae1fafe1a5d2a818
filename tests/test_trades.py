"""Test trade reconstruction on small ledgers with hand-calculated results."""

from __future__ import annotations

import pytest

from fillbook import Rules
from fillbook.plans.inputs import Inputs
from fillbook.plans.ledger import jobs
from tests.builders import DAY, at, fill, poll, wallets, write_inputs
from tests.comparison import assert_rows, to_tuples

MARKS = [poll(0, {"ADA": "5", "XRP": "0.5"})]
RESULT_COLUMNS = ("coin", "trade_no", "investment", "pnl", "open_time", "close_time")


def test_direct_and_cross_currency_trades(spark, tmp_path):
    fills = [
        fill(0, "ADA-USDT", "buy", 2, 100),
        fill(60, "ADA-USDT", "buy", 3, 100),
        fill(180, "ADA-USDC", "sell", 3.5, 199.75),
        fill(240, "BTC-USDT", "buy", 40_000, 0.01),
        fill(300, "XRP-BTC", "buy", 0.00001, 1000),
        fill(900, "XRP-BTC", "sell", 0.000012, 1000),
        fill(960, "BTC-USDT", "sell", 50_000, 0.012),
        fill(1200, "ADA-USDT", "buy", 4, 50),
    ]
    data_dir = write_inputs(
        tmp_path, fills=fills, wallets=wallets(ADA=50.25), price_polls=MARKS
    )
    assert_rows(
        jobs.rebuild_trades(spark, data_dir).select(*RESULT_COLUMNS),
        [
            (
                "ADA",
                1,
                (200 * 60 + 500 * 120 - 0.199125) / 180.001,
                199.125,
                at(0),
                at(180),
            ),
            ("XRP", 1, (400 * 600 - 0.2) / 600.001, 200.0, at(300), at(900)),
            ("ADA", 2, 200.0, -200 + 50.25 * 5, at(1200), None),
        ],
    )


BUY = ("ADA-USDT", "buy")
SELL = ("ADA-USDT", "sell")

# Each case holds the fills, the balances and the expected (investment, PnL, close time in seconds).
CASES = {
    "a missing wallet is an empty one": (
        [(0, *BUY, 2, 10), (60, *SELL, 3, 10)],
        {},
        (19.9995, 10, 60),
    ),
    "exactly one dollar left stays open": (
        [(0, *BUY, 1, 10), (60, *SELL, 1, 9)],
        {"ADA": 1},
        (9.99985, 4, None),
    ),
    "a purchase without an earlier rate has no cost": (
        [(0, "XRP-BTC", "buy", 0.00001, 1000), (60, "XRP-USDT", "sell", 0.5, 1000)],
        {},
        (-0.008333, 500, 60),
    ),
    "older holdings have no cost": ([(0, *SELL, 3, 10)], {}, (-30, 30, 0)),
    "going from long to short closes nothing": (
        [(0, *BUY, 2, 10), (60, *SELL, 3, 20), (120, *BUY, 2, 10)],
        {},
        (-10.000083, 20, 120),
    ),
    "fills in one millisecond weigh the same": (
        [(0, *BUY, 2, 10), (0, *SELL, 3, 10)],
        {},
        (5, 10, 0),
    ),
    "no mark, no profit": (
        [(0, "DOT-USDT", "buy", 2, 10)],
        {"DOT": 10},
        (20, None, None),
    ),
    "an unknown size adds time but no cash": (
        [(0, *BUY, 2, 10), (60, *BUY, 2, None), (120, *SELL, 3, 10)],
        {},
        (9.999833, 10, 120),
    ),
    "any side but 'buy' sells": ([(0, "ADA-USDT", "BUY", 3, 10)], {}, (-30, 30, 0)),
}


@pytest.fixture(scope="module")
def case_trades(spark, tmp_path_factory):
    fills, wallet_rows = [], []
    for account, (case_fills, balances, _) in enumerate(CASES.values()):
        fills += [fill(*fill_args, account=account) for fill_args in case_fills]
        wallet_rows += wallets(account, **balances)
    tmp_dir = tmp_path_factory.mktemp("cases")
    data_dir = write_inputs(
        tmp_dir, fills=fills, wallets=wallet_rows, price_polls=MARKS
    )
    trades_df = jobs.rebuild_trades(spark, data_dir)
    return to_tuples(trades_df.select("account_id", "investment", "pnl", "close_time"))


@pytest.mark.parametrize("case", CASES)
def test_edge_case(case_trades, case):
    account, (investment, pnl, close_seconds) = list(CASES).index(case), CASES[case][2]
    actual = [trade[1:] for trade in case_trades if trade[0] == account]
    assert_rows(actual, [(investment, pnl, at(close_seconds))])


def test_rates_and_quotes_are_scoped_per_account(spark, tmp_path):
    fills = [
        fill(0, "BTC-USDT", "buy", 100, 1, account=1),
        fill(5, "BTC-USDC", "buy", 100, 1, account=2),
        fill(9, "XRP-BTC", "buy", 1, 1, account=2),
    ]
    trades_df = jobs.rebuild_trades(spark, write_inputs(tmp_path, fills=fills))
    assert_rows(
        trades_df.select("account_id", "coin", "unpriced_fills"),
        [(1, "BTC", 0), (2, "XRP", 1)],
    )


def test_custom_stablecoins_and_dust_threshold(spark, tmp_path):
    fills = [
        fill(0, "BTC-DAI", "buy", 10, 1),
        fill(1, "ADA-BTC", "buy", 1, 10),
        fill(2, "ADA-DAI", "sell", 12, 9),
    ]
    data_dir = write_inputs(tmp_path, fills=fills, wallets=wallets(ADA=1))
    trades_df = Inputs(
        spark, data_dir, Rules(("DAI",), "DAI", dust_usd=20)
    ).valued_trades()
    assert_rows(trades_df.select("coin", "pnl", "close_time"), [("ADA", 8.0, at(2))])


def test_rate_quote_must_be_a_stablecoin():
    with pytest.raises(ValueError, match="rate_quote"):
        Rules(rate_quote="BTC")


def test_history_lookback_stops_at_first_week_without_fills(spark, tmp_path):
    account_days = [(1, 6), (1, 14), (1, 27), (1, 28), (2, 20)]
    fills = [
        fill(day * DAY, None, None, None, None, account=account)
        for account, day in account_days
    ]
    result_df = jobs.history_start(
        spark, write_inputs(tmp_path, fills=fills), as_of=at(28 * DAY)
    )
    assert_rows(
        result_df,
        [(1, at(14 * DAY), fills[1]["fill_id"], 2, 2), (2, at(28 * DAY), None, 0, 0)],
    )
