"""Test reports and audits against hand-calculated rows, using synthetic accounts and API responses."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import pytest

from fillbook.plans.catalog import jobs
from tests.builders import (
    DAY,
    at,
    epoch_ms,
    page_fetch,
    fill,
    item,
    poll,
    sheet,
    wallets,
    write_inputs,
)
from tests.comparison import assert_rows, to_tuples
from tests.dates import bind_dates

HOUR, NOW = 3600, 182 * DAY
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
HEADER = ["Coin", "Investment", "PNL", "Open Time", "Close Time"]


class Case(NamedTuple):
    """A job's input tables and expected rows, with an optional output projection and filter."""

    tables: dict
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def day(offset: float):
    return at(offset * DAY)


def ada(
    seconds: float, side: str | None, price, size, account: int = 1, **overrides
) -> dict:
    return fill(seconds, "ADA-USDT", side, price, size, account, **overrides)


def readings(*balance_polls: tuple[int, str]) -> list[dict]:
    wallet = {"wallet_id": 1, "account_id": 1, "currency": "ADA"}
    return [
        {
            **wallet,
            "reading_id": reading_id,
            "polled_at": at(seconds),
            "balance": balance,
        }
        for reading_id, (seconds, balance) in enumerate(balance_polls)
    ]


# Account 1 closes a winning and a losing trade, then opens a third. Account 2 trades via BTC and
# ends with a short position. Account 3 has no exchange rate for its buy, and account 4 never
# trades. The last price poll omits XRP.
TRADERS = {
    "fills": [
        ada(0, "buy", 2, 10, fill_id=1, fee=0.1, order_id=1, liquidity="maker"),
        ada(DAY, "sell", 3, 10, fill_id=2, fee=0.2, order_id=1, liquidity="taker"),
        ada(31 * DAY, "buy", 4, 5, fill_id=3, order_id=2, liquidity="maker"),
        ada(32 * DAY, "sell", 3, 5, fill_id=4),
        ada(33 * DAY, "buy", 1, 8, fill_id=5, order_id=2),
        fill(0, "BTC-USDT", "buy", 100, 1, 2, fill_id=6),
        fill(HOUR, "XRP-BTC", "buy", 0.01, 50, 2, fill_id=7, fee=0.001),
        fill(HOUR + DAY, "XRP-BTC", "sell", 0.012, 50, 2, fill_id=8),
        fill(2 * DAY, "BTC-USDT", "sell", 200, 0.5, 2, fill_id=9),
        fill(3 * DAY, "XRP-USDT", "sell", 1, 4, 2, fill_id=10),
        ada(10 * DAY, "buy", 2, 10, 2, fill_id=11),
        ada(40 * DAY, "sell", 3, 10, 2, fill_id=12),
        fill(0, "ADA-BTC", "buy", 0.02, 8, 3, fill_id=13, fee=0.5),
    ],
    "wallets": wallets(1, ADA=8, USDT=100, BTC=0.001, ZZZ=5)
    + wallets(2, XRP=-4, BTC=0.6)
    + wallets(3, ADA=8)
    + wallets(4, ADA=10),
    "price_polls": [
        poll(0, {"ADA": "2", "BTC": "100", "XRP": "1"}),
        poll(DAY, {"ADA": "3", "BTC": "100", "XRP": "1"}),
        poll(2 * DAY, {"ADA": "1.5", "BTC": "200"}),
    ],
}
SHEETS = {
    "sheet_rows": sheet(
        HEADER,
        [],
        ["ADA", "1", "9", "1/1/2024 0:01:00", "1/1/2024 0:02:00"],
        ["ADA", "1", "9", "1/1/2024 0:01:00", "1/1/2024 0:02:00"],
        ["ada", "1", "lots", "", "1/1/2024 0:01:00"],
        ["ADA", "1", "$4", "", "1/1/2024 0:00:59"],
        ["XRP", "1", "", "1/1/2024 0:03:00", "2/30/2024 1:00:00"],
    )
    + sheet(HEADER, account=2)
    + sheet(HEADER[1:], account=3),
    "fills": [
        ada(60, "buy", 2, 10, fill_id=1),
        *[ada(120, "sell", 3, 10, fill_id=2)] * 2,
        fill(NOW, "XRP-USDT", "buy", 1, 1, fill_id=3),
        ada(NOW - 22 * DAY, "buy", 1, 1, 2, fill_id=4),
        fill(NOW - 14 * DAY, None, "buy", 1, 1, 2, fill_id=5),
        ada(NOW - 7 * DAY, "buy", 1, 1, 2, fill_id=6),
        ada(NOW - 1, "buy", 1, 1, 3, fill_id=7),
    ],
}
POLLED = {
    "wallet_polls": readings(
        (0, "5"), (10, "9"), (10, "5E0"), (20, "n/a"), (30, "8"), (40, "5")
    ),
    "fills": [ada(0, "buy", 2, 7), ada(30, "buy", 2, 1)],
}
OFF_MARKET = {
    "price_polls": [poll(0, {"ADA": "2"})],
    "fills": [
        ada(4 * HOUR, "buy", 4, 1, liquidity="maker"),
        ada(4 * HOUR + 1, "buy", 2, 1, liquidity="maker"),
        ada(0, "sell", 1, 3, liquidity="Taker"),
        ada(5, "buy", 0, 1),
        ada(DAY, "buy", 4.5, 1),
        ada(DAY + 1, "buy", 9, 1),
    ],
}
LATE = {"landed_at": day(152)}
NO_MARKS = (0, *[None] * 6)

CASES = {
    "holding_values": Case(
        TRADERS,
        [
            (1, "ADA", day(33), -8, 8, 1.5, 12, 4),
            (2, "XRP", day(3), 4, -4, None, None, None),
            (3, "ADA", day(0), 0, 8, 1.5, 12, 12),
        ],
    ),
    "currency_roles": Case(
        TRADERS,
        [
            (2, "ADA", "reported", 2, 0),
            (2, "XRP", "reported", 3, 0),
            (2, "BTC", "mediary", 2, 2),
            (2, "USDT", "stable_quote", 0, 5),
            (3, "ADA", "reported", 1, 0),
            (3, "BTC", "mediary", 0, 1),
        ],
        where="account_id > 1",
    ),
    "trades_with_market_fallback": Case(
        TRADERS,
        [(7, 50, 70, 0, 0), (13, 16, -4, 0, 1)],
        "open_fill_id investment pnl unpriced_fills fallback_fills",
        "open_fill_id IN (7, 13)",
    ),
    "trades_with_polled_balances": Case(
        {
            "fills": [
                ada(0, "buy", 2, 10),
                ada(60, "sell", 3, 10),
                ada(90, "buy", 2, 1),
            ],
            "wallet_polls": readings((60, "0")),
            "wallets": wallets(ADA=7),
            "price_polls": [poll(0, {"ADA": "2"})],
        },
        [(at(60), 10, 2), (None, 12, 0)],
        "close_time pnl anchored_fills",
    ),
    "first_ledger_run": Case(
        {
            "fill_pages": [
                page_fetch(
                    [
                        item(3, NOW),
                        item(1, NOW - 1, side="sell", price="3"),
                        item(2, NOW - 1),
                    ]
                ),
                page_fetch(
                    [item(5, NOW - 14 * DAY, symbol="XRP-USDT"), item(4, 160 * DAY)],
                    page=2,
                ),
                page_fetch([item(6, NOW - 7 * DAY - 1)], account=2),
            ],
            "wallets": wallets(XRP=1),
        },
        [(1, 1, "ADA", 2, at(NOW - 1), 1), (1, 2, "XRP", 5, None, None)],
        "account_id row_no coin open_fill_id close_time pnl",
    ),
    "load_balances": Case(
        {
            "wallets": wallets(ADA=" 1e1 ", ada=1)
            + wallets(ADA=-3, XRP="NaN")
            + wallets(ADA="1,2")
        },
        [("ADA", 7, 0, 3, 1), ("ada", 1, 0, 1, 0), ("XRP", 0, 0, 1, 1)],
        "currency balance holds wallet_count unreadable_count",
    ),
    "wallet_history": Case(
        POLLED,
        [(at(0), at(30), 5, 2), (at(30), at(40), 8, 1), (at(40), None, 5, 1)],
        "valid_from valid_to balance readings",
    ),
    "infer_transfers": Case(
        POLLED,
        [(1, "ADA", at(10), at(30), 3, 1, 2), (1, "ADA", at(30), at(40), -3, 0, -3)],
    ),
    "resume_points": Case(
        SHEETS, [(1, 1, 4, at(180), at(120), at(120)), (2, 0, 0, None, None, None)]
    ),
    "fills_since_resume": Case(
        SHEETS,
        [(2, at(120), -10), (6, at(NOW - 14 * DAY), 1)],
        "fill_id start_at quantity",
    ),
    "audit_sheets": Case(
        SHEETS, [(1, "ADA", 2, 1, 0, 18, 10, 8), (1, "ada", 1, 0, 1, 0, 0, 0)]
    ),
    "unreadable_cells": Case(
        SHEETS,
        [
            (1, 5, 3, "PNL", "lots", False),
            (1, 7, 5, "Close Time", "2/30/2024 1:00:00", True),
        ],
    ),
    "fill_quality": Case(
        {
            "fills": [
                *[ada(0, "buy", 2, 10, funds=20.01, landed_at=at(900))] * 2,
                fill(0, "ada-USDT", "BUY", float("nan"), 0, funds=5, landed_at=at(901)),
                fill(DAY - 1, "A-B-C", "sell", 2, 10, funds=20.03),
                fill(DAY, None, None, 1, 1),
            ]
        },
        [(JAN, 4, 3, 2, 1, 1, 1, 1, 1), (date(2024, 1, 2), 1, 1, 1, 1, 0, 0, 0, 0)],
    ),
    "page_completeness": Case(
        {
            "fill_pages": [
                page_fetch([item(1, 0)]),
                page_fetch(None, seconds=1),
                page_fetch("{", week=2),
                page_fetch([item(2, 0)], week=3, totalNum=2, totalPage=2),
                page_fetch([], week=4, totalPage=0),
            ]
        },
        [
            (1, epoch_ms(0), "complete", 1, 1, 1, 1, 1),
            (1, epoch_ms(7 * DAY), "not_fetched", None, 0, None, 0, 0),
            (1, epoch_ms(14 * DAY), "unreadable", None, 0, None, 0, 1),
            (1, epoch_ms(21 * DAY), "mismatch", 2, 1, 2, 1, 0),
            (1, epoch_ms(28 * DAY), "complete", 1, 1, 0, 0, 0),
        ],
    ),
    "reconcile_feed_with_pages": Case(
        {
            "fills": [
                ada(10, "buy", 2 + 1e-10, 1, fill_id=1),
                ada(20, "sell", None, 1, fill_id=2),
                ada(30, "buy", 2, 1, fill_id=3),
            ],
            "fill_pages": [
                page_fetch([item(1, 10), item(2, 20), item(4, 10), item(5, 9)])
            ],
        },
        [
            (1, 2, at(20), "differs", "is_buy,price"),
            (1, 3, at(30), "feed_only", None),
            (1, 4, at(10), "pages_only", None),
        ],
    ),
    "off_market_fills": Case(
        OFF_MARKET, [(at(5), 0), (day(1), 2.25)], "created_at price_ratio"
    ),
    "slippage_against_marks": Case(
        OFF_MARKET, [("ADA", "maker", 1, 2, 2, 10_000), ("ADA", "other", 1, 6, 3, 5000)]
    ),
    "cross_rate_quality": Case(
        TRADERS,
        [
            ("BTC", True, 2, 1, 0, HOUR, HOUR, 0),
            ("BTC", False, 1, 0, 1, 23 * HOUR, 23 * HOUR, 1),
        ],
    ),
    "open_coin_marks": Case(
        TRADERS, [("ADA", 2, 1.5, day(2), 1.5), ("XRP", 1, None, day(1), 1)]
    ),
    "short_spells": Case(
        {
            "fills": [
                ada(0, "buy", 1, 1),
                ada(1, "sell", 1, 2),
                ada(2, "buy", 1, None),
                ada(3, "sell", 1, 2),
                ada(4, "buy", 1, 3),
                ada(5, "sell", 1, 4),
            ],
            "wallets": wallets(ADA=-4),
        },
        [(at(1), at(4), 2, -3, True), (at(5), None, 1, -4, False)],
        "started_at ended_at fill_count lowest_holding from_long",
    ),
    "restated_trades": Case(
        {
            "fills": [
                *(ada(0, "buy", 2, 10, account) for account in range(5)),
                *(ada(60, "sell", 3, 10, account) for account in range(5)),
                fill(5, "XRP-ADA", "buy", 1, 1, 1, **LATE),
                *(ada(10, "buy", 2, 1, account, **LATE) for account in (2, 3, 4)),
                ada(20, "sell", 4, 1, 2, **LATE),
                ada(70, "sell", 3, 1, 4, **LATE),
            ],
            "wallets": wallets(3, ADA=1),
        },
        [
            (1, "removed", None, 10, None),
            (2, "revalued", at(60), 10, 12),
            (3, "reopened", None, 10, None),
            (4, "moved", at(70), 10, 11),
        ],
        "account_id restatement new_close_time old_pnl new_pnl",
    ),
    "dust_threshold_sweep": Case(
        {
            "fills": [
                ada(0, "buy", 1, 10),
                ada(1, "sell", 1, 9),
                ada(2, "sell", 1, 0.5),
            ],
            "wallets": wallets(ADA=0.5),
        },
        [
            (1, "ADA", 1, 0, 0, 0),
            (10, "ADA", 1, 0, 0, 0),
            (100, "ADA", 1, 1, 0, -0.5),
            (1000, "ADA", 2, 2, 1, -0.5),
        ],
    ),
    "account_totals": Case(
        TRADERS,
        [
            (1, 2, 1, 0, 0, 1, 1, 0.5, DAY, 5, 4, 8),
            (2, 2, 1, 0, 1, 2, 0, 1, 15.5 * DAY, 80, 0, -4),
            (3, 0, 1, 1, 0, 0, 0, None, None, 0, 12, 0),
        ],
    ),
    "monthly_coin_pnl": Case(
        TRADERS,
        [
            ("month_coin", JAN, "ADA", 1, 1, 1, 10, 20),
            ("month_coin", JAN, "XRP", 1, 1, 1, 70, 50),
            ("month_coin", FEB, "ADA", 2, 2, 1, 5, 40),
            ("month", JAN, None, 2, 2, 2, 80, 70),
            ("month", FEB, None, 2, 2, 1, 5, 40),
            ("coin", None, "ADA", 3, 2, 2, 15, 60),
            ("coin", None, "XRP", 1, 1, 1, 70, 50),
            ("total", None, None, 4, 2, 3, 85, 110),
        ],
    ),
    "daily_realized_pnl": Case(
        TRADERS,
        [
            (1, date(2024, 1, 2), 1, 10, 10, 10, 0),
            (1, date(2024, 2, 2), 1, -5, -5, 5, 5),
            (2, date(2024, 1, 2), 1, 70, 70, 70, 0),
            (2, date(2024, 2, 10), 1, 10, 10, 80, 0),
        ],
    ),
    "win_loss_streaks": Case(
        TRADERS, [(1, 1, 1, 2, "loss", 1), (2, 2, 0, 1, "win", 2)]
    ),
    "best_and_worst_trades": Case(
        TRADERS,
        [("best", 1, 1), ("best", 2, 11), ("best", 3, 3)]
        + [("worst", 1, 3), ("worst", 2, 1), ("worst", 3, 11)],
        "list_name place open_fill_id",
        "coin = 'ADA'",
    ),
    "monthly_leaderboard": Case(
        TRADERS,
        [
            (JAN, 2, 1, 70, 50, 1.4, 1, None),
            (JAN, 1, 1, 10, 20, 0.5, 2, None),
            (FEB, 2, 1, 10, 20, 0.5, 1, 1),
            (FEB, 1, 1, -5, 20, -0.25, 2, 2),
        ],
    ),
    "holding_time_survival": Case(
        TRADERS,
        [
            ("ADA", 1, 5, 2, 0, 0.6),
            ("ADA", 30, 3, 1, 0, 0.4),
            ("ADA", 149, 2, 0, 1, 0.4),
            ("ADA", 182, 1, 0, 1, 0.4),
            ("XRP", 1, 2, 1, 0, 0.5),
            ("XRP", 179, 1, 0, 1, 0.5),
        ],
    ),
    "pnl_after_fees": Case(
        TRADERS,
        [
            (1, "ADA", 1, 10, 0.3, 0, 9.7),
            (2, "ADA", 1, 10, 0, 2, 10),
            (2, "XRP", 1, 70, 0.1, 1, 69.9),
            (2, "XRP", 2, None, 0, 1, None),
            (3, "ADA", 1, 12, 0, 1, 12),
        ],
        where="trade_no = 1 OR account_id = 2",
    ),
    "cross_rate_pnl_split": Case(TRADERS, [(2, "XRP", 1, "BTC", 70, 0.1, 100, 10, 60)]),
    "trade_price_excursions": Case(
        TRADERS,
        [
            (1, "ADA", 1, 2, 2, 3, day(1), 2, day(0), 0.5, 0),
            (2, "XRP", 1, 1, 1, 1, day(1), 1, day(1), 0, 0),
            (2, "ADA", 1, 2, *NO_MARKS),
            (3, "ADA", 1, None, 3, 3, day(1), 1.5, day(2), None, None),
        ],
        where="trade_no = 1",
    ),
    "fifo_gains": Case(
        {
            "fills": [
                ada(0, "buy", 1, 2, fill_id=1),
                ada(1, "sell", 3, 5, fill_id=2),
                ada(2, "buy", 2, 4, fill_id=3),
                ada(3, "sell", None, 9, fill_id=4),
            ]
        },
        [(1, 2, 2, 2, 6, 4), (3, 2, 3, 6, 9, 3), (3, 4, 1, 2, None, None)],
        "buy_fill_id sell_fill_id matched_size cost_usd proceeds_usd gain_usd",
    ),
    "holdings_breakdown": Case(
        TRADERS,
        [
            (1, 100, 0, 12, 0.2, 0, 112.2, 1),
            (2, 0, 120, 0, 0, 0, 120, 1),
            (3, 0, 0, 12, 0, 0, 12, 0),
            (4, 0, 0, 0, 0, 15, 15, 0),
        ],
    ),
    "daily_portfolio_value": Case(
        TRADERS,
        [(1, JAN, 1, 0, 30), (2, JAN, 1, 0, 50), (3, JAN, 1, 0, 24)]
        + [(1, FEB, 1, 0, 7.5), (2, FEB, 2, 0, 11), (3, FEB, 1, 0, 12)],
        where="value_date IN (DATE '2024-01-01', DATE '2024-02-01')",
    ),
    "month_end_open_trades": Case(
        TRADERS,
        [
            (day(31), 2, "XRP", 2, 1, 4, -4, 1, 0),
            (day(31), 2, "ADA", 1, 1, -20, 10, 1.5, -5),
            (day(31), 3, "ADA", 1, 1, 0, 8, 1.5, 12),
        ],
        where="statement_at < '2024-02-15'",
    ),
    "peak_capital": Case(
        TRADERS, [(1, 20, 1, 8, 1), (2, 50, 2, 0, 1), (3, 0, 1, 0, 1)]
    ),
    "coin_exposure": Case(
        TRADERS,
        [("ADA", 2, 16, 0, 24, 16, 1, 1), ("XRP", 1, 0, 4, None, None, None, None)],
    ),
    "value_at_risk": Case(TRADERS, [(1, 1, 12, 6, 6, 6), (3, 1, 12, 6, 6, 6)]),
    "order_executions": Case(
        TRADERS,
        [
            (1, 1, "ADA-USDT", True, 1, day(0), day(0), 10, 1, 2, -20, 0),
            (1, 1, "ADA-USDT", False, 1, day(1), day(1), 10, 0, 3, 30, 0),
            (1, 2, "ADA-USDT", True, 2, day(31), day(33), 13, 5 / 13, 28 / 13, -28, 0),
        ],
    ),
    "dominant_accounts": Case(
        {
            "fills": [ada(0, "buy", 1, 1, account) for account in [1] * 37 + [2, 2, 3]]
            * 2
        },
        [("ADA", 1, 40, 37), ("ADA", 2, 40, 2)],
    ),
}


def round_rows(rows: list[tuple]) -> list[tuple]:
    """Round numbers to four decimal places to ignore the 1 ms weight of a trade's last fill."""
    return [
        tuple(
            round(float(value), 4) if type(value) in (int, float) else value
            for value in row
        )
        for row in rows
    ]


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, expected, columns, condition = CASES[name]
    result_df = bind_dates(jobs()[name])(spark, write_inputs(tmp_path, **tables))
    assert_rows(
        round_rows(to_tuples(result_df.where(condition).select(*columns.split()))),
        round_rows(expected),
    )
