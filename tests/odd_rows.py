"""A small synthetic exchange dataset with many edge-case and deliberately corrupted rows.

Timestamps are sampled from a few dozen values so that ties are common. Many fall on a day, month
or reporting period boundary. Amounts are binary fractions, so sums don't depend on row order.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import timedelta
from random import Random

from tests.builders import DAY, START, at, page_fetch, fill, item, poll, sheet, wallets

SKEWED_ACCOUNT = 1

_PAIRS = (
    ["ADA-USDT"] * 4 + ["XRP-BTC"] * 3 + ["ADA-USDC", "BTC-USDT", "DOT-ETH", "Ž界-USDT"]
)
_EDGE_CASE_PAIRS = [
    None,
    "",
    "-",
    "-USDT",
    "ADA-",
    "ADAUSDT",
    "ada-usdt",
    " ADA-USDT",
    "ADA-USDT-OLD",
    "XRP-USDT",
    "USDC-USDT",
    "USDT-BTC",
    "ETH-USDT",
    "ETH-BTC",
    "BTC-USDC",
    "SOL-DOT",
    "AAA-BBB",
    "BBB-AAA",
]
_COINS = ["ADA", "XRP", "BTC", "ETH", "DOT", "Ž界", "USDT", ""]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -2.0, 0.0625, 4096.0]
_EDGE_CASE_NUMBER_TEXT = [
    None,
    "",
    "NaN",
    "Infinity",
    "7d",
    "1,250.5",
    "0x10",
    "1e999",
    "2\n",
    " 4 ",
    "+.5",
    "2.",
    "25E-2",
    "0",
    "-1",
]
_BOUNDARY_DAYS = [-3, 0, 31, 69, 121, 152, 168, 175, 182, 184]
_HEADER = ["Coin", "Investment", "PNL", "Open Time", "Close Time"]


def generate_edge_case_inputs(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    timestamps = [
        day * DAY + offset for day in _BOUNDARY_DAYS for offset in (-0.001, 0)
    ]
    timestamps += [
        rng.randrange(182 * 24) * 3600 + rng.choice([0, 0.25]) for _ in range(40)
    ]
    timestamps += [day * DAY + 60 for day in range(150, 182, 4)]
    fills = _generate_fills(rng, timestamps)
    snapshot = _generate_wallets(rng, fills)
    return {
        "fills": _with_duplicates(rng, fills),
        "fill_pages": _with_duplicates(rng, _generate_pages(rng, fills, timestamps)),
        "wallets": snapshot,
        "wallet_polls": _with_duplicates(
            rng, _generate_readings(rng, snapshot, timestamps)
        ),
        "price_polls": _with_duplicates(rng, _generate_polls(rng, timestamps)),
        "sheet_rows": _generate_sheets(rng, timestamps),
    }


def _sample_with_edge_cases(
    rng: Random, typical: list, edge_cases: list, edge_case_rate: float = 0.15
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical)


def _random_number_text(rng: Random) -> str | None:
    return _sample_with_edge_cases(
        rng, ["1", "2", "2.5", "4"], _EDGE_CASE_NUMBER_TEXT, 0.25
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _generate_fills(rng: Random, timestamps: list[float]) -> list[dict]:
    rows = []
    for _ in range(700):
        seconds = rng.choice(timestamps)
        price = _sample_with_edge_cases(
            rng, [1.0, 2.0, 2.5, 3.0, 8.0], _EDGE_CASE_NUMBERS, 0.08
        )
        size = _sample_with_edge_cases(
            rng, [1.0, 1.0, 1.0, 2.0], _EDGE_CASE_NUMBERS[:-1], 0.08
        )
        delay = _sample_with_edge_cases(
            rng, [0, 900], [-1, 901, 9 * DAY, 31 * DAY], 0.3
        )
        rows.append(
            fill(
                seconds,
                _sample_with_edge_cases(rng, _PAIRS, _EDGE_CASE_PAIRS),
                _sample_with_edge_cases(
                    rng, ["buy", "sell"], [None, "BUY", " buy", ""], 0.04
                ),
                price,
                size,
                account=_sample_with_edge_cases(
                    rng, list(range(2, 12)), [SKEWED_ACCOUNT], 0.4
                ),
                funds=_sample_with_edge_cases(
                    rng, [(price or 0) * (size or 0)], _EDGE_CASE_NUMBERS
                ),
                fee=_sample_with_edge_cases(rng, [0.125], _EDGE_CASE_NUMBERS),
                order_id=_sample_with_edge_cases(rng, [1, 2, 3], [None]),
                liquidity=_sample_with_edge_cases(
                    rng, ["maker", "taker"], [None, "Maker"]
                ),
                landed_at=at(seconds + delay),
            )
        )
    return rows


def _generate_wallets(rng: Random, fills: list[dict]) -> list[dict]:
    net_positions = defaultdict(float)
    for row in fills:
        if row["symbol"] is not None and math.isfinite(row["size"] or 0):
            sign = 1 if row["side"] == "buy" else -1
            net_positions[row["account_id"], row["symbol"].split("-")[0]] += sign * (
                row["size"] or 0
            )
    rows = []
    for account in (*range(1, 11), 20):
        for coin in _COINS:
            if rng.random() < 0.85:
                rows += wallets(account, **{coin: net_positions[account, coin]})
        for coin in rng.sample([*_COINS, None, "ada", "IDLE"], 3):
            amounts = {
                name: _random_number_text(rng)
                for name in ("balance", "available", "holds")
            }
            rows.append({**wallets(account, any=0)[0], "currency": coin, **amounts})
    return rows


def _generate_readings(
    rng: Random, snapshot: list[dict], timestamps: list[float]
) -> list[dict]:
    poll_times = rng.sample(timestamps, 12)
    polled_wallets = [
        wallet for wallet in snapshot if wallet["account_id"] in (1, 2, 3, 20)
    ]
    readings = [
        (wallet, seconds)
        for wallet in polled_wallets
        for seconds in rng.choices(poll_times, k=10)
    ]
    readings += [(polled_wallets[0], seconds) for seconds in timestamps]
    return [
        {
            **wallet,
            "reading_id": reading_id,
            "polled_at": at(seconds),
            "currency": _sample_with_edge_cases(
                rng, [wallet["currency"]], [None], 0.05
            ),
            "balance": _random_number_text(rng),
        }
        for reading_id, (wallet, seconds) in enumerate(readings)
    ]


def _generate_polls(rng: Random, timestamps: list[float]) -> list[dict]:
    rows = []
    for seconds in rng.choices([s for s in timestamps if s > 0], k=90):
        coins = rng.choices([coin for coin in _COINS if coin != "DOT"], k=9)
        values = [
            _sample_with_edge_cases(
                rng, [_random_number_text(rng)], [3, 1.5, True, [1]]
            )
            for _ in coins
        ]
        entries = (
            f"{json.dumps(c)}: {json.dumps(v)}"
            for c, v in zip(coins, values, strict=True)
        )
        body = "{" + ", ".join(entries) + "}"
        invalid_bodies = [
            None,
            "",
            "{}",
            "null",
            "<p>busy</p>",
            body[:-1],
            body + " x",
            f"[{body}]",
        ]
        rows.append(poll(seconds, _sample_with_edge_cases(rng, [body], invalid_bodies)))
    latest_body = '{"ADA": "9", "XRP": 0.5, "BTC": "n/a", "": "2", "Ž界": "-1", "ETH": "0", "ADA": " 5 "}'
    return [
        *rows,
        poll(185 * DAY, {"ADA": 1}),
        poll(185 * DAY, latest_body),
        poll(186 * DAY, latest_body[:-1]),
    ]


def _generate_pages(
    rng: Random, fills: list[dict], timestamps: list[float]
) -> list[dict]:
    weekly_items = defaultdict(list)
    for row in fills:
        if row["account_id"] <= 4 and rng.random() < 0.8:
            seconds = _sample_with_edge_cases(
                rng, [(row["created_at"] - START).total_seconds()], timestamps, 0.05
            )
            source_id = row["fill_id"]
            fill_id = _sample_with_edge_cases(
                rng, [source_id], [source_id + 10**9] * 4 + [None, str(source_id), 1.5]
            )
            numeric_fields = {
                name: _sample_with_edge_cases(
                    rng, [str(row[name])], [*_EDGE_CASE_NUMBER_TEXT, 2, 0.5], 0.1
                )
                for name in ("price", "size", "funds")
            }
            symbol = _sample_with_edge_cases(
                rng, [row["symbol"]], _EDGE_CASE_PAIRS, 0.05
            )
            entry = item(
                fill_id, seconds, symbol=symbol, side=row["side"], **numeric_fields
            )
            account = _sample_with_edge_cases(rng, [row["account_id"]], [30], 0.03)
            weekly_items[account, seconds // (7 * DAY)].append(
                _sample_with_edge_cases(rng, [entry], [None, 5, {}], 0.03)
            )
    rows = []
    for (account, week), items in weekly_items.items():
        totals = {"totalNum": len(items), "totalPage": math.ceil(len(items) / 4)}
        for page in range(totals["totalPage"]):
            page_items = items[
                4 * page : 4 * page + _sample_with_edge_cases(rng, [4], [5])
            ]
            for _ in range(_sample_with_edge_cases(rng, [1], [0, 2, 3], 0.3)):
                reported_totals = _sample_with_edge_cases(
                    rng, [totals], [{"totalNum": "4"}, {"totalPage": None}], 0.1
                )
                row = page_fetch(
                    page_items,
                    page + 1,
                    week,
                    rng.choice([1, 2]),
                    account,
                    **reported_totals,
                )
                body = row["body"]
                invalid_bodies = [
                    None,
                    body[:-9],
                    body + "}",
                    '{"code": "429"}',
                    '{"items": {}}',
                    "busy",
                ]
                rows.append(
                    {
                        **row,
                        "body": _sample_with_edge_cases(rng, [body], invalid_bodies),
                    }
                )
                page_items = page_items[::-1]
    return [
        *rows,
        page_fetch([], week=3.5, totalPage=0),
        page_fetch([], account=31, totalPage=0),
    ]


def _generate_sheets(rng: Random, timestamps: list[float]) -> list[dict]:
    def generate_time_cell(seconds: float) -> str | None:
        t = START + timedelta(seconds=seconds)
        valid_times = [
            f"{t:%m/%d/%Y %H:%M:%S.%f}",
            f"{t.month}/{t.day}/{t.year} {t.hour}:{t:%M:%S}",
            f"{t:%Y-%m-%dT%H:%M:%S}.5Z",
            f"{t:%Y-%m-%d %H:%M:%S}",
        ]
        invalid_times = [
            None,
            "",
            "soon",
            "2/30/2024 1:00:00",
            "2024-01-02",
            "1/2/2024 24:00:00",
        ]
        return _sample_with_edge_cases(rng, valid_times, invalid_times, 0.2)

    rows = []
    for account, row_count in (
        (1, 60),
        (2, 8),
        (3, 5),
        (4, 0),
        (5, 1),
        (6, 3),
        (20, 2),
    ):
        header = rng.sample([*_HEADER, "Notes", "Return", "PNL"], 8)
        template = ["=C2/B2" if name == "Return" else "" for name in header]
        body = []
        for _ in range(row_count):
            open_time = rng.choice([s for s in timestamps if s < 130 * DAY])
            cells = {
                "Coin": _sample_with_edge_cases(rng, _COINS, [None, " ADA", "ada"]),
                "Investment": _sample_with_edge_cases(
                    rng, ["$10", "2.5"], ["$1,234.5", *_EDGE_CASE_NUMBER_TEXT]
                ),
                "PNL": _sample_with_edge_cases(
                    rng, ["-$5.25", "3"], _EDGE_CASE_NUMBER_TEXT
                ),
                "Open Time": generate_time_cell(open_time),
                "Close Time": generate_time_cell(open_time + rng.choice([0, DAY])),
                "Notes": 'a "note",\nover two lines',
            }
            row = [cells.get(name, "") for name in header]
            body.append(
                _sample_with_edge_cases(rng, [row], [[], row[:3], [None] * 8, [""] * 8])
            )
        rows += sheet(header, template, *body, account=account)
    trade = ["ADA", "1", "2", "1/2/2024 3:04:05"]
    rows += sheet(_HEADER, account=7)
    rows += sheet(
        ["Coin", None, "pnl", "Open Time", "Close Time"], [], trade, account=8
    )
    return rows + sheet(_HEADER, [], trade, account=9)[1:]
