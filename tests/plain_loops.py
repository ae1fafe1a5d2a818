"""Row-by-row Python reference implementations for results that are hard to express in SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from operator import itemgetter

from fillbook.plans.sql import statement
from tests.comparison import run_sql

STABLECOINS = ("USDT", "USDC")


def run_sql_step(step: str, data_dir: str, *sort_keys: str) -> list[dict]:
    rows = run_sql(statement(step), data_dir).to_pylist()
    return sorted(rows, key=itemgetter(*sort_keys)) if sort_keys else rows


def average_cost(data_dir: str) -> Iterator[tuple]:
    positions = defaultdict(lambda: (0.0, 0.0, 0.0, 0.0))
    for fill in run_sql_step("priced_fills", data_dir, "seq"):
        size = fill["size"] or 0
        price = fill["price_usd"]
        key = (fill["account_id"], fill["coin"])
        if size <= 0 or price is None:
            continue
        units, avg_cost, realized_gain, uncovered = positions[key]
        if fill["is_buy"]:
            avg_cost = (units * avg_cost + size * price) / (units + size)
            positions[key] = units + size, avg_cost, realized_gain, uncovered
        else:
            sold = min(size, units)
            realized_gain += size * price - sold * avg_cost
            positions[key] = (
                units - sold,
                avg_cost,
                realized_gain,
                uncovered + size - sold,
            )
    for key, (units, avg_cost, realized_gain, uncovered) in positions.items():
        yield *key, units, avg_cost if units > 1e-6 else None, realized_gain, uncovered


def money_weighted_returns(data_dir: str) -> Iterator[tuple]:
    trade_key = itemgetter("account_id", "coin", "trade_no")
    cash_flows = defaultdict(list)
    for fill in run_sql_step("numbered_fills", data_dir, "seq"):
        cash_flows[trade_key(fill)].append((fill["created_at"], fill["cash_usd"]))
    for trade in run_sql_step("closed_trades", data_dir):
        if trade["unpriced_fills"]:
            continue
        outflows = [flow for flow in cash_flows[trade_key(trade)] if flow[1] < 0]
        inflows = [flow for flow in cash_flows[trade_key(trade)] if flow[1] > 0]
        if (
            outflows
            and inflows
            and inflows[0][0] - outflows[-1][0] >= timedelta(seconds=60)
        ):
            timed_flows = [
                ((ts - outflows[0][0]) / timedelta(days=1), cash)
                for ts, cash in outflows + inflows
            ]
            totals = (
                abs(sum(cash for _, cash in flows)) for flows in (outflows, inflows)
            )
            yield *trade_key(trade), *totals, _root_by_bisection(timed_flows)


def _root_by_bisection(cash_flows: list[tuple[float, float]]) -> float:
    low, high = -1e7, 1e7
    for _ in range(90):
        rate = (low + high) / 2
        max_exponent = max(-rate * days for days, _ in cash_flows)
        scaled_npv = math.fsum(
            cash * math.exp(-rate * days - max_exponent) for days, cash in cash_flows
        )
        low, high = (rate, high) if scaled_npv > 0 else (low, rate)
    return rate


def multi_hop_usd_rates(data_dir: str) -> Iterator[tuple]:
    weekly_prices = defaultdict(lambda: defaultdict(list))
    for fill in run_sql_step("load_fills", data_dir, "created_at", "fill_id"):
        if fill["quote"] is not None and (fill["price"] or 0) > 0:
            day = fill["created_at"].date()
            weekly_prices[day - timedelta(day.weekday())][
                fill["coin"], fill["quote"]
            ].append(fill["price"])
    for week, pair_prices in weekly_prices.items():
        resolved = dict.fromkeys(STABLECOINS, (0, None, 1.0))
        ranked_pairs = sorted(
            pair_prices, key=lambda pair: (-len(pair_prices[pair]), pair[1])
        )
        for hops in range(len(pair_prices)):
            for coin, quote in ranked_pairs:
                if (
                    coin not in resolved
                    and quote in resolved
                    and resolved[quote][0] == hops
                ):
                    resolved[coin] = (
                        hops + 1,
                        quote,
                        pair_prices[coin, quote][-1] * resolved[quote][2],
                    )
        for currency in {currency for pair in pair_prices for currency in pair}:
            yield week, currency, *resolved.get(currency, (None, None, None))


def trade_notices(data_dir: str) -> Iterator[tuple]:
    rates = {}
    holdings = defaultdict(float)
    open_trades = defaultdict(list)
    for fill in run_sql_step(
        "load_fills", data_dir, "landed_at", "created_at", "fill_id"
    ):
        if fill["size"] is None:
            continue
        key = (fill["account_id"], fill["coin"])
        price = fill["price"]
        if fill["quote"] == "USDT" and price is not None:
            rates[key] = price
        rate = 1 if fill["quote"] in STABLECOINS else rates.get((key[0], fill["quote"]))
        price_usd = None if None in (price, rate) else price * rate
        holdings[key] += fill["quantity"]
        open_trades[key].append(
            (
                fill["fill_id"],
                None if price_usd is None else -fill["quantity"] * price_usd,
            )
        )
        if price_usd is not None and abs(holdings[key] * price_usd) < 1:
            fill_ids, cash_flows = zip(*open_trades.pop(key), strict=True)
            pnl = sum(amount for amount in cash_flows if amount is not None)
            yield fill_ids[-1], *key, fill_ids[0], fill["created_at"], len(
                fill_ids
            ), cash_flows.count(None), pnl
