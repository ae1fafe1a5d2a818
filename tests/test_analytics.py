"""Tests for reports with no SQL equivalent, using reference implementations and exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from fillbook.analytics.internal_rate import compute_money_weighted_returns
from fillbook.plans.inputs import Inputs
from fillbook.plans.market import jobs as market
from fillbook.plans.performance import jobs as performance
from tests import plain_loops
from tests.builders import DAY, fill, write_inputs
from tests.comparison import assert_rows, to_tuples


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_average_cost(spark, data_dir):
    assert_rows(
        performance.average_cost(spark, data_dir), plain_loops.average_cost(data_dir)
    )


def test_average_cost_of_oversized_accounts(spark, odd_dir, tiny_slices):
    assert_rows(
        performance.average_cost(spark, odd_dir), plain_loops.average_cost(odd_dir)
    )


def assert_rates(result_df, data_dir: str) -> None:
    actual = sorted(to_tuples(result_df))
    expected = sorted(plain_loops.money_weighted_returns(data_dir))
    assert_rows(actual, expected)
    rates = [row[-1] for row in expected]
    assert rates and [row[-1] for row in actual] == pytest.approx(
        rates, rel=1e-9, abs=1e-10
    )


def test_money_weighted_returns(spark, data_dir):
    assert_rates(performance.money_weighted_returns(spark, data_dir), data_dir)


@pytest.mark.parametrize("max_packed", [2, 100])
def test_extreme_returns_in_short_and_long_trades(spark, tmp_path, max_packed):
    # Each trade is a list of (seconds, price) fills: the first half are buys, the rest are sells.
    trades = [
        [(0, 2), (60, 2e9)],
        [(0, 2), (100 * DAY, 2)],
        [(0, 2), (150 * DAY, 1e9), (150 * DAY + 60, 2), (170 * DAY, 2)],
        [(0, 2), (150 * DAY, 1e6), (150 * DAY + 60, 1e9), (170 * DAY, 2)],
        [(0, 5), (DAY, 7), (3 * DAY, 6), (9 * DAY, 6.000001)],
        [(0, 2), (59, 3)],
    ]
    fills = [
        fill(
            seconds,
            "ADA-USDT",
            "buy" if 2 * index < len(flows) else "sell",
            price,
            1,
            account,
        )
        for account, flows in enumerate(trades)
        for index, (seconds, price) in enumerate(flows)
    ]
    input_dir = write_inputs(tmp_path, fills=fills)
    assert_rates(
        compute_money_weighted_returns(
            Inputs(spark, input_dir).numbered_fills().rows, max_packed
        ),
        input_dir,
    )


def test_multi_hop_usd_rates(spark, data_dir):
    expected = plain_loops.multi_hop_usd_rates(data_dir)
    assert_rows(market.multi_hop_usd_rates(spark, data_dir), expected)


def test_multi_hop_rates_resolve_long_chains_but_not_cycles(spark, tmp_path):
    chain = ["USDC", *"ABCDEF"]
    pairs = [f"{coin}-{quote}" for quote, coin in zip(chain, chain[1:], strict=False)]
    fills = [fill(0, pair, "buy", 2, 1) for pair in (*pairs, "X-Y", "Y-X")]
    rates_df = market.multi_hop_usd_rates(spark, write_inputs(tmp_path, fills=fills))
    expected = [(coin, 2.0**hops) for hops, coin in enumerate(chain)]
    assert_rows(
        rates_df.select("currency", "usd_rate"), [*expected, ("X", None), ("Y", None)]
    )


def test_return_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    returns = defaultdict(list)
    for trade in plain_loops.run_sql_step("closed_trades", data_dir):
        if not trade["unpriced_fills"] and trade["investment"] >= 1:
            for group in (("coin", trade["coin"]), ("total", None)):
                returns[group].append(trade["pnl"] / trade["investment"])
    actual = to_tuples(performance.return_quantiles(spark, data_dir))
    assert_rows(
        [row[:3] for row in actual], [(*group, len(r)) for group, r in returns.items()]
    )
    for grain, coin, count, *estimates in actual:
        sorted_returns = sorted(returns[grain, coin])
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), estimates, strict=True
        ):
            low = sorted_returns[max(math.floor((quantile - 0.01) * count), 1) - 1]
            high = sorted_returns[min(math.ceil((quantile + 0.01) * count), count) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_active_account_counts_are_close_to_exact(spark, data_dir):
    accounts = defaultdict(set)
    fill_counts = Counter()
    for row in plain_loops.run_sql_step("load_fills", data_dir):
        accounts[row["coin"], row["created_at"].date()].add(row["account_id"])
        fill_counts[row["coin"], row["created_at"].date()] += 1
    actual = to_tuples(market.active_account_counts(spark, data_dir))
    assert_rows(
        [row[:3] for row in actual],
        [(*key, count) for key, count in fill_counts.items()],
    )
    for coin, day, _, daily_count, trailing_count in actual:
        trailing_accounts = set().union(
            *(accounts[coin, day - timedelta(lag)] for lag in range(30))
        )
        assert daily_count == pytest.approx(len(accounts[coin, day]), rel=0.03)
        assert trailing_count == pytest.approx(len(trailing_accounts), rel=0.03)


def test_job_fails_when_rate_solver_does_not_converge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fillbook.analytics.internal_rate._MAX_STEPS", 0)
    fills = [fill(day * DAY, "ADA-USDT", "buy", 2, 5) for day in (0, 1)]
    input_dir = write_inputs(
        tmp_path, fills=[*fills, fill(2 * DAY, "ADA-USDT", "sell", 3, 10)]
    )
    with pytest.raises(Exception, match="No rate was found for trade 1 ADA 1"):
        performance.money_weighted_returns(spark, input_dir).collect()
