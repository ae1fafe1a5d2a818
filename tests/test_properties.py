"""Check ledger invariants on edge-case and malformed input."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fillbook.plans.ledger import jobs
from tests.builders import write_inputs
from tests.comparison import assert_rows, to_tuples
from tests.odd_rows import SKEWED_ACCOUNT, generate_edge_case_inputs


def test_final_holding_matches_balance(spark, odd_dir):
    offsets = {row[:2]: row for row in jobs.balance_offsets(spark, odd_dir).collect()}
    positions_df = jobs.anchor_positions(spark, odd_dir).dropna(subset="holding")
    final_holdings = {}
    for row in positions_df.orderBy("created_at", "fill_id").collect():
        key = row.account_id, row.coin
        assert row.holding - row.running_quantity == pytest.approx(
            offsets[key].unexplained
        )
        final_holdings[key] = row.holding
    assert final_holdings and final_holdings == {
        key: offsets[key].balance for key in final_holdings
    }


def test_trades_cover_all_fills_and_only_latest_can_be_open(spark, odd_dir):
    quote_trades_df = jobs.quote_coin_trades(spark, odd_dir).drop("quote_fills")
    trades = {
        row[:3]: row
        for row in jobs.rebuild_trades(spark, odd_dir).union(quote_trades_df).collect()
    }
    cash_by_trade = defaultdict(float)
    cash_flows_df = jobs.price_fills(spark, odd_dir).select("fill_id", "cash_usd")
    for row in (
        jobs.trade_fills(spark, odd_dir).join(cash_flows_df, "fill_id").collect()
    ):
        cash_by_trade[row.account_id, row.coin, row.trade_no] += row.cash_usd or 0
    assert cash_by_trade.keys() == trades.keys()
    for (account, coin, trade_no), trade in trades.items():
        if trade.close_time is None:
            assert (account, coin, trade_no + 1) not in trades
        else:
            assert trade.pnl == pytest.approx(cash_by_trade[account, coin, trade_no])


def test_trades_are_independent_of_row_order_and_other_accounts(spark, tmp_path):
    tables = generate_edge_case_inputs(seed=2)
    all_trades_df = jobs.rebuild_trades(spark, write_inputs(tmp_path / "all", **tables))
    account_fills = [
        row for row in reversed(tables["fills"]) if row["account_id"] == SKEWED_ACCOUNT
    ]
    account_trades_df = jobs.rebuild_trades(
        spark, write_inputs(tmp_path / "one", **{**tables, "fills": account_fills})
    )
    assert_rows(
        account_trades_df,
        [row for row in to_tuples(all_trades_df) if row[0] == SKEWED_ACCOUNT],
    )
