"""Check that each job with a SQL equivalent returns the same result as its reference query."""

from __future__ import annotations

from pathlib import Path

import pytest

from fillbook import plans
from fillbook.plans.catalog import jobs
from fillbook.plans.sql import statement
from tests.builders import setting
from tests.comparison import assert_matches_sql
from tests.dates import bind_dates

JOBS = {name: bind_dates(job) for name, job in jobs().items()}
JOBS_WITH_SQL = sorted(
    JOBS.keys() & {path.stem for path in Path(plans.__file__).parent.rglob("*.sql")}
)

# Together, these jobs cover every cumulative calculation and every sort key type.
SLICED_JOBS = [
    "rebuild_trades",
    "trade_fills",
    "trades_with_polled_balances",
    "cross_rate_pnl_split",
    "first_ledger_run",
    "update_sheets",
    "mark_history",
    "wallet_history",
    "fifo_gains",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert assert_matches_sql(JOBS[name](spark, odd_dir), statement(name), odd_dir) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), statement(name), small_dir)


@pytest.mark.parametrize("name", SLICED_JOBS)
def test_matches_sql_with_skewed_accounts(spark, odd_dir, tiny_slices, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), statement(name), odd_dir)


@pytest.mark.parametrize(
    "name", ["rebuild_trades", "update_sheets", "trade_price_excursions"]
)
def test_matches_sql_without_auto_broadcast(spark, odd_dir, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(JOBS[name](spark, odd_dir), statement(name), odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "load_fills",
        "rebuild_trades",
        "update_sheets",
        "publish_report",
        "value_at_risk",
    ],
)
def test_empty_input_returns_empty_result_with_schema(spark, empty_dir, name):
    assert (
        assert_matches_sql(JOBS[name](spark, empty_dir), statement(name), empty_dir)
        == 0
    )
