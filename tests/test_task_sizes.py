"""Jobs with row fan-out or repeated sorts distribute their rows across enough partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.operators import relational
from fillbook.plans.ledger import jobs as ledger
from fillbook.plans.portfolio import jobs as portfolio
from fillbook.plans.sql import statement
from tests.builders import DAY, fill, poll, setting, wallets, write_inputs
from tests.comparison import assert_matches_sql
from tests.dates import DATES

ACCOUNTS = range(120)


@pytest.fixture(scope="module")
def traders_dir(tmp_path_factory) -> str:
    orders = (("ADA-USDT", "buy", 5), ("XRP-USDT", "buy", 7), ("ADA-USDT", "sell", 2))
    return write_inputs(
        tmp_path_factory.mktemp("traders"),
        fills=[
            fill(account + day * DAY, symbol, side, 2, size, account)
            for account in ACCOUNTS
            for day, (symbol, side, size) in enumerate(orders)
        ],
        wallets=[
            row
            for account in ACCOUNTS
            for row in wallets(account, ADA=3 + account, XRP=7)
        ],
        price_polls=[
            poll(day * DAY, {"ADA": f"{2 + day % 7}", "XRP": "3"}) for day in range(30)
        ],
    )


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    with setting(spark, "spark.fillbook.taskRows", "300"):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch) -> Iterator[None]:
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def share_of_largest_task(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_value_at_risk_avoids_partition_skew(spark, traders_dir, either_join):
    result_df = portfolio.value_at_risk(spark, traders_dir)
    assert share_of_largest_task(result_df) < 0.3
    assert assert_matches_sql(
        result_df, statement("value_at_risk"), traders_dir
    ) == len(ACCOUNTS)


def test_trade_fills_avoids_partition_skew_across_sorts(
    spark, traders_dir, either_join
):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    for key in ("spark.fillbook.taskRows", "spark.sql.autoBroadcastJoinThreshold"):
        new_session.conf.set(key, spark.conf.get(key))
    result_df = ledger.trade_fills(new_session, traders_dir)
    assert share_of_largest_task(result_df) < 0.3
    assert assert_matches_sql(
        result_df, statement("trade_fills"), traders_dir
    ) == 3 * len(ACCOUNTS)


def test_daily_portfolio_value_avoids_partition_skew(spark, traders_dir, either_join):
    date_range = {name: DATES[name] for name in ("start", "end")}
    result_df = portfolio.daily_portfolio_value(spark, traders_dir, **date_range)
    assert share_of_largest_task(result_df) < 0.3
    row_count = assert_matches_sql(
        result_df, statement("daily_portfolio_value"), traders_dir
    )
    assert row_count == 182 * len(ACCOUNTS)
