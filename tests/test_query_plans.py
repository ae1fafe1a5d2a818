"""Check the physical plan properties that the main queries need in order to scale."""

from __future__ import annotations

import re
from contextlib import ExitStack

from pyspark.sql import functions as F

from fillbook.operators import sheet_update
from fillbook.operators.relational import first_per_key, lookup_join
from fillbook.plans.inputs import Inputs
from fillbook.sheetbook import FillHistory
from fillbook.storage.scratch import materialize
from tests.builders import setting
from tests.comparison import get_physical_plan
from tests.dates import DATES


def find_plan_nodes(plan: str, node_type: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", node)
    ]


def test_trades_shuffle_fills_once_without_auto_broadcast(spark, small_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(Inputs(spark, small_dir).valued_trades())
    assert sum("fill_id" in node for node in find_plan_nodes(plan, "Exchange")) == 1
    for expensive_op in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "unboundedfollowing",
        "SortAggregate",
    ):
        assert expensive_op not in plan


def test_trade_scans_prune_unused_columns(spark, small_dir):
    scans = "".join(
        find_plan_nodes(
            get_physical_plan(Inputs(spark, small_dir).valued_trades()), "Scan"
        )
    )
    assert "IsNotNull(symbol)" in scans
    for unused_column in (
        "funds",
        "fee",
        "order_id",
        "liquidity",
        "landed_at",
        "available",
        "holds",
    ):
        assert f"{unused_column}#" not in scans


def test_sheet_start_times_do_not_deduplicate_or_shuffle_feed(
    spark, small_dir, monkeypatch
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(sheet_update, "materialize", materialize_spy)
    inputs = Inputs(spark, small_dir)
    as_of = DATES["as_of"]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        start_times = sheet_update.get_sheet_start_times(
            inputs.table("sheet_rows"), inputs.feed, as_of
        )
        recent_fills_plan = get_physical_plan(
            FillHistory.of_feed(inputs.feed).from_starts(start_times, as_of)
        )
    assert any(
        "LeftSemi" in node for node in find_plan_nodes(plans[-1], "BroadcastHashJoin")
    )
    assert not any(
        "fill_id#" in node
        for node in find_plan_nodes(plans[-1] + recent_fills_plan, "Exchange")
    )
    assert "GreaterThanOrEqual(created_at" in recent_fills_plan


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    limit_nodes = find_plan_nodes(
        get_physical_plan(first_per_key(df, ["key"], "id")), "WindowGroupLimit"
    )
    assert any("Partial" in node for node in limit_nodes)


def test_lookup_join_between_aggregates_splits_skewed_partition(spark):
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    df = spark.range(200_000, numPartitions=16).withColumn("key", skewed_key)
    lookup_df = df.groupBy("key").agg(F.max("id").alias("last"))
    result_df = (
        lookup_join(df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("last") - F.col("id")))
    )
    with ExitStack() as stack:
        for name, value in {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }.items():
            stack.enter_context(setting(spark, name, value))
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
