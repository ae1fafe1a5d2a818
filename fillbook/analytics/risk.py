"""Risk metrics for open trades: concentration per coin and daily value at risk per account."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import total
from fillbook.functions.times import SECONDS_PER_DAY, utc_midnight
from fillbook.operators.marks import MarkIndex
from fillbook.operators.relational import spread, repartitioned_lookup, top_n_per_key
from fillbook.operators.trades import open_trades
from fillbook.storage.scratch import materialize

TOP_HOLDERS = 10
# The loss tail is the worst 1 in 20 days, so its cutoff is the 95% value at risk.
TAIL_ONE_IN = 20


def coin_exposure(valued_trades: DataFrame) -> DataFrame:
    """Aggregate open trades per coin, including the top holders' share of long units."""
    balance = F.col("balance")
    holdings = materialize(
        open_trades(valued_trades).select(
            "account_id", "coin", "balance", "value_usd", "pnl"
        ),
        "holdings",
    )
    coin_totals = holdings.groupBy("coin").agg(
        F.count("*").alias("open_trades"),
        total(balance, balance > 0).alias("long_units"),
        total(-balance, balance < 0).alias("short_units"),
        F.sum("value_usd").alias("net_value_usd"),
        F.sum("pnl").alias("unrealized_pnl"),
    )
    top_holders = (
        top_n_per_key(
            holdings.where(balance > 0),
            ["coin"],
            TOP_HOLDERS,
            balance.desc(),
            "account_id",
        )
        .groupBy("coin")
        .agg(
            F.min_by("account_id", "place").alias("largest_holder"),
            F.sum(balance).alias("units"),
        )
    )
    return (
        coin_totals.join(top_holders, "coin", "left")
        .withColumn("top_ten_share", F.try_divide("units", "long_units"))
        .drop("units")
    )


def compute_daily_returns(coins: DataFrame, marks: MarkIndex, days: range) -> DataFrame:
    """Compute each coin's return (``move``) per epoch ``day``, using 0 if a mark is missing."""
    date = F.date_from_unix_date("day")
    coin_days = coins.select(
        "coin", F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))).alias("day")
    )
    coin_days = marks.as_of(coin_days, "coin", utc_midnight(date), opening="mark_usd")
    coin_days = marks.as_of(
        coin_days, "coin", utc_midnight(F.date_add(date, 1)), closing="mark_usd"
    )
    daily_return = F.coalesce(F.col("closing") / F.col("opening") - 1, F.lit(0.0))
    return coin_days.select("coin", "day", daily_return.alias("move"))


def value_at_risk(
    valued_trades: DataFrame, current_marks: DataFrame, mark_history: MarkIndex
) -> DataFrame:
    """Compute the one-day value at risk of each account's open trades by historical simulation.

    Each day of the mark history is one scenario. Holdings are repartitioned by account before the
    join expands them by day, so the scenarios are never shuffled when the daily returns are
    broadcast. The number of tasks scales with the number of scenarios.
    """
    first_day, last_day = (
        micros // (SECONDS_PER_DAY * 1_000_000)
        for micros in (mark_history.first_micros, mark_history.last_micros)
    )
    days = range(first_day, last_day + 1)
    daily_returns = materialize(
        compute_daily_returns(current_marks, mark_history, days), "moves"
    )
    holdings = valued_trades.select("account_id", "coin", "value_usd").dropna(
        subset="value_usd"
    )
    holdings = materialize(holdings, "holdings")
    estimated_rows = holdings.agg(F.approx_count_distinct("account_id")).first()[
        0
    ] * len(days)
    holdings = spread(holdings, ["account_id"], estimated_rows)
    scenarios = (
        repartitioned_lookup(
            holdings, daily_returns, ["coin"], "inner", ["account_id"], estimated_rows
        )
        .groupBy("account_id", "day")
        .agg(
            F.count("*").alias("valued_trades"),
            F.sum("value_usd").alias("net_value_usd"),
            F.sum(-F.col("value_usd") * F.col("move")).alias("loss"),
        )
    )
    tail_scenarios = top_n_per_key(
        scenarios, ["account_id"], math.ceil(len(days) / TAIL_ONE_IN), F.desc("loss")
    )
    loss = F.when(F.lit(mark_history.most_marks > 0), F.col("loss"))
    return tail_scenarios.groupBy("account_id").agg(
        F.max("valued_trades").alias("valued_trades"),
        F.max("net_value_usd").alias("net_value_usd"),
        F.max(loss).alias("worst_loss"),
        F.min(loss).alias("loss_95"),
        F.avg(loss).alias("tail_mean_loss"),
    )
