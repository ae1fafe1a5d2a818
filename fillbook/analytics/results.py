"""Trade performance metrics by account, day, month and coin."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.numbers import total
from fillbook.functions.times import (
    timestamp_literal,
    micros_between,
    seconds_between,
    utc_date,
    utc_month,
    count_whole_intervals,
)
from fillbook.operators.relational import top_n_per_key
from fillbook.operators.timeline import Timeline, position, previous, running_max
from fillbook.operators.trades import (
    TRADE_KEY,
    closed_trades,
    filter_comparable_trades,
    filter_fully_priced,
    is_open,
    trade_timeline,
)
from fillbook.rules import EPSILON

TRAILING_DAYS = 30
PERCENTILES = (5, 25, 50, 75, 95)


def is_win() -> Column:
    """Return whether a trade is closed with a profit."""
    return ~is_open() & (F.col("pnl") > EPSILON)


def is_loss() -> Column:
    """Return whether a trade is closed with a loss."""
    return ~is_open() & (F.col("pnl") < -EPSILON)


def account_totals(valued_trades: DataFrame) -> DataFrame:
    """Aggregate each account's trades into one summary row."""
    closed_count = F.count_if(~is_open())
    win_count = F.count_if(is_win())
    return valued_trades.groupBy("account_id").agg(
        closed_count.alias("closed_trades"),
        F.count_if(is_open()).alias("open_trades"),
        F.count_if(F.col("unpriced_fills") > 0).alias("incomplete_trades"),
        F.count_if(F.col("pnl").isNull()).alias("unvalued_trades"),
        win_count.alias("wins"),
        F.count_if(is_loss()).alias("losses"),
        F.try_divide(win_count, closed_count).alias("win_rate"),
        F.avg(seconds_between("open_time", "close_time")).alias("mean_hold_seconds"),
        total("pnl", ~is_open()).alias("realized_pnl"),
        total("pnl", is_open()).alias("unrealized_pnl"),
        total("investment", is_open()).alias("open_investment"),
    )


def monthly_coin_pnl(trades: DataFrame) -> DataFrame:
    """Cube realised PnL by month and coin; ``grain`` identifies the aggregation level."""
    per_account = (
        closed_trades(trades)
        .groupBy("account_id", "coin", utc_month("close_time").alias("close_month"))
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(is_win()).alias("wins"),
            F.sum("pnl").alias("realized_pnl"),
            F.sum("investment").alias("investment"),
        )
    )
    grain = F.get(
        F.lit(["month_coin", "month", "coin", "total"]), F.col("level").cast("int")
    )
    sum_cols = ["wins", "realized_pnl", "investment"]
    return (
        per_account.cube("close_month", "coin")
        .agg(
            F.grouping_id().alias("level"),
            F.count_distinct("account_id").alias("account_count"),
            *(F.sum(name).alias(name) for name in ("trade_count", *sum_cols)),
        )
        .select(
            grain.alias("grain"),
            "close_month",
            "coin",
            "trade_count",
            "account_count",
            *sum_cols,
        )
    )


def daily_realized_pnl(trades: DataFrame) -> DataFrame:
    """Compute realised PnL per account and close date, with trailing sum, running total and drawdown.

    The windows process one row per account and day, regardless of how many trades closed that day.
    """
    daily_window = Window.partitionBy("account_id").orderBy("day")
    trailing_window = daily_window.rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    peak_pnl = F.greatest(F.max("cumulative_pnl").over(daily_window), F.lit(0.0))
    return (
        closed_trades(trades)
        .groupBy("account_id", utc_date("close_time").alias("close_date"))
        .agg(F.count("*").alias("closed_trades"), F.sum("pnl").alias("realized_pnl"))
        .withColumn("day", F.unix_date("close_date"))
        .withColumn("pnl_30d", F.sum("realized_pnl").over(trailing_window))
        .withColumn("cumulative_pnl", F.sum("realized_pnl").over(daily_window))
        .withColumn("drawdown", peak_pnl - F.col("cumulative_pnl"))
        .drop("day")
    )


def win_loss_streaks(trades: DataFrame) -> DataFrame:
    """Compute each account's longest winning and losing streaks and its current streak."""
    outcome = F.col("outcome")
    row_number = F.col("place")
    streak_length = F.col("length")
    outcomes = closed_trades(trades).select(
        *TRADE_KEY,
        "open_time",
        "close_time",
        F.when(is_win(), "win")
        .when(is_loss(), "loss")
        .otherwise("flat")
        .alias("outcome"),
    )
    return (
        trade_timeline(outcomes)
        .scan(place=position(), outcome_before=previous(outcome))
        .scan(
            streak_start=running_max(
                F.when(~outcome.eqNullSafe(F.col("outcome_before")), row_number)
            )
        )
        .rows.withColumn("length", row_number - F.col("streak_start") + 1)
        .groupBy("account_id")
        .agg(
            F.max(F.when(outcome == "win", streak_length).otherwise(0)).alias(
                "longest_wins"
            ),
            F.max(F.when(outcome == "loss", streak_length).otherwise(0)).alias(
                "longest_losses"
            ),
            F.count_if(streak_length == 1).alias("streak_count"),
            F.max_by(outcome, row_number).alias("last_outcome"),
            F.max_by(streak_length, row_number).alias("last_length"),
        )
    )


def best_and_worst_trades(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most and least profitable fully priced trades for each coin."""
    sort_key = F.when(F.col("list_name") == "best", -F.col("pnl")).otherwise(
        F.col("pnl")
    )
    candidates = filter_fully_priced(trades).withColumn(
        "list_name", F.explode(F.lit(["best", "worst"]))
    )
    return top_n_per_key(
        candidates, ["coin", "list_name"], top_n, sort_key, "open_fill_id"
    ).select(
        "coin",
        "list_name",
        "place",
        "account_id",
        "open_fill_id",
        "open_time",
        "close_time",
        "investment",
        "pnl",
    )


def monthly_leaderboard(trades: DataFrame) -> DataFrame:
    """Rank all accounts by monthly return on capital and include the previous month's rank."""
    monthly_returns = (
        filter_comparable_trades(trades)
        .groupBy(utc_month("close_time").alias("close_month"), "account_id")
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("pnl").alias("realized_pnl"),
            F.sum("investment").alias("investment"),
        )
        .withColumn("capital_return", F.col("realized_pnl") / F.col("investment"))
        # Round so that floating-point error doesn't break ties between equal returns.
        .withColumn("rank_by", -F.round("capital_return", 9))
    )
    ranked = Timeline.of(
        monthly_returns, ["close_month"], ["rank_by", "account_id"]
    ).scan(place=position())
    monthly_window = Window.partitionBy("account_id").orderBy("close_month")
    is_consecutive = F.lag("close_month").over(monthly_window) == F.add_months(
        "close_month", -1
    )
    previous_rank = F.when(is_consecutive, F.lag("place").over(monthly_window))
    return ranked.rows.withColumn("previous_place", previous_rank).drop("rank_by")


def compute_return_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate trade return percentiles per coin and overall, within ``1 / accuracy`` rank error."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    trade_return = F.col("pnl") / F.col("investment")
    return (
        filter_comparable_trades(trades)
        .rollup("coin")
        .agg(
            F.when(F.grouping("coin") == 1, "total").otherwise("coin").alias("grain"),
            F.count("*").alias("trade_count"),
            F.percentile_approx(trade_return, probabilities, accuracy).alias("spread"),
        )
        .select(
            "grain",
            "coin",
            "trade_count",
            *(
                F.col("spread")[i].alias(f"p{percent:02}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def holding_time_survival(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each coin's trades still open, by age in days.

    Open trades are right-censored at ``as_of``. The windows process one row per coin and age.
    """
    duration_micros = micros_between(
        "open_time", F.coalesce("close_time", timestamp_literal(as_of))
    )
    age_days = count_whole_intervals(
        F.greatest(duration_micros, F.lit(0)), timedelta(days=1)
    )
    coin_window = Window.partitionBy("coin")
    at_risk = F.sum(F.col("closed_trades") + F.col("open_trades"))
    survival_probability = F.product(1 - F.col("closed_trades") / F.col("at_risk"))
    return (
        trades.groupBy("coin", age_days.alias("age_days"))
        .agg(
            F.count_if(~is_open()).alias("closed_trades"),
            F.count_if(is_open()).alias("open_trades"),
        )
        .withColumn("at_risk", at_risk.over(coin_window.orderBy(F.desc("age_days"))))
        .select("coin", "age_days", "at_risk", "closed_trades", "open_trades")
        .withColumn(
            "still_open_share",
            survival_probability.over(coin_window.orderBy("age_days")),
        )
    )
