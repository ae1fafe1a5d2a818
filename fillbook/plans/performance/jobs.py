"""PnL by account, period, coin and lot, and PnL attribution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fillbook.analytics import attribution, internal_rate, lots, results
from fillbook.plans.inputs import Inputs


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realised and unrealised PnL, wins, losses and open capital per account."""
    return results.account_totals(Inputs(spark, data_dir).valued_trades())


def monthly_coin_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum realised PnL by month and coin, with subtotals and a grand total."""
    return results.monthly_coin_pnl(Inputs(spark, data_dir).trades())


def daily_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily realised PnL, with its rolling 30-day total and drawdown."""
    return results.daily_realized_pnl(Inputs(spark, data_dir).trades())


def win_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's longest winning and losing streaks, and its current streak."""
    return results.win_loss_streaks(Inputs(spark, data_dir).trades())


def best_and_worst_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten and bottom ten closed trades by PnL for each coin."""
    return results.best_and_worst_trades(Inputs(spark, data_dir).trades())


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts each month by return on invested capital."""
    return results.monthly_leaderboard(Inputs(spark, data_dir).trades())


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of trade returns per coin and overall."""
    return results.compute_return_quantiles(Inputs(spark, data_dir).trades())


def holding_time_survival(
    spark: SparkSession, data_dir: str, *, as_of: datetime
) -> DataFrame:
    """Estimate holding-time survival per coin, treating open trades as right-censored."""
    return results.holding_time_survival(Inputs(spark, data_dir).trades(), as_of)


def pnl_after_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's PnL net of exchange fees, which the ledger ignores."""
    inputs = Inputs(spark, data_dir)
    return attribution.pnl_after_fees(inputs.reported_fills("fee"), inputs.marks)


def cross_rate_pnl_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cross-rate trade PnL to price moves in the coin and the intermediary currency."""
    return attribution.cross_rate_pnl_split(Inputs(spark, data_dir).reported_fills())


def trade_price_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's maximum rise and fall from the entry price while each trade was open."""
    inputs = Inputs(spark, data_dir)
    return attribution.compute_price_excursions(
        inputs.reported_fills(), inputs.past_marks
    )


def money_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for each closed trade's daily internal rate of return."""
    return internal_rate.compute_money_weighted_returns(
        Inputs(spark, data_dir).numbered_fills().rows
    )


def fifo_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains per lot by matching sales to purchases in FIFO order."""
    return lots.fifo_gains(Inputs(spark, data_dir).priced_fills("size"))


def average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's moving average cost basis and the gain realised against it."""
    return lots.compute_average_cost(Inputs(spark, data_dir).priced_fills("size"))
