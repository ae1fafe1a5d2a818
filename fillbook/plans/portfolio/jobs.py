"""Current and historical holdings, invested capital and portfolio risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fillbook.analytics import holdings, risk
from fillbook.plans.inputs import Inputs


def holdings_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down account value into cash, intermediaries, open trades, dust and untracked coins."""
    inputs = Inputs(spark, data_dir)
    return holdings.holdings_breakdown(
        inputs.balances, inputs.quotes, inputs.trades(), inputs.marks
    )


def daily_portfolio_value(
    spark: SparkSession, data_dir: str, *, start: date, end: date
) -> DataFrame:
    """Compute the end-of-day value of each account's traded coins, including days without fills."""
    inputs = Inputs(spark, data_dir)
    return holdings.daily_portfolio_value(
        inputs.fills, inputs.balances, inputs.quotes, inputs.past_marks, start, end
    )


def month_end_open_trades(
    spark: SparkSession, data_dir: str, *, start: date, end: date
) -> DataFrame:
    """Build month-end snapshots of open trades, valued at the prices as of each month end."""
    inputs = Inputs(spark, data_dir)
    numbered_fills = inputs.numbered_fills().rows
    return holdings.month_end_open_trades(numbered_fills, inputs.past_marks, start, end)


def peak_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's peak invested capital and maximum number of concurrent open trades."""
    return holdings.peak_capital(Inputs(spark, data_dir).numbered_fills())


def coin_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open trade exposure per coin and measure its concentration."""
    return risk.coin_exposure(Inputs(spark, data_dir).valued_trades())


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one-day value at risk of each account's open trades from historical returns."""
    inputs = Inputs(spark, data_dir)
    return risk.value_at_risk(inputs.valued_trades(), inputs.marks, inputs.past_marks)
