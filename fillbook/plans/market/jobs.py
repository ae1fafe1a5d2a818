"""Orders, execution cost, trading activity and shared conversion rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillbook.analytics import activity, execution, rate_chains
from fillbook.plans.inputs import Inputs


def order_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fills by their parent order."""
    priced_fills = Inputs(spark, data_dir).priced_fills(
        "order_id", "symbol", "size", "liquidity"
    )
    return execution.order_executions(priced_fills.rows)


def slippage_against_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure slippage against market prices, by coin and by maker or taker."""
    inputs = Inputs(spark, data_dir)
    return execution.compute_slippage(
        inputs.priced_fills("size", "liquidity").rows, inputs.past_marks
    )


def active_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts traded each coin per day and over the trailing 30 days."""
    return activity.count_active_accounts(Inputs(spark, data_dir).fills)


def dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, such as bots, that generate at least 5% of a coin's fills."""
    return activity.dominant_accounts(Inputs(spark, data_dir).fills)


def multi_hop_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly USD rates for all currencies, using multi-hop conversion where needed."""
    return rate_chains.compute_multi_hop_usd_rates(Inputs(spark, data_dir).fills)
