"""Order execution summaries and slippage against mark prices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.audits.prices import OFF_MARKET_FACTOR, with_recent_mark
from fillbook.functions.numbers import total
from fillbook.operators.marks import MarkIndex


def order_executions(priced_fills: DataFrame) -> DataFrame:
    """Aggregate fills per order into filled size, average price, time range and USD cash flow."""
    size, price = F.col("size"), F.col("price")
    filled_size = total(size, size > 0)
    is_valid = (size > 0) & (price > 0)
    maker_size = total(size, (size > 0) & (F.col("liquidity") == "maker"))
    return (
        priced_fills.where(F.col("order_id").isNotNull())
        .groupBy("account_id", "order_id", "symbol", "is_buy")
        .agg(
            F.count("*").alias("fill_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            filled_size.alias("filled_size"),
            F.try_divide(maker_size, filled_size).alias("maker_share"),
            F.try_divide(total(price * size, is_valid), total(size, is_valid)).alias(
                "mean_price"
            ),
            total("cash_usd").alias("cash_usd"),
            F.count_if(F.col("cash_usd").isNull()).alias("unpriced_fills"),
        )
    )


def compute_slippage(
    priced_fills: DataFrame, marks: MarkIndex, max_age: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Compute slippage against the mark price, per coin and liquidity role.

    Off-market fills are excluded because they indicate data errors rather than poor execution.
    """
    price = F.col("price_usd")
    mark = F.col("mark_usd")
    liquidity = F.col("liquidity")
    liquidity_role = F.when(liquidity.isin("maker", "taker"), liquidity).otherwise(
        "other"
    )
    return (
        with_recent_mark(priced_fills.where(F.col("size") > 0), marks, max_age)
        .where(price.between(mark / OFF_MARKET_FACTOR, mark * OFF_MARKET_FACTOR))
        .groupBy("coin", liquidity_role.alias("liquidity"))
        .agg(
            F.count("*").alias("fill_count"),
            F.sum(F.col("size") * mark).alias("volume_usd"),
            F.sum(F.col("quantity") * (price - mark)).alias("cost_usd"),
        )
        .withColumn("cost_bps", F.try_divide(10_000 * F.col("cost_usd"), "volume_usd"))
    )
