"""Trading activity per coin: active account counts and account concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.analytics.results import TRAILING_DAYS
from fillbook.functions.times import utc_date
from fillbook.operators.relational import top_n_per_key

# 2**14 buckets keep a sketch near 8 KB and its standard error below one percent.
_HLL_LG_CONFIG_K = 14


def count_active_accounts(fills: DataFrame) -> DataFrame:
    """Estimate the distinct accounts trading each coin, per day and over the trailing 30 days.

    Each day is aggregated into one HyperLogLog sketch, and the trailing count merges those sketches.
    """
    trailing_window = (
        Window.partitionBy("coin")
        .orderBy(F.unix_date("fill_date"))
        .rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    )
    daily_sketches = fills.groupBy(
        "coin", utc_date("created_at").alias("fill_date")
    ).agg(
        F.count("*").alias("fill_count"),
        F.hll_sketch_agg("account_id", _HLL_LG_CONFIG_K).alias("accounts"),
    )
    return daily_sketches.select(
        "coin",
        "fill_date",
        "fill_count",
        F.hll_sketch_estimate("accounts").alias("accounts_day"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts").over(trailing_window)).alias(
            "accounts_30d"
        ),
    )


def dominant_accounts(fills: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return accounts with at least ``min_percent`` of a coin's fills, using exact counts.

    Only a coin's top ``100 / min_percent`` accounts by fill count can reach that share, so only
    those are compared with its total.
    """
    account_counts = fills.groupBy("coin", "account_id").agg(
        F.count("*").alias("estimated_fills")
    )
    coin_totals = account_counts.groupBy("coin").agg(
        F.sum("estimated_fills").alias("coin_fills")
    )
    return (
        top_n_per_key(
            account_counts, ["coin"], 100 // min_percent, F.desc("estimated_fills")
        )
        .join(coin_totals, "coin")
        .where(100 * F.col("estimated_fills") >= min_percent * F.col("coin_fills"))
        .select("coin", "account_id", "coin_fills", "estimated_fills")
    )
