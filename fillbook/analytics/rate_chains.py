"""USD rates for currencies that convert to a stablecoin only through multiple trading pairs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.times import utc_week
from fillbook.operators.relational import first_per_key, lookup_join
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sources.fills import FILL_ORDER
from fillbook.storage.scratch import materialize


def aggregate_weekly_pairs(fills: DataFrame) -> DataFrame:
    """Compute each pair's weekly closing ``price`` and ``fill_count`` across all accounts."""
    return (
        fills.where(F.col("quote").isNotNull() & (F.col("price") > 0))
        .groupBy(utc_week("created_at").alias("week_start"), "coin", "quote")
        .agg(
            F.max_by("price", F.struct(*FILL_ORDER)).alias("price"),
            F.count("*").alias("fill_count"),
        )
    )


def compute_multi_hop_usd_rates(
    fills: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each currency's weekly USD rate along the shortest path of pairs to a stablecoin.

    Runs a breadth-first search from the stablecoins, for all weeks at once, until an iteration
    finds no new currencies. Ties between equally short paths go to the first pair with the most
    fills. Unreachable currencies have null rates.
    """
    node_key = ["week_start", "currency"]
    hops = F.col("hops")
    pairs = materialize(aggregate_weekly_pairs(fills), "pairs")
    is_stable = rules.is_stable("currency")
    rates = (
        pairs.select(
            "week_start", F.explode(F.array("coin", "quote")).alias("currency")
        )
        .distinct()
        .withColumn("hops", F.when(is_stable, 0))
        .withColumn("via_quote", F.lit(None).cast("string"))
        .withColumn("usd_rate", F.when(is_stable, 1.0))
    )
    for distance in count(1):
        frontier = rates.where(hops == distance - 1).select(
            "week_start", F.col("currency").alias("quote"), "usd_rate"
        )
        paths = lookup_join(pairs, frontier, ["week_start", "quote"], "inner")
        candidate_rates = first_per_key(
            paths, ["week_start", "coin"], F.desc("fill_count"), "quote"
        ).select(
            "week_start",
            F.col("coin").alias("currency"),
            F.lit(distance).alias("hops"),
            F.col("quote").alias("via_quote"),
            (F.col("price") * F.col("usd_rate")).alias("usd_rate"),
        )
        rates = materialize(
            first_per_key(
                rates.union(candidate_rates), node_key, hops.asc_nulls_last()
            ),
            "rates",
        )
        if rates.where(hops == distance).isEmpty():
            break
    return rates
