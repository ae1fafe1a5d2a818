"""Realised gains by cost basis (FIFO and moving average cost) instead of by round trip.

Both methods are usually implemented as a sequential loop that updates inventory for each fill. Here
they are expressed as running sums, so a long history can be processed in partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import total
from fillbook.operators.positions import POSITION_KEY
from fillbook.operators.timeline import (
    Timeline,
    earlier_sum,
    following,
    later_sum,
    running_min,
    running_sum,
)
from fillbook.rules import EPSILON


def fifo_gains(priced_fills: Timeline) -> DataFrame:
    """Match sells to buys in FIFO order and return one row per matched pair with its gain.

    Buys and sells each cover consecutive intervals of cumulative quantity. With all intervals
    sorted by their end, each one ends inside the next interval of the opposite side. This yields
    every overlapping pair exactly once, so there are never more rows than fills.
    """
    is_buy, size = F.col("is_buy"), F.col("size")
    intervals = (
        priced_fills.where(size > 0)
        .scan("coin", "is_buy", start=earlier_sum(size))
        .rows.select(
            *POSITION_KEY,
            "fill_id",
            "is_buy",
            (F.col("start") + size).alias("end"),
            F.struct("fill_id", "created_at", "price_usd", "start").alias("lot"),
        )
    )
    lot = F.col("lot")
    lot_pairs = (
        Timeline.of(intervals, POSITION_KEY, ["end", "fill_id"])
        .scan(
            next_buy=following(F.when(is_buy, lot)),
            next_sell=following(F.when(~is_buy, lot)),
        )
        .rows.withColumn("buy", F.when(is_buy, lot).otherwise(F.col("next_buy")))
        .withColumn("sell", F.when(is_buy, F.col("next_sell")).otherwise(lot))
        .dropna(subset=["buy", "sell"])
    )
    matched_size = F.col("end") - F.greatest("buy.start", "sell.start")
    cost = matched_size * F.col("buy.price_usd")
    proceeds = matched_size * F.col("sell.price_usd")
    return lot_pairs.where(matched_size > EPSILON).select(
        F.col("buy.fill_id").alias("buy_fill_id"),
        F.col("sell.fill_id").alias("sell_fill_id"),
        *POSITION_KEY,
        F.col("buy.created_at").alias("bought_at"),
        F.col("sell.created_at").alias("sold_at"),
        matched_size.alias("matched_size"),
        cost.alias("cost_usd"),
        proceeds.alias("proceeds_usd"),
        (proceeds - cost).alias("gain_usd"),
    )


def compute_average_cost(priced_fills: Timeline) -> DataFrame:
    """Compute each position's final units, moving average cost and realised gain.

    A sell is capped at the units held, so the units held are the running quantity offset by its
    most negative value so far. A sell also reduces every earlier buy pro rata. The remaining
    fraction of a buy's cost is therefore the product of the fractions retained by later sells,
    computed here as a sum of logarithms.
    """
    is_buy = F.col("is_buy")
    size = F.col("size")
    units = F.col("units")
    log_retained = F.when(~is_buy & (units > 0), -F.log1p(size / units))
    fills = (
        priced_fills.where((size > 0) & F.col("price_usd").isNotNull())
        .scan("coin", net=running_sum("quantity"), next_fill=following("fill_id"))
        .scan("coin", lowest=running_min("net"))
        .with_columns(uncovered=F.greatest(F.lit(0.0), -F.col("lowest")))
        .with_columns(units=F.col("net") + F.col("uncovered"))
        .scan(
            "coin",
            log_left=later_sum(log_retained),
            emptied=later_sum((units <= 0).cast("int")),
        )
        .rows
    )
    notional = size * F.col("price_usd")
    remaining_fraction = F.when(F.col("emptied") > 0, 0.0).otherwise(F.exp("log_left"))
    gain = F.when(is_buy, notional * (remaining_fraction - 1)).otherwise(notional)
    units_held = F.max(F.when(F.col("next_fill").isNull(), units))
    return fills.groupBy(*POSITION_KEY).agg(
        units_held.alias("units_held"),
        F.when(
            units_held > EPSILON,
            total(notional * remaining_fraction, is_buy) / units_held,
        ).alias("average_cost_usd"),
        F.sum(gain).alias("realized_gain"),
        F.max("uncovered").alias("uncovered_units"),
    )
