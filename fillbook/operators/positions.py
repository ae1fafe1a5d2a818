"""Reconstruct an account's position in a coin after each fill.

Fills don't sum to balances, because deposits, withdrawals and older history are missing. Holdings
are therefore computed backwards from a known balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.columns import column
from fillbook.functions.numbers import total
from fillbook.operators.timeline import Timeline, following, later_sum, running_sum
from fillbook.sources.fills import TRADING_COLUMNS
from fillbook.storage.scratch import materialize

POSITION_KEY = ("account_id", "coin")


def mask_where_unknown(input_col: str, running_value: Column | str) -> Column:
    """Return ``running_value``, or null on rows where ``input_col`` is null."""
    return F.when(F.col(input_col).isNotNull(), column(running_value))


def with_running_quantity(fills: Timeline) -> Timeline:
    """Add ``running_quantity``, the coin's cumulative net quantity across all quote currencies."""
    return fills.scan("coin", running_quantity=running_sum("quantity")).with_columns(
        running_quantity=mask_where_unknown("quantity", "running_quantity")
    )


def with_balance(fills: Timeline, balances: DataFrame) -> Timeline:
    """Add the account's current ``balance`` of the coin, defaulting to 0 if it has no wallet."""
    return fills.join(balances, "coin").with_columns(
        balance=F.coalesce("balance", F.lit(0.0))
    )


def anchor_positions(fills: Timeline, balances: DataFrame) -> Timeline:
    """Add ``balance`` and ``holding``, so that each coin's final holding is its current balance."""
    return (
        with_balance(fills, balances)
        .scan("coin", traded_later=later_sum("quantity"))
        .with_columns(
            holding=mask_where_unknown(
                "quantity", F.col("balance") - F.col("traded_later")
            )
        )
    )


def interleave_polls(fills: DataFrame, polled_balances: DataFrame) -> Timeline:
    """Union enriched fills and polled balances into one timeline, with an ``is_poll`` flag.

    A poll sorts after fills with the same timestamp, since its balance already includes them.
    """
    polls = materialize(polled_balances, "polled").withColumn(
        "created_at", F.col("polled_at")
    )
    events = (
        fills.select(*TRADING_COLUMNS)
        .unionByName(polls, allowMissingColumns=True)
        .withColumn("is_poll", F.col("polled_at").isNotNull())
    )
    order_cols = ["created_at", "is_poll", "fill_id"]
    return Timeline.of(
        events, ["account_id"], order_cols, measure_on=events, copy_id="fill_id"
    )


def anchor_at_polls(events: Timeline, balances: DataFrame) -> Timeline:
    """Like :func:`anchor_positions`, but anchor on the coin's next polled balance when available.

    Takes the timeline from :func:`interleave_polls` and returns its fills with ``is_anchored``.
    A transfer then only affects holdings back to the preceding poll.
    """
    anchor_balance = F.coalesce("next_balance", "balance")
    return (
        with_balance(events, balances)
        .scan(
            "coin",
            next_poll=following("polled_at"),
            next_balance=following("polled_balance"),
        )
        .where(~F.col("is_poll"))
        .with_columns(
            is_anchored=F.col("next_poll").isNotNull(),
            stretch=F.coalesce(F.unix_micros("next_poll"), F.lit(0)),
        )
        .scan("coin", "is_anchored", "stretch", traded_later=later_sum("quantity"))
        .with_columns(
            holding=mask_where_unknown(
                "quantity", anchor_balance - F.col("traded_later")
            )
        )
    )


def compute_net_quantities(fills: DataFrame) -> DataFrame:
    """Compute the net traded quantity per account and coin."""
    return fills.groupBy(*POSITION_KEY).agg(total("quantity").alias("net_quantity"))


def compute_balance_offsets(fills: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute ``unexplained`` as balance minus net traded quantity, treating a missing side as 0."""
    balance = F.coalesce("balance", F.lit(0.0))
    net_quantity = F.coalesce("net_quantity", F.lit(0.0))
    return (
        compute_net_quantities(fills)
        .join(balances, list(POSITION_KEY), "full")
        .select(
            *POSITION_KEY,
            F.col("net_quantity").isNotNull().alias("has_fills"),
            F.col("balance").isNotNull().alias("has_wallet"),
            balance.alias("balance"),
            net_quantity.alias("net_quantity"),
            (balance - net_quantity).alias("unexplained"),
        )
    )
