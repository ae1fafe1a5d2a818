"""Current balances and balance history derived from wallet snapshots and polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.numbers import parse_number, total
from fillbook.operators.relational import first_per_key
from fillbook.operators.timeline import Timeline, following, previous, running_max

AMOUNT_COLUMNS = ("balance", "available", "holds")


def parse_amounts(wallets: DataFrame) -> DataFrame:
    """Parse the amount columns from strings to numbers. Invalid values become null."""
    return wallets.withColumns(
        {name: parse_number(F.col(name)) for name in AMOUNT_COLUMNS}
    )


def total_balances(wallets: DataFrame) -> DataFrame:
    """Sum the amounts per account and currency across all wallet types."""
    return (
        parse_amounts(wallets.where(F.col("currency").isNotNull()))
        .groupBy("account_id", "currency")
        .agg(
            *(total(name).alias(name) for name in AMOUNT_COLUMNS),
            F.count("*").alias("wallet_count"),
            F.count_if(F.col("balance").isNull()).alias("unreadable_count"),
        )
    )


def coin_balances(wallets: DataFrame) -> DataFrame:
    """Return balances as ``account_id, coin, balance``, the schema the trade operators expect."""
    return total_balances(wallets).select(
        "account_id", F.col("currency").alias("coin"), "balance"
    )


def deduplicate_readings(polls: DataFrame) -> DataFrame:
    """Return the latest reading per wallet and poll, with its amounts parsed."""
    return first_per_key(
        parse_amounts(polls), ["wallet_id", "polled_at"], F.desc("reading_id")
    )


def polled_balances(polls: DataFrame) -> DataFrame:
    """Sum balances per poll, returning ``account_id, coin, polled_at, polled_balance``.

    Groups in which any wallet has a missing or invalid balance are dropped.
    """
    return (
        deduplicate_readings(polls)
        .where(F.col("currency").isNotNull())
        .groupBy("account_id", F.col("currency").alias("coin"), "polled_at")
        .agg(
            F.sum("balance").alias("polled_balance"),
            F.every(F.col("balance").isNotNull()).alias("is_whole"),
        )
        .where("is_whole")
        .drop("is_whole")
    )


def build_balance_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per wallet and period of unchanged balance.

    Readings with a missing or invalid balance are ignored.
    """
    readings = (
        deduplicate_readings(polls)
        .where(F.col("balance").isNotNull())
        .select("wallet_id", "polled_at", "account_id", "currency", "balance")
    )
    balance_changed = ~F.col("balance").eqNullSafe(F.col("balance_before"))
    return (
        Timeline.of(readings, ["wallet_id"], ["polled_at"], measure_on=polls)
        .scan(balance_before=previous("balance"), next_poll=following("polled_at"))
        .scan(valid_from=running_max(F.when(balance_changed, F.col("polled_at"))))
        .rows.groupBy("wallet_id", "valid_from")
        .agg(
            F.max_by("next_poll", "polled_at").alias("valid_to"),
            F.min_by("account_id", "polled_at").alias("account_id"),
            F.min_by("currency", "polled_at").alias("currency"),
            F.min_by("balance", "polled_at").alias("balance"),
            F.count("*").alias("readings"),
        )
    )
