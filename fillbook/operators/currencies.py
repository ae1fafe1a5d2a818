"""Classify currencies by how each account uses them.

An account's quote currencies act as its cash. Their holdings change with every trade quoted in
them, so their own fills cannot identify round trips and are excluded from the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.operators.timeline import Timeline
from fillbook.rules import DEFAULT_RULES, Rules


def get_quote_currencies(fills: DataFrame) -> DataFrame:
    """Return one ``account_id, coin`` row for each currency an account has used as a quote."""
    quoted_fills = fills.where(F.col("quote").isNotNull())
    return quoted_fills.select("account_id", F.col("quote").alias("coin")).distinct()


def count_fills_by_quote(fills: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_quote_currencies` with their fill count in ``quote_fills``."""
    return (
        fills.where(F.col("quote").isNotNull())
        .groupBy("account_id", F.col("quote").alias("coin"))
        .agg(F.count("*").alias("quote_fills"))
    )


def drop_quote_coins(fills: Timeline, quote_currencies: DataFrame) -> Timeline:
    """Drop the fills of quote currencies. Call after pricing, since those fills supply the rates."""
    return fills.join(quote_currencies, "coin", how="left_anti")


def currency_roles(fills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify each account's currencies as 'reported', 'stable_quote' or 'mediary'."""
    currency_usages = F.array(
        F.struct(F.col("coin").alias("currency"), F.lit(False).alias("as_quote")),
        F.struct(F.col("quote").alias("currency"), F.lit(True).alias("as_quote")),
    )
    role = (
        F.when(F.col("quote_fills") == 0, "reported")
        .when(rules.is_stable("currency"), "stable_quote")
        .otherwise("mediary")
    )
    return (
        fills.select("account_id", F.inline(currency_usages))
        .where(F.col("currency").isNotNull())
        .groupBy("account_id", "currency")
        .agg(
            F.count_if(~F.col("as_quote")).alias("coin_fills"),
            F.count_if("as_quote").alias("quote_fills"),
        )
        .select(
            "account_id",
            "currency",
            role.alias("currency_role"),
            "coin_fills",
            "quote_fills",
        )
    )
