"""Numeric parsing and aggregation. Invalid and non-finite values are parsed as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillbook.functions.columns import column

# Digits with at most one decimal point.
DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# Stricter than Spark's cast, which accepts invalid amounts such as '7d', 'NaN' and hexadecimal.
_NUMBER_PATTERN = rf"\A *+[+-]?{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(number: Column | str) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < math.inf, column(number))


def parse_number(text: Column) -> Column:
    """Parse a signed decimal, allowing an exponent and surrounding spaces."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_money(text: Column) -> Column:
    """Parse an amount, ignoring dollar signs: '-$5.25' returns -5.25, '$1,234.5' returns null."""
    return parse_number(F.replace(text, F.lit("$")))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the non-null amounts that match ``condition``, returning 0 if there are none."""
    filtered_amount = amount if condition is None else F.when(condition, column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0.0))
