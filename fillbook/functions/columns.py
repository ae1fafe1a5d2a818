"""Helpers for referencing columns and reusing expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(col_or_name: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name


def quoted(name: str) -> Column:
    """Reference a column by its literal name, as sheet headers may contain dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return F.get(F.transform(F.array(value), func), 0)
