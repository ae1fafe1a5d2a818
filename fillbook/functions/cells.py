"""Spreadsheet cell helpers: parse and format values, and shift formulas between rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fillbook.functions.numbers import DECIMAL_PATTERN, parse_money
from fillbook.functions.times import format_time, parse_time

# Column headers shared by all ledger sheets and reports, keyed by trade field.
COLUMN_HEADERS = {
    "coin": "Coin",
    "investment": "Investment",
    "pnl": "PNL",
    "open_time": "Open Time",
    "close_time": "Close Time",
}

# Matches a quoted string, a number, an identifier or cell reference, or any other single character.
_FORMULA_TOKEN_PATTERN = (
    rf"""(?s)"[^"]*"|'[^']*'|{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?|[$\w]+[(!]?|."""
)
_RELATIVE_ROW_PATTERN = r"\A(\$?[A-Za-z]{1,3})([0-9]{1,15})\z"


def is_formula(cell: Column) -> Column:
    """Return whether a cell contains a formula."""
    return F.coalesce(cell.startswith("="), F.lit(False))


def shift_formula(formula: Column, row_offset: Column) -> Column:
    """Shift relative row references by ``row_offset``, e.g. 5 turns '=C2/B$2' into '=C7/B$2'."""
    return join_formula(split_formula(formula), row_offset)


def split_formula(formula: Column) -> Column:
    """Tokenize a formula into ``text, row`` structs. Only relative references have a ``row``."""

    def parse_token(token: Column) -> Column:
        col_ref, row = (
            F.regexp_extract(token, _RELATIVE_ROW_PATTERN, group) for group in (1, 2)
        )
        text = F.when(token.rlike(_RELATIVE_ROW_PATTERN), col_ref).otherwise(token)
        return F.struct(
            text.alias("text"), F.when(row != "", row).try_cast("long").alias("row")
        )

    return F.transform(
        F.regexp_extract_all(formula, F.lit(_FORMULA_TOKEN_PATTERN), 0), parse_token
    )


def join_formula(tokens: Column, row_offset: Column) -> Column:
    """Rebuild a formula from :func:`split_formula` tokens, shifted down by ``row_offset`` rows."""

    def shift_token(token: Column) -> Column:
        cell_ref = F.concat(token["text"], (token["row"] + row_offset).cast("string"))
        return F.when(token["row"].isNull(), token["text"]).otherwise(cell_ref)

    return F.array_join(F.transform(tokens, shift_token), "")


def parse_cell(field: str, cell: Column) -> Column:
    """Parse a cell as the given trade field, returning null if it is empty or invalid."""
    if field in ("investment", "pnl"):
        return parse_money(cell)
    if field in ("open_time", "close_time"):
        return parse_time(cell)
    return F.when(cell != "", cell)


def format_cell(field: str, value: Column) -> Column:
    """Format a trade field as a cell. An open trade's close time is an empty string, not null."""
    if field == "close_time":
        return F.coalesce(format_time(value), F.lit(""))
    return format_time(value) if field == "open_time" else value.cast("string")


class WriteStats(NamedTuple):
    """Row, column and cell counts for a write. ``cells`` excludes nulls."""

    rows: int
    columns: int
    cells: int


class CellCounter:
    """Counts rows and cells while they are being written, without a second pass."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame, cells: Column) -> DataFrame:
        """Return ``df`` with the observation attached. ``cells`` is each row's array of cells."""
        return df.observe(
            self._observation,
            F.count("*").alias("rows"),
            F.max(F.size(cells)).alias("columns"),
            F.sum(F.size(F.array_compact(cells))).alias("cells"),
        )

    def stats(self) -> WriteStats:
        """Return the observed counts, blocking until the write has finished."""
        counts = self._observation.get
        return WriteStats(*(counts.get(name) or 0 for name in WriteStats._fields))
