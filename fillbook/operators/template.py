"""Evaluate user-defined formula columns, such as '=C2/B2' in the template row.

Formulas can differ between sheets, so they are treated as data: each template is parsed once per
sheet, joined to the sheet's trades, and evaluated from left to right within each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.cells import is_formula
from fillbook.functions.numbers import DECIMAL_PATTERN, parse_number
from fillbook.functions.times import SECONDS_PER_DAY, seconds_between
from fillbook.sources.sheets import (
    TEMPLATE_ROW,
    column_of,
    is_trade_column,
    parse_sheet_templates,
    sheet_trades,
)

# Capture groups: left column letter, left number, operator, right column letter, right number.
_OPERAND = rf"(?:([A-Z]){TEMPLATE_ROW}|({DECIMAL_PATTERN}))"
_ARITHMETIC_FORMULA = rf"\A={_OPERAND}([-+*/]){_OPERAND}\z"


def evaluate_template_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per trade and calculated column, with the result in ``cell_value``.

    A formula is ``supported`` if it applies one operator to two numbers or cells in the same row.
    It can reference the investment, the PnL and calculated columns to its left, or subtract two
    timestamps to get days. Anything else, including division by zero, evaluates to null.
    """
    layouts = (
        parse_sheet_templates(sheet_rows)
        .withColumn(
            "formulas", F.array_compact(F.transform("template", _parse_formula))
        )
        .drop("header", "template")
    )
    initial_values = F.create_map(
        column_of("investment"), "investment", column_of("pnl"), "pnl"
    )
    return (
        sheet_trades(sheet_rows, layouts)
        .withColumn(
            "values", F.aggregate("formulas", initial_values, _evaluate_formula)
        )
        .select("account_id", "row_no", "values", F.inline("formulas"))
        .withColumn("cell_value", F.try_element_at("values", F.col("column_no")))
        .select(
            "account_id", "row_no", "column_no", "heading", "supported", "cell_value"
        )
    )


def _parse_formula(cell: Column, index: Column) -> Column:
    """Parse a template cell into a formula struct, or null if it defines no calculated column."""
    column_no = index + 1
    normalized = F.replace(cell, F.lit(" "))

    def extract_group(group: int) -> Column:
        return F.regexp_extract(normalized, _ARITHMETIC_FORMULA, group)

    def parse_operand(group: int) -> Column:
        column = F.ascii(extract_group(group)) - ord("A") + 1
        return F.struct(
            column.alias("column_no"),
            parse_number(extract_group(group + 1)).alias("number"),
        )

    formula = F.struct(
        column_no.alias("column_no"),
        F.try_element_at("header", column_no).alias("heading"),
        normalized.rlike(_ARITHMETIC_FORMULA).alias("supported"),
        parse_operand(1).alias("left"),
        extract_group(3).alias("operator"),
        parse_operand(4).alias("right"),
    )
    return F.when(is_formula(cell) & ~is_trade_column(column_no), formula)


def _evaluate_formula(values: Column, formula: Column) -> Column:
    """Evaluate ``formula`` and add the result to the row's map of column numbers to values."""

    def get_number(operand: Column) -> Column:
        return F.coalesce(
            operand["number"], F.try_element_at(values, operand["column_no"])
        )

    def get_timestamp(operand: Column) -> Column:
        open_time = F.when(
            operand["column_no"] == column_of("open_time"), F.col("open_time")
        )
        return open_time.when(
            operand["column_no"] == column_of("close_time"), F.col("close_time")
        )

    left = get_number(formula["left"])
    right = get_number(formula["right"])
    operator = formula["operator"]
    days = (
        seconds_between(get_timestamp(formula["right"]), get_timestamp(formula["left"]))
        / SECONDS_PER_DAY
    )
    result = (
        F.when(operator == "+", left + right)
        .when(operator == "-", F.coalesce(days, left - right))
        .when(operator == "*", left * right)
        .when(operator == "/", F.try_divide(left, right))
    )
    return F.map_concat(values, F.create_map(formula["column_no"], result))
