"""Parse and render the owners' spreadsheets, stored as one array of string cells per sheet row.

Row 1 is the header and defines the sheet's column order. Row 2 is the owner's template row,
containing formulas or totals. Trades start in row 3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.cells import (
    COLUMN_HEADERS,
    is_formula,
    join_formula,
    parse_cell,
    split_formula,
    format_cell,
)
from fillbook.operators.relational import lookup_join

HEADER_ROW = 1
TEMPLATE_ROW = 2
FIRST_TRADE_ROW = 3


def column_of(field: str) -> Column:
    """Return a trade field's 1-based column position. Requires the sheet layout columns."""
    return F.col(f"{field}_column")


def is_trade_column(column_no: Column) -> Column:
    """Return whether the sheet layout maps ``column_no`` to a trade field, not a custom column."""
    return column_no.isin(*map(column_of, COLUMN_HEADERS))


def _select_headers(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.where(F.col("row_no") == HEADER_ROW).select(
        "account_id", F.col("cells").alias("header")
    )


def _missing_headings() -> Column:
    required = F.lit(list(COLUMN_HEADERS.values()))
    return F.coalesce(F.array_except(required, "header"), required)


def parse_sheet_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per valid sheet with its ``header`` and each trade field's column position."""
    positions = {
        f"{field}_column": F.array_position("header", header).cast("int")
        for field, header in COLUMN_HEADERS.items()
    }
    return (
        _select_headers(sheet_rows)
        .where(F.size(_missing_headings()) == 0)
        .withColumns(positions)
    )


def parse_sheet_templates(sheet_rows: DataFrame) -> DataFrame:
    """Join each sheet layout to its ``template`` row, defaulting to an empty array.

    ``formulas`` holds the tokenized formula cells to avoid reparsing them for every trade row.
    """
    formulas = F.transform(
        "template", lambda cell: F.when(is_formula(cell), split_formula(cell))
    )
    templates = sheet_rows.where(F.col("row_no") == TEMPLATE_ROW).select(
        "account_id", F.col("cells").alias("template")
    )
    return (
        parse_sheet_layouts(sheet_rows)
        .join(templates, "account_id", "left")
        .withColumn("template", F.coalesce("template", F.array()))
        .withColumn("formulas", formulas)
    )


def invalid_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the sheets that fail header validation, with their ``missing_headings``."""
    return (
        sheet_rows.select("account_id")
        .distinct()
        .join(_select_headers(sheet_rows), "account_id", "left")
        .select("account_id", _missing_headings().alias("missing_headings"))
        .where(F.size("missing_headings") > 0)
    )


def sheet_trades(sheet_rows: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse typed trades from all valid sheets, keeping the raw ``cells`` and the sheet layout.

    Rows whose five trade cells are all blank are skipped. ``is_open`` is true if the close time
    is missing or cannot be parsed.
    """
    layouts = parse_sheet_layouts(sheet_rows) if layouts is None else layouts
    cells = {
        field: F.try_element_at("cells", column_of(field)) for field in COLUMN_HEADERS
    }
    trade_rows = sheet_rows.where(F.col("row_no") >= FIRST_TRADE_ROW)
    return (
        lookup_join(trade_rows, layouts, ["account_id"], "inner")
        .where(F.concat_ws("", *cells.values()) != "")
        .withColumns({field: parse_cell(field, cell) for field, cell in cells.items()})
        .withColumn("is_open", F.col("close_time").isNull())
    )


def render_new_cells() -> Column:
    """Render a new trade's cells in its sheet's column order, filling down template formulas."""

    def render_cell(column_no: Column) -> Column:
        content = _template_formula(column_no, F.col("row_no"))
        for field in COLUMN_HEADERS:
            is_field_column = column_no == column_of(field)
            content = F.when(
                is_field_column, format_cell(field, F.col(field))
            ).otherwise(content)
        return content

    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("header"), F.size("template"))),
        render_cell,
    )


def render_moved_cells() -> Column:
    """Render the cells of a row moved from ``old_row_no`` to ``row_no``.

    Updates row references in formulas copied from the template. All other cells are unchanged.
    """

    def render_cell(content: Column, index: Column) -> Column:
        old_formula, new_formula = (
            _template_formula(index + 1, F.col(name))
            for name in ("old_row_no", "row_no")
        )
        return F.when(
            is_formula(content) & (content == old_formula), new_formula
        ).otherwise(content)

    return F.transform("cells", render_cell)


def _template_formula(column_no: Column, row_no: Column) -> Column:
    return join_formula(F.try_element_at("formulas", column_no), row_no - TEMPLATE_ROW)
