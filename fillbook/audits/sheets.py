"""Spreadsheet audits: find cells that are silently parsed as null on import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.cells import COLUMN_HEADERS
from fillbook.sources.sheets import column_of, sheet_trades


def unreadable_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return the non-empty amount and timestamp cells that fail to parse.

    ``loses_row`` flags potential data loss: an unparseable close time makes a closed trade look
    open, and the next update overwrites open rows.
    """
    checks = (
        F.struct(
            column_of(field).alias("column_no"),
            F.lit(header).alias("heading"),
            F.try_element_at("cells", column_of(field)).alias("cell"),
            F.col(field).isNull().alias("is_missing"),
            F.lit(field == "close_time").alias("loses_row"),
        )
        for field, header in COLUMN_HEADERS.items()
    )
    cells = sheet_trades(sheet_rows).select(
        "account_id", "row_no", F.inline(F.array(*checks))
    )
    return cells.where(F.col("is_missing") & (F.col("cell") != "")).drop("is_missing")
