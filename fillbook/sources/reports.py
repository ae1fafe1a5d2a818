"""Read and write the ledger as a CSV report whose string columns are defined by a template.

A template is an ordered mapping from column header to a Spark SQL expression or None. An expression
defines a derived column and may reference ``account_id``, the five trade columns and earlier derived
columns. None selects the trade field with that header, or null if there is no such field.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fillbook.functions.cells import (
    COLUMN_HEADERS,
    CellCounter,
    WriteStats,
    parse_cell,
    format_cell,
)
from fillbook.functions.columns import quoted
from fillbook.functions.times import format_time
from fillbook.storage.table import Table

Template = Mapping[str, str | None]

DEFAULT_TEMPLATE: Template = {
    "account_id": None,
    "Coin": None,
    "Investment": None,
    "PNL": None,
    "Return": "CASE WHEN Investment >= 1 THEN PNL / Investment END",
    "Open Time": None,
    "Close Time": None,
    "Notes": None,
}

_REQUIRED_COLUMNS = ("account_id", *COLUMN_HEADERS.values())
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")

# Standard CSV quoting, preserving whitespace. Empty strings are written as "", nulls as empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_table(
    spark: SparkSession, path: str, template: Template = DEFAULT_TEMPLATE
) -> Table:
    """Return the report table at ``path``. Use its ``folders()`` to locate the latest CSV files."""
    schema = StructType([StructField(header, StringType()) for header in template])
    return Table(spark, path, schema, file_format="csv", options=_CSV_OPTIONS)


def apply_template(trades: DataFrame, template: Template) -> DataFrame:
    """Rename trade fields to their report headers and add the template's remaining columns."""
    report = trades.select(
        "account_id",
        "row_no",
        *(F.col(field).alias(name) for field, name in COLUMN_HEADERS.items()),
    )
    for header, expression in template.items():
        if expression is not None:
            report = report.withColumn(header, F.expr(expression))
        elif header not in report.columns:
            report = report.withColumn(header, F.lit(None).cast("string"))
    return report


def render_report(
    trades: DataFrame, template: Template = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render numbered, valued trades as ``account_id``, ``row_no`` and a struct of string ``cells``."""
    report = apply_template(trades, template)
    field_by_header = {header: field for field, header in COLUMN_HEADERS.items()}

    def render_cell(header: str) -> Column:
        value = quoted(header)
        if header in field_by_header and template[header] is None:
            return format_cell(field_by_header[header], value)
        is_timestamp = isinstance(report.schema[header].dataType, TimestampType)
        return format_time(value) if is_timestamp else value.cast("string")

    cells = F.struct(*(render_cell(header).alias(header) for header in template))
    return report.select("account_id", "row_no", cells.alias("cells"))


def write_report(report: DataFrame, path: str) -> WriteStats:
    """Publish a rendered report, replacing the previous version.

    In filename order, rows are globally sorted by account and row number. A large account may span
    several files. ``report`` is scanned twice because the sort samples range partition boundaries.
    """
    headers = report.schema["cells"].dataType.fieldNames()
    counter = CellCounter()
    sorted_report = counter.watch(
        report.orderBy("account_id", "row_no"),
        F.array(*(F.col("cells")[header] for header in headers)),
    )
    table = report_table(report.sparkSession, path, dict.fromkeys(headers))
    table.replace(sorted_report.select("cells.*"))
    return counter.stats()


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV report in ``folder`` as string columns, distinguishing empty strings from nulls.

    Each file is read using its own header, so column order may differ between files.

    Raises:
        ValueError: If no header is found, or a header is missing ``account_id`` or a trade column.
    """
    dfs = []
    for headers, files in _group_files_by_header(spark, folder).items():
        if missing := [header for header in _REQUIRED_COLUMNS if header not in headers]:
            raise ValueError(f"The header of {files[0]} lacks {', '.join(missing)}")
        schema = ", ".join(f"cell_{index} STRING" for index in range(len(headers)))
        # Use a non-empty nullValue so that "" is not read as null.
        rows = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0").csv(
            files, schema
        )
        cells = {name: F.col(f"cell_{headers.index(name)}") for name in headers if name}
        dfs.append(rows.select(*(cell.alias(name) for name, cell in cells.items())))
    if not dfs:
        raise ValueError(f"{folder} holds no report")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def parse_report(cells: DataFrame) -> DataFrame:
    """Parse :func:`read_report` output into typed trades, dropping rows with no valid account ID."""
    return cells.where(_parse_account_id().isNotNull()).select(
        _parse_account_id().alias("account_id"),
        *(
            parse_cell(field, quoted(header)).alias(field)
            for field, header in COLUMN_HEADERS.items()
        ),
    )


def get_rejected_rows(cells: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`parse_report`, such as totals, each with a ``reason``."""
    is_blank = F.coalesce(F.trim("account_id"), F.lit("")) == ""
    reason = F.when(is_blank, "no account_id").otherwise("account_id is not an integer")
    return cells.where(_parse_account_id().isNull()).select(
        *map(quoted, _REQUIRED_COLUMNS), reason.alias("reason")
    )


def _parse_account_id() -> Column:
    return F.col("account_id").try_cast("long")


def _group_files_by_header(
    spark: SparkSession, folder: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header row. Only file paths and headers are collected to the driver."""
    lines = spark.read.text(folder).where(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    line_id = F.monotonically_increasing_id().alias("number")
    indexed_lines = lines.select("_metadata.file_path", "value", line_id)
    header_lines = indexed_lines.groupBy("file_path").agg(F.min_by("value", "number"))
    files_by_header = defaultdict(list)
    for file_path, header_line in sorted(header_lines.collect()):
        headers = tuple(next(csv.reader([header_line])))
        files_by_header[headers].append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file_path))
        )
    return files_by_header
