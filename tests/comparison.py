"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fillbook.sources.tables import SCHEMAS
from fillbook.storage.table import Table

RELATIVE_TOLERANCE = 1e-9
# For sums that cancel to nearly zero.
ABSOLUTE_TOLERANCE = 1e-6


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = to_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    expected_rows = list(expected)
    float_columns = {
        i
        for row in actual_rows + expected_rows
        for i, cell in enumerate(row)
        if isinstance(cell, float)
    }

    def sort_key(row: Sequence) -> list:
        columns = sorted(range(len(row)), key=float_columns.__contains__)
        return [(row[i] is not None, row[i]) for i in columns]

    for left, right in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=False,
    ):
        is_equal = len(left) == len(right) and all(map(_cells_equal, left, right))
        assert (
            is_equal
        ), f"\n   found {left}\nexpected {right}\n({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"\n{_columns(actual)}\n{_columns(expected)}"
    assert_rows(to_tuples(actual), to_tuples(expected))
    return actual.num_rows


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _cells_equal(one: object, other: object) -> bool:
    if one is not None and other is not None and float in (type(one), type(other)):
        return math.isclose(
            one, other, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return one == other


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_latest_version(spark: SparkSession, table_path: Path) -> DataFrame:
    """Read the latest published version of a Parquet table."""
    return Table.open(spark, str(table_path)).read()
