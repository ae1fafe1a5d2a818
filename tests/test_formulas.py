"""Tests of synthetic formulas, including invalid ones, against a reference implementation."""

from __future__ import annotations

import operator
import re
from datetime import timedelta

import pytest

from fillbook.plans.sheets import jobs
from fillbook.plans.sql import statement
from tests.builders import sheet, write_inputs
from tests.comparison import assert_rows, run_sql, to_tuples

HEADER = [
    "Coin",
    "Investment",
    "PNL",
    "Open Time",
    "Close Time",
    "Return",
    "Tried",
    "Rate",
    "Later",
]
TRADES = [
    ["ADA", "$100", "25", "1/1/2024 0:00:00", "1/2/2024 12:00:00", "stale"],
    ["xrp", "0", "-5", "1/3/2024 0:00:00", ""],
    ["ADA", "lots", "10", "1/1/2024 0:00:00", "1/1/2024 6:00:00", "", "", "3"],
]


def template(formula: str) -> list[str]:
    return ["Total", "", "=SUM(C3:C)", "", "", "=C2/B2", formula, "0.2", "=C2*2"]


@pytest.fixture(scope="module")
def formula_dir(tmp_path_factory):
    supported = [
        "=B2-C2",
        "= 1 . 5 * F2",
        "=D2-E2",
        "=D2+E2",
        "=D2-1",
        "=A2*2",
        "=H2*2",
        "=1/0",
        "=Z2+1",
    ]
    unsupported = ["=C2*2+1", "=IF(C2>0,1,0)", "=SUM(C3:C)", "=C2.real", "=$C$2*2", "="]
    rows = []
    for account, formula in enumerate([*unsupported, *supported]):
        rows += sheet(
            HEADER[: 5 + account], template(formula), *TRADES, [], account=account
        )
    return write_inputs(tmp_path_factory.mktemp("formulas"), sheet_rows=rows)


OPERAND = r"([A-Z]2|\d+\.?\d*|\.\d+)"
OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "*": operator.mul,
    "/": operator.truediv,
}


def reference_template_columns(data_dir: str):
    top_rows = run_sql("SELECT * FROM sheet_rows WHERE row_no <= 2", data_dir)
    cells_by_row = {
        (account, row_no): cells for account, row_no, cells in to_tuples(top_rows)
    }
    for account, row_no, _, *fields, _ in to_tuples(
        run_sql(statement("import_sheets"), data_dir)
    ):
        header = cells_by_row[account, 1]
        values = dict(zip(map(header.index, HEADER[:5]), [None, *fields], strict=True))
        for index, cell in enumerate(cells_by_row.get((account, 2), [])):
            if index in values or not (cell or "").startswith("="):
                continue
            match = re.fullmatch(f"={OPERAND}([-+*/]){OPERAND}", cell.replace(" ", ""))
            values[index] = match and evaluate_arithmetic(*match.groups(), values)
            heading = header[index] if index < len(header) else None
            yield account, row_no, index + 1, heading, bool(match), values[index]


def evaluate_arithmetic(left: str, op: str, right: str, values: dict) -> float | None:
    operands = [
        values.get(ord(x[0]) - 65) if x[0].isalpha() else float(x)
        for x in (left, right)
    ]
    try:
        result = OPERATORS[op](*operands)
    except (TypeError, ZeroDivisionError):
        return None
    return result / timedelta(days=1) if isinstance(result, timedelta) else result


@pytest.mark.parametrize("inputs", ["formula_dir", "odd_dir", "medium_dir"])
def test_template_columns_match_reference(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    assert_rows(
        jobs.template_columns(spark, data_dir), reference_template_columns(data_dir)
    )
