"""Tests for parsing and formatting numbers, times, JSON and formulas. Invalid input is synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from fillbook.functions import times
from fillbook.functions.cells import shift_formula
from fillbook.functions.numbers import parse_money, parse_number
from fillbook.functions.replies import parse_json_object
from tests.comparison import to_tuples


def apply_to_texts(spark, column_fn, texts) -> dict:
    input_col = F.explode(F.array(*(F.lit(text).cast("string") for text in texts)))
    return dict(
        to_tuples(
            spark.range(1)
            .select(input_col.alias("x"))
            .select("x", column_fn(F.col("x")))
        )
    )


def test_parse_number(spark):
    valid = {
        "1": 1,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "25e-2": 0.25,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "x",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,250.5",
        "1e999",
        "1\n",
        "\t1",
        "١",
    ]
    assert apply_to_texts(spark, parse_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_money(spark):
    cases = {"-$5.25": -5.25, "$ 3$": 3, "$1,234.5": None, "$": None, "ten": None}
    assert apply_to_texts(spark, parse_money, cases) == cases


def test_parse_time(spark):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
    valid = {
        "1/2/2024 3:04:05": timestamp,
        "01/02/2024 03:04:05.5": timestamp.replace(microsecond=500_000),
        "2024-01-02 03:04:05": timestamp,
        "2024-01-02T03:04:05.000001Z": timestamp.replace(microsecond=1),
    }
    invalid = [
        None,
        "",
        "junk",
        "2/30/2024 1:00:00",
        "13/1/2024 1:00:00",
        "1/2/2024 24:00:00",
        "1/2/2024 3:04:60",
        "1/2/24 3:04:05",
        "1/2/2024 3:04:05Z",
        " 1/2/2024 3:04:05",
        "2024-1-2 03:04:05",
        "2024-01-02",
        "2024-01-02 03:04:05.1234567",
        "2024-01-02 03:04:05+01",
    ]
    assert apply_to_texts(spark, times.parse_time, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_timestamps_round_trip_across_dst_transition(spark):
    texts = [
        "01/01/2024 00:00:00.123000",
        "03/10/2024 02:30:00.000000",
        "12/31/1969 23:59:59.999999",
    ]
    formatted = apply_to_texts(
        spark, lambda text: times.format_time(times.parse_time(text)), texts
    )
    assert formatted == {text: text for text in texts}


def test_timestamp_truncation_uses_utc(spark):
    ts_col = times.timestamp_literal(datetime(2024, 3, 1, 0, 10))
    trunc_fns = (times.utc_date, times.utc_week, times.utc_month, times.utc_hour)
    actual = to_tuples(
        spark.range(1).select(*(fn(ts_col).alias(fn.__name__) for fn in trunc_fns))
    )
    day = date(2024, 3, 1)
    assert actual == [(day, date(2024, 2, 26), day, datetime(2024, 3, 1, tzinfo=UTC))]


def test_parse_json_object_requires_single_complete_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": "1", "a": [2]}']
    invalid = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 1,}', '{"a": "9"},null] junk', '{"a": "9"},{}]']
    parseable = apply_to_texts(
        spark,
        lambda x: parse_json_object(x, "map<string,string>").isNotNull(),
        valid + invalid,
    )
    assert parseable == {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}


def test_shift_formula_offsets_relative_row_references(spark):
    cases = {
        "=C2/B2": "=C7/B7",
        "=$C2 / c$2*2": "=$C7 / c$2*2",
        "=SUM(C3:C)+AB12": "=SUM(C8:C)+AB17",
        '=IF(C2>1E2,"B2",LOG10(Tab2!A1))': '=IF(C7>1E2,"B2",LOG10(Tab2!A6))',
    }
    assert (
        apply_to_texts(spark, lambda formula: shift_formula(formula, F.lit(5)), cases)
        == cases
    )
