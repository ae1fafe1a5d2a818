"""Check mark history range lookups against a brute-force search."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from fillbook.plans.inputs import Inputs
from tests.builders import DAY, at, poll, write_inputs
from tests.comparison import assert_rows


@pytest.mark.parametrize("poll_count", [1, 8, 150])
def test_range_lookups_match_brute_force(spark, tmp_path, poll_count):
    rng = Random(poll_count)
    seconds = rng.sample(range(1000), poll_count)
    if poll_count > 100:
        seconds += [-50 * 365 * DAY, 200 * 365 * DAY]
    prices = {second: float(rng.randrange(1, 30)) for second in sorted(seconds)}
    polls = [poll(second, {"ADA": price}) for second, price in prices.items()]
    marks = Inputs(spark, write_inputs(tmp_path, price_polls=polls)).past_marks

    endpoints = [*seconds, *range(-5, 1005, 20)]
    queries = [
        (
            query_id,
            rng.choice(endpoints),
            rng.choice([*endpoints, None]),
            rng.randrange(6),
        )
        for query_id in range(300)
    ]
    queries.append((300, min(seconds), None, 30))
    expected_extremes, expected_crossings = [], []
    for query_id, start, end, bound in queries:
        in_range = [s for s in prices if start <= s and (end is None or s <= end)]
        high_at, low_at = (
            agg_fn(in_range, key=prices.get, default=None) for agg_fn in (max, min)
        )
        expected_extremes.append(
            (
                query_id,
                len(in_range),
                prices.get(high_at),
                at(high_at),
                prices.get(low_at),
                at(low_at),
            )
        )
        expected_crossings += [
            (query_id, at(s)) for s in in_range if prices[s] < bound
        ][:1]

    queries_df = spark.createDataFrame(
        [
            (query_id, "ADA", at(start), at(end), bound)
            for query_id, start, end, bound in queries
        ],
        "number INT, coin STRING, start TIMESTAMP, end TIMESTAMP, bound INT",
    )
    ranges_df = marks.with_range(queries_df, F.col("start"), F.col("end"))
    columns = ["number", "mark_count", "high_usd", "high_at", "low_usd", "low_at"]
    assert_rows(marks.extremes(ranges_df).select(columns), expected_extremes)
    assert_rows(
        marks.first_mark(ranges_df, ["number"], F.col("low_usd") < F.col("bound")),
        expected_crossings,
    )
