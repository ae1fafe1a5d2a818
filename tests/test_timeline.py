"""Window calculations do not depend on how a group is sliced, and slice sizes are balanced."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from fillbook.operators import relational
from fillbook.operators import timeline as running
from fillbook.operators.slices import SLICE, SLICE_ROWS_SETTING, SliceBoundaries
from fillbook.operators.timeline import Timeline
from tests.builders import setting
from tests.comparison import assert_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run with the lookup tables for skewed groups both under and over the broadcast limit."""
    if request.param == "shuffled":
        monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)


def expected_measures(rows):
    sorted_rows = sorted(rows, key=lambda row: row[:4])
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[:2]):
        group_rows = list(group_rows)
        for index, (*_, row_id, value) in enumerate(group_rows):
            preceding = [row[4] for row in group_rows[:index] if row[4] is not None]
            following = [
                row[4] for row in group_rows[index + 1 :] if row[4] is not None
            ]
            running_values = preceding + [value] * (value is not None)
            yield (
                row_id,
                sum(running_values),
                sum(preceding),
                sum(following),
                min(running_values, default=None),
                max(running_values, default=None),
                index + 1,
                len(group_rows) - index,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )


@pytest.mark.parametrize("slice_rows", [1, 40, 10_000])
def test_measures_match_reference_implementation(spark, either_join, slice_rows):
    rng = Random(slice_rows)
    rows = [
        (
            rng.choice([0, 0, 0, 1, 2, rng.randrange(30)]),
            rng.choices(["common", "rare"], [30, 1])[0],
            rng.randrange(5),
            row_id,
            rng.choice([None, None, None, rng.randrange(-9, 10)]),
        )
        for row_id in range(900)
    ]
    rows_with_duplicates = rows + rng.choices(rows, k=100) + [rows[0]] * 400
    df = spark.createDataFrame(
        rows_with_duplicates, "owner LONG, kind STRING, time INT, id LONG, x LONG"
    )
    measures = {
        "running_sum": running.running_sum("x"),
        "earlier_sum": running.earlier_sum("x"),
        "later_sum": running.later_sum("x"),
        "running_min": running.running_min("x"),
        "running_max": running.running_max("x"),
        "position": running.position(),
        "position_from_end": running.position(from_end=True),
        "previous": running.previous("x"),
        "following": running.following("x"),
    }
    with setting(spark, SLICE_ROWS_SETTING, str(slice_rows)):
        timeline = Timeline.of(df, ["owner"], ["time", "id"], copy_id="id")
        assert (timeline.split()[1] is None) == (slice_rows == 10_000)
        assert timeline.rows.count() == len(rows)
        result_df = timeline.scan("kind", **measures).rows
    assert_rows(result_df.select("id", *measures), expected_measures(rows))


@pytest.mark.parametrize("copies", [3, 5000])
def test_removes_duplicates_regardless_of_count(spark, copies):
    df = spark.range(2000 + copies).selectExpr(
        "0 AS owner", "IF(id < 2000, id, 7) AS id"
    )
    with setting(spark, SLICE_ROWS_SETTING, "200"):
        assert SliceBoundaries.measure(df, ["owner"], ["id"]).has_long_tie == (
            copies > 200
        )
        timeline = Timeline.of(df, ["owner"], ["id"], measure_on=df, copy_id="id")
    numbered_df = timeline.scan(place=running.position()).rows
    assert_rows(numbered_df.select("id", "place"), [(i, i + 1) for i in range(2000)])


def test_skewed_key_with_identical_timestamps_is_sliced_evenly(spark):
    owner = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(300_000).withColumns({"owner": owner, "time": F.lit(0)})
    with setting(spark, SLICE_ROWS_SETTING, "2000"):
        boundaries = SliceBoundaries.measure(df, ["owner"], ["time", "id"])
    sizes = [
        row["count"]
        for row in boundaries.assign(df).groupBy("owner", SLICE).count().collect()
    ]
    assert sum(sizes) == 100_000
    assert max(sizes) < 5000
    assert boundaries.uncut(df).count() == 200_000


@pytest.mark.parametrize(
    ("how", "expected"), [("left", 300), ("inner", 150), ("left_anti", 150)]
)
def test_join_covers_all_slices_without_duplicates(
    spark, tiny_slices, either_join, how, expected
):
    df = spark.range(300).selectExpr(
        "IF(id < 280, 0, 1) AS owner", "id % 2 AS kind", "id"
    )
    lookup_df = spark.range(2).selectExpr("id AS owner", "0 AS kind")
    joined_df = (
        Timeline.of(df, ["owner"], ["id"], measure_on=df)
        .join(lookup_df, "kind", how=how)
        .rows
    )
    assert joined_df.count() == joined_df.select("id").distinct().count() == expected
