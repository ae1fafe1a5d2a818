"""Tests that the shuffle is a reproducible permutation and produces balanced shards."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from fillbook.llm import queries
from fillbook.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.builders import setting
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import documents, table, write_corpus


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.invert(positions), indices)


def test_large_permutation_round_trips_and_rejects_out_of_range_index():
    permutation = FeistelPermutation(10**15)
    indices = np.array([0, 1, 10**15 - 1])
    assert np.array_equal(permutation.invert(permutation.apply(indices)), indices)
    with pytest.raises(ValueError, match="Only numbers"):
        permutation.apply(np.array([10**15]))


def test_permutation_is_uncorrelated_with_input_and_other_seeds():
    indices = np.arange(10_000)
    first, second = (FeistelPermutation(10_000, seed).apply(indices) for seed in (0, 1))
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_shard_and_slot_are_derived_from_row_number(spark, tmp_path):
    docs_df = documents(spark, ["same"] * 503, ids=range(1509, 0, -3)).repartition(5)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sharded_df = assign_shards(docs_df, shards=4, seed=9)
        write_shards(sharded_df, str(tmp_path / "shards"))
    positions = FeistelPermutation(503, 9).apply(np.arange(503)).tolist()
    expected = [
        (3 * n + 3, "same", n, pos % 4, pos // 4) for n, pos in enumerate(positions)
    ]
    assert_rows(sharded_df, expected)

    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(125))


def test_null_and_duplicate_ids_get_unique_slots(spark):
    sharded_df = assign_shards(
        documents(spark, ["a", "a", None, "b", "c"], [1, 1, 1, None, None]), 2
    )
    assert sorted(to_tuples(sharded_df.select("slot", "shard"))) == [
        divmod(pos, 2) for pos in range(5)
    ]


def test_sizes_and_checksums(spark, tmp_path):
    result_df = queries.shuffled_shards(
        spark, write_corpus(tmp_path, table(["é", None]))
    )
    expected = [
        (0, 10, zlib.crc32("é".encode()), "rows", 0, None),
        (1, 8, 0, "rows", 0, None),
    ]
    assert_rows(result_df.drop("shard"), expected)
