"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm import queries, signature_tree, tiles
from fillbook.llm.components import connected_components
from fillbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    random_prose,
    run_sql,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_edges(
    sets: list[set], threshold: Fraction
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    }


def brute_force_components(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    edges, roots = brute_force_edges(sets, similarity.threshold), list(
        range(len(texts))
    )
    for i, j in edges:
        low, high = sorted((roots[i], roots[j]))
        roots = [low if root == high else root for root in roots]
    return [
        (i, len(sets[i]), roots[i], sum(i in edge for edge in edges))
        for i in range(len(sets))
    ]


def related_texts() -> list[str | None]:
    """Build exact and borderline duplicates, a chain, and unrelated texts sharing a passage."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "WORD", "Über", "über"]
    for size, num_copies in ((12, 6), (60, 10), (150, 50), (4000, 3)):
        for _ in range(num_copies):
            words = random_prose(size, size).split()
            for _ in range(rng.randrange(2 + size // 30)):
                words[rng.randrange(size)] = rng.choice(VOCABULARY)
            texts.append(" ".join(words))
    chain = random_prose("chain", 500).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        f"{random_prose('passage', 60)} {random_prose(seed, 2 + seed)}"
        for seed in range(30)
    ]
    rng.shuffle(texts)
    return texts


TEXTS = related_texts()


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_shingles=600),
        SimilarityConfig(Fraction(1, 2), 3, 2000),
    ],
)
def test_clusters_match_brute_force(spark, similarity):
    actual = cluster_near_duplicates(documents(spark, TEXTS), similarity)
    assert_rows(actual, brute_force_components(TEXTS, similarity))


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    sets = [shingles(text, 5) for text in TEXTS]
    deduplicated = [s if sets.index(s) == i else set() for i, s in enumerate(sets)]
    expected = [
        (*pair, jaccard)
        for pair, jaccard in brute_force_edges(deduplicated, Fraction(3, 4)).items()
    ]
    actual = find_near_duplicate_pairs(
        documents(spark, TEXTS), SimilarityConfig(tile_shingles=600)
    )
    assert len(expected) > 100
    assert_rows(actual, expected)


def test_near_duplicates_match_reference_sql(spark, small_dir):
    expected = run_sql(queries.NEAR_DUPLICATES_SQL, small_dir)
    assert_rows(queries.near_duplicates(spark, small_dir), expected)


def test_threshold_is_inclusive_and_ids_may_be_null_or_duplicated(spark):
    four_shingles, three_shingles, two_shingles = (
        "a b c d e f g h"[:length] for length in (15, 13, 11)
    )
    texts = [
        four_shingles,
        three_shingles,
        two_shingles,
        three_shingles,
        "x",
        "x",
        None,
    ]
    ids = [9, 4, 4, None, None, None, 1]
    assert_rows(
        cluster_near_duplicates(documents(spark, texts, ids)),
        [(9, 4, 4, 2), (4, 3, 4, 2), (4, 2, 4, 0), (None, 3, 4, 2), (1, 0, 1, 0)]
        + [(None, 1, None, 1)] * 2,
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(tile_shingles=600), SimilarityConfig(tile_shingles=1, reach=1)],
)
def test_deduplication_keeps_smallest_id_per_cluster(spark, similarity):
    docs = documents(spark, TEXTS, text_hash=range(len(TEXTS)))
    deduplicated = drop_near_duplicates(docs, similarity)
    expected_ids = {
        root for _, _, root, _ in brute_force_components(TEXTS, SimilarityConfig())
    }
    assert_rows(
        deduplicated, [(doc_id, TEXTS[doc_id], doc_id) for doc_id in expected_ids]
    )


def one_shingle_in_many_tiles(spark):
    return spark.range(200).selectExpr(
        "id AS node", "id DIV 2 AS tile", "7L AS shingle"
    )


def test_first_pass_pairs_only_tiles_within_reach(spark):
    prefixes = one_shingle_in_many_tiles(spark)
    assignments = dict(
        to_tuples(tiles.assign_nearest_tile_pairs(prefixes, 2).select("node", "tiles"))
    )
    assert assignments[0] == [0, 1, 2] and assignments[100] == [48, 49, 50, 51, 52]
    assert [
        tiles.find_shingles_beyond_reach(prefixes, reach).count() for reach in (98, 99)
    ] == [1, 0]


def test_distant_tiles_are_paired_only_across_components(spark):
    roots = (
        spark.range(1, 200).where("id != 120").selectExpr("id AS node", "0L AS root")
    )
    assignments = tiles.assign_cross_component_tile_pairs(
        one_shingle_in_many_tiles(spark), roots
    )
    expected = {node: [60] for node in range(200)} | {120: list(range(100))}
    assert dict(to_tuples(assignments.select("node", "tiles"))) == expected


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.booleans(),
)
def test_signature_tree_finds_all_similar_pairs(sets, threshold, use_two_trees):
    split = len(sets) // 2 if use_two_trees else None
    sizes = np.array([len(s) for s in sets])
    i, j, overlap = signature_tree.find_similar_pairs(
        pa.array(map(list, sets)), sizes, threshold, split
    )
    pairs = [
        (a, b)
        for a, b in brute_force_edges(sets, threshold)
        if not split or a < split <= b
    ]
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in pairs]
    assert sorted(zip(i, j, overlap, strict=True)) == expected


def test_signature_tree_prunes_most_comparisons(monkeypatch):
    comparison_counts = []
    original_prune = signature_tree._prune

    def prune_spy(left, right, i, j, threshold):
        comparison_counts.append(len(i))
        return original_prune(left, right, i, j, threshold)

    monkeypatch.setattr(signature_tree, "_prune", prune_spy)
    duplicate_sets = pa.array(
        [list(range(20 * (row // 2), 20 * (row // 2 + 1))) for row in range(1000)]
    )
    i, _, _ = signature_tree.find_similar_pairs(
        duplicate_sets, np.full(1000, 20), Fraction(3, 4)
    )
    assert len(i) == 500 and sum(comparison_counts) < 5000


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)] + [
        (99, 98)
    ]
    actual = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert_rows(actual, [(node, 0) for node in range(1, 60)] + [(99, 98)])
