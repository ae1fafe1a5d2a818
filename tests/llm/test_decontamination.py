"""Tests for benchmark passage matching against brute-force search, using synthetic items."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillbook.llm import queries
from fillbook.llm.decontamination import BLOCK_BYTES, find_benchmark_passages
from fillbook.llm.wu_manber import WuManberMatcher
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, run_sql, table, write_corpus

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (10, TWELVE_WORDS),
    (9, "Two three, four; five six seven eight nine ten eleven!"),
    (9, "a short item"),
    (None, "nameless"),
    (3, "Éclair"),
    (4, "... !"),
    (5, None),
    (6, "la " * 12),
]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_finds_expected_benchmark_passages(spark, block_bytes):
    cases = [
        (
            f"x {TWELVE_WORDS.upper().replace(' ', '_')} y",
            14,
            list(range(1, 13)),
            ["10", "9"],
        ),
        ("one two three four five six seven eight nine", 9, [], []),
        ("ten eleven: ends with a short", 6, [], []),
        ("item. A short-item, a short items", 7, [1, 2, 3], ["9"]),
        ("the nameless éclair", 3, [1], []),
        ("la " * 30, 30, list(range(30)), ["6"]),
        (None, 0, [], []),
    ]
    docs = spark.createDataFrame(table([text for text, *_ in cases])).coalesce(1)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    actual = find_benchmark_passages(docs, benchmark, block_bytes=block_bytes)
    assert sorted(to_tuples(actual)) == [
        (i, *case, bool(case[2])) for i, case in enumerate(cases)
    ]


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_prose(1, 30_000)} {TWELVE_WORDS}",
        "Éclair a short item " * 3,
        random_prose(2, 50),
    ]
    items = [
        *ITEMS,
        *((size, random_prose(2, size)) for size in range(1, 14)),
        (20, EDGE_CASE_TEXTS[7]),
    ]
    for data_dir in (medium_dir, write_corpus(tmp_path, table(texts), items=items)):
        expected = run_sql(queries.BENCHMARK_OVERLAP_SQL, data_dir)
        assert any(contaminated for *_, contaminated in expected)
        assert_rows(queries.benchmark_overlap(spark, data_dir), expected)


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 10), st.integers(1, 9), st.integers(0, 1500)
)
def test_wu_manber_finds_all_occurrences(seed, pattern_len, vocab_size, num_words):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, vocab_size, (8, pattern_len)), axis=0)
    words = rng.integers(-1, vocab_size, num_words)
    for start in (
        rng.integers(0, num_words - pattern_len + 1, 20)
        if num_words >= pattern_len
        else ()
    ):
        words[start : start + pattern_len] = rng.choice(patterns)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    windows = (
        (start, tuple(words[start : start + pattern_len])) for start in range(num_words)
    )
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManberMatcher(patterns).find(words), strict=True)) == expected
