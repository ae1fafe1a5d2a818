"""Tests for every query and stage on empty tables, nulls, duplicates and column name conflicts."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from fillbook.llm import queries
from fillbook.llm.token_counts import count_tokens
from fillbook.storage.scratch import materialize
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, table, write_corpus

QUERIES = [
    queries.token_counts,
    queries.token_files,
    queries.byte_pair_digests,
    queries.quality_rules,
    queries.license_scan,
    queries.near_duplicates,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.shuffled_shards,
    queries.toxicity_scores,
]
CONFLICTING_COLUMNS = (
    "_key _result ballot component_id contaminated fingerprint host ids kept label license lines"
    " N_TOKENS n_words node original page removed_lines row_number Score shard text_hash word a.b"
).split()
NULLABLE_COLUMNS = {"doc_id", "component_id", "probability", "grown_shard"}

TEXTS = [
    *EDGE_CASE_TEXTS,
    random_prose(1, 40_000),
    *[random_prose(2, 50)] * 3,
    random_prose(3, 50),
    random_prose(4, 50),
    None,
]
IDS = [*range(len(EDGE_CASE_TEXTS)), 2**63 - 1, -(2**63), -(2**63), 5, 5, None, None]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    extra_cols = {name: ["theirs"] * len(TEXTS) for name in CONFLICTING_COLUMNS}
    docs = table(TEXTS, IDS, source=pa.nulls(len(TEXTS), pa.string()), **extra_cols)
    labels = [
        (1, None, None),
        (None, 1, 1),
        (5, 1, 0),
        (5, 0, 0),
        (6, 1, 0),
        (7, 3, 1),
        (99, 1, 1),
    ]
    items = [(None, None), (1, ""), (2, "word"), (2, "word")]
    return write_corpus(tmp_path_factory.mktemp("odd"), docs, labels, items)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    docs = table([], source=pa.nulls(0, pa.string()))
    return write_corpus(tmp_path_factory.mktemp("empty"), docs)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_input_row(
    spark, tokenizer_dir, odd_corpus, empty_corpus, query
):
    result, empty = (
        query(spark, data_dir).toArrow() for data_dir in (odd_corpus, empty_corpus)
    )
    assert Counter(result["doc_id"].to_pylist()) == Counter(IDS)
    assert {
        name for name in result.column_names if result[name].null_count
    } <= NULLABLE_COLUMNS
    assert (empty.num_rows, empty.schema.types) == (0, result.schema.types)


def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, tokenizer_dir, odd_corpus
):
    docs = queries.read_table(spark, odd_corpus, "documents")
    *filters, (_, encode) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filters:
        filtered = materialize(stage(spark, docs, odd_corpus), name)
        assert filtered.dtypes == docs.dtypes
        assert Counter() < Counter(to_tuples(filtered)) <= Counter(to_tuples(docs))
        docs = filtered
    assert_rows(
        encode(spark, docs, odd_corpus).select("doc_id"),
        to_tuples(docs.select("doc_id")),
    )


def test_pipeline_handles_empty_corpus(spark, tokenizer_dir, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tokenizer_dir):
    # Synthetic invalid UTF-8: a lone continuation byte.
    docs = spark.sql("VALUES (string(X'618062')), ('a�b') AS t(text)")
    result = count_tokens(docs, tokenizer_dir / "byte_bpe_50k.json")
    assert to_tuples(result.select("n_tokens")) == [(3,), (3,)]
