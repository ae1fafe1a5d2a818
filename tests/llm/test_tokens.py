"""Tests that token counts, token IDs and token files match the reference tokenizer libraries."""

from __future__ import annotations

import sys
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from fillbook.llm import batches, byte_pairs, queries, token_files, words
from fillbook.llm.pretokens import SPLIT_PATTERN, split_pretokens
from fillbook.llm.token_counts import count_merges, count_tokens
from tests.builders import setting
from tests.comparison import assert_rows, get_physical_plan, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    random_tokenizer_texts,
    table,
    write_corpus,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_tokenizer_texts(1, 400),
    random_prose(1, 30_000),
    random_prose(2, 200).replace(" ", ""),
]


def reference_token_ids(tokenizer_path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return byte_pairs.read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenization_matches_reference_across_unicode():
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, sys.maxunicode, 89),
    ]
    texts = [
        f"a{chr(cp)}1 {chr(cp)}  {chr(cp)}." for cp in code_points
    ] + random_tokenizer_texts(2, 3000)
    pretokens = split_pretokens(pa.array(texts))
    actual = words.list_array(
        pretokens.offsets, pretokens.vocabulary.take(pretokens.codes)
    ).to_pylist()
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    assert actual == [
        [piece for piece, _ in splitter.pre_tokenize_str(text)] for text in texts
    ]


def test_slices_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = pa.array(["", "one two", "x" * 50, "", "three four", "five"])
    chunks = [texts[row_slice] for row_slice in batches.iter_slices(texts)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts
    assert sum(len(words.split_words(chunk, b" ").codes) for chunk in chunks) == 6


def test_word_cache_returns_correct_values_after_eviction(monkeypatch):
    cache_misses = []

    def compute_lengths(new_words):
        cache_misses.extend(new_words)
        return pa.array(map(len, new_words), pa.int32())

    cache = words.WordCache(compute_lengths)
    assert cache.values(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    monkeypatch.setattr(words, "_CACHE_BYTES", 0)
    assert cache.values(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    assert cache.values(pa.array(["bb", "ccc"])).to_pylist() == [2, 3]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_merges_apply_by_rank_then_left_to_right():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == 0


def test_token_counts_match_reference(spark, tokenizer_dir):
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    counts_df = count_tokens(documents(spark, TEXTS), tokenizer_path)
    assert collect_by_id(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(tokenizer_path, TEXTS))
    )


def test_flags_only_documents_above_token_limit(spark, tokenizer_dir, tmp_path):
    data_dir = write_corpus(tmp_path, table([" a" * 512, " a" * 513, "é", None]))
    expected = [
        (0, 1024, 512, False),
        (1, 1026, 513, True),
        (2, 2, 1, False),
        (3, 0, 0, False),
    ]
    assert_rows(queries.token_counts(spark, data_dir), expected)


def test_count_tokens_rejects_unsupported_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), tokenizer_dir / "word_bpe_49k.json")


@pytest.mark.parametrize("table_bytes", [0, 2000, byte_pairs.MAX_LOOKUP_TABLE_BYTES])
def test_token_ids_match_reference_and_round_trip(spark, ranks, encoding, table_bytes):
    encoded_df = byte_pairs.encode(documents(spark, TEXTS), ranks, table_bytes)
    decoded_col = byte_pairs.decode(F.col("ids"), ranks).alias("raw")
    rows = sorted(to_tuples(encoded_df.select("doc_id", "ids", decoded_col)))
    assert [ids for _, ids, _ in rows] == [
        encoding.encode_ordinary(text or "") for text in TEXTS
    ]
    assert [raw for _, _, raw in rows] == [(text or "").encode() for text in TEXTS]


def test_physical_plan_does_not_inline_vocabulary(spark, ranks):
    encoded_df = byte_pairs.encode(documents(spark, ["some words"]), ranks)
    decoded_df = encoded_df.select(byte_pairs.decode(F.col("ids"), ranks).alias("raw"))
    assert len(get_physical_plan(decoded_df)) < 50_000


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(spark):
    ids_df = spark.sql(
        "VALUES (array(1, 0)), (array(0, 7, -1)), (array()), (NULL) AS t(ids)"
    )
    decoded_df = ids_df.select(byte_pairs.decode(F.col("ids"), {b"a": 0, b"\xc3": 1}))
    assert to_tuples(decoded_df) == [(b"\xc3a",), ("a��".encode(),), (b"",), (None,)]


def test_digests_of_token_ids_and_decoded_bytes(spark, encoding, tmp_path):
    ids = encoding.encode_ordinary("Hello, wörld")
    hash_inputs = (",".join(map(str, ids)), "Hello, wörld", "")
    ids_digest, text_digest, empty_digest = (
        sha256(value.encode()).hexdigest() for value in hash_inputs
    )
    result_df = queries.byte_pair_digests(
        spark, write_corpus(tmp_path, table(["Hello, wörld", None]))
    )
    assert_rows(
        result_df,
        [(0, len(ids), ids_digest, text_digest), (1, 0, empty_digest, empty_digest)],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_match_reference_and_are_sorted_by_doc_id(
    spark, tokenizer_dir, tmp_path, name
):
    doc_ids = [7 * (200 - i) for i in range(len(TEXTS))]
    output_path = str(tmp_path / "ids")
    tokenizer_path = tokenizer_dir / name
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        token_files.write_token_files(
            documents(spark, TEXTS, doc_ids), output_path, tokenizer_path, end_id=1
        )
    token_ids = [[*ids, 1] for ids in reference_token_ids(tokenizer_path, TEXTS)][::-1]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(doc_ids[::-1], offsets, map(len, token_ids), token_ids, strict=False)
    )
    assert (
        sorted(to_tuples(token_files.read_token_files(spark, output_path))) == expected
    )

    orc_tables = [
        orc.read_table(file) for file in sorted((tmp_path / "ids").glob("*.orc"))
    ]
    assert len(orc_tables) > 1
    assert pa.concat_tables(orc_tables)["doc_id"].to_pylist() == doc_ids[::-1]


def test_whitespace_tokenizer_encodes_each_distinct_word_once(
    tokenizer_dir, monkeypatch
):
    seen_words = []
    encode_words = token_files._encode_words

    def encode_words_spy(tokenizer, new_words):
        seen_words.extend(new_words)
        return encode_words(tokenizer, new_words)

    monkeypatch.setattr(token_files, "_encode_words", encode_words_spy)
    encode = token_files._build_text_encoder(
        (tokenizer_dir / "word_bpe_49k.json").read_text("utf-8")
    )
    encode(pa.array(["to be or not to be", "not to"]))
    assert seen_words == ["to", "be", "or", "not"]


def test_point_lookup_skips_stripes_and_row_groups(spark, tokenizer_dir, tmp_path):
    docs_df = spark.range(0, 40_000, 2, 1).selectExpr(
        "id AS doc_id", "string(hash(id)) AS text"
    )
    output_path = str(tmp_path / "ids")
    tokenizer_path = tokenizer_dir / "word_bpe_49k.json"
    token_files.write_token_files(
        docs_df, output_path, tokenizer_path, end_id=1, stripe_bytes=2**16
    )
    assert (
        sum(orc.ORCFile(part).nstripes for part in (tmp_path / "ids").glob("*.orc")) > 1
    )

    def count_scanned_rows(doc_id: int) -> int:
        matched_df = token_files.read_token_files(spark, output_path).where(
            F.col("doc_id") == doc_id
        )
        assert len(matched_df.collect()) == 1 - doc_id % 2
        assert f"EqualTo(doc_id,{doc_id})" in get_physical_plan(matched_df)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(12_344) <= token_files.ROW_INDEX_STRIDE
    # This ID is within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_scanned_rows(12_345) == 0


def test_checksums_include_end_token_and_null_doc_ids_sort_first(
    spark, tokenizer_dir, tmp_path
):
    (token_ids,) = reference_token_ids(
        tokenizer_dir / "word_bpe_49k.json", ["two words"]
    )
    text_crc, empty_crc = (
        zlib.crc32(np.array(ids, "<u4")) for ids in ([*token_ids, 1], [1])
    )
    data_dir = write_corpus(
        tmp_path, table(["two words", "two words", None], [5, 5, None])
    )
    expected = [(None, 0, 1, empty_crc), (5, 1, 3, text_crc), (5, 4, 3, text_crc)]
    assert_rows(queries.token_files(spark, data_dir), expected)
