"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions.

Merges are applied to distinct words. The most frequent words in the corpus are encoded once, into a
size-bounded lookup table that is broadcast to every task. All other words are encoded inline, once
per document. As a result, only word counts are shuffled, never texts or token ids.

During merging, pieces are hex-encoded because they may not be valid UTF-8.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.columns import let
from fillbook.llm.batches import (
    Columns,
    map_text_slices,
    apply_text_udf,
    release_memory,
    broadcast_arrow_table,
)
from fillbook.llm.columns import (
    json_literal,
    literal_map,
    lookup_literal_map,
    extract_matches,
    drop_leading_elements,
    with_constant,
)
from fillbook.llm.pretokens import split_pretokens
from fillbook.llm.words import (
    list_array,
    parent_indices_to_offsets,
    find_parent_indices,
    find_word_indices,
)
from fillbook.storage.scratch import materialize

Ranks = Mapping[bytes, int]

# Maximum total size of the words in the lookup table, which also bounds its number of token ids.
MAX_LOOKUP_TABLE_BYTES = 12_000_000

_LONG_WORD_PIECES = 64
_PARTIAL_ENCODING_SCHEMA = (
    "runs array<array<int>>, gaps array<int>, rare_words array<string>"
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a Base64 token and its rank (token id)."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame, ranks: Ranks, max_table_bytes: int = MAX_LOOKUP_TABLE_BYTES
) -> DataFrame:
    """Add an ``ids`` column of token ids, matching ``tiktoken`` without special tokens.

    Null or empty text yields no ids. Duplicate rows and other columns are preserved, and
    ``max_table_bytes`` only affects performance. Each word takes one pass over its pieces per
    distinct merge, so even a very long run of one character encodes quickly.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte needs a rank")
    rank_map = literal_map(
        {token.hex().upper(): rank for token, rank in ranks.items()}, "int"
    )
    ids = with_constant(F.col("word"), rank_map, _apply_bpe_merges)
    frequent_words = _select_frequent_words(documents, max_table_bytes).select(
        "word", ids.alias("ids")
    )
    get_lookup_table = broadcast_arrow_table(frequent_words)
    release_memory()

    def fill_gaps(partial_encoding: Column) -> Column:
        def interleave_with_runs(rare_ids: Column) -> Column:
            gap_ids = F.transform(
                partial_encoding["gaps"], lambda gap: F.get(rare_ids, gap)
            )
            pairs = F.zip_with(
                partial_encoding["runs"],
                gap_ids,
                lambda run, word_ids: F.array(run, word_ids),
            )
            return F.array_compact(F.flatten(pairs))

        def encode_words(words: Column, rank_lookup: Column) -> Column:
            return F.transform(words, lambda word: _apply_bpe_merges(word, rank_lookup))

        return let(
            with_constant(partial_encoding["rare_words"], rank_map, encode_words),
            interleave_with_runs,
        )

    partially_encoded = apply_text_udf(
        lambda texts: _encode_known_words(texts, get_lookup_table()),
        _PARTIAL_ENCODING_SCHEMA,
    )
    return documents.withColumn("ids", F.flatten(let(partially_encoded, fill_gaps)))


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Unknown ids become U+FFFD; null input returns null."""
    tokens_by_id = {rank: b64encode(token).decode() for token, rank in ranks.items()}
    tokens = json_literal(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
        "array<binary>",
    )

    def concat_tokens(token_ids: Column, vocabulary: Column) -> Column:
        return F.array_join(
            F.transform(token_ids, lambda token_id: F.get(vocabulary, token_id)),
            "",
            "\ufffd",
        )

    # Casting between binary and string preserves the bytes, and strings are joined in one pass.
    return with_constant(ids, tokens.cast("array<string>"), concat_tokens).cast(
        "binary"
    )


def _apply_bpe_merges(word: Column, rank_map: Column) -> Column:
    """Apply BPE merges to one word and return its token ids.

    The aggregation state is the array of piece boundaries. It starts with a boundary after every
    byte, and each step removes the boundary inside the lowest-ranked pair.
    """

    def encode_hex(hex_word: Column) -> Column:
        def lookup_span_ranks(boundaries: Column, pieces: int) -> Column:
            starts = F.slice(boundaries, 1, F.size(boundaries) - pieces)
            ends = drop_leading_elements(boundaries, pieces)
            spans = F.zip_with(
                starts,
                ends,
                lambda start, end: F.substring(hex_word, start, end - start),
            )
            return F.transform(spans, lambda span: lookup_literal_map(rank_map, span))

        def merge_step(state: Column, _: Column) -> Column:
            boundaries = state["next"]
            next_boundaries = let(
                lookup_span_ranks(boundaries, pieces=2),
                lambda pair_ranks: _merge_lowest_rank_pair(boundaries, pair_ranks),
            )
            return F.when(boundaries.isNull(), state).otherwise(
                _build_merge_state(boundaries, next_boundaries)
            )

        byte_boundaries = F.sequence(F.lit(1), F.length(hex_word) + 1, F.lit(2))
        final_boundaries = let(
            byte_boundaries,
            lambda initial: F.aggregate(
                initial, _build_merge_state(initial, initial), merge_step
            )["cuts"],
        )
        whole_word_id = lookup_literal_map(rank_map, hex_word)
        merged_ids = let(
            final_boundaries, lambda boundaries: lookup_span_ranks(boundaries, pieces=1)
        )
        return F.when(whole_word_id.isNotNull(), F.array(whole_word_id)).otherwise(
            merged_ids
        )

    return let(F.hex(word).cast("binary"), encode_hex)


def _build_merge_state(boundaries: Column, next_boundaries: Column) -> Column:
    return F.struct(boundaries.alias("cuts"), next_boundaries.alias("next"))


def _merge_lowest_rank_pair(boundaries: Column, pair_ranks: Column) -> Column:
    """Merge the leftmost lowest-ranked pair and return the boundaries, or null if none can merge.

    For long words, all pairs of that rank are merged at once. The result is the same because a
    trained merge only enables later merges, and it takes one step per rank instead of one per byte.
    """

    def merge_first(min_rank: Column) -> Column:
        return F.array_remove(
            boundaries,
            F.get(boundaries, F.array_position(pair_ranks, min_rank).cast("int")),
        )

    def merge_all(min_rank: Column) -> Column:
        pair_flags = F.transform(
            pair_ranks, lambda rank: F.when(rank == min_rank, "m").otherwise("-")
        )
        # When two pairs overlap, merge the left one.
        boundary_flags = F.concat_ws("", F.lit("-"), pair_flags, F.lit("-"))
        merge_flags = extract_matches(
            F.replace(boundary_flags, F.lit("mm"), F.lit("m-")), "."
        )
        remaining = F.zip_with(
            boundaries,
            merge_flags,
            lambda boundary, flag: F.when(flag == "-", boundary),
        )
        return F.when(min_rank.isNotNull(), F.array_compact(remaining))

    def merge(min_rank: Column) -> Column:
        is_long = F.size(boundaries) > _LONG_WORD_PIECES
        return F.when(is_long, merge_all(min_rank)).otherwise(merge_first(min_rank))

    return let(F.array_min(pair_ranks), merge)


def _select_frequent_words(documents: DataFrame, max_table_bytes: int) -> DataFrame:
    """Select the most frequent words, using the lowest cutoff that fits ``max_table_bytes``."""

    def count_words(texts: pa.Array) -> Columns:
        words = split_pretokens(texts)
        return {"word": words.vocabulary, "uses": np.bincount(words.codes)}

    # Bucket counts on a log scale, four buckets per doubling, so there are at most 256 buckets.
    frequency_bucket = F.floor(4 * F.log2(F.sum("uses"))).alias("grade")
    bucketed_words = (
        map_text_slices(documents, count_words, "word string, uses long")
        .groupBy("word")
        .agg(frequency_bucket)
    )
    words = materialize(bucketed_words, "word-counts")
    bucket_sizes = words.groupBy("grade").agg(F.sum(F.octet_length("word"))).collect()
    min_bucket, total_bytes = 0, 0
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_table_bytes:
            min_bucket = bucket + 1
            break
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return words.where(F.col("grade") >= min_bucket).repartition(num_partitions)


def _encode_known_words(texts: pa.Array, lookup_table: pa.Table) -> Columns:
    """Encode each text as runs of ids from the lookup table, separated by one gap per rare word.

    Each gap stores the index of its word in the text's distinct rare words.
    """
    words = split_pretokens(texts)
    table_indices = find_word_indices(
        words.vocabulary, lookup_table["word"].combine_chunks()
    )
    word_ids = (
        lookup_table["ids"]
        .take(pa.array(table_indices, mask=table_indices < 0))
        .combine_chunks()
    )
    known_ids = word_ids.take(words.codes)

    gaps = np.flatnonzero((table_indices < 0)[words.codes])
    gap_text_indices = find_parent_indices(words.offsets, gaps)
    gap_offsets = parent_indices_to_offsets(gap_text_indices, len(texts))
    run_starts = np.sort(np.concatenate([words.offsets, gaps]))
    runs = list_array(known_ids.offsets.to_numpy()[run_starts], known_ids.values)

    rare_keys, rare_indices = np.unique(
        gap_text_indices << 32 | words.codes[gaps], return_inverse=True
    )
    rare_offsets = parent_indices_to_offsets(rare_keys >> 32, len(texts))
    return {
        "runs": list_array(gap_offsets + np.arange(len(texts) + 1), runs),
        "gaps": list_array(
            gap_offsets,
            (rare_indices - rare_offsets[gap_text_indices]).astype(np.int32),
        ),
        "rare_words": list_array(
            rare_offsets, words.vocabulary.take(rare_keys % 2**32)
        ),
    }
