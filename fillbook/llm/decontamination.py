"""Detect benchmark passages in training documents to prevent test set contamination."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.batches import Columns, apply_text_udf
from fillbook.llm.columns import materialize_rows, sanitized_text, with_struct_fields
from fillbook.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    list_array,
    parent_indices_to_offsets,
    find_parent_indices,
    find_word_indices,
    concat_ranges,
    split_words,
)
from fillbook.llm.wu_manber import WuManberMatcher

WINDOW_WORDS = 10
# Bytes of benchmark text per index. An index uses about ten times as much memory.
BLOCK_BYTES = 8_000_000

_BYTES_PER_ITEM = 32
_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each document for all benchmark n-grams of ``ngram_size`` words.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters; A to Z are lowercased.
    An item with fewer words is treated as one n-gram, and an item with no words is ignored. Adds:

    * ``n_words``: the word count, which is 0 for null or empty text;
    * ``hit_words``: the zero-based positions of the words covered by any match;
    * ``item_ids``: the distinct ids of the matched items, as sorted strings. An item with a null id
      contributes to ``hit_words`` but is not listed;
    * ``contaminated``: whether any word matched.

    Duplicate rows and other columns are preserved. The benchmark is indexed in blocks of
    ``block_bytes`` plus at most one item, and each block is matched against all documents in turn.
    Documents are never shuffled.
    """
    indexes = (
        _BenchmarkIndex(block, ngram_size) for block in _blocks(benchmark, block_bytes)
    )
    annotated = with_struct_fields(
        documents, apply_text_udf(next(indexes).search, _MATCH_SCHEMA)
    )
    for index in indexes:
        # Truncating the lineage releases the previous index, so only one is in memory at a time.
        annotated = with_struct_fields(
            materialize_rows(annotated, "searched"),
            _merge_matches(apply_text_udf(index.search, _MATCH_SCHEMA)),
        )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return annotated.withColumns(
        {"item_ids": item_ids, "contaminated": F.size("hit_words") > 0}
    )


def _merge_matches(new_matches: Column) -> Column:
    names = ("hit_words", "item_ids")
    return F.struct(
        *(
            F.sort_array(F.array_union(name, new_matches[name])).alias(name)
            for name in names
        )
    )


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield blocks of ``(item_id, text)`` pairs. Always yields at least one block."""
    block, current_bytes = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), sanitized_text())
    for item_id, text in items.toLocalIterator():
        if current_bytes >= block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, text))
        current_bytes += len(text.encode()) + _BYTES_PER_ITEM
    yield block


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


class _BenchmarkIndex:
    """An inverted index from distinct n-grams to the benchmark items that contain them.

    Each n-gram length has its own matcher, so one short item does not reduce all Wu-Manber shifts.
    """

    def __init__(self, items: list[tuple[str | None, str]], ngram_size: int) -> None:
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = _words(pa.array([text for _, text in items], pa.string()))
        self._vocabulary = words.vocabulary
        self._searches = []
        word_counts = np.diff(words.offsets)
        ngram_lengths = np.minimum(word_counts, ngram_size)
        for length in np.unique(ngram_lengths[ngram_lengths > 0]):
            item_indices = np.flatnonzero(ngram_lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], ngram_counts)
            ngrams = sliding_window_view(words.codes, length)[starts]
            patterns, pattern_indices = np.unique(ngrams, axis=0, return_inverse=True)
            items_by_pattern = _collect_distinct_by_group(
                pattern_indices, np.repeat(item_indices, ngram_counts), len(patterns)
            )
            self._searches.append((WuManberMatcher(patterns), items_by_pattern))

    def search(self, texts: pa.Array) -> Columns:
        words = _words(texts)
        word_codes = find_word_indices(words.vocabulary, self._vocabulary).astype(
            np.int32
        )[words.codes]
        hit_mask = np.zeros(len(word_codes), bool)
        item_text_indices = [np.empty(0, np.int64)]
        item_indices = [np.empty(0, np.int64)]
        for matcher, items_by_pattern in self._searches:
            starts, pattern_indices = matcher.find(word_codes)
            text_indices = find_parent_indices(words.offsets, starts)
            within_text = starts + matcher.length <= words.offsets[text_indices + 1]
            for offset in range(matcher.length):
                hit_mask[starts[within_text] + offset] = True
            patterns_by_text = _collect_distinct_by_group(
                text_indices[within_text], pattern_indices[within_text], len(texts)
            )
            matched_items = items_by_pattern.take(patterns_by_text.values)
            item_text_indices.append(
                patterns_by_text.value_parent_indices().take(
                    matched_items.value_parent_indices()
                )
            )
            item_indices.append(matched_items.values)

        hits = np.flatnonzero(hit_mask)
        positions = (
            hits - words.offsets[find_parent_indices(words.offsets, hits)]
        ).astype(np.int32)
        items_by_text = _collect_distinct_by_group(
            np.concatenate(item_text_indices), np.concatenate(item_indices), len(texts)
        )
        return {
            "n_words": np.diff(words.offsets),
            "hit_words": list_array(np.searchsorted(hits, words.offsets), positions),
            "item_ids": list_array(
                items_by_text.offsets, self._item_ids.take(items_by_text.values)
            ),
        }


def _collect_distinct_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect the distinct values for each group id in ``range(num_groups)``."""
    pairs = np.unique(group_ids << 32 | values)
    return list_array(parent_indices_to_offsets(pairs >> 32, num_groups), pairs % 2**32)
