"""Counting byte-level BPE tokens without producing them.

A word starts as one symbol per byte, and every merge takes one symbol away. So its token count is
its length minus its merges, and no vocabulary of ids is needed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fillbook.llm.batches import Columns, cache_per_worker, apply_text_udf
from fillbook.llm.columns import with_struct_fields
from fillbook.llm.pretokens import split_pretokens
from fillbook.llm.words import WordCache

MergeRanks = Mapping[tuple[str, str], int]

# Tokenizer files map these bytes to the same code point, and the rest to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for the given tokenizer file.

    No special tokens are added, and one that appears literally in a text counts as one token. Null
    and empty texts have zero tokens. Rows are processed independently, without a shuffle, and an
    n-byte word takes O(n log n) time. Other columns are preserved.

    Raises:
        ValueError: If the file does not define a plain byte-level BPE tokenizer.
    """
    ranks, special_tokens = _read_tokenizer(Path(tokenizer_file))

    def count_word_tokens(words: list[str]) -> pa.Array:
        byte_level_words = (word.encode().decode("latin-1") for word in words)
        return pa.array(
            [len(word) - count_merges(word, ranks) for word in byte_level_words],
            pa.int32(),
        )

    get_cache = cache_per_worker(
        documents.sparkSession, lambda: WordCache(count_word_tokens)
    )

    def count_text_tokens(texts: pa.Array) -> Columns:
        segments, offsets = _split_on_special_tokens(texts, special_tokens)
        words = split_pretokens(segments)
        tokens_per_word = get_cache().values(words.vocabulary).to_numpy()[words.codes]
        cumulative_counts = np.append(0, np.cumsum(tokens_per_word, dtype=np.int64))
        return {
            "n_tokens": np.diff(cumulative_counts[words.offsets[offsets]])
            + np.diff(offsets)
            - 1
        }

    return with_struct_fields(
        documents, apply_text_udf(count_text_tokens, "n_tokens long")
    )


def count_merges(word: Sequence[str], ranks: MergeRanks) -> int:
    """Count the BPE merges in a word, applying the lowest rank first and the leftmost on ties.

    Symbols are stored in a doubly linked list and mergeable pairs in a heap. Stale heap entries,
    whose pair has changed since they were pushed, are skipped when popped.
    """
    get_rank = ranks.get
    # The empty string is the sentinel at both ends of the list and the tombstone for merged symbols.
    symbols = [*word, ""]
    next_indices = list(range(1, len(word) + 2))
    prev_indices = list(range(-1, len(word)))
    heap = [
        (rank, index)
        for index, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _split_on_special_tokens(
    texts: pa.Array, special_tokens: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on special tokens, returning the segments and each text's offsets into them."""
    if not special_tokens:
        return texts, np.arange(len(texts) + 1)
    longest_first = sorted(special_tokens, key=len, reverse=True)
    escaped = (
        "".join(rf"\x{{{ord(char):x}}}" for char in token) for token in longest_first
    )
    segments = pc.split_pattern_regex(texts, "|".join(escaped))
    return segments.values, segments.offsets.to_numpy()


def _read_tokenizer(path: Path) -> tuple[MergeRanks, list[str]]:
    """Load the merge ranks, using one Latin-1 character per byte, and the special tokens."""
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        (left.translate(codepoint_to_byte), right.translate(codepoint_to_byte)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return ranks, [token["content"] for token in added_tokens]
