"""Tokenize text batches into dictionary-encoded arrays, so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_CACHE_BYTES = 64_000_000


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def expand(self, lists_per_word: pa.ListArray) -> pa.ListArray:
        """Map each word to its vocabulary entry's list and concatenate the lists per text."""
        token_lists = lists_per_word.take(self.codes)
        return list_array(
            token_lists.offsets.to_numpy()[self.offsets], token_lists.values
        )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split each text into words on the ASCII bytes in ``separators``."""
    data, text_offsets = get_text_buffers(texts)
    is_word_byte = ~is_in_byte_set(data, separators)
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[text_offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    return split_at_offsets(
        data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte]), offsets
    )


def split_at_offsets(
    data: np.ndarray, word_starts: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    """Split the concatenated words in ``data`` at ``word_starts`` and dictionary-encode them."""
    offsets_buffer = pa.py_buffer(np.append(word_starts, len(data)))
    words = pa.LargeStringArray.from_buffers(
        len(word_starts), offsets_buffer, pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        offsets, encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets of their boundaries."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    return np.isin(np.arange(256), list(byte_set))[data]


def find_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1. Neither array may contain duplicates."""
    # Hashing the batch's words and probing with the vocabulary is faster than the reverse.
    matches = pc.index_in(vocabulary, value_set=words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def parent_indices_to_offsets(owners: np.ndarray, num_lists: int) -> np.ndarray:
    """Convert ``owners``, the elements' parent list indices in ascending order, to list offsets."""
    return np.searchsorted(owners, np.arange(num_lists + 1))


def find_parent_indices(offsets: np.ndarray, element_indices: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element index."""
    return np.searchsorted(offsets, element_indices, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class WordCache:
    """Per-word cache of ``compute`` results. When full, it evicts all but the latest batch."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def values(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. ``words`` must be distinct."""
        indices = find_word_indices(words, self._words)
        is_miss = indices < 0
        indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = words.filter(is_miss)
        self._values = pa.concat_arrays(
            [self._values, self._compute(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        batch_values = self._values.take(indices)
        if self._words.nbytes + self._values.nbytes > _CACHE_BYTES:
            self._words, self._values = words, batch_values
        return batch_values
