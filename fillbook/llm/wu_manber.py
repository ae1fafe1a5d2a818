"""Wu-Manber multi-pattern matching over integer-encoded words."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fillbook.llm.words import concat_ranges

_MAX_BLOCK_SIZE = 3
# Words per lane. Each lane has its own cursor, and all cursors advance in one vectorized step.
_LANE_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManberMatcher:
    """Matches ``patterns``, a matrix with one pattern per row, against a sequence of word ids.

    The scan inspects only the last block of words in the current window. The shift table gives how
    far the cursor can advance before that block could align with any pattern. When the shift is
    zero, the block's hash selects a bucket of patterns, the prefix hash filters the bucket, and the
    remaining candidates are verified word by word.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._block = min(_MAX_BLOCK_SIZE, (self.length + 1) // 2)
        self._table_bits = max(12, patterns.size.bit_length())

        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(2**self._table_bits, max_shift, np.uint8)
        # Write shifts in descending order so that the smallest is kept on a hash collision.
        for shift in reversed(range(max_shift)):
            end = self.length - shift
            self._shifts[self._slots(patterns[:, end - self._block : end])] = shift

        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        if len(word_ids) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(word_ids, self.length)
        positions = self._stops(windows)
        keys = self._bucket_keys(windows[positions])
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(positions, counts)
        candidates = self._by_key[concat_ranges(bucket_starts, counts)]
        is_match = (windows[starts] == self._patterns[candidates]).all(axis=1)
        return starts[is_match], candidates[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the candidate match positions, where the scan finds a shift of zero."""
        cursors = np.arange(0, len(windows), _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, len(windows))
        positions = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(positions)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> (64 - self._table_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        suffix = windows[:, -self._block :]
        prefix = windows[:, : -self._block]
        return self._slots(suffix) << 32 | _hash_rows(prefix) >> 32


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes
