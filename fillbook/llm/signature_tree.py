"""Signature trees for finding similar pairs among hundreds of sets without comparing all pairs.

Each leaf is one set, stored as a token bitmap. An internal node holds the OR of its children's
bitmaps and their size range. The overlap of two nodes' bitmaps is an upper bound on that of any two
sets below them, so a node pair that cannot reach the threshold is pruned along with its subtrees.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FAN_OUT = 4

# Maximum number of 64-bit bitmap words to intersect per batch.
_MAX_WORDS_PER_BATCH = 2**19


class TreeLevel(NamedTuple):
    """One level of a signature tree. The children of node ``i`` start at index ``FAN_OUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level. The root level is its own parent."""
        child_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
        )


def find_similar_pairs(
    tokens: pa.ListArray,
    sizes: np.ndarray,
    threshold: Fraction,
    split_index: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row pairs ``i < j`` with Jaccard similarity >= ``threshold``, and their overlaps.

    ``sizes`` may count tokens omitted from ``tokens`` because they occur in no other set. If
    ``split_index`` is given, rows before it are compared only with rows at or after it.
    Pruning is most effective when adjacent rows are similar.
    """
    bitmaps = _build_bitmaps(tokens)
    left_tree = [
        TreeLevel(bitmaps[:split_index], sizes[:split_index], sizes[:split_index])
    ]
    right_tree = [
        TreeLevel(bitmaps[split_index:], sizes[split_index:], sizes[split_index:])
    ]
    while max(len(left_tree[-1].bitmaps), len(right_tree[-1].bitmaps)) > 1:
        left_tree.append(left_tree[-1].parents())
        right_tree.append(right_tree[-1].parents())

    i = j = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_level, right_level in zip(
        reversed(left_tree), reversed(right_tree), strict=True
    ):
        i = (FAN_OUT * i[:, None] + left_offsets).ravel()
        j = (FAN_OUT * j[:, None] + right_offsets).ravel()
        is_valid = (i < len(left_level.bitmaps)) & (j < len(right_level.bitmaps))
        if split_index is None:
            is_valid &= i <= j
        i, j, overlap = _prune(
            left_level, right_level, i[is_valid], j[is_valid], threshold
        )
    j += split_index or 0
    return i[i < j], j[i < j], overlap[i < j]


def _prune(
    ones: TreeLevel,
    others: TreeLevel,
    i: np.ndarray,
    j: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets, with an upper bound on their overlap.

    Each token has a dedicated bit, so the similarity bound is exact for a pair of leaves.
    """
    overlap = np.minimum(ones.largest[i], others.largest[j])
    batch_size = max(1, _MAX_WORDS_PER_BATCH // ones.bitmaps.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        popcounts = np.bitwise_count(ones.bitmaps[i[batch]] & others.bitmaps[j[batch]])
        overlap[batch] = np.minimum(
            overlap[batch], popcounts.sum(axis=1, dtype=np.int64)
        )
    min_size_sum = np.maximum(ones.smallest[i], overlap) + np.maximum(
        others.smallest[j], overlap
    )
    is_candidate = threshold.denominator * overlap >= threshold.numerator * (
        min_size_sum - overlap
    )
    return i[is_candidate], j[is_candidate], overlap[is_candidate]


def _build_bitmaps(tokens: pa.ListArray) -> np.ndarray:
    """Build one bitmap per set, with a bit for each token that occurs in at least two sets."""
    _, token_ids, token_counts = np.unique(
        tokens.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    rows = tokens.value_parent_indices().to_numpy()[is_shared[token_ids]]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    bitmaps = np.zeros((len(tokens), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (rows, bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps
