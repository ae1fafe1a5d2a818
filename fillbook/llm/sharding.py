"""Deterministic shuffling into shards with balanced row counts.

Rows are numbered, and a keyed Feistel network permutes the row numbers. Shard and slot are derived
arithmetically from the permuted number, so a reader can map rows to slots and back using only the
seed and the row count.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.llm.ordering import with_row_numbers

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = 0

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the original row number for each shuffled position."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> list[np.uint64]:
        digests = (sha256(f"{self.seed}:{i}".encode()) for i in range(_FEISTEL_ROUNDS))
        return [np.uint64(int.from_bytes(digest.digest()[:8])) for digest in digests]

    def _walk(self, indices: np.ndarray, round_keys: list[np.uint64]) -> np.ndarray:
        """Cycle-walk until each value is below ``size`` (fewer than four iterations on average)."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (_splitmix64_mix(right ^ key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots are contiguous. Rows are ordered by ``doc_id``
    (nulls first) and then by text hash, so the result is independent of input partitioning. Rows
    that tie on both get distinct slots in arbitrary order. Text (including nulls) and other columns
    are preserved. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, row_count = with_row_numbers(
        documents, ["doc_id", F.xxhash64("text")], "row_number"
    )
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    shuffled_df = numbered_df.withColumn("shard", permute("row_number"))
    position = F.col("shard")
    slot = F.call_function("div", position, F.lit(shards))
    return shuffled_df.withColumns(
        {"shard": (position % shards).cast("int"), "slot": slot}
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order.

    Large shards are written by multiple tasks. ``path`` must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
