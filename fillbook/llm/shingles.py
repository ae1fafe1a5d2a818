"""Hashed word shingle sets for texts, and counts of the shingles exclusive to each set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fillbook.llm.batches import Columns, map_text_slices, apply_text_udf
from fillbook.llm.words import ASCII_SPACE, list_array, concat_ranges, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BUCKET, _MIN_BUCKETS = 500_000, 512
# Sentinel owner for a shingle that appears in more than one set.
_MULTIPLE_OWNERS = 0


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts), ASCII_SPACE)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that a short text still forms one full shingle.
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes[words.codes]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]

    ends = starts + np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    sorted_shingles = (
        np.sort(hashes[start:end].view(np.int64))
        for start, end in zip(starts, ends, strict=True)
    )
    return [shingles[_find_run_starts(shingles)] for shingles in sorted_shingles]


def fingerprint_shingle_set(shingle_size: int) -> Column:
    """Return a struct of ``n_shingles``, ``fingerprint`` and ``owner`` for the text's shingle set.

    ``fingerprint`` is a 128-bit hash, unique per set within a corpus. ``owner`` is a 64-bit hash.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        return {
            "n_shingles": _get_set_sizes(shingle_sets),
            "fingerprint": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "owner": _compute_owner_hashes(shingle_sets),
        }

    return apply_text_udf(
        compute_fingerprints, "n_shingles long, fingerprint binary, owner long"
    )


def extract_shingles(shingle_size: int) -> Column:
    """Return the text's shingle set as an array column."""

    def compute_shingles(texts: pa.Array) -> Columns:
        return {
            "shingles": pa.array(
                compute_shingle_sets(texts, shingle_size), pa.list_(pa.int64())
            )
        }

    return apply_text_udf(compute_shingles, "shingles array<long>")["shingles"]


def count_exclusive_shingles(
    documents: DataFrame,
    shingle_size: int,
    sample_fraction: float,
    expected_shingles: int,
) -> DataFrame:
    """Return ``n_private`` per ``owner``: a lower bound on the shingles found in no other set.

    The count is exact within ``sample_fraction`` of the hash range; the rest is assumed shared.
    Shingles are deduplicated within each slice of texts and shuffled as packed arrays. The number
    of buckets scales with ``expected_shingles``.
    """
    n_buckets = max(
        _MIN_BUCKETS, int(sample_fraction * expected_shingles) // _SHINGLES_PER_BUCKET
    )
    max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

    def pack_into_buckets(texts: pa.Array) -> Columns:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        shingles = np.concatenate(shingle_sets)
        owners = np.repeat(
            _compute_owner_hashes(shingle_sets), _get_set_sizes(shingle_sets)
        )
        shingles, owners = _resolve_shingle_owners(
            shingles[shingles <= max_hash], owners[shingles <= max_hash]
        )
        # Buckets are contiguous hash ranges, so the sorted shingles are already grouped by bucket.
        bucket_ids = (shingles >> 1) // ((max_hash + 2**63) // (2 * n_buckets) + 1)
        starts = _find_run_starts(bucket_ids)
        offsets = np.append(starts, len(bucket_ids))
        return {
            "bucket": bucket_ids[starts],
            "shingles": list_array(offsets, shingles),
            "owners": list_array(offsets, owners),
        }

    def count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
        columns = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("shingles", "owners")
        )
        _, owners = _resolve_shingle_owners(*columns)
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table({"owner": owners, "n_private": counts})

    packed_df = map_text_slices(
        documents,
        pack_into_buckets,
        "bucket long, shingles array<long>, owners array<long>",
    )
    partial_counts_df = packed_df.groupBy("bucket").applyInArrow(
        count_exclusive_in_bucket, "owner long, n_private long"
    )
    return partial_counts_df.groupBy("owner").agg(F.sum("n_private").alias("n_private"))


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and their owners, with ``_MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = _find_run_starts(shingles)
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _get_set_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))


def _compute_owner_hashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, shingle_sets), np.uint64, len(shingle_sets)
    ).view(np.int64)
