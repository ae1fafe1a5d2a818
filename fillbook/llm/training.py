"""Shared training utilities for the filters: holdout split, bounded sampling and the sigmoid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.llm.columns import sanitized_text

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout fold. False when ``doc_id`` is null."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return fold.eqNullSafe(0)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )


def deduplicate_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``label`` per distinct text, preferring a labelled document.

    The label is the majority vote among the text's duplicates: 1 on a tie, null if none is labelled.
    """
    fingerprints = documents.select(
        "doc_id", F.unhex(F.md5(sanitized_text())).alias("fingerprint")
    ).dropna()
    min_labelled_id = F.min(F.when(F.col("label").isNotNull(), F.col("doc_id")))
    return (
        fingerprints.join(labels, "doc_id", "left")
        .groupBy("fingerprint")
        .agg(
            F.coalesce(min_labelled_id, F.min("doc_id")).alias("doc_id"),
            F.round(F.avg("label")).cast("int").alias("label"),
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_texts(
    documents: DataFrame, limit: int, among: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id`` and ``text``, restricted to ``among`` if given.

    Selecting the ids with the lowest hashes makes the sample deterministic regardless of
    partitioning. Rows with the same id are deduplicated by keeping the minimum text.
    """
    ids = documents.select("doc_id").dropna()
    if among is not None:
        ids = ids.join(among.select("doc_id"), "doc_id", "left_semi")
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    # Pre-filter so that the input to the final top-k does not grow with the table.
    candidate_ids = ids.where(hash_fraction * ids.count() < 2 * limit + 100).distinct()
    sampled_ids = F.broadcast(
        candidate_ids.orderBy(hash_fraction, "doc_id").limit(limit)
    )
    texts = documents.select("doc_id", sanitized_text().alias("text")).join(
        sampled_ids, "doc_id"
    )
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def probability(logit: Column) -> Column:
    """Convert a logit column to a probability with the sigmoid function."""
    return 0.5 + 0.5 * F.tanh(0.5 * logit)
