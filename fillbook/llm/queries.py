"""Queries that run each operator on a directory of tables with production settings.

The directory contains ``documents.parquet`` and, where needed, ``labels.parquet`` and
``benchmark.parquet``. Each result has one row per document, with digests in place of large values.
Vocabulary files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.llm import byte_pairs
from fillbook.llm.columns import sanitized_text
from fillbook.llm.decontamination import find_benchmark_passages
from fillbook.llm.jaccard_join import cluster_near_duplicates
from fillbook.llm.licenses import scan_licenses, train_license_model
from fillbook.llm.quality_classifier import score_quality, train_quality_model
from fillbook.llm.quality_rules import apply_quality_rules
from fillbook.llm.sharding import assign_shards
from fillbook.llm.token_counts import count_tokens
from fillbook.llm.token_files import read_token_files, write_token_files
from fillbook.llm.toxicity import score_toxicity, train_toxicity_model
from fillbook.llm.training import is_held_out, deduplicate_labels
from fillbook.storage.scratch import create_scratch_folder

TOKEN_LIMIT = 512
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# DuckDB SQL reference implementations of two queries and the text metrics of a third.
NEAR_DUPLICATES_SQL = Path(__file__).with_name("near_duplicates.sql")
BENCHMARK_OVERLAP_SQL = Path(__file__).with_name("benchmark_overlap.sql")
TEXT_MEASURES_SQL = Path(__file__).with_name("text_measures.sql")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 512-token context limit."""
    tokenizer_path = _resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as ORC token files and read back each document's position and checksum."""

    @F.arrow_udf("long")
    def checksum(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<u4")
        offsets = token_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    path = f"{create_scratch_folder(spark, 'tokens')}/ids"
    tokenizer_path = _resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, EOS_TOKEN_ID
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", checksum("ids"))
        .drop("ids")
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token IDs and decoded bytes."""
    return round_trip_tokenize(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text metrics, boilerplate counts and filter results, using ``source`` as the host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, confirmed families, and notice counts by confirmation."""
    documents = read_table(spark, data_dir, "documents")
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scan_licenses(documents, train_license_model(documents)).select(
        "doc_id",
        "license",
        F.array_max(confirmed["probability"]).alias("probability"),
        F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        F.size(confirmed).alias("n_confirmed"),
        (F.size("notices") - F.size(confirmed)).alias("n_unconfirmed"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set's labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _select_predictions(with_quality_score(documents, labels), QUALITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item IDs."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and size (text bytes plus an 8-byte ID)."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        (_text_byte_length() + 8).alias("size"),
        F.crc32(sanitized_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _select_predictions(
        with_toxicity_score(documents, labels), TOXICITY_THRESHOLD
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_quality_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model using the positives in ``labels.quality``, then score all documents."""
    trusted = deduplicate_labels(labels.where(~is_held_out()), "quality").where(
        "label = 1"
    )
    return score_quality(documents, train_quality_model(documents, trusted))


def with_toxicity_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity model on the documents and ``labels.toxic``, then score all documents."""
    training_labels = deduplicate_labels(labels.where(~is_held_out()), "toxic")
    return score_toxicity(documents, train_toxicity_model(documents, training_labels))


def round_trip_tokenize(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the multilingual vocabulary and add hashes for verifying the round trip."""
    ranks = byte_pairs.read_ranks(
        _resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return byte_pairs.encode(documents, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
        "ids",
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def _text_byte_length() -> Column:
    return F.octet_length(sanitized_text()).cast("long")


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
