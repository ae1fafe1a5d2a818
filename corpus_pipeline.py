"""Corpus preprocessing pipeline: filter and deduplicate raw documents, then tokenize them.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.llm import queries
from fillbook.llm.columns import filter_by_operator
from fillbook.llm.decontamination import find_benchmark_passages
from fillbook.llm.jaccard_join import drop_near_duplicates
from fillbook.storage.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    labels = queries.read_table(spark, sf_dir, "labels")
    is_non_toxic = F.col("score") < queries.TOXICITY_THRESHOLD
    return filter_by_operator(
        docs, lambda texts: queries.with_toxicity_score(texts, labels), is_non_toxic
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All are kept if there are no labels."""
    labels = queries.read_table(spark, sf_dir, "labels")
    is_high_quality = F.col("score") >= queries.QUALITY_THRESHOLD
    return filter_by_operator(
        docs, lambda texts: queries.with_quality_score(texts, labels), is_high_quality
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return filter_by_operator(
        docs, lambda texts: find_benchmark_passages(texts, benchmark), is_clean
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and hashes of the ids and decoded text.

    A null or empty text has no token ids.
    """
    return queries.round_trip_tokenize(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        path = f"{create_scratch_folder(spark, name)}/docs"
        # The stage's intermediate tables are deleted as soon as its output is written.
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
