"""Read and write token ids as ORC files, in ascending ``doc_id`` order.

Each file holds one ``doc_id`` range. ORC run-length encodes the integers, splits each file into
stripes that tasks read independently, and stores a row index and a ``doc_id`` Bloom filter for
every 1,000 rows. Predicate pushdown on ``doc_id`` can therefore skip files, stripes and row groups.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fillbook.llm.batches import limit_arrow_batch_size, cache_per_worker, iter_slices
from fillbook.llm.columns import sanitized_text
from fillbook.llm.ordering import compute_partition_offsets
from fillbook.llm.words import ASCII_SPACE, WordCache, list_array, split_words

STRIPE_BYTES = 16 * 2**20
ROW_INDEX_STRIDE = 1000

_ENCODED_SCHEMA = "doc_id long, start_in_part long, n_tokens long, ids array<int>"
_WORDS_PER_CALL = 256
_MARKER = "\0"

# Settings under which a tokenizer discards whitespace and processes each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each text with the ``tokenizers`` library, append ``end_id`` and write the token ids.

    ``path`` must not already exist. No truncation or padding is applied, and a null or empty text
    encodes to just ``end_id``. Null ``doc_id`` values sort first; rows with a duplicate ``doc_id``
    are all written, ordered by text hash. Columns other than ``doc_id`` and ``text`` are ignored.
    Empty input produces files that read back as an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: _build_text_encoder(tokenizer_json)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                encoded = get_encoder()(batch["text"][row_slice])
                encoded_offsets = encoded.offsets.to_numpy()
                token_ids = np.insert(
                    encoded.values.to_numpy(), encoded_offsets[1:], end_id
                )
                offsets = encoded_offsets + np.arange(len(encoded_offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "start_in_part": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": list_array(offsets, token_ids),
                    }
                )
                tokens_written += len(token_ids)

    limit_arrow_batch_size(documents.sparkSession)
    sort_keys = ("doc_id", "text_hash")
    (
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
        )
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.option("compression", "zstd")
        .option("orc.stripe.size", stripe_bytes)
        .option("orc.rows.between.memory.checks", ROW_INDEX_STRIDE)
        .option("orc.row.index.stride", ROW_INDEX_STRIDE)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the tokenized documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. It is derived from per-file totals, so token
    ids are not shuffled and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    tokens_df = spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(path)
    partition_offset, _ = compute_partition_offsets(
        tokens_df, F.col("part"), F.col("n_tokens")
    )
    start = partition_offset + F.col("start_in_part")
    return tokens_df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-ids encoder that caches ids per word when that does not change the output."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_wordwise_encoding(json.loads(tokenizer_json)):
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())
    cache = WordCache(lambda words: _encode_words(tokenizer, words))

    def encode_wordwise(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts, ASCII_SPACE)
        return words.expand(cache.values(words.vocabulary))

    return encode_wordwise


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    token_ids = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    return pa.array(token_ids, pa.list_(pa.int32()))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words in batches, appending a marker to each word and splitting the ids on it."""
    marker_ids = _encode_texts(tokenizer, [_MARKER]).values.to_numpy()
    chunks = [_encode_texts(tokenizer, [])]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        token_ids = _encode_texts(
            tokenizer, [f" {_MARKER} ".join([*batch, ""])]
        ).values.to_numpy()
        marker_positions = np.flatnonzero(np.isin(token_ids, marker_ids))
        if len(marker_ids) == 1 and len(marker_positions) == len(batch):
            offsets = np.append(0, marker_positions - np.arange(len(marker_positions)))
            chunks.append(list_array(offsets, np.delete(token_ids, marker_positions)))
        else:
            # Encode each word separately: one contains the marker, or the marker is not a single id.
            chunks.append(_encode_texts(tokenizer, batch))
    return pa.concat_arrays(chunks)


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(component: str) -> list[dict]:
        step = config[component]
        return step.get(f"{component.replace('_', '')}s", [step]) if step else []

    first_step, *remaining_steps = get_steps("pre_tokenizer") or [None]
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in get_steps("normalizer"))
        and first_step in _WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(token.split() == [token] for token in special_tokens)
    )
