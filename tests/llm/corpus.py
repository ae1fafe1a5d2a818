"""Builders for small test corpora. All words and texts, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = (
    "ba",
    "ko",
    "mi",
    "ren",
    "tu",
    "sel",
    "vo",
    "dan",
    "li",
    "po",
    "gé",
    "ña",
    "fu",
    "ze",
)
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "word",
    "It's 3.14, isn't it?  We'll see... I'M 'sure'\n\n  indented\r\nend ",
    "naïve Café İstanbul ΟΔΟΣ straße J̌ é ́",
    "日本語のテキスト、한국어 😀👩‍👩‍👧 ١٢٣ Ⅻ ½",
    "no break    wide　   \x85 \x1c\x1f ​ ﻿",
    "before<|endoftext|>after <|endoftext|> <|startoftext|> <|endoftext| <|ENDOFTEXT|>",
    "nul \x00 in\x00side � \U0001e4d0new \U000105c0newer \U00010940newest \U0010ffff",
    "a" * 5001 + " " * 300 + "ab" * 700 + "!" * 999,
]


def random_prose(seed: object, num_words: int) -> str:
    """Generate random words with occasional punctuation and line breaks."""
    rng = random.Random(str(seed))
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        rng.choice(VOCABULARY) + separator for separator in separators
    ).rstrip()


def random_tokenizer_texts(seed: int, count: int) -> list[str]:
    """Generate short texts from fragments that exercise tokenizer edge cases."""
    fragments = [
        *"ab Z1.'\n\t<é中  ́😀",
        "  ",
        "'s",
        "'ll",
        " the",
        "ing",
        "<|endoftext|>",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def table(
    texts: Sequence[str | None], ids: Iterable | None = None, /, **extra_cols
) -> pa.Table:
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_cols}
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids=None, **extra_cols
) -> DataFrame:
    return spark.createDataFrame(table(texts, ids, **extra_cols)).repartition(2)


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def write_corpus(
    data_dir: Path, docs: pa.Table, labels: Sequence = (), items: Sequence = ()
) -> str:
    """Write the corpus tables. Labels are (doc_id, quality, toxic); items are (item_id, text)."""
    tables = {
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    pq.write_table(docs, data_dir / "documents.parquet")
    for name, (rows, types) in tables.items():
        records = [dict(zip(types, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql_path: Path, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql_path.read_text()).fetchall()
