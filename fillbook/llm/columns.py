"""Column expressions and joins shared by the text operators. Nothing here runs Python per row."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.columns import let
from fillbook.storage.scratch import materialize

_ENTRIES_PER_BUCKET = 2
# Plan strings show 25 arguments per function by default, and a struct takes two per field.
_MAX_PLAN_STRING_FIELDS = 12


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def split_into_words(text: Column, separator: str = r"[\x09-\x0D]") -> Column:
    """Split into non-empty words on spaces and ``separator`` (ASCII whitespace by default)."""
    return F.array_remove(F.split(F.regexp_replace(text, separator, " "), " "), "")


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def drop_leading_elements(array: Column, n: int = 1) -> Column:
    """Drop the first ``n`` elements. Zipping with the result is much faster than indexing ahead."""
    return F.slice(array, 1 + n, F.size(array))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def json_literal(value: object, data_type: str) -> Column:
    """Build a large constant from one JSON string, which the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a constant map for :func:`lookup_literal_map`.

    Spark map lookups are linear scans, so the entries are hashed into an array of small maps.
    """
    buckets: list[dict] = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return json_literal(buckets, f"array<map<string, {value_type}>>")


def lookup_literal_map(buckets: Column, key: Column) -> Column:
    """Look up a string or binary ``key`` in a :func:`literal_map`, returning null if absent."""
    bucket = F.crc32(key.cast("binary")) % F.size(buckets)
    return F.try_element_at(F.get(buckets, bucket.cast("int")), key.cast("string"))


def with_constant(
    value: Column, constant: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(value, constant)``, keeping a large literal ``constant`` out of plan strings.

    Spark prints literals in full in plan descriptions, and retains recent descriptions in memory.
    To avoid this, the literal is placed in a struct after enough padding fields to be truncated.
    """
    padding = (F.lit(0).alias(f"blank_{i}") for i in range(_MAX_PLAN_STRING_FIELDS))
    padded_struct = F.struct(value.alias("value"), *padding, constant.alias("constant"))
    return let(
        padded_struct,
        lambda args: let(
            args["constant"], lambda literal: func(args["value"], literal)
        ),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize_rows(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, allowing duplicate column names."""
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return materialize(renamed, label).toDF(*df.columns)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row."""
    temp_name = unique_column_name(df, "_result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.fieldNames()
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_null_safe(
    df: DataFrame, side: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Join ``side`` on ``keys``, which maps its column names to expressions over ``df``.

    Null keys match each other, and non-key columns of ``side`` replace columns of the same name.
    The keys are packed into a struct so that the join gets its own shuffles, which lets adaptive
    query execution split skewed partitions.
    """
    join_key = unique_column_name(df, "_key")
    key_struct = F.struct(*(value.alias(name) for name, value in keys.items()))
    side = side.withColumn(join_key, F.struct(*keys)).drop(*keys)
    replaced_columns = [name for name in side.columns if name != join_key]
    return (
        df.withColumn(join_key, key_struct)
        .drop(*replaced_columns)
        .join(side, join_key, how)
        .drop(join_key)
    )


def filter_by_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original documents whose ``operator`` output satisfies ``condition``.

    The operator sees only ``doc_id`` and ``text``, so it cannot overwrite the caller's columns.
    """
    packed = documents.select("doc_id", "text", F.struct("*").alias("original"))
    return operator(packed).where(condition).select("original.*")
