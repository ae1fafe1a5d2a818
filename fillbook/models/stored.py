"""Persist fitted model parameters as JSON in a single-row table."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fillbook.storage.table import Table


def _get_model_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "value STRING", file_format="text")


def save_model_fields(spark: SparkSession, path: str, model: Any) -> None:
    """Write the fields of a dataclass as a new version of the table at ``path``."""
    model_json = F.lit(json.dumps(asdict(model))).alias("value")
    _get_model_table(spark, path).replace(
        spark.range(1, numPartitions=1).select(model_json)
    )


def load_model_fields(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the latest model fields saved at ``path``."""
    row = _get_model_table(spark, path).read().first()
    if row is None:
        raise FileNotFoundError(f"No model has been saved at {path}")
    return json.loads(row["value"])
