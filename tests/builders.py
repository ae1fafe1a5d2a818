"""Builders for small test input tables. All accounts, prices and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from fillbook.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
DAY = 86_400

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_ids = count(1)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after the start of 2024."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def fill(
    seconds: float, symbol, side, price, size, account: int = 1, **overrides
) -> dict:
    """Build a fill feed row. IDs increase in call order."""
    return {
        "fill_id": next(_ids),
        "account_id": account,
        "created_at": at(seconds),
        "symbol": symbol,
        "side": side,
        "price": price,
        "size": size,
        "landed_at": at(seconds + 1),
        **overrides,
    }


def wallets(account: int = 1, **balances: object) -> list[dict]:
    return [
        {
            "wallet_id": next(_ids),
            "account_id": account,
            "currency": coin,
            "balance": str(amount),
        }
        for coin, amount in balances.items()
    ]


def poll(seconds: float, prices: dict | str | None) -> dict:
    payload = json.dumps(prices) if isinstance(prices, dict) else prices
    return {"poll_id": next(_ids), "fetched_at": at(seconds), "prices": payload}


def page_fetch(
    body: list | str | None, page=1, week=0, seconds=0, account=1, **totals
) -> dict:
    """Build a history response row. A list is serialized as a valid JSON body with those items."""
    if isinstance(body, list):
        body = json.dumps(
            {"totalNum": len(body), "totalPage": 1, **totals, "items": body}
        )
    return {
        "fetch_id": next(_ids),
        "account_id": account,
        "window_start_ms": epoch_ms(week * 7 * DAY),
        "page": page,
        "fetched_at": at(seconds),
        "body": body,
    }


def item(fill_id: object, seconds: float, **overrides: object) -> dict:
    defaults = {
        "symbol": "ADA-USDT",
        "side": "buy",
        "price": "2",
        "size": "1",
        "funds": "2",
    }
    return {"tradeId": fill_id, "createdAt": epoch_ms(seconds), **defaults, **overrides}


def epoch_ms(seconds: float) -> int:
    return round((START.timestamp() + seconds) * 1000)


def sheet(*rows: Sequence[str | None], account: int = 1) -> list[dict]:
    return [
        {"account_id": account, "row_no": row_no, "cells": list(cells)}
        for row_no, cells in enumerate(rows, 1)
    ]


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((n, _ARROW_TYPES[t]) for n, t in fields)
    )


def write_inputs(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all six input tables, empty unless provided, and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Write one Parquet file to the landing directory of a streaming source."""
    (folder / name).mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), folder / name / f"{uuid4().hex}.parquet")


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with null bytes so that any job reading them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config key. Only for keys the test session leaves at the default."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
