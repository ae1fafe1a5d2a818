"""Check that table writes are atomic and scratch data uses the configured checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fillbook.operators.relational import first_per_key
from fillbook.plans.ingest.jobs import load_fills
from fillbook.plans.inputs import Inputs
from fillbook.storage import table as tables
from fillbook.storage.fill_table import FillTable
from fillbook.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from fillbook.storage.table import Table
from tests.builders import DAY, at, fill, unreadable, write_inputs
from tests.comparison import assert_rows, get_physical_plan


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id BIGINT, name STRING", key=("id",))


@pytest.fixture
def rows(spark):
    def make_df(name, *ids):
        id_col = F.explode(F.lit(list(ids)).cast("array<long>"))
        return spark.range(1).select(id_col.alias("id"), F.lit(name).alias("name"))

    return make_df


def test_unwritten_table_is_empty(table):
    assert table.version() is None
    assert table.read().columns == ["id", "name"]
    assert table.read().isEmpty()


def test_upsert_inserts_replaces_and_deletes(table, rows):
    table.replace(rows("old", 1, 2, 3, 4))
    table.upsert(rows("new", 2, 3, 5), deleted=rows("", 3, 4))
    table.upsert(rows("back", 4), deleted=rows("", 5))
    assert_rows(table.read(), [(1, "old"), (2, "new"), (3, "new"), (4, "back")])
    assert_rows(table.read(before=2), [(1, "old"), (2, "new"), (3, "new"), (5, "new")])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows("kept", 1))
    failing_col = F.when(F.col("id") < 7, "lost").otherwise(
        F.raise_error("stopped midway")
    )
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(spark.range(8).withColumn("name", failing_col))
    assert_rows(table.read(), [(1, "kept")])
    table.replace(rows("next", 2))
    assert table.version() == 1
    assert_rows(table.read(), [(2, "next")])


def test_retried_version_overwrites_previous_attempt(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 1)
    table.append(rows("a", 1), version=0)
    table.append(rows("first try", 2), version=1)
    assert len(table.folders()) == 1
    table.append(rows("second try", 3), version=1)
    assert_rows(table.read(), [(1, "a"), (3, "second try")])


def test_upserts_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    for version in range(4):
        table.upsert(rows(str(version), version, version + 1), version=version)
    assert_rows(table.read(), [(0, "0"), (1, "1"), (2, "2"), (3, "3"), (4, "3")])
    assert len(table.folders()) == 2
    assert len(table.superseded()) == 3


def test_small_appends_are_compacted_without_rewriting_large_append(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), "id BIGINT, name STRING")
    table.append(
        spark.range(-20_000, 0).withColumn("name", F.md5(F.col("id").cast("string")))
    )
    (large_dir,) = table.folders()
    for version in range(80, 120):
        table.append(rows("small", version).coalesce(1), version)
        assert len(table.folders()) <= tables.COMPACT_AFTER
    assert table.folders()[0] == large_dir
    assert_rows(table.read().where("id >= 0").select("id"), zip(range(80, 120)))
    assert table.read(before=100).count() == 20_020


def test_partial_compaction_preserves_tombstones(spark, table, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table.replace(
        spark.range(20_000).withColumn("name", F.md5(F.col("id").cast("string")))
    )
    (large_dir,) = table.folders()
    table.upsert(rows("once", 1, 2), deleted=rows("", 0))
    table.upsert(rows("twice", 2))
    assert len(table.folders()) == 2 and table.folders()[0] == large_dir
    assert_rows(table.read().where("id < 3"), [(1, "once"), (2, "twice")])


def test_merge_reads_only_affected_partitions(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), "id BIGINT, name STRING", ("id",), partition_by=("id",)
    )
    table.replace(rows("a", 1, 2))
    with unreadable(tmp_path.glob("**/id=1/*.parquet")):
        table.merge(
            rows("b", 2),
            lambda df: first_per_key(df, ["id"], F.desc("name")),
            version=1,
        )
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_empty_batch_creates_no_directory_but_overwrites_previous_attempt(
    spark, tmp_path
):
    feed_df = Inputs(
        spark, write_inputs(tmp_path, fills=[fill(0, "ADA-USDT", "buy", 1, 1)])
    ).feed
    fill_table = FillTable(spark, str(tmp_path / "stored"), feed_df.schema)
    assert fill_table.add_unseen(feed_df.limit(0), version=0).isEmpty()
    assert not (tmp_path / "stored").exists()
    assert fill_table.add_unseen(feed_df, version=1).count() == 1
    fill_table.add_unseen(feed_df.limit(0), version=1)
    assert fill_table.read().isEmpty()


def test_fill_time_range_prunes_month_partitions(spark, tmp_path):
    fills = [fill(day * DAY, "ADA-USDT", "buy", 1, 1) for day in (0, 40, 41, 42, 100)]
    load_fills(spark, write_inputs(tmp_path, fills=fills), str(tmp_path))
    filtered_df = FillTable.open(spark, str(tmp_path / "fills")).between(
        at(40 * DAY), at(42 * DAY)
    )
    assert_rows(filtered_df.select("created_at"), [(at(40 * DAY),), (at(41 * DAY),)])
    assert (
        ">= 2024-02-01"
        in get_physical_plan(filtered_df).split("PartitionFilters")[1].splitlines()[0]
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1), "kept")
    with scratch_scope():
        scratch_file = Path(
            urlparse(materialize(spark.range(1), "brief").inputFiles()[0]).path
        )
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_file.is_relative_to(urlparse(checkpoint_dir).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=stub_context, conf={}), "any"
        )
