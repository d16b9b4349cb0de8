"""Tests for table storage and the shared checkpoint directory."""

import itertools
import os
import re
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import create_df, settings, collect_sorted_tuples
from tillwatch.operators import joins
from tillwatch.sources import tables
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.workspace import materialize, release, get_checkpoint_dir

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(spark, values.items(), SCHEMA)


def test_replace_discards_appended_rows_but_preserves_earlier_snapshot(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path / "odd, name"), SCHEMA)
    assert not table.exists() and collect_sorted_tuples(table.read()) == []
    table.create_if_missing(rows(a=1))
    table.create_if_missing(rows(z=9))
    table.append(rows(b=2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 'b'"))
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read()) == [("b", 2)]
    assert [os.path.isdir(directory) for directory in table.superseded()] == [
        True,
        True,
    ]


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(a=1), "batch-0")
    assert (
        collect_sorted_tuples(table.append(rows(a=2), "batch-0"))
        == collect_sorted_tuples(table.read())
        == [("a", 1)]
    )
    with pytest.raises(ValueError, match="label"):
        table.append(rows(a=3), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(a=1))
    value = when(col("id") < 3, 1).otherwise(raise_error("lost"))
    failing_df = spark.range(4).select(lit("b").alias("key"), value.alias("value"))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_conflicting_concurrent_write_is_not_committed(
    spark, tmp_path, rows, monkeypatch
):
    slow_writer = Table(spark, str(tmp_path), SCHEMA)
    other_writer = Table(spark, str(tmp_path), SCHEMA)
    stale_df = rows(a=1)
    original_select = stale_df.select
    monkeypatch.setattr(
        stale_df,
        "select",
        lambda *cols: (other_writer.append(rows(b=2)), original_select(*cols))[1],
    )
    with pytest.raises(tables.ConcurrentWriteError):
        slow_writer.replace(stale_df)
    assert collect_sorted_tuples(slow_writer.read()) == [("b", 2)]


@pytest.mark.parametrize(
    "share, superseded",
    [(0, 4), (100, 6)],
    ids=["rewritten in full", "only parts merged"],
)
def test_upserts_survive_compaction_and_are_idempotent(
    spark, tmp_path, rows, monkeypatch, share, superseded
):
    monkeypatch.setattr(tables, "REWRITE_SHARE", share)
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(rows(a=0, b=0, c=0))
    for batch_id in range(1, 6):
        table.upsert(rows(a=batch_id, **{f"new{batch_id}": None}), f"batch-{batch_id}")
        assert dict(collect_sorted_tuples(table.read()))["a"] == batch_id
    table.upsert(rows(a=1), "batch-1")
    table.upsert(rows())
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5),
        ("b", 0),
        ("c", 0),
        *((f"new{batch_id}", None) for batch_id in range(1, 6)),
    ]
    assert len(table.superseded()) == superseded


def test_lookup_filters_large_table_only_within_broadcast_key_limit(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(rows(a=0, b=0, c=0, d=0))
    table.upsert(rows(a=1))
    assert collect_sorted_tuples(table.lookup(rows(a=9, b=9).select("key"))) == [
        ("a", 1),
        ("b", 0),
    ]
    assert table.lookup(rows(a=9, b=9, c=9).select("key")).count() == 4


def test_lookup_filters_every_scan_before_shuffle(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(rows(a=0, b=0, c=0, d=0))
    table.upsert(rows(a=1, c=1))
    table.upsert(rows(a=2, d=2))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        result_df = table.lookup(rows(a=9, b=9, z=9).select("key"))
        plan = result_df._jdf.queryExecution().executedPlan().toString().splitlines()
        assert collect_sorted_tuples(result_df) == [("a", 2), ("b", 0)]
    nodes = [
        line for line in plan if re.search("Exchange hash|LeftSemi|FileScan", line)
    ]
    scans = [
        (parent, node)
        for parent, node in itertools.pairwise(nodes)
        if "FileScan" in node
    ]
    assert len(scans) == 3 and all(
        "LeftSemi" in parent and "In(key, [" in scan for parent, scan in scans
    )


def test_long_running_writer_bounds_directory_count_and_deletes_only_its_own(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    Table(spark, str(tmp_path), SCHEMA).append(rows(a=-1), "earlier-run")
    table = Table(spark, str(tmp_path), SCHEMA)
    list_dir_spy = Mock(wraps=table._folder.names)
    monkeypatch.setattr(table._folder, "names", list_dir_spy)
    for batch_id in range(30):
        list_dir_spy.reset_mock()
        table.append(rows(a=batch_id), f"batch-{batch_id}")
        assert list_dir_spy.call_count <= 3 and len(os.listdir(tmp_path)) <= 7
    assert collect_sorted_tuples(table.append(rows(a=0), "batch-29")) == [("a", 29)]
    assert collect_sorted_tuples(table.read()) == [
        ("a", value) for value in range(-1, 30)
    ]
    assert table.has_label("earlier-run")


def test_release_deletes_only_materialized_data(spark, tmp_path, rows):
    materialized_df = materialize(rows(a=1), "test")
    table_df = Table(spark, str(tmp_path), SCHEMA).replace(rows(a=1))
    files = [urlsplit(df.inputFiles()[0]).path for df in (materialized_df, table_df)]
    release(materialized_df, table_df)
    assert [os.path.exists(file) for file in files] == [False, True]


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(rows(a=1), "test").inputFiles()
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
