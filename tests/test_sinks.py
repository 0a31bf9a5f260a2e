"""Tests that table writes are atomic and retain any version that a reader may be using."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import rand

from marginbook.sinks import (
    KeyedTable,
    PartitionedTable,
    StoredTable,
    Versions,
    materialize,
    open_table,
    scratch_scope,
)
from marginbook.sinks.workspace import get_checkpoint_dir
from tests.support import physical_plan, override_settings, collect_values


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string").coalesce(1)


def content(table):
    return collect_values(open_table(table.spark, table.root).read(), "key", "value")


def test_failed_write_leaves_table_unchanged(spark, target):
    table = StoredTable(spark, target)
    table.replace(make_key_value_df(spark, (1, "old")))
    last_row_error_expr = "IF(id = 99, raise_error('lost'), 'x') AS value"
    failing_df = spark.range(100).selectExpr("INT(id) AS key", last_row_error_expr)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    assert content(table) == [(1, "old")]


def test_snapshot_remains_readable_after_replace(spark, target):
    table = StoredTable(spark, target)
    table.replace(make_key_value_df(spark, (1, "old")))
    snapshot_df = table.read()
    old_version = table.versions.newest()
    table.replace(make_key_value_df(spark, (2, "new")))
    assert collect_values(snapshot_df, "value") == [("old",)]
    assert content(table) == [(2, "new")]
    assert table.versions.superseded() == [old_version.folder]


def test_reading_missing_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, target).read()


@pytest.mark.parametrize("period", ["0", "-key"])
def test_upsert_replaces_all_rows_with_matching_keys(spark, target, period):
    table = KeyedTable(spark, target, ["key"], period)
    table.upsert(
        make_key_value_df(
            spark, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "n")
        )
    )
    table.upsert(
        make_key_value_df(spark, (1, "x"), (None, "m")),
        clear=make_key_value_df(spark, (2, None)),
    )
    assert content(table) == [(1, "x"), (3, "c"), (3, "c"), (None, "m")]
    keys_df = make_key_value_df(
        spark, (1, None), (1, None), (2, None), (None, None)
    ).select("key")
    assert collect_values(table.look_up(keys_df), "key", "value") == [
        (1, "x"),
        (None, "m"),
    ]
    assert "Exchange hashpartitioning" not in physical_plan(
        table.look_up(materialize(keys_df))
    )
    table.upsert(make_key_value_df(spark, (2, "back")))
    table.upsert(
        make_key_value_df(spark),
        clear=make_key_value_df(spark, (1, None), (None, None)),
    )
    assert content(table) == [(2, "back"), (3, "c"), (3, "c")]
    latest_version = table.versions.newest()
    table.upsert(make_key_value_df(spark))
    assert table.versions.newest() == latest_version
    table.upsert(make_key_value_df(spark), clear=table.read())
    assert content(table) == []


def test_small_upserts_touch_one_partition_and_clean_up_only_own_versions(
    spark, target
):
    previous_run_table = KeyedTable(spark, target, ["key"], period="key")
    previous_run_table.upsert(make_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")))
    previous_run_table.upsert(make_key_value_df(spark, (1, "x")))
    unchanged_files = set(previous_run_table.read_since(2).inputFiles())
    table = open_table(spark, target)
    with override_settings(spark, {"spark.marginbook.keepVersions": "2"}):
        for batch in range(30):
            table.upsert(spark.sql(f"SELECT 1 AS key, '{batch}' AS value"))
    assert content(table) == [(1, "29"), (2, "b"), (3, "c")]
    assert len(unchanged_files) == 2 and unchanged_files < set(
        table.read().inputFiles()
    )
    assert len(table.look_up(spark.sql("SELECT 1 AS key")).inputFiles()) == 1
    assert len(list(Path(target).glob("v-*"))) == 2 + 2


def test_replace_partitions_overwrites_only_requested_partitions(spark, target):
    table = PartitionedTable(spark, target, "key")
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b"), (3, "c"), (None, "n")))
    table.replace_partitions(
        make_key_value_df(spark, (1, "x"), (3, "not asked for")), [1, 2]
    )
    assert content(table) == [(1, "x"), (3, "c"), (None, "n")]
    table.replace_partitions(make_key_value_df(spark, (None, "m")), [None])
    assert content(table) == [(1, "x"), (3, "c"), (None, "m")]
    assert "+- Filter" not in physical_plan(
        table.read()
    ), "replaced folders are pruned, not read"


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(10).select(rand().alias("value")))
    assert all(Path(get_checkpoint_dir(spark)).name in file for file in df.inputFiles())
    assert df.collect() == df.collect()


def test_scratch_scope_removes_only_its_own_files(spark):
    def file_exists(uri):
        return Path(urlparse(uri).path).exists()

    unscoped_files = materialize(spark.range(1)).inputFiles()
    with scratch_scope():
        scoped_files = materialize(spark.range(1)).inputFiles()
        assert all(map(file_exists, scoped_files))
    assert all(map(file_exists, unscoped_files)) and not any(
        map(file_exists, scoped_files)
    )


def test_resolves_current_versions_after_many_commits(spark, target):
    versions = Versions(spark, target)
    for number in range(19):
        versions.commit(versions.begin(is_patch=number % 8 > 0), number=number)
        assert [v.details["number"] for v in versions.current()] == [
            *range(number // 8 * 8, number + 1)
        ]


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_checkpoint_dir(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
