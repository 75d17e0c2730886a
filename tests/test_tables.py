"""Tests for table storage and the shared and scratch directories used by jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit

from tenantlens.lakehouse.compaction import compact_lakehouse
from tenantlens.session import build_session, scratch_folder, shared_folder
from tenantlens.sinks.jobs import read_table, superseded_folders
from tenantlens.sinks.tables import KeyedTable, PartitionedTable, Table
from tests.comparing import assert_rows


def test_overwrite_replaces_and_append_adds(spark, store):
    table = store.table("numbers")
    table.append(spark.range(5))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.where("id < 2"))
    table.append(spark.range(1))
    assert_rows(store.table("numbers").read(), [(0,), (0,), (1,)])
    assert snapshot_df.count() == 5
    superseded_path = str(Path(table.folder) / "commit-000000001-from-000000001")
    assert_rows(superseded_folders(spark, store.folder), [(superseded_path,)])


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    table.overwrite(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).where("assert_true(id < 99) IS NULL")
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    assert_rows(table.read(), [(0,), (1,)])
    table.append(spark.range(2, 3))
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, store):
    assert Table(spark, store.path("new"), "id bigint").read().collect() == []
    assert (
        list(store.all_tables())
        == superseded_folders(spark, store.folder).collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        store.table("new").read()


@pytest.mark.parametrize("name", ["", "..", "a/b", "a*"])
def test_rejects_path_unsafe_table_names(store, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        store.table(name)


def test_upserts_merge_and_commits_stay_bounded(spark, store, monkeypatch):
    monkeypatch.setattr(Table, "MAX_COMMITS", 3)
    table = KeyedTable(
        spark, store.path("best"), lambda df: df.groupBy("id").agg(expr("max(v) v"))
    )
    table.upsert(spark.range(5000).selectExpr("id", "0 AS v"))
    first_commit = table.commits()[0]
    for value in (3, 1, 4, 1, 5, 2):
        table.upsert(spark.range(value).selectExpr("id", f"{value} AS v"))
    assert_rows(table.read(), [(n, 5 if n < 5 else 0) for n in range(5000)])
    assert len(table.commits()) <= 3
    assert table.commits()[0] == first_commit
    assert store.superseded_folders() == table.superseded_folders() != []


def test_replace_by_key_does_not_rewrite_base_commit(spark, store):
    table = store.table("values")
    store.publish("values", spark.range(20_000).selectExpr("id", "0 AS v"))
    first_commit = table.commits()[0]
    expected = dict.fromkeys(range(20_000), 0)
    for value, key in enumerate((7, 20, 8, 30, 7, 40), start=1):
        updates_df = spark.range(key, key + 1).selectExpr("id", f"{value} AS v")
        assert_rows(
            store.publish("values", updates_df, spark.range(key, key + 2)),
            [(key, value)],
        )
        expected[key] = value
        expected.pop(key + 1, None)
        assert (
            table.commits()[0] == first_commit
            and len(table.commits()) <= 1 + Table.MAX_PATCHES
        )
    assert_rows(table.read(), list(expected.items()))
    with pytest.raises(ValueError, match="replaced by"):
        store.publish("values", updates_df, updates_df.select("v"))


def test_failed_patch_preserves_existing_rows(spark, store):
    store.publish("numbers", spark.range(2))
    failing_df = spark.range(2).where("assert_true(id < 1) IS NULL")
    with pytest.raises(SparkRuntimeException):
        store.publish("numbers", failing_df, spark.range(2))
    assert_rows(store.table("numbers").read(), [(0,), (1,)])


@pytest.mark.parametrize("target_bytes, files_after", [(20_000, 2), (1 << 27, 1)])
def test_compaction_does_not_restore_replaced_rows(
    spark, store, target_bytes, files_after
):
    store.publish(
        "values", spark.range(20_000, numPartitions=1).selectExpr("id", "0 AS v")
    )
    store.publish("values", spark.range(2).selectExpr("id", "1 AS v"), spark.range(3))
    store.publish("values", spark.range(1).selectExpr("id", "2 AS v"), spark.range(1))
    (stats,) = compact_lakehouse(spark, store.all_tables(), target_bytes).collect()
    assert (stats.rows_before, stats.rows_after, stats.files_after) == (
        19_999,
        19_999,
        files_after,
    )
    assert_rows(store.table("values").read().where("id < 4"), [(0, 2), (1, 1), (3, 0)])


def test_unseen_returns_distinct_new_keys(spark, store):
    table = Table(spark, store.path("once"), "id bigint, v int")
    keys_df = spark.range(6).selectExpr("id % 3 AS id")
    assert_rows(table.unseen(keys_df), [(0,), (1,), (2,)])
    table.append(spark.range(2).selectExpr("id", "explode(array(1, 2)) AS v"))
    assert_rows(table.unseen(keys_df), [(2,)])


def test_overwrites_only_selected_partitions_and_handles_special_names(spark, store):
    names = ["007", "a/b c%41", "数=1", "kept"]
    initial_df = spark.createDataFrame(
        [(0, name) for name in names], "v int, partition_name string"
    )
    updates_df = initial_df.where("partition_name != '数=1'").withColumn("v", lit(1))
    table = PartitionedTable(spark, store.path("parts"), initial_df.schema)
    table.overwrite(initial_df)
    table.replace_partitions(updates_df, names[:3])
    assert_rows(table.read(), [(1, "007"), (1, "a/b c%41"), (0, "kept")])
    assert_rows(read_table(spark, store.folder, table="parts"), table.read())


def test_explicit_config_overrides_session_defaults(spark):
    assert build_session().conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"


def test_scratch_folders_are_unique_subdirectories_of_shared_folder(spark):
    first_dir = scratch_folder(spark)
    second_dir = scratch_folder(spark)
    assert first_dir != second_dir
    assert Path(second_dir).parent == Path(shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
