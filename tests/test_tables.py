"""Tests for table storage, input validation and fingerprinting, and scratch tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, lit

from storepanel.plans import preparation
from storepanel.sources import tables
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.inputs import fingerprint_inputs
from storepanel.sources.schemas import STORES_SCHEMA, SchemaError, enforce_schema
from storepanel.sources.scratch import get_checkpoint_root, materialize, scratch_table
from storepanel.sources.tables import Table, range_partition_expr
from tests.support import (
    Stopped,
    make_df,
    stop_before_commit,
    open_table,
    to_sorted_tuples,
    write_inputs,
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "id int, version int, text string"
    )


def test_interrupted_write_preserves_previous_snapshot(
    spark, tmp_path, rows, monkeypatch
):
    table = open_table(spark, tmp_path, "things")
    original_df = table.replace(rows((1, 1, "old")))
    with stop_before_commit(monkeypatch, "things"), pytest.raises(Stopped):
        table.replace(rows((1, 2, "half")))
    assert to_sorted_tuples(open_table(spark, tmp_path, "things").read()) == [
        (1, 1, "old")
    ]
    assert to_sorted_tuples(table.replace(rows((1, 2, "new")))) == [(1, 2, "new")]
    assert to_sorted_tuples(original_df) == [(1, 1, "old")]


def test_tagged_append_is_idempotent(spark, tmp_path, rows):
    table = open_table(spark, tmp_path, "things")
    for tag in ("first", "first", "second-try", "second-try"):
        table.append(rows((1, 1, tag)), tag)
    assert to_sorted_tuples(table.read()) == [(1, 1, "first"), (1, 1, "second-try")]


def test_merge_inserts_updates_and_deletes(spark, tmp_path, rows):
    table = Table(spark, f"{tmp_path}/things", key=["id"])
    table.replace(rows((1, 0, "a"), (2, 0, "b"), (3, 0, "c")))
    table.merge(
        rows((2, 0, "B"), (3, 0, None), (4, 0, "d")), delete_when=isnull("text")
    )
    table.merge(rows((3, 0, "C"), (4, 0, None)), delete_when=isnull("text"))
    reopened_table = open_table(spark, tmp_path, "things")
    assert to_sorted_tuples(reopened_table.read()) == [
        (1, 0, "a"),
        (2, 0, "B"),
        (3, 0, "C"),
    ]


def test_merge_ignores_stale_changes_after_tombstones_are_compacted(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGES_PER_SNAPSHOT", 1)
    table = Table(spark, f"{tmp_path}/things", key=["id"], sequence_by=["version"])
    table.replace(rows((1, None, "a"), (2, None, "b")))
    table.merge(rows((1, 5, None), (2, 5, "B")), delete_when=isnull("text"))
    commits = table.commits()
    assert [commit.kind for commit in commits] == ["snapshot", "merge", "snapshot"]

    table.merge(rows((1, 4, "late"), (2, 5, "again")))
    assert to_sorted_tuples(table.read()) == [(2, 5, "B")]
    assert table.commits() == commits


def test_appends_are_compacted_without_listing_commit_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_BUNDLE", 3)
    table = Table(spark, f"{tmp_path}/things", partition=range_partition_expr("id", 5))
    table.append(spark.range(0))
    original_names = SharedPath.names
    listed_paths = []
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path: listed_paths.append(str(path)) or original_names(path),
    )
    for row_id in (*range(9), 8, 9):
        table.append(spark.range(row_id, row_id + 1), f"batch{row_id}")
    assert not any(path.endswith("_commits") for path in listed_paths)

    full_df = open_table(spark, tmp_path, "things").read()
    assert to_sorted_tuples(full_df) == [(row_id,) for row_id in range(10)]
    # Four files: the empty snapshot, nine appends compacted into two partitions, and the last append.
    assert len(full_df.inputFiles()) == 4
    assert to_sorted_tuples(table.read(near=spark.range(6, 7))) == [
        (row_id,) for row_id in range(5, 10)
    ]


def test_scratch_table_cleanup_removes_only_its_own_directory(spark, tmp_path):
    with scratch_table(spark.range(3)) as scratch_df:
        data_file = SharedPath(spark, scratch_df.inputFiles()[0])
        assert data_file.exists()
    SharedPath(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists() and not data_file.exists()


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing"):
        open_table(spark, tmp_path, "nothing").read()


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key) or original_get(key, *args),
    )
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_missing_or_mistyped_input_columns_raise_schema_error(spark, tmp_path):
    stores_df = (
        make_df(spark, "stores", []).drop("assortment").withColumn("store", lit("x"))
    )
    stores_df.write.parquet(f"{write_inputs(tmp_path, store_days=[])}/stores.parquet")
    with pytest.raises(
        SchemaError, match="store must be bigint .*; assortment .* is missing"
    ):
        preparation.build_panel(spark, str(tmp_path))


def test_enforce_schema_upcasts_narrower_types(spark):
    stores_df = make_df(spark, "stores", [{"store": 1}])
    narrow_types_df = stores_df.withColumns(
        dict.fromkeys(["store", "competition_distance", "extra"], lit(5))
    )
    assert enforce_schema(narrow_types_df, "stores").dtypes == list(
        STORES_SCHEMA.items()
    )


def test_fingerprint_changes_only_with_selected_inputs_or_settings(spark, tmp_path):
    data_dir = write_inputs(tmp_path, stores=[{"store": 1}], store_days=[])
    initial_fingerprint = fingerprint_inputs(spark, data_dir, ["stores"])
    write_inputs(data_dir, store_days=[{"record_id": 1}])
    assert fingerprint_inputs(spark, data_dir, ["stores"]) == initial_fingerprint
    assert (
        fingerprint_inputs(spark, data_dir, ["stores"], settings=2)
        != initial_fingerprint
    )
    write_inputs(data_dir, stores=[{"store": 2}])
    assert fingerprint_inputs(spark, data_dir, ["stores"]) != initial_fingerprint
