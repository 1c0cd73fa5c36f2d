"""Tests for catalog tables, batch stores and the shared workspace folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from rowsieve.plans.sales import ORDER_QUARTER
from rowsieve.sources import files, workspace
from rowsieve.sources.batches import Table
from rowsieve.sources.tables import ensure_table, read_stored_table, store_table
from tests.support import make_df, collect_sorted_rows

SCHEMA = "k string, v int"
APPEND_TABLE = Table("log", SCHEMA)
UPSERT_TABLE = Table("latest", SCHEMA, keys=("k",))
PARTITIONED_TABLE = Table("by_key", SCHEMA, partition_by=("k",))


def inject_failure(df):
    return df.withColumn("v", raise_error("power cut").cast("int"))


def test_ensure_table_reuses_existing_table(spark, tmp_path):
    name = workspace.generate_table_name("kept")
    path = str(tmp_path / "table")
    ensure_table(spark, name, path, lambda: make_df(spark, SCHEMA, [("a", 1)]))
    assert collect_sorted_rows(ensure_table(spark, name, path, pytest.fail)) == [
        ("a", 1)
    ]
    unregistered_name = workspace.generate_table_name("adopted")
    assert collect_sorted_rows(
        ensure_table(spark, unregistered_name, path, pytest.fail)
    ) == [("a", 1)]


def test_store_table_requires_replace_flag_for_existing_table(spark, tmp_path):
    original_df = store_table(spark.range(1), str(tmp_path), replace=True)
    with pytest.raises(FileExistsError, match="in use"):
        store_table(spark.range(2), str(tmp_path))
    assert store_table(spark.range(2), str(tmp_path), replace=True).count() == 2
    assert (original_df.count(), read_stored_table(spark, str(tmp_path)).count()) == (
        1,
        2,
    )


def test_current_version_is_highest_with_success_marker(spark, tmp_path):
    for version in 2, 10, 11:
        (tmp_path / f"version-{version}").mkdir()
    with pytest.raises(FileNotFoundError, match="complete"):
        files.get_current_version_path(spark, str(tmp_path))
    for version in 2, 10:
        (tmp_path / f"version-{version}" / files.SUCCESS_MARKER).touch()
    assert (
        files.get_current_version_path(spark, str(tmp_path)) == f"{tmp_path}/version-10"
    )
    assert (
        files.resolve_output_path(spark, str(tmp_path), replace=True)
        == f"{tmp_path}/version-12"
    )


def test_failed_build_does_not_register_table(spark, tmp_path):
    name = workspace.generate_table_name("retried")
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="power cut"):
        ensure_table(
            spark, name, path, lambda: inject_failure(spark.range(1, numPartitions=1))
        )
    assert not spark.catalog.tableExists(name)
    assert ensure_table(spark, name, path, lambda: spark.range(3)).count() == 3


def test_commit_appends_to_unkeyed_tables_and_upserts_keyed_tables(spark, store):
    assert collect_sorted_rows(store.read(UPSERT_TABLE)) == []
    for batch_name, rows in (
        ("one", [("a", 1), (None, 1)]),
        ("two", []),
        ("three", [(None, 2), ("b", 2)]),
    ):
        store.commit(
            batch_name,
            dict.fromkeys(
                [APPEND_TABLE, UPSERT_TABLE, PARTITIONED_TABLE],
                make_df(spark, SCHEMA, rows),
            ),
        )
    all_rows = [(None, 1), (None, 2), ("a", 1), ("b", 2)]
    assert store.batches() == ["one", "two", "three"]
    assert (
        collect_sorted_rows(store.read(APPEND_TABLE))
        == collect_sorted_rows(store.read(PARTITIONED_TABLE))
        == all_rows
    )
    assert collect_sorted_rows(store.read(UPSERT_TABLE)) == all_rows[1:]
    assert collect_sorted_rows(
        store.read_matching(UPSERT_TABLE, make_df(spark, "k string", [(None,)]))
    ) == [(None, 2)]


def test_commit_is_atomic_across_tables(spark, store):
    df = make_df(spark, SCHEMA, [("a", 1)])
    with pytest.raises(Exception, match="power cut"):
        store.commit("broken", {APPEND_TABLE: df, UPSERT_TABLE: inject_failure(df)})
    assert list(Path(store.folder).glob("log/*/*.parquet"))
    store.commit("other", {UPSERT_TABLE: df})
    assert store.batches() == ["other"]
    assert collect_sorted_rows(store.read(APPEND_TABLE)) == []


def test_compaction_keeps_latest_rows_and_drops_history(spark, store):
    for version in range(3):
        store.commit(
            f"v{version}", {UPSERT_TABLE: make_df(spark, SCHEMA, [("a", version)])}
        )
        store.compact(UPSERT_TABLE, max_parts=2)
    assert collect_sorted_rows(store.history(UPSERT_TABLE), "k", "v") == [("a", 2)]
    store.commit("later", {UPSERT_TABLE: make_df(spark, SCHEMA, [("b", 9)])})
    assert collect_sorted_rows(store.read(UPSERT_TABLE)) == [("a", 2), ("b", 9)]
    assert [folder[-2:] for folder in store.unused_folders(UPSERT_TABLE)] == [
        "v0",
        "v1",
        "v2",
    ]


def test_compaction_merges_small_parts_without_rewriting_large_part(spark, store):
    base_rows = [(f"k{n}", 0) for n in range(20)]
    for batch_name, rows in (
        ("bulk", base_rows),
        ("v1", [("k1", 1), ("new", 1)]),
        ("v2", [("k1", 2)]),
    ):
        store.commit(batch_name, {UPSERT_TABLE: make_df(spark, SCHEMA, rows)})
    store.compact(UPSERT_TABLE, max_parts=2)
    store.commit("v3", {UPSERT_TABLE: make_df(spark, SCHEMA, [("new", 3)])})
    assert collect_sorted_rows(store.read(UPSERT_TABLE)) == sorted(
        (dict(base_rows) | {"k1": 2, "new": 3}).items()
    )
    assert [folder[-2:] for folder in store.unused_folders(UPSERT_TABLE)] == [
        "v1",
        "v2",
    ]


def test_compaction_preserves_duplicates_in_append_table(spark, store):
    for version in range(3):
        store.commit(f"v{version}", {APPEND_TABLE: make_df(spark, SCHEMA, [("a", 1)])})
        store.compact(APPEND_TABLE, max_parts=2)
    assert collect_sorted_rows(store.read(APPEND_TABLE)) == [("a", 1)] * 3
    assert (len(store.snapshot().parts["log"]), store.snapshot().last_batch) == (
        1,
        "v2",
    )


def test_snapshot_does_not_list_full_commit_history(store, monkeypatch):
    for commit_number in range(1, 3000):
        marker = Path(
            store.folder,
            f"_committed/000/{commit_number // 1000:03d}/{commit_number % 1000:03d}-old",
        )
        marker.parent.mkdir(parents=True, exist_ok=True)
        marker.write_text(
            json.dumps({"number": commit_number, "last_batch": "old", "parts": {}})
        )
    Path(store.folder, "_committed/000/003").mkdir()
    store.commit("new")
    list_calls, list_names = [], files.list_names
    monkeypatch.setattr(
        files, "list_names", lambda *args: list_calls.append(args) or list_names(*args)
    )
    assert store.snapshot()[:2] == (3000, "new") and len(list_calls) == 3


def test_read_matching_prunes_section_partitions(spark, store):
    table = Table("orders", "order_date string", section=ORDER_QUARTER)
    order_dates = [
        ("2023-12-31",),
        ("2024-01-01",),
        ("2024-03-31",),
        ("soon",),
        (None,),
    ]
    store.commit("all", {table: make_df(spark, table.schema, order_dates)})
    (pruned_file,) = Path(store.folder).glob("orders/*/section=20234/*.parquet")
    pruned_file.write_text("unreadable")
    lookup_df = make_df(spark, table.schema, order_dates[2:])
    assert collect_sorted_rows(
        store.read_matching(table, lookup_df)
    ) == collect_sorted_rows(lookup_df)


def test_list_names_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = ["x,y", "z 1", "{e}"]
    folder.mkdir()
    assert files.list_names(spark, str(folder)) == []
    for name in names:
        (folder / name).touch()
    assert files.list_names(spark, str(folder)) == names


def test_commit_rejects_path_traversal_in_batch_name(store):
    with pytest.raises(ValueError, match="batch name"):
        store.commit("../elsewhere")


def test_scratch_cleans_up_only_its_own_tables(spark):
    persistent_df = workspace.materialize(spark.range(2), "lasting")
    with workspace.Scratch(spark, "passing") as scratch:
        scratch_file, *_ = scratch.materialize(spark.range(2)).inputFiles()
        assert files.exists(spark, scratch_file)
    assert not files.exists(spark, scratch_file)
    assert persistent_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        workspace.get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs://a/b/"})
        )
        == "hdfs://a/b"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_session({}))
