"""Tests for atomic table writes, product store setup and scratch space."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from aislewright.operators import url_screen
from aislewright.operators.url_screen import split_by_bloom_filter
from aislewright.sources import tables
from aislewright.sources.folders import CommitLog, Folder
from aislewright.sources.schemas import STORE_COLUMNS
from aislewright.sources.scratch import materialize, scratch_path, scratch_scope
from aislewright.sources.store import set_up_store
from aislewright.sources.tables import Table
from tests.helpers import make_df, count_shuffled_rows, collect_sorted_tuples


def make_key_value_df(spark, **values):
    return make_df(spark, "key STRING, value INT", values.items())


def test_inserts_preserve_and_upserts_replace_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"])
    assert table.insert_new(make_key_value_df(spark, a=1, b=1)) == 2
    snapshot_df = table.read()
    table.upsert(make_key_value_df(spark, b=2, c=2))
    table.upsert(make_key_value_df(spark, b=None))
    assert table.insert_new(make_key_value_df(spark, a=3, c=3, d=3)) == 1
    expected = [("a", 1), ("b", None), ("c", 2), ("d", 3)]
    assert collect_sorted_tuples(Table(spark, tmp_path).read()) == expected
    table.compact()
    assert collect_sorted_tuples(table.read()) == expected
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 1)]
    assert len(CommitLog(Folder(spark, tmp_path)).unused_folders()) == 4


def test_small_writes_are_compacted_without_changing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table = Table(spark, tmp_path, key=["key"])
    for values in ({"a": 1}, {"a": 2, "b": 2, "c": 2}, {"b": 3}):
        table.upsert(make_key_value_df(spark, **values))
    for key in "xyz":
        table.insert_new(make_key_value_df(spark, a=9, **{key: 0}))
    manifest = CommitLog(Folder(spark, tmp_path)).latest()
    assert len(manifest["inserts"]) == len(manifest["upserts"]) == 2
    assert dict(collect_sorted_tuples(table.read())) == {
        "a": 2,
        "b": 3,
        "c": 2,
        "x": 0,
        "y": 0,
        "z": 0,
    }


def test_repeated_upserts_leave_a_bounded_number_of_versions(spark, tmp_path):
    table = Table(spark, tmp_path, key=["id"])
    log = CommitLog(Folder(spark, tmp_path))
    table.replace(spark.range(10, numPartitions=1).selectExpr("id", "-1 AS value"))
    for value in range(3 * tables.FOLD_FOLDERS):
        table.upsert(
            spark.range(3, numPartitions=1).selectExpr("id", f"{value} AS value")
        )
        manifest = log.latest()
        assert (
            sum(manifest["inserts"].values()) == 10
            and len(manifest["upserts"]) < tables.FOLD_FOLDERS
        )
    assert collect_sorted_tuples(table.read(), "value") == [(-1,)] * 7 + [(value,)] * 3


def test_small_batch_is_broadcast_when_joined_to_large_table(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    table = Table(session, tmp_path, key=["id"])
    table.replace(session.range(5000))
    new_rows_df = table.without_stored(session.range(4998, 5002))
    new_rows_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert collect_sorted_tuples(new_rows_df) == [(5000,), (5001,)]


def test_batch_too_large_to_broadcast_avoids_full_table_shuffle(spread_out, tmp_path):
    table = Table(spread_out, tmp_path, key=["id"])
    table.replace(spread_out.range(20_000).selectExpr("id", "'old' AS words"))
    new_rows_df = table.without_stored(
        spread_out.range(19_900, 20_002).selectExpr("INT(id) AS id")
    )
    assert 0 < count_shuffled_rows(new_rows_df) < 1000
    assert collect_sorted_tuples(new_rows_df) == [(20_000,), (20_001,)]

    table.upsert(spread_out.range(19_900, 20_002).selectExpr("id", "'new' AS words"))
    assert 0 < count_shuffled_rows(table.read()) < 1000
    assert collect_sorted_tuples(table.read()) == [
        (n, "old" if n < 19_900 else "new") for n in range(20_002)
    ]


def test_bloom_filter_over_limit_treats_all_rows_as_candidates(spark):
    unmatched_df, candidates_df = split_by_bloom_filter(
        spark.range(9), spark.range(3), "id", count=3, limit=2
    )
    assert (unmatched_df.count(), candidates_df.count()) == (0, 9)


@pytest.mark.parametrize(("heap_bytes", "n_clear"), [(96, 6), (95, 0)])
def test_bloom_filter_is_broadcast_only_with_enough_heap(
    spark, monkeypatch, heap_bytes, n_clear
):
    monkeypatch.setattr(url_screen, "_heap_bytes", lambda _: heap_bytes)
    unmatched_df, candidates_df = split_by_bloom_filter(
        spark.range(9), spark.range(3), "id", count=3
    )
    assert (unmatched_df.count(), candidates_df.count()) == (n_clear, 9 - n_clear)


def test_commit_log_always_returns_latest_manifest(spark, tmp_path):
    log = CommitLog(Folder(spark, tmp_path))
    for version in range(20):
        assert log.latest()["version"] == version
        log.commit(log.latest())


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path, key=["key"])
    table.replace(make_key_value_df(spark, a=1))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(8).selectExpr(
                "STRING(id) AS key", "IF(id < 7, 0, raise_error('lost')) AS value"
            )
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        table.replace(make_key_value_df(spark, b=2))
    assert (table.version, collect_sorted_tuples(table.read())) == (1, [("a", 1)])


def test_commit_from_stale_manifest_fails(spark, tmp_path):
    log = CommitLog(Folder(spark, tmp_path))
    base_manifest = log.latest()
    log.commit(base_manifest, writer="first")
    with pytest.raises(FileExistsError):
        log.commit(base_manifest, writer="second")
    assert log.latest() == {"version": 1, "writer": "first"}


def test_insert_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.ensure_columns("key STRING, value BIGINT")
    with pytest.raises(ValueError, match="value"):
        table.insert_new(make_key_value_df(spark, a=1))


def test_set_up_store_creates_table_adds_missing_columns_and_is_idempotent(
    spark, paths
):
    new_path, existing_path = paths("new", "old")
    empty_df = set_up_store(spark, new_path).read()
    assert empty_df.isEmpty() and set(empty_df.columns) >= {"id", *STORE_COLUMNS}

    Table(spark, existing_path, key=["url"]).replace(
        make_df(spark, "url STRING, price DOUBLE, note STRING", [("u", 1.5, "mine")])
    )
    version = set_up_store(spark, existing_path).version
    assert set_up_store(spark, existing_path).version == version
    assert collect_sorted_tuples(
        Table(spark, existing_path).read(), "url", "price", "note", "material"
    ) == [("u", 1.5, "mine", None)]


def test_scratch_scope_removes_only_its_own_folders(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_df = materialize(spark.range(3))
    folders_before = set(os.listdir(checkpoint_dir))
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert len(os.listdir(checkpoint_dir)) == len(folders_before) + 1
    assert set(os.listdir(checkpoint_dir)) == folders_before and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
