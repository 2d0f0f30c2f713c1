"""Tests for the cost of lookups, existence checks and writes in a store large enough to be bucketed. All products are synthetic."""

import json
import shutil
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from aislewright.plans.store_loads import load_saves
from aislewright.plans.store_lookups import lookup_urls
from aislewright.queries.store import store_keyed_lookup
from aislewright.sources import tables
from aislewright.sources.folders import CommitLog, Folder
from aislewright.sources.store import ProductStore, set_up_store
from aislewright.sources.tables import Table
from tests.brute_force import BruteForce
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    find_executed_nodes,
    make_df,
    walk_plan,
    collect_dicts,
    count_scanned_rows,
    collect_sorted_tuples,
)

NUM_ROWS = 600_000


def urls(spark, *bounds):
    return spark.range(*bounds).selectExpr(
        "concat('https://shop.example/p/', id) AS url"
    )


def files_by_bucket(table):
    files = defaultdict(set)
    for path in table.read().inputFiles():
        files[int(path.split("_bucket=")[1].split("/")[0])].add(path)
    return files


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("large") / "store"
    set_up_store(spark, path).insert_products(
        urls(spark, NUM_ROWS).selectExpr("url", "'old' AS name")
    )
    return path


@pytest.fixture
def own_store(large_store, tmp_path):
    return shutil.copytree(large_store, tmp_path / "own store")


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Adjust thresholds so bucketing starts at 20 rows and lookups of up to 24 keys use at most three filtered scans."""
    limits = {
        "BUCKETED_ROWS": 20,
        "FIRST_BUCKETS": 2,
        "FILTERED_KEYS": 8,
        "FILTERED_SCANS": 3,
        "FILTERED_SHARE": 1000,
    }
    for name, value in limits.items():
        monkeypatch.setattr(tables, name, value)


def test_lookup_of_100_urls_scans_small_fraction_of_store(spark, large_store):
    requested_urls = [
        f"https://shop.example/p/{i}" for i in range(0, NUM_ROWS + 1, NUM_ROWS // 100)
    ]
    result_df = lookup_urls(spark, large_store, requested_urls)
    assert count_scanned_rows(result_df) < NUM_ROWS / 20
    assert (
        collect_sorted_tuples(result_df, "found", "name")
        == [(False, None)] + [(True, "old")] * 100
    )
    assert (
        sum(
            "_bucket=" in path
            for path in lookup_urls(spark, large_store, requested_urls[:1]).inputFiles()
        )
        == 1
    )


def test_stored_rows_are_not_shuffled_for_any_batch_size(spread_out, own_store):
    store = ProductStore(spread_out, own_store)
    for start in (0, 500):
        store.upsert(
            urls(spread_out, start, start + 1000).selectExpr("url", "'new' AS name")
        )
    unmatched_df = store.without_stored(
        urls(spread_out, NUM_ROWS - 20_000, NUM_ROWS + 3)
    )
    for result_df, expected_count in (
        (unmatched_df, 3),
        (store.read().filter("name = 'new'"), 1500),
    ):
        shuffled_nodes = [
            node.toString()
            for exchange in find_executed_nodes(result_df, "Exchange")
            for node in walk_plan(exchange)
        ]
        assert not any(
            "aislewright_" in node for node in shuffled_nodes
        ) and not find_executed_nodes(result_df, "Broadcast")
        assert result_df.count() == expected_count


def test_upserts_rewrite_only_buckets_that_reach_compaction_threshold(
    spark, own_store, tmp_path
):
    store = ProductStore(spark, own_store)
    bucket_3_urls = urls(spark, NUM_ROWS // 10).filter("pmod(hash(url), 16) = 3")
    before = files_by_bucket(store)
    pre_upsert_df = lookup_urls(spark, own_store, bucket_3_urls)
    for i in range(tables.FOLD_FOLDERS):
        store.upsert(bucket_3_urls.selectExpr("url", f"'new {i}' AS name"))
    after = files_by_bucket(store)
    assert len(before) == 16 and [
        bucket for bucket in before if before[bucket] != after[bucket]
    ] == [3]
    assert len(after[3]) == 1 and store.read().count() == NUM_ROWS
    assert set(
        collect_sorted_tuples(lookup_urls(spark, own_store, bucket_3_urls), "name")
    ) == {("new 3",)}
    assert set(collect_sorted_tuples(pre_upsert_df, "name")) == {("old",)}
    folders = CommitLog(Folder(spark, own_store)).unused_folders()
    unused_files = {file.name for folder in folders for file in Path(folder).rglob("*")}
    assert [
        Path(*files).name in unused_files for files in (before[3], before[4], after[3])
    ] == [True, False, False]

    save = (
        7,
        1,
        1,
        timestamp_at(0),
        json.dumps({"Link": "https://shop.example/p/5", "Name": "saved"}),
    )
    load_saves(
        make_df(spark, "product_saves", [save]), own_store, tmp_path / "quarantine"
    )
    assert (
        sum(
            len(files - after[bucket])
            for bucket, files in files_by_bucket(store).items()
        )
        == 1
    )
    assert collect_sorted_tuples(
        lookup_urls(spark, own_store, ["https://shop.example/p/5"]), "name", "save_id"
    ) == [("saved", 7)]


def test_growing_table_matches_reference_dict_across_crashes_and_compactions(
    spread_out, tmp_path, monkeypatch, tiny_buckets
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    rng, table, expected = (
        Random(0),
        Table(spread_out, tmp_path, key=["shop", "code"]),
        {},
    )

    def make_batch(size, value):
        rows = {("ab"[n % 2], n // 2): value for n in rng.sample(range(200), size)}
        return rows, make_df(
            spread_out,
            "shop STRING, code BIGINT, value INT",
            [(*key, value) for key in rows],
        )

    for value, (size, is_upsert) in enumerate(
        [(15, False), (15, True), (90, False), *[(30, True), (9, False)] * 3]
    ):
        rows, batch_df = make_batch(size, value)
        (table.upsert if is_upsert else table.insert_new)(batch_df)
        expected = expected | rows if is_upsert else rows | expected
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        table.compact()
    assert len(files_by_bucket(table)) == 4
    for size in (20, 120):
        rows, batch_df = make_batch(size, None)
        actual = collect_sorted_tuples(
            table.lookup(batch_df.selectExpr("shop", "INT(code) AS code"))
        )
        assert actual == sorted(
            (*key, expected[key]) for key in rows.keys() & expected.keys()
        )
        assert collect_sorted_tuples(table.read()) == sorted(
            (*key, value) for key, value in expected.items()
        )
        table.compact()
    assert [len(files) for files in files_by_bucket(table).values()] == [1] * 4
    assert not spread_out.catalog.listTables()


def test_bucketed_lookup_matches_brute_force_on_sample_data(
    spark, data_root, tiny_buckets
):
    data_dir = f"{data_root}/sf0.001"
    result_df = store_keyed_lookup(spark, data_dir)
    assert any("_bucket=" in path for path in result_df.inputFiles())
    assert_same_rows(
        collect_dicts(result_df), BruteForce(data_dir).store_keyed_lookup()
    )
