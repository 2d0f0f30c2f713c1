"""Streaming jobs must produce correct tables even when they crash and restart after committing to each table."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from aislewright.operators.snapshots import parse_exported_files
from aislewright.shop import DEFAULT_SHOP
from aislewright.sources.folders import CommitLog
from aislewright.sources.snapshots import SnapshotStore
from aislewright.sources.store import ProductStore
from aislewright.sources.tables import Table
from aislewright.streaming import monitors, store_feeds
from aislewright.streaming.runner import read_input_stream, foreach_batch_writer, start
from tests.helpers import timestamp_at, make_df, collect_sorted_tuples

BLOCKED_HTML = "<title>403</title>"


@pytest.fixture
def crashing(spark, tmp_path, monkeypatch):
    """Set up a job on one input and return a function that feeds it rows, restarting after injected crashes until done."""
    commit = CommitLog.commit

    def commit_then_crash(*args, **kwargs):
        commit(*args, **kwargs)
        if (path := args[0].folder.path) not in crashed_paths:
            crashed_paths.add(path)
            raise ConnectionError("crash made up for the test")

    def set_up_job(input_name, job):
        (tmp_path / input_name).mkdir()
        writer = job(read_input_stream(spark, tmp_path, input_name))
        monkeypatch.setattr(CommitLog, "commit", commit_then_crash)

        def run_batch(*rows):
            make_df(spark, input_name, rows).coalesce(1).write.parquet(
                str(tmp_path / input_name), mode="append"
            )
            crashed_paths.clear()
            while True:
                try:
                    start(writer, str(tmp_path / "checkpoint")).awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert "crash made up" in str(error)
            assert crashed_paths

        return run_batch

    crashed_paths = set()
    return set_up_job


def test_each_page_is_stored_once_from_its_first_usable_fetch(spark, paths, crashing):
    store_path, details_path, quarantine_path = paths("store", "details", "quarantine")
    run_batch = crashing(
        "product_pages",
        lambda pages_df: store_feeds.ingest_pages(
            pages_df, store_path, details_path, quarantine_path
        ),
    )
    heading = "<h1 itemprop=name>{}</h1>".format
    run_batch(
        (1, "a", timestamp_at(0), BLOCKED_HTML),
        (3, "a", timestamp_at(0), heading("later")),
        (2, "a", timestamp_at(9), heading("first")),
    )
    for table_path in (store_path, details_path):
        assert collect_sorted_tuples(Table(spark, table_path).read(), "name") == [
            ("first",)
        ]
    assert collect_sorted_tuples(Table(spark, quarantine_path).read()) == [
        (1, "a", "blocked")
    ]


def test_repeatedly_fetched_url_is_extracted_once_unless_rejected(
    spark, paths, monkeypatch
):
    rejected_html = '<script type="application/ld+json">{"@type": "Product", "description": null}</script>'
    fetches = [(n, "hot", timestamp_at(0), "fine") for n in range(50)] + [
        (50, "b", timestamp_at(0), rejected_html),
        (51, "b", timestamp_at(0), "fine"),
    ]
    extracted_ids = []
    extract_details = store_feeds.extract_details

    def spy_extract_details(pages_df, shop):
        extracted_ids.extend(collect_sorted_tuples(pages_df, "fetch_id"))
        return extract_details(pages_df, shop)

    monkeypatch.setattr(store_feeds, "extract_details", spy_extract_details)
    store_path, details_path, quarantine_path = paths("store", "details", "quarantine")
    make_df(spark, "product_pages", fetches).write.parquet(*paths("product_pages"))
    writer = store_feeds.ingest_pages(
        read_input_stream(spark, *paths(""), "product_pages"),
        store_path,
        details_path,
        quarantine_path,
    )
    start(writer, *paths("checkpoint")).awaitTermination()
    assert extracted_ids == [(0,), (50,), (51,)]
    assert collect_sorted_tuples(
        Table(spark, details_path).read(), "url", "fetch_id"
    ) == [("b", 51), ("hot", 0)]


def test_batch_queries_store_once_and_skips_html_of_stored_urls(
    spark, paths, monkeypatch, written_plans
):
    output_paths = paths("store", "details", "quarantine")
    make_df(spark, "product_pages", [(1, "a", timestamp_at(0), "fine")]).write.parquet(
        *paths("product_pages")
    )
    store_feeds.ingest_pages(
        read_input_stream(spark, *paths(""), "product_pages"), *output_paths
    )
    queried_tables = []
    without_stored = Table._without_stored
    monkeypatch.setattr(
        Table,
        "_without_stored",
        lambda table, *args: queried_tables.append(table)
        or without_stored(table, *args),
    )
    for expected_lookups in (1, 2):
        written_plans.clear()
        store_feeds.ingest_page_batch(
            spark.read.parquet(*paths("product_pages")), *output_paths, DEFAULT_SHOP
        )
        assert (
            sum(isinstance(table, ProductStore) for table in queried_tables)
            == expected_lookups
        )
    assert "html#" not in "".join(written_plans)


def test_backlog_is_processed_oldest_first_in_size_limited_batches(spark, tmp_path):
    for save_id in range(3):
        saves_df = make_df(spark, "product_saves", [{"save_id": save_id}]).coalesce(1)
        saves_df.write.parquet(str(tmp_path / "product_saves"), mode="append")
    batches = []
    stream_df = read_input_stream(spark, tmp_path, "product_saves", batch_bytes=1)
    writer = foreach_batch_writer(
        stream_df,
        lambda batch_df: batches.append(collect_sorted_tuples(batch_df, "save_id")),
    )
    start(writer, str(tmp_path / "checkpoint")).awaitTermination()
    assert batches == [[(0,)], [(1,)], [(2,)]]


def test_saves_are_not_lost_or_overwritten_by_older_saves(spark, paths, crashing):
    def make_save(save_id, seconds, link):
        return save_id, 1, 1, timestamp_at(seconds), json.dumps({"Link": link})

    store_path, quarantine_path = paths("store", "quarantine")
    run_batch = crashing(
        "product_saves",
        lambda saves_df: store_feeds.upsert_saves(
            saves_df, store_path, quarantine_path
        ),
    )
    run_batch(make_save(1, 10, "a"), make_save(2, 10, "b"), make_save(3, 10, None))
    run_batch(make_save(4, 5, "a"), make_save(5, 20, "b"), make_save(3, 10, None))
    assert collect_sorted_tuples(Table(spark, store_path).read(), "url", "save_id") == [
        ("a", 1),
        ("b", 5),
    ]
    assert collect_sorted_tuples(Table(spark, quarantine_path).read(), "save_id") == [
        (3,)
    ]


def test_backlog_tracking_recovers_from_crashes_between_its_two_streams(
    spark, tmp_path, paths, crashing
):
    listings = [
        {"run_id": 1, "link": link, "seen_at": timestamp_at(0)} for link in "abc"
    ]
    make_df(spark, "listing_records", listings).write.parquet(*paths("listing_records"))
    (backlog_path,), listings_df = paths("backlog"), read_input_stream(
        spark, tmp_path, "listing_records"
    )
    run_batch = crashing(
        "detail_records",
        lambda details_df: monitors.track_backlog(
            listings_df, details_df, backlog_path
        ),
    )
    run_batch(
        *(
            {"run_id": 1, "link": link, "extracted_at": timestamp_at(9000)}
            for link in "ab"
        )
    )
    run_batch(
        *(
            {"run_id": 1, "link": link, "extracted_at": timestamp_at(60)}
            for link in "ad"
        )
    )
    statuses = collect_sorted_tuples(
        Table(spark, backlog_path).read(), "link", "status"
    )
    assert statuses == [("a", "done"), ("b", "slow"), ("c", "open"), ("d", "unlisted")]


def test_price_alerts_are_emitted_exactly_once(spark, paths, crashing):
    def make_price_record(detail_id, seconds, price):
        return {
            "detail_id": detail_id,
            "link": "a",
            "extracted_at": timestamp_at(seconds),
            "price_inc_vat": price,
        }

    alerts_path, latest_path = paths("alerts", "latest")
    run_batch = crashing(
        "detail_records",
        lambda details_df: monitors.alert_price_moves(
            details_df, alerts_path, latest_path
        ),
    )
    run_batch(make_price_record(1, 10, 1.0), make_price_record(2, 20, 2.0))
    run_batch(
        make_price_record(2, 20, 2.0),
        make_price_record(3, 20, 9.0),
        make_price_record(4, 15, 9.0),
        make_price_record(5, 30, 0.0),
        make_price_record(6, 25, 4.0),
    )
    assert collect_sorted_tuples(
        Table(spark, alerts_path).read(), "detail_id", "old_price", "new_price"
    ) == [(2, 1, 2), (6, 2, 4)]


def test_late_arriving_fetch_merges_two_outages(spark, paths, crashing):
    blocked_path, episodes_path = paths("blocked", "episodes")
    run_batch = crashing(
        "product_pages",
        lambda pages_df: monitors.track_outages(
            pages_df.selectExpr("*", "'product' page_kind"), blocked_path, episodes_path
        ),
    )
    run_batch(
        *(
            (seconds, "a", timestamp_at(seconds), BLOCKED_HTML)
            for seconds in (0, 1000, 1600)
        )
    )
    assert Table(spark, episodes_path).read().count() == 3
    run_batch(
        (9, "b", timestamp_at(1300), BLOCKED_HTML),
        (1000, "a", timestamp_at(1000), BLOCKED_HTML),
    )
    assert collect_sorted_tuples(Table(spark, episodes_path).read()) == [
        (timestamp_at(0), timestamp_at(0), 1, 1),
        (timestamp_at(1000), timestamp_at(1600), 3, 2),
    ]


def test_snapshot_is_written_after_twenty_new_records_or_on_final_publish(
    spark, paths, crashing
):
    def make_saves(run_id, save_ids):
        return [
            (save_id, run_id, 1, timestamp_at(0), json.dumps({"Link": "a"}))
            for save_id in save_ids
        ]

    output_paths = paths("records", "snapshots")
    run_batch = crashing(
        "product_saves",
        lambda saves_df: store_feeds.maintain_snapshots(saves_df, *output_paths),
    )
    run_batch(*make_saves(1, range(19)), *make_saves(2, range(100, 120)))
    assert SnapshotStore(spark, output_paths[1]).sizes() == {2: 20}
    run_batch(*make_saves(1, range(20)), *make_saves(2, range(100, 139)))
    assert SnapshotStore(spark, output_paths[1]).sizes() == {1: 20, 2: 20}
    assert store_feeds.publish_snapshots(spark, *output_paths).sizes() == {1: 20, 2: 39}


def test_snapshot_is_appended_to_until_its_header_changes(spark, paths):
    def run_batch(start_id, **payload):
        saves = [
            (save_id, 1, json.dumps(payload))
            for save_id in range(start_id, start_id + 20)
        ]
        store_feeds.snapshot_batch(
            make_df(spark, "save_id BIGINT, run_id BIGINT, payload STRING", saves),
            *output_paths,
        )
        return snapshots.folders()[1]

    output_paths = paths("records", "snapshots")
    snapshots = SnapshotStore(spark, output_paths[1])
    initial_folders = run_batch(0, Link="a", Name="n")
    extended_folders = run_batch(20, Link="b")
    assert extended_folders[:-1] == initial_folders
    assert (
        collect_sorted_tuples(parse_exported_files(snapshots.files(), link="Link"))
        == [(1, 2, 1, "b")] * 20 + [(1, 2, 2, "a")] * 20
    )
    assert len(run_batch(40, Other=1)) == 1
    assert (
        collect_sorted_tuples(
            parse_exported_files(snapshots.files(), link="Link"), "n_columns"
        )
        == [(3,)] * 60
    )


def test_links_are_queued_exactly_once(spark, paths, crashing):
    store_path, queue_path = paths("store", "queue")
    run_batch = crashing(
        "listing_records",
        lambda listings_df: store_feeds.queue_new_links(
            listings_df, store_path, queue_path
        ),
    )
    run_batch({"listing_id": 2, "link": "a"}, {"listing_id": 1, "link": "a"})
    run_batch({"listing_id": 3, "link": "a"}, {"listing_id": 4, "link": "b"})
    assert collect_sorted_tuples(
        Table(spark, queue_path).read(), "link", "listing_id"
    ) == [("a", 1), ("b", 4)]


def test_fetches_are_counted_exactly_once(spark, paths, crashing):
    (table_path,) = paths("hours")
    run_batch = crashing(
        "product_pages",
        lambda pages_df: monitors.track_block_rate(
            pages_df.selectExpr("*", "'product' page_kind"), table_path
        ),
    )
    run_batch(
        (1, "a", timestamp_at(3599), BLOCKED_HTML), (2, "a", timestamp_at(10**7), None)
    )
    run_batch((3, "a", timestamp_at(0), "fine"))
    assert collect_sorted_tuples(
        Table(spark, table_path).read(), "fetches", "no_content", "block_rate"
    ) == [(1, 1, 0), (2, 0, 0.5)]
