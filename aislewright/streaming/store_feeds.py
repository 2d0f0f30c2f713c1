"""Streaming jobs that keep the product store, work queue and snapshots up to date."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aislewright.frames import add, aggregate_by, listed
from aislewright.operators.catalogue import to_store_rows
from aislewright.operators.details import (
    DETAIL_COLUMNS,
    extract_details,
    get_failed_extractions,
)
from aislewright.operators.fetches import among, with_html, with_state
from aislewright.operators.keyed import first_per_key, lookup
from aislewright.operators.saves import SNAPSHOT_THRESHOLD, save_records
from aislewright.plans.snapshot_export import export_records, get_record_keys
from aislewright.plans.store_loads import load_saves
from aislewright.session import configure_session
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.scratch import materialize, materialize_with_metric
from aislewright.sources.snapshots import SnapshotStore
from aislewright.sources.store import ProductStore, set_up_store
from aislewright.sources.tables import Table
from aislewright.streaming.runner import foreach_batch_writer

_NUMERIC_COLUMNS = (
    "price",
    "length_m",
    "width_m",
    "thickness_m",
    "coverage_m2",
    "volume_m3",
)
_INGESTED_SCHEMA = "url STRING, fetch_id BIGINT, " + listed(
    f"{column} {'DOUBLE' if column in _NUMERIC_COLUMNS else 'STRING'}"
    for column in DETAIL_COLUMNS
)
_QUEUE_SCHEMA = "link STRING, listing_id BIGINT, run_id BIGINT, seen_at TIMESTAMP, name STRING, sku STRING"


def ingest_pages(
    fetches: DataFrame,
    store_path: str,
    details_path: str,
    quarantine_path: str,
    shop: Shop = DEFAULT_SHOP,
) -> DataStreamWriter:
    """Extract and store each new product from its first usable fetch, as product pages arrive.

    Each ingested product's typed record is also written to ``details_path``, with its ``fetch_id``.
    """
    set_up_store(configure_session(fetches.sparkSession), store_path)
    Table(fetches.sparkSession, details_path, key=["url"]).ensure_columns(
        _INGESTED_SCHEMA
    )
    return foreach_batch_writer(
        fetches, ingest_page_batch, store_path, details_path, quarantine_path, shop
    )


def ingest_page_batch(
    fetches: DataFrame,
    store_path: str,
    details_path: str,
    quarantine_path: str,
    shop: Shop,
) -> None:
    """Process one micro-batch of ``ingest_pages``.

    The store is written last because it determines what a retried batch skips. It is queried once, and pages of
    already stored URLs skip block detection. Only the first successful fetch of each URL is extracted; the others
    are tried only if that extraction fails.
    """
    spark = fetches.sparkSession
    store = ProductStore(spark, store_path)
    version = store.version
    new_urls, num_new_urls = materialize_with_metric(
        store.without_stored(fetches.select("url").distinct()), "count(*)"
    )
    if not num_new_urls:
        return
    states = (
        with_state(among(fetches, new_urls, num_new_urls))
        .selectExpr("url", "fetch_id", "state")
        .distinct()
    )
    states = materialize(
        lookup(states, new_urls, ["url"], "fetch_id", "inner", costly=True)
    )
    ok_fetches = states.filter("state = 'ok'")

    def extract_from_fetches(selected_fetches: DataFrame) -> DataFrame:
        return extract_details(with_html(selected_fetches, fetches), shop)

    details = extract_from_fetches(
        first_per_key(ok_fetches, ["url"], ["fetch_id"], n_good="count(*)")
    )
    details, num_retryable = materialize_with_metric(
        details, "count_if(failure IS NOT NULL AND n_good > 1)"
    )
    if num_retryable:
        failed_extractions = get_failed_extractions(details).selectExpr(
            "url", "fetch_id AS tried"
        )
        fallback_fetches = (
            lookup(ok_fetches, failed_extractions, ["url"], "fetch_id", "inner")
            .filter("fetch_id <> tried")
            .drop("tried")
        )
        details = details.drop("n_good").unionByName(
            materialize(extract_from_fetches(fallback_fetches))
        )
    failed_fetches = states.filter("state <> 'ok'").selectExpr(
        "fetch_id", "url", "state AS reason"
    )
    Table(spark, quarantine_path, key=["fetch_id"]).insert_new(
        failed_fetches.unionByName(get_failed_extractions(details).distinct())
    )
    valid_details = details.filter("failure IS NULL").selectExpr(
        "url", "fetch_id", *DETAIL_COLUMNS
    )
    deduplicated = (
        first_per_key(valid_details, ["url"], ["fetch_id"])
        if num_retryable
        else valid_details
    )
    Table(spark, details_path).upsert(deduplicated)
    store.append_products(to_store_rows(deduplicated), version)


def upsert_saves(
    saves: DataFrame, store_path: str, quarantine_path: str
) -> DataStreamWriter:
    """Upsert saves into the store as they arrive. A late or duplicate save never overwrites a newer one."""
    set_up_store(saves.sparkSession, store_path)
    return foreach_batch_writer(
        saves, load_saves, store_path, quarantine_path, "upsert"
    )


def queue_new_links(
    listing_records: DataFrame, store_path: str, queue_path: str
) -> DataStreamWriter:
    """Enqueue each link that is not in the store once for the detail workers, using its first record to arrive.

    Links are deduplicated against the queue table itself, so none expires and none is held in executor state.
    """
    set_up_store(listing_records.sparkSession, store_path)
    Table(listing_records.sparkSession, queue_path, key=["link"]).ensure_columns(
        _QUEUE_SCHEMA
    )
    records = listing_records.selectExpr(
        "link", "listing_id", "run_id", "seen_at", "name", "sku"
    )
    return foreach_batch_writer(records, queue_link_batch, store_path, queue_path)


def queue_link_batch(records: DataFrame, store_path: str, queue_path: str) -> None:
    """Process one micro-batch of ``queue_new_links``."""
    deduplicated = first_per_key(records, ["link"], ["listing_id"]).withColumnRenamed(
        "link", "url"
    )
    new_links = ProductStore(records.sparkSession, store_path).without_stored(
        deduplicated
    )
    Table(records.sparkSession, queue_path).insert_new(
        new_links.withColumnRenamed("url", "link")
    )


def maintain_snapshots(
    saves: DataFrame, records_path: str, snapshot_path: str
) -> DataStreamWriter:
    """Persist every incoming record and extend a run's cumulative snapshot once it has enough unpublished records.

    Call ``publish_snapshots`` after the stream ends to flush the remaining records.
    """
    return foreach_batch_writer(
        saves.selectExpr("save_id", "run_id", "payload"),
        snapshot_batch,
        records_path,
        snapshot_path,
    )


def snapshot_batch(saves: DataFrame, records_path: str, snapshot_path: str) -> None:
    """Process one micro-batch of ``maintain_snapshots``.

    A snapshot is rewritten only if a new key adds a column to its header. Records and keys are tagged with the number
    of the ``load`` that ingested them, and a snapshot's high-water mark is the last load it includes.
    """
    records, keys = _open_record_tables(saves.sparkSession, records_path)
    load_literal = f"{records.version + 1}L"
    batch_records, run_ids = materialize_with_metric(
        save_records(saves), "collect_set(run_id)"
    )
    if not run_ids:
        return
    keys.insert_new(add(get_record_keys(batch_records), load=load_literal))
    records.insert_new(add(batch_records, load=load_literal))

    published_marks = SnapshotStore(saves.sparkSession, snapshot_path).marks()
    high_water_marks = {run_id: published_marks.get(run_id, 0) for run_id in run_ids}
    pending = _filter_unpublished(records.read(), high_water_marks)
    if due_runs := _find_runs_with_min_rows(pending, SNAPSHOT_THRESHOLD):
        runs_to_rewrite = due_runs & _find_runs_with_min_rows(
            _filter_unpublished(keys.read(), high_water_marks), 1
        )
        rows = _filter_by_runs(pending, due_runs - runs_to_rewrite).unionByName(
            _filter_by_runs(records.read(), runs_to_rewrite)
        )
        export_records(
            rows,
            snapshot_path,
            _filter_by_runs(keys.read(), due_runs),
            extend=due_runs - runs_to_rewrite,
            mark=records.version,
        )


def publish_snapshots(
    spark: SparkSession, records_path: str, snapshot_path: str
) -> SnapshotStore:
    """Publish a complete, single-folder snapshot for every run that does not already have one."""
    (records, _), snapshots = _open_record_tables(spark, records_path), SnapshotStore(
        spark, snapshot_path
    )
    if records.version:
        sizes = snapshots.sizes()
        folders = snapshots.folders()
        record_counts = aggregate_by(
            records.read(), ["run_id"], size="count(*)"
        ).collect()
        if due_runs := {
            run_id
            for run_id, size in record_counts
            if size != sizes.get(run_id) or len(folders[run_id]) > 1
        }:
            export_records(
                _filter_by_runs(records.read(), due_runs),
                snapshot_path,
                mark=records.version,
            )
    return snapshots


def _open_record_tables(spark: SparkSession, path: str) -> tuple[Table, Table]:
    return Table(spark, path, key=["save_id"]), Table(
        spark, f"{path}/keys", key=["run_id", "key"]
    )


def _filter_by_runs(rows: DataFrame, run_ids: Collection[int]) -> DataFrame:
    return rows.filter(
        f"run_id IN ({listed(map(str, run_ids))})" if run_ids else "false"
    )


def _filter_unpublished(
    rows: DataFrame, high_water_marks: Mapping[int, int]
) -> DataFrame:
    """Return the given runs' rows loaded after each run's high-water mark. Files from older loads are pruned."""
    run_mark_expr = f"map({listed(f'{run_id}L, {mark}L' for run_id, mark in high_water_marks.items())})[run_id]"
    return _filter_by_runs(rows, high_water_marks).filter(
        f"load > {min(high_water_marks.values())} AND load > {run_mark_expr}"
    )


def _find_runs_with_min_rows(rows: DataFrame, min_rows: int) -> set[int]:
    return {
        run.run_id
        for run in aggregate_by(rows, ["run_id"], n="count(*)")
        .filter(f"n >= {min_rows}")
        .collect()
    }
