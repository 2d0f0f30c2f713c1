"""Queries that replay the input tables through the streaming jobs, stopping and resuming them several times."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import aggregate_by
from aislewright.operators.snapshots import parse_exported_files
from aislewright.queries.workspace import create_product_store
from aislewright.sources.inputs import union_page_kinds
from aislewright.sources.schemas import STORE_COLUMNS
from aislewright.sources.scratch import scratch_path
from aislewright.sources.tables import Table
from aislewright.streaming import monitors, store_feeds
from aislewright.streaming.replay import replay

_PAGE_INPUTS = ("category_pages", "product_pages")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of pages and return the products stored, each extracted from its first usable fetch."""
    store_path = create_product_store(spark, data_dir)
    details_path = scratch_path(spark, "details")
    paths = (store_path, details_path, scratch_path(spark, "quarantine"))
    replay(
        spark,
        data_dir,
        ["product_pages"],
        lambda pages: store_feeds.ingest_pages(pages, *paths),
        in_order=True,
    )
    return Table(spark, details_path).read()


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of saves with late and duplicate events, and return the store with each row's ``save_id``."""
    store_path = create_product_store(spark, data_dir)
    quarantine_path = scratch_path(spark, "quarantine")
    replay(
        spark,
        data_dir,
        ["product_saves"],
        lambda saves: store_feeds.upsert_saves(saves, store_path, quarantine_path),
    )
    return Table(spark, store_path).read().selectExpr(*STORE_COLUMNS, "save_id")


def stream_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cumulative snapshots from a stream of saves and return their record counts per run and link."""
    paths = (scratch_path(spark, "records"), scratch_path(spark, "snapshots"))
    replay(
        spark,
        data_dir,
        ["product_saves"],
        lambda saves: store_feeds.maintain_snapshots(saves, *paths),
    )
    records = parse_exported_files(
        store_feeds.publish_snapshots(spark, *paths).files(), link="Link"
    )
    return aggregate_by(
        records.selectExpr("run_id", "coalesce(link, '') AS link"),
        ["run_id", "link"],
        n_records="count(*)",
    )


def stream_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each product link missing from the store once, when it is first listed, and return the queue."""
    store_path = create_product_store(spark, data_dir)
    queue_path = scratch_path(spark, "queue")
    replay(
        spark,
        data_dir,
        ["listing_records"],
        lambda listings: store_feeds.queue_new_links(listings, store_path, queue_path),
        in_order=True,
    )
    return Table(spark, queue_path).read()


def stream_detail_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's listed products as done, slow or still open, using the listing and detail streams."""
    backlog_path = scratch_path(spark, "backlog")
    replay(
        spark,
        data_dir,
        ["listing_records", "detail_records"],
        lambda *streams: monitors.track_backlog(*streams, backlog_path),
    )
    return Table(spark, backlog_path).read()


def stream_block_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of blocked fetches per page kind and hour."""
    rate_path = scratch_path(spark, "block-rate")
    replay(
        spark,
        data_dir,
        _PAGE_INPUTS,
        lambda *pages: monitors.track_block_rate(union_page_kinds(*pages), rate_path),
    )
    return Table(spark, rate_path).read()


def stream_block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the time and duration of site outages from the stream of blocked fetches."""
    blocked_path = scratch_path(spark, "blocked")
    episodes_path = scratch_path(spark, "episodes")
    replay(
        spark,
        data_dir,
        _PAGE_INPUTS,
        lambda *pages: monitors.track_outages(
            union_page_kinds(*pages), blocked_path, episodes_path
        ),
    )
    return Table(spark, episodes_path).read()


def stream_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price change alerts raised from the stream of detail records."""
    alerts_path = scratch_path(spark, "alerts")
    latest_prices_path = scratch_path(spark, "latest-prices")
    replay(
        spark,
        data_dir,
        ["detail_records"],
        lambda details: monitors.alert_price_moves(
            details, alerts_path, latest_prices_path
        ),
        in_order=True,
    )
    return Table(spark, alerts_path).read()
