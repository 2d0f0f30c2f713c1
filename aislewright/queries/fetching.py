"""Queries on page fetches: ingestion, blocked requests, retries and page quality."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.operators import page_quality
from aislewright.operators.fetches import get_current_fetches, get_fetch_states
from aislewright.plans import page_intake
from aislewright.plans.archive_pruning import prune_archive
from aislewright.queries.workspace import (
    create_page_archive,
    open_product_pages,
    read_product_pages,
)
from aislewright.session import configure_session
from aislewright.sources.archive import FETCH_KEY, PAGE_KINDS, PageArchive
from aislewright.sources.inputs import (
    union_page_kinds,
    open_pages,
    read_all_pages,
    read_input,
)
from aislewright.sources.scratch import scratch_path


def blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the fetches that contain an access-denied or timeout page instead of content."""
    return page_intake.quarantine_blocked(
        read_all_pages(spark, data_dir), scratch_path(spark, "quarantine")
    )


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fetch for each URL, with counts of total and blocked attempts."""
    fetches = union_page_kinds(
        *(get_fetch_states(open_pages(spark, data_dir, kind)) for kind in PAGE_KINDS)
    )
    fetches = fetches.selectExpr("page_kind", "url", "fetch_id", "fetched_at", "state")
    return get_current_fetches(fetches, ["page_kind", "url"]).drop("last_fetched_at")


def page_archive_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune an archive of all pages and return each fetch's retention decision and remaining size in bytes."""
    path = create_page_archive(spark, data_dir)
    decisions = prune_archive(configure_session(spark), path).verdicts
    retained = (
        PageArchive(spark, path)
        .read()
        .selectExpr(*FETCH_KEY, "BIGINT(nvl(octet_length(html), 0)) AS kept_bytes")
    )
    return decisions.join(retained, FETCH_KEY, "left")


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation issues per product fetch, classified by whether the product or only fields are lost."""
    return page_intake.validate_pages(
        read_product_pages(spark, data_dir), scratch_path(spark, "quarantine")
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue required products that have no usable page for refetching, and return them with the reason."""
    tables = (
        read_input(spark, data_dir, name) for name in ("listing_records", "products")
    )
    return page_intake.queue_refetches(
        *tables, open_product_pages(spark, data_dir), scratch_path(spark, "queue")
    )


def markup_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid product pages that contain each extraction source, per day."""
    return page_quality.source_counts_by_day(read_product_pages(spark, data_dir))


def markup_jsonld_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages where JSON-LD overrides or clears the displayed SKU, brand or price."""
    return page_quality.find_overlay_conflicts(read_product_pages(spark, data_dir))
