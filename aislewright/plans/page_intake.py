"""Jobs that ingest fetched pages, quarantine invalid ones and queue refetches."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import add, sql
from aislewright.functions.clock import utc_date
from aislewright.operators.fetches import HAS_NO_CONTENT, Pages, get_blocked_fetches
from aislewright.operators.merge import new_links
from aislewright.operators.page_quality import find_page_problems, find_pages_to_refetch
from aislewright.sources.archive import FETCH_KEY, PAGE_KINDS, PageArchive
from aislewright.sources.page_files import stream_page_files
from aislewright.sources.schemas import PAGE_SCHEMA
from aislewright.sources.scratch import materialize
from aislewright.sources.tables import Table
from aislewright.streaming.runner import BATCH_BYTES, foreach_batch_writer, start

_QUARANTINE_SCHEMA = f"{PAGE_SCHEMA}, page_kind STRING, fetch_day DATE, unreadable_line STRING, reason STRING, line_hash STRING"


def load_page_files(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    batch_bytes: int = BATCH_BYTES,
    buckets: int | None = None,
) -> None:
    """Incrementally load new files from the landing directory into the page archive, by kind and day.

    Rejected fetches and malformed lines are quarantined with a reason. Redelivered lines are ignored.
    """
    archive, quarantine = _open_tables(spark, archive_path, quarantine_path)
    archive.set_up(buckets)
    quarantine.ensure_columns(_QUARANTINE_SCHEMA)
    writer = foreach_batch_writer(
        stream_page_files(spark, landing_path, batch_bytes),
        _load_lines,
        archive_path,
        quarantine_path,
    )
    start(writer, checkpoint_path).awaitTermination()


def build_ingestion_report(
    spark: SparkSession, archive_path: str, quarantine_path: str
) -> DataFrame:
    """Count loaded and rejected fetches, distinct loaded URLs and HTML bytes per page kind and day."""
    archive, quarantine = _open_tables(spark, archive_path, quarantine_path)
    return sql(
        """
        SELECT page_kind, fetch_day, count(url) AS loaded, count_if(url IS NULL) AS rejected,
            count(DISTINCT url) AS urls, sum(bytes) AS html_bytes
        FROM (
            SELECT page_kind, fetch_day, url, html_bytes AS bytes FROM @pages
            UNION ALL
            SELECT page_kind, fetch_day, NULL, 0 FROM @rejects)
        GROUP BY page_kind, fetch_day
        """,
        pages=archive.fetches(),
        rejects=quarantine.read(),
    )


def quarantine_blocked(pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine and return the blocked category and product fetches, with the block reason."""
    blocked = get_blocked_fetches(pages).selectExpr(
        *FETCH_KEY, "url", "block_reason AS reason"
    )
    return Table(pages.sparkSession, quarantine_path, key=FETCH_KEY).replace(blocked)


def validate_pages(product_pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Return all problems found in product fetches, and quarantine fetches with a fatal one, including their HTML."""
    problems = materialize(find_page_problems(product_pages))
    fatal_problems = problems.filter("fatal").drop("fatal")
    Table(product_pages.sparkSession, quarantine_path, key=["fetch_id"]).replace(
        fatal_problems
    )
    return problems.drop("html")


def queue_refetches(
    listing_records: DataFrame,
    products: DataFrame,
    product_pages: Pages,
    queue_path: str,
) -> DataFrame:
    """Write and return the refetch queue: listed links that are not stored and have no usable page."""
    queue = find_pages_to_refetch(new_links(listing_records, products), product_pages)
    return Table(product_pages.sparkSession, queue_path, key=["link"]).replace(queue)


def _open_tables(
    spark: SparkSession, archive_path: str, quarantine_path: str
) -> tuple[PageArchive, Table]:
    return PageArchive(spark, archive_path), Table(
        spark, quarantine_path, key=["line_hash"]
    )


def _load_lines(lines: DataFrame, archive_path: str, quarantine_path: str) -> None:
    archive, quarantine = _open_tables(
        lines.sparkSession, archive_path, quarantine_path
    )
    reason = f"""CASE
        WHEN unreadable_line IS NOT NULL THEN 'unreadable'
        WHEN coalesce(page_kind, '') = '' OR fetch_id IS NULL OR fetched_at IS NULL THEN 'incomplete'
        WHEN page_kind NOT IN {PAGE_KINDS} THEN 'unknown_kind'
        WHEN {HAS_NO_CONTENT} THEN 'no_content'
        WHEN startswith(url, 'http') IS NOT TRUE THEN 'bad_url' END"""
    validated = materialize(add(lines, fetch_day=utc_date("fetched_at"), reason=reason))
    line_hash = "sha2(to_json(struct(page_kind, fetch_id, url, unix_micros(fetched_at), html, unreadable_line)), 256)"
    quarantine.insert_new(
        add(validated.filter("reason IS NOT NULL").distinct(), line_hash=line_hash)
    )
    archive.add(
        validated.filter("reason IS NULL").drop(
            "reason", "unreadable_line", "fetch_day"
        )
    )
