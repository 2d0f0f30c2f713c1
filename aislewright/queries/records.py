"""Queries on the listing and detail records produced by crawl runs."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.operators import completeness, history, merge, sketches
from aislewright.plans import summaries
from aislewright.session import configure_session
from aislewright.sources.inputs import open_pages, read_input
from aislewright.sources.scratch import scratch_path


def per_category_cap(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` listed products per run and category, flagging those already stored."""
    return merge.limit_per_category(
        _listings(spark, data_dir), read_input(spark, data_dir, "products"), limit
    )


def new_product_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated product links that are not yet stored and still need detail extraction."""
    return merge.new_links(
        _listings(spark, data_dir), read_input(spark, data_dir, "products")
    )


def link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple URL variants, each of which a run would fetch and store separately."""
    return merge.find_link_variants(
        _listings(spark, data_dir), read_input(spark, data_dir, "products")
    )


def listing_detail_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listing and detail records per run and product. 'N/A' never overwrites a known value."""
    runs = read_input(spark, data_dir, "crawl_runs")
    return merge.merge_records(
        _listings(spark, data_dir), _read_detail_records(spark, data_dir), runs
    )


def record_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extracted and missing fields of each detail record."""
    return completeness.audit_records(_read_detail_records(spark, data_dir))


def field_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate per run and flag sharp drops, which can indicate broken extraction."""
    return completeness.compute_fill_rates(_read_detail_records(spark, data_dir))


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added to or removed from each category between consecutive runs."""
    return history.detect_listing_changes(
        _listings(spark, data_dir), read_input(spark, data_dir, "crawl_runs")
    )


def stale_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored products missing from all current listings, with their last-seen time."""
    products, listings = (
        read_input(spark, data_dir, name) for name in ("products", "listing_records")
    )
    return history.find_stale_products(
        products, open_pages(configure_session(spark), data_dir, "category"), listings
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price periods, reconstructing the history that the store overwrites."""
    return history.build_price_periods(_read_detail_records(spark, data_dir))


def price_index_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run-over-run price index, per department and overall, using only products priced in both runs."""
    runs = read_input(spark, data_dir, "crawl_runs")
    return history.price_index(
        _read_detail_records(spark, data_dir), _listings(spark, data_dir), runs
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch of the listed links per run and department, and estimate distinct product counts from them."""
    return summaries.count_distinct_links(
        _listings(spark, data_dir), scratch_path(spark, "sketches")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per product type across all detail records."""
    return sketches.estimate_price_quantiles(_read_detail_records(spark, data_dir))


def approx_stored_url_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored URLs for the fetchers, and test every listed link against it."""
    bloom_filter_path = scratch_path(spark, "screen")
    summaries.save_url_bloom_filter(
        read_input(spark, data_dir, "products"), bloom_filter_path
    )
    return summaries.probe_links(_listings(spark, data_dir), bloom_filter_path)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_records")


def _read_detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "detail_records")
