"""Queries for end-to-end catalogue runs and their extraction jobs."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import sql
from aislewright.operators.budget import assign_storage_sequence
from aislewright.plans import enrichment
from aislewright.plans.catalogue_run import run_catalogue, summarize_run_progress
from aislewright.queries.workspace import (
    create_page_archive,
    open_product_pages,
    create_product_store,
)
from aislewright.sources.inputs import read_input
from aislewright.sources.scratch import scratch_path
from aislewright.sources.store import ProductStore


def full_catalogue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse all departments, insert the products missing from the store, and return them."""
    return run_catalogue(spark, data_dir, **_make_scratch_paths(spark)).drop("place")


def archived_catalogue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and run the catalogue job on the archive, selecting fetches without reading any HTML."""
    archive_path = create_page_archive(spark, data_dir)
    return run_catalogue(
        spark, data_dir, **_make_scratch_paths(spark), archive_path=archive_path
    ).drop("place")


def capped_catalogue_run(
    spark: SparkSession, data_dir: str, max_products: int | None = 50
) -> DataFrame:
    """Store up to ``max_products`` products (no limit if None or 0) and return them in insertion order."""
    products = run_catalogue(
        spark, data_dir, **_make_scratch_paths(spark), max_products=max_products
    )
    sequenced = assign_storage_sequence(products, max_products)
    return sequenced.selectExpr(
        "url", "seq", "dept_id", "category_url", "name", "sku", "price"
    )


def resume_catalogue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the catalogue job after its first product, resume it, and return the final store with new rows flagged."""
    paths = _run_with_stop_and_resume(spark, data_dir)
    return sql(
        """
        SELECT url, store.name, store.sku, store.brand, store.price, old.url IS NULL AS is_new
        FROM @store store LEFT JOIN (SELECT DISTINCT url FROM @products) old USING (url)
        """,
        store=ProductStore(spark, paths["store_path"]).read(),
        products=read_input(spark, data_dir, "products"),
    )


def catalogue_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the catalogue job between storing and publishing, resume it, and report progress per listing."""
    paths = _run_with_stop_and_resume(spark, data_dir)
    return summarize_run_progress(
        spark, paths["worklist_path"], paths["store_path"], paths["snapshot_path"]
    )


def product_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a full detail record from the current page of each product URL."""
    pages = open_product_pages(spark, data_dir)
    return enrichment.extract_all(
        pages, scratch_path(spark, "details"), scratch_path(spark, "quarantine")
    )


def worker_batch_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued listing records, store their new products, and return each record's outcome."""
    return enrichment.enrich_listings(
        read_input(spark, data_dir, "listing_records"),
        open_product_pages(spark, data_dir),
        create_product_store(spark, data_dir),
        scratch_path(spark, "quarantine"),
    )


def failed_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored products that have no price using their current pages, and return the updated values."""
    repaired = enrichment.repair_failed(
        open_product_pages(spark, data_dir), create_product_store(spark, data_dir)
    )
    return repaired.selectExpr(
        "url",
        "price",
        "name",
        "sku",
        "brand",
        "all_images",
        "description",
        "product_type",
        "material",
    )


def _run_with_stop_and_resume(spark: SparkSession, data_dir: str) -> dict[str, str]:
    paths = _make_scratch_paths(spark)
    for stop_after in (1, None):
        run_catalogue(spark, data_dir, **paths, instalments=2, stop_after=stop_after)
    return paths


def _make_scratch_paths(spark: SparkSession) -> dict[str, str]:
    return {
        f"{name}_path": scratch_path(spark, name)
        for name in ("store", "snapshot", "quarantine", "worklist")
    }
