"""Queries that set up the product store, load saved records into it and look up products."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import listed, sql
from aislewright.plans import store_loads, store_lookups
from aislewright.queries.workspace import create_product_store
from aislewright.sources.inputs import read_input
from aislewright.sources.schemas import STORE_COLUMNS
from aislewright.sources.scratch import scratch_path
from aislewright.sources.store import ProductStore, set_up_store


def store_setup_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy store to the current schema, insert the missing products, and return the full table."""
    path = scratch_path(spark, "store")
    ProductStore(spark, path).load(read_input(spark, data_dir, "legacy_products"))
    set_up_store(spark, path).load(read_input(spark, data_dir, "products"))
    return set_up_store(spark, path).read().selectExpr(*STORE_COLUMNS)


def save_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each saved record to the store schema, or flag it with a rejection reason."""
    validated = store_loads.validate_and_quarantine_saves(
        read_input(spark, data_dir, "product_saves"), scratch_path(spark, "quarantine")
    )
    return validated.drop("saved_at", "payload")


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all saves (last write wins) and return the store with the action applied to each row."""
    return _load_saves_into_store(spark, data_dir, "upsert")


def store_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first save of each new product and return the store with the action applied to each row."""
    return _load_saves_into_store(spark, data_dir, "insert_new")


def store_keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each run's links in the store, after applying all earlier runs' saves and before applying its own."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("crawl_runs", "listing_records", "product_saves")
    )
    return store_lookups.replay_lookups(
        *tables,
        create_product_store(spark, data_dir),
        scratch_path(spark, "quarantine"),
    )


def _load_saves_into_store(
    spark: SparkSession, data_dir: str, mode: store_loads.LoadMode
) -> DataFrame:
    path = create_product_store(spark, data_dir)
    store_loads.load_saves(
        read_input(spark, data_dir, "product_saves"),
        path,
        scratch_path(spark, "quarantine"),
        mode,
    )
    return sql(
        f"""
        SELECT {listed(STORE_COLUMNS)}, save_id,
            CASE WHEN save_id IS NULL THEN 'kept' WHEN old.url IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM @store LEFT JOIN (SELECT DISTINCT url FROM @products) old USING (url)
        """,
        store=ProductStore(spark, path).read(),
        products=read_input(spark, data_dir, "products"),
    )
