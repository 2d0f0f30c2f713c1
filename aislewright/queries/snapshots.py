"""Queries that export and import CSV snapshots and reconcile them with the store."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.operators import saves, snapshots
from aislewright.plans import store_loads
from aislewright.plans.snapshot_export import export_products, export_records
from aislewright.queries.workspace import create_product_store
from aislewright.sources.csv_files import read_csv_files
from aislewright.sources.inputs import read_input
from aislewright.sources.scratch import materialize, scratch_path
from aislewright.sources.store import ProductStore


def snapshot_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's records as a CSV snapshot, and return them as read back from the files."""
    files = export_records(
        _load_save_records(spark, data_dir), scratch_path(spark, "snapshots")
    ).files()
    return snapshots.parse_exported_files(
        files,
        link="Link",
        name="Name",
        price="Price_Inc_VAT",
        all_images="All_Images",
        description="description",
    )


def store_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full store to CSV and return the products re-imported from those files."""
    products = ProductStore(spark, create_product_store(spark, data_dir)).read()
    folders = (
        export_products(products, scratch_path(spark, "export"), run_id=0)
        .folders()
        .get(0, [])
    )
    return snapshots.align_records(read_csv_files(spark, folders)).select(
        *snapshots.RECORD_COLUMNS
    )


def incremental_snapshot_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's final snapshot and return the run's incremental save points."""
    records = _load_save_records(spark, data_dir)
    export_records(records, scratch_path(spark, "snapshots"))
    return saves.compute_snapshot_points(records)


def snapshot_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid records from all CSV snapshots, aligning the legacy and current layouts to one schema."""
    files = read_input(spark, data_dir, "snapshot_files")
    return store_loads.import_snapshots(
        files, scratch_path(spark, "records"), scratch_path(spark, "quarantine")
    )


def snapshot_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store with products found only in snapshots, and return them with measures in SI units."""
    backfilled = store_loads.backfill_store(
        read_input(spark, data_dir, "snapshot_files"),
        create_product_store(spark, data_dir),
        scratch_path(spark, "quarantine"),
    )
    measure_columns = (
        "length_m",
        "width_m",
        "thickness_m",
        "coverage_m2",
        "volume_m3",
        "volume_source",
    )
    return backfilled.selectExpr(
        "url", "file_id", "name", "sku", "brand", "price", *measure_columns
    )


def snapshot_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshots with the store to find missing saves and mismatched values."""
    records = snapshots.align_records(read_input(spark, data_dir, "snapshot_files"))
    return snapshots.reconcile(records, read_input(spark, data_dir, "products"))


def _load_save_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(saves.save_records(read_input(spark, data_dir, "product_saves")))
