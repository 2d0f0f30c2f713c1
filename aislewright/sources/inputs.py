"""Read the input tables, which are stored in a single folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewright.operators.fetches import Pages
from aislewright.sources.archive import PAGE_KINDS, PageArchive
from aislewright.sources.folders import Folder
from aislewright.sources.schemas import INPUT_SCHEMAS
from aislewright.sources.tables import Table

# Subfolders of the product store and page archive, which serve as fallbacks for missing inputs.
STORE_PLACE, ARCHIVE_PLACE = "store", "pages"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``data_dir`` contains the named Parquet table."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    If the table is missing, fall back to the product store or page archive in ``data_dir``, so that one job's output
    can be the next job's input.
    """
    if name == "products" and not has_input(spark, data_dir, name):
        if (store := Table(spark, f"{data_dir}/{STORE_PLACE}")).version:
            return store.read().to(StructType.fromDDL(INPUT_SCHEMAS[name]))
    if (kind := name.removesuffix("_pages")) in PAGE_KINDS and (
        archive := _find_archive(spark, data_dir, kind)
    ):
        return (
            archive.read()
            .filter(f"page_kind = '{kind}'")
            .to(StructType.fromDDL(INPUT_SCHEMAS[name]))
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def open_pages(spark: SparkSession, data_dir: str, kind: str) -> Pages:
    """Open the 'category' or 'product' pages for a job that selects fetches before reading their content."""
    if archive := _find_archive(spark, data_dir, kind):
        return archive.pages(kind)
    return read_input(spark, data_dir, f"{kind}_pages").selectExpr(
        "*", "_metadata.file_name AS shelf"
    )


def read_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetches from both page tables, tagged with ``page_kind``."""
    return union_page_kinds(
        read_input(spark, data_dir, "category_pages"),
        read_input(spark, data_dir, "product_pages"),
    )


def union_page_kinds(category_pages: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Union two page tables or streams, setting ``page_kind`` to 'category' or 'product'."""
    return category_pages.selectExpr("'category' AS page_kind", "*").unionByName(
        product_pages.selectExpr("'product' AS page_kind", "*")
    )


def _find_archive(spark: SparkSession, data_dir: str, kind: str) -> PageArchive | None:
    if has_input(spark, data_dir, f"{kind}_pages"):
        return None
    archive = PageArchive(spark, f"{data_dir}/{ARCHIVE_PLACE}")
    return archive if archive.exists else None
