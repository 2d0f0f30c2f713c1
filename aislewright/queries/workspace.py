"""Shared query helpers for reading inputs and creating scratch stores and archives."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.operators.fetches import Pages
from aislewright.session import configure_session
from aislewright.sources.archive import PageArchive
from aislewright.sources.inputs import open_pages, read_all_pages, read_input
from aislewright.sources.scratch import scratch_path
from aislewright.sources.store import set_up_store


def read_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session for extraction and read all product page fetches."""
    return read_input(configure_session(spark), data_dir, "product_pages")


def open_product_pages(spark: SparkSession, data_dir: str) -> Pages:
    """Configure the session and open the product pages for jobs that read only selected fetches."""
    return open_pages(configure_session(spark), data_dir, "product")


def create_product_store(spark: SparkSession, data_dir: str) -> str:
    """Create a store seeded from the ``products`` table and return its path."""
    path = scratch_path(spark, "store")
    set_up_store(spark, path).load(read_input(spark, data_dir, "products"))
    return path


def create_page_archive(spark: SparkSession, data_dir: str) -> str:
    """Create an archive seeded from both page tables and return its path."""
    path = scratch_path(spark, "archive")
    archive = PageArchive(spark, path)
    archive.set_up()
    archive.add(read_all_pages(spark, data_dir))
    return path
