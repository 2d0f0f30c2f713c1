"""Queries that run a single detail extraction step over all product fetches, for debugging a field or selector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aislewright.functions.html import Extractor, read_parts
from aislewright.operators import descriptions, jsonld, product_markup
from aislewright.queries.workspace import read_product_pages


def product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name from each page's heading, truncated before brackets, falling back to its social share title."""
    pages = product_markup.with_name(
        _read_page_parts(spark, data_dir, product_markup.NAME_SELECTORS)
    )
    return pages.selectExpr("fetch_id", "name", "name_source")


def product_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SKU from each page's markup, falling back to its metadata or URL."""
    pages = product_markup.with_shown_sku(
        _read_page_parts(spark, data_dir, product_markup.SKU_SELECTORS)
    )
    return pages.selectExpr("fetch_id", "shown_sku AS sku", "sku_source")


def page_brand_price_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's brand (from its logo), displayed price and default order quantity."""
    pages = product_markup.with_shown_offer(
        _read_page_parts(spark, data_dir, product_markup.OFFER_SELECTORS)
    )
    return pages.selectExpr(
        "fetch_id",
        "shown_brand AS brand",
        "price_text",
        "shown_price AS price",
        "quantity",
    )


def image_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's full-size image URLs in order, excluding placeholders and duplicates."""
    pages = product_markup.with_gallery(
        _read_page_parts(spark, data_dir, product_markup.GALLERY_SELECTORS)
    )
    return pages.selectExpr("fetch_id", "gallery AS images")


def spec_row_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key-value rows from each page's specification tables and lists, in order."""
    pages = product_markup.with_spec_rows(
        _read_page_parts(spark, data_dir, product_markup.SPEC_SELECTORS)
    )
    spec_rows = pages.selectExpr(
        "fetch_id", "posexplode_outer(spec_rows) AS (index, spec)"
    ).filter("index IS NOT NULL")
    return spec_rows.selectExpr("fetch_id", "index + 1 AS pos", "spec.*")


def jsonld_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SKU, brand, description, images and price of every JSON-LD Product item."""
    pages = jsonld.with_jsonld_items(
        _read_page_parts(spark, data_dir, jsonld.JSONLD_SELECTORS)
    )
    return pages.selectExpr("fetch_id", "inline_outer(jsonld_items)").filter(
        "script_no IS NOT NULL"
    )


def jsonld_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's SKU, brand and price after applying per-field JSON-LD overrides to the markup values."""
    pages = jsonld.with_overlay(
        _read_page_parts(spark, data_dir, jsonld.OVERLAY_SELECTORS)
    )
    return pages.selectExpr(
        "fetch_id",
        "sku",
        "brand",
        "price",
        "jsonld_description AS description",
        "jsonld_images AS images",
        "rejected",
    )


def description_paragraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paragraph that supplements each page's JSON-LD description."""
    pages = jsonld.with_overlay(
        _read_page_parts(
            spark, data_dir, jsonld.OVERLAY_SELECTORS | descriptions.PARAGRAPH_SELECTORS
        )
    )
    return descriptions.with_paragraph(pages).selectExpr(
        "fetch_id", "selector_no", "paragraph"
    )


def description_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bullet points and full description of each page, excluding rejected pages."""
    selectors = (
        jsonld.OVERLAY_SELECTORS
        | descriptions.PARAGRAPH_SELECTORS
        | descriptions.BULLET_SELECTORS
    )
    pages = descriptions.with_description(
        jsonld.with_overlay(_read_page_parts(spark, data_dir, selectors))
    )
    return pages.filter("NOT rejected").selectExpr("fetch_id", "bullets", "description")


def _read_page_parts(
    spark: SparkSession, data_dir: str, selectors: Mapping[str, Extractor]
) -> DataFrame:
    return read_parts(read_product_pages(spark, data_dir), selectors)
