"""Jobs that extract product pages and write the result to the store."""

from pyspark.sql import DataFrame

from aislewright.frames import to_select_exprs, listed, sql
from aislewright.functions.stored import is_valid_price, to_store_price
from aislewright.operators.catalogue import to_store_rows, store_value_exprs
from aislewright.operators.details import (
    DETAIL_COLUMNS,
    extract_details,
    get_failed_extractions,
)
from aislewright.operators.fetches import Pages, read_current_pages, with_current_page
from aislewright.operators.merge import (
    classify_listing_outcomes,
    new_links,
    with_listing_fallback,
)
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.scratch import materialize
from aislewright.sources.store import ProductStore, set_up_store
from aislewright.sources.tables import Table

_MISSING_PRICE_CONDITION = "price IS NULL OR price = 0"


def extract_listed(pages: DataFrame, shop: Shop) -> DataFrame:
    """Extract detail records for listed products, falling back to the listing's name and SKU if the page has none."""
    return with_listing_fallback(extract_details(pages, shop))


def quarantine_failures(details: DataFrame, quarantine_path: str) -> None:
    """Quarantine failed extractions, once per URL and reason."""
    Table(details.sparkSession, quarantine_path, key=["url", "reason"]).insert_new(
        get_failed_extractions(details)
    )


def store_details(
    details: DataFrame, store: ProductStore, quarantine_path: str, read_version: int
) -> int:
    """Store the usable detail records, quarantine the rest, and return the number stored.

    The URLs must be absent from the store as of ``read_version``. Any inserted by another job since then are skipped.
    """
    quarantine_failures(details, quarantine_path)
    return store.append_products(
        to_store_rows(details.filter("failure IS NULL")), read_version
    )


def extract_all(
    product_pages: Pages,
    table_path: str,
    quarantine_path: str,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Write a detail record for every product URL from its current fetch, and return the table."""
    details = materialize(extract_details(read_current_pages(product_pages), shop))
    quarantine_failures(details, quarantine_path)
    table = Table(product_pages.sparkSession, table_path, key=["url"])
    return table.replace(
        details.filter("failure IS NULL").selectExpr("url", *DETAIL_COLUMNS)
    )


def enrich_listings(
    listing_records: DataFrame,
    product_pages: Pages,
    store_path: str,
    quarantine_path: str,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Extract and insert the listed products missing from the store, and return each listing record's outcome."""
    store = set_up_store(listing_records.sparkSession, store_path)
    read_version = store.version
    existing = store.covering(listing_records.selectExpr("link AS url"), [])
    pending_links = new_links(listing_records, existing).selectExpr(
        "link AS url", "listing_id", "name AS listed_name", "sku AS listed_sku"
    )
    pages = with_current_page(pending_links, product_pages)
    details = materialize(extract_listed(pages, shop))
    store_details(details, store, quarantine_path, read_version)
    return classify_listing_outcomes(listing_records, details)


def repair_failed(
    product_pages: Pages, store_path: str, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Re-extract the products stored without a price, which normal runs never retry, and return the repaired rows.

    A product is repaired if its page now has a price. Fields missing from the page keep their stored values, and a
    product priced by a concurrent job is left unchanged.
    """
    store = set_up_store(product_pages.sparkSession, store_path)
    unpriced_urls = store.read().filter(_MISSING_PRICE_CONDITION).select("url")
    details = materialize(
        extract_details(with_current_page(unpriced_urls, product_pages), shop)
    )
    read_version = store.version
    unpriced_products = store.covering(details).filter(_MISSING_PRICE_CONDITION)
    column_exprs = {column: f"old.{column}" for column in unpriced_products.columns}
    column_exprs |= {
        column: f"coalesce({expr}, old.{column})"
        for column, expr in store_value_exprs("new.").items()
    }
    repaired = sql(
        f"""
        SELECT {listed(to_select_exprs(**column_exprs))}
        FROM @failed old JOIN @details new ON new.url = old.url
        WHERE failure IS NULL AND {is_valid_price("new.price")} AND {to_store_price("new.price")} IS NOT NULL
        """,
        failed=unpriced_products,
        details=details,
    )
    store.upsert(repaired, read_at=read_version)
    return repaired
