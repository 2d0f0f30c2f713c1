"""A long-running extraction must not duplicate or overwrite another job's concurrent writes. All products are synthetic."""

from decimal import Decimal

import pytest

from aislewright.plans import enrichment
from aislewright.shop import DEFAULT_SHOP
from aislewright.sources.store import ProductStore, set_up_store
from aislewright.sources.tables import Table
from aislewright.streaming import store_feeds
from tests.helpers import timestamp_at, make_df, collect_sorted_tuples

PAGES = [
    (n, url, timestamp_at(0), "<span itemprop=price>£9</span>")
    for n, url in enumerate(["contested", "free"])
]
EXPECTED = [("contested", 5), ("free", 9)]


@pytest.fixture
def store_path(spark, paths, monkeypatch):
    """Return the path of a store where a simulated concurrent job upserts the "contested" product before each extraction."""
    (path,), extract_details = paths("store"), enrichment.extract_details
    store = set_up_store(spark, path)

    def upsert_then_extract(*args):
        store.upsert(
            make_df(
                spark, "products", [{"id": 1, "url": "contested", "price": Decimal(5)}]
            )
        )
        return extract_details(*args)

    for module in (enrichment, store_feeds):
        monkeypatch.setattr(module, "extract_details", upsert_then_extract)
    return path


def prices(spark, store_path):
    return collect_sorted_tuples(ProductStore(spark, store_path).read(), "url", "price")


def test_enrichment_skips_concurrently_inserted_urls(spark, paths, store_path):
    listings = [
        {"listing_id": n, "link": url, "seen_at": timestamp_at(0)}
        for n, url, *_ in PAGES
    ]
    listings_df = make_df(spark, "listing_records", listings)
    enrichment.enrich_listings(
        listings_df,
        make_df(spark, "product_pages", PAGES),
        store_path,
        *paths("quarantine")
    )
    assert (
        prices(spark, store_path) == EXPECTED
        and ProductStore(spark, store_path).rows_written == 2
    )


def test_page_stream_skips_concurrently_inserted_urls(spark, paths, store_path):
    details_path, quarantine_path = paths("details", "quarantine")
    Table(spark, details_path, key=["url"]).ensure_columns(store_feeds._INGESTED_SCHEMA)
    pages_df = make_df(spark, "product_pages", PAGES)
    store_feeds.ingest_page_batch(
        pages_df, store_path, details_path, quarantine_path, DEFAULT_SHOP
    )
    assert (
        prices(spark, store_path) == EXPECTED
        and ProductStore(spark, store_path).rows_written == 2
    )


def test_repair_does_not_overwrite_concurrent_upsert(spark, store_path):
    ProductStore(spark, store_path).load(
        make_df(spark, "products", [{"id": n, "url": url} for n, url, *_ in PAGES])
    )
    repaired_df = enrichment.repair_failed(
        make_df(spark, "product_pages", PAGES), store_path
    )
    assert prices(spark, store_path) == EXPECTED and collect_sorted_tuples(
        repaired_df, "url"
    ) == [("free",)]
