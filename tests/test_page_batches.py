"""Tests for the limit on how much HTML a Python worker holds in memory. All pages are synthetic."""

import json

import pyarrow as pa
import pytest

from aislewright.functions import html
from aislewright.queries import categories, product_pages, runs
from aislewright.session import PAGE_BATCH_BYTES, configure_session
from tests.helpers import timestamp_at, collect_sorted_tuples, write_inputs

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PARAGRAPH = "A paragraph that is long enough to count"
PAGE_NUMBERS = range(60)


def url(number):
    return f"https://shop.example/p/{number}"


def generate_large_pages():
    for number in PAGE_NUMBERS:
        jsonld = json.dumps({"@type": "Product", "sku": f"s{number}"})
        product_html = f"<p itemprop=description>{PARAGRAPH} {number}</p><script type=application/ld+json>{jsonld}</script>"
        yield number, url(number), timestamp_at(
            0
        ), f"<div>{'filler ' * 30_000}</div>{product_html}"


@pytest.fixture
def plain_session(spark, monkeypatch):
    """Return a session with the default Arrow batch size, where one task reads all pages and fails on oversized batches."""
    split_batch = html._lots

    def split_batch_with_size_check(html_batch):
        if html_batch.nbytes > 3 * 2**20:
            raise MemoryError(f"{html_batch.nbytes} bytes of pages at once")
        return split_batch(html_batch)

    monkeypatch.setattr(html, "_lots", split_batch_with_size_check)
    monkeypatch.setattr(html, "on_all_cores", lambda pages_df: pages_df.repartition(1))
    session = spark.newSession()
    session.conf.unset(BATCH_SETTING)
    return session


def test_batch_is_split_by_byte_size_into_zero_copy_chunks():
    oversized_html = "x" * (PAGE_BATCH_BYTES + 1)
    html_batch = pa.array(
        [
            oversized_html,
            oversized_html,
            None,
            oversized_html,
            *["<p>short"] * 1000,
            "",
            None,
        ]
    )
    chunks = list(html._lots(html_batch))
    assert [len(chunk) for chunk in chunks] == [1, 1, 2, 1002]
    assert pa.concat_arrays(chunks) == html_batch
    assert {chunk.buffers()[2].address for chunk in chunks} == {
        html_batch.buffers()[2].address
    }


def test_configure_session_preserves_smaller_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "64k")
    assert configure_session(session).conf.get(BATCH_SETTING) == "64k"


def test_paragraph_extraction_uses_small_batches(plain_session, tmp_path):
    result_df = product_pages.description_paragraph(
        plain_session, write_inputs(tmp_path, {"product_pages": generate_large_pages()})
    )
    assert collect_sorted_tuples(result_df) == [
        (number, 3, f"{PARAGRAPH} {number}") for number in PAGE_NUMBERS
    ]


def test_jsonld_extraction_uses_small_batches(plain_session, tmp_path):
    result_df = product_pages.jsonld_products(
        plain_session, write_inputs(tmp_path, {"product_pages": generate_large_pages()})
    )
    assert collect_sorted_tuples(result_df, "fetch_id", "sku") == [
        (number, f"s{number}") for number in PAGE_NUMBERS
    ]


def test_category_page_parsing_uses_small_batches(plain_session, tmp_path):
    pages = [
        (*fetch, f"{page}<a class=product-link href={url(fetch[0])}>Saw</a>")
        for *fetch, page in generate_large_pages()
    ]
    result_df = categories.listing_products(
        plain_session, write_inputs(tmp_path, {"category_pages": pages})
    )
    assert collect_sorted_tuples(result_df, "fetch_id", "link") == [
        (number, url(number)) for number in PAGE_NUMBERS
    ]


def test_listing_enrichment_uses_small_batches(plain_session, tmp_path):
    listings = [
        (
            number,
            1,
            1,
            "category",
            timestamp_at(0),
            url(number),
            "Listed",
            "listed",
            "Shop",
        )
        for number in PAGE_NUMBERS
    ]
    data_dir = write_inputs(
        tmp_path, {"product_pages": generate_large_pages(), "listing_records": listings}
    )
    result_df = runs.worker_batch_enrich(plain_session, data_dir)
    assert collect_sorted_tuples(result_df, "listing_id", "outcome", "sku") == [
        (number, "saved", f"s{number}") for number in PAGE_NUMBERS
    ]
