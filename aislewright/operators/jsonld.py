"""Extract JSON-LD Product items from a page and overlay them on the values from its HTML markup."""

from pyspark.sql import DataFrame

from aislewright.frames import add, add_columns_without_inlining
from aislewright.functions.expressions import let, record
from aislewright.functions.html import ELEMENT_SOURCE, every
from aislewright.functions.json_text import is_variant_type, parse_value
from aislewright.functions.text import (
    parse_double,
    found,
    fill_not_found,
    trim_whitespace,
)
from aislewright.operators.product_markup import (
    OFFER_SELECTORS,
    SKU_SELECTORS,
    with_shown_offer,
    with_shown_sku,
)

JSONLD_SELECTORS = {
    "scripts": every("script[type=application/ld+json]", ELEMENT_SOURCE)
}
OVERLAY_SELECTORS = SKU_SELECTORS | OFFER_SELECTORS | JSONLD_SELECTORS


def with_jsonld_items(pages: DataFrame) -> DataFrame:
    """Add ``jsonld_items`` (Product items in page order) and ``has_broken_json``. Requires ``JSONLD_SELECTORS``.

    Each item is a struct of (script_no, item_no, sku, brand, description, null_description, images, price, fault).
    Only top-level objects and elements of top-level arrays are considered. ``fault`` names the field that failed to
    parse, 'image' or 'price'; when it is set, the price is null. An offer without a price defaults to 0.

    Duplicate keys are valid JSON, and the last value is used. Spark treats such a script as malformed unless the
    session has been set up with ``configure_session``, which every query and job does.
    """
    return add(
        pages,
        documents=f"transform(scripts, script -> {parse_value('script')})",
        has_broken_json="exists(documents, document -> document IS NULL)",
        jsonld_items=f"transform({_product_entries_expr('documents')}, entry -> {_item_expr()})",
    )


def with_overlay(pages: DataFrame) -> DataFrame:
    """Resolve ``sku``, ``brand``, ``price``, ``jsonld_description`` and ``jsonld_images``.

    Requires ``OVERLAY_SELECTORS``. Starting from the markup values, each item overwrites the fields it provides, so
    later items take precedence. After an item with a ``fault``, the remaining items in its script are skipped. A page
    is flagged as ``rejected`` if its final description is an explicit JSON null.
    """
    initial_state = record(
        sku="shown_sku",
        brand="shown_brand",
        price="shown_price",
        images="STRING(NULL)",
        description="STRING(NULL)",
        rejected="false",
        ended_script="0",
    )
    updated_state = record(
        **{
            field: f"coalesce(item.{field}, page.{field})"
            for field in ("sku", "brand", "price", "images")
        },
        description="IF(item.null_description, NULL, coalesce(item.description, page.description))",
        rejected="item.null_description OR (page.rejected AND item.description IS NULL)",
        ended_script="IF(item.fault IS NULL, 0, item.script_no)",
    )
    merge_lambda = (
        f"(page, item) -> IF(item.script_no = page.ended_script, page, {updated_state})"
    )
    extracted_df = with_jsonld_items(with_shown_offer(with_shown_sku(pages)))
    return add(
        add_columns_without_inlining(
            extracted_df,
            overlay=f"aggregate(jsonld_items, {initial_state}, {merge_lambda})",
        ),
        sku=found("overlay.sku"),
        brand=found("overlay.brand"),
        price="overlay.price",
        jsonld_description=found("overlay.description"),
        jsonld_images=found("overlay.images"),
        rejected="overlay.rejected",
    )


def _product_entries_expr(documents: str) -> str:
    """Build an expression for the Product objects in all documents, as (script_no, item_no, json) structs."""
    elements = "coalesce(try_cast(document AS ARRAY<VARIANT>), array(document))"
    entry = record(script_no="i + 1", item_no="j + 1", json="json")
    entries = f"flatten(transform({documents}, (document, i) -> transform({elements}, (json, j) -> {entry})))"
    type_expr = _json_text_expr('["@type"]')
    return f"filter({entries}, entry -> {type_expr} = 'Product')"


def _item_expr() -> str:
    """Build an expression that parses ``entry`` into an item struct."""
    brand_expr = f"IF({is_variant_type(_json_value_expr('.brand'), 'OBJECT')}, {fill_not_found(_json_text_expr('.brand.name'))}, {_json_text_expr('.brand')})"
    item_struct = record(
        script_no="entry.script_no",
        item_no="entry.item_no",
        sku=_json_text_expr(".sku"),
        brand=brand_expr,
        description=_json_text_expr(".description"),
        null_description=f"is_variant_null({_json_value_expr('.description')})",
        images="IF(images.is_faulty, NULL, images.text)",
        price="IF(images.is_faulty, NULL, offer.price)",
        fault="CASE WHEN images.is_faulty THEN 'image' WHEN offer.is_present AND offer.price IS NULL THEN 'price' END",
    )
    return let("images", _images_expr(), let("offer", _offer_expr(), item_struct))


def _images_expr() -> str:
    """Build a struct of the entry's image URLs as comma-separated ``text``; ``is_faulty`` flags non-string elements."""
    joined_urls = "array_join(try_cast(list AS ARRAY<STRING>), ', ')"
    images_struct = record(
        text=f"IF(list IS NULL AND {is_variant_type(_json_value_expr('.image'), 'STRING')}, {_json_text_expr('.image')}, {joined_urls})",
        is_faulty=f"exists(list, image -> NOT {is_variant_type('image', 'STRING')})",
    )
    return let(
        "list",
        f"try_cast({_json_value_expr('.image')} AS ARRAY<VARIANT>)",
        images_struct,
    )


def _offer_expr() -> str:
    """Build an (is_present, price) struct for the entry's only or first offer; ``price`` is null if unparseable."""
    parsed_price = parse_double(
        trim_whitespace("try_variant_get(json, '$.price', 'string')")
    )
    offer_struct = record(
        is_present="json IS NOT NULL",
        price=f"IF(variant_get(json, '$.price') IS NULL AND {is_variant_type('json', 'OBJECT')}, 0D, {parsed_price})",
    )
    return let(
        "json",
        f"IF({is_variant_type(_json_value_expr('.offers'), 'OBJECT')}, {_json_value_expr('.offers')}, {_json_value_expr('.offers[0]')})",
        offer_struct,
    )


def _json_value_expr(path: str) -> str:
    """Build an expression for the entry's value at a JSON path. A missing path gives SQL NULL, unlike a JSON null."""
    return f"variant_get(entry.json, '${path}')"


def _json_text_expr(path: str) -> str:
    """Build an expression for the entry's value at a JSON path as a string; NULL if missing or a JSON null."""
    return f"try_variant_get(entry.json, '${path}', 'string')"
