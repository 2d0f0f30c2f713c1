"""Extract the displayed fields of a product page: name, SKU, brand, price, order quantity, images and specifications.

Each extractor declares the selectors it requires, so several extractors can share a single parse of the HTML. An
extractor falls back to its next source only if an element is missing; an empty element yields an empty string.
"""

from pyspark.sql import DataFrame

from aislewright.frames import add
from aislewright.functions.expressions import quoted
from aislewright.functions.html import ELEMENT_TEXT, attribute, every, fields, first
from aislewright.functions.links import is_placeholder_image, last_path_segment
from aislewright.functions.text import trim_whitespace
from aislewright.functions.units import digits, number

# The shop's selectors for each field of a product page.
NAME_SELECTORS = {
    "heading": first(
        "h1[itemprop=name], h1[class*=product-name], h1[data-qaid=pdp-product-name]"
    ),
    "sharing_title": first("meta[property=og:title]", attribute("content")),
}
SKU_SELECTORS = {
    "code_spans": every(
        "span[data-qaid=pdp-product-id], h1 span",
        fields(role=attribute("data-qaid"), text=ELEMENT_TEXT),
    ),
    "meta_sku": first("meta[itemprop=sku]", attribute("content")),
}
OFFER_SELECTORS = {
    "logo_alt": first(
        "img[data-qaid=pdp-brand-logo], img[class*=brand-logo]", attribute("alt")
    ),
    "price_text": first("span[itemprop=price], div[data-qaid=pdp-price] span"),
    "quantity": first(
        "input[id=qty], input[data-qaid=pdp-product-quantity]", attribute("value")
    ),
}
GALLERY_SELECTORS = {
    "pictures": every(
        "div[data-qaid=product-images_thumbnails] img, div[class*=product-image] img, div[class=image-gallery] img",
        fields(src=attribute("src"), lazy_src=attribute("data-src")),
    ),
}
SPEC_SELECTORS = {
    "table_rows": every(
        "table tr, div[class*=specification] div[class*=row], dl[class*=specification] div",
        fields(cells=every("td"), terms=every("dt, dd")),
    ),
}

# URL substrings that identify a downscaled image, in the order they are removed.
IMAGE_SIZE_MARKERS = ("_small", "_medium", "_thumbnail")


def with_name(pages: DataFrame) -> DataFrame:
    """Add ``name`` and ``name_source``: the 'heading' truncated before any parentheses, else the og:title 'meta' tag."""
    truncated_heading = "rtrim(substring_index(heading, '(', 1))"
    return add(
        pages,
        name=f"IF(contains(heading, '(') AND contains(heading, ')'), {truncated_heading}, coalesce(heading, sharing_title))",
        name_source="CASE WHEN heading IS NOT NULL THEN 'heading' WHEN sharing_title IS NOT NULL THEN 'meta' END",
    )


def with_shown_sku(pages: DataFrame) -> DataFrame:
    """Add ``shown_sku`` and ``sku_source``: the SKU 'span', else the 'meta' tag, else the last 'url' path segment."""
    return add(
        pages,
        code_span="get(filter(code_spans, span -> span.role = 'pdp-product-id' OR contains(span.text, '(')), 0).text",
        shown_sku=f"coalesce(trim(translate(code_span, '()', '')), meta_sku, {last_path_segment('url')})",
        sku_source="CASE WHEN code_span IS NOT NULL THEN 'span' WHEN meta_sku IS NOT NULL THEN 'meta' ELSE 'url' END",
    )


def with_shown_offer(pages: DataFrame) -> DataFrame:
    """Add ``shown_brand`` from the logo's alt text, and ``shown_price``, which is 0 unless it parses as one number."""
    return add(
        pages,
        shown_brand=trim_whitespace("logo_alt"),
        price_digits=digits("price_text"),
        shown_price=f"coalesce({number('price_digits')}, 0D)",
    )


def with_gallery(pages: DataFrame) -> DataFrame:
    """Add ``gallery``: the deduplicated full-size image URLs in page order, excluding placeholders."""
    url_expr = "trim(TRAILING ',' FROM substring_index(IF(img.src = '', img.lazy_src, img.src), '?', 1))"
    for marker in IMAGE_SIZE_MARKERS:
        url_expr = f"replace({url_expr}, {quoted(marker)}, '')"
    is_valid = f"address <> '' AND NOT {is_placeholder_image('address')}"
    return add(
        pages,
        gallery=f"array_distinct(filter(transform(pictures, img -> {url_expr}), address -> {is_valid}))",
    )


def with_spec_rows(pages: DataFrame) -> DataFrame:
    """Add ``spec_rows``: (spec_key, spec_value) for each table or list row that has a value, in page order."""
    return add(
        pages,
        spec_rows="""transform(
            filter(transform(table_rows, line -> IF(size(line.cells) > 0, line.cells, line.terms)),
                texts -> get(texts, 1) NOT IN ('', '-')),
            texts -> named_struct('spec_key', lower(texts[0]), 'spec_value', texts[1]))""",
    )
