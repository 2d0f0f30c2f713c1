"""Extract products, category links and pagination from category pages.

Each extractor declares the selectors it requires, so several extractors can share a single parse of the HTML.
"""

from pyspark.sql import DataFrame

from aislewright.frames import add
from aislewright.functions.html import (
    ELEMENT_TEXT,
    attribute,
    every,
    fields,
    first,
    has_attribute,
    from_parent,
)
from aislewright.functions.links import (
    to_absolute_url,
    is_product_link,
    last_path_segment,
)
from aislewright.shop import DEFAULT_SHOP, Shop

_HREF = attribute("href")
_ANCHOR = fields(name=ELEMENT_TEXT, href=_HREF)

# The shop's selectors for product cards, direct product links, category tiles and the next-page button.
PRODUCT_SELECTORS = {
    "cards": every(
        "div[id*=product-card], div[class*=product-card], div[data-qaid=product-listing-item], "
        "li[class*=product-listing]",
        fields(
            id=attribute("id"),
            anchor=first(
                "a[data-qaid=product_description], h3 a, a[class*=product-title]",
                _ANCHOR,
            ),
        ),
    ),
    "direct_links": every(
        "a[data-qaid=product_description], a[class*=product-link]", _ANCHOR
    ),
}
TILE_SELECTORS = {
    "tile_hrefs": every(
        "div[data-qaid=image-grid-tile] a, a[class*=sub-cat], div[class*=category] a, div[class*=range-list] a, "
        "div[class*=sl-visual-nav] a, a[class*=dxKLYq]",
        _HREF,
    ),
    "heading_hrefs": every("a > h3", from_parent(_HREF)),
}
NEXT_PAGE_SELECTORS = {
    "next_button": first(
        "a[data-qaid=pagination-button-next]",
        fields(href=_HREF, hidden=has_attribute("hidden")),
    ),
}


def with_products(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Add ``products``, an array of (pos, found_by, name, link, sku) in page order. Requires ``PRODUCT_SELECTORS``.

    Direct links are used only on pages with no cards. Cards and links without a product URL are dropped, leaving gaps
    in ``pos``. The SKU is the card's unprefixed id if it has 1 to 10 characters, else the link's last path segment.
    """
    from_cards = """transform(cards, (card, i) -> named_struct('pos', i + 1, 'found_by', 'card',
        'name', card.anchor.name, 'href', card.anchor.href, 'code', replace(card.id, 'product-card-', '')))"""
    from_links = """transform(direct_links, (anchor, i) -> named_struct('pos', i + 1, 'found_by', 'direct',
        'name', IF(anchor.name = '', 'Product', anchor.name), 'href', anchor.href, 'code', ''))"""
    link = to_absolute_url("item.href", shop.base_url)
    return add(
        pages,
        products=f"""transform(
            filter(IF(size(cards) > 0, {from_cards}, {from_links}), item -> {is_product_link("item.href")}),
            item -> named_struct('pos', item.pos, 'found_by', item.found_by, 'name', item.name, 'link', {link},
                'sku', IF(length(item.code) BETWEEN 1 AND 10, item.code, {last_path_segment(link)})))""",
    )


def with_tile_links(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Add ``tile_links``, the tile URLs that look like category or product links. Requires ``TILE_SELECTORS``."""
    hrefs = "filter(array_union(tile_hrefs, heading_hrefs), href -> href <> '')"
    links = f"transform({hrefs}, href -> {to_absolute_url('href', shop.base_url)})"
    return add(
        pages,
        tile_links=f"filter({links}, link -> {is_product_link('link')} OR contains(link, 'cat'))",
    )


def with_next_page(
    pages: DataFrame, shop: Shop = DEFAULT_SHOP, script_anywhere: bool = True
) -> DataFrame:
    """Add ``next_url`` and ``next_status``, which is 'next' or the reason there is no next page.

    Requires ``NEXT_PAGE_SELECTORS``. A button is treated as a script if its href contains 'javascript', or starts
    with it when ``script_anywhere`` is false.
    """
    return add(
        pages,
        next_status=f"""CASE
            WHEN next_button IS NULL THEN 'no_button'
            WHEN next_button.hidden THEN 'hidden'
            WHEN next_button.href = '' THEN 'no_href'
            WHEN {"contains" if script_anywhere else "startswith"}(next_button.href, 'javascript') THEN 'script'
            ELSE 'next' END""",
        next_url=f"IF(next_status = 'next', {to_absolute_url('next_button.href', shop.base_url)}, NULL)",
    )


def build_link_graph(fetches: DataFrame) -> DataFrame:
    """Return the distinct (src, dst, kind) edges from ``tile_links``; ``kind`` is 'product', 'self' or 'category'.

    Tiles are lazy-loaded on scroll and a single fetch captures only some, so all fetches of a page are combined.
    """
    edges_df = fetches.selectExpr(
        "url AS src", "explode(array_distinct(tile_links)) AS dst"
    ).distinct()
    kind_expr = f"CASE WHEN {is_product_link('dst')} THEN 'product' WHEN dst = src THEN 'self' ELSE 'category' END"
    return add(edges_df, kind=kind_expr)
