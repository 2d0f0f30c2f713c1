"""Traverse the shop's fetched category pages from departments through hubs to listings, following pagination."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, sql, union
from aislewright.functions.html import read_parts
from aislewright.functions.links import is_first_page
from aislewright.operators import listings
from aislewright.operators.fetches import (
    Pages,
    read_fetches,
    get_current_fetches,
    with_state,
)
from aislewright.operators.graphs import follow_chains, compute_min_depths
from aislewright.operators.keyed import first_per_key, last_per_key, lookup
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.scratch import materialize

MAX_DEPTH = 3
DISCOVERY_ORDER = ("dept_id", "category_url", "page_no", "pos")


@dataclass(frozen=True)
class SiteMap:
    """Parsed category pages and their link graph, without the HTML.

    ``pages`` has one row per URL, taken from its current fetch: url, state, kind ('listing' if it has products,
    otherwise 'hub'), products and next_url. ``links`` holds the edges between categories: src, dst and src_kind.
    """

    pages: DataFrame
    links: DataFrame | None = None


def build_site_map(
    category_pages: Pages, shop: Shop = DEFAULT_SHOP, script_anywhere: bool = True
) -> SiteMap:
    """Build the site map, parsing each category fetch once so that traversals never need to reread the HTML."""
    return site_map_from_parsed(
        materialize(
            read_categories(read_fetches(category_pages), shop, script_anywhere)
        )
    )


def read_categories(
    fetches: DataFrame, shop: Shop = DEFAULT_SHOP, script_anywhere: bool = True
) -> DataFrame:
    """Parse products, next_url and tile_links from each category fetch. Requires the ``state`` column."""
    return (
        read_parts(
            fetches,
            listings.PRODUCT_SELECTORS
            | listings.TILE_SELECTORS
            | listings.NEXT_PAGE_SELECTORS,
        )
        .transform(listings.with_products, shop)
        .transform(listings.with_tile_links, shop)
        .transform(listings.with_next_page, shop, script_anywhere)
        .selectExpr(
            "url",
            "fetch_id",
            "fetched_at",
            "state",
            "products",
            "next_url",
            "tile_links",
        )
    )


def site_map_from_parsed(fetches: DataFrame) -> SiteMap:
    """Build a site map from materialized ``read_categories`` output."""
    current = add(
        get_current_fetches(fetches.drop("tile_links")),
        kind="IF(size(products) > 0, 'listing', 'hub')",
    )
    pages = materialize(
        current.selectExpr("url", "state", "kind", "products", "next_url")
    )
    links = listings.build_link_graph(fetches).filter("kind = 'category'").drop("kind")
    return SiteMap(
        pages,
        lookup(
            links,
            pages.selectExpr("url AS src", "kind AS src_kind"),
            ["src"],
            spread_by="dst",
        ),
    )


def build_pagination_map(
    category_pages: DataFrame, shop: Shop = DEFAULT_SHOP
) -> SiteMap:
    """Like ``build_site_map``, but for pagination only: omits products, kinds and links."""
    fetches = listings.with_next_page(
        read_parts(with_state(category_pages), listings.NEXT_PAGE_SELECTORS), shop
    )
    current = get_current_fetches(
        fetches.selectExpr("url", "fetch_id", "fetched_at", "state", "next_url")
    )
    return SiteMap(materialize(current.selectExpr("url", "state", "next_url")))


def traverse(
    site_map: SiteMap, departments: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the pages reachable from each department: dept_id, url, minimum depth, kind and state.

    The traversal goes at most ``max_depth`` links deep and does not follow links from listing pages. A URL that was
    never fetched has kind 'missing'.
    """
    edges = site_map.links.filter("src_kind = 'hub'")
    reached = compute_min_depths(
        departments.selectExpr("dept_id AS origin", "url AS node"),
        materialize(edges),
        max_depth,
    )
    return sql(
        """
        SELECT origin AS dept_id, node AS url, depth, coalesce(kind, 'missing') AS kind, state
        FROM @reached LEFT JOIN @pages page ON page.url = node
        """,
        reached=reached,
        pages=site_map.pages,
    )


def find_unusable_pages(site_map: SiteMap, traversal: DataFrame) -> DataFrame:
    """Return the reachable URLs with no usable page: url, reason, and the minimum dept_id and depth.

    Unusable pagination pages are included at their listing's depth, because they truncate the listing.
    """
    reached = aggregate_by(
        traversal.filter("kind = 'listing'"),
        ["url"],
        dept_id="min(dept_id)",
        depth="min(depth)",
    )
    last_pages = last_per_key(
        follow_pagination(site_map, reached.select("url")), ["start_url"], ["page_no"]
    )
    chain_ends = sql(
        """
        SELECT IF(is_dead_end, next_url, page_url) AS url, IF(is_dead_end, NULL, state) AS state, dept_id, depth
        FROM @endings JOIN @reached ON url = start_url
        """,
        endings=add(
            lookup(
                last_pages,
                _get_next_pages(site_map),
                ["page_url"],
                spread_by="start_url",
            ),
            is_dead_end="next_url IS NOT NULL AND is_fetched IS NULL",
        ),
        reached=reached,
    )
    candidates = add(
        union([traversal.select(chain_ends.columns), chain_ends]),
        reason="coalesce(state, 'never_fetched')",
    )
    return aggregate_by(
        candidates.filter("reason <> 'ok'"),
        ["url", "reason"],
        dept_id="min(dept_id)",
        depth="min(depth)",
    )


def get_first_pages(site_map: SiteMap) -> DataFrame:
    """Return the ``url`` of the first page of each fetched category."""
    return site_map.pages.filter(is_first_page("url")).selectExpr("url")


def follow_pagination(site_map: SiteMap, starts: DataFrame) -> DataFrame:
    """Follow next-page links from each distinct ``url`` in ``starts``: start_url, page_no (1-based) and page_url."""
    successors = (
        _get_next_pages(site_map)
        .filter("is_fetched")
        .selectExpr("page_url AS src", "next_url AS dst")
    )
    chains = follow_chains(starts.selectExpr("url AS node"), successors)
    return chains.selectExpr(
        "origin AS start_url", "CAST(steps + 1 AS INT) AS page_no", "node AS page_url"
    )


def with_end_reason(chains: DataFrame, site_map: SiteMap) -> DataFrame:
    """Add ``end_reason`` to the last page of each pagination chain: 'last_page', 'not_fetched' or 'loop'."""
    reason = "CASE WHEN next_url IS NULL THEN 'last_page' WHEN is_fetched THEN 'loop' ELSE 'not_fetched' END"
    last_pages = last_per_key(chains, ["start_url"], ["page_no"])
    chain_ends = lookup(
        last_pages, _get_next_pages(site_map), ["page_url"], spread_by="start_url"
    )
    join_keys = ["start_url", "page_no"]
    return chains.join(
        chain_ends.selectExpr(*join_keys, f"{reason} AS end_reason"), join_keys, "left"
    )


def with_page_products(chains: DataFrame, site_map: SiteMap) -> DataFrame:
    """Add the ``products`` array of each ``page_url``. Many chains may share one page."""
    products = site_map.pages.selectExpr("url AS page_url", "products")
    return lookup(
        chains, products, ["page_url"], spread_by="start_url", how="inner", costly=True
    )


def get_listing_pages(site_map: SiteMap, traversal: DataFrame) -> DataFrame:
    """Return all pages of each reachable listing: dept_id, category_url, page_no and products.

    A listing reachable from several departments appears once, under the lowest dept_id.
    """
    return _paginate_listings(
        site_map,
        aggregate_by(
            traversal.filter("kind = 'listing'"), ["url"], dept_id="min(dept_id)"
        ),
    )


def discover(pages: DataFrame) -> DataFrame:
    """Deduplicate product links from ``get_listing_pages``, keeping each link's first occurrence and total count."""
    occurrences = pages.selectExpr(
        "dept_id", "category_url", "page_no", "inline(products)"
    )
    occurrences = occurrences.selectExpr("link", *DISCOVERY_ORDER, "name", "sku")
    return first_per_key(occurrences, ["link"], DISCOVERY_ORDER, sightings="count(*)")


def coverage(
    site_map: SiteMap,
    departments: DataFrame,
    product_pages: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count each department's reachable pages and product links, and how many of the links are fetched and stored."""
    traversal = traverse(site_map, departments)
    return sql(
        """
        WITH links AS (SELECT DISTINCT dept_id, explode(products.link) AS link FROM @pages),
        known AS (
            SELECT url AS link, bool_or(is_page) AS fetched, bool_or(NOT is_page) AS stored
            FROM (SELECT url, true AS is_page FROM @product_pages UNION ALL SELECT url, false FROM @products)
            GROUP BY url),
        facts AS (
            SELECT dept_id, 'link' AS kind, fetched, stored FROM links LEFT JOIN known USING (link)
            UNION ALL
            SELECT dept_id, kind, NULL, NULL FROM @traversal),
        counts AS (
            SELECT dept_id, count_if(kind = 'hub') AS hubs, count_if(kind = 'listing') AS listings,
                count_if(kind = 'missing') AS missing_pages, count_if(kind = 'link') AS links,
                count_if(fetched) AS fetched_links, count_if(stored) AS stored_links
            FROM facts GROUP BY dept_id)
        SELECT * FROM (SELECT dept_id, name FROM @departments) JOIN counts USING (dept_id)
        """,
        pages=_paginate_listings(site_map, traversal.filter("kind = 'listing'")),
        traversal=traversal,
        product_pages=product_pages,
        products=products,
        departments=departments,
    )


def find_missed_listings(
    site_map: SiteMap, departments: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the fetched listings that ``traverse`` does not reach, with the reason and their depth.

    The reason is 'too_deep' if only the depth limit excludes the listing, 'below_listing' if every path to it passes
    through another listing, and 'unlinked' if there is no path. A single search covers all cases, because each node
    carries a flag for whether its path has passed through a listing.
    """
    edges = sql(
        """
        SELECT struct(src AS url, below) AS src, struct(dst AS url, below OR src_kind = 'listing' AS below) AS dst
        FROM @links LATERAL VIEW explode(array(false, true)) AS below
        """,
        links=site_map.links,
    )
    seeds = departments.selectExpr("0 AS origin", "struct(url, false AS below) AS node")
    return sql(
        f"""
        WITH paths AS (
            SELECT node.url, min(struct(node.below, depth)) AS best FROM @reached GROUP BY node.url)
        SELECT url,
            CASE WHEN best IS NULL THEN 'unlinked' WHEN best.below THEN 'below_listing' ELSE 'too_deep' END AS reason,
            best.depth
        FROM @pages LEFT JOIN paths USING (url)
        WHERE kind = 'listing' AND {is_first_page("url")} AND (best IS NULL OR best.below OR best.depth > {max_depth})
        """,
        reached=compute_min_depths(seeds, materialize(edges)),
        pages=site_map.pages,
    )


def diff_discovered_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``discover`` results. A link's ``change`` is 'new', 'gone', or 'moved' if its listing changed."""
    return sql(
        """
        SELECT link, CASE WHEN old.link IS NULL THEN 'new' WHEN new.link IS NULL THEN 'gone' ELSE 'moved' END AS change,
            old.category_url AS old_category_url, new.category_url AS new_category_url, nvl(new.name, old.name) AS name
        FROM @before old FULL JOIN @after new USING (link)
        WHERE old.category_url IS DISTINCT FROM new.category_url
        """,
        before=before,
        after=after,
    )


def _get_next_pages(site_map: SiteMap) -> DataFrame:
    """Return each ``page_url`` with its ``state``, ``next_url`` and an ``is_fetched`` flag for the next page."""
    fetched = site_map.pages.selectExpr("url AS next_url", "true AS is_fetched")
    pages = site_map.pages.selectExpr("url AS page_url", "state", "next_url")
    return lookup(pages, fetched, ["next_url"], spread_by="page_url")


def _paginate_listings(site_map: SiteMap, dept_listings: DataFrame) -> DataFrame:
    """Expand each (dept_id, url) in ``dept_listings`` to one row per listing page."""
    chains = follow_pagination(site_map, dept_listings.selectExpr("url").distinct())
    dept_pages = lookup(
        chains,
        dept_listings.selectExpr("url AS start_url", "dept_id"),
        ["start_url"],
        spread_by="page_no",
    )
    return with_page_products(dept_pages, site_map).selectExpr(
        "dept_id", "start_url AS category_url", "page_no", "products"
    )
