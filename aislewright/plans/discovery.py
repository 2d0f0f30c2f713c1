"""Jobs that list products from category pages without reading any product pages."""

from pyspark.sql import DataFrame

from aislewright.functions.clock import MICROS_PER_DAY
from aislewright.functions.expressions import quoted
from aislewright.operators import crawl
from aislewright.operators.fetches import Pages
from aislewright.plans.category_readings import parse_categories_cached
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.scratch import materialize
from aislewright.sources.tables import Table


def discover_products(
    category_pages: DataFrame,
    departments: DataFrame,
    links_path: str,
    unusable_path: str,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Write and return every product link reachable from the departments, and record the unusable category pages."""
    spark = category_pages.sparkSession
    site = crawl.build_site_map(category_pages, shop)
    traversal = crawl.traverse(site, departments)
    Table(spark, unusable_path, key=["url"]).replace(
        crawl.find_unusable_pages(site, traversal)
    )
    return Table(spark, links_path, key=["link"]).replace(
        crawl.discover(crawl.get_listing_pages(site, traversal))
    )


def find_recent_changes(
    category_pages: Pages,
    departments: DataFrame,
    cache_path: str,
    days: int = 7,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Diff the links discovered with and without the category fetches of the last ``days`` days.

    Days are 24-hour periods counted back from the latest fetch. Both traversals use the parse cache at ``cache_path``.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    parsed_pages = parse_categories_cached(category_pages, cache_path, shop)
    (latest_micros,) = parsed_pages.selectExpr(
        "nvl(max(unix_micros(fetched_at)), 0)"
    ).first()

    def discover_links(pages: DataFrame) -> DataFrame:
        site = crawl.site_map_from_parsed(pages)
        return materialize(
            crawl.discover(
                crawl.get_listing_pages(site, crawl.traverse(site, departments))
            )
        )

    baseline_pages = parsed_pages.filter(
        f"fetched_at <= timestamp_micros({latest_micros - days * MICROS_PER_DAY})"
    )
    return crawl.diff_discovered_links(
        discover_links(baseline_pages), discover_links(parsed_pages)
    )


def scrape_listings(
    category_pages: DataFrame,
    start_urls: DataFrame | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return the products on each start URL and all its subsequent pages, without deduplication.

    ``start_urls`` has a ``url`` column and defaults to every fetched category. Unlike the main job, this one rejects
    a next button as a script link only if its href starts with 'javascript'.
    """
    site = crawl.build_site_map(category_pages, shop, script_anywhere=False)
    start_urls = (
        crawl.get_first_pages(site)
        if start_urls is None
        else start_urls.selectExpr("url").distinct()
    )
    chains = crawl.follow_pagination(site, start_urls)
    products = crawl.with_page_products(chains, site).selectExpr(
        "start_url", "page_no", "page_url", "inline(products)"
    )
    return products.selectExpr(
        "start_url",
        "page_no",
        "pos",
        "page_url",
        "name",
        "link",
        "sku",
        f"{quoted(shop.supplier)} AS supplier",
    )
