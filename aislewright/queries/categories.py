"""Queries on category pages: products, links and site traversal."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.functions.expressions import quoted
from aislewright.functions.html import read_parts
from aislewright.operators import crawl, listings
from aislewright.plans import discovery
from aislewright.session import configure_session
from aislewright.shop import DEFAULT_SHOP
from aislewright.sources.inputs import open_pages, read_input
from aislewright.sources.scratch import scratch_path


def listing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products from the cards of every category fetch, falling back to bare product links if it has none."""
    pages = listings.with_products(
        read_parts(_pages(spark, data_dir), listings.PRODUCT_SELECTORS)
    )
    products = pages.selectExpr(
        "fetch_id",
        "inline_outer(products)",
        f"{quoted(DEFAULT_SHOP.supplier)} AS supplier",
    )
    return products.filter("pos IS NOT NULL")


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, link and SKU from each usable product card of every category fetch."""
    return (
        listing_products(spark, data_dir)
        .filter("found_by = 'card'")
        .drop("found_by", "supplier")
    )


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category link graph, distinguishing sub-category links, product links and self links."""
    return listings.build_link_graph(
        listings.with_tile_links(
            read_parts(_pages(spark, data_dir), listings.TILE_SELECTORS)
        )
    )


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page URL of every category fetch, or the reason its pagination ends."""
    pages = listings.with_next_page(
        read_parts(_pages(spark, data_dir), listings.NEXT_PAGE_SELECTORS)
    )
    return pages.selectExpr("fetch_id", "url", "next_status AS status", "next_url")


def pagination_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category's pages in order, with no page limit, and the reason each chain ends."""
    site = crawl.build_pagination_map(_pages(spark, data_dir))
    return crawl.with_end_reason(
        crawl.follow_pagination(site, crawl.get_first_pages(site)), site
    )


def paginated_listing_scrape(
    spark: SparkSession, data_dir: str, start_urls: DataFrame | None = None
) -> DataFrame:
    """Scrape products by following pagination from each ``url`` in ``start_urls``, by default every fetched category."""
    return discovery.scrape_listings(_pages(spark, data_dir), start_urls)


def category_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hubs, listings and missing pages reachable from each department within three levels."""
    site = crawl.build_site_map(_pages(spark, data_dir))
    return crawl.traverse(site, read_input(spark, data_dir, "departments")).drop(
        "state"
    )


def unusable_category_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category pages, first or later, that the crawl reaches but that were refused, empty or never fetched."""
    site = crawl.build_site_map(_pages(spark, data_dir))
    return crawl.find_unusable_pages(
        site, crawl.traverse(site, read_input(spark, data_dir, "departments"))
    )


def department_product_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product link reachable from the departments, and where it was first discovered."""
    return discovery.discover_products(
        _pages(spark, data_dir),
        read_input(spark, data_dir, "departments"),
        scratch_path(spark, "links"),
        scratch_path(spark, "unusable"),
    )


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product links that the last week's category fetches added, removed or moved to another listing."""
    pages = open_pages(configure_session(spark), data_dir, "category")
    departments = read_input(spark, data_dir, "departments")
    return discovery.find_recent_changes(
        pages, departments, scratch_path(spark, "readings")
    )


def department_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl coverage per department: how much is reachable, and how much of that is fetched and stored."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("departments", "product_pages", "products")
    )
    return crawl.coverage(crawl.build_site_map(_pages(spark, data_dir)), *tables)


def missed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched listings the crawl never reaches, with the cause: the depth limit, the stop rule or a missing link."""
    return crawl.find_missed_listings(
        crawl.build_site_map(_pages(spark, data_dir)),
        read_input(spark, data_dir, "departments"),
    )


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(configure_session(spark), data_dir, "category_pages")
