"""Traverse the shop in crawl order, reading category pages lazily.

A run with a budget stops early, at a point that is not known in advance. Departments, and the listings within them,
are therefore processed in batches (waves) that grow by a factor of four. This takes few iterations and keeps the total
work within a constant factor of what the run needs.
"""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewright.frames import add, aggregate_by, listed, union
from aislewright.functions.expressions import record
from aislewright.functions.html import read_parts
from aislewright.functions.links import is_product_link, strip_query_string
from aislewright.operators import crawl, listings
from aislewright.operators.fetches import (
    FETCH_PRIORITY_ORDER,
    HASH_JOIN_MAX_URLS,
    Pages,
    among,
    get_current_fetches,
    get_fetch_states,
    read_matching_fetches,
)
from aislewright.operators.keyed import lookup, with_running_aggregates
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.scratch import materialize_with_metric

# Batch growth factor and maximum listings per batch. The maximum is enough to saturate any cluster.
GROWTH, LARGEST_WAVE = 4, 1_000_000
# Low estimate of the number of products per listing page. It only affects how much is read at once.
PRODUCTS_PER_PAGE = 4
# Pagination is followed within a single row when a listing is expected to need at most this many pages.
MAX_SEQUENTIAL_PAGES = 256
# Next-page links to a different base URL are followed one at a time, for at most this many pages.
MAX_SINGLE_STEPS = 32

_URL_WITHOUT_QUERY = strip_query_string("url")


class OrderedTraversal:
    """Find the listings that ``crawl.traverse`` reaches, each under its first department, without a full site scan."""

    def __init__(
        self, category_pages: Pages, departments: DataFrame, shop: Shop = DEFAULT_SHOP
    ):
        self._pages = category_pages
        self._departments = departments.select("dept_id", "url")
        self._shop = shop
        self._fetched = get_fetch_states(category_pages).select("url")
        self._walked: list[DataFrame] = []

    def waves(self, batch_limit: int) -> Iterator[tuple[DataFrame, int]]:
        """Yield one or more batches of candidate listings (dept_id, url) in crawl order, each with its row count.

        The first batch has at most ``batch_limit`` rows, drawn from the estimated number of departments needed to
        fill it.
        """
        emitted_batches = []
        for roots, n_roots in self._department_waves(batch_limit):
            candidates = self._candidates(roots, n_roots)
            is_full = True
            while is_full:
                pending = (
                    candidates.join(union(emitted_batches), "url", "left_anti")
                    if emitted_batches
                    else candidates
                )
                batch, batch_size = materialize_with_metric(
                    pending.orderBy("dept_id", "url").limit(batch_limit), "count(*)"
                )
                if batch_size or not emitted_batches:
                    emitted_batches.append(batch)
                    yield batch, batch_size
                if is_full := batch_size == batch_limit:
                    batch_limit = min(GROWTH * batch_limit, LARGEST_WAVE)

    def leading_pages(
        self, batch: DataFrame, batch_size: int, max_products: int
    ) -> DataFrame:
        """Return at least the pages that contain the first ``max_products`` products of each listing in the batch.

        The columns are dept_id, category_url, products and ``before``, the number of products on earlier pages. Later
        pages usually differ from the first only in their query string, with shorter URLs coming first. The shortest
        URLs are therefore read first, then all pages with the same base URL if needed. Next-page links to a different
        base URL are followed iteratively, with a full site scan only if that would take too many iterations.
        """
        n_pages = 2 + max_products // PRODUCTS_PER_PAGE
        if (
            n_pages <= MAX_SEQUENTIAL_PAGES
            and batch_size * n_pages <= HASH_JOIN_MAX_URLS
        ):
            followed = self._follow_first_pages(
                batch, batch_size, max_products, n_pages
            )
            chains, (n_incomplete, n_base_url_changes) = materialize_with_metric(
                followed, "struct(count_if(is_open), count_if(leaves))"
            )
            pages = chains.selectExpr("dept_id", "url AS category_url", "inline(pages)")
            if not n_incomplete:
                return pages
            if n_base_url_changes and (
                extra_pages := self._step_onward(
                    chains.filter("is_open"), n_incomplete, max_products
                )
            ):
                return union([pages, *extra_pages])
        site = crawl.build_site_map(
            read_matching_fetches(
                self._pages, batch, batch_size, key=_URL_WITHOUT_QUERY
            ).drop("state"),
            self._shop,
        )
        other_base_links = site.pages.filter(
            f"{strip_query_string('next_url')} <> {_URL_WITHOUT_QUERY}"
        ).selectExpr("next_url AS url")
        if (
            not self._fetched.distinct()
            .join(other_base_links.distinct(), "url")
            .isEmpty()
        ):
            site = self._whole_site
        pages = crawl.get_listing_pages(
            site, batch.join(site.pages.select("url", "kind"), "url")
        )
        return with_running_aggregates(
            pages, ["category_url"], ["page_no"], sums={"before": "size(products)"}
        ).drop("page_no")

    def _department_waves(self, n_listings: int) -> Iterator[tuple[DataFrame, int]]:
        remaining = self._departments
        batch_size = 1 + remaining.count() * n_listings // (self._fetched.count() + 1)
        while (
            next_department := remaining.orderBy("dept_id").offset(batch_size).first()
        ):
            yield remaining.filter(f"dept_id < {next_department.dept_id}"), batch_size
            remaining = self._departments.filter(
                f"dept_id >= {next_department.dept_id}"
            )
            batch_size = batch_size * GROWTH
        yield remaining, batch_size

    def _candidates(self, frontier: DataFrame, count: int) -> DataFrame:
        """Return the listings reachable from the given departments, plus all URLs reached at the maximum depth.

        No links are followed at that depth, so checking whether those URLs are listings is deferred to their batch.
        """
        listings_by_depth = []
        for depth in range(crawl.MAX_DEPTH):
            level, count = materialize_with_metric(
                self._read_level(frontier, count, depth), "nvl(sum(size(links)), 0)"
            )
            self._walked.append(
                level.selectExpr(
                    "url AS walked_url", "dept_id AS walker", f"{depth} AS walked_depth"
                )
            )
            listings_by_depth.append(
                level.filter("is_listing").select("dept_id", "url")
            )
            frontier = level.selectExpr("dept_id", "explode(links) AS url")
            if not count:
                break
        return aggregate_by(
            union([*listings_by_depth, frontier]), ["url"], dept_id="min(dept_id)"
        )

    def _read_level(self, frontier: DataFrame, count: int, depth: int) -> DataFrame:
        """Return each fetched URL with its first department, ``is_listing`` and, for non-listings, category ``links``.

        URLs already visited by the same or an earlier department at the same or a shallower depth are skipped, since
        they cannot lead to new pages.
        """
        if self._walked:
            is_visited = F.expr(
                f"url = walked_url AND walker <= dept_id AND walked_depth <= {depth}"
            )
            frontier = frontier.distinct().join(
                union(self._walked), is_visited, "left_anti"
            )
        fetches = read_parts(
            read_matching_fetches(self._pages, frontier, count),
            listings.PRODUCT_SELECTORS | listings.TILE_SELECTORS,
        )
        fetches = listings.with_tile_links(
            listings.with_products(fetches, self._shop), self._shop
        )
        fetch_priority_expr = f"struct({listed(FETCH_PRIORITY_ORDER)}, size(products) > 0 AS has_products) AS fetch"
        combined = fetches.selectExpr(
            "url", fetch_priority_expr, "explode_outer(tile_links) AS link"
        ).unionByName(frontier, True)
        pages = aggregate_by(
            combined,
            ["url"],
            dept_id="min(dept_id)",
            is_listing="max(fetch).has_products",
            shown=f"collect_set(link) FILTER (WHERE NOT {is_product_link('link')})",
        ).filter("is_listing IS NOT NULL AND dept_id IS NOT NULL")
        return add(pages, links="IF(is_listing, array(), shown)").drop("shown")

    def _read_listing_pages(self, wanted: DataFrame, count: int) -> DataFrame:
        """Return ``products`` and ``next_url`` for each fetched URL in ``wanted``, which has at most ``count`` URLs."""
        fetches = read_parts(
            read_matching_fetches(self._pages, wanted, count),
            listings.PRODUCT_SELECTORS | listings.NEXT_PAGE_SELECTORS,
        )
        fetches = listings.with_next_page(
            listings.with_products(fetches, self._shop), self._shop
        )
        current_fetches = get_current_fetches(
            fetches.select(
                "url", "fetch_id", "fetched_at", "state", "products", "next_url"
            )
        )
        return current_fetches.select("url", "products", "next_url")

    def _first_pages(
        self, batch: DataFrame, batch_size: int, n_pages: int
    ) -> DataFrame:
        """Load up to ``n_pages`` pages per base URL (``address``) into ``read``, a map of URL to products and next URL."""
        urls = add(
            among(self._fetched, batch, batch_size, key=_URL_WITHOUT_QUERY).distinct(),
            address=_URL_WITHOUT_QUERY,
        )
        ranked_urls = add(
            urls, n="row_number() OVER (PARTITION BY address ORDER BY length(url), url)"
        )
        pages = self._read_listing_pages(
            ranked_urls.filter(f"n <= {n_pages}"), batch_size * n_pages
        )
        page_map_expr = (
            "map_from_entries(collect_list(struct(url, struct(products, next_url))))"
        )
        return aggregate_by(
            add(pages, address=_URL_WITHOUT_QUERY), ["address"], read=page_map_expr
        )

    def _follow_first_pages(
        self, batch: DataFrame, batch_size: int, max_products: int, n_pages: int
    ) -> DataFrame:
        """Return each listing with its required ``pages`` and its pagination state, ``walk``.

        ``is_open`` is true if pagination continues to an unread page, and ``leaves`` is true if that page has a
        different base URL.
        """
        chains = add(batch, address=_URL_WITHOUT_QUERY).join(
            self._first_pages(batch, batch_size, n_pages), "address"
        )
        should_continue = (
            f"walk.total < {max_products} AND NOT array_contains(walk.urls, walk.next)"
        )
        initial_state = record(
            next="url",
            total="0L",
            urls="slice(array(url), 1, 0)",
            befores="slice(array(0L), 1, 0)",
        )
        next_state = record(
            next="read[walk.next].next_url",
            total="walk.total + size(read[walk.next].products)",
            urls="array_append(walk.urls, walk.next)",
            befores="array_append(walk.befores, walk.total)",
        )
        merge_expr = f"IF({should_continue} AND map_contains_key(read, walk.next), {next_state}, walk)"
        chains = add(
            chains,
            walk=f"aggregate(sequence(1, {n_pages}), {initial_state}, (walk, n) -> {merge_expr})",
        )
        page_struct = record(products="read[page_url].products", before="earlier")
        return chains.filter(
            "(array_size(read[url].products) = 0) IS NOT TRUE"
        ).selectExpr(
            "dept_id",
            "url",
            f"zip_with(walk.urls, walk.befores, (page_url, earlier) -> {page_struct}) AS pages",
            "walk",
            f"{should_continue} AND {strip_query_string('walk.next')} <> address AS leaves",
            f"{should_continue} AND size(read) >= {n_pages} OR leaves AS is_open",
        )

    def _step_onward(
        self, chains: DataFrame, count: int, max_products: int
    ) -> list[DataFrame]:
        """Follow pagination for ``count`` incomplete listings, returning one DataFrame of pages per iteration.

        Return an empty list if more than ``MAX_SINGLE_STEPS`` iterations are needed.
        """
        listing_key = ["dept_id", "category_url"]
        extra_pages = []
        pending = chains.selectExpr(
            "dept_id",
            "url AS category_url",
            "walk.next url",
            "walk.total before",
            "walk.urls",
        )
        should_continue = f"before + size(products) < {max_products} AND next_url <> url AND NOT array_contains(urls, next_url)"
        while count and len(extra_pages) < MAX_SINGLE_STEPS:
            pages = lookup(
                pending,
                self._read_listing_pages(pending, count),
                ["url"],
                "category_url",
                "inner",
            )
            pages, count = materialize_with_metric(
                pages, f"count_if({should_continue})"
            )
            extra_pages.append(pages.select(*listing_key, "products", "before"))
            pending = pages.filter(should_continue).selectExpr(
                *listing_key,
                "array_append(urls, url) AS urls",
                "next_url AS url",
                "before + size(products) AS before",
            )
        return [] if count else extra_pages

    @cached_property
    def _whole_site(self) -> crawl.SiteMap:
        return crawl.build_site_map(self._pages, self._shop)
