"""Cache parsed category pages so that each fetch is parsed only once across runs.

Tiles load on scroll, so a traversal needs a category's entire fetch history. Re-parsing it would make each run
slower than the last. With the cache, a run parses only newly arrived fetches.
"""

from hashlib import sha256
from inspect import getsource

from pyspark.sql import DataFrame

from aislewright.functions import html, links, markup
from aislewright.operators import fetches, listings
from aislewright.operators.crawl import read_categories
from aislewright.operators.fetches import Pages, read_fetches, among, get_fetch_states
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.scratch import materialize_with_metric
from aislewright.sources.tables import Table

# A restarted fetcher may reuse an id, but not for the same URL and timestamp.
_FETCH_KEY = ["fetch_id", "url", "fetched_at"]
# The code that determines the parse output, including the shop's selectors.
_PARSER_SOURCES = (read_categories, listings, fetches, links, html, markup)


def parse_categories_cached(
    category_pages: Pages, cache_path: str, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Parse the fetches not yet cached under ``cache_path`` and return the ``read_categories`` rows for all fetches.

    Cached rows for pruned fetches are excluded. Each parser version and base URL has its own table, so changing the
    selectors causes all pages to be re-parsed.
    """
    fetch_keys = get_fetch_states(category_pages).select(_FETCH_KEY)
    cache = Table(
        fetch_keys.sparkSession, f"{cache_path}/{_parser_version(shop)}", key=_FETCH_KEY
    )
    stats_expr = "struct(count(*), nvl(min(fetch_id), 0))"
    uncached_keys, (n_uncached, min_fetch_id) = materialize_with_metric(
        cache.without_stored(fetch_keys), stats_expr
    )

    def filter_uncached(df: DataFrame) -> DataFrame:
        # Ids increase in arrival order, so the lower bound lets the scan skip files that were already processed.
        return among(
            df.filter(f"fetch_id >= {min_fetch_id}"),
            uncached_keys,
            n_uncached,
            "fetch_id",
        )

    if n_uncached or not cache.version:
        cache.insert_new(
            read_categories(read_fetches(category_pages, filter_uncached), shop)
        )
    return cache.read().join(fetch_keys, _FETCH_KEY, "left_semi")


def _parser_version(shop: Shop) -> str:
    return sha256(
        "\n".join([shop.base_url, *map(getsource, _PARSER_SOURCES)]).encode()
    ).hexdigest()[:16]
