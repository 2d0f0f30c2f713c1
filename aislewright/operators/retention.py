"""Retention policy for archived fetches."""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by
from aislewright.functions.clock import MICROS_PER_DAY
from aislewright.functions.html import read_parts
from aislewright.operators import listings
from aislewright.operators.fetches import Pages, get_current_fetches, with_html
from aislewright.operators.keyed import lookup
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.scratch import materialize

_PAGE_KEY = ["page_kind", "url"]


def classify_retention(
    fetches: DataFrame,
    category_pages: Pages,
    retention_days: int,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Assign each fetch the first matching retention ``verdict``. ``fetches`` must have ``page_kind`` and ``state``.

    'current' is the current fetch of its URL. 'links' is the latest category fetch with a tile link missing from the
    current one. 'recent' is within ``retention_days`` of the latest fetch of its page kind. The rest are 'dropped', as
    no job needs them. HTML is read only for category pages that were fetched more than once.
    """
    fetches = fetches.select(*_PAGE_KEY, "fetch_id", "fetched_at", "state")
    current_df = get_current_fetches(fetches, _PAGE_KEY).selectExpr(
        *_PAGE_KEY, "fetch_id AS current_id", "attempts"
    )
    fetches = lookup(
        fetches, materialize(current_df), _PAGE_KEY, spread_by="fetch_id", how="inner"
    )
    fetches = materialize(add(fetches, is_current="fetch_id = current_id"))

    refetched_df = fetches.filter("page_kind = 'category' AND attempts > 1")
    tiles_df = listings.with_tile_links(
        read_parts(with_html(refetched_df, category_pages), listings.TILE_SELECTORS),
        shop,
    )
    links_df = aggregate_by(
        add(tiles_df, link="explode(tile_links)"),
        [*_PAGE_KEY, "link"],
        fetch_id="max_by(fetch_id, struct(fetched_at, fetch_id))",
        is_shown_now="bool_or(is_current)",
    )
    last_seen_df = add(
        links_df.filter("NOT is_shown_now").select("page_kind", "fetch_id").distinct(),
        has_links="true",
    )
    latest_df = aggregate_by(fetches, ["page_kind"], latest="max(fetched_at)").hint(
        "broadcast"
    )
    verdict_expr = f"""CASE WHEN is_current THEN 'current' WHEN has_links THEN 'links'
        WHEN unix_micros(latest) - unix_micros(fetched_at) <= {retention_days * MICROS_PER_DAY} THEN 'recent'
        ELSE 'dropped' END AS verdict"""
    joined_df = fetches.join(last_seen_df, ["page_kind", "fetch_id"], "left").join(
        latest_df, "page_kind"
    )
    return joined_df.selectExpr("page_kind", "fetch_id", "url", verdict_expr)
