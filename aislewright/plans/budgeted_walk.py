"""Plan a run with a product budget, traversing the shop only until the budget is exhausted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewright.frames import aggregate_by, union
from aislewright.functions.html import read_parts
from aislewright.operators import jsonld
from aislewright.operators.budget import (
    explode_listing_positions,
    get_visited_links,
    select_within_budget,
)
from aislewright.operators.fetches import (
    STORAGE_ORDER,
    Pages,
    read_candidate_fetches,
    get_current_fetches,
)
from aislewright.operators.keyed import first_per_key, lookup
from aislewright.operators.waves import (
    LARGEST_WAVE,
    PRODUCTS_PER_PAGE,
    OrderedTraversal,
)
from aislewright.sources.scratch import materialize, materialize_with_metric
from aislewright.sources.store import ProductStore
from aislewright.sources.worklist import LISTING_KEY

# Base number of listings in the first batch. One more is added per ``PRODUCTS_PER_PAGE`` products in the budget.
INITIAL_LISTING_COUNT = 32


def traverse_within_budget(
    traversal: OrderedTraversal, product_pages: Pages, store: ProductStore, budget: int
) -> tuple[DataFrame, DataFrame]:
    """Return the traversed listings with their ``n_found`` counts, and the visited links that are not yet stored.

    The links include up to ``budget`` that the run will store, plus those that will fail, each with its current fetch.
    """
    position_batches = []
    visited_batches = []
    remaining_budget = budget
    for batch, batch_size in traversal.waves(
        min(INITIAL_LISTING_COUNT + budget // PRODUCTS_PER_PAGE, LARGEST_WAVE)
    ):
        position_batches.append(
            explode_listing_positions(
                traversal.leading_pages(batch, batch_size, remaining_budget)
            ).filter(f"place <= {remaining_budget}")
        )
        urls = position_batches[-1].select("url").distinct()
        urls = (
            urls.join(union(visited_batches), "url", "left_anti")
            if visited_batches
            else urls
        )
        fetches = _with_storable_flag(store.without_stored(urls), product_pages)
        candidates = materialize(
            lookup(
                position_batches[-1],
                fetches,
                ["url"],
                spread_by="category_url",
                how="inner",
            )
        )
        selected, n_selected = materialize_with_metric(
            select_within_budget(candidates.filter("is_storable"), remaining_budget),
            "count(*)",
        )
        links = get_visited_links(
            candidates.drop("is_storable"), selected, remaining_budget
        )
        remaining_budget -= n_selected
        visited_batches.append(materialize(links) if remaining_budget else links)
        if not remaining_budget:
            break
    first_occurrences = first_per_key(
        union(position_batches), ["url"], [*LISTING_KEY, "place"]
    ).selectExpr(*LISTING_KEY, "1L AS n")
    return aggregate_by(
        first_occurrences.union(union(position_batches).selectExpr(*LISTING_KEY, "0L")),
        LISTING_KEY,
        n_found="sum(n)",
    ), union(visited_batches)


def _with_storable_flag(wanted: DataFrame, product_pages: Pages) -> DataFrame:
    """Join each ``url`` to its current fetch and add ``is_storable``, ahead of product extraction.

    Missing and empty pages are identified by their state. Only pages containing a JSON null can be rejected, so
    JSON-LD is parsed only for those.
    """
    wanted, count = materialize_with_metric(wanted, "count(*)")
    fetches = read_candidate_fetches(product_pages, wanted, count)
    fetches_to_validate = fetches.withColumn(
        "html", F.expr(r"IF(html RLIKE ':\\s*null', html, NULL)")
    )
    validated_fetches = jsonld.with_overlay(
        read_parts(fetches_to_validate, jsonld.OVERLAY_SELECTORS)
    )
    current_fetches = get_current_fetches(
        validated_fetches.select(
            "url", *STORAGE_ORDER, "fetched_at", "state", "rejected"
        )
    )
    is_storable = "(state <> 'no_content' AND NOT rejected) IS TRUE AS is_storable"
    return wanted.join(current_fetches, "url", "left").selectExpr(
        "url", *STORAGE_ORDER, "state", is_storable
    )
