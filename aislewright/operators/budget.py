"""Select the products to store in a run with a product budget.

Listings are visited in order. In each one, the run considers only the first N products, where N is the remaining
budget, and stores those not already stored. Each listing therefore depends on all earlier ones, but the selection
avoids a sequential scan of the catalogue on a single node: see ``select_within_budget``.
"""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, listed, sql, union
from aislewright.functions.expressions import quoted
from aislewright.operators.keyed import first_per_key, lookup, with_running_aggregates
from aislewright.sources.scratch import materialize, materialize_with_metric

# The largest budget handled by sequential selection, which then processes at most 20,100 rows (200 * 201 / 2).
SMALL_BUDGET = 200

_LISTING_KEY = ("dept_id", "category_url")
_SORT_COLUMNS = (*_LISTING_KEY, "place")
_COLUMNS = (*_SORT_COLUMNS, "url", "listed_name", "listed_sku")


def explode_listing_positions(pages: DataFrame) -> DataFrame:
    """Explode listing pages to one row per product. ``place`` is its 1-based position, offset by ``before``."""
    return pages.selectExpr(
        *_LISTING_KEY, "before", "posexplode(products) AS (index, product)"
    ).selectExpr(
        *_LISTING_KEY,
        "before + index + 1 AS place",
        "product.link AS url",
        "product.name AS listed_name",
        "product.sku AS listed_sku",
    )


def exclude_urls(candidates_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the candidates whose ``url`` is not in ``excluded_df``."""
    return lookup(
        candidates_df,
        excluded_df.selectExpr("url"),
        ["url"],
        spread_by=listed(_SORT_COLUMNS),
        how="left_anti",
    )


def select_within_budget(
    candidates_df: DataFrame, budget: int, small_budget: int = SMALL_BUDGET
) -> DataFrame:
    """Select at most ``budget`` products from ``candidates_df``, the eligible rows of ``explode_listing_positions``.

    Selected rows are numbered by ``seq``. While the remaining budget exceeds ``small_budget``, all listings up to the
    first truncated one are processed as a batch. The rest is selected sequentially from a pruned candidate set whose
    size is bounded by the budget alone.
    """
    batch_dfs, n_selected = [], 0
    while budget - n_selected > small_budget:
        batch_df, batch_size, candidates_df = _select_until_truncation(
            candidates_df, budget - n_selected
        )
        batch_dfs.append(
            batch_df.selectExpr(
                *_COLUMNS, f"CAST({n_selected} + before + 1 AS INT) AS seq"
            )
        )
        n_selected += batch_size
        if candidates_df is None:
            return union(batch_dfs)
    return union(
        [
            *batch_dfs,
            _select_sequentially(
                _prune_candidates(candidates_df, budget - n_selected),
                budget - n_selected,
                n_selected,
            ),
        ]
    )


def get_visited_links(
    positions_df: DataFrame, selected_df: DataFrame, budget: int
) -> DataFrame:
    """Return the first visited listing position of each url for a run that stores ``selected_df``."""
    if budget <= SMALL_BUDGET:
        query = f"""
            SELECT * EXCEPT (taken)
            FROM (SELECT *, (SELECT collect_list(({listed(_LISTING_KEY)})) FROM @chosen) AS taken FROM @places)
            WHERE place <= {budget} - size(filter(taken, listing -> listing < ({listed(_LISTING_KEY)})))
            """
        return first_per_key(
            sql(query, chosen=selected_df, places=positions_df), ["url"], _SORT_COLUMNS
        )
    visits_df = union(
        [
            positions_df.selectExpr(*_LISTING_KEY, "0 AS stored"),
            selected_df.selectExpr(*_LISTING_KEY, "1 AS stored"),
        ]
    )
    listings_df = with_running_aggregates(
        aggregate_by(visits_df, _LISTING_KEY, stored="sum(stored)"),
        [],
        _LISTING_KEY,
        sums={"spent": "stored"},
    )
    joined_df = lookup(
        positions_df,
        listings_df.filter(f"spent < {budget}"),
        _LISTING_KEY,
        spread_by="place",
        how="inner",
    )
    return first_per_key(
        joined_df.filter(f"place <= {budget} - spent").select(positions_df.columns),
        ["url"],
        _SORT_COLUMNS,
    )


def assign_storage_sequence(
    products_df: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Add a 1-based ``seq`` column, ordered by listing and by position within the listing."""
    if max_rows and max_rows <= SMALL_BUDGET:
        return add(
            products_df, seq=f"row_number() OVER (ORDER BY {listed(_SORT_COLUMNS)})"
        )
    numbered_df = with_running_aggregates(
        products_df, [], _SORT_COLUMNS, sums={"before": "1"}
    )
    return numbered_df.selectExpr("* EXCEPT (before)", "CAST(before + 1 AS INT) AS seq")


def _select_until_truncation(
    candidates_df: DataFrame, budget: int
) -> tuple[DataFrame, int, DataFrame | None]:
    """Return the products selected through the first truncated listing, their count, and any later candidates."""
    eligible_df = candidates_df.filter(f"place <= {budget}")
    deduped_df = materialize(
        with_running_aggregates(
            first_per_key(eligible_df, ["url"], _SORT_COLUMNS),
            [],
            _SORT_COLUMNS,
            sums={"before": "1"},
        )
    )
    listings_df = aggregate_by(
        deduped_df,
        _LISTING_KEY,
        allowance=f"{budget} - min(before)",
        last_place="max(place)",
    )
    cutoff = listings_df.filter("last_place > allowance").orderBy(*_LISTING_KEY).first()
    if cutoff is None:
        return deduped_df, deduped_df.count(), None
    row_key = f"({listed(_LISTING_KEY)})"
    cutoff_key = f"named_struct('dept_id', {cutoff.dept_id}L, 'category_url', {quoted(cutoff.category_url)})"
    selected_df, n_selected = materialize_with_metric(
        deduped_df.filter(
            f"{row_key} < {cutoff_key} OR ({row_key} = {cutoff_key} AND place <= {cutoff.allowance})"
        ),
        "count(*)",
    )
    return (
        selected_df,
        n_selected,
        materialize(
            exclude_urls(eligible_df.filter(f"{row_key} > {cutoff_key}"), selected_df)
        ),
    )


def _prune_candidates(candidates_df: DataFrame, budget: int) -> DataFrame:
    """Drop candidates that cannot affect the selection.

    Position p is visited only while the remaining budget is at least p, and each new url there consumes one unit. So
    only the first ``budget`` - p + 1 distinct urls at that position are reachable.
    """
    return sql(
        f"""
        SELECT {listed(_COLUMNS)}
        FROM (SELECT *, row_number() OVER (PARTITION BY place ORDER BY {listed(_LISTING_KEY)}) AS turn FROM @firsts)
        WHERE turn <= {budget} AND turn + place <= {budget + 1}
        """,
        firsts=first_per_key(
            candidates_df.filter(f"place <= {budget}"), ["place", "url"], _LISTING_KEY
        ),
    )


def _select_sequentially(
    candidates_df: DataFrame, budget: int, seq_offset: int
) -> DataFrame:
    return sql(
        f"""
        SELECT product.*, {seq_offset} + index + 1 AS seq
        FROM (SELECT sort_array(collect_list(struct({listed(_COLUMNS)}))) AS queue FROM @shortlist)
        LATERAL VIEW posexplode(aggregate(queue, slice(queue, 1, 0), (taken, next) -> IF(
            next.place <= {budget} - size(array_remove(taken.category_url, next.category_url))
                AND NOT array_contains(taken.url, next.url),
            concat(taken, array(next)), taken))) AS index, product
        """,
        shortlist=candidates_df,
    )
