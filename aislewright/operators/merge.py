"""Reconcile listing records, detail records and the product store."""

from pyspark.sql import DataFrame

from aislewright.frames import add, to_select_exprs, listed, sql
from aislewright.functions.expressions import quoted
from aislewright.functions.text import NOT_FOUND
from aislewright.operators.keyed import first_per_key, lookup
from aislewright.shop import DEFAULT_REGION
from aislewright.sources.schemas import DETAIL_FIELDS

LISTING_ORDER = ("seen_at", "listing_id")
_SHARED_FIELDS = ("name", "sku", "supplier")


def stored_links(products: DataFrame) -> DataFrame:
    """Return the stored product URLs, aliased as ``link`` to match the listing records."""
    return products.selectExpr("url AS link")


def new_links(listing_records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the earliest record of each link not yet stored, with its distinct record count as ``sightings``."""
    records_df = listing_records.selectExpr(
        "link", "listing_id", "run_id", "category_url", "seen_at", "name", "sku"
    )
    earliest_df = first_per_key(
        records_df.distinct(), ["link"], LISTING_ORDER, sightings="count(*)"
    )
    return earliest_df.join(stored_links(products), "link", "left_anti")


def limit_per_category(
    listing_records: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` records per run and category, with their rank ``seq`` and an ``already_stored`` flag.

    The limit is applied before any links are skipped, so stored and duplicate links count towards it.
    """
    # Spark applies the rank limit within each task before the shuffle, so a large category does not cause skew.
    records_df = listing_records.selectExpr(
        "listing_id", "run_id", "category_url", "seen_at", "link"
    ).distinct()
    ranked_df = add(
        records_df,
        seq=f"row_number() OVER (PARTITION BY run_id, category_url ORDER BY {listed(LISTING_ORDER)})",
    )
    stored_df = add(stored_links(products).distinct(), is_stored="true")
    return lookup(
        ranked_df.filter(f"seq <= {limit}"), stored_df, ["link"], spread_by="listing_id"
    ).selectExpr(
        "listing_id",
        "run_id",
        "category_url",
        "seq",
        "link",
        "is_stored IS TRUE AS already_stored",
    )


def find_link_variants(listing_records: DataFrame, products: DataFrame) -> DataFrame:
    """Find products that are listed or stored under multiple variants of the same URL.

    URLs are matched exactly, so a different query string, fragment or trailing slash creates a separate product.
    Returns one row per normalized URL (``plain_link``) with its total (``spellings``), stored and listed variant counts.
    """
    return sql(
        """
        SELECT regexp_replace(link, '(?s)/*([?#].*)?$', '') AS plain_link, count(*) AS spellings,
            count_if(is_stored) AS stored, count_if(is_listed) AS listed
        FROM (
            SELECT link, bool_or(in_store) AS is_stored, bool_or(NOT in_store) AS is_listed
            FROM (SELECT link, false AS in_store FROM @records UNION ALL SELECT url, true FROM @products)
            GROUP BY link)
        GROUP BY plain_link HAVING spellings > 1
        """,
        records=listing_records,
        products=products,
    )


def with_listing_fallback(details: DataFrame) -> DataFrame:
    """Fall back to ``listed_name`` and ``listed_sku`` where the extracted ``name`` or ``sku`` is null."""
    fallback_exprs = to_select_exprs(
        name="coalesce(name, listed_name)", sku="coalesce(sku, listed_sku)"
    )
    return details.selectExpr(
        "* EXCEPT (name, sku, listed_name, listed_sku)", *fallback_exprs
    )


def merge_records(
    listing_records: DataFrame, detail_records: DataFrame, crawl_runs: DataFrame
) -> DataFrame:
    """Merge the earliest listing record and earliest detail record for each run and link.

    Detail values take precedence unless they are 'N/A'. The run's configured region overrides the default region.
    """
    keys = ["run_id", "link"]
    field_exprs = {
        field: f"IF(detail.{field} = {quoted(NOT_FOUND)}, listing.{field}, detail.{field})"
        for field in _SHARED_FIELDS
    }
    field_exprs |= {
        field: f"detail.{field}"
        for field in DETAIL_FIELDS
        if field not in _SHARED_FIELDS
    }
    field_exprs["region"] = (
        f"IF(detail.region = {quoted(DEFAULT_REGION)}, nvl(run.region, detail.region), detail.region)"
    )
    return sql(
        f"""
        SELECT run_id, link, listing_id, detail_id, {listed(to_select_exprs(**field_exprs))}
        FROM @listings listing JOIN @details detail USING (run_id, link) LEFT JOIN @runs run USING (run_id)
        """,
        listings=first_per_key(
            listing_records.selectExpr(*keys, *LISTING_ORDER, *_SHARED_FIELDS),
            keys,
            LISTING_ORDER,
        ),
        details=first_per_key(detail_records, keys, ["extracted_at", "detail_id"]),
        runs=crawl_runs,
    )


def classify_listing_outcomes(
    listing_records: DataFrame, details: DataFrame
) -> DataFrame:
    """Classify each listing record as 'already_stored', 'failed', 'saved' or 'repeat'.

    ``details`` holds the detail record of each ``url`` not yet stored, with the ``listing_id`` it was extracted for.
    """
    records_df = listing_records.selectExpr("listing_id", "link").distinct()
    processed_df = details.selectExpr(
        "url AS link", "listing_id AS worked_id", "failure"
    )
    outcomes_df = add(
        lookup(records_df, processed_df, ["link"], spread_by="listing_id"),
        outcome="""CASE WHEN worked_id IS NULL THEN 'already_stored' WHEN failure IS NOT NULL THEN 'failed'
            WHEN worked_id = listing_id THEN 'saved' ELSE 'repeat' END""",
    )
    saved_df = details.filter("failure IS NULL").selectExpr(
        "listing_id", "name", "sku", "brand", "price"
    )
    return outcomes_df.selectExpr("listing_id", "link", "outcome").join(
        saved_df, "listing_id", "left"
    )
