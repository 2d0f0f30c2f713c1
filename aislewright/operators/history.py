"""Reconstruct the change history that is overwritten in a store with one row per product."""

from pyspark.sql import DataFrame

from aislewright.frames import aggregate_by, sql
from aislewright.functions.html import read_parts
from aislewright.functions.stored import is_valid_price
from aislewright.operators import listings, specs
from aislewright.operators.fetches import Pages, read_current_pages
from aislewright.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup,
    with_running_aggregates,
)
from aislewright.operators.merge import LISTING_ORDER
from aislewright.shop import DEFAULT_SHOP, Shop

# A price change by more than this factor is treated as a parsing error, such as pence read as pounds.
OUTLIER_RATIO = 10

# There is only one row per run, so an unpartitioned window is cheap.
_RUN_ORDER = "ORDER BY started_at, run_id"


def get_price_observations(detail_records: DataFrame) -> DataFrame:
    """Return the detail records with a valid price: link, extracted_at, detail_id and price."""
    priced = detail_records.filter(is_valid_price("price_inc_vat"))
    return priced.selectExpr(
        "link", "extracted_at", "detail_id", "price_inc_vat AS price"
    )


def build_price_periods(detail_records: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping periods of constant price for each link (SCD Type 2).

    For observations with the same timestamp, the last to arrive is used. Each price change closes the previous
    period, and a sentinel row after the link's last observation closes the final one.
    """
    observations = aggregate_by(
        get_price_observations(detail_records),
        ["link", "extracted_at"],
        price="max_by(price, detail_id)",
    )
    numbered = with_running_aggregates(
        observations,
        ["link"],
        ["extracted_at"],
        sums={"position": "1"},
        maxima={"previous": "struct(extracted_at, price)"},
    )
    boundaries = sql(
        """
        SELECT link, position, extracted_at, price, previous.price AS previous_price
        FROM @numbered WHERE NOT price <=> previous.price
        UNION ALL
        SELECT link, count(*), NULL, NULL, NULL FROM @numbered GROUP BY link
        """,
        numbered=numbered,
    )
    period_ends = with_running_aggregates(
        boundaries,
        ["link"],
        ["position"],
        sums={"period_no": "1"},
        maxima={"opening": "struct(position, extracted_at, price, previous_price)"},
    )
    return period_ends.filter("opening IS NOT NULL").selectExpr(
        "link",
        "CAST(period_no AS INT) AS period_no",
        "opening.price",
        "opening.extracted_at AS valid_from",
        "extracted_at AS valid_to",
        "position - opening.position AS readings",
        "opening.previous_price",
    )


def price_index(
    detail_records: DataFrame, listing_records: DataFrame, crawl_runs: DataFrame
) -> DataFrame:
    """Compute a chained price index for each run, per department and overall (null ``dept_id``).

    Only links priced in both a run and the previous run are compared, so assortment changes do not affect the index.
    ``price_ratio`` is the geometric mean of the ``n_matched`` ratios, excluding the ``n_outliers``, or 1 if there are
    none. ``price_index`` starts at 100. Each link is assigned to the department that first listed it.
    """
    listings = listing_records.selectExpr("link", "dept_id", *LISTING_ORDER)
    return sql(
        f"""
        WITH runs AS (SELECT run_id, row_number() OVER ({_RUN_ORDER}) AS run_no FROM @runs),
        prices AS (
            SELECT link, run_no, max_by(price_inc_vat, struct(extracted_at, detail_id)) AS price
            FROM @details JOIN runs USING (run_id)
            WHERE {is_valid_price("price_inc_vat")}
            GROUP BY link, run_no),
        ratios AS (
            SELECT link, run_no,
                price / max(price) OVER (PARTITION BY link ORDER BY run_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
                    AS ratio
            FROM prices),
        moves AS (
            SELECT run_no, scope AS dept_id, ratio,
                ratio NOT BETWEEN 1D / {OUTLIER_RATIO} AND {OUTLIER_RATIO} AS outlier
            FROM (SELECT * FROM ratios LEFT JOIN @homes USING (link) WHERE ratio IS NOT NULL)
            LATERAL VIEW explode(array_distinct(array(dept_id, NULL))) AS scope),
        steps AS (
            SELECT run_no, dept_id, count_if(NOT outlier) AS n_matched, count_if(outlier) AS n_outliers,
                avg(ln(ratio)) FILTER (WHERE NOT outlier) AS step
            FROM moves GROUP BY run_no, dept_id),
        series AS (
            SELECT dept_id, inline((SELECT collect_list(struct(run_id, run_no)) FROM runs))
            FROM (SELECT dept_id FROM @homes UNION SELECT NULL))
        SELECT run_id, series.dept_id, nvl(n_matched, 0) AS n_matched, nvl(n_outliers, 0) AS n_outliers,
            exp(nvl(step, 0)) AS price_ratio,
            100 * exp(sum(nvl(step, 0)) OVER (PARTITION BY series.dept_id ORDER BY series.run_no)) AS price_index
        FROM series LEFT JOIN steps ON steps.run_no = series.run_no AND steps.dept_id <=> series.dept_id
        """,
        runs=crawl_runs,
        details=detail_records,
        homes=first_per_key(listings, ["link"], LISTING_ORDER),
    )


def get_in_order_observations(
    observations: DataFrame, latest_prices: DataFrame
) -> DataFrame:
    """Keep the ``get_price_observations`` rows newer than all earlier arrivals, with the prior price as ``old_price``.

    ``latest_prices`` holds each link's last in-order observation from earlier batches: link, extracted_at and price.
    """
    combined = sql(
        """
        SELECT DISTINCT link, extracted_at, detail_id, price FROM @readings
        UNION ALL
        SELECT link, extracted_at, NULL, price FROM @latest SEMI JOIN (SELECT DISTINCT link FROM @readings) USING (link)
        """,
        readings=observations,
        latest=latest_prices,
    )
    # Break timestamp ties by earliest arrival. The row from earlier batches has a null id, so it sorts first.
    latest_expr = "struct(extracted_at, detail_id IS NULL AS remembered, ~detail_id AS earliness, price)"
    return (
        with_running_aggregates(
            combined, ["link"], ["detail_id"], maxima={"standing": latest_expr}
        )
        .filter(
            "detail_id IS NOT NULL AND (extracted_at > standing.extracted_at) IS NOT FALSE"
        )
        .selectExpr(
            "detail_id", "link", "extracted_at", "standing.price AS old_price", "price"
        )
    )


def detect_spec_changes(spec_rows: DataFrame) -> DataFrame:
    """Return the values 'added', 'removed' or 'changed' between consecutive snapshots of a product's spec sheet."""
    order_by = ["read_at", "sheet_id"]
    snapshots = with_running_aggregates(
        specs.get_sheet_read_times(spec_rows),
        ["url"],
        order_by,
        maxima={"before": "struct(read_at, sheet_id)"},
    )
    # Each sheet is in up to two comparisons: as the new version against the previous sheet, and the old against the next.
    sheet_pairs = snapshots.filter("before IS NOT NULL").selectExpr(
        "url",
        "sheet_id AS new_id",
        "before.sheet_id AS old_id",
        "explode(array(sheet_id, before.sheet_id)) AS sheet_id",
    )
    routed_rows = specs.route(spec_rows).selectExpr(
        "url", "sheet_id", "pos", "spec_key", "spec_value", "target"
    )
    paired_rows = lookup(
        routed_rows,
        sheet_pairs,
        ["url", "sheet_id"],
        spread_by="pos DIV 1024",
        how="inner",
    )
    return sql(
        """
        SELECT url, new_id AS sheet_id, spec_key, old_id AS previous_sheet_id,
            CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END
                AS change_kind,
            old_value, new_value
        FROM (
            SELECT url, new_id, old_id, spec_key,
                max_by(spec_value, IF(sheet_id = old_id, pos, NULL)) AS old_value,
                max_by(spec_value, IF(sheet_id = new_id, pos, NULL)) AS new_value
            FROM @sides WHERE target IS NOT NULL GROUP BY ALL)
        WHERE NOT old_value <=> new_value
        """,
        sides=paired_rows,
    )


def detect_listing_changes(
    listing_records: DataFrame, crawl_runs: DataFrame
) -> DataFrame:
    """Return the links 'added' to or 'dropped' from a category between consecutive runs that both crawled it."""
    runs = crawl_runs.selectExpr(
        "run_id AS new_run", f"lag(run_id) OVER ({_RUN_ORDER}) AS old_run"
    )
    run_pairs = runs.filter("old_run IS NOT NULL").selectExpr(
        "*", "explode(array(new_run, old_run)) AS run_id"
    )
    group_keys = ["new_run", "old_run", "category_url"]
    presence_aggs = {
        "in_new": "bool_or(run_id = new_run)",
        "in_old": "bool_or(run_id = old_run)",
    }
    paired_rows = listing_records.join(run_pairs, "run_id")
    changed_links = aggregate_by(
        paired_rows, [*group_keys, "link"], **presence_aggs
    ).filter("in_new <> in_old")
    common_categories = (
        aggregate_by(paired_rows, group_keys, **presence_aggs)
        .filter("in_new AND in_old")
        .selectExpr(*group_keys)
    )
    return lookup(
        changed_links, common_categories, group_keys, spread_by="link", how="left_semi"
    ).selectExpr(
        "new_run AS run_id",
        "category_url",
        "link",
        "old_run AS previous_run_id",
        "IF(in_new, 'added', 'dropped') AS change_kind",
    )


def find_stale_products(
    products: DataFrame,
    category_pages: Pages,
    listing_records: DataFrame,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return the stored products absent from all current category pages, with when and where they were last listed."""
    current_pages = read_parts(
        read_current_pages(category_pages), listings.PRODUCT_SELECTORS
    )
    occurrences = listing_records.selectExpr("link", "category_url", *LISTING_ORDER)
    return sql(
        """
        SELECT url, name, seen_at AS last_seen_at, category_url AS last_category_url
        FROM @products
        ANTI JOIN (SELECT DISTINCT explode(products.link) AS url FROM @pages) USING (url)
        LEFT JOIN @last_seen ON link = url
        """,
        products=products,
        pages=listings.with_products(current_pages, shop),
        last_seen=last_per_key(occurrences, ["link"], LISTING_ORDER),
    )
