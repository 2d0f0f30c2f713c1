"""The main job: traverse all departments, extract and store every new product, and write a snapshot."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import aggregate_by, sql, union
from aislewright.operators import crawl
from aislewright.operators.budget import assign_storage_sequence
from aislewright.operators.catalogue import to_store_rows
from aislewright.operators.details import DETAIL_COLUMNS
from aislewright.operators.fetches import Pages, with_current_fetch
from aislewright.operators.keyed import with_running_aggregates
from aislewright.operators.saves import SNAPSHOT_THRESHOLD, snapshot_points_from_batches
from aislewright.operators.snapshots import parse_exported_files
from aislewright.operators.waves import OrderedTraversal
from aislewright.plans.budgeted_walk import traverse_within_budget
from aislewright.plans.category_readings import parse_categories_cached
from aislewright.plans.enrichment import store_details
from aislewright.plans.instalments import iter_batch_records
from aislewright.plans.snapshot_export import export_products
from aislewright.session import configure_session
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.archive import PageArchive
from aislewright.sources.inputs import has_input, open_pages, read_input
from aislewright.sources.scratch import materialize, scratch_path
from aislewright.sources.snapshots import SnapshotStore
from aislewright.sources.store import ProductStore, set_up_store
from aislewright.sources.worklist import LISTING_KEY, Worklist

log = logging.getLogger(__name__)

PRODUCT_COLUMNS = ("url", "dept_id", "category_url", *DETAIL_COLUMNS)


def run_catalogue(
    spark: SparkSession,
    input_dir: str,
    store_path: str,
    snapshot_path: str,
    quarantine_path: str,
    *,
    run_id: int = 1,
    max_products: int | None = None,
    archive_path: str | None = None,
    readings_path: str | None = None,
    worklist_path: str | None = None,
    instalments: int | None = None,
    stop_after: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Insert the shop's new products into the store and return those this call inserted, with their source listings.

    The store is created if missing, and the input's ``products`` table is loaded into it if present. Existing products
    are neither extracted nor updated. Links without a usable page are quarantined. ``max_products`` ends the run once
    that many are stored, without reading the rest of the site; None or 0 means no limit. Pages are read from the
    archive at ``archive_path`` if given. Unlimited runs that share the parse cache at ``readings_path`` parse each
    category fetch only once across runs.

    Products are written in atomic batches. ``instalments`` sets the batch count, which by default depends on the
    workload. Records are appended to the CSV snapshot of ``run_id`` whenever enough have accumulated, without reading
    the store, and the final snapshot contains them all. If the run fails or stops after ``stop_after`` products, a call
    with the same ``worklist_path`` resumes it within the same budget, without traversing the site again or
    re-extracting a saved batch. Use a new ``worklist_path`` for each new run.
    """
    if (instalments is not None and instalments < 1) or (max_products or 0) < 0:
        raise ValueError(
            "instalments must be positive and max_products must not be negative"
        )
    store = set_up_store(configure_session(spark), store_path)
    get_pages = (
        PageArchive(spark, archive_path).pages
        if archive_path
        else partial(open_pages, spark, input_dir)
    )
    product_pages = get_pages("product")
    worklist = Worklist(spark, worklist_path or scratch_path(spark, "worklist"))
    foreign_writes = None
    if not worklist.is_planned:
        if has_input(spark, input_dir, "products"):
            store.load(read_input(spark, input_dir, "products"))
        departments = read_input(spark, input_dir, "departments")
        foreign_writes = store.foreign_writes
        if max_products:
            traversal = OrderedTraversal(get_pages("category"), departments, shop)
            listings, links = traverse_within_budget(
                traversal, product_pages, store, max_products
            )
        else:
            site = _load_site_map(get_pages("category"), readings_path, shop)
            listings, links = _traverse_full_site(
                site, departments, product_pages, store
            )
        worklist.plan(listings, links, instalments)

    snapshots = SnapshotStore(spark, snapshot_path)
    stored_batches = []
    n_stored = 0
    _publish_snapshot(worklist, snapshots, run_id)
    for batch_no, details, read_version in iter_batch_records(
        worklist, product_pages, store, foreign_writes, shop
    ):
        stored_batches.append(
            details
            if stop_after is None
            else _limit_usable_records(details, stop_after - n_stored)
        )
        n_stored += store_details(
            stored_batches[-1], store, quarantine_path, read_version
        )
        log.info("%d products stored after instalment %d", n_stored, batch_no + 1)
        if n_stored == stop_after:
            break
        worklist.mark_done(batch_no)
        _publish_snapshot(worklist, snapshots, run_id)
    details = union(stored_batches or [worklist.details(0).read().limit(0)])
    return details.filter("failure IS NULL").selectExpr(*PRODUCT_COLUMNS, "place")


def summarize_run_progress(
    spark: SparkSession,
    worklist_path: str,
    store_path: str,
    snapshot_path: str,
    run_id: int = 1,
) -> DataFrame:
    """Return per-listing counts for a finished run. A budgeted run covers only the listings and links it read.

    Of the ``n_found`` links first discovered in a listing, ``n_skipped`` were already stored or over budget,
    ``n_failed`` had no usable page, and ``n_stored`` are new, with ``n_in_snapshot`` of those in the snapshot.
    ``total_stored`` is the running total, and ``snapshot_no`` numbers the listings after which a snapshot was due.
    """
    worklist = Worklist(spark, worklist_path)
    counts = sql(
        f"""
        WITH worked AS (
            SELECT dept_id, category_url, count(*) AS n_worked, count(id) AS n_stored, sum(copies) AS n_in_snapshot
            FROM @links
            LEFT JOIN @store USING (url)
            LEFT JOIN (SELECT link AS url, count(*) AS copies FROM @records WHERE run_id = {run_id} GROUP BY link)
                USING (url)
            GROUP BY dept_id, category_url)
        SELECT dept_id, category_url, n_found, greatest(n_found - nvl(n_worked, 0), 0) AS n_skipped,
            nvl(n_worked - n_stored, 0) AS n_failed, nvl(n_stored, 0) AS n_stored,
            nvl(n_in_snapshot, 0) AS n_in_snapshot
        FROM @listings LEFT JOIN worked USING (dept_id, category_url)
        """,
        links=worklist.links(),
        store=ProductStore(spark, store_path).covering(worklist.links(), ["id"]),
        records=parse_exported_files(
            SnapshotStore(spark, snapshot_path).files(), link="Link"
        ),
        listings=worklist.listings(),
    )
    counts = with_running_aggregates(
        materialize(counts), [], LISTING_KEY, sums={"before": "n_stored"}
    )
    batches = counts.selectExpr(
        "0 AS run_id",
        "(dept_id, category_url) AS batch_id",
        "n_stored AS size",
        "before",
    )
    points = (
        snapshot_points_from_batches(batches.filter("size > 0"))
        .filter("NOT is_final")
        .selectExpr("batch_id.*", "snapshot_no")
    )
    return counts.join(points, LISTING_KEY, "left").selectExpr(
        *LISTING_KEY,
        "n_found",
        "n_skipped",
        "n_failed",
        "n_stored",
        "before + n_stored AS total_stored",
        "snapshot_no",
        "n_in_snapshot",
    )


def _load_site_map(
    category_pages: Pages, cache_path: str | None, shop: Shop
) -> crawl.SiteMap:
    if cache_path is None:
        return crawl.build_site_map(category_pages, shop)
    return crawl.site_map_from_parsed(
        parse_categories_cached(category_pages, cache_path, shop)
    )


def _traverse_full_site(
    site: crawl.SiteMap,
    departments: DataFrame,
    product_pages: Pages,
    store: ProductStore,
) -> tuple[DataFrame, DataFrame]:
    """Return the reachable listings with their ``n_found``, and the links not yet stored with their current fetch."""
    traversal = crawl.traverse(site, departments)
    discovered = materialize(crawl.discover(crawl.get_listing_pages(site, traversal)))
    listings = traversal.filter("kind = 'listing'").selectExpr(
        "dept_id", "url AS category_url", "0L AS n"
    )
    listings = aggregate_by(
        union([listings, discovered.selectExpr(*LISTING_KEY, "1L AS n")]),
        LISTING_KEY,
        n_found="sum(n)",
    )
    position_expr = "shiftleft(BIGINT(page_no), 32) + pos AS place"
    links = discovered.selectExpr(
        "link AS url",
        *LISTING_KEY,
        position_expr,
        "name AS listed_name",
        "sku AS listed_sku",
    )
    return listings, with_current_fetch(store.without_stored(links), product_pages)


def _limit_usable_records(details: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` usable detail records, plus all failed records."""
    usable = (
        assign_storage_sequence(details.filter("failure IS NULL"))
        .filter(f"seq <= {count}")
        .drop("seq")
    )
    return usable.unionByName(details.filter("failure IS NOT NULL"))


def _publish_snapshot(
    worklist: Worklist, snapshots: SnapshotStore, run_id: int
) -> None:
    """Append completed, unpublished batches once they reach the threshold; write the full snapshot when all are done."""
    pending_batches = worklist.open_instalments()
    n_completed = pending_batches.start
    n_published = snapshots.marks().get(run_id, 0)
    if not pending_batches:
        export_products(
            to_store_rows(worklist.products(range(n_completed))), snapshots.path, run_id
        )
    elif n_published < n_completed:
        products = to_store_rows(worklist.products(range(n_published, n_completed)))
        export_products(
            products,
            snapshots.path,
            run_id,
            SNAPSHOT_THRESHOLD,
            extend=n_published > 0,
            mark=n_completed,
        )
