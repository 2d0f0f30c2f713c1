"""Point lookups against the product store, with cost proportional to the request size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import add, union
from aislewright.operators.saves import filter_accepted
from aislewright.plans.store_loads import validate_and_quarantine_saves
from aislewright.sources.scratch import materialize
from aislewright.sources.store import ProductStore, set_up_store

DEFAULT_LOOKUP_COLUMNS = ("name", "sku", "price", "save_id")


def lookup_urls(
    spark: SparkSession,
    store_path: str,
    urls: DataFrame | Iterable[str],
    columns: Iterable[str] = DEFAULT_LOOKUP_COLUMNS,
) -> DataFrame:
    """Return one row per distinct URL, with a ``found`` flag and the requested ``columns``.

    URLs are given as strings or in a ``url`` column, and must match exactly. The result reflects the store at call
    time and is unaffected by concurrent writes.
    """
    if not isinstance(urls, DataFrame):
        urls = spark.createDataFrame([(url,) for url in urls], "url STRING")
    urls, columns = urls.select("url").distinct(), list(columns)
    existing = add(
        ProductStore(spark, store_path).covering(urls, columns), found="true"
    )
    return urls.join(existing, "url", "left").selectExpr(
        "url", "found IS TRUE AS found", *columns
    )


def replay_lookups(
    crawl_runs: DataFrame,
    listing_records: DataFrame,
    saves: DataFrame,
    store_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Replay runs in order, looking up each run's links before applying its saves, and return all lookup results.

    A run sees the saves of all earlier runs but not its own, and its saves overwrite theirs regardless of timestamp.
    Records of unknown runs are ignored, and rejected saves are quarantined.
    """
    spark = crawl_runs.sparkSession
    run_ids = crawl_runs.select("run_id")
    store = set_up_store(spark, store_path)
    links = (
        listing_records.selectExpr("link AS url", "run_id")
        .join(run_ids, "run_id", "left_semi")
        .distinct()
    )
    links = materialize(links, partition_by=["run_id"])
    saves = filter_accepted(
        validate_and_quarantine_saves(
            saves.join(run_ids, "run_id", "left_semi"),
            quarantine_path,
            carried=["run_id"],
        )
    )
    results = [
        add(lookup_urls(spark, store_path, links.limit(0)), run_id="BIGINT(NULL)")
    ]
    for run in crawl_runs.orderBy("started_at", "run_id").toLocalIterator():
        run_filter = f"run_id = {run.run_id}"
        results.append(
            add(
                lookup_urls(spark, store_path, links.filter(run_filter)),
                run_id=f"{run.run_id}L",
            )
        )
        store.apply_last_saves(
            saves.filter(run_filter).drop("run_id"), however_old=True
        )
    return union(results).selectExpr(
        "run_id", "url AS link", "found", *DEFAULT_LOOKUP_COLUMNS
    )
