"""Prune the archive of fetched pages without affecting the results of any catalogue run."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aislewright.operators.retention import classify_retention
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.archive import PageArchive
from aislewright.sources.scratch import materialize

RETENTION_DAYS = 7


class PruneResult(NamedTuple):
    """The ``classify_retention`` result for every fetch present before pruning, and the folders pending deletion."""

    verdicts: DataFrame
    unused_folders: list[str]


def prune_archive(
    spark: SparkSession,
    archive_path: str,
    keep_days: int = RETENTION_DAYS,
    shop: Shop = DEFAULT_SHOP,
) -> PruneResult:
    """Remove superseded fetches that are more than ``keep_days`` days older than the latest fetch of the same kind.

    Retained fetches are copied before the archive switches to them atomically, so an interrupted job loses no data
    and can be rerun. Prune between catalogue runs: a run cannot be resumed once a fetch it selected has been removed.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    archive = PageArchive(spark, archive_path)
    classified_fetches = materialize(
        classify_retention(
            archive.fetches(), archive.pages("category"), keep_days, shop
        )
    )
    return PruneResult(
        classified_fetches,
        archive.remove(classified_fetches.filter("verdict = 'dropped'")),
    )
