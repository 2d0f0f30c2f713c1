"""Persisted work plan and progress of a catalogue run, used to resume the run."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import add, aggregate_by, union
from aislewright.operators.fetches import STORAGE_ORDER
from aislewright.operators.keyed import lookup, with_running_aggregates
from aislewright.sources.folders import CommitLog, Folder
from aislewright.sources.tables import Table

LISTING_KEY = ["dept_id", "category_url"]
# Size instalments so that processing time on every core far exceeds the overhead of storing and publishing them.
LINKS_PER_CORE, MAX_INSTALMENTS = 5_000, 256


class Worklist:
    """The links to extract in one run, partitioned into instalments (batches), with their results and progress."""

    def __init__(self, spark: SparkSession, path: str):
        self._links = Table(
            spark, f"{path}/links", key=["url"], partition_by=["instalment"]
        )
        self._listings = Table(spark, f"{path}/listings", key=LISTING_KEY)
        self._progress = CommitLog(Folder(spark, path))

    @property
    def is_planned(self) -> bool:
        """Whether an earlier attempt has saved its plan."""
        return self._progress.latest()["version"] > 0

    @property
    def follows_listings(self) -> bool:
        """Whether instalments group consecutive listings, whose pages may be scattered across storage."""
        return self._progress.latest()["follows_listings"]

    def plan(
        self, listings: DataFrame, links: DataFrame, instalments: int | None = None
    ) -> None:
        """Save the reached ``listings`` and the ``links``, which must be unique by URL.

        If ``instalments`` is set, the links are split into that many batches of consecutive listings. Otherwise they
        are split in page storage order, with the number of batches derived from the link and core counts.
        """
        self._listings.replace(listings)
        links = self._links.replace(add(links, instalment="0")).drop("instalment")
        num_links = max(self._links.rows_written, 1)
        num_cores = links.sparkSession.sparkContext.defaultParallelism
        num_instalments = instalments or min(
            -(-num_links // (LINKS_PER_CORE * num_cores)), MAX_INSTALMENTS
        )
        if num_instalments > 1:
            ordered_links = (
                _batch_by_listing(links)
                if instalments
                else _batch_by_storage_order(links)
            )
            self._links.replace(
                add(
                    ordered_links,
                    instalment=f"INT(before * {num_instalments} DIV {num_links})",
                ).drop("before")
            )
        self._progress.commit(
            self._progress.latest(),
            instalments=num_instalments,
            done=0,
            follows_listings=bool(instalments),
        )

    def open_instalments(self) -> range:
        """Return the indices of the pending instalments."""
        progress = self._progress.latest()
        return range(progress["done"], progress["instalments"])

    def listings(self) -> DataFrame:
        """Return the listings reached by the run."""
        return self._listings.read()

    def links(self, instalments: range | None = None) -> DataFrame:
        """Return the links in the given instalments, or all links by default."""
        links = self._links.read()
        if instalments is None:
            return links
        return links.filter(
            f"instalment >= {instalments.start} AND instalment < {instalments.stop}"
        )

    def details(self, instalment: int) -> Table:
        """Return the staging table that holds an instalment's detail records before they are loaded into the store."""
        return Table(self._links.spark, self._progress.folder / f"details/{instalment}")

    def products(self, instalments: range) -> DataFrame:
        """Return the successfully extracted detail records of one or more completed instalments."""
        return union(
            self.details(instalment).read() for instalment in instalments
        ).filter("failure IS NULL")

    def mark_done(self, instalment: int) -> None:
        """Record that the products of this instalment and all earlier ones have been stored."""
        self._progress.commit(self._progress.latest(), done=instalment + 1)


def _batch_by_listing(links: DataFrame) -> DataFrame:
    listing_offsets = with_running_aggregates(
        aggregate_by(links, LISTING_KEY, n="count(*)"),
        [],
        LISTING_KEY,
        sums={"before": "n"},
    )
    return lookup(
        links, listing_offsets.drop("n"), LISTING_KEY, spread_by="url", how="inner"
    )


def _batch_by_storage_order(links: DataFrame) -> DataFrame:
    return with_running_aggregates(
        links, [], [*STORAGE_ORDER, "url"], sums={"before": "1"}
    )
