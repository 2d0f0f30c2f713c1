"""Archive of fetched pages: HTML partitioned by load, kind and day, plus a metadata table that locates each fetch."""

from collections.abc import Collection, Iterator
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewright.frames import add, aggregate_by, listed, create_empty_df
from aislewright.functions.clock import utc_date
from aislewright.functions.expressions import build_pushdown_filter, quoted
from aislewright.operators.fetches import LoadedPages, with_state
from aislewright.operators.keyed import first_per_key, exclude_keys
from aislewright.sources.buckets import FILTERED_KEYS, read_bucketed, write_bucketed
from aislewright.sources.folders import CommitLog, Folder
from aislewright.sources.scratch import materialize, materialize_with_metric
from aislewright.sources.tables import Table

PAGE_KINDS = ("category", "product")
FETCH_KEY = ["page_kind", "fetch_id"]

_DATA_SCHEMA = (
    "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, state STRING, html_bytes BIGINT"
)
_PARTITION_SCHEMA = "page_kind STRING, fetch_day DATE"
_PARTITION_PATH_EXPR = (
    "concat(load, '/page_kind=', page_kind, '/fetch_day=', fetch_day)"
)

# Loads written by this process. It never deletes any others.
_session_loads: set[tuple[str, str]] = set()


class PageArchive:
    """A deduplicated archive of fetches stored under ``path``.

    Blocked pages are detected once, at ingestion, so selecting fetches reads only the ``fetches`` metadata table.
    That table also records which partitions a job must read, and a load becomes visible once it is committed there.
    HTML is bucketed and sorted by ``fetch_id``, so small lookups avoid a full scan and joins of any size avoid
    shuffling it.

    Writes use optimistic concurrency: on a conflict, the later commit fails without effect and can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._settings = CommitLog(self._folder)
        self._fetches = Table(spark, self._folder / "fetches", key=FETCH_KEY)

    @property
    def exists(self) -> bool:
        """Whether the archive has been set up."""
        return self._fetches.version > 0

    def set_up(self, buckets: int | None = None) -> None:
        """Create the archive if missing. ``buckets`` defaults to the shuffle partition count and cannot be changed."""
        if not (settings := self._settings.latest())["version"]:
            self._settings.commit(
                settings,
                buckets=buckets
                or int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self._fetches.ensure_columns(
            f"{_DATA_SCHEMA}, {_PARTITION_SCHEMA}, load STRING"
        )

    def fetches(self) -> DataFrame:
        """Return one metadata row per fetch, with ``state``, ``html_bytes``, ``fetch_day`` and ``load`` but no HTML."""
        return self._fetches.read()

    def pages(self, kind: str) -> LoadedPages:
        """Return the fetches of one page kind, for jobs that select by metadata before reading any HTML."""
        kind_fetches = self.fetches().filter(f"page_kind = {quoted(kind)}")
        states = kind_fetches.selectExpr(
            "fetch_id", "url", "fetched_at", "state", "load AS shelf"
        )
        return LoadedPages(states, partial(self._holding, kind))

    def read(self) -> DataFrame:
        """Read all fetches, including their HTML."""
        return self._read_folders(
            _collect_partition_values(self.fetches(), _PARTITION_PATH_EXPR)
        )

    def add(self, fetches: DataFrame) -> int:
        """Atomically insert the new ``fetches`` of the ``PAGE_KINDS`` and return the number inserted."""
        version = self._fetches.version
        keys, n_duplicate_keys = materialize_with_metric(
            aggregate_by(fetches, FETCH_KEY, n="count(*)"), "count_if(n > 1)"
        )
        existing, n_existing = materialize_with_metric(
            self._fetches.lookup(keys, []), "count(*)"
        )
        new_fetches = (
            exclude_keys(fetches, existing, FETCH_KEY, n_existing)
            if n_existing
            else fetches
        )
        new_fetches = (
            first_per_key(new_fetches, FETCH_KEY, ["fetched_at", "url"])
            if n_duplicate_keys
            else new_fetches
        )
        pages = add(
            with_state(new_fetches),
            html_bytes="BIGINT(nvl(octet_length(html), 0))",
            fetch_day=utc_date("fetched_at"),
        )
        metadata = self._write_load(
            pages.drop("block_reason").repartition(self._buckets, "fetch_id"), version
        )
        return self._fetches.append(metadata, read_at=version)

    def remove(self, to_remove: DataFrame) -> list[str]:
        """Atomically remove the fetches whose keys are in ``to_remove``, rewriting only the affected partitions.

        Superseded folders written by this process are deleted, which may invalidate previously read DataFrames. Those
        written by other processes are returned, to be deleted once no reader uses them.
        """
        version = self._fetches.version
        to_remove = materialize(self._fetches.lookup(to_remove, ["load", "fetch_day"]))
        return self._rewrite(
            _collect_partition_values(to_remove, _PARTITION_PATH_EXPR),
            to_remove,
            version,
        )

    def compact(self) -> list[str]:
        """Merge the partitions of each day that spans multiple loads, handling superseded folders as ``remove`` does.

        Frequent loads each leave a small file per bucket. Days stored in a single folder are not rewritten.
        """
        version = self._fetches.version
        fetches = self.fetches()
        days = aggregate_by(
            fetches,
            ["page_kind", "fetch_day"],
            folders=f"collect_set({_PARTITION_PATH_EXPR})",
        )
        return self._rewrite(
            _collect_partition_values(
                days.filter("size(folders) > 1"), "explode(folders)"
            ),
            fetches.limit(0),
            version,
        )

    @property
    def _buckets(self) -> int:
        return self._settings.latest()["buckets"]

    def _holding(self, kind: str, selected_fetches: DataFrame) -> DataFrame:
        keys = selected_fetches.selectExpr(f"{quoted(kind)} AS page_kind", "fetch_id")
        pages = self._open(self._fetches.lookup(keys, ["load", "fetch_day"]))
        fetch_ids = [row.fetch_id for row in keys.take(FILTERED_KEYS + 1)]
        return (
            pages.filter(build_pushdown_filter("fetch_id", fetch_ids))
            if len(fetch_ids) <= FILTERED_KEYS
            else pages
        )

    def _open(self, fetches: DataFrame) -> DataFrame:
        """Read the partitions containing ``fetches``, which must share a page kind, without listing any others."""
        folders = _collect_partition_values(fetches, _PARTITION_PATH_EXPR)
        schema = StructType.fromDDL(f"{_DATA_SCHEMA}, html STRING")
        if not folders:
            return create_empty_df(self.spark, schema)
        return read_bucketed(
            self.spark, self._folder.uri, folders, schema, ["fetch_id"], self._buckets
        )

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{_DATA_SCHEMA}, html STRING, {_PARTITION_SCHEMA}")
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder / "html"
        )
        return reader.parquet(*(self._folder / name for name in folders)).select(
            schema.names
        )

    def _rewrite(
        self, folders: Collection[str], to_remove: DataFrame, version: int
    ) -> list[str]:
        """Rewrite the pages in ``folders`` to a new load, bucket by bucket, excluding those in ``to_remove``."""
        if folders:
            fetches = self.fetches()
            rewrite_filter = (
                f"{_PARTITION_PATH_EXPR} IN ({listed(map(quoted, folders))})"
            )
            to_rewrite = materialize(
                fetches.filter(rewrite_filter).join(
                    to_remove.select(FETCH_KEY), FETCH_KEY, "left_anti"
                )
            )
            metadata = fetches.filter(f"NOT {rewrite_filter}")
            for kind in _collect_partition_values(to_rewrite, "page_kind"):
                kind_fetches = to_rewrite.filter(f"page_kind = {quoted(kind)}")
                pages = self._open(kind_fetches).join(
                    kind_fetches.select(*FETCH_KEY, "fetch_day").hint("shuffle_hash"),
                    "fetch_id",
                )
                metadata = metadata.unionByName(self._write_load(pages, version))
            self._fetches.replace(metadata, read_at=version)
        return self._free_unused()

    def _write_load(self, pages: DataFrame, version: int) -> DataFrame:
        """Write ``pages`` as a load to be committed on top of ``version``, and return its metadata rows."""
        load = f"html/load={uuid4()}_{version}"
        _session_loads.add((self._folder.uri, load))
        writer = pages.write.partitionBy("page_kind", "fetch_day").sortBy("fetch_id")
        write_bucketed(
            self.spark,
            writer,
            f"{self._folder.uri}/{load}",
            ["fetch_id"],
            self._buckets,
        )
        return add(self._read_folders([load]).drop("html"), load=quoted(load))

    def _unused(self) -> Iterator[tuple[str, str]]:
        """Yield ``(folder, load)`` for each unreferenced folder, skipping loads that may still be committed."""
        version = self._fetches.version
        active_folders = set(
            _collect_partition_values(self.fetches(), _PARTITION_PATH_EXPR)
        )
        active_loads = {folder.partition("/page_kind=")[0] for folder in active_folders}
        for load in (f"html/{name}" for name in self._folder.names("html/*")):
            if load in active_loads:
                kind_folders = (f"{load}/page_kind={kind}" for kind in PAGE_KINDS)
                day_folders = {
                    f"{parent}/{day}"
                    for parent in kind_folders
                    for day in self._folder.names(f"{parent}/fetch_day=*")
                }
                yield from (
                    (folder, load) for folder in sorted(day_folders - active_folders)
                )
            elif int(load.partition("_")[2] or 0) < version:
                yield load, load

    def _free_unused(self) -> list[str]:
        root, unowned_folders = self._folder.uri, []
        for name, load in self._unused():
            if (root, load) in _session_loads:
                superseded = Folder(self.spark, f"{root}/{name}")
                superseded.file_system.delete(superseded.location, True)
            else:
                unowned_folders.append(self._folder / name)
        return unowned_folders


def _collect_partition_values(fetches: DataFrame, partition_expr: str) -> list[str]:
    """Collect the sorted distinct values of ``partition_expr``. The result holds at most one value per folder."""
    return sorted(
        value for (value,) in fetches.selectExpr(partition_expr).distinct().collect()
    )
