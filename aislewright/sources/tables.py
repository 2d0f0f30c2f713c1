"""Parquet tables with atomic, idempotent writes whose cost scales with the batch size."""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from itertools import batched
from math import isqrt
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aislewright.frames import add, listed, create_empty_df, union
from aislewright.functions.expressions import build_pushdown_filter
from aislewright.operators.keyed import (
    is_broadcastable,
    last_per_key,
    prefilter_by_keys,
    exclude_keys,
)
from aislewright.sources.buckets import (
    FILTERED_KEYS,
    PAGE_ROWS,
    bucket_id_expr,
    read_bucketed,
    write_bucketed,
)
from aislewright.sources.folders import CommitLog, Folder
from aislewright.sources.scratch import materialize_with_metric

# Table metadata: columns, key, partition columns, bucket count, and ``FolderSizes`` under "inserts" and "upserts".
Manifest = dict[str, Any]
# Row count per folder. In a bucketed table, each folder holds one bucket of one write.
FolderSizes = dict[str, int]

# When a bucket has more insert or upsert folders than this, the smaller half is merged, so that long-running streams
# do not slow down reads.
MAX_FOLDERS = 32
# A bucket is compacted once it has this many upsert folders and exceeds this ratio of upserted to base rows. This keeps
# read cost close to a plain scan and amortized write amplification constant.
FOLD_FOLDERS, FOLD_SHARE = 4, 0.25
# The row count at which a table is first bucketed, and its initial bucket count. The count doubles whenever the table
# quadruples, which balances bucket count against bucket size: a billion rows use 1,024 buckets.
BUCKETED_ROWS, FIRST_BUCKETS = 2**16, 8
# A lookup uses up to this many pushdown scans, provided their Parquet pages cover at most this fraction of the table.
FILTERED_SCANS, FILTERED_SHARE = 32, 0.02


class Table:
    """A merge-on-read table under ``path`` with at most one row per ``key``.

    Data files are immutable. Inserts and upserts write only their own rows, and upserted rows supersede older ones at
    read time until enough accumulate to trigger compaction. Key and partition columns are stored in the manifest, so
    readers need only the path.

    An unpartitioned table is bucketed by key as it grows, and each file is sorted by key hash. Small lookups read a
    few Parquet pages, larger ones read the matching buckets, and neither shuffles the stored rows.

    A write that depends on an earlier read passes that version as ``read_at`` and fails if a newer version exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)
        self._blank = {
            "key": list(key),
            "partition_by": list(partition_by),
            "buckets": 1,
            "inserts": {},
            "upserts": {},
        }

    @property
    def version(self) -> int:
        """The number of commits to the table, or 0 if it does not exist."""
        return self._manifest()["version"]

    @property
    def foreign_writes(self) -> int:
        """The number of commits not made through this instance."""
        return self.version - self._log.own_commits

    @property
    def rows_written(self) -> int:
        """The number of rows in the table's files, including those superseded by upserts."""
        return sum(_all_folders(self._manifest()).values())

    def read(self) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        return self._rows(self._existing())

    def lookup(
        self, keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys``. If ``columns`` is given, select only those and the key."""
        manifest = self._existing()
        key = manifest["key"]
        candidates = self._covering(manifest, keys, columns)
        return (
            candidates
            if manifest["buckets"] > 1
            else candidates.join(keys.select(key).distinct(), key, "left_semi")
        )

    def covering(
        self, keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``lookup``, but the result may include extra rows and is meant to be joined to ``keys``.

        A table too small for bucketing is not worth filtering first.
        """
        return self._covering(self._existing(), keys, columns)

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table."""
        return self._without_stored(self._manifest(), rows)

    def ensure_columns(self, schema: str) -> None:
        """Create the table with ``schema``, or add any missing columns. New columns are null for existing rows."""
        manifest = self._manifest()
        existing_columns = manifest.get("columns", [])
        names = {column["name"] for column in existing_columns}
        missing_columns = [
            field.jsonValue()
            for field in StructType.fromDDL(schema)
            if field.name not in names
        ]
        if missing_columns:
            self._log.commit(manifest, columns=existing_columns + missing_columns)

    def replace(self, rows: DataFrame, read_at: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows. Rebucketing is deferred to a later write."""
        manifest = {
            **self._manifest(read_at),
            "columns": _serialize_schema(rows.schema),
            "upserts": {},
        }
        manifest["inserts"] = self._write(manifest, rows)
        self._log.commit(manifest)
        return self._rows(manifest)

    def insert_new(self, rows: DataFrame) -> int:
        """Insert the ``rows`` with new keys and return the number inserted. The input must be unique by key."""
        manifest = self._manifest()
        return self._extend(
            manifest, "inserts", self._without_stored(manifest, rows), rows.schema
        )

    def append(self, rows: DataFrame, read_at: int | None = None) -> int:
        """Like ``insert_new``, but skip the existence check for rows just filtered by ``without_stored``."""
        return self._extend(self._manifest(read_at), "inserts", rows, rows.schema)

    def upsert(self, rows: DataFrame, read_at: int | None = None) -> int:
        """Insert or replace ``rows`` by key and return the number written. The input must be unique by key."""
        manifest = self._manifest(read_at)
        return self._extend(
            manifest,
            "upserts",
            add(rows, _version=f"{manifest['version'] + 1}L"),
            rows.schema,
        )

    def compact(self) -> None:
        """Compact each bucket that has upserts or multiple folders into one folder. Old files are not deleted."""
        manifest = self._manifest()
        fragmented_buckets = {
            bucket
            for bucket, sizes in _group_by_bucket(manifest["inserts"]).items()
            if len(sizes) > 1
        }
        self._fold(
            manifest, fragmented_buckets | _group_by_bucket(manifest["upserts"]).keys()
        )

    def _manifest(self, expected_version: int | None = None) -> Manifest:
        manifest = {**self._blank, **self._log.latest()}
        if expected_version not in (None, manifest["version"]):
            raise FileExistsError(
                f"another job has written to {self._folder.path} meanwhile; run this one again"
            )
        return manifest

    def _existing(self) -> Manifest:
        if not (manifest := self._manifest())["version"]:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return manifest

    def _rows(self, manifest: Manifest) -> DataFrame:
        key = manifest["key"]
        names = _parse_manifest_schema(manifest).names
        bucketed = manifest["buckets"] > 1
        rows = self._scan(manifest, manifest["inserts"], bucketed=bucketed)
        if not manifest["upserts"]:
            return rows
        upserts = self._scan(
            manifest, manifest["upserts"], "_version", bucketed=bucketed
        )
        latest_upserts = (
            last_per_key(upserts, key, ["_version"])
            if len(manifest["upserts"]) > 1
            else upserts
        )
        num_upserts = sum(manifest["upserts"].values())
        unchanged = (
            rows.join(upserts, key, "left_anti")
            if bucketed
            else exclude_keys(rows, upserts, key, num_upserts)
        )
        return latest_upserts.select(names).unionByName(unchanged)

    def _scan(
        self,
        manifest: Manifest,
        folders: Collection[str],
        *hidden: str,
        bucketed: bool = False,
    ) -> DataFrame:
        schema = StructType(
            [
                *_parse_manifest_schema(manifest),
                *(StructField(name, LongType()) for name in hidden),
            ]
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        if bucketed:
            key = manifest["key"]
            buckets = manifest["buckets"]
            return read_bucketed(
                self.spark,
                self._folder.uri,
                _build_glob_patterns(folders, buckets),
                schema,
                key,
                buckets,
            )
        reader = self.spark.read.schema(schema)
        paths = [self._folder / name for name in folders]
        if manifest["partition_by"]:
            return (
                reader.option("basePath", self._folder / "data")
                .parquet(*paths)
                .selectExpr(*schema.names)
            )
        return reader.parquet(*paths)

    def _covering(
        self, manifest: Manifest, keys: DataFrame, columns: Sequence[str] | None
    ) -> DataFrame:
        names = (
            _parse_manifest_schema(manifest).names
            if columns is None
            else [*manifest["key"], *columns]
        )
        row_versions = self._versions_of(manifest, keys).select(*names, "_version")
        return (
            last_per_key(row_versions, manifest["key"], ["_version"])
            if manifest["upserts"]
            else row_versions
        ).select(names)

    def _versions_of(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        """Return all stored row versions for the keys in ``rows``. An unbucketed table may return extra rows."""
        key = manifest["key"]
        buckets = manifest["buckets"]
        folders = _all_folders(manifest)
        if buckets == 1:
            stored = self._scan(manifest, folders, "_version")
            return (
                stored
                if is_broadcastable(stored.select(key))
                else prefilter_by_keys(stored, rows, key)
            )
        cast_exprs = (
            f"try_cast({name} AS {_parse_manifest_schema(manifest)[name].dataType.simpleString()}) AS {name}"
            for name in key
        )
        lookup_keys, num_keys = materialize_with_metric(
            rows.selectExpr(*cast_exprs).distinct(), "count(*)"
        )
        pushdown_threshold = min(
            FILTERED_SCANS * FILTERED_KEYS,
            FILTERED_SHARE * sum(folders.values()) / PAGE_ROWS,
        )
        if num_keys > max(FILTERED_KEYS, pushdown_threshold):
            bucket_ids = {
                bucket
                for (bucket,) in lookup_keys.selectExpr(bucket_id_expr(key, buckets))
                .distinct()
                .collect()
            }
            stored = self._scan(
                manifest,
                _filter_by_buckets(folders, bucket_ids),
                "_version",
                bucketed=True,
            )
            return stored.join(lookup_keys, key, "left_semi")
        bucket_hash_pairs = sorted(
            set(
                lookup_keys.selectExpr(
                    bucket_id_expr(key, buckets), _hash(key, buckets)
                ).collect()
            )
        )
        scans = [self._scan(manifest, (), "_version", "_hash")]
        for bucket_ids, hashes in (
            zip(*batch, strict=True)
            for batch in batched(bucket_hash_pairs, FILTERED_KEYS)
        ):
            stored = self._scan(
                manifest,
                _filter_by_buckets(folders, set(bucket_ids)),
                "_version",
                "_hash",
            )
            scans.append(stored.filter(build_pushdown_filter("_hash", hashes)))
        return (
            union(scans).drop("_hash").join(F.broadcast(lookup_keys), key, "left_semi")
        )

    def _without_stored(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        if not _all_folders(manifest):
            return rows
        return rows.join(
            self._versions_of(manifest, rows).select(manifest["key"]),
            manifest["key"],
            "left_anti",
        )

    def _extend(
        self, manifest: Manifest, section: str, rows: DataFrame, schema: StructType
    ) -> int:
        if not manifest["key"]:
            raise ValueError(f"the table at {self._folder.path} has no key")
        manifest.setdefault("columns", _serialize_schema(schema))
        types = {
            field.name: field.dataType.simpleString()
            for field in _parse_manifest_schema(manifest)
        }
        if mismatched_columns := [
            field.name
            for field in schema
            if types.get(field.name) != field.dataType.simpleString()
        ]:
            raise ValueError(
                f"the table at {self._folder.path} lacks these columns or types them otherwise: {mismatched_columns}"
            )
        if new_folders := self._write(manifest, rows):
            self._log.commit(
                manifest, **{section: self._merged(manifest, section, new_folders)}
            )
            self._fold_due(self._manifest())
        elif not manifest["version"]:
            self._log.commit(manifest)
        return sum(new_folders.values())

    def _merged(
        self, manifest: Manifest, section: str, new_folders: FolderSizes
    ) -> FolderSizes:
        folders = manifest[section] | new_folders
        buckets_over_limit = (
            sizes
            for sizes in _group_by_bucket(folders).values()
            if len(sizes) > MAX_FOLDERS
        )
        if not (
            small_folders := {
                name
                for sizes in buckets_over_limit
                for name in sorted(sizes, key=sizes.get)[: MAX_FOLDERS // 2 + 1]
            }
        ):
            return folders
        if section == "upserts":
            rows = last_per_key(
                self._scan(manifest, small_folders, "_version"),
                manifest["key"],
                ["_version"],
            )
        else:
            rows = self._scan(manifest, small_folders)
        return _exclude_folders(folders, small_folders) | self._write(manifest, rows)

    def _fold_due(self, manifest: Manifest) -> None:
        inserts = _group_by_bucket(manifest["inserts"])
        buckets_to_compact = {
            bucket
            for bucket, sizes in _group_by_bucket(manifest["upserts"]).items()
            if len(sizes) >= FOLD_FOLDERS
            and sum(sizes.values()) > FOLD_SHARE * sum(inserts[bucket].values())
        }
        self._fold(manifest, buckets_to_compact)

    def _fold(self, manifest: Manifest, chosen: Collection[int]) -> None:
        """Compact only the ``chosen`` buckets, or rebucket the whole table if it has outgrown its bucket count."""
        if (buckets := _target_bucket_count(manifest)) > manifest["buckets"]:
            chosen = range(manifest["buckets"])
        if chosen:
            old_folders = {
                section: _filter_by_buckets(manifest[section], chosen)
                for section in ("inserts", "upserts")
            }
            new_folders = self._write(
                {**manifest, "buckets": buckets},
                self._rows({**manifest, **old_folders}),
            )
            inserts, upserts = (
                _exclude_folders(manifest[section], folders)
                for section, folders in old_folders.items()
            )
            self._log.commit(
                manifest,
                buckets=buckets,
                inserts=inserts | new_folders,
                upserts=upserts,
            )

    def _write(self, manifest: Manifest, rows: DataFrame) -> FolderSizes:
        load_folder = self._log.new_data_folder()
        key = manifest["key"]
        buckets = manifest["buckets"]
        if buckets == 1:
            observed_rows = rows.observe(
                observation := Observation(), F.expr("count(*) AS written")
            )
            observed_rows.write.parquet(
                self._folder / load_folder, partitionBy=manifest["partition_by"] or None
            )
            return (
                {load_folder: num_rows}
                if (num_rows := observation.get["written"])
                else {}
            )
        bucketed_rows = add(
            rows, _hash=_hash(key, buckets), _bucket=bucket_id_expr(key, buckets)
        ).repartition("_bucket")
        writer = bucketed_rows.write.partitionBy("_bucket").sortBy("_hash")
        write_bucketed(
            self.spark, writer, f"{self._folder.uri}/{load_folder}", key, buckets
        )
        written_rows = self.spark.read.schema("_hash BIGINT, _bucket INT").parquet(
            self._folder / load_folder
        )
        return {
            f"{load_folder}/_bucket={bucket}": size
            for bucket, size in written_rows.groupBy("_bucket").count().collect()
        }


def _hash(key: Sequence[str], buckets: int) -> str:
    """Build a key hash expression prefixed with the bucket ID, so page min/max ranges never overlap across buckets."""
    return f"(BIGINT({bucket_id_expr(key, buckets)}) << 44) + (xxhash64({listed(key)}) >>> 20)"


def _target_bucket_count(manifest: Manifest) -> int:
    doublings = (
        isqrt(sum(_all_folders(manifest).values()) // BUCKETED_ROWS).bit_length() - 1
    )
    if doublings < 0 or manifest["partition_by"] or not manifest["key"]:
        return manifest["buckets"]
    return max(FIRST_BUCKETS << doublings, manifest["buckets"])


def _all_folders(manifest: Manifest) -> FolderSizes:
    return manifest["inserts"] | manifest["upserts"]


def _bucket(folder: str) -> int:
    return int(folder.partition("_bucket=")[2] or 0)


def _group_by_bucket(folders: FolderSizes) -> dict[int, FolderSizes]:
    folders_by_bucket = defaultdict(dict)
    for name, size in folders.items():
        folders_by_bucket[_bucket(name)][name] = size
    return folders_by_bucket


def _filter_by_buckets(folders: FolderSizes, buckets: Collection[int]) -> FolderSizes:
    return {name: size for name, size in folders.items() if _bucket(name) in buckets}


def _build_glob_patterns(folders: Collection[str], buckets: int) -> set[str]:
    """Build globs for ``folders``. A write with all buckets selected becomes one wildcard, which needs one listing."""
    parents = {name: name.rpartition("/")[0] for name in folders}
    counts = Counter(parents.values())
    return {
        f"{parent}/_bucket=*" if counts[parent] == buckets else name
        for name, parent in parents.items()
    }


def _exclude_folders(folders: FolderSizes, names: Collection[str]) -> FolderSizes:
    return {name: size for name, size in folders.items() if name not in names}


def _serialize_schema(schema: StructType) -> list[dict[str, Any]]:
    return schema.toNullable().jsonValue()["fields"]


def _parse_manifest_schema(manifest: Manifest) -> StructType:
    return StructType.fromJson({"fields": manifest["columns"]})
