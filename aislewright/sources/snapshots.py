"""Store each run's current CSV snapshot, with atomic overwrites and appends."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import sql
from aislewright.sources.folders import CommitLog, Folder

# Each part file has the header and about this many records, so it can be opened in a spreadsheet or read as one value.
RECORDS_PER_FILE = 20_000

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


class SnapshotShape(NamedTuple):
    """A run's record and column counts. ``quote_all`` protects a header that looks like a BOM."""

    size: int
    width: int
    quote_all: bool = False


class SnapshotStore:
    """The current CSV snapshot of every run under ``path``. Readers never see partial writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)

    def publish(
        self,
        records: DataFrame,
        headers: DataFrame,
        shapes: Mapping[int, SnapshotShape],
        append_run_ids: Collection[int] = (),
        high_water_mark: int = 0,
    ) -> None:
        """Write the ``records`` and ``headers``, both with columns (run_id, cells), of all runs in ``shapes``.

        Snapshots of runs in ``append_run_ids`` are appended to; the others are overwritten. Runs with the same column
        count and quoting are written in one job, whose tasks assign the final file names. ``high_water_mark`` is stored
        so the caller can track progress.
        """
        sizes_by_format = defaultdict(dict)
        for run_id, (size, *csv_format) in shapes.items():
            if size:
                sizes_by_format[tuple(csv_format)][run_id] = size
        manifest = self._log.latest()
        runs = manifest.get("runs", {})
        for csv_format, sizes in sizes_by_format.items():
            folder = self._write(records, headers, sizes, *csv_format)
            for run_id, size in sizes.items():
                existing = runs.get(str(run_id), {}) if run_id in append_run_ids else {}
                folders = [*existing.get("folders", []), f"{folder}/run={run_id}"]
                runs[str(run_id)] = {
                    "folders": folders,
                    "records": existing.get("records", 0) + size,
                    "mark": high_water_mark,
                }
        if sizes_by_format:
            self._log.commit(manifest, runs=runs)

    def folders(self) -> dict[int, list[str]]:
        """Return each run's current CSV folders. A run has more than one only after an append."""
        return {
            run_id: [self._folder / name for name in run["folders"]]
            for run_id, run in self._runs().items()
        }

    def sizes(self) -> dict[int, int]:
        """Return the record count of each run's current snapshot."""
        return {run_id: run["records"] for run_id, run in self._runs().items()}

    def marks(self) -> dict[int, int]:
        """Return the last published high-water mark of each run."""
        return {run_id: run["mark"] for run_id, run in self._runs().items()}

    def files(self) -> DataFrame:
        """Return one row per current CSV file, with ``run_id`` and ``content``."""
        folders = [
            folder for run_folders in self.folders().values() for folder in run_folders
        ]
        if not folders:
            return self.spark.sql(
                "SELECT BIGINT(NULL) AS run_id, STRING(NULL) AS content LIMIT 0"
            )
        run_id_expr = "BIGINT(regexp_extract(_metadata.file_path, '=(-?[0-9]+)/[^/]+$', 1)) AS run_id"
        return self.spark.read.text(folders, wholetext=True).selectExpr(
            run_id_expr, "value AS content"
        )

    def _write(
        self,
        records: DataFrame,
        headers: DataFrame,
        sizes: Mapping[int, int],
        num_columns: int,
        quote_all: bool,
    ) -> str:
        num_tasks = sum(sizes.values()) // RECORDS_PER_FILE + min(
            len(sizes), self.spark.sparkContext.defaultParallelism
        )
        layout = ", ".join(
            f"({run_id}L, {-(-size // RECORDS_PER_FILE)})"
            for run_id, size in sizes.items()
        )
        # A task writes one file per run, so each part of a run goes to a different task, with a header as its first row.
        rows = sql(
            f"""
            WITH layout(run_id, parts) AS (VALUES {layout})
            SELECT run_id AS run, is_record, cells, INT(pmod(run_id % {num_tasks} + part, {num_tasks})) AS task
            FROM (
                SELECT run_id, false AS is_record, cells, explode(sequence(0, parts - 1)) AS part
                FROM @headers JOIN layout USING (run_id)
                UNION ALL
                SELECT /*+ BROADCAST(layout) */ run_id, true, cells, pmod(xxhash64(records.*), parts)
                FROM @records records JOIN layout USING (run_id))
            """,
            headers=headers,
            records=records.filter(f"run_id IN ({', '.join(map(str, sizes))})"),
        )
        # In a single-column file, a null would be written as a blank line, which is not read as a record.
        cell_exprs = (
            [f"cells[{n}] AS cell{n}" for n in range(num_columns)]
            if num_columns > 1
            else ["nvl(get(cells, 0), '') AS cell"]
        )
        partitioned = (
            rows.repartitionById(num_tasks, "task")
            .sortWithinPartitions("run", "is_record")
            .selectExpr("run", *cell_exprs)
        )
        writer = partitioned.write.partitionBy("run").option("maxRecordsPerFile", 0)
        folder = self._log.new_data_folder()
        writer.csv(self._folder / folder, quoteAll=quote_all, **_CSV_OPTIONS)
        return folder

    def _runs(self) -> dict[int, dict]:
        return {
            int(run_id): run
            for run_id, run in self._log.latest().get("runs", {}).items()
        }
