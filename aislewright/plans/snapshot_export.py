"""Jobs that write CSV snapshots."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from aislewright.frames import aggregate_by, listed
from aislewright.functions.expressions import quoted
from aislewright.functions.json_text import get_member_texts_by_expr
from aislewright.operators.keyed import lookup
from aislewright.sources.schemas import RECORD_KEYS, SNAPSHOT_COLUMNS
from aislewright.sources.scratch import materialize
from aislewright.sources.snapshots import SnapshotShape, SnapshotStore

_DEFAULT_HEADER = (
    f"array({listed(quoted(RECORD_KEYS[column]) for column in SNAPSHOT_COLUMNS)})"
)


def export_products(
    store_rows: DataFrame,
    snapshot_path: str,
    run_id: int,
    min_rows: int = 1,
    extend: bool = False,
    mark: int = 0,
) -> SnapshotStore:
    """Write rows in the store schema as the snapshot of ``run_id``, or append them to it if ``extend`` is set.

    Nothing is published for fewer than ``min_rows`` rows. The rows are counted first, so pass a materialized DataFrame.
    """
    cells = listed(
        "STRING(DOUBLE(price))" if column == "price" else column
        for column in SNAPSHOT_COLUMNS
    )
    spark = store_rows.sparkSession
    run_id_expr = f"{run_id}L AS run_id"
    snapshots = SnapshotStore(spark, snapshot_path)
    if (n_rows := store_rows.count()) >= min_rows:
        records = store_rows.selectExpr(run_id_expr, f"array({cells}) AS cells")
        header = spark.range(1, numPartitions=1).selectExpr(
            run_id_expr, f"{_DEFAULT_HEADER} AS cells"
        )
        snapshots.publish(
            records,
            header,
            {run_id: SnapshotShape(n_rows, len(SNAPSHOT_COLUMNS))},
            [run_id] * extend,
            mark,
        )
    return snapshots


def get_record_keys(records: DataFrame) -> DataFrame:
    """Return the distinct (run_id, key) pairs in ``save_records`` rows."""
    return records.selectExpr("run_id", "explode(record.keys) AS key").distinct()


def export_records(
    records: DataFrame,
    snapshot_path: str,
    keys: DataFrame | None = None,
    extend: Collection[int] = (),
    mark: int = 0,
) -> SnapshotStore:
    """Write each run's ``save_records`` rows as its snapshot, or append them if the run is in ``extend``.

    A run's header lists its ``keys``, by default those of its records: standard keys in their default order, then any
    others alphabetically. Headers stay in a table; only each run's ``SnapshotShape`` is collected to the driver.
    """
    runs = aggregate_by(records, ["run_id"], size="count(*)")
    run_keys = aggregate_by(
        get_record_keys(records) if keys is None else keys,
        ["run_id"],
        found="sort_array(collect_set(key))",
    )
    header_expr = f"nvl(array_union(array_intersect({_DEFAULT_HEADER}, found), found), array()) AS header"
    runs = materialize(
        runs.join(run_keys, "run_id", "left").selectExpr("run_id", "size", header_expr)
    )
    records_with_header = lookup(
        records, runs.drop("size"), ["run_id"], spread_by="save_id", how="inner"
    )
    shapes = runs.selectExpr(
        "run_id",
        "size",
        "size(header)",
        r"startswith(get(header, 0), '\uFEFF') IS TRUE",
    )
    snapshots = SnapshotStore(records.sparkSession, snapshot_path)
    snapshots.publish(
        records_with_header.selectExpr(
            "run_id",
            "save_id",
            f"{get_member_texts_by_expr('record', 'header')} AS cells",
        ),
        runs.selectExpr("run_id", "header AS cells"),
        {run_id: SnapshotShape(*shape) for run_id, *shape in shapes.collect()},
        extend,
        mark,
    )
    return snapshots
