"""Replay stored tables through a streaming job to backfill its outputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aislewright.frames import add
from aislewright.sources.folders import Folder
from aislewright.sources.inputs import read_input
from aislewright.sources.scratch import scratch_path
from aislewright.streaming.runner import read_input_stream, start

# Small row groups let Spark split a delivery across many tasks even when it has few files.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(
    spark: SparkSession,
    data_dir: str,
    input_names: Sequence[str],
    job: Callable[..., DataStreamWriter],
    *,
    in_order: bool = False,
    num_deliveries: int = 3,
) -> None:
    """Run ``job``, which takes one stream per input, over all rows of the input tables.

    Rows are staged unchanged in ``num_deliveries`` partitions, which are delivered to the landing directory one at a
    time. The job stops after each delivery and resumes from its checkpoint, which bounds the micro-batch size. With
    ``in_order``, rows are range-partitioned by the table's first column, its arrival sequence number.
    """
    root = Folder(spark, scratch_path(spark, "replay"))
    for name in input_names:
        df = read_input(spark, data_dir, name)
        staged = add(df, delivery=_delivery_number_expr(df, num_deliveries, in_order))
        staging_writer = staged.write.partitionBy("delivery").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        staging_writer.parquet(root / f"staged/{name}")
        Folder(spark, root / f"landing/{name}").create()
    # Files within a delivery are unordered, so a delivery must not be split across micro-batches.
    writer = job(
        *(
            read_input_stream(spark, root / "landing", name, batch_bytes=None)
            for name in input_names
        )
    )
    for partition_dir in (f"delivery={i}" for i in range(num_deliveries)):
        for name in input_names:
            if partition_dir in root.names(f"staged/{name}/*"):
                root.rename(
                    f"staged/{name}/{partition_dir}", f"landing/{name}/{partition_dir}"
                )
        start(writer, root / "checkpoint").awaitTermination()


def _delivery_number_expr(df: DataFrame, num_deliveries: int, in_order: bool) -> str:
    sequence_col = df.columns[0]
    if not in_order:
        return f"pmod(xxhash64({sequence_col}), {num_deliveries})"
    boundaries = df.approxQuantile(
        sequence_col, [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    return " + ".join(
        [
            f"0 * {sequence_col}",
            *(f"INT({sequence_col} > {int(boundary)})" for boundary in boundaries),
        ]
    )
