"""Helpers for reading file streams and running streaming jobs."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aislewright.sources.schemas import INPUT_SCHEMAS
from aislewright.sources.scratch import scratch_scope

BATCH_BYTES = 16 * 2**30


def read_input_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``/``name``, using that input's declared schema.

    A backlog is processed oldest file first, in micro-batches of about ``batch_bytes``. Pass None for no size limit.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{landing_dir}/{name}", recursiveFileLookup=True)


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[..., Any], *args: Any
) -> DataStreamWriter:
    """Return a writer that calls ``handler(batch, *args)`` on each micro-batch and cleans up its scratch folders.

    If ``stream`` is an aggregate, each micro-batch contains only the updated groups.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, *args)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_path``.

    With a trigger ``interval`` such as '1 minute', it runs until stopped. Otherwise it processes all available data
    and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
