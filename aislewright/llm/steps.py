"""Materialize intermediate results of corpus jobs in the shared checkpoint directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aislewright.sources.scratch import scratch_path

# Applied only while writing a step. Its shuffle files are as large as the corpus and are not needed afterwards.
_WRITE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.compression.codec.zstd.level": 1,
}
# Parquet buffers 100 rows before checking the row group size, and Spark decodes up to 4,096 rows of a group at once.
# Statistics would keep each group's min and max values, here the row itself, in memory until the file is closed.
_SINGLE_ROW_GROUP_OPTIONS = _PARQUET_OPTIONS | {
    "parquet.block.row.count.limit": 1,
    "parquet.column.statistics.enabled": False,
    "parquet.enable.dictionary": False,
}


def written(
    frame: DataFrame, path: str | None = None, large_rows: bool = False
) -> DataFrame:
    """Materialize ``frame`` at ``path`` or in a scratch directory, clean up its shuffle files, and read it back.

    Set ``large_rows`` for multi-megabyte rows, so that tasks hold only one row at a time when writing or reading.
    """
    spark = frame.sparkSession
    path = path or scratch_path(spark, "step")
    with _settings(spark, _WRITE_SPARK_CONF):
        frame.write.options(
            **(_SINGLE_ROW_GROUP_OPTIONS if large_rows else _PARQUET_OPTIONS)
        ).parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
