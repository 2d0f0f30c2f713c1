"""Read and write bucketed Parquet folders, which can be joined on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each read or write registers the files as an external table just
long enough to plan the operation. Dropping the table leaves the files intact, and no session depends on another's
catalog.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from aislewright.frames import listed
from aislewright.functions.expressions import quoted

# Up to FILTERED_KEYS keys are pushed down to the scan, which then reads one Parquet page of PAGE_ROWS rows per key.
FILTERED_KEYS, PAGE_ROWS = 512, 256


def bucket_id_expr(key: Sequence[str], buckets: int) -> str:
    """Return a SQL expression for the bucket ID that Spark assigns to a row."""
    return f"pmod(hash({listed(key)}), {buckets})"


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    key: Sequence[str],
    buckets: int,
) -> None:
    """Write bucketed Parquet to the new folder ``path``. Each task writes one file per bucket it has rows for."""
    with _temp_table_name(spark) as table_name:
        writer = writer.bucketBy(buckets, *key).option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    root: str,
    folders: Iterable[str],
    schema: StructType,
    key: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read the bucketed files directly in one or more ``folders`` under ``root``, possibly from different writes."""
    bucket_clause = f"CLUSTERED BY ({listed(key)}) INTO {buckets} BUCKETS"
    location = f"{root}/{{{','.join(folders)}}}"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {quoted(location)}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"aislewright_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
