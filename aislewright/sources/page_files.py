"""Read fetched pages from the JSON Lines files that a fetcher writes to the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.sources.schemas import PAGE_SCHEMA


def stream_page_files(
    spark: SparkSession, landing_path: str, batch_bytes: int
) -> DataFrame:
    """Stream records from the landing folder. Lines that do not match the schema are kept in ``unreadable_line``."""
    reader = spark.readStream.schema(
        f"page_kind STRING, {PAGE_SCHEMA}, unreadable_line STRING"
    )
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.json(
        landing_path,
        columnNameOfCorruptRecord="unreadable_line",
        recursiveFileLookup=True,
    )
