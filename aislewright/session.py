"""Build the SparkSession for the CLI, or apply the required settings to an existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correct results. Real-world JSON-LD contains duplicate keys, which Spark rejects by default.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Approximate limit on the HTML sent to a Python worker per batch, as parsed pages use many times their raw size.
PAGE_BATCH_BYTES = 2 * 2**20

SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle: one URL can account for a third of all rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A catalogue run generates over 250 classes. With the default cache size of 100, later steps recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Pages are large, so use smaller Arrow batches than Spark's default.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Streaming state is never evicted, so keep it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "aislewright", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS`` and any ``overrides``. The master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a session and cap its Arrow batch size at ``PAGE_BATCH_BYTES``.

    Entry points that read pages call this; operators never do.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if spark._jconf.arrowMaxBytesPerBatch() > PAGE_BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PAGE_BATCH_BYTES)
    return spark
