"""Materialize intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from aislewright.sources.folders import Folder

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_scratch_root().name
    path = f"{root.rstrip('/')}/{prefix}-{uuid4()}"
    if (tracked_paths := _scoped_scratch_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. DataFrames built in it must not be used afterwards."""
    tracked_paths: list[str] = []
    token = _scoped_scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        # Recursive deletion is safe: the list contains only unique paths generated by ``scratch_path``.
        for folder in (Folder(spark, path) for path in tracked_paths):
            folder.file_system.delete(folder.location, True)


def materialize(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    This truncates the lineage like ``checkpoint()``, but Parquet allows column pruning and lets Spark plan the next
    join from the actual data size.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of ``agg_expr``, observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, F.expr(f"{agg_expr} AS value")))
    return materialized, observation.get["value"]


def materialize_with_stats(df: DataFrame, *agg_exprs: str) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and return it with its ``rows`` count, estimated ``bytes`` and the aliased ``agg_exprs``."""
    size_expr = (
        f"nvl(sum(octet_length(to_json(struct({', '.join(df.columns)})))), 0) AS bytes"
    )
    return materialize_with_metric(
        df, f"struct({', '.join(['count(*) AS rows', size_expr, *agg_exprs])})"
    )


@cache
def _get_local_scratch_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="aislewright-", ignore_cleanup_errors=True)
