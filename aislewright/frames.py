"""Helpers for building DataFrames from SQL expression strings."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sql(statement: str, **frames: DataFrame) -> DataFrame:
    """Run a SQL statement in which ``@name`` refers to the DataFrame passed as ``name``."""
    template = statement.replace("{", "{{").replace("}", "}}")
    template = re.sub(rf"(?<=\s)@({'|'.join(frames)})\b", r"{\1}", template)
    return next(iter(frames.values())).sparkSession.sql(template, **frames)


def add(df: DataFrame, **columns: str) -> DataFrame:
    """Append new columns. Each expression may reference columns defined before it."""
    return df.selectExpr("*", *to_select_exprs(**columns))


def add_columns_without_inlining(df: DataFrame, **columns: str) -> DataFrame:
    """Append expensive columns without letting a downstream filter recompute them.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference. Spark does not push
    such a filter below a generator, so the columns are produced by a single-row generator.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({listed(to_select_exprs(**columns))})))"
    )


def to_select_exprs(**columns: str) -> list[str]:
    """Convert ``name=expression`` pairs to ``selectExpr`` arguments."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def aggregate_by(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, to_select_exprs(**aggregates)))


def union(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows is empty."""
    return spark.range(0).drop("id").limit(0).to(schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without executing it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def listed(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated SQL list."""
    return ", ".join(expressions)
