"""Helpers for comparing results and building small test inputs."""

import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewright.sources.schemas import INPUT_SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    rows = (
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns or "*"))
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def walk_plan(node):
    """Return an executed plan node and all its descendants, unwrapping AQE nodes."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return walk_plan(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return walk_plan(node.plan())
    return [
        node,
        *(
            child
            for i in range(node.children().size())
            for child in walk_plan(node.children().apply(i))
        ),
    ]


def find_executed_nodes(df, prefix):
    """Execute ``df`` and return the plan nodes of its last query whose names start with ``prefix``."""
    df.collect()
    return [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(prefix)
    ]


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of shuffle records written by its last query."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_executed_nodes(df, "Exchange")
    )


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows output by the Parquet scans in its last query."""
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in find_executed_nodes(df, "Scan parquet")
    )


def run_sql(statement, data_dir, tables=INPUT_SCHEMAS):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in tables:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for row, expected_row in zip(actual, expected, strict=False):
        assert row.keys() == expected_row.keys()
        diffs = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_equal(row[col], expected_row[col])
        }
        assert not diffs, f"(actual, expected) {diffs} in {expected_row}"
    assert len(actual) == len(expected)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    values = [value for _, value in sorted(row.items())]
    return [str(v) for v in values if not isinstance(v, float)], [
        v for v in values if isinstance(v, float)
    ]


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_inputs(data_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def evaluate_expr(spark, expression, texts):
    """Evaluate a SQL expression over the ``text`` column for each value in ``texts``, preserving order."""
    indexed_df = make_df(spark, "n INT, text STRING", enumerate(texts))
    return [
        value
        for _, value in collect_sorted_tuples(indexed_df, "n", f"{expression} AS value")
    ]
