"""Data quality reports that identify gaps in the specification parsing rules."""

from pyspark.sql import DataFrame

from aislewright.frames import add_columns_without_inlining, aggregate_by, listed, sql
from aislewright.functions.expressions import quoted, map_lookup
from aislewright.functions.units import parse_si_quantity
from aislewright.operators.specs import DIMENSION_TARGETS, read_amounts, route

RELATIVE_TOLERANCE = 1e-6

_MEASURE_KINDS = dict.fromkeys(DIMENSION_TARGETS, "length") | {
    "volume": "volume",
    "coverage": "area",
}


def find_unmapped_keys(spec_rows: DataFrame) -> DataFrame:
    """Return keys that map to no attribute, with row, product and value counts and the value most products have."""
    return sql(
        """
        WITH uses AS (
            SELECT spec_key, target, spec_value, url, count(*) AS n_rows
            FROM (SELECT DISTINCT sheet_id, pos, url, spec_key, spec_value, target FROM @rows)
            WHERE target IN ('unmapped', 'ignored')
            GROUP BY ALL),
        margins AS (
            SELECT spec_key, target, spec_value, url, sum(n_rows) AS n_rows, count(*) AS partners
            FROM uses GROUP BY spec_key, target, GROUPING SETS (spec_value, url))
        SELECT spec_key, target, sum(n_rows) FILTER (WHERE url IS NOT NULL) AS n_rows,
            count(url) AS n_urls, count(spec_value) AS n_values,
            min_by(spec_value, struct(-partners, spec_value)) FILTER (WHERE url IS NULL) AS top_value
        FROM margins GROUP BY spec_key, target
        """,
        rows=route(spec_rows),
    )


def find_misparsed_measures(spec_rows: DataFrame) -> DataFrame:
    """Return simple measure strings, such as '5L' or '7.5 m²', that the lenient parser misreads or rejects."""
    measure_rows = (
        route(spec_rows)
        .filter(f"target IN ({listed(map(quoted, _MEASURE_KINDS))})")
        .transform(read_amounts)
        .selectExpr(
            "sheet_id",
            "pos",
            f"{map_lookup('target', _MEASURE_KINDS)} AS measure",
            "spec_value",
            "amount",
        )
    )
    parsed_values = aggregate_by(
        measure_rows.distinct(),
        ["measure", "spec_value"],
        read_value="max(amount)",
        n_rows="count(*)",
    )
    exceeds_tolerance = (
        f"abs(read_value - true_value) > {RELATIVE_TOLERANCE}D * true_value"
    )
    return (
        add_columns_without_inlining(
            parsed_values, true_value=parse_si_quantity("measure", "spec_value")
        )
        .filter(
            f"true_value IS NOT NULL AND (read_value IS NULL OR {exceeds_tolerance})"
        )
        .selectExpr("measure", "spec_value", "read_value", "true_value", "n_rows")
    )


def find_frequent_values(
    spec_rows: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return candidate catalogue filters: key-value pairs found in at least 1 / ``support_denominator`` of all rows.

    Counts are exact because deduplication already requires a full shuffle, and counting afterwards is cheap.
    """
    return sql(
        f"""
        WITH pairs AS (
            SELECT spec_key, spec_value, count(*) AS approx_rows
            FROM (SELECT DISTINCT sheet_id, pos, spec_key, spec_value FROM @rows WHERE target IS NOT NULL)
            GROUP BY ALL)
        SELECT * FROM pairs WHERE approx_rows * {support_denominator} >= (SELECT sum(approx_rows) FROM pairs)
        """,
        rows=route(spec_rows),
    )
