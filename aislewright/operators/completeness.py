"""Completeness metrics for extracted records, with alerts on fill rate regressions."""

from pyspark.sql import DataFrame

from aislewright.frames import to_select_exprs, aggregate_by, listed, sql
from aislewright.functions.expressions import matching_condition_names, quoted
from aislewright.functions.stored import is_valid_price
from aislewright.functions.text import NOT_FOUND, null_if_missing, fill_not_found
from aislewright.sources.schemas import DETAIL_FIELDS, MEASURE_COLUMNS

# Alert when a field's fill rate drops below this fraction (numerator, denominator) of the previous run's rate.
ALERT_RATIO = (3, 4)

_PRESENCE_CONDITIONS = {
    "n_products": "true",
    "with_price": "price IS NOT NULL",
    "with_description": "description IS NOT NULL",
    "with_images": "size(images) > 0",
    "with_dimensions": "length_m IS NOT NULL AND width_m IS NOT NULL AND thickness_m IS NOT NULL",
    "with_volume": "volume_m3 IS NOT NULL",
    "with_weight": "weight_kg IS NOT NULL",
    "with_type": "product_type IS NOT NULL",
    "with_material": "material IS NOT NULL",
}


def audit_records(details_df: DataFrame) -> DataFrame:
    """List the extracted and missing fields of each detail record. A zero price or measure is in neither list."""
    is_missing = {
        field: f"{field} <=> {quoted(NOT_FOUND)}"
        for field in DETAIL_FIELDS
        if field != "price_inc_vat"
    }
    is_zero = {field: f"{field} <=> '0.0'" for field in (*MEASURE_COLUMNS, "volume_m3")}
    is_zero["price_inc_vat"] = "price_inc_vat <=> 0"
    is_extracted = {
        field: f"NOT ({is_missing.get(field, 'false')} OR {is_zero.get(field, 'false')})"
        for field in DETAIL_FIELDS
    }
    field_list_exprs = to_select_exprs(
        extracted_fields=matching_condition_names(is_extracted),
        missing_fields=matching_condition_names(is_missing),
    )
    audit_df = details_df.selectExpr("detail_id", "link", *field_list_exprs).distinct()
    return audit_df.selectExpr(
        "detail_id",
        "link",
        "size(extracted_fields) AS extracted_count",
        "extracted_fields",
        "missing_fields",
    )


def completeness_by_brand(catalogue_df: DataFrame) -> DataFrame:
    """Count the typed products with each attribute populated, per lowercased brand plus an 'ALL' total row."""
    return sql(
        f"""
        WITH brands AS (
            SELECT {fill_not_found("lower(brand)")} AS brand,
                {listed(f"count_if({condition}) AS {name}" for name, condition in _PRESENCE_CONDITIONS.items())}
            FROM @catalogue GROUP BY 1)
        SELECT false AS is_total, * FROM brands
        UNION ALL
        SELECT true, 'ALL', {listed(f"coalesce(sum({name}), 0)" for name in _PRESENCE_CONDITIONS)} FROM brands
        """,
        catalogue=catalogue_df,
    )


def compute_fill_rates(details_df: DataFrame) -> DataFrame:
    """Compute each field's fill rate per run, with the previous run's rate and an ``alert`` flag for sharp drops."""
    has_value = {
        field: f"{null_if_missing(field)} IS NOT NULL" for field in DETAIL_FIELDS
    }
    has_value["price_inc_vat"] = is_valid_price("price_inc_vat")
    flags_df = details_df.selectExpr(
        "detail_id", "run_id", *to_select_exprs(**has_value)
    ).distinct()
    run_counts_df = aggregate_by(
        flags_df,
        ["run_id"],
        n_records="count(*)",
        **{field: f"count_if({field})" for field in DETAIL_FIELDS},
    )
    numerator, denominator = ALERT_RATIO
    # Each window partition has one row per run. Rates are cross-multiplied so that rounding cannot affect an alert.
    return sql(
        f"""
        SELECT run_id, field_name, n_records, filled, filled / n_records AS fill_rate,
            lag(filled / n_records) OVER runs AS previous_rate,
            (CAST(filled AS DECIMAL(18)) * lag(n_records) OVER runs * {denominator}
                < CAST(n_records AS DECIMAL(18)) * lag(filled) OVER runs * {numerator}) IS TRUE AS alert
        FROM @runs UNPIVOT (filled FOR field_name IN ({listed(DETAIL_FIELDS)}))
        WINDOW runs AS (PARTITION BY field_name ORDER BY run_id)
        """,
        runs=run_counts_df,
    )
