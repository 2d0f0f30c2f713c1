"""Validate the default kg-to-m3 conversion factor against aggregate products that specify both weight and volume."""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by
from aislewright.functions.units import AGGREGATE_M3_PER_KG, find_aggregate_word


def fit_densities(catalogue: DataFrame) -> DataFrame:
    """Fit ``m3_per_kg`` per aggregate keyword by least squares with no intercept, and add its ratio to the default."""
    measured_df = catalogue.filter(
        "volume_source = 'spec' AND volume_m3 > 0 AND weight_kg > 0"
    )
    coefficients_df = aggregate_by(
        add(measured_df, word=find_aggregate_word("name")).filter("word IS NOT NULL"),
        ["word"],
        n_products="count(*)",
        m3_per_kg="try_divide(sum(weight_kg * volume_m3), sum(weight_kg * weight_kg))",
    )
    return add(coefficients_df, ratio_to_default=f"m3_per_kg / {AGGREGATE_M3_PER_KG}D")
