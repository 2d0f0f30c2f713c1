"""Sketches for approximate distinct counts and quantiles over large tables."""

from pyspark.sql import DataFrame

from aislewright.frames import aggregate_by, sql
from aislewright.functions.stored import is_valid_price
from aislewright.functions.text import fill_not_found

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
HLL_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_link_sketches(listing_records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the links per run and department. Sketches can be merged in any grouping."""
    # Hash the links first because hll_sketch_agg ignores empty strings.
    return aggregate_by(
        listing_records,
        ["run_id", "dept_id"],
        sketch=f"hll_sketch_agg(xxhash64(link), {HLL_LG_K})",
    )


def estimate_distinct_links(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct link count per run and department, per run, per department and overall."""
    return sql(
        """
        SELECT run_id, dept_id, hll_sketch_estimate(hll_union_agg(sketch)) AS approx_links
        FROM @sketches GROUP BY GROUPING SETS ((run_id, dept_id), run_id, dept_id)
        UNION ALL
        SELECT NULL, NULL, hll_sketch_estimate(hll_union_agg(sketch)) FROM @sketches
        """,
        sketches=sketches,
    )


def estimate_price_quantiles(detail_records: DataFrame) -> DataFrame:
    """Return the count of records with a valid price and the approximate p10, p50 and p90 prices per product type."""
    prices_df = detail_records.filter(is_valid_price("price_inc_vat")).selectExpr(
        "detail_id",
        f"{fill_not_found('product_type')} AS product_type",
        "price_inc_vat",
    )
    quantiles_df = aggregate_by(
        prices_df.distinct(),
        ["product_type"],
        readings="count(*)",
        prices=f"approx_percentile(price_inc_vat, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})",
    )
    return quantiles_df.selectExpr(
        "product_type",
        "readings",
        "prices[0] AS p10",
        "prices[1] AS p50",
        "prices[2] AS p90",
    )
