"""Unit price comparison and price outlier detection for the typed catalogue."""

from pyspark.sql import DataFrame

from aislewright.frames import aggregate_by, listed, sql
from aislewright.operators.keyed import lookup, with_running_aggregates

# Maps each pricing unit to the catalogue column that holds the amount in that unit.
UNIT_AMOUNT_COLUMNS = {
    "kg": "weight_kg",
    "m": "length_m",
    "m2": "coverage_m2",
    "m3": "volume_m3",
    "piece": "pieces",
}


def with_unit_prices(catalogue: DataFrame) -> DataFrame:
    """Unpivot priced products to a row per unit with a positive amount, adding unit, amount, unit_price and derived."""
    stack_args = listed(
        f"'{unit}', CAST({column} AS DOUBLE)"
        for unit, column in UNIT_AMOUNT_COLUMNS.items()
    )
    return sql(
        f"""
        SELECT *, CAST(price AS DOUBLE) / amount AS unit_price, unit = 'm3' AND volume_source <> 'spec' AS derived
        FROM @catalogue LATERAL VIEW stack({len(UNIT_AMOUNT_COLUMNS)}, {stack_args}) AS unit, amount
        WHERE price IS NOT NULL AND amount > 0
        """,
        catalogue=catalogue,
    )


def rank_by_unit_price(catalogue: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` lowest unit prices per product type and unit, with the number of ``offers`` compared."""
    # Spark applies the rank limit within each task before the shuffle, so a common product type does not cause skew.
    return sql(
        f"""
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY product_type, unit ORDER BY round(unit_price, 6), url) AS place
            FROM @offers)
        SELECT product_type, unit, place, url, name, brand, unit_price, offers
        FROM ranked
        JOIN (SELECT product_type, unit, count(*) AS offers FROM @offers GROUP BY ALL) USING (product_type, unit)
        WHERE place <= {top_n}
        """,
        offers=with_unit_prices(catalogue.filter("product_type IS NOT NULL")),
    )


def find_price_outliers(
    catalogue: DataFrame, factor: int = 10, min_group_size: int = 3
) -> DataFrame:
    """Find products priced more than ``factor`` times above or below the exact median for their product type.

    The median is computed from a cumulative count over each type's distinct prices. It is kept doubled, as the sum of
    the two middle prices, so that every comparison is exact.
    """
    priced_df = catalogue.selectExpr("url", "product_type", "price").dropna()
    counts_df = aggregate_by(priced_df, ["product_type", "price"], products="count(*)")
    cumulative_df = with_running_aggregates(
        counts_df, ["product_type"], ["price"], sums={"cheaper": "products"}
    )
    group_sizes_df = aggregate_by(
        cumulative_df, ["product_type"], type_size="sum(products)"
    ).filter(f"type_size >= {min_group_size}")
    middle_prices_df = lookup(
        cumulative_df, group_sizes_df, ["product_type"], spread_by="price", how="inner"
    ).filter("2 * cheaper <= type_size AND type_size <= 2 * (cheaper + products)")
    medians_df = aggregate_by(
        middle_prices_df,
        ["product_type", "type_size"],
        twice_median="min(price) + max(price)",
    )
    return (
        lookup(priced_df, medians_df, ["product_type"], spread_by="url", how="inner")
        .filter(
            f"2 * price > {factor} * twice_median OR {2 * factor} * price < twice_median"
        )
        .selectExpr(
            "url",
            "product_type",
            "price",
            "CAST(twice_median AS DOUBLE) / 2 AS median_price",
            "type_size",
            "CAST(price AS DOUBLE) / median_price AS ratio",
            "IF(2 * price > twice_median, 'high', 'low') AS side",
        )
    )
