"""Convert between the store's string-typed rows and typed records with proper nulls and numeric columns."""

from pyspark.sql import DataFrame

from aislewright.frames import add, to_select_exprs
from aislewright.functions import stored
from aislewright.functions.links import is_placeholder_image
from aislewright.functions.text import found, fill_not_found, trim_whitespace
from aislewright.sources.schemas import MEASURE_COLUMNS, SNAPSHOT_COLUMNS

NON_PLACEHOLDER_IMAGES = f"filter(images, image -> NOT {is_placeholder_image('image')})"

_PLAIN_TEXT_COLUMNS = (
    "name",
    "sku",
    "brand",
    "product_type",
    "material",
    "description",
)
_PARSED_TEXT_COLUMNS = (
    *MEASURE_COLUMNS,
    "volume_m3",
    "product_weight_kg",
    "pieces_in_pack",
    "all_images",
)


def to_typed_products(products_df: DataFrame) -> DataFrame:
    """Convert store rows for analysis: ``id``, trimmed text, nulls for missing values, SI units and image arrays.

    Rows are deduplicated by url, keeping the lowest id.
    """
    # Unlike a whole-row aggregate, row_number lets Spark prune unused columns. The rank limit is applied pre-shuffle.
    products_df = add(
        products_df, copy="row_number() OVER (PARTITION BY url ORDER BY id)"
    ).filter("copy = 1")
    cleaned_exprs = {
        column: found(f"nullif({trim_whitespace(column)}, '')")
        for column in (*_PLAIN_TEXT_COLUMNS, *_PARSED_TEXT_COLUMNS)
    }
    volume_expr = stored.parse_volume("volume_m3")
    return products_df.selectExpr(
        "id", "url", "price", *to_select_exprs(**cleaned_exprs)
    ).selectExpr(
        "id",
        "url",
        *_PLAIN_TEXT_COLUMNS,
        *to_select_exprs(
            price="IF(price > 0, price, NULL)",
            **{
                measure: stored.parse_measure(column)
                for column, measure in MEASURE_COLUMNS.items()
            },
            volume_m3=volume_expr,
            volume_source=f"IF({volume_expr} IS NULL, NULL, {stored.parse_volume_source('volume_m3')})",
            weight_kg=stored.parse_weight_kg("product_weight_kg"),
            pieces=stored.parse_count("pieces_in_pack"),
            images="array_distinct(array_remove(split(coalesce(all_images, ''), ', '), ''))",
        ),
    )


def store_value_exprs(prefix: str = "") -> dict[str, str]:
    """Map each store column populated from a detail record to its formatting SQL expression. Missing values are null.

    ``prefix`` is prepended to every column name, to select one side of a join.
    """
    exprs = {column: prefix + column for column in SNAPSHOT_COLUMNS if column != "url"}
    exprs |= {
        column: stored.format_measure(prefix + measure)
        for column, measure in MEASURE_COLUMNS.items()
    }
    return exprs | {
        "price": stored.to_store_price(f"{prefix}price"),
        "volume_m3": stored.format_volume(
            f"{prefix}volume_m3", f"{prefix}volume_source"
        ),
        "product_weight_kg": f"{prefix}weight_text",
    }


def to_store_rows(details_df: DataFrame) -> DataFrame:
    """Convert detail records to the store format, with measures as strings and 'N/A' for missing values."""
    exprs = {
        column: expr if column == "price" else fill_not_found(expr)
        for column, expr in store_value_exprs().items()
    }
    return details_df.selectExpr("url", *to_select_exprs(**exprs))
