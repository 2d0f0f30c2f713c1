"""Extract a detail record from each product page. All transformations are row-level, so there is no shuffle."""

from pyspark.sql import DataFrame

from aislewright.functions.expressions import quoted
from aislewright.functions.html import read_parts
from aislewright.functions.text import found
from aislewright.operators import descriptions, jsonld, product_markup, specs
from aislewright.shop import DEFAULT_SHOP, Shop

DETAIL_COLUMNS = (
    "name",
    "sku",
    "brand",
    "price",
    "all_images",
    "quantity",
    "description",
    *specs.ATTRIBUTES,
    "supplier",
    "region",
)

_DETAIL_SELECTORS = (
    product_markup.NAME_SELECTORS
    | product_markup.GALLERY_SELECTORS
    | product_markup.SPEC_SELECTORS
    | jsonld.OVERLAY_SELECTORS
    | descriptions.PARAGRAPH_SELECTORS
    | descriptions.BULLET_SELECTORS
)


def extract_details(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Replace ``html`` with ``DETAIL_COLUMNS`` and ``failure``. Requires ``url`` and ``state``; keeps other columns.

    Missing fields are null (0 for the price), and malformed HTML never raises an error. ``failure`` gives the reason
    a record must not be used: 'never_fetched', 'no_content' or 'null_description'.
    """
    passthrough_columns = [column for column in pages.columns if column != "html"]
    parsed = (
        read_parts(pages, _DETAIL_SELECTORS)
        .transform(product_markup.with_name)
        .transform(product_markup.with_gallery)
        .transform(product_markup.with_spec_rows)
        .transform(jsonld.with_overlay)
        .transform(descriptions.with_description)
        .transform(specs.with_spec_attributes)
    )
    column_exprs = {
        "name": found("name"),
        "all_images": found(
            "IF(size(gallery) > 0, array_join(gallery, ', '), jsonld_images)"
        ),
        "quantity": found("quantity"),
        "description": found("description"),
        "supplier": quoted(shop.supplier),
        "region": quoted(shop.region),
    }
    return parsed.selectExpr(
        *passthrough_columns,
        *(
            f"{column_exprs.get(column, column)} AS {column}"
            for column in DETAIL_COLUMNS
        ),
        """CASE WHEN state IS NULL THEN 'never_fetched' WHEN state = 'no_content' THEN 'no_content'
            WHEN rejected THEN 'null_description' END AS failure""",
    )


def get_failed_extractions(details: DataFrame) -> DataFrame:
    """Return the ``extract_details`` rows to quarantine: url, fetch_id and reason."""
    return details.filter("failure IS NOT NULL").selectExpr(
        "url", "fetch_id", "failure AS reason"
    )
