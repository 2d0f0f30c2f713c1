"""Explicit schemas for the input tables and the product store. Schemas are never inferred from the data."""

from aislewright.functions.stored import PRICE_TYPE

# Maps each store column to its key in saved records and snapshot headers.
RECORD_KEYS = {
    "url": "Link",
    "name": "Name",
    "sku": "SKU",
    "brand": "Brand",
    "price": "Price_Inc_VAT",
    "region": "Region",
    "supplier": "Supplier",
    "select_task": "Select Task",
    "all_images": "All_Images",
    "material_unit": "Material Unit",
    "description": "description",
    "quantity": "Quantity",
    "pieces_in_pack": "Pieces_in_Pack",
    "coverage_m2": "Coverage_M2",
    "volume_m3": "Volume_M3",
    "product_length_m": "Product_Length_M",
    "product_width": "Product_Width",
    "product_thickness": "Product_Thickness",
    "product_weight_kg": "Product_Weight_Kg",
    "product_type": "Product_Type",
    "material": "Material",
}
STORE_COLUMNS = tuple(RECORD_KEYS)
LEGACY_COLUMNS = STORE_COLUMNS[: STORE_COLUMNS.index("description")]

# The store columns included in a catalogue snapshot, in header order.
SNAPSHOT_COLUMNS = (
    "name",
    "url",
    "sku",
    "supplier",
    "price",
    "all_images",
    "region",
    "brand",
    "quantity",
    "pieces_in_pack",
    "coverage_m2",
    "volume_m3",
    "product_length_m",
    "product_width",
    "product_thickness",
    "product_weight_kg",
    "product_type",
    "material",
    "description",
)

# The 18 fields extracted from a product page, in table order.
DETAIL_FIELDS = (
    "name",
    "price_inc_vat",
    "all_images",
    "region",
    "sku",
    "supplier",
    *SNAPSHOT_COLUMNS[SNAPSHOT_COLUMNS.index("brand") :],
)

# Maps the store's string columns for simple measurements to their numeric column names.
MEASURE_COLUMNS = {
    "product_length_m": "length_m",
    "product_width": "width_m",
    "product_thickness": "thickness_m",
    "coverage_m2": "coverage_m2",
}


def _build_schema_ddl(columns: tuple[str, ...]) -> str:
    types = {"price": PRICE_TYPE, "price_inc_vat": "DOUBLE"}
    return ", ".join(f"{column} {types.get(column, 'STRING')}" for column in columns)


PAGE_SCHEMA = "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING"

INPUT_SCHEMAS = {
    "departments": "dept_id BIGINT, name STRING, url STRING",
    "crawl_runs": "run_id BIGINT, started_at TIMESTAMP, region STRING",
    "category_pages": PAGE_SCHEMA,
    "product_pages": PAGE_SCHEMA,
    "spec_rows": (
        "sheet_id BIGINT, pos INT, url STRING, read_at TIMESTAMP, product_name STRING, spec_key STRING, "
        "spec_value STRING"
    ),
    "listing_records": (
        "listing_id BIGINT, run_id BIGINT, dept_id BIGINT, category_url STRING, seen_at TIMESTAMP, link STRING, "
        "name STRING, sku STRING, supplier STRING"
    ),
    "detail_records": (
        f"detail_id BIGINT, run_id BIGINT, link STRING, extracted_at TIMESTAMP, {_build_schema_ddl(DETAIL_FIELDS)}"
    ),
    "product_saves": "save_id BIGINT, run_id BIGINT, batch_id BIGINT, saved_at TIMESTAMP, payload STRING",
    "products": f"id BIGINT, {_build_schema_ddl(STORE_COLUMNS)}",
    "range_products": f"id BIGINT, {_build_schema_ddl(STORE_COLUMNS)}",
    "legacy_products": f"id BIGINT, {_build_schema_ddl(LEGACY_COLUMNS)}",
    "snapshot_files": "file_id BIGINT, file_name STRING, written_at TIMESTAMP, content STRING",
}

# Each row tracks the save that wrote it, so that a late-arriving older save cannot overwrite it.
STORE_SCHEMA = f"{INPUT_SCHEMAS['products']}, saved_at TIMESTAMP, save_id BIGINT"
