"""Parse CSV snapshots in the legacy and current layouts and reconcile them with the product store."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from aislewright.frames import (
    add,
    add_columns_without_inlining,
    to_select_exprs,
    listed,
    sql,
)
from aislewright.functions import csv_text, stored, units
from aislewright.functions.expressions import matching_condition_names, quoted
from aislewright.functions.text import parse_double, null_if_missing, trim_whitespace
from aislewright.operators.keyed import first_per_key, last_per_key
from aislewright.sources.schemas import MEASURE_COLUMNS, RECORD_KEYS, SNAPSHOT_COLUMNS

# This quantity header identifies the legacy layout, which stores measures as raw text with units.
LEGACY_QUANTITY_KEY = "Quantity_Per_Pack"

RECORD_COLUMNS = ("url", *(column for column in SNAPSHOT_COLUMNS if column != "url"))
PRICE_TOLERANCE = 0.001

_CELL_VALUES_EXPR = (
    f"transform(places, place -> {csv_text.unquote_cell('get(cells, place)')})"
)


def split_files(
    files: DataFrame, spread: bool = False, **per_file_exprs: str
) -> DataFrame:
    """Split file ``content`` into one row per record: header, 1-based record_no, raw text, raw cells and ``damage``.

    ``per_file_exprs`` are evaluated against ``header`` once per file. A file may arrive in chunks, each with the
    header and a ``records_before`` offset. Set ``spread`` for potentially large files to rebalance records across
    tasks before splitting them into cells, which is the most expensive step.
    """
    lines = add(
        files,
        lines=csv_text.records("content"),
        header=f"transform({csv_text.cells('get(lines, 0)')}, cell -> {csv_text.unquote_cell('cell')})",
        **per_file_exprs,
    )
    records = lines.selectExpr(
        "* EXCEPT (content, lines)", "posexplode_outer(lines) AS (record_no, text)"
    )
    records = records.filter("record_no > 0")
    if "records_before" in files.columns:
        records = records.selectExpr(
            "* EXCEPT (record_no)",
            "CAST(record_no + records_before AS INT) AS record_no",
        )
    return add(
        records.hint("rebalance") if spread else records,
        cells=csv_text.cells("text"),
        damage=f"""CASE
            WHEN {csv_text.has_unclosed_quote("element_at(cells, -1)")} THEN 'unclosed_quote'
            WHEN size(cells) < size(header) THEN 'too_few_cells'
            WHEN size(cells) > size(header) THEN 'too_many_cells' END""",
    )


def parse_exported_files(files: DataFrame, **header_by_column: str) -> DataFrame:
    """Parse exported files into run_id, n_columns, n_filled and the requested columns (null if empty or missing)."""
    records = add(
        split_files(
            files,
            places=_header_indices_expr(
                "header", map(quoted, header_by_column.values())
            ),
        ),
        texts=_CELL_VALUES_EXPR,
    )
    return records.selectExpr(
        "run_id",
        "IF(header = array(''), 0, size(header)) AS n_columns",
        """size(array_remove(array_remove(cells, ''), '""')) AS n_filled""",
        *(
            f"nullif(texts[{index}], '') AS {name}"
            for index, name in enumerate(header_by_column)
        ),
    )


def align_records(files: DataFrame) -> DataFrame:
    """Parse snapshot files of either layout into ``RECORD_COLUMNS``, matching headers case-insensitively.

    Empty cells and 'N/A' become null. Records with ``damage`` set are malformed and must not be used. The raw ``text``
    is retained for malformed records and records without a URL.
    """
    header_exprs = {
        column: quoted(RECORD_KEYS[column].lower()) for column in RECORD_COLUMNS
    }
    legacy_quantity_header = quoted(LEGACY_QUANTITY_KEY.lower())
    header_exprs["quantity"] = (
        f"IF(layout = 'old', {legacy_quantity_header}, {header_exprs['quantity']})"
    )
    records = split_files(
        files,
        spread=True,
        names="transform(header, name -> lower(name))",
        layout=f"IF(array_contains(names, {legacy_quantity_header}), 'old', 'current')",
        places=_header_indices_expr("names", header_exprs.values()),
    )
    values = {
        column: null_if_missing(f"texts[{index}]")
        for index, column in enumerate(header_exprs)
    }
    values["price"] = parse_double(values["price"])
    return add_columns_without_inlining(
        records, texts=_CELL_VALUES_EXPR, fault="damage"
    ).selectExpr(
        *(column for column in files.columns if column != "content"),
        "record_no",
        "layout",
        *to_select_exprs(
            damage="fault",
            text=f"IF(fault IS NULL AND {values['url']} IS NOT NULL, NULL, text)",
            **values,
        ),
    )


def get_latest_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_id`` and ``columns`` from the latest valid record for each URL."""
    order_by = ["written_at", "file_id", "record_no"]
    valid_records = records.filter("damage IS NULL AND url IS NOT NULL").selectExpr(
        "url", *order_by, *columns
    )
    return last_per_key(valid_records, ["url"], order_by)


def recover_products(records: DataFrame) -> DataFrame:
    """Return each URL's latest record as a detail record with ``file_id``, converting legacy measures to SI units."""
    latest_records = get_latest_records(records, ["layout", *RECORD_COLUMNS[1:]])

    def to_si_expr(column: str, unit_factors: dict[str, float]) -> str:
        return f"{units.number(units.digits(column))} * {units.factor(column, unit_factors)}"

    measure_exprs = {
        measure: f"""IF(layout = 'old',
            {to_si_expr(column, units.AREA_UNITS if measure == "coverage_m2" else units.LENGTH_UNITS)},
            {stored.parse_measure(trim_whitespace(column))})"""
        for column, measure in MEASURE_COLUMNS.items()
    }
    records_with_volume = add(
        latest_records,
        label=stored.parse_volume_source(trim_whitespace("volume_m3")),
        volume=f"""IF(layout = 'old' AND label = 'spec',
            {to_si_expr("volume_m3", units.VOLUME_UNITS)}, {stored.parse_volume(trim_whitespace("volume_m3"))})""",
    )
    replaced_columns = (*MEASURE_COLUMNS, "volume_m3", "product_weight_kg")
    return records_with_volume.selectExpr(
        "file_id",
        *(column for column in RECORD_COLUMNS if column not in replaced_columns),
        *to_select_exprs(
            **measure_exprs,
            volume_m3="volume",
            volume_source="IF(volume IS NULL, NULL, label)",
            weight_text="product_weight_kg",
        ),
    )


def reconcile(records: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each URL's latest snapshot record with the store: 'same', 'differs', 'file_only' or 'store_only'."""
    text_columns = ("name", "sku", "brand")
    mismatch_conditions = {
        column: f"NOT filed.{column} <=> {null_if_missing(f'stored.{column}')}"
        for column in text_columns
    }
    mismatch_conditions["price"] = f"""(filed.price IS NULL) <> (stored.price IS NULL)
        OR abs(filed.price - CAST(stored.price AS DOUBLE)) > {PRICE_TOLERANCE}D"""
    return sql(
        f"""
        SELECT url,
            CASE WHEN id IS NULL THEN 'file_only' WHEN file_id IS NULL THEN 'store_only'
                WHEN size(differing) > 0 THEN 'differs' ELSE 'same' END AS status,
            differing, file_id
        FROM (
            SELECT url, id, file_id,
                IF(id IS NULL OR file_id IS NULL, array(), {matching_condition_names(mismatch_conditions)}) AS differing
            FROM @filed filed FULL JOIN @stored stored USING (url))
        """,
        filed=get_latest_records(records, [*text_columns, "price"]),
        stored=first_per_key(
            products.selectExpr("url", "id", "price", *text_columns), ["url"], ["id"]
        ),
    )


def _header_indices_expr(header: str, key_exprs: Iterable[str]) -> str:
    """Build a SQL array of the 0-based index in ``header`` of each of ``key_exprs``, or -1 if it is missing."""
    return f"transform(array({listed(key_exprs)}), key -> INT(array_position({header}, key)) - 1)"
