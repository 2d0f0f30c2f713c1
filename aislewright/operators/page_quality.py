"""Data quality checks for product pages: per-fetch problems and markup drift."""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, listed
from aislewright.functions.clock import utc_date
from aislewright.functions.expressions import matching_condition_names, quoted
from aislewright.functions.html import read_parts
from aislewright.functions.text import null_if_missing
from aislewright.operators import jsonld, product_markup, specs
from aislewright.operators.fetches import Pages, with_current_page, with_state

# Problem names and their SQL conditions, checked on fetches that have content.
PROBLEM_CONDITIONS = {
    "null_description": "rejected",
    "blocked": "state = 'blocked'",
    "broken_json": "has_broken_json",
    "json_fault": "exists(jsonld_items, item -> item.fault IS NOT NULL)",
    "no_name": "coalesce(name, '') = ''",
    "no_price": "price = 0",
    "bad_measure": "has_bad_measure",
}
FATAL_PROBLEMS = ("no_content", "null_description")
PRICE_TOLERANCE = 0.001


def find_page_problems(product_pages: DataFrame) -> DataFrame:
    """Return (fetch_id, reason, url, fatal, html) per fetch and problem; ``html`` is set only for fatal problems."""
    selectors = (
        product_markup.NAME_SELECTORS
        | product_markup.SPEC_SELECTORS
        | jsonld.OVERLAY_SELECTORS
    )
    extracted_df = (
        read_parts(add(with_state(product_pages), source="html"), selectors)
        .transform(product_markup.with_name)
        .transform(product_markup.with_spec_rows)
        .transform(jsonld.with_overlay)
        .transform(specs.with_spec_attributes)
    )
    reasons_expr = f"IF(state = 'no_content', array('no_content'), {matching_condition_names(PROBLEM_CONDITIONS)})"
    is_fatal = f"reason IN ({listed(map(quoted, FATAL_PROBLEMS))})"
    problems_df = extracted_df.selectExpr(
        "fetch_id", f"explode({reasons_expr}) AS reason", "url", "source"
    )
    return add(problems_df, fatal=is_fatal, html="IF(fatal, source, NULL)").drop(
        "source"
    )


def source_counts_by_day(product_pages: DataFrame) -> DataFrame:
    """Count successful fetches per UTC day, in total and by extraction source. A sudden drop indicates a redesign."""
    selectors = (
        product_markup.NAME_SELECTORS
        | product_markup.GALLERY_SELECTORS
        | product_markup.SPEC_SELECTORS
        | jsonld.OVERLAY_SELECTORS
    )
    extracted_df = (
        read_parts(with_state(product_pages).filter("state = 'ok'"), selectors)
        .transform(product_markup.with_name)
        .transform(product_markup.with_shown_sku)
        .transform(product_markup.with_shown_offer)
        .transform(product_markup.with_gallery)
        .transform(product_markup.with_spec_rows)
        .transform(jsonld.with_jsonld_items)
    )
    return aggregate_by(
        add(extracted_df, fetch_day=utc_date("fetched_at")),
        ["fetch_day"],
        fetches="count(*)",
        with_heading="count_if(name_source = 'heading')",
        with_sku="count_if(sku_source <> 'url')",
        with_price="count_if(shown_price > 0)",
        with_jsonld="count_if(size(jsonld_items) > 0)",
        with_gallery="count_if(size(gallery) > 0)",
        with_specs="count_if(size(spec_rows) > 0)",
    )


def find_overlay_conflicts(product_pages: DataFrame) -> DataFrame:
    """Find displayed SKUs, brands and prices changed by JSON-LD, classified as 'erased', 'case_only' or 'different'."""

    def conflict_expr(
        field: str,
        kind_expr: str,
        texts: str = "NULL, NULL",
        prices: str = "NULL, NULL",
    ) -> str:
        return f"""CAST(struct('{field}', {kind_expr}, {texts}, {prices}) AS STRUCT<field_name: STRING, kind: STRING,
            shown_text: STRING, final_text: STRING, shown_price: DOUBLE, final_price: DOUBLE>)"""

    def text_conflict_expr(field: str, shown_expr: str) -> str:
        kind_expr = f"""CASE WHEN {null_if_missing(shown_expr)} IS NULL OR {shown_expr} = {field} THEN NULL
            WHEN coalesce({field}, '') = '' THEN 'erased'
            WHEN lower({shown_expr}) = lower({field}) THEN 'case_only' ELSE 'different' END"""
        return conflict_expr(field, kind_expr, texts=f"{shown_expr}, {field}")

    price_kind_expr = f"""IF(shown_price <> 0 AND abs(shown_price - price) > {PRICE_TOLERANCE}D,
        IF(price = 0, 'erased', 'different'), NULL)"""
    comparisons = [
        text_conflict_expr("sku", "IF(sku_source = 'url', NULL, shown_sku)"),
        text_conflict_expr("brand", "shown_brand"),
        conflict_expr("price", price_kind_expr, prices="shown_price, price"),
    ]
    extracted_df = jsonld.with_overlay(
        read_parts(product_pages, jsonld.OVERLAY_SELECTORS)
    )
    return extracted_df.selectExpr(
        "fetch_id",
        f"inline(filter(array({listed(comparisons)}), pair -> pair.kind IS NOT NULL))",
    )


def find_pages_to_refetch(worklist: DataFrame, product_pages: Pages) -> DataFrame:
    """Find ``worklist`` links with no usable page. Reasons are 'never_fetched', 'no_content', 'blocked', 'rejected'."""
    pages_df = with_current_page(
        worklist.selectExpr("link AS url", "sightings"), product_pages
    )
    extracted_df = jsonld.with_overlay(read_parts(pages_df, jsonld.OVERLAY_SELECTORS))
    reason_expr = """CASE WHEN state IS NULL THEN 'never_fetched' WHEN state <> 'ok' THEN state
        WHEN rejected THEN 'rejected' END"""
    queue_df = extracted_df.selectExpr(
        "url AS link",
        f"{reason_expr} AS reason",
        "nvl(attempts, 0) AS attempts",
        "last_fetched_at",
        "sightings",
    )
    return queue_df.filter("reason IS NOT NULL")
