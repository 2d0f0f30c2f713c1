"""Compare every query with its SQL or brute-force reference on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from pathlib import Path

import pytest

from aislewright.queries import all_queries
from aislewright.queries.sql import load_sql
from tests import odd_shop
from tests.brute_force import BruteForce
from tests.helpers import assert_same_rows, collect_dicts, run_sql, write_inputs

QUERIES = all_queries()
DECLARED_CONFIG = ConfigParser()
DECLARED_CONFIG.read(Path(__file__).with_name("result_columns.ini"))

# Approximate queries have no exact result. Check only which rows they return; accuracy is tested separately.
ESTIMATED_ROWS = {
    "approx_distinct_products": "SELECT run_id, dept_id FROM listing_records GROUP BY CUBE (run_id, dept_id)",
    "approx_price_quantiles": """
        SELECT coalesce(product_type, 'N/A') AS product_type, count(DISTINCT detail_id) AS readings
        FROM detail_records WHERE isfinite(price_inc_vat) AND price_inc_vat > 0 GROUP BY 1""",
    "approx_stored_url_screen": "SELECT DISTINCT link FROM listing_records",
    "missing_price_estimate": "SELECT url FROM products",
    "product_type_prediction": "SELECT url FROM products",
    "product_variant_families": "SELECT url FROM products",
    "range_variant_families": "SELECT url FROM products UNION SELECT url FROM range_products",
    "spec_key_suggestion": f"""
        SELECT spec_key, n_urls FROM ({load_sql("unmapped_spec_keys")}) WHERE target = 'unmapped'
        """,
}


def columns_and_rows(query, session, data_dir):
    result_df = query(session, data_dir)
    return ", ".join(
        f"{name} {dtype}" for name, dtype in result_df.dtypes
    ), collect_dicts(result_df)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcome(request, spark, spread_out, data_root, tmp_path_factory):
    """Run the selected queries concurrently on one dataset and yield (brute-force reference, futures, has_rows)."""
    if request.param == "sample":
        data_dir = f"{data_root}/sf0.01"
    else:
        tables = odd_shop.generate_tables() if request.param == "odd" else {}
        data_dir = write_inputs(tmp_path_factory.mktemp(request.param), tables)
    session = spread_out if request.param == "odd" else spark
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        case["name"]: pool.submit(
            columns_and_rows, QUERIES[case["name"]], session, data_dir
        )
        for case in selected_cases
        if case["outcome"] == request.param
    }
    yield BruteForce(data_dir), futures, request.param != "empty"
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(outcome, name):
    reference, futures, has_rows = outcome
    schema, actual = futures[name].result()
    if name in DECLARED_CONFIG["columns"]:
        assert schema == DECLARED_CONFIG["columns"][name].replace("\n", " ")
    assert actual or not has_rows, "the data gives this query nothing to find"
    if name in ESTIMATED_ROWS:
        expected = run_sql(ESTIMATED_ROWS[name], reference.data_dir)
        actual = [{column: row[column] for column in expected[0]} for row in actual]
    elif hasattr(reference, name):
        expected = getattr(reference, name)()
    else:
        expected = run_sql(load_sql(name), reference.data_dir)
    assert_same_rows(actual, expected)
