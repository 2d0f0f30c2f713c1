"""Test that category fetches are parsed once and cached across jobs, using synthetic shop data."""

import pytest

from aislewright.operators import crawl
from aislewright.plans.category_readings import parse_categories_cached
from aislewright.plans.discovery import find_recent_changes
from aislewright.shop import Shop
from aislewright.sources.tables import BUCKETED_ROWS
from tests.helpers import timestamp_at, make_df, collect_sorted_tuples

BASE, DAY = "https://shop.example", 24 * 3600


def make_fetch(fetch_id, category, day, *skus):
    html = "".join(f"<a class=product-link href=/p/{sku}>{sku}</a>" for sku in skus)
    return fetch_id, f"{BASE}/c/cat{category}", timestamp_at(day * DAY), html


@pytest.fixture
def parsed(monkeypatch):
    """Return a list that records the ID of each category fetch every time it is parsed."""
    fetch_ids = []
    original_read_parts = crawl.read_parts

    def spy_read_parts(fetches, parts):
        fetch_ids.extend(
            fetch_id for (fetch_id,) in collect_sorted_tuples(fetches, "fetch_id")
        )
        return original_read_parts(fetches, parts)

    monkeypatch.setattr(crawl, "read_parts", spy_read_parts)
    return fetch_ids


def test_cache_parses_only_new_fetches_and_evicts_pruned_ones(
    spread_out, tmp_path, parsed
):
    def parse_names(*fetches):
        parsed_df = parse_categories_cached(
            make_df(spread_out, "category_pages", fetches), tmp_path
        )
        return "".join(
            name
            for (name,) in collect_sorted_tuples(parsed_df, "explode(products.name)")
        )

    first = make_fetch(5, 0, 0, "a")
    second = make_fetch(6, 0, 1, "b")
    late = make_fetch(1, 1, 0, "c")
    assert (parse_names(first, second), parsed) == ("ab", [5, 6])
    assert (parse_names(first, second, late), parsed) == ("abc", [5, 6, 1])
    assert (parse_names(second, late), parsed) == ("bc", [5, 6, 1])
    assert (parse_names(make_fetch(5, 0, 9, "d")), parsed) == ("d", [5, 6, 1, 5])


def test_cache_is_keyed_by_base_url(spark, tmp_path):
    pages = make_df(spark, "category_pages", [make_fetch(1, 0, 0, "a")])
    for base_url in (BASE, "https://other.example"):
        assert collect_sorted_tuples(
            parse_categories_cached(pages, tmp_path, Shop(base_url)), "products[0].link"
        ) == [(f"{base_url}/p/a",)]


def test_detects_new_removed_and_moved_links(spark, tmp_path, parsed):
    fetches = [
        make_fetch(1, 0, 0, "stays", "goes", "moves"),
        make_fetch(2, 0, 2, "stays", "comes"),
        make_fetch(3, 1, 1, "moves"),
    ]
    departments = make_df(
        spark, "departments", [(n, "Yard", f"{BASE}/c/cat{n}") for n in range(2)]
    )
    changes = find_recent_changes(
        make_df(spark, "category_pages", fetches), departments, tmp_path, days=2
    )
    assert collect_sorted_tuples(changes, "name", "change") == [
        ("comes", "new"),
        ("goes", "gone"),
        ("moves", "moved"),
    ]
    assert parsed == [1, 2, 3]


def test_large_site_is_parsed_incrementally(spark, tmp_path, parsed):
    html_expr = "concat('<a class=product-link href=/p/', id, '></a>') AS html"
    columns = (
        "id AS fetch_id",
        "concat('/c/cat', id) AS url",
        "timestamp_seconds(id) AS fetched_at",
        html_expr,
    )
    for n_fetches in (BUCKETED_ROWS, BUCKETED_ROWS + 3):
        parsed_df = parse_categories_cached(
            spark.range(n_fetches).selectExpr(*columns), tmp_path
        )
        assert (
            parsed_df.filter("products[0].sku = STRING(fetch_id)").count() == n_fetches
        )
        assert parsed == list(range(n_fetches))
