"""Test the keyed, graph and budget operators against plain Python, using multiple partitions and a skewed key."""

from itertools import pairwise
from random import Random

import pytest

from aislewright.operators.budget import get_visited_links, select_within_budget
from aislewright.operators.fetches import with_current_fetch, with_html
from aislewright.operators.graphs import (
    follow_chains,
    connected_components,
    compute_min_depths,
)
from aislewright.operators.keyed import lookup, with_running_aggregates
from aislewright.operators.outages import sessionize_outages
from tests.helpers import timestamp_at, make_df, collect_sorted_tuples

SKEWED_ROWS = [
    (key, position, position * 7 % 11)
    for position, key in enumerate(["hot", "a", "hot", None, "hot", "z"] * 30)
]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_partitions(spread_out, keys):
    df = make_df(spread_out, "key STRING, position INT, value INT", SKEWED_ROWS)
    result = with_running_aggregates(
        df,
        keys,
        ["position"],
        sums={"total": "value"},
        maxima={"last": "struct(position, value)"},
    )
    for position, total, last_value in collect_sorted_tuples(
        result, "position", "total", "last.value AS last_value"
    ):
        preceding_values = [
            value
            for key, _, value in SKEWED_ROWS[:position]
            if not keys or key == SKEWED_ROWS[position][0]
        ]
        assert (total, last_value) == (
            sum(preceding_values),
            preceding_values[-1] if preceding_values else None,
        )
    assert result.count() == len(SKEWED_ROWS)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_matches_standard_join(spread_out, how):
    df = make_df(spread_out, "key STRING, position INT, value INT", SKEWED_ROWS)
    lookup_df = make_df(
        spread_out,
        "key STRING, fact INT",
        [("hot", 1), ("a", 2), ("a", 3), ("unused", 4)],
    )
    assert collect_sorted_tuples(
        lookup(df, lookup_df, ["key"], "position", how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_distributes_skewed_key_across_all_partitions(spread_out):
    df = spread_out.range(3000).selectExpr("IF(id >= 0, 'hot', 'cold') AS key", "id")
    joined_df = lookup(
        df, make_df(spread_out, "key STRING, fact INT", [("hot", 1)]), ["key"], "id"
    )
    partition_sizes = collect_sorted_tuples(
        joined_df.selectExpr("spark_partition_id() AS task", "fact")
        .groupBy("task")
        .sum("fact")
    )
    assert len(partition_sizes) == 3 and max(size for _, size in partition_sizes) < 1800


def test_follow_chains_stops_at_chain_end_or_cycle(spread_out):
    rng = Random(1)
    successor = dict(pairwise(range(301))) | {
        node: rng.randrange(400, 460) for node in range(400, 450)
    }
    successor |= {500: 500} | {600 + step: 600 + (step + 1) % 16 for step in range(16)}
    start_nodes = [0, 45, 237, 297, 300, *range(400, 420), 500, 603, 999]
    expected = []
    for start in start_nodes:
        path = [start]
        while successor.get(path[-1], start) not in path:
            path.append(successor[path[-1]])
        expected += [(start, steps, node) for steps, node in enumerate(path)]
    edges = make_df(spread_out, "src INT, dst INT", successor.items())
    assert collect_sorted_tuples(
        follow_chains(make_df(spread_out, "node INT", zip(start_nodes)), edges)
    ) == sorted(expected)


@pytest.mark.parametrize("max_depth", [0, 4, None])
def test_compute_min_depths_handles_cycles(spark, max_depth):
    edges = make_df(
        spark, "src INT, dst INT", [*pairwise(range(8)), (7, 0), (1, 3), (2, 2)]
    )
    expected_depths = dict(enumerate([0, 1, 2, 2, 3, 4, 5, 6]))
    result = compute_min_depths(
        make_df(spark, "origin INT, node INT", [(9, 0)]), edges, max_depth
    )
    assert collect_sorted_tuples(result) == [
        (9, node, d)
        for node, d in expected_depths.items()
        if max_depth is None or d <= max_depth
    ]


def test_connected_components_labels_long_shuffled_chains_and_stars(spark):
    chain = Random(2).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (3000, 3000),
    ]
    expected = {
        node: 0 if node < 400 else 1000 if node <= 2000 else 3000
        for edge in edges
        for node in edge
    }
    assert (
        dict(
            collect_sorted_tuples(
                connected_components(make_df(spark, "src INT, dst INT", edges))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("budget", "small_budget"), [(1, 200), (25, 200), (150, 200), (25, 3), (500, 200)]
)
def test_budget_selection_matches_sequential_crawl(spark, budget, small_budget):
    rng = Random(budget)
    listings = [
        [
            (position, f"u{rng.randrange(60)}")
            for position in range(1, rng.choice([3, 8, 40]))
            if rng.random() < 0.5
        ]
        for _ in range(25)
    ]
    expected_selected, expected_visited = {}, {}
    for listing_index, listing in enumerate(listings):
        remaining_budget = budget - len(expected_selected)
        for url in (url for position, url in listing if position <= remaining_budget):
            expected_visited.setdefault(url, f"it's {listing_index:02}")
            if not url.endswith("7"):
                expected_selected.setdefault(
                    url, (len(expected_selected) + 1, url, expected_visited[url])
                )
    schema = "dept_id BIGINT, category_url STRING, place BIGINT, url STRING, listed_name STRING, listed_sku STRING"
    rows = [
        (n // 10, f"it's {n:02}", *product, "", "")
        for n, listing in enumerate(listings)
        for product in listing
    ]
    listings_df = make_df(spark, schema, rows)
    selected_df = select_within_budget(
        listings_df.filter("url NOT LIKE '%7'"), budget, small_budget
    )
    assert collect_sorted_tuples(selected_df, "seq", "url", "category_url") == list(
        expected_selected.values()
    )
    assert collect_sorted_tuples(
        get_visited_links(listings_df, selected_df, budget), "url", "category_url"
    ) == sorted(expected_visited.items())


@pytest.mark.parametrize(
    ("screen_limit", "broadcast_bytes"), [(0, 0), (1000, 0), (1000, 10_000)]
)
def test_page_lookup_is_independent_of_broadcast_thresholds(
    spread_out, screen_limit, broadcast_bytes
):
    fetches = [
        (1, "a", timestamp_at(5), "good"),
        (2, "a", timestamp_at(9), "<title>403</title>"),
        (3, "a", timestamp_at(1), "old"),
        (4, "b", timestamp_at(0), ""),
    ]
    requested_urls = make_df(spread_out, "url STRING", [("a",), ("c",)])
    fetches = make_df(spread_out, "product_pages", fetches)
    pages = with_html(
        with_current_fetch(requested_urls, fetches, screen_limit),
        fetches,
        screen_limit,
        broadcast_bytes,
    )
    assert collect_sorted_tuples(pages, "url", "html", "attempts") == [
        ("a", "good", 3),
        ("c", None, None),
    ]


def test_outage_ends_only_when_gap_threshold_is_exceeded(spread_out):
    times = [-1, 299, 599, 599, 899.000001, 900, 1500]
    fetches = make_df(
        spread_out,
        "product_pages",
        [(n, f"u{n % 2}", timestamp_at(time), "") for n, time in enumerate(times)],
    )
    assert collect_sorted_tuples(sessionize_outages(fetches)) == [
        (timestamp_at(-1), timestamp_at(599), 4, 2),
        (timestamp_at(899.000001), timestamp_at(900), 2, 2),
        (timestamp_at(1500), timestamp_at(1500), 1, 1),
    ]
