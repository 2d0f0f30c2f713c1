import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewright.llm import plain_sql, queries
from aislewright.llm.batches import TARGET_BATCH_BYTES
from aislewright.llm.k2_treap import (
    TreapSearch,
    QueryPaths,
    build_treap,
    compute_treap_height,
)
from aislewright.llm.search import ranked_search, read_index, write_index
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.brute_force import search_ranking
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    make_prose,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def run_descent(grid, query_weights, prior_top_scores):
    points = np.nonzero(grid)
    terms = np.nonzero(query_weights)
    height = compute_treap_height(*grid.shape)
    search = TreapSearch(
        build_treap(*points, grid[points], height), height, grid.shape[1]
    )
    return search, search.contenders(
        QueryPaths(*terms, query_weights[terms]), prior_top_scores
    )


@settings(deadline=None, max_examples=200)
@given(
    *[st.integers(1, 70)] * 2,
    st.floats(0, 1),
    st.sampled_from([2, 1000]),
    st.integers(1, 5),
    st.randoms(),
)
def test_treap_search_returns_exact_top_k_candidates(
    n_rows, n_columns, density, max_weight, k, seed_rng
):
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    grid = rng.integers(1, max_weight + 1, (n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < density
    )
    grid[-1, -1] = 1
    query_weights = rng.integers(-3, 4, (4, n_rows)).clip(0)
    prior_top_scores = rng.integers(0, 3 * max_weight, (4, k))
    scores = query_weights @ grid
    expected = np.nonzero(
        scores
        >= np.maximum(np.sort(np.hstack([scores, prior_top_scores]))[:, -k], 1)[:, None]
    )
    assert np.array_equal(
        run_descent(grid, query_weights, prior_top_scores)[1],
        [*expected, scores[expected]],
    )


def test_treap_search_prunes_most_ranges_when_one_column_dominates():
    grid = np.ones((8, 4096), int)
    grid[:, 1234] = 100
    search, (_, columns, _) = run_descent(
        grid, np.ones((1, 8), int), np.zeros((1, 1), int)
    )
    assert columns.tolist() == [1234] and search.cells_visited < grid.size / 20


@pytest.mark.parametrize(
    ("session", "k", "terms_per_block"), [("spark", 20, 10**6), ("spread_out", 3, 300)]
)
def test_rankings_match_brute_force(request, tmp_path, session, k, terms_per_block):
    rng = random.Random(k)
    spark = request.getfixturevalue(session)
    rows = [
        (n, make_prose(rng, rng.randint(1, 80))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(n, "A copy, of w1_w2") for n in (None, *range(400, 430))]
    items = [(n, make_prose(rng, rng.randint(1, 30))) for n in range(30)]
    items += [
        (30, "COPY copy"),
        (30, "é É one"),
        (None, make_clean_prose(1)),
        (31, None),
        (32, "?!"),
        (33, "unheard"),
    ]
    items += [items[0], (34, make_clean_prose(5, 5000))]
    write_index(documents(spark, rows), str(tmp_path / "index"))
    hits = ranked_search(
        read_index(spark, tmp_path / "index"),
        documents(spark, items, ITEM_SCHEMA),
        k,
        terms_per_block,
    )
    assert collect_sorted_tuples(hits) == sort_nulls_last(
        search_ranking(rows, items, k)
    )


def test_each_index_shard_is_written_to_its_own_row_group(spark, tmp_path):
    rows = [
        (n, f"shared own{n} " * (n + 1) + " " * TARGET_BATCH_BYTES) for n in range(3)
    ]
    index = write_index(documents(spark, rows).coalesce(1), str(tmp_path / "index"))
    (metadata,) = map(
        pq.read_metadata, (tmp_path / "index" / "shards").glob("*.parquet")
    )
    row_groups = [metadata.row_group(n) for n in range(metadata.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [1, 1, 1]
    assert not any(
        group.column(n).is_stats_set
        for group in row_groups
        for n in range(group.num_columns)
    )
    items = [(1, "shared own1")]
    assert collect_sorted_tuples(
        ranked_search(index, documents(spark, items, ITEM_SCHEMA))
    ) == sort_nulls_last(search_ranking(rows, items, 20))


def test_empty_inputs_return_no_hits(spark):
    items = documents(spark, [(1, "a")], ITEM_SCHEMA)
    for rows in ([], [(1, None), (2, "?")]):
        assert ranked_search(write_index(documents(spark, rows)), items).isEmpty()
    assert ranked_search(
        write_index(documents(spark, [(1, "a")])), items.limit(0)
    ).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    samples = f"{data_root}/sf0.01"
    hits = queries.ranked_lexical_search(spark, samples)
    assert hits.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        collect_dicts(hits),
        run_sql(plain_sql.RANKED_SEARCH_SQL, samples, ["documents", "benchmark"]),
    )
