import random

import pytest

from aislewright.llm import queries
from aislewright.llm.components import find_connected_components
from aislewright.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import make_df, count_shuffled_rows, collect_sorted_tuples
from tests.llm.brute_force import jaccard_groups
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    sort_nulls_last,
    make_prose,
    read_sample_rows,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def make_near_duplicate_clusters(seed):
    rng = random.Random(seed)
    texts = [make_prose(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, texts[0] + " " + texts[1], rng.randint(0, 4))
        for _ in range(100)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_groups_and_link_counts_equal_brute_force(spark, n, percent):
    rows = make_near_duplicate_clusters(n) + make_edge_case_rows()
    groups = find_near_duplicate_groups(
        documents(spark, rows), n, percent, count_links=True
    )
    assert collect_sorted_tuples(groups, *COLUMNS) == sort_nulls_last(
        jaccard_groups(rows, n, percent)
    )


def test_links_are_counted_once_when_group_is_chunked(spread_out):
    rows = make_near_duplicate_clusters(7)
    groups = find_near_duplicate_groups(
        documents(spread_out, rows), 3, 80, count_links=True, sets_per_chunk=8
    )
    assert collect_sorted_tuples(groups, *COLUMNS) == sort_nulls_last(
        jaccard_groups(rows, 3, 80)
    )


def test_links_within_between_and_outside_cliques_are_counted_once(spark):
    rng = random.Random(0)
    base_texts = [make_clean_prose(1, 150)]
    base_texts += [
        apply_random_edits(rng, base_texts[0], n_edits) for n_edits in (1, 2, 4)
    ]
    rows = [
        (
            n,
            apply_random_edits(
                rng, rng.choice(base_texts), rng.choice([0, 1, 1, 1, 2, 3])
            ),
        )
        for n in range(300)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows), 3, 90, count_links=True, sets_per_chunk=16
    )
    assert collect_sorted_tuples(groups, *COLUMNS) == jaccard_groups(rows, 3, 90)


def test_counts_links_for_100k_near_duplicates_without_enumerating_pairs(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", f"concat('{make_clean_prose(1, 40)} page', id) AS text"
    )
    groups = find_near_duplicate_groups(docs, 3, 90, count_links=True)
    assert collect_sorted_tuples(groups.groupBy("component_id", "n_links").count()) == [
        (0, 99_999, 100_000)
    ]


def test_pruning_pairs_with_same_representative_preserves_groups(spark):
    rows = make_near_duplicate_clusters(8)
    groups = find_near_duplicate_groups(documents(spark, rows), 3, 90, sets_per_chunk=4)
    assert collect_sorted_tuples(groups, *COLUMNS[:3]) == [
        row[:3] for row in jaccard_groups(rows, 3, 90)
    ]


def test_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    groups = find_near_duplicate_groups(documents(spark, rows), 1, 90)
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = make_clean_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (5, "other"),
        (8, None),
        (9, None),
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == sort_nulls_last(
        [(5, text), (5, "other"), (8, None), (9, None)]
    )


def test_retained_documents_are_not_shuffled(spread_out):
    docs = spread_out.range(5000).selectExpr(
        "id AS doc_id", "md5(string(greatest(id, 49))) AS text"
    )
    deduplicated = drop_near_duplicates(docs)
    assert 0 < count_shuffled_rows(deduplicated) < 300
    assert collect_sorted_tuples(deduplicated, "doc_id") == [
        (0,),
        *((n,) for n in range(50, 5000)),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_map_chains_and_hubs_to_minimum_node(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(make_df(spark, "node BIGINT, root BIGINT", edges))
        )
        == expected
    )


def test_query_equals_brute_force_on_samples(spark, samples):
    assert collect_sorted_tuples(
        queries.ngram_jaccard_join(spark, samples)
    ) == jaccard_groups(read_sample_rows(samples), 3, 90)
