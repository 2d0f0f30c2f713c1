import random

from aislewright.llm import queries
from aislewright.llm.line_dedup import drop_repeated_lines, build_line_dedup_report
from tests.helpers import collect_sorted_tuples
from tests.llm.brute_force import dedup_lines
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    distinct_in_document_order,
    make_edge_case_rows,
    sort_nulls_last,
    make_prose,
    read_sample_rows,
)

COLUMNS = ("doc_id", "text", "removed_lines")


def test_removed_lines_equal_brute_force(spread_out):
    rng = random.Random(0)
    lines = [
        make_prose(rng, rng.choice([1, 3, 5, 12, 40, 300]), rng.choice([9, 3000]))
        for _ in range(300)
    ] + ["", " "]
    texts = (
        "\n".join(
            [
                "a footer on every page",
                *(
                    apply_random_edits(rng, rng.choice(lines), rng.randint(0, 4))
                    for _ in range(6)
                ),
            ]
        )
        for _ in range(150)
    )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    report = build_line_dedup_report(documents(spread_out, rows), sets_per_chunk=8)
    distinct_rows = distinct_in_document_order(spread_out, rows)
    expected_by_row = dict(
        zip(distinct_rows, dedup_lines(distinct_rows, 80), strict=True)
    )
    assert collect_sorted_tuples(report, *COLUMNS) == sort_nulls_last(
        expected_by_row[row] for row in rows
    )


def test_drops_line_that_duplicates_an_already_dropped_line(spark):
    rows = [
        (1, "a b c d\n\nnew", 12),
        (2, "A b c d e\n", 10),
        (3, "own\na b c d e f", 15),
        (4, None, None),
    ]
    docs = documents(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "n_chars") == [
        (1, "a b c d\n\nnew", 12),
        (3, "own", 3),
        (4, None, None),
    ]


def test_handles_100k_variants_of_two_lines_without_pairwise_comparison(spark):
    above_threshold_expr = (
        "concat('page', id, ' of this site was made for you by our team')"
    )
    below_threshold_expr = (
        "concat('visit', id, ' from', id, ' user', id, ' a b c d e f g h i j k l')"
    )
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id",
        rf"concat_ws('\n', {above_threshold_expr}, {below_threshold_expr}) AS text",
    )
    summary = (
        build_line_dedup_report(docs).groupBy("removed_lines").agg({"doc_id": "max"})
    )
    assert collect_sorted_tuples(summary) == [([], 0), ([0], 99_999)]


def test_empty_input_returns_empty_report(spark):
    assert build_line_dedup_report(documents(spark, [])).isEmpty()


def test_query_equals_brute_force_on_samples(spark, samples):
    expected = list(dedup_lines(read_sample_rows(samples), 80))
    assert (
        collect_sorted_tuples(queries.line_dedup(spark, samples), *COLUMNS) == expected
    )
