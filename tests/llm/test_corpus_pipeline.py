import pytest

import corpus_pipeline
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
)

LEAKED_TEXT = make_clean_prose(20, 25)


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id BIGINT, text STRING", [(1, LEAKED_TEXT)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_filters_previous_stage_output(spark, folder):
    first_text = make_clean_prose(10, 100)
    second_text = make_clean_prose(11, 100)
    footer = "all rights reserved"
    rows = [
        (1, f"{first_text}\n{second_text}\n{footer}"),
        (2, make_clean_prose(12).upper()),
        (3, f"{make_clean_prose(12)}\n{footer}"),
        (4, first_text),
        (5, f"{first_text} {second_text}"),
        (6, f"{make_clean_prose(13)} {LEAKED_TEXT}"),
    ]
    docs = input_docs = documents(spark, rows + make_edge_case_rows())
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [-5, 1, 3, 4, 5, 6, 908, 908, 908, 909, None, None],
        [-5, 1, 3, 5, 6, 908, 908, 909, None],
        [-5, 1, 3, 6, 908, 908, 909, None],
        [-5, 1, 3, 908, 908, 909, None],
    ]
    assert collect_sorted_tuples(
        docs.filter("doc_id IN (1, 3)"), "doc_id", "text"
    ) == sort_nulls_last([rows[0], (3, make_clean_prose(12))])


def test_line_dedup_drops_documents_with_too_little_remaining_text(spark, folder):
    shared_lines = "\n".join(make_clean_prose(n, 30) for n in range(5))
    unique_line = make_clean_prose(6, 25)
    rows = [
        (1, shared_lines),
        (2, f"{shared_lines}\n{unique_line}"),
        (3, f"{make_clean_prose(0, 30)}\n{make_clean_prose(7, 12)}"),
    ]
    rows += [
        (4, "too short"),
        (5, f"{make_clean_prose(0, 30)}\n{make_clean_prose(8, 25)}"),
    ]
    deduplicated = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, rows), folder
    )
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        rows[0],
        rows[3],
        (5, make_clean_prose(8, 25)),
    ]


def test_empty_input_returns_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_most_samples_are_retained_and_packed_without_token_loss(spark, samples):
    chunks = corpus_pipeline.run(spark, samples)
    token_totals = collect_sorted_tuples(
        chunks.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert 120 < len(token_totals) < 190
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_totals
    )
