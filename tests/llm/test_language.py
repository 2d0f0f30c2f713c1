import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewright.llm import queries
from aislewright.llm.batches import lengths_to_offsets
from aislewright.llm.language import (
    build_automaton,
    count_phrases,
    identify_languages,
    learn_languages,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
REFERENCES = {
    "en": "the weather is fine and the children are playing with their friends in the garden",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
    "ru": "погода хорошая и дети играют со своими друзьями в саду",
}


def count_phrases_greedily(reference, text):
    count = 0
    while text:
        match_length = max(
            n
            for n in range(min(len(text), len(reference)) + 1)
            if text[:n] in reference
        )
        count, text = count + 1, text[max(match_length, 1) :]
    return count


def count_phrases_with_automaton(reference, texts, **kwargs):
    automaton = build_automaton(np.frombuffer(reference.encode(), np.uint8))
    content = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    return count_phrases([automaton], content, offsets, **kwargs)[0].tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=60), min_size=1),
    st.integers(1, 24),
)
def test_automaton_phrase_counts_equal_substring_search(reference, texts, chunk_bytes):
    expected = [count_phrases_greedily(reference, text) for text in texts]
    assert (
        count_phrases_with_automaton(reference, texts, stretch_bytes=chunk_bytes)
        == expected
    )


def test_phrases_span_chunk_boundaries():
    reference = make_clean_prose(1, 500)
    other_text = make_clean_prose(2, 300)
    assert count_phrases_with_automaton(reference, [reference, other_text]) == [
        1,
        count_phrases_greedily(reference, other_text),
    ]


def test_phrase_count_is_exact_when_chunk_parses_never_synchronize():
    assert count_phrases_with_automaton("aaa", ["a" * 300_001, "a" * 600]) == [
        100_001,
        200,
    ]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    texts = [
        "The garden!",
        "DIE KINDER",
        "дети в саду",
        "the garden " * 500 + "die Kinder " * 9000,
        None,
        "",
        "12 ?!",
    ]
    predictions_df = identify_languages(documents(spark, enumerate(texts)), REFERENCES)
    predictions = collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        "en",
        "de",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < score <= 1 for _, _, score in predictions[:4]) and not any(
        score for _, _, score in predictions[4:]
    )


def test_predictions_and_scores_equal_brute_force(spark):
    references = {f"l{n}": f"{make_clean_prose(n, 200)[:899]}a" for n in range(3)}
    rows = [
        (n, f"{make_clean_prose(n % 4, n % 7 + 1)} {make_clean_prose(n + 9, 4)}")
        for n in range(40)
    ]
    predictions = collect_sorted_tuples(
        identify_languages(documents(spark, rows), references),
        "doc_id",
        "lang_pred",
        "score",
    )
    for (_, text), (_, predicted_lang, score) in zip(rows, predictions, strict=True):
        phrase_counts = {
            lang: count_phrases_greedily(reference, text)
            for lang, reference in references.items()
        }
        assert predicted_lang == min(phrase_counts, key=phrase_counts.get)
        assert score == pytest.approx(
            1
            / sum(
                2 ** (phrase_counts[predicted_lang] - n) for n in phrase_counts.values()
            )
        )


def test_ties_are_broken_alphabetically(spark):
    predictions = identify_languages(
        documents(spark, [(1, "abc")]), {"y": "abc", "x": "abc"}
    )
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [("x", 0.5)]


def test_reference_sample_is_bounded_and_skips_invalid_rows(spark):
    rows = [(n, make_clean_prose(n, 500), "xx") for n in range(90)] + [
        (None, None, "yy"),
        (1, "42", "yy"),
        (2, "a", None),
    ]
    references = learn_languages(documents(spark, rows, LABELLED_SCHEMA), passages=10)
    assert list(references) == ["xx"] and 1200 < len(references["xx"]) < 10 * 129


def test_passage_limit_is_divided_across_all_languages(spark):
    labelled_docs = documents(
        spark,
        [(n, make_clean_prose(n, 100), f"l{n}") for n in range(300)],
        LABELLED_SCHEMA,
    )
    references = learn_languages(labelled_docs, max_passages=600)
    assert len(references) == 300 and max(map(len, references.values())) == 2 * 128 + 1
    predictions = collect_sorted_tuples(
        identify_languages(labelled_docs.filter("doc_id < 5").coalesce(1), references),
        "doc_id",
        "lang_pred",
    )
    assert predictions == [(n, f"l{n}") for n in range(5)]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    assert learn_languages(documents(spark, [], LABELLED_SCHEMA)) == {}
    assert identify_languages(documents(spark, []), REFERENCES).isEmpty()
    edge_case_docs = documents(spark, make_edge_case_rows())
    assert collect_sorted_tuples(
        identify_languages(edge_case_docs, {}), "lang_pred"
    ) == [("und",)] * len(make_edge_case_rows())
    assert collect_sorted_tuples(
        identify_languages(edge_case_docs, REFERENCES), "doc_id"
    ) == collect_sorted_tuples(edge_case_docs, "doc_id")


def test_held_out_accuracy(spark, data_root):
    labels = dict(read_sample_rows(f"{data_root}/sf0.01", columns=["doc_id", "lang"]))
    predictions = collect_sorted_tuples(
        queries.language_id(spark, f"{data_root}/sf0.01").filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert 150 < len(predictions) < 250
    assert sum(labels[doc_id] == lang for doc_id, lang in predictions) > 0.97 * len(
        predictions
    )
