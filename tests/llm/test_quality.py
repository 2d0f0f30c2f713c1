import random

from aislewright.llm import queries
from aislewright.llm.quality import (
    apply_policy,
    drop_low_quality,
    quality_ledger,
    rule_ablations,
    build_rule_mask,
)
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.brute_force import compute_base_metrics
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    make_prose,
    read_sample_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b\n", "\n", " \r", "#é", "<\U0001f600>"], k=n))
        for n in range(200)
    ]
    rows = [
        *enumerate([*texts, "a " * 8, "a " * 9, make_prose(rng, 40_000, 5)]),
        *make_edge_case_rows(),
    ]
    expected = sort_nulls_last(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(quality_ledger(documents(spark, rows)), *BASE_COLUMNS)
        == expected
    )


def test_each_rule_sets_its_failure_bit_and_policy_selects_rules(spark):
    # A clean baseline, followed by texts that each violate exactly one rule.
    text = make_clean_prose(1)
    cases = [
        (text, []),
        (make_clean_prose(1, 19), ["too_short"]),
        (None, ["too_short"]),
        (f"{text} {text}", ["repeated_passages"]),
        (text.replace(" ", " | "), ["symbols"]),
        (text + "\nagain" * 4, ["repeated_lines"]),
        (text.replace(" ", "abcdefghijk "), ["word_length"]),
        (" ".join(map(str, range(100, 160))), ["few_letters"]),
        (text.upper(), ["shouting"]),
        (
            " ".join(
                random.Random(0).choices(["buy", "now", "cheap", "pills", "best"], k=60)
            ),
            ["small_vocabulary"],
        ),
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    evaluated_df = apply_policy(quality_ledger(docs))
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", "failure_bits", "failed_rules", "kept"
    ) == [
        (n, build_rule_mask(rules), rules, not rules)
        for n, (_, rules) in enumerate(cases)
    ]
    assert collect_sorted_tuples(
        apply_policy(evaluated_df, 1).filter("NOT kept"), "doc_id"
    ) == [(1,), (2,), (3,)]
    assert drop_low_quality(docs).collect() == docs.filter("doc_id = 0").collect()


def test_ablations_count_documents_rejected_by_a_single_rule(spark):
    short_mask = build_rule_mask(["too_short"])
    symbols_mask = build_rule_mask(["symbols"])
    ledger = make_df(
        spark,
        "failure_bits BIGINT",
        [(0,), (short_mask,), (short_mask,), (short_mask | symbols_mask,)],
    )
    assert collect_sorted_tuples(rule_ablations(ledger).filter("n_failed > 0")) == [
        (1, "too_short", 1, 3, 3, short_mask),
        (2, "symbols", 1, 1, 0, short_mask | symbols_mask),
        (2, "too_short", 1, 3, 2, short_mask),
    ]


def test_empty_input_returns_empty_ledger(spark):
    ledger = quality_ledger(documents(spark, []))
    assert ledger.isEmpty() and rule_ablations(ledger).isEmpty()


def test_query_agrees_with_quality_labels(spark, data_root):
    samples = f"{data_root}/sf0.01"
    predictions = dict(
        collect_sorted_tuples(
            queries.quality_rules(spark, samples).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = [
        (doc_id, bool(label))
        for doc_id, label in read_sample_rows(samples, "labels", ["doc_id", "quality"])
        if doc_id in predictions
    ]
    assert sum(predictions[doc_id] == label for doc_id, label in labels) > 0.99 * len(
        labels
    )
