import math
import random
import re
from collections import Counter

import pytest
import xxhash

from aislewright.llm import queries
from aislewright.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tests.helpers import count_shuffled_rows, collect_sorted_tuples
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    sort_nulls_last,
    make_prose,
    read_sample_rows,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def hash_shingles(text, shingle_size=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return [
        spark_hash(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]


def spark_hash(words):
    seed = 42
    for word in words:
        seed = xxhash.xxh64_intdigest(word.encode(), seed)
    return seed


def find_best_windows(rows, items, radius):
    """Yield the best matching window for each document-item pair by brute force.

    Compare weighted Jaccard similarity and SimHash distance for every window whose
    first shingle occurs in a benchmark item with the target item's shingle count.
    """
    shingle_sizes = {
        item_id: min(len(hash_shingles(text, 1)), 5) for item_id, text in items
    }
    items = {item_id: hash_shingles(text) for item_id, text in items}
    item_frequencies = Counter(
        shingle for shingles in items.values() for shingle in set(shingles)
    )

    def sum_weights(shingles):
        return sum(
            1 / (1 + math.log(item_frequencies[shingle] or 1)) for shingle in shingles
        )

    def simhash(shingles):
        return [
            sum(sum_weights([s]) * (1 if s >> bit & 1 else -1) for s in shingles) > 1e-9
            for bit in range(64)
        ]

    for doc_id, text in rows:
        for item_id, item_shingles in items.items():
            doc_shingles = hash_shingles(text, shingle_sizes[item_id])
            candidate_shingles = {
                shingle
                for other in items.values()
                if len(other) == len(item_shingles)
                for shingle in other
            }
            matches = []
            for start in (
                start
                for start, shingle in enumerate(doc_shingles)
                if shingle in candidate_shingles
            ):
                window = [
                    s if s in candidate_shingles else None
                    for s in (doc_shingles + [None] * len(item_shingles))[start:]
                ]
                window, item = Counter(
                    window[: min(len(item_shingles), len(doc_shingles))]
                ), Counter(item_shingles)
                similarity = round(
                    sum_weights((window & item).elements())
                    / sum_weights((window | item).elements()),
                    9,
                )
                if similarity >= 0.8:
                    bit_pairs = zip(
                        simhash([s for s in window.elements() if s]),
                        simhash(item_shingles),
                        strict=True,
                    )
                    matches += [(similarity, -start)] * (
                        sum(a != b for a, b in bit_pairs) <= radius
                    )
            if matches:
                yield doc_id, item_id, max(matches)[0], -max(matches)[1]


@pytest.mark.parametrize(("radius", "broadcast_rows"), [(14, 10**6), (5, 0)])
def test_matches_equal_brute_force(spread_out, radius, broadcast_rows):
    rng = random.Random(0)
    items = [
        (
            n,
            f"which of the following is true {make_prose(rng, rng.choice([9, 50, 90, 130]))}",
        )
        for n in range(12)
    ]
    items += [(12, "one two three four five six " * 9), (13, "tiny item")]
    rows = [
        (
            n,
            " ".join(
                [
                    make_prose(rng, n % 9),
                    apply_random_edits(rng, rng.choice(items)[1], n % 4),
                    make_prose(rng, n % 5),
                ]
            ),
        )
        for n in range(150)
    ] + [(200, "Tiny, item!"), (201, "a tiny item in a text")]
    tables = documents(spread_out, rows), documents(spread_out, items, ITEM_SCHEMA)
    matches = find_benchmark_matches(
        *tables, radius=radius, passage_words=None, broadcast_rows=broadcast_rows
    )
    expected = sort_nulls_last(find_best_windows(rows, items, radius))
    assert sum(similarity < 1 for _, _, similarity, _ in expected) > 10
    assert (
        collect_sorted_tuples(matches, "doc_id", "item_id", "similarity", "start_word")
        == expected
    )


def make_edited_quotes():
    """Return (quotes, items), with each quote just above the similarity threshold.

    Some quotes have a large SimHash distance from their source item.
    """
    items = [(n, make_clean_prose(n, 13 if n < 80 else 50)) for n in range(85)]
    tokenized_items = [(n, text.split()) for n, text in items]
    return [
        (n, " ".join(words[:-1] if n < 80 else [*words[:25], "changed", *words[26:]]))
        for n, words in tokenized_items
    ], items


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_finds_all_windows_meeting_threshold_when_radius_is_none(
    spread_out, broadcast_rows
):
    rng, (rows, items) = random.Random(1), make_edited_quotes()
    similar_texts = [
        f"which of the following is true {make_prose(rng, rng.choice([9, 50]), 3)}"
        for _ in range(12)
    ]
    items += enumerate(similar_texts, 400)
    rows += [
        (
            n,
            f"{make_prose(rng, n % 9)} {apply_random_edits(rng, rng.choice(similar_texts), n % 3)}",
        )
        for n in range(400, 430)
    ]
    expected = sort_nulls_last(find_best_windows(rows, items, radius=64))
    assert len(list(find_best_windows(rows, items, radius=14))) < len(expected)
    tables = documents(spread_out, rows), documents(spread_out, items, ITEM_SCHEMA)
    matches = find_benchmark_matches(
        *tables, radius=None, passage_words=None, broadcast_rows=broadcast_rows
    )
    assert (
        collect_sorted_tuples(matches, "doc_id", "item_id", "similarity", "start_word")
        == expected
    )


def test_hamming_blocking_has_high_recall_for_items_and_passages(spark):
    rng, (rows, items) = random.Random(2), make_edited_quotes()
    for n in range(100, 200):
        words = rng.choice(items[80:])[1].split()
        start = rng.randrange(30)
        rows.append(
            (
                n,
                f"{make_prose(rng, 5)} {apply_random_edits(rng, ' '.join(words[start : start + 20]), n % 3)} the end",
            )
        )
    expected = {}
    shingled_docs = [(doc_id, hash_shingles(text)) for doc_id, text in rows]
    for item_id, item_shingles in (
        (item_id, hash_shingles(text)) for item_id, text in items
    ):
        for doc_id, doc_shingles in (
            pair for pair in shingled_docs if set(pair[1]) & set(item_shingles)
        ):
            for target in map(
                set,
                [
                    *(item_shingles[i : i + 6] for i in range(len(item_shingles) - 5)),
                    item_shingles,
                ],
            ):
                windows = (
                    set(doc_shingles[i : i + len(target)])
                    for i in range(max(len(doc_shingles) - len(target) + 1, 1))
                )
                if any(
                    len(target & window) >= 0.8 * len(target | window)
                    for window in windows
                ):
                    expected[doc_id, item_id] = len(target) == len(item_shingles)
    matches = find_benchmark_matches(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    matches = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(matches, "doc_id", "item_id", "is_whole")
    }
    assert (
        matches.keys() <= expected.keys()
        and len(expected) > sum(expected.values()) + 50
    )
    assert len(matches) >= 0.99 * len(expected) and sum(matches.values()) >= 0.95 * sum(
        expected.values()
    )


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, make_clean_prose(n, 20 + n % 3)) for n in range(2000)]
    docs = documents(spark, [(1, "\n".join(text for _, text in items))])
    assert collect_sorted_tuples(
        build_contamination_report(docs, documents(spark, items, ITEM_SCHEMA)),
        "n_items",
    ) == [(2000,)]


def test_finds_partial_matches_and_flags_shared_phrases(spark):
    instruction = make_clean_prose(0, 15)
    words = make_clean_prose(1, 50).split()
    items = [(n, f"{instruction} {make_clean_prose(n, 50)}") for n in (1, 2, 3)]
    quotes = [items[0][1], " ".join(words[20:30]), " ".join(words[20:29]), instruction]
    docs = documents(
        spark, [(n, f"before this {quote} and after") for n, quote in enumerate(quotes)]
    )
    matches = find_benchmark_matches(docs, documents(spark, items, ITEM_SCHEMA))
    assert collect_sorted_tuples(
        matches, "doc_id", "item_id", "is_whole", "start_word", "doubt"
    ) == [
        (0, 1, True, 2, None),
        (1, 1, False, 2, None),
        (3, 1, False, 2, "shared_phrase"),
    ]


def test_count_option_selects_which_ambiguous_matches_are_contamination(spark):
    phrase = make_clean_prose(0, 12)
    items = documents(
        spark,
        [(0, "A"), *((n, f"{phrase} {make_clean_prose(n)}") for n in (1, 2, 3))],
        ITEM_SCHEMA,
    )
    report = build_contamination_report(
        documents(spark, [(1, "a word"), (2, phrase)]), items, count=["shared_phrase"]
    )
    assert collect_sorted_tuples(report, "doc_id", "contaminated", "n_doubtful") == [
        (1, False, 1),
        (2, True, 0),
    ]


def test_duplicate_items_match_identically_under_each_id(spark):
    item = make_clean_prose(1, 59)
    words = item.split()
    items = [(1, item), (2, item.upper()), (3, ", ".join(words))]
    quotes = [[*words[:29], "changed", *words[30:]], words[:50]]
    docs = documents(
        spark,
        [
            (n, f"{make_clean_prose(8)} {' '.join(q)} {make_clean_prose(9)}")
            for n, q in enumerate(quotes)
        ],
    )
    matches = find_benchmark_matches(docs, documents(spark, items, ITEM_SCHEMA))
    assert collect_sorted_tuples(
        matches, "doc_id", "item_id", "is_whole", "similarity"
    ) == [
        *((0, item_id, True, round(50 / 60, 9)) for item_id in (1, 2, 3)),
        *((1, item_id, False, 1.0) for item_id in (1, 2, 3)),
    ]


@pytest.mark.parametrize("n_questions", [3, 200])
def test_long_shared_context_is_contamination_regardless_of_question_count(
    spark, n_questions
):
    context = make_clean_prose(1000, 60)
    words = context.split()
    items = [(n, f"{context} {make_clean_prose(n, 30)}") for n in range(n_questions)]
    quotes = [
        words,
        [*words[:29], "changed", *words[30:]],
        words[:20],
        words[40:],
        words[20:35],
    ]
    docs = documents(
        spark,
        [
            (n, f"before this {' '.join(quote)} and after")
            for n, quote in enumerate(quotes)
        ],
    )
    report = build_contamination_report(docs, documents(spark, items, ITEM_SCHEMA))
    assert collect_sorted_tuples(report, "doc_id", "n_items") == [
        *((n, n_questions) for n in range(4)),
        (4, 0),
    ]


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    items = list(
        enumerate(
            [
                "quux",
                "tiny item",
                "水是什么，冰是什么，雪是什么？",
                "name the largest moon",
                make_clean_prose(1),
            ]
        )
    )
    rows = [
        (n, f"{make_clean_prose(8, 7)} {text} {make_clean_prose(9, 7)}")
        for n, text in items
    ]
    rows += [
        (5, "a tiny item"),
        (6, f"{make_clean_prose(8, 7)} Tiny, item!"),
        (7, "name the largest tiny moon item"),
    ]
    matches = find_benchmark_matches(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(
        matches, "doc_id", "item_id", "similarity", "start_word"
    ) == [
        *((n, n, 1.0, 7) for n in range(5)),
        (5, 1, 1.0, 1),
        (6, 1, 1.0, 7),
    ]


def test_handles_edge_case_rows_in_both_tables(spark):
    shared_text = make_clean_prose(1)
    long_text = make_clean_prose(5, 30_000)
    reformatted_suffix = ",\n".join(long_text.upper().split()[-30:])
    items = documents(
        spark,
        [
            (1, shared_text),
            (1, shared_text),
            (None, reformatted_suffix),
            (2, None),
            (3, " ?! "),
        ],
        ITEM_SCHEMA,
    )
    docs = documents(spark, make_edge_case_rows())
    assert collect_sorted_tuples(
        build_contamination_report(docs, items), "doc_id", "contaminated", "n_items"
    ) == sort_nulls_last(
        (
            doc_id,
            text in (shared_text, long_text),
            int(text in (shared_text, long_text)),
        )
        for doc_id, text in make_edge_case_rows()
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_sorted_tuples(clean_docs, "doc_id", "text") == sort_nulls_last(
        row for row in make_edge_case_rows() if row[1] not in (shared_text, long_text)
    )


def test_clean_documents_are_not_shuffled(spread_out):
    leaked_text = make_clean_prose(1, 20)
    docs = spread_out.range(5000).selectExpr(
        "id AS doc_id", f"IF(id < 50, '{leaked_text}', md5(string(id))) AS text"
    )
    clean_docs = drop_contaminated(
        docs, documents(spread_out, [(1, leaked_text), (2, leaked_text)], ITEM_SCHEMA)
    )
    assert 0 < count_shuffled_rows(clean_docs) < 300
    assert collect_sorted_tuples(clean_docs, "doc_id") == [
        (n,) for n in range(50, 5000)
    ]


def test_empty_inputs_return_no_matches(spark):
    assert build_contamination_report(
        documents(spark, []), documents(spark, [(1, "a b")], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), documents(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_query_flags_exactly_the_samples_that_quote_an_item(spark, data_root):
    sample_dir = f"{data_root}/sf0.01"
    items = [
        set(hash_shingles(text))
        for (text,) in read_sample_rows(sample_dir, "benchmark", ["text"])
    ]
    shingles_by_doc = {
        doc_id: set(hash_shingles(text))
        for doc_id, text in read_sample_rows(sample_dir)
    }
    actual = dict(
        collect_sorted_tuples(
            queries.benchmark_decontamination(spark, sample_dir),
            "doc_id",
            "contaminated",
        )
    )
    assert any(actual.values())
    assert actual == {
        doc_id: any(len(item & doc_shingles) >= 6 for item in items)
        for doc_id, doc_shingles in shingles_by_doc.items()
    }
