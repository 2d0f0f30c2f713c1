import random
import tracemalloc
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewright.llm import queries, repeats, suffix_arrays
from aislewright.llm.batches import lengths_to_offsets
from aislewright.llm.repeats import remove_repeats, repeat_groups, compute_repeat_sizes
from aislewright.llm.suffix_arrays import split_into_fragments, find_maximal_repeats
from tests.helpers import collect_sorted_tuples
from tests.llm.brute_force import dedup_substrings
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    apply_random_edits,
    distinct_in_document_order,
    make_edge_case_rows,
    sort_nulls_last,
    make_prose,
    read_sample_rows,
)

COLUMNS = (
    "doc_id",
    "n_bytes",
    "transform(spans, span -> array(span.start, span.end))",
    "kept",
)


def expected_removals(spark, rows, min_bytes):
    distinct_rows = distinct_in_document_order(spark, rows)
    results = dict(
        zip(distinct_rows, dedup_substrings(distinct_rows, min_bytes), strict=True)
    )
    return sort_nulls_last(results[row] for row in rows)


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\x00", max_size=5).map(
            lambda text: b"".join(c.encode() * 4 for c in text)
        ),
        max_size=5,
    )
)
def test_maximal_repeats_match_brute_force(texts):
    matches_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 8, len(text) + 1):
                matches_by_substring[text[start:end]].append(
                    (
                        text_index,
                        start,
                        text[:start][-1:] or text_index,
                        text[end:][:1] or text_index,
                    )
                )
    expected = [
        (substring, text_index, start)
        for substring, matches in matches_by_substring.items()
        if len({match[2] for match in matches}) > 1
        and len({match[3] for match in matches}) > 1
        for text_index, start, _, _ in matches
    ]
    content = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(np.array(list(map(len, texts)), int))
    result = find_maximal_repeats(content, offsets, 8)
    occurrences = [
        (texts[text_index][start : start + length], text_index, start)
        for first, last, length in zip(*result[:3], strict=True)
        for text_index, start in zip(
            result.texts[first : last + 1],
            result.offsets[first : last + 1],
            strict=True,
        )
    ]
    assert sorted(occurrences) == sorted(expected)


def test_scan_emits_at_most_one_span_per_near_duplicate():
    rng = random.Random(0)
    text = make_clean_prose(1)[:168].encode()
    mutations = (
        (rng.choice([*range(68), *range(100, 168)]), rng.randrange(256))
        for _ in range(8000)
    )
    near_duplicates = sorted(
        {text[:pos] + bytes([byte]) + text[pos + 1 :] for pos, byte in mutations}
    )
    zero_columns = dict.fromkeys(
        ["core", "version", "start"], [0] * len(near_duplicates)
    )
    batch = pa.record_batch(
        zero_columns | {"id": range(len(near_duplicates)), "content": near_duplicates}
    )
    ids = pa.Table.from_batches(repeats._find_duplicate_spans([batch], 100))[
        "id"
    ].to_pylist()
    assert len(near_duplicates) - 70 < len(set(ids)) == len(ids) < len(near_duplicates)


@pytest.mark.parametrize("period", [b"=", b"-+", b"a short motto "])
def test_long_periodic_text_has_bounded_fragment_count_and_memory(period):
    content = np.frombuffer(period * (2**22 // len(period)), np.uint8)
    tracemalloc.start()
    fragments = split_into_fragments(content, np.array([0, len(content)]), 100, 32)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(fragments.starts) < 50 and peak_bytes < 100 * 2**20


def test_fragments_cover_each_window_once_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_STRETCH", 64)
    texts = [
        make_clean_prose(n)[:length].encode()
        for n, length in enumerate([0, 19, 20, 63, 64, 70, 128, 300, 5])
    ]
    texts.append(b"a" * 200)
    content = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    fragments = zip(*split_into_fragments(content, offsets, 20, 10)[:3], strict=True)
    windows = [
        (text_index, pos - offsets[text_index])
        for text_index, start, end in fragments
        for pos in range(start, end - 19)
    ]
    assert windows == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 19)
    ]


@pytest.mark.parametrize("min_bytes", [100, 21, 8])
def test_removals_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = [make_prose(rng, rng.randint(1, 200)) for _ in range(20)] + [
        "a" * 500,
        "é" * 50,
        "é" * 51,
        "abc " * 90,
    ]
    for _ in range(80):
        edited_text = apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4))
        texts.append(
            make_prose(rng, rng.randint(0, 9)) + edited_text[rng.randint(0, 40) :]
        )
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = remove_repeats(documents(spark, rows), min_bytes)
    assert collect_sorted_tuples(result, *COLUMNS) == expected_removals(
        spark, rows, min_bytes
    )


def test_skewed_anchor_is_split_without_losing_repeats(spread_out):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{make_prose(rng, 12, 3)} a line that is everywhere {make_prose(rng, 12, 3)}",
        )
        for n in range(150)
    ]
    result = remove_repeats(documents(spread_out, rows), 40, fragments_per_task=25)
    assert collect_sorted_tuples(result, *COLUMNS) == expected_removals(
        spread_out, rows, 40
    )


def test_repeats_do_not_cross_document_boundaries(spark):
    text = make_clean_prose(1)[:160]
    result = remove_repeats(
        documents(spark, [(1, text[:80]), (2, text[80:]), (3, text)]).coalesce(1)
    )
    assert collect_sorted_tuples(result, "size(spans)") == [(0,), (0,), (0,)]


def test_all_occurrences_of_a_passage_share_one_group(spark):
    passage = make_clean_prose(1, 200)[:700]
    other_passage = make_clean_prose(2)[:150]
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D{passage}E"),
        (3, other_passage),
        (4, other_passage),
        (4, other_passage),
        (5, None),
    ]
    groups = repeat_groups(documents(spark, rows))
    group_size = "count(*) OVER (PARTITION BY repeat_id)"
    assert collect_sorted_tuples(
        groups, "doc_id", "start", "length", "n_occurrences", group_size
    ) == [
        (1, 1, 700, 3, 3),
        (2, 2, 700, 3, 3),
        (2, 703, 700, 3, 3),
        (3, 0, 150, 2, 2),
        (4, 0, 150, 2, 2),
    ]


def test_group_sizes_match_substring_counts(spark):
    rng = random.Random(0)
    passage = make_clean_prose(1, 80)
    texts = [apply_random_edits(rng, passage, n % 4) for n in range(60)]
    sizes = collect_sorted_tuples(
        compute_repeat_sizes(documents(spark, enumerate(texts)))
    )
    assert len({n_occurrences for _, _, n_occurrences, _, _ in sizes}) > 10
    for _, length, n_occurrences, doc_id, start in sizes:
        assert n_occurrences == sum(
            text.count(texts[doc_id][start : start + length]) for text in texts
        )


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
    assert repeat_groups(documents(spark, [])).isEmpty()
    assert compute_repeat_sizes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, samples):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in dedup_substrings(
            read_sample_rows(samples), 100
        )
    ]
    assert collect_sorted_tuples(queries.suffix_array_dedup(spark, samples)) == expected
