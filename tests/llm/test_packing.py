import os
import random
import struct
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewright.llm import queries
from aislewright.llm.packing import (
    CapacitySegmentTree,
    pack_documents,
    build_training_sequences,
)
from aislewright.llm.tokens import TextEncoder
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    make_clean_prose,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"aZéÉßÿ×.,!'|<1 \n\t\x0b\x1c\x85\xa0́İΣ\U0001f600",
    "'s",
    "it",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_chunks(rows, window):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), len(ids), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(st.lists(st.integers(1, 16)))
def test_segment_tree_selects_best_fit_window(lengths):
    tree = CapacitySegmentTree(16)
    used_tokens = defaultdict(int)
    for length in lengths:
        best_fit_offset = max(
            (n_tokens for n_tokens in used_tokens.values() if n_tokens + length <= 16),
            default=0,
        )
        sequence_id, offset = tree.place(length)
        assert offset == used_tokens[sequence_id] == best_fit_offset
        used_tokens[sequence_id] += length


def test_sequences_contain_every_token_once_with_little_padding(spark):
    rng = random.Random(0)
    rows = [
        (n, make_clean_prose(n, rng.randint(1, 120))) for n in range(400)
    ] + make_edge_case_rows()
    chunks = pack_documents(
        documents(spark, rows), queries.default_tokenizer(), 256, docs_per_pool=200
    )
    assert collect_sorted_tuples(
        chunks, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == sort_nulls_last(expected_chunks(rows, 256))

    chunks_by_sequence = defaultdict(list)
    for sequence_id, _, ids in collect_sorted_tuples(
        chunks, "sequence_id", "offset", "ids"
    ):
        chunks_by_sequence[sequence_id].append(ids)
    sequences = collect_dicts(build_training_sequences(chunks, 256, pad_id=7))
    for sequence in sequences:
        sequence_chunks = chunks_by_sequence[sequence["sequence_id"]]
        assert [*sequence["boundaries"], sequence["n_tokens"]] == [
            0,
            *accumulate(len(ids) // 4 for ids in sequence_chunks),
        ]
        assert sequence["ids"] == b"".join(sequence_chunks) + b"\x07\0\0\0" * (
            256 - sequence["n_tokens"]
        )
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.97 * 256 * len(
        sequences
    )


def test_packing_does_not_depend_on_partitioning(spark, spread_out):
    rows = [(n % 7, make_clean_prose(n % 9, 5)) for n in range(200)]
    single_partition_result, multi_partition_result = (
        collect_sorted_tuples(
            pack_documents(docs, queries.default_tokenizer(), 64, docs_per_pool=50)
        )
        for docs in (
            documents(spark, rows).coalesce(1),
            documents(spread_out, rows[::-1]),
        )
    )
    assert single_partition_result == multi_partition_result


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), queries.default_tokenizer()).isEmpty()


def test_query_returns_expected_checksums_on_samples(spark, samples):
    expected = [
        (*chunk[:4], crc32(chunk[4]))
        for chunk in expected_chunks(read_sample_rows(samples), 2048)
    ]
    actual = queries.best_fit_packing(spark, samples)
    assert (
        collect_sorted_tuples(
            actual, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        )
        == expected
    )
