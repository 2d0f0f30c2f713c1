"""Convert texts to sets of word shingles, ordered rarest first, as input to the set-similarity join.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields a single shingle
of all its words, and a text without words yields none. Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aislewright.llm.batches import (
    combine_hashes,
    from_blobs,
    lengths_to_offsets,
    slice_by_cost,
    ranges,
    run_start_mask,
    sort_with_indices,
    to_blobs,
)
from aislewright.llm.rarity import with_token_ranks

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_ranked_sets(
    texts_df: DataFrame,
    order_by: Sequence[str],
    shingle_words: int,
    percent: int,
    by_line: bool = False,
) -> DataFrame:
    """Replace the ``text`` column with its shingle set. With ``by_line``, emit one set per zero-based ``line``.

    Each set has a ``set_id`` and a ``size``. Shingles unique to one set only count towards its size. The ranks of
    shared shingles are sorted ascending and split into ``prefix`` and ``suffix`` for prefix filtering: any set that is
    at least ``percent`` similar shares a prefix token. Both are empty if no such match is possible. ``bitmap`` is the
    parity bitmap of the suffix (see ``cumulative_parity_bitmaps``).
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    added_ddl = (
        "line BIGINT, " * by_line
        + "set_id BIGINT, size BIGINT, prefix BINARY, suffix BINARY, bitmap BIGINT"
    )
    schema = StructType([*texts_df.drop("text").schema, *StructType.fromDDL(added_ddl)])
    extract_sets = partial(
        _extract_token_sets, shingle_words=shingle_words, by_line=by_line
    )
    return with_token_ranks(
        texts_df,
        order_by,
        extract_sets,
        partial(_apply_token_ranks, percent=percent),
        schema,
    )


def min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of tokens each set must share with another to reach ``percent`` similarity."""
    return (percent * sizes + 99) // 100


def cumulative_parity_bitmaps(tokens: np.ndarray) -> np.ndarray:
    """Hash tokens into 64 buckets and return a bitmap of the odd-count buckets before each position and at the end."""
    bitmaps = np.zeros(len(tokens) + 1, np.uint64)
    unsigned = tokens.view(np.uint64)
    np.bitwise_xor.accumulate(
        np.uint64(1) << (combine_hashes(unsigned, unsigned) >> 58), out=bitmaps[1:]
    )
    return bitmaps.view(np.int64)


def _words(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in a batch of texts, and the word count per text."""
    padded = np.insert(content, np.append(offsets, [len(content)] * 8), ord(" "))
    in_word = (padded != ord(" ")) & (
        padded - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    u64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = combine_hashes(
        u64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"),
        lengths.view(np.uint64),
    )
    pending = np.flatnonzero(lengths > 8)
    bytes_hashed = 8
    while len(pending):
        remaining = lengths[pending] - bytes_hashed
        hashes[pending] = combine_hashes(
            hashes[pending],
            u64_windows[starts[pending] + bytes_hashed]
            & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
        )
        pending = pending[remaining > 8]
        bytes_hashed = bytes_hashed + 8
    return combine_hashes(hashes, hashes), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def _hash_shingles(
    content: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle in a batch of texts, including duplicates, and the shingle count per text."""
    word_hashes, n_words = _words(content, offsets)
    if shingle_words == 1:
        return word_hashes, n_words
    text_indices = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)
    hashes = word_hashes.copy()
    is_complete = np.ones(len(word_hashes), bool)
    for shift in range(1, shingle_words):
        is_complete[:-shift], is_complete[-shift:] = (
            text_indices[:-shift] == text_indices[shift:],
            False,
        )
        np.copyto(
            hashes[:-shift],
            combine_hashes(hashes[:-shift], word_hashes[shift:]),
            where=is_complete[:-shift],
        )
    return hashes[is_complete | run_start_mask(text_indices)], np.maximum(
        n_words - shingle_words + 1, n_words > 0
    )


def _extract_token_sets(
    lot: pa.RecordBatch, shingle_words: int, by_line: bool
) -> tuple[np.ndarray, np.ndarray, tuple]:
    sets, (content, offsets) = lot.drop_columns("text"), from_blobs(
        pc.ascii_lower(lot["text"].fill_null("")), np.uint8
    )
    if by_line:
        newlines = np.flatnonzero(content == ord("\n"))
        text_indices, line_numbers = ranges(
            np.zeros(len(lot), np.int64),
            np.diff(np.searchsorted(newlines, offsets)) + 1,
        )
        sets, offsets = sets.take(text_indices).append_column(
            "line", pa.array(line_numbers)
        ), np.sort(np.append(offsets, newlines))
    chunks = (
        offsets[chunk.start : chunk.stop + 1]
        for chunk in slice_by_cost(np.diff(offsets))
    )
    chunks = (
        _hash_shingles(
            content[bounds[0] : bounds[-1]], bounds - bounds[0], shingle_words
        )
        for bounds in chunks
    )
    shingles, n_shingles = map(np.concatenate, zip(*chunks, strict=True))

    hashes, sort_indices = sort_with_indices(shingles)
    row_indices = np.repeat(
        np.arange(len(sets), dtype=np.min_scalar_type(len(sets))), n_shingles
    )[sort_indices]
    is_first = run_start_mask(hashes, row_indices)
    hashes = hashes[is_first]
    row_indices = row_indices[is_first]
    set_ids = np.zeros(len(sets), np.uint64)
    np.add.at(set_ids, row_indices, combine_hashes(hashes, hashes))
    sets = sets.append_column("set_id", pa.array(set_ids.view(np.int64)))
    sets = sets.append_column(
        "size", pa.array(np.bincount(row_indices, minlength=len(sets)))
    )
    is_run_start = run_start_mask(hashes)
    return (
        hashes[is_run_start],
        _run_lengths(is_run_start),
        (sets, row_indices, np.packbits(is_run_start)),
    )


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def _apply_token_ranks(memo: tuple, ranks: np.ndarray, percent: int) -> pa.RecordBatch:
    sets, row_indices, packed_run_starts = memo
    counts = _run_lengths(
        np.unpackbits(packed_run_starts, count=len(row_indices)).view(bool)
    )
    shared_indices = np.flatnonzero(ranks)
    ranks, sort_indices = sort_with_indices(ranks[shared_indices])
    tokens, positions = ranges(
        lengths_to_offsets(counts)[shared_indices[sort_indices]],
        counts[shared_indices[sort_indices]],
    )
    row_indices = row_indices[positions].astype(np.int64)
    n_shared = np.bincount(row_indices, minlength=len(sets))
    n_required = min_overlap(sets["size"].to_numpy(), percent)
    may_match = n_shared >= np.maximum(n_required, 1)
    tokens = ranks[
        np.sort((row_indices << 32 | tokens)[may_match[row_indices]]) & 0xFFFFFFFF
    ]
    lengths = (
        np.column_stack([n_shared - n_required + 1, n_required - 1])
        * may_match[:, None]
    )
    in_prefix = np.repeat(np.tile([True, False], len(sets)), lengths.ravel())
    suffixes = tokens[~in_prefix]
    offsets = lengths_to_offsets(lengths[:, 1])
    bitmaps = cumulative_parity_bitmaps(suffixes)[offsets]
    return (
        sets.append_column(
            "prefix", to_blobs(tokens[in_prefix], lengths_to_offsets(lengths[:, 0]))
        )
        .append_column("suffix", to_blobs(suffixes, offsets))
        .append_column("bitmap", pa.array(bitmaps[:-1] ^ bitmaps[1:]))
    )
