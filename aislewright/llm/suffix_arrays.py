"""Per-task routines for finding repeated substrings: split texts by minimizer and scan an enhanced suffix array."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from aislewright.llm.batches import (
    combine_hashes,
    lengths_to_offsets,
    slice_by_cost,
    ranges,
    run_start_mask,
)

_WINDOWS_PER_BATCH = 2**15
# Windows per chunk when splitting texts into fragments. Bounds memory use even for very long or repetitive texts.
_STRETCH = 2**19


class Fragments(NamedTuple):
    """Runs of windows sharing an anchor. ``is_echo`` marks merged consecutive duplicates of the previous fragment."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray
    is_echo: np.ndarray


class Repeats(NamedTuple):
    """Maximal repeats stored as suffix array intervals, which take linear space regardless of nesting depth.

    Suffixes ``firsts`` through ``lasts`` are all occurrences of a repeat of ``lengths`` bytes. For each suffix,
    ``texts`` and ``offsets`` locate it, and ``copied`` is the length of its longest repeat also seen earlier, or 0.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray
    copied: np.ndarray


def hash_windows(content: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes. ``width`` must be at least 8."""
    if len(content) < width:
        return np.zeros(0, np.uint64)
    hashes = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)).copy()
    covered = 8
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def split_into_fragments(
    content: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> Fragments:
    """Split one or more concatenated texts into runs of ``min_bytes``-wide windows that share an anchor.

    A window's anchor is its minimizer: the substring of ``anchor_bytes`` with the smallest hash, leftmost on ties.
    Every window of a text belongs to exactly one run.
    """
    texts, chunk_indices = ranges(0 * offsets[1:], np.diff(offsets) // _STRETCH + 1)
    starts = offsets[texts] + chunk_indices * _STRETCH
    ends = np.minimum(starts + _STRETCH + min_bytes - 1, offsets[texts + 1])
    fragments = []
    for batch in slice_by_cost(ends - starts, _STRETCH):
        base, local_offsets = starts[batch][0], lengths_to_offsets(
            ends[batch] - starts[batch]
        )
        run_chunks, *positions, hashes = _runs(
            content[base : ends[batch][-1]], local_offsets, min_bytes, anchor_bytes
        )
        fragments.append(
            _merge_repeated_runs(
                content,
                texts[batch][run_chunks],
                *(base + pos for pos in positions),
                hashes
            )
        )
    return Fragments(*map(np.concatenate, zip(*fragments, strict=True)))


def _merge_repeated_runs(content: np.ndarray, *runs: np.ndarray) -> Fragments:
    """Merge runs that duplicate their predecessor. A text of one repeated byte would otherwise have a run per byte."""
    texts, starts, ends, anchors, hashes = runs
    words, lengths = _words(content), ends - starts
    duplicates = np.flatnonzero(~run_start_mask(texts, lengths, hashes))
    for step in range(0, lengths[duplicates].max(initial=0), 8):
        offsets = np.minimum(step, lengths[duplicates] - 8)
        duplicates = duplicates[
            words[starts[duplicates] + offsets]
            == words[starts[duplicates - 1] + offsets]
        ]
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[duplicates] = True
    firsts = np.flatnonzero(~is_duplicate | run_start_mask(is_duplicate))
    lasts = np.append(firsts, len(starts))[1:] - 1
    return Fragments(
        texts[firsts],
        starts[firsts],
        ends[lasts],
        anchors[firsts],
        hashes[firsts],
        is_duplicate[firsts],
    )


def _runs(
    content: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    n_candidates = min_bytes - anchor_bytes + 1
    anchors = np.empty(max(len(content) - min_bytes + 1, 0), np.int32)
    for batch_start in range(0, len(anchors), _WINDOWS_PER_BATCH):
        minimizers = hash_windows(
            content[batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes - 1],
            anchor_bytes,
        )
        minimizers &= np.uint64(0xFFFFFFFF00000000)
        minimizers |= np.arange(
            batch_start, batch_start + len(minimizers), dtype=np.uint64
        )
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        anchors[batch_start : batch_start + len(minimizers)] = minimizers.astype(
            np.uint32
        )

    is_run_start = run_start_mask(anchors)
    boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts = np.flatnonzero(is_run_start)
    ends = np.append(starts, len(anchors))[1:] + min_bytes - 1
    texts = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[texts + 1]
    texts, starts, ends, anchors = (
        texts[in_bounds],
        starts[in_bounds],
        ends[in_bounds],
        anchors[starts[in_bounds]],
    )
    return texts, starts, ends, anchors, _hashes_at(content, anchors, anchor_bytes)


def _words(content: np.ndarray) -> np.ndarray:
    """Return a view of ``content`` as overlapping 64-bit words, one per byte offset."""
    return np.ndarray(max(len(content) - 7, 0), "<u8", content, strides=(1,))


def _hashes_at(content: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    words = _words(content)
    hashes = np.zeros(len(starts), np.uint64)
    for step in [*range(0, width - 8, 8), width - 8]:
        hashes = combine_hashes(hashes, words[starts + step])
    return combine_hashes(hashes, hashes)


def find_maximal_repeats(
    content: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Repeats:
    """Find all repeats of at least ``min_bytes`` that cannot be extended left or right without losing an occurrence."""
    positions = _find_left_diverse_suffixes(content, offsets, min_bytes)
    texts = np.searchsorted(offsets, positions, "right") - 1
    data = content.tobytes()
    suffixes = [
        data[start:end]
        for start, end in zip(
            positions.tolist(), offsets[texts + 1].tolist(), strict=True
        )
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffixes, positions, texts = (
        [suffixes[i] for i in order],
        positions[order],
        texts[order],
    )
    lcp = [_common_prefix_length(left, right) for left, right in pairwise(suffixes)]
    change_counts = np.cumsum(
        run_start_mask(_preceding_bytes(content, offsets, positions, texts))
    ).tolist()
    repeats = []
    duplicate_lengths = dict.fromkeys(positions.tolist(), 0)
    for first, last, length, later_positions in _iter_lcp_intervals(
        lcp, positions.tolist(), min_bytes
    ):
        # An interval is right-maximal by construction, and left-maximal if the bytes preceding its suffixes differ.
        if change_counts[first] != change_counts[last]:
            repeats.append((first, last, length))
            duplicate_lengths |= dict.fromkeys(later_positions, length)
    intervals = np.array(repeats, np.int64).reshape(-1, 3).T
    return Repeats(
        *intervals,
        texts,
        positions - offsets[texts],
        np.fromiter(duplicate_lengths.values(), np.int64)
    )


def _find_left_diverse_suffixes(
    content: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the positions of suffixes whose first ``min_bytes`` occur after at least two different bytes.

    Only these need sorting: skipping the rest prunes subtrees of the interval tree that contain no maximal interval.
    Windows are compared by hash, and a collision only retains a few extra suffixes.
    """
    texts, positions = ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    )
    hashes = np.empty(len(content), np.uint32)
    for batch_start in range(0, len(content), _WINDOWS_PER_BATCH):
        batch_hashes = hash_windows(
            content[batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes - 1],
            min_bytes,
        )
        hashes[batch_start : batch_start + len(batch_hashes)] = batch_hashes >> 32
    sorted_keys = np.sort(
        hashes[positions].astype(np.uint64) << 32
        | np.arange(len(texts), dtype=np.uint64)
    )
    order = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    is_group_start = run_start_mask(sorted_keys >> 32)
    left_byte_changed = (
        run_start_mask(_preceding_bytes(content, offsets, positions, texts)[order])
        & ~is_group_start
    )
    group_ids = lengths_to_offsets(is_group_start)[1:]
    is_left_diverse = np.zeros(len(group_ids) + 1, bool)
    is_left_diverse[group_ids[left_byte_changed]] = True
    return positions[order[is_left_diverse[group_ids]]]


def _preceding_bytes(
    content: np.ndarray, offsets: np.ndarray, positions: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the byte before each position, or a unique negative sentinel at the start of a text."""
    return np.where(positions > offsets[texts], content[positions - 1], -1 - texts)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )


def _iter_lcp_intervals(
    lcp: list[int], positions: list[int], min_bytes: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Traverse the LCP interval tree bottom-up, yielding (first suffix, last suffix, prefix length, later positions).

    Each child reports its earliest position. The minimum propagates to the parent; the rest are the later positions.
    """
    stack = [(0, 0, [])]
    for last, (earliest, length) in enumerate(zip(positions, [*lcp, 0], strict=False)):
        first = last
        while stack[-1][0] > length:
            depth, first, child_positions = stack.pop()
            earliest, *later_positions = sorted([*child_positions, earliest])
            yield first, last, depth, later_positions
        if length >= min_bytes:
            if length > stack[-1][0]:
                stack.append((length, first, []))
            stack[-1][2].append(earliest)
