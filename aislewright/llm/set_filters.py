"""Arrow batch functions for ``set_join``: build prefix entries, filter candidate pairs, and verify set similarity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewright.llm.batches import (
    dense_ranks,
    from_blobs,
    rebatch,
    lengths_to_offsets,
    slice_by_cost,
    ranges,
    run_start_mask,
    sort_with_indices,
    to_blobs,
)
from aislewright.llm.rarity import frequency_upper_bound
from aislewright.llm.token_sets import min_overlap, cumulative_parity_bitmaps

# Tokens per unit of load. Larger sets use several units of a chunk's capacity.
TOKENS_PER_PLACE = 1024

# ``previous`` is the preceding shared token, and ``bitmap`` is the parity bitmap of all subsequent ones.
_ENTRY_DTYPE = np.dtype(
    [
        ("token", "i8"),
        ("previous", "i8"),
        ("size", "i4"),
        ("position", "i4"),
        ("set_id", "i8"),
        ("bitmap", "i8"),
    ]
)


def list_loads(
    batches: Iterable[pa.RecordBatch], rare: float
) -> Iterator[pa.RecordBatch]:
    """Yield the per-batch load (entry count weighted by set size) of each frequent token's posting list."""
    for batch in rebatch(batches):
        tokens, offsets = from_blobs(batch["prefix"], np.int64)
        loads = np.repeat(
            np.ceil(batch["size"].to_numpy() / TOKENS_PER_PLACE), np.diff(offsets)
        )
        is_frequent = frequency_upper_bound(tokens) > rare
        tokens, list_ids = dense_ranks(tokens[is_frequent])
        yield pa.record_batch(
            {
                "route": tokens,
                "load": np.bincount(list_ids, loads[is_frequent]).astype(float),
            }
        )


def prefix_parcels(
    batches: Iterable[pa.RecordBatch], percent: int, rare: float, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack prefix entries into rows: one per hash bucket for rare tokens, otherwise one per entry, keyed by token.

    The other columns describe the row's first entry. ``late`` is true if its set can only be the larger of a pair.
    """
    for batch in rebatch(batches):
        entries = _build_prefix_entries(batch, percent)
        tokens = entries["token"]
        routes = np.where(
            frequency_upper_bound(tokens) > rare,
            buckets,
            (tokens % (2**31 - 1)) % buckets,
        )
        routes, order = sort_with_indices(routes)
        entries = entries.take(order)
        group_starts = np.flatnonzero(run_start_mask(routes) | (routes == buckets))
        first_entries = entries.take(group_starts)
        sizes = first_entries["size"].astype(int)
        yield pa.record_batch(
            {
                "route": np.where(
                    routes[group_starts] == buckets,
                    first_entries["token"],
                    routes[group_starts],
                ),
                "set_id": first_entries["set_id"],
                "size": sizes,
                "late": _max_candidate_size(sizes, first_entries["position"], percent)
                < sizes,
                "entries": to_blobs(entries, np.append(group_starts, len(entries))),
            }
        )


def _build_prefix_entries(sets: pa.RecordBatch, percent: int) -> np.ndarray:
    """Build one entry per prefix token."""
    tokens, offsets = from_blobs(sets["prefix"], np.int64)
    sizes = sets["size"].to_numpy()
    lengths = np.diff(offsets)
    parities = cumulative_parity_bitmaps(tokens)
    entries = np.empty(len(tokens), _ENTRY_DTYPE)
    entries["token"], entries["previous"] = tokens, np.roll(tokens, 1)
    entries["previous"][offsets[:-1]] = 0
    entries["size"], entries["set_id"] = sizes.repeat(lengths), sets[
        "set_id"
    ].to_numpy().repeat(lengths)
    prefix_ends = sizes - min_overlap(sizes, percent) + 1
    entries["position"] = np.arange(len(tokens)) + (prefix_ends - offsets[1:]).repeat(
        lengths
    )
    entries["bitmap"] = parities[1:] ^ (
        parities[offsets[1:]] ^ sets["bitmap"].to_numpy()
    ).repeat(lengths)
    return entries


def _required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return -(-percent * (sizes + other_sizes) // (100 + percent))


def _max_candidate_size(
    sizes: np.ndarray, positions: np.ndarray, percent: int
) -> np.ndarray:
    """Bound the size of a matching set by the tokens remaining at each position (position-aware length filter)."""
    return (sizes - positions) * (100 + percent) // percent - sizes


def _candidates(
    entries: np.ndarray, sides: np.ndarray, list_ids: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the entry pairs within each posting list that pass every filter that does not need the full sets."""
    stride = int(entries["size"].max()) + 1
    sorted_keys, order = sort_with_indices(list_ids * stride + entries["size"])
    entries, side, list_ids = entries.take(order), sides[order], list_ids[order]
    size, position, previous, bitmap = (
        entries[key].astype(int) for key in ("size", "position", "previous", "bitmap")
    )
    max_size = np.clip(_max_candidate_size(size, position, percent), 0, stride - 1)
    next_indices = np.arange(1, len(order) + 1)
    n_candidates = np.maximum(
        np.searchsorted(sorted_keys, list_ids * stride + max_size, "right")
        - next_indices,
        0,
    )
    for part in slice_by_cost(n_candidates):
        x, y = ranges(next_indices[part], n_candidates[part])
        x += part.start
        # Positional and bitmap filters: all tokens before the first common one differ, plus one per parity mismatch.
        min_distance = (
            position[x]
            + position[y]
            + np.bitwise_count((bitmap[x] ^ bitmap[y]).view(np.uint64))
        )
        within_threshold = min_distance * (100 + percent) <= (size[x] + size[y]) * (
            100 - percent
        )
        x, y = x[within_threshold], y[within_threshold]
        is_candidate = (side[x] & side[y] == 0) & (
            (previous[x] != previous[y]) | (previous[x] == 0)
        )
        yield order[x[is_candidate]], order[y[is_candidate]]


def _posting_list_ids(entries: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Assign a dense ID to each (group, token) combination."""
    distinct_tokens, token_ids = dense_ranks(entries["token"].copy())
    return dense_ranks(group_ids * len(distinct_tokens) + token_ids)[1]


def promising_entries(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the entries in any candidate pair, with their posting list's minimum candidate set ID as ``bundle``."""
    for batch in rebatch(batches, together=["route", "tile"]):
        entries, offsets = from_blobs(batch["entries"], _ENTRY_DTYPE)
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        list_ids = _posting_list_ids(
            entries,
            np.cumsum(
                run_start_mask(batch["route"].to_numpy(), batch["tile"].to_numpy())
            )[rows],
        )
        is_candidate = np.zeros(len(entries), bool)
        for x, y in _candidates(
            entries, batch["side"].to_numpy()[rows], list_ids, percent
        ):
            is_candidate[x] = is_candidate[y] = True
        bundle_ids = np.full(len(entries), np.iinfo(np.int64).max)
        entries = entries[is_candidate]
        rows = rows[is_candidate]
        list_ids = list_ids[is_candidate]
        np.minimum.at(bundle_ids, list_ids, entries["set_id"])
        yield pa.record_batch(
            {
                "bundle": bundle_ids[list_ids],
                "tile": batch["tile"].take(rows),
                "set_id": entries["set_id"],
                "side": batch["side"].take(rows),
                "entries": to_blobs(entries, np.arange(len(entries) + 1)),
            }
        )


def verified_links(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Verify and aggregate the links within each bundle. Its sets must be sorted by first occurrence."""
    for batch in rebatch(batches, together=["bundle", "tile"]):
        set_ids = batch["set_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        n_links = np.zeros(len(batch), np.int64)
        has_earlier_match = np.zeros(len(batch), bool)
        roots = np.arange(len(batch))
        for x, y in _links(batch, percent):
            np.add.at(n_links, x, copies[y])
            np.add.at(n_links, y, copies[x])
            has_earlier_match[np.maximum(x, y)] = True
            roots = _union_roots(roots, x, y)
        min_ids = set_ids.copy()
        np.minimum.at(min_ids, roots, set_ids)
        links = pa.record_batch(
            {
                "set_id": set_ids,
                "root": min_ids[roots],
                "n_links": n_links,
                "follows": has_earlier_match,
            }
        )
        yield links.filter(n_links > 0)


def leader_links(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the (set_id, leader) pairs that meet the similarity threshold."""
    for batch in rebatch(batches):
        sets = _SetBatch(pa.concat_arrays([batch["tokens"], batch["leader_tokens"]]))
        rows = np.arange(len(batch))
        required = _required_overlap(
            batch["size"].to_numpy(), batch["leader_size"].to_numpy(), percent
        )
        is_match = (
            sets.overlap(rows, sets.starts[len(batch) :], sets.ends[len(batch) :])
            >= required
        )
        yield batch.select(["set_id", "leader"]).filter(is_match)


def core_neighbours(
    batches: Iterable[pa.RecordBatch], percent: int, least_load: int
) -> Iterator[pa.RecordBatch]:
    """Yield (set_id, leader) for sets close enough to the leader's core that any two of them must be similar.

    The core is the leader's tokens whose estimated load exceeds ``least_load``, which excludes edits specific to the
    leader. By the triangle inequality, the distance between two sets is at most the sum of their distances to the core.
    """
    for batch in rebatch(batches):
        sets = _SetBatch(pa.concat_arrays([batch["tokens"], batch["leader_tokens"]]))
        rows = np.arange(len(batch))
        ranks, offsets = from_blobs(batch["leader_tokens"], np.int64)
        weights = np.ceil(batch["leader_size"].to_numpy() / TOKENS_PER_PLACE).repeat(
            np.diff(offsets)
        )
        core_sizes = np.diff(
            lengths_to_offsets(frequency_upper_bound(ranks) * weights > least_load)[
                offsets
            ]
        )
        sizes = batch["size"].to_numpy()
        leader_ends = sets.ends[len(batch) :]
        distances = (
            sizes
            + core_sizes
            - 2 * sets.overlap(rows, leader_ends - core_sizes, leader_ends)
        )
        yield batch.select(["set_id", "leader"]).filter(
            distances * (100 + percent) <= sizes * (100 - percent)
        )


def _links(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar row pairs from different cliques whose first common token is among their entries."""
    sets = _SetBatch(batch["tokens"])
    sizes = batch["size"].to_numpy()
    cliques = batch["clique"].to_numpy()
    packed = batch["parcels"].flatten()
    entries = from_blobs(packed.field("entries"), _ENTRY_DTYPE)[0]
    rows = pc.list_parent_indices(batch["parcels"]).to_numpy()
    token_offsets = (sets.ends - sizes)[rows] + entries["position"]
    list_ids = _posting_list_ids(
        entries,
        np.cumsum(run_start_mask(batch["bundle"].to_numpy(), batch["tile"].to_numpy()))[
            rows
        ],
    )
    for x, y in _candidates(
        entries, packed.field("side").to_numpy(), list_ids, percent
    ):
        is_cross_clique = cliques[rows[x]] != cliques[rows[y]]
        x, y = x[is_cross_clique], y[is_cross_clique]
        is_first_common = (
            sets.overlap(rows[x], sets.starts[rows[y]], token_offsets[y]) == 0
        )
        x, y = x[is_first_common], y[is_first_common]
        required = _required_overlap(sizes[rows[x]], sizes[rows[y]], percent)
        passes_suffix_filter = (
            sets.suffix_bound(rows[x], token_offsets[x], rows[y], token_offsets[y])
            >= required
        )
        x = x[passes_suffix_filter]
        y = y[passes_suffix_filter]
        required = required[passes_suffix_filter]
        is_match = (
            sets.overlap(rows[x], token_offsets[y], sets.ends[rows[y]]) >= required
        )
        yield rows[x[is_match]], rows[y[is_match]]


def _union_roots(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Merge the components of each row pair in ``x`` and ``y`` (union-find) and return every row's root."""
    while (roots_differ := roots[x] != roots[y]).any():
        x = roots[x[roots_differ]]
        y = roots[y[roots_differ]]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


class _SetBatch:
    """A batch of sorted sets, flattened into one array of dense, zero-based token IDs."""

    def __init__(self, blobs: pa.Array):
        ranks, offsets = from_blobs(blobs, np.int64)
        distinct_tokens, self.tokens = dense_ranks(ranks)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        rows = np.repeat(np.arange(len(blobs)), np.diff(offsets))
        self._searchable = rows << 32 | self.tokens
        self._bits = 1 << (rows % 64)
        self._marks = np.zeros(len(distinct_tokens), np.int64)

    def suffix_bound(
        self, x: np.ndarray, x_starts: np.ndarray, y: np.ndarray, y_starts: np.ndarray
    ) -> np.ndarray:
        """Bound the suffix overlap: split both suffixes at three pivots from ``y`` and sum the shorter part lengths."""
        y_pivots = [
            y_starts + (self.ends[y] - y_starts) * quartile // 4
            for quartile in (1, 2, 3)
        ]
        x_pivots = [
            np.searchsorted(self._searchable, x << 32 | self.tokens[pivot])
            for pivot in y_pivots
        ]
        x_lengths = np.diff([x_starts, *x_pivots, self.ends[x]], axis=0)
        y_lengths = np.diff([y_starts, *y_pivots, self.ends[y]], axis=0)
        return np.minimum(x_lengths, y_lengths).sum(axis=0)

    def overlap(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in each [start, end) range that are in that row's set, using bitmasks shared by 64 rows."""
        counts = np.zeros(len(rows), np.int64)
        order = np.argsort(rows)
        for pairs in np.split(order, np.flatnonzero(run_start_mask(rows[order] // 64)))[
            1:
        ]:
            token_slice = slice(self.starts[rows[pairs[0]]], self.ends[rows[pairs[-1]]])
            np.add.at(self._marks, self.tokens[token_slice], self._bits[token_slice])
            for part in slice_by_cost(ends[pairs] - starts[pairs]):
                pair_batch = pairs[part]
                pair_indices, token_offsets = ranges(
                    starts[pair_batch], ends[pair_batch] - starts[pair_batch]
                )
                is_member = (
                    self._marks[self.tokens[token_offsets]]
                    & (1 << (rows[pair_batch] % 64))[pair_indices]
                    != 0
                )
                counts[pair_batch] = np.bincount(
                    pair_indices[is_member], minlength=len(pair_batch)
                )
            self._marks[self.tokens[token_slice]] = 0
        return counts
