"""Per-task ranked search: build a K²-treap over a term-document matrix and run a best-first top-k search on it.

A K²-treap (Brisaboa, de Bernardo, Konow, Navarro and Seco, 2016) is a quadtree in which each cell stores its
maximum-weight point and passes the rest to its quadrants. Cells are stored in level order without pointers: a four-bit
mask marks the non-empty quadrants, and the rank of a set bit is the index of that child. A point's coordinates are
stored relative to its cell, and its weight relative to the parent's, so most stored values are small.
"""

from typing import NamedTuple

import numpy as np

from aislewright.llm.batches import (
    dense_ranks,
    lengths_to_offsets,
    run_start_mask,
    sort_with_indices,
)

# Rows are spaced 2 ** _ROW_GAP_BITS positions apart. A cell then narrows to one term while it still spans that many
# documents, so its maximum becomes specific to that term earlier in the descent.
_ROW_GAP_BITS = 3


class Treap(NamedTuple):
    """The sorted distinct ``weights``, plus each cell's quadrant mask and the coordinates and weight of its point.

    ``drops`` is delta-encoded: the parent's index into ``weights`` minus the cell's own.
    """

    weights: np.ndarray
    quadrants: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    drops: np.ndarray


TREAP_DTYPES = Treap(np.int32, np.uint8, np.int32, np.int32, np.int32)


class QueryPaths(NamedTuple):
    """One entry per query term: the query index, the term's row, and the multiplier for that row's weights."""

    queries: np.ndarray
    rows: np.ndarray
    factors: np.ndarray


class _Ranges(NamedTuple):
    """Ranges of 2 ** ``heights`` columns, each being searched for one query, with an upper bound on its scores."""

    queries: np.ndarray
    starts: np.ndarray
    heights: np.ndarray
    bounds: np.ndarray


class _Cursors(NamedTuple):
    """The position of each path in each open range: the cell that its row intersects, and that cell's weight rank."""

    ranges: np.ndarray
    paths: np.ndarray
    cells: np.ndarray
    peaks: np.ndarray


def compute_treap_height(n_rows: int, n_columns: int) -> int:
    """Return how many times the grid's bounding square must be halved to reach 1x1 cells."""
    return (max(n_rows << _ROW_GAP_BITS, n_columns) - 1).bit_length()


def build_treap(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, height: int
) -> Treap:
    """Build a treap from one or more points with distinct coordinates."""
    morton_codes, order = sort_with_indices(
        _spread_bits(rows) << 2 * _ROW_GAP_BITS + 1 | _spread_bits(columns)
    )
    weights, weight_ranks = dense_ranks(weights)
    points, rows = weight_ranks[order] << 32 | order, rows << _ROW_GAP_BITS
    coords = []
    rank_deltas = []
    quadrants = []
    parent_cells = np.zeros(1, np.int64)
    parent_ranks = np.array([len(weights) - 1])
    while len(points):
        cells = morton_codes >> 2 * height
        cell_starts = np.flatnonzero(run_start_mask(cells))
        max_points, cells = np.maximum.reduceat(points, cell_starts), cells[cell_starts]
        parents = np.searchsorted(parent_cells, cells >> 2)
        quadrants.append(np.bincount(parents, 1 << (cells & 3), len(parent_cells)))
        rank_deltas.append(parent_ranks[parents] - (max_points >> 32))
        coords.append(
            np.stack(
                [
                    axis[max_points & 0xFFFFFFFF] & ((1 << height) - 1)
                    for axis in (rows, columns)
                ]
            )
        )
        is_remaining = points != np.repeat(
            max_points, np.diff(cell_starts, append=len(points))
        )
        points = points[is_remaining]
        morton_codes = morton_codes[is_remaining]
        parent_cells, parent_ranks, height = cells, max_points >> 32, height - 1
    quadrants = np.concatenate([*quadrants[1:], np.zeros(len(parent_cells))])
    arrays = (
        weights,
        quadrants,
        *np.concatenate(coords, axis=1),
        np.concatenate(rank_deltas),
    )
    return Treap(
        *(
            array.astype(dtype)
            for array, dtype in zip(arrays, TREAP_DTYPES, strict=True)
        )
    )


class TreapSearch:
    """Batched top-k search over one treap. A column's score is the sum of its weights times their query factors.

    All paths of a query descend together over column ranges. A point found on a path's row is added to its column's
    score immediately. Scores in a range are bounded by its best partial score plus the maxima of its paths' current
    cells. Each step splits the most promising ranges of every query and prunes those that cannot reach the query's
    k-th best score.
    """

    def __init__(self, treap: Treap, height: int, n_columns: int):
        self._treap = treap
        self._height = height
        self._n_columns = n_columns
        self._first_children = (
            lengths_to_offsets(np.bitwise_count(treap.quadrants)) + 1
        ).astype(np.int32)
        self.cells_visited = 0

    def contenders(
        self, paths: QueryPaths, prior_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, column and exact score of each top-k result with a positive score, including ties.

        ``prior_scores`` has one row per query with the k scores already found elsewhere, padded with zeros.
        """
        (n_queries, k), paths = prior_scores.shape, paths._replace(
            rows=paths.rows << _ROW_GAP_BITS
        )
        scores = np.zeros(
            (n_queries, 1 << (self._n_columns - 1).bit_length()), np.int64
        )
        queries = np.arange(n_queries)
        root_cells = np.zeros(len(paths.rows), np.int32)
        ranges = _Ranges(
            queries,
            0 * queries,
            np.full(n_queries, self._height, np.int32),
            0 * queries,
        )
        cursors = _Cursors(
            paths.queries,
            np.arange(len(root_cells)),
            root_cells,
            root_cells + len(self._treap.weights) - 1,
        )
        ranges, cursors = self._entered(ranges, cursors, paths, scores)
        while True:
            # Partial scores only increase, so the k-th best is a valid lower bound on the final k-th score.
            thresholds = np.maximum(
                np.partition(np.hstack([prior_scores, scores]), -k)[:, -k], 1
            )
            if not (is_open := ranges.bounds >= thresholds[ranges.queries]).any():
                hits = np.nonzero(scores >= thresholds[:, None])
                return *hits, scores[hits]
            should_split = is_open & _is_promising(ranges, is_open, n_queries)
            child_ranges, child_cursors = self._entered(
                *self._halved(*_filter_ranges(ranges, cursors, should_split), paths),
                paths,
                scores,
            )
            ranges, cursors = _filter_ranges(ranges, cursors, is_open & ~should_split)
            child_cursors = child_cursors._replace(
                ranges=child_cursors.ranges + len(ranges.starts)
            )
            ranges = _Ranges(
                *map(np.concatenate, zip(ranges, child_ranges, strict=True))
            )
            cursors = _Cursors(
                *map(np.concatenate, zip(cursors, child_cursors, strict=True))
            )

    def _halved(
        self, ranges: _Ranges, cursors: _Cursors, paths: QueryPaths
    ) -> tuple[_Ranges, _Cursors]:
        """Split each range in half and advance each cursor to the non-empty quadrants that its row intersects."""
        heights = ranges.heights - 1
        starts = np.stack(
            [ranges.starts, ranges.starts + (1 << heights)], axis=1
        ).ravel()
        quadrants = self._treap.quadrants[cursors.cells]
        in_lower_half = (
            paths.rows[cursors.paths] >> heights[cursors.ranges] & 1
        ).astype(np.uint8)
        left_cells = self._first_children[
            cursors.cells
        ] + in_lower_half * np.bitwise_count(quadrants & 3)
        row_quadrants = quadrants >> 2 * in_lower_half
        cursors_by_side = []
        for side, cells in enumerate([left_cells, left_cells + (row_quadrants & 1)]):
            active = np.flatnonzero((row_quadrants >> side & 1).view(bool))
            cursors_by_side.append(
                (
                    2 * cursors.ranges[active] + side,
                    cursors.paths[active],
                    cells[active],
                    cursors.peaks[active],
                )
            )
        child_ranges = _Ranges(
            ranges.queries.repeat(2), starts, heights.repeat(2), ranges.bounds.repeat(2)
        )
        return child_ranges, _Cursors(
            *map(np.concatenate, zip(*cursors_by_side, strict=True))
        )

    def _entered(
        self, ranges: _Ranges, cursors: _Cursors, paths: QueryPaths, scores: np.ndarray
    ) -> tuple[_Ranges, _Cursors]:
        """Score the points in the newly visited cells and update the bounds. A range without cursors is finished."""
        treap = self._treap
        self.cells_visited += len(cursors.cells)
        cursors = cursors._replace(peaks=cursors.peaks - treap.drops[cursors.cells])
        term_scores = paths.factors[cursors.paths] * treap.weights[cursors.peaks]
        offset_masks = ((1 << ranges.heights) - 1)[cursors.ranges]
        matches = np.flatnonzero(
            treap.rows[cursors.cells] == paths.rows[cursors.paths] & offset_masks
        )
        range_offsets = ranges.queries * scores.shape[1] + ranges.starts
        np.add.at(
            scores.ravel(),
            range_offsets[cursors.ranges[matches]]
            + treap.columns[cursors.cells[matches]],
            term_scores[matches],
        )

        non_leaf = np.flatnonzero(treap.quadrants[cursors.cells] > 0)
        cursors, bounds = _Cursors(*(values[non_leaf] for values in cursors)), np.zeros(
            len(range_offsets), np.int64
        )
        np.add.at(bounds, cursors.ranges, term_scores[non_leaf])
        for height in np.unique(ranges.heights).tolist():
            at_height = np.flatnonzero((ranges.heights == height) & (bounds > 0))
            width = min(1 << height, scores.shape[1])
            bounds[at_height] += scores.reshape(-1, width)[
                range_offsets[at_height] // width
            ].max(axis=1)
        return ranges._replace(bounds=bounds), cursors


def _is_promising(ranges: _Ranges, is_open: np.ndarray, n_queries: int) -> np.ndarray:
    """Flag ranges whose bound is at least their query's mean open bound. Splitting these together saves iterations."""
    queries = ranges.queries[is_open]
    bounds = ranges.bounds[is_open]
    max_bounds = np.zeros(n_queries, np.int64)
    np.maximum.at(max_bounds, queries, bounds)
    means = np.bincount(queries, bounds, n_queries) / np.maximum(
        np.bincount(queries, minlength=n_queries), 1
    )
    return (
        ranges.bounds >= np.minimum(means.astype(np.int64), max_bounds)[ranges.queries]
    )


def _filter_ranges(
    ranges: _Ranges, cursors: _Cursors, mask: np.ndarray
) -> tuple[_Ranges, _Cursors]:
    cursor_indices = np.flatnonzero(mask[cursors.ranges])
    cursors = _Cursors(*(values[cursor_indices] for values in cursors))
    return _Ranges(*(values[mask] for values in ranges)), cursors._replace(
        ranges=lengths_to_offsets(mask)[cursors.ranges]
    )


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit i to position 2i for Morton (Z-order) encoding, so that each cell's points are contiguous when sorted."""
    domain = np.arange(int(values.max()) + 1)
    return sum(
        (domain >> bit & 1) << 2 * bit for bit in range(len(domain).bit_length())
    )[values]
