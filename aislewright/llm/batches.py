"""Array helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TARGET_BATCH_BYTES = 4 * 2**20
# Estimated size of a row, excluding its string and binary columns.
ROW_OVERHEAD_BYTES = 64


def rebatch(
    batches: Iterable[pa.RecordBatch], together: Sequence[str] = ()
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches of about ``TARGET_BATCH_BYTES``, regardless of Spark's batch boundaries.

    Consecutive rows with equal values in the ``together`` columns stay in the same batch.
    """
    # Freeing one large block makes the C allocator retain memory between batches instead of paging it in for each one.
    np.empty(31 * 2**20, np.uint8)
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(_estimate_row_bytes(batch)) + buffered_bytes
        split_points = np.arange(len(batch))
        if together:
            is_run_start = run_start_mask(
                *(batch[name].to_numpy() for name in together)
            )
            is_run_start[0] = last_key != [batch[name][0] for name in together]
            split_points = split_points[is_run_start]
            last_key = [batch[name][-1] for name in together]
        start = 0
        emitted_bytes = 0
        split_offsets = byte_offsets[split_points]
        while (
            index := np.searchsorted(split_offsets, emitted_bytes + TARGET_BATCH_BYTES)
        ) < len(split_points):
            yield pa.concat_batches([*buffered, batch[start : split_points[index]]])
            buffered = []
            start = split_points[index]
            emitted_bytes = split_offsets[index]
        buffered.append(batch[start:])
        buffered_bytes = byte_offsets[-1] - emitted_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    varlen_columns = (
        values for values in batch.columns if values.type in (pa.string(), pa.binary())
    )
    return sum(
        (pc.binary_length(values).fill_null(0).to_numpy() for values in varlen_columns),
        np.full(len(batch), ROW_OVERHEAD_BYTES),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: the range index and the value of each element."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def slice_by_cost(costs: np.ndarray, limit: int = 2**18) -> Iterator[slice]:
    """Return consecutive slices that each cost about ``limit``, to keep temporary arrays small."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(costs)[:-1] // limit))
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative 64-bit integers and return the sorted values with their original indices.

    A direct sort is ten times as fast as an argsort, so each index is packed into its value's low bits, replacing them.
    The few values that differ only in those bits are reordered in a second pass.
    """
    unsigned = values.view(np.uint64)
    index_mask = np.uint64(2 ** len(values).bit_length() - 1)
    packed = unsigned << np.uint64(64 - int(unsigned.max(initial=1)).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    values = values[order]
    if (values[1:] < values[:-1]).any():
        correction = np.argsort(values, kind="stable")
        return values[correction], order[correction]
    return values, order


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's index among them. Input is as for ``sort_with_indices``."""
    values, order = sort_with_indices(values)
    is_run_start = run_start_mask(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return values[is_run_start], ranks


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into 64-bit hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of ``values`` as one binary value. Spark transfers these far faster than numeric arrays."""
    values = np.ascontiguousarray(values)
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into values and offsets. The inverse of ``to_blobs``."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
