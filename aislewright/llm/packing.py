"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewright.frames import aggregate_by
from aislewright.llm.batches import rebatch, lengths_to_offsets, ranges, to_blobs
from aislewright.llm.tokens import TextEncoder

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
# When sizing pools, each multiple of this many bytes counts as an extra document, so very long texts get more pools.
_LONG_TEXT_THRESHOLD = 2**14


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    docs_per_pool: int = 2048,
) -> DataFrame:
    """Return one row per packed piece: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``window`` are split, into full
    windows and a remainder. Pieces are hash-partitioned into pools of bounded size. Within a pool they are packed in
    descending order of length, each into the fullest sequence it fits. Sequence ids are unique but not consecutive.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id. Ties
    in length are broken by doc_id, start and ids, so the result does not depend on partitioning. Extra columns are
    ignored, and empty input returns no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "make_valid_utf8(nvl(text, '')) AS text"
    )
    n_pools = (
        texts.selectExpr(
            f"nvl(sum(1 + octet_length(text) DIV {_LONG_TEXT_THRESHOLD}), 0)"
        ).first()[0]
        // docs_per_pool
        + 1
    )
    return (
        texts.mapInArrow(
            partial(
                _tokenize_and_split, definition=definition, window=window, end_id=end_id
            ),
            _PIECES_SCHEMA,
        )
        .selectExpr("*", f"pmod(xxhash64(doc_id, start, ids), {n_pools}) AS pool")
        .repartition("pool")
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "ids", "doc_tokens"
        )
        .mapInArrow(
            partial(_pack_batches, window=window, pools=n_pools),
            f"{_PIECES_SCHEMA}, sequence_id BIGINT, offset BIGINT",
        )
    )


def build_training_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, n_tokens, boundaries).

    ``ids`` is padded to ``window`` tokens, and ``boundaries`` holds the piece offsets. Edge cases are already handled by
    ``pack_documents``. Extra columns are ignored, and empty input returns no rows.
    """
    pad_literal = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    grouped = aggregate_by(
        pieces,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, ids)))",
        n="sum(length)",
    )
    return grouped.selectExpr(
        "sequence_id",
        f"rpad(aggregate(parts.ids, X'', (ids, part) -> concat(ids, part)), {4 * window}, {pad_literal}) AS ids",
        "n AS n_tokens",
        "parts.offset AS boundaries",
    )


class CapacitySegmentTree:
    """A segment tree that indexes partially filled sequences by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so a single descent finds the best fit.
    """

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, and return the sequence index and the piece's offset in it."""
        if self._tree[1] >= length:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            capacity = node - self._leaves
            sequence_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            sequence_index = self._opened
            capacity = self._window
            self._opened += 1
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = self._tree[2 * node + 1] or self._tree[2 * node]


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], definition: Broadcast, window: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch(batches):
        encoder = encoder or TextEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        row_indices, piece_indices = ranges(
            np.zeros(len(batch), np.int64), -(-doc_tokens // window)
        )
        lengths = np.minimum(doc_tokens[row_indices] - piece_indices * window, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": piece_indices * window,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": to_blobs(
                    ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                ),
            }
        )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], window: int, pools: int
) -> Iterator[pa.RecordBatch]:
    current_pool, capacity_tree = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for pool, length in zip(
            batch["pool"].to_pylist(), batch["length"].to_pylist(), strict=True
        ):
            if pool != current_pool:
                current_pool = pool
                capacity_tree = CapacitySegmentTree(window)
            sequence_index, offset = capacity_tree.place(length)
            sequence_ids.append(sequence_index * pools + pool)
            offsets.append(offset)
        packed = batch.drop_columns("pool").append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield packed.append_column("offset", pa.array(offsets, pa.int64()))
