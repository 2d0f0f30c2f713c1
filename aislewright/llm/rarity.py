"""Count hashed tokens across a corpus and attach a frequency rank to each token of each text.

This is logically a per-token count joined back to the texts. A corpus has about as many distinct shingles as words,
so both shuffles move packed arrays instead of one row per token:

1. Each batch of texts pre-aggregates its token counts and sends one request per hash bucket. A token is shuffled once
   per batch, regardless of its frequency.
2. Each bucket sums the counts and responds to every batch with ranks in the same token order as the request.
3. Each batch's responses are regrouped with the memo (intermediate state) that the batch serialized in step 1.

The ``lot`` column holds the batch ID.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aislewright.llm.batches import (
    TARGET_BATCH_BYTES,
    dense_ranks,
    from_blobs,
    rebatch,
    run_start_mask,
    to_blobs,
)

# Maps a batch of texts to its sorted distinct token hashes, their counts, and a memo for the resolve step.
DescribeFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, Any]]
# Maps the memo and the ranks of those hashes to the output batch.
ResolveFn = Callable[[Any, np.ndarray], pa.RecordBatch]

_REQUEST_SCHEMA = (
    "bucket BIGINT, lot BIGINT, is_memo BOOLEAN, content BINARY, counts BINARY"
)
_RESPONSE_SCHEMA = "bucket BIGINT, lot BIGINT, is_memo BOOLEAN, content BINARY"
# A rank packs (frequency class, index within the bucket, bucket) into 7, 24 and 32 bits.
_CLASSES_PER_DOUBLING = 3
_TOP_CLASS = 127
_NUMBER_BITS = 24
_BUCKET_BITS = 32
# The bucket is derived from the high bits of a hash, so only the six low bytes are shuffled.
_SENT_HASH_BYTES = 6


def with_token_ranks(
    texts: DataFrame,
    sort_columns: Sequence[str],
    describe: DescribeFn,
    resolve: ResolveFn,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``describe`` and then ``resolve`` to each batch of ``texts``, which must have a ``text`` column.

    A token that occurs once in the corpus has rank 0. Other ranks are unique per token, and lower for rarer tokens.
    ``sort_columns`` must give distinct rows a total order, so that a retried task produces the same batches.
    """
    buckets = max(
        _estimate_text_bytes(texts) // TARGET_BATCH_BYTES,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        texts.sortWithinPartitions(*sort_columns)
        .mapInArrow(
            partial(_emit_rank_requests, describe=describe, buckets=buckets),
            _REQUEST_SCHEMA,
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_answer_rank_requests, _RESPONSE_SCHEMA)
        .repartition("lot")
        .sortWithinPartitions("lot", "is_memo", "bucket")
        .mapInArrow(partial(_resolve_batches, resolve=resolve, buckets=buckets), schema)
    )


def frequency_upper_bound(ranks: np.ndarray) -> np.ndarray:
    """Return an upper bound on the corpus frequency of each ranked token."""
    return np.exp2(
        ((ranks >> (_NUMBER_BITS + _BUCKET_BITS)) + 1) / _CLASSES_PER_DOUBLING
    )


def _estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate the total text size as twice the source file size, or measure it if file statistics are unavailable."""
    leaves = texts._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    if texts.inputFiles() and source_bytes < 2**62:
        return 2 * source_bytes
    return texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]


def _emit_rank_requests(
    batches: Iterable[pa.RecordBatch], describe: DescribeFn, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch_id, batch in enumerate(
        rebatch(batches), TaskContext.get().partitionId() << 32
    ):
        hashes, counts, memo = describe(batch)
        bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        offsets = np.append(bucket_starts, len(hashes))
        low_bytes = hashes.view(
            [("low", f"V{_SENT_HASH_BYTES}"), ("high", f"V{8 - _SENT_HASH_BYTES}")]
        )["low"]
        yield _build_message_batch(
            bucket_ids[bucket_starts], batch_id, False, to_blobs(low_bytes, offsets)
        ).append_column("counts", to_blobs(counts.astype(np.uint32), offsets))
        memo_bucket = xxhash.xxh64_intdigest(str(batch_id).encode()) % buckets
        yield _build_message_batch(
            np.array([memo_bucket]), batch_id, True, pa.array([_serialize_memo(memo)])
        ).append_column("counts", pa.array([b""]))


def _build_message_batch(
    buckets: np.ndarray, batch_id: int, is_memo: bool, content: pa.Array
) -> pa.RecordBatch:
    batch_ids = np.full(len(buckets), batch_id)
    memo_flags = np.full(len(buckets), is_memo)
    return pa.record_batch(
        {"bucket": buckets, "lot": batch_ids, "is_memo": memo_flags, "content": content}
    )


def _answer_rank_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for messages in _iter_groups(batches, "bucket"):
        yield messages.filter(messages["is_memo"]).drop_columns("counts")
        requests = messages.filter(pc.invert(messages["is_memo"]))
        low_bytes, offsets = from_blobs(requests["content"], f"V{_SENT_HASH_BYTES}")
        _, token_ids = dense_ranks(low_bytes.astype("V8").view(np.uint64))
        total_counts = np.bincount(
            token_ids, from_blobs(requests["counts"], np.uint32)[0]
        )
        repeated_ids = np.flatnonzero(total_counts > 1)
        if len(repeated_ids) >> _NUMBER_BITS:
            raise OverflowError(
                "a hash bucket has too many tokens: the texts are far larger than their files suggest"
            )
        freq_classes = np.minimum(
            np.log2(total_counts[repeated_ids]) * _CLASSES_PER_DOUBLING, _TOP_CLASS
        ).astype(np.int64)
        codes = np.zeros(len(total_counts), np.uint32)
        codes[repeated_ids] = freq_classes << _NUMBER_BITS | np.arange(
            len(repeated_ids)
        )
        yield requests.drop_columns(["content", "counts"]).append_column(
            "content", to_blobs(codes[token_ids], offsets)
        )


def _resolve_batches(
    batches: Iterable[pa.RecordBatch], resolve: ResolveFn, buckets: int
) -> Iterator[pa.RecordBatch]:
    for messages in _iter_groups(batches, "lot"):
        responses = messages[:-1]
        memo = _deserialize_memo(messages["content"][-1].as_buffer())
        codes, offsets = from_blobs(responses["content"], np.uint32)
        bucket_fields = responses["bucket"].to_numpy() << (
            _BUCKET_BITS - buckets.bit_length()
        )
        ranks = codes.astype(np.int64) << _BUCKET_BITS | np.repeat(
            bucket_fields, np.diff(offsets)
        )
        ranks[codes == 0] = 0
        yield resolve(memo, ranks)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, together=[key]):
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)]
        ):
            yield batch[start:end]


def _serialize_memo(memo: Any) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(pickle.dumps(memo))
    return sink.getvalue().to_pybytes()


def _deserialize_memo(content: pa.Buffer) -> Any:
    return pickle.loads(pa.input_stream(content, compression="zstd").read())
