import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from aislewright.llm.batches import (
    TARGET_BATCH_BYTES,
    from_blobs,
    rebatch,
    slice_by_cost,
    sort_with_indices,
    to_blobs,
)
from aislewright.llm.steps import written


def test_rebatch_is_independent_of_input_batch_boundaries():
    table = pa.table({"text": ["x" * (TARGET_BATCH_BYTES // 5)] * 12 + [None] * 3})
    for rows_per_batch in (1, 4, 5, 100):
        assert [len(batch) for batch in rebatch(table.to_batches(rows_per_batch))] == [
            5,
            5,
            5,
        ]


def test_rebatch_limits_batch_size_for_empty_strings():
    assert [
        len(batch)
        for batch in rebatch(pa.table({"text": [""] * 70_000}).to_batches(9_000))
    ] == [65_536, 4_464]


def test_rebatch_does_not_split_key_groups():
    table = pa.table(
        {
            "key": [1] * 7 + [2] * 2 + [3] * 4 + [4],
            "text": ["x" * (TARGET_BATCH_BYTES // 5)] * 14,
        }
    )
    for rows_per_batch in (1, 7, 100):
        assert [
            len(batch) for batch in rebatch(table.to_batches(rows_per_batch), ["key"])
        ] == [7, 6, 1]


def test_sliced_blobs_round_trip():
    values, offsets = from_blobs(
        to_blobs(np.arange(6), np.array([0, 2, 2, 5, 6]))[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_sort_with_indices_is_stable(values):
    result, indices = sort_with_indices(np.array(values, np.uint64))
    assert list(zip(result.tolist(), indices.tolist(), strict=True)) == sorted(
        (v, i) for i, v in enumerate(values)
    )


def test_slice_by_cost_covers_all_items():
    assert [
        (part.start, part.stop) for part in slice_by_cost(np.array([3, 3, 20, 0, 1]), 5)
    ] == [(0, 2), (2, 3), (3, 5)]


def test_materializing_step_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    materialized_df = written(spark.range(3))
    assert spark.conf.getAll == original_conf
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
