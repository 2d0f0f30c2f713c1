from collections import Counter
from hashlib import sha256

import pytest

from aislewright.llm import queries
from aislewright.llm.sharding import (
    assign_shards,
    assign_slots,
    find_shard_moves,
    write_shards,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import documents, make_edge_case_rows

SHARDS = [f"s{number}" for number in range(10)]


def test_slot_assignment_is_balanced_and_order_independent():
    table = assign_slots(SHARDS, 1009)
    assert sorted(Counter(table).values()) == [100] + [101] * 9
    assert table == assign_slots(SHARDS[::-1] + SHARDS, 1009)


def test_slot_assignment_matches_round_robin_over_full_preference_lists():
    digests = [sha256(name.encode()).hexdigest() for name in SHARDS]
    shard_by_slot = {}
    preferences = [
        [
            (int(digest[:16], 16) + n * (int(digest[16:32], 16) % 100 + 1)) % 101
            for n in range(101)
        ]
        for digest in digests
    ]
    for turn in range(101):
        shard_by_slot[
            next(slot for slot in preferences[turn % 10] if slot not in shard_by_slot)
        ] = SHARDS[turn % 10]
    assert assign_slots(SHARDS, 101) == [shard_by_slot[slot] for slot in range(101)]


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (SHARDS, 7), (SHARDS, 1000), (["a/b"], 7), (["a"], 2**31 - 1)],
)
def test_assign_slots_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_removing_a_shard_moves_few_other_slots(spark):
    moves = Counter(
        old_shard
        for (old_shard,) in collect_sorted_tuples(
            find_shard_moves(spark, SHARDS, SHARDS[1:]), "old_shard"
        )
    )
    assert moves.pop("s0") == 6554
    assert moves.total() < 0.01 * 65_537


def test_rows_are_assigned_by_lookup_table_without_a_shuffle(spread_out):
    docs = documents(spread_out, make_edge_case_rows())
    sharded_df = assign_shards(docs, SHARDS, slots=1009)
    table = assign_slots(SHARDS, 1009)
    slots = collect_sorted_tuples(docs, "pmod(xxhash64(doc_id, text), 1009)")
    assert collect_sorted_tuples(sharded_df, "slot", "shard") == [
        (slot, table[slot]) for (slot,) in slots
    ]
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_duplicate_texts_are_written_evenly_across_shards(spark, tmp_path):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'the same' AS text")
    sizes = dict(
        collect_sorted_tuples(
            write_shards(assign_shards(docs, SHARDS), str(tmp_path / "shards"))
        )
    )
    assert (
        list(sizes) == SHARDS
        and sum(sizes.values()) == 5000
        and max(sizes.values()) < 600
    )


def test_empty_input_returns_no_shard_assignments(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), SHARDS)
    assert (
        sharded_df.isEmpty()
        and write_shards(sharded_df, str(tmp_path / "shards")).isEmpty()
    )


def test_query_assigns_every_sample_document(spark, samples):
    assignments = queries.lookup_table_sharding(spark, samples)
    assert collect_sorted_tuples(assignments, "doc_id") == collect_sorted_tuples(
        queries.read_table(spark, samples), "doc_id"
    )


def test_query_writes_full_documents_and_reports_shard_contents(spark, samples):
    assignments = queries.lookup_table_sharding(spark, samples)
    docs = queries.read_table(spark, samples)
    (output_dir,) = {path.split("/shard=")[0] for path in assignments.inputFiles()}
    assert spark.conf.get("spark.checkpoint.dir") in output_dir
    stored_df = spark.read.parquet(output_dir)
    expected_df = assign_shards(docs, queries.SHARDS)
    assert collect_sorted_tuples(
        stored_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(assignments) == collect_sorted_tuples(
        stored_df, "doc_id", "slot", "shard", "nvl(octet_length(text), 0)"
    )
