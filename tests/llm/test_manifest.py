import random

import pytest

from aislewright.llm.bitmap_ranks import build_id_bitmaps, with_positions
from aislewright.llm.manifest import (
    build_inclusion_proofs,
    miscounted_rows,
    read_manifest,
    verify_documents,
    write_manifest,
)
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.brute_force import compute_root_from_proof, hash_leaf, manifest_entries
from tests.llm.corpora import documents, make_edge_case_rows, sort_nulls_last

ROWS = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def make_dataset():
    """Build rows with source sizes on both sides of Merkle tree depth boundaries.

    Includes more sources than fit in one chunk of tree nodes, plus edge-case rows.
    """
    rng = random.Random(0)
    source_sizes = {
        None: 2,
        "": 1,
        "a": 15,
        "B": 16,
        "é": 17,
        "￿": 256,
        "\U0001f600": 257,
    }
    sources = [
        source
        for source, n in (source_sizes | dict.fromkeys("klmnopqrstu", 1)).items()
        for _ in range(n)
    ]
    ids = rng.sample(range(1000, 9000), len(sources))
    rows = [
        (n, source, rng.choice([None, "", "en"]), n % 7, f"é{n}")
        for n, source in zip(ids, sources, strict=True)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_rows()
    ]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifests") / "first")
    write_manifest(documents(spark, make_dataset(), ROWS), path)
    return read_manifest(spark, path)


def test_bitmap_ranks_equal_sorted_positions(spread_out):
    rng = random.Random(1)
    ids = [
        *range(-70, 200),
        *rng.sample(range(300, 20_000), 500),
        -(2**63),
        2**63 - 1,
        *[4095] * 5000,
        130,
    ]
    rows = [(rng.choice("aaab"), doc_id, row_no) for row_no, doc_id in enumerate(ids)]
    df = make_df(spread_out, "part STRING, id BIGINT, row_no BIGINT", rows)
    ranked_df = with_positions(df, build_id_bitmaps(df), ["row_no"])
    groups = [sorted(row for row in rows if row[0] == part) for part in "ab"]
    assert collect_sorted_tuples(ranked_df) == [
        (*row, len(group), position)
        for group in groups
        for position, row in enumerate(group)
    ]


def test_proofs_equal_brute_force(manifest):
    actual = [
        (*list(row.values())[:-1], [tuple(step.values()) for step in row["proof"]])
        for row in collect_dicts(build_inclusion_proofs(manifest))
    ]
    expected = [
        (*row[:2], position, hash_leaf(row), *rest)
        for row, position, *rest in manifest_entries(make_dataset())
    ]
    assert sort_nulls_last(actual) == sort_nulls_last(expected)


def test_only_modified_and_unknown_rows_fail_verification(spark, manifest):
    # These modifications are synthetic test data.
    rows = make_dataset()
    proofs_by_row = {row: proof for row, *_, proof in manifest_entries(make_dataset())}
    modified_rows = {
        rows[n]: (*rows[n][:n], value, *rows[n][n + 1 :])
        for n, value in enumerate(["z", "fr", 9, None], 1)
    }
    input_rows = [
        *(modified_rows.get(row, row) for row in rows),
        rows[0],
        (77, "a", None, None, "new"),
    ]
    results = verify_documents(manifest, documents(spark, input_rows, ROWS))
    assert collect_sorted_tuples(
        results, "doc_id", "folded_root", "verified"
    ) == sort_nulls_last(
        [
            *(
                (row[0], manifest.root, True)
                for row in [*rows, rows[0]]
                if row not in modified_rows
            ),
            *(
                (
                    row[0],
                    compute_root_from_proof(hash_leaf(modified), proofs_by_row[row]),
                    False,
                )
                for row, modified in modified_rows.items()
            ),
            (77, None, False),
        ]
    )


def test_reports_count_mismatches_for_missing_duplicated_and_modified_rows(
    spark, manifest
):
    # These modifications are synthetic test data.
    missing, duplicated, original, *unchanged = rows = make_dataset()
    modified = (*original[:-1], None)
    assert miscounted_rows(manifest, documents(spark, rows[::-1], ROWS)).isEmpty()
    mismatches = miscounted_rows(
        manifest, documents(spark, [duplicated, duplicated, modified, *unchanged], ROWS)
    )
    expected_counts = {
        missing: (1, 0),
        duplicated: (1, 2),
        original: (1, 0),
        modified: (0, 1),
    }
    assert collect_sorted_tuples(mismatches) == sort_nulls_last(
        [(row[0], hash_leaf(row), *counts) for row, counts in expected_counts.items()]
    )
    assert collect_sorted_tuples(
        miscounted_rows(manifest, documents(spark, [], ROWS)), "sum(n_pinned)"
    ) == [(len(rows),)]


def test_single_row_root_equals_leaf_hash(spread_out):
    row = (1, None, None, None, None)
    single_row_manifest = write_manifest(documents(spread_out, [row], ROWS))
    results = verify_documents(single_row_manifest, documents(spread_out, [row], ROWS))
    assert collect_sorted_tuples(
        results, "leaf", "subroot", "root", "proof", "verified"
    ) == [(*[hash_leaf(row)] * 3, [], True)]


def test_empty_manifest_has_no_root(spark):
    empty_manifest = write_manifest(documents(spark, [], ROWS))
    assert (
        empty_manifest.root is None and build_inclusion_proofs(empty_manifest).isEmpty()
    )
    assert collect_sorted_tuples(
        verify_documents(empty_manifest, documents(spark, make_dataset()[:1], ROWS)),
        "verified",
    ) == [(False,)]
