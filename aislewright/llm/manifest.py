"""Build a Merkle manifest of a dataset: a root hash over all rows and an inclusion proof for each (Merkle, 1987).

A row's leaf is the SHA-256 of its fields. Each source's leaves are ordered by id and hashed in groups of 16 (*runs*)
until a single *subroot* remains. The subroots are ordered by source and hashed the same way to produce the root. All
digests are lowercase hex strings.

``bitmap_ranks`` assigns each leaf its position. The position determines a run and a slot within it, so each tree level
is a single group-by aggregation into slot arrays. A group never exceeds 16 nodes, regardless of source size, and
document text is never shuffled.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import add, aggregate_by, listed
from aislewright.llm.bitmap_ranks import build_id_bitmaps, with_positions
from aislewright.llm.documents import DOC_KEY_EXPRS, column
from aislewright.llm.steps import written
from aislewright.operators.keyed import first_per_key, lookup, with_running_aggregates
from aislewright.sources.folders import Folder
from aislewright.sources.scratch import scratch_path, scratch_scope

FAN_OUT = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_FILENAME = "manifest.json"
_ID_EXPR = DOC_KEY_EXPRS[0]
# Non-null partition key derived from the source. A null source sorts first.
_PART_EXPR = "nvl(concat('.', CAST(source AS STRING)), '') AS part"
_EMPTY_PROOF_EXPR = "CAST(array() AS ARRAY<STRUCT<slot: INT, siblings: ARRAY<STRING>>>)"


class Manifest(NamedTuple):
    """A handle to a stored manifest. ``root`` is None if the dataset is empty."""

    spark: SparkSession
    path: str
    root: str | None
    fields: list[str]
    source_levels: int
    top_levels: int

    def table(self, name: str) -> DataFrame:
        """Read a manifest table: 'leaves', 'subroots', or one tree level ('source-0', ..., 'top-0', ...)."""
        return self.spark.read.parquet(f"{self.path}/{name}")


def write_manifest(
    docs: DataFrame, path: str | None = None, fields: Sequence[str] = LEAF_FIELDS
) -> Manifest:
    """Write the manifest of ``docs`` to a new folder at ``path``, or to a scratch folder by default.

    ``docs`` must contain doc_id, source and ``fields``; extra columns are ignored. A null field is encoded as '-' and
    any other as its byte length, ':' and its text, so null and empty values hash differently. Long texts are not
    truncated. A null source sorts first and a null id sorts last. Every row becomes a leaf, including duplicates, and
    rows that share an id are ordered by digest. Empty input produces no leaves and no root. The summary file is written
    last, so an incomplete manifest cannot be read.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path or scratch_path(spark, "manifest"))
    with scratch_scope(spark):
        hashed = written(
            docs.selectExpr(
                "doc_id",
                "source",
                _ID_EXPR,
                _PART_EXPR,
                *_digest_and_row_id_exprs(fields, "leaf"),
            )
        )
        leaves = written(
            with_positions(hashed, build_id_bitmaps(hashed), ["leaf", "row_no"]).drop(
                "row_no"
            ),
            folder / "leaves",
        )
        nodes = leaves.selectExpr("part", "width", "position", "leaf AS digest")
        max_width, n_sources = leaves.selectExpr(
            "nvl(max(width), 0)", "count_if(position = 0)"
        ).first()

        source_roots, source_levels = _write_tree_levels(
            nodes, max_width, folder / "source"
        )
        subroots = with_running_aggregates(
            source_roots.selectExpr("part", "digest AS subroot"),
            [],
            ["part"],
            sums={"position": "1"},
        )
        subroots = written(subroots, folder / "subroots")
        nodes = subroots.selectExpr(
            "'' AS part", f"{n_sources}L AS width", "position", "subroot AS digest"
        )
        root_node, top_levels = _write_tree_levels(nodes, n_sources, folder / "top")
        root = root_node.selectExpr("max(digest)").first()[0]
    summary = {
        "root": root,
        "fields": list(fields),
        "source_levels": source_levels,
        "top_levels": top_levels,
    }
    folder.write(_SUMMARY_FILENAME, json.dumps(summary))
    return read_manifest(spark, folder.path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest stored at ``path``."""
    return Manifest(
        spark, str(path), **json.loads(Folder(spark, path).read(_SUMMARY_FILENAME))
    )


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return doc_id, source, position, leaf, subroot, root and ``proof`` for each leaf.

    A proof has one step per level, from the leaf up. Each step holds the node's ``slot`` in its run and its sibling
    digests.
    """
    proofs = _with_proofs(
        manifest.table("leaves").drop("width"), manifest, spread_by="0"
    )
    return proofs.select(
        "doc_id", "source", "position", "leaf", "subroot", "root", "proof"
    )


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row of ``docs`` against the manifest.

    Return doc_id; the matching leaf, subroot, root and proof from the manifest; ``folded_root``, the root recomputed
    from the row's current content and that proof; and ``verified``, which is true if the two roots match.

    A row is matched to the first leaf with the same digest, falling back to the first leaf with the same id. A row whose
    id is not in the manifest has no leaf or proof and fails verification. Other edge cases are handled as in
    ``write_manifest``. Inclusion proofs cannot detect missing or duplicated rows; use ``miscounted_rows`` for that.
    """
    hashed = written(
        docs.selectExpr(
            "doc_id", _ID_EXPR, *_digest_and_row_id_exprs(manifest.fields, "seen")
        )
    )
    leaves = manifest.table("leaves").selectExpr(
        "id", "leaf AS seen", "struct(part, position, leaf) AS entry"
    )
    first_by_digest = first_per_key(leaves.drop("id"), ["seen"], ["entry"])
    first_by_id = aggregate_by(leaves, ["id"], first="min(entry)")
    id_matches = aggregate_by(hashed, ["id"], n_rows="count(*)").join(first_by_id, "id")
    matched = lookup(
        lookup(hashed, first_by_digest, ["seen"], "row_no"),
        id_matches,
        ["id"],
        "row_no",
        costly=True,
    )
    matched = matched.selectExpr(
        "doc_id",
        "seen",
        "IF(n_rows > 1, row_no, 0) AS salt",
        "nvl(entry, first) AS entry",
    )
    proofs = _with_proofs(
        written(matched.selectExpr("* EXCEPT (entry)", "entry.*")),
        manifest,
        spread_by="salt",
    )
    return add(proofs, folded_root=folded_root("seen", "proof")).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        "(folded_root = root) IS TRUE AS verified",
    )


def miscounted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return doc_id, leaf, n_pinned and n_found for rows whose counts differ between the manifest and ``docs``.

    The result is empty if and only if ``docs`` matches the manifest's dataset, ignoring row order. A modified row
    appears twice: the old version with n_found = 0 and the new version with n_pinned = 0. Edge cases are handled as in
    ``write_manifest``. If ``docs`` is empty, every manifest row is reported as missing.
    """
    expected = manifest.table("leaves").selectExpr(
        "doc_id", "leaf", "true AS is_pinned"
    )
    actual = docs.selectExpr(
        "doc_id", f"{_leaf_digest(manifest.fields)} AS leaf", "false AS is_pinned"
    )
    count_exprs = {
        "n_pinned": "count_if(is_pinned)",
        "n_found": "count_if(NOT is_pinned)",
    }
    return aggregate_by(
        expected.union(actual), ["doc_id", "leaf"], **count_exprs
    ).filter("n_pinned <> n_found")


def folded_root(leaf: str, proof: str) -> str:
    """Return a SQL expression that recomputes the root from a leaf and its proof, without reading the manifest."""
    run_digests = "array_insert(step.siblings, step.slot + 1, node)"
    return f"aggregate({proof}, {leaf}, (node, step) -> {combine_digests(run_digests)})"


def combine_digests(digests: str) -> str:
    """Return a SQL expression that hashes an array of digests into one."""
    return f"sha2(concat_ws('', {digests}), 256)"


def _leaf_digest(fields: Sequence[str]) -> str:
    string_exprs = (f"CAST({column(field)} AS STRING)" for field in fields)
    length_prefixed = listed(
        f"nvl(concat(octet_length({expr}), ':', {expr}), '-')" for expr in string_exprs
    )
    return f"sha2(concat({length_prefixed}), 256)"


def _digest_and_row_id_exprs(fields: Sequence[str], alias: str) -> list[str]:
    """Return expressions for the leaf digest and a ``row_no`` that distinguishes duplicate rows once materialized."""
    return [
        f"{_leaf_digest(fields)} AS {alias}",
        "monotonically_increasing_id() AS row_no",
    ]


def _write_tree_levels(
    nodes: DataFrame, max_width: int, path: str
) -> tuple[DataFrame, int]:
    """Write the runs of each tree level, and return the root node of each ``part`` and the number of levels.

    A part already reduced to one node passes unchanged through the remaining levels that wider parts need.
    """
    level = 0
    while level == 0 or FAN_OUT**level < max_width:
        keyed = add(
            nodes, run=f"position DIV {FAN_OUT}", slot=f"INT(position % {FAN_OUT})"
        )
        runs = aggregate_by(
            keyed,
            ["part", "width", "run"],
            filled="map_from_entries(collect_list(struct(slot, digest)))",
        )
        slots_expr = (
            "transform(sequence(0, size(filled) - 1), slot -> filled[slot]) AS slots"
        )
        nodes = written(
            runs.selectExpr("part", "width", "run", slots_expr), f"{path}-{level}"
        ).selectExpr(
            "part",
            f"(width + {FAN_OUT - 1}) DIV {FAN_OUT} AS width",
            "run AS position",
            f"IF(width = 1, slots[0], {combine_digests('slots')}) AS digest",
        )
        level += 1
    return nodes, level


def _with_proofs(df: DataFrame, manifest: Manifest, spread_by: str) -> DataFrame:
    """Add subroot, root and proof columns to rows that have a leaf's part and position.

    Proofs are propagated top-down per run and only expanded per row after the final shuffle.
    """

    def propagate_proofs(
        highest_level: DataFrame, tree_name: str, n_levels: int
    ) -> DataFrame:
        runs = highest_level
        for level in reversed(range(n_levels - 1)):
            children = manifest.table(f"{tree_name}-{level}")
            runs = _extend_proofs(
                add(children, above=f"run DIV {FAN_OUT}").join(
                    _rename_as_parent(runs), ["part", "above"]
                ),
                "run",
            )
        return _rename_as_parent(runs)

    highest_level = add(
        manifest.table(f"top-{manifest.top_levels - 1}"), proof=_EMPTY_PROOF_EXPR
    )
    top_runs = propagate_proofs(highest_level, "top", manifest.top_levels).drop("part")
    subroots = add(manifest.table("subroots"), above=f"position DIV {FAN_OUT}").join(
        top_runs, "above"
    )
    subroots = _extend_proofs(subroots, "position").drop("position")
    highest_level = manifest.table(f"source-{manifest.source_levels - 1}").join(
        subroots, "part"
    )
    runs = written(propagate_proofs(highest_level, "source", manifest.source_levels))
    # Never broadcast proofs: their upper steps repeat, so they are far larger in memory than on disk.
    salted = add(
        df, above=f"position DIV {FAN_OUT}", copy=f"pmod(xxhash64({spread_by}), 1024)"
    )
    salted_runs = (
        salted.select("part", "above", "copy")
        .distinct()
        .join(runs.hint("shuffle_merge"), ["part", "above"])
    )
    proofs = _extend_proofs(
        salted.join(
            salted_runs.hint("shuffle_merge"), ["part", "above", "copy"], "left"
        ),
        "position",
    )
    return add(proofs, root=f"'{manifest.root}'" if manifest.root else "STRING(NULL)")


def _rename_as_parent(runs: DataFrame) -> DataFrame:
    return runs.withColumnsRenamed(
        {
            "run": "above",
            "width": "its_width",
            "slots": "its_slots",
            "proof": "its_proof",
        }
    )


def _extend_proofs(nodes: DataFrame, position_col: str) -> DataFrame:
    """Derive each node's ``proof`` from its parent run's. ``nodes`` must already be joined to that run on ``above``."""
    slot_expr = f"INT({position_col} % {FAN_OUT})"
    step_expr = f"named_struct('slot', {slot_expr}, 'siblings', filter(its_slots, (digest, n) -> n <> {slot_expr}))"
    proofs = add(
        nodes,
        proof=f"IF(its_width = 1, its_proof, concat(array({step_expr}), its_proof))",
    )
    return proofs.drop("above", "its_width", "its_slots", "its_proof")
