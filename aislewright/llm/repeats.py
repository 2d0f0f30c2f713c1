"""Find and remove repeated passages with enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004).

A single suffix array would be many times larger than the corpus, so suffixes are partitioned in a way that co-locates
any two with a common prefix of ``min_bytes``:

1. Split texts into overlapping *fragments*, each a run of windows with one anchor. Equal windows have equal anchors.
2. Count anchors across the corpus. A fragment whose anchor occurs only once cannot be part of a repeat.
3. Deduplicate identical fragments into one row with a copy count, and send all fragments of an anchor to one task.
   Skewed anchors are split further by the surrounding bytes.
4. In each task, sort the fragments' suffixes and scan the interval tree for maximal repeats. Tasks emit intervals, or
   one span to remove per fragment, but never one row per occurrence.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, sql, union
from aislewright.llm.batches import (
    dense_ranks,
    from_blobs,
    rebatch,
    lengths_to_offsets,
    run_start_mask,
    to_blobs,
)
from aislewright.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_EXPRS
from aislewright.llm.rarity import with_token_ranks
from aislewright.llm.steps import written
from aislewright.llm.suffix_arrays import (
    Repeats,
    split_into_fragments,
    find_maximal_repeats,
)
from aislewright.operators.keyed import lookup
from aislewright.operators.url_screen import bloom_prefilter
from aislewright.sources.scratch import scratch_path, scratch_scope

FRAGMENTS_PER_TASK = 40_000

_FRAGMENT_KEY_COLUMNS = ["core", "digest"]
_FIRST_OCCURRENCE_EXPR = "min(struct(id, version, start))"
_COPIES_SCHEMA = "doc_id BIGINT, id BIGINT, version BIGINT, start BIGINT, length BIGINT, lead INT, content BINARY"
_SPANS_SCHEMA = "id BIGINT, version BIGINT, start BIGINT, length BIGINT"
_SIZES_SCHEMA = "digest BIGINT, length BIGINT, copies BIGINT, id BIGINT, start BIGINT"
_NODES_SCHEMA = "core BIGINT, digest BIGINT, first BIGINT, last BIGINT, offset BIGINT, length BIGINT"
_REMOVALS_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


class RepeatIndex(NamedTuple):
    """Linear-space index of every repeat that is maximal within its fragments, with all its occurrences.

    ``intervals`` (core, first, last, repeat, length) are rank ranges over ``suffixes`` (core, rank, digest, offset).
    ``places`` (core, digest, doc_id, start, length) lists each fragment's occurrences. A suffix occurs wherever its
    fragment does, and a fragment with multiple occurrences is itself a repeat.
    """

    intervals: DataFrame
    suffixes: DataFrame
    places: DataFrame


class _Fragments(NamedTuple):
    """Candidate fragments for repeat detection.

    For fragments with a repeated anchor, ``copies`` holds every occurrence, ``distinct`` the first occurrence of each,
    and ``by_core`` the distinct fragments that may share a core, partitioned by core. ``echoes`` holds the
    self-repeating spans that are removed in full.
    """

    copies: DataFrame
    distinct: DataFrame
    by_core: DataFrame
    echoes: DataFrame


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, fragments_per_task: int = FRAGMENTS_PER_TASK
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the input.

    Return one row per input row: doc_id, n_bytes, the removed ``spans`` (start, end) and the ``kept`` bytes. Text is
    processed as UTF-8 bytes, so a span may split a character. Repeats may self-overlap but never cross documents.

    Null text is treated as empty, and long text is not truncated. Duplicate rows are treated as one document and get
    the same result; see the ``documents`` module for how null and tied IDs are ordered. Extra columns are ignored, and
    empty input returns no rows.
    """
    path = scratch_path(docs.sparkSession, "repeats")
    with scratch_scope(docs.sparkSession):
        fragments = _build_fragments(docs, min_bytes, fragments_per_task)
        # All copies of a fragment contain the same repeats, so scan only the first and remove the others in full.
        partial_spans = written(
            fragments.by_core.mapInArrow(
                partial(_find_duplicate_spans, min_bytes=min_bytes), _SPANS_SCHEMA
            )
        )
        later_copies = fragments.copies.join(
            fragments.distinct, [*DOC_KEY_COLUMNS, "start"], "left_anti"
        )
        spans = union(
            df.select(partial_spans.columns)
            for df in (partial_spans, later_copies, fragments.echoes)
        )
        removals = written(
            aggregate_by(
                spans,
                DOC_KEY_COLUMNS,
                spans="collect_list(struct(start, start + length AS end))",
            ),
            path,
        )
    return (
        _texts(docs)
        .join(removals.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")
        .drop(*DOC_KEY_COLUMNS)
        .mapInArrow(_remove_spans, _REMOVALS_SCHEMA)
    )


def build_repeat_index(
    docs: DataFrame, min_bytes: int = 100, fragments_per_task: int = FRAGMENTS_PER_TASK
) -> RepeatIndex:
    """Index the repeats of at least ``min_bytes`` as intervals and their member suffixes.

    A periodic run whose period is shorter than a fragment is indexed only at its ends. Edge cases are handled as in
    ``remove_repeats``, and duplicate rows count as one occurrence.
    """
    fragments = _build_fragments(docs, min_bytes, fragments_per_task)
    nodes = written(
        fragments.by_core.mapInArrow(
            partial(_build_tree_nodes, min_bytes=min_bytes), _NODES_SCHEMA
        )
    )
    return RepeatIndex(
        nodes.filter("first < last").selectExpr(
            "core", "first", "last", "digest AS repeat", "length"
        ),
        nodes.filter("first = last").selectExpr(
            "core", "first AS rank", "digest", "offset"
        ),
        written(
            fragments.copies.select(
                *_FRAGMENT_KEY_COLUMNS, "doc_id", *DOC_KEY_COLUMNS, "start", "length"
            ).distinct()
        ),
    )


def compute_repeat_sizes(
    docs: DataFrame, min_bytes: int = 100, fragments_per_task: int = FRAGMENTS_PER_TASK
) -> DataFrame:
    """Return one row per repeat: repeat_id, length, n_occurrences, and the doc_id and start of one occurrence.

    Counts come from prefix sums, so occurrences are never enumerated. Repeats and edge cases are as in
    ``build_repeat_index``, except that duplicate rows are counted separately. Empty input returns no rows.
    """
    fragments = _build_fragments(docs, min_bytes, fragments_per_task)
    interval_sizes = fragments.by_core.mapInArrow(
        partial(_compute_interval_sizes, min_bytes=min_bytes), _SIZES_SCHEMA
    )
    fragment_sizes = fragments.distinct.filter("copies > 1").select(
        interval_sizes.columns
    )
    # A repeated fragment that is also a substring of others appears in both inputs; its interval has the full count.
    sizes = aggregate_by(
        interval_sizes.union(fragment_sizes),
        ["digest", "length"],
        most="max(struct(copies, id, start))",
    )
    doc_id_expr = f"nullif(most.id, {2**63 - 1}L) AS doc_id"
    return sizes.selectExpr(
        "digest AS repeat_id",
        "length",
        "most.copies AS n_occurrences",
        doc_id_expr,
        "most.start",
    )


def repeat_groups(
    docs: DataFrame, min_bytes: int = 100, fragments_per_task: int = FRAGMENTS_PER_TASK
) -> DataFrame:
    """Return all occurrences of the repeated passages: repeat_id, doc_id, start, length and n_occurrences.

    This expands the output of ``build_repeat_index``, so a position is listed once per nested repeat that covers it.
    Overlapping repeats with the same occurrences are merged, so a passage ends where extending it would lose an
    occurrence, or where part of it gains one. Edge cases are handled as in ``build_repeat_index``, and empty input
    returns no rows.
    """
    intervals, suffixes, locations = build_repeat_index(
        docs, min_bytes, fragments_per_task
    )
    interval_repeats = add(intervals, rank="explode(sequence(first, last))").join(
        suffixes, ["core", "rank"]
    )
    fragment_repeats = aggregate_by(
        locations, [*_FRAGMENT_KEY_COLUMNS, "length"], copies="count(*)"
    ).filter("copies > 1")
    fragment_repeats = fragment_repeats.selectExpr(
        *_FRAGMENT_KEY_COLUMNS, "digest AS repeat", "0L AS offset", "length"
    )
    all_repeats = written(
        interval_repeats.select(fragment_repeats.columns).union(fragment_repeats)
    )
    occurrences = lookup(
        locations.drop("length"), all_repeats, _FRAGMENT_KEY_COLUMNS, "version", "inner"
    )
    occurrences = written(
        occurrences.selectExpr(
            "repeat", "doc_id", *DOC_KEY_COLUMNS, "start + offset AS start", "length"
        ).distinct()
    )
    occurrences = lookup(
        occurrences,
        aggregate_by(occurrences, ["repeat"], origin="min(start)"),
        ["repeat"],
        spread_by="version",
    )
    layouts = aggregate_by(
        occurrences,
        ["repeat"],
        layout="bit_xor(xxhash64(version, start - origin))",
        n_occurrences="count(*)",
    )
    return sql(
        """
        SELECT xxhash64(layout, min(origin)) AS repeat_id, doc_id, min(start) AS start,
            max(start + length) - min(start) AS length, n_occurrences
        FROM (
            SELECT *, count_if(origin > reach) OVER along AS passage
            FROM (
                SELECT *, max(origin + length) OVER (
                    PARTITION BY layout, version, start - origin ORDER BY origin, length
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
                FROM @pieces WHERE n_occurrences > 1)
            WINDOW along AS (PARTITION BY layout, version, start - origin ORDER BY origin, length))
        GROUP BY layout, version, start - origin, passage, doc_id, n_occurrences
        """,
        pieces=lookup(occurrences, layouts, ["repeat"], spread_by="version"),
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        *DOC_KEY_EXPRS,
        "CAST(nvl(text, '') AS BINARY) AS text",
    )


def _build_fragments(
    docs: DataFrame, min_bytes: int, fragments_per_task: int
) -> _Fragments:
    """Split documents into fragments and co-locate those that may share a window.

    ``lead`` is the anchor's offset within a fragment, whose windows start ``near`` to ``far`` bytes before the anchor.
    The partition key ``core`` hashes the bytes common to all such windows, initially just the anchor. Skewed cores are
    split until none has more than ``fragments_per_task`` distinct fragments.
    """
    if min_bytes < 8 or fragments_per_task < 1:
        raise ValueError(
            "repeats need at least 8 bytes, and a task at least one fragment"
        )
    anchor_bytes = min(32, max(8, min_bytes // 2))
    size_kwargs = {"min_bytes": min_bytes, "anchor_bytes": anchor_bytes}
    describe = partial(_extract_anchors, **size_kwargs)
    resolve = partial(_filter_repeated_anchors, **size_kwargs)
    fragments = with_token_ranks(
        _texts(docs), DOC_KEY_COLUMNS, describe, resolve, _COPIES_SCHEMA
    )
    fragments = add(fragments, near="0", far=str(min_bytes - anchor_bytes))
    core_expr = f"xxhash64(near, far, substring(content, lead - near + 1, {min_bytes} - far + near))"
    finalized, periodic_spans = [], []
    while True:
        fragments = written(add(fragments, core=core_expr, digest="xxhash64(content)"))
        copies = fragments.filter("lead IS NOT NULL")
        periodic_spans.append(fragments.filter("lead IS NULL"))
        distinct = aggregate_by(
            copies,
            [*_FRAGMENT_KEY_COLUMNS, "length"],
            first=_FIRST_OCCURRENCE_EXPR,
            copies="count(*)",
        )
        distinct = written(distinct.selectExpr("* EXCEPT (first)", "first.*"))
        shared_cores = written(
            aggregate_by(distinct, ["core"], n="count(*)").filter("n > 1")
        )
        if (skewed_cores := shared_cores.filter(f"n > {fragments_per_task}")).isEmpty():
            copies, distinct, shared_cores = map(
                union, zip(*finalized, (copies, distinct, shared_cores), strict=True)
            )
            return _Fragments(
                copies,
                distinct,
                _partition_by_core(
                    bloom_prefilter(copies, shared_cores, "core", shared_cores.count())
                ),
                union(periodic_spans),
            )
        skewed_cores = written(skewed_cores.select("core"))
        unskewed_dfs = (
            lookup(df, skewed_cores, ["core"], "version", "left_anti")
            for df in (copies, distinct)
        )
        finalized.append((*unskewed_dfs, shared_cores))
        fragments = _halved(
            lookup(copies, skewed_cores, ["core"], "version", "left_semi"), min_bytes
        )


def _halved(copies: DataFrame, min_bytes: int) -> DataFrame:
    """Bisect each fragment's windows by distance from the anchor. Each half has a longer core, up to a full window."""
    return sql(
        f"""
        SELECT doc_id, id, version, start + lead - first_lead AS start, first_lead AS lead,
            BIGINT(first_lead - last_lead + {min_bytes}) AS length,
            substring(content, lead - first_lead + 1, first_lead - last_lead + {min_bytes}) AS content,
            new_near AS near, new_far AS far
        FROM (
            SELECT *, least(new_far, lead) AS first_lead, greatest(new_near, lead + {min_bytes} - length) AS last_lead
            FROM @copies
            LATERAL VIEW stack(2, near, shiftright(near + far, 1), shiftright(near + far, 1) + 1, far)
                AS new_near, new_far)
        WHERE first_lead >= last_lead
        """,
        copies=copies,
    )


def _extract_anchors(
    lot: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    hashes, anchor_ids = dense_ranks(
        split_into_fragments(
            *from_blobs(lot["text"], np.uint8), min_bytes, anchor_bytes
        ).hashes
    )
    return hashes, np.bincount(anchor_ids), lot


def _filter_repeated_anchors(
    lot: pa.RecordBatch, ranks: np.ndarray, min_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    content, offsets = from_blobs(lot["text"], np.uint8)
    fragments = split_into_fragments(content, offsets, min_bytes, anchor_bytes)
    keep_mask = fragments.is_echo | (ranks[dense_ranks(fragments.hashes)[1]] > 0)
    rows, starts, ends, anchors, _, is_periodic = (
        values[keep_mask] for values in fragments
    )
    # Periodic spans are removed in full, so they need neither an anchor nor content.
    raw_bytes = content.tobytes()
    bounds = zip(
        starts.tolist(), np.where(is_periodic, starts, ends).tolist(), strict=True
    )
    return pa.record_batch(
        {
            **{name: lot[name].take(rows) for name in ("doc_id", *DOC_KEY_COLUMNS)},
            "start": starts - offsets[rows],
            "length": ends - starts,
            "lead": pa.array(anchors - starts, pa.int32(), mask=is_periodic),
            "content": pa.array(
                [raw_bytes[start:end] for start, end in bounds], pa.binary()
            ),
        }
    )


def _partition_by_core(copies: DataFrame) -> DataFrame:
    distinct = aggregate_by(
        copies,
        _FRAGMENT_KEY_COLUMNS,
        first=_FIRST_OCCURRENCE_EXPR,
        copies="count(*)",
        content="first(content)",
    )
    return (
        distinct.select(*_FRAGMENT_KEY_COLUMNS, "first.*", "copies", "content")
        .repartition("core")
        .sortWithinPartitions("core")
    )


def _scan(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Repeats]]:
    for batch in rebatch(batches, together=["core"]):
        core_ids = np.cumsum(run_start_mask(batch["core"].to_numpy()))
        batch = batch.filter(np.bincount(core_ids)[core_ids] > 1).sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        yield batch, find_maximal_repeats(
            *from_blobs(batch["content"], np.uint8), min_bytes
        )


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one span to remove per fragment: a fragment is shorter than two windows, so its repeats overlap."""
    for batch, repeats in _scan(batches, min_bytes):
        rows, offsets, lengths = (values[repeats.copied > 0] for values in repeats[-3:])
        starts = np.full(len(batch), 2 * min_bytes)
        ends = np.zeros(len(batch), np.int64)
        np.minimum.at(starts, rows, offsets)
        np.maximum.at(ends, rows, offsets + lengths)
        spans = {"start": batch["start"].to_numpy() + starts, "length": ends - starts}
        yield pa.record_batch(
            {name: batch[name] for name in DOC_KEY_COLUMNS} | spans
        ).filter(ends > 0)


def _hash_repeats(lot: pa.RecordBatch, repeats: Repeats) -> np.ndarray:
    """Hash each repeat. Seed 42 matches Spark's ``xxhash64``, which is used for the fragment digests."""
    contents = lot["content"].take(repeats.texts[repeats.firsts]).to_pylist()
    locations = zip(
        contents, repeats.offsets[repeats.firsts], repeats.lengths, strict=True
    )
    digests = [
        xxhash.xxh64_intdigest(content[start : start + length], 42)
        for content, start, length in locations
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _compute_interval_sizes(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch, repeats in _scan(batches, min_bytes):
        prefix_sums = lengths_to_offsets(batch["copies"].to_numpy()[repeats.texts])
        sample_fragments = batch.take(repeats.texts[repeats.firsts])
        yield pa.record_batch(
            {
                "digest": _hash_repeats(batch, repeats),
                "length": repeats.lengths,
                "copies": prefix_sums[repeats.lasts + 1] - prefix_sums[repeats.firsts],
                "id": sample_fragments["id"],
                "start": sample_fragments["start"].to_numpy()
                + repeats.offsets[repeats.firsts],
            }
        )


def _build_tree_nodes(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield interval nodes with their repeat digests and suffix nodes with their fragment digests."""
    for batch, repeats in _scan(batches, min_bytes):
        firsts, lasts, lengths, rows, offsets, _ = repeats
        repeat_digests = _hash_repeats(batch, repeats)
        ranks = np.arange(len(rows))
        first_ranks = np.concatenate([firsts, ranks])
        yield pa.record_batch(
            {
                "core": batch["core"].take(rows[first_ranks]),
                "digest": np.concatenate(
                    [repeat_digests, batch["digest"].take(rows).to_numpy()]
                ),
                "first": first_ranks,
                "last": np.concatenate([lasts, ranks]),
                "offset": offsets[first_ranks],
                "length": np.concatenate([lengths, 0 * ranks]),
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        content, offsets = from_blobs(batch["text"], np.uint8)
        rows, starts, ends = _merge_spans(batch["spans"])
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([starts, ends]).ravel() + offsets[rows].repeat(2),
                offsets[-1:],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_blobs(
                    content[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _merge_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the row index, start and end of each merged span."""
    spans = span_lists.flatten()
    rows = pc.list_parent_indices(span_lists).to_numpy()
    starts, ends = (
        np.sort(rows << 32 | spans.field(name).to_numpy()) for name in ("start", "end")
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
