"""Remove near-duplicates of earlier lines in the corpus, using an exact similarity join on their word sets."""

from pyspark.sql import DataFrame

from aislewright.frames import add_columns_without_inlining, aggregate_by
from aislewright.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_EXPRS,
    column,
    key_documents,
    key_and_deduplicate,
)
from aislewright.llm.quality import drop_low_quality
from aislewright.llm.set_join import SETS_PER_CHUNK, join_similar_sets
from aislewright.llm.steps import written
from aislewright.llm.token_sets import build_ranked_sets
from aislewright.operators.keyed import lookup
from aislewright.operators.url_screen import bloom_prefilter
from aislewright.sources.scratch import scratch_path, scratch_scope

_LINE_POSITION_EXPR = "struct(id, version, line)"


def build_line_dedup_report(
    docs: DataFrame, percent: int = 80, sets_per_chunk: int = SETS_PER_CHUNK
) -> DataFrame:
    """Return for each row: doc_id, the deduplicated text, n_lines, n_removed and removed_lines (zero-based).

    Texts are split on line feeds. A line is removed if its word set has a Jaccard similarity of at least ``percent``
    percent with any earlier line, in the same or an earlier document, even if that line is itself removed.

    Lines without words are kept. A null text stays null and has no lines. Long texts and lines are not truncated.
    Duplicate rows count as one document and get the same result; see ``documents`` for how null and tied ids are
    ordered. Extra columns are ignored, and empty input returns no rows.
    """
    return _apply_line_removals(
        key_documents(docs.select("doc_id", "text")),
        _find_duplicate_lines(docs, percent, sets_per_chunk),
    ).selectExpr(
        "row.doc_id",
        "text",
        "CAST(nvl(array_size(lines), 0) AS BIGINT) AS n_lines",
        "CAST(size(removed) AS BIGINT) AS n_removed",
        "removed AS removed_lines",
    )


def drop_repeated_lines(
    docs: DataFrame, percent: int = 80, policy: int | None = None
) -> DataFrame:
    """Return ``docs`` with all their columns and the deduplicated texts from ``build_line_dedup_report``.

    Documents that lose all their words are dropped. If a quality ``policy`` version is given, modified documents are
    also dropped if they fail the policy or retain less than a third of their text, as those were mostly copies.
    Duplicate rows are reduced to one. An ``n_chars`` column, if present, is recomputed where the text has changed.
    """
    is_changed = "size(removed) > 0"
    deduped = _apply_line_removals(
        key_and_deduplicate(docs), _find_duplicate_lines(docs, percent, SETS_PER_CHUNK)
    ).drop("lines")
    deduped = deduped.filter(rf"NOT {is_changed} OR text RLIKE '\\S'")
    if policy is not None:
        deduped = deduped.filter(
            f"NOT {is_changed} OR 3L * octet_length(text) >= octet_length(row.text)"
        )
        deduped = drop_low_quality(deduped, policy, among=is_changed)
    n_chars = f"CAST(length(text) AS {dict(docs.dtypes).get('n_chars')})"
    overrides = {"text": "text", "n_chars": f"IF({is_changed}, {n_chars}, row.n_chars)"}
    return deduped.selectExpr(
        *(
            f"{overrides.get(name, f'row.{column(name)}')} AS {column(name)}"
            for name in docs.columns
        )
    )


def _apply_line_removals(keyed_docs: DataFrame, removals: DataFrame) -> DataFrame:
    keyed_docs = keyed_docs.join(
        removals.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    ).selectExpr("row", "nvl(removed, array()) AS removed")
    keyed_docs = add_columns_without_inlining(
        keyed_docs, lines=r"split(row.text, '\n')"
    )
    remaining_text = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line]), '\n')"
    return add_columns_without_inlining(
        keyed_docs, text=f"IF(size(removed) = 0, row.text, {remaining_text})"
    )


def _find_duplicate_lines(
    docs: DataFrame, percent: int, sets_per_chunk: int
) -> DataFrame:
    """Return one row per document with duplicate lines, listing their line numbers in the ``removed`` column."""
    path = scratch_path(docs.sparkSession, "repeated-lines")
    with scratch_scope(docs.sparkSession):
        lines = written(
            build_ranked_sets(
                docs.selectExpr(*DOC_KEY_EXPRS, "text"),
                DOC_KEY_COLUMNS,
                1,
                percent,
                by_line=True,
            )
        )
        sets, links = join_similar_sets(
            lines,
            _LINE_POSITION_EXPR,
            percent,
            count_links=False,
            sets_per_chunk=sets_per_chunk,
        )
        sets_with_earlier_match = (
            links.filter("follows").select("set_id", "follows").distinct()
        )
        duplicate_sets = written(
            sets.join(sets_with_earlier_match, "set_id", "left").filter(
                "follows OR copies > 1"
            )
        )
        candidate_lines = bloom_prefilter(
            lines.select(*DOC_KEY_COLUMNS, "line", "set_id"),
            duplicate_sets,
            "set_id",
            duplicate_sets.count(),
        )
        duplicate_lines = lookup(
            candidate_lines, duplicate_sets, ["set_id"], "version", "inner"
        ).filter(f"follows OR first <> {_LINE_POSITION_EXPR}")
        return written(
            aggregate_by(
                duplicate_lines,
                DOC_KEY_COLUMNS,
                removed="sort_array(collect_set(INT(line)))",
            ),
            path,
        )
