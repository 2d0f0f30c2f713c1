"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass labels each block independently as good, bad, near-good or short, based on length, link density and
stop-word density. The second relabels near-good and short blocks from their nearest good or bad neighbours. Only page
segmentation runs in Python; both passes are row-level SQL expressions, so there is no shuffle.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from aislewright.frames import add_columns_without_inlining, listed
from aislewright.functions.expressions import let, quoted
from aislewright.llm.batches import rebatch
from aislewright.llm.page_blocks import (
    ARTICLE,
    FURNITURE,
    NO_HINT,
    UNMARKED,
    Block,
    extract_page_blocks,
)

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he i in is it its not of on or she that the their they this to
    was we were which will with you
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sont sur un une
    als auch auf das dem den der die ein eine es für im ist mit nicht sich sie und von zu
    al como con del el las lo los más no para por su una y""".split()
)

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {name: pa.string() if name == "text" else pa.int32() for name in Block._fields}
    )
)
# A heading with a weak boilerplate hint is classified by the block that follows it.
_IS_BOILERPLATE_EXPR = f"""block.hint > {NO_HINT} AND (block.hint = {FURNITURE} OR NOT nvl(
    get(labels, n + INT(block.heading > 1)) IN ('g', 'n') AND get(cut, n + INT(block.heading > 1)).hint < {FURNITURE},
    false))"""
# Fallback for pages without a good block: promote near-good paragraphs to good.
_PROMOTE_NEAR_GOOD_EXPR = "zip_with(first, found, (label, block) -> IF(label = 'n' AND block.heading = 0, 'g', label))"


class BlockRules(NamedTuple):
    """Thresholds for the first pass. Lengths are in characters, and densities are fractions."""

    short_below: int = 70
    long_above: int = 200
    max_link_density: float = 0.33
    low_stop_density: float = 0.1
    high_stop_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_RULES = BlockRules()


def extract_main_text(pages: DataFrame, rules: BlockRules = DEFAULT_RULES) -> DataFrame:
    """Return for each row of ``pages`` (page_id, url, html): page_id, url, its main ``text`` and its ``blocks``.

    The first pass also uses markup hints. A block explicitly marked as a menu, advert, comment or similar is
    boilerplate; one with an ambiguous name such as 'related-work' is boilerplate only if it does not look like prose.
    Boilerplate blocks are not counted as neighbours. If a page marks an article or main section that contains prose,
    everything outside it is bad, and its boundaries count as good neighbours. Pages in a language that the stop words
    do not cover are classified by length and link density only.

    Null pages, empty pages and pages without main text return an empty text. Malformed markup is parsed leniently, with
    no limit on page length or nesting depth. Rows are processed independently, so null ids and duplicate rows need no
    special handling. Extra columns are ignored, and empty input returns no rows.
    """
    pages = pages.selectExpr("page_id", "url", "make_valid_utf8(nvl(html, '')) AS html")
    segmented = pages.mapInArrow(
        _segment_pages,
        pages.drop("html").schema.add("cut", from_arrow_type(_BLOCKS_TYPE)),
    )
    segmented = add_columns_without_inlining(
        segmented, densities=f"transform(cut, block -> {_stop_word_density(rules)})"
    )
    segmented = add_columns_without_inlining(
        segmented, stop_words_fit=_has_stop_word_coverage(rules)
    )
    segmented = add_columns_without_inlining(
        segmented,
        labels=f"zip_with(cut, densities, (block, density) -> {_context_free_label(rules)})",
    )
    segmented = add_columns_without_inlining(
        segmented, is_furniture=f"transform(cut, (block, n) -> {_IS_BOILERPLATE_EXPR})"
    )
    drop_boilerplate = "filter({}, (each, n) -> NOT is_furniture[n])"
    labelled = add_columns_without_inlining(
        segmented,
        found=drop_boilerplate.format("cut"),
        first=drop_boilerplate.format("labels"),
    )
    labelled = add_columns_without_inlining(
        labelled,
        own=f"IF(array_contains(first, 'g'), first, {_PROMOTE_NEAR_GOOD_EXPR})",
    )
    good_boxes = (
        "array_remove(array_distinct(filter(found.box, (box, n) -> own[n] = 'g')), 0)"
    )
    labelled = add_columns_without_inlining(
        labelled, zone=_select_content_zone(), good_boxes=good_boxes
    )
    labelled = add_columns_without_inlining(
        labelled, final=_relabel_by_neighbours(_labels_in_zone())
    )
    main_blocks = labelled.selectExpr(
        "page_id", "url", "filter(found.text, (text, n) -> final[n] = 'g') AS blocks"
    )
    return main_blocks.selectExpr("*", "array_join(blocks, ' ') AS text")


def _segment_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        blocks = pa.array(
            [extract_page_blocks(html) for html in batch["html"].to_pylist()],
            _BLOCKS_TYPE,
        )
        yield batch.drop_columns("html").append_column("found", blocks)


def _stop_word_density(rules: BlockRules) -> str:
    """Return SQL for the fraction of stop words in a block, which is null if it cannot affect the block's label."""
    is_stop_word = (
        f"word IN ({listed(map(quoted, sorted(rules.stop_words)))})"
        if rules.stop_words
        else "false"
    )
    words = "split(lower(block.text), '[,.;:!?]? ')"
    density = let(
        "words", words, f"size(filter(words, word -> {is_stop_word})) / size(words)"
    )
    skip_density = (
        f"block.hint = {FURNITURE} OR block.heading > 0 OR {_is_link_heavy(rules)}"
    )
    return f"IF({skip_density} OR octet_length(block.text) < {rules.short_below}, NULL, {density})"


def _is_link_heavy(rules: BlockRules) -> str:
    """Return SQL that checks whether a block exceeds the link density limit, which is doubled inside an article."""
    return f"block.link_chars > {rules.max_link_density} * IF(block.zone = {ARTICLE}, 2, 1) * length(block.text)"


def _has_stop_word_coverage(rules: BlockRules) -> str:
    """Return SQL that checks whether blocks with stop words hold at least 25% of the prose, as in a known language."""
    vote = f"CASE WHEN density >= {rules.low_stop_density} THEN 3L WHEN density >= 0 THEN -1L ELSE 0L END"
    votes = f"zip_with(cut, densities, (block, density) -> {vote} * octet_length(block.text))"
    return f"aggregate({votes}, 0L, (total, vote) -> total + vote) >= 0"


def _context_free_label(rules: BlockRules) -> str:
    """Return SQL for the first-pass label: 'g' good, 'b' bad, 'n' near-good, 's' short, 'h' heading or 'k' keywords.

    The page title is labelled good. For unknown languages, length is measured in bytes, since some scripts carry more
    information per character.
    """
    return f"""CASE
        WHEN block.heading > 0 AND block.zone = {ARTICLE} THEN 'n'
        WHEN {_is_link_heavy(rules)} THEN 'b'
        WHEN block.heading > 0 THEN IF(block.heading = 1, 'g', 'h')
        WHEN NOT stop_words_fit AND density IS NOT NULL THEN 'g'
        WHEN length(block.text) < {rules.short_below} THEN 's'
        WHEN density >= {rules.high_stop_density} AND length(block.text) > {rules.long_above} THEN 'g'
        WHEN density >= {rules.low_stop_density} OR length(block.text) > {rules.long_above} THEN 'n'
        WHEN block.zone = {UNMARKED} THEN 'k'
        ELSE 's' END"""


def _select_content_zone() -> str:
    """Return SQL for the narrowest zone with at least 25% of the non-link text, so that a teaser is not selected."""

    def count_non_link_chars(zone: str) -> str:
        block_chars = (
            f"IF(block.zone >= {zone}, length(block.text) - block.link_chars, 0)"
        )
        return f"aggregate(found, 0L, (total, block) -> total + {block_chars})"

    return f"array_max(filter(sequence({UNMARKED}, {ARTICLE}), part -> 4 * {count_non_link_chars('part')} >= {count_non_link_chars(str(UNMARKED))}))"


def _labels_in_zone() -> str:
    """Return SQL for the labels as one string with a sentinel at each end; 'x' marks a block outside the content zone.

    Short, heading and keyword blocks that share a container with good text become near-good, as do headings closely
    followed by good or near-good text. Remaining headings become short, and remaining keyword blocks become bad.
    """
    label = """CASE
        WHEN found[n].zone < zone THEN 'x'
        WHEN label IN ('s', 'h', 'k') AND array_contains(good_boxes, found[n].box) THEN 'n'
        ELSE replace(label, 'k', 'b') END"""
    labels = f"array_join(transform(own, (label, n) -> {label}), '')"
    labels = f"replace(regexp_replace({labels}, 'h(?=[hs]{{0,3}}[gn])', 'n'), 'h', 's')"
    return let(
        "edge", f"IF(zone = {UNMARKED}, 'b', 'x')", f"concat(edge, {labels}, edge)"
    )


def _relabel_by_neighbours(labels: str) -> str:
    """Return SQL for the second-pass label array.

    Each ``run`` is a sequence of near-good or short blocks plus the classified neighbour on each side. If both
    neighbours have the same label, the run takes it. Between a good and a bad neighbour, blocks are good from the good
    side through the farthest near-good block. The content zone boundary counts as a good neighbour.
    """
    runs = f"regexp_extract_all({labels}, '(?=([gbx][ns]*+[gbx]))', 1)"
    inner_length = "length(run) - 2"
    n_bad_before = f"nvl(nullif(instr(run, 'n'), 0) - 2, {inner_length})"
    n_bad_after = f"nvl(nullif(instr(reverse(run), 'n'), 0) - 2, {inner_length})"
    resolved_labels = f"""CASE
        WHEN startswith(run, 'b') AND endswith(run, 'b') THEN repeat('b', {inner_length})
        WHEN startswith(run, 'b') THEN rpad(repeat('b', {n_bad_before}), {inner_length}, 'g')
        WHEN endswith(run, 'b') THEN lpad(repeat('b', {n_bad_after}), {inner_length}, 'g')
        ELSE repeat('g', {inner_length}) END"""
    return f"split(array_join(transform({runs}, run -> concat({resolved_labels}, right(run, 1))), ''), '')"
