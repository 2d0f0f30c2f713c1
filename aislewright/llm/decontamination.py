"""Detect benchmark items in documents by comparing item-sized sliding windows, entirely in Spark SQL.

1. Texts are split into shingles of lower-cased alphanumeric words. A shingle has weight 1, or less if it occurs in
   several items, so boilerplate shared across a benchmark contributes little.
2. A window has as many shingles as an item. Those that occur in some item of that size cast weighted votes for its
   64-bit SimHash (Charikar, 2002). Windows with too few votes to reach the threshold are pruned before fingerprinting.
3. Candidates are found by joining on fingerprint blocks. Two fingerprints within Hamming distance ``radius`` differ in
   at most ``radius // blocks`` bits of some block, so no such pair is missed (multi-index hashing; Norouzi et al.,
   2012). Without a radius, the join key is the rarest shingles instead, which misses no window at all (prefix
   filtering; Chaudhuri et al., 2006).
4. Candidates are verified by the exact weighted Jaccard similarity of the window's and the item's shingles.

A document may contain only part of an item, for example when deduplication removed its other lines. Every short passage
of an item is therefore also a search target. If a passage is common to many items, its match is flagged as doubtful,
and a passage twice as long is searched for as well. Identical texts and passages are searched for only once.
"""

from collections.abc import Collection
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewright.frames import (
    add,
    add_columns_without_inlining,
    aggregate_by,
    listed,
    sql,
    union,
)
from aislewright.functions.expressions import let, quoted
from aislewright.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_EXPRS, key_documents
from aislewright.llm.steps import written
from aislewright.operators.keyed import lookup, exclude_keys
from aislewright.operators.url_screen import bloom_prefilter

# Tables derived from the benchmark are broadcast up to this many shingles or index rows; larger ones use a salted join.
MAX_BROADCAST_ROWS = 1_000_000
# Why a match may be a false positive: it is a short phrase common to many items, or an item shorter than a shingle.
DOUBT_REASONS = ("shared_phrase", "short_item")

_BLOCK_BOUNDARIES = (0, 13, 26, 39, 52, 64)
_NUM_BLOCKS = len(_BLOCK_BOUNDARIES) - 1
_FINGERPRINT_XOR_EXPR = "fingerprint ^ item_fingerprint"
# A short passage with a lower mean shingle weight is a shared phrase, such as one found in three distinct texts.
_PHRASE_WEIGHT = 0.5
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_VOTES_EXPR = """transform(
    sort_array(collect_list(struct(position, shingle, weight))),
    vote -> struct(vote.shingle AS shingle, vote.weight AS weight))"""


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int | None = 14,
    passage_words: int | None = 10,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each document's best-matching window for each item of ``benchmark`` (item_id, text) that it contains.

    The columns are doc_id, item_id, is_whole, doubt, similarity, distance (Hamming distance of the fingerprints),
    start_word, and the document's id and version. A window matches if its distance is at most ``radius`` and its
    similarity is at least ``threshold``; ties go to the earliest window. Case, punctuation and whitespace are ignored.
    The default radius has over 95 percent recall for windows just above the threshold, and None gives full recall.

    Any ``passage_words`` consecutive words of an item also match; a passage match is reported only if the whole item
    has no match. A text with several ids counts once for weighting and is reported for each id. Possible false
    positives are not filtered out, but have ``doubt`` set to one of ``DOUBT_REASONS``. A shared phrase is reported
    once, under the smallest item_id that contains it.

    Null texts and texts without words match nothing. An item shorter than a shingle matches wherever all its words
    appear consecutively. Long texts are searched in full. Duplicate rows in either table count once, and null ids are
    preserved. Extra columns are ignored, and the result is empty if either table is empty.
    """

    def broadcast_or_salted_join(
        df: DataFrame, lookup_df: DataFrame, keys: list[str], n_rows: int
    ) -> DataFrame:
        if n_rows <= broadcast_rows:
            return df.join(F.broadcast(lookup_df), keys)
        return lookup(df, lookup_df, keys, spread_by="version", how="inner")

    passage_sizes = (
        [max(n * passage_words - shingle_words + 1, 1) for n in (1, 2)]
        if passage_words
        else None
    )
    item_words = _words(benchmark.select("item_id", "text"))
    short_item_lengths = (
        item_words.selectExpr("size(words) AS n")
        .filter(f"n < {shingle_words}")
        .selectExpr("collect_set(n)")
        .first()[0]
    )
    targets = written(
        _build_search_targets(
            written(_build_weighted_item_shingles(item_words, shingle_words)),
            passage_sizes,
        )
    )
    keyed_targets = add(targets, own_id="IF(doubt = 'shared_phrase', NULL, item_id)")
    item_id_map = written(
        aggregate_by(keyed_targets, ["item", "own_id"], item_id="min(item_id)").drop(
            "own_id"
        )
    )
    items = written(_fingerprint_items(targets.drop("item_id").distinct(), threshold))
    item_shingles = targets.selectExpr("size", "inline(votes)")
    n_shingles = item_shingles.count()

    doc_shingles = _explode_shingles(
        _words(docs.selectExpr("doc_id", *DOC_KEY_EXPRS, "text")),
        shingle_words,
        *short_item_lengths,
    )
    if n_shingles > broadcast_rows:
        doc_shingles = bloom_prefilter(
            doc_shingles, item_shingles, "shingle", n_shingles
        )
    votes = broadcast_or_salted_join(
        doc_shingles,
        item_shingles.select("shingle", "size", "weight").distinct(),
        ["shingle"],
        n_shingles,
    )
    windows = written(
        add_columns_without_inlining(
            _find_candidate_windows(votes, threshold), fingerprint=_simhash("votes")
        )
    )
    if radius is None:
        index = items.selectExpr("size", "explode(item_prefix) AS shingle", "item")
        prefix_expr = _rarest_shingle_prefix(
            "votes", f"{_sum_weights('votes.weight')} + n_others", threshold
        )
        probes = add_columns_without_inlining(windows, prefix=prefix_expr).selectExpr(
            "*", "explode(prefix) AS shingle"
        )
        candidates = broadcast_or_salted_join(
            probes, index, ["size", "shingle"], n_shingles
        )
        candidates = broadcast_or_salted_join(
            candidates, items.select("item", "item_prefix"), ["item"], n_shingles
        )
        # Deduplicate candidate pairs by keeping only the match on the smallest shared prefix shingle.
        candidates = candidates.filter(
            "shingle = array_min(array_intersect(prefix, item_prefix))"
        )
    else:
        index = written(_build_block_index(items, radius))
        probes = windows.selectExpr(
            "*", f"posexplode({_split_into_blocks('fingerprint')}) AS (block, bits)"
        )
        candidates = broadcast_or_salted_join(
            probes, index, ["size", "block", "bits"], index.count()
        )
        # Deduplicate candidate pairs by keeping only the match on the first matching block.
        block_matches_expr = f"transform({_split_into_blocks(_FINGERPRINT_XOR_EXPR)}, bits -> bit_count(bits) <= radius DIV {_NUM_BLOCKS})"
        candidates = candidates.filter(
            f"bit_count({_FINGERPRINT_XOR_EXPR}) <= radius AND array_position({block_matches_expr}, true) = block + 1"
        )
    pairs = broadcast_or_salted_join(
        candidates.select(*windows.columns, "item"),
        items.drop("size", "item_prefix"),
        ["item"],
        n_shingles,
    )
    verified = add_columns_without_inlining(
        pairs, similarity=_weighted_jaccard()
    ).filter(f"similarity >= {threshold}")
    ranking_fields = f"doubt IS NULL, is_whole, similarity, -start AS earliness, bit_count({_FINGERPRINT_XOR_EXPR}) AS distance, doubt"
    best_match_expr = f"max(struct({ranking_fields}))"
    target_matches = broadcast_or_salted_join(
        written(
            aggregate_by(
                verified, ["doc_id", "item", *DOC_KEY_COLUMNS], best=best_match_expr
            )
        ),
        item_id_map,
        ["item"],
        item_id_map.count(),
    )
    match_columns = (
        f"best.{name}" for name in ("is_whole", "doubt", "similarity", "distance")
    )
    matches = aggregate_by(
        target_matches, ["doc_id", "item_id", *DOC_KEY_COLUMNS], best="max(best)"
    )
    return matches.selectExpr(
        "doc_id",
        "item_id",
        *match_columns,
        "-best.earliness AS start_word",
        *DOC_KEY_COLUMNS,
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    count: Collection[str] = (),
    **match_options: float | None,
) -> DataFrame:
    """Return doc_id, contaminated, n_items, similarity (the maximum, or 0) and n_doubtful for each row of ``docs``.

    Doubtful matches count only towards n_doubtful, unless their doubt reason is listed in ``count``. See
    ``find_benchmark_matches`` for ``match_options`` and edge case handling.
    """
    match_stats = aggregate_by(
        add(
            find_benchmark_matches(docs, benchmark, **match_options),
            counts=_counted_match_condition(count),
        ),
        DOC_KEY_COLUMNS,
        n_items="count_if(counts)",
        similarity="max(similarity) FILTER (WHERE counts)",
        n_doubtful="count_if(NOT counts)",
    )
    metric_exprs = (
        f"nvl({name}, 0) AS {name}" for name in ("n_items", "similarity", "n_doubtful")
    )
    docs_with_stats = docs.selectExpr("doc_id", *DOC_KEY_EXPRS).join(
        written(match_stats), DOC_KEY_COLUMNS, "left"
    )
    return docs_with_stats.selectExpr(
        "doc_id", "similarity IS NOT NULL AS contaminated", *metric_exprs
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    count: Collection[str] = (),
    **match_options: float | None,
) -> DataFrame:
    """Return the rows of ``docs`` that ``build_contamination_report`` does not flag as contaminated.

    All columns are preserved, regardless of their names. Null texts and texts without words are kept, long texts are
    searched in full, and duplicate rows are kept or dropped together. An empty benchmark keeps all rows, and empty
    input returns no rows.
    """
    contaminated = written(
        find_benchmark_matches(docs, benchmark, **match_options)
        .filter(_counted_match_condition(count))
        .select(DOC_KEY_COLUMNS)
    )
    return exclude_keys(
        key_documents(docs), contaminated, DOC_KEY_COLUMNS, contaminated.count()
    ).select("row.*")


def _counted_match_condition(doubt_reasons: Collection[str]) -> str:
    if not set(doubt_reasons) <= set(DOUBT_REASONS):
        raise ValueError(f"only these doubts can be counted: {DOUBT_REASONS}")
    return " OR ".join(
        ["doubt IS NULL", *(f"doubt = {quoted(reason)}" for reason in doubt_reasons)]
    )


def _words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its tokenized ``words`` and drop rows that have none."""
    tokenized = add_columns_without_inlining(
        texts,
        words=f"array_remove(split(lower(text), {quoted(_SEPARATOR_PATTERN)}), '')",
    )
    return tokenized.drop("text").filter("size(words) > 0")


def _explode_shingles(texts: DataFrame, *lengths: int) -> DataFrame:
    """Explode ``words`` into one row per shingle of each length, with its hash, position and the text's ``n_shingles``.

    A text shorter than the shingle length yields one shingle. xxhash64 ignores nulls, so its hash equals that of the
    same words as a shorter shingle of a longer text.
    """
    with_lengths = texts.selectExpr(
        "*", f"explode(array({listed(map(str, lengths))})) AS length"
    )
    with_counts = add(with_lengths, n_shingles="greatest(size(words) - length + 1, 1)")
    word_exprs = listed(
        f"IF({offset} < length, get(words, position + {offset}), NULL)"
        for offset in range(max(lengths))
    )
    with_positions = with_counts.selectExpr(
        "*", "explode(sequence(0, n_shingles - 1)) AS position"
    )
    return add(with_positions, shingle=f"xxhash64({word_exprs})").drop(
        "words", "length"
    )


def _build_weighted_item_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    texts = add(
        texts, wording="xxhash64(words)", is_short=f"size(words) < {shingle_words}"
    ).distinct()
    shingles = written(
        _explode_shingles(texts, shingle_words).withColumnRenamed("n_shingles", "size")
    )
    weights = aggregate_by(
        shingles, ["shingle"], weight="1 / (1 + ln(count(DISTINCT wording)))"
    )
    return lookup(shingles, weights, ["shingle"], spread_by="item_id, wording")


def _build_search_targets(
    item_shingles: DataFrame, passage_sizes: list[int] | None
) -> DataFrame:
    """Build each item_id's search targets: its full text and passages. Rows with equal ``votes`` share an ``item``."""
    targets = aggregate_by(
        item_shingles,
        ["item_id", "wording"],
        votes=_VOTES_EXPR,
        doubt="IF(any(is_short), 'short_item', NULL)",
    )
    targets = add(targets, first="0", is_whole="true")
    if passage_sizes:
        short_passages, long_passages = (
            _build_passages(item_shingles, size) for size in passage_sizes
        )
        is_shared = f"{_sum_weights(f'slice(votes.weight, 1, {passage_sizes[0]})')} < {_PHRASE_WEIGHT} * {passage_sizes[0]}"
        short_passages = add(
            short_passages, doubt=f"IF({is_shared}, 'shared_phrase', NULL)"
        )
        targets = union(
            [
                targets,
                short_passages,
                add(long_passages.filter(is_shared), doubt="NULL"),
            ]
        )
    item_key_expr = "xxhash64(is_whole, votes.shingle) AS item"
    return targets.selectExpr(
        "item_id", item_key_expr, "size(votes) AS size", "is_whole", "doubt", "votes"
    )


def _build_passages(item_shingles: DataFrame, size: int) -> DataFrame:
    """Collect the ``votes`` of every run of ``size`` consecutive shingles in items longer than that."""
    passage_starts_expr = f"explode(sequence(greatest(position - {size - 1}, 0), least(position, size - {size}))) AS first"
    shingles = item_shingles.filter(f"size > {size}").selectExpr(
        "*", passage_starts_expr
    )
    return add(
        aggregate_by(shingles, ["item_id", "wording", "first"], votes=_VOTES_EXPR),
        is_whole="false",
    )


def _fingerprint_items(targets: DataFrame, threshold: float) -> DataFrame:
    return targets.selectExpr(
        "* EXCEPT (votes)",
        f"{_rarest_shingle_prefix('votes', _sum_weights('votes.weight'), threshold)} AS item_prefix",
        f"{_simhash('votes')} AS item_fingerprint",
        f"{_number_occurrences('votes')}.key AS item_keys",
        f"{_sum_weights('votes.weight')} AS item_weight",
    )


def _build_block_index(items: DataFrame, radius: int) -> DataFrame:
    """Index each item under every block value within the per-block Hamming radius of its fingerprint.

    Passages are numerous and too short to match unless nearly exact, so their radius is capped at a few bits.
    """
    flip_mask_exprs = [
        f"array({listed(f'{mask}L' for mask in _bit_flip_masks(end - start, radius // _NUM_BLOCKS))})"
        for start, end in pairwise(_BLOCK_BOUNDARIES)
    ]
    return sql(
        f"""
        SELECT size, block, own ^ flips AS bits, item, item_fingerprint, radius
        FROM @items
        LATERAL VIEW posexplode({_split_into_blocks("item_fingerprint")}) AS block, own
        LATERAL VIEW explode(IF(is_whole, array({listed(flip_mask_exprs)})[block], array(0L))) AS flips
        """,
        items=add(
            items, radius=f"IF(is_whole, {radius}, {min(radius, _NUM_BLOCKS - 1)})"
        ),
    )


def _find_candidate_windows(votes: DataFrame, threshold: float) -> DataFrame:
    """Return the windows that could reach the threshold, each with its ``votes`` and its count of other shingles.

    Only windows that start at a vote are needed: shifting a window forward to its first vote loses no votes. Votes are
    grouped into overlapping segments two windows long, so row size does not grow with document length.
    """
    segmented_votes = add(
        votes,
        stretch="explode(sequence(greatest(position DIV size - 1, 0), position DIV size))",
    )
    group_keys = ["doc_id", *DOC_KEY_COLUMNS, "n_shingles", "size", "stretch"]
    segments = aggregate_by(
        segmented_votes,
        group_keys,
        voters="sort_array(collect_set(struct(position, shingle, weight)))",
    )
    return sql(
        f"""
        SELECT doc_id, id, version, size, start, votes, least(size, n_shingles) - size(votes) AS n_others
        FROM (
            SELECT *, filter(slice(voters, n + 1, size), vote -> vote.position < start + size) AS votes
            FROM @voters LATERAL VIEW posexplode(voters.position) AS n, start
            WHERE start DIV size = stretch
                AND get(voters, n + INT(ceil({threshold} * least(size, n_shingles))) - 1).position < start + size)
        """,
        voters=segments,
    )


def _rarest_shingle_prefix(votes: str, total_weight: str, threshold: float) -> str:
    """Build SQL for the rarest shingles of ``votes``, leaving less than ``threshold`` of ``total_weight`` behind."""
    sorted_expr = f"sort_array(transform({votes}, vote -> struct(vote.weight AS weight, vote.shingle AS shingle)), false)"
    # The epsilon allows for the rounding of similarity scores.
    initial_expr = (
        f"named_struct('n', 0, 'spare', (1 - {threshold} + 1e-9) * ({total_weight}))"
    )
    merge_expr = "IF(taken.spare < 0, taken, named_struct('n', taken.n + 1, 'spare', taken.spare - vote.weight))"
    length_expr = f"aggregate(sorted, {initial_expr}, (taken, vote) -> {merge_expr}).n"
    return let(
        "sorted",
        sorted_expr,
        f"array_distinct(slice(sorted.shingle, 1, {length_expr}))",
    )


def _simhash(votes: str) -> str:
    bit_score_expr = f"aggregate({votes}, 0D, (sum, vote) -> sum + IF(getbit(vote.shingle, bit) = 1, 1, -1) * vote.weight)"
    # The epsilon keeps the bit unset on a tie, regardless of floating-point error in the sum.
    return f"aggregate(sequence(0, 63), 0L, (bits, bit) -> IF({bit_score_expr} > 1e-9, bits | shiftleft(1L, bit), bits))"


def _weighted_jaccard() -> str:
    """Build SQL for intersection weight divided by union weight, treating the shingles as multisets."""
    intersection_weight = _sum_weights(
        f"filter({_number_occurrences('votes')}, own -> array_contains(item_keys, own.key)).weight"
    )
    return let(
        "common",
        intersection_weight,
        f"round(common / (item_weight + {_sum_weights('votes.weight')} + n_others - common), 9)",
    )


def _number_occurrences(votes: str) -> str:
    """Build SQL that maps each vote to (key, weight), with a distinct key for each occurrence of a shingle."""
    sorted_expr = f"sort_array(transform({votes}, vote -> struct(vote.shingle AS shingle, vote.weight AS weight)))"
    key_expr = "xxhash64(vote.shingle, n - array_position(shingles, vote.shingle))"
    numbered_expr = f"transform(sorted, (vote, n) -> struct({key_expr} AS key, vote.weight AS weight))"
    return let("sorted", sorted_expr, let("shingles", "sorted.shingle", numbered_expr))


def _sum_weights(weights: str) -> str:
    return f"aggregate({weights}, 0D, (sum, weight) -> sum + weight)"


def _split_into_blocks(bits: str) -> str:
    blocks = (
        f"shiftright({bits}, {start}) & {2 ** (end - start) - 1}"
        for start, end in pairwise(_BLOCK_BOUNDARIES)
    )
    return f"array({listed(blocks)})"


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_flips + 1)
        for bits in combinations(range(width), n)
    ]
