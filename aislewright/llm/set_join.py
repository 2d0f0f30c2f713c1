"""An exact self-join of sets on Jaccard similarity (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

Two similar sets share one of their rarest tokens, so only these *prefixes* are joined:

1. Candidate generation: each prefix token becomes a compact entry. Entries are grouped by token into posting lists and
   pruned by the length, positional and bitmap filters.
2. Verification: the remaining entries are joined to their full sets. A pair is considered only at its first common
   token, so it is verified once: by the suffix filter, and then by an exact overlap count.

Pairs are never shuffled; each task emits only per-set aggregates of its *links* (similar pairs). A skewed posting list
is split into chunks, and each pair of chunks to compare forms a *tile* that can be processed independently.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, sql
from aislewright.llm.set_filters import (
    TOKENS_PER_PLACE,
    core_neighbours,
    leader_links,
    list_loads,
    prefix_parcels,
    promising_entries,
    verified_links,
)
from aislewright.llm.steps import written
from aislewright.operators.keyed import lookup
from aislewright.operators.url_screen import bloom_prefilter

SETS_PER_CHUNK = 1024
_ENTRIES_PER_BUCKET = 100_000

_PACKED_ENTRY_SCHEMA = (
    "route BIGINT, set_id BIGINT, size BIGINT, late BOOLEAN, entries BINARY"
)
_TILE_MEMBER_SCHEMA = (
    "bundle BIGINT, tile BIGINT, set_id BIGINT, side TINYINT, entries BINARY"
)
_LINK_SCHEMA = "set_id BIGINT, root BIGINT, n_links BIGINT, follows BOOLEAN"
_LARGEST_CLIQUE_LEADER = "max(struct(n, leader)).leader"


def join_similar_sets(
    ranked_sets: DataFrame,
    order_expr: str,
    percent: int,
    count_links: bool,
    sets_per_chunk: int = SETS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Link sets in the materialized ``build_ranked_sets`` output with Jaccard similarity of at least ``percent``%.

    The first result has (set_id, copies, first) for at least the sets with duplicates or links, where ``first`` is the
    minimum of ``order_expr`` across a set's copies. The second has one or more rows for each linked set:

    - ``root``: a set in the same connected component. These edges yield the same components as the links.
    - ``follows``: true in at least one row if a linked set sorts earlier.
    - ``n_links`` (only with ``count_links``): sums to the total number of copies of the linked sets.

    Sets in a skewed posting list are first compared with its earliest set, the *leader*. Those that match it need no
    pairwise comparison unless links are counted. In that case a tighter threshold defines a *clique*: the triangle
    inequality guarantees all its links, so they are counted without verification. Other pairs are verified as usual.
    """
    ranked_sets = ranked_sets.filter("length(prefix) > 0")
    prefixes = written(
        aggregate_by(
            ranked_sets, ["set_id", "size", "prefix", "bitmap"], copies="count(*)"
        )
    )
    packed_entries, skewed_keys = _pack_prefixes_and_find_skew(
        prefixes.drop("copies"), percent, sets_per_chunk
    )
    tiled = packed_entries.selectExpr(
        "route", "set_id", "entries", "0L AS tile", "0Y AS side"
    )
    leader_matches = None
    if not skewed_keys.isEmpty():
        skewed_entries = written(
            lookup(packed_entries, skewed_keys, ["route"], "set_id", "left_semi").hint(
                "rebalance"
            )
        )
        mark_entries = (
            partial(_mark_clique_members, sets_per_chunk=sets_per_chunk)
            if count_links
            else _mark_leader_matches
        )
        skewed_entries, leader_matches = mark_entries(
            skewed_entries,
            _load_full_sets(ranked_sets, skewed_entries, order_expr),
            percent,
        )
        tiled = lookup(
            tiled, skewed_keys, ["route"], "set_id", "left_anti"
        ).unionByName(_replicate_to_tiles(skewed_entries, sets_per_chunk))

    candidates = (
        tiled.repartition("route", "tile")
        .sortWithinPartitions("route", "tile")
        .mapInArrow(partial(promising_entries, percent=percent), _TILE_MEMBER_SCHEMA)
    )
    # Near-duplicates share many posting lists. Bundle lists by minimum set ID to shuffle each set once per bundle.
    members = written(
        aggregate_by(
            candidates,
            ["bundle", "tile", "set_id"],
            parcels="collect_list(struct(side, entries))",
        )
    )
    set_ids = members.select("set_id").union(
        prefixes.filter("copies > 1").select("set_id")
    )
    sets = _load_full_sets(
        ranked_sets,
        (
            set_ids
            if leader_matches is None
            else set_ids.union(leader_matches.select("set_id"))
        ),
        order_expr,
    )
    if count_links and leader_matches is not None:
        members = members.join(
            leader_matches.select("set_id", "leader"), "set_id", "left"
        )
        members = members.selectExpr(
            "* EXCEPT (leader)", "nvl(leader, set_id) AS clique"
        )
    else:
        members = add(members, clique="set_id")
    # Force a shuffle join: near-duplicates compress so well that Spark would underestimate the sets and broadcast them.
    links = written(
        members.hint("shuffle_hash")
        .join(sets, "set_id")
        .repartition("bundle", "tile")
        .sortWithinPartitions("bundle", "tile", "first")
        .drop("first")
        .mapInArrow(partial(verified_links, percent=percent), _LINK_SCHEMA)
    )
    if not count_links:
        links = links.drop("n_links")
    if leader_matches is not None:
        links = links.unionByName(
            add(leader_matches, follows="set_id <> leader").withColumnRenamed(
                "leader", "root"
            )
        )
    return sets.select("set_id", "copies", "first"), links


def _pack_prefixes_and_find_skew(
    prefixes: DataFrame, percent: int, sets_per_chunk: int
) -> tuple[DataFrame, DataFrame]:
    """Return the packed prefix entries and the ``route`` key of each posting list too large for one tile."""
    n_entries, max_size = prefixes.selectExpr(
        "nvl(sum(length(prefix)), 0) DIV 8", "nvl(max(size), 1)"
    ).first()
    rare_threshold = 2 * sets_per_chunk / ceil(max_size / TOKENS_PER_PLACE)
    n_buckets = max(
        n_entries // _ENTRIES_PER_BUCKET,
        4 * prefixes.sparkSession.sparkContext.defaultParallelism,
    )
    loads = prefixes.select("size", "prefix").mapInArrow(
        partial(list_loads, rare=rare_threshold), "route BIGINT, load DOUBLE"
    )
    skewed_keys = (
        aggregate_by(loads, ["route"], load="sum(load)")
        .filter(f"load > {2 * sets_per_chunk}")
        .select("route")
    )
    packed_entries = prefixes.mapInArrow(
        partial(
            prefix_parcels, percent=percent, rare=rare_threshold, buckets=n_buckets
        ),
        _PACKED_ENTRY_SCHEMA,
    )
    return packed_entries, written(skewed_keys)


def _load_full_sets(
    ranked_sets: DataFrame, wanted: DataFrame, order_expr: str
) -> DataFrame:
    """Return (set_id, size, tokens, copies, first) for the ``wanted`` sets, plus any Bloom filter false positives."""
    prefiltered = bloom_prefilter(ranked_sets, wanted, "set_id", wanted.count())
    tokens_expr = "first(concat(prefix, suffix))"
    first_expr = f"min({order_expr})"
    return written(
        aggregate_by(
            prefiltered,
            ["set_id"],
            size="min(size)",
            tokens=tokens_expr,
            copies="count(*)",
            first=first_expr,
        )
    )


def _mark_leader_matches(
    crowd: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Flag entries that match their posting list's leader as ``led``. Also return those (set_id, leader) pairs."""
    crowd, leader_matches = _compare_with_leaders(
        crowd, sets, partial(leader_links, percent=percent)
    )
    marked = crowd.join(
        add(leader_matches, matches="true"), ["set_id", "leader"], "left"
    )
    return (
        written(
            marked.selectExpr("* EXCEPT (leader, matches)", "matches IS TRUE AS led")
        ),
        leader_matches,
    )


def _mark_clique_members(
    crowd: DataFrame, sets: DataFrame, percent: int, sets_per_chunk: int
) -> tuple[DataFrame, DataFrame]:
    """Flag entries in the largest clique of their posting list as ``led``.

    Also return a row per clique member: set_id, the earliest member as ``leader``, and its ``n_links`` to the others. A
    set that qualifies for several cliques joins only the one with the most candidates, so no link is counted twice.
    """
    _, core_matches = _compare_with_leaders(
        crowd,
        sets,
        partial(core_neighbours, percent=percent, least_load=sets_per_chunk),
    )
    core_matches = lookup(
        core_matches,
        written(aggregate_by(core_matches, ["leader"], n="count(*)")),
        ["leader"],
        "set_id",
        "inner",
    )
    members = aggregate_by(core_matches, ["set_id"], core=_LARGEST_CLIQUE_LEADER).join(
        sets.select("set_id", "copies", "first"), "set_id"
    )
    members = written(members)
    cliques = written(
        aggregate_by(
            members, ["core"], leader="min_by(set_id, first)", total="sum(copies)"
        )
    )
    clique_links = lookup(members, cliques, ["core"], "set_id", "inner")
    clique_links = written(
        clique_links.selectExpr("set_id", "leader", "total - copies AS n_links")
    )

    crowd = written(
        crowd.join(clique_links.select("set_id", "leader"), "set_id", "left")
    )
    clique_sizes = aggregate_by(
        crowd.filter("leader IS NOT NULL"), ["route", "leader"], n="count(*)"
    )
    marked = lookup(
        crowd,
        written(aggregate_by(clique_sizes, ["route"], largest=_LARGEST_CLIQUE_LEADER)),
        ["route"],
        "set_id",
    )
    return (
        marked.selectExpr(
            "* EXCEPT (leader, largest)", "(leader = largest) IS TRUE AS led"
        ),
        clique_links,
    )


def _compare_with_leaders(
    crowd: DataFrame, sets: DataFrame, pair_filter: Callable
) -> tuple[DataFrame, DataFrame]:
    """Add each posting list's earliest set as ``leader``. Also return the pairs that pass ``pair_filter``."""
    with_sort_key = crowd.join(sets.select("set_id", "first"), "set_id")
    leaders = written(
        aggregate_by(with_sort_key, ["route"], leader="min_by(set_id, first)")
    )
    crowd = lookup(crowd, leaders, ["route"], "set_id", "inner")
    leader_sets = sets.selectExpr(
        "set_id AS leader", "size AS leader_size", "tokens AS leader_tokens"
    )
    leader_sets = written(leader_sets.join(leaders, "leader", "left_semi"))
    pairs = crowd.select("set_id", "leader").distinct().hint("shuffle_hash")
    pairs = pairs.join(sets.select("set_id", "size", "tokens"), "set_id")
    pairs = lookup(pairs, leader_sets, ["leader"], "set_id", "inner", costly=True)
    return crowd, written(pairs.mapInArrow(pair_filter, "set_id BIGINT, leader BIGINT"))


def _replicate_to_tiles(crowd: DataFrame, sets_per_chunk: int) -> DataFrame:
    """Replicate each entry of a skewed posting list to its tiles, with ``side`` 1 or 2, or 0 for a chunk's self-join.

    A list's chunks hold unflagged, ``led`` and ``late`` entries, in that order. The last two kinds are never compared
    with their own kind, so a list that contains only one of them produces no tiles.
    """
    classified = add(crowd, kind="CASE WHEN led THEN 1 WHEN late THEN 2 ELSE 0 END")
    chunk_count_exprs = [
        f"ceil(sum(IF(kind = {n}, ceil(size / {TOKENS_PER_PLACE}), 0)) / {sets_per_chunk})"
        for n in range(3)
    ]
    boundaries_expr = (
        f"array(0L, {', '.join(' + '.join(chunk_count_exprs[:n]) for n in (1, 2, 3))})"
    )
    chunked = add(
        lookup(
            classified,
            written(aggregate_by(classified, ["route"], edges=boundaries_expr)),
            ["route"],
            "set_id",
            "inner",
        ),
        own="edges[kind] + pmod(set_id, edges[kind + 1] - edges[kind])",
        skipped="IF(kind = 0, 0, edges[kind + 1] - edges[kind])",
    )
    return sql(
        """
        SELECT route, set_id, entries, least(own, other) * edges[3] + greatest(own, other) AS tile,
            CASE WHEN own = other THEN 0Y WHEN own < other THEN 1Y ELSE 2Y END AS side
        FROM (
            SELECT *, IF(n < edges[kind], n, n + skipped) AS other
            FROM @placed LATERAL VIEW explode(IF(edges[3] > skipped, sequence(0, edges[3] - skipped - 1), NULL)) AS n)
        """,
        placed=chunked,
    )
