"""Detect blocked fetches and deduplicate retries. All transformations run in the JVM."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewright.frames import add
from aislewright.functions.expressions import let, quoted
from aislewright.functions.html import on_all_cores, title
from aislewright.operators.keyed import MAX_BROADCAST_BYTES, last_per_key
from aislewright.operators.url_screen import MAX_BLOOM_KEYS, bloom_prefilter
from aislewright.sources.scratch import materialize_with_metric, materialize_with_stats

# Markers of a blocked or timed-out request: title substrings, checked in this order, or a phrase anywhere in the page.
BLOCKED_TITLE_MARKERS = {"Access Denied": "access_denied", "403": "403", "504": "504"}
BLOCKED_PHRASE = "the request could not be satisfied"

HAS_NO_CONTENT = "coalesce(html = '', true)"

# Up to this many requested URLs are broadcast as 8-byte hashes; larger sets use a Bloom filter.
HASH_JOIN_MAX_URLS = 1_000_000

FETCH_PRIORITY_ORDER = [
    "array_position(array('no_content', 'blocked', 'ok'), state)",
    "fetched_at",
    "fetch_id",
]
# Sort order of fetches in storage. For pages read from files, ``shelf`` identifies the source file or load.
STORAGE_ORDER = ["shelf", "fetch_id"]


class LoadedPages(NamedTuple):
    """Precomputed fetch ``states`` without HTML. ``holding`` reads only the files that contain the given fetches."""

    states: DataFrame
    holding: Callable[[DataFrame], DataFrame]


# Jobs read pages from either the archive or a plain table of fetches with an ``html`` column.
Pages = LoadedPages | DataFrame


def with_state(fetches: DataFrame) -> DataFrame:
    """Add ``block_reason`` (null unless the fetch was blocked) and ``state``: 'ok', 'blocked' or 'no_content'.

    Markers are matched as plain substrings, so a real product with 403 in its title is also classified as blocked.
    """
    when_clauses = " ".join(
        f"WHEN contains(title, {quoted(marker)}) THEN {quoted(reason)}"
        for marker, reason in BLOCKED_TITLE_MARKERS.items()
    )
    title_reason = let("title", title("html"), f"CASE {when_clauses} END")
    phrase_reason = (
        f"IF(html RLIKE {quoted('(?i)' + BLOCKED_PHRASE)}, 'not_satisfied', NULL)"
    )
    return add(
        fetches,
        block_reason=f"coalesce({title_reason}, {phrase_reason})",
        state=f"CASE WHEN {HAS_NO_CONTENT} THEN 'no_content' WHEN block_reason IS NULL THEN 'ok' ELSE 'blocked' END",
    )


def get_blocked_fetches(fetches: DataFrame) -> DataFrame:
    """Return the blocked fetches with their ``block_reason``."""
    return with_state(fetches).filter("block_reason IS NOT NULL")


def get_current_fetches(
    fetches: DataFrame, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the current fetch for each URL: the latest of those with the best ``state``.

    A later blocked fetch therefore never replaces a successful one. All columns are kept except ``block_reason`` and
    ``html``; use ``with_html`` to restore the HTML. ``attempts``, ``blocked_attempts`` and ``last_fetched_at`` are
    aggregated over all of the URL's fetches.
    """
    return last_per_key(
        fetches.drop("html", "block_reason"),
        keys,
        FETCH_PRIORITY_ORDER,
        attempts="count(*)",
        blocked_attempts="count_if(state = 'blocked')",
        last_fetched_at="max(fetched_at)",
    )


def get_fetch_states(
    pages: Pages, prefilter: Callable[[DataFrame], DataFrame] = lambda fetches: fetches
) -> DataFrame:
    """Return the ``state`` of the fetches that pass ``prefilter``. A plain table is filtered before classification."""
    return (
        prefilter(pages.states)
        if isinstance(pages, LoadedPages)
        else read_fetches(pages, prefilter).drop("html")
    )


def read_fetches(
    pages: Pages, prefilter: Callable[[DataFrame], DataFrame] = lambda fetches: fetches
) -> DataFrame:
    """Like ``get_fetch_states``, but include the ``html`` column."""
    if isinstance(pages, LoadedPages):
        return with_html(prefilter(pages.states), pages)
    return with_state(prefilter(pages)).drop("block_reason")


def among(
    fetches: DataFrame,
    wanted: DataFrame,
    count: int,
    key: str = "url",
    limit: int = MAX_BLOOM_KEYS,
) -> DataFrame:
    """Prefilter fetches to those whose ``key`` is in ``wanted``, which has at most ``count`` keys.

    False positives are possible, but rare as long as ``count`` does not exceed ``limit``.
    """
    if count > min(HASH_JOIN_MAX_URLS, limit):
        return bloom_prefilter(fetches, wanted, key, count, limit)
    hashes = F.broadcast(wanted.selectExpr(f"xxhash64({key}) AS wanted_hash"))
    return fetches.join(hashes, F.expr(f"xxhash64({key}) = wanted_hash"), "left_semi")


def read_matching_fetches(
    pages: Pages, wanted: DataFrame, count: int, key: str = "url"
) -> DataFrame:
    """Read all fetches that pass the ``among`` prefilter, with their ``state`` and ``html``."""
    return read_fetches(pages, partial(among, wanted=wanted, count=count, key=key))


def read_candidate_fetches(pages: Pages, wanted: DataFrame, count: int) -> DataFrame:
    """Like ``read_matching_fetches``, but skip fetches known to be superseded before their HTML is read."""
    if isinstance(pages, LoadedPages):
        return with_html(get_current_fetches(among(pages.states, wanted, count)), pages)
    return read_matching_fetches(pages, wanted, count)


def with_current_fetch(
    wanted: DataFrame, pages: Pages, screen_limit: int = MAX_BLOOM_KEYS
) -> DataFrame:
    """Give each ``wanted`` row, one per ``url``, its ``current_fetches`` columns; null if it was never fetched."""
    wanted, count = materialize_with_metric(wanted, "count(*)")
    states = get_fetch_states(
        pages, partial(among, wanted=wanted, count=count, limit=screen_limit)
    )
    return wanted.join(get_current_fetches(states), "url", "left")


def with_html(
    chosen: DataFrame,
    pages: Pages,
    screen_limit: int = MAX_BLOOM_KEYS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``html`` onto ``chosen`` by ``fetch_id``. Rows with a null ``fetch_id`` get null ``html``.

    ``chosen`` is broadcast if it fits in ``broadcast_bytes``, and is otherwise shuffled to match the archive's buckets,
    so the HTML is not shuffled. The exception is a plain table, whose pages are then shuffled once, without a sort,
    after a Bloom filter of up to ``screen_limit`` ids drops nearly all non-matching pages. The scan is pruned to the
    min/max range of the storage keys in ``chosen``.
    """
    is_loaded = isinstance(pages, LoadedPages)
    range_columns = (
        ["fetch_id"]
        if is_loaded
        else sorted({*STORAGE_ORDER} & {*chosen.columns} & {*pages.columns})
    )
    chosen, stats = materialize_with_stats(
        chosen,
        *(
            f"array(min({column}), max({column})) AS {column}"
            for column in range_columns
        ),
    )
    fetched = chosen.filter("fetch_id IS NOT NULL")
    pages = pages.holding(fetched) if is_loaded else pages
    for column in range_columns:
        pages = pages.filter(F.col(column).between(*stats[column]))
    pages = pages.select("fetch_id", "html")
    if stats.bytes <= broadcast_bytes:
        joined = on_all_cores(pages).join(F.broadcast(fetched), "fetch_id")
    else:
        candidates = (
            pages
            if is_loaded
            else bloom_prefilter(pages, fetched, "fetch_id", stats.rows, screen_limit)
        )
        joined = candidates.join(fetched.hint("shuffle_hash"), "fetch_id")
    return joined.unionByName(
        chosen.filter("fetch_id IS NULL"), allowMissingColumns=True
    )


def with_current_page(wanted: DataFrame, pages: Pages) -> DataFrame:
    """Like ``with_current_fetch``, but also add the page's ``html``."""
    return with_html(with_current_fetch(wanted, pages), pages)


def read_current_pages(pages: Pages) -> DataFrame:
    """Read the current fetch of every URL, including its ``html``."""
    return with_html(get_current_fetches(get_fetch_states(pages)), pages)
