"""A split-block Bloom filter of URLs, stored as a table so it can be built and probed in parallel at any scale.

Each URL sets one bit in every 64-bit word of a single block. At 16 bits per URL, the false positive rate is about
0.1%. There are no false negatives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewright.frames import add, listed, sql

WORDS_PER_BLOCK = 8
URLS_PER_BLOCK = 32
# Maximum number of keys in a broadcast Bloom filter. At under four bytes per key in memory, this is at most 200 MB.
MAX_BLOOM_KEYS = 50_000_000
# Broadcasts are built on the driver. Requiring this much heap per key keeps the filter under an eighth of the heap.
HEAP_BYTES_PER_KEY = 32


def bloom_block_count(url_count: int) -> int:
    """Return the number of Bloom filter blocks needed for ``url_count`` URLs."""
    return url_count // URLS_PER_BLOCK + 1


def build_bloom_filter(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over the ``url`` column, with one row of ``words`` per ``block``, including empty blocks."""
    word_exprs = listed(
        f"bit_or(IF(url IS NULL, 0L, {_bit_mask_expr('url', word)}))"
        for word in range(WORDS_PER_BLOCK)
    )
    return sql(
        f"""
        SELECT block, array({word_exprs}) AS words
        FROM (
            SELECT {_block("url", n_blocks)} AS block, url FROM @urls
            UNION ALL
            SELECT id, NULL FROM range({n_blocks}))
        GROUP BY block
        """,
        urls=urls,
    )


def probe_bloom_filter(
    rows: DataFrame, url: str, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add ``maybe_known``, which is false only if the value in column ``url`` is definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"_words[{word}] & {_bit_mask_expr(url, word)} <> 0"
        for word in range(WORDS_PER_BLOCK)
    )
    joined = add(rows, _block=_block(url, n_blocks)).join(
        bloom_filter.selectExpr("block _block", "words _words"), "_block"
    )
    return add(joined, maybe_known=all_bits_set).drop("_block", "_words")


def bloom_prefilter(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    count: int,
    limit: int = MAX_BLOOM_KEYS,
) -> DataFrame:
    """Prefilter a join at scan time, dropping nearly all ``rows`` whose ``key`` is not in ``wanted``.

    The join key may be of any type. ``count`` is the number of keys in ``wanted``. If it exceeds ``limit`` or what the
    driver heap allows, nothing is broadcast and all rows are returned.
    """
    return split_by_bloom_filter(rows, wanted, key, count, limit)[1]


def split_by_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    count: int,
    limit: int = MAX_BLOOM_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that ``bloom_prefilter`` drops and the rows it keeps. Each result scans ``rows`` separately."""
    if count > min(limit, _heap_bytes(rows.sparkSession) // HEAP_BYTES_PER_KEY):
        return rows.limit(0), rows
    n_blocks = bloom_block_count(count)
    bloom_filter = F.broadcast(
        build_bloom_filter(wanted.selectExpr(f"{key} AS url"), n_blocks)
    )
    probed = probe_bloom_filter(rows, key, bloom_filter, n_blocks)
    return probed.filter("NOT maybe_known").drop("maybe_known"), probed.filter(
        "maybe_known"
    ).drop("maybe_known")


def _heap_bytes(spark: SparkSession) -> int:
    return getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()


def _block(url: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({url}), {n_blocks}L)"


def _bit_mask_expr(url: str, word: int) -> str:
    return f"shiftleft(1L, INT(shiftright(xxhash64('bits', {url}), {6 * word}) & 63))"
