"""Rank documents for text queries with integer BM25, using K^2-treaps over the term-document matrix.

Every few megabytes of text are indexed as one shard within their input partition, so neither text nor postings are
shuffled, and a term that occurs in every document causes no task skew. A shard's rows are its terms in descending
document frequency, which keeps the maxima of rare terms separate from those of common ones. Its values are *impacts*:
a term's score in a document before weighting by corpus-wide inverse document frequency (IDF).
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import add, aggregate_by, listed, union
from aislewright.functions.expressions import quoted
from aislewright.llm.batches import (
    from_blobs,
    rebatch,
    lengths_to_offsets,
    slice_by_cost,
    ranges,
)
from aislewright.llm.k2_treap import (
    TREAP_DTYPES,
    TreapSearch,
    QueryPaths,
    Treap,
    build_treap,
    compute_treap_height,
)
from aislewright.llm.steps import written
from aislewright.operators.keyed import lookup, with_running_aggregates
from aislewright.sources.folders import Folder
from aislewright.sources.scratch import scratch_path

# Queries run against the index in blocks of about this many terms, which limits the broadcast size.
TERMS_PER_BLOCK = 200_000

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Translation table that lowercases term bytes and maps delimiters to 0.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Caps paths * columns for the queries that traverse a treap together, which limits memory use.
_MAX_POSITIONS_PER_BATCH = 2**22
_METADATA_FILE = "index.json"
_SHARD_SCHEMA = "doc_ids ARRAY<BIGINT>, terms ARRAY<STRING>, dfs ARRAY<INT>, " + listed(
    f"{n} BINARY" for n in Treap._fields
)
_HIT_SCHEMA = "query BIGINT, doc_id BIGINT, score BIGINT"


class SearchIndex(NamedTuple):
    """Index shards and the number of indexed documents with at least one term."""

    shards: DataFrame
    n_documents: int


def write_index(docs: DataFrame, path: str | None = None) -> SearchIndex:
    """Index every term in ``docs`` and write the index to a new directory at ``path``, or to a scratch directory.

    A term is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Texts that are null or
    have no terms never match and are excluded from all statistics. Long texts are not truncated. Every row is a
    document, including duplicates and rows with a null ID. Extra columns are ignored, and empty input produces an
    empty index.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path or scratch_path(spark, "search-index"))
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "make_valid_utf8(nvl(text, '')) AS text"
    )
    batch_counts = written(
        texts.select("text").mapInArrow(
            _count_terms, "n_documents BIGINT, n_terms BIGINT"
        )
    )
    n_documents, n_terms = batch_counts.selectExpr(
        "nvl(sum(n_documents), 0)", "nvl(sum(n_terms), 0)"
    ).first()
    shards = texts.mapInArrow(
        partial(_build_shards, n_documents=n_documents, n_terms=n_terms), _SHARD_SCHEMA
    )
    written(shards, folder / "shards", large_rows=True)
    folder.write(_METADATA_FILE, json.dumps({"n_documents": n_documents}))
    return read_index(spark, folder.path)


def read_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load the index stored at ``path``."""
    metadata = json.loads(Folder(spark, path).read(_METADATA_FILE))
    return SearchIndex(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), **metadata
    )


def ranked_search(
    index: SearchIndex,
    items: DataFrame,
    k: int = 20,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the exact top ``k`` documents for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Given N documents with L terms in total, a term with document frequency df has weight
    floor(1000 * ln((2N + 2) / (2df + 1))). In a document of n terms, a term with frequency tf has impact
    10^9 tf div (1000tf + 12m), where m = 75 + 25nN div L. A document's score is the sum of weight * impact over the
    item's terms, including repeated ones. Only positive scores are ranked; ties break by ascending doc_id, nulls last.

    Items that are null or have no terms return no hits, and long items are not truncated. Duplicate items count once,
    and different texts with the same item_id, null or not, are ranked independently. Extra columns are ignored, and
    empty input returns no rows.
    """
    if k < 1 or terms_per_block < 1:
        raise ValueError("k and terms_per_block must be positive")
    spark = items.sparkSession
    lowercase_expr = (
        f"translate(make_valid_utf8(text), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    queries = items.select("item_id", "text").distinct()
    queries = queries.selectExpr(
        "item_id",
        f"regexp_extract_all({lowercase_expr}, {quoted(_TERM_PATTERN)}, 0) AS terms",
    )
    queries = written(
        add(queries.filter("size(terms) > 0"), query="monotonically_increasing_id()")
    )
    # A query's k hits are held in memory alongside its terms, so they count toward the block size.
    queries = with_running_aggregates(
        queries, [], ["query"], sums={"before": f"size(terms) + {k}"}
    )
    query_weights = written(
        _compute_query_weights(
            add(queries, block=f"before DIV {terms_per_block}"), index
        )
    )

    hit_dfs = [spark.createDataFrame([], f"{_HIT_SCHEMA}, rank INT").limit(0)]
    for (block,) in query_weights.select("block").distinct().collect():
        broadcast_terms = spark.sparkContext.broadcast(
            query_weights.filter(f"block = {block}").toArrow().sort_by("query")
        )
        candidates = index.shards.drop("dfs").mapInArrow(
            partial(_search_partition, block=broadcast_terms, k=k), _HIT_SCHEMA
        )
        rank_expr = "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST)"
        hit_dfs.append(written(add(candidates, rank=rank_expr).filter(f"rank <= {k}")))
        broadcast_terms.unpersist()
    return (
        union(hit_dfs)
        .join(queries.select("query", "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def _compute_query_weights(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Compute IDF weight times query term frequency per block, query and term, keeping only positive values."""
    terms = queries.selectExpr("block", "query", "explode(terms) AS term")
    terms = written(aggregate_by(terms, ["block", "query", "term"], repeats="count(*)"))
    lexicon = index.shards.selectExpr("inline(arrays_zip(terms, dfs)) AS (term, df)")
    matched_terms = lookup(
        lexicon,
        terms.select("term").distinct(),
        ["term"],
        spread_by="df",
        how="left_semi",
    )
    idf_expr = f"floor(1000 * ln({2 * index.n_documents + 2}D / (2 * sum(df) + 1)))"
    weights = written(
        aggregate_by(matched_terms, ["term"], weight=idf_expr).filter("weight > 0")
    )
    weighted_terms = lookup(terms, weights, ["term"], spread_by="query", how="inner")
    return weighted_terms.selectExpr(
        "block", "query", "term", "repeats * weight AS factor"
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into terms and return a flat array of all terms and the term count of each text."""
    content, offsets = from_blobs(texts, np.uint8)
    content = np.frombuffer(
        np.insert(content, offsets, 0).tobytes().translate(_TERM_BYTE_TABLE), np.uint8
    )
    is_term_byte = content > 0
    starts, ends = (
        (np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1).reshape(-1, 2).T
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(content[is_term_byte]),
    ]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), counts


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        terms, counts = _tokenize(batch["text"])
        yield pa.record_batch(
            {"n_documents": [np.count_nonzero(counts)], "n_terms": [len(terms)]}
        )


def _build_shards(
    batches: Iterable[pa.RecordBatch], n_documents: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches):
        terms, counts = _tokenize(batch["text"])
        if not len(terms):
            continue
        terms = terms.dictionary_encode()
        postings = terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
            np.arange(len(batch)), counts
        )
        postings, term_freqs = np.unique(postings, return_counts=True)
        term_ids = postings >> 32
        doc_indices = postings & 0xFFFFFFFF
        doc_freqs = np.bincount(term_ids).astype(np.int32)
        term_order = np.argsort(-doc_freqs, kind="stable")
        length_norms = np.array(
            [75 + 25 * count * n_documents // n_terms for count in counts.tolist()]
        )
        impacts = (
            10**9 * term_freqs // (1000 * term_freqs + 12 * length_norms[doc_indices])
        )
        treap = build_treap(
            np.argsort(term_order)[term_ids],
            doc_indices,
            impacts,
            compute_treap_height(len(doc_freqs), len(batch)),
        )
        list_columns = {
            "doc_ids": batch["doc_id"],
            "terms": terms.dictionary.take(term_order).cast(pa.string()),
            "dfs": doc_freqs[term_order],
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {
                name: pa.array([values.tobytes()])
                for name, values in treap._asdict().items()
            }
        )


def _search_partition(
    batches: Iterable[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``k`` hits per query. Each shard's hits raise the pruning threshold for the next."""
    query_ids, query_indices = np.unique(
        block.value["query"].to_numpy(), return_inverse=True
    )
    terms = block.value["term"].combine_chunks()
    weights = block.value["factor"].to_numpy()
    top_hits = pa.table(
        {name: pa.array([], pa.int64()) for name in ("query", "doc_id", "score")}
    )
    top_scores = np.zeros((len(query_ids), k), np.int64)
    for shard in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        term_rows = (
            pc.index_in(terms, shard["terms"].flatten()).fill_null(-1).to_numpy()
        )
        paths = QueryPaths(
            *(values[term_rows >= 0] for values in (query_indices, term_rows, weights))
        )
        top_hits = pa.concat_tables(
            [top_hits, *_search_shard(shard, paths, top_scores)]
        )
        top_hits, ranks = _top_k_per_query(top_hits, k)
        top_scores[top_hits["query"].to_numpy(), ranks] = top_hits["score"].to_numpy()
    yield from top_hits.set_column(
        0, "query", [query_ids[top_hits["query"].to_numpy()]]
    ).to_batches()


def _search_shard(
    shard: pa.RecordBatch, paths: QueryPaths, top_scores: np.ndarray
) -> Iterator[pa.Table]:
    doc_ids = shard["doc_ids"].flatten()
    treap = Treap(
        *(
            from_blobs(shard[name], dtype)[0]
            for name, dtype in TREAP_DTYPES._asdict().items()
        )
    )
    searcher = TreapSearch(
        treap,
        compute_treap_height(len(shard["terms"].flatten()), len(doc_ids)),
        len(doc_ids),
    )
    n_paths = np.bincount(paths.queries, minlength=len(top_scores))
    chunk_starts = [
        chunk.start
        for chunk in slice_by_cost(
            (n_paths + 1) * len(doc_ids), _MAX_POSITIONS_PER_BATCH
        )
    ]
    offsets = lengths_to_offsets(n_paths)
    for start, end in pairwise([*chunk_starts, len(top_scores)]):
        chunk_paths = QueryPaths(
            *(values[offsets[start] : offsets[end]] for values in paths)
        )
        query_indices, doc_indices, scores = searcher.contenders(
            chunk_paths._replace(queries=chunk_paths.queries - start),
            top_scores[start:end],
        )
        hits = pa.table(
            {
                "query": query_indices + start,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores,
            }
        )
        yield _top_k_per_query(hits, top_scores.shape[1])[0]


def _top_k_per_query(hits: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """Return the top ``k`` hits per query and the zero-based rank of each hit within its query."""
    hits = hits.sort_by(
        [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    counts = np.bincount(hits["query"].to_numpy())
    _, ranks = ranges(0 * counts, counts)
    return hits.filter(ranks < k), ranks[ranks < k]
