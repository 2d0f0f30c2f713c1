"""Document keys and deduplication, shared by all operators that compare documents with one another.

A document is identified by its ``doc_id`` and ``text``; either may be null. Rows that match on both are the same
document, and one id with two texts is two documents. Documents are ordered by id, nulls last, then by text hash.
"""

from pyspark.sql import DataFrame

from aislewright.operators.url_screen import split_by_bloom_filter

DOC_KEY_COLUMNS = ["id", "version"]
DOC_KEY_EXPRS = [
    f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1}L) AS id",
    "xxhash64(doc_id, text) AS version",
]


def key_documents(docs: DataFrame) -> DataFrame:
    """Return (id, version, row), nesting the input columns in the ``row`` struct to avoid name collisions."""
    return docs.selectExpr(*DOC_KEY_EXPRS, "struct(*) AS row")


def key_and_deduplicate(docs: DataFrame) -> DataFrame:
    """Apply ``key_documents`` and keep one row per document. Spark drops each task's duplicates before the shuffle."""
    return _deduplicate(key_documents(docs), _tiebreaker_expr(docs))


def split_by_affected_keys(
    docs: DataFrame, affected_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Key ``docs`` and split them into rows definitely not in ``affected_keys`` and deduplicated possible matches.

    ``affected_keys`` should already be materialized. Only the possible matches are shuffled.
    """
    unaffected, candidates = split_by_bloom_filter(
        key_documents(docs), affected_keys, "version", affected_keys.count()
    )
    return unaffected, _deduplicate(candidates, _tiebreaker_expr(docs))


def column(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _deduplicate(df: DataFrame, order_by: str) -> DataFrame:
    numbered = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY id, version ORDER BY {order_by}) AS n"
    )
    return numbered.filter("n = 1").drop("n")


def _tiebreaker_expr(docs: DataFrame) -> str:
    """Build a deterministic sort key for a document's duplicate rows. Maps are skipped because they are unhashable."""
    fields = [
        f"row.{column(name)}"
        for name, dtype in docs.dtypes
        if name != "text" and "map<" not in dtype
    ]
    return f"xxhash64({', '.join(fields)})"
