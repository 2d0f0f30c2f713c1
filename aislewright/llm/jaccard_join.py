"""Group near-duplicate documents using an exact Jaccard similarity join on their word n-grams.

See ``token_sets`` for how texts are split into n-grams, and ``set_join`` for the similarity join.
"""

from pyspark.sql import DataFrame

from aislewright.frames import aggregate_by
from aislewright.llm.components import find_connected_components
from aislewright.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_EXPRS,
    split_by_affected_keys,
)
from aislewright.llm.set_join import SETS_PER_CHUNK, join_similar_sets
from aislewright.llm.steps import written
from aislewright.llm.token_sets import build_ranked_sets
from aislewright.operators.keyed import lookup
from aislewright.sources.scratch import scratch_path, scratch_scope


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    sets_per_chunk: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Link and group documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Return for each row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id in its connected component),
    is_first (whether it is the first document in its group), id and version. With ``count_links``, also return n_links,
    the number of other rows it is linked to.

    Null texts and texts without words have no shingles and no links. Long texts are not truncated. Duplicate rows are
    linked like any other copies and get the same result. A null doc_id becomes the component_id only if the group has
    no non-null doc_id. Extra columns are ignored, and empty input returns no rows.
    """
    texts = docs.selectExpr("doc_id", *DOC_KEY_EXPRS, "text")
    doc_sets = written(
        build_ranked_sets(texts, DOC_KEY_COLUMNS, shingle_words, percent)
    )
    sets, links = join_similar_sets(
        doc_sets, "struct(id, version, doc_id)", percent, count_links, sets_per_chunk
    )
    components = find_connected_components(
        links.selectExpr("set_id AS node", "root")
    ).withColumnRenamed("node", "set_id")
    if count_links:
        sets = sets.join(
            aggregate_by(links, ["set_id"], n_links="sum(n_links)"), "set_id", "left"
        )
    members = written(
        sets.join(components, "set_id", "left").selectExpr(
            "* EXCEPT (root)", "nvl(root, set_id) AS root"
        )
    )
    members = lookup(
        members,
        aggregate_by(members, ["root"], leader="min(first)"),
        ["root"],
        spread_by="set_id",
    )
    return lookup(
        doc_sets.select("doc_id", *DOC_KEY_COLUMNS, "set_id", "size"),
        members,
        ["set_id"],
        spread_by="version",
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(leader.doc_id, doc_id) AS component_id",
        *(["nvl(n_links, 0) + nvl(copies - 1, 0) AS n_links"] if count_links else []),
        "nvl(leader.id = id AND leader.version = version, true) AS is_first",
        *DOC_KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, with all its columns.

    Duplicate rows are reduced to one. Documents without words each form their own group, so all of them are kept. The
    texts of unaffected documents are not shuffled.
    """
    path = scratch_path(docs.sparkSession, "near-duplicates")
    with scratch_scope(docs.sparkSession):
        key_counts = aggregate_by(
            find_near_duplicate_groups(docs, shingle_words, percent),
            [*DOC_KEY_COLUMNS, "is_first"],
            n_rows="count(*)",
        )
        affected_keys = written(key_counts.filter("n_rows > 1 OR NOT is_first"), path)
    unaffected, candidates = split_by_affected_keys(docs, affected_keys)
    representatives = candidates.join(affected_keys, DOC_KEY_COLUMNS, "left").filter(
        "is_first IS NOT FALSE"
    )
    return unaffected.select("row").union(representatives.select("row")).select("row.*")
