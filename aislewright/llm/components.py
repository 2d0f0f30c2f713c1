"""Find connected components by contracting an edge list until only star graphs remain (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame

from aislewright.frames import sql
from aislewright.llm.steps import written
from aislewright.operators.keyed import lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``edges`` (node, root) to one row per non-root node, where root is the smallest node of its component.

    Each iteration is materialized to shared storage and halves the length of long chains. A graph that is already
    close to a set of stars, as duplicate clusters are, converges in a few iterations.
    """
    edges = _orient_edges(edges)
    while not (
        parents := written(_find_inner_nodes(edges).hint("rebalance"))
    ).isEmpty():
        with_parents = lookup(edges, parents, ["node"], spread_by="root")
        with_parents = lookup(
            with_parents,
            parents.selectExpr("node AS root", "parent AS grandparent"),
            ["root"],
            spread_by="node",
        )
        # Shortcut a node's parent edge to its grandparent; reattach any other edge to the parents of both endpoints.
        contracted = with_parents.selectExpr(
            "IF(parent < root, parent, node) AS node", "nvl(grandparent, root) AS root"
        )
        edges = _orient_edges(contracted)
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("node <> root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return written(oriented.distinct())


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither a star's centre nor a leaf, each with its smallest neighbour as ``parent``."""
    return sql(
        """
        SELECT end AS node, min(root) AS parent
        FROM @edges LATERAL VIEW explode(array(node, root)) AS end
        GROUP BY end
        HAVING count(*) > 1 AND min(root) < end
        """,
        edges=edges,
    )
