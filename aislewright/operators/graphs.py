"""Link graph algorithms implemented as iterative joins.

Each pass is materialized to shared storage, so losing an executor recomputes at most one pass. Joins use ``lookup`` to
handle skew, so a high-degree node does not overload one task.
"""

from pyspark.sql import DataFrame

from aislewright.frames import aggregate_by, listed, sql, union
from aislewright.operators.keyed import lookup
from aislewright.sources.scratch import materialize, materialize_with_metric

# Joins per pass. Batching a few joins amortizes the cost of materializing the pass.
_HOPS_PER_PASS = 3


def compute_min_depths(
    seeds: DataFrame, edges: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Run a breadth-first search from ``seeds`` (origin, node) along ``edges`` (src, dst).

    Return (origin, node, depth) for each node reachable from an origin within ``max_depth`` steps (unlimited if None).
    """
    frontier = seeds.selectExpr("origin", "node", "0 AS depth")
    depth = 0
    pass_results = []
    while True:
        hops = (
            _HOPS_PER_PASS
            if max_depth is None
            else min(_HOPS_PER_PASS, max_depth - depth)
        )
        levels = [frontier]
        for level in range(depth + 1, depth + hops + 1):
            out_edges = lookup(
                edges,
                frontier.selectExpr("origin", "node AS src"),
                ["src"],
                spread_by="dst",
                how="inner",
            )
            frontier = out_edges.selectExpr(
                "origin", "dst AS node", f"{level} AS depth"
            ).distinct()
            levels.append(frontier)
        min_depths = aggregate_by(union(levels), ["origin", "node"], depth="min(depth)")
        # Materialize only the nodes not visited in an earlier pass.
        new_nodes = (
            min_depths.join(union(pass_results), ["origin", "node"], "left_anti")
            if pass_results
            else min_depths
        )
        new_nodes, depth_reached = materialize_with_metric(new_nodes, "max(depth)")
        pass_results.append(new_nodes)
        depth += hops
        if depth_reached != depth or depth == max_depth:
            return union(pass_results)
        frontier = new_nodes.filter(f"depth = {depth}")


def follow_chains(start_nodes: DataFrame, successors: DataFrame) -> DataFrame:
    """Follow ``successors`` (src, dst; one row per src) from each of the distinct ``start_nodes`` (node).

    Return (origin, steps, node) for every node on each path. A path ends when it has no successor or would revisit a
    node. Pointer jumping quadruples the path and jump lengths each pass, so a million-node chain takes ten passes.
    """
    state = materialize(
        sql(
            """
            SELECT true AS is_walk, node AS origin, 0L AS steps, node, false AS settled FROM @starts
            UNION ALL
            SELECT false, src, 1L, dst, false FROM @successors
            """,
            starts=start_nodes,
            successors=successors,
        )
    )
    settled_results, stride = [], 1
    while True:
        state, max_path_length = materialize_with_metric(
            _pointer_jump(state, stride), "max(IF(is_walk, steps + 1, 0))"
        )
        stride *= _HOPS_PER_PASS + 1
        if max_path_length != stride:
            return union([*settled_results, state.filter("is_walk")]).selectExpr(
                "origin", "steps", "node"
            )
        settled_results.append(state.filter("settled"))


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping pass of ``follow_chains``.

    ``state`` holds the first ``stride`` nodes of each path, and a pointer from each node to the one ``stride`` steps
    ahead. Every row makes ``_HOPS_PER_PASS`` jumps. Paths keep the first visit to each node; pointers keep only their
    final target. A row that cannot jump at all is marked ``settled``, since longer jumps cannot advance it either.
    """
    pointers = state.filter("NOT is_walk")
    active_rows = state.filter("NOT settled").withColumnRenamed("node", "hop0")
    for hop in range(_HOPS_PER_PASS):
        next_hops = pointers.selectExpr(f"origin AS hop{hop}", f"node AS hop{hop + 1}")
        active_rows = lookup(
            active_rows,
            next_hops,
            [f"hop{hop}"],
            spread_by="origin, steps",
            costly=hop > 0,
        )
    hop_columns = listed(f"hop{hop}" for hop in range(_HOPS_PER_PASS + 1))
    return sql(
        f"""
        SELECT is_walk, origin, min(steps + hop * {stride}L) AS steps, node, bool_or(hop1 IS NULL) AS settled
        FROM @rows LATERAL VIEW posexplode(array({hop_columns})) AS hop, node
        WHERE node IS NOT NULL AND (is_walk OR hop = {_HOPS_PER_PASS})
        GROUP BY is_walk, origin, node
        """,
        rows=active_rows,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for the undirected ``edges`` (src, dst), where the label is the component's smallest node.

    Each pass hooks the larger label of every edge onto the smaller one and compresses paths by pointer jumping, so
    long chains converge in roughly a logarithmic number of passes.
    """
    edges = materialize(edges)
    labels = materialize(
        sql(
            """
            SELECT node, min(least(src, dst)) AS label
            FROM @edges LATERAL VIEW explode(array(src, dst)) AS node
            GROUP BY node
            """,
            edges=edges,
        )
    )
    while True:
        compressed = labels.selectExpr("node", "label", "label AS old_label")
        for _ in range(_HOPS_PER_PASS):
            parent_labels = labels.selectExpr("node AS passed", "label")
            compressed = compressed.selectExpr("node", "old_label", "label AS passed")
            compressed = lookup(
                compressed, parent_labels, ["passed"], spread_by="node", costly=True
            )
        edge_labels = lookup(
            edges,
            labels.selectExpr("node AS src", "label AS a"),
            ["src"],
            spread_by="dst",
        )
        edge_labels = lookup(
            edge_labels,
            labels.selectExpr("node AS dst", "label AS b"),
            ["dst"],
            spread_by="src",
            costly=True,
        )
        query = """
            SELECT node, min(label) AS label, min(label) < max(old_label) AS changed
            FROM (
                SELECT node, label, old_label FROM @ahead
                UNION ALL
                SELECT greatest(a, b), least(a, b), NULL FROM @ends WHERE a <> b)
            GROUP BY node
            """
        labels, changed_count = materialize_with_metric(
            sql(query, ahead=compressed, ends=edge_labels), "count_if(changed)"
        )
        if not changed_count:
            return labels.drop("changed")
