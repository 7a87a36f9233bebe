"""Connected components by iterative graph contraction, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import MaterializedTable, join_table, discard, store

_POINTER_JUMPS = 3


def connected_components(edges_df: DataFrame) -> MaterializedTable:
    """Return ``(node, component)`` for each node that an ``(a, b)`` edge connects to another node.

    A component is labelled with the id of one of its nodes. Every node points to its neighbour with the lowest
    hash, and nodes whose pointers lead to the same edge are merged. The hash is reseeded at each level, so even
    a long path shrinks by a constant factor, and a star collapses in one iteration. Neighbours are only ever
    aggregated, so high-degree nodes don't cause task skew.
    """
    edges = store(edges_df.toDF("a", "b").filter("a != b"), "edges")
    if not edges.n_rows:
        return MaterializedTable(
            edges.rows.toDF("node", "component"), 0, 0, edges.folder
        )
    levels: list[MaterializedTable] = []
    while edges.n_rows:
        levels.append(_compute_merges(edges, seed=len(levels)))
        relabeled_df = join_table(edges.rows, levels[-1], "a", a="node", x="component")
        relabeled_df = join_table(
            relabeled_df, levels[-1], "b", b="node", y="component"
        ).filter("x != y")
        contracted = store(
            relabeled_df.selectExpr(
                "least(x, y) AS a", "greatest(x, y) AS b"
            ).distinct(),
            "edges",
            edges,
        )
        discard(edges)
        edges = contracted
    discard(edges)

    coarse = levels.pop()
    for fine in reversed(levels):
        joined_df = join_table(
            fine.rows, coarse, "component", "left", component="node", root="component"
        )
        resolved = store(
            joined_df.selectExpr("node", "nvl(root, component) AS component"),
            "components",
            fine,
        )
        discard(fine, coarse)
        coarse = resolved
    return coarse


def _compute_merges(edges: MaterializedTable, seed: int) -> MaterializedTable:
    symmetric_df = edges.rows.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_hash_neighbour = F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias(
        "ahead"
    )
    pointers = store(
        symmetric_df.groupBy("node").agg(min_hash_neighbour), "pointers", edges
    )
    walk_df = pointers.rows
    for _ in range(_POINTER_JUMPS):
        walk_df = join_table(
            walk_df.selectExpr("node", "ahead AS here"),
            pointers,
            "here",
            here="node",
            ahead="ahead",
        )
    merges = store(
        walk_df.selectExpr("node", "least(here, ahead) AS component"),
        "components",
        pointers,
    )
    discard(pointers)
    return merges
