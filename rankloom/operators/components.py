"""Connected components of the bipartite user-item rating graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.model import union_sides
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.settings import ResourceLimits
from rankloom.sources.folders import Folder, freeze, create_scratch_folder


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, component, n_users, n_items)``, labeling each component with its smallest user id."""
    pairs = ratings.select("user_id", "item_id")
    # Contract each user into one of their items. This leaves an item-only graph with far fewer nodes.
    user_to_node = _keyed(
        pairs.groupBy("user_id").agg(F.min("item_id").alias("node")), "user_id"
    )
    edges = freeze(
        join_lookups(pairs, user_to_node)
        .selectExpr("item_id AS a", "node AS b")
        .distinct()
    )
    nodes = union_sides(
        user_to_node.table.toDF("id", "node"),
        edges.selectExpr("a AS id", "a AS node").distinct(),
    )
    with create_scratch_folder(ratings.sparkSession, "components") as scratch:
        roots = _find_roots(edges.filter("a != b"), scratch)
    nodes = freeze(_replace_with_roots(nodes, roots, "node") if roots else nodes)
    component_stats = nodes.groupBy("node").agg(
        F.expr("min(id) FILTER (WHERE side = 'user') AS component"),
        F.expr("count_if(side = 'user') AS n_users"),
        F.expr("count_if(side = 'item') AS n_items"),
    )
    return join_lookups(
        nodes, LookupTable(component_stats, "node", value_bytes=24)
    ).drop("node")


def _find_roots(
    edges: DataFrame, scratch: Folder, depth: int = 0
) -> LookupTable | None:
    """Return a ``(node, root)`` lookup with one root per component of the ``(a, b)`` edges, or None if there are none.

    Each task runs union-find on a bounded hash partition of the edges. Every node is then merged into its
    lowest-hash local root, and the contracted graph is processed recursively. The hash is salted with the
    depth, so even a long path shrinks by a constant factor, and the recursion depth is logarithmic.
    """
    n_edges = edges.count()
    if n_edges == 0:
        return None
    n_partitions = math.ceil(
        n_edges / ResourceLimits.of(edges.sparkSession).group_rows(n_edges)
    )
    hash_exprs = (
        f"xxhash64({depth}, {endpoint}) AS {endpoint}_hash" for endpoint in "ab"
    )
    hashed_edges = edges.selectExpr(
        "a",
        "b",
        *hash_exprs,
        f"int(pmod(xxhash64({depth}, a, b), {n_partitions})) AS share",
    )
    grouped_edges = hashed_edges.repartitionById(n_partitions, "share").groupBy("share")
    local_roots = grouped_edges.applyInArrow(
        _find_local_roots, "node bigint, root bigint"
    )
    if n_partitions == 1:
        return _keyed(local_roots, "node")

    local_roots = freeze(local_roots)
    parents = _keyed(
        local_roots.groupBy("node").agg(
            F.expr(f"min_by(root, xxhash64({depth}, root)) AS root")
        ),
        "node",
    )
    contracted_edges = (
        _replace_with_roots(local_roots.toDF("a", "b"), parents, "a", "b")
        .filter("a != b")
        .distinct()
    )
    # Write a table to reset the join size estimate. A checkpoint would keep it, and its digit count triples per level.
    if roots := _find_roots(
        (scratch / f"edges-{depth}").write(contracted_edges), scratch, depth + 1
    ):
        return _keyed(_replace_with_roots(parents.table, roots, "root"), "node")
    return parents


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-hash node in its connected component, considering only the given edges."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = np.concatenate([edges["a_hash"].to_numpy(), edges["b_hash"].to_numpy()])
    nodes, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_idx], kind="stable")
    nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[inverse_idx].reshape(
        2, -1
    )
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.table({"node": nodes, "root": nodes[root]})


def _replace_with_roots(df: DataFrame, roots: LookupTable, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots, leaving unmatched nodes unchanged."""
    lookups = (roots.renamed(name, f"new_{name}") for name in columns)
    replacements = {name: F.coalesce(f"new_{name}", name) for name in columns}
    return (
        join_lookups(df, *lookups, how="left")
        .withColumns(replacements)
        .select(df.columns)
    )


def _keyed(df: DataFrame, key: str) -> LookupTable:
    return LookupTable(freeze(df), key)
