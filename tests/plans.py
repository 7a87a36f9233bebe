"""Helpers for inspecting the shuffles and file scans in a DataFrame's physical plan."""

from __future__ import annotations

import json
import re
from collections import Counter
from typing import Any

from pyspark.sql import DataFrame


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle in the plan, including shuffles inside cached plans."""
    return [
        _get_column_names(shuffle) for shuffle in _find_nodes(df, "ShuffleExchangeExec")
    ]


def count_shuffled_vectors(df: DataFrame, having: str = "members") -> list[Counter]:
    """Count the occurrences of each ``(side, id)`` in every shuffle of vector bundles that has the ``having`` column."""
    counts = []
    to_string = df.sparkSession._jvm.org.apache.commons.lang3.ArrayUtils.toString
    for shuffle in _find_nodes(df, "ShuffleExchangeExec"):
        if having in _get_column_names(shuffle):
            # Fetching one string from the JVM is much faster than fetching row by row.
            # The first list after the side holds the member ids.
            bundles = re.findall(
                r"(user|item),[^(]*\(([^)]*)\)",
                to_string(shuffle.child().executeCollectPublic()),
            )
            counts.append(
                Counter(
                    (side, int(key))
                    for side, members in bundles
                    for key in members.split(",")
                )
            )
    return counts


def count_scanned_files(df: DataFrame) -> int:
    """Execute the plan and return the total number of files read by its scans."""
    df.collect()
    return sum(
        scan.metrics().apply("numFiles").value()
        for scan in _find_nodes(df, "FileSourceScanExec")
    )


def _find_nodes(df: DataFrame, target_type: str) -> list[Any]:
    stack = [df._jdf.queryExecution().executedPlan()]
    visited = set()
    matches = []
    while stack:
        node = stack.pop()
        if (node_id := node.id()) not in visited:
            visited.add(node_id)
            node_type = node.productPrefix()
            stack += _get_children(node, node_type)
            matches += [node] * (node_type == target_type)
    return matches


def _get_children(node: Any, node_type: str) -> list[Any]:
    if node_type == "InMemoryTableScanExec":
        return [node.relation().cachedPlan()]
    if node_type == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if node_type.endswith("QueryStageExec"):
        return [node.plan()]
    children = node.children()
    return [children.apply(index) for index in range(children.size())]


def _get_column_names(node: Any) -> list[str]:
    return [field["name"] for field in json.loads(node.schema().json())["fields"]]
