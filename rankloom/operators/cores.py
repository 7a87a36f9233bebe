"""K-core filtering of the rating matrix: iteratively remove users and items with too few ratings."""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankloom.model import union_sides
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.ratings import (
    PAIR_COLUMNS,
    SIDES,
    count_rows_by_side,
    degrees,
    other_side,
)
from rankloom.settings import ResourceLimits
from rankloom.sources.folders import Folder, freeze, create_scratch_folder

# Most ids are removed in the first few rounds. Later removals cascade, so it pays to propagate them within a task.
_SIMPLE_PRUNING_ROUNDS = 3


def extract_k_core(ratings: DataFrame, min_items: int, min_users: int) -> DataFrame:
    """Return the largest subset of ratings in which each user has ``min_items``+ items and each item ``min_users``+ users.

    Duplicate pairs count once, and their rows are kept or dropped together. The core is unique and may be empty.

    Degrees are computed once. Each id then tracks its ``slack``, the number of neighbors it can still lose, and each
    round subtracts only the pairs of newly removed ids. Once those ids are few, the pairs are no longer shuffled.
    """
    if min(min_items, min_users) < 1:
        raise ValueError("both minimums must be at least 1")
    min_degree = f"if(side = 'user', {min_items}, {min_users})"
    with create_scratch_folder(ratings.sparkSession, "core") as scratch:
        pairs = (scratch / "pairs").write(ratings.select(PAIR_COLUMNS).distinct())
        active_ids = (scratch / "ids").write(
            degrees(pairs).selectExpr(
                "side", "id", f"n_ratings - {min_degree} AS slack"
            )
        )
        for round_idx in count():
            removed_ids, folder = (
                active_ids.filter("slack < 0").select("side", "id"),
                scratch / f"round-{round_idx}",
            )
            if removed_ids.isEmpty():
                break
            if round_idx >= _SIMPLE_PRUNING_ROUNDS:
                cascaded_ids = _find_cascading_removals(
                    pairs, active_ids.filter(f"slack < {min_degree}"), folder
                )
                removed_ids = (folder / "fallen").write(
                    removed_ids.union(cascaded_ids).distinct()
                )
            active_ids = (folder / "ids").write(
                _without(active_ids, removed_ids, pairs)
            )
        return join_lookups(
            ratings, *_build_side_lookups(freeze(active_ids.drop("slack"))), how="semi"
        )


def _without(standing: DataFrame, fallen: DataFrame, pairs: DataFrame) -> DataFrame:
    """Remove the ``fallen`` ids from ``standing`` and decrement each remaining id's slack once per removed neighbor."""
    removed_user_pairs, removed_item_pairs = (
        join_lookups(pairs, ids, how="semi") for ids in _build_side_lookups(fallen)
    )
    decrements = union_sides(
        removed_item_pairs.selectExpr("user_id AS id"),
        removed_user_pairs.selectExpr("item_id AS id"),
    )
    contributions = (
        standing.selectExpr("*", "1 AS stands"),
        fallen.selectExpr("*", "0L", "-1"),
        decrements.selectExpr("*", "-1L", "0"),
    )
    totals = (
        reduce(DataFrame.union, contributions)
        .groupBy("side", "id")
        .sum("slack", "stands")
    )
    return (
        totals.toDF("side", "id", "slack", "stands").filter("stands = 1").drop("stands")
    )


def _find_cascading_removals(
    pairs: DataFrame, low_slack_ids: DataFrame, folder: Folder
) -> DataFrame:
    """Find ids that later rounds are certain to remove, using bounded partitions of the pairs between ``low_slack_ids``."""
    user_lookup, item_lookup = _build_side_lookups(low_slack_ids)
    # Join on items first because it is more selective: few pairs have a low-slack item.
    links = (folder / "links").write(
        join_lookups(join_lookups(pairs, item_lookup), user_lookup)
    )
    n_partitions = max(
        1, math.ceil(links.count() / ResourceLimits.of(pairs.sparkSession).task_rows)
    )
    partitioned_links = links.selectExpr(
        "*", f"pmod(xxhash64(user_id), {n_partitions}) AS share"
    )
    return partitioned_links.groupBy("share").applyInArrow(
        _propagate_removals, "side string, id bigint"
    )


def _propagate_removals(links: pa.Table) -> pa.Table:
    """Return the ids removed by propagating removals along these pairs only. More pairs could only add to the result."""
    ids, endpoints, slack = {}, {}, []
    for side in SIDES:
        ids[side], first_idx, inverse_idx = np.unique(
            links[f"{side}_id"], return_index=True, return_inverse=True
        )
        endpoints[side] = len(slack) + inverse_idx
        slack += links[f"{side}_slack"].take(first_idx).to_pylist()
    nodes, neighbors = (
        np.append(endpoints[side], endpoints[other_side(side)]) for side in SIDES
    )
    neighbors = neighbors[np.argsort(nodes)]
    offsets = np.append(0, np.cumsum(np.bincount(nodes)))
    to_remove = [node for node, node_slack in enumerate(slack) if node_slack < 0]
    while to_remove:
        node = to_remove.pop()
        for neighbor in neighbors[offsets[node] : offsets[node + 1]].tolist():
            slack[neighbor] -= 1
            if slack[neighbor] == -1:
                to_remove.append(neighbor)
    sides = np.repeat(SIDES, [len(ids[side]) for side in SIDES])
    return pa.table({"side": sides, "id": np.concatenate([*ids.values()])}).filter(
        np.less(slack, 0)
    )


def _build_side_lookups(ids: DataFrame) -> list[LookupTable]:
    """Build a lookup table for each side, prefixing every column name with the side."""
    row_counts = count_rows_by_side(ids)

    def build_lookup(side: str) -> LookupTable:
        side_df = ids.filter(f"side = '{side}'").drop("side")
        return LookupTable(
            side_df.toDF(*(f"{side}_{name}" for name in side_df.columns)),
            f"{side}_id",
            count=lambda: row_counts[side],
        )

    return [build_lookup(side) for side in SIDES]
