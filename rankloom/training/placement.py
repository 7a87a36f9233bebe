"""Strategies for partitioning the rating matrix into tiles that each fit in one task.

Every rating is assigned a ``step`` (when it is processed within an epoch) and a ``tile`` (where it is processed). A
placement also provides SQL expressions over ``(side, id)`` for the tiles that need each vector. Only per-block counts
and the few hot ids with too many ratings for one tile are collected to the driver.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.grid import block_index, checked_blocks, stratum_index
from rankloom.functions.literals import int_array_sql, is_in_sql
from rankloom.operators.ratings import SIDES, other_side
from rankloom.training.matrix import RatingMatrix

# Above this vector width, tiles shrink proportionally, which bounds task memory at any rank.
_FULL_TILE_WIDTH = 32

# The vectors that a tile returns from a step are packed into one row, so they get a smaller budget.
_RETURNED_WIDTH = 8

# Resident vectors need a cache and a longer query plan per step. Up to this many values per task row
# (16 MB in total by default), it is faster to shuffle them along with the other vectors.
_UNSETTLED_WIDTH = 2

# Splitting blocks adds a shuffle to every step. Cells up to this fraction of a full tile finish faster unsplit.
_SMALL_CELL_FRACTION = 0.25

# A step reads only part of a block, so a block stays unsplit up to this multiple of the tile capacity.
_STORED_STEPS = 4

# Approximate cost of routing a vector to a tile with a join, relative to replicating it in a bundle.
_ROUTED_COST = 2

# Vector budget per band. A band grid tile holds an accumulator alongside every user and item vector.
_BAND_WIDTH = 4

# Slice size for band grid tiles, as a fraction of the tile capacity.
_SLICE_FRACTION = 0.25

# Packing ratings needs several times their size in memory, so batch descent splits a full user tile into this many slices.
_USER_SLICES = 16


class Placement(ABC):
    """Base class for strategies that assign ratings and vectors to tiles.

    Attributes:
        strata: the range of steps in each stratum.
        owner: the side whose id is the partition key that determines a rating's tile.
        roaming: the sides whose vectors move to different tiles at each step.
        routed: whether those vectors are routed by a join with the ratings instead of by ``visits``.
        resident: SQL predicate for vectors that always stay in one tile; None if there are none.
        heavy: the hot owner ids whose ratings are spread across multiple tiles.
        shared: SQL predicate for vectors whose ratings may span tiles within a step; None if there are none.
        reach: the number of consecutive steps that tiles can run before they must exchange vectors.
        step_rows: the number of ratings per cell in one step; None if a step covers the whole cell.
        n_slices: the maximum number of slices per tile and step. Does not apply when ``gathered`` is set.
        gathered: whether ``place`` already returns the ratings of each slice contiguously.
    """

    n_tiles: int
    strata: list[range]
    owner: str = "user"
    roaming: Sequence[str] = ("item",)
    routed: bool = False
    resident: str | None = None
    heavy: Sequence[int] = ()
    shared: str | None = None
    reach: int = 1
    step_rows: int | None = None
    n_slices: int = 1
    gathered: bool = False

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.strata = _lengths_to_ranges([1] * blocks)

    @property
    def is_roaming(self) -> str:
        return f"side IN ({', '.join(map(repr, self.roaming))})"

    @property
    def is_routed(self) -> str:
        return self.is_roaming if self.routed else "false"

    def describe(self) -> str:
        """Return a fingerprint that two placements share only if they partition the same ratings identically."""
        return f"{type(self).__name__} {vars(self)}"

    @abstractmethod
    def place(self, ratings: DataFrame) -> DataFrame:
        """Add the ``step``, ``tile`` and ``slice`` columns, and a ``spare`` flag that marks replicated ratings."""

    @abstractmethod
    def visits(self, steps: range) -> str:
        """Return SQL for the array of tiles that need a vector during ``steps``."""

    def party(self) -> str:
        """Return SQL for a grouping key. Vectors with the same side, block and key always go to the same tiles."""
        return "0"

    def n_parties(self, side: str) -> int:
        """Return the number of vector groups on one side when grouping by block and ``party`` key."""
        return max(self.blocks, 1 if side in self.roaming else self.n_tiles)

    def keeper(self, steps: range) -> str:
        """Return SQL for the tile that holds the authoritative copy of a vector after ``steps``."""
        return "tile"

    def _slice(self) -> str:
        """Return SQL for a rating's slice. Within a step, only a hot owner's ratings span multiple slices."""
        if self.n_slices == 1:
            return "0"
        id_col = f"{self.owner}_id"
        return f"pmod(if({is_in_sql(id_col, self.heavy)}, hash(rating_id), hash({id_col})), {self.n_slices})"

    def _meets(self, stratum: int, shift: int = 0) -> str:
        """Return SQL for the owner block that a vector is paired with in ``stratum``, minus ``shift``."""
        rotation = stratum if self.owner == "user" else -stratum
        return f"pmod(pmod(id, {self.blocks}) - if(side = '{self.owner}', 0, {rotation}) - {shift}, {self.blocks})"


class WholeBlockPlacement(Placement):
    """Assigns each tile a contiguous range of whole user blocks and rotates the item blocks through the tiles.

    A step's only cross-tile dependency is the item block that the next tile has just trained. When tiles hold
    many blocks, each replicates up to ``most_spare`` of the next tile's blocks and repeats that small amount of work,
    so several steps can run without an exchange. Users in replicated blocks are shuffled even when ``settled`` is set.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        blocks: int,
        max_blocks_per_tile: int,
        most_spare: int,
        settled: bool,
    ):
        super().__init__(blocks)
        self.n_tiles = min(
            blocks, max(matrix.limits.cores, math.ceil(blocks / max_blocks_per_tile))
        )
        self.reach = 1 + min(most_spare, blocks // self.n_tiles // 6)
        if settled:
            self.resident = f"(side = 'user' AND size({self.visits(range(1))}) = 1)"

    def place(self, ratings: DataFrame) -> DataFrame:
        blocks = self.blocks
        primary, replica = (
            self._tile(f"pmod(pmod(user_id, {blocks}) - {shift}, {blocks})")
            for shift in (0, self.reach - 1)
        )
        replicated_df = ratings.selectExpr(
            "*",
            f"posexplode(array_distinct(array({primary}, {replica}))) AS (copy, tile)",
        )
        placed_df = replicated_df.selectExpr(
            "*", f"{self._slice()} AS slice", "copy > 0 AS spare"
        )
        return placed_df.withColumn("step", stratum_index(blocks))

    def visits(self, steps: range) -> str:
        boundary_blocks = self._meets(steps[0]), self._meets(
            steps[-1], shift=self.reach - 1
        )
        return f"array_distinct(array({', '.join(map(self._tile, boundary_blocks))}))"

    def keeper(self, steps: range) -> str:
        return self._tile(self._meets(steps[-1]))

    def _tile(self, block: str) -> str:
        return f"int({block} * {self.n_tiles} div {self.blocks})"


class SplitBlockPlacement(Placement):
    """Hash-partitions each owner block into ``tiles_per_block[block]`` tiles by owner id.

    A hot owner's ratings are spread across all tiles of its block. The other side's vectors are replicated to every tile
    of the paired block if they all fit in a tile and most are likely to be used; otherwise they go only where needed.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        tiles_per_block: list[int],
        owner: str,
        capacity: int,
        settled: bool,
    ):
        super().__init__(len(tiles_per_block))
        self.owner = owner
        self.roaming = [other_side(owner)]
        self.n_tiles = sum(tiles_per_block)
        self._firsts = int_array_sql(accumulate(tiles_per_block, initial=0))
        self.heavy = _find_hot_ids(
            matrix,
            owner,
            min(capacity, matrix.limits.group_rows(matrix.profile.n_ratings)),
        )
        self.shared = f"(side != '{owner}' OR {is_in_sql('id', self.heavy)})"
        self.resident = f"(NOT {self.shared})" if settled else None
        self.routed = matrix.profile.n_ids(
            other_side(owner)
        ) > capacity or self._most_copies_unused(matrix)

    def place(self, ratings: DataFrame) -> DataFrame:
        id_col = f"{self.owner}_id"
        tile = self._tile(
            id_col,
            f"if({is_in_sql(id_col, self.heavy)}, xxhash64(rating_id), xxhash64({id_col}))",
        )
        placed_df = ratings.selectExpr(
            "*", f"{tile} AS tile", f"{self._slice()} AS slice", "false AS spare"
        )
        return placed_df.withColumn("step", stratum_index(self.blocks))

    def party(self) -> str:
        return f"if({self.shared}, -1, {self._tile('id', 'xxhash64(id)')})"

    def visits(self, steps: range) -> str:
        start, end = self._tile_range(self._meets(steps[0]))
        return f"if({self.shared}, sequence({start}, {end} - 1), array({self._tile('id', 'xxhash64(id)')}))"

    def _most_copies_unused(self, matrix: RatingMatrix) -> bool:
        """Return whether replicating vectors to every tile would cost more than routing them with a join.

        Full replication grows with tiles times ids, but an id is never needed in more tiles than it has ratings.
        """
        if self.n_tiles <= _ROUTED_COST * max(matrix.limits.cores, self.blocks):
            return False
        avg_fanout_df = matrix.degrees.filter(self.is_roaming).selectExpr(
            f"nvl(avg(least(n_ratings, {self.n_tiles})), 0)"
        )
        return (
            _ROUTED_COST * (avg_fanout_df.collect()[0][0] + self.blocks) < self.n_tiles
        )

    def _tile(self, id_col: str, hash_expr: str) -> str:
        start, end = self._tile_range(f"pmod({id_col}, {self.blocks})")
        return f"int({start} + pmod({hash_expr}, {end} - {start}))"

    def _tile_range(self, block: str) -> tuple[str, str]:
        if self.blocks == 1:
            return "0", str(self.n_tiles)
        return f"{self._firsts}[int({block})]", f"{self._firsts}[int({block}) + 1]"


class BandGridPlacement(Placement):
    """Hashes each side's ids into ``bands[side]`` bands, forming a 2D grid with one tile per (user band, item band).

    A task holds the vectors of its two bands and streams their ratings in slices. Each vector is therefore replicated
    once per band of the other side, regardless of the number of ratings.
    """

    roaming = ()
    shared = "true"

    def __init__(self, matrix: RatingMatrix, bands: dict[str, int], slice_rows: int):
        super().__init__(1)
        self.bands = bands
        self.n_tiles = math.prod(bands.values())
        max_tile_rows = matrix.profile.n_ratings / self.n_tiles + max(
            map(matrix.profile.max_degree, SIDES)
        )
        self.n_slices = math.ceil(max_tile_rows / slice_rows)
        self._spread_users = _find_hot_ids(matrix, "user", slice_rows)

    def place(self, ratings: DataFrame) -> DataFrame:
        tile = f"{self._band('user', 'user_id')} * {self.bands['item']} + {self._band('item', 'item_id')}"
        hash_expr = f"if({is_in_sql('user_id', self._spread_users)}, hash(rating_id), hash(user_id))"
        slice_expr = f"pmod({hash_expr}, {self.n_slices})"
        return ratings.selectExpr(
            "*",
            f"{tile} AS tile",
            "0 AS step",
            f"{slice_expr} AS slice",
            "false AS spare",
        )

    def party(self) -> str:
        return f"if(side = 'user', {self._band('user')}, {self._band('item')})"

    def n_parties(self, side: str) -> int:
        return self.bands[side]

    def visits(self, steps: range) -> str:
        n_columns = self.bands["item"]
        row_start = f"{self._band('user')} * {n_columns}"
        column_tiles = (
            f"sequence({self._band('item')}, {self.n_tiles - 1}, {n_columns})"
        )
        return f"if(side = 'user', sequence({row_start}, {row_start} + {n_columns - 1}), {column_tiles})"

    def _band(self, side: str, id_col: str = "id") -> str:
        return f"int(pmod(xxhash64(bigint({id_col})), {self.bands[side]}))"


class SlicedCellPlacement(Placement):
    """Maps each cell to a tile, sorted by ``order`` and processed sequentially in slices of ``slice_rows`` ratings.

    A task holds only the cell's vectors and one slice, so a stratum is a single step regardless of its size. ``step_rows``
    is set only when even the vectors do not fit; every ``step_rows`` ratings then form a separate tile and step.
    """

    roaming = SIDES
    gathered = True

    def __init__(
        self,
        matrix: RatingMatrix,
        blocks: int,
        order: Column,
        slice_rows: int,
        step_rows: int | None,
    ):
        super().__init__(blocks)
        self._order = order
        self.slice_rows = slice_rows
        self.step_rows = step_rows
        self._n_sorters = min(
            blocks**2, 2 * matrix.limits.tasks_for(matrix.profile.n_ratings)
        )
        self.routed = step_rows is not None
        if step_rows:
            cell_counts_df = (
                self._in_cells(matrix.ratings).groupBy("stratum", "block").count()
            )
            max_counts = dict(cell_counts_df.groupBy("stratum").max("count").collect())
            self.strata = _lengths_to_ranges(
                [
                    math.ceil(max_counts.get(stratum, 0) / step_rows)
                    for stratum in range(blocks)
                ]
            )
        self.n_tiles = self.strata[-1].stop * blocks

    def place(self, ratings: DataFrame) -> DataFrame:
        # Sorting a cell in one task is acceptable: one task must also train on it, which takes far longer.
        cells_df = self._in_cells(ratings).selectExpr(
            "*", f"int(stratum * {self.blocks} + block) AS cell"
        )
        row_number = F.row_number().over(
            Window.partitionBy("cell").orderBy(self._order, "rating_id")
        )
        numbered_df = cells_df.repartitionById(self._n_sorters, "cell").withColumn(
            "place", row_number
        )
        step = "stratum"
        if self.step_rows:
            step = f"int({int_array_sql(steps.start for steps in self.strata)}[stratum] + (place - 1) div {self.step_rows})"
        tile = f"{step} * {self.blocks} + block"
        slice_expr = f"int((place - 1) div {self.slice_rows})"
        return numbered_df.selectExpr(
            "*",
            f"{step} AS step",
            f"{tile} AS tile",
            f"{slice_expr} AS slice",
            "false AS spare",
        )

    def visits(self, steps: range) -> str:
        return f"array(int({steps[0] * self.blocks} + {self._meets(steps[0])}))"

    def _in_cells(self, ratings: DataFrame) -> DataFrame:
        return ratings.withColumns(
            {
                "stratum": stratum_index(self.blocks),
                "block": block_index("user_id", self.blocks),
            }
        )


def plan_sum_placement(
    matrix: RatingMatrix,
    blocks: int,
    width: int,
    owner: str = "user",
    stateful: bool = True,
) -> Placement:
    """Plan tiles for update rules that sum over ratings, which allows a block or a hot id to be split freely.

    If the owner vectors are ``stateful`` (carried between steps) and numerous enough, they stay resident in their tiles.
    """
    settled = stateful and matrix.profile.n_ids(owner) > _vector_capacity(
        matrix, width, _UNSETTLED_WIDTH
    )
    n_ratings, capacity = max(matrix.profile.n_ratings, 1), tile_capacity(matrix, width)
    max_vectors = (
        min(capacity, _vector_capacity(matrix, width, _RETURNED_WIDTH))
        if settled
        else capacity
    )
    sizes = _compute_block_sizes(matrix, checked_blocks(blocks), owner, max_vectors)
    worth_splitting = (
        blocks == 1 or n_ratings / blocks**2 > _SMALL_CELL_FRACTION * capacity
    )
    cores = matrix.limits.cores // blocks * blocks if worth_splitting else 0
    max_blocks_per_tile = _blocks_per_tile(matrix, sizes, capacity, max_vectors)
    if owner == "user" and max_blocks_per_tile and cores <= blocks:
        return WholeBlockPlacement(
            matrix, blocks, max_blocks_per_tile, most_spare=2, settled=settled
        )
    if sizes.most_ids[other_side(owner)] > max_vectors:
        capacity = max_vectors
    min_tiles = math.ceil(max(sizes.most_ids[owner], 1) / max_vectors)
    tiles_per_block = [
        max(min_tiles, math.ceil(load / capacity), round(cores * load / n_ratings))
        for load in sizes.loads
    ]
    return SplitBlockPlacement(matrix, tiles_per_block, owner, capacity, settled)


def plan_sliced_sum_placement(
    matrix: RatingMatrix, blocks: int, width: int
) -> Placement:
    """Plan tiles as in ``plan_sum_placement``, splitting each step by user into small slices processed one at a time."""
    placement = plan_sum_placement(matrix, blocks, width)
    profile = matrix.profile
    max_step_rows = (
        min(profile.n_ratings, profile.n_ratings / blocks + profile.max_item_degree)
        / placement.n_tiles
    )
    placement.n_slices = max(
        1, math.ceil(_USER_SLICES * max_step_rows / tile_capacity(matrix, width))
    )
    return placement


def plan_joint_sum_placement(matrix: RatingMatrix, width: int) -> Placement:
    """Plan tiles for update rules that sum over both sides at once, so neither side has to be the partition key.

    When partitioned by user, each tile needs most items of a large catalogue. A band grid is used if it replicates
    fewer vectors.
    """
    user_placement = plan_sliced_sum_placement(matrix, 1, width)
    profile = matrix.profile
    capacity = tile_capacity(matrix, width)
    if profile.n_ratings <= capacity:
        return user_placement
    bands = {
        side: math.ceil(
            profile.n_ids(side) / _vector_capacity(matrix, width, _BAND_WIDTH)
        )
        for side in SIDES
    }
    while math.prod(bands.values()) < matrix.limits.cores:
        bands[max(SIDES, key=lambda side: profile.n_ids(side) / bands[side])] += 1
    n_replicas = sum(profile.n_ids(side) * bands[other_side(side)] for side in SIDES)
    if n_replicas >= min(user_placement.n_tiles * profile.n_items, profile.n_ratings):
        return user_placement
    return BandGridPlacement(matrix, bands, math.ceil(_SLICE_FRACTION * capacity))


def plan_wide_item_placement(
    matrix: RatingMatrix, width: int, item_width: int
) -> Placement:
    """Plan user tiles with wider item vectors. Tiles are sized by ``item_width`` only if a task cannot hold all items."""
    items_fit = matrix.profile.n_items <= _vector_capacity(
        matrix, item_width, _RETURNED_WIDTH
    )
    return plan_sum_placement(matrix, 1, width if items_fit else item_width)


def plan_sequential_placement(
    matrix: RatingMatrix, blocks: int, width: int, order: Column
) -> Placement:
    """Plan tiles for update rules that process the ratings of a cell sequentially, sorted by ``order``."""
    capacity = tile_capacity(matrix, width)
    max_vectors = _vector_capacity(matrix, width, _FULL_TILE_WIDTH)
    sizes = _compute_block_sizes(matrix, checked_blocks(blocks), "user", capacity)
    if max_blocks_per_tile := _blocks_per_tile(matrix, sizes, capacity, capacity):
        return WholeBlockPlacement(
            matrix, blocks, max_blocks_per_tile, most_spare=0, settled=False
        )
    return SlicedCellPlacement(
        matrix,
        blocks,
        order,
        capacity,
        max_vectors if max(sizes.most_ids.values()) > max_vectors else None,
    )


def tile_capacity(matrix: RatingMatrix, width: int) -> int:
    """Return the target number of ratings that a tile processes at once, for vectors of length ``width``."""
    return min(
        matrix.limits.task_rows, _vector_capacity(matrix, width, _FULL_TILE_WIDTH)
    )


def _vector_capacity(matrix: RatingMatrix, width: int, values_per_row: int) -> int:
    """Return the maximum vectors of length ``width`` per side, given a budget of ``values_per_row`` per task row."""
    return max(1, matrix.limits.task_rows * values_per_row // width)


class _BlockSizes(NamedTuple):
    """The rating count of each owner block, and the maximum id count of any block on each side."""

    loads: list[int]
    most_ids: dict[str, int]


def _compute_block_sizes(
    matrix: RatingMatrix, blocks: int, owner: str, capacity: int
) -> _BlockSizes:
    profile = matrix.profile
    if blocks == 1 or profile.n_ratings <= capacity:
        # Skew cannot overflow a tile here, so skip the aggregation and assume a uniform distribution.
        ids_per_block = {side: profile.n_ids(side) // blocks for side in SIDES}
        return _BlockSizes([profile.n_ratings // blocks] * blocks, ids_per_block)
    block_counts_df = matrix.degrees.groupBy("side", block_index("id", blocks)).agg(
        F.sum("n_ratings"), F.count("*")
    )
    sizes = _BlockSizes([0] * blocks, dict.fromkeys(SIDES, 0))
    for side, block, n_ratings, n_ids in block_counts_df.collect():
        sizes.loads[block] += n_ratings * (side == owner)
        sizes.most_ids[side] = max(sizes.most_ids[side], n_ids)
    return sizes


def _blocks_per_tile(
    matrix: RatingMatrix, sizes: _BlockSizes, capacity: int, max_vectors: int
) -> int:
    """Return how many whole user blocks fit in a tile along with the items they reference, or 0 if none fit."""
    n_steps = (
        min(len(sizes.loads), _STORED_STEPS)
        if matrix.profile.n_items <= capacity
        else 1
    )
    cumulative_loads = list(accumulate(sorted(sizes.loads, reverse=True)))
    return min(
        bisect_right(cumulative_loads, capacity * n_steps),
        max_vectors // max(1, *sizes.most_ids.values()),
    )


def _find_hot_ids(matrix: RatingMatrix, side: str, threshold: int) -> list[int]:
    """Return the ids with more than ``threshold`` ratings (one task's share). There is at most one such id per task."""
    if matrix.profile.max_degree(side) <= threshold:
        return []
    hot_ids_df = matrix.degrees.filter(f"side = '{side}' AND n_ratings > {threshold}")
    return sorted(row.id for row in hot_ids_df.collect())


def _lengths_to_ranges(lengths: list[int]) -> list[range]:
    return [
        range(start, stop) for start, stop in pairwise(accumulate(lengths, initial=0))
    ]
