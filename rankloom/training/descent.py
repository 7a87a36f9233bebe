"""Batch gradient descent: the half-step update and the training schedules built on it.

A half-step updates every rated id on one side to ``decay * x + step * sum(e * v)``, where ``e`` is a rating's
residual and ``v`` is its vector on the other side. With ``mean``, the sum is divided by the number of ratings.
An id whose ratings all lie in one tile is updated locally. For ids shared across tiles, each tile returns
partial sums, which Spark aggregates and applies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rankloom.functions.grid import block_index
from rankloom.functions.literals import scalar
from rankloom.operators.ratings import SIDES, other_side
from rankloom.training.loop import Schedule
from rankloom.training.losses import Dimensions, dimensions, compute_residuals
from rankloom.training.matrix import RatingMatrix
from rankloom.training.placement import (
    plan_joint_sum_placement,
    plan_sliced_sum_placement,
)
from rankloom.training.state import BUNDLE_COLUMNS, STATE_SCHEMA, State
from rankloom.training.tile_data import Batch, Tile, Vectors, chunk_slices
from rankloom.training.tiles import Tiles

# A single-block grid has only one stratum.
_SINGLE_STEP = range(1)


@dataclass(frozen=True)
class UpdateRule:
    """Hyperparameters of a half-step. Ratings in the ``holdout`` fold are excluded from training."""

    step: float
    decay: float
    mean: bool
    holdout: int | None = None

    @classmethod
    def on_means(cls, lr: float, reg: float, holdout: int | None = None) -> UpdateRule:
        """Create a rule that minimizes half of each id's MSE, so updates don't grow with the id's rating count."""
        return cls(lr, 1 - lr * reg, True, holdout)

    @classmethod
    def on_sums(cls, lr: float, reg: float) -> UpdateRule:
        """Create a rule that minimizes the sum of squared errors. See ``MatrixProfile.safe_rate`` for a stable rate."""
        return cls(2 * lr, 1 - 2 * lr * reg, False)

    def learns_from(self, batch: Batch) -> np.ndarray:
        """Return a boolean mask of the ratings used for training."""
        return (
            np.full(len(batch.folds), True)
            if self.holdout is None
            else batch.folds != self.holdout
        )


@dataclass(frozen=True)
class SimultaneousDescent:
    """Full-batch descent on mean gradients that updates both sides from the previous vectors."""

    lr: float = 0.1
    reg: float = 0.01

    def schedule(self, matrix: RatingMatrix, rank: int) -> Schedule:
        tiles = Tiles(matrix, plan_joint_sum_placement(matrix, rank), rank)
        rules = [UpdateRule.on_means(self.lr, self.reg)]
        return Schedule(
            tiles,
            1,
            lambda state, epoch, sub_steps: simultaneous_step(tiles, rules, state),
        )


@dataclass(frozen=True)
class AlternatingDescent:
    """Full-batch descent on mean gradients that updates items from the newly updated user vectors.

    An epoch has one sub-step per user shard. Users train on all their ratings, items only on that shard's.
    """

    lr: float = 0.1
    reg: float = 0.01
    shards: int = 1

    def schedule(self, matrix: RatingMatrix, rank: int) -> Schedule:
        tiles = build_descent_tiles(
            matrix, 1, rank, fold=block_index("user_id", self.shards)
        )

        def advance(state: State, epoch: int, shards: range) -> State:
            for shard in shards:
                state = alternating_steps(
                    tiles,
                    [UpdateRule.on_means(self.lr, self.reg)],
                    state,
                    item_fold=shard,
                )
            return state

        return Schedule(tiles, self.shards, advance)


@dataclass(frozen=True)
class StratifiedDescent:
    """Alternating descent, one stratum at a time. Uses summed gradients unless ``mean`` is set."""

    lr: float = 0.01
    reg: float = 0.1
    blocks: int = 3
    mean: bool = False

    def schedule(self, matrix: RatingMatrix, rank: int) -> Schedule:
        tiles = build_descent_tiles(matrix, self.blocks, rank)
        rules = [
            (UpdateRule.on_means if self.mean else UpdateRule.on_sums)(
                self.lr, self.reg
            )
        ]
        return Schedule(
            tiles,
            self.blocks,
            lambda state, epoch, strata: alternating_steps(tiles, rules, state, strata),
        )


def build_descent_tiles(
    matrix: RatingMatrix, blocks: int, width: int, fold: Column | None = None
) -> Tiles:
    return Tiles(matrix, plan_sliced_sum_placement(matrix, blocks, width), width, fold)


def alternating_steps(
    tiles: Tiles,
    rules: Sequence[UpdateRule],
    state: State,
    strata: range = _SINGLE_STEP,
    item_fold: int | None = None,
) -> State:
    """Update users, then items, in each stratum. If ``item_fold`` is given, items train only on that fold.

    ``state`` holds the concatenated vectors of one model per rule. All models share one pass over the ratings.
    """
    placement = tiles.placement
    for offset in range(0, len(strata), placement.reach):
        steps = strata[offset : offset + placement.reach]
        if placement.heavy:
            # A heavy (skewed) user's gradient spans tiles and must be fully aggregated before items are updated.
            # Other users don't need this extra pass.
            heavy_state = _run_descent_pass(
                tiles.of_heavy, rules, State(state.travelling), steps, [["user"]], None
            )
            state = replace(state, travelling=heavy_state.travelling)
        state = _run_descent_pass(
            tiles, rules, state, steps, [["user"], ["item"]], item_fold
        )
    return state


def simultaneous_step(tiles: Tiles, rules: Sequence[UpdateRule], state: State) -> State:
    """Update users and items simultaneously from the previous vectors."""
    return _run_descent_pass(tiles, rules, state, _SINGLE_STEP, [SIDES], None)


def _run_descent_pass(
    tiles: Tiles,
    rules: Sequence[UpdateRule],
    state: State,
    steps: range,
    phases: Sequence[Sequence[str]],
    item_fold: int | None,
) -> State:
    """Run one pass over the tiles. Sides in a phase are updated together and see the updates of earlier phases.

    Shared ids are updated only in the last phase, and only they are shuffled to aggregate partial sums.
    That phase is applied after a step's last slice. Earlier phases may update only users, because each user's
    ratings lie in a single slice.
    """
    has_shared_ids = tiles.placement.shared is not None
    width = tiles.width
    partial_widths = {
        side: (width + len(rules)) * (side in phases[-1]) for side in SIDES
    }

    def run_step(
        tile: Tile, slices: Iterable[Batch], totals: dict[str, np.ndarray]
    ) -> None:
        rated_masks = {side: np.zeros(len(totals[side]), bool) for side in phases[-1]}
        for batch, sides in ((batch, sides) for batch in slices for sides in phases):
            for chunk in batch.pieces(width):
                for side, sums in _compute_gradient_sums(
                    tile, chunk, sides, rules, item_fold
                ).items():
                    totals[side][chunk.held[side]] += sums
            for side in sides:
                if side in rated_masks:
                    rated_masks[side][batch.held[side]] = True
                else:
                    _update_unshared_vectors(
                        tile.sides[side], batch.held[side], totals[side], rules
                    )
        for side, mask in rated_masks.items():
            _update_unshared_vectors(
                tile.sides[side], np.flatnonzero(mask), totals[side], rules
            )

    def update_tile(tile: Tile) -> Iterator[pa.Table]:
        totals = {
            side: np.zeros((len(vectors.ids), width + len(rules)))
            for side, vectors in tile.sides.items()
        }
        with np.errstate(over="ignore", invalid="ignore"):
            for _, slices in groupby(tile.batches, attrgetter("step")):
                run_step(tile, slices, totals)
        partials = {side: totals[side][:, : partial_widths[side]] for side in SIDES}
        return tile.to_state(partials if has_shared_ids else None)

    if not has_shared_ids:
        return tiles.update(state, steps, update_tile)
    partial_state = tiles.update(
        state, steps, update_tile, f"{STATE_SCHEMA}, partial array<double>"
    )
    updated_df = tiles.add_partials(partial_state.travelling).selectExpr(
        *BUNDLE_COLUMNS, _apply_gradients_sql(rules, tiles.width // len(rules))
    )
    return replace(
        partial_state.map(lambda df: df.drop("partial")), travelling=updated_df
    )


def _compute_gradient_sums(
    tile: Tile,
    batch: Batch,
    sides: Sequence[str],
    rules: Sequence[UpdateRule],
    item_fold: int | None,
) -> dict[str, np.ndarray]:
    """Return an array per side, with a row per id in the batch holding each model's gradient sum and rating count."""
    columns = {side: [] for side in sides}
    for rule, dims in zip(rules, dimensions(tile, batch, len(rules)), strict=True):
        residuals = compute_residuals(batch, dims)
        for side in sides:
            train_mask = rule.learns_from(batch)
            if side == "item" and item_fold is not None:
                train_mask &= batch.folds == item_fold
            columns[side].append(
                sum_side_gradients(batch, dims, residuals, side, train_mask)
            )
    return {side: np.hstack(columns[side]) for side in sides}


def sum_side_gradients(
    batch: Batch, dims: Dimensions, residuals: np.ndarray, side: str, mask: np.ndarray
) -> np.ndarray:
    """Return one model's ``sum(e * v)`` and rating count for each id on ``side``, over the ratings in ``mask``."""
    rows = batch.rows[side]
    other_rows = batch.rows[other_side(side)]
    weights = np.where(mask, residuals, 0)
    sums = [
        np.bincount(rows, weights * dim[other_rows]) for dim in dims[other_side(side)]
    ]
    return np.array([*sums, np.bincount(rows, mask)]).T


def _update_unshared_vectors(
    vectors: Vectors, rows: np.ndarray, totals: np.ndarray, rules: Sequence[UpdateRule]
) -> None:
    """Update the unshared ``rows``, whose ``totals`` are complete, and reset those totals for the next step."""
    rows = rows[~vectors.shared[rows]]
    # Process in chunks, since an update allocates about four copies of the vectors.
    for chunk_rows in (
        rows[chunk] for chunk in chunk_slices(len(rows), 4 * totals.shape[1])
    ):
        vectors.values[chunk_rows], totals[chunk_rows] = (
            apply_gradients(vectors.values[chunk_rows], totals[chunk_rows], rules),
            0,
        )


def apply_gradients(
    vectors: np.ndarray, sums: np.ndarray, rules: Sequence[UpdateRule]
) -> np.ndarray:
    """Return the vectors after applying their fully aggregated gradient sums."""
    updated = []
    for rule, values, totals in zip(
        rules, np.hsplit(vectors, len(rules)), np.hsplit(sums, len(rules)), strict=True
    ):
        gradient, count = totals[:, :-1], totals[:, -1:]
        step_size = rule.step / np.maximum(count, 1) if rule.mean else rule.step
        updated.append(
            np.where(count > 0, rule.decay * values + step_size * gradient, values)
        )
    return np.hstack(updated)


def _apply_gradients_sql(rules: Sequence[UpdateRule], rank: int) -> str:
    """Build the SQL equivalent of ``apply_gradients`` over a bundle's ``features`` and aggregated ``partial``."""
    vector_index = f"int(i div {rank})"
    gradient = f"partial[i + {vector_index}]"
    count = f"partial[{vector_index} * {rank + 1} + {rank}]"
    cases = " ".join(
        f"WHEN {model_index} THEN {scalar(rule.decay)} * x + {scalar(rule.step)} / {count if rule.mean else 1} * {gradient}"
        for model_index, rule in enumerate(rules)
    )
    update_expr = f"transform(features, (x, i) -> if({count} > 0, CASE {vector_index} % {len(rules)} {cases} END, x))"
    return f"if(size(partial) = 0, features, {update_expr}) AS features"
