"""Alternating gradient descent over a few epochs for many update rules at once, without storing per-rule user vectors.

A user's vector is determined by its initial value, its ratings and the item vectors of previous epochs. A tile therefore
stores only the initial user vectors, which all rules share, and replays their updates on each pass. Items are shuffled
with their *history*: the initial vector followed by the gradient sums of every rule for each completed epoch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from rankloom.functions.arrow import to_list_array, to_ragged_array
from rankloom.model import FactorModel
from rankloom.training.descent import UpdateRule, apply_gradients, sum_side_gradients
from rankloom.training.loop import initialize_state
from rankloom.training.losses import (
    Dimensions,
    FoldErrors,
    compute_model_errors,
    compute_residuals,
)
from rankloom.training.matrix import RatingMatrix
from rankloom.training.placement import plan_wide_item_placement
from rankloom.training.state import BUNDLE_COLUMNS, STATE_SCHEMA, State
from rankloom.training.tile_data import Batch, Tile, chunk_slices
from rankloom.training.tiles import BUNDLE_VALUES, Tiles

# The number of replayed steps grows quadratically with the number of epochs.
_MAX_REPLAY_EPOCHS = 4
_SINGLE_STEP = range(1)


def should_replay(matrix: RatingMatrix, epochs: int) -> bool:
    """Return whether there are few enough epochs and the item histories are smaller than the user vectors they replace."""
    return (
        epochs <= _MAX_REPLAY_EPOCHS
        and matrix.profile.n_items * (epochs - 1) < matrix.profile.n_users
    )


def compute_replay_errors(
    matrix: RatingMatrix,
    initial_model: FactorModel,
    rules: Sequence[UpdateRule],
    epochs: int,
    fold: Column,
) -> list[FoldErrors]:
    """Train ``initial_model`` for ``epochs`` epochs with each rule and return each resulting model's errors per ``fold``."""
    context = _ReplayContext(rules, initial_model.rank)
    placement = plan_wide_item_placement(
        matrix, initial_model.rank, replace(context, epoch=epochs).item_width
    )
    tiles = Tiles(matrix, placement, initial_model.rank, fold)
    state, context = initialize_state(tiles, initial_model.vectors), replace(
        context, heavy=placement.heavy
    )
    users_df = state.travelling.filter("side = 'user'")
    items_df = None
    for epoch in range(epochs):
        if placement.heavy:
            context = replace(
                context,
                heavy_sums=(
                    *context.heavy_sums,
                    _sum_hot_user_gradients(tiles, state, context),
                ),
            )
        previous_items_df = items_df
        items_df = matrix.table(_extend_item_histories(tiles, state, context))
        matrix.drop(previous_items_df)
        state, context = replace(
            state, travelling=users_df.unionByName(items_df)
        ), replace(context, epoch=epoch + 1)
    return compute_model_errors(
        tiles,
        state,
        _SINGLE_STEP,
        lambda tile: context.models(tile, epochs),
        len(rules),
        context.item_width,
    )


@dataclass(frozen=True)
class _ReplayContext:
    """The context that a task needs to replay the first ``epoch`` epochs.

    The ratings of hot users (``heavy``) span tiles, so ``heavy_sums`` holds their fully aggregated gradient sums for
    each step so far. There is at most one such user per task.
    """

    rules: Sequence[UpdateRule]
    rank: int
    epoch: int = 0
    heavy: Sequence[int] = ()
    heavy_sums: tuple[np.ndarray, ...] = ()

    @property
    def sums_width(self) -> int:
        return len(self.rules) * (self.rank + 1)

    @property
    def item_width(self) -> int:
        return self.rank + self.epoch * self.sums_width

    def models(
        self, tile: Tile, n_steps: int
    ) -> Iterator[tuple[Batch, int, Dimensions]]:
        """For each chunk of a tile and each rule, yield the latest item vectors and the user vectors after ``n_steps``."""
        histories = [self._items(tile, rule_idx) for rule_idx in range(len(self.rules))]
        for chunk in (
            chunk
            for batch in tile.batches
            for chunk in _split_on_user_boundaries(batch, self.rank)
        ):
            initial_users = tile.vectors_of(chunk, "user")
            first_step_sums = {}
            is_hot = np.isin(chunk.ids["user"], self.heavy)
            hot_indices = np.searchsorted(self.heavy, chunk.ids["user"][is_hot])
            for rule_idx, rule in enumerate(self.rules):
                users = initial_users
                items = [
                    dims.take(chunk.held["item"], axis=1)
                    for dims in histories[rule_idx]
                ]
                for step in range(n_steps):
                    # All rules start from the same vectors, so first-step sums depend only on the holdout fold.
                    sums_cache = {} if step else first_step_sums
                    if rule.holdout not in sums_cache:
                        sums_cache[rule.holdout] = _sum_gradients(
                            chunk,
                            {"user": users.T.copy(), "item": items[step]},
                            "user",
                            rule,
                        )
                    if len(hot_indices):
                        sums_cache[rule.holdout][is_hot] = self.heavy_sums[step][
                            hot_indices, rule_idx
                        ]
                    users = _apply_rule(users, sums_cache[rule.holdout], rule)
                yield chunk, rule_idx, {"user": users.T.copy(), "item": items[-1]}

    def sums(self, tile: Tile, side: str) -> np.ndarray:
        """Return a tile's partial gradient sums for the current epoch, with one row per vector of ``side``."""
        totals = np.zeros((len(tile.sides[side].ids), len(self.rules), self.rank + 1))
        with np.errstate(over="ignore", invalid="ignore"):
            for chunk, rule_idx, dims in self.models(
                tile, self.epoch + (side == "item")
            ):
                totals[chunk.held[side], rule_idx] += _sum_gradients(
                    chunk, dims, side, self.rules[rule_idx]
                )
        return totals.reshape(-1, self.sums_width)

    def _items(self, tile: Tile, rule_idx: int) -> list[np.ndarray]:
        """Return one rule's item vectors at initialization and after each epoch, with one row per dimension."""
        history = tile.sides["item"].values
        sums = history[:, self.rank :].reshape(
            len(history), self.epoch, len(self.rules), self.rank + 1
        )
        items = [history[:, : self.rank]]
        for epoch in range(self.epoch):
            items.append(
                _apply_rule(items[-1], sums[:, epoch, rule_idx], self.rules[rule_idx])
            )
        return [vectors.T.copy() for vectors in items]


def _extend_item_histories(
    tiles: Tiles, state: State, context: _ReplayContext
) -> DataFrame:
    """Append the next epoch's gradient sums to the item histories and return them as ``STATE_SCHEMA`` rows."""

    def compute_partial_sums(tile: Tile) -> Iterator[pa.Table]:
        bundles = tile.sides["item"].to_state()
        sizes = pc.list_value_length(bundles["members"]).to_numpy()
        yield bundles.append_column(
            "partial", to_ragged_array(context.sums(tile, "item"), sizes)
        )

    item_width = context.item_width
    sums_width = context.sums_width
    partials_df = tiles.run(
        state,
        _SINGLE_STEP,
        compute_partial_sums,
        f"{STATE_SCHEMA}, partial array<double>",
        item_width,
    )
    history = f"concat(slice(features, i * {item_width} + 1, {item_width}), slice(partial, i * {sums_width} + 1, {sums_width}))"
    summed_df = tiles.add_partials(
        partials_df, BUNDLE_VALUES * sums_width // context.rank
    )
    # If ``partial`` were referenced only once, Spark would inline it and recompute the sum for every member.
    member_indices = f"sequence(0, int(size(partial) / {sums_width}) - 1)"
    return summed_df.selectExpr(
        *BUNDLE_COLUMNS,
        f"flatten(transform({member_indices}, i -> {history})) AS features",
    )


def _sum_hot_user_gradients(
    tiles: Tiles, state: State, context: _ReplayContext
) -> np.ndarray:
    """Return the current epoch's gradient sums, indexed by hot user and rule."""

    def compute_partial_sums(tile: Tile) -> Iterator[pa.Table]:
        users = tile.sides["user"]
        ids = users.ids[users.shared]
        sums = context.sums(tile, "user")[users.shared]
        yield pa.table(
            {
                "side": pa.repeat("user", len(ids)),
                "id": ids,
                "partial": to_list_array(sums),
            }
        )

    schema = "side string, id bigint, partial array<double>"
    partials_df = tiles.of_heavy.run(
        State(state.travelling),
        _SINGLE_STEP,
        compute_partial_sums,
        schema,
        context.item_width,
    )
    rows = sorted(
        tiles.add_partials(partials_df, context.sums_width)
        .select("id", "partial")
        .collect()
    )
    return np.reshape(
        [row.partial for row in rows], (len(context.heavy), len(context.rules), -1)
    )


def _split_on_user_boundaries(batch: Batch, rank: int) -> Iterator[Batch]:
    """Split a batch sorted by user into chunks, keeping each user's ratings in the same chunk."""
    users = batch.rows["user"]
    starts = np.unique(
        np.searchsorted(
            users, users[[chunk.start for chunk in chunk_slices(len(users), rank)]]
        )
    )
    return map(batch.piece, map(slice, starts, [*starts[1:], None]))


def _sum_gradients(
    batch: Batch, dims: Dimensions, side: str, rule: UpdateRule
) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return sum_side_gradients(
            batch, dims, compute_residuals(batch, dims), side, rule.learns_from(batch)
        )


def _apply_rule(vectors: np.ndarray, sums: np.ndarray, rule: UpdateRule) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return apply_gradients(vectors, sums, [rule])
