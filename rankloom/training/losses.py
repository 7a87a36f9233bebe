"""Training losses, computed directly on the tiles to avoid joining or shuffling the ratings again."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.ratings import SIDES
from rankloom.training.state import State
from rankloom.training.tile_data import SPARE, Batch, Tile
from rankloom.training.tiles import Tiles

# Maps each side to one model's vectors for the ids in a batch, transposed to one row per dimension.
Dimensions = dict[str, np.ndarray]
# Yields (ratings chunk, model index, model vectors) for each chunk of a tile and each model.
ModelsFn = Callable[[Tile], Iterable[tuple[Batch, int, Dimensions]]]


@dataclass(frozen=True)
class FoldErrors:
    """One model's rating count and sum of squared errors for each non-empty fold."""

    counts: dict[int, int]
    sums: dict[int, float]

    def mse(self, folds: Iterable[int] | None = None) -> float | None:
        """Return the mean squared error over ``folds`` (all by default), or None if they have no ratings."""
        folds = sorted(
            self.counts.keys() & set(self.counts if folds is None else folds)
        )
        return (
            sum(self.sums[f] for f in folds) / sum(self.counts[f] for f in folds)
            if folds
            else None
        )


def fold_errors(tiles: Tiles, state: State, n_models: int = 1) -> list[FoldErrors]:
    """Compute per-fold errors for each of the models whose vectors are concatenated in ``state``."""
    width = tiles.width

    def iter_models(tile: Tile) -> Iterator[tuple[Batch, int, Dimensions]]:
        for chunk in (chunk for batch in tile.batches for chunk in batch.pieces(width)):
            yield from (
                (chunk, *indexed_dims)
                for indexed_dims in enumerate(dimensions(tile, chunk, n_models))
            )

    return compute_model_errors(tiles, state, None, iter_models, n_models)


def compute_model_errors(
    tiles: Tiles,
    state: State,
    steps: range | None,
    models_fn: ModelsFn,
    n_models: int,
    item_width: int | None = None,
) -> list[FoldErrors]:
    """Compute per-fold errors for the models that ``models_fn`` derives from each tile, in one ``Tiles.run`` pass."""

    def evaluate_tile(tile: Tile) -> Iterator[pa.Table]:
        rows = []
        for batch, model_index, dims in models_fn(tile):
            eval_mask = batch.folds != SPARE
            counts = np.bincount(batch.folds[eval_mask])
            sums = np.bincount(
                batch.folds[eval_mask], _compute_squared_errors(batch, dims)[eval_mask]
            )
            rows += [
                (model_index, fold, counts[fold], sums[fold])
                for fold in np.flatnonzero(counts)
            ]
        records = np.array(
            rows, dtype=[("model", "i4"), ("fold", "i4"), ("n", "i8"), ("error", "f8")]
        )
        yield pa.table({name: records[name].copy() for name in records.dtype.names})

    partials_df = tiles.run(
        state,
        steps,
        evaluate_tile,
        "model int, fold int, n bigint, error double",
        item_width,
    )
    errors = [FoldErrors({}, {}) for _ in range(n_models)]
    for model_index, fold, count, total in (
        partials_df.groupBy("model", "fold").sum("n", "error").collect()
    ):
        errors[model_index].counts[fold], errors[model_index].sums[fold] = count, total
    return errors


def compute_mse_and_residual_norm(
    tiles: Tiles, state: State
) -> tuple[float | None, float | None]:
    """Compute the mean squared error and the residual norm (see ``operators.evaluation``) in one pass.

    The residual norm uses the tiles' grid.
    """
    agg_exprs = (
        f"sum(error) / {tiles.matrix.profile.n_ratings}",
        f"sum(sqrt(error)) / {tiles.placement.blocks}",
    )
    return tuple(
        _compute_item_errors(tiles, state, None).selectExpr(*agg_exprs).collect()[0]
    )


def compute_cell_norms(
    tiles: Tiles, state: State, stratum: int
) -> list[tuple[int, float]]:
    """Return the rating count and the sum of per-item residual norms for each user block in the stratum."""
    cells = _compute_item_errors(tiles, state, range(stratum, stratum + 1)).groupBy(
        "block"
    )
    stats_by_block = {
        block: (n, norm)
        for block, n, norm in cells.agg(F.sum("n"), F.sum(F.sqrt("error"))).collect()
    }
    return [
        stats_by_block.get(block, (0, 0.0)) for block in range(tiles.placement.blocks)
    ]


def _compute_item_errors(tiles: Tiles, state: State, steps: range | None) -> DataFrame:
    """Return ``(block, id, n, error)``: the rating count and sum of squared errors per user block and item."""
    blocks = tiles.placement.blocks
    width = tiles.width

    def evaluate_tile(tile: Tile) -> Iterator[pa.Table]:
        for batch in tile.batches:
            squared_errors = np.hstack(
                [
                    _compute_squared_errors(chunk, *dimensions(tile, chunk))
                    for chunk in batch.pieces(width)
                ]
            )
            error = np.bincount(
                batch.rows["item"], np.where(batch.folds == SPARE, 0, squared_errors)
            )
            # Within a batch, all users who rated an item belong to the same block.
            block = np.empty_like(batch.ids["item"])
            block[batch.rows["item"]] = batch.ids["user"][batch.rows["user"]] % blocks
            counts = np.bincount(batch.rows["item"], batch.folds != SPARE).astype(
                np.int64
            )
            yield pa.table(
                {"block": block, "id": batch.ids["item"], "n": counts, "error": error}
            )

    partials_df = tiles.run(
        state, steps, evaluate_tile, "block bigint, id bigint, n bigint, error double"
    )
    return partials_df.groupBy("block", "id").agg(
        F.sum("n").alias("n"), F.sum("error").alias("error")
    )


def dimensions(tile: Tile, batch: Batch, n_models: int = 1) -> list[Dimensions]:
    """Return the batch's vectors for each model and side, transposed to one row per dimension.

    Processing one dimension at a time takes O(ratings) memory rather than O(ratings * rank).
    """
    users, items = (
        np.vsplit(np.ascontiguousarray(tile.vectors_of(batch, side).T), n_models)
        for side in SIDES
    )
    return [
        dict(zip(SIDES, pair, strict=True)) for pair in zip(users, items, strict=True)
    ]


def compute_residuals(batch: Batch, dims: Dimensions) -> np.ndarray:
    """Return rating minus prediction for each rating in the batch."""
    prediction = np.zeros(len(batch.ratings))
    for user_dim, item_dim in zip(dims["user"], dims["item"], strict=True):
        prediction += user_dim[batch.rows["user"]] * item_dim[batch.rows["item"]]
    return batch.ratings - prediction


def _compute_squared_errors(batch: Batch, dims: Dimensions) -> np.ndarray:
    # Overflow is expected when a model diverges; the caller handles the non-finite loss.
    with np.errstate(over="ignore", invalid="ignore"):
        return compute_residuals(batch, dims) ** 2
