"""The epoch loop shared by all training methods, with checkpointing, resuming and loss history."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_valid_vector
from rankloom.model import FactorModel, exceeds_broadcast_limit
from rankloom.operators.ratings import SIDES
from rankloom.sources.folders import OwnedFolder
from rankloom.sources.tables import rebind_to_session, create_small_dataframe
from rankloom.sources.versions import VersionStore
from rankloom.training.checkpoints import CheckpointedState, load_checkpoint_vectors
from rankloom.training.losses import (
    compute_cell_norms,
    fold_errors,
    compute_mse_and_residual_norm,
)
from rankloom.training.matrix import RatingMatrix
from rankloom.training.state import State
from rankloom.training.tiles import Tiles

log = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    "epoch int, loss double, residual_norm double, seconds double, total_seconds double"
)


class DivergenceError(ArithmeticError):
    """Raised when the loss becomes NaN or infinite."""


class StepLimitReached(Exception):
    """Raised when a run reaches its sub-step limit. Call ``train`` with the same checkpoints to resume."""


@dataclass(frozen=True)
class Schedule:
    """A training method's execution plan for one matrix.

    ``advance(state, epoch, sub_steps)`` runs the given sub-steps and returns the new state. Optional callbacks:

    - ``tiles_of`` returns the tiles cached for an epoch, for methods that re-tile the ratings every epoch.
    - ``strata_of`` returns the stratum of each sub-step in an epoch, if sub-steps aren't simply the strata in order.
    - ``latest_mse`` returns the MSE after the last ``advance``, for methods that compute it during training.
    """

    tiles: Tiles
    sub_steps_per_epoch: int
    advance: Callable[[State, int, range], State]
    tiles_of: Callable[[int], Tiles] | None = None
    strata_of: Callable[[int], Sequence[int]] | None = None
    latest_mse: Callable[[], float | None] | None = None


class TrainingMethod(Protocol):
    """A dataclass of hyperparameters that builds a ``Schedule`` for a matrix."""

    def schedule(self, matrix: RatingMatrix, rank: int) -> Schedule: ...


@dataclass(frozen=True)
class FitResult:
    """A saved model and its training history, with one row per epoch."""

    model: FactorModel
    history: DataFrame


def train(
    matrix: RatingMatrix,
    start: FactorModel,
    method: TrainingMethod,
    epochs: int,
    path: str,
    *,
    evaluate: bool = True,
    evaluate_every: int = 1,
    residual_norm: bool = False,
    running_loss: bool = False,
    on_stratum: Callable[[int, int, list[tuple[int, float]]], None] | None = None,
    checkpoint_interval: int = 3,
    checkpoints: VersionStore | None = None,
    stop_after: int | None = None,
) -> FitResult:
    """Train from ``start``, which must have a vector for every id in the matrix, and save the model to ``path``.

    Ids without ratings keep their initial vectors. With ``evaluate``, the mean squared error, and optionally the
    ``residual_norm``, is computed every ``evaluate_every`` epochs. Metrics that aren't computed are null.

    For methods whose sub-steps are strata, ``running_loss`` accumulates the loss during the epoch instead: the
    norms from ``losses.compute_cell_norms`` right after each stratum, summed and divided by the number of blocks.
    ``on_stratum`` is called with the epoch, the stratum and those norms.

    The changed vectors and the current position are checkpointed every ``checkpoint_interval`` sub-steps. If
    ``checkpoints`` is given, a run that failed or reached ``stop_after`` sub-steps resumes from the latest complete
    checkpoint on restart. Resuming with different settings, ratings or initial vectors is an error. A successful
    run deletes its own checkpoints and invalidates any left by an earlier process, so they can't be reused.
    """
    if epochs < 0 or min(checkpoint_interval, evaluate_every) < 1:
        raise ValueError(
            "epochs must not be negative, and intervals must be at least 1"
        )
    params = {
        "method": type(method).__name__,
        **asdict(method),
        "epochs": epochs,
        "start": start.params,
    }
    schedule = method.schedule(matrix, start.rank)
    fingerprint = params | {
        "checksums": _compute_checksums(matrix, start) if checkpoints else None,
        "running": running_loss,
    }
    checkpoints = checkpoints or VersionStore(
        OwnedFolder(matrix.scratch, "checkpoints")
    )
    run = _RunProgress(schedule, start, fingerprint, checkpoints, checkpoint_interval)
    stop_position = (
        math.inf if stop_after is None else run.vectors.position + stop_after
    )

    for epoch in range(len(run.history), epochs):
        start_time = time.perf_counter()
        start_position = run.vectors.position
        should_evaluate = evaluate and (epoch + 1) % evaluate_every == 0
        for stratum, norms in run.finish_epoch(
            epoch, stop_position, measured=should_evaluate and running_loss
        ):
            if on_stratum:
                on_stratum(epoch, stratum, norms)
        tiles = schedule.tiles_of(epoch) if schedule.tiles_of else schedule.tiles
        loss = norm = None
        if should_evaluate and residual_norm:
            loss, norm = compute_mse_and_residual_norm(tiles, run.hold())
        elif should_evaluate and not running_loss:
            # A run resumed at the very end of an epoch hasn't called advance yet, so it has no MSE to reuse.
            has_latest_mse = (
                schedule.latest_mse and run.vectors.position > start_position
            )
            loss = (
                schedule.latest_mse()
                if has_latest_mse
                else fold_errors(tiles, run.hold())[0].mse()
            )
        run.record(
            run.running_loss if should_evaluate and running_loss else loss,
            norm,
            time.perf_counter() - start_time,
        )

    params["losses"] = [entry.loss for entry in run.history]
    model = save_model(schedule.tiles, run.vectors.current(), start, params, path)
    schedule.tiles.forget_states()
    checkpoints.discard_own()
    if (stale_checkpoint := checkpoints.latest()) and stale_checkpoint.schemas:
        checkpoints.publish({})
    return FitResult(
        model, create_small_dataframe(matrix.spark, run.history, HISTORY_SCHEMA)
    )


def initialize_state(tiles: Tiles, vectors: DataFrame) -> State:
    """Build the training state from the vectors of rated ids. Unrated ids are excluded from training."""
    return tiles.to_state(vectors.join(tiles.matrix.degrees, ["side", "id"], "semi"))


def save_model(
    tiles: Tiles, state: State, start: FactorModel, params: dict, path: str
) -> FactorModel:
    """Save the trained and unrated vectors, indexed if too large to broadcast. Fails on an invalid trained vector."""
    divergence_error = F.raise_error("training diverged: lower the learning rate")
    validated_features = F.when(
        is_valid_vector("features", start.rank), F.col("features")
    ).otherwise(divergence_error)
    trained_df = tiles.to_vectors(state.rows).withColumn("features", validated_features)
    unrated_df = start.vectors.join(tiles.matrix.degrees, ["side", "id"], "anti")
    model = FactorModel(
        rebind_to_session(tiles.matrix.session, trained_df).unionByName(unrated_df),
        start.rank,
        params,
    )
    sizes = {side: tiles.matrix.profile.n_ids(side) for side in SIDES}
    if exceeds_broadcast_limit(tiles.matrix.spark, start.rank, sizes):
        model.save_indexed(path, sizes)
    else:
        model.save(path)
    return FactorModel.open(tiles.matrix.spark, path)


def _compute_checksums(matrix: RatingMatrix, start: FactorModel) -> list[str]:
    """Return order-independent checksums of the ratings and the initial vectors."""

    def sum_row_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.select(
            F.sum(F.xxhash64(*columns).cast("decimal(38)")).alias("checksum")
        )

    ratings_checksum = matrix.derived(
        "checksum", None, lambda: sum_row_hashes(matrix.ratings, matrix.row_key)
    )
    return [
        str(df.collect()[0][0])
        for df in (
            ratings_checksum,
            sum_row_hashes(start.vectors, ("side", "id", "features")),
        )
    ]


class _EpochRecord(NamedTuple):
    epoch: int
    loss: float | None
    residual_norm: float | None
    seconds: float
    total_seconds: float


class _RunProgress:
    """Tracks a run's current ``vectors``, their sub-step position, and the history of completed epochs."""

    def __init__(
        self,
        schedule: Schedule,
        start: FactorModel,
        params: dict,
        checkpoints: VersionStore,
        interval: int,
    ):
        self._schedule = schedule
        self._interval = interval
        tiles = schedule.tiles
        shape = {
            "rank": start.rank,
            "step_rows": tiles.placement.step_rows,
            **asdict(tiles.matrix.profile),
        }
        self._identity = params | shape
        position = 0
        self.history = []
        self.running_loss = 0.0
        # A version without tables marks a completed run.
        if (checkpoint := checkpoints.latest()) is None or not checkpoint.schemas:
            state = initialize_state(tiles, start.vectors)
        elif checkpoint.notes["run"] != self._identity:
            raise ValueError(
                f"{checkpoint.folder.path} is the checkpoint of another run: {checkpoint.notes['run']}"
            )
        else:
            # Rebuild the state, since the cluster, and therefore the tiling, may have changed since the checkpoint.
            state = tiles.to_state(load_checkpoint_vectors(tiles, checkpoints))
            position = checkpoint.notes["position"]
            self.history = [_EpochRecord(*row) for row in checkpoint.notes["history"]]
            self.running_loss = checkpoint.notes["running_loss"]
            log.info(
                "resuming after sub-step %d from %s", position, checkpoint.folder.path
            )
        get_strata = schedule.strata_of or (
            lambda epoch: range(schedule.sub_steps_per_epoch)
        )
        self.vectors = CheckpointedState(
            tiles, get_strata, checkpoints, state, position
        )

    def finish_epoch(
        self, epoch: int, stop_position: float, measured: bool
    ) -> list[tuple[int, list]]:
        """Run the epoch's remaining sub-steps, one checkpoint interval at a time, or one by one if ``measured``."""
        schedule = self._schedule
        vectors = self.vectors
        epoch_start = epoch * self._schedule.sub_steps_per_epoch
        epoch_end = epoch_start + schedule.sub_steps_per_epoch
        stride = 1 if measured else self._interval
        norms = {}
        while vectors.position < epoch_end:
            if vectors.position >= stop_position:
                raise StepLimitReached(f"stopped after sub-step {vectors.position}")
            step, target = vectors.position - epoch_start, min(
                (vectors.position // stride + 1) * stride, epoch_end, stop_position
            )
            vectors.move_on(
                target,
                schedule.advance(
                    vectors.needed_until(target),
                    epoch,
                    range(step, target - epoch_start),
                ),
            )
            if measured:
                norms[step] = compute_cell_norms(schedule.tiles, vectors.hold(), step)
                self.running_loss += (
                    sum(norm for _, norm in norms[step])
                    / schedule.tiles.placement.blocks
                )
            if target % self._interval == 0:
                vectors.publish(
                    run=self._identity,
                    history=list(self.history),
                    running_loss=self.running_loss,
                )
        return list(norms.items())

    def hold(self) -> State:
        """Return all vectors, materialized so that reading them doesn't recompute sub-steps."""
        self.vectors.hold()
        return self.vectors.current()

    def record(self, loss: float | None, norm: float | None, seconds: float) -> None:
        total_seconds = seconds + sum(entry.seconds for entry in self.history)
        epoch_record = _EpochRecord(
            len(self.history), loss, norm, seconds, total_seconds
        )
        self.history.append(epoch_record)
        self.running_loss = 0.0
        log.info(
            "epoch %d: loss %s in %.2f s, %.2f s in total",
            epoch_record.epoch,
            loss,
            seconds,
            total_seconds,
        )
        if loss is not None and not math.isfinite(loss):
            raise DivergenceError(
                f"the loss is {loss} after epoch {epoch_record.epoch}: lower the learning rate"
            )
