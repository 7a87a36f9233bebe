"""The main job: profile the ratings, initialize the vectors, train, and write the model and its loss history."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.concurrency import map_concurrently
from rankloom.functions.vectors import gaussian_vector
from rankloom.model import FactorModel
from rankloom.operators.factors import draw_model, extend, id_range
from rankloom.operators.ratings import RATING_COLUMNS, dense_id_reject_reason
from rankloom.sources.folders import Folder, create_scratch_folder
from rankloom.sources.quarantine import write_accepted
from rankloom.sources.text import QUARANTINE_COLUMNS, parse_lines, read_lines
from rankloom.sources.versions import VersionStore
from rankloom.training.descent import (
    AlternatingDescent,
    SimultaneousDescent,
    StratifiedDescent,
)
from rankloom.training.layout import RatingLayout
from rankloom.training.least_squares import LeastSquares
from rankloom.training.loop import TrainingMethod, train
from rankloom.training.matrix import MatrixProfile, RatingMatrix
from rankloom.training.sgd import PerRatingSGD

# Training methods by name, with their default hyperparameters.
METHODS: dict[str, TrainingMethod] = {
    "stratified_batch": StratifiedDescent(),
    "stratified_mean": StratifiedDescent(lr=0.1, reg=0.01, mean=True),
    "stratified_sgd": PerRatingSGD(),
    "shuffled_sgd": PerRatingSGD(),
    "simultaneous": SimultaneousDescent(),
    "alternating": AlternatingDescent(),
    "least_squares": LeastSquares(),
}
LOSSES = ("mse", "running_norm")


@dataclass(frozen=True)
class Settings:
    """Configuration for a factorization run.

    Attributes:
        method: a key of ``METHODS``.
        rank: number of latent factors per vector.
        epochs: number of passes over the ratings.
        blocks: blocks per side for the stratified methods. Changing the grid changes the resulting model.
        shards: number of user shards for the alternating method.
        lr: learning rate; None uses the method's default, which is 0.01 for ``stratified_batch``.
        reg: regularization strength; None uses the method's default, which is 0.1 for ``stratified_batch``.
        safe_rate: cap the learning rate so that summed gradients are stable for the most frequent user or item.
        scale: gradient multiplier for per-rating SGD.
        seed: random seed for initialization and any shuffling.
        std: standard deviation of the initial vectors.
        dense: create a vector for every id from 0 to the maximum, including unrated ids.
        evaluate: compute the loss after each epoch.
        loss: ``mse`` is the mean squared error after the epoch. ``running_norm`` (stratified batch descent only)
            is the sum of the per-item residual norms right after each cell is trained, divided by ``blocks``.
        residual_norm: also compute that sum of norms at the end of the epoch.
        checkpoint_interval: number of sub-steps between checkpoints.
    """

    method: str = "stratified_batch"
    rank: int = 10
    epochs: int = 100
    blocks: int = 3
    shards: int = 1
    lr: float | None = None
    reg: float | None = None
    safe_rate: bool = False
    scale: float = 2.0
    seed: int = 0
    std: float = 1.0
    dense: bool = False
    evaluate: bool = True
    loss: str = "mse"
    residual_norm: bool = False
    checkpoint_interval: int = 3

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"method must be one of {list(METHODS)}, got {self.method!r}"
            )
        if self.loss not in LOSSES or (
            self.loss != "mse"
            and not isinstance(METHODS[self.method], StratifiedDescent)
        ):
            raise ValueError(f"{self.method} has no loss {self.loss!r}")

    def loop_options(self) -> dict[str, int]:
        """Return the keyword arguments to pass to ``loop.train``."""
        return {
            "evaluate": self.evaluate,
            "running_loss": self.loss == "running_norm",
            "residual_norm": self.residual_norm,
            "checkpoint_interval": self.checkpoint_interval,
        }

    def method_for(self, matrix: RatingMatrix) -> TrainingMethod:
        """Return the training method, overriding its defaults with the settings it supports."""
        method = METHODS[self.method]
        overrides = {
            "lr": self.lr,
            "reg": self.reg,
            "blocks": self.blocks,
            "shards": self.shards,
            "scale": self.scale,
            "shuffle_seed": self.seed if self.method == "shuffled_sgd" else None,
        }
        method = replace(
            method,
            **{
                k: v
                for k, v in overrides.items()
                if v is not None and hasattr(method, k)
            },
        )
        if self.safe_rate and hasattr(method, "lr"):
            method = replace(method, lr=matrix.profile.safe_rate(method.lr))
        return method


@dataclass(frozen=True)
class FactorizationResult:
    """The outputs of a run, along with the matrix profile and training method it used."""

    model: FactorModel
    start: FactorModel
    history: DataFrame
    degrees: DataFrame
    profile: MatrixProfile
    method: TrainingMethod

    def report(self) -> DataFrame:
        """Return the history with the profile counts and the method's hyperparameters as constant columns."""
        counts = {
            name: F.lit(value).cast("bigint")
            for name, value in vars(self.profile).items()
        }
        settings = {
            name: F.lit(value)
            for name, value in vars(self.method).items()
            if value is not None
        }
        return self.history.withColumns(counts | settings)

    def progress(self) -> DataFrame:
        """Return ``(side, id, n_ratings, start_features, features)`` for every rated id."""
        initial_df = self.start.vectors.withColumnRenamed("features", "start_features")
        return self.degrees.join(initial_df, ["side", "id"]).join(
            self.model.vectors, ["side", "id"]
        )


def factorize(
    ratings: DataFrame | RatingLayout,
    out_dir: str,
    settings: Settings,
    warm_start: FactorModel | None = None,
    checkpoint_dir: str | None = None,
) -> FactorizationResult:
    """Train on validated ratings and write ``start``, ``model``, ``history`` and ``degrees`` under ``out_dir``.

    Vectors are initialized from ``warm_start`` where available, otherwise randomly. A failed run resumes from
    its latest checkpoint when restarted with the same ``checkpoint_dir``. Fails if the loss is not finite, or
    if there are no ratings and no warm start.
    """
    with RatingMatrix(ratings) as matrix:
        return _factorize_matrix(matrix, out_dir, settings, warm_start, checkpoint_dir)


def factorize_files(
    spark: SparkSession,
    path: str,
    out_dir: str,
    settings: Settings,
    file_format: str = "csv",
    quarantine: bool = False,
    checkpoint_dir: str | None = None,
) -> FactorizationResult:
    """Run ``factorize`` on the rating files under ``path``, ordering the ratings by file position.

    A malformed line, or one whose ids are out of range for a dense model, fails the job. With ``quarantine``,
    such lines are written to the ``quarantine`` table under ``out_dir`` instead.
    """
    lines = _read_numbered_lines(spark, path, file_format, settings.dense)
    columns = ("rating_id", *RATING_COLUMNS)
    quarantine_folder = Folder(spark, out_dir) / "quarantine" if quarantine else None
    with create_scratch_folder(spark, "parsed") as scratch:
        ratings = write_accepted(
            lines, columns, QUARANTINE_COLUMNS, scratch / "ratings", quarantine_folder
        )
        with RatingMatrix(ratings, is_table=True) as matrix:
            return _factorize_matrix(matrix, out_dir, settings, None, checkpoint_dir)


def build_layout_from_files(
    spark: SparkSession,
    path: str,
    out_dir: str,
    blocks: int,
    file_format: str = "csv",
    quarantine: bool = False,
    dense: bool = False,
) -> RatingLayout:
    """Parse rating files into a layout that ``factorize`` can reuse. Lines are handled as in ``factorize_files``."""
    return RatingLayout.write(
        _read_numbered_lines(spark, path, file_format, dense),
        out_dir,
        blocks,
        QUARANTINE_COLUMNS,
        quarantine,
    )


def initialize_model(
    matrix: RatingMatrix, settings: Settings, warm_start: FactorModel | None
) -> FactorModel:
    """Initialize a vector for every required id, from ``warm_start`` where available, otherwise randomly."""
    if matrix.profile.n_ratings == 0 and warm_start is None:
        raise ValueError("there are no ratings to train on")
    ids = id_range(matrix.degrees) if settings.dense else matrix.degrees
    if warm_start is None:
        return draw_model(ids, settings.rank, settings.seed, settings.std)
    if warm_start.rank != settings.rank:
        raise ValueError(
            f"the warm start has rank {warm_start.rank}, but rank {settings.rank} was asked for"
        )
    random_vector = gaussian_vector(
        "side", "id", settings.rank, settings.seed, settings.std
    )
    return FactorModel(
        extend(warm_start, ids, random_vector).drop("drawn"), settings.rank
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, file_format: str, dense: bool
) -> DataFrame:
    lines = parse_lines(read_lines(spark, path), file_format).withColumnRenamed(
        "position", "rating_id"
    )
    return (
        lines.withColumn(
            "reject_reason", F.coalesce("reject_reason", dense_id_reject_reason())
        )
        if dense
        else lines
    )


def _factorize_matrix(
    matrix: RatingMatrix,
    out_dir: str,
    settings: Settings,
    warm_start: FactorModel | None,
    checkpoint_dir: str | None,
) -> FactorizationResult:
    out_folder = Folder(matrix.spark, out_dir)
    method = settings.method_for(matrix)
    initial_model = initialize_model(matrix, settings, warm_start).save(
        (out_folder / "start").path
    )
    checkpoints = (
        VersionStore(Folder(matrix.spark, checkpoint_dir)) if checkpoint_dir else None
    )
    model_path = (out_folder / "model").path
    result = train(
        matrix,
        initial_model,
        method,
        settings.epochs,
        model_path,
        checkpoints=checkpoints,
        **settings.loop_options(),
    )
    tables = {"history": result.history, "degrees": matrix.degrees}
    history, degrees = map_concurrently(
        matrix.spark, lambda name: (out_folder / name).write(tables[name]), tables
    )
    return FactorizationResult(
        result.model, initial_model, history, degrees, matrix.profile, method
    )
