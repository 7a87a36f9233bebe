"""Training jobs that warm-start from the stored model or train from scratch. Models are written under ``out_dir``."""

from __future__ import annotations

import logging
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rankloom.model import elements
from rankloom.operators.ratings import (
    degrees,
    derive_purchase_ratings,
    filter_valid_ratings,
)
from rankloom.operators.scoring import filter_covered_ratings
from rankloom.plans.inputs import BLOCKS, RANK, Inputs
from rankloom.sources.folders import resolve_output_folder
from rankloom.sources.tables import create_small_dataframe
from rankloom.sources.versions import VersionStore
from rankloom.stores import ModelStore
from rankloom.training import holdout, tuning
from rankloom.training.backtest import backtest
from rankloom.training.descent import (
    AlternatingDescent,
    SimultaneousDescent,
    StratifiedDescent,
)
from rankloom.training.estimator import Factorizer, FactorizerModel
from rankloom.training.factorize import Settings, factorize
from rankloom.training.layout import RatingLayout
from rankloom.training.least_squares import LeastSquares
from rankloom.training.loop import FitResult, TrainingMethod, StepLimitReached, train
from rankloom.training.matrix import RatingMatrix
from rankloom.training.refresh import refresh
from rankloom.training.sgd import PerRatingSGD

log = logging.getLogger(__name__)


def factorize_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main factorization job on ratings derived from purchases, and return the loss per epoch."""
    data = Inputs(spark, data_dir)
    ratings_df = derive_purchase_ratings(data.table("lineitem"), data.table("orders"))
    settings = Settings(method="simultaneous", rank=4, epochs=2)
    run = factorize(
        ratings_df,
        resolve_output_folder(spark, out_dir, "factorization").path,
        settings,
    )
    return run.report().select("epoch", "n_ratings", "n_users", "n_items", "loss")


def fit_batch_simultaneous(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train three epochs of full-batch gradient descent, updating users and items from the previous vectors."""
    return elements(
        _train_from_stored_model(
            spark, data_dir, out_dir, SimultaneousDescent(), epochs=3
        ).model.vectors
    )


def fit_batch_alternating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train three epochs of full-batch gradient descent, updating items from the updated user vectors."""
    return elements(
        _train_from_stored_model(
            spark, data_dir, out_dir, AlternatingDescent(), epochs=3
        ).model.vectors
    )


def fit_batch_sharded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train two epochs of alternating gradient descent, updating items from three user shards in sequence."""
    return elements(
        _train_from_stored_model(
            spark, data_dir, out_dir, AlternatingDescent(shards=3), epochs=2
        ).model.vectors
    )


def fit_stratified_mean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train two stratified epochs on mean gradients, so that very popular items don't limit the learning rate."""
    method = StratifiedDescent(lr=0.1, reg=0.01, blocks=BLOCKS, mean=True)
    return elements(
        _train_from_stored_model(
            spark, data_dir, out_dir, method, epochs=2
        ).model.vectors
    )


def fit_stratified_sgd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train one epoch of per-rating SGD in log order, with 16 blocks per side."""
    result = _train_from_stored_model(
        spark,
        data_dir,
        out_dir,
        PerRatingSGD(blocks=16),
        epochs=1,
        checkpoint_interval=8,
    )
    return elements(result.model.vectors)


def fit_least_squares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train two epochs of alternating least squares (ALS) as a baseline for the gradient methods."""
    return elements(
        _train_from_stored_model(
            spark, data_dir, out_dir, LeastSquares(), epochs=2
        ).model.vectors
    )


def fit_stratified_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train three stratified epochs on summed gradients (the main job's update rule) at a safe learning rate."""
    data = Inputs(spark, data_dir)
    with data.covered_matrix() as matrix:
        result = train(
            matrix,
            data.model,
            StratifiedDescent(matrix.profile.safe_rate()),
            3,
            _resolve_model_path(spark, out_dir),
        )
    return elements(result.model.vectors)


def fit_shuffled_sgd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, blocks: int = 8
) -> DataFrame:
    """Train two epochs of per-rating SGD in random order to avoid bias from the log order."""
    data, epochs = Inputs(spark, data_dir), 2
    with data.covered_matrix() as matrix:
        method = PerRatingSGD(blocks=blocks, shuffle_seed=0)
        result = train(
            matrix,
            data.model,
            method,
            epochs,
            _resolve_model_path(spark, out_dir),
            checkpoint_interval=8,
        )
    with_counts_df = result.model.vectors.join(
        degrees(filter_covered_ratings(data.ratings, data.model)),
        ["side", "id"],
        "left",
    )
    return with_counts_df.selectExpr(
        "side", "id", f"{epochs} * nvl(n_ratings, 0) AS n_updates", "features"
    )


def training_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train four stratified epochs and write the training history, including MSE, residual norm and timings."""
    data = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "fit")
    with data.covered_matrix() as matrix:
        method = StratifiedDescent(matrix.profile.safe_rate())
        result = train(
            matrix, data.model, method, 4, (out / "model").path, residual_norm=True
        )
    return (
        (out / "history")
        .write(result.history)
        .selectExpr("epoch", "loss AS mse", "residual_norm")
    )


def factorize_running_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train three stratified epochs and return each grid cell's contribution to the running loss."""
    data, cell_metrics = Inputs(spark, data_dir), []

    def record_cell_metrics(
        epoch: int, stratum: int, norms: list[tuple[int, float]]
    ) -> None:
        cell_metrics.extend(
            (epoch, stratum, block, (block + stratum) % BLOCKS, *metrics)
            for block, metrics in enumerate(norms)
        )

    with data.covered_matrix() as matrix:
        method = StratifiedDescent(matrix.profile.safe_rate(), blocks=BLOCKS)
        result = train(
            matrix,
            data.model,
            method,
            3,
            _resolve_model_path(spark, out_dir),
            running_loss=True,
            on_stratum=record_cell_metrics,
        )
    schema = "epoch int, stratum int, user_block int, item_block int, n_ratings bigint, norm_sum double"
    return create_small_dataframe(spark, cell_metrics, schema).join(
        result.history.select("epoch", "loss"), "epoch"
    )


def factorize_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train two stratified epochs, stopping after five strata and resuming from the latest checkpoint."""
    data = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "fit")
    checkpoints = VersionStore(out / "checkpoints")
    model_path = (out / "model").path
    with data.covered_matrix() as matrix:
        method = StratifiedDescent(matrix.profile.safe_rate(), blocks=4)
        with suppress(StepLimitReached):
            train(
                matrix,
                data.model,
                method,
                2,
                model_path,
                checkpoints=checkpoints,
                stop_after=5,
            )
        result = train(
            matrix, data.model, method, 2, model_path, checkpoints=checkpoints
        )
    return elements(result.model.vectors)


def factorize_resume_fine_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train one epoch on 100 blocks, stopping partway and resuming from a full checkpoint plus its deltas."""
    data = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "fit")
    options = {
        "checkpoints": VersionStore(out / "checkpoints"),
        "checkpoint_interval": 6,
        "path": (out / "model").path,
    }
    with RatingMatrix(filter_covered_ratings(data.events, data.model)) as matrix:
        method = StratifiedDescent(lr=0.1, reg=0.01, blocks=100, mean=True)
        with suppress(StepLimitReached):
            train(matrix, data.model, method, 1, stop_after=40, **options)
        return elements(train(matrix, data.model, method, 1, **options).model.vectors)


def fit_stored_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the partitioned ratings once, then train on summed and on mean gradients without reshuffling them."""
    data = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "fits")
    model_dfs = []
    layout = RatingLayout.write(
        filter_covered_ratings(data.ratings, data.model), (out / "layout").path, BLOCKS
    )
    for settings in (
        Settings(epochs=3, safe_rate=True),
        Settings("stratified_mean", epochs=2),
    ):
        run = factorize(
            layout, (out / settings.method).path, settings, warm_start=data.model
        )
        model_dfs.append(
            elements(run.model.vectors).selectExpr(
                f"'{settings.method}' AS method", "*"
            )
        )
    return reduce(DataFrame.union, model_dfs)


def fit_early_stopping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train until the validation error (on every fifth rating) improves by less than 1%, and keep the best epoch."""
    data = Inputs(spark, data_dir)
    with data.covered_matrix() as matrix:
        return tuning.train_until_stalled(
            matrix, data.model, _resolve_model_path(spark, out_dir)
        ).history


def fit_adaptive_step(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train eight epochs, raising the learning rate while the loss falls and rolling back epochs that increase it."""
    data = Inputs(spark, data_dir)
    with data.covered_matrix() as matrix:
        return tuning.train_with_adaptive_rate(
            matrix, data.model, _resolve_model_path(spark, out_dir), epochs=8
        ).history


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep five learning rates with the main job's update rule, and report which diverge and which performs best."""
    data = Inputs(spark, data_dir)
    with data.covered_matrix() as matrix:
        return tuning.sweep_learning_rates(
            matrix, data.model, rates=(1e-2, 1e-3, 1e-4, 1e-6, 1e-8)
        )


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search four combinations of learning rate and regularization with three-fold cross-validation."""
    data = Inputs(spark, data_dir)
    param_grid = [(lr, reg) for lr in (0.01, 0.1) for reg in (0.01, 0.1)]
    with data.covered_matrix() as matrix:
        return tuning.cross_validate(matrix, data.model, param_grid, epochs=2, folds=3)


def model_save_load_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the estimator for one epoch, save and reload the model, and write a prediction per request."""
    data = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "serving")
    estimator = Factorizer(
        warm_start=data.model, method="alternating", rank=RANK, epochs=1, evaluate=False
    )
    estimator.fit(filter_covered_ratings(data.ratings, data.model)).save(
        (out / "model").path
    )

    loaded_model = FactorizerModel.read().session(spark).load((out / "model").path)
    requests_df = (
        data.table("score_requests")
        .select("request_id", "user_id", "item_id")
        .distinct()
    )
    return (out / "predictions").write(loaded_model.transform(requests_df))


def model_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally train a persisted copy of the stored model on unprocessed rating events, adding new ids."""
    data = Inputs(spark, data_dir)
    store = ModelStore(
        VersionStore(resolve_output_folder(spark, out_dir, "models")), RANK
    )
    if store.versions.latest() is None:
        store.versions.publish(store.replaced_by(data.model))
    refresh(store, data.events, epochs=2)
    return elements(store.changes_since(0))


def holdout_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out every fifth rating, train from scratch, and predict the holdout set to measure generalization."""
    train_df, holdout_df = holdout.hold_out(Inputs(spark, data_dir).ratings)
    out = resolve_output_folder(spark, out_dir, "fit")
    with RatingMatrix(train_df) as matrix:
        model = holdout.train_with_offsets(matrix, RANK, (out / "model").path)
    predictions_df = holdout.predict_or_mean(holdout_df, model).select(
        "rating_id", "rating", "cold", "prediction"
    )
    written_df = (out / "predictions").write(predictions_df)
    (holdout_mse,) = written_df.selectExpr(
        "avg(pow(rating - prediction, 2))"
    ).collect()[0]
    log.info(
        "training error %s, held-out error %s", model.params["losses"][-1], holdout_mse
    )
    return written_df


def rank_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train from scratch at ranks 10, 30 and 60, and keep the model with the lowest holdout error."""
    train_df, holdout_df = holdout.hold_out(Inputs(spark, data_dir).ratings)
    return holdout.select_rank(
        train_df, holdout_df, (10, 30, 60), _resolve_model_path(spark, out_dir)
    )


def model_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model as of the start of each of the last four quarters, and report its coverage and error over time."""
    ratings_df = filter_valid_ratings(Inputs(spark, data_dir).table("ratings"))
    return backtest(
        ratings_df,
        RANK,
        resolve_output_folder(spark, out_dir, "backtest").path,
        n_quarters=4,
    )


def fit_with_biases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train vectors and biases on the ratings log, and predict rating events, including cold-start users or items."""
    data = Inputs(spark, data_dir)
    with RatingMatrix(data.ratings) as matrix:
        model = holdout.train_with_offsets(
            matrix, RANK + 2, _resolve_model_path(spark, out_dir)
        )
    events_df = data.events.select("event_id", "user_id", "item_id", "rating")
    return holdout.explain_predictions(events_df, model).drop("user_id", "item_id")


def _train_from_stored_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    method: TrainingMethod,
    **options: int,
) -> FitResult:
    data = Inputs(spark, data_dir)
    with data.covered_matrix() as matrix:
        return train(
            matrix,
            data.model,
            method,
            path=_resolve_model_path(spark, out_dir),
            **options,
        )


def _resolve_model_path(spark: SparkSession, out_dir: str | None) -> str:
    return (resolve_output_folder(spark, out_dir, "fit") / "model").path
