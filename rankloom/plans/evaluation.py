"""Jobs that evaluate the stored model on historical ratings and on later live ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import evaluation, sketches
from rankloom.operators.ratings import filter_valid_ratings
from rankloom.plans.inputs import BLOCKS, Inputs


def eval_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error and count the ratings that can't be scored."""
    data = Inputs(spark, data_dir)
    return evaluation.mse(data.ratings, data.model)


def eval_mse_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean squared error and its standard error from a deterministic 10% sample of the ratings."""
    data = Inputs(spark, data_dir)
    return sketches.estimate_mse(data.ratings, data.model, share=0.1)


def eval_block_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error per grid cell to identify undertrained cells."""
    data = Inputs(spark, data_dir)
    return evaluation.compute_block_mse(data.ratings, data.model, BLOCKS)


def eval_residual_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of residual norms, a loss that gives popular items less weight than squared error does."""
    data = Inputs(spark, data_dir)
    return evaluation.residual_norm(data.ratings, data.model, BLOCKS)


def eval_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized objective and its gradient norms to assess convergence."""
    data = Inputs(spark, data_dir)
    return evaluation.compute_objective(data.ratings, data.model, reg=0.1)


def eval_item_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-item errors to identify poorly fitted items and whether they are over- or underpredicted."""
    data = Inputs(spark, data_dir)
    return evaluation.compute_item_errors(data.ratings, data.model)


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the absolute error, per stratum and overall."""
    data = Inputs(spark, data_dir)
    return sketches.estimate_residual_quantiles(data.ratings, data.model, BLOCKS)


def eval_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error on live ratings, bucketed by the user's and the item's historical rating counts."""
    data = Inputs(spark, data_dir)
    return evaluation.evaluate_by_activity(data.events, data.ratings, data.model)


def eval_against_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the global-mean, user-mean and item-mean baselines on live ratings."""
    data = Inputs(spark, data_dir)
    return evaluation.compare_with_baselines(data.events, data.ratings, data.model)


def eval_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare updated user vectors with the stored ones before deployment."""
    data = Inputs(spark, data_dir)
    return evaluation.evaluate_user_updates(
        data.ratings, data.model, data.table("user_factor_updates")
    )


def eval_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top 10 recommendations against the items they later rated 4 or higher."""
    data = Inputs(spark, data_dir)
    return evaluation.compute_ranking_metrics(
        filter_valid_ratings(data.table("rating_events")),
        data.table("ratings"),
        data.model,
    )
