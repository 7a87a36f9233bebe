"""Predictions, residuals and gradients of a fixed model, as joins and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.literals import scalar
from rankloom.functions.vectors import linear_combination, dot, vector_sum
from rankloom.model import FactorModel
from rankloom.operators.joins import join_lookups
from rankloom.operators.ratings import SIDES, other_side, profile

ON_MISSING_MODES = ("error", "drop", "null")
FEATURE_COLUMNS = ("user_features", "item_features")


def filter_covered_ratings(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """The rows whose user and item both have a vector."""
    return join_lookups(
        ratings, model.keyed("user").keys(), model.keyed("item").keys(), how="semi"
    )


def score_pairs(
    pairs: DataFrame, model: FactorModel, on_missing: str = "drop"
) -> DataFrame:
    """Add ``user_features``, ``item_features``, ``prediction`` and, given a ``rating``, the ``residual``.

    A row that lacks a vector fails the job, is dropped, or gets nulls, according to ``on_missing``.
    """
    if on_missing not in ON_MISSING_MODES:
        raise ValueError(
            f"on_missing must be one of {ON_MISSING_MODES}, got {on_missing!r}"
        )
    how = "inner" if on_missing == "drop" else "left"
    prediction = dot(*FEATURE_COLUMNS, model.rank)
    if on_missing == "error":
        failure = F.expr(
            "raise_error(format_string('no vector for user %s or item %s', user_id, item_id))"
        )
        prediction = F.coalesce(prediction, failure)
    scored = join_lookups(
        pairs, model.keyed("user"), model.keyed("item"), how=how
    ).withColumn("prediction", prediction)
    return (
        scored.withColumn("residual", F.expr("rating - prediction"))
        if "rating" in pairs.columns
        else scored
    )


def score(pairs: DataFrame, model: FactorModel, on_missing: str = "error") -> DataFrame:
    """``with_vectors`` without the vectors themselves."""
    return score_pairs(pairs, model, on_missing).drop(*FEATURE_COLUMNS)


def compute_rating_gradients(
    ratings: DataFrame, model: FactorModel, reg: float, scale: float
) -> DataFrame:
    """Per covered rating and ``dim``, the ``user_gradient`` and ``item_gradient`` of per-rating descent.

    The penalty on a side is divided by its number of distinct ids in the covered ratings.
    """
    counts = profile(filter_covered_ratings(ratings, model)).collect()[0]

    def gradient(side: str) -> str:
        penalty = f"{scalar(reg / max(counts[f'n_{side}s'], 1))} * {side}_features[dim]"
        pull = f"residual * {other_side(side)}_features[dim]"
        return f"{scalar(scale)} * ({penalty} - {pull}) AS {side}_gradient"

    dims = F.expr(f"explode(sequence(0, {model.rank - 1}))")
    by_dim = score_pairs(ratings, model).withColumn("dim", dims)
    return by_dim.selectExpr(*ratings.columns, "dim", *map(gradient, SIDES))


def compute_factor_gradients(
    ratings: DataFrame, model: FactorModel, sides: Sequence[str] = SIDES
) -> DataFrame:
    """``(side, id, n_ratings, gradient, squared_error, curvature)``, summed over each id's covered ratings.

    ``gradient`` is the direction of descent: the sum of each rating's residual times its other vector.
    ``curvature`` is the sum of those vectors' squared lengths. Sums that aren't read are pruned away.
    """
    terms = ", ".join(
        f"'{side}', {side}_id, {other_side(side)}_features" for side in sides
    )
    return (
        score_pairs(ratings, model)
        .selectExpr(f"stack({len(sides)}, {terms}) AS (side, id, partner)", "residual")
        .groupBy("side", "id")
        .agg(
            F.count("*").alias("n_ratings"),
            vector_sum("partner", model.rank, weight="residual").alias("gradient"),
            F.expr("sum(residual * residual) AS squared_error"),
            F.sum(dot("partner", "partner", model.rank)).alias("curvature"),
        )
    )


def take_bounded_step(
    ratings: DataFrame, model: FactorModel, lr: float, reg: float
) -> DataFrame:
    """``(side, id, n_ratings, features)`` of the rated ids after one simultaneous step on mean gradients.

    Where an id's partners are so long that ``lr`` would overshoot, its step is shortened. That makes the
    rule safe to run unattended.
    """
    step = f"least({scalar(lr)} / n_ratings, try_divide(0.5D, curvature))"
    moved = linear_combination(1 - lr * reg, "features", step, "gradient").alias(
        "features"
    )
    gradients = compute_factor_gradients(ratings, model).join(
        model.vectors, ["side", "id"]
    )
    return gradients.select("side", "id", "n_ratings", moved)


def apply_update(
    factors: DataFrame,
    gradients: DataFrame,
    step: float,
    decay: float,
    mean: bool = False,
) -> DataFrame:
    """``(id, features, updated)`` of one side after ``decay * x + step * gradient``.

    With ``mean`` the gradient is divided by ``n_ratings``. An id without a gradient is not even decayed.
    """
    moved = linear_combination(
        decay, "features", f"{scalar(step)} / n_ratings" if mean else step, "gradient"
    )
    return factors.join(
        gradients.select("id", "n_ratings", "gradient"), "id", "left"
    ).select(
        "id",
        F.coalesce(moved, "features").alias("features"),
        F.isnotnull("gradient").alias("updated"),
    )
