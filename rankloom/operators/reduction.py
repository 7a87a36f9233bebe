"""Reduce the rank of a trained model by truncated SVD, without retraining."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.literals import scalar
from rankloom.functions.vectors import vector_sum
from rankloom.model import FactorModel
from rankloom.operators.ratings import SIDES
from rankloom.operators.scoring import score_pairs
from rankloom.sources.folders import freeze
from rankloom.sources.tables import create_small_dataframe

# Eigenvalues and singular values below this fraction of the largest are treated as floating-point noise.
_EIGENVALUE_RTOL = 1e-14


def rotate_to_principal_axes(model: FactorModel) -> tuple[FactorModel, np.ndarray]:
    """Return a model with the same predictions whose first ``k`` dimensions give the best rank-``k`` approximation.

    Also returns the singular values of the full prediction matrix. That matrix is never materialized: its SVD
    is derived from the user and item Gram matrices, each of size ``rank`` by ``rank``.
    """
    grams = {side: np.zeros((model.rank, model.rank)) for side in SIDES}
    by_dim = model.vectors.selectExpr(
        "side", "features", "posexplode(features) AS (dim, x)"
    ).groupBy("side", "dim")
    for side, dim, gram_row in by_dim.agg(
        vector_sum("features", model.rank, weight="x")
    ).collect():
        grams[side][dim] = gram_row
    user_sqrt, item_sqrt = (_matrix_sqrt(grams[side]) for side in SIDES)
    u, singular_values, vt = np.linalg.svd(user_sqrt @ item_sqrt)
    scales = np.divide(
        1,
        np.sqrt(singular_values),
        out=np.zeros(model.rank),
        where=singular_values > _EIGENVALUE_RTOL * singular_values[0],
    )
    user_sql, item_sql = (
        _matmul_sql(matrix * scales) for matrix in (item_sqrt @ vt.T, user_sqrt @ u)
    )
    rotated = model.vectors.selectExpr(
        "side", "id", f"if(side = 'user', {user_sql}, {item_sql}) AS features"
    )
    return FactorModel(freeze(rotated), model.rank, model.params), singular_values


def reduce_rank(
    ratings: DataFrame, model: FactorModel, tolerance: float = 1.01
) -> tuple[FactorModel, DataFrame]:
    """Truncate the model to the lowest rank whose MSE is at most ``tolerance`` times the full-rank MSE.

    Also returns a report with one row per rank.
    """
    rotated_model, singular_values = rotate_to_principal_axes(model)
    ranks = range(1, model.rank + 1)
    terms = [
        f"user_features[{dim}] * item_features[{dim}]" for dim in range(model.rank)
    ]
    mse_exprs = (
        f"avg(pow(rating - ({' + '.join(terms[:rank])}), 2))" for rank in ranks
    )
    n_ratings, *errors = (
        score_pairs(ratings, rotated_model)
        .selectExpr("count(*)", *mse_exprs)
        .collect()[0]
    )
    chosen_rank = next(
        (
            rank
            for rank in ranks
            if n_ratings and errors[rank - 1] <= tolerance * errors[-1]
        ),
        model.rank,
    )
    cumulative_energy = np.cumsum(singular_values**2).tolist()
    report = [
        (
            k,
            (
                cumulative_energy[k - 1] / cumulative_energy[-1]
                if cumulative_energy[-1]
                else 1.0
            ),
            n_ratings,
            errors[k - 1],
            k == chosen_rank,
        )
        for k in ranks
    ]
    schema = "model_rank int, kept_share double, n_ratings bigint, mse double, is_chosen boolean"
    truncated = rotated_model.vectors.withColumn(
        "features", F.slice("features", 1, chosen_rank)
    )
    return FactorModel(truncated, chosen_rank, model.params), create_small_dataframe(
        ratings.sparkSession, report, schema
    )


def _matrix_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (
        eigenvectors
        * np.sqrt(
            np.where(eigenvalues > _EIGENVALUE_RTOL * eigenvalues[-1], eigenvalues, 0)
        )
        @ eigenvectors.T
    )


def _matmul_sql(matrix: np.ndarray) -> str:
    """Build the SQL expression for ``features @ matrix``."""
    dot_products = (
        " + ".join(f"{scalar(x)} * features[{dim}]" for dim, x in enumerate(column))
        for column in matrix.T
    )
    return f"array({', '.join(dot_products)})"
