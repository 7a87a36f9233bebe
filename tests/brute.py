"""Single-machine reference implementations of the update rules, used to verify the distributed versions.

A model is a dict mapping ``(side, id)`` to a vector, and a rating is ``(rating_id, user_id, item_id, rating)``.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame

from rankloom.plans.inputs_sql import INPUT_CTES
from tests.compare import run_sql

Model = dict[tuple[str, int], np.ndarray]


def rows_of(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def load_ratings_and_model(data_dir: str) -> tuple[list[tuple], Model]:
    """Load the ratings covered by a data directory's model, along with the model's valid vectors."""
    ratings = rows_of(
        f"{INPUT_CTES} SELECT rating_id, user_id, item_id, rating FROM scored ORDER BY 1",
        data_dir,
    )
    return ratings, {
        (side, key): np.array(x)
        for side, key, x in rows_of(f"{INPUT_CTES} FROM vectors", data_dir)
    }


def collect_model(df: DataFrame, column: str = "features") -> Model:
    """Collect a model from a DataFrame that has either one vector or one vector element per row."""
    if column in df.columns:
        return {
            (row["side"], row["id"]): np.array(row[column])
            for row in df.toArrow().to_pylist()
        }
    model = defaultdict(list)
    for row in df.toArrow().sort_by("dim").to_pylist():
        model[row["side"], row["id"]].append(row["value"])
    return {key: np.array(values) for key, values in model.items()}


def assert_same_model(actual: Model, expected: Model, tolerance: float = 1e-9) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), tolerance, tolerance
    )


def mse(ratings: list[tuple], model: Model) -> float:
    return np.mean(
        [(r - model["user", u] @ model["item", i]) ** 2 for _, u, i, r in ratings]
    )


def degrees(ratings: list[tuple]) -> Counter:
    return Counter(key for _, u, i, _ in ratings for key in (("user", u), ("item", i)))


def stratum(ratings: list[tuple], blocks: int, stratum_index: int) -> list[tuple]:
    return [row for row in ratings if (row[2] - row[1]) % blocks == stratum_index]


def build_regression_inputs(
    ratings: list[tuple], model: Model, side: str
) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Return the design matrix (opposite-side vectors) and targets (ratings) for each rated id on ``side``."""
    groups = defaultdict(list)
    for _, u, i, r in ratings:
        own_key, other_key = (
            (("user", u), ("item", i)) if side == "user" else (("item", i), ("user", u))
        )
        groups[own_key].append((model[other_key], r))
    return {
        key: tuple(map(np.array, zip(*rows, strict=True)))
        for key, rows in groups.items()
    }


def sum_residual_norms(ratings: list[tuple], model: Model) -> float:
    return sum(
        np.linalg.norm(y - x @ model[key])
        for key, (x, y) in build_regression_inputs(ratings, model, "item").items()
    )


def half_step(
    ratings: list[tuple],
    model: Model,
    side: str,
    lr: float,
    reg: float,
    mean: bool = True,
) -> Model:
    """Take one gradient step on ``side`` and return only the updated vectors."""
    updated = {}
    for key, (x, y) in build_regression_inputs(ratings, model, side).items():
        gradient = (y - x @ model[key]) @ x
        step = (
            lr * (gradient / len(y) - reg * model[key])
            if mean
            else 2 * lr * (gradient - reg * model[key])
        )
        updated[key] = model[key] + step
    return updated


def run_simultaneous_epoch(
    ratings: list[tuple], model: Model, lr: float, reg: float
) -> Model:
    return (
        model
        | half_step(ratings, model, "user", lr, reg)
        | half_step(ratings, model, "item", lr, reg)
    )


def run_stratified_epoch(
    ratings: list[tuple],
    model: Model,
    lr: float,
    reg: float,
    blocks: int = 1,
    mean: bool = True,
) -> Model:
    for stratum_index in range(blocks):
        for side in ("user", "item"):
            model = model | half_step(
                stratum(ratings, blocks, stratum_index), model, side, lr, reg, mean
            )
    return model


def run_sgd_epoch(
    ratings: list[tuple], model: Model, lr: float, reg: float, blocks: int
) -> Model:
    model = dict(model)
    n_users = len({row[1] for row in ratings})
    n_items = len({row[2] for row in ratings})
    for stratum_index in range(blocks):
        for _, u, i, r in sorted(stratum(ratings, blocks, stratum_index)):
            w, h = model["user", u], model["item", i]
            error = r - w @ h
            model["user", u] = w + lr * (error * h - reg * w / n_users)
            model["item", i] = h + lr * (error * w - reg * h / n_items)
    return model


def solve_ridge_vectors(
    ratings: list[tuple], model: Model, side: str, reg: float
) -> Model:
    return {
        key: np.linalg.solve(
            x.T @ x / len(y) + reg * np.eye(x.shape[1]), x.T @ y / len(y)
        )
        for key, (x, y) in build_regression_inputs(ratings, model, side).items()
    }


def least_squares(ratings: list[tuple], model: Model, reg: float) -> Model:
    model = model | solve_ridge_vectors(ratings, model, "user", reg)
    return model | solve_ridge_vectors(ratings, model, "item", reg)
