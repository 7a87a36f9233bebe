"""Tests that a task's memory overhead, excluding its tile, does not grow with the number of ratings."""

from contextlib import suppress
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rankloom.functions.arrow import to_list_array
from rankloom.training import descent, losses
from rankloom.training.tile_data import Tile
from tests.test_training_footprint import measure_peak_memory

N_RATINGS = 2_000_000
N_USERS = 20_000
N_ITEMS = 100
RANK = 4
RULES = [descent.UpdateRule.on_means(0.1, 0.01)]


class TaskCaptured(Exception):
    """Raised to abort a pass once its task function has been captured."""


def capture_task(run_pass, width=RANK):
    """Return the task function that a pass would run on each tile."""
    tasks = []

    def capture(state, steps, task, *_):
        tasks.append(task)
        raise TaskCaptured

    placement = SimpleNamespace(shared=None, heavy=(), reach=1)
    with suppress(TaskCaptured):
        run_pass(
            SimpleNamespace(
                width=width, placement=placement, run=capture, update=capture
            )
        )
    return tasks[0]


def make_full_tile(n_ratings=N_RATINGS, n_users=N_USERS, n_items=N_ITEMS, width=RANK):
    """Build a single-batch tile and return it with its ratings, their user and item indices, and its vectors."""
    rng = np.random.default_rng(0)
    sizes = {"user": n_users, "item": n_items}
    indices = {
        "user": np.arange(n_ratings) * n_users // n_ratings,
        "item": np.arange(n_ratings) % n_items,
    }
    ratings = rng.random(n_ratings)
    vectors = {side: rng.random((n, width)) / width for side, n in sizes.items()}
    common_columns = {
        "slot": [0],
        "id": [0],
        "uses": [[0]],
        "shared": [False],
        "keep": [True],
        "step": [None],
    }
    chunks = [
        common_columns
        | {
            "side": [side],
            "members": to_list_array(np.arange(len(factors))),
            "features": to_list_array(factors.ravel()),
        }
        for side, factors in vectors.items()
    ]
    arrays = {"ratings": ratings, "folds": np.zeros(n_ratings, np.int32)}
    for side, n in sizes.items():
        arrays |= {
            f"{side}_ids": np.arange(n),
            f"{side}_rows": indices[side].astype(np.int32),
        }
    chunks.append(
        chunks[-1]
        | {"step": [0], "slice": [0]}
        | {name: to_list_array(values) for name, values in arrays.items()}
    )
    return Tile(list(map(pa.record_batch, chunks)), width), ratings, indices, vectors


def compute_residuals(ratings, indices, vectors):
    return ratings - np.vecdot(
        vectors["user"][indices["user"]], vectors["item"][indices["item"]]
    )


def half_step(ratings, indices, vectors, side, other_side):
    neg_gradients = (
        compute_residuals(ratings, indices, vectors)
        * vectors[other_side][indices[other_side]].T
    )
    return (
        0.999 * vectors[side]
        + 0.1
        * (
            [np.bincount(indices[side], component) for component in neg_gradients]
            / np.bincount(indices[side])
        ).T
    )


@pytest.mark.parametrize("step", [descent.alternating_steps, descent.simultaneous_step])
def test_batch_descent_does_not_allocate_per_rating_arrays(step):
    tile, ratings, indices, vectors = make_full_tile()
    task = capture_task(lambda tiles: step(tiles, RULES, None))
    _, peak_bytes = measure_peak_memory(lambda: list(task(tile)))
    expected_users = half_step(ratings, indices, vectors, "user", "item")
    item_step_vectors = (
        vectors | {"user": expected_users}
        if step is descent.alternating_steps
        else vectors
    )
    np.testing.assert_allclose(tile.sides["user"].values, expected_users)
    np.testing.assert_allclose(
        tile.sides["item"].values,
        half_step(ratings, indices, item_step_vectors, "item", "user"),
    )
    assert peak_bytes < ratings.nbytes / 2


def test_loss_does_not_allocate_per_rating_arrays():
    tile, ratings, indices, vectors = make_full_tile()
    task = capture_task(lambda tiles: losses.fold_errors(tiles, None))
    (errors,), peak_bytes = measure_peak_memory(lambda: list(task(tile)))
    assert sum(errors["n"].to_pylist()) == N_RATINGS
    assert sum(errors["error"].to_pylist()) == pytest.approx(
        np.sum(compute_residuals(ratings, indices, vectors) ** 2)
    )
    assert peak_bytes < ratings.nbytes / 2
