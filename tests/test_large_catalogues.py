"""Test that simultaneous descent's shuffle size scales with ids, not ratings, given similar user and item counts."""

import numpy as np
import pytest

from rankloom.training.descent import SimultaneousDescent
from rankloom.training.loop import initialize_state
from rankloom.training.losses import fold_errors
from rankloom.training.matrix import RatingMatrix
from tests import brute
from tests.samples import make_factor_model, make_ratings_df


def compute_expected_step(
    ratings: list[tuple], initial_model: brute.Model
) -> brute.Model:
    updates_by_key = {key: [] for key in initial_model}
    for _, user, item, rating in ratings:
        w = initial_model["user", user]
        h = initial_model["item", item]
        updates_by_key["user", user].append((rating - w @ h) * h)
        updates_by_key["item", item].append((rating - w @ h) * w)
    return {
        key: 0.999 * initial_model[key] + 0.1 * np.mean(updates, axis=0)
        for key, updates in updates_by_key.items()
    }


@pytest.mark.parametrize("n_ratings", [3000, 9000])
def test_vector_replication_does_not_grow_with_rating_count(
    spark, set_limits, n_ratings
):
    set_limits(task_rows=200)
    rng = np.random.default_rng(0)
    # User 0 and item 0 are hot keys, each with about a fifth of the ratings.
    ids = rng.integers(0, 300, (n_ratings, 2)) * (rng.random((n_ratings, 2)) > 0.2)
    ratings = [
        (i, user, item, 1.0 + i % 5) for i, (user, item) in enumerate(ids.tolist())
    ]
    initial_model = {key: rng.normal(size=3) for key in brute.degrees(ratings)}
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        schedule = SimultaneousDescent().schedule(matrix, 3)
        tiles = schedule.tiles
        state = initialize_state(
            schedule.tiles, make_factor_model(spark, initial_model).vectors
        )
        for steps in (range(1), None):
            assert tiles.copies(state, steps).selectExpr(
                "explode(members)"
            ).count() == 2 * len(initial_model)
        next_state = schedule.advance(state, 0, range(1))
        expected = compute_expected_step(ratings, initial_model)
        brute.assert_same_model(
            brute.collect_model(tiles.to_vectors(next_state.rows)), expected
        )
        assert fold_errors(tiles, next_state)[0].mse() == pytest.approx(
            brute.mse(ratings, expected)
        )
