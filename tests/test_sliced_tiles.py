"""Tests that batch gradient descent packs and reads tiles in bounded slices without changing the trained model."""

import numpy as np
import pytest

from rankloom.training.descent import (
    AlternatingDescent,
    SimultaneousDescent,
    StratifiedDescent,
)
from rankloom.training.loop import initialize_state
from rankloom.training.losses import fold_errors
from rankloom.training.matrix import RatingMatrix
from rankloom.training.placement import SplitBlockPlacement, WholeBlockPlacement
from tests import brute
from tests.samples import make_factor_model, make_ratings_df, make_skewed_problem


def get_slice_sizes(tiles):
    return [
        n_ratings
        for (n_ratings,) in tiles._batches.selectExpr("size(ratings)").collect()
    ]


@pytest.mark.parametrize(
    "method",
    [SimultaneousDescent(), AlternatingDescent(), StratifiedDescent(mean=True)],
)
def test_slice_size_stays_bounded_as_tiles_grow(spark, set_limits, method):
    set_limits(task_rows=8000)
    for n_ratings in (10_000, 80_000):
        columns = (
            "id AS rating_id",
            "id div 5 AS user_id",
            "id % 31 AS item_id",
            "1D AS rating",
        )
        with RatingMatrix(spark.range(n_ratings).selectExpr(*columns)) as matrix:
            sizes = get_slice_sizes(method.schedule(matrix, 3).tiles)
        assert sum(sizes) == n_ratings and max(sizes) <= 800


@pytest.mark.parametrize(
    ("task_rows", "kind"), [(2000, WholeBlockPlacement), (300, SplitBlockPlacement)]
)
def test_item_factors_update_once_per_stratum_regardless_of_slice_count(
    spark, set_limits, task_rows, kind
):
    set_limits(task_rows=task_rows)
    ratings, initial_model = make_skewed_problem(3000, 300, 40)
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        schedule = StratifiedDescent(lr=0.05, reg=0.1, blocks=4, mean=True).schedule(
            matrix, 3
        )
        tiles = schedule.tiles
        assert (
            isinstance(tiles.placement, kind)
            and len(get_slice_sizes(tiles)) > 2 * 4 * tiles.placement.n_tiles
        )
        state = tiles.written(
            schedule.advance(
                initialize_state(
                    tiles, make_factor_model(spark, initial_model).vectors
                ),
                0,
                range(4),
            )
        )
        model, (errors,) = initial_model | brute.collect_model(
            tiles.to_vectors(state.rows)
        ), fold_errors(tiles, state)
    brute.assert_same_model(
        model, brute.run_stratified_epoch(ratings, initial_model, 0.05, 0.1, 4)
    )
    np.testing.assert_allclose(errors.mse(), brute.mse(ratings, model))
