"""Test that each training method matches a reference implementation, regardless of tile partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankloom.plans import factors, training
from rankloom.plans.inputs_sql import INPUT_CTES
from rankloom.training import tiles
from rankloom.training.descent import (
    AlternatingDescent,
    SimultaneousDescent,
    StratifiedDescent,
)
from rankloom.training.loop import train
from rankloom.training.matrix import RatingMatrix
from rankloom.training.placement import (
    SlicedCellPlacement,
    SplitBlockPlacement,
    WholeBlockPlacement,
    plan_sequential_placement,
    plan_sum_placement,
)
from tests import brute
from tests.samples import (
    HOT_USER,
    make_factor_model,
    make_ratings_df,
    make_skewed_problem,
)

EXAMPLE_RATINGS = [
    (0, 0, 5),
    (0, 1, 3),
    (1, 0, 4),
    (1, 2, 1),
    (2, 0, 3),
    (2, 1, 1),
    (2, 2, 5),
]
EXAMPLE_VECTORS = {
    **{("user", key): x for key, x in enumerate([[1, 0], [0, 1], [1, 1], [2, 2]])},
    **{("item", key): x for key, x in enumerate([[1, 2], [2, 0], [0.5, 1], [1, -1]])},
}


def fit_and_collect(
    spark, output_dir, ratings, initial_model, method, epochs=1, **options
):
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        fit = train(
            matrix,
            make_factor_model(spark, initial_model),
            method,
            epochs,
            str(output_dir / "model"),
            **options,
        )
    return brute.collect_model(fit.model.vectors), fit.history.collect()


@pytest.mark.parametrize(
    ("method", "user", "item", "loss"),
    [
        (SimultaneousDescent(), [1.299, 0.4], [1.132333, 2.064667], 2.838762),
        (AlternatingDescent(), [1.299, 0.4], [1.122289, 2.088454], 2.838962),
        (
            AlternatingDescent(shards=2),
            [1.498530, 0.669772],
            [1.193292, 2.193706],
            1.883690,
        ),
        (
            StratifiedDescent(blocks=2),
            [1.109604, 0.159680],
            [1.071533, 2.038615],
            3.967336,
        ),
    ],
)
def test_single_epoch_matches_hand_computed_values(
    spark, tmp_path, method, user, item, loss
):
    ratings = [(rating_id, *row) for rating_id, row in enumerate(EXAMPLE_RATINGS)]
    model, (epoch,) = fit_and_collect(spark, tmp_path, ratings, EXAMPLE_VECTORS, method)
    assert [*model["user", 0], *model["item", 0], epoch.loss] == pytest.approx(
        [*user, *item, loss], abs=1e-6
    )
    assert [*model["user", 3], *model["item", 3]] == [2, 2, 1, -1]


def test_tree_aggregation_of_partial_sums_matches_reference(
    spark, tmp_path, set_limits, monkeypatch
):
    set_limits(task_rows=100)
    monkeypatch.setattr(tiles, "_GATHERED_VALUES", 1)
    ratings, initial_model = make_skewed_problem(600, 200, 30)
    model, _ = fit_and_collect(
        spark, tmp_path, ratings, initial_model, SimultaneousDescent(), evaluate=False
    )
    brute.assert_same_model(
        model, brute.run_simultaneous_epoch(ratings, initial_model, 0.1, 0.01)
    )


def test_batching_multiple_strata_per_tile_matches_reference(spark, tmp_path):
    ratings, initial_model = make_skewed_problem(9000, 300, 200)
    method = StratifiedDescent(lr=0.05, reg=0.1, blocks=50, mean=True)
    model, (epoch,) = fit_and_collect(
        spark,
        tmp_path,
        ratings,
        initial_model,
        method,
        checkpoint_interval=14,
        residual_norm=True,
    )
    brute.assert_same_model(
        model, brute.run_stratified_epoch(ratings, initial_model, 0.05, 0.1, 50)
    )
    assert epoch.loss == pytest.approx(brute.mse(ratings, model))


def test_placement_bounds_tile_size(spark, set_limits):
    ratings_df = make_ratings_df(spark, make_skewed_problem(9000, 3000, 200)[0])
    with RatingMatrix(ratings_df) as matrix:
        whole_block = plan_sum_placement(matrix, 50, 3)
        assert isinstance(whole_block, WholeBlockPlacement) and whole_block.reach == 3
    set_limits(task_rows=500)
    with RatingMatrix(ratings_df) as matrix:
        split_block = plan_sum_placement(matrix, 3, 3)
        sliced_cell = plan_sequential_placement(matrix, 3, 3, F.col("rating_id"))
        assert isinstance(split_block, SplitBlockPlacement) and split_block.heavy == [
            HOT_USER
        ]
        assert isinstance(sliced_cell, SlicedCellPlacement)
        for placement, max_rows in ((split_block, 650), (sliced_cell, 500)):
            sizes = [
                row["count"]
                for row in placement.place(matrix.ratings)
                .groupBy("tile", "slice")
                .count()
                .collect()
            ]
            assert sum(sizes) == 9000 and max(sizes) <= max_rows


def test_sgd_job_processes_ratings_in_log_order(spark, small_dir):
    ratings, initial_model = brute.load_ratings_and_model(small_dir)
    model = brute.collect_model(training.fit_stratified_sgd(spark, small_dir))
    brute.assert_same_model(
        model, brute.run_sgd_epoch(ratings, initial_model, 0.02, 0.1, 16)
    )


def test_shuffled_sgd_reduces_loss_deterministically_and_differs_from_log_order(
    spark, small_dir
):
    ratings, initial_model = brute.load_ratings_and_model(small_dir)
    result_df = training.fit_shuffled_sgd(spark, small_dir)
    model = brute.collect_model(result_df)
    rating_counts = brute.degrees(ratings)
    assert {(row.side, row.id): row.n_updates for row in result_df.collect()} == {
        key: 2 * rating_counts[key] for key in initial_model
    }
    assert all(
        (model[key] == initial_model[key]).all()
        for key in initial_model.keys() - rating_counts.keys()
    )
    assert 0.25 < brute.mse(ratings, model) / brute.mse(ratings, initial_model) < 0.6
    log_order_model = brute.run_sgd_epoch(
        ratings, brute.run_sgd_epoch(ratings, initial_model, 0.02, 0.1, 8), 0.02, 0.1, 8
    )
    assert brute.mse(ratings, model) != pytest.approx(
        brute.mse(ratings, log_order_model)
    )
    brute.assert_same_model(
        brute.collect_model(training.fit_shuffled_sgd(spark, small_dir)),
        model,
        tolerance=0,
    )


def test_least_squares_job_matches_reference_als(spark, small_dir):
    ratings, initial_model = brute.load_ratings_and_model(small_dir)
    expected = brute.least_squares(
        ratings, brute.least_squares(ratings, initial_model, 0.01), 0.01
    )
    brute.assert_same_model(
        brute.collect_model(training.fit_least_squares(spark, small_dir)), expected
    )


def test_fold_in_ignores_stored_user_vectors(spark, skewed_dir):
    sql = f"{INPUT_CTES} SELECT event_id, user_id, item_id, rating FROM live SEMI JOIN items USING (item_id)"
    events = brute.rows_of(sql, skewed_dir)
    result_df = factors.fold_in_users(spark, skewed_dir).selectExpr(
        "'user' AS side", "user_id AS id", "*"
    )
    expected = brute.solve_ridge_vectors(
        events, brute.load_ratings_and_model(skewed_dir)[1], "user", 0.01
    )
    brute.assert_same_model(brute.collect_model(result_df), expected)
    assert all(
        row.n_events == brute.degrees(events)["user", row.id]
        for row in result_df.filter("dim = 0").collect()
    )
