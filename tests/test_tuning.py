"""Tests for hyperparameter tuning and accuracy on held-out ratings."""

from datetime import UTC, date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from rankloom.model import FactorModel
from rankloom.plans import training
from rankloom.plans.inputs_sql import INPUT_CTES
from rankloom.plans.training_sql import BACKTEST_COVERAGE
from rankloom.sources.tables import SCHEMAS, create_small_dataframe
from rankloom.training.backtest import backtest
from tests import brute
from tests.compare import assert_matches_sql


def load_saved_model(spark, output_dir) -> brute.Model:
    return brute.collect_model(
        FactorModel.load(spark, str(output_dir / "model")).vectors
    )


def split(
    ratings: list[tuple], n_folds: int, fold: int
) -> tuple[list[tuple], list[tuple]]:
    return [row for row in ratings if row[0] % n_folds != fold], [
        row for row in ratings if row[0] % n_folds == fold
    ]


def assert_rows(result_df, expected: list[tuple]) -> None:
    approx_rows = [
        [pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row]
        for row in expected
    ]
    assert [list(row) for row in sorted(result_df.collect())] == approx_rows


def test_early_stopping_saves_best_epoch(spark, skewed_dir, tmp_path):
    ratings, model = brute.load_ratings_and_model(skewed_dir)
    train, validation = split(ratings, 5, 0)
    models = []
    validation_mses = [brute.mse(validation, model)]
    while len(models) < 20 and (
        not models or validation_mses[-1] <= 0.99 * validation_mses[-2]
    ):
        models.append(model := brute.run_stratified_epoch(train, model, 0.1, 0.01))
        validation_mses.append(brute.mse(validation, model))
    best_epoch = int(np.argmin(validation_mses[1:]))
    expected = [
        (
            epoch,
            brute.mse(train, model),
            validation_mses[epoch + 1],
            epoch == best_epoch,
        )
        for epoch, model in enumerate(models)
    ]
    assert_rows(training.fit_early_stopping(spark, skewed_dir, str(tmp_path)), expected)
    brute.assert_same_model(load_saved_model(spark, tmp_path), models[best_epoch])


def test_adaptive_learning_rate_rolls_back_non_improving_epochs(
    spark, small_dir, tmp_path
):
    ratings, model = brute.load_ratings_and_model(small_dir)
    expected, lr = [], 0.1
    for epoch in range(8):
        candidate = brute.run_simultaneous_epoch(ratings, model, lr, 0.01)
        accepted = bool(brute.mse(ratings, candidate) < brute.mse(ratings, model))
        model = candidate if accepted else model
        expected.append(
            (
                epoch,
                lr,
                brute.mse(ratings, candidate),
                accepted,
                brute.mse(ratings, model),
            )
        )
        lr *= 1.5 if accepted else 0.5
    assert {row[3] for row in expected} == {True, False}
    assert_rows(training.fit_adaptive_step(spark, small_dir, str(tmp_path)), expected)
    brute.assert_same_model(load_saved_model(spark, tmp_path), model)


def test_learning_rate_sweep_identifies_rates_that_reduce_mse(spark, small_dir):
    ratings, initial_model = brute.load_ratings_and_model(small_dir)
    learning_rates = (1e-2, 1e-3, 1e-4, 1e-6, 1e-8)
    initial_mse = brute.mse(ratings, initial_model)
    final_mses = [
        float(
            brute.mse(
                ratings,
                brute.run_stratified_epoch(
                    ratings, initial_model, lr, 0.1, 3, mean=False
                ),
            )
        )
        for lr in learning_rates
    ]
    assert max(final_mses) > initial_mse > min(final_mses)
    expected = [
        (
            n + 1,
            lr,
            initial_mse,
            bool(mse < initial_mse),
            mse if mse < initial_mse else None,
            mse == min(final_mses),
        )
        for n, (lr, mse) in enumerate(zip(learning_rates, final_mses, strict=True))
    ]
    assert_rows(training.learning_rate_sweep(spark, small_dir), expected)


def test_cross_validation_excludes_validation_fold_from_training(
    spark, skewed_dir, set_limits
):
    ratings, initial_model = brute.load_ratings_and_model(skewed_dir)
    results = {}
    for setting_id, (lr, reg) in enumerate(
        [(0.01, 0.01), (0.01, 0.1), (0.1, 0.01), (0.1, 0.1)], 1
    ):
        for fold in range(3):
            train, validation = split(ratings, 3, fold)
            model = brute.run_stratified_epoch(
                train,
                brute.run_stratified_epoch(train, initial_model, lr, reg),
                lr,
                reg,
            )
            results[setting_id, fold] = len(validation), brute.mse(validation, model)
    mean_mses = {
        setting_id: fmean(results[setting_id, fold][1] for fold in range(3))
        for setting_id, _ in results
    }
    expected = [
        (*key, *result, mean_mses[key[0]], mean_mses[key[0]] == min(mean_mses.values()))
        for key, result in results.items()
    ]
    set_limits(task_rows=500)
    assert_rows(training.cross_validate_grid(spark, skewed_dir), expected)


def test_holdout_predictions_match_saved_model_and_beat_mean_baseline(
    spark, medium_dir, tmp_path
):
    train, holdout = split(brute.rows_of(f"{INPUT_CTES} FROM usable", medium_dir), 5, 0)
    rows = sorted(training.holdout_predict(spark, medium_dir, str(tmp_path)).collect())
    model = load_saved_model(spark, tmp_path)
    global_mean = fmean(row[3] for row in train)
    assert model.keys() == brute.degrees(train).keys() and {
        len(x) for x in model.values()
    } == {10}
    for row, (rating_id, user, item, rating) in zip(rows, sorted(holdout), strict=True):
        is_cold_start = ("user", user) not in model or ("item", item) not in model
        prediction = (
            global_mean if is_cold_start else model["user", user] @ model["item", item]
        )
        assert tuple(row) == (
            rating_id,
            rating,
            is_cold_start,
            pytest.approx(prediction),
        )
    assert fmean((row.rating - row.prediction) ** 2 for row in rows) < 0.75 * np.var(
        [row.rating for row in rows]
    )


def test_rank_selection_saves_model_with_lowest_validation_mse(
    spark, small_dir, tmp_path
):
    train, holdout = split(brute.rows_of(f"{INPUT_CTES} FROM usable", small_dir), 5, 0)
    rows = sorted(training.rank_selection(spark, small_dir, str(tmp_path)).collect())
    model = load_saved_model(spark, tmp_path)
    global_mean = fmean(row[3] for row in train)
    validation = [
        row
        for row in holdout
        if ("user", row[1]) in model and ("item", row[2]) in model
    ]
    baseline_mse = fmean((row[3] - global_mean) ** 2 for row in validation)
    (best_row,) = [row for row in rows if row.is_best]
    assert best_row[:3] == (
        len(next(iter(model.values()))),
        len(train),
        len(validation),
    )
    assert best_row[3:6] == pytest.approx(
        (baseline_mse, brute.mse(train, model), brute.mse(validation, model))
    )
    assert [row.model_rank for row in rows] == [10, 30, 60]
    assert all(
        row.train_mse < best_row.valid_mse <= row.valid_mse < baseline_mse
        for row in rows
    )


def test_bias_terms_handle_cold_start_and_beat_mean_baseline(spark, small_dir):
    rating_counts = brute.degrees(brute.rows_of(f"{INPUT_CTES} FROM usable", small_dir))
    events = brute.rows_of(
        f"{INPUT_CTES} SELECT event_id, user_id, item_id FROM live ORDER BY 1",
        small_dir,
    )
    rows = sorted(training.fit_with_biases(spark, small_dir).collect())
    for row, (event_id, user, item) in zip(rows, events, strict=True):
        has_user = ("user", user) in rating_counts
        has_item = ("item", item) in rating_counts
        assert row.event_id == event_id
        assert (row.user_bias != 0, row.item_bias != 0) == (has_user, has_item)
        assert (row.interaction != 0) == (has_user and has_item)
        assert row.prediction == pytest.approx(
            row.global_mean + row.user_bias + row.item_bias + row.interaction
        )
    mses = [
        fmean((row.rating - row[prediction_col]) ** 2 for row in rows)
        for prediction_col in ("prediction", "global_mean")
    ]
    assert mses[0] < 0.9 * mses[1]


def test_backtest_reports_mse_of_saved_models(spark, medium_dir, tmp_path):
    report_df = training.model_backtest(spark, medium_dir, str(tmp_path))
    assert_matches_sql(report_df.drop("mse"), BACKTEST_COVERAGE, medium_dir)
    for row in report_df.collect():
        model = brute.collect_model(
            FactorModel.open(spark, str(tmp_path / str(row.cutoff))).vectors
        )
        quarter_sql = f"SELECT rating_id FROM ratings WHERE date_trunc('quarter', rated_at) = '{row.test_quarter}'"
        ratings = brute.rows_of(
            f"{INPUT_CTES} FROM usable WHERE rating_id IN ({quarter_sql})", medium_dir
        )
        scored_ratings = [
            rating
            for rating in ratings
            if {("user", rating[1]), ("item", rating[2])} <= model.keys()
        ]
        assert (
            row.mse == pytest.approx(brute.mse(scored_ratings, model))
            and row.mse < row.baseline_mse
        )


def test_backtest_does_not_leak_ratings_at_or_after_cutoff(spark, tmp_path):
    cutoff = datetime(2024, 4, 1, tzinfo=UTC)
    models = []
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    for future_rating in (1.0, 5.0):
        rows = [
            (0, 1, 1, 3.0, cutoff - timedelta(microseconds=1)),
            (1, 1, 1, future_rating, cutoff),
            (2, 2, 1, future_rating, cutoff),
        ]
        ratings_df = create_small_dataframe(
            auckland_session,
            [*rows, (3, 1, 1, future_rating, None)],
            SCHEMAS["ratings"],
        )
        assert [
            row[:6]
            for row in backtest(
                ratings_df, 3, str(tmp_path / str(future_rating))
            ).collect()
        ] == [
            (date(2024, 1, 1), date(2024, 1, 1), 0, 1, 0, None),
            (date(2024, 1, 1), cutoff.date(), 0, 2, 0, None),
            (cutoff.date(), cutoff.date(), 1, 2, 1, 4.0),
        ]
        models.append(
            brute.collect_model(
                FactorModel.load(
                    spark, str(tmp_path / str(future_rating) / "2024-04-01")
                ).vectors
            )
        )
    brute.assert_same_model(*models, tolerance=0)
    assert backtest(ratings_df.limit(0), 3, str(tmp_path / "none")).isEmpty()
