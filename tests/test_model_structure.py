"""Tests for rank reduction and user segmentation of a trained model."""

import numpy as np
import pytest

from rankloom.model import FactorModel
from rankloom.operators.reduction import reduce_rank
from rankloom.operators.segments import segment_users
from rankloom.plans import factors, recommendation
from rankloom.plans.inputs import Inputs
from tests import brute
from tests.samples import make_factor_model, make_ratings_df
from tests.test_matching import get_ids_and_vectors


def test_reduce_rank_matches_truncated_svd_of_predictions(spark, skewed_dir, tmp_path):
    ratings, model = brute.load_ratings_and_model(skewed_dir)
    (user_ids, users), (item_ids, items) = get_ids_and_vectors(
        model, "user"
    ), get_ids_and_vectors(model, "item")
    u, singular_values, vt = np.linalg.svd(users @ items.T)
    _, user, item, rating = zip(*ratings, strict=True)
    approximations = [
        u[:, :rank] * singular_values[:rank] @ vt[:rank] for rank in range(1, 11)
    ]
    errors = [
        np.mean(
            (approx[user_ids.searchsorted(user), item_ids.searchsorted(item)] - rating)
            ** 2
        )
        for approx in approximations
    ]
    selected_idx = next(
        i for i, error in enumerate(errors) if error <= 1.01 * errors[-1]
    )
    energy_ratios = np.cumsum(singular_values**2) / np.sum(singular_values**2)
    expected = [
        (i + 1, energy_ratios[i], len(ratings), errors[i], i == selected_idx)
        for i in range(10)
    ]
    np.testing.assert_allclose(
        factors.model_reduce_rank(spark, skewed_dir, str(tmp_path)).collect(), expected
    )
    saved_model = brute.collect_model(
        FactorModel.load(spark, str(tmp_path / "model"), rank=selected_idx + 1).vectors
    )
    np.testing.assert_allclose(
        get_ids_and_vectors(saved_model, "user")[1]
        @ get_ids_and_vectors(saved_model, "item")[1].T,
        approximations[selected_idx],
        atol=1e-8,
    )


def test_reduce_rank_handles_rank_deficient_models(spark):
    single_user_model = make_factor_model(
        spark,
        {("user", 1): [1.0, 2.0], ("item", 1): [3.0, 1.0], ("item", 2): [0.0, 1.0]},
    )
    _, report_df = reduce_rank(
        make_ratings_df(spark, [(0, 1, 1, 4.0)]), single_user_model
    )
    np.testing.assert_allclose(
        report_df.collect(), [(1, 1, 1, 1, True), (2, 1, 1, 1, False)]
    )
    _, report_df = reduce_rank(
        make_ratings_df(spark, []), make_factor_model(spark, {("user", 1): [1.0, 2.0]})
    )
    assert report_df.collect() == [(1, 1.0, 0, None, False), (2, 1.0, 0, None, True)]


@pytest.mark.parametrize("sampled", [False, True])
def test_segments_have_low_inertia_and_correct_statistics(spark, small_dir, sampled):
    model = brute.load_ratings_and_model(small_dir)[1]
    (user_ids, users), (item_ids, items) = get_ids_and_vectors(
        model, "user"
    ), get_ids_and_vectors(model, "item")
    if sampled:
        segments_df, _ = segment_users(Inputs(spark, small_dir).model, sample_rows=200)
    else:
        segments_df = recommendation.user_segments(spark, small_dir)
    rows = sorted(segments_df.collect())
    segment_ids, first_indices, labels, sizes = np.unique(
        [row.segment for row in rows], True, True, True
    )
    centroids = np.array([users[labels == label].mean(axis=0) for label in range(20)])
    distances = np.linalg.norm(users[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    top_items = item_ids[(centroids @ items.T).argmax(axis=1)]
    expected = np.column_stack(
        [
            user_ids,
            user_ids[first_indices][labels],
            sizes[labels],
            assigned_distances,
            top_items[labels],
        ]
    )
    np.testing.assert_allclose(rows, expected, atol=1e-9)
    assert (
        len(segment_ids) == 20 and np.mean(distances.argmin(axis=1) == labels) >= 0.95
    )
    assert np.sum(assigned_distances**2) <= 0.52 * np.sum(
        (users - users.mean(axis=0)) ** 2
    )


def test_segment_users_handles_fewer_distinct_vectors_than_segments(spark):
    model = make_factor_model(
        spark, {("user", 5): [1.0], ("user", 3): [1.0], ("user", 4): [2.0]}
    )
    assert sorted(segment_users(model)[0].collect()) == [
        (3, 3, 2, 0, None),
        (4, 4, 1, 0, None),
        (5, 3, 2, 0, None),
    ]
    assert (
        segment_users(make_factor_model(spark, {("item", 1): [1.0]}))[0].collect() == []
    )
