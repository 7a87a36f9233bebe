"""Tests for top-k search: exact results with ties and exclusions, and recall of the approximate methods."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from rankloom.functions.topk import top_k_matches
from rankloom.operators import matching, recommend
from rankloom.operators.matching import find_approx_neighbors
from rankloom.plans import recommendation, recommendation_sql
from tests import brute
from tests.plans import get_shuffled_columns
from tests.samples import make_factor_model


def get_ids_and_vectors(model: brute.Model, side: str) -> tuple[np.ndarray, np.ndarray]:
    ids = sorted(key for key_side, key in model if key_side == side)
    return np.array(ids), np.array([model[side, key] for key in ids])


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    n_queries=st.integers(0, 30) | st.just(300),
    n_candidates=st.integers(0, 400) | st.just(5000),
    k=st.integers(1, 40),
    levels=st.sampled_from([1, 2, 1000]),
    banned_share=st.sampled_from([0, 0.1, 0.97]),
    decimals=st.sampled_from([None, 9]),
)
def test_top_k_matches_equals_brute_force_sort(
    n_queries, n_candidates, k, levels, banned_share, decimals
):
    rng = np.random.default_rng(k)
    queries, candidates = (
        rng.integers(-levels // 4, levels, (n, 3)) / 4
        for n in (n_queries, n_candidates)
    )
    excluded = rng.random((n_queries, n_candidates)) < banned_share
    result = top_k_matches(
        (np.arange(n_queries), queries),
        (np.arange(n_candidates), candidates),
        excluded.nonzero(),
        k,
        decimals,
    )
    for row, scores in zip(result.to_pylist(), queries @ candidates.T, strict=True):
        ranking = np.argsort(-scores, kind="stable")
        expected_ids = ranking[~excluded[row["id"], ranking]][:k]
        assert [(match["id"], match["score"]) for match in row["matches"]] == [
            (n, scores[n]) for n in expected_ids
        ]


def test_parallel_item_vectors_tie_regardless_of_norm(spark):
    direction = np.array([0.1, 0.7, -0.3])
    scales = [3.0, 1e-200, 0.7, 1e200, 0.0, 11.0]
    model = make_factor_model(
        spark, {("item", key): direction * scale for key, scale in enumerate(scales)}
    )
    rows = sorted(
        recommend.find_similar_items(model, k=3).filter("item_id = 2").collect()
    )
    assert [row[1:] for row in rows] == [
        (rank, key, pytest.approx(1)) for rank, key in enumerate([0, 1, 3], 1)
    ]


def test_approx_recommendations_have_high_recall(spark, medium_dir):
    (user_ids, users), (item_ids, items) = (
        get_ids_and_vectors(brute.load_ratings_and_model(medium_dir)[1], side)
        for side in ("user", "item")
    )
    scores = users @ items.T
    rated = np.array(
        brute.rows_of(
            "SELECT user_id, item_id FROM ratings WHERE user_id + item_id NOT NULL",
            medium_dir,
        )
    )
    rated = rated[np.isin(rated[:, 0], user_ids) & np.isin(rated[:, 1], item_ids)]
    scores[user_ids.searchsorted(rated[:, 0]), item_ids.searchsorted(rated[:, 1])] = (
        -np.inf
    )

    result = recommendation.recommend_top_items_approx(spark, medium_dir).toArrow()
    result = result.sort_by([("user_id", "ascending"), ("place", "ascending")])
    item_indices = item_ids.searchsorted(result["item_id"]).reshape(-1, 10)
    top_scores = result["score"].to_numpy().reshape(-1, 10)
    assert (
        np.array_equal(result["user_id"], user_ids.repeat(10))
        and np.diff(np.sort(item_indices)).all()
    )
    assert (
        np.array_equal(top_scores, np.take_along_axis(scores, item_indices, 1))
        and (np.diff(top_scores) <= 0).all()
    )
    assert (top_scores >= np.partition(scores, -10)[:, [-10]]).mean() > 0.95
    assert len(np.unique(item_indices)) < len(items) / 3


def test_approx_recommendations_return_full_lists_when_candidates_are_exhausted(
    spark, skewed_dir
):
    approx = recommendation.recommend_top_items_approx(spark, skewed_dir).collect()
    exact = brute.rows_of(recommendation_sql.BEST_ITEMS_PER_USER, skewed_dir)
    assert sorted(row[:2] for row in approx) == sorted(row[:2] for row in exact)


@pytest.mark.parametrize("n_users", [3, 20_000])
def test_similar_users_have_high_recall_with_duplicate_vectors(spark, n_users):
    vectors = np.random.default_rng(0).normal(0.5, 1, (n_users, 10))
    vectors[::3] = vectors[0]
    model = make_factor_model(
        spark, {("user", key): x for key, x in enumerate([*vectors, np.zeros(10)])}
    )
    result = (
        recommend.find_similar_users(model, k=5)
        .toArrow()
        .sort_by([("user_id", "ascending"), ("place", "ascending")])
    )
    k = min(5, n_users - 1)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors, cosines = (
        result[name].to_numpy().reshape(n_users, k)
        for name in ("neighbor_id", "cosine")
    )
    assert np.diff(np.sort(np.column_stack([neighbors, np.arange(n_users)]))).all()
    assert (
        np.allclose(cosines, np.vecdot(unit_vectors[:, None], unit_vectors[neighbors]))
        and (np.diff(cosines) <= 0).all()
    )
    unique_users = np.arange(1, n_users, 30)
    exact_kth_cosine = np.sort(unit_vectors[unique_users] @ unit_vectors.T)[:, [-k - 1]]
    assert (cosines[unique_users] >= exact_kth_cosine - 1e-9).mean() > 0.9


def test_approx_neighbors_are_independent_of_parallelism_and_task_size(
    spark, set_limits, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(700, 6)).tolist()
    users_df = make_factor_model(
        spark, {("user", key): x for key, x in enumerate(vectors)}
    ).factors("user")
    results = []
    for cores, task_rows in ((4, 1_000_000), (2, 300)):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        set_limits(task_rows)
        results.append(
            sorted(
                find_approx_neighbors(
                    users_df.repartition(cores), 6, k=3, passes=2, window=50
                ).collect()
            )
        )
    assert results[0] == results[1] and len(results[0]) == 3 * 700


def test_approx_neighbors_shuffle_vectors_once_per_pass(spark, monkeypatch):
    ranked_columns = []
    original_number_rows = matching.number_rows
    monkeypatch.setattr(
        matching,
        "number_rows",
        lambda df, *args: ranked_columns.extend(df.columns)
        or original_number_rows(df, *args),
    )
    users_df = spark.range(4000).selectExpr(
        "id", "array(sin(id), cos(3 * id), sin(7 * id)) AS features"
    )
    neighbors_df = find_approx_neighbors(users_df, 3, k=2, passes=3, window=512)
    assert sorted(ranked_columns) == ["id", "pass", "signature"]
    assert len(get_shuffled_columns(neighbors_df)) == 3
    assert (
        neighbors_df.filter("id != neighbor_id")
        .select("id", "neighbor_id")
        .distinct()
        .count()
        == 2 * 4000
    )
