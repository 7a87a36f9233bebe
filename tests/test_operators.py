"""Tests for skewed joins and windows, factor initialization, scoring, connected components, sketches and query plans."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankloom.operators import blocks, cores
from rankloom.operators.components import find_connected_components
from rankloom.operators.evaluation import compute_objective
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.scoring import score
from rankloom.operators.windows import number_rows, add_running_max
from rankloom.plans import evaluation, factors, preparation
from rankloom.plans.inputs import Inputs
from rankloom.plans.inputs_sql import INPUT_CTES
from rankloom.training.descent import StratifiedDescent
from rankloom.training.loop import initialize_state
from tests import brute
from tests.plans import get_shuffled_columns
from tests.samples import make_factor_model, make_ratings_df, make_skewed_problem


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_join_salts_hot_keys(spark, set_limits):
    set_limits(task_rows=100, broadcast_bytes=0)
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    joined_df = join_lookups(
        df,
        LookupTable(spark.range(1000).selectExpr("id AS key", "-id AS value"), "key"),
        how="left",
    )
    assert "_salt" in get_executed_plan(
        joined_df
    ) and "Broadcast" not in get_executed_plan(joined_df)
    keys = [(5, n, None)[n % 3] for n in range(3000)]
    assert sorted(joined_df.collect()) == [
        (n, key, -key if key and key < 1000 else None) for n, key in enumerate(keys)
    ]


def test_window_operators_range_partition_large_groups(spark, set_limits):
    set_limits(task_rows=50)
    df = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, id % 2, id % 40) AS key", "id * 7 % 11 AS value"
    )
    numbered_df = number_rows(df, ["key"], [F.desc("value"), "id"])
    row_number_expr = "row_number() OVER (PARTITION BY key ORDER BY value DESC, id)"
    assert "_range" in get_executed_plan(numbered_df)
    expected_df = df.selectExpr(
        "*", row_number_expr, "count(*) OVER (PARTITION BY key)"
    )
    assert sorted(numbered_df.collect()) == sorted(expected_df.collect())
    sparse_expr = "if(id % 150 = 30, id, NULL)"
    expected_df = df.selectExpr(
        "*", f"max({sparse_expr}) OVER (PARTITION BY key ORDER BY id)"
    )
    assert sorted(
        add_running_max(df, ["key"], ["id"], F.expr(sparse_expr), "seen").collect()
    ) == sorted(expected_df.collect())


def test_scoring_uses_broadcast_joins_without_shuffles_or_python_udfs(spark, small_dir):
    plan = get_executed_plan(factors.score_ratings(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "PushedFilters: [IsNotNull" in plan
    assert not any(
        token in plan for token in ("hashpartitioning", "Python", "Arrow", "rated_at")
    )


def test_training_step_shuffles_vectors_but_not_ratings(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    with inputs.covered_matrix() as matrix:
        schedule = StratifiedDescent().schedule(matrix, inputs.model.rank)
        initial_state = initialize_state(schedule.tiles, inputs.model.vectors)
        one_step_shuffles, two_step_shuffles = (
            get_shuffled_columns(
                schedule.advance(initial_state, 0, range(n_steps)).rows
            )
            for n_steps in (1, 2)
        )
    (extra_shuffle_columns,) = (
        Counter(map(tuple, two_step_shuffles)) - Counter(map(tuple, one_step_shuffles))
    ).elements()
    assert (
        "features" in extra_shuffle_columns and "ratings" not in extra_shuffle_columns
    )


def test_score_applies_missing_vector_policy(spark):
    model = make_factor_model(spark, {("user", 1): [2] * 20, ("item", 1): [0.25] * 20})
    ratings_df = make_ratings_df(spark, [(0, 1, 1, 4.0), (1, 1, 2, 4.0)])
    assert [row[4:] for row in sorted(score(ratings_df, model, "null").collect())] == [
        (10, -6),
        (None, None),
    ]
    assert score(ratings_df, model, "drop").count() == 1
    with pytest.raises(PySparkException, match="no vector for user 1 or item 2"):
        score(ratings_df, model).collect()


def test_dense_and_extended_factors_use_same_random_initialization(spark, small_dir):
    initialized = brute.collect_model(factors.factors_init(spark, small_dir))
    stored = brute.load_ratings_and_model(small_dir)[1]
    extended_df = factors.factors_extend(spark, small_dir)
    brute.assert_same_model(
        brute.collect_model(extended_df), initialized | stored, tolerance=0
    )
    assert (
        brute.collect_model(extended_df.filter("drawn")).keys()
        == initialized.keys() - stored.keys()
    )

    rating_counts = brute.degrees(
        brute.rows_of(
            f"{INPUT_CTES} FROM usable WHERE least(user_id, item_id) >= 0", small_dir
        )
    )
    dense_df = factors.factors_init_dense(spark, small_dir)
    brute.assert_same_model(
        brute.collect_model(dense_df.filter("rated")),
        {key: initialized[key] for key in rating_counts},
        tolerance=0,
    )
    max_ids = dict(sorted(rating_counts))
    assert brute.collect_model(dense_df).keys() == {
        (side, n) for side in max_ids for n in range(max_ids[side] + 1)
    }


def test_connected_components_handle_long_paths(spark, set_limits):
    set_limits(task_rows=120)
    item_order = np.random.default_rng(0).permutation(400).tolist()
    path_edges = [
        (user, item_order[user + step]) for user in range(399) for step in (0, 1)
    ]
    star_edges = [(user, 1000) for user in range(500, 900)]
    edges = [*path_edges, *star_edges, *[(-1, 500)] * 3, (1000, 501), (1000, 502)]
    rows = find_connected_components(
        make_ratings_df(spark, [(n, *edge, 1.0) for n, edge in enumerate(edges)])
    ).collect()
    expected_components = [(0, 399, 400), (500, 400, 1), (-1, 1, 1), (1000, 1, 2)]
    assert Counter(row[2:] for row in rows) == {
        component: component[1] + component[2] for component in expected_components
    }
    component_by_node = {row[:2]: row.component for row in rows}
    assert all(
        component_by_node["user", user] == component_by_node["item", item]
        for user, item in edges
    )


@pytest.mark.parametrize(("min_items", "min_users"), [(1, 1), (2, 4), (3, 3), (9, 9)])
def test_k_core_matches_iterative_pruning(spark, set_limits, min_items, min_users):
    set_limits(task_rows=60)
    rows = core = make_skewed_problem(1100, 170, 170)[0]
    while True:
        degrees = brute.degrees({(0, user, item, 0) for _, user, item, _ in core})
        remaining = [
            row
            for row in core
            if degrees["user", row[1]] >= min_items
            and degrees["item", row[2]] >= min_users
        ]
        if remaining == core:
            break
        core = remaining
    assert sorted(
        cores.extract_k_core(
            make_ratings_df(spark, rows), min_items, min_users
        ).collect()
    ) == sorted(core)


def test_k_core_prunes_long_chain_in_few_iterations(spark, monkeypatch):
    core_edges = [(user, item) for user in (-1, 0) for item in (-1, 0)]
    chain_edges = [(user, item) for user in range(1, 500) for item in (user - 1, user)]
    calls, original_without = [], cores._without
    monkeypatch.setattr(
        cores, "_without", lambda *args: calls.append(1) or original_without(*args)
    )
    core_df = cores.extract_k_core(
        make_ratings_df(spark, [(0, *edge, 1.0) for edge in core_edges + chain_edges]),
        2,
        2,
    )
    assert (
        sorted(row[1:3] for row in core_df.collect()) == core_edges and len(calls) == 4
    )


def test_approx_hot_keys_and_block_profile_are_within_error_bounds(spark, medium_dir):
    ratings = brute.rows_of(f"{INPUT_CTES} FROM usable", medium_dir)
    hot_keys = {
        key: (n, len(ratings))
        for key, n in brute.degrees(ratings).items()
        if n >= 0.005 * len(ratings)
    }
    assert {
        row[:2]: row[2:]
        for row in preparation.hot_keys_approx(spark, medium_dir).collect()
    } == hot_keys

    cells = preparation.block_profile_approx(spark, medium_dir).collect()
    assert len(cells) == 10
    for cell in cells:
        pairs = [
            (u, i) for _, u, i, _ in ratings if cell[:2] in ((u % 3, i % 3), (-1, -1))
        ]
        assert cell.n_ratings == len(pairs)
        assert cell[3:] == pytest.approx(
            [len(set(ids)) for ids in (*zip(*pairs, strict=True), pairs)], rel=0.03
        )


def test_approx_residual_quantiles_and_sampled_mse_are_within_error_bounds(
    spark, medium_dir
):
    ratings, model = brute.load_ratings_and_model(medium_dir)
    errors = np.array(
        [abs(r - model["user", u] @ model["item", i]) for _, u, i, r in ratings]
    )
    strata = np.array([(i - u) % 3 for _, u, i, _ in ratings])
    quantiles = evaluation.residual_quantiles_approx(spark, medium_dir).collect()
    assert len(quantiles) == 16
    for stratum, percent, n_ratings, value in quantiles:
        stratum_errors = errors if stratum == -1 else errors[strata == stratum]
        assert n_ratings == len(stratum_errors) and (
            stratum_errors <= value
        ).mean() == pytest.approx(percent / 100, abs=0.001)

    n_sampled, mse, std_error = evaluation.eval_mse_sampled(spark, medium_dir).first()
    assert n_sampled == pytest.approx(len(errors) / 10, abs=len(errors) ** 0.5)
    assert mse == pytest.approx((errors**2).mean(), abs=4 * std_error)


def test_objective_is_non_finite_on_overflow_and_zero_on_empty_input(spark):
    model = make_factor_model(
        spark, {("user", 1): [1e200, 1e200], ("item", 1): [1e200, -1e200]}
    )
    assert not np.isfinite(
        compute_objective(make_ratings_df(spark, [(0, 1, 1, 3.0)]), model).first()
    ).any()
    assert compute_objective(make_ratings_df(spark, []), model).first() == (
        0,
        0,
        0,
        0,
        0,
    )


def test_block_rating_list_chunks_concatenate_to_full_lists(
    spark, skewed_dir, set_limits
):
    set_limits(task_rows=50)
    ratings_df = Inputs(spark, skewed_dir).ratings
    concatenated = {}
    for *key, _, n_ratings, entries in sorted(
        blocks.collect_block_rating_list_chunks(ratings_df, 2, piece_size=7).collect()
    ):
        assert len(entries) <= 7
        concatenated.setdefault((*key, n_ratings), []).extend(entries)
    assert concatenated == {
        row[:4]: row.entries
        for row in blocks.collect_block_rating_lists(ratings_df, 2).collect()
    }


def test_balanced_blocks_meet_size_bound_regardless_of_task_limits(
    spark, skewed_dir, tmp_path, set_limits
):
    rows = sorted(
        preparation.blocks_balance(
            spark, skewed_dir, str(tmp_path), n_blocks=8
        ).collect()
    )
    assigned_ratings = spark.read.parquet(str(tmp_path / "ratings")).collect()
    assert len(assigned_ratings) == Inputs(spark, skewed_dir).ratings.count()
    assert all(
        row.stratum == (row.item_block - row.user_block) % 8 for row in assigned_ratings
    )
    counts = Counter(
        (side, row[f"{side}_id"], row[f"{side}_block"])
        for row in assigned_ratings
        for side in ("user", "item")
    )
    assert {(row.side, row.id, row.block): row.n_ratings for row in rows} == counts
    assert {row.block for row in rows} == set(range(8))
    for row in rows:
        assert row.block_ratings == sum(
            rating[f"{row.side}_block"] == row.block for rating in assigned_ratings
        )
        assert row.block_ratings - row.n_ratings <= len(assigned_ratings) / 8
    set_limits(task_rows=10, broadcast_bytes=0)
    assert (
        sorted(preparation.blocks_balance(spark, skewed_dir, n_blocks=8).collect())
        == rows
    )
    with pytest.raises(ValueError):
        preparation.blocks_balance(spark, skewed_dir, n_blocks=0)
