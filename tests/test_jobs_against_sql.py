"""Test that every job with a reference SQL query matches it, under both small-data and big-data plans."""

import pytest

from rankloom.plans import (
    evaluation,
    evaluation_sql,
    factors,
    factors_sql,
    preparation,
    preparation_sql,
    recommendation,
    recommendation_sql,
    training,
    training_sql,
)
from tests.compare import assert_matches_sql

# Jobs whose query plan does not depend on input size.
SIMPLE_JOBS = {
    preparation.rating_files_validate: preparation_sql.FAULTS_PER_FILE,
    preparation.ratings_normalize: preparation_sql.REJECT_REASONS,
    preparation.ratings_export_csv: preparation_sql.ONE_BASED_RATINGS,
    preparation.ratings_merge_events: preparation_sql.CURRENT_RATINGS,
    preparation.ratings_profile: preparation_sql.MATRIX_SIZE,
    preparation.degree_distribution: preparation_sql.DEGREE_BANDS,
    preparation.block_assign: preparation_sql.BLOCKED_RATINGS,
    preparation.stratum_select: preparation_sql.SECOND_STRATUM,
    preparation.user_shard_select: preparation_sql.LAST_USER_SHARD,
    preparation.block_members: preparation_sql.BLOCK_MEMBERS,
    preparation.stratum_load_report: preparation_sql.STRATUM_LOADS,
    preparation.ratings_by_user: preparation_sql.USER_LISTS,
    preparation.block_rating_lists: preparation_sql.LISTS_PER_BLOCK,
    factors.model_validate: factors_sql.VECTOR_STATUS,
    factors.user_factors_upsert: factors_sql.UPSERTED_USERS,
}
SIZE_DEPENDENT_JOBS = {
    preparation.ratings_from_purchases: preparation_sql.PURCHASE_RATINGS,
    preparation.ids_compact: preparation_sql.DENSE_IDS,
    preparation.ratings_dense_core: preparation_sql.DENSE_CORE,
    preparation.ratings_by_user_pieces: preparation_sql.USER_LIST_PIECES,
    preparation.ratings_by_item: preparation_sql.ITEM_LIST_PIECES,
    factors.score_ratings: factors_sql.SCORED_RATINGS,
    factors.score_live_ratings: factors_sql.SCORED_LIVE_RATINGS,
    factors.rating_gradients: factors_sql.GRADIENTS_PER_RATING,
    factors.factor_gradients: factors_sql.GRADIENTS_PER_ID,
    factors.apply_update: factors_sql.STEPPED_USERS,
    evaluation.eval_mse: evaluation_sql.MEAN_SQUARED_ERROR,
    evaluation.eval_block_mse: evaluation_sql.ERROR_PER_CELL,
    evaluation.eval_residual_norm: evaluation_sql.RESIDUAL_NORM,
    evaluation.eval_objective: evaluation_sql.OBJECTIVE,
    evaluation.eval_item_errors: evaluation_sql.ERROR_PER_ITEM,
    evaluation.eval_by_activity: evaluation_sql.ERROR_BY_ACTIVITY,
    evaluation.eval_against_baselines: evaluation_sql.BASELINE_ERRORS,
    evaluation.eval_model_update: evaluation_sql.UPDATE_EFFECTS,
    evaluation.eval_top_items: evaluation_sql.RECOMMENDATION_HITS,
    recommendation.recommend_top_items: recommendation_sql.BEST_ITEMS_PER_USER,
    recommendation.recommend_top_users: recommendation_sql.BEST_USERS_PER_ITEM,
    recommendation.similar_items: recommendation_sql.NEAREST_ITEMS,
    recommendation.rank_requests: recommendation_sql.RANKED_PAGES,
}
TRAINING_JOBS = {
    training.fit_batch_simultaneous: training_sql.SIMULTANEOUS_DESCENT,
    training.fit_batch_alternating: training_sql.ALTERNATING_DESCENT,
    training.fit_batch_sharded: training_sql.SHARDED_DESCENT,
    training.fit_stratified_mean: training_sql.STRATIFIED_MEAN_DESCENT,
    training.fit_stratified_batch: training_sql.STRATIFIED_DESCENT,
    training.factorize_resume: training_sql.UNINTERRUPTED_FOUR_BLOCK_DESCENT,
    training.training_history: training_sql.LOSSES_PER_EPOCH,
    training.factorize_running_loss: training_sql.RUNNING_LOSS,
    training.fit_stored_layout: training_sql.SUMMED_AND_MEAN_DESCENT,
    training.model_save_load_score: training_sql.PREDICTIONS_AFTER_ONE_EPOCH,
    training.model_refresh: training_sql.REFRESHED_MODEL,
}
SQL_BY_JOB = SIMPLE_JOBS | SIZE_DEPENDENT_JOBS | TRAINING_JOBS


@pytest.mark.parametrize("job", SIMPLE_JOBS | SIZE_DEPENDENT_JOBS)
def test_matches_sql_on_shared_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), SQL_BY_JOB[job], small_dir)


@pytest.mark.parametrize("job", SIMPLE_JOBS | TRAINING_JOBS)
def test_matches_sql_on_edge_case_rows(spark, skewed_dir, job):
    assert_matches_sql(job(spark, skewed_dir), SQL_BY_JOB[job], skewed_dir)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_matches_sql_on_edge_case_rows_exceeding_task_and_broadcast_limits(
    spark, skewed_dir, set_limits, job
):
    set_limits(task_rows=100, broadcast_bytes=0)
    assert_matches_sql(job(spark, skewed_dir), SQL_BY_JOB[job], skewed_dir)
