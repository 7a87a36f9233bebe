"""Evaluation metrics for a trained model. Unless stated otherwise, only ratings covered by the model are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.grid import block_index
from rankloom.functions.literals import scalar
from rankloom.functions.vectors import linear_combination, dot, is_valid_vector, norm
from rankloom.model import FactorModel
from rankloom.operators.blocks import CELL_COLUMNS, assign_blocks
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.matching import find_top_k_matches
from rankloom.operators.ratings import (
    PAIR_COLUMNS,
    SIDES,
    degrees,
    compute_mean_ratings,
    global_mean_expr,
    build_side_lookups,
)
from rankloom.operators.scoring import (
    filter_covered_ratings,
    compute_factor_gradients,
    score,
)
from rankloom.operators.windows import get_latest_per_key
from rankloom.settings import ResourceLimits, clone_session
from rankloom.sources.folders import freeze
from rankloom.sources.tables import rebind_to_session

_MSE_EXPR = "avg(residual * residual) AS mse"

# A rating that is sorted for a join and then aggregated by pair uses as much memory as this many plain rows.
_ROWS_PER_PAIR = 4


def mse(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the counts of scored and unscored ratings and the MSE of the scored ones."""
    scored = score(ratings, model, on_missing="null")
    return scored.selectExpr(
        "count(residual) AS n_scored",
        "count_if(residual IS NULL) AS n_missing",
        _MSE_EXPR,
    )


def compute_block_mse(ratings: DataFrame, model: FactorModel, blocks: int) -> DataFrame:
    """Return the rating count and MSE of each non-empty cell in the block grid."""
    scored = assign_blocks(score(ratings, model, on_missing="drop"), blocks)
    return scored.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("n_ratings"), F.expr(_MSE_EXPR)
    )


def residual_norm(ratings: DataFrame, model: FactorModel, blocks: int) -> DataFrame:
    """Sum the L2 norms of the residuals per item and user block, and divide the total by ``blocks``."""
    return (
        score(ratings, model, on_missing="drop")
        .groupBy("item_id", block_index("user_id", blocks))
        .agg(F.expr("sqrt(sum(residual * residual)) AS norm"))
        .selectExpr("count(*) AS n_groups", f"sum(norm) / {blocks} AS residual_norm")
    )


def compute_objective(
    ratings: DataFrame, model: FactorModel, reg: float = 0.1
) -> DataFrame:
    """Compute squared error plus the L2 penalty on rated ids, and each side's gradient norm (0 at an optimum)."""
    per_id = (
        compute_factor_gradients(ratings, model)
        .join(model.vectors, ["side", "id"])
        .withColumn("slope", linear_combination(2 * reg, "features", -2, "gradient"))
        .withColumns(
            {
                "size": dot("features", "features", model.rank),
                "steepness": dot("slope", "slope", model.rank),
            }
        )
    )
    error_sql = "sum(squared_error) FILTER (WHERE side = 'user')"
    penalty_sql = f"{scalar(reg)} * sum(size)"
    totals = per_id.selectExpr(
        f"{error_sql} AS squared_error",
        f"{penalty_sql} AS penalty",
        f"{error_sql} + {penalty_sql} AS objective",
        *(
            f"sqrt(sum(steepness) FILTER (WHERE side = '{side}')) AS {side}_gradient_norm"
            for side in SIDES
        ),
    )
    return totals.select(
        [F.coalesce(name, F.lit(0.0)).alias(name) for name in totals.columns]
    )


def compute_item_errors(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return each item's rating and user counts, mean rating and prediction, MSE and share of total squared error."""
    # Counting distinct users needs one group per pair, which is nearly one per rating. Use sums at this stage
    # because each average would keep its own count in every group.
    per_pair = (
        score(
            rebind_to_session(_create_pair_scoring_session(ratings, model), ratings),
            model,
            on_missing="drop",
        )
        .groupBy("item_id", "user_id")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count(rating) AS n_known"),
            F.expr("sum(rating) AS rating"),
            F.expr("sum(prediction) AS prediction"),
            F.expr("sum(residual * residual) AS error"),
        )
    )
    item_metrics = per_pair.groupBy("item_id").agg(
        F.expr("sum(n_ratings) AS n_ratings"),
        F.expr("count(*) AS n_users"),
        F.expr("try_divide(sum(rating), sum(n_known)) AS mean_rating"),
        F.expr("sum(prediction) / sum(n_ratings) AS mean_prediction"),
        F.expr("try_divide(sum(error), sum(n_known)) AS mse"),
        F.expr("sum(error) AS error"),
    )
    per_item = rebind_to_session(ratings.sparkSession, freeze(item_metrics))
    total_error = per_item.agg(F.sum("error")).scalar()
    return per_item.withColumn("error_share", F.try_divide("error", total_error)).drop(
        "error"
    )


def evaluate_by_activity(
    events: DataFrame, history: DataFrame, model: FactorModel
) -> DataFrame:
    """Compute MSE on new ratings, bucketed by the order of magnitude of user and item counts in ``history``."""
    count_lookups = build_side_lookups(freeze(degrees(history)), "n_ratings")
    bands = (
        F.expr(
            f"nvl(bigint(rpad('1', length(string({side}_n_ratings)), '0')), 0) AS {side}_band"
        )
        for side in SIDES
    )
    return (
        score(
            join_lookups(events, *count_lookups, how="left"), model, on_missing="drop"
        )
        .groupBy(*bands)
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.expr(_MSE_EXPR),
        )
    )


def compare_with_baselines(
    events: DataFrame, history: DataFrame, model: FactorModel
) -> DataFrame:
    """Compare the model's MSE and MAE on new ratings with global, user and item mean baselines from ``history``."""
    means = freeze(compute_mean_ratings(history))
    scored = score(
        join_lookups(events, *build_side_lookups(means, "mean"), how="left"),
        model,
        on_missing="drop",
    )
    predictors = {
        "model": "prediction",
        "global_mean": "global_mean",
        "user_mean": "nvl(user_mean, global_mean)",
        "item_mean": "nvl(item_mean, global_mean)",
    }
    metrics_sql = ", ".join(
        f"struct('{name}' AS predictor, count(*) AS n_events, "
        f"avg(pow(rating - {prediction_sql}, 2)) AS mse, avg(abs(rating - {prediction_sql})) AS mae)"
        for name, prediction_sql in predictors.items()
    )
    with_global_mean = scored.withColumn("global_mean", global_mean_expr(means))
    return with_global_mean.selectExpr(f"array({metrics_sql}) AS results").selectExpr(
        "inline(results)"
    )


def evaluate_user_updates(
    ratings: DataFrame, model: FactorModel, updates: DataFrame
) -> DataFrame:
    """Compare each user's stored vector with their latest valid update: distance, and MSE before and after.

    Users without a stored vector or a valid update are omitted.
    """
    valid_updates = updates.filter(is_valid_vector("features", model.rank))
    latest_updates = get_latest_per_key(
        valid_updates, ["user_id"], ["written_at", "update_id"]
    ).select("user_id", "features")
    stored_users = model.keyed("user")
    updated_users = LookupTable(
        freeze(latest_updates.join(stored_users.table, "user_id")),
        "user_id",
        2 * stored_users.value_bytes,
    )
    mse_exprs = (
        F.avg(
            F.pow(F.col("rating") - dot(vector_col, "item_features", model.rank), 2)
        ).alias(name)
        for name, vector_col in (
            ("mse_before", "user_features"),
            ("mse_after", "features"),
        )
    )
    with_vectors = join_lookups(ratings, updated_users, model.keyed("item"))
    per_user = with_vectors.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), *mse_exprs
    )
    deltas = updated_users.table.withColumn(
        "move", linear_combination(1, "features", -1, "user_features")
    )
    distances = deltas.select("user_id", norm("move", model.rank).alias("distance"))
    return distances.join(per_user, "user_id", "left").fillna(0, ["n_ratings"])


def compute_ranking_metrics(
    events: DataFrame,
    history: DataFrame,
    model: FactorModel,
    k: int = 10,
    relevance_threshold: float = 4.0,
) -> DataFrame:
    """Compute recall and NDCG of ``recommend.recommend_items`` for each user with a relevant item in ``events``.

    An item is relevant if its rating is at least ``relevance_threshold`` and it could have been recommended.
    """
    positive_pairs = freeze(
        filter_covered_ratings(
            events.filter(f"rating >= {scalar(relevance_threshold)}").select(
                PAIR_COLUMNS
            ),
            model,
        ).distinct()
    )
    # Prefilter the history by the hashes of the positive pairs to avoid shuffling all of it for the exact join.
    pair_hash = F.xxhash64(*PAIR_COLUMNS).alias("pair_hash")
    positive_hashes = LookupTable(
        positive_pairs.select(pair_hash).distinct(), "pair_hash", value_bytes=0
    )
    already_rated = join_lookups(
        history.select(*PAIR_COLUMNS, pair_hash), positive_hashes, how="semi"
    ).distinct()
    relevant_pairs = freeze(positive_pairs.join(already_rated, PAIR_COLUMNS, "anti"))
    eval_users = model.keyed("user").only(
        LookupTable(relevant_pairs.select("user_id").distinct(), "user_id")
    )
    recommendations = find_top_k_matches(
        eval_users, model.keyed("item"), history, model.rank, k
    )
    ideal_dcg = f"aggregate(sequence(1, least({k}, count(*))), 0D, (gain, place) -> gain + 1 / log2(place + 1))"
    return (
        relevant_pairs.join(recommendations, PAIR_COLUMNS, "left")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_liked"),
            F.expr("count(place) AS hits"),
            F.expr("count(place) / count(*) AS recall"),
            F.expr(f"nvl(sum(1 / log2(place + 1)), 0) / {ideal_dcg} AS ndcg"),
        )
    )


def _create_pair_scoring_session(
    ratings: DataFrame, model: FactorModel
) -> SparkSession:
    """Clone the ratings' session with shuffle partitions sized for the memory needed to score and aggregate by pair.

    AQE coalesces partitions by compressed size. Ratings compress so well that a task would get millions of them.
    """
    n_rows = max(
        _ROWS_PER_PAIR * ratings.count(), model.rank * sum(model.sizes.values())
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            ResourceLimits.of(ratings.sparkSession).tasks_for(n_rows)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(ratings.sparkSession, shuffle_conf)
