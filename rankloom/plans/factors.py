"""Jobs that initialize, validate and update factor tables, and compute the stored model's gradients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import gaussian_vector
from rankloom.model import FactorModel, elements
from rankloom.operators import factors, reduction, scoring
from rankloom.operators.ratings import RATING_COLUMNS, degrees, dense_id_reject_reason
from rankloom.plans.inputs import RANK, Inputs
from rankloom.sources.folders import freeze, resolve_output_folder
from rankloom.sources.quarantine import filter_accepted
from rankloom.sources.versions import VersionStore
from rankloom.stores import UserVectorStore
from rankloom.training.refresh import fold_in


def factors_init(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a reproducible standard normal initial vector for every user and item with ratings."""
    model = factors.draw_model(degrees(Inputs(spark, data_dir).ratings), RANK)
    return model.save(
        (resolve_output_folder(spark, out_dir, "start") / "model").path
    ).vectors


def factors_init_dense(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an initial vector for every id from 0 to the maximum, and quarantine rows with out-of-range ids."""
    output = resolve_output_folder(spark, out_dir, "start")
    ratings = Inputs(spark, data_dir).ratings
    validated = ratings.withColumn("reject_reason", dense_id_reject_reason())
    rating_counts = freeze(
        degrees(
            filter_accepted(
                validated, ratings.columns, quarantine=(output / "quarantine").path
            )
        )
    )
    model = factors.draw_model(factors.id_range(rating_counts), RANK).save(
        (output / "model").path
    )
    with_counts = model.vectors.join(rating_counts, ["side", "id"], "left")
    return with_counts.selectExpr(
        "side", "id", "n_ratings IS NOT NULL AS rated", "features"
    )


def factors_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a warm-start model: the stored vectors, plus random vectors for rated ids that lack a valid one."""
    data = Inputs(spark, data_dir)
    extended = freeze(
        factors.extend(
            data.model, degrees(data.ratings), gaussian_vector("side", "id", RANK)
        )
    )
    FactorModel(extended.drop("drawn"), RANK).save(
        (resolve_output_folder(spark, out_dir, "start") / "model").path
    )
    return extended


def model_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored model against the ratings for missing, invalid and unused vectors."""
    data = Inputs(spark, data_dir)
    return factors.validate(
        data.ratings, data.table("user_factors"), data.table("item_factors"), RANK
    )


def user_factors_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert user vector updates into a persisted copy of the stored vectors, and quarantine invalid ones."""
    data = Inputs(spark, data_dir)
    store = UserVectorStore(
        VersionStore(resolve_output_folder(spark, out_dir, "user-vectors")), RANK
    )
    if store.versions.latest() is None:
        store.versions.publish(store.replaced_by(data.table("user_factors")))
    store.versions.publish(store.changed_by(data.table("user_factor_updates")))
    return store.read()


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stored model's prediction and residual to every rating, or null where a vector is missing."""
    data = Inputs(spark, data_dir)
    return scoring.score(data.ratings, data.model, on_missing="null")


def score_live_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the stored model with a serving index, then score the live ratings, reading only the required files."""
    data = Inputs(spark, data_dir)
    path = (resolve_output_folder(spark, out_dir, "serving") / "model").path
    events = freeze(data.events.select("event_id", *RATING_COLUMNS))
    return scoring.score(
        events, data.model.save_indexed(path).narrowed_to(events), on_missing="null"
    )


def rating_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's regularized user and item gradients, with one row per dimension."""
    data = Inputs(spark, data_dir)
    return scoring.compute_rating_gradients(
        data.ratings, data.model, reg=0.1, scale=2
    ).drop(*RATING_COLUMNS)


def factor_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the descent direction for each user and item, summed over its ratings."""
    data = Inputs(spark, data_dir)
    gradients = scoring.compute_factor_gradients(data.ratings, data.model)
    return elements(gradients, "gradient", "gradient").select(
        "side", "id", "dim", "n_ratings", "gradient"
    )


def apply_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one batch gradient step to the stored user vectors, leaving users without ratings unchanged."""
    data = Inputs(spark, data_dir)
    gradients = scoring.compute_factor_gradients(data.ratings, data.model, ["user"])
    return elements(
        scoring.apply_update(
            data.model.factors("user"), gradients, step=0.02, decay=0.998
        )
    )


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user vectors from live ratings alone, so that new users don't have to wait for the next training run."""
    data = Inputs(spark, data_dir)
    users = elements(fold_in(data.events, data.model, reg=0.01))
    return users.selectExpr("id AS user_id", "dim", "n_ratings AS n_events", "value")


def model_reduce_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the stored model's error at each lower rank, and save it at the lowest rank that adds at most 1% error."""
    data = Inputs(spark, data_dir)
    reduced, report = reduction.reduce_rank(data.ratings, data.model, tolerance=1.01)
    reduced.save((resolve_output_folder(spark, out_dir, "reduced") / "model").path)
    return report
