"""Time-based backtesting, to measure how quickly a model goes stale and how often it needs retraining."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.concurrency import map_concurrently
from rankloom.model import VECTORS_SCHEMA, FactorModel
from rankloom.operators.scoring import score
from rankloom.settings import ResourceLimits
from rankloom.sources.folders import Folder, create_scratch_folder
from rankloom.sources.tables import rebind_to_session, create_small_dataframe
from rankloom.training.holdout import train_with_offsets
from rankloom.training.layout import ensure_rating_id
from rankloom.training.matrix import RatingMatrix

# The first day of a rating's calendar quarter in UTC, regardless of the session time zone.
_QUARTER_EXPR = (
    "trunc(date_from_unix_date(int(floor(unix_seconds(rated_at) / 86400))), 'quarter')"
)
_REPORT_SCHEMA = "cutoff date, test_quarter date, n_train bigint, n_test bigint, n_scored bigint, baseline_mse double, mse double"


def backtest(
    ratings: DataFrame, rank: int, out_dir: str, n_quarters: int = 4
) -> DataFrame:
    """Run an expanding-window backtest over the last ``n_quarters`` quarters that have ratings.

    At the start of each quarter (the ``cutoff``), a model is trained from scratch on the valid ``ratings`` with an
    earlier ``rated_at``, saved to ``<out_dir>/<cutoff>``, and evaluated on that quarter and each later one. Rows with
    a null ``rated_at`` are excluded. ``n_scored`` counts a quarter's rows whose user and item are both in the model.
    On those rows, ``mse`` is the model's error and ``baseline_mse`` is the error of predicting the training mean.
    """
    spark = ratings.sparkSession
    dated_df = (
        ensure_rating_id(ratings)[0]
        .filter("rated_at IS NOT NULL")
        .withColumn("quarter", F.expr(_QUARTER_EXPR))
        .drop("rated_at")
    )
    latest_quarters = (
        dated_df.select("quarter")
        .distinct()
        .orderBy(F.desc("quarter"))
        .limit(n_quarters)
    )
    cutoffs = sorted(quarter for (quarter,) in latest_quarters.collect())

    def evaluate_cutoff(cutoff: date) -> list[tuple]:
        is_train = F.col("period") <= cutoffs.index(cutoff)
        path = (Folder(spark, out_dir) / str(cutoff)).path
        with RatingMatrix(partitioned_df.filter(is_train), is_table=True) as matrix:
            n_train = matrix.profile.n_ratings
            empty_model = FactorModel(
                create_small_dataframe(spark, [], VECTORS_SCHEMA), rank, {"mean": 0.0}
            )
            model = (
                train_with_offsets(matrix, rank, path)
                if n_train
                else empty_model.save(path)
            )
            baseline_residual = F.when(
                F.isnotnull("residual"), F.col("rating") - model.params["mean"]
            )
            metric_exprs = (
                F.count("*"),
                F.count("residual"),
                F.avg(baseline_residual**2),
                F.avg(F.col("residual") ** 2),
            )
            # Score in the training session so that it also cleans up the scoring shuffle files.
            test_df, model = rebind_to_session(
                matrix.session, partitioned_df.filter(~is_train)
            ), FactorModel.open(matrix.session, path)
            quarter_metrics = sorted(
                score(test_df, model, on_missing="null")
                .groupBy("quarter")
                .agg(*metric_exprs)
                .collect()
            )
        return [
            (cutoff, quarter, n_train, *metrics)
            for quarter, *metrics in quarter_metrics
        ]

    with create_scratch_folder(spark, "backtest") as scratch:
        # Write the ratings once, partitioned by the number of cutoffs passed, so each fit reads only its partitions.
        period = sum(
            ((F.col("quarter") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
        )
        partitioned_df = scratch.write(
            dated_df.withColumn("period", period), ["period"]
        )
        # Each fit needs scratch space for nearly all ratings, so run fits concurrently only if one leaves cores idle.
        limits = ResourceLimits.of(spark)
        parallelism = max(
            1, limits.cores * limits.task_rows // max(partitioned_df.count(), 1)
        )
        reports = map_concurrently(spark, evaluate_cutoff, cutoffs, parallelism)
    return create_small_dataframe(
        spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )
