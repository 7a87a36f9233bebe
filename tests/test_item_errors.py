"""Test that per-item errors are aggregated in bounded partitions, with few aggregates shuffled per user-item pair."""

import pytest
from pyspark.sql import functions as F

from rankloom.operators import evaluation
from rankloom.operators.scoring import score
from rankloom.sources.folders import freeze
from tests.plans import get_shuffled_columns
from tests.samples import make_factor_model, make_ratings_df

VECTORS = {
    ("user", 1): [1.0, 0.0],
    ("user", 2): [1.0, 1.0],
    ("item", 1): [2.0, 1.0],
    ("item", 2): [0.0, 3.0],
}


def test_partition_size_stays_bounded_as_ratings_grow(spark, set_limits, monkeypatch):
    set_limits(task_rows=4000, broadcast_bytes=1000)
    model = make_factor_model(
        spark,
        {("user", key): [1.0, 0.0] for key in range(2000)} | {("item", 1): [2.0, 1.0]},
    )
    max_partition_sizes = []
    original_conf = spark.conf.getAll

    def score_spy(*args, **kwargs):
        scored_df = score(*args, **kwargs)
        max_partition_sizes.append(
            max(
                n
                for _, n in scored_df.groupBy(F.spark_partition_id()).count().collect()
            )
        )
        return scored_df

    monkeypatch.setattr(evaluation, "score", score_spy)
    for n_ratings in (4000, 16000):
        ratings_df = spark.range(n_ratings, numPartitions=16).selectExpr(
            "id % 2000 user_id", "1L item_id", "3D rating"
        )
        errors_df = evaluation.compute_item_errors(ratings_df, model)
        assert (
            errors_df.collect() == [(1, n_ratings, 2000, 3.0, 2.0, 1.0, 1.0)]
            and errors_df.sparkSession is spark
        )
    assert max(max_partition_sizes) <= 1500 and spark.conf.getAll == original_conf


def test_shuffles_five_aggregates_per_user_item_pair(spark, monkeypatch):
    aggregate_counts = []

    def freeze_spy(df):
        aggregate_counts.extend(
            len(columns) - 2
            for columns in get_shuffled_columns(df)
            if {"item_id", "user_id"} <= set(columns)
        )
        return freeze(df)

    monkeypatch.setattr(evaluation, "freeze", freeze_spy)
    evaluation.compute_item_errors(
        make_ratings_df(spark, [(0, 1, 1, 4.0)]).repartition(2),
        make_factor_model(spark, VECTORS),
    )
    assert max(aggregate_counts) == 5


@pytest.mark.parametrize("broadcast_bytes", [None, 0], ids=["broadcast", "shuffled"])
def test_counts_duplicates_and_excludes_nulls_from_means(
    spark, set_limits, broadcast_bytes
):
    set_limits(task_rows=8, broadcast_bytes=broadcast_bytes)
    # Synthetic rows: a duplicate, null ratings, null ids, and a user without a vector.
    rows = [
        (0, 1, 1, 4.0),
        (0, 1, 1, 4.0),
        (1, 2, 1, 1.0),
        (2, 2, 1, None),
        (3, 2, 2, None),
    ]
    ratings_df = make_ratings_df(
        spark, [*rows, (4, None, 1, 1.0), (5, 1, None, 1.0), (6, 9, 1, 1.0)]
    )
    errors_df = evaluation.compute_item_errors(
        ratings_df, make_factor_model(spark, VECTORS)
    )
    assert sorted(errors_df.collect()) == [
        (1, 4, 2, 3.0, 2.5, 4.0, 1.0),
        (2, 1, 1, None, 3.0, None, None),
    ]
    assert evaluation.compute_item_errors(
        ratings_df.limit(0), make_factor_model(spark, VECTORS)
    ).isEmpty()
