"""Recommendation jobs that use the stored model.

A user-item pair that appears in the ratings log is never recommended, even if its rating is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import recommend
from rankloom.operators.segments import segment_users
from rankloom.plans.inputs import Inputs
from rankloom.sources.folders import resolve_output_folder


def recommend_top_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top 10 unrated items per user, ranked by predicted rating."""
    data = Inputs(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "recommendations")
    return (out / "top_items").write(
        recommend.recommend_items(data.table("ratings"), data.model, k=10)
    )


def recommend_top_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 unrated items per user from a learned shortlist, at a small cost in recall."""
    data = Inputs(spark, data_dir)
    return recommend.recommend_items_from_shortlist(
        data.table("ratings"), data.model, k=10
    )


def recommend_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users per item by predicted rating, excluding users who have already rated it."""
    data = Inputs(spark, data_dir)
    return recommend.recommend_users(data.table("ratings"), data.model, k=20)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each item by cosine similarity."""
    return recommend.find_similar_items(Inputs(spark, data_dir).model, k=10)


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 approximate nearest neighbors per user, in time linear in the number of users."""
    return recommend.find_similar_users(Inputs(spark, data_dir).model, k=5)


def rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate items of each requested page by predicted rating."""
    data = Inputs(spark, data_dir)
    return recommend.rank_pages(data.table("score_requests"), data.model)


def user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster users into 20 segments, and write the assignments and each segment's centroid and top item."""
    assignments_df, segments_df = segment_users(
        Inputs(spark, data_dir).model, n_segments=20
    )
    out = resolve_output_folder(spark, out_dir, "segments")
    (out / "segments").write(segments_df)
    return (out / "users").write(assignments_df)
