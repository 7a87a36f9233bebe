"""User segmentation by k-means clustering of the user factor vectors."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrow import to_matrix
from rankloom.functions.literals import scalar
from rankloom.functions.vectors import linear_combination, norm, vector_sum
from rankloom.model import FactorModel
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.sketches import sample_by_lowest_hash
from rankloom.sources.folders import freeze
from rankloom.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_MAX_SAMPLE_ITERATIONS = 60
_MAX_FULL_ITERATIONS = 30
# Full-data iterations stop once at most this fraction of users would be reassigned to another segment.
_CONVERGENCE_FRACTION = 0.01


def segment_users(
    model: FactorModel, n_segments: int = 20, sample_rows: int = 20_000, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster users and return the user assignments and the segments with their centroids (``centre``).

    Assignments have the columns ``(user_id, segment, n_users, distance, top_item_id)``. A segment's id is its
    smallest user id, and its top item is the one with the highest predicted rating for its centroid. Centroids
    are initialized by k-means on at most ``sample_rows`` distinct vectors, then refined on all users.
    """
    users = model.factors("user")
    points = freeze(
        users.groupBy("features").agg(
            F.count("*").alias("n"), F.min("id").alias("first")
        )
    )
    sample = sample_by_lowest_hash(
        points, F.xxhash64(F.lit(seed), "first"), sample_rows, points.count()
    ).toArrow()
    centroids = _fit_k_means(
        to_matrix(sample["features"], model.rank),
        sample["n"].to_numpy(),
        n_segments,
        seed,
    )

    def collect_cluster_stats(current: np.ndarray, previous: np.ndarray) -> list:
        assigned = points.withColumns(
            {
                "cluster": _nearest_centroid(current),
                "earlier": _nearest_centroid(previous),
            }
        )
        totals = assigned.groupBy("cluster").agg(
            F.min("first").alias("segment"),
            F.sum("n").alias("n"),
            vector_sum("features", model.rank, weight="n").alias("sum"),
            F.expr("sum(if(cluster = earlier, 0, n)) AS moved"),
        )
        return sorted(totals.collect())

    clusters = collect_cluster_stats(centroids, centroids)
    converged = not clusters
    for _ in range(_MAX_FULL_ITERATIONS if clusters else 0):
        # Round to float32 so that nondeterministic summation order doesn't change assignments between runs.
        means = (
            np.array([np.divide(row.sum, row.n) for row in clusters])
            .astype(np.float32)
            .astype(float)
        )
        new_clusters = collect_cluster_stats(means, centroids)
        converged = sum(
            row.moved for row in new_clusters
        ) <= _CONVERGENCE_FRACTION * sum(row.n for row in new_clusters)
        if converged or len(new_clusters) < len(clusters):
            break
        centroids, clusters = means, new_clusters
    if not converged:
        log.warning(
            "the segments haven't settled: the passes ran out, or another would leave a segment empty"
        )

    means = [np.divide(row.sum, row.n).tolist() for row in clusters]
    rows = (
        (*row[:3], mean, item)
        for row, mean, item in zip(
            clusters, means, _find_top_items(model, means), strict=True
        )
    )
    schema = "cluster bigint, segment bigint, n_users bigint, centre array<double>, top_item_id bigint"
    segments = create_small_dataframe(users.sparkSession, rows, schema)
    segment_lookup = LookupTable(segments, "cluster", 8 * model.rank + 48)
    assigned = join_lookups(
        users.withColumn("cluster", _nearest_centroid(centroids)), segment_lookup
    )
    assigned = assigned.withColumn(
        "offset", linear_combination(1, "features", -1, "centre")
    ).withColumnRenamed("id", "user_id")
    distance = norm("offset", model.rank).alias("distance")
    return assigned.select(
        "user_id", "segment", "n_users", distance, "top_item_id"
    ), segments.drop("cluster")


def _find_top_items(
    model: FactorModel, centroids: list[list[float]]
) -> list[int | None]:
    scores = (
        " + ".join(f"{scalar(x)} * features[{dim}]" for dim, x in enumerate(centroid))
        for centroid in centroids
    )
    top_item_exprs = (f"min(struct(-({score}) AS behind, id)).id" for score in scores)
    return list(
        model.factors("item").selectExpr("count(*)", *top_item_exprs).collect()[0][1:]
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @F.arrow_udf("bigint")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(
                to_matrix(vectors, centroids.shape[1]), centroids
            ).argmin(axis=0)
        )

    return nearest("features")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.einsum("ij,ij->i", offsets := points - centroid, offsets)
            for centroid in centroids
        ]
    )


def _fit_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit centroids to distinct, weighted points with greedy k-means++ and Lloyd's algorithm. No cluster is empty."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    centroids = points[:1]
    while len(centroids) < k:
        costs = _squared_distances(points, centroids).min(axis=0)
        candidates = points[
            rng.choice(len(points), 8, p=costs * weights / (costs @ weights))
        ]
        centroids = np.vstack(
            [
                centroids,
                candidates[
                    np.argmin(
                        np.minimum(costs, _squared_distances(points, candidates))
                        @ weights
                    )
                ],
            ]
        )
    new_centroids = centroids
    for _ in range(_MAX_SAMPLE_ITERATIONS):
        member_weights = (
            _squared_distances(points, new_centroids).argmin(axis=0)
            == np.arange(k)[:, None]
        ) * weights
        if not member_weights.any(axis=1).all():
            break
        centroids = new_centroids
        new_centroids = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
    return centroids
