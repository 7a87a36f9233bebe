"""The rating matrix for one training run, with its statistics and scratch storage."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators.ratings import RATING_COLUMNS, degrees, summarize_degrees
from rankloom.settings import ResourceLimits, clone_session
from rankloom.sources.folders import Folder, OwnedFolder, create_scratch_folder
from rankloom.sources.tables import rebind_to_session
from rankloom.training.layout import RatingLayout, ensure_rating_id

log = logging.getLogger(__name__)

# Preserve partitioning across table scans and unions so that resident vectors are never shuffled.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.unionOutputPartitioning": "true",
}
# A run builds hundreds of query plans with no filters to infer. Verbose explain output would also slow it down.
_FAST_PLANNING_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
# Without this, shuffle files from every epoch stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Cap the Arrow batch size: a row can hold thousands of values, and a task copies each batch while unpacking it.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


@dataclass(frozen=True)
class MatrixProfile:
    n_ratings: int
    n_users: int
    n_items: int
    max_user_id: int | None
    max_item_id: int | None
    max_user_degree: int
    max_item_degree: int

    def n_ids(self, side: str) -> int:
        return self.n_users if side == "user" else self.n_items

    def max_degree(self, side: str) -> int:
        return self.max_user_degree if side == "user" else self.max_item_degree

    def safe_rate(self, max_rate: float = 0.01) -> float:
        """Return a stable learning rate for summed gradients, whose magnitude grows with the maximum degree."""
        return min(max_rate, 0.5 / max(self.max_user_degree, self.max_item_degree, 1))


class RatingMatrix:
    """Valid ratings materialized on shared storage, with summary statistics. Use as a context manager.

    The ratings are written once, unless they are a ``RatingLayout`` or ``is_table`` marks them as already stored.
    A ``rating_id`` column of any sortable type defines the row order; if it is missing, ids are assigned in
    input order. On exit, every table and cache created through this object is released.
    Training queries run in a separate ``session``, so the configuration of the caller's ``spark`` is unchanged.
    """

    def __init__(self, ratings: DataFrame | RatingLayout, is_table: bool = False):
        self.layout = ratings if isinstance(ratings, RatingLayout) else None
        ratings, self.row_key = (
            (self.layout.ratings, self.layout.row_key)
            if self.layout
            else ensure_rating_id(ratings)
        )
        ratings = ratings.select("rating_id", *RATING_COLUMNS)
        self.spark = ratings.sparkSession
        self.limits = ResourceLimits.of(self.spark)
        self._tables: dict[DataFrame, OwnedFolder] = {}
        self._cached: list[DataFrame] = []
        with ExitStack() as self._cleanup:
            self.scratch = self._cleanup.enter_context(
                create_scratch_folder(self.spark, "training")
            )
            self._cleanup.callback(self._uncache_all)
            stored_df = (
                ratings
                if self.layout or is_table
                else (self.scratch / "ratings").write(ratings)
            )
            n_ratings = self.layout.n_ratings if self.layout else stored_df.count()
            self.session = _create_training_session(
                self.spark, self.limits.tasks_for(n_ratings)
            )
            self.ratings = rebind_to_session(self.session, stored_df)
            self.degrees = self.cache(
                self.derived("degrees", None, lambda: degrees(self.ratings))
            )
            self.profile = MatrixProfile(*summarize_degrees(self.degrees).collect()[0])
            self._cleanup = self._cleanup.pop_all()
        log.info("%s", self.profile)

    def derived(
        self, name: str, spec: object, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a DataFrame derived from the ratings and ``spec``. A stored layout persists it for later runs."""
        return (
            rebind_to_session(
                self.session, self.layout.keep(name, spec, build).table(name)
            )
            if self.layout
            else build()
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in scratch storage to truncate its lineage."""
        folder = OwnedFolder(Folder(self.session, self.scratch.path), "table")
        stored_df = folder.write(df)
        self._tables[stored_df] = folder
        return stored_df

    def drop(self, table: DataFrame | None) -> None:
        """Delete a table created by ``table()`` before the run ends. Any other input is ignored."""
        if table in self._tables:
            self._tables.pop(table).remove()

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until ``uncache`` or the end of the run. Spark recomputes partitions lost with an executor."""
        self._cached.append(df.persist())
        return df

    def uncache(self, df: DataFrame) -> None:
        self._cached.remove(df.unpersist())

    def _uncache_all(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def _free_cached_shuffles(self) -> None:
        """Release the caches and their shuffle files, which otherwise hold two copies of the ratings until GC."""
        rdds = [df.select("*").rdd for df in self._cached]
        self._uncache_all()
        for rdd in rdds:
            # Traverse the full lineage first, because Spark only cleans dependencies it has already resolved.
            rdd.toDebugString()
            rdd.cleanShuffleDependencies(blocking=True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, kind: type | None, *error: object) -> None:
        with self._cleanup:
            if kind is None and self.profile.n_ratings > self.limits.task_rows:
                self._free_cached_shuffles()


def _create_training_session(
    spark: SparkSession, shuffle_partitions: int
) -> SparkSession:
    """Clone the caller's session, sizing shuffles from the rating count instead of by adaptive query execution.

    AQE has nothing to improve when exact counts are known. It would only replan after every shuffle and hide the
    partitioning of a cache that has not been materialized yet.
    """
    overrides = (
        _BUCKETED_SCAN_CONF
        | _FAST_PLANNING_CONF
        | _SHUFFLE_CLEANUP_CONF
        | _ARROW_BATCH_CONF
    )
    if spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        overrides |= {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
        }
    return clone_session(spark, overrides)
