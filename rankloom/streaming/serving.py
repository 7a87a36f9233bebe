"""Jobs that score prediction requests and evaluate the predictions against later ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.literals import is_in_sql
from rankloom.model import FactorModel
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.ratings import (
    compute_mean_ratings,
    global_mean_expr,
    filter_valid_ratings,
)
from rankloom.operators.scoring import score
from rankloom.operators.sequences import match_latest_request
from rankloom.operators.windows import get_latest_per_key
from rankloom.settings import ResourceLimits
from rankloom.sources.folders import Folder, freeze
from rankloom.sources.versions import IncrementalTable, Tables
from rankloom.streaming.job import StreamJob


class RequestScoring(StreamJob):
    """Appends one model prediction per request, falling back to the item's mean rating, then the global mean."""

    def __init__(
        self, spark: SparkSession, path: str, model: FactorModel, ratings: DataFrame
    ):
        super().__init__(spark, path)
        self.model = model.for_lookups()
        item_means = freeze(compute_mean_ratings(ratings, ["item"]))
        self._item_means = LookupTable(
            item_means.selectExpr("id AS item_id", "mean AS item_mean"), "item_id"
        )
        self._overall_mean = global_mean_expr(item_means)
        schema = "request_id bigint, prediction double, basis string"
        self._predictions = IncrementalTable(self.versions, "predictions", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("request_id", "user_id", "item_id").dropDuplicates(
            ["request_id"]
        )

    def changes(self, batch_df: DataFrame, scratch: Folder) -> Tables:
        item_means = self._item_means
        if item_means.for_broadcast is None:
            item_means = item_means.only(
                LookupTable(batch_df.select("item_id").distinct(), "item_id")
            )
        scored_df = score(
            join_lookups(batch_df, item_means, how="left"),
            self.model.narrowed_to(batch_df),
            on_missing="null",
        )
        prediction = F.coalesce("prediction", "item_mean", self._overall_mean).alias(
            "prediction"
        )
        basis = F.expr(
            "nvl2(prediction, 'model', nvl2(item_mean, 'item_mean', 'global_mean')) AS basis"
        )
        return self._predictions.changed_by(
            scored_df.select("request_id", prediction, basis)
        )

    def read(self) -> DataFrame:
        return self._predictions.read()


class RequestFeedback(StreamJob):
    """Matches each rating to the latest request for its user-item pair, regardless of arrival order.

    The input stream is ``timeline(requests, events)``. A stream-stream join would need a watermark, which drops
    late rows, so the timeline is stored as a table instead. Each batch reads back only its candidate matches, by
    pair and period, and updates a match when a more recent eligible request arrives.
    """

    _TIMELINE = "user_id bigint, item_id bigint, at timestamp, is_event boolean, id bigint, rating double"
    _MATCHES = "event_id bigint, requested_at timestamp, request_id bigint, rating double, residual double"
    _ORDER = ("is_event", "period")
    _KEY_BYTES = 80

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: FactorModel,
        within: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, path)
        self.model = model.for_lookups()
        self.within = within
        schema = f"{self._TIMELINE}, period bigint"
        self._seen = IncrementalTable(
            self.versions, "timeline", schema, sort_by=self._ORDER
        )
        self._matches = IncrementalTable(
            self.versions, "matches", self._MATCHES, self._best
        )

    @staticmethod
    def timeline(requests: DataFrame, events: DataFrame) -> DataFrame:
        """Union requests and rating events, dropping invalid ratings and rows with a null join key or timestamp."""
        join_keys = ("user_id", "item_id")
        requests_df = requests.selectExpr(
            *join_keys, "requested_at AS at", "false AS is_event", "request_id AS id"
        )
        ratings_df = filter_valid_ratings(events).selectExpr(
            *join_keys, "rated_at AS at", "true AS is_event", "event_id AS id", "rating"
        )
        return ratings_df.unionByName(requests_df, allowMissingColumns=True).dropna(
            subset=[*join_keys, "at"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Bucket time by the match window, so a request and its rating fall in the same or adjacent periods.
        return stream_df.withColumn(
            "period",
            F.expr(f"unix_micros(at) div {self.within // timedelta(microseconds=1)}L"),
        )

    def changes(self, batch_df: DataFrame, scratch: Folder) -> Tables:
        df = batch_df.withColumn("is_new", F.lit(True))
        if self.versions.latest():
            df = df.unionByName(
                self._earlier_partners(batch_df).withColumn("is_new", F.lit(False))
            )
        # Deduplicate once and reuse the result for both matching and storage.
        timeline = freeze(
            df.groupBy(batch_df.columns).agg(F.bool_and("is_new").alias("is_new"))
        )
        matched_df = freeze(
            match_latest_request(timeline.drop("period", "is_new"), self.within)
        )
        scored_df = score(
            matched_df, self.model.narrowed_to(matched_df), on_missing="null"
        ).selectExpr(
            "id AS event_id", "requested_at", "request_id", "rating", "residual"
        )
        # Sort so that later batches can skip most periods using Parquet min/max statistics.
        new_rows_df = (
            timeline.filter("is_new").drop("is_new").sortWithinPartitions(*self._ORDER)
        )
        return self._seen.changed_by(new_rows_df) | self._matches.changed_by(scored_df)

    def read(self) -> DataFrame:
        return self._matches.read().drop("requested_at")

    def _earlier_partners(self, batch_df: DataFrame) -> DataFrame:
        """Return stored requests that may precede the batch's events, and stored events that may follow its requests.

        Stored rows are already matched with each other, and ``_best`` keeps those matches unless a later request
        supersedes them.
        """
        key_exprs = (
            "NOT is_event AS is_event",
            "explode(array(period, period + if(is_event, -1, 1))) AS period",
        )
        lookup_keys = batch_df.selectExpr("user_id", "item_id", *key_exprs)
        counts = lookup_keys.groupBy("is_event", "period").count().collect()
        request_filter = is_in_sql(
            "period", [row.period for row in counts if not row.is_event]
        )
        event_filter = is_in_sql(
            "period", [row.period for row in counts if row.is_event]
        )
        candidates_df = self._seen.read().filter(
            f"(is_event AND {event_filter}) OR (NOT is_event AND {request_filter})"
        )
        can_broadcast = (
            sum(row["count"] for row in counts) * self._KEY_BYTES
            <= ResourceLimits.of(self.spark).broadcast_bytes
        )
        return candidates_df.join(
            lookup_keys.distinct().hint("broadcast" if can_broadcast else "merge"),
            lookup_keys.columns,
            "semi",
        )

    @staticmethod
    def _best(matches: DataFrame) -> DataFrame:
        return get_latest_per_key(matches, ["event_id"], ["requested_at", "request_id"])
