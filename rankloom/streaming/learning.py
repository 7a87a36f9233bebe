"""Online learning jobs that update the model as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.model import VECTORS_SCHEMA, FactorModel, distinct_ids
from rankloom.operators.factors import side_mean
from rankloom.operators.scoring import take_bounded_step, filter_covered_ratings
from rankloom.operators.sequences import adapt_users
from rankloom.sources.folders import Folder, freeze
from rankloom.sources.versions import IncrementalTable, Tables
from rankloom.stores import ModelStore
from rankloom.streaming.job import StreamJob


class LearningJob(StreamJob):
    """Base class for jobs whose ``store`` is initialized from ``start`` and always holds a consistent model."""

    def __init__(self, spark: SparkSession, path: str, start: FactorModel):
        super().__init__(spark, path)
        self.store = ModelStore(self.versions, start.rank)
        schema = "side string, id bigint, n_events bigint"
        self._counts = IncrementalTable(self.versions, "counts", schema, self._totals)
        if self.versions.latest() is None:
            self.versions.publish(self.store.replaced_by(start))

    def read(self) -> DataFrame:
        """Return ``(side, id, n_events, features)``: the current model with the training event count per id."""
        joined_df = self.store.model().vectors.join(
            self._counts.read(), ["side", "id"], "left"
        )
        return joined_df.selectExpr(
            "side", "id", "nvl(n_events, 0) AS n_events", "features"
        )

    def _upsert(self, updates_df: DataFrame) -> Tables:
        updates_df = freeze(updates_df)
        model_delta = FactorModel(
            updates_df.select("side", "id", "features"), self.store.rank
        )
        return self.store.changed_by(model_delta) | self._counts.changed_by(
            updates_df.select("side", "id", "n_events")
        )

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return df.groupBy("side", "id").agg(F.sum("n_events").alias("n_events"))


class UserAdaptation(LearningJob):
    """Updates a known user's vector on each of their ratings, keeping the item vectors fixed.

    Batches must arrive in ``received_at`` order; the result is then independent of batch boundaries. A boundary
    can split events with the same timestamp, so events at the latest timestamp stay open: they are stored with
    their users' vectors from before that timestamp and replayed with the next batch.
    """

    _EVENTS = "event_id bigint, user_id bigint, item_id bigint, rating double, received_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: FactorModel,
        lr: float = 0.01,
        reg: float = 0.1,
    ):
        super().__init__(spark, path, start)
        self.lr = lr
        self.penalty = reg / max(start.sizes["user"], 1)
        self._open_events = IncrementalTable(self.versions, "open_events", self._EVENTS)
        self._open_users = IncrementalTable(self.versions, "open_users", VECTORS_SCHEMA)

    def changes(self, batch_df: DataFrame, scratch: Folder) -> Tables:
        replayed_df = self._open_events.read()
        events = replayed_df.union(batch_df.select(replayed_df.columns))
        max_received_at = events.agg(F.max(F.unix_micros("received_at"))).collect()[0][
            0
        ]
        is_open = F.unix_micros("received_at") == F.lit(max_received_at)
        stored_vectors = self.store.model(distinct_ids(events)).vectors
        base_model = self._overridden(stored_vectors, self._open_users.read())
        finalized_model = self._adapted(base_model, events.filter(~is_open))
        current_model = self._adapted(finalized_model, events.filter(is_open))

        user_events = filter_covered_ratings(events, base_model).selectExpr(
            "'user' AS side", "user_id AS id", "event_id", "received_at"
        )
        flagged_df = user_events.join(
            replayed_df.selectExpr("event_id", "true AS counted"), "event_id", "left"
        )
        counts = flagged_df.groupBy("side", "id").agg(
            F.count_if(F.isnull("counted")).alias("n_events")
        )
        return (
            self._upsert(counts.join(current_model.vectors, ["side", "id"]))
            | self._open_events.replaced_by(events.filter(is_open))
            | self._open_users.replaced_by(
                finalized_model.vectors.join(
                    user_events.filter(is_open), ["side", "id"], "semi"
                )
            )
        )

    def _adapted(self, model: FactorModel, events: DataFrame) -> FactorModel:
        updated_users = adapt_users(events, model, self.lr, self.penalty)
        return self._overridden(
            model.vectors, updated_users.selectExpr("'user' AS side", "id", "features")
        )

    def _overridden(self, vectors: DataFrame, updates_df: DataFrame) -> FactorModel:
        joined_df = vectors.join(
            updates_df.withColumnRenamed("features", "newer"), ["side", "id"], "left"
        )
        return FactorModel(
            freeze(
                joined_df.selectExpr("side", "id", "nvl(newer, features) AS features")
            ),
            self.store.rank,
        )


class OnlineTraining(LearningJob):
    """Takes one gradient descent step per batch on users and items. New ids are initialized to their side's mean."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: FactorModel,
        lr: float = 0.1,
        reg: float = 0.01,
    ):
        super().__init__(spark, path, start)
        self.lr, self.reg = lr, reg
        self._newcomer = side_mean(start)

    def changes(self, batch_df: DataFrame, scratch: Folder) -> Tables:
        ids = distinct_ids(batch_df)
        joined_df = ids.join(self.store.model(ids).vectors, ["side", "id"], "left")
        vectors = freeze(
            joined_df.withColumn("features", F.coalesce("features", self._newcomer))
        )
        updates_df = take_bounded_step(
            batch_df, FactorModel(vectors, self.store.rank), self.lr, self.reg
        )
        return self._upsert(updates_df.withColumnRenamed("n_ratings", "n_events"))
