"""Running aggregates for a fixed model over the rating stream. Sums are additive, so late events are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.vectors import vector_sum
from rankloom.model import FactorModel
from rankloom.operators.scoring import compute_factor_gradients, score
from rankloom.sources.folders import Folder
from rankloom.sources.versions import IncrementalTable, Tables
from rankloom.streaming.job import StreamJob

# The UTC date of an event, regardless of the session time zone.
_RATED_DAY_EXPR = (
    "date_from_unix_date(int(floor(unix_seconds(rated_at) / 86400))) AS rated_day"
)


class DailyError(StreamJob):
    """Tracks the rating count, scored rating count and mean squared error per event-time day."""

    def __init__(self, spark: SparkSession, path: str, model: FactorModel):
        super().__init__(spark, path)
        self.model = model.for_lookups()
        schema = "rated_day date, n_events bigint, n_scored bigint, error double"
        self._days = IncrementalTable(self.versions, "days", schema, self._totals)

    def changes(self, batch_df: DataFrame, scratch: Folder) -> Tables:
        scored_df = score(
            batch_df.filter("rated_at IS NOT NULL"),
            self.model.narrowed_to(batch_df),
            on_missing="null",
        )
        metric_exprs = (
            "1L AS n_events",
            "nvl2(residual, 1L, 0L) AS n_scored",
            "residual * residual AS error",
        )
        return self._days.changed_by(
            self._totals(scored_df.selectExpr(_RATED_DAY_EXPR, *metric_exprs))
        )

    def read(self) -> DataFrame:
        return self._days.read().selectExpr(
            "rated_day", "n_events", "n_scored", "try_divide(error, n_scored) AS mse"
        )

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return df.groupBy("rated_day").agg(
            *(F.sum(name).alias(name) for name in df.columns[1:])
        )


class ItemGradients(StreamJob):
    """Accumulates each item's descent direction for use with ``scoring.apply_update``."""

    def __init__(self, spark: SparkSession, path: str, model: FactorModel):
        super().__init__(spark, path)
        self.model = model.for_lookups()
        schema = "id bigint, n_ratings bigint, gradient array<double>"
        self._gradients = IncrementalTable(
            self.versions, "gradients", schema, self._totals
        )

    def changes(self, batch_df: DataFrame, scratch: Folder) -> Tables:
        gradients = compute_factor_gradients(
            batch_df, self.model.narrowed_to(batch_df), ["item"]
        )
        return self._gradients.changed_by(
            gradients.select("id", "n_ratings", "gradient")
        )

    def read(self) -> DataFrame:
        return self._gradients.read()

    def _totals(self, df: DataFrame) -> DataFrame:
        gradient = vector_sum("gradient", self.model.rank).alias("gradient")
        return df.groupBy("id").agg(F.sum("n_ratings").alias("n_ratings"), gradient)
