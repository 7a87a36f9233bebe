"""Streaming ingestion of ratings from files and from the live event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.functions.grid import stratum_index
from rankloom.sources.folders import Folder
from rankloom.sources.text import parse_lines
from rankloom.sources.versions import Tables
from rankloom.stores import RatingStore
from rankloom.streaming.job import StreamJob, start_writer


class FileIngest:
    """Appends the lines of rating files to a table partitioned by stratum.

    Malformed lines go to a dedicated partition, so Spark's file sink commits a batch's ratings and
    quarantined lines atomically and exactly once.
    """

    _QUARANTINE = -1
    _SCHEMA = (
        "user_id bigint, item_id bigint, rating double, file_name string, "
        "line string, reject_reason string, stratum int"
    )

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "csv", blocks: int = 3
    ):
        self.folder = Folder(spark, path)
        self.file_format = file_format
        self.blocks = blocks

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest ``sources.text.stream_lines``, triggering every ``interval``. Without one, stop once caught up."""
        is_malformed = F.isnotnull("reject_reason")
        stratum = F.when(is_malformed, self._QUARANTINE).otherwise(
            stratum_index(self.blocks)
        )
        parsed_df = parse_lines(lines, self.file_format).withColumns(
            {"line": F.when(is_malformed, F.col("line")), "stratum": stratum}
        )
        writer = parsed_df.writeStream.format("parquet").partitionBy("stratum")
        return start_writer(
            writer.option("path", (self.folder / "ratings").path), self.folder, interval
        )

    def read(self) -> DataFrame:
        """Return ``(user_id, item_id, rating, file_name, stratum)`` for the valid lines ingested so far."""
        return (
            self._table()
            .filter(f"stratum != {self._QUARANTINE}")
            .drop("line", "reject_reason")
        )

    def quarantine(self) -> DataFrame:
        """Return ``(file_name, line, reject_reason)`` for the malformed lines ingested so far."""
        return (
            self._table()
            .filter(f"stratum = {self._QUARANTINE}")
            .select("file_name", "line", "reject_reason")
        )

    def receipts(self) -> DataFrame:
        """Return ingestion statistics per file and stratum, for reconciliation against the sender's totals."""
        return (
            self.read()
            .groupBy("file_name", "stratum")
            .agg(
                F.count("*").alias("n_ratings"),
                F.avg("rating").alias("mean_rating"),
                F.max("user_id").alias("max_user_id"),
                F.max("item_id").alias("max_item_id"),
            )
        )

    def _table(self) -> DataFrame:
        return (self.folder / "ratings").read(self._SCHEMA)


class LiveRatings(StreamJob):
    """Upserts the latest rating per user-item pair. The merge deduplicates events, so no streaming state is needed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = RatingStore(self.versions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("received_at")

    def changes(self, batch_df: DataFrame, scratch: Folder) -> Tables:
        return self.store.changed_by(batch_df)

    def read(self) -> DataFrame:
        return self.store.read().selectExpr(
            "user_id", "item_id", "rating", "rated_at", "source_id AS event_id"
        )
