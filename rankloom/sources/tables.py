"""The input tables of a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FACTORS_SCHEMA = "id bigint, features array<double>"
LINES_SCHEMA = "line_id bigint, file_name string, line string"
EVENTS_SCHEMA = "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp, received_at timestamp"

SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "rating_csv_lines": LINES_SCHEMA,
    "rating_dat_lines": LINES_SCHEMA,
    "rating_events": EVENTS_SCHEMA,
    "drift_events": EVENTS_SCHEMA,
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp",
    "user_factors": FACTORS_SCHEMA,
    "item_factors": FACTORS_SCHEMA,
    "user_factor_updates": "update_id bigint, user_id bigint, features array<double>, written_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if there is one to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files under ``path`` with the schema of table ``name``, oldest file first."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as a loss log.

    The rows are passed as an Arrow table, so reading them does not need a Python worker.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        1
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session of the same application, so it is planned with that session's config.

    A union takes the session of its first input, and the optimizer prunes that input if it is empty.
    """
    empty_df = (
        spark.range(0)
        .where("false")
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
    )
    return empty_df.union(df)
