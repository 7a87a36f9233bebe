"""Hash-bucketed tables that support shuffle-free reads or file pruning by key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.settings import DATABASE
from rankloom.sources.folders import Folder

_INDEX_FILE = "_buckets.json"
# With this many candidate keys per partition, the probability that a partition gets no key is negligible.
_TRIES_PER_PARTITION = 40


def find_partition_keys(spark: SparkSession, n_partitions: int) -> list[int]:
    """Return one ``int`` key per partition that Spark's hash partitioning maps to that partition.

    Sequential keys would collide and leave about a third of the partitions empty.
    """
    candidates_df = spark.range(
        n_partitions * _TRIES_PER_PARTITION, numPartitions=1
    ).selectExpr("int(id) AS key")
    key_by_partition = dict(
        candidates_df.groupBy(F.pmod(F.hash("key"), n_partitions))
        .agg(F.min("key"))
        .collect()
    )
    return [key_by_partition[partition] for partition in range(n_partitions)]


@dataclass(frozen=True)
class BucketSpec:
    """Native Spark bucketing on one ``column``, which preserves a table's partitioning when it is read back."""

    column: str
    n_partitions: int

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        """Read a bucketed table from a folder, or from all folders that match a glob pattern."""
        spark = folder.spark
        location = folder.qualified.path.replace("\\", "\\\\").replace("'", "\\'")
        storage_clause = f"CLUSTERED BY ({self.column}) INTO {self.n_partitions} BUCKETS LOCATION '{location}'"
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {storage_clause}"
            )
            return spark.table(table_name)


@dataclass(frozen=True)
class BucketedTable:
    """A DataFrame to write with a ``BucketSpec`` and Parquet ``options``. The write doesn't shuffle the rows."""

    rows: DataFrame
    clustering: BucketSpec
    sort_by: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)

    def save(self, folder: Folder) -> None:
        writer = self.rows.write.bucketBy(
            self.clustering.n_partitions, self.clustering.column
        )
        writer = writer.sortBy(*self.sort_by) if self.sort_by else writer
        with _temp_catalog_table(self.rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=folder.qualified.path, **self.options
            )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The tables are external, so dropping one keeps its files.
    """
    table_name = f"spark_catalog.{spark.conf.get(DATABASE, 'default')}.rankloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class IndexedTable:
    """A DataFrame to write with a ``FileIndex``.

    ``bucket`` is a SQL expression over the key columns, with values from 0 to ``n_buckets - 1``.
    Each bucket is written to its own file. Other readers see an ordinary Parquet table.
    """

    rows: DataFrame
    bucket: str
    n_buckets: int
    partition_by: Sequence[str] = ()

    def save(self, folder: Folder) -> None:
        bucket_col = F.expr(self.bucket).cast("int")
        folder.write(
            self.rows.repartitionById(self.n_buckets, bucket_col), self.partition_by
        )
        bucket_files_df = (
            folder.read(self.rows.schema)
            .select(bucket_col, "_metadata.file_name")
            .distinct()
        )
        folder.write_json(
            _INDEX_FILE,
            {"bucket": self.bucket, "files": sorted(bucket_files_df.collect())},
        )


@dataclass(frozen=True)
class FileIndex:
    """A mapping from buckets to a table's data ``files``. It is no larger than Spark's own file listing."""

    table: DataFrame
    bucket: str
    files: list[tuple[int, str]]

    @classmethod
    def of(cls, folder: Folder, schema: StructType | str) -> FileIndex | None:
        """Load the index of the table in ``folder``, or return None if it was written without one."""
        metadata = folder.read_json(_INDEX_FILE)
        return metadata and cls(folder.read(schema), **metadata)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows of the files that may contain the given keys, pruning the other files."""
        matching_buckets = {
            bucket for (bucket,) in keys_df.selectExpr(self.bucket).distinct().collect()
        }
        file_names = ", ".join(
            repr(name) for bucket, name in self.files if bucket in matching_buckets
        )
        return self.table.filter(
            f"_metadata.file_name IN ({file_names})" if file_names else "false"
        )
