"""Folders on any file system that Spark can reach, and working space under ``spark.checkpoint.dir``."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A path wrapper that provides the file system operations missing from the DataFrame API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self) -> Any:
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> Folder:
        """This folder with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.qualified.hadoop_path.getParent().toString())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def n_bytes(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(
            self.hadoop_path, self._hadoop("fs.GlobFilter")(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame over the written files. Fails if the folder exists."""
        rows.write.parquet(self.path, partitionBy=list(partition_by) or None)
        written_df = self.read(rows.schema)
        return written_df.select(rows.columns) if partition_by else written_df

    def read(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename(target)

    def rename(self, target: Folder) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_json(self, name: str) -> dict | None:
        """Read a file written by ``write_json``, or return None if it doesn't exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self.file_system.open(file.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")


class OwnedFolder(Folder):
    """A folder with a unique generated name. Only these folders support deletion, as they have no other owner."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex[:16]}"
        )

    def remove(self) -> None:
        self.file_system.delete(self.hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self.file_system.deleteOnExit(self.hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new scratch folder on storage shared by all executors."""
    return OwnedFolder(Folder(spark, _get_shared_root(spark)), prefix)


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the output folder at ``path``, defaulting to a new scratch folder on shared storage."""
    return Folder(spark, path or create_scratch_folder(spark, prefix).path)


def freeze(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_root = OwnedFolder(Folder(spark, tempfile.gettempdir()), "rankloom")
    temp_root.file_system.mkdirs(
        temp_root.hadoop_path, temp_root._hadoop("fs.permission.FsPermission")("700")
    )
    temp_root.remove_at_exit()
    sc.setCheckpointDir(temp_root.path)
    return sc.getCheckpointDir()
