"""Session-configured resource limits used to choose execution plans, and SparkSession helpers."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.rankloom.broadcastBytes"
TASK_ROWS = "spark.rankloom.taskRows"
BUCKET_BYTES = "spark.rankloom.bucketBytes"
DATABASE = "spark.rankloom.database"

# Below this row count, launch overhead dominates a task's run time, so further splitting doesn't help.
_SMALL_TASK_ROWS = 20_000

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class ResourceLimits:
    """Limits on broadcast size, rows per task, bytes per lookup bucket file, and parallelism."""

    broadcast_bytes: int
    task_rows: int
    bucket_bytes: int
    cores: int
    shuffle_partitions: int

    @classmethod
    def of(cls, spark: SparkSession) -> ResourceLimits:
        return cls(
            broadcast_bytes=int(spark.conf.get(BROADCAST_BYTES, str(64 << 20))),
            task_rows=int(spark.conf.get(TASK_ROWS, "1000000")),
            bucket_bytes=int(spark.conf.get(BUCKET_BYTES, str(4 << 20))),
            cores=spark.sparkContext.defaultParallelism,
            shuffle_partitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def tasks_for(self, n_rows: int) -> int:
        """Return the number of tasks needed to use every core and keep each task within ``task_rows``."""
        return max(self.cores, math.ceil(n_rows / self.task_rows))

    def group_rows(self, n_rows: int) -> int:
        """Return the skew threshold for ``n_rows`` total rows. Larger groups are split to avoid straggler tasks."""
        return min(
            self.task_rows, max(_SMALL_TASK_ROWS, math.ceil(n_rows / self.cores))
        )


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Return a copy of the session with config ``overrides`` applied, leaving the original unchanged."""
    session = spark.newSession()
    # Disable artifact isolation so that the sessions share generated code and Python workers.
    merged_conf = (
        spark.conf.getAll
        | {"spark.sql.artifact.isolation.enabled": "false"}
        | overrides
    )
    for key, value in merged_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def build_session(
    app_name: str = "rankloom", master: str | None = None, **conf: str
) -> SparkSession:
    """Get or create a session with the config the jobs are tuned for. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Streaming state holds every event id, so keep it on disk rather than on the heap.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            # Recording a Python call site for every column expression slows down iterative jobs.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **conf,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
