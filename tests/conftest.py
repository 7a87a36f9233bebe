from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rankloom.settings import BROADCAST_BYTES, TASK_ROWS, build_session
from tests import samples

# These settings reduce Spark's fixed overhead, which dominates the runtime on tiny tables.
_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1"
    ),
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("rankloom tests", "local[4]", **_TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest shared dataset."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a shared dataset large enough for evaluating accuracy."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a skewed dataset with many edge cases, where one user and one item each have a third of the ratings."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("skewed"), samples.make_skewed_tables()
    )


@pytest.fixture
def set_limits(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Provide a function that lowers the size limits, so small tables use the query plans meant for large ones."""

    def apply_limits(task_rows: int, broadcast_bytes: int | None = None) -> None:
        spark.conf.set(TASK_ROWS, task_rows)
        if broadcast_bytes is not None:
            spark.conf.set(BROADCAST_BYTES, broadcast_bytes)

    yield apply_limits
    spark.conf.unset(TASK_ROWS)
    spark.conf.unset(BROADCAST_BYTES)
