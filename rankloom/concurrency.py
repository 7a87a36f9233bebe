"""Run independent Spark actions concurrently to use executor cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_MAX_WORKERS = 4


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _DEFAULT_MAX_WORKERS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The actions inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(min(max_workers, _DEFAULT_MAX_WORKERS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
