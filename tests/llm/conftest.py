from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import get_executed_plan


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest, set_limits: Callable[..., None]
) -> None:
    """Run a test twice: with the broadcast plans for small tables and with the shuffle plans for large ones."""
    if request.param == "shuffle":
        set_limits(task_rows=7, broadcast_bytes=-1)


@pytest.fixture
def no_python_workers(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the test if the plan of any Parquet write uses Python workers, a Cartesian product or a nested loop join."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    yield
    assert plans
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
