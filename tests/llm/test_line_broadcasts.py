"""Test that fuzzy line matching broadcasts only narrow tables, one small batch at a time."""

from __future__ import annotations

import pytest

from rankloom.llm import tables


@pytest.fixture
def broadcasts(spark, monkeypatch):
    """Record the columns and row count of each DataFrame that receives a broadcast hint."""
    dataframe_cls, recorded = type(spark.range(0)), []
    original_hint = dataframe_cls.hint

    def recording_hint(df, name):
        if name == "broadcast":
            recorded.append((df.columns, df.count()))
        return original_hint(df, name)

    monkeypatch.setattr(dataframe_cls, "hint", recording_hint)
    return recorded


@pytest.mark.parametrize("how", ["inner", "semi"])
def test_table_over_broadcast_limit_is_broadcast_in_batches(
    spark, set_limits, broadcasts, how
):
    table = tables.store(spark.range(0, 900, 3), "keys")
    set_limits(task_rows=1_000_000, broadcast_bytes=table.n_bytes // 3)
    batches = tables.join_table_in_batches(
        spark.range(900), table, "id", how, n_turns=8
    )
    assert sorted(row.id for batch in batches for row in batch.collect()) == list(
        range(0, 900, 3)
    )
    sizes = [n_rows for _, n_rows in broadcasts]
    assert len(sizes) == 3 and sum(sizes) == 300 and max(sizes) < 130
