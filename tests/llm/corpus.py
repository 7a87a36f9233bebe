"""Synthetic text and small DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rankloom.sources.tables import create_small_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMNS = "row doc key id digest words line form shard host path page names site cut spans edits fingerprint".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé xi yo zü ña".split()


def generate_words(seed: Hashable, n: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(n)
    ]


def generate_text(seed: Hashable, n: int) -> str:
    return " ".join(generate_words(seed, n))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def read(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet")
        .select(columns)
        .to_pylist()
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def preserves_conflicting_columns(rows: Iterable, but: Sequence[str] = ()) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, "a.b")
        if name not in but
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                component_by_node[a] | component_by_node[b],
                component_by_node[a] | component_by_node[b],
            )
    return component_by_node


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
