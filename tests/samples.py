"""Small test tables. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rankloom.model import VECTORS_SCHEMA, FactorModel
from rankloom.sources.tables import SCHEMAS, create_small_dataframe
from tests import brute

START = datetime(2025, 1, 1, tzinfo=UTC)
HOT_USER, HOT_ITEM = 7, 3

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
_SCHEMAS = SCHEMAS | {
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "orders": "o_orderkey bigint, o_custkey bigint",
}
_INVALID_VECTORS = [
    None,
    [],
    [1.0] * 4,
    [1.0] * 11,
    *([1.0] * 9 + [invalid] for invalid in (None, nan, inf, -inf)),
]
_EDGE_CASE_LINES = [
    "",
    "user,item,rating",
    "1,2",
    "1,,3",
    "0,-3,.5",
    "+7,007, 35E-1 ,x,y",
    "1,2,NaN",
    "1,2,1e999",
    " 1,2,3",
]


def make_skewed_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate every input table, with nulls, duplicates, ties, invalid vectors, and negative and very large ids."""
    rng = Random(seed)
    users = [-1, 2**40 + 1, *range(60)]
    items = [-1, 2**41, *range(40)]

    def random_pair() -> tuple:
        user = HOT_USER if rng.random() < 0.35 else rng.choice([None, *users])
        return user, HOT_ITEM if rng.random() < 0.35 else rng.choice([None, *items])

    def random_rating() -> float | None:
        return (
            rng.choice([None, nan, inf, -1.0])
            if rng.random() < 0.08
            else rng.randint(2, 10) / 2
        )

    def random_timestamp(nullable: bool = False) -> datetime | None:
        return (
            None
            if nullable and rng.random() < 0.05
            else START + timedelta(hours=4 * rng.randint(-9, 20))
        )

    def random_vector() -> list[float]:
        return [rng.randint(-24, 64) / 64 for _ in range(10)]

    def make_factors(ids: list[int]) -> list[tuple]:
        edge_cases = [*_INVALID_VECTORS, [0.0] * 10, [0.0] * 10, *[random_vector()] * 3]
        return [
            (
                key,
                (
                    edge_cases[key - 10]
                    if 10 <= key < 10 + len(edge_cases)
                    else random_vector()
                ),
            )
            for key in (*ids[:-3], 999)
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40
        return rng.sample(rows, len(rows))

    def make_lines(separator: str) -> list[tuple]:
        valid_lines = [
            f"{rng.randint(1, 40)},{rng.randint(1, 30)},{rng.randint(1, 5)}"
            for _ in range(300)
        ]
        file_lines = [("a b+c%20.txt", line) for line in valid_lines[:100]] + [
            ("_é.txt", line) for line in valid_lines[100:] + _EDGE_CASE_LINES
        ]
        return [
            (2 * n, name, line.replace(",", separator))
            for n, (name, line) in enumerate(file_lines)
        ]

    updates = [
        (
            n,
            rng.choice(users),
            rng.choice(_INVALID_VECTORS) if n % 7 == 0 else random_vector(),
            random_timestamp(),
        )
        for n in range(90)
    ]
    return {
        "ratings": [
            (
                n * 2**30 + n % 7 - 2**33,
                *random_pair(),
                random_rating(),
                random_timestamp(True),
            )
            for n in rng.sample(range(900), 900)
        ],
        "rating_events": add_duplicates(
            [
                (
                    n,
                    *random_pair(),
                    random_rating(),
                    random_timestamp(True),
                    random_timestamp(),
                )
                for n in range(400)
            ]
        ),
        "score_requests": add_duplicates(
            [(n, *random_pair(), random_timestamp()) for n in range(600)]
        ),
        "user_factors": make_factors(users),
        "item_factors": make_factors(items),
        "user_factor_updates": add_duplicates(updates),
        "rating_csv_lines": make_lines(","),
        "rating_dat_lines": make_lines("::"),
        "lineitem": add_duplicates(
            [
                (n % 25, random_pair()[1], rng.choice([None, nan, -4.0, 10.0, 11.0]))
                for n in range(200)
            ]
        ),
        "orders": [(n, random_pair()[0]) for n in range(20)],
    }


def make_skewed_problem(
    n_ratings: int, n_users: int, n_items: int
) -> tuple[list[tuple], brute.Model]:
    """Generate random ratings and rank-3 vectors. One hot user and one hot item each get about a third of the ratings."""
    rng = np.random.default_rng(n_items)
    users = np.where(
        rng.random(n_ratings) < 1 / 3, HOT_USER, rng.integers(-5, n_users, n_ratings)
    )
    items = np.where(
        rng.random(n_ratings) < 1 / 3, 2, rng.integers(-5, n_items, n_ratings)
    )
    columns = (
        rng.permutation(n_ratings),
        users,
        items,
        rng.integers(1, 6, n_ratings) * 1.0,
    )
    ratings = list(zip(*(column.tolist() for column in columns), strict=True))
    return ratings, {
        key: rng.normal(0.5, 0.5, 3)
        for key in [*brute.degrees(ratings), ("user", 10**15)]
    }


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, _SCHEMAS[table_name].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_ratings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "rating_id bigint, user_id bigint, item_id bigint, rating double"
    )


def make_factor_model(
    spark: SparkSession, vectors: dict[tuple[str, int], list[float]]
) -> FactorModel:
    rows = [
        (*key, [float(value) for value in features])
        for key, features in vectors.items()
    ]
    return FactorModel(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA), len(rows[0][-1])
    )
