from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from rankloom.llm import multi_index
from rankloom.llm.multi_index import MultiIndex
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def find_exact_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        distances = sorted(
            (np.linalg.norm(np.subtract(v, query)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        min_distances = {vec_id: distance for distance, vec_id in reversed(distances)}
        top_k = sorted(
            min_distances, key=lambda vec_id: (min_distances[vec_id], vec_id)
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, pytest.approx(min_distances[vec_id], abs=1e-12))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    rows = list(enumerate((centroids + rng.normal(0, 0.3, (3000, 16))).tolist()))
    vectors = corpus.table(spark, rows, VECTORS_SCHEMA)
    index = MultiIndex.build(vectors, n_centroids=32, sample_rows=1000, shard_rows=500)
    n_candidates = index.candidates_for(0.97, k=10)
    result = index.search(
        vectors.filter("vec_id % 100 = 0"), 10, n_candidates
    ).collect()
    assert index.entries.n_rows == 3000
    assert n_candidates < 300
    assert recall(result, find_exact_neighbours(rows, rows[::100], 10)) >= 0.9


def test_shard_is_replicated_only_for_its_own_probes(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_QUERY_BLOCK_ROWS", 10)
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(30, 8)), 100, axis=0) + rng.normal(
        0, 0.05, (3000, 8)
    )
    vectors = corpus.table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(vectors, n_centroids=32, shard_rows=50)
    tiles = index._tiles(
        vectors.filter("vec_id < 100 OR vec_id = 2999").toDF("id", "vector"),
        n_candidates=20,
    )
    replicas, probes = (df.select("shard", "block").collect() for df in tiles)
    n_probes = Counter(row.shard for row in probes)
    assert set(replicas) == {
        (shard, block)
        for shard, n in n_probes.items()
        for block in range(math.ceil(n / 10))
    }
    assert len(n_probes) < 60 / 5 and min(n_probes.values()) == 1


def test_handles_ties_duplicates_and_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_QUERY_BLOCK_ROWS", 3)
    grid = np.random.default_rng(0).integers(1, 4, (60, 3)).astype(float).tolist()
    rows = [
        *enumerate([*grid, *[[2.0, 2.0, 2.0]] * 40]),
        (1, grid[1]),
        (3, [2.0, 2.0, 2.1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [np.nan, 1.0, 1.0],
        [1.0, -np.inf, 1.0],
        [1.0, 1.0],
    ]
    invalid_rows = [
        *zip(range(200, 900, 100), invalid_vectors, strict=True),
        (None, grid[0]),
    ]
    vectors = corpus.with_conflicting_columns(
        corpus.table(spark, rows + invalid_rows, VECTORS_SCHEMA)
    )
    index = MultiIndex.build(vectors, n_centroids=3, shard_rows=8)
    result = index.search(
        vectors.filter("vec_id % 10 = 0"), 5, n_candidates=1000
    ).collect()
    assert sorted(map(tuple, result)) == find_exact_neighbours(rows, rows[:100:10], 5)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [4.0]), (2, [2.0])]]
)
def test_fewer_rows_than_neighbours(spark, rows):
    vectors = corpus.table(spark, rows, VECTORS_SCHEMA)
    index = MultiIndex.build(vectors)
    result = index.search(vectors, 10, index.candidates_for(0.9, 10)).collect()
    assert sorted(map(tuple, result)) == find_exact_neighbours(rows, rows, 10)
