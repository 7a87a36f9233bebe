"""Product quantizer for an inverted multi-index (Babenko and Lempitsky, 2012), with one codebook per vector half."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. The cell of centroid pair ``(i, j)`` has id ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Fit k-means on each half, initialized from the first distinct rows. ``sample`` must be in random order."""
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _nearest(first_half, self.first) * len(self.second) + _nearest(
            second_half, self.second
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by increasing squared distance to ``query``, using the multi-sequence algorithm.

        The heap holds only the frontier, since a pair can't come before its predecessor in either ranking.
        """
        first_half, second_half = np.array_split(query, 2)
        (rows, row_distances), (columns, column_distances) = _ranked(
            first_half, self.first
        ), _ranked(second_half, self.second)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


def _ranked(
    subvector: np.ndarray, centroids: np.ndarray
) -> tuple[list[int], list[float]]:
    squared_distances = np.square(centroids - subvector).sum(axis=1)
    order = np.argsort(squared_distances, kind="stable")
    return order.tolist(), squared_distances[order].tolist()


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        np.square(centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    first_seen = {point.tobytes(): i for i, point in reversed(list(enumerate(points)))}
    centroids = points[sorted(first_seen.values())[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest(points, centroids)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids
