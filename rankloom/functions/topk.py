"""Top-k maximum inner product search between two bounded sets of vectors, within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Matches per query. ``behind`` is the negated ranking score, so an ascending sort puts the best match first.
MATCHES_SCHEMA = (
    "id bigint, matches array<struct<behind: double, id: bigint, score: double>>"
)

_SCORES_PER_CHUNK = 1 << 17
_ROUNDING_TOLERANCE = 4e-15

# Pruning first scores a pilot set of at least this size, so it only pays off with many times more candidates.
_PILOT_CANDIDATES = 256
_MIN_CANDIDATES_TO_PRUNE = 16 * _PILOT_CANDIDATES
_QUERIES_PER_BOUND = 128

Scorer = Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def top_k_matches(
    queries: tuple[np.ndarray, np.ndarray],
    candidates: tuple[np.ndarray, np.ndarray],
    excluded_pairs: tuple[np.ndarray, np.ndarray],
    k: int,
    decimals: int | None = None,
) -> pa.Table:
    """Return each query's top ``k`` candidates as a ``MATCHES_SCHEMA`` table, breaking ties by smaller id.

    ``queries`` and ``candidates`` are ``(ids, vectors)`` sorted by id. ``excluded_pairs`` holds the
    ``(query_ids, candidate_ids)`` of pairs that must not match. If ``decimals`` is set, scores are rounded
    to that many places for ranking.
    """
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = queries, candidates
    is_known = np.isin(excluded_pairs[0], query_ids) & np.isin(
        excluded_pairs[1], candidate_ids
    )
    excluded_rows = query_ids.searchsorted(excluded_pairs[0])
    excluded_columns = candidate_ids.searchsorted(excluded_pairs[1])
    scorer = _make_scorer(
        query_vectors,
        candidate_vectors,
        excluded_rows[is_known],
        excluded_columns[is_known],
    )
    index_pairs = [np.empty((2, 0), int)]
    for rows, columns in _prune_candidates(
        query_vectors, candidate_vectors, scorer, k, decimals
    ):
        for chunk, scores in scorer(rows, columns):
            row, column = np.divmod(
                _top_k_candidate_indices(scores, k, decimals), len(columns)
            )
            index_pairs.append([chunk[row], columns[column]])

    rows, columns = np.hstack(index_pairs)
    # A matrix product may round equal vectors differently. Summing in a fixed order makes them tie exactly.
    scores = sum(
        query_vectors[rows, dim] * candidate_vectors[columns, dim]
        for dim in range(query_vectors.shape[1])
    )
    sort_keys = 0.0 - (scores if decimals is None else scores.round(decimals))
    order = np.lexsort((sort_keys, rows))
    counts = np.bincount(rows, minlength=len(query_vectors))
    top_k = order[_concat_ranges(counts) < k]
    fields = {
        "behind": sort_keys[top_k],
        "id": candidate_ids[columns[top_k]],
        "score": scores[top_k],
    }
    offsets = np.append(0, np.cumsum(np.minimum(counts, k))).astype(np.int32)
    matches = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    return pa.table({"id": query_ids, "matches": matches})


def _make_scorer(
    queries: np.ndarray,
    candidates: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
) -> Scorer:
    """Build a function that scores queries (rows) against candidates (columns) in chunks, with -inf for excluded pairs."""
    counts = np.bincount(excluded_rows, minlength=len(queries))
    starts, excluded_columns = (
        np.cumsum(counts) - counts,
        excluded_columns[np.argsort(excluded_rows)],
    )

    def score_chunks(
        rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        transposed = np.ascontiguousarray(candidates[columns].T)
        chunk_size = max(16, _SCORES_PER_CHUNK // len(columns))
        column_positions = np.full(len(candidates), -1)
        column_positions[columns] = np.arange(len(columns))
        for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
            scores = queries[chunk] @ transposed
            row = np.repeat(np.arange(len(chunk)), counts[chunk])
            column = column_positions[
                excluded_columns[starts[chunk][row] + _concat_ranges(counts[chunk])]
            ]
            scores[row[column >= 0], column[column >= 0]] = -np.inf
            yield chunk, scores

    return score_chunks


def _prune_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    scorer: Scorer,
    k: int,
    decimals: int | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of query indices, each with the indices of the candidates that could be in its top ``k``.

    The vectors of a rating model share a dominant direction. Scoring the candidates with the largest projection
    onto it gives each query a lower bound on its k-th best score. For the other candidates, the Cauchy-Schwarz
    inequality bounds the contribution of the orthogonal component.
    """
    rows = np.arange(len(queries))
    if not (len(queries) and len(candidates)):
        return
    axis = queries.sum(axis=0)
    if (
        len(candidates) < _MIN_CANDIDATES_TO_PRUNE
        or k > _PILOT_CANDIDATES
        or not np.linalg.norm(axis) > 0
    ):
        yield rows, np.arange(len(candidates))
        return

    def decompose(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = vectors @ axis
        return projections, np.linalg.norm(
            vectors - projections[:, None] * axis, axis=1
        )

    axis, center = axis / np.linalg.norm(axis), candidates.mean(axis=0)
    norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
    (cosine, sine), (projections, residual_norms) = decompose(
        queries / norms[:, None]
    ), decompose(candidates - center)
    pilot = np.argsort(projections)[-max(_PILOT_CANDIDATES, len(candidates) // 64) :]
    lower_bounds = np.concatenate(
        [_top_k_lower_bound(scores, k)[:, 0] for _, scores in scorer(rows, pilot)]
    )
    tolerance = 1e-9 * (1 + np.abs(lower_bounds)) + (
        0 if decimals is None else 10.0**-decimals
    )
    thresholds = (lower_bounds - tolerance - queries @ center) / norms
    for group in np.split(
        np.argsort(cosine), range(_QUERIES_PER_BOUND, len(rows), _QUERIES_PER_BOUND)
    ):
        projection_bound = np.maximum(
            cosine[group].min() * projections, cosine[group].max() * projections
        )
        yield group, np.flatnonzero(
            ~(
                projection_bound + sine[group].max() * residual_norms
                < thresholds[group].min()
            )
        )


def _top_k_candidate_indices(
    scores: np.ndarray, k: int, decimals: int | None
) -> np.ndarray:
    """Return the flat indices of a small superset of each row's top ``k`` scores."""
    threshold = _top_k_lower_bound(scores, k)
    margin = _ROUNDING_TOLERANCE * np.abs(threshold)
    if decimals is not None:
        threshold = threshold.round(decimals)
        margin = 0.5 * 10.0**-decimals
    mask = scores >= threshold - margin
    if np.count_nonzero(mask) > 4 * k * len(scores):
        # When many scores tie at the threshold, only the first k can be in the result.
        is_tied = mask & (scores <= threshold + margin)
        mask &= ~is_tied | (np.cumsum(is_tied, axis=1) <= k)
    return np.flatnonzero(mask)


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's top ``k`` scores: the k-th largest maximum over disjoint column groups."""
    n_rows, n_columns = scores.shape
    n_groups = min(n_columns, max(128, 4 * k))
    maxima = (
        scores[:, : n_columns // n_groups * n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.maximum(np.sort(maxima, axis=1)[:, [max(0, n_groups - k)]], -1e290)


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each of the ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
