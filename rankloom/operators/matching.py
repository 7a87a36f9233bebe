"""Top-k search by dot product or cosine similarity. Only the top-scoring pairs are materialized as rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrow import flatten, to_list_array, to_matrix
from rankloom.functions.topk import MATCHES_SCHEMA, top_k_matches
from rankloom.functions.vectors import l2_normalize, vector_mean
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.windows import number_rows
from rankloom.settings import ResourceLimits
from rankloom.sources.folders import freeze

log = logging.getLogger(__name__)

# Maximum number of partial top-k lists merged per query in one aggregation.
_MERGE_FAN_IN = 256
_SIGNATURE_BITS = 62

_SORT_KEY_DTYPE = np.dtype([("signature", np.int64), ("id", np.int64)])
# State carried between passes: a vector, its assigned run and its nearest neighbors so far.
_SEARCH_STATE_SCHEMA = "run int, id bigint, features array<double>, neighbors array<bigint>, cosines array<double>"


def find_top_k_matches(
    queries: LookupTable,
    candidates: LookupTable,
    excluded_pairs: DataFrame,
    rank: int,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return the exact top ``k`` candidates per query, as ``(query key, place, candidate key, score)``.

    Both tables hold a key and a vector; ``excluded_pairs`` lists key pairs that must not match. Ties are broken
    by the smaller candidate key. Each side is hash-partitioned into blocks of bounded size. Each task takes one
    tile (a query block and a candidate block), prunes candidates with a score bound, and returns partial top-k
    lists, which are then merged.
    """
    n_query_blocks, n_candidate_blocks = _choose_block_counts(
        ResourceLimits.of(excluded_pairs.sparkSession),
        queries.n_rows,
        candidates.n_rows,
        excluded_pairs.count(),
    )
    first_tile = (
        f"int(pmod(xxhash64({queries.key}), {n_query_blocks})) * {n_candidate_blocks}"
    )
    candidate_block = f"pmod(hash({candidates.key}), {n_candidate_blocks})"

    def replicate_to_tiles(lookup: LookupTable, tiles_sql: str) -> DataFrame:
        return lookup.table.selectExpr(f"explode({tiles_sql})", "*").toDF(
            "tile", "id", "features"
        )

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        exclusions = left.filter(left["other"].is_valid())
        vectors = left.filter(left["other"].is_null())
        exclusions = exclusions["id"].to_numpy(), exclusions["other"].to_numpy()
        return top_k_matches(
            _by_id(vectors, rank), _by_id(right, rank), exclusions, k, decimals
        )

    exclusions = join_lookups(
        excluded_pairs.select(queries.key, candidates.key),
        queries.keys(),
        candidates.keys(),
        how="semi",
    )
    # Use empty arrays: Spark converts consecutive null arrays to Arrow in quadratic time, but empty ones in linear time.
    exclusions = exclusions.distinct().selectExpr(
        f"{first_tile} + {candidate_block}", "*", "cast(array() AS array<double>)"
    )
    exclusions = exclusions.toDF("tile", "id", "other", "features")
    left = replicate_to_tiles(
        queries, f"sequence({first_tile}, {first_tile} + {n_candidate_blocks - 1})"
    )
    right = replicate_to_tiles(
        candidates,
        f"sequence({candidate_block}, {n_query_blocks * n_candidate_blocks - 1}, {n_candidate_blocks})",
    )
    left, right = (
        df.repartitionById(n_query_blocks * n_candidate_blocks, "tile").groupBy("tile")
        for df in (left.unionByName(exclusions, allowMissingColumns=True), right)
    )
    tile_matches = left.cogroup(right).applyInArrow(search_tile, MATCHES_SCHEMA)
    partial_matches = tile_matches.withColumn(
        "part", F.expr(f"spark_partition_id() % {n_candidate_blocks}")
    )
    return _merge_top_k(partial_matches, n_candidate_blocks, k).toDF(
        queries.key, "place", candidates.key, "score"
    )


def find_approx_neighbors(
    factors: DataFrame,
    rank: int,
    k: int,
    passes: int | None = None,
    window: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's approximate ``k`` nearest neighbors by cosine, as ``(id, place, neighbor_id, cosine)``.

    Each pass sorts the vectors by a random-hyperplane LSH signature, which places similar vectors close together,
    and runs an exact search within runs of ``window`` consecutive vectors. Runs are split by sort position, so
    clusters and duplicates cannot skew them, and results do not depend on partitioning. Each vector carries its
    best neighbors so far into the next pass, with one shuffle per pass. More passes improve recall; the default
    grows logarithmically with the vector count and gives over 90% recall at rank 10.
    """
    limits = ResourceLimits.of(factors.sparkSession)
    window = max(window, 4 * k)
    unit_vectors = freeze(normalize_vectors(factors))
    n_vectors, center = unit_vectors.agg(
        F.count("*"), vector_mean("features", rank)
    ).collect()[0]
    # Round to remove the effect of summation order. If one run holds all vectors, extra passes are redundant.
    center, n_windows = np.round(center, 4), max(n_vectors // window, 1)
    passes = 1 if n_windows == 1 else passes or 3 + round(math.log2(n_windows) / 2)
    log.info(
        "searching %d vectors in %d passes of %d runs", n_vectors, passes, n_windows
    )
    orders = [
        _LshOrdering(
            center, _sample_hyperplanes(np.random.default_rng((seed, pass_index)), rank)
        )
        for pass_index in range(passes)
    ]
    if n_windows > 1:
        orders = _add_run_boundaries(orders, unit_vectors, window)

    def init_search_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            empty = np.empty((len(batch), 0))
            yield _assign_to_runs(
                first_order,
                ids,
                to_matrix(batch["features"], rank),
                empty.astype(np.int64),
                empty,
            )

    first_order, *remaining_orders = orders
    state = unit_vectors.mapInArrow(init_search_state, _SEARCH_STATE_SCHEMA)
    n_tasks = limits.tasks_for(n_vectors * k)
    for next_order in (*remaining_orders, None):
        runs = state.repartitionById(n_tasks, "run").groupBy("run")
        state = runs.applyInArrow(
            _make_run_search_fn(rank, k, next_order), _SEARCH_STATE_SCHEMA
        )
    exploded = state.selectExpr(
        "id", "cosines", "posexplode(neighbors) AS (index, neighbor_id)"
    )
    return exploded.selectExpr(
        "id", "index + 1 AS place", "neighbor_id", "cosines[index] AS cosine"
    )


def normalize_vectors(factors: DataFrame) -> DataFrame:
    """L2-normalize ``(id, features)``. Zero vectors have no direction and are dropped."""
    nonzero = factors.filter("array_max(features) > 0 OR array_min(features) < 0")
    return nonzero.withColumn("features", l2_normalize("features"))


class _LshOrdering(NamedTuple):
    """The sort order of one pass, by LSH signature and id. ``cuts`` holds the sort keys at which new runs start."""

    center: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray = np.empty(0, _SORT_KEY_DTYPE)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.center) @ self.normals > 0) @ (
            1 << np.arange(_SIGNATURE_BITS)[::-1]
        )

    def runs(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        signatures = self.signatures(vectors)
        run_ids, max_run_ids = (
            self.cuts["signature"].searchsorted(signatures, side)
            for side in ("left", "right")
        )
        # Comparing full sort keys is slow, and only needed when a signature equals that of a run boundary.
        tied = run_ids < max_run_ids
        run_ids[tied] = self.cuts.searchsorted(
            _build_sort_keys(signatures[tied], ids[tied]), "right"
        )
        return run_ids.astype(np.int32)


def _build_sort_keys(signatures: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.column_stack([signatures, ids]).view(_SORT_KEY_DTYPE).ravel()


def _add_run_boundaries(
    orders: list[_LshOrdering], unit_vectors: DataFrame, window: int
) -> list[_LshOrdering]:
    """Add run boundaries to each ordering. Sorts only ids and signatures, and collects one sort key per boundary."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"], len(orders[0].center))
            signatures = np.column_stack(
                [order.signatures(vectors) for order in orders]
            )
            yield pa.record_batch(
                {"id": batch["id"], "signatures": to_list_array(signatures)}
            )

    id_signatures = freeze(
        unit_vectors.mapInArrow(
            compute_signatures, "id bigint, signatures array<bigint>"
        ).distinct()
    )
    pass_signatures = id_signatures.selectExpr(
        "id", "posexplode(signatures) AS (pass, signature)"
    )
    is_run_start = (
        f"place % {window} = 1 AND place BETWEEN 2 AND group_size - {window - 1}"
    )
    boundaries = (
        number_rows(pass_signatures, ["pass"], ["signature", "id"])
        .filter(is_run_start)
        .toArrow()
    )
    sort_keys = _build_sort_keys(
        boundaries["signature"].to_numpy(), boundaries["id"].to_numpy()
    )
    passes = boundaries["pass"].to_numpy()
    return [
        order._replace(cuts=np.sort(sort_keys[passes == pass_index]))
        for pass_index, order in enumerate(orders)
    ]


def _make_run_search_fn(
    rank: int, k: int, next_order: _LshOrdering | None
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that updates the neighbor lists within a run and assigns each vector its run for the next pass."""

    def search_run(run_rows: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(run_rows["id"].to_numpy(), return_index=True)
        vectors = to_matrix(run_rows["features"], rank)[first_indices]
        new_matches = pc.list_flatten(
            top_k_matches((ids, vectors), (ids, vectors), (ids, ids), k)["matches"]
        )

        def append_matches(state_col: str, match_field: str) -> np.ndarray:
            previous = flatten(run_rows[state_col]).reshape(len(run_rows), -1)[
                first_indices
            ]
            return np.hstack(
                [
                    previous,
                    pc.struct_field(new_matches, match_field)
                    .to_numpy()
                    .reshape(len(ids), -1),
                ]
            )

        neighbors = append_matches("neighbors", "id")
        cosines = append_matches("cosines", "score")
        is_duplicate = np.tril(neighbors[:, :, None] == neighbors[:, None, :], -1).any(
            axis=2
        )
        top_k_indices = np.lexsort((neighbors, -cosines, is_duplicate))[:, :k]
        top_k_arrays = (
            np.take_along_axis(values, top_k_indices, axis=1)
            for values in (neighbors, cosines)
        )
        return pa.Table.from_batches(
            [_assign_to_runs(next_order, ids, vectors, *top_k_arrays)]
        )

    return search_run


def _assign_to_runs(
    order: _LshOrdering | None,
    ids: np.ndarray,
    vectors: np.ndarray,
    neighbors: np.ndarray,
    cosines: np.ndarray,
) -> pa.RecordBatch:
    run_ids = order.runs(ids, vectors) if order else np.zeros(len(ids), np.int32)
    list_columns = {
        "features": to_list_array(vectors),
        "neighbors": to_list_array(neighbors),
        "cosines": to_list_array(cosines),
    }
    return pa.record_batch({"run": run_ids, "id": ids} | list_columns)


def _choose_block_counts(
    limits: ResourceLimits, n_queries: int, n_candidates: int, n_excluded: int
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks. Candidates are split only when necessary."""
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(8 * n / limits.task_rows)) for n in (n_queries, n_candidates)
    )
    min_tasks = limits.tasks_for(n_excluded)
    return (
        (max(n_query_blocks, min_tasks), 1)
        if n_candidate_blocks == 1
        else (
            n_query_blocks,
            max(n_candidate_blocks, math.ceil(min_tasks / n_query_blocks)),
        )
    )


def _merge_top_k(partial_matches: DataFrame, n_parts: int, k: int) -> DataFrame:
    """Merge each query's ``n_parts`` partial top-k lists, indexed by ``part``, into one row per query and ``place``."""
    top_k_expr = F.expr(
        f"slice(array_distinct(sort_array(flatten(collect_list(matches)))), 1, {k}) AS matches"
    )
    while n_parts > 1:
        partial_matches = partial_matches.groupBy(
            "id", F.expr(f"part div {_MERGE_FAN_IN} AS part")
        ).agg(top_k_expr)
        n_parts = math.ceil(n_parts / _MERGE_FAN_IN)
    exploded = partial_matches.selectExpr("id", "posexplode(matches) AS (index, match)")
    return exploded.selectExpr(
        "id", "index + 1 AS place", "match.id AS match_id", "match.score"
    )


def _by_id(rows: pa.Table, rank: int) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(rows["id"].to_numpy(), return_index=True)
    return ids, to_matrix(rows["features"], rank)[first_indices]


def _sample_hyperplanes(rng: np.random.Generator, rank: int) -> np.ndarray:
    """Sample hyperplane normals as columns. Each group of ``rank`` is orthogonal, to avoid redundant splits."""
    samples = rng.normal(size=(math.ceil(_SIGNATURE_BITS / rank), rank, rank))
    return np.hstack(np.linalg.qr(samples).Q)[:, :_SIGNATURE_BITS]
