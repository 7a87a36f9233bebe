"""Approximate nearest neighbours by Euclidean distance, with an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.arrow import flatten, to_matrix
from rankloom.llm.codebooks import Codebooks
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.llm.words import distinct, sizes_to_offsets, expand_ranges
from rankloom.operators.sketches import sample_by_lowest_hash

_MIN_CENTROIDS = 64
_MAX_CENTROIDS = 1024
_CELL_ROWS = 16
_QUERY_BLOCK_ROWS = 4096
# Maximum number of distances or difference-vector components that a task computes at once.
_VALUES_PER_CHUNK = 1 << 20
# Dot-product distances have rounding error, so entries within this relative tolerance of the cutoff are scored exactly.
_ROUNDING_TOLERANCE = 1e-9
_NEIGHBOURS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "cell"], pa.int64()) | {"score": pa.float64()}
)


@dataclass(frozen=True)
class ShardLayout:
    """Maps consecutive cells to shards of ``shard_rows`` entries; a large cell spans several shards."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the non-empty cells, nearest first, each with the total number of entries in the preceding cells."""
        depth = 0
        for cell in self.codebooks.traverse(query):
            if size := self.cell_sizes.item(cell):
                yield cell, depth
                depth += size

    def depths(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the number of entries the query scans before reaching each of the given cells."""
        depth_by_cell = dict(
            islice(
                ((cell, n) for cell, n in self.walk(query) if cell in cells),
                len(set(cells)),
            )
        )
        return [depth_by_cell[cell] for cell in cells]

    def probes(
        self, queries: np.ndarray, n_candidates: int
    ) -> Iterator[tuple[int, np.ndarray, pa.ListArray]]:
        """Yield each query's row index and the shards and cells that hold its nearest ``n_candidates`` entries."""
        offsets = sizes_to_offsets(self.cell_sizes)
        for row, query in enumerate(queries):
            cells = np.sort(
                [
                    cell
                    for cell, _ in takewhile(
                        lambda visit: visit[1] < n_candidates, self.walk(query)
                    )
                ]
            )
            first = offsets[cells] // self.shard_rows
            last = (offsets[cells + 1] - 1) // self.shard_rows
            cell_idx, shard = expand_ranges(first, last - first + 1)
            shards, sizes = np.unique(shard, return_counts=True)
            yield row, shards, pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(sizes), pa.int32()), cells[cell_idx]
            )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index whose ``entries`` table holds ``(id, vector, cell)`` for every valid row.

    A row is valid if it has a non-null id and a finite, non-zero vector of the most common dimension. Invalid rows
    are excluded as both queries and candidates, and ``layout`` is None if there are no valid rows. Rows are
    deduplicated by id and vector, and an id with several vectors is scored by the nearest one. Other columns are
    ignored, and an empty table returns no results.
    """

    entries: MaterializedTable
    layout: ShardLayout | None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_centroids: int | None = None,
        sample_rows: int = 20_000,
        shard_rows: int = 8192,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> MultiIndex:
        """Fit ``n_centroids`` per vector half on a hash-based sample of up to ``sample_rows`` rows, and index all rows.

        By default the number of centroids scales with the row count, from 64 to 1024, to keep cells small.
        """
        if n_centroids is not None and not 1 <= n_centroids <= _MAX_CENTROIDS:
            raise ValueError(f"n_centroids must be between 1 and {_MAX_CENTROIDS}")
        valid = store(
            _filter_valid_vectors(vectors, id_col, vector_col).distinct(), "vectors"
        )
        rows = valid.rows
        size_mode = (
            rows.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        if size_mode is None:
            return cls(replace(valid, rows=rows.withColumn("cell", F.lit(0))), None)
        dimension = size_mode["size"]
        rows = rows.filter(F.size("vector") == dimension)
        sample = sample_by_lowest_hash(
            rows, F.xxhash64("id", "vector"), sample_rows, size_mode["count"]
        ).toArrow()
        default_centroids = min(
            max(math.isqrt(size_mode["count"] // _CELL_ROWS), _MIN_CENTROIDS),
            _MAX_CENTROIDS,
        )
        codebooks = Codebooks.fit(
            to_matrix(sample["vector"], dimension), n_centroids or default_centroids
        )

        @F.arrow_udf("bigint")
        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(to_matrix(batch, dimension)))

        entries = store(rows.withColumn("cell", assign_cells("vector")), "entries")
        discard(valid)
        cell_counts = entries.rows.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.n_cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, ShardLayout(codebooks, cell_sizes, shard_rows))

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_candidates: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` nearest neighbours, excluding itself.

        Cells are probed until they yield at least ``max(n_candidates, k + 1)`` entries. All candidates are
        reranked by exact distance, returned as ``score``. Ties go to the smaller id.
        """
        return self._nearest(
            _filter_valid_vectors(queries, id_col, vector_col), k, n_candidates
        ).drop("cell")

    def candidates_for(self, recall: float, k: int, n_pilots: int = 200) -> int:
        """Estimate the ``n_candidates`` needed to reach ``recall``, using ``n_pilots`` sampled entries as queries.

        Clustered vectors need few candidates; unstructured vectors need a large fraction of the index.
        """
        if self.entries.n_rows <= k + 1:
            return k + 1
        layout = self.layout
        pilots = sample_by_lowest_hash(
            self.entries.rows, F.xxhash64("vector", "id"), n_pilots, self.entries.n_rows
        )
        pilots = store(pilots.drop("cell"), "pilots")
        ground_truth = self._nearest(pilots.rows, k, self.entries.n_rows)
        target_cells = ground_truth.groupBy(F.col("query_id").alias("id")).agg(
            F.collect_list("cell").alias("cells")
        )

        @F.arrow_udf("array<bigint>")
        def compute_depths(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            queries = to_matrix(vectors, layout.codebooks.dimension)
            return pa.array(
                map(layout.depths, queries, cells.to_pylist()), pa.list_(pa.int64())
            )

        depths = join_table(target_cells, pilots, "id").select(
            F.explode(compute_depths("vector", "cells")).alias("depth")
        )
        required_depth = depths.agg(F.percentile("depth", recall)).first()[0]
        discard(pilots)
        return math.ceil(required_depth or 0) + 1

    def _nearest(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        schema = "query_id bigint, vec_id bigint, cell bigint, score double"
        if self.layout is None:
            partial = queries.sparkSession.createDataFrame([], schema)
        else:
            queries = queries.filter(
                F.size("vector") == self.layout.codebooks.dimension
            ).distinct()
            shards, probes = self._tiles(queries, max(n_candidates, k + 1))
            tiles = shards.groupBy("shard", "block").cogroup(
                probes.groupBy("shard", "block")
            )
            partial = tiles.applyInArrow(
                lambda entries, tile_probes: _rerank(entries, tile_probes, k), schema
            )
        best = partial.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score"), F.min("cell").alias("cell")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return best.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "cell"
        ).filter(F.col("rank") <= k)

    def _tiles(
        self, queries: DataFrame, n_candidates: int
    ) -> tuple[DataFrame, DataFrame]:
        """Key entries and probes by ``shard`` and ``block``, replicating each shard once per block of its probes."""
        probes = store(self._probes(queries, n_candidates), "probes")
        n_blocks = F.ceil(F.count("*") / _QUERY_BLOCK_ROWS).alias("n_blocks")
        block_counts = store(
            probes.rows.groupBy("shard").agg(n_blocks), "demand", probes
        )
        replicas = join_table(self._shards(), block_counts, "shard").selectExpr(
            "*", "explode(sequence(0, n_blocks - 1)) AS block"
        )
        salted = join_table(probes.rows, block_counts, "shard").selectExpr(
            "*", "pmod(xxhash64(id, vector), n_blocks) AS block"
        )
        return replicas.drop("n_blocks"), salted.drop("n_blocks")

    def _probes(self, queries: DataFrame, n_candidates: int) -> DataFrame:
        layout = self.layout

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_matrix(batch["vector"], layout.codebooks.dimension)
                for row, shards, cells in layout.probes(vectors, n_candidates):
                    copies = batch.take(np.full(len(shards), row))
                    yield copies.append_column("shard", pa.array(shards)).append_column(
                        "cells", cells
                    )

        return queries.mapInArrow(
            generate_probes,
            "id bigint, vector array<double>, shard bigint, cells array<bigint>",
        )

    def _shards(self) -> DataFrame:
        sizes = self.layout.cell_sizes
        shard_rows = self.layout.shard_rows

        @F.arrow_udf("bigint")
        def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            cell_ids = cells.to_numpy()
            return pa.array(
                (
                    sizes_to_offsets(sizes)[cell_ids]
                    + hashes.to_numpy() % sizes[cell_ids]
                )
                // shard_rows
            )

        return self.entries.rows.withColumn(
            "shard", assign_shards("cell", F.xxhash64("id", "vector"))
        )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    return rows.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each probe's ``k`` nearest ids, excluding its own, among this shard's entries in the probed cells."""
    results = [_NEIGHBOURS_SCHEMA.empty_table()]
    if len(entries):
        shard = _IndexShard(entries)
        results += [
            shard.nearest(batch, k)
            for batch in probes.to_batches(max(_VALUES_PER_CHUNK // len(entries), 1))
        ]
    return pa.concat_tables(results).combine_chunks()


class _IndexShard:
    def __init__(self, entries: pa.Table):
        self._vectors = to_matrix(entries["vector"], len(entries["vector"][0]))
        self._norms = np.square(self._vectors).sum(axis=1)
        self._ids = entries["id"].to_numpy()
        self._cells, self._cell_no = np.unique(entries["cell"], return_inverse=True)
        # Ids can repeat; any k + _n_repeats entries contain at least k distinct ids.
        self._n_repeats = len(self._ids) - len(distinct(self._ids))

    def nearest(self, probes: pa.RecordBatch, k: int) -> pa.Table:
        """Prune candidates with one matrix multiplication, then rank the rest by exact distance."""
        queries = to_matrix(probes["vector"], self._vectors.shape[1])
        query_ids = probes["id"].to_numpy()
        top_n = min(k + self._n_repeats, len(self._ids))
        eligible = self._probed(probes["cells"])[:, self._cell_no] & (
            self._ids != query_ids[:, None]
        )
        approx = self._norms - 2 * queries @ self._vectors.T
        tolerance = _ROUNDING_TOLERANCE * (
            self._norms + np.square(queries).sum(axis=1, keepdims=True)
        )
        cutoff = np.partition(
            np.where(eligible, approx + tolerance, np.inf), top_n - 1
        )[:, top_n - 1, None]
        row, entry = np.nonzero(eligible & ~(approx - tolerance > cutoff))

        chunks = np.array_split(
            np.vstack([row, entry]),
            len(row) * queries.shape[1] // _VALUES_PER_CHUNK + 1,
            axis=1,
        )
        distances = np.concatenate(
            [
                np.sqrt(np.square(self._vectors[j] - queries[i]).sum(axis=1))
                for i, j in chunks
            ]
        )
        order = np.lexsort((self._ids[entry], distances, row))
        top_idx = order[np.arange(len(row)) - np.searchsorted(row, row) < top_n]
        columns = (
            query_ids[row],
            self._ids[entry],
            self._cells[self._cell_no[entry]],
            distances,
        )
        return pa.table(
            [column[top_idx] for column in columns], schema=_NEIGHBOURS_SCHEMA
        )

    def _probed(self, cells: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of which of the shard's cells each probe requests."""
        row = np.asarray(cells.value_parent_indices())
        requested = flatten(cells)
        cell_idx = np.searchsorted(self._cells[:-1], requested)
        mask = np.zeros((len(cells), len(self._cells)), bool)
        in_shard = self._cells[cell_idx] == requested
        mask[row[in_shard], cell_idx[in_shard]] = True
        return mask
