"""Ratings cached by tile, and the training passes that send factor vectors to those tiles.

Ratings are shuffled only when the tiles are built. Users that belong to a single tile are *resident*: their vectors
stay in that tile's partition across all passes and checkpoints. Only non-resident vectors are shuffled, and a tile
receives each one once, however many of its ratings use it. A hot key therefore costs one copy per tile, not per rating.

Ratings and vectors are co-partitioned on the ``slot`` column, so Spark unions them partition by partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.functions.grid import stratum_index
from rankloom.functions.literals import int_array_sql, is_in_sql
from rankloom.operators.ratings import SIDES, RATING_COLUMNS, explode_sides
from rankloom.sources.buckets import BucketedTable, BucketSpec, find_partition_keys
from rankloom.sources.folders import Folder, OwnedFolder
from rankloom.sources.tables import rebind_to_session
from rankloom.sources.versions import Table, write_table
from rankloom.training.matrix import RatingMatrix
from rankloom.training.placement import Placement, tile_capacity
from rankloom.training.state import BUNDLE_COLUMNS, STATE_SCHEMA, State
from rankloom.training.tile_data import (
    BATCH_SCHEMA,
    BATCH_KEY,
    SPARE,
    Tile,
    pack_batches,
)

TileTask = Callable[[Tile], Iterable[pa.Table]]

BUNDLE_VALUES = 4096
_OUTPUT_ROWS, _OUTPUT_BYTES = 8192, 8 << 20

# Spark's maximum bucket count per table. Above this limit, a partition holds multiple tiles.
_MAX_PARTITIONS = 100_000

# Tracking which strata use each vector is worthwhile once an epoch has this many strata per rating of an id.
_SPARSE_STRATA = 4

# Up to this many values per task row, replicating every roaming vector to every tile is cheaper than a join.
_UNROUTED_WIDTH = 1

# Truncate lineage after this many passes. With resident vectors, each pass reads the previous one twice,
# so the plan doubles in size per pass.
_PASSES_PER_PLAN = 16
_RESIDENT_PASSES_PER_PLAN = 3

# Maximum number of values collected at once for one bundle when aggregating the per-tile partial sums.
_GATHERED_VALUES = 1 << 22

# Sum in sorted order so that floating-point rounding does not depend on the order in which tiles finish.
_SUMMED_PARTIALS = """aggregate(
    slice(sort_array(collect_list(partial)), 2, count(*)),
    array_min(collect_list(partial)),
    (total, part) -> zip_with(total, part, (x, y) -> x + y)) AS partial"""

# Vectors and ratings are passed to a task in one table, where each row type has placeholders in the other's columns.
# Arrays are empty rather than null because Spark takes quadratic time to convert consecutive null arrays to Arrow.
_EMPTY_STRATA = "cast(array() AS array<int>)"
_NULL_RATING_COLUMNS = dict.fromkeys(["step", "slice"], "NULL") | dict.fromkeys(
    ["ratings", "folds", "user_ids", "user_rows", "item_ids", "item_rows"], "array()"
)
_NULL_VECTOR_COLUMNS = dict.fromkeys(
    ["side", "id", "shared", "keep"], "NULL"
) | dict.fromkeys(["members", "uses", "features"], "array()")

# Small row groups bound reader memory and allow data skipping. Trained values don't repeat, so they are not
# dictionary-encoded.
_BATCH_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_STATE_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary#features.list.element": False,
}


class Tiles:
    """The ratings of a training run, partitioned into tiles for vectors of length ``width``.

    ``fold`` labels each rating with a small integer that an update rule can use to exclude ratings. If ``order`` is
    given, each tile's ratings are sorted by it. ``only`` is a SQL predicate that filters the ratings. If ``reusable``
    is true, the tiles are persisted in the matrix's stored layout, when it has one.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        placement: Placement,
        width: int,
        fold: Column | None = None,
        order: Column | None = None,
        only: str = "true",
        reusable: bool = True,
    ):
        self.matrix = matrix
        self.placement = placement
        self.width = width
        self._fold = fold
        self._order = order
        self._only = only
        self._held: list[DataFrame] = []
        self._cut: State | None = None
        profile = matrix.profile
        self._n_tasks = 2 * max(
            matrix.limits.cores,
            math.ceil(profile.n_ratings / tile_capacity(matrix, width)),
        )
        self.partitions = min(placement.n_tiles, self._n_tasks, _MAX_PARTITIONS)
        self._clustering = BucketSpec("slot", self.partitions)
        self._slots = int_array_sql(
            find_partition_keys(matrix.session, self.partitions)
        )
        self.sparse = (
            placement.blocks * (profile.n_users + profile.n_items)
            > _SPARSE_STRATA * 2 * profile.n_ratings
        )

        if matrix.layout and reusable:
            cache_key = (placement.describe(), fold, order, only, self.partitions)
            stored = matrix.layout.keep("tiles", cache_key, self._packed_table)
            batches = self._clustering.read(
                Folder(matrix.session, stored.folder.path) / "tiles",
                stored.schema("tiles"),
            )
        else:
            batches = self._by_slot(self._packed()).sortWithinPartitions("step")
        self._batches = matrix.cache(batches)

    def bundled(self, vectors: DataFrame) -> DataFrame:
        """Group ``(side, id, features)`` rows into ``STATE_SCHEMA`` bundles. Each routed vector gets its own bundle."""
        placement = self.placement
        n_user_bundles, n_item_bundles = (
            self._bundles_per_party(side) for side in SIDES
        )
        bucket = f"if({placement.is_routed}, id, pmod(hash(id), if(side = 'user', {n_user_bundles}, {n_item_bundles})))"
        bundle_key = f"struct(pmod(id, {placement.blocks}), {placement.party()}, {bucket}) AS bundle"
        tile = "hash(side, uses, bundle)"
        if placement.resident:
            tile = f"if({placement.resident}, {placement.visits(range(1))}[0], {tile})"
        rows = self._with_uses(
            rebind_to_session(self.matrix.session, vectors)
        ).selectExpr("*", bundle_key)
        rows = self._by_slot(rows.selectExpr("*", f"{self._slot(tile)} AS slot"))
        # Sort for determinism: a recomputed bundle must match the copies that tiles have already received.
        members = F.expr("sort_array(collect_list(struct(id, features))) AS all")
        bundles = rows.groupBy("slot", "side", "uses", "bundle").agg(members)
        id_columns = ("all[0].id AS id", "all.id AS members")
        return bundles.selectExpr(
            "slot", "side", *id_columns, "uses", "flatten(all.features) AS features"
        )

    def singly(self, vectors: DataFrame) -> DataFrame:
        """Convert ``(side, id, features)`` rows to single-vector ``STATE_SCHEMA`` rows without a shuffle."""
        slot = f"{self._slot('spark_partition_id()')} AS slot"
        return vectors.selectExpr(
            "*", slot, "array(id) AS members", f"{_EMPTY_STRATA} AS uses"
        )

    def to_state(self, vectors: DataFrame) -> State:
        """Bundle ``(side, id, features)`` rows and co-locate the resident vectors with their tiles."""
        bundles = self.bundled(vectors)
        return self._split(
            self.hold(bundles) if self.placement.resident or self.sparse else bundles
        )

    def to_vectors(self, bundles: DataFrame) -> DataFrame:
        """Explode bundles into ``(side, id, features)`` rows. This is the inverse of ``bundled``."""
        vector = f"named_struct('id', member, 'features', slice(features, i * {self.width} + 1, {self.width}))"
        return bundles.selectExpr(
            "side", f"inline(transform(members, (member, i) -> {vector}))"
        )

    def run(
        self,
        state: State,
        steps: range | None,
        task: TileTask,
        schema: str,
        item_width: int | None = None,
    ) -> DataFrame:
        """Run ``task`` on each tile with the vectors in ``state`` and the ratings in ``steps`` (all steps if None).

        When ``steps`` is given, ``item_width`` can set a different length for the item vectors.
        """
        width = self.width

        def process_tile(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in task(Tile(rows, width, item_width)):
                yield from table.to_batches(
                    min(
                        _OUTPUT_ROWS,
                        len(table) * _OUTPUT_BYTES // (table.nbytes + 1) + 1,
                    )
                )

        return self._by_tile(state, steps).applyInArrow(process_tile, schema)

    def update(
        self, state: State, steps: range, task: TileTask, schema: str = STATE_SCHEMA
    ) -> State:
        """Like ``run``, but for a task that returns the new state. Resident vectors are not shuffled."""
        if state.passes >= (
            _PASSES_PER_PLAN if state.resident is None else _RESIDENT_PASSES_PER_PLAN
        ):
            stale_state, self._cut = self._cut, self.written(state)
            self.drop(stale_state)
            state = self._cut
        if state.resident is None:
            return State(self.run(state, steps, task, schema), passes=state.passes + 1)
        width = self.width

        # An aggregate UDF is the only grouped Python API for which Spark knows that the output keeps its partitioning.
        @F.arrow_udf(f"array<struct<{schema}>>")
        def process_tile(rows: pa.Array) -> pa.Scalar:
            tables = task(Tile([pa.RecordBatch.from_struct_array(rows)], width))
            combined = pa.concat_tables(tables)
            bundles = pa.StructArray.from_arrays(
                [column.combine_chunks() for column in combined], combined.column_names
            )
            return pa.ListArray.from_arrays([0, len(bundles)], bundles)[0]

        results = self._by_tile(state, steps).agg(
            process_tile(F.struct("*")).alias("bundles")
        )
        fields = (
            f"bundle.{name}"
            for name in StructType.fromDDL(schema).names
            if name != "slot"
        )
        rows = results.selectExpr("slot", "explode(bundles) AS bundle").select(
            "slot", *fields
        )
        return replace(self._split(self.hold(rows)), passes=state.passes + 1)

    def copies(self, state: State, steps: range | None) -> DataFrame:
        """Replicate each non-resident vector to every ``tile`` that needs it in ``steps`` (any step if None)."""
        placement, rows = self.placement, state.travelling
        if steps is None and placement.roaming:
            return self._copies_for_epoch(rows)
        if not placement.routed:
            return _replicate_to_tiles(rows, placement.visits(steps or range(1)))
        routes = self._step_routes.filter(_step_range_predicate(steps)).selectExpr(
            "side", "id", "tile AS route"
        )
        # A vector that no tile needs in these steps is passed through an arbitrary tile.
        route = f"array(nvl(route, pmod(hash(id), {self.partitions})))"
        routed = rows.join(routes.hint("shuffle_hash"), ["side", "id"], "left")
        return _replicate_to_tiles(
            routed, f"if({placement.is_routed}, {route}, {placement.visits(steps)})"
        )

    def add_partials(
        self, partials: DataFrame, max_length: int = BUNDLE_VALUES
    ) -> DataFrame:
        """Sum the per-tile ``partial`` arrays, returning one row per ``(side, id)`` with its ``slot``.

        Each id has at most one input row per tile. Uses tree aggregation when there are very many tiles.
        """
        passthrough_columns = (
            name
            for name in partials.columns
            if name not in ("slot", "side", "id", "partial")
        )
        agg_exprs = [
            *(F.first(name).alias(name) for name in passthrough_columns),
            F.expr(_SUMMED_PARTIALS),
        ]
        fan_in = max(2, _GATHERED_VALUES // max_length)
        n_branches = math.ceil(self.placement.n_tiles / fan_in)
        branch_expr = "spark_partition_id()"
        while n_branches > 1:
            keys = ("side", "id", "branch")
            partials = partials.withColumn(
                "branch", F.expr(f"{branch_expr} % {n_branches}")
            )
            partials = (
                partials.repartition(self.partitions, *keys)
                .groupBy(*keys)
                .agg(*agg_exprs)
            )
            n_branches = math.ceil(n_branches / fan_in)
            branch_expr = "branch"
        totals = (
            partials.repartition(self.partitions, "side", "id")
            .groupBy("side", "id")
            .agg(*agg_exprs)
        )
        return totals.selectExpr("*", f"{self._slot('hash(side, id)')} AS slot")

    def as_table(self, state: State, *sort_by: str) -> Table:
        """Return the state as a table from which ``read_state`` restores any resident vectors to their partitions."""
        if self.placement.resident:
            return BucketedTable(
                state.rows, self._clustering, sort_by, _STATE_PARQUET_OPTIONS
            )
        return state.rows.sortWithinPartitions(*sort_by) if sort_by else state.rows

    def read_state(self, folder: Folder, schema: StructType) -> State:
        folder = Folder(self.matrix.session, folder.path)
        return self._split(
            self._clustering.read(folder, schema)
            if self.placement.resident
            else folder.read(schema)
        )

    def written(self, state: State) -> State:
        """Materialize the state in the run's scratch directory, truncating its lineage and releasing its caches."""
        folder = OwnedFolder(self.matrix.scratch, "state")
        schema = write_table(self.as_table(state), folder)
        self._release_held()
        return replace(self.read_state(folder, schema), folder=folder)

    def drop(self, state: State | None) -> None:
        """Delete the files of a state returned by ``written`` before the run ends. No-op for any other state."""
        if state and state.folder:
            state.folder.remove()

    def hold(self, rows: DataFrame) -> DataFrame:
        """Cache vectors until the next time a state is written."""
        self._held.append(self.matrix.cache(rows))
        return rows

    def forget_states(self) -> None:
        """Release the caches and scratch files of earlier passes. Call only after their result is checkpointed."""
        self._release_held()
        self.drop(self._cut)
        self._cut = None

    @cached_property
    def of_heavy(self) -> Tiles:
        """The same tiles, filtered to the ratings of heavy-hitter ids on the owner side."""
        only = is_in_sql(f"{self.placement.owner}_id", self.placement.heavy)
        return Tiles(self.matrix, self.placement, self.width, self._fold, only=only)

    def release(self) -> None:
        """Unpersist the cached ratings before the run ends. Steps that still need them will recompute them."""
        for name in ("_tile_routes", "_step_routes", "_batches"):
            if name in vars(self):
                self.matrix.uncache(getattr(self, name))

    def _by_tile(self, state: State, steps: range | None) -> GroupedData:
        """Group rows by tile, with each tile's vectors first, followed by its ratings in order."""
        placement = self.placement
        active_steps = steps or range(1)
        flags = {
            "shared": placement.shared or "false",
            "keep": f"tile = {placement.keeper(active_steps)}",
        }
        replicas = _select_tile_columns(
            self.copies(state, steps),
            _NULL_RATING_COLUMNS | flags | {"slot": self._slot("tile")},
        )
        rows = _select_tile_columns(
            self._batches.filter(_step_range_predicate(steps)), _NULL_VECTOR_COLUMNS
        ).union(self._by_slot(replicas))
        if state.resident is not None:
            resident_exprs = {
                "tile": f"{placement.visits(range(1))}[0]",
                "shared": "false",
                "keep": "true",
            }
            rows = rows.union(
                _select_tile_columns(
                    state.resident, _NULL_RATING_COLUMNS | resident_exprs
                )
            )
        return rows.sortWithinPartitions("slot", *BATCH_KEY).groupBy("slot", "tile")

    def _copies_for_epoch(self, bundles: DataFrame) -> DataFrame:
        """Replicate vectors for a full epoch, in which a tile touches every block but uses few of each block's ids."""
        placement = self.placement
        n_tiles = self.placement.n_tiles
        n_copies = n_tiles * sum(map(self.matrix.profile.n_ids, placement.roaming))
        if n_copies * self.width <= _UNROUTED_WIDTH * self.matrix.limits.task_rows:
            target_tiles = f"if({placement.is_roaming}, sequence(0, {n_tiles - 1}), {placement.visits(range(1))})"
            return _replicate_to_tiles(bundles, target_tiles)
        roaming = self.to_vectors(bundles.filter(placement.is_roaming))
        routed = self.singly(
            roaming.join(self._tile_routes.hint("shuffle_hash"), ["side", "id"])
        )
        if placement.owner in placement.roaming:
            return routed
        return routed.unionByName(
            _replicate_to_tiles(
                bundles.filter(f"NOT {placement.is_roaming}"),
                placement.visits(range(1)),
            )
        )

    def _by_slot(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.partitions, "slot")

    def _slot(self, tile: str) -> str:
        return f"{self._slots}[pmod({tile}, {self.partitions})]"

    def _split(self, bundles: DataFrame) -> State:
        if is_resident := self.placement.resident:
            return State(
                bundles.filter(f"NOT {is_resident}"), bundles.filter(is_resident)
            )
        return State(bundles)

    def _release_held(self) -> None:
        while self._held:
            self.matrix.uncache(self._held.pop())

    def _packed(self) -> DataFrame:
        order = [] if self._order is None else [self._order.alias("rating_id")]
        fold = (
            F.when(F.col("spare"), SPARE)
            .otherwise(0 if self._fold is None else self._fold)
            .alias("fold")
        )
        placed = self.placement.place(self.matrix.ratings.filter(self._only)).select(
            *BATCH_KEY, *RATING_COLUMNS, *order, fold
        )
        if not self.placement.gathered:
            # Spark sorts much faster on a single numeric key than on multiple columns.
            n_steps = self.placement.strata[-1].stop
            n_slices = self.placement.n_slices
            sort_key = F.expr(f"(bigint(tile) * {n_steps} + step) * {n_slices} + slice")
            placed = placed.repartitionById(
                self.partitions, "tile"
            ).sortWithinPartitions(sort_key)
        return placed.mapInArrow(pack_batches, BATCH_SCHEMA).selectExpr(
            "*", f"{self._slot('tile')} AS slot"
        )

    def _packed_table(self) -> BucketedTable:
        return BucketedTable(
            self._packed(), self._clustering, ["step"], _BATCH_PARQUET_OPTIONS
        )

    @cached_property
    def _step_routes(self) -> DataFrame:
        """Routing table of the roaming vectors each tile needs per step, co-partitioned with ``add_partials`` output."""
        return self.matrix.cache(self._routes("step").sortWithinPartitions("step"))

    @cached_property
    def _tile_routes(self) -> DataFrame:
        """Routing table of the roaming vectors each tile needs in any step."""
        return self.matrix.cache(self._routes())

    def _routes(self, *extra_keys: str) -> DataFrame:
        stack_args = [f"'{side}', {side}_ids" for side in self.placement.roaming]
        id_lists = self._batches.selectExpr(
            "*", f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (side, ids)"
        )
        # An id can appear in many slices of a tile. Including the slot lets Spark deduplicate without a shuffle.
        routes = id_lists.selectExpr(
            "slot", "tile", *extra_keys, "side", "explode(ids) AS id"
        ).distinct()
        return routes.drop("slot").repartition(self.partitions, "side", "id")

    def _with_uses(self, vectors: DataFrame) -> DataFrame:
        if not self.sparse:
            return vectors.selectExpr("*", f"{_EMPTY_STRATA} AS uses")
        blocks = self.placement.blocks

        def compute_used_strata() -> DataFrame:
            id_strata = explode_sides(
                self.matrix.ratings.withColumn("stratum", stratum_index(blocks)),
                "stratum",
            )
            strata = F.sort_array(F.collect_set("stratum"))
            sparse_strata = F.when(
                F.size(strata) * _SPARSE_STRATA <= blocks, strata
            ).otherwise(F.expr(_EMPTY_STRATA))
            return id_strata.groupBy("side", "id").agg(sparse_strata.alias("uses"))

        return vectors.join(
            self.matrix.derived("uses", blocks, compute_used_strata), ["side", "id"]
        )

    def _bundles_per_party(self, side: str) -> int:
        n_parties = self.placement.n_parties(side)
        return max(
            1,
            math.ceil(
                self.matrix.profile.n_ids(side) * self.width / BUNDLE_VALUES / n_parties
            ),
        )


def _step_range_predicate(steps: range | None) -> str:
    return "true" if steps is None else f"step BETWEEN {steps[0]} AND {steps[-1]}"


def _replicate_to_tiles(bundles: DataFrame, tiles_expr: str) -> DataFrame:
    return bundles.selectExpr(
        *BUNDLE_COLUMNS, "features", f"explode({tiles_expr}) AS tile"
    )


def _select_tile_columns(rows: DataFrame, overrides: dict[str, str]) -> DataFrame:
    columns = ("slot", "tile", *_NULL_VECTOR_COLUMNS, *_NULL_RATING_COLUMNS)
    return rows.selectExpr(
        *(
            f"{overrides[name]} AS {name}" if name in overrides else name
            for name in columns
        )
    )
