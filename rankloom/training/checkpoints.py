"""Incremental checkpoints that store only the changed vectors on top of a periodic full snapshot.

On a fine grid, most vectors have no ratings between two checkpoints, and those that do are known in advance. Each
vector bundle is therefore written with ``due``, the position at which it is next needed. It stays valid until
training passes that position, by which time a later checkpoint has superseded it. The parts never need to be merged
or joined: one filter selects the vectors for the next sub-steps, and because the files are sorted by ``due``, data
skipping avoids reading nearly all the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.literals import int_array_sql
from rankloom.sources.versions import Version, VersionStore
from rankloom.training.state import State
from rankloom.training.tiles import Tiles

# Maximum length of a checkpoint chain (one snapshot plus its deltas), which bounds the number of files per read.
_MAX_CHECKPOINT_PARTS = 8
_VECTORS_TABLE = "vectors"


def load_checkpoint_vectors(tiles: Tiles, versions: VersionStore) -> DataFrame:
    """Load ``(side, id, features)`` from the latest checkpoint, regardless of the tiling it was written with."""
    latest = versions.latest()
    paths = (
        (part.folder / _VECTORS_TABLE).path
        for part in islice(versions, latest.notes["n_parts"])
    )
    bundles = latest.folder.spark.read.schema(latest.schema(_VECTORS_TABLE)).parquet(
        *paths
    )
    return tiles.to_vectors(bundles.filter(f"due >= {latest.notes['position']}"))


class CheckpointedState:
    """The vectors of a training run at ``position``, measured in sub-steps.

    ``get_strata`` maps an epoch to the strata of its sub-steps. Vectors used since the last checkpoint form the
    working set (``_working``). The others remain in the checkpoint files (``_resting``).
    """

    def __init__(
        self,
        tiles: Tiles,
        get_strata: Callable[[int], Sequence[int]],
        versions: VersionStore,
        start: State,
        position: int,
    ):
        self._tiles = tiles
        self._strata_of = get_strata
        self._versions = versions
        self.position = position
        self._parts: list[Version] = []
        self._rest(self._with_due(start))

    def current(self) -> State:
        """Return all vectors."""
        return self._working_and("true")

    def needed_until(self, target_position: int) -> State:
        """Return the working set plus the vectors that have ratings before ``target_position``."""
        return self._working_and(f"due < {target_position}")

    def move_on(self, target_position: int, updated_state: State) -> None:
        """Advance to ``target_position``, replacing the working set with the updated ``needed_until`` vectors."""
        self.position, self._working, self._is_held = (
            target_position,
            updated_state,
            updated_state.resident is not None,
        )

    def hold(self) -> State:
        """Return the working set, caching it if a second read would otherwise recompute sub-steps."""
        if not self._is_held:
            self._tiles.hold(self._working.travelling)
            self._is_held = True
        return self._working

    def publish(self, **notes: Any) -> None:
        """Write a checkpoint, reload the state from it, and release superseded states and checkpoints."""
        if self._resting is None or len(self._parts) == _MAX_CHECKPOINT_PARTS:
            self._parts = []
        state_to_write = self._with_due(
            self._working if self._parts else self.current()
        )
        table = self._tiles.as_table(
            state_to_write, *(["due"] if self._tiles.sparse else [])
        )
        notes |= {"position": self.position, "n_parts": len(self._parts) + 1}
        self._parts.append(self._versions.publish({_VECTORS_TABLE: table}, **notes))

        part_names = ",".join(part.folder.hadoop_path.getName() for part in self._parts)
        parts_glob = self._versions.root / f"{{{part_names}}}" / _VECTORS_TABLE
        self._rest(
            self._tiles.read_state(parts_glob, self._parts[-1].schema(_VECTORS_TABLE))
        )
        self._tiles.forget_states()
        self._versions.discard_own(keep=len(self._parts))

    def _rest(self, state: State) -> None:
        self._is_held = True
        self._working, self._resting = None, state
        if not self._tiles.sparse:
            self._working, self._resting = state.map(lambda df: df.drop("due")), None

    def _working_and(self, condition: str) -> State:
        if self._resting is None:
            return self._working
        loaded_state = self._resting.map(
            lambda df: df.filter(f"due >= {self.position} AND {condition}").drop("due")
        )
        return (
            loaded_state if self._working is None else self._working.union(loaded_state)
        )

    def _with_due(self, state: State) -> State:
        offset_expr = "0"
        if self._tiles.sparse:
            epoch, sub_step = divmod(self.position, len(self._strata_of(0)))
            upcoming_strata = [
                *self._strata_of(epoch)[sub_step:],
                *self._strata_of(epoch + 1),
            ]
            offsets = {
                stratum: offset
                for offset, stratum in reversed(list(enumerate(upcoming_strata)))
            }
            offsets_sql = int_array_sql(
                offsets.get(stratum, 0)
                for stratum in range(self._tiles.placement.blocks)
            )
            offset_expr = (
                f"nvl(array_min(transform(uses, stratum -> {offsets_sql}[stratum])), 0)"
            )
        return state.map(
            lambda df: df.withColumn("due", F.expr(f"{self.position}L + {offset_expr}"))
        )
