"""Versioned sets of tables with atomic commits.

Each write attempt uses its own folder and commits by writing a manifest last. A crash leaves a folder without a
manifest, which readers skip, so nothing is ever overwritten. Assumes a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rankloom.concurrency import map_concurrently
from rankloom.operators.joins import split_by_keys
from rankloom.settings import ResourceLimits
from rankloom.sources.buckets import BucketedTable, FileIndex, IndexedTable
from rankloom.sources.folders import Folder, OwnedFolder

Table = DataFrame | BucketedTable | IndexedTable
Tables = dict[str, Table]

_MANIFEST_FILE = "_manifest.json"
_VERSION_DIGITS = 10
_KEY_BYTES = 80
# Compaction writes a new snapshot once the deltas reach this fraction of the current snapshot's size.
_MAX_DELTA_FRACTION = 0.25


@dataclass(frozen=True)
class Version:
    """A committed version, with its schemas by table name and the metadata (``notes``) it was published with."""

    number: int
    folder: Folder
    schemas: dict[str, dict]
    notes: dict[str, Any]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.schemas[name])

    def table(self, name: str) -> DataFrame:
        return (self.folder / name).read(self.schema(name))


class VersionStore:
    """Manages the versions under a root folder. Iteration yields the newest first."""

    def __init__(self, root: Folder):
        self.root = root
        self._known: dict[int, Version] = {}

    def __iter__(self) -> Iterator[Version]:
        while new_versions := self._look_ahead():
            for version in new_versions:
                self._known.setdefault(version.number, version)
        return iter(
            sorted(self._known.values(), key=attrgetter("number"), reverse=True)
        )

    def latest(self) -> Version | None:
        return next(iter(self), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def publish(self, tables: Tables, **notes: Any) -> Version:
        """Commit the tables as the next version. ``notes`` must be JSON-serializable."""
        number = self.next_number()
        folder = OwnedFolder(self.root, f"v{number:0{_VERSION_DIGITS}d}")
        written_schemas = map_concurrently(
            folder.spark, lambda name: write_table(tables[name], folder / name), tables
        )
        schemas = {
            name: schema.jsonValue()
            for name, schema in zip(tables, written_schemas, strict=True)
        }
        folder.write_json(_MANIFEST_FILE, {"schemas": schemas, "notes": notes})
        self._known[number] = Version(number, folder, schemas, notes)
        return self._known[number]

    def discard_own(self, keep: int = 0) -> None:
        """Delete the versions published by this instance, retaining the newest ``keep``."""
        owned_versions = [
            version
            for version in self._known.values()
            if isinstance(version.folder, OwnedFolder)
        ]
        for version in owned_versions[: max(0, len(owned_versions) - keep)]:
            version.folder.remove()
            del self._known[version.number]

    def _look_ahead(self) -> list[Version]:
        """List all committed versions if none are cached, otherwise only the next, to avoid rereading the history."""
        number_glob = (
            f"{max(self._known) + 1:0{_VERSION_DIGITS}d}"
            if self._known
            else "[0-9]" * _VERSION_DIGITS
        )
        return [
            Version(int(name[1 : 1 + _VERSION_DIGITS]), self.root / name, **manifest)
            for name in self.root.names(f"v{number_glob}-*")
            if (manifest := (self.root / name).read_json(_MANIFEST_FILE))
        ]


def write_table(table: Table, folder: Folder) -> StructType:
    """Write a table in its storage layout (plain, bucketed or indexed) and return its schema."""
    if isinstance(table, DataFrame):
        table.write.parquet(folder.path)
        return table.schema
    table.save(folder)
    return table.rows.schema


class IncrementalTable:
    """A merge-on-read table that writes only its changed rows (a delta) to each version.

    ``merge`` reduces any mix of older and newer rows to the current state, for example the latest row per key or
    the sum per key. Each delta must already be reduced in the same way. Without ``merge`` the table is append-only.

    Write cost is proportional to the delta, except that compaction runs every ``fold_every`` writes to keep reads
    fast. It merges the deltas with each other while they are small relative to the table, and otherwise writes a
    new snapshot. An append-only table uses tiered compaction instead: ``fold_every`` parts of the same tier are
    combined into one, sorted by ``sort_by``, so the number of parts grows logarithmically with the number of writes.

    ``lay_out`` can add an index to snapshots and compacted deltas, which lets key lookups skip most files.
    """

    def __init__(
        self,
        versions: VersionStore,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        fold_every: int = 16,
        sort_by: Sequence[str] = (),
        lay_out: Callable[[DataFrame], Table] | None = None,
    ):
        self._versions = versions
        self._changes = f"{name}_changes"
        self._snapshot = name
        self._schema = schema
        self._merge = merge
        self._fold_every = fold_every
        self._sort_by = sort_by
        self._lay_out = lay_out
        self._indexes: dict[str, FileIndex | None] = {}

    def read(
        self, keys: DataFrame | None = None, pending: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to distinct ``keys`` and with ``pending`` changes applied."""
        spark = self._versions.root.spark
        paths = [path for path, _ in self._parts()]
        df = (
            self._read(paths)
            if keys is None or not self._lay_out
            else self._around(paths, keys)
        )
        df = df if pending is None else df.unionByName(pending)
        if keys is not None:
            can_broadcast = (
                keys.count() * _KEY_BYTES <= ResourceLimits.of(spark).broadcast_bytes
            )
            df = df.join(
                keys.hint("broadcast" if can_broadcast else "merge"),
                keys.columns,
                "semi",
            )
        return (
            self._merge(df)
            if self._merge and len(paths) + (pending is not None) > 1
            else df
        )

    def read_by_keys(
        self, key_columns: Sequence[str], pending: DataFrame | None = None
    ) -> DataFrame:
        """Return the same rows as ``read``, for a table that merges by ``key_columns`` and has pre-merged parts.

        If the oldest part is large, only its rows that a delta may affect are merged. The rest avoid the shuffle.
        """
        paths = [path for path, _ in self._parts()]
        base_df = self._read(paths[-1:])
        delta_df = self._read(paths[:-1])
        if (
            len(paths) + (pending is not None) < 2
            or base_df.count() <= ResourceLimits.of(base_df.sparkSession).task_rows
        ):
            return self.read(pending=pending)
        delta_df = delta_df if pending is None else delta_df.unionByName(pending)
        affected_df, unaffected_df = split_by_keys(
            base_df, delta_df.select(*key_columns)
        )
        return unaffected_df.unionByName(self._merge(affected_df.unionByName(delta_df)))

    def changed_by(self, delta_df: DataFrame) -> Tables:
        """Return the tables to pass to ``VersionStore.publish`` to apply ``delta_df``, compacting if needed."""
        parts = self._parts()
        if self._merge:
            return (
                self._folded(parts, delta_df)
                if len(parts) >= self._fold_every
                else {self._changes: delta_df}
            )
        n_writes, n_compacted, n_per_tier = 1, 0, max(self._fold_every - 1, 1)
        while [size for _, size in parts[n_compacted : n_compacted + n_per_tier]] == [
            n_writes
        ] * n_per_tier:
            n_writes, n_compacted = (
                n_writes * (n_per_tier + 1),
                n_compacted + n_per_tier,
            )
        if not n_compacted:
            return {self._changes: delta_df}
        compacted_df = self._read(
            [path for path, _ in parts[:n_compacted]]
        ).unionByName(delta_df)
        return {
            f"{self._changes}_{n_writes}": (
                compacted_df.orderBy(*self._sort_by) if self._sort_by else compacted_df
            )
        }

    def replaced_by(self, df: DataFrame) -> Tables:
        """Return the tables to pass to ``VersionStore.publish`` to replace the table's contents with ``df``."""
        return {self._snapshot: self._laid_out(df)}

    def _laid_out(self, df: DataFrame) -> Table:
        return self._lay_out(df) if self._lay_out else df

    def _folded(self, parts: list[tuple[str, int]], delta_df: DataFrame) -> Tables:
        *delta_parts, (_, n_base_writes) = parts
        *delta_bytes, base_bytes = (
            Folder(delta_df.sparkSession, path).n_bytes() for path, _ in parts
        )
        if n_base_writes or sum(delta_bytes) >= _MAX_DELTA_FRACTION * base_bytes:
            return self.replaced_by(self.read(pending=delta_df))
        merged_df = self._merge(
            self._read([path for path, _ in delta_parts]).unionByName(delta_df)
        )
        return {
            f"{self._changes}_{1 + sum(n_writes for _, n_writes in delta_parts)}": self._laid_out(
                merged_df
            )
        }

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self._versions.root.spark.read.schema(self._schema).parquet(*paths)

    def _around(self, paths: Sequence[str], keys: DataFrame) -> DataFrame:
        """Read the parts, pruning files by ``keys`` where an index exists. Each part's file listing is cached."""
        spark = self._versions.root.spark
        cached = self._indexes
        self._indexes = {
            p: (
                cached[p]
                if p in cached
                else FileIndex.of(Folder(spark, p), self._schema)
            )
            for p in paths
        }
        df = self._read([path for path in paths if self._indexes[path] is None])
        for index in filter(None, self._indexes.values()):
            df = df.unionByName(index.around(keys))
        return df

    def _parts(self) -> list[tuple[str, int]]:
        """Return ``(path, n_writes)`` for each part of the table, newest first. ``n_writes`` is 0 for a snapshot."""
        parts, n_covered = [], 0
        for version in self._versions:
            if self._snapshot in version.schemas:
                return [*parts, ((version.folder / self._snapshot).path, 0)]
            for name in version.schemas:
                if delta_match := re.fullmatch(rf"{self._changes}(?:_(\d+))?", name):
                    if not n_covered:
                        n_covered = int(delta_match[1] or 1)
                        parts.append(((version.folder / name).path, n_covered))
                    n_covered -= 1
        return parts
