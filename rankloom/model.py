"""Matrix factorization model: user and item factor vectors whose dot product predicts a rating."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_valid_vector
from rankloom.operators.joins import LookupTable
from rankloom.operators.ratings import SIDES, explode_sides, count_rows_by_side
from rankloom.settings import ResourceLimits
from rankloom.sources.buckets import FileIndex, IndexedTable
from rankloom.sources.folders import Folder, freeze, create_scratch_folder

VECTORS_SCHEMA = "side string, id bigint, features array<double>"
_METADATA_FILE = "_model.json"


@dataclass(frozen=True)
class FactorModel:
    """``vectors`` has one ``(side, id, features)`` row per user and item, each with ``rank`` finite values.

    A model saved with an ``index`` supports point lookups by id without scanning all its files.
    """

    vectors: DataFrame
    rank: int
    params: dict[str, Any] = field(default_factory=dict)
    index: FileIndex | None = None

    @classmethod
    def from_tables(cls, users: DataFrame, items: DataFrame, rank: int) -> FactorModel:
        """Build a model from two ``(id, features)`` tables, dropping invalid vectors."""
        return cls(
            union_sides(users, items).filter(is_valid_vector("features", rank)), rank
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> FactorModel:
        """Open a saved model without validating its vectors. Raises if the model is incomplete."""
        folder = Folder(spark, path)
        metadata = folder.read_json(_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"no complete model at {path}")
        vectors = folder.read(VECTORS_SCHEMA).select("side", "id", "features")
        return cls(vectors, **metadata, index=FileIndex.of(folder, VECTORS_SCHEMA))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, rank: int | None = None
    ) -> FactorModel:
        """Load a saved model. Raises if it is incomplete, does not match ``rank``, or has invalid vectors."""
        model = cls.open(spark, path)
        if rank is not None and rank != model.rank:
            raise ValueError(
                f"the model at {path} has rank {model.rank}, expected {rank}"
            )
        if n_invalid := model.vectors.filter(
            ~is_valid_vector("features", model.rank)
        ).count():
            raise ValueError(
                f"{n_invalid} vectors at {path} are not of rank {model.rank} or not finite"
            )
        return model

    def save(self, path: str) -> FactorModel:
        """Write ``(id, features)`` to the ``side=user`` and ``side=item`` partitions and return the saved model."""
        folder = Folder(self.vectors.sparkSession, path)
        folder.write(
            self.vectors.select("side", "id", "features"), partition_by=["side"]
        )
        return self._completed(folder)

    def save_indexed(
        self, path: str, sizes: dict[str, int] | None = None
    ) -> FactorModel:
        """Like ``save``, with one small file per id hash bucket. Pass approximate ``sizes`` to skip the row count."""
        folder = Folder(self.vectors.sparkSession, path)
        vectors = self.vectors.select("side", "id", "features")
        bucket_by_id(
            vectors, self.rank, sizes or self.sizes, partition_by=["side"]
        ).save(folder)
        return self._completed(folder)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of vectors per side, cached on first access."""
        return count_rows_by_side(self.vectors)

    def factors(self, side: str) -> DataFrame:
        """Return the ``(id, features)`` rows for one side."""
        return self.vectors.filter(f"side = '{side}'").select("id", "features")

    def keyed(self, side: str) -> LookupTable:
        """Return one side as a lookup table that adds ``<side>_features`` on the join key ``<side>_id``."""
        return self._keyed[side]

    def for_lookups(self) -> FactorModel:
        """Prepare for repeated ``narrowed_to`` calls. A large unindexed model is copied once to an indexed table."""
        if self.index or self._is_small():
            return self
        folder = create_scratch_folder(self.vectors.sparkSession, "model")
        indexed_model = self.save_indexed(folder.path)
        folder.remove_at_exit()
        return indexed_model

    def narrowed_to(self, pairs: DataFrame) -> FactorModel:
        """Return a model that scores a small set of ``(user_id, item_id)`` pairs identically, without a full shuffle.

        With an index, at most one file is read per id.
        """
        if not self.index and self._is_small():
            return self
        source_model = (
            FactorModel(self.index.around(distinct_ids(pairs)), self.rank)
            if self.index
            else self
        )
        id_lookups = {
            side: LookupTable(pairs.select(f"{side}_id").distinct(), f"{side}_id")
            for side in SIDES
        }
        users, items = (
            source_model.keyed(side).only(id_lookups[side]).table.toDF("id", "features")
            for side in SIDES
        )
        return FactorModel(freeze(union_sides(users, items)), self.rank, self.params)

    def _is_small(self) -> bool:
        return all(self.keyed(side).for_broadcast is not None for side in SIDES)

    def _completed(self, folder: Folder) -> FactorModel:
        folder.write_json(_METADATA_FILE, {"rank": self.rank, "params": self.params})
        return self.open(folder.spark, folder.path)

    @cached_property
    def _keyed(self) -> dict[str, LookupTable]:
        def build_lookup(side: str) -> LookupTable:
            side_df = self.vectors.filter(f"side = '{side}'").selectExpr(
                f"id {side}_id", f"features {side}_features"
            )
            return LookupTable(
                side_df,
                f"{side}_id",
                _estimate_vector_bytes(self.rank),
                lambda: self.sizes[side],
            )

        return {side: build_lookup(side) for side in SIDES}


def exceeds_broadcast_limit(
    spark: SparkSession, rank: int, sizes: dict[str, int]
) -> bool:
    """Return whether either side is too large to broadcast, in which case lookups should avoid a full scan."""
    return (
        max(sizes.values()) * _estimate_vector_bytes(rank)
        > ResourceLimits.of(spark).broadcast_bytes
    )


def bucket_by_id(
    vectors: DataFrame,
    rank: int,
    sizes: dict[str, int],
    partition_by: Sequence[str] = (),
) -> IndexedTable:
    """Hash vectors into buckets of about ``ResourceLimits.bucket_bytes``.

    Items are looked up far more often than users, so they get separate buckets.
    """
    rows_per_bucket = ResourceLimits.of(
        vectors.sparkSession
    ).bucket_bytes / _estimate_vector_bytes(rank)
    user_buckets, item_buckets = (
        max(1, math.ceil(sizes[side] / rows_per_bucket)) for side in SIDES
    )
    bucket_expr = f"if(side = 'user', pmod(xxhash64(bigint(id)), {user_buckets}), {user_buckets} + pmod(xxhash64(bigint(id)), {item_buckets}))"
    return IndexedTable(vectors, bucket_expr, user_buckets + item_buckets, partition_by)


def distinct_ids(pairs: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(side, id)`` values from the ``user_id`` and ``item_id`` columns."""
    return explode_sides(pairs).select("side", "id").filter("id IS NOT NULL").distinct()


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item tables that share a schema, adding a leading ``side`` column."""
    return users.selectExpr("'user' AS side", "*").unionByName(
        items.selectExpr("'item' AS side", "*")
    )


def elements(
    rows: DataFrame, vector: str = "features", value: str = "value"
) -> DataFrame:
    """Explode a vector column into one row per element, replacing it with ``dim`` and ``value`` columns."""
    exploded = F.posexplode(vector).alias("dim", value)
    return rows.select([exploded if name == vector else name for name in rows.columns])


def _estimate_vector_bytes(rank: int) -> int:
    return 8 * rank + 24
