"""A persisted, partitioned ratings layout that is written once and reused across fits."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.functions.grid import validate_index
from rankloom.operators.blocks import CELL_COLUMNS, assign_blocks
from rankloom.operators.ratings import RATING_COLUMNS
from rankloom.sources.folders import Folder
from rankloom.sources.quarantine import write_accepted
from rankloom.sources.versions import Table, Version, VersionStore

_METADATA_FILE = "_layout.json"


def ensure_rating_id(ratings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add ``rating_id`` if it is missing, and return the ratings with a row key that is stable across clusters.

    File and partition positions are excluded from the key because they depend on how the input was split.
    """
    row_key = [
        *RATING_COLUMNS,
        *(["rating_id"] if ("rating_id", "bigint") in ratings.dtypes else []),
    ]
    if "rating_id" not in ratings.columns:
        ratings = ratings.withColumn("rating_id", F.monotonically_increasing_id())
    return ratings, row_key


class RatingLayout:
    """A folder of ``ratings`` on a grid of ``blocks``, partitioned by stratum, plus cached tables derived from them.

    The first fit caches the counts and its packed tiles. Later fits with the same tiling read them back already
    partitioned, without copying or shuffling any ratings. Learning rate, regularization, epochs and initial vectors
    may all differ. A different grid or cluster size, or a much larger rank, caches a separate set of tiles.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        metadata = self.folder.read_json(_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"no complete layout at {path}")
        self.blocks = metadata["blocks"]
        self.row_key = metadata["row_key"]
        self.ratings = (self.folder / "ratings").read(
            StructType.fromJson(metadata["schema"])
        )

    @classmethod
    def write(
        cls,
        ratings: DataFrame,
        path: str,
        blocks: int,
        quarantine_columns: Sequence[str] = (),
        quarantine: bool = False,
    ) -> RatingLayout:
        """Write valid ratings to a new folder. ``rating_id``, which can be any sortable type, defines their order.

        If ``quarantine_columns`` is given, rows must have a ``reject_reason`` and are handled by ``write_accepted``.
        """
        folder, (ratings, row_key) = Folder(
            ratings.sparkSession, path
        ), ensure_rating_id(ratings)
        blocked_df = assign_blocks(ratings, blocks)
        columns = ["rating_id", *RATING_COLUMNS, *CELL_COLUMNS, "stratum"]
        if quarantine_columns:
            quarantine_folder = folder / "quarantine" if quarantine else None
            written_df = write_accepted(
                blocked_df,
                columns,
                quarantine_columns,
                folder / "ratings",
                quarantine_folder,
                ["stratum"],
            )
        else:
            written_df = (folder / "ratings").write(
                blocked_df.select(columns), ["stratum"]
            )
        folder.write_json(
            _METADATA_FILE,
            {
                "blocks": blocks,
                "row_key": row_key,
                "schema": written_df.schema.jsonValue(),
            },
        )
        return cls(folder.spark, path)

    @cached_property
    def n_ratings(self) -> int:
        return (
            self.keep("size", None, self.ratings.groupBy().count)
            .table("size")
            .collect()[0][0]
        )

    def stratum(self, index: int) -> DataFrame:
        """Return one sub-step's ratings with their block columns. Partition pruning skips the other strata."""
        return self.ratings.filter(
            f"stratum = {validate_index(index, self.blocks)}"
        ).drop("stratum")

    def keep(self, name: str, cache_key: object, build: Callable[[], Table]) -> Version:
        """Return the cached version of table ``name``, building it only if none exists for ``cache_key``."""
        versions = VersionStore(
            self.folder
            / name
            / hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]
        )
        return versions.latest() or versions.publish({name: build()})
