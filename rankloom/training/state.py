"""Training state: the factor vectors carried between passes over the tiles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rankloom.sources.folders import OwnedFolder

# Vectors sent to the same tiles are packed into one row (a bundle) to avoid per-row overhead. ``members`` holds their
# ids, ``id`` is a representative member, and ``features`` holds the concatenated vectors. ``slot`` is the bundle's
# partition key. ``uses`` lists the strata in which its members have ratings; an empty list means any stratum.
STATE_SCHEMA = "slot int, side string, id bigint, members array<bigint>, uses array<int>, features array<double>"
BUNDLE_COLUMNS = ("slot", "side", "id", "members", "uses")


@dataclass(frozen=True)
class State:
    """All factor vectors, stored as ``STATE_SCHEMA`` rows.

    Attributes:
        travelling: vectors that are shuffled to the tiles that need them.
        resident: vectors that belong to one tile and stay in its partition; None if there are none.
        passes: the number of passes over the tiles accumulated in the DataFrames' lineage.
        folder: the scratch table that the rows are read from, if any.
    """

    travelling: DataFrame
    resident: DataFrame | None = None
    passes: int = 0
    folder: OwnedFolder | None = None

    @property
    def rows(self) -> DataFrame:
        return (
            self.travelling
            if self.resident is None
            else self.resident.unionByName(self.travelling)
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> State:
        """Apply the same filter or projection to both the shuffled and the resident vectors."""
        resident = None if self.resident is None else transform(self.resident)
        return replace(self, travelling=transform(self.travelling), resident=resident)

    def union(self, other: State) -> State:
        resident = (
            None if self.resident is None else self.resident.unionByName(other.resident)
        )
        return State(
            self.travelling.unionByName(other.travelling),
            resident,
            max(self.passes, other.passes),
        )
