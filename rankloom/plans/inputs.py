"""Access to a data folder's input tables, with the cleaning that most jobs need."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rankloom.model import FactorModel
from rankloom.operators.ratings import deduplicate_events, filter_valid_ratings
from rankloom.operators.scoring import filter_covered_ratings
from rankloom.sources.tables import read_table
from rankloom.training.matrix import RatingMatrix

# The rank of the stored model, and the default number of blocks per side of the grid.
RANK = 10
BLOCKS = 3


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table, including any invalid rows."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def ratings(self) -> DataFrame:
        """Historical ratings with non-null ids and a finite value."""
        return filter_valid_ratings(self.table("ratings")).drop("rated_at")

    @cached_property
    def events(self) -> DataFrame:
        """Deduplicated live ratings with non-null ids and a finite value."""
        return deduplicate_events(self.table("rating_events"))

    @cached_property
    def model(self) -> FactorModel:
        """The stored model, restricted to its valid vectors."""
        return FactorModel.from_tables(
            self.table("user_factors"), self.table("item_factors"), RANK
        )

    def covered_matrix(self) -> RatingMatrix:
        """Return the ratings whose user and item both have a vector in the stored model, for further training."""
        return RatingMatrix(filter_covered_ratings(self.ratings, self.model))
