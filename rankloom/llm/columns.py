"""Column helpers that prevent name collisions between an operator's temporary columns and its input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` beside it, so that names cannot collide."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unnest_columns(
    df: DataFrame, outputs: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns from the ``row`` struct and add ``outputs``, replacing columns of the same name."""
    row = F.col("row")
    for name, value in (outputs or {}).items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def doc_key(id_col: str, text_col: str) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls first."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("digest")
    )


def add_row_numbers(df: DataFrame) -> DataFrame:
    """Return ``(id, digest, text, row_no)`` from ``doc`` and ``text``. Sorting keeps ``row_no`` stable on task retry."""
    sorted_df = df.select("doc.*", "text").sortWithinPartitions("id", "digest")
    return sorted_df.withColumn("row_no", F.monotonically_increasing_id())


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even where the optimizer would inline it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]
