"""Intermediate tables materialized on shared storage, and size-aware joins against them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rankloom.settings import ResourceLimits
from rankloom.sources.folders import OwnedFolder, create_scratch_folder

_HASH_ENTRY_BYTES = 48
_TASK_BYTES = 16 << 20
# These tables are only read once or twice, so use light compression. Small row groups bound writer memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame that is computed once and survives executor loss. ``n_bytes`` is its estimated in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    folder: OwnedFolder


def store(
    rows: DataFrame, name: str, size_hint: MaterializedTable | None = None
) -> MaterializedTable:
    """Write the rows under ``spark.checkpoint.dir``, where they stay until ``discard`` or the application's end.

    ``like`` is a table of about their size or more. It spares small results a file for every shuffle partition.
    """
    return store_in_batches([rows], name, size_hint)


def store_in_batches(
    batches: Iterable[DataFrame], name: str, size_hint: MaterializedTable | None = None
) -> MaterializedTable:
    """Like ``store``, but materialize the union of one or more batches.

    Each batch runs as a separate job, so its shuffle files can be cleaned up once it finishes.
    """
    folder, n_rows, n_bytes = None, 0, 0
    for batch in batches:
        rows = (
            batch.coalesce(size_hint.n_bytes // _TASK_BYTES + 1) if size_hint else batch
        )
        folder = folder or create_scratch_folder(rows.sparkSession, name)
        observation = Observation()
        row_bytes = _HASH_ENTRY_BYTES + _estimate_bytes(F.struct("*"), rows.schema)
        observed = rows.observe(
            observation, F.count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")
        )
        observed.write.options(**_PARQUET_OPTIONS).parquet(folder.path, mode="append")
        folder.remove_at_exit()
        metrics = observation.get
        n_rows = n_rows + metrics["n_rows"]
        n_bytes = n_bytes + (metrics["n_bytes"] or 0)
    return MaterializedTable(folder.read(rows.schema), n_rows, n_bytes, folder)


def split_by_key(rows: DataFrame, key: str, n_turns: int) -> list[DataFrame]:
    """Hash-partition ``rows`` into ``n_turns`` batches. Equal keys always map to the same batch index."""
    if n_turns == 1:
        return [rows]
    return [
        rows.filter(f"pmod(xxhash64({key}), {n_turns}) = {bucket}")
        for bucket in range(n_turns)
    ]


def discard(*tables: MaterializedTable) -> None:
    """Delete the files of tables that will not be read again."""
    for table in tables:
        table.folder.remove()


def join_table(
    rows: DataFrame,
    table: MaterializedTable,
    on: str | list[str],
    how: str = "inner",
    /,
    **aliases: str,
) -> DataFrame:
    """Join a materialized table to ``rows``. ``aliases``, given as ``new=old``, select and rename its columns first.

    A table within the broadcast limit is broadcast. A larger one is sort-merge joined directly from its
    files, a plan shape that lets adaptive query execution split a skewed key across many tasks.
    """
    right = table.rows.select(
        [F.col(old).alias(new) for new, old in aliases.items()] or "*"
    )
    return rows.join(
        right.hint("broadcast" if _is_broadcastable(table, rows) else "merge"), on, how
    )


def join_table_in_batches(
    rows: DataFrame, table: MaterializedTable, on: str, how: str, n_turns: int
) -> list[DataFrame]:
    """Split ``join_table`` into at most ``n_turns`` batches for ``store_in_batches``. ``table`` must have unique keys.

    Each batch joins only its own hash bucket of the table. Uses the fewest batches that make a bucket small enough
    to broadcast, falling back to ``n_turns``.
    """
    bucket_estimates = {
        n: replace(table, n_bytes=table.n_bytes // n) for n in range(1, n_turns + 1)
    }
    n_batches = next(
        (
            n
            for n, bucket in bucket_estimates.items()
            if _is_broadcastable(bucket, rows)
        ),
        n_turns,
    )
    batches = zip(
        split_by_key(rows, on, n_batches),
        split_by_key(table.rows, on, n_batches),
        strict=True,
    )
    return [
        join_table(left, replace(bucket_estimates[n_batches], rows=right), on, how)
        for left, right in batches
    ]


def _is_broadcastable(table: MaterializedTable, rows: DataFrame) -> bool:
    return table.n_bytes <= ResourceLimits.of(rows.sparkSession).broadcast_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return 24 + F.zeroifnull(element_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return 16 + F.zeroifnull(F.octet_length(value)).cast("long")
    return F.lit(8)
