"""Shared handling of invalid rows: fail with the offending row, or quarantine it with its reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.settings import clone_session
from rankloom.sources.folders import Folder, OwnedFolder
from rankloom.sources.tables import rebind_to_session

# Concurrent writers let a task write up to this many output partitions without sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def filter_accepted(
    df: DataFrame, diagnostic_columns: Sequence[str], quarantine: str | None = None
) -> DataFrame:
    """Return the rows whose ``reject_reason`` is null, dropping that column.

    If a ``quarantine`` path is given, the ``diagnostic_columns`` of rejected rows are written there eagerly.
    Otherwise, a rejected row raises an error when the result is evaluated.
    """
    is_accepted = F.isnull("reject_reason")
    if quarantine is None:
        message = F.concat(
            F.lit("rejected row "),
            F.to_json(F.struct("reject_reason", *diagnostic_columns)),
        )
        is_accepted = F.when(is_accepted, True).otherwise(F.raise_error(message))
    else:
        df.filter(~is_accepted).select(
            *diagnostic_columns, "reject_reason"
        ).write.parquet(quarantine)
    return df.filter(is_accepted).drop("reject_reason")


def write_accepted(
    df: DataFrame,
    columns: Sequence[str],
    diagnostic_columns: Sequence[str],
    target: Folder,
    quarantine: Folder | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the given ``columns`` of the rows that pass ``filter_accepted``, and return the written table.

    The input is computed once. With a ``quarantine``, all rows are staged in a single write partitioned by
    ``accepted``, and only the rejected rows are read back. This leaves an all-null ``rejected`` column in
    the accepted files.
    """
    if quarantine is None:
        return target.write(
            filter_accepted(df, diagnostic_columns).select(*columns), partition_by
        )
    if target.exists():
        raise FileExistsError(f"{target.path} exists already")
    is_accepted = F.isnull("reject_reason")
    rejected_col = F.when(
        ~is_accepted, F.struct(*diagnostic_columns, "reject_reason")
    ).alias("rejected")
    flagged_df = df.select(*columns, rejected_col, is_accepted.alias("accepted"))
    with OwnedFolder(target.parent, "draft") as staging:
        staged_df = staging.write(
            rebind_to_session(
                clone_session(staging.spark, _CONCURRENT_WRITERS_CONF), flagged_df
            ),
            ["accepted", *partition_by],
        )
        staged_df.filter("NOT accepted").select("rejected.*").write.parquet(
            quarantine.path
        )
        if not (staging / "accepted=true").exists():
            return target.write(staged_df.select(*columns).limit(0), partition_by)
        (staging / "accepted=true").rename(target)
    return target.read(flagged_df.select(*columns).schema).select(*columns)
