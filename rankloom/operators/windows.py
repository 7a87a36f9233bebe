"""Window operations that tolerate data skew, where one group may hold a large fraction of all rows.

A plain window sorts each group in a single task. Here, oversized groups are range-partitioned instead: each
range is its own window, and its result is combined with the aggregate of the preceding ranges.
Group keys must not be null, and ``order`` should be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.settings import ResourceLimits
from rankloom.sources.folders import freeze

SortOrder = Sequence[Column | str]

# Conservative size estimate for a row of numeric keys and aggregates in a broadcast table.
_ROW_BYTES = 256


def number_rows(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add the 1-based row number within each group (``place``) and the ``group_size``, both as ``bigint``."""
    with_ones = rows.withColumn("_value", F.lit(1))
    numbered = _add_running_aggregate(with_ones, keys, order, F.sum, _add_offset)
    return numbered.selectExpr(
        *rows.columns, "_so_far AS place", "_overall AS group_size"
    )


def add_running_sum(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    result = _add_running_aggregate(
        rows.withColumn("_value", value), keys, order, F.sum, _add_offset
    )
    return result.selectExpr(*rows.columns, f"_so_far AS {name}")


def add_running_max(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group, including the current row."""
    result = _add_running_aggregate(
        rows.withColumn("_value", value), keys, order, F.max, F.greatest
    )
    return result.selectExpr(*rows.columns, f"_so_far AS {name}")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), using partial aggregation before the shuffle."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("winner")
    )
    return latest.select(
        [name if name in keys else f"winner.{name}" for name in rows.columns]
    )


def _add_offset(earlier: Column, within: Column) -> Column:
    return F.zeroifnull(earlier) + within


def _add_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the running (``_so_far``) and whole-group (``_overall``) aggregates of ``_value``."""

    def aggregate_over(
        partition_by: Sequence[str], order_by: SortOrder, frame_end: int
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return aggregate("_value").over(window)

    def apply_plain_window(df: DataFrame) -> DataFrame:
        frame_ends = {
            "_so_far": Window.currentRow,
            "_overall": Window.unboundedFollowing,
        }
        return df.withColumns(
            {name: aggregate_over(keys, order, end) for name, end in frame_ends.items()}
        )

    limits = ResourceLimits.of(rows.sparkSession)
    group_sizes = rows.groupBy(*keys).count()
    n_rows, max_group_size = group_sizes.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).collect()[0]
    skew_threshold = limits.group_rows(n_rows)
    if max_group_size <= skew_threshold:
        return apply_plain_window(rows)

    # The lookup tables have one row per skewed group, plus at most one more per range.
    n_ranges = limits.tasks_for(n_rows)
    join_hint = (
        "broadcast"
        if (n_rows // skew_threshold + n_ranges) * _ROW_BYTES <= limits.broadcast_bytes
        else "merge"
    )
    skewed_keys = freeze(group_sizes.filter(f"count > {skew_threshold}").select(*keys))
    partitioned = freeze(
        rows.join(skewed_keys.hint(join_hint), list(keys), "semi")
        .repartitionByRange(n_ranges, *keys, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    range_totals = partitioned.groupBy(*keys, "_range").agg(
        aggregate("_value").alias("_value")
    )
    prefix_totals = range_totals.select(
        *keys,
        "_range",
        aggregate_over(keys, ["_range"], -1).alias("_earlier"),
        aggregate_over(keys, ["_range"], Window.unboundedFollowing).alias("_overall"),
    )
    running_value = combine(
        F.col("_earlier"), aggregate_over([*keys, "_range"], order, Window.currentRow)
    )
    skewed_df = partitioned.join(
        prefix_totals.hint(join_hint), [*keys, "_range"]
    ).withColumn("_so_far", running_value)
    non_skewed_df = apply_plain_window(
        rows.join(skewed_keys.hint(join_hint), list(keys), "anti")
    )
    return non_skewed_df.unionByName(skewed_df.drop("_range", "_earlier"))
