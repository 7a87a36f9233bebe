"""Build, clean and profile the rating matrix, stored as rows of ``(user_id, item_id, rating)``.

Ratings are not deduplicated by pair. A pair that was rated twice has two rows, and both count in every computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_finite
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.windows import number_rows
from rankloom.sources.folders import freeze

SIDES = ("user", "item")
PAIR_COLUMNS = ["user_id", "item_id"]
RATING_COLUMNS = [*PAIR_COLUMNS, "rating"]

# The largest id for which a dense table (one row per id, starting at 0) can be indexed by a 32-bit int.
MAX_DENSE_ID = 2**31 - 2


def other_side(side: str) -> str:
    return SIDES[1 - SIDES.index(side)]


def normalize_ratings(
    source: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
    id_base: int = 0,
) -> DataFrame:
    """Add typed rating columns with 0-based ids, and a ``reject_reason`` for rows that are invalid for training.

    Values that can't be cast become null. ``sources.quarantine.filter_accepted`` handles the rejected rows.
    """
    typed = source.withColumns(
        {
            "user_id": F.col(user_col).try_cast("bigint") - id_base,
            "item_id": F.col(item_col).try_cast("bigint") - id_base,
            "rating": F.col(rating_col).try_cast("double"),
        }
    )
    reject_reason = (
        F.when(F.isnull("user_id"), "null_user")
        .when(F.isnull("item_id"), "null_item")
        .when(F.isnull("rating"), "null_rating")
        .when(~is_finite("rating"), "not_finite")
    )
    return typed.withColumns(
        {
            "reject_reason": reject_reason,
            "rating": F.when(is_finite("rating"), F.col("rating")),
        }
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, using a filter that can be pushed down to the scan."""
    return ratings.filter(
        F.expr("user_id IS NOT NULL AND item_id IS NOT NULL") & is_finite("rating")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by ``event_id``, for a table or stream with at-least-once delivery."""
    return filter_valid_ratings(events).dropDuplicates(["event_id"])


def dense_id_reject_reason() -> Column:
    """Return a reject reason if either id is out of range for a dense factor table, and null otherwise."""
    is_out_of_range = F.expr(
        f"least(user_id, item_id) < 0 OR greatest(user_id, item_id) > {MAX_DENSE_ID}"
    )
    return F.when(is_out_of_range, "id_out_of_range")


def derive_purchase_ratings(
    order_lines: DataFrame, orders: DataFrame, units_per_star: float = 10
) -> DataFrame:
    """Derive implicit ratings: the mean of ``ceil(quantity / units_per_star)`` per customer and part."""
    purchases = order_lines.filter(
        F.isnotnull("l_partkey") & is_finite("l_quantity")
    ).selectExpr(
        "l_orderkey AS order_id",
        "bigint(l_partkey) AS item_id",
        f"l_quantity / {units_per_star}D AS stars",
    )
    order_customers = orders.filter("o_custkey IS NOT NULL").selectExpr(
        "o_orderkey AS order_id", "bigint(o_custkey) AS user_id"
    )
    # ceil returns a bigint; doubles that would overflow it are already whole numbers.
    rating = F.expr("avg(if(abs(stars) < 1e18, ceil(stars), stars)) AS rating")
    return (
        join_lookups(purchases, LookupTable(order_customers, "order_id"))
        .groupBy("user_id", "item_id")
        .agg(rating)
    )


def profile(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact counts of ratings, users and items, and the maximum ids."""
    return summarize_degrees(degrees(ratings)).drop(
        "max_user_degree", "max_item_degree"
    )


def explode_sides(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each rating into two ``(side, id, other_id)`` rows to process users and items in a single pass."""
    stack_sql = "stack(2, 'user', user_id, item_id, 'item', item_id, user_id) AS (side, id, other_id)"
    return ratings.selectExpr(stack_sql, *extra_cols)


def degrees(ratings: DataFrame) -> DataFrame:
    """Count the ratings of each user and item, as ``(side, id, n_ratings)``."""
    return (
        explode_sides(ratings)
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def compute_mean_ratings(ratings: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Return ``(side, id, n_ratings, mean)`` for every id of the given sides."""
    side_ratings = explode_sides(ratings, "rating").filter(F.col("side").isin(*sides))
    return side_ratings.groupBy("side", "id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean")
    )


def global_mean_expr(means: DataFrame) -> Column:
    """Return the global mean rating as a literal (null if empty), from the item rows of ``compute_mean_ratings``."""
    global_mean = means.filter("side = 'item'").selectExpr(
        "sum(n_ratings * mean) / sum(n_ratings)"
    )
    return F.lit(global_mean.collect()[0][0]).cast("double")


def summarize_degrees(degree_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``degrees`` into the ``profile`` columns plus each side's maximum degree."""
    return degree_counts.selectExpr(
        "nvl(sum(n_ratings) FILTER (WHERE side = 'user'), 0) AS n_ratings",
        *(f"count_if(side = '{side}') AS n_{side}s" for side in SIDES),
        *(f"max(id) FILTER (WHERE side = '{side}') AS max_{side}_id" for side in SIDES),
        *(
            f"nvl(max(n_ratings) FILTER (WHERE side = '{side}'), 0) AS max_{side}_degree"
            for side in SIDES
        ),
    )


def compute_degree_distribution(ratings: DataFrame) -> DataFrame:
    """Count ids and ratings per side and degree band. Each band spans one power of two to the next."""
    band = F.expr("shiftleft(1L, length(bin(n_ratings)) - 1) AS band")
    return (
        degrees(ratings)
        .groupBy("side", band)
        .agg(
            F.count("*").alias("n_ids"),
            F.sum("n_ratings").alias("n_ratings"),
            F.max("n_ratings").alias("max_degree"),
        )
    )


def build_dense_id_mapping(ratings: DataFrame) -> DataFrame:
    """Map each side's ids to contiguous 0-based ids in sorted order, as ``(side, id, dense_id, n_ratings)``."""
    numbered = number_rows(freeze(degrees(ratings)), ["side"], ["id"])
    return numbered.selectExpr("side", "id", "place - 1 AS dense_id", "n_ratings")


def remap_ids(ratings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace user and item ids with the dense ids from ``build_dense_id_mapping``."""
    with_dense_ids = join_lookups(ratings, *build_side_lookups(mapping, "dense_id"))
    return with_dense_ids.withColumns(
        {f"{side}_id": F.col(f"{side}_dense_id") for side in SIDES}
    ).select(ratings.columns)


def build_side_lookups(table: DataFrame, column: str) -> list[LookupTable]:
    """Split a numeric column keyed by ``(side, id)`` into lookups that add ``user_<column>`` and ``item_<column>``."""
    lookups = {
        side: LookupTable(table.filter(f"side = '{side}'").select("id", column), "id")
        for side in SIDES
    }
    return [
        lookup.renamed(f"{side}_id", f"{side}_{column}")
        for side, lookup in lookups.items()
    ]


def count_rows_by_side(table: DataFrame) -> dict[str, int]:
    """Return the row count for each side."""
    return (
        table.selectExpr(*(f"count_if(side = '{side}') AS {side}" for side in SIDES))
        .first()
        .asDict()
    )
