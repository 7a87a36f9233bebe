"""Block partitioning of the rating matrix: cells, strata, shards, and per-user or per-item rating lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.grid import (
    block_index,
    checked_blocks,
    validate_index,
    stratum_index,
)
from rankloom.functions.literals import int_array_sql
from rankloom.operators.joins import join_lookups
from rankloom.operators.ratings import (
    explode_sides,
    degrees,
    other_side,
    build_side_lookups,
)
from rankloom.operators.windows import number_rows, add_running_sum
from rankloom.sources.folders import freeze

CELL_COLUMNS = ("user_block", "item_block")


def assign_blocks(ratings: DataFrame, blocks: int) -> DataFrame:
    """Add ``user_block``, ``item_block`` and ``stratum`` columns to the ratings."""
    return ratings.withColumns(
        {
            "user_block": block_index("user_id", blocks),
            "item_block": block_index("item_id", blocks),
            "stratum": stratum_index(blocks),
        }
    )


def compute_balanced_blocks(ratings: DataFrame, blocks: int) -> DataFrame:
    """Assign ids to blocks with similar rating counts and return ``(side, id, n_ratings, block, block_ratings)``.

    A hot id, with more ratings than the mean block size, gets a dedicated block. The rest are sorted by descending
    count and range-partitioned on the running total, so no block exceeds the target by more than its smallest count.
    """
    checked_blocks(blocks)
    counts_df = freeze(degrees(ratings))
    sort_cols = [F.desc("n_ratings"), "id"]
    total_ratings = (
        counts_df.filter("side = 'user'").agg(F.sum("n_ratings")).collect()[0][0] or 0
    )
    is_hot = F.col("n_ratings") * blocks > total_ratings
    # Each side has fewer hot ids than blocks.
    row_number = F.row_number().over(Window.partitionBy("side").orderBy(sort_cols))
    hot_df = counts_df.filter(is_hot).withColumn("block", row_number - 1)
    side_stats_df = counts_df.groupBy("side").agg(
        F.count_if(is_hot).alias("first"),
        F.sum(F.when(~is_hot, F.col("n_ratings"))).alias("length"),
    )
    cumulative_df = add_running_sum(
        counts_df.filter(~is_hot), ["side"], sort_cols, F.col("n_ratings"), "reach"
    )
    block_expr = (
        f"int(first + (reach - n_ratings) * ({blocks} - first) div length) AS block"
    )
    assigned_df = freeze(
        cumulative_df.join(F.broadcast(side_stats_df), "side")
        .selectExpr(*counts_df.columns, block_expr)
        .unionByName(hot_df)
    )
    block_sizes_df = assigned_df.groupBy("side", "block").agg(
        F.sum("n_ratings").alias("block_ratings")
    )
    return assigned_df.join(block_sizes_df, ["side", "block"]).select(
        *assigned_df.columns, "block_ratings"
    )


def assign_mapped_blocks(
    ratings: DataFrame, mapping: DataFrame, blocks: int
) -> DataFrame:
    """Like ``assign_blocks``, but look up the blocks in a ``(side, id, block)`` mapping table."""
    assigned_df = join_lookups(ratings, *build_side_lookups(mapping, "block"))
    return assigned_df.withColumn(
        "stratum", F.expr(f"pmod(item_block - user_block, {blocks})")
    )


def select_stratum(ratings: DataFrame, blocks: int, stratum: int) -> DataFrame:
    """Return the ratings for one sub-step of stratified training, with their block columns."""
    return (
        assign_blocks(ratings, blocks)
        .filter(f"stratum = {validate_index(stratum, blocks)}")
        .drop("stratum")
    )


def select_user_shard(ratings: DataFrame, shards: int, shard: int) -> DataFrame:
    """Return the ratings of the users in one shard."""
    return ratings.filter(
        block_index("user_id", shards) == validate_index(shard, shards)
    )


def members(ratings: DataFrame, blocks: int) -> DataFrame:
    """Return ``(side, block, id)`` for each distinct user and item."""
    ids_df = explode_sides(ratings).select("side", "id").distinct()
    return ids_df.select("side", block_index("id", blocks).alias("block"), "id")


def collect_rating_lists(ratings: DataFrame, side: str) -> DataFrame:
    """Collect each id's sorted ``entries``. A list must fit in one row; ``collect_rating_list_chunks`` has no limit."""
    return ratings.groupBy(f"{side}_id").agg(
        F.count("*").alias("n_ratings"),
        _collect_sorted_entries(f"{other_side(side)}_id"),
    )


def collect_rating_list_chunks(
    ratings: DataFrame, side: str, piece_size: int = 1000
) -> DataFrame:
    """Collect each id's sorted ratings in consecutive chunks numbered from 0; ``n_ratings`` is the id's total count."""
    key_col = f"{side}_id"
    other_col = f"{other_side(side)}_id"
    return _collect_chunks(
        ratings.select(key_col, other_col, "rating", "rating_id"),
        [key_col],
        other_col,
        piece_size,
    )


def collect_block_rating_lists(ratings: DataFrame, blocks: int) -> DataFrame:
    """Collect each user's sorted ratings per item block, and each item's per user block. A list must fit in one row."""
    key_cols = ("side", "id", "other_block")
    exploded_df = explode_sides(ratings, "rating").withColumn(
        "other_block", block_index("other_id", blocks)
    )
    # Repartition first: most lists have one entry, so map-side aggregation would only increase the shuffle size.
    return (
        exploded_df.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_ratings"), _collect_sorted_entries("other_id"))
    )


def collect_block_rating_list_chunks(
    ratings: DataFrame, blocks: int, piece_size: int = 1000
) -> DataFrame:
    """Like ``collect_block_rating_lists``, but in numbered chunks so that row size stays bounded for hot ids."""
    exploded_df = explode_sides(ratings, "rating", "rating_id").withColumn(
        "other_block", block_index("other_id", blocks)
    )
    return _collect_chunks(
        exploded_df, ["side", "id", "other_block"], "other_id", piece_size
    )


def compute_stratum_loads(ratings: DataFrame, grids: Sequence[int]) -> DataFrame:
    """Summarize how each stratum's ratings are distributed over its cells, for each block count in ``grids``.

    A sub-step is bottlenecked by its largest cell; ``imbalance`` is that cell's size divided by the mean cell size.
    """
    blocks_expr = (
        f"explode({int_array_sql(map(checked_blocks, sorted(set(grids))))}) AS blocks"
    )
    cell_counts_df = (
        ratings.selectExpr(blocks_expr, "user_id", "item_id")
        .selectExpr(
            "blocks",
            "pmod(user_id, blocks) AS user_block",
            "pmod(item_id, blocks) AS item_block",
        )
        .groupBy("blocks", *CELL_COLUMNS)
        .count()
        .selectExpr(
            "blocks", "int(pmod(item_block - user_block, blocks)) AS stratum", "count"
        )
    )
    all_strata_df = ratings.sparkSession.sql(f"SELECT {blocks_expr}").selectExpr(
        "blocks", "explode(sequence(0, blocks - 1)) AS stratum", "0L AS count"
    )
    return (
        cell_counts_df.unionByName(all_strata_df)
        .groupBy("blocks", "stratum")
        .agg(
            F.expr("sum(count) AS n_ratings"),
            F.expr("count_if(count > 0) AS n_cells"),
            F.expr("max(count) AS max_cell"),
            F.expr("try_divide(max(count) * blocks, sum(count)) AS imbalance"),
        )
    )


def _collect_chunks(
    df: DataFrame, key_cols: list[str], other_col: str, piece_size: int
) -> DataFrame:
    numbered_df = number_rows(df, key_cols, [other_col, "rating", "rating_id"])
    chunk_index = F.expr(f"int((place - 1) div {piece_size}) AS piece")
    return numbered_df.groupBy(
        *key_cols, chunk_index, F.expr("group_size AS n_ratings")
    ).agg(_collect_sorted_entries(other_col))


def _collect_sorted_entries(other_col: str) -> Column:
    return F.expr(f"sort_array(collect_list(struct({other_col}, rating))) AS entries")
