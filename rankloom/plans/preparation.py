"""Jobs that validate, build, merge, profile and partition the rating matrix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators import blocks, components, cores, ratings, sketches
from rankloom.operators.ratings import RATING_COLUMNS
from rankloom.plans.inputs import BLOCKS, Inputs
from rankloom.sources import text
from rankloom.sources.folders import resolve_output_folder
from rankloom.sources.quarantine import write_accepted
from rankloom.sources.versions import VersionStore
from rankloom.stores import RatingStore
from rankloom.training.layout import RatingLayout


def rating_files_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the errors in each rating file before a long run, and load only the error-free files."""
    data = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, out_dir, "validated")
    parsed_dfs = (
        text.parse_lines(data.table(f"rating_{name}_lines"), name).withColumn(
            "file_format", F.lit(name)
        )
        for name in text.SEPARATORS
    )
    lines = reduce(DataFrame.unionByName, parsed_dfs)
    file_keys = ["file_format", "file_name"]
    report = (output / "report").write(text.build_file_report(lines, file_keys))
    (output / "ratings").write(
        lines.join(report.filter("accepted"), file_keys, "semi").select(
            *file_keys, *RATING_COLUMNS
        )
    )
    return report


def ratings_normalize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ratings that are valid for training, quarantine the rest, and return each row's validation result."""
    output = resolve_output_folder(spark, out_dir, "normalized")
    validated = ratings.normalize_ratings(
        Inputs(spark, data_dir).table("ratings")
    ).drop("rated_at")
    write_accepted(
        validated,
        RATING_COLUMNS,
        ("rating_id", *RATING_COLUMNS),
        output / "ratings",
        output / "quarantine",
    )
    return validated


def ratings_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratings from order lines at one star per ten units, rounded up."""
    data = Inputs(spark, data_dir)
    return ratings.derive_purchase_ratings(data.table("lineitem"), data.table("orders"))


def ratings_export_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratings as CSV with 1-based ids for the main job, overwriting any prior export, and read them back."""
    path = resolve_output_folder(spark, out_dir, "export").path
    text.export_ratings(Inputs(spark, data_dir).ratings, path)
    return text.read_ratings(spark, path, id_base=0).toDF(
        "file_user_id", "file_item_id", "rating"
    )


def ids_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign contiguous ids to users and items, and write the mappings and the remapped ratings."""
    data = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, out_dir, "compact")
    mapping = (output / "ids").write(
        ratings.build_dense_id_mapping(data.ratings), partition_by=["side"]
    )
    (output / "ratings").write(ratings.remap_ids(data.ratings, mapping))
    return mapping


def ratings_merge_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the historical ratings deduplicated by user-item pair, then merge in inserts, updates and deletes."""
    data = Inputs(spark, data_dir)
    store = RatingStore(VersionStore(resolve_output_folder(spark, out_dir, "matrix")))
    if store.versions.latest() is None:
        store.versions.publish(store.replaced_by(data.table("ratings")))
    store.versions.publish(store.changed_by(data.table("rating_events")))
    return store.read().selectExpr(
        *RATING_COLUMNS, "rated_at", "if(is_event, 'event', 'log') AS origin"
    )


def ratings_dense_core(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_items: int = 5,
    min_users: int = 5,
) -> DataFrame:
    """Write the k-core: the largest submatrix in which every user and item has enough ratings to fit a vector."""
    core = cores.extract_k_core(Inputs(spark, data_dir).ratings, min_items, min_users)
    return (resolve_output_folder(spark, out_dir, "core") / "ratings").write(core)


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and items, and find the largest ids."""
    return ratings.profile(Inputs(spark, data_dir).ratings)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ratings per user and item, which limits the learning rate and the useful rank."""
    return ratings.compute_degree_distribution(Inputs(spark, data_dir).ratings)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Predictions across components have no supporting data."""
    return components.find_connected_components(Inputs(spark, data_dir).ratings)


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that account for at least 0.5% of the ratings, without counting every id."""
    return sketches.find_hot_keys(Inputs(spark, data_dir).ratings, share=0.005)


def block_assign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ratings with their block assignments, in a layout that supports training and single-stratum reads."""
    path = resolve_output_folder(spark, out_dir, "layout").path
    return RatingLayout.write(Inputs(spark, data_dir).ratings, path, BLOCKS).ratings


def blocks_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_blocks: int = 100
) -> DataFrame:
    """Assign users and items to load-balanced blocks, and write the mapping and the ratings with their blocks."""
    ratings_df = Inputs(spark, data_dir).ratings
    output = resolve_output_folder(spark, out_dir, "balanced")
    mapping = (output / "blocks").write(
        blocks.compute_balanced_blocks(ratings_df, n_blocks), partition_by=["side"]
    )
    assigned = blocks.assign_mapped_blocks(ratings_df, mapping, n_blocks)
    (output / "ratings").write(assigned.sortWithinPartitions("stratum"))
    return mapping


def stratum_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ratings in stratum 1, which the second sub-step of an epoch trains on."""
    return blocks.select_stratum(Inputs(spark, data_dir).ratings, BLOCKS, stratum=1)


def user_shard_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ratings in the last of three user shards."""
    return blocks.select_user_shard(Inputs(spark, data_dir).ratings, shards=3, shard=2)


def block_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users and items of each block."""
    return blocks.members(Inputs(spark, data_dir).ratings, BLOCKS)


def block_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, items and pairs per grid cell in a single pass."""
    return sketches.estimate_block_profile(Inputs(spark, data_dir).ratings, BLOCKS)


def stratum_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the load balance within each stratum for grids of 3, 10 and 100 blocks."""
    return blocks.compute_stratum_loads(
        Inputs(spark, data_dir).ratings, grids=(3, 10, 100)
    )


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into one sorted list."""
    return blocks.collect_rating_lists(Inputs(spark, data_dir).ratings, "user")


def ratings_by_user_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into sorted chunks to bound row size for hot keys such as shared guest accounts."""
    return blocks.collect_rating_list_chunks(
        Inputs(spark, data_dir).ratings, "user", piece_size=1000
    )


def ratings_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's ratings into sorted chunks to bound row size for popular items."""
    return blocks.collect_rating_list_chunks(
        Inputs(spark, data_dir).ratings, "item", piece_size=1000
    )


def block_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the ratings both by user and by item for a grid of 100 blocks."""
    return blocks.collect_block_rating_lists(
        Inputs(spark, data_dir).ratings, blocks=100
    )
