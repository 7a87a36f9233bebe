"""Bounded-memory approximations of statistics that would need a full shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.grid import stratum_index
from rankloom.functions.literals import is_in_sql
from rankloom.model import FactorModel
from rankloom.operators.blocks import CELL_COLUMNS, assign_blocks
from rankloom.operators.ratings import SIDES, explode_sides
from rankloom.operators.scoring import score

# Sentinel block or stratum id for aggregates over the whole matrix.
OVERALL_GROUP_ID = -1

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_REGISTER_BITS = 14


def hash_sample_predicate(key: str, share: float, seed: int = 0) -> Column:
    """Return a predicate that samples a fraction ``share`` of the keys, deterministically across runs and clusters."""
    return F.expr(
        f"shiftrightunsigned(xxhash64('sample', {int(seed)}L, {key}), 11) < {int(share * 2**53)}L"
    )


def sample_by_lowest_hash(
    df: DataFrame, hash_col: Column, sample_size: int, n_rows: int
) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows, out of ``n_rows``, with the lowest 64-bit hash.

    Rows are prefiltered because a plain top-k would send ``sample_size`` rows from every partition to one task.
    """
    share = min((2 * sample_size + 100) / max(n_rows, 1), 1)
    return (
        df.filter(hash_col <= int(share * 2**64) - 2**63 - 1)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def estimate_block_profile(ratings: DataFrame, n_blocks: int) -> DataFrame:
    """Return rating counts and approximate distinct counts of users, items and pairs, per cell and overall."""
    sketch_inputs = {
        "users": "user_id",
        "items": "item_id",
        "pairs": F.xxhash64("user_id", "item_id"),
    }
    sketches = (
        F.hll_sketch_agg(value, _REGISTER_BITS).alias(name)
        for name, value in sketch_inputs.items()
    )
    cells = (
        assign_blocks(ratings, n_blocks)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("n_ratings"), *sketches)
    )
    rollup_keys = f"stack(2, user_block, item_block, {OVERALL_GROUP_ID}, {OVERALL_GROUP_ID}) AS (user_block, item_block)"
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in sketch_inputs
    )
    return (
        cells.selectExpr(rollup_keys, "n_ratings", *sketch_inputs)
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("n_ratings").alias("n_ratings"), *estimates)
    )


def find_hot_keys(ratings: DataFrame, share: float = 0.005) -> DataFrame:
    """Return ``(side, id, approx_ratings, n_total)`` for ids with at least a fraction ``share`` of the ratings.

    A frequent-items sketch yields a few hundred candidates with no false negatives, and only those are counted.
    """
    users, items = ratings.freqItems(
        [f"{side}_id" for side in SIDES], share * 0.8
    ).collect()[0]
    is_candidate = F.expr(
        f"if(side = 'user', {is_in_sql('id', users)}, {is_in_sql('id', items)})"
    )
    # Group all other ids under a null key so that the total can be computed in the same pass.
    counts = (
        explode_sides(ratings)
        .groupBy("side", F.when(is_candidate, F.col("id")).alias("id"))
        .count()
    )
    total = "sum(count) OVER (PARTITION BY side) AS n_total"
    with_totals = counts.selectExpr("side", "id", "count AS approx_ratings", total)
    return with_totals.filter(f"id IS NOT NULL AND approx_ratings >= {share} * n_total")


def estimate_residual_quantiles(
    ratings: DataFrame,
    model: FactorModel,
    n_blocks: int,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the absolute error per stratum and overall, with a rank error of at most 0.01%."""
    strata = F.explode(F.array(stratum_index(n_blocks), F.lit(OVERALL_GROUP_ID))).alias(
        "stratum"
    )
    errors = score(ratings, model, on_missing="drop").select(
        strata, F.abs("residual").alias("error")
    )
    quantiles = F.percentile_approx(
        "error", [pct / 100 for pct in percentiles], accuracy=10_000
    )
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias(
        "quantiles"
    )
    return (
        errors.groupBy("stratum")
        .agg(F.count("*").alias("n_ratings"), quantile_map)
        .selectExpr("stratum", "n_ratings", "explode(quantiles) AS (pct, abs_error)")
        .select("stratum", "pct", "n_ratings", "abs_error")
    )


def estimate_mse(
    ratings: DataFrame, model: FactorModel, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the mean squared error and its standard error from a sample drawn before the joins."""
    return score(
        ratings.filter(hash_sample_predicate("rating_id", share, seed)),
        model,
        on_missing="drop",
    ).selectExpr(
        "count(*) AS n_sampled",
        "if(count(*) > 1, avg(residual * residual), NULL) AS mse",
        "try_divide(stddev_samp(residual * residual), sqrt(count(*))) AS std_error",
    )
