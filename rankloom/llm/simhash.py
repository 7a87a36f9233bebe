"""SimHash fingerprints (Charikar, 2002) and Hamming distance search over them (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import MaterializedTable, join_table, discard, store

MAX_BUCKET_ROWS = 1024

# Packed counters (SWAR) let one addition count many bit positions. Groups of seven features are summed in 4-bit lanes,
# then all groups are summed in 16-bit lanes, where the counts must stay below the guard bit.
_GROUP_FEATURES = 7
_NIBBLE_BITS = 4
_LANE_BITS = 16
_GUARD_BIT = 14
_EACH_NIBBLE = 0x1111111111111111
_EACH_LANE = 0x0001000100010001
_BITWISE_SIMHASH_SQL = """transform(array(transform(features, feature -> xxhash64(feature))), hashes -> aggregate(
    sequence(0, 63),
    0L,
    (bits, bit) -> bits | shiftleft(bigint(size(filter(hashes, h -> getbit(h, bit) = 1)) > size(hashes) div 2), bit)
))[0]"""


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], features: Column
) -> DataFrame:
    """Return ``(*keys, fingerprint)``, where a bit is 1 if it is set in the XXH64 of more than half the features.

    ``features`` is an array of strings; an empty array gives a zero fingerprint. The keys must be unique. Bits are
    counted in generated code before the shuffle, with a bit-by-bit fallback for the rare rows that would overflow
    the packed counters.
    """
    with_features = df.select(*keys, features.alias("features"))
    needs_fallback = f"size(features) >= {1 << _GUARD_BIT}"
    group_offsets = (
        f"if({needs_fallback}, NULL, sequence(0, size(features), {_GROUP_FEATURES}))"
    )
    groups = with_features.selectExpr(
        "*", f"if({needs_fallback}, {_BITWISE_SIMHASH_SQL}, 0L) AS known"
    )
    groups, lane_sums = _bit_counts(
        groups.selectExpr("*", f"explode_outer({group_offsets}) AS first")
    )
    thresholds = F.expr(
        f"(max(nvl2(first, size(features), 0)) div 2 + {1 << _GUARD_BIT}) * {_EACH_LANE}L AS halves"
    )
    # Subtracting a count from half the feature count borrows the lane's guard bit if and only if it is a majority.
    majority_bits = (
        f"shiftleft(shiftright(~(halves - ones_{bit}), {_GUARD_BIT}) & {_EACH_LANE}L, {bit})"
        for bit in range(_LANE_BITS)
    )
    counts = groups.groupBy(*keys, "known").agg(thresholds, *lane_sums)
    return counts.selectExpr(
        *keys, f"known | {' | '.join(majority_bits)} AS fingerprint"
    )


def find_close_pairs(
    fingerprints: MaterializedTable,
    max_distance: int,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> MaterializedTable:
    """Return all pairs ``(a, b)``, ``a < b``, within Hamming distance ``max_distance`` among distinct fingerprints.

    The bits are split into ``max_distance + 1`` blocks, so a close pair matches on at least one block and shares that
    block's bucket. Buckets with more than ``bucket_rows`` rows are split recursively on their remaining bits.
    This bounds the comparisons per row for any corpus and any cluster of near duplicates, without missing a pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    n_blocks, n_bits = max_distance + 1, 64
    rows = fingerprints.rows.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    pair_dfs, temp_tables = [], []
    while width := n_bits // n_blocks:
        rows = rows.select(
            "fingerprint",
            F.inline(F.array(*(_block(i, width) for i in range(n_blocks)))),
        )
        n_bits -= width
        oversized_buckets = store(
            rows.groupBy("bucket").count().filter(F.col("count") > bucket_rows),
            "crowded",
            fingerprints,
        )
        temp_tables.append(oversized_buckets)
        if not oversized_buckets.n_rows:
            break
        pair_dfs.append(
            _verify_bucket_pairs(
                join_table(rows, oversized_buckets, "bucket", "anti"), max_distance
            )
        )
        temp_tables.append(
            store(join_table(rows, oversized_buckets, "bucket", "semi"), "crowds")
        )
        rows = temp_tables[-1].rows
    pairs = store(
        reduce(
            DataFrame.union, pair_dfs, _verify_bucket_pairs(rows, max_distance)
        ).distinct(),
        "close",
        fingerprints,
    )
    discard(*temp_tables)
    return pairs


def _bit_counts(groups: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Hash the group of ``features`` at offset ``first``. Lane ``j`` of aggregate ``ones_i`` counts bit ``16j + i``."""
    indices = range(_GROUP_FEATURES)
    hashes = (
        f"if(first + {i} < size(features), xxhash64(features[first + {i}]), 0L) AS h{i}"
        for i in indices
    )
    nibbles = (
        " + ".join(f"(shiftright(h{i}, {bit}) & {_EACH_NIBBLE}L)" for i in indices)
        + f" AS nibbles_{bit}"
        for bit in range(_NIBBLE_BITS)
    )
    lanes = (
        f"shiftright(nibbles_{bit % _NIBBLE_BITS}, {bit - bit % _NIBBLE_BITS})"
        for bit in range(_LANE_BITS)
    )
    lane_sums = [
        F.expr(f"sum({lane} & {15 * _EACH_LANE}L) AS ones_{bit}")
        for bit, lane in enumerate(lanes)
    ]
    return groups.selectExpr("*", *hashes).selectExpr("*", *nibbles), lane_sums


def _block(block_idx: int, width: int) -> Column:
    """Return a struct of the bucket key for one block of the bits in ``rest``, and ``rest`` with that block removed."""
    start_bit = block_idx * width
    end_bit = (block_idx + 1) * width
    block_bits = f"shiftleft(shiftrightunsigned(rest, {start_bit}), {64 - width})"
    upper_bits = (
        f"shiftleft(shiftrightunsigned(rest, {end_bit}), {start_bit})"
        if end_bit < 64
        else "0L"
    )
    return F.expr(
        f"struct(xxhash64(bucket, {block_idx}, {block_bits}) AS bucket, {upper_bits} | (rest & {2**start_bit - 1}L) AS rest)"
    )


def _verify_bucket_pairs(rows: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        rows.selectExpr("bucket", f"fingerprint AS {name}").hint("merge")
        for name in "ab"
    )
    return (
        left.join(right, "bucket")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .drop("bucket")
    )
