"""SimHash fingerprints of lines, computed over character shingles.

If every shingle voted on every bit, changing one word would flip bits throughout the fingerprint and leave no block
intact. The projection is therefore sparse: a hash assigns each shingle to a block, or to none, so that each block gets
a few votes regardless of line length. An edit then changes some blocks and leaves the rest unchanged.
Repeated shingles vote only once; otherwise a frequent shingle would give many unrelated lines the same block value.

Near the similarity threshold, edits can still change every block. Each block therefore also has an *anchor*: the hash
of a longer substring starting at one of its shingles. A match is still found if just one such substring is unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS, BLOCK_BITS = 16, 60

# (Maximum line length, shingle size in bytes). Long lines share most short shingles by chance.
_SHINGLE_SIZES_BY_LENGTH = ((32, 3), (120, 4), (1000, 6), (math.inf, 12))
_VOTES_PER_BLOCK = 4
# The number of bytes an anchor extends past its shingle, and the number of hash bits it keeps.
_ANCHOR_BYTES, _ANCHOR_BITS = 12, 56
# Below the minimum vote count, unrelated lines often collide in a block. Above the maximum, the counters overflow.
_FEWEST_VOTES, _MOST_VOTES = 3, 15
# Lane masks: a single addition counts a quarter of a block's bits, each in its own 4-bit lane.
_EACH_NIBBLE = 0x0111111111111111
_EACH_BYTE = 0x0101010101010101
_SIGN_BIT_SQL = f"{-(2**63)}L"


def fingerprint_lines(
    lines_df: DataFrame, length_threshold: int, min_similarity: float
) -> DataFrame:
    """Compute ``(form, size, length, blocks)`` from distinct ``(form, spelling)`` rows.

    ``blocks`` holds the fingerprint blocks followed by their anchors; uninformative entries are negative.
    Fingerprints are only needed for pairs with a line longer than ``length_threshold`` characters. That line determines
    the shingle ``size``, so a line that could match across the boundary between two sizes gets a fingerprint for each.
    """
    length = F.col("length")
    lower_bounds = (length_threshold, *(upper for upper, _ in _SHINGLE_SIZES_BY_LENGTH))
    shingle_sizes = (
        F.when((length > lower * min_similarity) & (length <= upper), size)
        for lower, (upper, size) in zip(
            lower_bounds, _SHINGLE_SIZES_BY_LENGTH, strict=False
        )
    )
    # Repartition by form so that aggregating the votes needs no additional shuffle.
    sized_lines = lines_df.repartition("form").withColumn(
        "length", F.length("spelling")
    )
    sized_lines = sized_lines.withColumn(
        "size", F.explode(F.array(*shingle_sizes))
    ).filter("size IS NOT NULL")

    group_keys = ("form", "size", "length")
    bit_counts = (
        F.expr(f"try_sum(shiftright(vote, {bit}) & {_EACH_NIBBLE}L) AS ones_{bit}")
        for bit in range(4)
    )
    anchor_length = f"size + {_ANCHOR_BYTES}"
    is_anchor_candidate = f"drawn AND at + {anchor_length} <= length(padded)"
    anchor_expr = f"min(if({is_anchor_candidate}, xxhash64(no, substring(padded, at, {anchor_length})), NULL)) AS lowest"
    vote_counts = (
        _explode_shingle_votes(sized_lines)
        .groupBy(*group_keys, "no")
        .agg(F.count("vote").alias("n_votes"), *bit_counts, F.expr(anchor_expr))
    )
    anchor_expr = (
        f"nvl(lowest & {2**_ANCHOR_BITS - 1}L | {_SIGN_BIT_SQL}, 0L) AS anchor"
    )
    blocks_df = vote_counts.selectExpr(
        *group_keys, "no", f"nvl({_majority_bits_sql()}, 0L) AS block", anchor_expr
    )
    block_exprs = (
        f"bit_or(if(no = {i}, {column}, 0L)) ^ {_SIGN_BIT_SQL}"
        for column in ("block", "anchor")
        for i in range(BLOCKS)
    )
    return blocks_df.groupBy(*group_keys).agg(
        F.expr(f"array({', '.join(block_exprs)}) AS blocks")
    )


def hamming_distance_sql(left: str, right: str) -> str:
    """Return SQL for the Hamming distance between two fingerprints."""
    return " + ".join(
        f"bit_count(({left}[{i}] ^ {right}[{i}]) & {2**BLOCK_BITS - 1}L)"
        for i in range(BLOCKS)
    )


def _explode_shingle_votes(sized_lines: DataFrame) -> DataFrame:
    """Return one row per sampled shingle, with its hash (``vote``) and block index (``no``).

    Short lines are sampled in multiple rounds. The vote is null if the shingle occurred earlier in the line. The first
    shingle always gets a row, even if it isn't sampled (``drawn``), so that no line is dropped.
    """
    sample_rate = f"{BLOCKS * _VOTES_PER_BLOCK}D / (length + size - 1)"
    padded_expr = "binary(concat(space(size - 1), spelling, space(size - 1))) AS padded"
    is_duplicate = "contains(string(substring(padded, 1, at + size - 2)), string(substring(padded, at, size)))"
    return (
        sized_lines.selectExpr(
            "*",
            padded_expr,
            f"explode(sequence(0, int(ceil({sample_rate})) - 1)) AS turn",
        )
        .selectExpr("*", f"bigint(({sample_rate} - turn) * {2**32}L) AS odds")
        .selectExpr("*", "explode_outer(sequence(1, length(padded) - size + 1)) AS at")
        .selectExpr("*", "xxhash64(turn, substring(padded, at, size)) AS lot")
        .selectExpr("*", "shiftrightunsigned(lot, 32) < odds AS drawn")
        .filter("drawn OR at = 1")
        .selectExpr(
            "*",
            f"int(lot & {BLOCKS - 1}) AS no",
            f"if(NOT drawn OR {is_duplicate}, NULL, xxhash64(lot)) AS vote",
        )
    )


def _majority_bits_sql() -> str:
    """Return SQL for the bitwise majority of a block's votes, with the sign bit set if the block is informative."""
    # Adding this bias makes a count carry into the fifth bit of its byte if and only if it is a majority.
    bias = f"(15 - n_votes div 2) * {_EACH_BYTE}L"
    lanes = (
        f"(shiftright(ones_{bit % 4}, {bit - bit % 4}) & {15 * _EACH_BYTE}L)"
        for bit in range(8)
    )
    majority_bits = (
        f"shiftleft(shiftright({lane} + {bias}, 4) & {_EACH_BYTE}L, {bit})"
        for bit, lane in enumerate(lanes)
    )
    informative_flag = f"if(n_votes < {_FEWEST_VOTES}, 0L, {_SIGN_BIT_SQL})"
    return f"if(n_votes > {_MOST_VOTES}, 0L, {informative_flag} | {' | '.join(majority_bits)})"
