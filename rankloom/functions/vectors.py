"""Expressions over ``array<double>`` vectors.

Arguments are column names or SQL snippets. Each result is parsed from one string, which is far cheaper
than building a tree of ``rank`` terms through the JVM gateway.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankloom.functions.literals import scalar

# Up to this rank an unrolled sum stays inside whole-stage code generation. Well beyond it the generated
# method grows too large for the JIT compiler, and a higher-order function is faster.
_MAX_UNROLLED_RANK = 12


def is_finite(value: str) -> Column:
    """Check that a number is finite; null stays null. Spark orders NaN above infinity, so NaN gives false."""
    return F.expr(f"{value} > double('-inf') AND {value} < double('inf')")


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that the vector holds exactly ``rank`` finite numbers. The result is never null."""
    # array_contains returns null if there is no match and the array has a null element.
    return F.expr(f"""coalesce(size({vector}) = {rank}
            AND NOT array_contains({vector}, double('-inf'))
            AND array_max({vector}) < double('inf'), false)""")


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vectors of length ``rank``, or null if either is null."""
    return F.expr(dot_sql(left, right, rank))


def dot_sql(left: str, right: str, rank: int) -> str:
    """Return ``dot`` as a SQL string, for use inside a larger expression."""
    if rank <= _MAX_UNROLLED_RANK:
        return (
            "("
            + " + ".join(f"{left}[{dim}] * {right}[{dim}]" for dim in range(rank))
            + ")"
        )
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"


def norm(vector: str, rank: int) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector, rank))


def linear_combination(a: float | str, left: str, b: float | str, right: str) -> Column:
    """Compute ``a * left + b * right`` element-wise."""
    return F.expr(
        f"zip_with({left}, {right}, (x, y) -> {scalar(a)} * x + {scalar(b)} * y)"
    )


def l2_normalize(vector: str) -> Column:
    """Scale a nonzero vector to unit length, using ``hypot`` to avoid overflow and underflow."""
    norm_sql = f"aggregate({vector}, 0D, (length, x) -> hypot(length, x))"
    return F.expr(
        f"zip_with({vector}, array_repeat({norm_sql}, size({vector})), (x, length) -> x / length)"
    )


def vector_sum(vector: str, rank: int, weight: str = "1D") -> Column:
    """Aggregate a group's vectors into a weighted sum. Per-element sums allow partial aggregation before the shuffle."""
    return _array_expr(f"sum({weight} * {vector}[{dim}])" for dim in range(rank))


def vector_mean(vector: str, rank: int) -> Column:
    """Aggregate a group's vectors into their mean, or the zero vector if there are none."""
    return _array_expr(f"coalesce(avg({vector}[{dim}]), 0D)" for dim in range(rank))


def gaussian_vector(
    side: str, key: str, rank: int, seed: int = 0, std: float = 1.0
) -> Column:
    """Generate ``rank`` independent normal samples that depend only on ``seed``, ``side`` and ``key``.

    Unlike ``randn``, this is deterministic under repartitioning and task retries. Each element applies the
    Box-Muller transform to the two 32-bit halves of one hash.
    """
    if rank < 1:
        raise ValueError(f"rank must be at least 1, got {rank}")
    hashes = f"transform(sequence(0, {rank - 1}), dim -> xxhash64({int(seed)}L, {side}, bigint({key}), dim))"
    radius = "sqrt(-2D * ln((shiftrightunsigned(bits, 32) + 0.5D) / 4294967296D))"
    angle = "2D * pi() * ((bits & 4294967295L) + 0.5D) / 4294967296D"
    return F.expr(
        f"transform({hashes}, bits -> {scalar(std)} * {radius} * cos({angle}))"
    )


def _array_expr(elements: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")
