"""Exact cross-products of integer columns by bit slicing (O'Neil and Quass, 1997)."""

from __future__ import annotations

import numpy as np

# Machine words per bitwise AND, sized so that the result is still in the CPU cache for the popcount.
_WORDS_PER_CHUNK = 1 << 16


def scatter_matrix(values: np.ndarray) -> np.ndarray:
    """Compute ``z.T @ z`` in Python integers, where ``z`` is the int64 matrix ``values`` with a leading column of ones.

    The first row of the result is the row count followed by the column sums. Each column is shifted to start at zero,
    so the cost depends on the range of its values rather than their magnitude. That range must be below ``2**63``.
    """
    column_mins = values.min(axis=0)
    planes = _to_bit_planes(
        np.column_stack([np.ones(len(values), np.int64), values - column_mins])
    )
    products = np.zeros((values.shape[1] + 1,) * 2, object)
    for exponent in range(2 * len(planes) - 1):
        counts = np.zeros(products.shape, np.int64)
        for low_bit in range(max(0, exponent - len(planes) + 1), exponent // 2 + 1):
            popcounts = _pairwise_and_popcount(
                planes[low_bit], planes[exponent - low_bit]
            )
            counts += popcounts if 2 * low_bit == exponent else popcounts + popcounts.T
        products += counts.astype(object) << exponent

    shift = np.array([0, *column_mins.tolist()], object)
    products += np.outer(shift, products[0])
    return products + np.outer(products[:, 0], shift)


def _to_bit_planes(shifted: np.ndarray) -> list[np.ndarray]:
    """Return one plane per bit position, with a row of words per input column. Each word packs that bit of 64 rows."""
    columns = np.ascontiguousarray(np.pad(shifted, [(0, -len(shifted) % 64), (0, 0)]).T)
    bits = range(int(columns.max()).bit_length())
    return [
        np.packbits(columns & (1 << bit) != 0, axis=1).view(np.uint64) for bit in bits
    ]


def _pairwise_and_popcount(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits set in both rows, for every pair of a ``left`` row and a ``right`` row."""
    chunk_size = max(1, _WORDS_PER_CHUNK // right.size)
    chunks = (
        left[start : start + chunk_size, None] & right
        for start in range(0, len(left), chunk_size)
    )
    return np.vstack(
        [np.bitwise_count(chunk).sum(axis=2, dtype=np.int64) for chunk in chunks]
    )
