"""Hilbert curve indexing, using the algorithm from Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``. Each coordinate has ``bits`` bits, at most 63 per row."""
    axes = np.array(cells.T, np.int64, order="C")
    # From the most significant bit down, undo the reflections and axis swaps that orient the curve in each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the index; decode it.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
