"""Hilbert curve indexing, using the algorithm of Skilling (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell; consecutive indices are adjacent cells.

    `cells` has one row per point and one column per axis, with values below `2 ** n_bits`.
    """
    axes = cells.T.astype(np.int64)
    if len(axes) * n_bits > 63:
        raise ValueError("A key has at most 63 bits")
    bit_masks = [1 << bit for bit in reversed(range(n_bits))]

    # Rotate and reflect each sub-cube into the standard orientation, coarsest level first.
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_set = axis & mask != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits

    # The interleaved bits are now the Gray code of the index.
    keys = np.zeros(len(cells), np.int64)
    for mask in bit_masks:
        for axis in axes:
            keys = keys << 1 | (keys & 1) ^ (axis & mask != 0)
    return keys
