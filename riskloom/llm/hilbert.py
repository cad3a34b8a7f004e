"""Hilbert curve indexing using Skilling's transform (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell, given as a row of coordinates of ``n_bits`` bits each.

    Consecutive indices map to neighbouring cells. A cell's coordinates may total at most 63 bits.
    """
    axes = cells.T.astype(np.int64)
    levels = range(n_bits - 1, 0, -1)
    for level in levels:
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits form the key's Gray code, so decode them while interleaving.
    keys = np.zeros(len(cells), np.int64)
    for level in (*levels, 0):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
