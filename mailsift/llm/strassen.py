"""Strassen matrix multiplication (1969), using seven half-size products instead of eight.

The extra additions lose precision on floats. On int64 they wrap around on overflow, and because
the algorithm is valid in any ring, every result entry that fits in 64 bits is exact.
"""

from __future__ import annotations

import numpy as np

LEAF_SIZE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Multiply two int64 matrices, recursing until the smallest dimension is at most `leaf_size`.

    Inputs are zero-padded so that every dimension splits evenly at each recursion level.
    """
    min_dim = max(min(*left.shape, *right.shape), 1)
    levels = ((min_dim - 1) // leaf_size).bit_length()
    padded = (
        np.pad(m, [(0, -dim % 2**levels) for dim in m.shape]) for m in (left, right)
    )
    return _product(*padded, levels)[: left.shape[0], : right.shape[1]]


def _product(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return left @ right
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    m1 = _product(a11 + a22, b11 + b22, levels - 1)
    m2 = _product(a21 + a22, b11, levels - 1)
    m3 = _product(a11, b12 - b22, levels - 1)
    m4 = _product(a22, b21 - b11, levels - 1)
    m5 = _product(a11 + a12, b22, levels - 1)
    m6 = _product(a21 - a11, b11 + b12, levels - 1)
    m7 = _product(a12 - a22, b21 + b22, levels - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    top, bottom = matrix[:mid_row], matrix[mid_row:]
    return top[:, :mid_col], top[:, mid_col:], bottom[:, :mid_col], bottom[:, mid_col:]
