"""Helpers for integer vectors, whose sums and products are exact and independent of partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaves headroom to shift and subtract elements without overflowing 64 bits.
_MAX_ENTRY_MAGNITUDE = 2.0**61


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each element to a bigint as floor(scale * x).

    Return null if the vector is null, or if any element is null, non-finite, or has a scaled
    magnitude of at least 2 ** 61.
    """

    def apply_scale(element: Column) -> Column:
        return element.cast("double") * scale

    # Spark orders NaN above all other numbers, so this also rejects NaN.
    is_valid = F.forall(
        embedding, lambda x: F.abs(apply_scale(x)) < _MAX_ENTRY_MAGNITUDE
    )
    return F.when(is_valid, F.transform(embedding, lambda x: F.floor(apply_scale(x))))


def is_complete_vector(vector: Column | str) -> Column:
    """Check that a vector and all its elements are non-null."""
    return F.coalesce(F.forall(vector, F.isnotnull), F.lit(False))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to `width`. No vector may exceed that width."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
