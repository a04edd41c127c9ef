"""A fixed-size prefilter that lets a scan skip rows that a downstream join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


class BitFilter:
    """A single-hash Bloom filter of 2 ** `index_bits` bits, built from a column of 64-bit hashes.

    There are no false negatives. The false positive rate grows with the number of hashes.
    """

    def __init__(self, hashes: DataFrame, index_bits: int = FILTER_BITS):
        slots = hashes.toDF("hash").selectExpr(
            f"hash & {(1 << index_bits) - 1} as slot"
        )
        byte_mask = F.expr("bit_or(shiftleft(1, int(slot & 7)))")
        nonzero_bytes = (
            slots.groupBy(F.shiftright("slot", 3).cast("int")).agg(byte_mask).toArrow()
        )
        bitmap = np.zeros(1 << (index_bits - 3), np.uint8)
        bitmap[nonzero_bytes[0].to_numpy()] = nonzero_bytes[1].to_numpy()
        self._table = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bitmap = self._table.value
        return (
            bitmap[(hashes >> 3) & (len(bitmap) - 1)] >> (hashes & 7).astype(np.uint8)
        ) & 1 == 1
