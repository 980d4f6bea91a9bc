"""Sets of 64-bit hashes of one fixed size, small enough for every task.

Hashes that share a bit are taken for each other, so a set may only leave out work
that need not be done; it never decides a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a set are held in so many 64-bit numbers: 8 MB in all.
SLOTS = 1 << 20


def bit_set(hashes: DataFrame) -> np.ndarray:
    """The set of a column of hashes: one bit for each, in an array of fixed size."""
    value = F.col(hashes.columns[0])
    slot = F.shiftright(value, 6).bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))
    rows = hashes.groupBy(slot).agg(F.bit_or(bit).alias("bits")).toArrow()
    result = np.zeros(SLOTS, np.uint64)
    if len(rows):
        result[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return result


def in_set(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes may be in a set; 0 never is."""
    slots = ((hashes >> np.uint64(6)) & np.uint64(SLOTS - 1)).astype(np.int64)
    return ((bits[slots] >> (hashes & np.uint64(63))) & np.uint64(1)).astype(bool) & (hashes != 0)
