"""A fixed-size filter for hashes, to drop most rows of a large table before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# By default two million slots: 256 kB as bits, however many hashes there are. A power of two.
SLOTS = 1 << 21


def slot_filter(hashes: DataFrame, column: str, slots: int = SLOTS) -> np.ndarray:
    """Which slots hold at least one hash, packed to bits.

    Every hash of the table passes; others pass by chance, the more the fuller
    the filter is. The join that follows decides.
    """
    taken = hashes.select(F.pmod(F.col(column), F.lit(slots)).cast("int").alias("slot")).distinct()
    used = np.zeros(slots, dtype=bool)
    used[taken.toArrow()["slot"].to_numpy()] = True
    return np.packbits(used)


def passes(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mask of the hashes whose slot is taken."""
    slot = (hashes & np.uint64(8 * len(filled) - 1)).astype(np.int64)
    return (filled[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
