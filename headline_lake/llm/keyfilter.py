"""A filter that tells tasks which keys of a large table matter.

Its bits grow with the number of keys up to 128 MB, whatever the size of the table.
Beyond that, more keys pass that are not in the table. Users of the filter check what
passes, so a full filter costs them work and never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 30
BITMAP = 1 << 15
BITS_A_KEY = 12


class KeyFilter:
    """Which numbers may be in a table, by one bit for all with the same remainder."""

    def __init__(self, keys: DataFrame) -> None:
        """Take in the column ``key`` (long, not negative)."""
        self.size = BITMAP
        wanted = min(BITS_A_KEY * keys.count(), MOST_BITS)
        while self.size < wanted:
            self.size *= 2
        slot = F.col("key") % self.size
        maps = keys.groupBy(F.floor(slot / BITMAP).alias("part")).agg(
            F.bitmap_construct_agg(slot % BITMAP).alias("bits")
        )
        self.bits = np.zeros(self.size // 8, dtype=np.uint8)
        for row in maps.collect():
            at = row.part * BITMAP // 8
            self.bits[at : at + BITMAP // 8] = np.frombuffer(row.bits, np.uint8)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` may be in the table; negative ones never are."""
        slots = keys % self.size
        return (keys >= 0) & (self.bits[slots >> 3] >> (slots & 7) & 1).astype(bool)
