"""A Bloom filter over 64-bit hashes, built with Spark and queried with NumPy.

The filter has no false negatives. Its size is fixed, so the false positive rate grows with the
number of keys. It can prefilter rows for an exact count or join, but cannot replace one.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key's high bits select a 64-bit slot; three groups of its low bits each select a bit in it.
_SLOT_BITS = 20
_BIT_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    slots: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = self.slots[(keys >> (64 - _SLOT_BITS)) & (len(self.slots) - 1)]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= slots >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)


def build_bloom_filter(df: DataFrame) -> BloomFilter:
    """Build a Bloom filter from the ``key`` column of ``df``."""
    slot = F.shiftrightunsigned("key", 64 - _SLOT_BITS).cast("int").alias("slot")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    slot_masks = (
        df.groupBy(slot).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    slots = np.zeros(1 << _SLOT_BITS, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return BloomFilter(slots)
