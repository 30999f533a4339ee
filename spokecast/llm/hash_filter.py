"""A blocked Bloom filter (Putze et al., 2007), built with Spark and probed in tasks with NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# The low 18 bits of a hash select three bits within a 64-bit slot; the rest select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18

# This load factor gives a false positive rate of about 1%.
_HASHES_PER_SLOT = 4


class HashFilter(NamedTuple):
    """Bloom filter over 64-bit hashes: no false negatives, and more false positives as it fills."""

    slots: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, expected_count: int, max_bytes: int) -> HashFilter:
        """Build a filter from the ``hash`` column. Only the slots are collected to the driver."""
        slots = np.zeros(
            max(1, min(expected_count // _HASHES_PER_SLOT, max_bytes // 8)), np.int64
        )
        slot = expr(f"shiftrightunsigned(hash, {_SLOT_SHIFT}) % {len(slots)} AS slot")
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BIT_SHIFTS
        )
        slot_masks = (
            hashes.groupBy(slot).agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        )
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that may be in the filter."""
        slots = self.slots[(hashes >> _SLOT_SHIFT) % len(self.slots)]
        all_bits_set = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= slots >> (hashes >> shift & 63)
        return all_bits_set.astype(bool)
