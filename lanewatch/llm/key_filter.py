"""A size-bounded Bloom filter that lets tasks drop non-matching keys before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lanewatch.operators.frames import aggregate, project

# The filter has 2^12 to 2^22 blocks of 64 bits, so at most 32 MB. Beyond that, more keys only
# raise the false positive rate.
MIN_BLOCK_BITS = 12
MAX_BLOCK_BITS = 22

# A key's top bits select its block; the six-bit fields at these offsets select three bits in it.
_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter with no false negatives. Keys must be well-mixed 64-bit hashes."""

    _blocks: Broadcast
    _block_bits: int

    @classmethod
    def of(cls, df: DataFrame, key: str, n_keys: int) -> "KeyFilter":
        block_bits = min(max((2 * n_keys).bit_length(), MIN_BLOCK_BITS), MAX_BLOCK_BITS)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {n}) & 63))" for n in _SHIFTS
        )
        key_masks = project(
            df, block=f"shiftrightunsigned({key}, {64 - block_bits})", mask=mask
        )
        block_masks = aggregate(key_masks, ["block"], mask="bit_or(mask)").toArrow()
        blocks = np.zeros(1 << block_bits, np.uint64)
        blocks[block_masks["block"].to_numpy()] = (
            block_masks["mask"].to_numpy().view(np.uint64)
        )
        return cls(df.sparkSession.sparkContext.broadcast(blocks), block_bits)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``keys`` that may be in the filter."""
        blocks = self._blocks.value.take(
            (keys >> (64 - self._block_bits)).view(np.int64)
        )
        indices = np.flatnonzero((blocks >> (keys & 63)) & 1 == 1)
        for shift in _SHIFTS[1:]:
            indices = indices[
                (blocks[indices] >> ((keys[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices
