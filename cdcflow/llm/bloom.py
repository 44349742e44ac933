"""A Bloom filter that drops most unmatched keys before a shuffle, with no false negatives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import to_byte_buffers

# Spark's bitmaps have 2^15 bits each.
_SEGMENT_BITS = 15
_PROBE_SHIFTS = (0, 32)


class BloomFilter:
    """A broadcast Bloom filter over a DataFrame's 64-bit ``hash`` column, with ``2^log2_bits`` bits (8 MB by default).

    The size is independent of the input. More values only increase the false positive rate.
    """

    def __init__(self, hashes: DataFrame, log2_bits: int = 26):
        if not _SEGMENT_BITS <= log2_bits <= 32:
            raise ValueError(f"A filter has from 2^{_SEGMENT_BITS} to 2^32 bits")
        self._mask = (1 << log2_bits) - 1
        probes = F.array(
            *[
                F.shiftright("hash", shift).bitwiseAND(self._mask)
                for shift in _PROBE_SHIFTS
            ]
        )
        segments = hashes.select(F.explode(probes).alias("bit")).groupBy(
            F.shiftright("bit", _SEGMENT_BITS)
        )
        segment_ids, bitmaps = (
            segments.agg(F.bitmap_construct_agg(F.col("bit") % (1 << _SEGMENT_BITS)))
            .toArrow()
            .columns
        )
        bitset = np.zeros(
            (1 << log2_bits - _SEGMENT_BITS, 1 << _SEGMENT_BITS - 3), np.uint8
        )
        bitset[segment_ids.to_numpy()] = to_byte_buffers(bitmaps)[0].reshape(
            -1, bitset.shape[1]
        )
        self._cells = hashes.sparkSession.sparkContext.broadcast(bitset.ravel())

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_positions = (hashes[indices].view(np.int64) >> shift) & self._mask
            indices = indices[
                (self._cells.value[bit_positions >> 3] >> (bit_positions & 7)) & 1 == 1
            ]
        return indices
