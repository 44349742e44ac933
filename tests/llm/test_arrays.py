"""Chunked array operations must match a single pass over the whole array while using less memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cdcflow.llm import arrays, blocks


def scrambled(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def test_mix64_matches_reference_with_low_memory_overhead():
    values = np.arange(300_001, dtype=np.uint64) * arrays.GOLDEN
    original = values.tolist()
    tracemalloc.start()
    mixed = arrays.mix64(values)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        mixed.tolist() == list(map(scrambled, original)) and values.tolist() == original
    )
    assert peak_bytes < 1.25 * values.nbytes


@pytest.mark.parametrize("size", [200, 50_001])
def test_records_round_trip_across_multiple_chunks(size):
    dtype = np.dtype([("key", "u8"), ("none", "u4"), ("count", "f4")])
    numbers = np.arange(size, dtype=np.uint64)
    sent = blocks.records(
        dtype, key=arrays.mix64(numbers) >> np.uint64(24), none=0, count=numbers % 7
    )
    received, _ = blocks.receive(
        pa.table(blocks.send(0, np.zeros(size, np.int64), sent)), dtype
    )
    assert np.array_equal(received, sent)
