"""Vectorised steps over many texts at once, for use inside tasks.

Texts, and lists in general, are one flat array of values with ``offsets``: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Steps that pass over an array several times take this many bytes at once, which stay in the processor's cache.
_TILE_BYTES = 1 << 17
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_byte_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column. A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes or elements per slice, or a single row."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = sizes_to_offsets(measure(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def iter_tiles(values: np.ndarray) -> Iterator[slice]:
    """Consecutive slices that cover a flat array, each small enough for the processor's cache."""
    step = max(_TILE_BYTES // values.itemsize, 1)
    return (slice(start, start + step) for start in range(0, len(values), step))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """The item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each item's values."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and each key's place among them. Hashing makes this quick where keys repeat much."""
    encoded = pa.array(keys).dictionary_encode()
    found = encoded.dictionary.to_numpy()
    order = np.argsort(found)
    places = np.empty(len(found), np.int32)
    places[order] = np.arange(len(found))
    return found[order], places[encoded.indices.to_numpy()]


def argsort_by_high_bits(
    keys: np.ndarray, chosen: np.ndarray | None = None
) -> np.ndarray:
    """The order of 64-bit keys by their leading bits, and then by position. It is several times quicker than argsort.

    The positions take the place of as many low bits as they need. Of hashes, hardly any two differ only in those.
    A mask of ``chosen`` keys leaves out the others, and changes nothing in the order of the rest.
    """
    positions = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = np.arange(len(keys), dtype=np.uint64)
    for tile in iter_tiles(keys):
        packed[tile] |= keys[tile] & ~positions
    if chosen is not None:
        packed = packed.compress(chosen)
    packed.sort()
    packed &= positions
    return packed.view(np.int64)


def find_sorted(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place for each key among sorted keys, of which there is at least one, and whether it is really there."""
    places = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return places, known[places] == keys


def weighted_bincount(places: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The sum of the whole-number ``weights`` at each of ``size`` places."""
    return np.bincount(places, weights, size).astype(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of ``mask`` within each item, and each item's offsets among them."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[:-1] & mask[1:]
    joined[offsets] = False
    starts = np.flatnonzero(mask & ~joined[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~joined[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def is_between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data - np.uint8(low)) <= high - low


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words: all but the space, and tab to carriage return."""
    return (data != 0x20) & ~is_between(data, 0x09, 0x0D)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + is_between(data, ord("A"), ord("Z")).view(np.uint8) * np.uint8(0x20)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = np.array(values, order="C")
    flat = mixed.reshape(-1)
    for tile in iter_tiles(flat):
        part = flat[tile]
        part ^= part >> np.uint64(30)
        part *= np.uint64(0xBF58476D1CE4E5B9)
        part ^= part >> np.uint64(27)
        part *= np.uint64(0x94D049BB133111EB)
        part ^= part >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """At each position, the eight bytes from there as one number."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def low_bytes(values: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    return values & _LOW_BYTES[np.minimum(counts, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, whatever its length."""
    view = sliding_uint64_view(data)
    hashes = np.empty(len(starts), np.uint64)
    for tile in iter_tiles(hashes):
        hashes[tile] = _hash_tile(view, starts[tile], ends[tile] - starts[tile])
    return hashes


def _hash_tile(view: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = mix64(
        low_bytes(view[starts], lengths) - lengths.astype(np.uint64) * GOLDEN
    )
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    span = np.repeat(long, counts)
    skipped = ranges(1, counts) * 8
    pieces = (
        low_bytes(view[starts[span] + skipped], lengths[span] - skipped)
        + skipped.astype(np.uint64) * GOLDEN
    )
    hashes[long] = mix64(
        hashes[long] + segment_sums(mix64(pieces), sizes_to_offsets(counts), np.uint64)
    )
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and each text's offsets among them."""
    starts, ends, word_offsets = find_spans(word_byte_mask(data), offsets)
    return hash_spans(data, starts, ends), word_offsets


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``width`` values within one item starts, and which item that is."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """At each position with ``width`` values to go, a hash of those values in order."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for tile in iter_tiles(combined):
        part = combined[tile]
        for step in range(width):
            part *= GOLDEN
            part += hashes[step : step + count][tile]
        part[:] = mix64(part)
    return combined
