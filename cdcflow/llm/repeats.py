"""Exact substring deduplication using enhanced suffix arrays and longest common prefix (LCP) interval trees.

A corpus does not fit in one suffix array, so the suffixes are partitioned. Every window of ``min_bytes`` has an
*anchor* (its minimizer, the substring with the smallest hash), and equal windows have equal anchors. Consecutive
windows with the same anchor form a *segment*. Anchors are counted across the corpus; one that occurs only once cannot
be part of a repeat. The remaining segments are shuffled to their anchor's bucket, which sorts their suffixes, builds
the LCP array, and traverses it with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004). Each LCP interval represents a
right-maximal string and all its occurrences. It is reported if it is also left-maximal, meaning the occurrences are not
all preceded by the same byte. A repeat longer than a segment is found as overlapping *pieces*, which is enough to
remove it. To report it in full, the suffixes where pieces start are iteratively extended, sorted and scanned until
none of them match.

Segments are deduplicated within each block before the shuffle. To avoid skew, the windows of a hot anchor are
partitioned individually by their own hashes, so bucket size does not grow with the frequency of a phrase.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import arrays, blocks
from cdcflow.llm.blocks import (
    PARCEL_SCHEMA,
    Block,
    BucketedTable,
    Columns,
    Interim,
    ShuffleMessages,
)
from cdcflow.llm.rows import doc_id, text_or_empty

_TILE_SIZE = 1 << 15
_SEGMENT_BATCH_SIZE = 20_000
_START_FIELDS = [("segment", "u4"), ("column", "u1")]
_PIECE_FIELDS = [*_START_FIELDS, ("length", "u2"), ("first_id", "i8")]
_ReceivedRecords = tuple[np.ndarray, np.ndarray]
_FIRST_STEP, _LONGEST_STEP = 128, 1 << 18
# Steps of at least _HASHED_STEP bytes are split into _CHUNKS chunks and compared by hash first.
_HASHED_STEP, _CHUNKS = 256, 8
_SKETCH_BYTES = 24
_OCCURRENCE_COLUMNS = ["block", "row", "doc_id", "start", "before", "parent_id"]
_OCCURRENCE_SCHEMA = (
    "block long, row long, doc_id long, start long, before long, parent_id long"
)
# Stands in for the preceding byte at the start of a document. Treated as unequal to every value, including itself.
_BOUNDARY_SENTINEL = -1


@dataclass(frozen=True)
class RepeatSearchConfig:
    """``min_bytes`` is the minimum repeat length. The other fields control task size and don't affect coverage."""

    min_bytes: int = 50
    block_bytes: int = 2 << 20
    bucket_bytes: int = 8 << 20
    hot_anchor: int = 20_000

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its window. Segments are aligned so the anchor starts in this column."""
        return min(30, self.min_bytes * 3 // 5)

    def segment_type(self, look_back: bool) -> np.dtype:
        """Return the segment dtype. ``first`` and ``last`` are the start columns of the first and last windows."""
        fields = [
            ("first", "u1"),
            ("last", "u1"),
            ("text", "u1", self.reach + self.min_bytes),
        ]
        fields += [("before", "i2")] if look_back else []
        return np.dtype(
            [
                ("key", "u4"),
                ("segment", "u4"),
                ("copies", "u4"),
                ("first_id", "i8"),
                *fields,
            ]
        )


def _hash_substrings(
    view: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        hashes = (
            hashes + arrays.low_bytes(view[offset:][starts], length - offset)
        ) * arrays.GOLDEN
        hashes ^= hashes >> np.uint64(29)
    return hashes * arrays.GOLDEN


def _find_anchored_runs(
    block: Block, search: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor key, anchor position, and the start offsets of its first and last windows."""
    view = arrays.sliding_uint64_view(block["text"])
    offsets = block["offsets"]
    num_windows = max(len(block["text"]) - search.min_bytes + 1, 0)
    anchor_length = search.min_bytes - search.reach
    anchors = np.empty(num_windows, np.uint32)
    for start in range(0, num_windows, _TILE_SIZE):
        stop = min(start + _TILE_SIZE, num_windows) + search.reach
        # Pack the position into the low 32 bits so hash ties resolve to the leftmost substring.
        minimizers = _hash_substrings(
            view, slice(start, stop), anchor_length
        ) & np.uint64(0xFFFFFFFF << 32)
        minimizers |= np.arange(start, stop, dtype=np.uint64)
        scanned = 0
        while scanned < search.reach:
            step = min(scanned + 1, search.reach - scanned)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            scanned = scanned + step
        anchors[start : start + len(minimizers)] = minimizers

    limits = np.maximum(offsets[1:] - search.min_bytes + 1, offsets[:-1])
    bounds = np.zeros(len(block["text"]) + 1, bool)
    bounds[arrays.run_offsets(anchors)] = bounds[offsets] = bounds[limits] = True
    bounds = np.flatnonzero(bounds)
    in_document = (
        bounds[:-1] < limits[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    first_starts = bounds[:-1][in_document]
    last_starts = bounds[1:][in_document] - 1
    positions = anchors[first_starts].astype(np.int64)
    return (
        arrays.mix64(_hash_substrings(view, positions, anchor_length)),
        positions,
        first_starts,
        last_starts,
    )


def _byte_before(block: Block, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.where(
        starts > block["offsets"][texts],
        block["text"][starts - 1].astype(np.int16),
        _BOUNDARY_SENTINEL,
    )


def _extract_segments(
    block: Block,
    counts: np.ndarray,
    search: RepeatSearchConfig,
    buckets: int,
    look_back: bool,
) -> tuple[np.ndarray, ...]:
    """Return a block's distinct segments with repeated anchors, their buckets, and the offsets of their occurrences.

    Offsets refer to column 0 and are ordered by segment. With ``look_back``, ``before`` holds the preceding byte.
    """
    keys, anchors, first_starts, last_starts = _find_anchored_runs(block, search)
    counts = counts[np.unique(keys, return_inverse=True)[1]]
    is_regular = (counts > 1) & (counts < search.hot_anchor)
    is_hot = counts >= search.hot_anchor
    windows = arrays.ranges(
        first_starts[is_hot], last_starts[is_hot] - first_starts[is_hot] + 1
    )
    window_keys = arrays.mix64(
        _hash_substrings(
            arrays.sliding_uint64_view(block["text"]), windows, search.min_bytes
        )
    )
    keys = np.append(keys[is_regular], window_keys)
    origins = np.append(anchors[is_regular] - search.reach, windows)
    first_starts = np.append(first_starts[is_regular], windows) - origins
    last_starts = np.append(last_starts[is_regular], windows) - origins

    width = search.reach + search.min_bytes
    columns = np.arange(width)
    padding = np.zeros(width, np.uint8)
    text = sliding_window_view(
        np.concatenate([padding, block["text"], padding]), width
    )[origins + width]
    text *= (columns >= first_starts[:, None]) & (
        columns < last_starts[:, None] + search.min_bytes
    )
    key_parts = [
        keys.astype(">u8").view(np.uint8).reshape(-1, 8),
        first_starts.astype(np.uint8),
        last_starts.astype(np.uint8),
    ]
    doc_indices = np.searchsorted(block["offsets"], origins + first_starts, "right") - 1
    prev_bytes = _byte_before(block, doc_indices, origins + first_starts)
    key_parts += (
        [text, prev_bytes.view(np.uint8).reshape(-1, 2)] if look_back else [text]
    )
    dedup_keys = np.column_stack(key_parts)
    dedup_keys = dedup_keys.view(f"S{dedup_keys.shape[1]}").ravel()
    order = np.argsort(dedup_keys)
    group_offsets = arrays.run_offsets(dedup_keys[order])
    unique_indices = order[group_offsets[:-1]]
    doc_ids = block["ids"][doc_indices]
    segments = blocks.records(
        search.segment_type(look_back),
        key=blocks.short_keys(keys[unique_indices], buckets),
        segment=np.arange(len(unique_indices)),
        copies=np.diff(group_offsets),
        first_id=np.minimum.reduceat(doc_ids[order], group_offsets[:-1]),
        first=first_starts[unique_indices],
        last=last_starts[unique_indices],
        text=text[unique_indices],
        before=prev_bytes[unique_indices],
    )
    return (
        segments,
        blocks.assign_buckets(keys[unique_indices], buckets),
        origins[order],
    )


def build_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the internal nodes of the LCP interval tree as ``(length, start, stop)`` rows, in post-order.

    ``lcp[i]`` is the length of the longest common prefix of suffixes ``i - 1`` and ``i``, and 0 at both ends.
    """
    changes = np.flatnonzero(np.diff(lcp)) + 1
    intervals, stack = [], [(0, 0)]
    for position, length in zip(changes.tolist(), lcp[changes].tolist(), strict=True):
        start = position - 1
        while stack[-1][0] > length:
            interval_lcp, start = stack.pop()
            intervals += interval_lcp, start, position
        if stack[-1][0] < length:
            stack.append((length, start))
    return np.array(intervals, np.int64).reshape(-1, 3)


def _find_candidate_starts(
    segments: np.ndarray, anchor_column: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment and column indices of suffixes that can start a maximal repeat.

    Segments with the same anchor are aligned. If none starts at a column and all have the same preceding byte, every
    match from that column extends to the left, so its suffixes don't need to be sorted.
    """
    group_offsets = arrays.run_offsets(segments["key"])
    columns = np.arange(anchor_column + 1)
    prefixes = segments["text"][:, :anchor_column]
    differs = np.zeros((len(segments), anchor_column + 1), bool)
    differs[1:, 1:] = prefixes[1:] != prefixes[:-1]
    differs[group_offsets[:-1]] = False
    differs[np.arange(len(segments)), segments["first"]] = True
    is_candidate = np.repeat(
        np.logical_or.reduceat(differs, group_offsets[:-1]),
        np.diff(group_offsets),
        axis=0,
    )
    return np.nonzero(
        is_candidate
        & (columns >= segments["first"][:, None])
        & (columns <= segments["last"][:, None])
    )


def _find_maximal_repeats(
    segments: np.ndarray, search: RepeatSearchConfig
) -> dict[str, np.ndarray]:
    """Return one entry per (maximal repeat, containing segment) pair. ``segments`` must be sorted by key."""
    row, column = _find_candidate_starts(segments, search.reach)
    width = segments["text"].shape[1]
    lengths = segments["last"][row] - column + search.min_bytes
    padded = np.pad(segments["text"], ((0, 0), (0, search.reach + 2)))
    suffixes = sliding_window_view(padded, width + 2, axis=1)[row, column]
    # Include the length in the sort key to distinguish zero padding from actual trailing zero bytes.
    suffixes[:, -2:] = lengths.astype(">u2").view(np.uint8).reshape(-1, 2)
    order = np.argsort(suffixes.view(f"S{width + 2}").ravel())
    # Include a deduplicated segment twice if it has multiple occurrences, so it matches itself.
    order = np.repeat(order, np.minimum(segments["copies"][row[order]], 2))
    is_duplicate = np.append(False, order[1:] == order[:-1])
    row = row[order]
    column = column[order]
    lengths = lengths[order]
    suffixes = suffixes[order]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, width] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    intervals = build_lcp_intervals(
        np.concatenate([[0], np.where(lcp >= search.min_bytes, lcp, 0), [0]])
    )

    at_boundary = column == segments["first"][row]
    prev_bytes = segments["text"][row, column - 1]
    if "before" in segments.dtype.names:
        prev_bytes = np.where(at_boundary, segments["before"][row], prev_bytes)
        at_boundary = prev_bytes == _BOUNDARY_SENTINEL
    left_changes = arrays.sizes_to_offsets(
        (prev_bytes[1:] != prev_bytes[:-1]) | at_boundary[1:] | at_boundary[:-1]
    )
    length, start, stop = intervals[
        left_changes[intervals[:, 2] - 1] > left_changes[intervals[:, 1]]
    ].T
    members = arrays.ranges(start, stop - start)
    repeat_ids = np.repeat(np.arange(len(start)), stop - start)
    members, repeat_ids = (
        members[~is_duplicate[members]],
        repeat_ids[~is_duplicate[members]],
    )
    first_ids = np.minimum.reduceat(
        segments["first_id"][row[members]], arrays.run_offsets(repeat_ids)[:-1]
    )
    return {
        "row": row[members],
        "segment": segments["segment"][row[members]],
        "column": column[members],
        "length": length[repeat_ids],
        "first_id": first_ids[repeat_ids],
    }


def _scan_bucket(
    bucket: int,
    segments: np.ndarray,
    senders: np.ndarray,
    search: RepeatSearchConfig,
    reply_type: np.dtype,
) -> Columns:
    order = np.argsort(segments["key"])
    group_offsets = arrays.run_offsets(segments["key"][order])
    split_points = np.unique(
        group_offsets[
            np.searchsorted(
                group_offsets,
                np.arange(_SEGMENT_BATCH_SIZE, len(order), _SEGMENT_BATCH_SIZE),
            )
        ]
    )
    replies, receivers = [], []
    for batch in filter(len, np.split(order, split_points)):
        repeats = _find_maximal_repeats(segments.take(batch), search)
        replies.append(blocks.records(reply_type, **repeats))
        receivers.append(senders[batch[repeats["row"]]])
    replies = np.concatenate(replies)
    receivers = np.concatenate(receivers)
    order = np.lexsort([replies["segment"], receivers])
    return blocks.send(bucket, receivers[order], replies.take(order))


def _build_text_blocks(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    def build_block(rows: pa.RecordBatch) -> tuple[Block, int]:
        text, offsets = arrays.to_byte_buffers(rows["text"])
        return {
            "text": text,
            "offsets": offsets,
            **blocks.id_fields(rows["doc_id"]),
        }, len(text)

    texts_df = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    return blocks.build_blocks(texts_df, build_block, "text", search.block_bytes)


def _add_minhash(rows: pa.RecordBatch) -> Columns:
    """Add each document's MinHash (its smallest shingle hash), which most of its near-duplicates share."""
    text, offsets = arrays.to_byte_buffers(rows["text"])
    view = arrays.sliding_uint64_view(text)
    sketches = np.zeros(rows.num_rows, np.uint64)
    hashes = np.full(len(text), np.iinfo(np.uint64).max)
    num_shingles = max(len(text) - _SKETCH_BYTES + 1, 0)
    for start in range(0, num_shingles, _TILE_SIZE):
        tile = slice(start, min(start + _TILE_SIZE, num_shingles))
        hashes[tile] = _hash_substrings(view, tile, _SKETCH_BYTES)
    eligible_rows = np.flatnonzero(np.diff(offsets) > _SKETCH_BYTES)
    if len(eligible_rows):
        bounds = np.column_stack(
            [offsets[eligible_rows], offsets[eligible_rows + 1] - _SKETCH_BYTES + 1]
        )
        sketches[eligible_rows] = np.minimum.reduceat(hashes, bounds.ravel())[::2]
    return {
        "doc_id": rows["doc_id"],
        "text": rows["text"],
        "sketch": sketches.view(np.int64),
    }


def _partition_by_minhash(
    docs: DataFrame, search: RepeatSearchConfig, num_partitions: int
) -> DataFrame:
    """Range-partition documents by MinHash to co-locate near-duplicates. Large groups span adjacent partitions."""
    texts_df = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    minhash_df = blocks.map_slices(
        texts_df,
        _add_minhash,
        "doc_id long, text binary, sketch long",
        "text",
        search.block_bytes,
    )
    sort_keys = ["sketch", F.xxhash64("doc_id", "text")]
    return minhash_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _estimate_bucket_count(blocks_df: DataFrame, search: RepeatSearchConfig) -> int:
    return blocks.bucket_count(blocks.total_weight(blocks_df), search.bucket_bytes)


def _find_repeats(
    blocks_df: DataFrame,
    buckets: int,
    search: RepeatSearchConfig,
    reply_type: np.dtype,
    callback: Callable[[int, Block, np.ndarray, np.ndarray, np.ndarray], Columns],
    schema: str,
    look_back: bool = False,
) -> DataFrame:
    """Call ``callback(number, block, texts, starts, pieces)`` with all occurrences of repeated pieces in each block.

    With ``look_back``, only pieces that start a maximal repeat are included, not those that merely continue one.
    """

    def count_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_find_anchored_runs(block, search)[0], return_counts=True)

    def send_segments(
        number: int, block: Block, count_records: _ReceivedRecords
    ) -> Columns:
        segments, receivers, _ = _extract_segments(
            block, count_records[0]["count"], search, buckets, look_back
        )
        return blocks.send(number, receivers, segments)

    def locate_occurrences(
        number: int,
        block: Block,
        count_records: _ReceivedRecords,
        piece_records: _ReceivedRecords,
    ) -> Columns:
        (segments, _, origins), pieces = (
            _extract_segments(
                block, count_records[0]["count"], search, buckets, look_back
            ),
            piece_records[0],
        )
        copies = segments["copies"][pieces["segment"]].astype(np.int64)
        occurrence_indices = arrays.ranges(
            arrays.sizes_to_offsets(segments["copies"])[pieces["segment"]], copies
        )
        pieces = pieces.repeat(copies)
        starts = origins[occurrence_indices] + pieces["column"]
        return callback(
            number,
            block,
            np.searchsorted(block["offsets"], starts, "right") - 1,
            starts,
            pieces,
        )

    _, counts = blocks.count_keys(blocks_df, count_anchors, buckets, search.hot_anchor)
    segments = ShuffleMessages(
        blocks.visit(blocks_df, send_segments, PARCEL_SCHEMA, counts),
        search.segment_type(look_back),
        buckets,
    )
    scan = partial(_scan_bucket, search=search, reply_type=reply_type)
    pieces = ShuffleMessages(
        Interim(blocks.by_bucket(segments, scan, PARCEL_SCHEMA)).rows,
        reply_type,
        buckets,
    )
    return blocks.visit(blocks_df, locate_occurrences, schema, counts, pieces)


def _remove_later_occurrences(
    number: int, block: Block, texts: np.ndarray, starts: np.ndarray, pieces: np.ndarray
) -> Columns:
    offsets = block["offsets"]
    is_later = pieces["first_id"] < block["ids"][texts]
    is_removed = arrays.covered(
        starts[is_later],
        starts[is_later] + pieces["length"][is_later],
        len(block["text"]),
    )
    span_starts, span_ends, span_offsets = arrays.find_spans(is_removed, offsets)
    doc_starts = offsets[arrays.owners(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    return {
        "doc_id": blocks.id_column(block),
        "n_bytes": np.diff(offsets),
        "removed": arrays.to_list_array(spans, span_offsets),
        "kept": arrays.to_binary_array(
            block["text"][~is_removed],
            arrays.sizes_to_offsets(arrays.segment_sums(~is_removed, offsets)),
        ),
    }


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated substrings from each ``(doc_id, text)`` row if they also occur in a row with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8 byte offsets, and the ``kept`` bytes,
    which are binary because a span boundary may split a character. Repeats are detected on the original input and
    never cross document boundaries.

    - Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Task memory scales with the
      longest document.
    - Rows with the same ID are not deduplicated against each other, nor is a document against itself. Null IDs sort
      last. Each input row produces one output row; empty input produces empty output.
    - Other columns are ignored.
    """
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    blocks_df = Interim(_build_text_blocks(docs, search)).rows
    return _find_repeats(
        blocks_df,
        _estimate_bucket_count(blocks_df, search),
        search,
        np.dtype(_PIECE_FIELDS),
        _remove_later_occurrences,
        schema,
    )


def _find_start_occurrences(
    number: int,
    block: Block,
    texts: np.ndarray,
    starts: np.ndarray,
    pieces: np.ndarray,
    width: int,
) -> Columns:
    """Return each distinct piece start with its preceding byte (``before``) and first window's hash (``passage``)."""
    starts, unique_indices = np.unique(starts, return_index=True)
    texts, doc_starts = texts[unique_indices], block["offsets"][texts[unique_indices]]
    return {
        "passage": arrays.hash_spans(block["text"], starts, starts + width).view(
            np.int64
        ),
        "block": np.full(len(texts), number),
        "row": texts,
        "doc_id": blocks.id_column(block, texts),
        "start": starts - doc_starts,
        "before": _byte_before(block, texts, starts),
        "parent_id": pa.nulls(len(texts), pa.int64()),
    }


def _step_spans(
    block: Block, places: pa.Table, depth: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of up to ``step`` bytes following each occurrence's first ``depth`` bytes."""
    offsets = block["offsets"]
    rows = places["row"].to_numpy()
    starts = offsets[rows] + places["start"].to_numpy() + depth
    return starts, np.minimum(starts + step, offsets[rows + 1])


def _read_next_bytes(block: Block, places: pa.Table, depth: int, step: int) -> Columns:
    """Add each occurrence's next ``step`` bytes as ``after``, or only its assigned range when front coding is used."""
    # Sort by passage so identical bytes are adjacent and compress well in the shuffle.
    places = places.sort_by("passage")
    text, (starts, ends) = block["text"].tobytes(), _step_spans(
        block, places, depth, step
    )
    if "shared" in places.column_names:
        starts, ends = starts + places["shared"].to_numpy(), np.minimum(
            starts + places["needed"].to_numpy(), ends
        )
    next_bytes = [
        text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return {name: places[name] for name in places.column_names} | {"after": next_bytes}


def _hash_chunks(
    block: Block, places: pa.Table, depth: int, step: int, chunk: int
) -> Columns:
    """Add a ``hashes`` column with one hash per chunk of each occurrence's next ``step`` bytes."""
    places = places.sort_by("passage")
    starts, ends = _step_spans(block, places, depth, step)
    bounds = np.minimum(starts[:, None] + chunk * np.arange(_CHUNKS + 1), ends[:, None])
    # Occurrences overlap, so hash them in batches that cover no more bytes than the block contains.
    batches = np.array_split(
        bounds, blocks.bucket_count(int((ends - starts).sum()), len(block["text"]))
    )
    hashes = np.concatenate(
        [
            arrays.hash_spans(
                block["text"], batch[:, :-1].ravel(), batch[:, 1:].ravel()
            )
            for batch in batches
        ]
    )
    hash_column = arrays.to_binary_array(
        hashes.view(np.uint8), 8 * _CHUNKS * np.arange(len(starts) + 1)
    )
    return {name: places[name] for name in places.column_names} | {
        "hashes": hash_column
    }


def _plan_front_coding(places: pa.Table, chunk: int) -> pa.Table:
    """Assign each occurrence a ``rank`` by its chunk hashes and compute the byte range it must send.

    The range starts at ``shared``, skipping the prefix already sent for the previous occurrence. It ends at ``needed``,
    the end of the first chunk that no other occurrence shares.
    """
    places = places.sort_by(
        [(name, "ascending") for name in ("passage", "hashes", "block", "row", "start")]
    )
    hashes = np.frombuffer(
        arrays.to_byte_buffers(places["hashes"])[0], np.uint64
    ).reshape(-1, _CHUNKS)
    passages = places["passage"].to_numpy()
    is_equal = (hashes[1:] == hashes[:-1]) & (passages[1:] == passages[:-1])[:, None]
    lcp = chunk * np.pad(np.logical_and.accumulate(is_equal, axis=1).sum(axis=1), 1)
    needed = np.maximum(lcp[:-1], lcp[1:]) + chunk
    coding_columns = {
        "rank": np.arange(len(passages)),
        "shared": lcp[:-1],
        "needed": needed,
    }
    return pa.table(
        {name: places[name] for name in ["passage", *_OCCURRENCE_COLUMNS]}
        | coding_columns
    )


def _decode_front_coding(places: pa.Table) -> pa.Table:
    """Reconstruct ``after`` by prepending the ``shared`` prefix from the previous occurrence."""
    places, decoded = places.sort_by("rank"), [b""]
    for prefix_length, suffix in zip(
        places["shared"].to_pylist(), places["after"].to_pylist(), strict=True
    ):
        decoded.append(decoded[-1][:prefix_length] + suffix)
    return places.select(["passage", *_OCCURRENCE_COLUMNS]).append_column(
        "after", pa.array(decoded[1:], pa.large_binary())
    )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    suffix_bits = (
        int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    ).bit_length()
    return size - (suffix_bits + 7) // 8


def _find_interval_parents(
    start: np.ndarray, stop: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each interval's parent and each position's innermost enclosing interval, or -1 if there is none.

    The nested intervals must be in post-order.
    """
    parents = np.full(len(start), -1)
    innermost = np.full(size, -1)
    stack = []
    for interval, (begin, end) in enumerate(
        zip(start.tolist(), stop.tolist(), strict=True)
    ):
        while stack and start[stack[-1]] >= begin:
            child = stack.pop()
            parents[child] = innermost[stop[child] : end] = interval
            end = start[child]
        innermost[begin:end] = interval
        stack.append(interval)
    return parents, innermost


def _split_passages(places: pa.Table, depth: int, step: int) -> pa.Table:
    """Group the occurrences of each ``passage`` of ``depth`` bytes by the longer passages they share.

    Occurrences that all have the same preceding byte cannot start a maximal repeat, nor can any subset of them.
    A passage that spans the entire step is marked ``is_open``; the others are maximal. Each occurrence is listed only
    under its longest passage. A passage with no direct occurrences gets one row with null occurrence fields.
    """
    places = places.take(
        pc.sort_indices(places, [("passage", "ascending"), ("after", "ascending")])
    )
    passages = places["passage"].to_pylist()
    next_bytes = places["after"].to_pylist()
    prev_bytes = places["before"].to_numpy()
    adjacent_pairs = pairwise(zip(passages, next_bytes, strict=True))
    lcp = [
        depth + _common_prefix_length(left, right) if a == b else 0
        for (a, left), (b, right) in adjacent_pairs
    ]
    intervals = build_lcp_intervals(np.array([0, *lcp, 0]))
    left_changes = arrays.sizes_to_offsets(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _BOUNDARY_SENTINEL)
    )
    length, start, stop = intervals[
        left_changes[intervals[:, 2] - 1] > left_changes[intervals[:, 1]]
    ].T
    digests = [
        blake2b(
            next_bytes[i][: size - depth],
            digest_size=8,
            key=passages[i].to_bytes(8, signed=True),
        ).digest()
        for i, size in zip(start.tolist(), length.tolist(), strict=True)
    ]
    ids, (parents, innermost) = np.frombuffer(
        b"".join(digests), np.int64
    ), _find_interval_parents(start, stop, len(passages))
    members = np.flatnonzero(innermost >= 0)
    empty_groups = np.setdiff1d(np.arange(len(start)), innermost)
    inherited_parent_ids = places["parent_id"].take(start).combine_chunks()
    groups = {
        "parent_id": pc.if_else(parents < 0, inherited_parent_ids, ids[parents]),
        "passage": ids,
        "length": length,
        "n_occurrences": stop - start,
        "is_open": length == depth + step,
    }
    occurrence_rows = places.drop("parent_id").take(
        pa.concat_arrays([pa.array(members), pa.nulls(len(empty_groups), pa.int64())])
    )
    group_rows = pa.table(groups).take(np.append(innermost[members], empty_groups))
    return pa.table(
        {name: occurrence_rows[name] for name in _OCCURRENCE_COLUMNS[:-1]}
        | {name: group_rows[name] for name in groups}
    )


def _extend_passages(
    places: DataFrame, blocks_df: DataFrame, depth: int, step: int, buckets: int
) -> DataFrame:
    """Extend each ``passage`` of ``depth`` bytes by up to ``step`` bytes. Long steps shuffle shared bytes only once."""

    def apply_by_passage(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            rows.withColumn("bucket", F.pmod("passage", F.lit(buckets)))
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    base_schema = f"passage long, {_OCCURRENCE_SCHEMA}"
    is_hashed = step >= _HASHED_STEP
    chunk = -(-step // _CHUNKS)
    if is_hashed:
        hash_chunks = partial(_hash_chunks, depth=depth, step=step, chunk=chunk)
        hashed_df = blocks.visit_with_rows(
            blocks_df, places, hash_chunks, f"{base_schema}, hashes binary"
        )
        base_schema += ", rank long, shared long"
        places = apply_by_passage(
            hashed_df,
            lambda rows: _plan_front_coding(rows, chunk),
            f"{base_schema}, needed long",
        )
    read_bytes = partial(_read_next_bytes, depth=depth, step=step)
    suffixes_df = blocks.visit_with_rows(
        blocks_df, places, read_bytes, f"{base_schema}, after binary"
    )
    schema = f"{_OCCURRENCE_SCHEMA}, passage long, length long, n_occurrences long, is_open boolean"
    return apply_by_passage(
        suffixes_df,
        lambda rows: _split_passages(
            _decode_front_coding(rows) if is_hashed else rows, depth, step
        ),
        schema,
    )


def find_repeat_groups(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Find all maximal repeats and return them as a tree of groups.

    Returns ``group_id``, ``parent_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``.

    A group represents all occurrences of a maximal passage, including those within one document. A passage is maximal
    if, on each side, its occurrences differ in the adjacent byte or one reaches a document boundary. Every such passage
    of at least ``min_bytes`` has a group, however long it is, even if all its parts recur elsewhere. Its parent is its
    longest proper prefix that has a group, or null. Each position is listed once, under the longest group that starts
    there, and implicitly belongs to all that group's ancestors. A group with no direct occurrences has one row with a
    null ``start``. The output therefore has fewer than two rows per position, regardless of the near-duplicate count.

    In near-duplicates, a repeat starts at almost every word. Documents are therefore shuffled once to co-locate
    near-duplicates in the same blocks, where identical segments are deduplicated and identical bytes compress well in
    every later shuffle.

    Task memory scales with the number of occurrences of repeats that start with the same window. Runtime is quadratic
    in the length of a run of one byte or phrase, because each occurrence in it is read to the end of the run.

    - Null text is treated as empty, and empty input produces empty output. Other columns are ignored.
    - Each input row contributes its own occurrences, so duplicate rows match each other. Null IDs are preserved.
    """
    # Every iteration rereads the blocks, so store them in a bucketed table and shuffle only the occurrences.
    num_partitions = max(
        docs.rdd.getNumPartitions(), docs.sparkSession.sparkContext.defaultParallelism
    )
    blocks_df = BucketedTable(
        [
            _build_text_blocks(
                _partition_by_minhash(docs, search, num_partitions), search
            )
        ],
        num_partitions,
    ).rows
    find_starts = partial(_find_start_occurrences, width=search.min_bytes)
    buckets = _estimate_bucket_count(blocks_df, search)
    starts_df = _find_repeats(
        blocks_df,
        buckets,
        search,
        np.dtype(_START_FIELDS),
        find_starts,
        f"passage long, {_OCCURRENCE_SCHEMA}",
        look_back=True,
    )
    open_df = Interim(starts_df, compression="zstd").rows
    closed_dfs = []
    depth, step = search.min_bytes, _FIRST_STEP

    while (count := open_df.count()) or not closed_dfs:
        buckets = blocks.bucket_count(count * step, search.bucket_bytes)
        extended_df = _extend_passages(
            open_df.select("passage", *_OCCURRENCE_COLUMNS),
            blocks_df,
            depth,
            step,
            buckets,
        )
        passages_df = Interim(extended_df, compression="zstd").rows
        closed_dfs.append(passages_df.where("NOT is_open"))
        open_df = passages_df.where("is_open")
        depth = depth + step
        max_occurrences = open_df.agg(F.max("n_occurrences")).collect()[0][0] or 1
        step = max(
            min(4 * step, _LONGEST_STEP, search.bucket_bytes // max_occurrences),
            _FIRST_STEP,
        )
    groups_df = reduce(DataFrame.union, closed_dfs)
    return groups_df.select(
        F.col("passage").alias("group_id"),
        "parent_id",
        "length",
        "n_occurrences",
        "doc_id",
        "start",
    )
