"""Pack tokenised documents into training sequences with little padding and few splits.

Each document is split into full-length pieces and at most one remainder. Remainders are hash-partitioned into pools of
bounded size, which mixes the corpus, and each pool is balanced by :mod:`cdcflow.llm.differencing`. A pool starts with
the minimum number of windows for its tokens and adds more while any exceeds the capacity. Once the padding limit is
reached, the overflow is split off and merged back as a partial partition, longest slice into the least loaded window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import arrays
from cdcflow.llm.blocks import Columns, Interim, bucket_count, map_batches
from cdcflow.llm.differencing import Window, balance, merge
from cdcflow.llm.rows import doc_id, text_or_empty
from cdcflow.llm.token_ids import Encoder

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 4 << 20
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)

# (piece index within the pool, token offset within the piece, slice length)
PieceSlice = tuple[int, int, int]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Sequences hold ``capacity`` tokens, and ``end_id`` is appended to each document.

    Each pool has about ``pool_pieces`` pieces. Its padding is limited to a ``max_padding`` fraction of its tokens, plus
    one sequence. More padding means fewer splits: at 0.1, remainders of typical text are rarely split again.
    """

    capacity: int = 1024
    end_id: int = 0
    max_padding: float = 0.005
    pool_pieces: int = 4096

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_padding < 0:
            raise ValueError(
                "The capacity must be positive, and the padding can't be negative"
            )


def _tokenise_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, packing: PackingConfig
) -> Iterator[Columns]:
    encoder = None
    for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
        encoder = encoder or Encoder(tokenizer.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], packing.end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // packing.capacity)
        doc_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
        starts = arrays.ranges(0, n_pieces) * packing.capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, packing.capacity)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": arrays.to_binary_array(
                ids.view(np.uint8),
                arrays.sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
            ),
        }


def _split_overflow(
    windows: list[Window], parts: list[PieceSlice], capacity: int
) -> list[Window]:
    """Trim the last slice of each over-capacity window in place, and return the overflow as a partial partition."""
    overflow = []
    for window_index, (load, items) in enumerate(windows):
        if load > capacity:
            piece_index, offset, length = parts[items[-1]]
            excess = min(load - capacity, length)
            if excess < length:
                parts[items[-1]] = piece_index, offset, length - excess
                items.append(len(parts))
                parts.append((piece_index, offset + length - excess, excess))
            overflow.append((excess, [items.pop()]))
            windows[window_index] = load - excess, items
    heapify(windows)
    return sorted(overflow)


def plan_windows(lengths: list[int], packing: PackingConfig) -> list[list[PieceSlice]]:
    """Assign piece slices to windows so that no window exceeds the capacity and every token is covered exactly once."""
    capacity = packing.capacity
    total_tokens = sum(lengths)
    n_windows = ceil(total_tokens / capacity)
    max_windows = ceil(total_tokens * (1 + packing.max_padding) / capacity)
    windows = balance(lengths, n_windows)
    while (max_load := max(windows)[0]) > capacity and n_windows < max_windows:
        n_windows = min(ceil(n_windows * max_load / capacity), max_windows)
        windows = balance(lengths, n_windows)

    parts = [(piece_index, 0, length) for piece_index, length in enumerate(lengths)]
    while overflow := _split_overflow(windows, parts, capacity):
        merge(windows, overflow, n_windows)
    return [sorted(parts[item] for item in items) for _, items in windows]


def _pack_pool(pool_id: int, pieces: pa.Table, packing: PackingConfig) -> pa.Table:
    pieces = pieces.sort_by("piece")
    windows = plan_windows(pieces["length"].to_pylist(), packing)
    piece_indices, slice_starts, lengths = np.array(
        [part for window in windows for part in window]
    ).T
    window_offsets = arrays.sizes_to_offsets(list(map(len, windows)))
    token_offsets = arrays.sizes_to_offsets(lengths)
    window_indices, (data, byte_offsets) = arrays.owners(
        window_offsets
    ), arrays.to_byte_buffers(pieces["token_ids"])
    starts = byte_offsets[piece_indices] + slice_starts * _TOKEN_ID_DTYPE.itemsize
    token_ids = [
        data[start:end].tobytes()
        for start, end in zip(
            starts, starts + lengths * _TOKEN_ID_DTYPE.itemsize, strict=True
        )
    ]
    columns = {
        "doc_id": pieces["doc_id"].take(piece_indices),
        "start": pieces["start"].to_numpy()[piece_indices] + slice_starts,
        "length": lengths,
        "doc_tokens": pieces["doc_tokens"].take(piece_indices),
        "token_ids": token_ids,
        "sequence_id": 2 * (pool_id << 28 | window_indices) + 1,
        "offset": token_offsets[:-1] - token_offsets[window_offsets[window_indices]],
    }
    return pa.table(columns)


def pack_documents(
    docs: DataFrame, tokenizer: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise ``(doc_id, text)`` rows and assign each document piece to a position in a sequence.

    ``tokenizer`` is the fixed-size definition from ``read_tokenizer`` and is broadcast. Each piece holds ``length`` of
    its document's ``doc_tokens`` ids, beginning at ``start``, as little-endian uint32 ``token_ids``. It is placed at
    ``offset`` in sequence ``sequence_id``. Offsets are contiguous, but sequence ids are not.

    - A null or empty text produces only the end id. Invalid UTF-8 is replaced with U+FFFD. Texts may have any length.
    - Every input row is packed, including duplicates and rows with a null ``doc_id``; duplicates are spread across
      pools. Ties on length are broken by stored piece order, so task retries are deterministic. Empty input produces
      empty output.
    - Other columns are ignored.
    """
    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    tokenise = partial(
        _tokenise_and_split,
        tokenizer=docs.sparkSession.sparkContext.broadcast(tokenizer),
        packing=packing,
    )
    pieces = map_batches(texts, tokenise, _PIECE_SCHEMA)
    kind = F.when(F.col("length") == packing.capacity, "full").otherwise("rest")
    pieces_with_ids = pieces.withColumns(
        {"piece": F.monotonically_increasing_id(), "kind": kind}
    )
    stored_pieces = Interim(pieces_with_ids, "kind", compression="zstd").rows

    full_pieces = stored_pieces.where("kind = 'full'").select(
        *pieces.columns,
        (2 * F.col("piece")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    remainders = stored_pieces.where("kind = 'rest'").drop("kind")
    pool_id = F.pmod(
        F.xxhash64("piece"),
        F.lit(bucket_count(remainders.count(), packing.pool_pieces)),
    )

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), group, packing)

    return full_pieces.union(
        remainders.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_group, full_pieces.schema)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence: ``token_ids``, ``n_tokens`` and ``pieces``.

    Token ids are padded to ``capacity`` unless their count is a power of two. Empty input produces empty output.
    """
    piece_metadata = F.struct("offset", "doc_id", "start", "length")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct(piece_metadata.alias("piece"), "token_ids"))
        ).alias("parts"),
    )
    concatenated = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * _TOKEN_ID_DTYPE.itemsize
    )
    padded = F.rpad(
        concatenated,
        n_bytes.cast("int"),
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        "n_tokens",
        F.col("parts.piece").alias("pieces"),
    )
