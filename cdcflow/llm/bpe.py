"""Byte-level BPE encoding and decoding.

Each text is split into overlapping chunks, which are pre-tokenised independently and in parallel. A chunk's first
pieces may be wrong, but the split pattern has no lookbehind, so all its boundaries are correct from the first one it
shares with the previous chunk. Chunks are merged at that boundary and the pieces are encoded. A text that fits in one
chunk needs no merging and is encoded map-side, without a shuffle.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cdcflow.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    sizes_to_offsets,
    split_batches,
)
from cdcflow.llm.blocks import Columns, map_batches, map_slices
from cdcflow.llm.rows import text_or_empty

# The split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A boundary within this many characters of a truncated chunk's end may be an artifact of the truncation.
_LOOKAHEAD = 8
_MAX_CACHED_PIECES = 400_000
_SLICE_BYTES = 1 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")


def read_ranks(
    filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, file))
        }


class _PieceIdCache(dict):
    """Cache of packed token ids that avoids rerunning BPE merges for repeated pieces. Cleared when full."""

    def __init__(self, ranks: dict[bytes, int]):
        piece_encoder = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = piece_encoder.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        ids = self[piece] = array("I", self._merge(piece)).tobytes()
        return ids

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


def merge_chunk_boundaries(
    text: str, boundaries_by_chunk: Sequence[np.ndarray], splitter: regex.Pattern
) -> list[int]:
    """Merge the piece boundaries found independently in each chunk into the boundaries of the full ``text``.

    If two chunks share no boundary in their overlap, such as inside a very long word, the text is rescanned from the
    last confirmed boundary until they align.
    """
    boundaries = [0]
    for candidates in boundaries_by_chunk:
        while (
            boundaries[-1] < candidates[-1]
            and candidates[np.searchsorted(candidates, boundaries[-1])]
            != boundaries[-1]
        ):
            boundaries.append(splitter.match(text, boundaries[-1]).end())
        boundaries += candidates[candidates > boundaries[-1]].tolist()
    return boundaries


def _encode_unchunked(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, pattern: str
) -> Iterator[Columns]:
    split = regex.compile(pattern).findall
    cache = _PieceIdCache(ranks.value)
    for rows in split_batches(batches, "text", _SLICE_BYTES):
        yield {
            "carried": rows["carried"],
            "token_ids": [
                cache.encode(split(text)) for text in rows["text"].to_pylist()
            ],
        }


def _split_into_chunks(rows: pa.RecordBatch, chunk_chars: int, overlap: int) -> Columns:
    texts = rows["text"].to_pylist()
    chunk_starts = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(0, len(text), chunk_chars)
    ]
    source_rows = rows.select(["carried", "digest"]).take(
        pa.array([row for row, _ in chunk_starts], pa.int32())
    )
    return {
        "carried": source_rows["carried"],
        "digest": source_rows["digest"],
        "start": [start for _, start in chunk_starts],
        "text": [
            texts[row][start : start + chunk_chars + overlap]
            for row, start in chunk_starts
        ],
        "is_cut": [
            start + chunk_chars + overlap < len(texts[row])
            for row, start in chunk_starts
        ],
    }


def _pre_tokenise(rows: pa.RecordBatch, pattern: str) -> Columns:
    split = regex.compile(pattern).findall
    lengths = []
    for text, is_truncated in zip(
        rows["text"].to_pylist(), rows["is_cut"].to_pylist(), strict=True
    ):
        piece_lengths = np.fromiter(map(len, split(text)), _TOKEN_ID_DTYPE)
        lengths.append(
            (
                piece_lengths[np.cumsum(piece_lengths) <= len(text) - _LOOKAHEAD]
                if is_truncated
                else piece_lengths
            ).tobytes()
        )
    return dict(zip(rows.column_names, rows.columns, strict=True)) | {
        "lengths": lengths
    }


def _encode_chunked(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, pattern: str, chunk_chars: int
) -> Iterator[Columns]:
    splitter = regex.compile(pattern)
    cache = _PieceIdCache(ranks.value)
    for batch in batches:
        for row in range(batch.num_rows):
            chunks = batch["chunks"][row].as_py()
            text = "".join(chunk["text"][:chunk_chars] for chunk in chunks)
            boundaries = [
                chunk["start"]
                + sizes_to_offsets(np.frombuffer(chunk["lengths"], _TOKEN_ID_DTYPE))
                for chunk in chunks
            ]
            encoded = cache.encode(
                [
                    text[start:end]
                    for start, end in pairwise(
                        merge_chunk_boundaries(text, boundaries, splitter)
                    )
                ]
            )
            for _ in range(batch["copies"][row].as_py()):
                yield {
                    "carried": batch["carried"].slice(row, 1),
                    "token_ids": [encoded],
                }


def _build_passthrough_schema(df: DataFrame, *fields: StructField) -> StructType:
    return StructType([df.schema["carried"], *fields])


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    passthrough_cols: Sequence[str] = ("doc_id",),
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Tokenise ``text`` and return ``passthrough_cols``, ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    Each match of ``pattern`` is BPE-encoded separately using ``ranks``, with no special tokens. The pattern must
    match at every position and must not use lookbehind. Token ids are independent of chunk size and overlap.
    ``ranks`` is a fixed vocabulary and is broadcast.

    - A null or empty text has no tokens. Invalid UTF-8 is replaced with U+FFFD. Texts may have any length.
    - Each input row produces one output row, even if it is a duplicate or has null ids. Empty input gives empty output.
    - Other input columns are dropped. A passthrough column with the same name as an output column is overwritten.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    texts_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    encoded_schema = _build_passthrough_schema(
        texts_df, StructField("token_ids", BinaryType())
    )
    fits_in_chunk = F.octet_length("text") <= chunk_chars + overlap
    encoded_short_df = map_batches(
        texts_df.where(fits_in_chunk),
        partial(_encode_unchunked, ranks=broadcast_ranks, pattern=pattern),
        encoded_schema,
    )

    chunks_df = map_slices(
        texts_df.where(~fits_in_chunk).withColumn("digest", F.sha2("text", 256)),
        partial(_split_into_chunks, chunk_chars=chunk_chars, overlap=overlap),
        _build_passthrough_schema(
            texts_df,
            *StructType.fromDDL(
                "digest string, start long, text string, is_cut boolean"
            ),
        ),
        "text",
        _SLICE_BYTES,
    )
    # This shuffle distributes each text's chunks across tasks and deduplicates identical rows.
    deduplicated_df = chunks_df.groupBy(
        "carried", "digest", "start", "is_cut", "text"
    ).agg(F.count("*").alias("copies"))
    pre_tokenised_schema = StructType(
        [*deduplicated_df.schema, StructField("lengths", BinaryType())]
    )
    grouped_df = (
        map_slices(
            deduplicated_df,
            partial(_pre_tokenise, pattern=pattern),
            pre_tokenised_schema,
            "text",
            _SLICE_BYTES,
        )
        .groupBy("carried", "digest", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "text", "lengths"))).alias(
                "chunks"
            )
        )
    )
    encoded_long_df = map_batches(
        grouped_df,
        partial(
            _encode_chunked,
            ranks=broadcast_ranks,
            pattern=pattern,
            chunk_chars=chunk_chars,
        ),
        encoded_schema,
    )
    passthrough_exprs = [
        F.col("carried")[name].alias(name)
        for name in passthrough_cols
        if name not in ("token_ids", "n_tokens")
    ]
    n_tokens = (F.octet_length("token_ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    return encoded_short_df.union(encoded_long_df).select(
        *passthrough_exprs, "token_ids", n_tokens.alias("n_tokens")
    )


def _decode(batches: Iterator[pa.RecordBatch], tokens: Broadcast) -> Iterator[Columns]:
    vocabulary = pa.array(tokens.value, pa.large_binary())
    for rows in split_batches(batches, "token_ids", _SLICE_BYTES):
        packed_ids, offsets = to_byte_buffers(rows["token_ids"])
        data, token_offsets = to_byte_buffers(
            vocabulary.take(packed_ids.view(_TOKEN_ID_DTYPE))
        )
        decoded = to_binary_array(
            data, token_offsets[offsets // _TOKEN_ID_DTYPE.itemsize]
        )
        yield dict(zip(rows.column_names, rows.columns, strict=True)) | {
            "decoded": decoded
        }


def decode_tokens(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column containing the concatenated bytes of the tokens in ``token_ids``.

    The column is binary because a slice of ids may end mid-character. Null ids decode to empty bytes, and an
    out-of-range id fails the job. Other columns pass through; an existing ``decoded`` column is overwritten.
    """
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = encoded_df.sparkSession.sparkContext.broadcast(
        [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
    )
    input_df = encoded_df.drop("decoded")
    schema = StructType([*input_df.schema, StructField("decoded", BinaryType())])
    return map_batches(input_df, partial(_decode, tokens=tokens), schema)
