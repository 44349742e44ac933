"""Store a corpus as blocks of word codes, which the n-gram models scan repeatedly instead of the raw text.

A word's *code* holds 40 bits of its hash and, in the lowest byte, its shape: the classes of its first and last bytes
and its length range. Blocks are built in the tasks that read the texts and are never shuffled; related data is
shuffled to them instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import arrays, blocks
from cdcflow.llm.blocks import Block, BucketedTable, Columns, ShuffleMessages

# Disk-heavy jobs can process the blocks in this many waves to limit peak disk usage.
NUM_WAVES = 3
SHAPE_MASK = np.uint64(0xFF)

_HASH_MASK = np.uint64(2**64 - 2**24)


def _build_byte_class_table(*classes: bytes) -> np.ndarray:
    """Map each byte to the index of the first class containing it, or to ``len(classes)`` if none does."""
    return np.array(
        [
            next((i for i, chars in enumerate(classes) if byte in chars), len(classes))
            for byte in range(256)
        ]
    )


# Non-ASCII bytes are treated as lowercase letters.
_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(128, 256))
_CAPITALS = ascii_uppercase.encode()
_DIGITS = digits.encode()
_OPENINGS = _build_byte_class_table(_LOWERCASE_BYTES, _CAPITALS, _DIGITS)
_ENDINGS = _build_byte_class_table(
    _LOWERCASE_BYTES + _CAPITALS + _DIGITS, b".!?", b",;:"
)


def _compute_word_shapes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Assign each word one of 60 shapes: five prefix classes, four suffix classes and three length ranges."""
    lengths = ends - starts
    prefix_class = _OPENINGS[data[starts]]
    has_caps_prefix = (
        (prefix_class == 1)
        & (lengths > 1)
        & (_OPENINGS[data.take(starts + 1, mode="clip")] == 1)
    )
    return (
        np.where(has_caps_prefix, 4, prefix_class) * 4 + _ENDINGS[data[ends - 1]]
    ) * 3 + np.minimum((lengths - 1) // 4, 2)


def is_short_and_plain(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that have at most four bytes and don't end in punctuation or a symbol."""
    return (codes & SHAPE_MASK).astype(np.uint8) % 12 == 0


def build_word_block(batch: pa.RecordBatch) -> Block:
    """Tokenize ``(lang, text)`` rows into a block. Frequent words get small IDs, which compress well."""
    data, offsets = arrays.to_byte_buffers(batch["text"])
    starts, ends, offsets = arrays.find_spans(arrays.word_byte_mask(data), offsets)
    hashes, words = arrays.distinct(arrays.hash_spans(data, starts, ends))
    samples = np.empty(len(hashes), np.int64)
    word_ids = np.empty(len(hashes), np.int32)
    samples[words] = np.arange(len(words))
    codes = hashes & _HASH_MASK | _compute_word_shapes(
        data, starts[samples], ends[samples]
    ).astype(np.uint64)
    order = np.argsort(-np.log2(np.bincount(words)).astype(np.int8), kind="stable")
    word_ids[order] = np.arange(len(order))
    lang_bytes, lang_offsets = arrays.to_byte_buffers(batch["lang"])
    return {
        "vocabulary": codes[order],
        "words": word_ids[words],
        "offsets": offsets,
        "names": lang_bytes,
        "bounds": lang_offsets,
    }


class TokenizedTexts(NamedTuple):
    """Selected texts from a block: their row indices (``rows``), language hashes and words.

    Each word is an index into the block's ``vocabulary`` of codes.
    """

    rows: np.ndarray
    langs: np.ndarray
    vocabulary: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        return self.vocabulary.take(self.numbers)

    @classmethod
    def of(cls, block: Block, mask: np.ndarray | bool = True) -> TokenizedTexts:
        sizes = np.diff(block["offsets"])
        lang_offsets = block["bounds"]
        mask = np.broadcast_to(mask, len(sizes))
        rows = np.flatnonzero(mask)
        word_ids = block["words"][np.repeat(mask, sizes)]
        langs = arrays.hash_spans(
            block["names"], lang_offsets[rows], lang_offsets[rows + 1]
        )
        return cls(
            rows,
            langs,
            block["vocabulary"],
            word_ids,
            arrays.sizes_to_offsets(sizes[rows]),
        )


@dataclass(frozen=True)
class BlockCorpus:
    """A corpus of about ``size`` words stored in blocks, optionally filtered by applying ``choose`` to ``roles``.

    ``roles`` sends each block one record per text, in row order.
    """

    blocks: DataFrame
    size: int
    roles: ShuffleMessages | None = None
    choose: Callable[[np.ndarray], np.ndarray] | None = None
    wave: int | None = None

    def visit(
        self, func: Callable[..., Columns], schema: str, *messages: ShuffleMessages
    ) -> DataFrame:
        """Call ``func(block_id, words, *received)`` once per block, with its records from each of ``messages``."""
        selector = self.choose

        def process_block(
            block_id: int, block: Block, *received: tuple[np.ndarray, np.ndarray]
        ) -> Columns:
            if selector is None:
                return func(block_id, TokenizedTexts.of(block), *received)
            return func(
                block_id,
                TokenizedTexts.of(block, selector(received[0][0])),
                *received[1:],
            )

        blocks_df, messages = self.blocks, (
            messages if selector is None else (self.roles, *messages)
        )
        if self.wave is not None:
            blocks_df = blocks_df.where(F.col("wave") == self.wave)
            messages = [
                message.where(_get_block_wave("receiver") == self.wave)
                for message in messages
            ]
        return (
            blocks.visit(blocks_df, process_block, schema, *messages)
            if messages
            else blocks.map_blocks(blocks_df, process_block, schema)
        )

    def waves(self) -> list[BlockCorpus]:
        """Split the corpus into ``NUM_WAVES`` disjoint subsets of blocks."""
        return [replace(self, wave=wave) for wave in range(NUM_WAVES)]


def _get_block_wave(block_col: str) -> Column:
    return (F.col(block_col) + F.shiftright(block_col, 32)) % NUM_WAVES


def store_words(
    texts: DataFrame,
    block_bytes: int,
    get_extra_fields: Callable[[pa.RecordBatch], Block] | None = None,
) -> tuple[BucketedTable, BlockCorpus]:
    """Store ``(lang, text)`` rows as blocks, including any fields returned by ``get_extra_fields``."""

    def build_block(batch: pa.RecordBatch) -> tuple[Block, int]:
        block = build_word_block(batch)
        return (
            block | (get_extra_fields(batch) if get_extra_fields else {}),
            len(block["words"]) + batch.num_rows,
        )

    blocks_df = blocks.build_blocks(texts, build_block, "text", block_bytes).withColumn(
        "wave", _get_block_wave("block")
    )
    # Blocks are about half the size of their texts, so two input partitions share a bucket if all cores stay busy.
    num_partitions = texts.rdd.getNumPartitions()
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    table = BucketedTable(
        [blocks_df],
        max(min(num_partitions, 2 * num_cores), num_partitions // 2),
        "wave",
    )
    return table, BlockCorpus(table.rows, blocks.total_weight(table.rows))
