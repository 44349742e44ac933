"""Exact counts of all frequent phrases, computed in one pass per phrase length.

A phrase can only be frequent if its prefix and suffix, each one word shorter, are both frequent (Apriori pruning). Each
pass selects candidates with a Bloom filter from the previous pass; false positives are counted exactly, then dropped.
Texts are tokenised once into blocks, and each block pre-aggregates its phrases before the shuffle to avoid hot keys.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import arrays, blocks
from cdcflow.llm.blocks import Block, Columns, Interim
from cdcflow.llm.bloom import BloomFilter
from cdcflow.llm.rows import text_or_empty

UNKNOWN_LANGUAGE = "und"

# Phrase delimiters (punctuation and line breaks) and word separators (spaces and tabs).
_STOPS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_IS_STOP = np.isin(np.arange(256), list(_STOPS))
_IN_WORD = ~np.isin(np.arange(256), list(_STOPS + _BLANKS))


def _dictionary_encode(values: pa.Array, name: str) -> Block:
    """Dictionary-encode ``values`` into indices plus the dictionary's data and offset buffers."""
    encoded = values.dictionary_encode()
    data, offsets = arrays.to_byte_buffers(encoded.dictionary)
    return {
        name: encoded.indices.to_numpy(),
        f"{name}_data": data,
        f"{name}_offsets": offsets,
    }


def _get_dictionary(block: Block, name: str) -> pa.Array:
    return arrays.to_binary_array(block[f"{name}_data"], block[f"{name}_offsets"])


def _hashes(block: Block, name: str) -> np.ndarray:
    offsets = block[f"{name}_offsets"]
    return arrays.hash_spans(block[f"{name}_data"], offsets[:-1], offsets[1:])[
        block[name]
    ]


def _tokenise_block(rows: pa.RecordBatch) -> tuple[Block, int]:
    """Tokenise texts into ``words``, each word's language, and the offsets of the delimited segments (``pieces``)."""
    data, offsets = arrays.to_byte_buffers(rows["text"])
    in_word = _IN_WORD[data]
    starts, ends, text_offsets = arrays.find_spans(in_word, offsets)
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        np.searchsorted(starts, np.flatnonzero(_IS_STOP[data]))
    ] = True
    words = arrays.to_binary_array(
        arrays.lower_ascii(data[in_word]), arrays.sizes_to_offsets(ends - starts)
    )
    block = _dictionary_encode(words, "words") | _dictionary_encode(
        rows["lang"], "langs"
    )
    return block | {
        "langs": np.repeat(block["langs"], np.diff(text_offsets)),
        "pieces": np.flatnonzero(is_boundary),
    }, len(starts)


def _phrase_hashes(block: Block, length: int) -> np.ndarray:
    window_hashes = arrays.window_hashes(_hashes(block, "words"), length)
    return window_hashes + _hashes(block, "langs")[: len(window_hashes)]


def _count_block_phrases(
    number: int, block: Block, length: int, shorter: BloomFilter | None
) -> Columns:
    starts = arrays.window_starts(block["pieces"], length)[0]
    if shorter is not None:
        may_be_frequent = np.zeros(len(block["words"]), bool)
        may_be_frequent[shorter.passing(_phrase_hashes(block, length - 1))] = True
        starts = starts[may_be_frequent[starts] & may_be_frequent[starts + 1]]
    word_columns = {
        f"word{position}": block["words"][starts + position]
        for position in range(length)
    }
    phrases = pa.table({"lang": block["langs"][starts], **word_columns})
    counts = phrases.group_by(phrases.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    vocabulary = _get_dictionary(block, "words")
    separator = pa.scalar(b" ", pa.large_binary())
    return {
        "lang": _get_dictionary(block, "langs").take(counts["lang"]),
        "phrase": pc.binary_join_element_wise(
            *(vocabulary.take(counts[name]) for name in word_columns), separator
        ),
        "count": counts["count_all"],
    }


def _count_words(number: int, block: Block) -> Columns:
    langs = _get_dictionary(block, "langs")
    return {
        "lang": langs,
        "phrase": [b""] * len(langs),
        "count": np.bincount(block["langs"], minlength=len(langs)),
    }


def _hash_phrases(rows: pa.RecordBatch, length: int) -> Columns:
    return {
        "hash": _phrase_hashes(_tokenise_block(rows)[0], length)[::length].astype(
            np.int64
        )
    }


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    filter_bits: int = 26,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``length`` and ``count``. Texts are split into segments at ``.,;:!?`` and line breaks,
    then into words at spaces and tabs, with A-Z lowercased. Every occurrence within a segment is counted, including
    overlaps, and a phrase's words are joined by spaces. The empty phrase holds the total word count. ``filter_bits``
    and ``block_bytes`` only affect performance.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    token_blocks, _ = blocks.store_blocks(
        docs.select(lang, text_or_empty()), _tokenise_block, "text", block_bytes
    )
    counts_by_length, bloom_filter = [], None
    for length in range(max_words + 1):
        count_block = (
            partial(_count_block_phrases, length=length, shorter=bloom_filter)
            if length
            else _count_words
        )
        partial_counts = blocks.map_blocks(
            token_blocks.rows, count_block, "lang binary, phrase binary, count long"
        )
        decoded = partial_counts.withColumns(
            {name: F.col(name).cast("string") for name in ("lang", "phrase")}
        )
        # Blocks are already pre-aggregated, so a map-side hash aggregation would only waste memory.
        phrases = decoded.repartition("lang", "phrase").groupBy("lang", "phrase")
        counts = phrases.agg(
            F.lit(length).alias("length"), F.sum("count").alias("count")
        )
        counts_by_length.append(Interim(counts.where(F.col("count") >= min_count)).rows)
        if 0 < length < max_words:
            frequent = counts_by_length[-1].withColumnRenamed("phrase", "text")
            hash_batch = partial(_hash_phrases, length=length)
            bloom_filter = BloomFilter(
                blocks.map_slices(
                    frequent, hash_batch, "hash long", "text", block_bytes
                ),
                filter_bits,
            )
    token_blocks.discard()
    return reduce(DataFrame.union, counts_by_length)
