"""A class-based modified Kneser-Ney model (Chen and Goodman, 1998) that scores text structure rather than vocabulary.

The corpus's most frequent short words (its function words) each get their own symbol; every other word is mapped to
its word shape. With fewer than 80 symbols, every n-gram of every document is counted without pruning, and the model
size is still bounded for any corpus at 80^3 entries of 16 bytes. That is small enough to serialize with the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm import arrays
from cdcflow.llm.blocks import Columns, Interim
from cdcflow.llm.word_blocks import (
    SHAPE_MASK,
    BlockCorpus,
    TokenizedTexts,
    is_short_and_plain,
)
from cdcflow.llm.word_model import FALLBACK_DISCOUNTS, estimate_discounts

MAX_ORDER = 3
# Symbol IDs cover the frequent words, then 60 word shapes, and the begin-of-text and end-of-text markers.
FREQUENT_WORDS, BEGIN, END = 16, 254, 255


def word_symbols(codes: np.ndarray, frequent_codes: np.ndarray) -> np.ndarray:
    symbols = (codes & SHAPE_MASK).astype(np.uint8) + FREQUENT_WORDS
    short_indices = np.flatnonzero(is_short_and_plain(codes))
    frequent_ids = (
        pc.index_in(codes[short_indices], pa.array(frequent_codes))
        .fill_null(-1)
        .to_numpy()
    )
    symbols[short_indices[frequent_ids >= 0]] = frequent_ids[frequent_ids >= 0]
    return symbols


def _grams(
    words: TokenizedTexts, frequent_codes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed n-gram ending at each symbol and end-of-text marker, and the per-text offsets."""
    symbols = word_symbols(words.vocabulary, frequent_codes).take(words.numbers)
    offsets = words.offsets
    terminated = np.insert(symbols, offsets[1:], END).astype(np.uint32)
    offsets = offsets + np.arange(len(offsets))
    ngrams, shifted = terminated.copy(), terminated
    for lag in range(1, order):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = BEGIN
        ngrams |= shifted << np.uint32(8 * lag)
    return ngrams, offsets


def _count(
    corpus: BlockCorpus, extract_ngrams: Callable[[TokenizedTexts], np.ndarray]
) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``gram``, pre-aggregating per block before the shuffle."""

    def count_block(block_id: int, words: TokenizedTexts) -> Columns:
        return dict(
            zip(
                ("gram", "count"),
                pa.array(extract_ngrams(words).astype(np.int64))
                .value_counts()
                .flatten(),
            )
        )

    return (
        corpus.visit(count_block, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _filter_short_plain_words(words: TokenizedTexts) -> np.ndarray:
    return words.vocabulary.take(
        words.numbers.compress(is_short_and_plain(words.vocabulary).take(words.numbers))
    )


def find_frequent_words(corpus: BlockCorpus) -> np.ndarray:
    """Return the codes of the most frequent short, plain words (the function words)."""
    word_counts = _count(corpus, _filter_short_plain_words)
    top_words = word_counts.orderBy(F.desc("count"), "gram").limit(FREQUENT_WORDS)
    return np.array([row["gram"] for row in top_words.collect()], np.int64).view(
        np.uint64
    )


def _ngram_suffix(order: int) -> Column:
    return F.col("gram") % (1 << 8 * order)


def _compute_adjusted_counts(max_order_counts: DataFrame, max_order: int) -> DataFrame:
    """Compute counts for all orders. Lower-order n-grams count distinct left extensions, unless they begin a text."""
    levels = [max_order_counts.withColumn("order", F.lit(max_order))]
    for order in range(max_order - 1, 0, -1):
        is_text_start = F.shiftright(_ngram_suffix(order), 8 * (order - 1)) == BEGIN
        by_suffix = levels[-1].groupBy(_ngram_suffix(order).alias("gram"))
        levels.append(
            by_suffix.agg(
                F.sum(F.when(is_text_start, F.col("count")).otherwise(1)).alias("count")
            )
        )
        levels[-1] = levels[-1].withColumn("order", F.lit(order))
    return reduce(DataFrame.unionByName, levels)


def _estimate_probabilities(counts: DataFrame, max_order: int) -> DataFrame:
    """Estimate each n-gram's interpolated probability ``p`` and the ``backoff`` weight of its context."""
    count_histogram = counts.groupBy("order").agg(
        *[F.count_if(F.col("count") == freq) for freq in (1, 2, 3, 4)]
    )
    discounts = {
        order: estimate_discounts(*counts_of_counts)
        for order, *counts_of_counts in count_histogram.collect()
    }
    # A context has at most 256 continuations, which bounds the window partition size.
    context_window = Window.partitionBy(F.shiftright("gram", 8))
    levels = []
    for order in range(1, max_order + 1):
        discount = F.lit(list(discounts.get(order, FALLBACK_DISCOUNTS)))[
            F.least("count", F.lit(3)).cast("int") - 1
        ]
        total = F.sum("count").over(context_window)
        level = counts.where(F.col("order") == order).withColumns(
            {
                "own": (F.col("count") - discount) / total,
                "backoff": F.sum(discount).over(context_window) / total,
            }
        )
        if levels:
            lower_order = levels[-1].select(
                F.col("gram").alias("suffix"), F.col("p").alias("lower")
            )
            level = level.withColumn("suffix", _ngram_suffix(order - 1)).join(
                lower_order, "suffix"
            )
        else:
            level = level.withColumn("lower", F.lit(1 / 256))
        levels.append(
            level.select(
                "order", "gram", F.expr("own + backoff * lower").alias("p"), "backoff"
            )
        )
    return reduce(DataFrame.union, levels)


def _hash_ngrams(order: np.ndarray | int, ngrams: np.ndarray) -> np.ndarray:
    return arrays.mix64(
        ngrams.astype(np.uint64) << np.uint64(8) | np.asarray(order, np.uint64)
    )


@dataclass(frozen=True)
class SortedHashLookup:
    """A lookup table keyed by 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> SortedHashLookup:
        hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(hashes, values[first_indices])

    def get(self, hashes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        if len(self.hashes) == 0:
            return np.broadcast_to(default, len(hashes))
        indices, is_found = arrays.find_sorted(self.hashes, hashes)
        return np.where(is_found, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: frequent word codes, log10 probabilities by n-gram, and log10 back-off weights by context."""

    order: int
    frequent: np.ndarray
    probabilities: SortedHashLookup
    backoffs: SortedHashLookup

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each packed n-gram's last symbol given its context."""
        scores = np.log10(1 / 256)
        for order in range(1, self.order + 1):
            suffixes = ngrams & np.uint32((1 << 8 * order) - 1)
            backoff_scores = scores + self.backoffs.get(
                _hash_ngrams(order, suffixes >> np.uint32(8)), 0.0
            )
            scores = self.probabilities.get(
                _hash_ngrams(order, suffixes), backoff_scores
            )
        return scores

    def perplexities(self, words: TokenizedTexts) -> np.ndarray:
        ngrams, offsets = _grams(words, self.frequent, self.order)
        unique_ngrams, inverse = arrays.distinct(ngrams)
        return 10 ** (
            -arrays.segment_sums(
                self.log_probabilities(unique_ngrams)[inverse], offsets, np.float64
            )
            / np.diff(offsets)
        )


def fit_kneser_ney(
    corpus: BlockCorpus, frequent_codes: np.ndarray, order: int
) -> KneserNey:
    """Count and smooth the corpus's symbol n-grams in Spark. An empty corpus produces a uniform model."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(
            f"The order must be from 1 to {MAX_ORDER}, which bounds the model's size"
        )
    ngram_counts = _count(corpus, lambda words: _grams(words, frequent_codes, order)[0])
    table = _estimate_probabilities(
        Interim(_compute_adjusted_counts(Interim(ngram_counts).rows, order)).rows, order
    ).toArrow()
    orders, ngrams, probs, backoff_weights = (
        table[name].to_numpy() for name in ("order", "gram", "p", "backoff")
    )
    backoffs = SortedHashLookup.of(
        _hash_ngrams(orders, ngrams >> 8), np.log10(backoff_weights)
    )
    return KneserNey(
        order,
        frequent_codes,
        SortedHashLookup.of(_hash_ngrams(orders, ngrams), np.log10(probs)),
        backoffs,
    )
