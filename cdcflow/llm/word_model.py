"""A per-language, word-level modified Kneser-Ney model, stored as shards of sorted hash arrays.

The model is unpruned, so it grows with the corpus and is never collected on one node. During fitting, text blocks send
their n-grams to buckets, one length at a time starting with the longest, and each bucket stores its totals as a shard.
The first block containing an n-gram propagates its count to its suffix, which counts distinct left extensions, and to
its context. A frequent word therefore reaches its bucket only once per block. During scoring, blocks send their n-grams
to the shards, which look them up by binary search. Neither blocks nor shards are ever shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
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
from cdcflow.llm.word_blocks import BlockCorpus, TokenizedTexts, store_words

# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Open vocabulary: unigrams back off to a uniform distribution over this many words.
OOV_VOCABULARY_SIZE = 2**32
BLOCK_BYTES, BUCKET_WORDS = 7 << 20, 1_000_000

# Width of an n-gram's key within its shard. About one unseen n-gram in a million is a false positive.
_KEY_BITS = 40
_SHARDS_PER_TASK, _LARGE_FROM = 6, 32
_CELLS_PER_POSITION = 8
_BEGIN, _END = np.uint64(1), np.uint64(2)
_COUNT_FIELDS = [("count", "f4")]
# Context statistics: the total count of the following words, and the mass removed from it by discounting.
_CONTEXT_FIELDS = [("total", "f4"), ("left", "f4")]
_KEY = np.dtype([("key", "u8")])
_PASSED_ON = np.dtype(_COUNT_FIELDS)
_COUNTS_SCHEMA = f"{PARCEL_SCHEMA}, block long, rare array<long>, kind string"
_SCORES_SCHEMA = "block long, row long, word_perplexity double"
_ReceivedRecords = tuple[np.ndarray, np.ndarray]
# Maps n-gram hashes to a mask of the n-grams to include in a pass.
_Selector = Callable[[np.ndarray], np.ndarray] | None


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate modified Kneser-Ney discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _counts_dtype(length: int, order: int) -> np.dtype:
    return np.dtype(
        _COUNT_FIELDS if length == order else _COUNT_FIELDS + _CONTEXT_FIELDS
    )


class _NGrams(NamedTuple):
    """Sorted distinct n-gram ``hashes`` and, in ``places``, the index of the n-gram ending at each position."""

    hashes: np.ndarray
    places: np.ndarray


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _sort_hashes(
    hashes: np.ndarray, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted (optionally masked) hashes, their original positions and a first-occurrence mask."""
    order = arrays.argsort_by_high_bits(hashes, mask)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    return sorted_hashes, order, _first_occurrence_mask(sorted_hashes)


class _PaddedTexts:
    """Tokenized texts, each padded with a begin and an end token."""

    def __init__(self, words: TokenizedTexts):
        self._words, self._length = words, 0
        self.offsets = words.offsets + 2 * np.arange(len(words.offsets))

    def _with_marks(self, words: np.ndarray, begin: int, end: int) -> np.ndarray:
        return np.insert(
            words,
            np.repeat(self._words.offsets, 2)[1:-1],
            np.tile([begin, end], len(self._words.rows)),
        )

    def _extended(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position, extending cached lower-order hashes in place."""
        if not 0 < self._length <= length:
            self._codes = self._with_marks(self._words.codes, _BEGIN, _END)
            self._hashes, self._length = (
                np.repeat(self._words.langs, np.diff(self.offsets)),
                0,
            )
        for distance in range(self._length, length):
            prefix_positions = arrays.ranges(
                self.offsets[:-1], np.minimum(np.diff(self.offsets), distance)
            )
            padded = self._hashes[prefix_positions] + _BEGIN
            shifted = self._hashes[distance:]
            preceding_codes = self._codes[: -distance or None]
            for tile in arrays.iter_tiles(shifted):
                shifted[tile] = arrays.mix64(shifted[tile] + preceding_codes[tile])
            self._hashes[prefix_positions] = arrays.mix64(padded)
        self._length = length
        return self._hashes

    def _sorted(
        self, length: int, choose: _Selector = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted n-gram hashes, their end positions and a first-occurrence mask."""
        hashes = self._extended(length)
        return _sort_hashes(hashes, choose(hashes) if choose else None)

    def _single_words(self) -> _NGrams | None:
        """Find unigrams with a language-by-word lookup table. Return None if sorting all positions is cheaper."""
        langs, lang_ids = np.unique(self._words.langs, return_inverse=True)
        codes = np.append(self._words.vocabulary, [_BEGIN, _END])
        if len(langs) * len(codes) > _CELLS_PER_POSITION * self.offsets[-1]:
            return None
        cells = np.repeat(lang_ids * len(codes), np.diff(self.offsets))
        cells += self._with_marks(self._words.numbers, len(codes) - 2, len(codes) - 1)
        is_used = np.zeros(len(langs) * len(codes), bool)
        is_used[cells] = True
        used_cells = np.flatnonzero(is_used)
        indices = np.empty(len(is_used), np.int32)
        lang, word = np.divmod(used_cells, len(codes))
        hashes, order, is_first = _sort_hashes(
            arrays.mix64(langs.take(lang) + codes.take(word))
        )
        indices[used_cells.take(order)] = np.cumsum(is_first, dtype=np.int32) - 1
        return _NGrams(hashes.compress(is_first), indices.take(cells))

    def hashes(self, length: int) -> np.ndarray:
        """Return the sorted distinct n-gram hashes. For length 0, these are the language hashes."""
        if length < 2:
            return self.grams(1).hashes if length else np.unique(self._words.langs)
        hashes = np.sort(self._extended(length))
        return hashes.compress(_first_occurrence_mask(hashes))

    def ends(self, length: int) -> np.ndarray:
        """Return one end position for each distinct n-gram, in hash order."""
        if length == 1:
            hashes, indices = self.grams(1)
            ends = np.empty(len(hashes), np.int64)
            ends[indices] = np.arange(len(indices))
            return ends
        _, order, is_first = self._sorted(length)
        return order.compress(is_first)

    def grams(self, length: int, choose: _Selector = None) -> _NGrams:
        """Return the n-grams, optionally filtered by ``choose``. Excluded positions get the index one past the end."""
        if length == 0:
            langs, indices = np.unique(self._words.langs, return_inverse=True)
            return _NGrams(langs, np.repeat(indices, np.diff(self.offsets)))
        if length == 1 and not choose and (unigrams := self._single_words()):
            return unigrams
        hashes, order, is_first = self._sorted(length, choose)
        indices = np.full(self.offsets[-1], np.count_nonzero(is_first), np.int32)
        indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
        return _NGrams(hashes.compress(is_first), indices)


def _send_to_buckets(
    number: int, hashes: np.ndarray, buckets: int, dtype: np.dtype, **stats: np.ndarray
) -> Columns:
    keys = hashes * np.uint64(buckets) >> np.uint64(64 - _KEY_BITS)
    return blocks.send(
        number,
        blocks.assign_buckets(hashes, buckets),
        blocks.records(dtype, key=keys, **stats),
    )


def _is_in_part(hashes: np.ndarray, buckets: int, part: int, parts: int) -> np.ndarray:
    bucket_mask = np.arange(buckets) % parts == part
    mask = np.empty(len(hashes), bool)
    for tile in arrays.iter_tiles(hashes):
        mask[tile] = bucket_mask.take(blocks.assign_buckets(hashes[tile], buckets))
    return mask


def _count(
    number: int, words: TokenizedTexts, length: int, buckets: int, dtype: np.dtype
) -> Columns:
    texts = _PaddedTexts(words)
    ngrams = texts.grams(length)
    counts = np.bincount(
        np.delete(ngrams.places, texts.offsets[:-1]), minlength=len(ngrams.hashes)
    )
    return _send_to_buckets(number, ngrams.hashes, buckets, dtype, count=counts)


def _propagate_counts(
    number: int,
    words: TokenizedTexts,
    firsts: _ReceivedRecords,
    length: int,
    buckets: int,
    dtype: np.dtype,
    taken: np.ndarray,
    choose: _Selector = None,
) -> Columns:
    """Propagate the counts of (n+1)-grams first seen in this block to their suffixes and contexts."""
    texts = _PaddedTexts(words)
    ngrams = texts.grams(length, choose)
    counts = np.zeros(texts.offsets[-1], np.float32)
    counts[texts.ends(length + 1)] = firsts[0]["count"]
    # An n-gram at the start of a text has no left extension, so it keeps its raw count.
    prefix_positions = arrays.ranges(
        texts.offsets[:-1], np.minimum(np.diff(texts.offsets), length)
    )
    extensions = np.minimum(counts, 1)
    extensions[prefix_positions] = counts[prefix_positions]
    num_ngrams = len(ngrams.hashes)
    is_first = counts > 0
    is_selected = ngrams.places < num_ngrams
    suffix_ends = np.flatnonzero(is_first & is_selected)
    context_ends = np.flatnonzero(is_first[1:] & is_selected[:-1])
    contexts = ngrams.places.take(context_ends).astype(np.int64)
    next_counts = counts[1:].take(context_ends)
    stats = {
        "count": np.bincount(
            ngrams.places.take(suffix_ends), extensions.take(suffix_ends), num_ngrams
        ),
        "total": np.bincount(contexts, next_counts, num_ngrams),
        "left": np.bincount(
            contexts, taken.take(next_counts.astype(np.int64), mode="clip"), num_ngrams
        ),
    }
    return _send_to_buckets(number, ngrams.hashes, buckets, dtype, **stats)


def _build_shard(bucket: int, asked: np.ndarray, senders: np.ndarray) -> Columns:
    """Build a bucket's shard and counts of counts, plus messages returning each n-gram's count to its first block."""
    unused_bits = 64 - _KEY_BITS
    order = (
        np.argsort(asked["key"])
        if len(asked) >> unused_bits
        else arrays.argsort_by_high_bits(asked["key"] << np.uint64(unused_bits))
    )
    asked, responses = asked.take(order), np.zeros(len(asked), _PASSED_ON)
    run_offsets = arrays.run_offsets(asked["key"])
    run_ids = arrays.owners(run_offsets)
    totals = {
        name: np.bincount(run_ids, asked[name]).astype(np.float32)
        for name in asked.dtype.names[1:]
    }
    responses["count"][order[run_offsets[:-1]]] = totals["count"]

    shard = blocks.pack(
        bucket,
        totals
        | {"gaps": np.diff(asked["key"][run_offsets[:-1]], prepend=np.uint64(0))},
    )
    shard |= {
        "rare": [
            [int((totals["count"] == frequency).sum()) for frequency in (1, 2, 3, 4)]
        ],
        "kind": ["shard"],
    }
    messages = pa.table(blocks.send(bucket, senders, responses)).to_pydict()
    num_messages = len(messages["sender"])
    messages |= {
        "block": messages["sender"],
        "rare": [None] * num_messages,
        "kind": ["parcel"] * num_messages,
    }
    return {name: shard.get(name, [None]) + values for name, values in messages.items()}


def _request_ngrams(
    number: int, words: TokenizedTexts, length: int, buckets: int
) -> Columns:
    return _send_to_buckets(number, _PaddedTexts(words).hashes(length), buckets, _KEY)


def _look_up_ngrams(
    bucket: int, shard: Block, asked: _ReceivedRecords, dtype: np.dtype
) -> Columns:
    keys = asked[0]["key"]
    responses = np.zeros(len(asked[0]), dtype)
    if shard:
        indices, is_found = arrays.find_sorted(np.cumsum(shard["gaps"]), keys)
        for name in dtype.names:
            responses[name] = shard[name].take(indices) * is_found
    return blocks.send(bucket, asked[1], responses)


def _score_block(
    number: int,
    words: TokenizedTexts,
    *received: _ReceivedRecords,
    taken: list[np.ndarray],
) -> Columns:
    texts = _PaddedTexts(words)
    sizes = np.diff(words.offsets) + 1
    probability = np.full(texts.offsets[-1], 1 / OOV_VOCABULARY_SIZE)
    stats = (
        responses.take(texts.grams(length).places)
        for length, (responses, _) in enumerate(received)
    )
    for discounts, (context_stats, ngram_stats) in zip(
        taken[1:], pairwise(stats), strict=True
    ):
        columns = (
            ngram_stats["count"][1:],
            context_stats["total"][:-1],
            context_stats["left"][:-1],
            probability[1:],
        )
        for tile in arrays.iter_tiles(probability):
            count, total, backoff_mass, backoff_prob = (
                column[tile] for column in columns
            )
            smoothed_count = (
                count
                - discounts.take(np.minimum(count, 3).astype(np.int64))
                + backoff_mass * backoff_prob
            )
            np.copyto(
                backoff_prob,
                np.minimum(smoothed_count / np.maximum(total, 1), 1),
                where=total > 0,
            )
    probability[texts.offsets[:-1]] = 1
    log_probs = arrays.segment_sums(np.log10(probability), texts.offsets, np.float64)
    return {
        "block": np.full(len(sizes), number),
        "row": words.rows,
        "word_perplexity": 10 ** (-log_probs / sizes),
    }


@dataclass
class WordModel:
    """A table of shards and the discounts for counts 0 to 3 (``taken``), for each n-gram length from 0 to ``order``.

    Discounts are estimated across all languages. An unseen language falls back to the uniform distribution.
    """

    order: int
    buckets: int
    shards: dict[int, DataFrame] = field(default_factory=dict)
    taken: dict[int, np.ndarray] = field(default_factory=dict)
    tables: dict[int, Interim] = field(default_factory=dict)

    @property
    def is_large(self) -> bool:
        """Whether splitting the work saves enough disk space to justify the extra jobs. Results are unaffected."""
        return self.buckets >= _LARGE_FROM

    def _buckets_of(self, length: int) -> int:
        """Return the bucket count for a length. There are far fewer unigrams than bigrams, and even fewer languages."""
        return blocks.bucket_count(self.buckets, {0: 64, 1: 4}.get(length, 1))

    def fit_level(self, corpus: BlockCorpus, length: int) -> None:
        """Fit and store the shards for one n-gram length. The next higher order must already be fitted."""
        buckets = self._buckets_of(length)
        dtype = np.dtype(_KEY.descr + _counts_dtype(length, self.order).descr)
        higher_table = self.tables.get(length + 1)
        higher_counts = (
            [
                ShuffleMessages(
                    higher_table.rows.where("kind = 'parcel'"), _PASSED_ON, self.buckets
                )
            ]
            if higher_table
            else []
        )
        count_func = (
            partial(_propagate_counts, taken=self.taken[length + 1])
            if higher_table
            else _count
        )
        passes = [partial(count_func, length=length, buckets=buckets, dtype=dtype)]
        # The second-highest order needs the most disk space, so process half of the buckets at a time.
        if 0 < length == self.order - 1 and self.is_large:
            selectors = [
                partial(_is_in_part, buckets=buckets, part=part, parts=2)
                for part in range(2)
            ]
            passes = [partial(passes[0], choose=selector) for selector in selectors]
        messages = [
            ShuffleMessages(
                corpus.visit(func, PARCEL_SCHEMA, *higher_counts), dtype, buckets
            )
            for func in passes
        ]
        count_dfs = [
            blocks.by_bucket(message, _build_shard, _COUNTS_SCHEMA)
            for message in messages
        ]
        self.tables[length] = BucketedTable(
            count_dfs, blocks.bucket_count(buckets, _SHARDS_PER_TASK), "kind"
        )
        if higher_table:
            higher_table.discard("kind=parcel")
        shards = self.tables[length].rows.where("kind = 'shard'")
        counts_of_counts = (
            shards.agg(*[F.sum(F.col("rare")[i]) for i in range(4)]).first()
            if length
            else [0] * 4
        )
        self.shards[length] = shards.select("block", "body")
        self.taken[length] = np.array(
            [0, *estimate_discounts(*(count or 0 for count in counts_of_counts))]
        )

    def waves(self, corpus: BlockCorpus) -> list[BlockCorpus]:
        return corpus.waves() if self.is_large else [corpus]

    def look_up(self, corpus: BlockCorpus, length: int) -> DataFrame:
        """Look up the corpus's n-grams of one length and return their statistics as messages to the blocks."""
        buckets = self._buckets_of(length)
        requests = ShuffleMessages(
            corpus.visit(
                partial(_request_ngrams, length=length, buckets=buckets), PARCEL_SCHEMA
            ),
            _KEY,
            buckets,
        )
        lookup_func = partial(_look_up_ngrams, dtype=_counts_dtype(length, self.order))
        return blocks.visit(self.shards[length], lookup_func, PARCEL_SCHEMA, requests)

    def perplexities(
        self, corpus: BlockCorpus, precomputed: Mapping[int, DataFrame] | None = None
    ) -> DataFrame:
        """Return ``word_perplexity`` by ``block`` and ``row``, reusing any ``precomputed`` lookups, keyed by length."""
        lengths, precomputed, scores = range(self.order + 1), precomputed or {}, []
        score_func = partial(
            _score_block, taken=[self.taken[length] for length in lengths]
        )
        for wave in self.waves(corpus):
            lookups = {
                n: precomputed[n] if n in precomputed else self.look_up(wave, n)
                for n in lengths
            }
            responses = [
                ShuffleMessages(df, _counts_dtype(n, self.order), self.buckets)
                for n, df in lookups.items()
            ]
            scores.append(
                Interim(wave.visit(score_func, _SCORES_SCHEMA, *responses)).rows
            )
        return reduce(DataFrame.union, scores)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``word_perplexity`` for each ``(doc_id, lang, text)`` row. Null texts and languages count as empty."""
        texts = docs.select(doc_id(), text_or_empty("lang"), text_or_empty())
        table, corpus = store_words(
            texts, block_bytes, lambda batch: blocks.id_fields(batch["doc_id"])
        )
        ids = blocks.map_blocks(
            table.rows, blocks.numbered_ids, "block long, row long, doc_id long"
        )
        scores = Interim(
            ids.join(self.perplexities(corpus), ["block", "row"]).select(
                "doc_id", "word_perplexity"
            )
        )
        table.discard()
        return scores.rows

    def save(self, path: str) -> None:
        """Write the model to a new directory, one Parquet row per shard."""
        levels = [
            shards.withColumn("length", F.lit(length))
            for length, shards in self.shards.items()
        ]
        writer = reduce(DataFrame.union, levels).write.options(**blocks.LARGE_ROWS)
        writer.partitionBy("length").parquet(f"{path}/shards")
        discounts = [self.taken[length].tolist() for length in range(self.order + 1)]
        settings = F.lit(json.dumps({"buckets": self.buckets, "taken": discounts}))
        levels[0].sparkSession.range(1, numPartitions=1).select(settings).write.text(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordModel:
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        shards = spark.read.parquet(f"{path}/shards")
        discounts = dict(enumerate(np.array(settings["taken"])))
        levels = {
            length: shards.where(F.col("length") == length) for length in discounts
        }
        return cls(max(discounts), settings["buckets"], levels, discounts)

    def discard(self) -> None:
        """Delete the tables written while fitting this model."""
        for table in self.tables.values():
            table.discard()


def fit_word_model(
    docs: DataFrame,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    bucket_words: int = BUCKET_WORDS,
) -> WordModel:
    """Fit a model on all ``(lang, text)`` rows for scoring other text. The size parameters affect only performance."""
    table, corpus = store_words(
        docs.select(text_or_empty("lang"), text_or_empty()), block_bytes
    )
    model = WordModel(order, blocks.bucket_count(corpus.size, bucket_words))
    for length in range(order, -1, -1):
        model.fit_level(corpus, length)
    table.discard()
    return model


def held_out_perplexities(
    train_corpus: BlockCorpus,
    eval_corpus: BlockCorpus,
    order: int,
    bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Compute :meth:`WordModel.perplexities` for ``eval_corpus`` with a temporary model fitted on ``train_corpus``.

    The highest-order n-grams make up half of the model, so they are looked up and deleted before the rest is stored.
    """
    model = WordModel(order, blocks.bucket_count(train_corpus.size, bucket_words))
    model.fit_level(train_corpus, order)
    highest_order_lookups = [
        Interim(model.look_up(wave, order)) for wave in model.waves(eval_corpus)
    ]
    model.tables[order].discard("kind=shard")
    for length in reversed(range(order)):
        model.fit_level(train_corpus, length)
    # The language-level lookup results are tiny, so there is no need to split them into waves.
    language_lookup = Interim(model.look_up(eval_corpus, 0))
    precomputed = {
        0: language_lookup.rows,
        order: reduce(
            DataFrame.union, [lookup.rows for lookup in highest_order_lookups]
        ),
    }
    scores = model.perplexities(eval_corpus, precomputed)
    for resource in (model, language_lookup, *highest_order_lookups):
        resource.discard()
    return scores
