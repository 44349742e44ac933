"""Score documents with a hierarchical Pitman-Yor n-gram model of the corpus (Teh, 2006).

In the Chinese restaurant franchise representation, each context has a restaurant that models the next word. Each new
table adds a customer to the parent restaurant, which is shared by all contexts that differ only in their first word.
The empty context backs off to a uniform distribution over the vocabulary plus one unknown word.

Word ids and n-gram counts are computed across the corpus. :mod:`cdcflow.llm.franchise` Gibbs-samples the seating
arrangement and returns each n-gram's predictive probability, averaged over the sweeps after burn-in. Only three totals
per sweep are collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import arrays, blocks
from cdcflow.llm.blocks import (
    BLOCK_SCHEMA,
    PARCEL_SCHEMA,
    Block,
    Columns,
    Interim,
    ShuffleMessages,
)
from cdcflow.llm.franchise import (
    SCORE,
    RestaurantFranchise,
    PitmanYorConfig,
    distinct_pairs,
)
from cdcflow.llm.rows import doc_id, text_or_empty

# A word id combines its bucket (high bits) and its frequency rank in that bucket. The first two ids are reserved.
_UNKNOWN, _BEGIN = 0, 1
_END_HASH = np.uint64(0)
_BASE_SMOOTHING = 0.1

_WORD_COUNT_DTYPE = np.dtype([("hash", "u8"), ("count", "u4")])
_VOCAB_ENTRY_DTYPE = np.dtype([("rank", "u4"), ("count", "i8")])
_MESSAGE_WITH_TOTALS_SCHEMA = f"{PARCEL_SCHEMA}, totals array<double>"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, perplexity double"
)
_ReceivedRecords = tuple[np.ndarray, np.ndarray]


def _tokenise(rows: pa.RecordBatch) -> tuple[Block, int]:
    data, offsets = arrays.to_byte_buffers(rows["text"])
    hashes, offsets = arrays.word_hashes(arrays.lower_ascii(data), offsets)
    words, tokens = arrays.distinct(np.insert(hashes, offsets[1:], _END_HASH))
    block = {
        "words": words,
        "tokens": tokens,
        "offsets": offsets + np.arange(len(offsets)),
    }
    return block | {
        "trains": rows["trains"].to_numpy(False),
        **blocks.id_fields(rows["doc_id"]),
    }, len(tokens)


def _training_token_mask(block: Block) -> np.ndarray:
    return np.repeat(block["trains"], np.diff(block["offsets"]))


def _with_totals(messages: Columns, *totals: float) -> Columns:
    """Attach a bucket's totals to its first message."""
    return messages | {
        "totals": [list(map(float, totals))] + [None] * (len(messages["receiver"]) - 1)
    }


def _collect_totals(messages: Interim, n_totals: int) -> list[float]:
    totals = messages.rows.agg(
        *[F.sum(F.col("totals")[index]) for index in range(n_totals)]
    ).collect()[0]
    return [total or 0.0 for total in totals]


def _send_words(number: int, block: Block, buckets: int) -> Columns:
    counts = np.bincount(
        block["tokens"][_training_token_mask(block)], minlength=len(block["words"])
    )
    word_counts = blocks.records(_WORD_COUNT_DTYPE, hash=block["words"], count=counts)
    return blocks.send(
        number, blocks.assign_buckets(block["words"], buckets), word_counts
    )


def _rank_words(bucket: int, words: np.ndarray, senders: np.ndarray) -> Columns:
    hashes, word_indices = arrays.distinct(words["hash"])
    counts = arrays.weighted_bincount(word_indices, words["count"], len(hashes))
    ranks = np.empty(len(hashes), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(hashes)) + _BEGIN + 1
    entries = blocks.records(
        _VOCAB_ENTRY_DTYPE, rank=ranks[word_indices], count=counts[word_indices]
    )
    return _with_totals(
        blocks.send(bucket, senders, entries), counts.sum(), np.count_nonzero(counts)
    )


def _assign_word_ids(
    number: int, block: Block, received: _ReceivedRecords, mass: float
) -> Columns:
    """Replace word hashes with ids, which compress much better, and compute each text's unigram baseline score."""
    (entries, buckets), offsets = received, block["offsets"]
    counts = entries["count"]
    word_ids, word_indices = np.unique(
        np.where(counts > 0, buckets << 32 | entries["rank"], _UNKNOWN),
        return_inverse=True,
    )
    unigram_log_probs = np.log10((counts + _BASE_SMOOTHING) / mass)
    encoded_fields = {
        "words": word_ids,
        "tokens": word_indices.astype(np.int32)[block["tokens"]],
        "n_known": arrays.segment_sums((counts > 0)[block["tokens"]], offsets),
        "base_score": arrays.segment_sums(
            unigram_log_probs[block["tokens"]], offsets, np.float64
        ),
    }
    return blocks.pack(number, block | encoded_fields)


def _extract_block_ngrams(
    block: Block, order: int, shards: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the word id columns and shard ids of a block's distinct n-grams, and each token's n-gram index."""
    word_ids = np.append(block["words"], _BEGIN).astype(np.uint64)
    columns, ngram_indices, contexts = [word_ids], block["tokens"], block["tokens"]
    for _ in range(order - 1):
        contexts = np.roll(contexts, 1)
        contexts[block["offsets"][:-1]] = len(word_ids) - 1
        first_word_indices, suffix_indices, ngram_indices = distinct_pairs(
            contexts, ngram_indices
        )
        columns = [
            word_ids[first_word_indices],
            *[column[suffix_indices] for column in columns],
        ]
    shard_ids = blocks.assign_buckets(
        arrays.mix64(columns[-2] * arrays.GOLDEN + columns[-1]), shards
    )
    return columns, shard_ids.astype(np.min_scalar_type(shards)), ngram_indices


def _send_ngrams(
    number: int, block: Block, model: PitmanYorConfig, shards: int
) -> Columns:
    columns, shard_ids, ngram_indices = _extract_block_ngrams(
        block, model.order, shards
    )
    shard_order = np.argsort(shard_ids, kind="stable")
    ngrams = np.empty(len(shard_ids), model.gram_type)
    for position, column in enumerate(columns):
        ngrams["words"][:, position] = column[shard_order]
    ngrams["count"] = np.bincount(
        ngram_indices[_training_token_mask(block)], minlength=len(shard_ids)
    )[shard_order]
    return blocks.send(number, shard_ids[shard_order], ngrams)


def _sum_scores(
    number: int,
    block: Block,
    received: _ReceivedRecords,
    model: PitmanYorConfig,
    shards: int,
    train_tokens: int,
) -> Columns:
    _, shard_ids, ngram_indices = _extract_block_ngrams(block, model.order, shards)
    n_tokens = np.diff(block["offsets"])
    ngram_scores = np.empty(len(shard_ids), np.float32)
    ngram_scores[np.argsort(shard_ids, kind="stable")] = received[0]["score"]
    doc_scores = arrays.segment_sums(
        ngram_scores[ngram_indices], block["offsets"], np.float64
    )
    return {
        "doc_id": blocks.id_column(block),
        "held_out": ~block["trains"],
        "n_tokens": n_tokens,
        "n_known": block["n_known"],
        "train_tokens": np.full(len(n_tokens), train_tokens),
        "base_score": block["base_score"],
        "score": doc_scores,
        "perplexity": 10 ** (-doc_scores / n_tokens),
    }


def score_documents(
    docs: DataFrame,
    model: PitmanYorConfig = PitmanYorConfig(),
    held_out: str = "held_out",
) -> DataFrame:
    """Train on the ``(doc_id, text)`` rows whose ``held_out`` column is false, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, the model's log10 probability ``score``, its
    ``perplexity``, and ``base_score``, a unigram baseline with add-0.1 smoothing. Words and contexts are identified
    by 64-bit hashes. Scores are deterministic for a given input and seed. For order 3 and above, task memory also
    scales with the number of distinct n-grams that end in the same two words.

    - A null or empty text contains only the end token. All unknown words share one probability. Task memory scales
      with the longest text. Without training rows, every word is unknown and scores are 0.
    - A null ``held_out`` is treated as true. Every input row is counted and produces one output row, even with a null
      or duplicate ``doc_id``. Empty input produces empty output.
    - Other columns are ignored.
    """
    texts = docs.select(
        doc_id(), text_or_empty(), F.col(held_out).eqNullSafe(False).alias("trains")
    )
    hashed_blocks, total_tokens = blocks.store_blocks(
        texts, _tokenise, "text", model.block_bytes
    )
    shards = blocks.bucket_count(total_tokens, model.shard_tokens)

    word_counts = ShuffleMessages(
        blocks.map_blocks(
            hashed_blocks.rows, partial(_send_words, buckets=shards), PARCEL_SCHEMA
        ),
        _WORD_COUNT_DTYPE,
        shards,
    )
    vocab_entries = Interim(
        blocks.by_bucket(word_counts, _rank_words, _MESSAGE_WITH_TOTALS_SCHEMA)
    )
    train_tokens, vocab_size = map(int, _collect_totals(vocab_entries, 2))
    assign_ids = partial(
        _assign_word_ids, mass=train_tokens + _BASE_SMOOTHING * (vocab_size + 1)
    )
    encoded_blocks = Interim(
        blocks.visit(
            hashed_blocks.rows,
            assign_ids,
            BLOCK_SCHEMA,
            ShuffleMessages(vocab_entries.rows, _VOCAB_ENTRY_DTYPE, shards),
        )
    ).rows
    hashed_blocks.discard()
    vocab_entries.discard()

    send_ngrams = partial(_send_ngrams, model=model, shards=shards)
    ngrams = ShuffleMessages(
        blocks.map_blocks(encoded_blocks, send_ngrams, PARCEL_SCHEMA),
        model.gram_type,
        shards,
    )
    scores = RestaurantFranchise(ngrams, shards, vocab_size, model).scores()
    sum_scores = partial(
        _sum_scores, model=model, shards=shards, train_tokens=train_tokens
    )
    return blocks.visit(
        encoded_blocks,
        sum_scores,
        _SCORE_SCHEMA,
        ShuffleMessages(scores.rows, SCORE, shards),
    )
