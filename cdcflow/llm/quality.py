"""Quality filtering with count-based heuristics and perplexity under two modified Kneser-Ney models of the corpus.

:mod:`cdcflow.llm.word_model` models n-grams over each language's full vocabulary, and :mod:`cdcflow.llm.class_model`
models n-grams of word shapes. Unusually low perplexity for a language indicates a list, a table, spam or
boilerplate; unusually high perplexity indicates noise or another language. Both are rejected.

A model memorises its training data: noise would look normal, and heavily duplicated text too predictable. Each
model is therefore fitted twice, on one fold of the corpus at a time, and scores the held-out fold. Folds are assigned
by MinHash. Each group of exact and near duplicates contributes one representative to the models and the perplexity
bands, so that no group can skew them. Its duplicates are still scored, in the same fold as the representative.

The texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import arrays, blocks
from cdcflow.llm.blocks import (
    PARCEL_SCHEMA,
    Block,
    Columns,
    Interim,
    ShuffleMessages,
    MaterializedResult,
    ReceivedRecords,
)
from cdcflow.llm.class_model import KneserNey, fit_kneser_ney, find_frequent_words
from cdcflow.llm.rows import alias_columns, row_key, text_or_empty, exclude_by_key
from cdcflow.llm.word_blocks import BlockCorpus, TokenizedTexts, store_words
from cdcflow.llm.word_model import BLOCK_BYTES, held_out_perplexities
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import first_by_key

NUM_FOLDS = 2

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = whitespace.encode() + bytes(range(0x80, 0xC0))
_SHINGLE_WIDTH = 5
_SKETCH_SIZE = 16
_BINS_PER_DECADE = 2000
_ROW_KEY_COLUMNS = ["block", "row"]
_PERPLEXITY_COLUMNS = ("perplexity", "word_perplexity")
_FOLD_ASSIGNMENT_DTYPE = np.dtype([("half", "u1"), ("is_copy", "?")])
_METRICS_SCHEMA = (
    "block long, row long, doc_id long, row_hash long, lang string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, sketch array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, the n-gram ``order``, and the allowed perplexity range ``below`` and ``above`` the median.

    The median is computed per language. Distances are in standard deviations of the log10 perplexity, estimated
    from the interquartile range and floored at ``min_deviation``. The band widens for texts under ``steady_words``
    words, whose perplexity has higher variance. Good text may quote a passage shared with other documents, so the
    word model uses a looser lower bound: ``min_word_share`` times the median log10 perplexity.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 3
    below: float = 6.0
    above: float = 8.0
    min_deviation: float = 0.02
    steady_words: int = 100
    min_word_share: float = 0.2


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_characters(rows: pa.RecordBatch) -> Block:
    """Return the row identifiers and raw-text counts that cannot be recovered from a block's tokenised words."""
    texts = rows["text"].cast(pa.binary()).to_pylist()
    return blocks.id_fields(rows["doc_id"]) | {
        "row_hash": rows["row_hash"].to_numpy(),
        "word_chars": np.array(
            [len(text.translate(None, _IGNORED_BYTES)) for text in texts], np.int32
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            np.int32,
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
    }


def _compute_text_metrics(number: int, block: Block) -> Columns:
    """Compute each text's counts and a bottom-k sketch of its distinct shingle hashes for near-duplicate detection."""
    word_hashes = arrays.mix64(block["vocabulary"]).take(block["words"])
    offsets = block["offsets"]
    shingles = arrays.window_hashes(word_hashes, _SHINGLE_WIDTH).view(np.int64)
    is_repeated = np.zeros(len(word_hashes), bool)
    sketches = []
    for start, end in zip(
        offsets[:-1].tolist(),
        np.maximum(offsets[1:] - _SHINGLE_WIDTH + 1, offsets[:-1]).tolist(),
    ):
        doc_shingles = np.sort(shingles[start:end])
        is_duplicate = doc_shingles[1:] == doc_shingles[:-1]
        if is_duplicate.any():
            is_repeated[start:end] = arrays.find_sorted(
                doc_shingles[1:][is_duplicate], shingles[start:end]
            )[1]
            doc_shingles = np.delete(doc_shingles, np.flatnonzero(is_duplicate))
        sketches.append(doc_shingles[:_SKETCH_SIZE])
    is_covered = is_repeated.copy()
    for shift in range(1, _SHINGLE_WIDTH):
        is_covered[shift:] |= is_repeated[:-shift]
    return {
        **blocks.numbered_ids(number, block),
        **{
            name: block[name]
            for name in ("row_hash", "word_chars", "n_symbols", "n_dup_lines")
        },
        "lang": arrays.to_binary_array(block["names"], block["bounds"]).view(
            pa.large_string()
        ),
        "n_words": np.diff(offsets),
        "n_repeat_words": arrays.segment_sums(is_covered, offsets),
        "sketch": pa.array(sketches, pa.list_(pa.int64())),
    }


def _assign_folds(stored: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each row's counts, its ``base_failed`` and ``is_copy`` flags, and its fold (``half``).

    Texts are ordered by hash, with those that pass the base rules first. A text is a duplicate if at least half of
    its sketch appears in earlier texts of the same language, and it is assigned to the fold with the most matches.
    A single MinHash value is not enough: in a large group, hundreds of near duplicates have their minimum shingle
    hash in an edited region. Among rows with identical text, all but one are also marked as duplicates.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = Interim(
        blocks.map_blocks(stored, _compute_text_metrics, _METRICS_SCHEMA)
    ).rows
    metrics = metrics.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )
    fold = F.pmod(F.coalesce(F.get("sketch", 0), F.lit(0)), F.lit(NUM_FOLDS))
    texts = metrics.select(
        "row_hash",
        F.struct(*_ROW_KEY_COLUMNS).alias("place"),
        "lang",
        "base_failed",
        "sketch",
    )
    texts = Interim(
        first_by_key(texts, ["row_hash"], ["place"]).withColumn("half", fold)
    ).rows

    shingles = texts.select(
        F.struct("base_failed", "row_hash", "half").alias("own"),
        "lang",
        F.explode("sketch"),
    )
    shingles = shingles.select("own", F.xxhash64("lang", "col").alias("window"))
    first_seen = shingles.groupBy("window").agg(
        F.min("own").alias("first"), F.count("*").alias("texts")
    )
    overlaps = join_on(
        shingles, Interim(first_seen.where("texts > 1")).rows, ["window"]
    ).where("first != own")
    overlaps = overlaps.groupBy("own.row_hash").agg(
        F.count("*").alias("borrowed"), F.mode("first.half", True).alias("their_half")
    )
    is_duplicate = F.coalesce(2 * F.col("borrowed") >= F.size("sketch"), F.lit(False))
    assignments = join_on(texts, overlaps, ["row_hash"], "left").select(
        "row_hash",
        F.when(~is_duplicate, F.col("place")).alias("original"),
        F.when(is_duplicate, F.col("their_half"))
        .otherwise(F.col("half"))
        .alias("half"),
    )
    with_folds = join_on(metrics.drop("sketch"), assignments, ["row_hash"])
    return with_folds.withColumn(
        "is_copy", ~F.col("original").eqNullSafe(F.struct(*_ROW_KEY_COLUMNS))
    ).drop("original")


def _send_fold_assignments(metrics: DataFrame) -> ShuffleMessages:
    def build_messages(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        assignments = blocks.records(
            _FOLD_ASSIGNMENT_DTYPE,
            **{name: rows[name].to_numpy() for name in _FOLD_ASSIGNMENT_DTYPE.names},
        )
        return pa.table(
            blocks.send(0, rows["block"].to_numpy(), assignments), schema=arrow_schema
        )

    arrow_schema = blocks.as_arrow_schema(PARCEL_SCHEMA)
    by_block = metrics.select(*_ROW_KEY_COLUMNS, *_FOLD_ASSIGNMENT_DTYPE.names).groupBy(
        "block"
    )
    return ShuffleMessages(
        Interim(by_block.applyInArrow(build_messages, PARCEL_SCHEMA)).rows,
        _FOLD_ASSIGNMENT_DTYPE,
    )


def _score_with_class_model(
    number: int, block: Block, roles: ReceivedRecords, models: list[KneserNey]
) -> Columns:
    """Compute each text's perplexity under the class model for its fold."""
    fold_ids = roles[0]["half"]
    scores = np.empty(len(fold_ids))
    for fold, model in enumerate(models):
        scores[fold_ids == fold] = model.perplexities(
            TokenizedTexts.of(block, fold_ids == fold)
        )
    return {
        "block": np.full(len(fold_ids), number),
        "row": np.arange(len(fold_ids)),
        "perplexity": scores,
    }


def _split_fold(corpus: BlockCorpus, fold: int) -> tuple[BlockCorpus, BlockCorpus]:
    """Return the training set (the other fold, deduplicated) and the held-out set (all texts in ``fold``)."""
    train = replace(
        corpus, choose=lambda roles: (roles["half"] != fold) & ~roles["is_copy"]
    )
    return train, replace(corpus, choose=lambda roles: roles["half"] == fold)


def _compute_quality_scores(docs: DataFrame, rules: QualityRules) -> DataFrame:
    rows = docs.select(
        *alias_columns(row_key("lang", "text")), text_or_empty("lang"), text_or_empty()
    )
    stored, corpus = store_words(rows, BLOCK_BYTES, _count_characters)
    metrics = MaterializedResult(
        docs.sparkSession, partial(_assign_folds, stored.rows, rules)
    ).rows
    corpus = replace(
        corpus, size=corpus.size // NUM_FOLDS, roles=_send_fold_assignments(metrics)
    )
    frequent_words = find_frequent_words(
        replace(corpus, choose=lambda roles: ~roles["is_copy"])
    )
    splits = [_split_fold(corpus, fold) for fold in range(NUM_FOLDS)]
    models = [fit_kneser_ney(train, frequent_words, rules.order) for train, _ in splits]
    score_block = partial(_score_with_class_model, models=models)
    class_scores = blocks.visit(
        corpus.blocks,
        score_block,
        "block long, row long, perplexity double",
        corpus.roles,
    )
    word_scores = reduce(
        DataFrame.union,
        [held_out_perplexities(*split, rules.order) for split in splits],
    )
    return metrics.join(class_scores, _ROW_KEY_COLUMNS).join(
        word_scores, _ROW_KEY_COLUMNS
    )


def _compute_language_stats(scores: DataFrame, min_deviation: float) -> DataFrame:
    """Estimate the median and standard deviation of both log10 perplexities per language.

    The values are binned, so each task shuffles only a small histogram per language regardless of its row count.
    """
    agg_exprs = []
    for prefix in ("", "word_"):
        quartiles = F.percentile(
            F.round(F.log10(f"{prefix}perplexity") * _BINS_PER_DECADE),
            [0.25, 0.5, 0.75],
        )
        q1, median, q3 = (quartiles[i] / _BINS_PER_DECADE for i in range(3))
        deviation = F.greatest((q3 - q1) / 1.349, F.lit(min_deviation))
        agg_exprs += median.alias(f"{prefix}median"), deviation.alias(
            f"{prefix}deviation"
        )
    return scores.groupBy("lang").agg(*agg_exprs)


def is_in_bands() -> Column:
    """Return a predicate that checks whether both perplexities lie within their bands, bounds inclusive."""
    return F.expr(
        " AND ".join(
            f"{name} BETWEEN min_{name} AND max_{name}" for name in _PERPLEXITY_COLUMNS
        )
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    scores = MaterializedResult(
        docs.sparkSession, partial(_compute_quality_scores, docs, rules)
    ).rows
    stats = Interim(
        _compute_language_stats(
            scores.where("NOT base_failed AND NOT is_copy"), rules.min_deviation
        )
    ).rows
    length_factor = F.sqrt(
        F.greatest(rules.steady_words / (F.col("n_words") + 1), F.lit(1))
    )
    class_stddev = F.col("deviation") * length_factor
    word_stddev = F.col("word_deviation") * length_factor
    with_bands = join_on(scores, stats, ["lang"], "left").withColumns(
        {
            "min_perplexity": F.pow(10, F.col("median") - rules.below * class_stddev),
            "max_perplexity": F.pow(10, F.col("median") + rules.above * class_stddev),
            "min_word_perplexity": F.pow(
                10, F.col("word_median") * rules.min_word_share
            ),
            "max_word_perplexity": F.pow(
                10, F.col("word_median") + rules.above * word_stddev
            ),
        }
    )
    return with_bands.withColumn("kept", ~F.col("base_failed") & is_in_bands())


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a pass/fail flag for each ``(doc_id, lang, text)`` row.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in five-word shingles that occur more than once). ``base_failed`` flags too few words or too many repeated ones.
    A document is ``kept`` if it passes those rules, and both its class-model ``perplexity`` and its
    ``word_perplexity`` are within its language's bands. The bands are computed from the texts that pass the base
    rules, excluding duplicates (``is_copy``).

    - Band bounds are inclusive.
    - A null text is treated as empty and fails the base rules. A null language is treated as the empty string.
      A language with no passing text has null bands. Texts may have any length.
    - Each input row produces one output row, even with a null or duplicate ``doc_id``; empty input gives empty output.
    - Other columns are ignored.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    band_cols = [
        prefix + name for name in _PERPLEXITY_COLUMNS for prefix in ("", "min_", "max_")
    ]
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "lang", *band_cols, "is_copy"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    return exclude_by_key(
        docs,
        row_key("lang", "text"),
        _apply_quality_rules(docs, rules).where(~F.col("kept")),
    )
