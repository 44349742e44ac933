"""Grouping misspelt words under the much more frequent word that they are one error away from.

One error leaves one half of a word intact. So the vocabulary is sharded by each half, and every shard builds a
:mod:`cdcflow.llm.fm_index` of its words, matches that half exactly and extends across the other allowing one error.
Only true links leave a shard, and a word has at most its length times the alphabet of those.

Where very many words share a half, the same reasoning splits them further: the error lies in one half of the rest,
and the other joins the shard's key. So no shard is hot, and no link is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.counts import zero_if_null, total
from cdcflow.llm import arrays
from cdcflow.llm.blocks import Interim, bucket_count
from cdcflow.llm.fm_index import WordIndex
from cdcflow.llm.rows import doc_id, text_or_empty
from cdcflow.operators.joins import join_on

# The ASCII letters and the upper quarter of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds and task sizing for spelling variant detection.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. A preferred form must be at least
    ``ratio`` times as frequent as its variant. The other fields control task size and don't affect the result.
    """

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10
    shard_letters: int = 1_000_000
    group_words: int = 20_000

    def __post_init__(self) -> None:
        if self.ratio < 2 or self.min_length < 1:
            raise ValueError(
                "A form must be more frequent than its variant, and a word can't be empty"
            )


def word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Texts may have any length; null or empty ones yield no words. Duplicate rows and rows with a null id are processed
    normally. Empty input produces empty output. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{LETTER}{{{min_length},}}"), 0
    )
    word = F.col("word")
    is_ascii = F.octet_length(word) == F.length(word)
    lowercased = F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )
    return docs.select(doc_id(), F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def _bisect_routes(routes: DataFrame) -> DataFrame:
    """Split each route into one row per non-empty half of ``[low, high)``, the range that may contain the edit."""
    low = F.col("low")
    high = F.col("high")
    length = F.col("length")
    middle = F.shiftright(low + high, 1)
    halves = F.array(
        F.struct(low, middle.alias("high")), F.struct(middle.alias("low"), high)
    )
    group_key = F.xxhash64(
        length, low, high, F.left("word", low), F.right("word", length - high)
    )
    return (
        routes.select("word", "n", length, F.inline(halves))
        .where(low < high)
        .withColumn("group", group_key)
    )


def _build_routes(vocabulary: DataFrame, max_group_size: int) -> tuple[DataFrame, int]:
    """Route each word to every ``group`` where a query must find it. Return the routes and their total letter count.

    A word is both a query of its own ``length`` and a candidate match for queries one character longer. Words in a
    group are identical outside the range that may contain the edit.
    """
    word_length = F.length("word")
    with_lengths = vocabulary.select(
        "word", "n", F.explode(F.array(word_length, word_length + 1)).alias("length")
    )
    pending = with_lengths.withColumns({"low": F.lit(0), "high": F.col("length")})
    final_routes = []
    total_letters = 0
    while True:
        routes = _bisect_routes(pending)
        can_split = F.col("high") - F.col("low") > 1
        hot_groups = Interim(
            routes.where(can_split)
            .groupBy("group")
            .count()
            .where(F.col("count") > max_group_size)
        ).rows
        final_routes.append(join_on(routes, hot_groups, ["group"], "left_anti"))
        total_letters += final_routes[-1].agg(total(word_length + 1)).collect()[0][0]
        if hot_groups.isEmpty():
            return reduce(DataFrame.union, final_routes), total_letters
        pending = join_on(routes, hot_groups, ["group"], "left_semi")


def _search_shard(routes: pa.Table) -> pa.Table:
    group_ids = arrays.distinct(routes["group"].to_numpy())[1]
    is_query = routes["is_query"].to_numpy()
    can_match = ((np.bincount(group_ids) > 1) & (np.bincount(group_ids, is_query) > 0))[
        group_ids
    ]
    routes, is_query = routes.filter(can_match), is_query[can_match]

    encoded = routes["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    exact_left = routes["exact_left"].to_numpy()
    counts = np.zeros(len(words), np.int64)
    index = WordIndex(words)
    counts[word_ids] = routes["n"].to_numpy()
    matches = [
        index.near(word_ids[is_query & (exact_left == side)], side)
        for side in (True, False)
    ]
    a, b = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(
        {"a": words.take(a), "n_a": counts[a], "b": words.take(b), "n_b": counts[b]}
    )


def find_near_words(
    vocabulary: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Pair each ``word`` in distinct ``(word, n)`` rows with every ``near`` word and its count ``near_n``.

    Two words are near if they differ by exactly one inserted, deleted or substituted code point.
    """
    routes, total_letters = _build_routes(vocabulary, config.group_words)
    sharded = routes.select(
        "word",
        "n",
        "group",
        (F.length("word") == F.col("length")).alias("is_query"),
        (F.col("low") >= F.shiftright("length", 1)).alias("exact_left"),
        F.pmod("group", F.lit(bucket_count(total_letters, config.shard_letters))).alias(
            "shard"
        ),
    )
    matches = sharded.groupBy("shard").applyInArrow(
        _search_shard, "a string, n_a long, b string, n_b long"
    )

    def build_pair(source: str, target: str) -> Column:
        return F.struct(
            F.col(source).alias("word"),
            F.col(target).alias("near"),
            F.col(f"n_{target}").alias("near_n"),
        )

    # Substitutions are found in both directions, but deletions only from the longer word, so add the reverse pair.
    is_deletion = F.length("a") > F.length("b")
    pairs = F.when(is_deletion, F.array(build_pair("a", "b"), build_pair("b", "a")))
    return (
        matches.select(F.inline(pairs.otherwise(F.array(build_pair("a", "b")))))
        .repartition("word")
        .distinct()
    )


def _resolve_canonical_forms(forms: DataFrame) -> DataFrame:
    """Resolve each word to its root form by pointer jumping. Counts grow geometrically, so chains are short."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        next_roots = roots.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = Interim(join_on(roots, next_roots, ["root"], "left")).rows
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return roots


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Group the words in the ``word`` column, one row per occurrence, by canonical spelling.

    Returns each ``word`` that meets the length and frequency thresholds, its count ``n`` and its number of near words
    ``n_near``. Its ``form``, with count ``form_n``, is the most frequent near word if that is at least ``ratio`` times
    as frequent, and null otherwise. ``root`` is the end of the chain of forms and identifies the group.

    - Ties between equally frequent near words go to the first in code-point order. The ratio threshold is inclusive.
    - Null and empty words are ignored, and duplicate rows count as additional occurrences. Invalid UTF-8 is replaced
      with U+FFFD. Words may have any length. Empty input produces empty output.
    - Other columns are ignored.
    """
    words = occurrences.select(
        F.make_valid_utf8(F.col("word").cast("string")).alias("word")
    )
    word_counts = words.groupBy("word").agg(
        F.count_if(F.length("word") >= config.min_length).alias("n")
    )
    vocabulary = Interim(word_counts.where(F.col("n") >= max(config.min_count, 1))).rows

    best = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best")
    best_matches = (
        find_near_words(vocabulary, config)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), best)
    )
    form = F.when(F.expr(f"best.near_n div {config.ratio} >= n"), F.col("best"))
    with_forms = join_on(vocabulary, best_matches, ["word"], "left").select(
        "word",
        form["near"].alias("form"),
        "n",
        zero_if_null("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    with_forms = Interim(with_forms).rows
    with_roots = join_on(
        with_forms,
        _resolve_canonical_forms(with_forms.where(F.col("form").isNotNull())),
        ["word"],
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def spelling_variants(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Apply :func:`group_variants` to the :func:`word_occurrences` of ``(doc_id, text)`` rows."""
    return group_variants(word_occurrences(docs, config.min_length), config)
