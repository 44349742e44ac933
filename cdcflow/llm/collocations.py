"""Collocation mining by streaming over sorted phrase counts (Heafield et al., 2013).

A collocation is a phrase whose parts rarely occur apart. The counts for each phrase length form a stream. When the
streams are merged in *prefix order*, every phrase follows its prefixes with no other phrase of their lengths in
between. One cursor per stream therefore always points to the phrase's prefix of that length and provides its left
counts. An additional stream keys each phrase by its longest proper prefix, in ascending count order, so the row just
before a phrase is its most frequent extension. *Suffix order* gives the right counts and left extensions likewise.

No lookups or hash tables are needed: Spark sorts the streams externally in equal-sized range partitions, and only
the cursors at partition boundaries carry over. Even a word that starts a third of all phrases causes no data skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.blocks import Interim
from cdcflow.llm.phrase_counts import count_phrases
from cdcflow.operators.keyed import top_per_key
from cdcflow.operators.ordered import composite_range_partition_id, with_window_columns

_SCORE_SCALE = 1_000_000
_RANKING_SALT_BUCKETS = 64
_SCAN_SORT_COLUMNS = ["key", "is_own", "count", "phrase"]


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have 2 to ``max_words`` words and at least ``min_count`` occurrences. A candidate is dropped if a
    longer one containing it accounts for at least ``absorbed_percent`` of its occurrences. At most ``top`` results
    are returned per language.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    top: int = 2000


def _build_prefix_key(words: Column, n_words: Column) -> Column:
    """Join the first ``n_words`` words, each followed by a space, so a phrase's extensions sort directly after it."""
    return F.array_join(F.array_append(F.slice(words, 1, n_words), ""), " ")


def _add_subphrase_counts(
    counts: DataFrame, words: Column, side: str, max_words: int
) -> DataFrame:
    """Add subphrase and extension counts in a single scan sorted by ``words``.

    The array column ``side`` holds the counts of the prefixes of ``words`` of length 0, 1, 2 and so on.
    ``<side>_longer`` holds the highest count of any candidate that extends ``words`` by one word.
    """
    length = F.col("length")
    phrases = counts.withColumns(
        {"key": _build_prefix_key(words, length), "is_own": F.lit(True)}
    )
    extensions = counts.where(length > 2).withColumns(
        {"key": _build_prefix_key(words, length - 1), "is_own": F.lit(False)}
    )
    entries = {
        f"entry{n}": F.when(F.col("is_own") & (length == n), F.struct("key", "count"))
        for n in range(max_words)
    }
    streams = phrases.union(extensions).withColumns(
        entries | {"offered": F.when(~F.col("is_own"), F.col("count"))}
    )

    cursors = {f"cursor{n}": f"entry{n}" for n in range(max_words)}
    partition_id = composite_range_partition_id(streams, ["lang", *_SCAN_SORT_COLUMNS])
    extension_col = f"{side}_longer"
    merged = with_window_columns(
        streams,
        ["lang"],
        _SCAN_SORT_COLUMNS,
        partition_id,
        previous={extension_col: "offered"},
        maxima=cursors,
    )
    subphrase_counts = F.array(*[F.col(cursor)["count"] for cursor in cursors]).alias(
        side
    )
    return Interim(
        merged.where("is_own").select(*counts.columns, subphrase_counts, extension_col)
    ).rows


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that multiplication cannot overflow."""
    return count.cast("decimal(20)")


def _min_split_score() -> Column:
    def score_split(k: Column) -> Column:
        left = F.col("left")[k]
        right = F.col("right")[F.col("length") - k]
        score = F.call_function(
            "div",
            _widen_count(F.col("count")) * (2 * _SCORE_SCALE),
            _widen_count(left) + _widen_count(right),
        )
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    return F.array_min(
        F.transform(F.sequence(F.lit(1), F.col("length") - 1), score_split)
    )


def rank_collocations(
    counts: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Like :func:`mine_collocations`, but takes the output of ``count_phrases``, which includes every subphrase."""
    words = F.split("phrase", " ")
    count = F.col("count")
    with_suffix_counts = _add_subphrase_counts(
        counts, F.reverse(words), "right", config.max_words
    )
    merged = _add_subphrase_counts(with_suffix_counts, words, "left", config.max_words)

    # Checking one-word extensions is sufficient, because longer extensions cannot be more frequent.
    max_extension_count = F.greatest("left_longer", "right_longer", F.lit(0))
    is_not_subsumed = (
        _widen_count(max_extension_count) * 100
        < _widen_count(count) * config.absorbed_percent
    )
    scored = merged.where((F.col("length") > 1) & is_not_subsumed).withColumn(
        "cut", _min_split_score()
    )
    scored = scored.select(
        "lang", "phrase", count.alias("a"), "cut.*", F.col("left")[0].alias("n")
    )

    # Take the top N per salt bucket before ranking per language, so no single task sorts a whole language.
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = scored.withColumn(
        "lane", F.crc32(F.col("phrase").cast("binary")) % _RANKING_SALT_BUCKETS
    )
    top_per_bucket = top_per_key(
        salted, ["lang", "lane"], sort_order, config.top, "rank"
    )
    ranked = top_per_key(top_per_bucket, ["lang"], sort_order, config.top, "rank")
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per language in ``(lang, text)`` rows, with a 1-based ``rank``.

    A ``phrase`` occurs ``a`` times among the language's ``n`` words. Splitting it in two gives subphrases that occur
    ``l`` and ``r`` times, and the ``score`` is Dice's coefficient ``2a / (l + r)`` in millionths, rounded down. The
    lowest-scoring split is used. All arithmetic is exact. See ``count_phrases`` for the tokenization rules.

    - Ties between splits go to the first. Ranking ties are broken by ``a``, then by the phrase's UTF-8 bytes.
      Thresholds are inclusive: a phrase at ``min_count`` is a candidate, and one at ``absorbed_percent`` is dropped.
    - A null text is treated as empty and a null language as ``und``. Text length is unlimited, and rows are not
      deduplicated. A language without candidates, or an empty table, produces no rows.
    - Other columns are ignored.
    """
    return rank_collocations(
        count_phrases(docs, config.max_words, config.min_count), config
    )
