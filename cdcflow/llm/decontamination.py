"""Benchmark decontamination that also detects questions repeated with different numbers, names or units.

Documents and benchmark items are normalized to lower-case words without punctuation, and to a *template* in which
each number, unit and name is one typed placeholder, regardless of its word count. Sliding windows over words and
templates are hash-joined. A template match counts only if its slots are consistent: wherever the benchmark item
repeats a value, the document repeats one too. Boilerplate shared by many items, such as an instruction, does not
identify any of them and is excluded from the join.

Very few corpus windows match, so a fixed-size Bloom filter prefilters them before the join. It has no false
negatives; a very large benchmark only increases the false positive rate.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm import arrays
from cdcflow.llm.blocks import Columns, Interim, map_slices
from cdcflow.llm.bloom import BloomFilter
from cdcflow.llm.rows import alias_columns, row_key, text_or_empty, exclude_by_key
from cdcflow.operators.joins import join_on
from cdcflow.operators.reshape import prefix_columns

logger = logging.getLogger(__name__)

# English numerals.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"""
# Units of length, mass, volume, time, money and proportion.
UNIT_WORDS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft
yard yards mile miles mph mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
ml l liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros usd eur gbp percent degree degrees"""
# Words that commonly start a sentence or question, so they are not treated as names when capitalized.
OPENING_WORDS = """a after all an and as at before but by calculate compute each every find for from he her his how i if
in it of on she so the then there they this to we what when where which who why with you"""

_NUMBER, _UNIT, _NAME = (
    np.uint64(kind * int(arrays.GOLDEN) % 2**64) for kind in (1, 2, 3)
)
# Separators allowed within a multi-word value, as in "Mary Ann", "twenty-five", "O'Neil", "1/2" and "9:30".
_IS_WORD_JOINER = np.isin(np.arange(256), list(b" -'/:"))
_SLICE_BYTES = 1 << 20
_WINDOW_SCHEMA = (
    "doc_id long, row_hash long, template long, is_template boolean, position long, first long, last long, "
    "hash long, values array<long>"
)
_DOCUMENT = ["doc_id", "row_hash"]
_ITEM = ["item_doc_id", "item_row_hash"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents against benchmark items.

    Each window has ``window`` tokens (words or placeholders). A template window needs ``min_literals`` literal words.

    An item's *distinctive* words are those outside any window shared by more than ``max_sharing`` distinct templates;
    if there are none, all its words are used. A document leaks an item if matching windows cover at least
    ``min_words`` of its distinctive words, or all of them if it has fewer. An item shorter than ``window`` forms a
    single window, and an item with fewer than ``min_literals`` words cannot be matched.
    """

    window: int = 8
    min_literals: int = 4
    min_words: int = 13
    max_sharing: int = 10


class _TokenizedTexts(NamedTuple):
    """The ``tokens`` to match, their underlying ``values``, and the index of each token's first word (``starts``)."""

    tokens: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def _hash_word_list(words: str) -> pa.Array:
    data = np.frombuffer(words.encode(), np.uint8)
    return pa.array(arrays.word_hashes(data, np.array([0, len(data)]))[0])


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask selecting letters, digits, and the periods and commas inside numbers."""
    is_digit = arrays.is_between(data, ord("0"), ord("9"))
    mask = (
        is_digit
        | arrays.is_between(data | np.uint8(0x20), ord("a"), ord("z"))
        | (data >= 0x80)
    )
    mask[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    )
    # Exclude U+0080 to U+00BF and U+2000 to U+20BF: typographic spaces, quotes, dashes and currency signs.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data == 0xE2)
    three_byte = three_byte[data[three_byte + 1] <= 0x82]
    mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return mask


def _find_word_spans(
    data: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find word spans with :func:`arrays.find_spans`, also splitting where a letter follows a digit, as in "5km"."""
    after_digits = np.flatnonzero(arrays.is_between(data[:-1], ord("0"), ord("9"))) + 1
    starts, ends, _ = arrays.find_spans(
        mask, np.append(offsets, after_digits[data[after_digits] > ord("9")])
    )
    return starts, ends, np.searchsorted(starts, offsets)


def _canonicalise(texts: pa.Array) -> tuple[_TokenizedTexts, _TokenizedTexts]:
    """Tokenize the texts both as lower-case words and as templates."""
    data, offsets = arrays.to_byte_buffers(texts)
    mask = _word_byte_mask(data)
    starts, ends, offsets = _find_word_spans(data, mask, offsets)
    raw_words = arrays.to_binary_array(
        data[mask], arrays.sizes_to_offsets(ends - starts)
    ).view(pa.large_string())
    lowered, bounds = arrays.to_byte_buffers(pc.utf8_lower(raw_words))
    words = arrays.hash_spans(lowered, bounds[:-1], bounds[1:])

    def is_in_word_list(word_list: str) -> np.ndarray:
        return pc.is_in(words, _hash_word_list(word_list)).to_numpy(False)

    first_bytes = data[starts]
    second_byte_differs = data.take(starts + 1, mode="clip") != lowered.take(
        bounds[:-1] + 1, mode="clip"
    )
    is_capitalized = (first_bytes != lowered[bounds[:-1]]) | (
        (first_bytes >= 0xC0) & second_byte_differs
    )
    is_number = arrays.is_between(first_bytes, ord("0"), ord("9")) | is_in_word_list(
        NUMBER_WORDS
    )
    # Treat "and" as part of the number in phrases such as "one hundred and five".
    pair_starts = np.flatnonzero(is_number[:-2] & is_number[2:])
    follows_scale = np.isin(
        words[pair_starts], _hash_word_list("hundred thousand million")
    )
    is_number[pair_starts + 1] |= follows_scale & np.isin(
        words[pair_starts + 1], _hash_word_list("and")
    )
    template = words.copy()
    template[is_capitalized & ~is_in_word_list(OPENING_WORDS)] = _NAME
    template[is_in_word_list(UNIT_WORDS)] = _UNIT
    template[is_number] = _NUMBER

    is_slot_start = np.ones(len(words) + 1, bool)
    repeats = np.flatnonzero(
        (template[1:] == template[:-1]) & (template[1:] != words[1:])
    )
    is_slot_start[repeats + 1] = (
        starts[repeats + 1] - ends[repeats] > 1
    ) | ~_IS_WORD_JOINER[data.take(ends[repeats], mode="clip")]
    is_slot_start[offsets] = True
    slots = np.flatnonzero(is_slot_start)
    values = arrays.segment_sums(words, slots, np.uint64)
    slot_offsets = np.searchsorted(slots, offsets)
    return _TokenizedTexts(
        words, words, np.arange(len(is_slot_start)), offsets
    ), _TokenizedTexts(template[slots[:-1]], values, slots, slot_offsets)


def _extract_windows(
    view: _TokenizedTexts, width: int, matching: MatchConfig, bloom: BloomFilter | None
) -> pa.Table:
    """Extract the document windows that pass ``bloom``, or the benchmark item windows if ``bloom`` is None."""
    hashes = arrays.window_hashes(view.tokens, width)
    is_template = view.tokens is not view.values
    starts = np.arange(len(hashes)) if bloom is None else bloom.passing(hashes)
    text_indices = np.searchsorted(view.offsets, starts, "right") - 1
    is_valid = starts + width <= view.offsets[text_indices + 1]
    token_indices = starts[:, None] + np.arange(width)
    if bloom is None:
        is_valid &= (
            np.minimum(np.diff(view.offsets)[text_indices], matching.window) == width
        )
    if is_template:
        n_literals = (view.tokens[token_indices] == view.values[token_indices]).sum(
            axis=1
        )
        is_valid &= (n_literals < width) & (n_literals >= matching.min_literals)
    starts = starts[is_valid]
    text_indices = text_indices[is_valid]
    first_word = view.starts[view.offsets[text_indices]]
    values = view.values[token_indices[is_valid]].ravel().view(np.int64)
    windows = {
        "text": text_indices,
        "is_template": np.full(len(starts), is_template),
        "position": starts - view.offsets[text_indices],
        "first": view.starts[starts] - first_word,
        "last": view.starts[starts + width] - first_word - 1,
        "hash": hashes[starts].view(np.int64),
        "values": arrays.to_list_array(values, np.arange(len(starts) + 1) * width),
    }
    return pa.table(windows)


def _extract_batch_windows(
    rows: pa.RecordBatch,
    matching: MatchConfig,
    widths: list[int],
    bloom: BloomFilter | None,
) -> Columns:
    _, template = views = _canonicalise(rows["text"])
    windows = pa.concat_tables(
        _extract_windows(view, width, matching, bloom)
        for view in views
        for width in widths
    )
    template_hashes = pa.array(
        arrays.segment_sums(
            arrays.mix64(template.tokens), template.offsets, np.uint64
        ).view(np.int64)
    )
    doc_columns = {
        "doc_id": rows["doc_id"],
        "row_hash": rows["row_hash"],
        "template": template_hashes,
    }
    window_columns = dict(zip(windows.column_names, windows.columns, strict=True))
    return {
        name: column.take(window_columns["text"])
        for name, column in doc_columns.items()
    } | window_columns


def _build_window_table(
    texts: DataFrame,
    matching: MatchConfig,
    widths: list[int],
    bloom: BloomFilter | None,
) -> DataFrame:
    keyed = texts.select(
        *alias_columns(row_key("text")),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    extract_windows = partial(
        _extract_batch_windows, matching=matching, widths=widths, bloom=bloom
    )
    return map_slices(keyed, extract_windows, _WINDOW_SCHEMA, "text", _SLICE_BYTES)


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    widths = list(
        range(min(matching.min_literals, matching.window), matching.window + 1)
    )
    return _build_window_table(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"),
        matching,
        widths,
        None,
    )


def _find_items_without_windows(benchmark: DataFrame, windows: DataFrame) -> DataFrame:
    return exclude_by_key(
        benchmark,
        {"row_hash": row_key("text")["row_hash"]},
        windows.select("row_hash").distinct(),
    )


def unmatchable_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``benchmark`` rows that can never match because they have fewer than ``min_literals`` words."""
    return _find_items_without_windows(
        benchmark, _build_benchmark_windows(benchmark, matching)
    )


def _filter_distinctive_windows(windows: DataFrame, max_sharing: int) -> DataFrame:
    """Keep item windows with distinctive words, adding those words' positions (``own``) and item total (``n_own``)."""
    common_flags = windows.groupBy("hash").agg(
        (F.count_distinct("template") > max_sharing).alias("is_common")
    )
    words = join_on(windows, common_flags, ["hash"]).repartition(*_DOCUMENT)
    words = words.withColumn("word", F.explode(F.sequence("first", "last")))
    by_item = Window.partitionBy(*_DOCUMENT)
    words = words.withColumn(
        "is_common", F.bool_or("is_common").over(Window.partitionBy(*_DOCUMENT, "word"))
    )
    distinctive = words.withColumn(
        "is_own", ~F.col("is_common") | F.bool_and("is_common").over(by_item)
    ).where("is_own")
    with_counts = distinctive.withColumn(
        "n_own", F.dense_rank().over(by_item.orderBy("word"))
    )
    with_counts = with_counts.withColumn("n_own", F.max("n_own").over(by_item))
    return with_counts.groupBy(*windows.columns, "n_own").agg(
        F.collect_list("word").alias("own")
    )


def _find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return one row per document and leaked item, with the item's ``matched_words`` count."""
    windows = Interim(_build_benchmark_windows(benchmark, matching).distinct()).rows
    if n_unmatchable := _find_items_without_windows(benchmark, windows).count():
        logger.warning(
            "%d benchmark items are too short to be found; unmatchable_items lists them",
            n_unmatchable,
        )
    item_windows = Interim(
        _filter_distinctive_windows(windows, matching.max_sharing)
    ).rows
    widths = sorted(
        width for (width,) in item_windows.select(F.size("values")).distinct().collect()
    ) or [matching.window]
    doc_windows = _build_window_table(
        docs, matching, widths, BloomFilter(item_windows)
    ).select(*_DOCUMENT, "position", "hash", "values")

    item_windows = prefix_columns(item_windows, "item_").withColumnRenamed(
        "item_hash", "hash"
    )
    pair_keys = [*_DOCUMENT, *_ITEM, "item_n_own"]
    aligned = (
        join_on(Interim(doc_windows.distinct()).rows, item_windows, ["hash"])
        .repartition(*pair_keys)
        .select(
            *pair_keys,
            F.struct(
                "item_is_template", F.col("position") - F.col("item_position")
            ).alias("shift"),
            (F.col("values") == F.col("item_values")).alias("is_verbatim"),
            F.inline(F.arrays_zip("values", "item_values", "item_own")),
        )
    )
    by_slot = Window.partitionBy(*pair_keys, "shift", "item_values")
    by_alignment = Window.partitionBy(*pair_keys, "shift")
    flagged = aligned.withColumn(
        "is_steady", F.min("values").over(by_slot) == F.max("values").over(by_slot)
    )
    flagged = flagged.withColumn(
        "is_consistent", F.bool_and("is_steady").over(by_alignment)
    )
    return (
        flagged.where(F.col("is_verbatim") | F.col("is_consistent"))
        .groupBy(*pair_keys)
        .agg(
            F.count_distinct("item_own").alias("matched_words"),
            F.bool_or(~F.col("is_verbatim")).alias("reparameterised"),
        )
        .where(
            F.col("matched_words") >= F.least("item_n_own", F.lit(matching.min_words))
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag each ``(doc_id, text)`` row as ``contaminated`` if it leaks an ``(item_id, text)`` row of ``benchmark``.

    Also returns the sorted ``item_ids``, the maximum ``matched_words`` across items, and whether any match is
    ``reparameterised``. Verbatim matching ignores case, punctuation and whitespace. A number starts with a digit or
    is an English numeral, and a name is any other capitalized word that isn't a common sentence opener. Consecutive
    words of the same type form one value, unless separated by punctuation.

    - A null or empty text, on either side, matches nothing. An item with a null id contaminates but isn't listed.
      Text length is unlimited. The ``min_words`` threshold is inclusive. Items that are too short to match are
      counted in a warning, and :func:`unmatchable_items` returns them.
    - Every input row produces one output row, even with a null or duplicate ``doc_id``. Empty input returns no
      rows, and an empty benchmark flags no documents.
    - Other columns are ignored.
    """
    matches = _find_leaked_items(docs, benchmark, matching).groupBy(*_DOCUMENT)
    matches = matches.agg(
        F.sort_array(F.collect_set("item_doc_id")).alias("item_ids"),
        F.max("matched_words").alias("matched_words"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return join_on(
        docs.select(*alias_columns(row_key("text"))),
        matches,
        _DOCUMENT,
        "left",
        match_nulls=True,
    ).select(
        "doc_id",
        F.col("matched_words").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("matched_words", F.lit(0)).alias("matched_words"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, preserving all columns."""
    return exclude_by_key(
        docs,
        row_key("text"),
        Interim(_find_leaked_items(docs, benchmark, matching).select(*_DOCUMENT)).rows,
    )
