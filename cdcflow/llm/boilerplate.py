"""Line deduplication by per-host frequency, using only built-in DataFrame functions.

A line is boilerplate on a host if it appears in too large a fraction of that host's pages. The same line may be
content on another host. Hosts and lines are only counted, with partial aggregation before each shuffle. Regardless of
page count, a host's number of boilerplate lines is bounded by its mean lines per page divided by the ratio threshold.
They are therefore joined as one array per host. Spark broadcasts the arrays if they are all small; otherwise it can
split the skewed partition of a hot host.

The body of a widely copied article is also frequent, but it is not boilerplate, and removing it would leave fragments
that no longer look like duplicates. Near-duplicates therefore count as one page. They are detected by the prefixes
and suffixes of their paragraphs (long lines), since an edit rarely changes both.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.blocks import Interim
from cdcflow.llm.rows import unique_column_name, look_up, once, text_or_empty
from cdcflow.operators.joins import join_on

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_PARAGRAPH_BYTES, _END_BYTES = 100, 24


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, returning null if it is blank."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _fingerprint_pages(docs: DataFrame, host_col: str) -> DataFrame:
    """Return each row's ``host``, ``page`` hash, ``size``, line hashes, and paragraph sizes and prefix/suffix hashes."""

    def fingerprint_paragraph(line: Column) -> Column:
        data = line.cast("binary")
        hashes = [
            F.xxhash64(F.substring(data, start, _END_BYTES))
            for start in (1, -_END_BYTES)
        ]
        return F.struct(
            F.octet_length(line).alias("size"),
            hashes[0].alias("opening"),
            hashes[1].alias("closing"),
        )

    texts_df = docs.select(
        text_or_empty(host_col).alias("host"), text_or_empty()
    ).withColumn("all", F.split("text", "\n"))
    long_lines = F.filter("all", lambda line: F.octet_length(line) >= _PARAGRAPH_BYTES)
    return texts_df.select(
        "host",
        F.xxhash64("text").alias("page"),
        F.octet_length("text").alias("size"),
        F.transform("all", _line_hash).alias("lines"),
        F.transform(long_lines, fingerprint_paragraph).alias("paragraphs"),
    )


def _find_frequent_hashes_by_host(
    pages: DataFrame, hashes: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Collect the frequent ``hashes`` of each ``host`` into a sorted array column named ``frequent``."""
    # Append a null (the hash of a blank line) to every page, so the null group gives the host's page count.
    exploded_df = pages.select(
        "host",
        "page",
        F.explode(F.array_append(hashes, F.lit(None).cast("long"))).alias("hash"),
    )
    counts_df = exploded_df.groupBy("host", "hash").agg(
        F.count_distinct("page").alias("pages")
    )
    counts_df = Interim(counts_df.where(F.col("pages") >= min_pages)).rows
    host_totals_df = counts_df.where(F.col("hash").isNull()).select(
        "host", F.col("pages").alias("host_pages")
    )
    joined_df = join_on(
        counts_df.where(F.col("hash").isNotNull()), host_totals_df, ["host"]
    )
    frequent_df = joined_df.where(F.col("pages") / F.col("host_pages") > max_ratio)
    return Interim(
        frequent_df.groupBy("host").agg(
            F.sort_array(F.collect_list("hash")).alias("frequent")
        )
    ).rows


def _find_boilerplate_by_host(
    docs: DataFrame,
    host_col: str,
    max_ratio: float,
    min_pages: int,
    near_dup_ratio: float,
) -> DataFrame:
    def add_if_frequent(acc: Column, paragraph: Column) -> Column:
        prefix_match, suffix_match = (
            _sorted_array_contains(paragraph[field], F.col("frequent"))
            for field in ("opening", "closing")
        )
        return F.when(prefix_match | suffix_match, acc + paragraph["size"]).otherwise(
            acc
        )

    pages = Interim(_fingerprint_pages(docs, host_col))
    find_frequent = partial(
        _find_frequent_hashes_by_host, max_ratio=max_ratio, min_pages=min_pages
    )
    frequent_affixes_df = find_frequent(
        pages.rows, F.concat("paragraphs.opening", "paragraphs.closing")
    )
    shared_bytes = F.when(
        F.col("frequent").isNotNull(),
        F.aggregate("paragraphs", F.lit(0), add_if_frequent),
    )
    page_key = F.when(shared_bytes > near_dup_ratio * F.col("size"), 0).otherwise(
        F.col("page")
    )
    boilerplate_df = find_frequent(
        join_on(pages.rows, frequent_affixes_df, ["host"], "left").withColumn(
            "page", page_key
        ),
        F.col("lines"),
    )
    pages.discard()
    return boilerplate_df


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether a sorted, non-empty array contains ``value`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), step)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    steps = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0), F.lit(-1))
    return F.get(sorted_array, F.aggregate(steps, F.lit(0), advance)).eqNullSafe(value)


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
    count_as: str = "n_dropped_lines",
    near_dup_ratio: float = 2 / 3,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and record the number removed in the ``count_as`` column.

    A line is removed from all of a host's pages if it appears in more than ``max_ratio`` of them and in at least
    ``min_pages``. Lines are split on ``\\n`` and compared by a 64-bit hash after trimming whitespace.

    - Rows with the same host and text count as one page. So do all of a host's near-duplicates: pages with more than
      ``near_dup_ratio`` of their bytes in paragraphs with a frequent prefix or suffix. Set it to 1 to disable
      near-duplicate detection.
    - A line counts once per page, but every occurrence is removed. A line at exactly ``max_ratio`` is kept.
    - Blank lines are always kept. A null text stays null and counts as an empty page. A page containing only
      boilerplate becomes empty. A null host is treated as an empty string. Texts may have any length.
    - Each input row produces one output row, even with a null or duplicate ``doc_id``. Empty input gives empty output.
    - Other columns pass through. An existing ``count_as`` column is overwritten.
    """
    boilerplate_df = _find_boilerplate_by_host(
        docs, host_col, max_ratio, min_pages, near_dup_ratio
    )
    joined_df, lookup_col = look_up(
        docs,
        {"host": F.coalesce(F.col(host_col).cast("string"), F.lit(""))},
        boilerplate_df,
    )
    text = F.col("text").cast("string")
    boilerplate = F.col(lookup_col)["frequent"]
    content_col = unique_column_name("kept")

    def is_content(line: Column) -> Column:
        return boilerplate.isNull() | once(
            _line_hash(line),
            lambda line_hash: ~_sorted_array_contains(line_hash, boilerplate),
        )

    lines = F.split(text, "\n")
    num_dropped = F.coalesce(
        F.array_size(lines) - F.array_size(content_col), F.lit(0)
    ).cast("long")
    cleaned_df = joined_df.withColumn(content_col, F.filter(lines, is_content))
    return cleaned_df.withColumns(
        {"text": F.array_join(content_col, "\n"), count_as: num_dropped}
    ).drop(lookup_col, content_col)
