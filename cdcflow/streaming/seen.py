"""Deduplication state that tracks delivered changes, for both dense and sparse sequence numbers."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.operators.changes import with_source_table
from cdcflow.sources.folders import Folder

# Maps each source table to the number of low-order ``seq`` bits that one range spans.
RangeBits = Mapping[str, int]

_RANGE_BITS, _MOST_BITS = 16, 62
_HALF_RANGE = 1 << (_RANGE_BITS - 1)
_DELIVERIES_PER_RANGE = 2048
_QUANTILES, _MOST_TABLES = 32, 64
_RANGE_BITS_FILE = "seq_ranges.json"


def estimate_range_bits(records: DataFrame) -> RangeBits:
    """Estimate range widths for tables with sparse ``seq`` values, targeting ~2,000 deliveries in the densest ranges.

    Tables with too few records to estimate, or with any dense region, are omitted and keep the default width of 65,536.
    """
    probabilities = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    by_table = with_source_table(records).groupBy("source_table")
    seq_stats = by_table.agg(
        F.count("seq").alias("size"), F.percentile_approx("seq", probabilities, 1000)
    )
    large_tables = seq_stats.where(
        F.col("source_table").isNotNull() & (F.col("size") >= _DELIVERIES_PER_RANGE)
    )
    range_bits = {}
    for table, record_count, quantiles in (
        large_tables.orderBy(F.desc("size")).limit(_MOST_TABLES).collect()
    ):
        min_quantile_gap = min(high - low for low, high in pairwise(quantiles))
        range_bits[table] = (
            min_quantile_gap * _QUANTILES * _DELIVERIES_PER_RANGE // record_count
        ).bit_length() - 1
    return {
        table: min(num_bits, _MOST_BITS)
        for table, num_bits in range_bits.items()
        if num_bits > _RANGE_BITS
    }


def get_or_create_range_bits(records: DataFrame, checkpoint: str) -> RangeBits:
    """Load a checkpoint's fixed range widths. For a new checkpoint, estimate them from ``records`` and persist them."""
    folder = Folder(records.sparkSession, checkpoint)
    folder.make()
    if not folder.has(_RANGE_BITS_FILE):
        folder.create_text(
            _RANGE_BITS_FILE,
            json.dumps({} if folder.names() else estimate_range_bits(records)),
        )
    return json.loads(folder.read_text(_RANGE_BITS_FILE))


def get_extra_range_bits(range_bits: RangeBits, table: str) -> int:
    """Return how many bits wider a table's ranges are than the default for dense tables."""
    return range_bits.get(table, _RANGE_BITS) - _RANGE_BITS


def aggregate_seen_deliveries(
    records: DataFrame, range_bits: RangeBits | None = None
) -> DataFrame:
    """Return ``(source_table, seq)`` for every delivery seen so far in the ``seq`` ranges a micro-batch updates.

    This aggregation is for update mode, and neither column may be null. By default, the state has one entry per table
    and range of 65,536 values, using two bytes per delivery. With ``range_bits``, ranges are wider and use eight bytes
    per delivery. Range widths affect only cost. State never expires, so arbitrarily late duplicates are detected.
    """
    if range_bits:
        bits_by_table = [
            F.when(F.col("source_table") == table, num_bits)
            for table, num_bits in range_bits.items()
        ]
        range_id = F.call_function(
            "shiftright", F.col("seq"), F.coalesce(*bits_by_table, F.lit(_RANGE_BITS))
        )
        seqs_by_range = records.groupBy("source_table", range_id.alias("range")).agg(
            F.collect_list("seq").alias("numbers")
        )
        return seqs_by_range.select("source_table", F.explode("numbers").alias("seq"))
    offset = (F.pmod("seq", F.lit(1 << _RANGE_BITS)) - _HALF_RANGE).cast("smallint")
    by_range = records.groupBy(
        "source_table", F.shiftright("seq", _RANGE_BITS).alias("range")
    )
    offsets = by_range.agg(F.collect_list(offset).alias("places")).withColumn(
        "place", F.explode("places")
    )
    # Use bitwise OR because Spark may reorder an addition, which would then overflow in the lowest range.
    seq = F.shiftleft("range", _RANGE_BITS).bitwiseOR(F.col("place") + _HALF_RANGE)
    return offsets.select("source_table", seq.alias("seq"))
