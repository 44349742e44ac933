"""Skew-resistant lag, lead and running aggregates per key.

A standard window sorts all rows for a key in one task, so a hot key becomes the job's bottleneck.
This module splits the ordering column into ranges of roughly equal row count and runs windows per key and
range. Only the first and last rows of each range are then combined to propagate values across boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cdcflow.functions.counts import zero_if_null

_RANGES_PER_PARTITION = 4
_MIN_RANGES = 32
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 20


def _range_count(df: DataFrame) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(num_partitions * _RANGES_PER_PARTITION, _MIN_RANGES), _MAX_RANGES)


def _search_boundaries(value: Column, bounds: Column, max_bounds: int) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value`` using binary search."""
    strides = F.lit([2**power for power in reversed(range(max_bounds.bit_length()))])

    def advance(offset: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, offset + stride - 1) <= value, offset + stride
        ).otherwise(offset)

    return F.aggregate(strides, F.lit(0), advance)


def range_partition_id(df: DataFrame, column: str) -> Column:
    """Return a range ID that splits ``df`` roughly evenly and is non-decreasing in a numeric or time ``column``.

    Computing the boundaries scans that column, so ``df`` should be cheap to read, such as the stored
    feed before decoding. The resulting expression can be reused on any table that has the column.
    Nulls are assigned to range 0.
    """
    num_ranges = _range_count(df)
    value = F.col(column).cast("double")
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    bounds = sorted(
        set(
            df.select(value.alias("value")).approxQuantile(
                "value", probabilities, 0.25 / num_ranges
            )
        )
    )
    if not bounds:
        return F.lit(0)
    return _search_boundaries(
        value,
        F.expr("array(" + ",".join(f"{bound!r}D" for bound in bounds) + ")"),
        num_ranges,
    )


def composite_range_partition_id(df: DataFrame, columns: Sequence[str]) -> Column:
    """:func:`range_number` for an order by several columns of any type, whose first may be full of ties.

    The cuts come from a sample of fixed size, which takes a second scan of ``df``.
    """
    num_ranges = _range_count(df)
    values = df.select(F.struct(*columns).alias("value"))
    sample = values.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(values.count(), 1)), seed=0
    )
    sorted_values = F.sort_array(F.collect_list("value"))
    stride = F.ceil(F.count("*") / num_ranges)
    bounds_json = sample.agg(
        F.to_json(F.filter(sorted_values, lambda _, index: index % stride == 0))
    ).collect()[0][0]
    bounds = F.from_json(F.lit(bounds_json), ArrayType(values.schema["value"].dataType))
    return _search_boundaries(F.struct(*columns), F.sort_array(bounds), num_ranges)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    range_id: Column,
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``. With no keys, the window is global.

    Each mapping is from output column to source column: ``previous`` for lag and ``following`` for lead (null
    at the ends), ``sums`` and ``maxima`` for running aggregates up to and including the current row.
    ``range_id`` must be non-decreasing in ``order`` (see :func:`range_partition_id`) and doesn't otherwise
    affect the result. The input is read and shuffled once, and range boundary rows are shuffled once more.
    Running aggregates are propagated back to every row in a range, which requires two more shuffles.
    """
    previous, following, sums, maxima = (
        previous or {},
        following or {},
        sums or {},
        maxima or {},
    )
    aggs = {name: (F.sum, source) for name, source in sums.items()} | {
        name: (F.max, source) for name, source in maxima.items()
    }
    is_first = F.col("_row") == 1
    is_last = F.col("_is_last")

    w_range = Window.partitionBy(*keys, "_range").orderBy(*order)
    w_running = w_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial = df.withColumn("_range", range_id).withColumns(
        {
            "_row": F.row_number().over(w_range),
            "_is_last": F.lead("_range").over(w_range).isNull(),
        }
        | {name: F.lag(source).over(w_range) for name, source in previous.items()}
        | {name: F.lead(source).over(w_range) for name, source in following.items()}
        | {
            name: agg_fn(source).over(w_running)
            for name, (agg_fn, source) in aggs.items()
        }
    )

    w_merge = Window.partitionBy(*keys, "_lane").orderBy("_range", "_row")
    w_prior = w_merge.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {name: f"_carried_{name}" for name in aggs}
    is_boundary = is_first | is_last
    merge_input = partial if aggs else partial.where(is_boundary)
    merged = merge_input.withColumn(
        "_lane", F.when(is_boundary, -1).otherwise(F.col("_range"))
    ).withColumns(
        {
            name: F.when(is_first, F.lag(src).over(w_merge)).otherwise(F.col(name))
            for name, src in previous.items()
        }
        | {
            name: F.when(is_last, F.lead(src).over(w_merge)).otherwise(F.col(name))
            for name, src in following.items()
        }
        | {
            carry_cols[name]: agg_fn(F.when(is_last, F.col(name))).over(w_prior)
            for name, (agg_fn, _) in aggs.items()
        }
    )

    if aggs:
        w_fill = (
            Window.partitionBy(*keys, "_range")
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        merged = merged.withColumns(
            {
                name: zero_if_null(name)
                + zero_if_null(F.first(carry_cols[name]).over(w_fill))
                for name in sums
            }
            | {
                name: F.greatest(F.col(name), F.first(carry_cols[name]).over(w_fill))
                for name in maxima
            }
        )
    merged = merged.drop("_lane", *carry_cols.values())
    return (merged if aggs else merged.unionByName(partial.where(~is_boundary))).drop(
        "_range", "_row", "_is_last"
    )
