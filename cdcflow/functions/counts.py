"""Null-safe aggregates and array sums that return 0 for empty or null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcflow.functions.names import as_column


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def total(value: Column | str) -> Column:
    """Return the 64-bit sum of the group, ignoring nulls."""
    return zero_if_null(F.sum(as_column(value)))


def array_sum(values: Column) -> Column:
    """Return the 64-bit sum of an integer array, ignoring nulls."""
    return zero_if_null(
        F.aggregate(
            values,
            F.lit(0).cast("bigint"),
            lambda acc, value: acc + zero_if_null(value),
        )
    )


def count_where(values: Column, predicate) -> Column:
    """Count the array elements that satisfy ``predicate``."""
    return zero_if_null(F.array_size(F.filter(values, predicate)))
