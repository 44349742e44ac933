"""Helpers for joining results back to their source rows, regardless of what other columns those rows have."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def row_key(*column_names: str) -> dict[str, Column]:
    """Build a join key from ``doc_id`` and a hash of the given columns.

    IDs may be null or duplicated; rows with the same key are treated identically.
    """
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "row_hash": F.xxhash64(*map(text_or_empty, column_names)),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(prefix: str) -> str:
    """Generate a column name that won't collide with any input column."""
    return f"{prefix}_{uuid.uuid4().hex}"


def look_up(
    docs: DataFrame,
    join_key: Mapping[str, Column],
    lookup_df: DataFrame,
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join ``lookup_df`` onto ``docs`` as a single, uniquely named struct column.

    ``lookup_df`` must contain the ``join_key`` columns. Returns the joined DataFrame and the struct column's name.
    The join is null-safe, and Spark can split the skewed partition of a hot key.
    """
    struct_name = unique_column_name("found")
    conditions = [
        column.eqNullSafe(F.col(struct_name)[field])
        for field, column in join_key.items()
    ]
    return (
        docs.join(lookup_df.select(F.struct("*").alias(struct_name)), conditions, how),
        struct_name,
    )


def exclude_by_key(
    docs: DataFrame, join_key: Mapping[str, Column], excluded_df: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded_df`` (a left anti join)."""
    return look_up(docs, join_key, excluded_df.select(*join_key), "left_anti")[0]


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
