"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.names import named

_LEFT_DRIVEN = ("inner", "left", "left_semi", "left_anti")


def composite_key_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    hashed_keys: int | None = None,
) -> DataFrame:
    """Join on a composite key whose columns are named differently on each side. Duplicate keys multiply rows.

    No broadcast hint is set: Spark broadcasts a side only if it is small enough, and otherwise adaptive
    query execution (AQE) splits the shuffle partitions of hot keys. AQE only does so when no other operator
    relies on the join's two shuffles. Null-safe equality hashes the keys differently, so the join never
    shares a shuffle with an upstream or downstream aggregation and remains eligible for skew handling.

    With ``hashed_keys``, rows are partitioned on only that many leading keys. Rows that differ only in the other keys
    stay adjacent and compress well in the shuffle, but each is compared with every row sharing its leading keys, so
    those groups must be small.
    """
    key_pairs = [
        (named(a), named(b)) for a, b in zip(left_keys, right_keys, strict=True)
    ]
    hashed_pairs = key_pairs[:hashed_keys]
    # Use BETWEEN because Spark would treat an equality predicate as another join key to hash.
    residual_conditions = [
        a.between(b, b) | (F.lit(match_nulls) & a.isNull() & b.isNull())
        for a, b in key_pairs[len(hashed_pairs) :]
    ]
    if not match_nulls:
        if how not in _LEFT_DRIVEN:
            return left.join(
                right, [a == b for a, b in hashed_pairs] + residual_conditions, how
            )
        right = right.where(reduce(and_, [b.isNotNull() for _, b in key_pairs]))
    return left.join(
        right, [a.eqNullSafe(b) for a, b in hashed_pairs] + residual_conditions, how
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Apply :func:`composite_key_join` to identically named keys, keeping one copy of each key column."""
    if how not in _LEFT_DRIVEN:
        raise ValueError(f"how must be one of {', '.join(_LEFT_DRIVEN)}")
    aliases = {key: f"_right_{key}" for key in keys}
    right_keys = list(aliases.values())
    joined = composite_key_join(
        left, right.withColumnsRenamed(aliases), keys, right_keys, how, match_nulls
    )
    return joined.drop(*right_keys)
