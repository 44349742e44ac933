"""Partition layout of a progress table replica.

    part=2025-03.2        items by creation month and user ID hash bucket
    part=2025-03.2.mixed  objects whose keys map to that partition, but whose user or created_at differ from the key's
    part=index.2          the latest version and created_at of each key in that bucket
    part=seen             the seq of every applied change

This allows partition pruning by month for a time range and by bucket for a user. The last two kinds exist only when
an item can move between months. As partitions of the same table, they are committed atomically with the items.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import PROGRESS_SPEC
from cdcflow.functions.names import quote_sql_string
from cdcflow.functions.times import month_of

PART = "part"
INDEX, SEEN = "index", "seen"

# An object key holds the user ID before its last underscore and the timestamp after it.
_OBJECT_KEY_PATTERNS = {
    "user_id": rf"(?s)\A{PROGRESS_SPEC.raw_folder}(.*?)(?:_[^_]*)?\z",
    "created_at": r"_([^_]*)\.json\z",
}
OBJECT_KEY_EXPRS = {
    column: f"regexp_extract(object_key, {quote_sql_string(pattern)}, 1)"
    for column, pattern in _OBJECT_KEY_PATTERNS.items()
}


class Part(NamedTuple):
    month: str
    bucket: str = ""
    mixed: str = ""

    @classmethod
    def of(cls, name: str) -> Part:
        return cls(*name.split("."))


def stored_month() -> Column:
    return F.substring_index(PART, ".", 1).alias("stored_month")


def find_overlapping_parts(
    parts: Iterable[str], other_parts: Iterable[str]
) -> set[str]:
    """Return the partitions in ``parts`` that may hold other versions of the keys in ``other_parts``."""
    month_buckets = {Part.of(name)[:2] for name in other_parts}
    return {name for name in parts if Part.of(name)[:2] in month_buckets}


def mixed_parts(parts: set[str]) -> set[str]:
    """Return the partitions where versions of the same key may differ in user or ``created_at``."""
    return find_overlapping_parts(
        parts, [name for name in parts if Part.of(name).mixed]
    )


def default_buckets(spark: SparkSession) -> int:
    """Return a bucket count that grows with cluster size but stays low enough to avoid small files."""
    return max(4, isqrt(spark.sparkContext.defaultParallelism))


@dataclass(frozen=True)
class Layout:
    """Partitions rows by user and creation time, taken from the row or, with ``by_object_key``, its object key."""

    buckets: int
    by_object_key: bool

    def _bucket(self, user_expr: str) -> str:
        return f"string(pmod(xxhash64({user_expr}), {self.buckets}))"

    def user_bucket(self) -> Column:
        return F.expr(self._bucket("user_id"))

    def buckets_of(self, users: DataFrame) -> set[str]:
        return set(users.agg(F.collect_set(self.user_bucket())).collect()[0][0])

    def item_part(self) -> Column:
        if not self.by_object_key:
            return F.concat_ws(".", month_of("created_at"), self.user_bucket())
        user_expr, created_at_expr = OBJECT_KEY_EXPRS.values()
        mixed_suffix = F.when(
            ~F.expr(f"user_id <=> {user_expr} AND created_at <=> {created_at_expr}"),
            "mixed",
        )
        return F.concat_ws(
            ".",
            month_of(F.expr(created_at_expr)),
            F.expr(self._bucket(user_expr)),
            mixed_suffix,
        )

    def index_part(self) -> Column:
        return F.concat_ws(".", F.lit(INDEX), self.user_bucket())

    def invariant(self, user_column: str) -> str:
        """Return a SQL predicate that holds for every stored item.

        When a query selects a single user or key, Catalyst folds the predicate into a partition filter.
        """
        user_expr = OBJECT_KEY_EXPRS["user_id"] if self.by_object_key else user_column
        return f"split_part({PART}, '.', 2) = {self._bucket(user_expr)}"
