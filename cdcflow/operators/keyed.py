"""Operations on keyed tables: last-write-wins deduplication, upserts, key validation and snapshot diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.names import named
from cdcflow.operators.joins import join_on


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols`` (last write wins). Null versions are treated as oldest.

    For streaming input, this is an aggregation intended for update mode. The latest row per key stays in state
    indefinitely, so an older version never overwrites it, however late it arrives.
    """
    if not df.isStreaming:
        return first_by_key(
            df, keys, [F.desc_nulls_last(column) for column in version_cols]
        )
    latest = F.max_by(
        F.struct(*[named(name) for name in df.columns if name not in keys]),
        F.struct(*version_cols),
    )
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(*map(named, df.columns))
    )


def keyed_upsert(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest update per key into ``base``, replacing entire rows. Key matching is null-safe.

    Columns missing from ``base``, such as the version, are null in unchanged rows. The base is only anti-joined
    with the updated keys, so it isn't shuffled if Spark can broadcast those keys.
    """
    unchanged = join_on(
        base, updates.select(*keys).distinct(), keys, "left_anti", match_nulls=True
    )
    return latest_by_key(updates, keys, version_cols).unionByName(
        unchanged, allowMissingColumns=True
    )


def with_key_fault(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``bad_column`` (the first null or empty key column) and ``reason``. Both are null for valid rows."""
    key_errors = [
        F.when(
            condition,
            F.struct(F.lit(key).alias("bad_column"), F.lit(reason).alias("reason")),
        )
        for key in keys
        for reason, condition in (
            ("null_key", named(key).isNull()),
            ("empty_key", named(key) == ""),
        )
    ]
    first_error = F.coalesce(*key_errors)
    return df.withColumns(
        {"bad_column": first_error["bad_column"], "reason": first_error["reason"]}
    )


def split_by_key_validity(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with valid keys and rejected rows, which include the rejection reason."""
    valid_df = df
    for key in keys:
        valid_df = valid_df.where(named(key) != "")
    return valid_df, with_key_fault(df, keys).where(F.col("reason").isNotNull())


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change events between two snapshots of a keyed table, omitting unchanged items.

    Returns the keys, ``event_name`` (INSERT, MODIFY or REMOVE), the ``old`` and ``new`` item structs and,
    for a MODIFY, the list of ``changed_columns``. Comparisons are null-safe and sensitive to array order.
    """
    value_cols = [column for column in after.columns if column not in keys]
    old, new = F.col("old"), F.col("new")
    joined = before.select(*keys, F.struct(*after.columns).alias("old")).join(
        after.select(*keys, F.struct(*after.columns).alias("new")), list(keys), "full"
    )
    changed_cols = F.array_compact(
        F.array(
            *[F.when(~old[name].eqNullSafe(new[name]), name) for name in value_cols]
        )
    )
    return joined.where(~old.eqNullSafe(new)).withColumns(
        {
            "event_name": F.when(old.isNull(), "INSERT")
            .when(new.isNull(), "REMOVE")
            .otherwise("MODIFY"),
            "changed_columns": F.when(old.isNotNull() & new.isNotNull(), changed_cols),
        }
    )


def multiset_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with ``delta`` as the count after minus the count before."""
    signed = after.withColumn("delta", F.lit(1)).unionByName(
        before.withColumn("delta", F.lit(-1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )
