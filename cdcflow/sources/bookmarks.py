"""Bookmarks for incrementally reading the rows, objects or files that arrived since the last committed run."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.operators.joins import join_on
from cdcflow.session import materialize, scratch
from cdcflow.sources.tables import KeyedTable, StoredTable
from cdcflow.specs import schema_of

ENTRY_SCHEMA = schema_of(object_key="string", modified_at="timestamp", run_no="int")

_VERSION_COLUMNS = ["object_key", "modified_at"]


def is_after(arrival_column: str, tiebreaker_column: str, bookmark: list) -> Column:
    arrival_time = F.col(arrival_column)
    start_time = F.timestamp_micros(F.lit(bookmark[0]))
    return (arrival_time >= start_time) & (
        (arrival_time > start_time) | (F.col(tiebreaker_column) > bookmark[1])
    )


def rows_after(
    df: DataFrame,
    arrival_column: str,
    tiebreaker_column: str,
    bookmark: list | None,
    until: datetime | None = None,
) -> tuple[DataFrame, list | None]:
    """Return the rows that arrived after ``bookmark`` and before ``until``, along with the next bookmark.

    A bookmark is a JSON-serializable pair of the last row's arrival time and tiebreaker. Commit it
    atomically with the run's output, so the same rows are reprocessed if the run fails before committing.
    The bounds are pushed down to the scan to skip old files. If rows can arrive late with earlier
    timestamps, use a :class:`FileBookmark` instead.
    """
    arrival_time = F.col(arrival_column)
    tiebreaker = F.col(tiebreaker_column)
    if until is not None:
        df = df.where(arrival_time < F.lit(until))
    if bookmark is not None:
        df = df.where(is_after(arrival_column, tiebreaker_column, bookmark))
    next_bookmark = df.agg(
        F.max(F.struct(F.unix_micros(arrival_time), tiebreaker))
    ).collect()[0][0]
    if next_bookmark is None:
        return df.limit(0), bookmark
    end_time = F.timestamp_micros(F.lit(next_bookmark[0]))
    return df.where(
        (arrival_time <= end_time)
        & ((arrival_time < end_time) | (tiebreaker <= next_bookmark[1]))
    ), list(next_bookmark)


def _find_unread_versions(
    objects: DataFrame, read: DataFrame, with_missing: bool
) -> DataFrame:
    latest_df = objects.groupBy("object_key").agg(
        F.max("modified_at").alias("modified_at")
    )
    unread_df = join_on(
        latest_df,
        read.select(*_VERSION_COLUMNS),
        _VERSION_COLUMNS,
        "left_anti",
        match_nulls=True,
    )
    if not with_missing:
        return unread_df
    previous_keys_df = read.where(F.col("modified_at").isNotNull()).select("object_key")
    return unread_df.unionByName(
        join_on(previous_keys_df, latest_df, ["object_key"], "left_anti"),
        allowMissingColumns=True,
    )


def _build_time_range_filters(versions_df: DataFrame) -> list[Column]:
    """Build predicates covering all modification times, one per log2 age bucket (at most 65)."""
    modified_at = F.col("modified_at")
    micros = F.unix_micros(modified_at)
    age_bucket = F.floor(
        F.log2(F.greatest(F.unix_micros(F.current_timestamp()) - micros, F.lit(1)))
    )
    time_ranges = (
        versions_df.groupBy(modified_at.isNull(), age_bucket)
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    return [
        (
            modified_at.isNull()
            if is_null
            else modified_at.between(
                F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
            )
        )
        for is_null, _, start, end in time_ranges
    ]


@contextmanager
def unread_objects(
    objects: DataFrame,
    read: DataFrame | None,
    with_missing: bool = False,
    remember: Callable[[DataFrame], None] = lambda versions_df: None,
) -> Iterator[DataFrame | None]:
    """Yield the objects whose key and modification time aren't in ``read``, or None if there are none.

    ``read`` holds the last processed version of each key, or is None on the first run. Any different modification
    time counts as a rewrite, even an older one. Only keys and times are compared, in Spark, and the resulting time
    ranges are pushed down to the scan to skip most processed objects. ``with_missing`` adds a tombstone for each
    deleted key, with all other columns null.

    The DataFrame is only valid inside the block. If there are unread rows and the block succeeds, ``remember`` is
    called with the keys and times from the comparison, which avoids rescanning the zone.
    """
    if read is None:
        yield objects
        remember(objects.select(*_VERSION_COLUMNS))
        return
    with scratch(objects.sparkSession):
        versions_df = materialize(_find_unread_versions(objects, read, with_missing))
        time_filters = _build_time_range_filters(versions_df)
        candidates_df = objects.where(reduce(or_, time_filters, F.lit(False)))
        unread_df = join_on(
            candidates_df, versions_df, _VERSION_COLUMNS, "left_semi", match_nulls=True
        )
        if with_missing:
            unread_df = unread_df.unionByName(
                versions_df.where(F.col("modified_at").isNull()),
                allowMissingColumns=True,
            )
        yield unread_df if time_filters else None
        if time_filters:
            remember(versions_df)


class ObjectBookmark:
    """Tracks the key and modification time of every object processed by committed runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, root, ENTRY_SCHEMA, ["object_key"], ["run_no", "modified_at"]
        )

    @contextmanager
    def unread_objects(
        self, objects: DataFrame, with_missing: bool = False
    ) -> Iterator[DataFrame | None]:
        """Yield the objects from :func:`unread_objects` and mark them as read if the block succeeds.

        A run that fails after writing its output reprocesses the same objects on retry, so it must be idempotent.
        """
        processed_df = self.table.read() if self.table.exists else None
        with unread_objects(
            objects, processed_df, with_missing, self._remember
        ) as unread_df:
            yield unread_df

    def _remember(self, versions_df: DataFrame) -> None:
        self.table.merge(
            versions_df.withColumn("run_no", F.lit(self.table.head.version + 1))
        )


class FileBookmark(ObjectBookmark):
    """Tracks a feed's Parquet files processed by committed runs, so late files are found regardless of timestamps."""

    @contextmanager
    def unread(self, feed_path: str, schema: StructType) -> Iterator[DataFrame | None]:
        """Yield the rows of new and rewritten files, or None if there are none. Only file paths are collected."""
        feed_table = StoredTable(self.spark, feed_path, schema)
        data_dirs = (
            list(map(feed_table.location, feed_table.head.folders))
            if feed_table.exists
            else [feed_path]
        )
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(data_dirs)
        )
        with self.unread_objects(
            files_df.select("path", "modificationTime").toDF(*_VERSION_COLUMNS)
        ) as unread_df:
            paths = (
                []
                if unread_df is None
                else unread_df.select("object_key").toArrow()[0].to_pylist()
            )
            yield (
                self.spark.read.schema(schema).parquet(*map(_escape_glob, paths))
                if paths
                else None
            )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
