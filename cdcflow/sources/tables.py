"""File-based tables with atomic commits, which failed or retried runs can't corrupt.

Each write stages data in a new folder, then commits a small manifest listing the table's folders:

    <root>/data/load=<id>/[<column>=<value>/]part-*
    <root>/commits/<version>.json

Readers see only committed folders, so they always get a consistent snapshot. Files are immutable, and files from
earlier runs are never deleted; :meth:`StoredTable.unused_folders` lists what a retention policy may remove.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cdcflow.functions.names import named, quoted
from cdcflow.operators.keyed import latest_by_key
from cdcflow.sources.files import (
    to_partition_key,
    partition_value,
    read_files,
    filter_truncated_folders,
    restore_partition_values,
    write_files,
    write_partitioned,
)
from cdcflow.sources.folders import Folder

# Number of incremental loads a table can accumulate before ``tidy`` compacts some of them into one.
MAX_INCREMENTS = 20


@dataclass(frozen=True)
class Commit:
    """One version of a table. ``notes`` holds metadata committed atomically with the data, such as a bookmark."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(F.inline(F.array().cast(ArrayType(schema)))).limit(0)


def load_of(folder: str) -> str:
    return folder.split("/")[0]


class StoredTable:
    """A table that supports appends, full overwrites and partition overwrites.

    When ``compression`` is set, the next commit persists the codec for all later writes from any job.
    Readers infer the codec from each file name, so existing files need no rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.read_options: dict[str, str] = {}
        self.compression: str | None = None
        self.root = Folder(spark, root)
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by
        self._head = Commit()
        self._written: list[str] = []

    @property
    def head(self) -> Commit:
        """The latest commit. Versions are contiguous, so an exponential search finds it without listing files."""
        version, stride = self._head.version, 1
        while stride:
            if self.root.has(self._commit_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._head.version:
            self._head = self.commit_at(version)
        return self._head

    @property
    def exists(self) -> bool:
        return self.head.version > 0

    @property
    def file_schema(self) -> StructType:
        """The physical schema, with the column names used in the data files."""
        return self.schema

    def partition_of(self) -> Column:
        """Return an expression for each row's partition key."""
        return to_partition_key(named(self.partition_by), self.partition_by)

    def writes_with_long_values(self, folders: Iterable[str]) -> list[str]:
        return sorted(
            {
                self.location(load_of(folder))
                for folder in filter_truncated_folders(folders)
            }
        )

    def location(self, folder: str = "") -> str:
        return self.root.path(f"data/{folder}".rstrip("/"))

    def partitions(self) -> set[str | None]:
        return {partition_value(folder) for folder in self.head.folders}

    def folders_of(self, partitions: Iterable[str | None] | None = None) -> list[str]:
        if partitions is None:
            return self.head.folders
        requested_partitions = {value or None for value in partitions}
        return [
            folder
            for folder in self.head.folders
            if partition_value(folder) in requested_partitions
        ]

    def single_location(self) -> str:
        """Return the table's only data folder, for catalog registration. Fails if there are several."""
        folders = self.head.folders
        if len(folders) > 1:
            raise ValueError(
                f"The table at {self.root.location} has increments; rewrite it before publishing"
            )
        return (
            self.location(folders[0])
            if folders
            else Folder(self.spark, self.root.path("empty")).make()
        )

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read committed rows, optionally limited to ``partitions``. A missing table reads as empty."""
        return self.read_folders(self.folders_of(partitions))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [self.location(folder) for folder in folders]
        df = read_files(
            self.spark,
            paths,
            self.file_format,
            self.file_schema,
            basePath=self.location(),
            **self.read_options,
        )
        load_paths = self.writes_with_long_values(folders)
        return (
            restore_partition_values(df, self.partition_by, load_paths)
            if load_paths
            else df
        )

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new folders and return them. They are invisible to readers until committed."""
        load = f"load=l{uuid.uuid4().hex}"
        self._write(df.selectExpr(*map(quoted, self.schema.names)), self.location(load))
        folders = (
            [f"{load}/{name}" for name in self.root.names(f"data/{load}")]
            if self.partition_by
            else [load]
        )
        self._written += folders
        return folders

    def _codec(self) -> dict[str, str]:
        codec = self.compression or self.head.notes.get("compression")
        return {"compression": codec} if codec else {}

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            write_partitioned(
                df, path, self.file_format, self.partition_by, **self._codec()
            )
        else:
            write_files(df, path, self.file_format, **self._codec())

    def commit(
        self,
        base_commit: Commit,
        kept: Sequence[str],
        added: Sequence[str],
        **metadata: Any,
    ) -> None:
        """Commit the ``kept`` and ``added`` folders. Fails if another run has committed since ``base_commit``."""
        if self.compression:
            metadata["compression"] = self.compression
        commit = Commit(
            base_commit.version + 1,
            [*kept, *added],
            list(added),
            base_commit.notes | metadata,
        )
        self.root.create_text(
            self._commit_name(commit.version), json.dumps(vars(commit))
        )
        self._head = commit

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        self.commit(self.head, [], self.stage(df), **metadata)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        base_commit = self.head
        self.commit(base_commit, base_commit.folders, self.stage(df), **metadata)

    def loads(self) -> list[str]:
        """Return the loads in the latest commit, oldest first."""
        return list(dict.fromkeys(map(load_of, self.head.folders)))

    def _loads_to_fold(self) -> list[str]:
        """Select the newest loads for compaction, stopping at a load more than twice their combined size.

        This limits write amplification: whatever the table's age, a row is rewritten only when its load grows by half.
        """
        loads = self.loads()
        if len(loads) <= MAX_INCREMENTS:
            return []
        sizes = [self.root.size(f"data/{load}") for load in loads]
        start = len(loads) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return loads[start:]

    def tidy(self, transform: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact small recent loads, applying ``transform``, once there are too many. Large loads are untouched."""
        base_commit = self.head
        loads_to_compact = set(self._loads_to_fold())
        if loads_to_compact:
            compacted_df = transform(
                self.read_folders(
                    [
                        folder
                        for folder in base_commit.folders
                        if load_of(folder) in loads_to_compact
                    ]
                )
            )
            kept = [
                folder
                for folder in base_commit.folders
                if load_of(folder) not in loads_to_compact
            ]
            self.commit(
                base_commit,
                kept,
                self.stage(compacted_df),
                **self._notes_after_folding(kept),
            )

    def _notes_after_folding(self, kept: Sequence[str]) -> dict[str, Any]:
        return {}

    def has_batch(self, batch: str | None) -> bool:
        """Return whether ``batch`` is the most recently committed batch."""
        return batch is not None and self.head.notes.get("batch") == batch

    def append_once(self, df: DataFrame, batch: str, **metadata: Any) -> None:
        """Append a micro-batch idempotently, skipping it if the previous attempt already committed it."""
        if not self.has_batch(batch):
            self.append(df, batch=batch, **metadata)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str | None], **metadata: Any
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any of them that receive no rows.

        All other partitions are untouched. Rows that belong to one of them raise an error.
        """
        target_partitions = {value or None for value in partitions}
        if target_partitions:
            self.replace_where(df, target_partitions.__contains__, **metadata)
        else:
            self.commit(self.head, self.head.folders, [], **metadata)

    def replace_where(
        self,
        df: DataFrame,
        should_replace: Callable[[str | None], bool],
        **metadata: Any,
    ) -> None:
        """Like :meth:`replace_partitions`, for every existing or new partition that matches ``should_replace``."""
        base_commit = self.head
        added = self.stage(df)
        unexpected_partitions = [
            value for value in map(partition_value, added) if not should_replace(value)
        ]
        if unexpected_partitions:
            raise ValueError(
                f"Got rows for partitions that are not being replaced: {unexpected_partitions}"
            )
        self.commit(
            base_commit,
            [
                folder
                for folder in base_commit.folders
                if not should_replace(partition_value(folder))
            ],
            added,
            **metadata,
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders unreferenced by the last ``keep_versions`` commits: old data and orphans from failed runs.

        The result also includes the folders of any write still in progress.
        """
        latest_version = self.head.version
        recent_commits = [
            self.commit_at(version)
            for version in range(
                max(latest_version - keep_versions, 0) + 1, latest_version + 1
            )
        ]
        referenced_folders = {
            folder for commit in recent_commits for folder in commit.folders
        }
        stored_folders = self.root.names("data")
        if self.partition_by:
            stored_folders = [
                f"{load}/{name}"
                for load in stored_folders
                for name in self.root.names(f"data/{load}")
            ]
        return [
            self.location(folder)
            for folder in stored_folders
            if folder not in referenced_folders
        ]

    def discard_own_unused(self) -> None:
        """Delete folders written by this instance that the latest commit does not reference."""
        referenced_folders = set(self.head.folders)
        for folder in self._written:
            if folder not in referenced_folders:
                self.root.remove(f"data/{folder}")
        self._written = [
            folder for folder in self._written if folder in referenced_folders
        ]

    def commit_at(self, version: int) -> Commit:
        return Commit(**json.loads(self.root.read_text(self._commit_name(version))))

    @staticmethod
    def _commit_name(version: int) -> str:
        return f"commits/{version:010d}.json"


class SplitTable(StoredTable):
    """A table partitioned by a low-cardinality column, used to write several outputs in one pass.

    Each task writes its rows directly to their partitions, which avoids a shuffle.
    """

    def _write(self, df: DataFrame, path: str) -> None:
        write_files(df, path, self.file_format, self.partition_by, **self._codec())


class KeyedTable(SplitTable):
    """A merge-on-read table that exposes the highest-version row per key, regardless of arrival order.

    Writes are therefore idempotent, and their cost depends only on the incoming rows. Versions are
    deduplicated at read time until ``tidy`` or ``compact`` merges them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str],
        **layout: str,
    ):
        super().__init__(spark, root, schema, **layout)
        self.keys = list(keys)
        self.version = list(version)

    @property
    def has_increments(self) -> bool:
        """Whether a key may be stored more than once."""
        return bool(self.head.notes.get("increments"))

    def versions(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read all stored rows, including superseded versions."""
        return super().read(partitions)

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        versions_df = self.versions(partitions)
        return self.latest(versions_df) if self.has_increments else versions_df

    def latest(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self.keys, self.version)

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``, which must have unique keys. Missing columns are filled with nulls."""
        super().replace(self.padded(df), increments=0, **metadata)

    def merge(self, df: DataFrame, batch: str | None = None, **metadata: Any) -> None:
        """Deduplicate ``df`` by key and upsert the result, once per ``batch``."""
        latest_df = self.latest(self.padded(df))
        if self.head.folders:
            self.upsert(latest_df, batch, **metadata)
            self.tidy()
        else:
            self.replace(latest_df, batch=batch, **metadata)

    def upsert(self, df: DataFrame, batch: str | None = None, **metadata: Any) -> None:
        """Append ``df`` as an incremental load without deduplicating it, once per ``batch``."""
        self.append_once(
            self.padded(df), batch or uuid.uuid4().hex, increments=1, **metadata
        )

    def compact(self) -> None:
        if self.has_increments:
            self.replace(self.read())

    def tidy(self) -> None:
        super().tidy(self.latest)

    def _notes_after_folding(self, kept: Sequence[str]) -> dict[str, Any]:
        return {"increments": int(bool(kept))}

    def padded(self, df: DataFrame) -> DataFrame:
        """Select exactly the table's columns from ``df``, filling missing ones with nulls."""
        input_columns = set(df.columns)
        null_casts = {
            column.name: f"CAST(NULL AS {column.dataType.simpleString()}) AS "
            for column in self.schema
        }
        return df.selectExpr(
            *[
                ("" if name in input_columns else null_cast) + quoted(name)
                for name, null_cast in null_casts.items()
            ]
        )
