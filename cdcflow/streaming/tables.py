"""Streaming jobs that maintain the raw zone, the curated table and a flattened task log.

Each job runs until it has caught up with the feed directory, or indefinitely if given an ``interval``.
It resumes from ``checkpoint`` without data loss or duplicates, and never drops late records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cdcflow.campaigns import CURATED_SCHEMA, PROGRESS_SPEC
from cdcflow.operators.changes import writes
from cdcflow.operators.keyed import latest_by_key
from cdcflow.plans.capture import RawZone
from cdcflow.plans.curate import task_rows
from cdcflow.plans.mirror import TableNames
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.sources.feed import RECORD_SCHEMA
from cdcflow.sources.folders import Folder
from cdcflow.sources.tables import KeyedTable
from cdcflow.specs import schema_of
from cdcflow.streaming.feed import (
    build_batch_writer,
    read_feed_stream,
    run_batches,
    run_stream,
)

TASK_LOG_SCHEMA = schema_of(schema_of(arrival_no="bigint"), CURATED_SCHEMA)


def capture_records(
    spark: SparkSession,
    feed_path: str,
    zone_root: str,
    checkpoint: str,
    interval: str | None = None,
    schema: StructType = RECORD_SCHEMA,
    names: TableNames | None = None,
) -> None:
    """Ingest a feed of records or batches into the raw zone. With ``names``, its tables stay queryable throughout."""
    zone = RawZone(spark, zone_root, names)
    zone.publish()
    run_batches(
        read_feed_stream(spark, feed_path, schema), zone.land, checkpoint, interval
    )


def build_curated_writer(
    feed_path: str, refresher: CuratedRefresher, schema: StructType = RECORD_SCHEMA
) -> DataStreamWriter:
    """Register the refresher's table names and build a writer that runs a refresh for every micro-batch."""
    refresher.publish()
    return build_batch_writer(
        read_feed_stream(refresher.spark, feed_path, schema), refresher.apply
    )


def maintain_curated(
    feed_path: str,
    refresher: CuratedRefresher,
    checkpoint: str,
    interval: str | None = None,
    schema: StructType = RECORD_SCHEMA,
) -> None:
    """Update the curated table after every micro-batch of records or batches, rewriting only the affected data."""
    run_stream(build_curated_writer(feed_path, refresher, schema), checkpoint, interval)


class LatestRows:
    """Maintain the row with the highest ``version`` for each key of a stream in a ``table`` under ``root``.

    Spark's state holds the latest row per key, and each micro-batch upserts only the keys it contains.
    """

    def __init__(
        self, stream: DataFrame, keys: Sequence[str], version: Sequence[str], root: str
    ):
        self.winners = latest_by_key(stream, keys, version)
        self.table = KeyedTable(stream.sparkSession, root, stream.schema, keys, version)

    def run(self, checkpoint: str, interval: str | None = None) -> None:
        run_batches(self.winners, self._store, checkpoint, interval, "update")

    def _store(self, latest_rows: DataFrame, batch: str) -> None:
        # Spark commits state only when the batch is evaluated, so retried batches are written again.
        self.table.upsert(latest_rows)
        self.table.tidy()


def log_task_rows(
    campaigns: DataFrame,
    feed_path: str,
    log_root: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append the task rows of every progress write to a log, with deadlines from the static ``campaigns`` table."""
    progress = writes(
        read_feed_stream(campaigns.sparkSession, feed_path), PROGRESS_SPEC
    ).select("arrival_no", *PROGRESS_SPEC.columns)
    run_stream(
        task_rows(progress, campaigns)
        .writeStream.format("parquet")
        .option("path", log_root),
        checkpoint,
        interval,
    )


def read_task_log(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.schema(TASK_LOG_SCHEMA).parquet(Folder(spark, log_root).make())
