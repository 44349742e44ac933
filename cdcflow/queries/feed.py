"""Queries that read, decode, validate and capture the change feed, and ingest raw objects."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import CAMPAIGN_SPEC, ITEM_KEY_COLUMNS, PROGRESS_SPEC
from cdcflow.operators.changes import is_delete, with_source_table, writes
from cdcflow.operators.reshape import conform_items, item_rows
from cdcflow.plans import capture, feed_log, repairs
from cdcflow.plans.crawl import Crawler, IntakeTable
from cdcflow.plans.mirror import TableNames
from cdcflow.session import Workspace, materialize
from cdcflow.sources.datasets import load_for_parsing
from cdcflow.sources.feed import unpack_batches
from cdcflow.specs import TableSpec


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "change_records")


def _load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "change_batches")


def change_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in each delivered batch. Unparseable payloads are stored separately."""
    records = feed_log.unpack_to_table(
        _load_batches(spark, data_dir), Workspace(spark, "scan").root
    ).read([feed_log.RECORDS])
    return with_source_table(records).select(
        "batch_id",
        "record_pos",
        "event_name",
        "source_arn",
        "source_table",
        "seq",
        *ITEM_KEY_COLUMNS,
        F.col("new_image").isNotNull().alias("has_image"),
    )


def capture_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change batches into a raw zone and list its objects.

    Invalid payloads and records are quarantined so they don't block the rest of the feed.
    """
    zone = capture.capture_batches(
        _load_batches(spark, data_dir), Workspace(spark, "capture").root
    )
    return zone.summary().withColumnRenamed("arrival_no", "batch_id")


def strict_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each batch up to its first invalid record and report the status of every batch.

    Intended for feeds where processing must not skip past an invalid record. Failed batches are kept for replay.
    """
    workspace = Workspace(spark, "strict")
    return capture.capture_batches_strictly(
        _load_batches(spark, data_dir), workspace.path("raw"), workspace.path("report")
    )


def replay_stopped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict capture, replay the failed batches and list the raw zone's objects."""
    workspace = Workspace(spark, "replay")
    capture.capture_batches_strictly(
        _load_batches(spark, data_dir), workspace.path("raw"), workspace.path("report")
    )
    zone = capture.capture_batches(
        capture.batches_to_replay(spark, workspace.path("report")),
        workspace.path("raw"),
    )
    return zone.summary().withColumnRenamed("arrival_no", "batch_id")


def _get_users_with_deletes(batches: DataFrame) -> DataFrame:
    """Return the user IDs of the progress delete events in these batches."""
    return materialize(
        with_source_table(unpack_batches(batches))
        .where(is_delete(PROGRESS_SPEC))
        .select("user_id")
    )


def look_up_user_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw-zone data for users who deleted progress, one row per task.

    Serves a data subject access request. Only the buckets containing those users are read.
    """
    batches = _load_batches(spark, data_dir)
    user_objects = capture.capture_batches(
        batches, Workspace(spark, "lookup").root
    ).progress.lookup(_get_users_with_deletes(batches))
    return item_rows(
        user_objects.select("object_key", *PROGRESS_SPEC.columns), PROGRESS_SPEC
    )


def erase_from_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the batches through May, erase the users who deleted progress in them, then capture the rest.

    Lists the progress objects via the catalog table, which stays queryable throughout. Later writes never
    restore an erased user.
    """
    workspace = Workspace(spark, "forget")
    batches = _load_batches(spark, data_dir)
    table_names = TableNames.within(workspace.database)
    is_before_cutoff = F.col("received_at") < datetime(2025, 6, 1, tzinfo=timezone.utc)
    zone = capture.capture_batches(
        batches.where(is_before_cutoff), workspace.path("raw"), table_names
    )
    repairs.erase(zone, _get_users_with_deletes(batches.where(is_before_cutoff)))
    zone.land(batches.where(~is_before_cutoff))
    objects = conform_items(
        spark.table(table_names.progress),
        PROGRESS_SPEC,
        keep=["object_key", "arrival_no"],
    )
    return objects.select(
        "object_key",
        F.col("arrival_no").alias("batch_id"),
        *PROGRESS_SPEC.scalar_columns,
    )


def route_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into one output per route, and count the records per day and route.

    The counts reconcile with the feed total, which shows that no records are silently dropped.
    """
    return feed_log.daily_route_counts(
        feed_log.route_records(
            _records(spark, data_dir), Workspace(spark, "routes").root
        ).read()
    )


def _decode_writes(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return item_rows(
        writes(_records(spark, data_dir), spec).select("arrival_no", *spec.columns),
        spec,
    )


def decode_progress_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every progress write into typed columns, one row per task."""
    return _decode_writes(spark, data_dir, PROGRESS_SPEC)


def decode_campaign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every campaign write into typed columns, one row per task."""
    return _decode_writes(spark, data_dir, CAMPAIGN_SPEC)


def quarantine_bad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that can't be processed and list them with their failure reasons.

    Records are stored unmodified so they can be fixed and replayed.
    """
    table = feed_log.quarantine_table(spark, Workspace(spark, "quarantine").root)
    table.replace(feed_log.bad_records(_records(spark, data_dir)))
    return table.read().select(
        "arrival_no", "seq", "source_table", "fault", "attribute_path"
    )


def untag_any_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid DynamoDB JSON image, from any table, to plain JSON.

    Exposes attributes and tables that the fixed-schema decoders don't cover.
    """
    return feed_log.untagged_images(_records(spark, data_dir))


def image_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute paths and type tags in each table's images, with first-seen and last-seen times.

    A new path or type tag is the first sign of upstream schema drift.
    """
    return feed_log.attribute_drift(_records(spark, data_dir))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest change for each item.

    Deletes are kept as tombstones, so a new consumer replaying the compacted log reaches the same state.
    """
    log = feed_log.compact_log(
        _records(spark, data_dir), Workspace(spark, "compact").root
    )
    return log.read().select(
        "source_table",
        *ITEM_KEY_COLUMNS,
        "seq",
        "arrival_no",
        "event_name",
        "new_image",
        "superseded_count",
    )


def crawl_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw objects as two tables with inferred schemas, and list their fields.

    Schema inference scans every object, since sampling could miss rare attributes.
    """
    workspace = Workspace(spark, "crawl")
    return Crawler(spark, workspace.path("lines")).crawl(
        load_for_parsing(spark, data_dir, "raw_objects"), workspace.database
    )


def raw_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tables' fields after each of three crawls: before June, before August, and all objects.

    Crawls are incremental and parse only new objects, so the cost of schema tracking scales with the new data.
    """
    workspace = Workspace(spark, "crawl")
    objects = load_for_parsing(spark, data_dir, "raw_objects")
    snapshots = []
    cutoff_filters = [
        F.col("modified_at") < datetime(2025, month, 1, tzinfo=timezone.utc)
        for month in (6, 8)
    ]
    for crawl_no, is_visible in enumerate([*cutoff_filters, F.lit(True)], start=1):
        fields = Crawler(spark, workspace.path("objects")).crawl(
            objects.where(is_visible), workspace.database
        )
        snapshots.append(fields.select(F.lit(crawl_no).alias("crawl_no"), "*"))
    return reduce(DataFrame.union, snapshots)


def bookmarked_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw objects in four incremental runs: before June, before August, the rest, and no new data.

    To simulate crash recovery, the second run is left uncommitted and then restarted.
    """
    root = Workspace(spark, "intake").root
    objects = load_for_parsing(spark, data_dir, "raw_objects")
    june, august = (datetime(2025, month, 1, tzinfo=timezone.utc) for month in (6, 8))
    IntakeTable(spark, root).run(objects, june)
    IntakeTable(spark, root).prepare(objects, august)
    for cutoff in (august, None, None):
        IntakeTable(spark, root).run(objects, cutoff)
    return (
        IntakeTable(spark, root)
        .table.read()
        .select("object_key", "run_no", "table_name", "body_bytes", "parsed")
    )
