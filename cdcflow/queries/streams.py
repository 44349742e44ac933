"""Queries that run streaming jobs over a stored change feed.

Each query replays the feed in three batches, stopping the stream after each and restarting it from its
checkpoint, then returns the job's final stored output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import CAMPAIGN_SPEC, ITEM_KEY_COLUMNS, PROGRESS_SPEC
from cdcflow.functions.counts import array_sum, total
from cdcflow.operators.changes import with_source_table
from cdcflow.operators.reshape import conform_items
from cdcflow.plans.capture import RawZone
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.plans.workflows import build_pipeline
from cdcflow.session import Workspace, materialize
from cdcflow.sources.datasets import SCHEMAS, load, load_for_parsing
from cdcflow.sources.feed import BATCH_SCHEMA
from cdcflow.streaming import tables
from cdcflow.streaming.activity import (
    CampaignTotals,
    ReviewTimes,
    StalledItems,
    UserSessions,
)
from cdcflow.streaming.delivery import CleanFeed, FeedHealth, LateSplit
from cdcflow.streaming.feed import append_to_feed, read_feed_stream, replay, running


def _replay_table(
    workspace: Workspace,
    data_dir: str,
    run_job: Callable[[str, str], None],
    table: str = "change_records",
) -> None:
    """Replay a table through ``run_job``, which takes the feed and checkpoint directories."""
    feed_dir = workspace.path("feed")
    checkpoint_dir = workspace.path("checkpoint")
    replay(
        load_for_parsing(workspace.spark, data_dir, table),
        SCHEMAS[table].names[0],
        feed_dir,
        lambda: run_job(feed_dir, checkpoint_dir),
    )


def _run_streaming_job(spark: SparkSession, data_dir: str, job_class):
    workspace = Workspace(spark, "stream")
    job = job_class(spark, workspace.path("output"))
    _replay_table(workspace, data_dir, job.run)
    return job


def stream_capture_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream change records into the raw zone and return one row per object."""
    workspace = Workspace(spark, "stream")
    _replay_table(
        workspace,
        data_dir,
        lambda feed_dir, checkpoint_dir: tables.capture_records(
            spark, feed_dir, workspace.path("raw"), checkpoint_dir
        ),
    )
    return RawZone(spark, workspace.path("raw")).summary().drop("record_pos")


def stream_capture_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream change batches into the raw zone and return one row per object."""
    workspace = Workspace(spark, "stream")
    _replay_table(
        workspace,
        data_dir,
        lambda feed_dir, checkpoint_dir: tables.capture_records(
            spark, feed_dir, workspace.path("raw"), checkpoint_dir, None, BATCH_SCHEMA
        ),
        "change_batches",
    )
    return (
        RawZone(spark, workspace.path("raw"))
        .summary()
        .withColumnRenamed("arrival_no", "batch_id")
    )


def stream_curated_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the curated table in sync with progress and campaign changes, and return its final state."""
    workspace = Workspace(spark, "stream")
    refresher = CuratedRefresher(spark, workspace.path("tables"), rules="faithful")
    refresher.initialize(
        load(spark, data_dir, "progress_items"), load(spark, data_dir, "campaign_info")
    )
    _replay_table(
        workspace,
        data_dir,
        lambda feed_dir, checkpoint_dir: tables.maintain_curated(
            feed_dir, refresher, checkpoint_dir
        ),
    )
    return refresher.curated.read()


def _snapshot_campaign_metrics(workspace: Workspace) -> DataFrame:
    """Return current per-campaign metrics for both raw tables and the curated table, read from the catalog."""

    def aggregate_metrics(
        table_name: str, df: DataFrame, reward: Column, deadline: Column
    ) -> DataFrame:
        return df.groupBy(F.lit(table_name).alias("table_name"), "campaign_id").agg(
            F.count("*").alias("row_count"),
            total(reward).alias("reward_sum"),
            F.max("updated_at").alias("last_updated_at"),
            F.max(deadline.cast("string")).alias("last_deadline"),
        )

    progress, campaigns = (
        conform_items(workspace.spark.table(workspace.table(spec.name)), spec)
        for spec in (PROGRESS_SPEC, CAMPAIGN_SPEC)
    )
    progress_tasks = F.col("progress_details")
    campaign_tasks = F.col("campaign_tasks")
    table_metrics = (
        aggregate_metrics(
            PROGRESS_SPEC.name,
            progress,
            array_sum(progress_tasks["reward_earned"]),
            F.lit(None),
        ),
        aggregate_metrics(
            CAMPAIGN_SPEC.name,
            campaigns,
            array_sum(campaign_tasks["reward_amount"]),
            F.array_max(campaign_tasks["task_deadline"]),
        ),
        aggregate_metrics(
            "curated",
            workspace.spark.table(workspace.table("curated")),
            F.col("reward_earned"),
            F.col("task_deadline"),
        ),
    )
    return reduce(DataFrame.union, table_metrics)


def stream_feed_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the end-to-end pipeline, querying its three catalog tables after each batch while the stream runs.

    The batches cover July, August 1 and all remaining records. The stream is restarted before the last batch.
    """
    workspace = Workspace(spark, "stream")
    records = load_for_parsing(spark, data_dir, "change_records")
    snapshots = []
    before_aug_1, before_aug_2 = (
        F.col("received_at") < datetime(2025, 8, day, tzinfo=timezone.utc)
        for day in (1, 2)
    )
    delivery_no_col = F.when(before_aug_1, 1).when(before_aug_2, 2).otherwise(3)
    for delivery_numbers in ((1, 2), (3,)):
        refresher = build_pipeline(
            spark, workspace.path("lake"), workspace.table("curated"), "raw"
        )
        refresher.initialize(
            load(spark, data_dir, "user_campaign"),
            load(spark, data_dir, "campaign_info"),
        )
        with running(
            tables.build_curated_writer(workspace.path("feed"), refresher),
            workspace.path("checkpoint"),
        ) as query:
            for delivery_no in delivery_numbers:
                append_to_feed(
                    records.where(delivery_no_col == delivery_no),
                    workspace.path("feed"),
                )
                query.processAllAvailable()
                snapshots.append(
                    materialize(
                        _snapshot_campaign_metrics(workspace).select(
                            F.lit(delivery_no).alias("delivery_no"), "*"
                        )
                    )
                )
    return reduce(DataFrame.union, snapshots)


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record by arrival order for each source table and key, tracked in Spark's state store."""
    workspace = Workspace(spark, "stream")
    keys = ["source_table", *ITEM_KEY_COLUMNS]
    records = with_source_table(read_feed_stream(spark, workspace.path("feed")))
    record_metadata = records.select(*keys, "arrival_no", "seq", "event_name")
    job = tables.LatestRows(
        record_metadata, keys, ["arrival_no"], workspace.path("latest")
    )
    _replay_table(
        workspace, data_dir, lambda _, checkpoint_dir: job.run(checkpoint_dir)
    )
    return job.table.read()


def stream_attach_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the task rows of every progress write and return the log.

    Unlike the curated table, the log retains every version. Deadlines are joined from a static campaign table.
    """
    workspace = Workspace(spark, "stream")
    campaigns = load(spark, data_dir, "campaign_info")
    _replay_table(
        workspace,
        data_dir,
        lambda feed_dir, checkpoint_dir: tables.log_task_rows(
            campaigns, feed_dir, workspace.path("log"), checkpoint_dir
        ),
    )
    return tables.read_task_log(spark, workspace.path("log"))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and return one record per change.

    Consumers that count or append then don't need to handle duplicates from at-least-once delivery.
    """
    return (
        _run_streaming_job(spark, data_dir, CleanFeed)
        .read()
        .select(
            "source_table",
            "seq",
            "arrival_no",
            "event_name",
            *ITEM_KEY_COLUMNS,
            "changed_at",
        )
    )


def stream_late_record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that arrived more than an hour behind the feed's event-time high-water mark.

    Consumers of the on-time output can finalize an hourly window soon after it ends.
    """
    return (
        _run_streaming_job(spark, data_dir, LateSplit)
        .late()
        .select("arrival_no", "seq", "changed_at", "high_mark", "seconds_behind")
    )


def stream_hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed volume and latency per hour and source table.

    Late records are still counted in their event-time hour.
    """
    return _run_streaming_job(spark, data_dir, FeedHealth).read()


def stream_campaign_reward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts, completions and reward totals per campaign, excluding deleted items.

    Each image holds the item's cumulative total, so a new version replaces the previous version's contribution.
    """
    workspace = Workspace(spark, "stream")
    job = CampaignTotals(spark, workspace.path("output"))
    job.initialize(load(spark, data_dir, "progress_items"))
    _replay_table(workspace, data_dir, job.run)
    return job.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity.

    A gap of more than 30 minutes between writes starts a new session.
    """
    return _run_streaming_job(spark, data_dir, UserSessions).read()


def stream_stalled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for in-progress items that went unchanged for more than a week.

    An alert is retracted if a late record invalidates it.
    """
    return _run_streaming_job(spark, data_dir, StalledItems).read()


def stream_task_review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each pending task took to pass or fail validation.

    Only results within a week of the task becoming pending are counted.
    """
    return _run_streaming_job(spark, data_dir, ReviewTimes).read()
