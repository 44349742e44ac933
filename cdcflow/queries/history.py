"""Queries that depend on change order: current state, version history and sequence anomalies."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import CAMPAIGN_SPEC, PROGRESS_SPEC
from cdcflow.operators.changes import decode_records
from cdcflow.operators.reshape import item_rows
from cdcflow.plans import audits, history
from cdcflow.plans.curate import task_rows
from cdcflow.plans.replicas import Replica
from cdcflow.session import Workspace
from cdcflow.sources.datasets import load, load_for_parsing
from cdcflow.sources.tables import StoredTable


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "change_records")


def latest_progress_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write for each progress item by sequence number.

    Ordering by ``seq`` stops a late or duplicate record from overwriting newer data, as it can in the raw zone.
    """
    return history.latest_progress(_records(spark, data_dir))


def merge_changes_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the progress export and return one row per task.

    The feed is applied in two batches, newer changes first, since the merge is order-independent.
    """
    replica = Replica(
        spark, Workspace(spark, "merge").root, PROGRESS_SPEC, partitioned=False
    )
    replica.replace(load(spark, data_dir, "progress_items"))
    records = _records(spark, data_dir)
    (median_seq,) = records.approxQuantile("seq", [0.5], 0.01) or [0]
    for batch_filter in (F.col("seq") > median_seq, F.col("seq") <= median_seq):
        replica.apply(decode_records(records.where(batch_filter), [PROGRESS_SPEC]))
    return item_rows(replica.live(), PROGRESS_SPEC)


def progress_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history table: every version of each item with its validity period."""
    versions = history.version_history(_records(spark, data_dir))
    table = StoredTable(spark, Workspace(spark, "history").root, versions.schema)
    table.replace(versions)
    return table.read()


def task_progress_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task rows as of the end of July 2025, so later changes don't affect the month-end close."""
    records = _records(spark, data_dir)
    month_end = datetime(2025, 8, 1, tzinfo=timezone.utc)
    progress = history.table_as_of(
        load(spark, data_dir, "progress_items"), records, PROGRESS_SPEC, month_end
    )
    campaigns = history.table_as_of(
        load(spark, data_dir, "campaign_info"), records, CAMPAIGN_SPEC, month_end
    )
    return task_rows(progress, campaigns)


def daily_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-deleted items per campaign and state at the end of each day.

    Provides a daily trend, including days without an export.
    """
    return history.daily_snapshots(
        load(spark, data_dir, "progress_items"), _records(spark, data_dir)
    )


def task_deadline_as_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each progress write's tasks to the deadlines in effect at the time of the write.

    The as-of join keeps later deadline changes from affecting how earlier user activity is evaluated.
    """
    return history.deadlines_as_of(
        load(spark, data_dir, "campaign_info"), _records(spark, data_dir)
    )


def task_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks added, changed or dropped by each progress write.

    Each image contains the full task list, so task-level changes are derived by diffing consecutive versions.
    """
    return history.task_events(
        load(spark, data_dir, "progress_items"), _records(spark, data_dir)
    )


def campaign_task_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a campaign's tasks, with the number of affected users.

    Provides an audit trail of rewards and deadlines that changed while users were working on the tasks.
    """
    return history.task_revisions(
        load(spark, data_dir, "campaign_info"),
        _records(spark, data_dir),
        load(spark, data_dir, "progress_items"),
    )


def feed_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with their item's previous state.

    For example, an update without a prior insert means that a record was lost in transit.
    """
    return history.sequence_anomalies(
        load(spark, data_dir, "progress_items"), _records(spark, data_dir)
    )


def progress_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize state transitions and the time spent in each state.

    Highlights where users get stuck and any invalid transitions.
    """
    return history.state_transitions(_records(spark, data_dir))


def user_reward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reward transactions with each user's running balance.

    Images contain only running totals; the ledger records when each amount was earned or reversed.
    """
    return history.reward_ledger(
        load(spark, data_dir, "progress_items"), _records(spark, data_dir)
    )


def object_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects in which one campaign's progress overwrites another's.

    The object key omits the campaign ID, so when a user joins several campaigns at once only one item is kept.
    """
    return audits.key_collisions(_records(spark, data_dir))


def out_of_order_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects that are stale because an older or redelivered change arrived last.

    These objects need to be repaired from the source.
    """
    return audits.stale_objects(_records(spark, data_dir))
