"""Source-side queries: bulk loads, and change feeds and exports generated from tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    CAMPAIGN_SPEC,
    ITEM_KEY_COLUMNS,
    ITEM_STATE_COLUMN,
    ITEM_TOTAL_COLUMN,
    PROGRESS_SPEC,
)
from cdcflow.functions.counts import array_sum
from cdcflow.operators.ordered import range_partition_id
from cdcflow.operators.reshape import item_rows
from cdcflow.plans import load as loading
from cdcflow.plans.mirror import Mirror
from cdcflow.plans.replicas import Replica
from cdcflow.session import Workspace, materialize
from cdcflow.sources.datasets import load, load_for_parsing
from cdcflow.sources.feed import MIN_LIVE_ARRIVAL_NO
from cdcflow.specs import TableSpec


def _bulk_load_items(
    spark: SparkSession, data_dir: str, spec: TableSpec, export: str, puts: str
) -> DataFrame:
    table = loading.SourceTable(spark, Workspace(spark, "load").root, spec)
    table.restore(load(spark, data_dir, export))
    table.load(load(spark, data_dir, puts))
    return item_rows(table.read().select(*spec.columns, "put_no"), spec)


def load_progress_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the progress table and return one row per task.

    A put overwrites the entire item. Puts with a null or empty key are quarantined without failing the load.
    """
    return _bulk_load_items(
        spark, data_dir, PROGRESS_SPEC, "progress_items", "progress_puts"
    )


def load_campaign_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the campaign table and return one row per task.

    A put overwrites the entire campaign, including its task list.
    """
    return _bulk_load_items(
        spark, data_dir, CAMPAIGN_SPEC, "campaign_info", "campaign_puts"
    )


def refused_puts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the puts from both bulk loads that are rejected for an invalid key.

    Each row identifies the invalid key column so the producer can correct the put.
    """
    specs_by_dataset = {"progress_puts": PROGRESS_SPEC, "campaign_puts": CAMPAIGN_SPEC}
    return loading.rejected_puts(
        {
            name: (spec, load(spark, data_dir, name))
            for name, spec in specs_by_dataset.items()
        }
    )


def emit_progress_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the progress load's change records as a batched feed and return them.

    A put identical to the stored item emits no record, which keeps retries out of the feed.
    """
    records = materialize(
        loading.put_changes(
            load(spark, data_dir, "progress_items"),
            load(spark, data_dir, "progress_puts"),
            PROGRESS_SPEC,
        )
    )
    loading.write_feed(
        records, Workspace(spark, "emit").root, range_partition_id(records, "seq")
    )
    return records.select(
        F.col("seq").alias("put_no"),
        "event_name",
        *ITEM_KEY_COLUMNS,
        "task_count",
        "new_image",
    )


def seed_feed_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both source tables as a batched feed of INSERT records and return the records.

    This bootstraps a new consumer to the current state through its regular input.
    """
    tables = {
        PROGRESS_SPEC: load(spark, data_dir, "progress_items"),
        CAMPAIGN_SPEC: load(spark, data_dir, "campaign_info"),
    }
    records = materialize(loading.seed_records(tables))
    loading.write_feed(records, Workspace(spark, "seed").root)
    return records.select(
        "source_table", *ITEM_KEY_COLUMNS, "event_name", "null_count", "new_image"
    )


def bootstrap_replica_without_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap replicas of both source tables from a seed feed, then apply a live feed that has no ``seq``.

    The latest arrival wins, so any live change overrides the seed. Returns one row per non-deleted item;
    ``arrival_no`` is null if its current version came from the seed.
    """
    workspace = Workspace(spark, "bootstrap")
    mirror = Mirror(spark, workspace.path("copies"))
    tables = {
        PROGRESS_SPEC: load(spark, data_dir, "progress_items"),
        CAMPAIGN_SPEC: load(spark, data_dir, "campaign_info"),
    }
    mirror.apply(
        loading.write_feed(loading.seed_records(tables), workspace.path("seed")).read()
    )
    records = load_for_parsing(spark, data_dir, "change_records").drop("seq")
    (median_arrival_no,) = records.approxQuantile("arrival_no", [0.5], 0.01) or [0]
    for batch_filter in (
        F.col("arrival_no") <= median_arrival_no,
        F.col("arrival_no") > median_arrival_no,
    ):
        mirror.apply(records.where(batch_filter))

    def summarize_replica(
        replica: Replica, user_id: Column, reward_field: str
    ) -> DataFrame:
        tasks = F.col(replica.spec.list_field.column)
        return replica.live("arrival_no").select(
            F.lit(replica.spec.source_name).alias("source_table"),
            user_id.cast("string").alias("user_id"),
            "campaign_id",
            F.when(
                F.col("arrival_no") >= MIN_LIVE_ARRIVAL_NO, F.col("arrival_no")
            ).alias("arrival_no"),
            "updated_at",
            F.array_size(tasks).alias("task_count"),
            array_sum(tasks[reward_field]).alias("reward_sum"),
        )

    progress = summarize_replica(mirror.progress, F.col("user_id"), "reward_earned")
    return progress.union(
        summarize_replica(mirror.campaigns, F.lit(None), "reward_amount")
    )


def diff_progress_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two progress snapshots, write the changes as a batched feed and return them.

    Use this to backfill a period when the change feed was disabled or lost.
    """
    diff_columns = {"changed_columns": F.array_join("changed_columns", ",")} | {
        f"{side}_{name}": F.col(side)[column]
        for name, column in (("state", ITEM_STATE_COLUMN), ("total", ITEM_TOTAL_COLUMN))
        for side in ("old", "new")
    }
    before = load(spark, data_dir, "progress_backup")
    after = load(spark, data_dir, "progress_items")
    records = materialize(
        loading.snapshot_records(before, after, PROGRESS_SPEC, **diff_columns)
    )
    loading.write_feed(records, Workspace(spark, "diff").root)
    return records.select(*ITEM_KEY_COLUMNS, "event_name", *diff_columns)


def export_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the progress snapshot as raw-zone objects and report object key collisions.

    Items with the same object key would overwrite each other in the raw zone, so check this before an initial load.
    """
    return loading.export_objects(
        load(spark, data_dir, "progress_items"),
        PROGRESS_SPEC,
        Workspace(spark, "export").root,
    )
