"""Queries that build, publish and maintain the curated table."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    CURATED_PARTITION_COLUMN,
    CURATED_SCHEMA,
    ITEM_KEY_COLUMNS,
    ITEM_STATE_COLUMN,
    PROGRESS_SPEC,
)
from cdcflow.functions.counts import zero_if_null, total
from cdcflow.operators.changes import is_delete, route_by_table, with_source_table
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import multiset_delta
from cdcflow.plans import curate, evolve, maintain, reports, workflows
from cdcflow.plans.erasure import Erasure
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.session import Workspace, materialize
from cdcflow.sources.catalog import list_partitions, publish_table, register_folder
from cdcflow.sources.datasets import SCHEMAS, load, load_for_parsing, table_path
from cdcflow.sources.files import write_partitioned
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming.feed import append_to_feed


def raw_task_rows(
    spark: SparkSession, data_dir: str, progress: str = "user_campaign"
) -> DataFrame:
    """Compute the curated rows from the raw tables without storing them."""
    return curate.task_rows(
        load(spark, data_dir, progress), load(spark, data_dir, "campaign_info")
    )


def register_input(workspace: Workspace, data_dir: str, name: str) -> str:
    """Register an input table in the workspace's database and return its qualified name."""
    register_folder(
        workspace.spark,
        workspace.table(name),
        table_path(data_dir, name),
        "parquet",
        SCHEMAS[name],
    )
    return workspace.table(name)


def write_curated_table(workspace: Workspace, data_dir: str) -> curate.CuratedTable:
    """Build the curated table from the raw tables and write it to the workspace."""
    table = curate.CuratedTable(workspace.spark, workspace.path("curated"))
    table.replace(raw_task_rows(workspace.spark, data_dir))
    return table


def publish_and_read(
    workspace: Workspace, table: StoredTable, name: str = "task_progress"
) -> DataFrame:
    """Register a stored table in the workspace's database and read it by name."""
    publish_table(table, workspace.table(name))
    return workspace.spark.table(workspace.table(name))


def task_progress_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job: read both raw tables by name, write task rows as partitioned CSV, and read them back.

    This is the table that analysts query: one row per user, campaign and task, with the task's deadline.
    """
    workspace = Workspace(spark, "transform")
    input_tables = [
        register_input(workspace, data_dir, name)
        for name in ("user_campaign", "campaign_info")
    ]
    return curate.run_transform(
        spark, "task_progress", *input_tables, workspace.path("curated")
    ).read()


def raw_zone_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the curated table from raw JSON objects.

    Use this when another system populates the raw zone. Values of the wrong type become null and malformed objects
    are quarantined.
    """
    workspace = Workspace(spark, "objects")
    return workflows.objects_to_curated(
        load_for_parsing(spark, data_dir, "raw_objects"),
        workspace.root,
        workspace.table("task_progress"),
    )


def feed_to_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest change batches into the raw zone, then build and register the curated table.

    The usual raw zone rules apply: keep the last record to arrive for each object key and ignore deletes.
    """
    workspace = Workspace(spark, "feed")
    return workflows.feed_to_curated(
        load_for_parsing(spark, data_dir, "change_batches"),
        workspace.root,
        workspace.table("task_progress"),
    )


def puts_to_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load keyed tables, ingest their change feeds into the raw zone, then build and register the curated table.

    Runs every stage, so it suits an initial load or an end-to-end test.
    """
    workspace = Workspace(spark, "puts")
    put_dfs = [
        load(spark, data_dir, name) for name in ("progress_puts", "campaign_puts")
    ]
    return workflows.puts_to_curated(
        *put_dfs, workspace.root, workspace.table("task_progress")
    )


def feed_to_faithful_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a curated table that mirrors the source by applying changes, including deletes, by item key and ``seq``."""
    workspace = Workspace(spark, "mirror")
    refresher = CuratedRefresher(
        spark, workspace.root, workspace.table("task_progress"), rules="faithful"
    )
    refresher.apply(load_for_parsing(spark, data_dir, "change_batches"))
    return spark.table(workspace.table("task_progress"))


def refresh_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table, then incrementally refresh it after the feed's first day, first month and end.

    Each run reads only new records and rewrites only the affected partitions. The result matches a full rebuild.
    """
    workspace = Workspace(spark, "refresh")
    refresher = CuratedRefresher(
        spark, workspace.root, workspace.table("task_progress")
    )
    refresher.initialize(
        load(spark, data_dir, "user_campaign"), load(spark, data_dir, "campaign_info")
    )
    changes_df = load_for_parsing(spark, data_dir, "change_records")
    for cutoff in (
        datetime(2025, 7, 2, tzinfo=timezone.utc),
        datetime(2025, 8, 1, tzinfo=timezone.utc),
        None,
    ):
        refresher.refresh(changes_df, cutoff)
    return spark.table(workspace.table("task_progress"))


def refresh_faithful_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from the source exports, then apply the feed in sequence order, including deletes."""
    workspace = Workspace(spark, "refresh")
    refresher = CuratedRefresher(
        spark, workspace.root, workspace.table("task_progress"), rules="faithful"
    )
    refresher.initialize(
        load(spark, data_dir, "progress_items"), load(spark, data_dir, "campaign_info")
    )
    refresher.refresh(load_for_parsing(spark, data_dir, "change_records"))
    return spark.table(workspace.table("task_progress"))


def scheduled_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate four scheduled runs over a feed directory and return partition statistics after each.

    Run 1 reads the batches through May except April's, which arrive late. Run 2 catches up through July, run 3 reads
    the rest, and run 4 finds no new data. Each run reads only unprocessed files.
    """
    workspace = Workspace(spark, "schedule")
    batches_df = load_for_parsing(spark, data_dir, "change_batches")
    before_april, before_may, before_june, before_august = (
        F.col("received_at") < datetime(2025, m, 1, tzinfo=timezone.utc)
        for m in (4, 5, 6, 8)
    )
    arrival_run_no = (
        F.when(before_april | (before_june & ~before_may), 1)
        .when(before_august, 2)
        .otherwise(3)
    )
    table_name = workspace.table("task_progress")
    run_stats = []
    for run_no in range(1, 5):
        if run_no < 4:
            append_to_feed(
                batches_df.where(arrival_run_no == run_no), workspace.path("feed")
            )
        batches_read = workflows.build_pipeline(
            spark, workspace.path("lake"), table_name
        ).refresh_from(workspace.path("feed"))
        by_partition = spark.table(table_name).groupBy(
            F.lit(run_no).alias("run_no"), CURATED_PARTITION_COLUMN
        )
        stats_df = by_partition.agg(
            F.lit(batches_read).cast("bigint").alias("batches_read"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            total("reward_earned").alias("reward_sum"),
            F.max("task_deadline").alias("last_deadline"),
        )
        run_stats.append(materialize(stats_df))
    return reduce(DataFrame.union, run_stats)


def evolve_curated_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the progress objects through June, then add three attributes as columns and append the later objects.

    The first run's files are not rewritten, so their rows have nulls in the new columns.
    """
    workspace = Workspace(spark, "evolve")
    objects_df = load_for_parsing(spark, data_dir, "raw_objects")
    table = evolve.IncrementalTaskTable(spark, workspace.root)
    table_name = workspace.table("task_progress")
    table.append(
        objects_df, table_name, until=datetime(2025, 7, 1, tzinfo=timezone.utc)
    )
    new_attributes = [
        ("trial", "trial", "boolean"),
        ("boost", "boost", "double"),
        ("device_kind", "device.kind", "string"),
    ]
    table.append(
        objects_df,
        table_name,
        [evolve.Attribute(*attribute) for attribute in new_attributes],
    )
    return spark.table(table_name)


def register_curated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write task rows in two loads, register each load's partitions, and return statistics per partition.

    SQL only reads partitions registered in the catalog, so ``load_no`` shows when each became queryable.
    """
    workspace = Workspace(spark, "partitions")
    path = workspace.path("curated")
    table_name = workspace.table("task_progress")
    tasks_df = raw_task_rows(spark, data_dir)
    partition_col = F.col(CURATED_PARTITION_COLUMN)
    is_first_load = partition_col.isNull() | (partition_col < "2025-06")
    first_load_by_partition: dict[str | None, int] = {}
    for load_no, load_df in enumerate(
        (tasks_df.where(is_first_load), tasks_df.where(~is_first_load)), start=1
    ):
        write_partitioned(load_df, path, "csv", CURATED_PARTITION_COLUMN, append=True)
        register_folder(
            spark, table_name, path, "csv", CURATED_SCHEMA, CURATED_PARTITION_COLUMN
        )
        first_load_by_partition = (
            dict.fromkeys(list_partitions(spark, table_name), load_no)
            | first_load_by_partition
        )

    second_load_partitions = [
        value for value, load_no in first_load_by_partition.items() if load_no == 2
    ]
    return (
        spark.table(table_name)
        .groupBy(CURATED_PARTITION_COLUMN)
        .agg(
            F.when(partition_col.isin(second_load_partitions), 2)
            .otherwise(1)
            .alias("load_no"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("campaign_id").alias("min_campaign_id"),
        )
    )


def curated_sql_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the curated table and summarise May 2025 in SQL, reading only that month's partitions."""
    workspace = Workspace(spark, "period")
    publish_table(
        write_curated_table(workspace, data_dir), workspace.table("task_progress")
    )
    return reports.query_period(
        spark, workspace.table("task_progress"), "2025-05-01", "2025-06-01"
    )


def backfill_curated_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill April 2025 in the curated table from the source export.

    Corrects that month's rows that are missing or stale in the raw zone, without rebuilding other months.
    """
    workspace = Workspace(spark, "backfill")
    table = write_curated_table(workspace, data_dir)
    publish_table(table, workspace.table("task_progress"))
    maintain.backfill_period(
        table,
        load(spark, data_dir, "progress_items"),
        load(spark, data_dir, "campaign_info"),
        "2025-04-01",
        "2025-05-01",
    )
    return publish_and_read(workspace, table)


def purge_deleted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove items from the curated table that the feed shows as deleted at the source.

    Change capture ignores deletes, so these items would otherwise remain indefinitely.
    """
    table = write_curated_table(Workspace(spark, "purge"), data_dir)
    maintain.purge_items(
        table,
        maintain.deleted_items(load_for_parsing(spark, data_dir, "change_records")),
    )
    return table.read()


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users who deleted progress before August from the change log, raw zone and curated table.

    The rest of the feed is then appended with those users filtered out. Returns counts of erased, suppressed
    (``held_back``) and retained rows by store and campaign.
    """
    workspace = Workspace(spark, "erase")
    changes_df = load_for_parsing(spark, data_dir, "change_records")
    is_before_cutoff = F.col("received_at") < datetime(2025, 8, 1, tzinfo=timezone.utc)
    stores = {"curated": write_curated_table(workspace, data_dir)}
    for name, df in (
        ("change_log", changes_df.where(is_before_cutoff)),
        ("raw_zone", load(spark, data_dir, "user_campaign")),
    ):
        stores[name] = StoredTable(spark, workspace.path(name), df.schema)
        stores[name].replace(df)
    publish_table(stores["curated"], workspace.table("task_progress"))
    erasure = Erasure(spark, workspace.path("requests"))
    erasure.request(
        with_source_table(changes_df.where(is_before_cutoff)).where(
            is_delete(PROGRESS_SPEC)
        )
    )

    def count_by_campaign(store: str, df: DataFrame, outcome: str) -> DataFrame:
        return df.groupBy(
            F.lit(store).alias("store"), "campaign_id", F.lit(outcome).alias("fate")
        ).count()

    excluded_counts = [
        count_by_campaign(
            name, erasure.flag(table.read()).where("is_requested"), "erased"
        )
        for name, table in stores.items()
    ]
    excluded_counts.append(
        count_by_campaign(
            "change_log",
            erasure.flag(changes_df.where(~is_before_cutoff)).where("is_requested"),
            "held_back",
        )
    )
    counts_df = materialize(reduce(DataFrame.union, excluded_counts))
    for name, table in stores.items():
        erasure.erase(
            table, workspace.table("task_progress") if name == "curated" else None
        )
    stores["change_log"].append(erasure.admit(changes_df.where(~is_before_cutoff)))
    counts_df = reduce(
        DataFrame.union,
        [
            count_by_campaign(name, table.read(), "kept")
            for name, table in stores.items()
        ],
        counts_df,
    )
    return counts_df.groupBy("store", "campaign_id").agg(
        *[
            total(F.when(F.col("fate") == outcome, F.col("count"))).alias(
                f"{outcome}_rows"
            )
            for outcome in ("erased", "held_back", "kept")
        ]
    )


def keep_repairs_through_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill April, refresh through July, purge deleted items, erase some users, and apply the remaining changes.

    Each repair also updates the raw JSON tables and is recorded, so neither the final refresh nor a late-arriving
    write reverts it. The erased users are those who let a campaign expire without attempting a task. Five successive
    jobs rewrite most of the curated table, so its CSV files and the raw JSON are compressed.
    """
    workspace = Workspace(spark, "repairs")
    export_df = load(spark, data_dir, "progress_items")
    changes_df = load_for_parsing(spark, data_dir, "change_records")
    refresher = workflows.build_pipeline(
        spark,
        workspace.root,
        workspace.table("task_progress"),
        "raw",
        compression="gzip",
    )
    refresher.initialize(
        load(spark, data_dir, "user_campaign"), load(spark, data_dir, "campaign_info")
    )
    refresher.backfill(export_df, "2025-04", "2025-05")
    refresher.refresh(
        changes_df, datetime(2025, 8, 1, tzinfo=timezone.utc), overwrite=True
    )
    refresher.purge(maintain.deleted_items(changes_df))
    refresher.erase(
        export_df.where(
            (F.col(ITEM_STATE_COLUMN) == "EXPIRED")
            & (F.array_size("progress_details") == 0)
        )
    )
    refresher.refresh(changes_df, overwrite=True)
    return spark.table(workspace.table("task_progress"))


def resync_after_feed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the older export, leaving a gap in June, then resync the tables from the newer export.

    Returns one row per item with the resync action and its curated row count and reward total before and after.
    Items changed by the feed are newer than either export, so the resync skips them.
    """
    workspace = Workspace(spark, "resync")
    changes_df = load_for_parsing(spark, data_dir, "change_records")
    refresher = CuratedRefresher(
        spark, workspace.root, workspace.table("task_progress"), rules="faithful"
    )
    refresher.initialize(
        load(spark, data_dir, "progress_backup"), load(spark, data_dir, "campaign_info")
    )
    refresher.apply(route_by_table(changes_df, [PROGRESS_SPEC])[PROGRESS_SPEC.name])

    def aggregate_item_totals(suffix: str) -> DataFrame:
        by_item = spark.table(workspace.table("task_progress")).groupBy(
            *ITEM_KEY_COLUMNS
        )
        return by_item.agg(
            F.count("*").alias(f"rows_{suffix}"),
            total("reward_earned").alias(f"reward_{suffix}"),
        )

    before_df = materialize(aggregate_item_totals("before"))
    actions_df = refresher.resync(load(spark, data_dir, "progress_items"))
    comparison_df = join_on(
        join_on(actions_df, before_df, ITEM_KEY_COLUMNS, "left"),
        aggregate_item_totals("after"),
        ITEM_KEY_COLUMNS,
        "left",
    )
    metric_columns = [
        f"{metric}_{suffix}"
        for metric in ("rows", "reward")
        for suffix in ("before", "after")
    ]
    return comparison_df.select(
        *actions_df.columns,
        *[zero_if_null(name).alias(name) for name in metric_columns],
    )


def repartition_curated_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the curated table's many CSV partitions into Parquet partitioned by month.

    Scans over long periods then open a few columnar files instead of one directory per day.
    """
    workspace = Workspace(spark, "monthly")
    return publish_and_read(
        workspace,
        maintain.repartition_by_month(
            write_curated_table(workspace, data_dir), workspace.path("monthly")
        ),
    )


def export_curated_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export task rows as plain partitioned CSV using the source's attribute names, and read them back."""
    return curate.export_with_source_names(
        raw_task_rows(spark, data_dir), Workspace(spark, "export").root
    )


def curated_row_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task rows added and removed between the older and newer exports.

    A downstream copy can apply ``delta`` instead of reloading the table.
    """
    return multiset_delta(
        raw_task_rows(spark, data_dir, "progress_backup"),
        raw_task_rows(spark, data_dir, "progress_items"),
    )


def flatten_campaign_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per task definition, with every column prefixed by ``right_``.

    The prefix avoids name collisions with the user's ID and timestamp columns in a join.
    """
    return curate.flat_campaign_tasks(load(spark, data_dir, "campaign_info"))


def task_progress_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all progress rows to task deadlines, with a reason for each unmatched row.

    Explains why the curated table has fewer rows than users have tasks.
    """
    return curate.all_task_rows(
        load(spark, data_dir, "user_campaign"), load(spark, data_dir, "campaign_info")
    )


def typed_task_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task rows with their time columns parsed as timestamps.

    The source stores times as strings. Values that aren't valid UTC timestamps become null and are counted.
    """
    return curate.typed_task_rows(raw_task_rows(spark, data_dir))
