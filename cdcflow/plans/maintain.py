"""Maintenance jobs for a stored curated table. Each commits once, when its output is complete.

Backfills and purges are logged in the table's ``runs``, and publish ``table_name`` only on success. If a
refresher manages the table, they also repair its raw tables so that a later refresh doesn't revert them. The
refresher's own ``backfill`` and ``purge`` do the same without reading the curated files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.campaigns import CURATED_PARTITION_COLUMN, ITEM_KEY_COLUMNS, PROGRESS_SPEC
from cdcflow.functions.times import month_of
from cdcflow.operators.changes import decode_changes
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import latest_by_key
from cdcflow.plans import repairs
from cdcflow.plans.curate import CuratedTable, task_rows
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.session import materialize, scratch
from cdcflow.sources.catalog import publish_table
from cdcflow.sources.tables import StoredTable
from cdcflow.specs import schema_of


def _get_partition_values(table: CuratedTable, df: DataFrame) -> list[str | None]:
    return [value for (value,) in df.select(table.partition_of()).distinct().collect()]


def backfill_period(
    table: CuratedTable,
    progress: DataFrame,
    campaigns: DataFrame,
    start: str,
    end: str,
    table_name: str | None = None,
) -> None:
    """Rebuild the rows where ``start <= created_at < end`` (compared as strings) from an export.

    Partitions that become empty are dropped. Partitions with no rows in the period are left untouched.
    """
    in_period = repairs.in_period(start, end)
    with table.runs.record("backfill") as run:
        if refresher := CuratedRefresher.of(table):
            run.step("replace items")
            repairs.backfill(refresher.mirror, progress, start, end)
        run.step("transform")
        rebuilt_rows = task_rows(progress.where(in_period), campaigns)
        if table.grain == "created_at":
            table.replace_where(
                rebuilt_rows, lambda value: value is not None and start <= value < end
            )
        else:
            candidate_partitions = [
                day
                for day in table.partitions()
                if day == "unknown" or start[: len(day)] <= day < end
            ]
            existing_partitions = _get_partition_values(
                table, table.read(candidate_partitions).where(in_period)
            )
            partitions = {
                *existing_partitions,
                *_get_partition_values(table, progress.where(in_period)),
            }
            retained_rows = table.read(partitions).where(~in_period)
            table.replace_partitions(
                retained_rows.unionByName(rebuilt_rows, allowMissingColumns=True),
                partitions,
            )
        if table_name:
            run.step("register output")
            publish_table(table, table_name)


def deleted_items(records: DataFrame) -> DataFrame:
    """Return the keys of the progress items whose latest change is a delete, with that delete's ``seq``."""
    return (
        latest_by_key(decode_changes(records, PROGRESS_SPEC), ITEM_KEY_COLUMNS, ["seq"])
        .where("deleted")
        .select(*ITEM_KEY_COLUMNS, "seq")
    )


def purge_items(
    table: CuratedTable, keys: DataFrame, table_name: str | None = None
) -> list[str | None]:
    """Delete all rows of the items in ``keys``. Only the affected partitions are rewritten; return their values."""
    with table.runs.record("purge") as run, scratch(table.spark):
        run.step("remove rows")
        deletes = materialize(keys)
        if refresher := CuratedRefresher.of(table):
            repairs.purge(refresher.mirror, deletes)
        keys = deletes.drop("seq")
        partitions = _get_partition_values(
            table, join_on(table.read(), keys, keys.columns, "left_semi")
        )
        if partitions:
            table.replace_partitions(
                join_on(table.read(partitions), keys, keys.columns, "left_anti"),
                partitions,
            )
        if table_name:
            run.step("register output")
            publish_table(table, table_name)
        return partitions


def repartition_by_month(table: StoredTable, root: str) -> StoredTable:
    """Copy the table to Parquet partitioned by ``created_month``, using ``unknown`` for invalid timestamps."""
    columns = [column for column in table.schema if column.name != "created_month"]
    monthly_table = StoredTable(
        table.spark,
        root,
        schema_of(columns, created_month="string"),
        "parquet",
        "created_month",
    )
    monthly_table.replace(
        table.read().withColumn("created_month", month_of(CURATED_PARTITION_COLUMN))
    )
    return monthly_table


def keep_latest_runs(df: DataFrame, root: str) -> StoredTable:
    """Deduplicate task rows appended by multiple runs, keeping each item's rows from its highest ``run_no``.

    Duplicates within a run are preserved. ``df`` may be read from the output table at ``root``.
    """
    latest_runs = df.groupBy(*ITEM_KEY_COLUMNS).agg(F.max("run_no").alias("run_no"))
    output_table = StoredTable(
        df.sparkSession, root, df.schema, "csv", CURATED_PARTITION_COLUMN
    )
    output_table.replace(
        join_on(
            df,
            latest_runs,
            [*ITEM_KEY_COLUMNS, "run_no"],
            "left_semi",
            match_nulls=True,
        )
    )
    return output_table
