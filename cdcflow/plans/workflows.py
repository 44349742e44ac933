"""End-to-end pipelines that land JSON in a raw zone, build a curated table and register it in the catalog.

Steps run in order and an error aborts the run, so the table is registered only after a successful
transform. Runs are logged and idempotent. Subsequent runs append files to the raw zone and rewrite
only the affected curated partitions. The raw tables are registered in the same database as the curated table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cdcflow.campaigns import CAMPAIGN_SPEC, PROGRESS_SPEC
from cdcflow.operators.ordered import range_partition_id
from cdcflow.plans.curate import Grain, run_log
from cdcflow.plans.load import SourceTable, feed_table
from cdcflow.plans.mirror import TableNames
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.plans.replicas import Rules
from cdcflow.sources.feed import pack_batches


def build_pipeline(
    spark: SparkSession,
    root: str,
    table_name: str,
    rules: Rules = "objects",
    grain: Grain | None = None,
    traced: bool = False,
    compression: str | None = None,
) -> CuratedRefresher:
    """Build a raw-to-curated pipeline under ``root`` that registers its tables in the database of ``table_name``."""
    raw_table_names = TableNames.within(table_name.rpartition(".")[0])
    storage_options = {
        "raw_format": "json",
        "raw_tables": raw_table_names,
        "compression": compression,
    }
    return CuratedRefresher(
        spark, root, table_name, rules, grain, traced=traced, **storage_options
    )


def objects_to_curated(objects: DataFrame, root: str, table_name: str) -> DataFrame:
    """Refresh the curated table from a full snapshot of a raw zone with one JSON object per file.

    Rows whose source object is missing from the snapshot are deleted.
    """
    build_pipeline(objects.sparkSession, root, table_name).refresh_objects(
        objects, remove_missing=True
    )
    return objects.sparkSession.table(table_name)


def feed_to_curated(batches: DataFrame, root: str, table_name: str) -> DataFrame:
    """Refresh the curated table by applying change batches on top of the data already ingested under ``root``."""
    build_pipeline(batches.sparkSession, root, table_name).apply(batches)
    return batches.sparkSession.table(table_name)


def puts_to_curated(
    progress_puts: DataFrame, campaign_puts: DataFrame, root: str, table_name: str
) -> DataFrame:
    """Refresh the curated table from bulk loads, via the keyed source tables and their change feeds.

    The source tables are loaded only after their changes are captured, so retrying a run that failed in between
    re-emits the same changes. Items with colliding object keys, such as ("a_b", "c") and ("a", "b_c"),
    remain distinct.
    """
    spark = progress_puts.sparkSession
    source_tables = [
        SourceTable(spark, f"{root}/source/{spec.name}", spec)
        for spec in (PROGRESS_SPEC, CAMPAIGN_SPEC)
    ]
    refresher = build_pipeline(spark, root, table_name, "raw")
    with run_log(spark, root).record("puts_to_curated") as run:
        run.step("emit changes")
        loads = [
            (table, table.in_order(puts))
            for table, puts in zip(source_tables, (progress_puts, campaign_puts))
        ]
        emitted_batches = []
        for table, load in loads:
            feed = feed_table(spark, f"{root}/feed/{table.spec.name}")
            feed.append(
                pack_batches(
                    table.changes_from(load), range_partition_id(load.puts, "seq")
                )
            )
            emitted_batches.append(feed.read_folders(feed.head.added))
        run.step("capture")
        refresher.mirror.apply(reduce(DataFrame.unionByName, emitted_batches))
        run.step("load")
        for table, load in loads:
            table.load(load)
        refresher.catch_up(run)
    return spark.table(table_name)
