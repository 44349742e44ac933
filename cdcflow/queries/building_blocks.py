"""Queries that demonstrate each of the library's basic operators in isolation on a full table."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.campaigns import (
    CAMPAIGN_SPEC,
    CURATED_PARTITION_COLUMN,
    ITEM_KEY_COLUMNS,
    PROGRESS_SPEC,
    SOURCE_TABLES,
)
from cdcflow.functions import identity, images, json_text
from cdcflow.functions.names import named
from cdcflow.functions.times import month_of
from cdcflow.operators import changes, joins, keyed, reshape
from cdcflow.plans import curate
from cdcflow.plans.crawl import Crawler
from cdcflow.queries.workflows import raw_task_rows, register_input, write_curated_table
from cdcflow.session import Workspace
from cdcflow.sources.catalog import publish_table, register_folder
from cdcflow.sources.datasets import load, load_for_parsing
from cdcflow.sources.feed import RECORD_SCHEMA, unpack_batches
from cdcflow.sources.files import read_files, write_files, write_partitioned
from cdcflow.specs import TableSpec
from cdcflow.streaming.feed import copy_new_files, append_to_feed

TASK_SUMMARY_SQL = """
SELECT task_id, count(*) AS row_count, count(DISTINCT campaign_id) AS campaign_count, sum(reward_earned) AS reward_sum
FROM IDENTIFIER(:curated)
GROUP BY task_id
"""


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested progress items as JSON Lines with source attribute names, then read back one row per task."""
    path = Workspace(spark, "json").root
    item = json_text.with_attribute_names(
        F.struct(*PROGRESS_SPEC.columns), PROGRESS_SPEC
    )
    objects = load(spark, data_dir, "user_campaign").select(
        identity.object_key(PROGRESS_SPEC).alias("object_key"), item.alias("item")
    )
    write_files(objects.select("object_key", "item.*"), path, "json")
    stored_objects = read_files(
        spark,
        path,
        "json",
        StructType([objects.schema["object_key"], *PROGRESS_SPEC.attribute_schema]),
    )
    return reshape.item_rows(
        reshape.conform_items(stored_objects, PROGRESS_SPEC, keep=["object_key"]),
        PROGRESS_SPEC,
    )


def discovered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each crawled table with their types and non-null counts, read through the catalog.

    Paths excluded from the schema are also listed, with the number of objects that populate them.
    """
    workspace = Workspace(spark, "discover")
    crawler = Crawler(spark, workspace.path("lines"))
    crawler.crawl(load_for_parsing(spark, data_dir, "raw_objects"), workspace.database)

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(workspace.table(table_name))
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("column_type"),
                F.count(named(column)).alias("filled_rows"),
            )
            for column, data_type in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return reduce(
        DataFrame.union,
        [
            *(profile_table(spec.name) for spec in SOURCE_TABLES),
            crawler.left_out.read(),
        ],
    )


def table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw campaign table from the catalog and return one row per task."""
    return reshape.item_rows(
        spark.table(
            register_input(Workspace(spark, "catalog"), data_dir, "campaign_info")
        ),
        CAMPAIGN_SPEC,
    )


def new_files_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files in two incremental runs, split at 1 August 2025, and return each record's run number."""
    workspace = Workspace(spark, "scan")
    records = load(spark, data_dir, "change_records")
    is_before_cutoff = F.col("received_at") < F.lit(
        datetime(2025, 8, 1, tzinfo=timezone.utc)
    )
    for run_no, predicate in enumerate((is_before_cutoff, ~is_before_cutoff), start=1):
        append_to_feed(records.where(predicate), workspace.path("feed"))
        copy_new_files(
            spark,
            workspace.path("feed"),
            RECORD_SCHEMA,
            workspace.path("copy"),
            workspace.path("checkpoint"),
            run_no,
        )
    return spark.read.schema("arrival_no bigint, seq bigint, run_no int").parquet(
        workspace.path("copy")
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tasks in the progress export as CSV partitioned by ``created_at``, then read them back."""
    path = Workspace(spark, "csv").root
    task_rows = reshape.item_rows(
        load(spark, data_dir, "progress_items"), PROGRESS_SPEC
    )
    write_partitioned(task_rows, path, "csv", CURATED_PARTITION_COLUMN)
    return read_files(spark, path, "csv", task_rows.schema)


def monthly_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write task rows partitioned by month, register the table, and count rows per partition through the catalog."""
    workspace = Workspace(spark, "months")
    task_rows = raw_task_rows(spark, data_dir).withColumn(
        "created_month", month_of(CURATED_PARTITION_COLUMN)
    )
    write_partitioned(task_rows, workspace.path("curated"), "csv", "created_month")
    register_folder(
        spark,
        workspace.table("task_progress"),
        workspace.path("curated"),
        "csv",
        task_rows.schema,
        "created_month",
    )
    return (
        spark.table(workspace.table("task_progress"))
        .groupBy("created_month")
        .agg(F.count("*").alias("row_count"))
    )


def task_summary_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL summary over the entire registered curated table."""
    workspace = Workspace(spark, "sql")
    publish_table(
        write_curated_table(workspace, data_dir), workspace.table("task_progress")
    )
    return spark.sql(
        TASK_SUMMARY_SQL, args={"curated": workspace.table("task_progress")}
    )


def insert_and_modify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose event name is exactly INSERT or MODIFY."""
    return changes.filter_changes(load(spark, data_dir, "change_records")).select(
        "arrival_no", "seq", "event_name", *ITEM_KEY_COLUMNS
    )


def records_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the two known source tables, each labelled with the raw table it is routed to."""
    routed_records = changes.route_by_table(
        load(spark, data_dir, "change_records"), SOURCE_TABLES
    )
    return reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("table_name"), "arrival_no", "event_name")
            for name, df in routed_records.items()
        ],
    )


def source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table name from each record's source ARN."""
    return changes.with_source_table(load(spark, data_dir, "change_records")).select(
        "arrival_no", "source_arn", "source_table"
    )


def _load_batch_items(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    writes = changes.writes(
        unpack_batches(load_for_parsing(spark, data_dir, "change_batches")), spec
    )
    return reshape.item_rows(
        writes.select("batch_id", "record_pos", *spec.columns), spec
    )


def batch_progress_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the progress writes from the change batches, one row per task."""
    return _load_batch_items(spark, data_dir, PROGRESS_SPEC)


def batch_campaign_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the campaign writes from the change batches, one row per task."""
    return _load_batch_items(spark, data_dir, CAMPAIGN_SPEC)


def _progress_images(spark: SparkSession, data_dir: str) -> DataFrame:
    records = changes.route_by_table(
        load_for_parsing(spark, data_dir, "change_records"), [PROGRESS_SPEC]
    )[PROGRESS_SPEC.name]
    return reshape.with_columns_evaluated_once(
        records, image=images.parse_image(F.col("new_image"), PROGRESS_SPEC.fields)
    )


def image_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the state and creation time from each progress image; null if missing or the type tag is wrong."""
    attribute_by_column = {
        "state": "userCampaignProgressState",
        "created_at": "createdAt",
    }
    return _progress_images(spark, data_dir).select(
        "arrival_no",
        *[
            images.unwrap_string(F.col("image")[attribute]).alias(name)
            for name, attribute in attribute_by_column.items()
        ],
    )


def image_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reward total from each progress image as a raw string and, if valid, as an integer."""
    reward_total = F.col("image.totalTaskRewardsEarned")
    return _progress_images(spark, data_dir).select(
        "arrival_no",
        reward_total["N"].alias("number_text"),
        images.unwrap_int(reward_total).alias("number"),
    )


def image_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the task list in each progress image into one row per element, with null for invalid fields."""
    tasks = images.unwrap_list_of_maps(
        F.col("image.progressDetails"), PROGRESS_SPEC.list_field.fields
    )
    return reshape.list_rows(
        _progress_images(spark, data_dir).select("arrival_no", tasks.alias("tasks")),
        "tasks",
        position="pos",
    )


def typed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw progress item as a typed image."""
    return load(spark, data_dir, "user_campaign").select(
        *PROGRESS_SPEC.object_keys,
        images.encode_image(PROGRESS_SPEC.fields).alias("new_image"),
    )


def object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw-zone object key of each exported progress item."""
    return load(spark, data_dir, "progress_items").select(
        *ITEM_KEY_COLUMNS, identity.object_key(PROGRESS_SPEC).alias("object_key")
    )


def campaigns_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each campaign as a plain JSON object."""
    return load(spark, data_dir, "campaign_info").select(
        "campaign_id", json_text.item_to_json(CAMPAIGN_SPEC).alias("body")
    )


def put_key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each progress put with its key validation error, or null if the key is valid."""
    return keyed.with_key_fault(
        load(spark, data_dir, "progress_puts"), PROGRESS_SPEC.keys
    ).select("put_no", *ITEM_KEY_COLUMNS, "bad_column", "reason")


def exploded_task_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each item's task list into one row per task ID, with its position."""
    task_ids = load(spark, data_dir, "user_campaign").select(
        *ITEM_KEY_COLUMNS,
        "created_at",
        F.col("progress_details.task_id").alias("task_id"),
    )
    return reshape.explode_rows(task_ids, "task_id", position="pos")


def flattened_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each item's tasks and flatten their fields into ``progress_details_<field>`` columns."""
    return reshape.flatten_structs(
        reshape.explode_rows(
            load(spark, data_dir, "user_campaign"), "progress_details"
        ),
        "_",
    )


def prefixed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns' scalar columns, each prefixed with ``right_``."""
    return reshape.prefix_columns(
        load(spark, data_dir, "campaign_info").select(*CAMPAIGN_SPEC.scalar_columns),
        "right_",
    )


def task_rows_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task rows with columns renamed to the source system's attribute names, such as ``userID``."""
    return curate.with_source_names(raw_task_rows(spark, data_dir))


def tasks_with_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join task attempts to task definitions on campaign and task ID, with different join key names on each side."""
    attempts = reshape.list_rows(
        load(spark, data_dir, "user_campaign"), "progress_details"
    )
    task_definitions = curate.flat_campaign_tasks(
        load(spark, data_dir, "campaign_info")
    )
    joined = joins.composite_key_join(
        attempts,
        task_definitions,
        ["campaign_id", "task_id"],
        ["right_campaign_id", "right_task_id"],
    )
    return joined.select(
        *ITEM_KEY_COLUMNS,
        "task_id",
        "reward_earned",
        "right_title",
        "right_pos",
        "right_reward_amount",
        "right_task_deadline",
    )


def _with_task_count(items: DataFrame) -> DataFrame:
    return items.withColumn("task_count", F.array_size("progress_details")).drop(
        "progress_details"
    )


def upserted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the puts with valid keys into the progress export and return one row per item."""
    valid_puts, _ = keyed.split_by_key_validity(
        load(spark, data_dir, "progress_puts"), PROGRESS_SPEC.keys
    )
    return keyed.keyed_upsert(
        _with_task_count(load(spark, data_dir, "progress_items")),
        _with_task_count(valid_puts),
        PROGRESS_SPEC.keys,
        ["put_no"],
    )


def raw_zone_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to reconcile the raw zone with the source export.

    Rows are matched on item key and ``created_at``, so an item overwritten by an object key collision appears as an
    insert, and a stale copy as a delete.
    """
    keys = [*ITEM_KEY_COLUMNS, CURATED_PARTITION_COLUMN]
    raw_items, source_items = (
        load(spark, data_dir, name).dropDuplicates(keys)
        for name in ("user_campaign", "progress_items")
    )
    return keyed.diff_snapshots(raw_items, source_items, keys).select(
        *keys,
        "event_name",
        F.array_join("changed_columns", ",").alias("changed_columns"),
    )


def last_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record by arrival order for each source table and key."""
    records = changes.with_source_table(load(spark, data_dir, "change_records"))
    key_columns = ["source_table", *ITEM_KEY_COLUMNS]
    return keyed.latest_by_key(records, key_columns, ["arrival_no"]).select(
        *key_columns, "arrival_no", "seq", "event_name"
    )
