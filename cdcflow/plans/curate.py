"""The main transform: one row per user, campaign and task, with that task's deadline."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    CAMPAIGN_SPEC,
    CURATED_COLUMNS,
    CURATED_PARTITION_COLUMN,
    CURATED_SCHEMA,
    PROGRESS_SPEC,
    TASK_STATE_COLUMN,
)
from cdcflow.functions.counts import total
from cdcflow.functions.json_text import parse_plain_item
from cdcflow.functions.times import day_of, month_of
from cdcflow.operators.joins import composite_key_join, join_on
from cdcflow.operators.lists import deduplicate_keep_first
from cdcflow.operators.reshape import (
    ColumnMapping,
    apply_mapping,
    conform_items,
    explode_rows,
    flatten_structs,
    item_rows,
    list_rows,
    prefix_columns,
    with_columns_evaluated_once,
)
from cdcflow.sources.catalog import JSON_TEXT_SUFFIX, publish_table
from cdcflow.sources.files import partition_value, read_files, write_partitioned
from cdcflow.sources.run_log import Run, RunLog
from cdcflow.sources.tables import Commit, StoredTable, load_of
from cdcflow.specs import TableSpec, schema_of

Grain = Literal["created_at", "day", "month"]

TASK_FIELDS = tuple(field.column for field in PROGRESS_SPEC.list_field.fields)

_PARTITION_COLUMNS = {
    "created_at": CURATED_PARTITION_COLUMN,
    "day": "created_day",
    "month": "created_month",
}
_PARTITION_STATS_SCHEMA = schema_of(
    written_in="string", value="string", row_count="bigint", reward_sum="bigint"
)

TYPED_MAPPING = (
    ColumnMapping("user_id", "string", "user_id", "string"),
    ColumnMapping("campaign_id", "string", "campaign_id", "string"),
    ColumnMapping("task_id", "string", "task_id", "string"),
    ColumnMapping(TASK_STATE_COLUMN, "string", "task_state", "string"),
    ColumnMapping("reward_earned", "int", "reward_earned", "bigint"),
    ColumnMapping("created_at", "string", "created_at", "timestamp"),
    ColumnMapping("updated_at", "string", "updated_at", "timestamp"),
    ColumnMapping("validated_at", "string", "validated_at", "timestamp"),
    ColumnMapping("task_deadline", "string", "task_deadline", "timestamp"),
)


def task_rows(
    progress: DataFrame,
    campaigns: DataFrame,
    task_fields: Sequence[str] = TASK_FIELDS,
    offer_fields: Sequence[str] = ("task_deadline",),
    how: str = "inner",
    campaign_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each task a user attempted to its definition in the campaign.

    Join keys must match exactly and nulls never match. Duplicate tasks fan out, and tasks without a definition
    are dropped unless ``how`` is ``left``. The output has all other ``progress`` columns, ``task_id``,
    ``task_fields`` from the user's task, ``offer_fields`` from the task definition, then any
    ``campaign_columns``. Only those columns are read. ``progress`` may be a streaming DataFrame.
    """
    task_fields = ["task_id", *(name for name in task_fields if name != "task_id")]
    user_tasks = flatten_structs(
        explode_rows(progress, "progress_details", fields=task_fields)
    )
    pruned_campaigns = campaigns.select(
        "campaign_id", "campaign_tasks", *campaign_columns
    )
    campaign_tasks = explode_rows(
        pruned_campaigns, "campaign_tasks", fields=["task_id", *offer_fields]
    )
    task_definitions = prefix_columns(flatten_structs(campaign_tasks), "right_")
    joined = composite_key_join(
        user_tasks,
        task_definitions,
        ["campaign_id", "progress_details.task_id"],
        ["right_campaign_id", "right_campaign_tasks.task_id"],
        how,
        # Campaigns have few tasks, and rows exploded from the same item share most of their values.
        hashed_keys=1,
    )
    types = dict(joined.dtypes)
    output_names = {name: name.rpartition(".")[2] for name in user_tasks.columns}
    output_names |= {f"right_campaign_tasks.{name}": name for name in offer_fields}
    output_names |= {f"right_{name}": name for name in campaign_columns}
    return apply_mapping(
        joined,
        [
            ColumnMapping(name, types[name], target, types[name])
            for name, target in output_names.items()
        ],
    )


def flat_campaign_tasks(campaigns: DataFrame, prefix: str = "right_") -> DataFrame:
    """Return one row per task definition, with columns prefixed to avoid name collisions when joined to progress."""
    with_task_count = campaigns.withColumn("task_count", F.array_size("campaign_tasks"))
    return prefix_columns(
        list_rows(with_task_count, "campaign_tasks", position="pos"), prefix
    )


def distinct_offers(campaigns: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate each campaign's tasks, keeping the first definition, and number them from 1 in ``step_no``."""
    tasks = campaigns.select(
        "campaign_id",
        *extra_columns,
        deduplicate_keep_first(F.col("campaign_tasks"), "task_id").alias("tasks"),
    )
    return list_rows(tasks, "tasks", position="step_no").withColumn(
        "step_no", F.col("step_no") + 1
    )


def all_task_rows(progress: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return all task rows, including those that :func:`task_rows` drops, with the reason in ``match_status``."""
    task_definitions = list_rows(
        campaigns.select("campaign_id", "campaign_tasks"),
        "campaign_tasks",
        fields=["task_id", "task_deadline"],
    )
    known_campaigns = campaigns.select(
        "campaign_id", F.lit(True).alias("campaign_known")
    )
    user_tasks = item_rows(
        join_on(progress, known_campaigns, ["campaign_id"], "left"), PROGRESS_SPEC
    )
    joined = join_on(
        user_tasks,
        task_definitions.withColumn("task_known", F.lit(True)),
        ["campaign_id", "task_id"],
        "left",
    )
    status = (
        F.when(F.col("pos").isNull(), "no_tasks")
        .when(F.col("task_known"), "matched")
        .when(F.col("campaign_known"), "unknown_task")
        .otherwise("unknown_campaign")
    )
    return joined.withColumn("match_status", status).drop(
        "campaign_known", "task_known"
    )


def typed_task_rows(
    df: DataFrame, mapping: Sequence[ColumnMapping] = TYPED_MAPPING
) -> DataFrame:
    """Cast the time columns of task rows to timestamps, counting each row's failed casts in ``bad_time_count``."""
    return apply_mapping(df, mapping, failures="bad_time_count")


def with_source_names(df: DataFrame) -> DataFrame:
    """Rename task columns to the source system's attribute names, for consumers that expect names like ``userID``."""
    fields = (
        *PROGRESS_SPEC.fields,
        *PROGRESS_SPEC.list_field.fields,
        *CAMPAIGN_SPEC.list_field.fields,
    )
    attributes = {field.column: field.attribute for field in fields}
    types = {column.name: column.dataType.simpleString() for column in CURATED_SCHEMA}
    return apply_mapping(
        df,
        [
            ColumnMapping(name, ddl, attributes[name], ddl)
            for name, ddl in types.items()
        ],
    )


def export_with_source_names(df: DataFrame, path: str) -> DataFrame:
    """Write task rows to a new folder as plain CSV partitioned by ``createdAt``, and read them back.

    Intended for tools that list files directly and do not support commits or the catalog.
    """
    renamed = with_source_names(df)
    write_partitioned(
        renamed,
        path,
        "csv",
        renamed.columns[CURATED_COLUMNS.index(CURATED_PARTITION_COLUMN)],
    )
    return read_files(df.sparkSession, path, "csv", renamed.schema)


class CuratedTable(StoredTable):
    """Curated task rows stored as CSV, partitioned by ``created_at`` or by its day or month.

    The first commit fixes the ``grain``. Partition lists are held in memory and in the catalog, so second-precision
    timestamps need ``day`` or ``month``, which add a partition column and leave ``created_at`` unchanged. When
    ``created_at`` is the partition column, an empty value reads back as null; other values are never truncated.

    Every job that modifies the table logs its outcome in ``runs``. If ``measured`` is set (this is also persisted),
    each entry includes the row count, partition count and total reward, at the cost of rereading the run's output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: Grain | None = None,
        measured: bool = False,
    ):
        super().__init__(spark, root, CURATED_SCHEMA, "csv")
        metadata = self.head.notes
        self.grain = metadata.get(
            "grain", "created_at" if self.exists else grain or "created_at"
        )
        if grain not in (None, self.grain):
            raise ValueError(
                f"The table at {root} is partitioned by {self.grain}, not by {grain}"
            )
        self.partition_by = _PARTITION_COLUMNS[self.grain]
        self.measured = measured or metadata.get("measured", False)
        self.runs = RunLog(
            spark, f"{root}/runs", self.figures if self.measured else dict
        )
        self.use_added_columns(metadata.get("added_columns", {}))

    def use_added_columns(self, column_types: dict[str, str]) -> None:
        """Extend the curated schema with the given columns. Older files return null for them."""
        self.added_columns = column_types
        derived_columns = (
            {} if self.grain == "created_at" else {self.partition_by: "string"}
        )
        self.schema = schema_of(CURATED_SCHEMA, **column_types, **derived_columns)
        self.read_options = {"mode": "PERMISSIVE"} if column_types else {}

    def partition_of(self) -> Column:
        """Return the expression that derives a row's partition value from ``created_at``."""
        if self.grain == "created_at":
            return super().partition_of()
        return (day_of if self.grain == "day" else month_of)(CURATED_PARTITION_COLUMN)

    def stage(self, df: DataFrame) -> list[str]:
        missing_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in self.added_columns.items()
            if name not in df.columns
        }
        derived_columns = (
            {}
            if self.grain == "created_at"
            else {self.partition_by: self.partition_of()}
        )
        return super().stage(df.withColumns(missing_columns | derived_columns))

    def commit(
        self, base: Commit, kept: Sequence[str], added: Sequence[str], **metadata: Any
    ) -> None:
        table_properties = {
            "grain": self.grain,
            "measured": self.measured,
            "added_columns": self.added_columns,
        }
        super().commit(base, kept, added, **table_properties | metadata)

    def figures(self) -> dict[str, int]:
        """Return table statistics, aggregated from per-folder statistics that are computed only once."""
        stats_table = StoredTable(
            self.spark, self.root.path("figures"), _PARTITION_STATS_SCHEMA
        )
        folders = self.head.folders
        analyzed_loads = set(stats_table.head.notes.get("loads", []))
        for load in self.loads():
            if load not in analyzed_loads:
                df = self.read_folders(
                    [folder for folder in folders if load_of(folder) == load]
                )
                partitions = df.groupBy(
                    F.lit(load).alias("written_in"), self.partition_of().alias("value")
                )
                stats = partitions.agg(
                    F.count("*").alias("row_count"),
                    total("reward_earned").alias("reward_sum"),
                )
                analyzed_loads.add(load)
                stats_table.append(
                    stats, loads=sorted(analyzed_loads.intersection(self.loads()))
                )
        stats_table.tidy()
        active_folders = {
            "written_in": list(map(load_of, folders)),
            "value": list(map(partition_value, folders)),
        }
        active_folders = self.spark.createDataFrame(
            pa.table(
                active_folders, pa.schema(dict.fromkeys(active_folders, pa.string()))
            )
        )
        stats = join_on(
            stats_table.read(),
            active_folders,
            active_folders.columns,
            "left_semi",
            match_nulls=True,
        )
        totals = stats.agg(
            *[total(name).alias(name) for name in ("row_count", "reward_sum")]
        ).collect()[0]
        return totals.asDict() | {"partition_count": len(self.partitions())}


def run_log(spark: SparkSession, root: str) -> RunLog:
    return RunLog(spark, f"{root}/runs")


def build_curated(
    run: Run,
    progress: DataFrame,
    campaigns: DataFrame,
    table: CuratedTable,
    table_name: str | None,
) -> CuratedTable:
    """Rebuild the curated table as steps of ``run``. Readers see the old version until the new one is committed."""
    run.step("transform")
    table.replace(
        task_rows(
            conform_items(progress, PROGRESS_SPEC),
            conform_items(campaigns, CAMPAIGN_SPEC),
        )
    )
    if table_name:
        run.step("register output")
        publish_table(table, table_name)
    return table


def publish_curated(
    job_name: str,
    progress: DataFrame,
    campaigns: DataFrame,
    table: CuratedTable,
    table_name: str | None = None,
) -> CuratedTable:
    """Rebuild a curated table from two DataFrames, and log the run in ``runs`` under the table's folder."""
    with table.runs.record(job_name) as run:
        return build_curated(run, progress, campaigns, table, table_name)


def read_items(spark: SparkSession, name: str, spec: TableSpec) -> DataFrame:
    """Read a catalog table's items. Crawled tables are parsed from JSON, since inferred types mask invalid values."""
    if not spark.catalog.tableExists(name + JSON_TEXT_SUFFIX):
        return spark.table(name)
    return with_columns_evaluated_once(
        spark.table(name + JSON_TEXT_SUFFIX), item=parse_plain_item("body", spec)
    ).select("item.*")


def run_transform(
    spark: SparkSession,
    job_name: str,
    progress_table: str,
    campaign_table: str,
    output_root: str,
    table_name: str | None = None,
    grain: Grain | None = None,
) -> CuratedTable:
    """Build the curated table in ``output_root`` from two catalog tables, and log the run in ``output_root/runs``."""
    table = CuratedTable(spark, output_root, grain)
    with table.runs.record(job_name) as run:
        run.step("read inputs")
        progress = read_items(spark, progress_table, PROGRESS_SPEC)
        campaigns = read_items(spark, campaign_table, CAMPAIGN_SPEC)
        return build_curated(run, progress, campaigns, table, table_name)
