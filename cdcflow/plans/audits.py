"""Data quality checks for the raw zone, campaign definitions and reward payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cdcflow.campaigns import (
    ITEM_KEY_COLUMNS,
    ITEM_TOTAL_COLUMN,
    PROGRESS_SPEC,
    SOURCE_TABLES,
    TASK_STATE_COLUMN,
    VALIDATED,
)
from cdcflow.functions.counts import count_where, array_sum, zero_if_null, total
from cdcflow.functions.identity import object_key
from cdcflow.functions.names import named
from cdcflow.functions.times import parse_utc_timestamp, seconds_between
from cdcflow.operators.changes import decode_records, filter_changes, is_write, writes
from cdcflow.operators.joins import join_on
from cdcflow.plans.curate import task_rows
from cdcflow.session import materialize

_CAMPAIGN_TIME_COLUMNS = (
    "reward_claim_deadline",
    "ends_at_timestamp",
    "created_at",
    "updated_at",
)


def reconcile(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare the raw zone with the source and report missing, orphaned, duplicated or mismatched progress items."""
    item = F.struct(
        *[column for column in PROGRESS_SPEC.columns if column not in ITEM_KEY_COLUMNS]
    )
    expected = source.select(*ITEM_KEY_COLUMNS, item.alias("source_item"))
    actual = raw.groupBy(*ITEM_KEY_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.max("updated_at").alias("raw_updated_at"),
        F.any_value(item).alias("raw_item"),
    )
    finding = (
        F.when(F.col("copies").isNull(), "missing")
        .when(F.col("source_item").isNull(), "leftover")
        .when(F.col("copies") > 1, "duplicated")
        .when(F.col("source_item") != F.col("raw_item"), "differs")
    )
    return (
        expected.join(actual, ITEM_KEY_COLUMNS, "full")
        .select(
            *ITEM_KEY_COLUMNS,
            finding.alias("finding"),
            zero_if_null("copies").alias("raw_rows"),
            F.col("source_item.updated_at").alias("source_updated_at"),
            "raw_updated_at",
        )
        .where(F.col("finding").isNotNull())
    )


def key_collisions(records: DataFrame) -> DataFrame:
    """Find raw object keys shared by multiple progress items, with the last-written and overwritten campaigns."""
    items = (
        writes(records, PROGRESS_SPEC)
        .groupBy(object_key(PROGRESS_SPEC).alias("object_key"), *ITEM_KEY_COLUMNS)
        .agg(F.count("*").alias("writes"), F.max("arrival_no").alias("arrival_no"))
    )
    last_written_id = F.max_by("campaign_id", "arrival_no")
    overwritten_ids = F.sort_array(
        F.array_remove(F.collect_set("campaign_id"), last_written_id)
    )
    return (
        items.groupBy("object_key")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("writes").alias("write_count"),
            last_written_id.alias("winner_campaign_id"),
            F.array_join(overwritten_ids, ",").alias("lost_campaign_ids"),
        )
        .where(F.col("item_count") > 1)
    )


def stale_objects(records: DataFrame) -> DataFrame:
    """Find raw objects whose last-delivered change isn't the newest, and count how many versions behind they are."""
    key = F.coalesce(*[object_key(spec, F.col(spec.name)) for spec in SOURCE_TABLES])
    write_events = decode_records(filter_changes(records), SOURCE_TABLES).where(
        is_write(SOURCE_TABLES)
    )
    versions = materialize(
        write_events.groupBy(key.alias("object_key"), "seq").agg(
            F.max("arrival_no").alias("arrival_no"), F.count("*").alias("deliveries")
        )
    )
    landed = versions.groupBy("object_key").agg(
        F.max("arrival_no").alias("landed_arrival_no"),
        F.max_by("seq", "arrival_no").alias("landed_seq"),
        F.max("seq").alias("newest_seq"),
        (F.max_by("deliveries", "arrival_no") > 1).alias("redelivered"),
    )
    stale = landed.where(F.col("landed_seq") < F.col("newest_seq"))
    newer_versions = join_on(
        versions.select("object_key", "seq"), stale, ["object_key"]
    ).where(F.col("seq") > F.col("landed_seq"))
    return (
        newer_versions.groupBy(*stale.columns)
        .agg(F.count("*").alias("versions_behind"))
        .select(
            "object_key",
            "landed_arrival_no",
            "landed_seq",
            "newest_seq",
            "versions_behind",
            "redelivered",
        )
    )


def total_mismatches(progress: DataFrame) -> DataFrame:
    """Find items whose stated reward total is null or doesn't match the sum of their task rewards."""
    stated_total = F.col("stated_total")
    task_sum = F.col("task_sum")
    totals = progress.select(
        "user_id",
        "created_at",
        "campaign_id",
        F.col(ITEM_TOTAL_COLUMN).alias("stated_total"),
        array_sum(F.col("progress_details.reward_earned")).alias("task_sum"),
    )
    return totals.where(~stated_total.eqNullSafe(task_sum)).withColumn(
        "difference", stated_total - task_sum
    )


def excess_reward() -> Column:
    """Return the reward earned above the offered amount, or 0 if there is no excess or either amount is null."""
    return F.greatest(
        F.col("reward_earned").cast("bigint") - F.col("reward_amount"), F.lit(0)
    )


def rule_violations(progress: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find validated tasks that earned more than the campaign offered or were validated after their deadline."""
    tasks = task_rows(
        progress,
        campaigns,
        [TASK_STATE_COLUMN, "validated_at", "reward_earned"],
        ["reward_amount", "task_deadline"],
    )
    lateness = F.greatest(
        seconds_between(
            parse_utc_timestamp("task_deadline"), parse_utc_timestamp("validated_at")
        ),
        F.lit(0),
    )
    validated = tasks.where(F.col(TASK_STATE_COLUMN) == VALIDATED).select(
        *ITEM_KEY_COLUMNS,
        "created_at",
        "task_id",
        excess_reward().alias("excess_reward"),
        lateness.alias("seconds_late"),
    )
    return validated.where((F.col("excess_reward") > 0) | (F.col("seconds_late") > 0))


def definition_problems(campaigns: DataFrame) -> DataFrame:
    """Count campaign definition errors that cause dropped, duplicated or mislabelled curated rows."""
    ids = F.col("campaign_tasks.task_id")
    deadlines = F.col("campaign_tasks.task_deadline")
    ends_at = parse_utc_timestamp("ends_at_timestamp")
    duplicate_ids = F.filter(
        ids, lambda task_id, index: F.array_position(ids, task_id) != index + 1
    )
    checks = {
        "no_tasks": zero_if_null(F.array_size(ids)) == 0,
        "missing_task_id": count_where(
            ids, lambda task_id: task_id.isNull() | (task_id == "")
        ),
        "repeated_task": F.array_size(F.array_distinct(duplicate_ids)),
        "bad_time": count_where(
            F.concat(
                F.array(*_CAMPAIGN_TIME_COLUMNS), F.coalesce(deadlines, F.array())
            ),
            lambda text: parse_utc_timestamp(text).isNull(),
        ),
        "deadline_after_end": count_where(
            deadlines, lambda text: parse_utc_timestamp(text) > ends_at
        ),
        "claim_before_end": parse_utc_timestamp("reward_claim_deadline") < ends_at,
    }
    problem_counts = F.array(
        *[
            F.struct(F.lit(name).alias("problem"), n.cast("int").alias("occurrences"))
            for name, n in checks.items()
        ]
    )
    return campaigns.select("campaign_id", F.inline(problem_counts)).where(
        F.col("occurrences") > 0
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile string and integer columns: null, empty and exact distinct counts, min, max and maximum length.

    Values are pre-aggregated before the shuffle, so frequent values don't cause skew.
    """
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            named(field.name).cast("string").alias("text"),
            (
                named(field.name)
                if isinstance(field.dataType, IntegralType)
                else F.lit(None)
            )
            .cast("bigint")
            .alias("number"),
        )
        for field in df.schema
    ]
    value_counts = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("column_name", "text", "number")
        .count()
    )
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    text, row_count = F.col("text"), F.col("count")
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(text.isNull(), row_count)).alias("null_count"),
            total(F.when(text == "", row_count)).alias("empty_count"),
            F.count(text).alias("distinct_count"),
            F.coalesce(F.min("number").cast("string"), F.min(text)).alias("min_value"),
            F.coalesce(F.max("number").cast("string"), F.max(text)).alias("max_value"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
