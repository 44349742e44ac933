"""User activity over time: sessions, inactivity gaps and review latency.

Each is computed in two stages. The first aggregates into bounded-size groups that can accept arbitrarily late
records, so it supports streaming. The second combines the few groups for each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    FAILED,
    ITEM_KEY_COLUMNS,
    PENDING,
    TASK_STATE_COLUMN,
    VALIDATED,
)
from cdcflow.functions.times import (
    SECONDS_PER_DAY,
    gap_exceeds,
    periods_since_epoch,
    seconds_between,
)
from cdcflow.operators.joins import join_on
from cdcflow.operators.lists import deduplicate_keep_last
from cdcflow.operators.reshape import list_rows

SESSION_GAP = 30 * 60
WEEK = 7 * SECONDS_PER_DAY
TASK_KEY = [*ITEM_KEY_COLUMNS, "task_id"]
# Width of the ``seq`` ranges used to group an item's changes. This bounds the group size even for hot keys.
STRETCH = 1 << 16


def aggregate_session_slots(writes: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate writes by user, campaign and ``gap``-second slot. A user's writes in one slot share a session."""
    return writes.groupBy(
        "user_id", periods_since_epoch("changed_at", gap).alias("slot"), "campaign_id"
    ).agg(
        F.min("changed_at").alias("first"),
        F.max("changed_at").alias("last"),
        F.count("*").alias("facts"),
    )


def merged_slots(slots: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`aggregate_session_slots` into one row per user, slot and campaign."""
    return slots.groupBy("user_id", "slot", "campaign_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("facts").alias("facts"),
    )


def sessions(slots: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize by user, splitting on inactivity longer than ``gap`` seconds. Accepts partial slot aggregates."""
    spans = slots.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    w_user = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = ~gap_exceeds(F.lag("last").over(w_user), "first", gap)
    marked_spans = spans.withColumn(
        "opens_at", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    session_starts = marked_spans.select(
        "user_id", "slot", F.max("opens_at").over(w_user).alias("session_start")
    )
    return (
        join_on(slots, session_starts, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("facts").alias("write_count"),
            F.count_distinct("campaign_id").alias("campaign_count"),
        )
    )


def stretch() -> Column:
    return F.floor(F.col("seq") / STRETCH).alias("stretch")


def aggregate_changes_by_seq_range(
    steps: DataFrame, threshold_seconds: int = WEEK
) -> DataFrame:
    """Aggregate changes per item and ``seq`` range into first and latest timestamps and candidate inactivity gaps.

    A candidate starts at an ``in_progress`` change with no successor in its range within ``threshold_seconds``.
    """
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("seq", "changed_at", "in_progress"))
    )
    grouped = steps.groupBy(*ITEM_KEY_COLUMNS, stretch()).agg(
        sorted_steps.alias("steps"), F.count("*").alias("facts")
    )
    range_steps = F.col("steps")

    def to_candidate_gap(step: Column, index: Column) -> Column:
        next_changed_at = F.get(range_steps, index + 1)["changed_at"]
        is_inactive = next_changed_at.isNull() | gap_exceeds(
            step["changed_at"], next_changed_at, threshold_seconds
        )
        gap = F.struct(
            step["seq"].alias("seq"),
            step["changed_at"].alias("since"),
            next_changed_at.alias("until"),
        )
        return F.when(step["in_progress"] & is_inactive, gap)

    return grouped.select(
        *ITEM_KEY_COLUMNS,
        "stretch",
        "facts",
        range_steps[0]["changed_at"].alias("first"),
        F.array_max(range_steps["changed_at"]).alias("latest"),
        F.array_compact(F.transform(range_steps, to_candidate_gap)).alias("silences"),
    )


def stalls(seq_ranges: DataFrame, threshold_seconds: int = WEEK) -> DataFrame:
    """Return inactivity gaps over ``threshold_seconds``. Ongoing gaps are measured to the feed's latest change."""
    feed_time = F.timestamp_micros(
        F.lit(seq_ranges.agg(F.unix_micros(F.max("latest"))).collect()[0][0]).cast(
            "bigint"
        )
    )
    next_start = F.lead("first").over(
        Window.partitionBy(*ITEM_KEY_COLUMNS).orderBy("stretch")
    )
    gaps = seq_ranges.withColumn("following", next_start).select(
        *ITEM_KEY_COLUMNS, "following", F.inline("silences")
    )
    resumed_at = F.coalesce("until", "following")
    return gaps.where(
        gap_exceeds("since", F.coalesce(resumed_at, feed_time), threshold_seconds)
    ).select(
        "seq",
        *ITEM_KEY_COLUMNS,
        F.col("since").alias("stalled_since"),
        resumed_at.alias("resumed_at"),
    )


def extract_task_observations(writes: DataFrame) -> DataFrame:
    """Extract pending, validated and failed tasks from each progress write, keeping the last attempt per task."""
    tasks = deduplicate_keep_last(F.col("progress_details"), "task_id").alias("tasks")
    rows = list_rows(
        writes.select(*ITEM_KEY_COLUMNS, "seq", "arrival_no", "changed_at", tasks),
        "tasks",
    )
    return rows.withColumnRenamed(TASK_STATE_COLUMN, "state").where(
        F.col("state").isin(PENDING, VALIDATED, FAILED)
    )


def aggregate_observations_by_seq_range(observations: DataFrame) -> DataFrame:
    """Collect the first ``pending`` observation and all ``verdicts`` per task and ``seq`` range."""
    observation = F.struct("seq", "arrival_no", "state", "changed_at")
    is_pending = F.col("state") == PENDING
    return observations.groupBy(*TASK_KEY, stretch()).agg(
        F.min(F.when(is_pending, observation)).alias("pending"),
        F.collect_list(F.when(~is_pending, observation)).alias("verdicts"),
        F.count("*").alias("facts"),
    )


def review_times(seq_ranges: DataFrame, timeout: int = WEEK) -> DataFrame:
    """Match each task's first PENDING observation to the first subsequent verdict within ``timeout`` seconds."""
    first = F.col("first")
    pending = seq_ranges.withColumn(
        "first", F.min("pending").over(Window.partitionBy(*TASK_KEY))
    )

    def is_within_timeout(verdict: Column) -> Column:
        return (verdict["seq"] > first["seq"]) & ~gap_exceeds(
            first["changed_at"], verdict["changed_at"], timeout
        )

    verdict = F.min(F.array_min(F.filter("verdicts", is_within_timeout)))
    return (
        pending.where(first.isNotNull())
        .groupBy(*TASK_KEY, first["changed_at"].alias("pending_at"))
        .agg(
            verdict["state"].alias("verdict"),
            seconds_between(F.min(first["changed_at"]), verdict["changed_at"]).alias(
                "review_seconds"
            ),
        )
    )
