"""Campaign analytics over progress items and task rows.

Rows are pre-aggregated by user or value before the final aggregation by campaign or task, so a large
campaign does not skew a single Spark task. Standard window functions are used only on partitions that
are inherently small, such as a campaign's daily totals.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    COMPLETED_STATES,
    FAILED,
    IN_PROGRESS,
    ITEM_KEY_COLUMNS,
    ITEM_STATE_COLUMN,
    TASK_STATE_COLUMN,
    VALIDATED,
)
from cdcflow.functions.counts import count_where, zero_if_null, total
from cdcflow.functions.times import (
    month_of,
    parse_utc_timestamp,
    seconds_between,
    utc_day,
    utc_week,
)
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import top_per_key
from cdcflow.operators.ordered import range_partition_id, with_window_columns
from cdcflow.operators.reshape import list_rows
from cdcflow.plans.curate import distinct_offers, task_rows
from cdcflow.session import materialize

PERIOD_SUMMARY_SQL = """
SELECT campaign_id,
       user_campaign_task_progress_state,
       count(*) AS row_count,
       count(DISTINCT user_id) AS user_count,
       coalesce(sum(reward_earned), 0) AS reward_sum,
       max(task_deadline) AS last_deadline
FROM IDENTIFIER(:curated)
WHERE created_at >= :period_start AND created_at < :period_end
GROUP BY campaign_id, user_campaign_task_progress_state
"""


def query_period(
    spark: SparkSession,
    table_name: str,
    start: str,
    end: str,
    sql: str = PERIOD_SUMMARY_SQL,
) -> DataFrame:
    """Run SQL on the curated table with ``:curated``, ``:period_start`` and ``:period_end`` bound.

    Filtering ``created_at`` by the period parameters enables partition pruning.
    """
    return spark.sql(
        sql, args={"curated": table_name, "period_start": start, "period_end": end}
    )


def _tasks_in_state(
    progress: DataFrame, campaigns: DataFrame, state: str, *fields: str
) -> DataFrame:
    return task_rows(
        progress, campaigns, [TASK_STATE_COLUMN, *fields], offer_fields=[]
    ).where(F.col(TASK_STATE_COLUMN) == state)


def scorecard(progress: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign with user counts, completion rate, validated and failed counts, and rewards paid."""
    is_validated = F.col(TASK_STATE_COLUMN) == VALIDATED
    user_metrics = (
        task_rows(
            progress, campaigns, [TASK_STATE_COLUMN, "reward_earned"], offer_fields=[]
        )
        .groupBy(*ITEM_KEY_COLUMNS)
        .agg(
            F.lit(1).alias("user_count"),
            F.bool_or(F.col(ITEM_STATE_COLUMN).isin(*COMPLETED_STATES))
            .cast("int")
            .alias("completed_users"),
            F.count_if(is_validated).alias("validated_rows"),
            F.count_if(F.col(TASK_STATE_COLUMN) == FAILED).alias("failed_rows"),
            F.sum(F.when(is_validated, F.col("reward_earned"))).alias("reward_paid"),
        )
    )
    metric_columns = [
        name for name in user_metrics.columns if name not in ITEM_KEY_COLUMNS
    ]
    campaign_metrics = user_metrics.groupBy("campaign_id").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )
    return (
        campaigns.join(campaign_metrics, "campaign_id", "left")
        .select(
            "campaign_id",
            "title",
            *[zero_if_null(name).alias(name) for name in metric_columns],
        )
        .withColumn("completion_rate", F.try_divide("completed_users", "user_count"))
    )


def task_funnel(progress: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count the users who attempted each campaign task, passed it, and passed it and all tasks listed before it."""
    steps = distinct_offers(campaigns).select("campaign_id", "step_no", "task_id")
    attempts = list_rows(
        progress.select(*ITEM_KEY_COLUMNS, "progress_details"),
        "progress_details",
        fields=["task_id", TASK_STATE_COLUMN],
    )
    # Both collected sets are bounded by the number of tasks in the campaign.
    user_steps = (
        join_on(attempts, steps, ["campaign_id", "task_id"])
        .groupBy(*ITEM_KEY_COLUMNS)
        .agg(
            F.collect_set("step_no").alias("tried"),
            F.sort_array(
                F.collect_set(
                    F.when(F.col(TASK_STATE_COLUMN) == VALIDATED, F.col("step_no"))
                )
            ).alias("passed"),
        )
    )
    # A step's position in the sorted array equals its step number if and only if no earlier step is missing.
    passed_position = F.array_position("passed", F.col("step_no"))
    step_counts = (
        user_steps.withColumn("step_no", F.explode("tried"))
        .groupBy("campaign_id", "step_no")
        .agg(
            F.count("*").alias("tried_users"),
            F.count_if(passed_position > 0).alias("validated_users"),
            F.count_if(passed_position == F.col("step_no")).alias("through_users"),
        )
    )
    metric_columns = [
        zero_if_null(name).alias(name)
        for name in ("tried_users", "validated_users", "through_users")
    ]
    return steps.join(step_counts, ["campaign_id", "step_no"], "left").select(
        *steps.columns, *metric_columns
    )


def reward_rollup(progress: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Roll up rewards paid by enrollment month, campaign and task, from detail (level 0) to grand total (level 3)."""
    rollup_columns = ["created_month", "campaign_id", "task_id"]
    payouts = _tasks_in_state(progress, campaigns, VALIDATED, "reward_earned").select(
        month_of("created_at").alias("created_month"),
        "campaign_id",
        "task_id",
        "user_id",
        "reward_earned",
        F.lit(1).alias("rows"),
    )
    # A zero-count placeholder row guarantees a grand total even when there are no payouts.
    placeholder_df = progress.sparkSession.range(1).select(F.lit(0).alias("rows"))
    totals = (
        payouts.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.sum("rows").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            total("reward_earned").alias("reward_sum"),
        )
    )
    return totals.where(
        (F.col("row_count") > 0) | (F.col("rollup_level") == len(rollup_columns))
    ).select("rollup_level", *rollup_columns, "row_count", "user_count", "reward_sum")


def top_earners(
    progress: DataFrame, campaigns: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-earning users in each campaign, breaking ties by ascending user ID."""
    earnings = (
        _tasks_in_state(progress, campaigns, VALIDATED, "reward_earned")
        .groupBy(*ITEM_KEY_COLUMNS)
        .agg(
            total("reward_earned").alias("reward_sum"),
            F.count_distinct("task_id").alias("validated_tasks"),
        )
    )
    top_users = top_per_key(
        earnings, ["campaign_id"], [F.desc("reward_sum"), "user_id"], top_n, "place"
    )
    return top_users.select(
        "campaign_id", "place", "user_id", "reward_sum", "validated_tasks"
    )


def failure_reasons(progress: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count and rank failure reasons per task ID after normalizing case and whitespace."""
    normalized_reason = F.trim(
        F.regexp_replace(
            F.lower(F.coalesce("validation_failure_reason", F.lit(""))),
            r"[ \t\r\n]+",
            " ",
        )
    )
    reason_counts = materialize(
        _tasks_in_state(progress, campaigns, FAILED, "validation_failure_reason")
        .groupBy("task_id", normalized_reason.alias("reason"))
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("campaign_id").alias("campaign_count"),
        )
    )
    # Rank the distinct counts: free-text reasons can be unique per row, but n rows have under sqrt(2n) distinct counts.
    task_window = Window.partitionBy("task_id")
    higher_count_window = task_window.orderBy(F.desc("failure_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        reason_counts.groupBy("task_id", "failure_count")
        .count()
        .select(
            "task_id",
            "failure_count",
            (
                F.col("failure_count")
                / F.sum(F.col("failure_count") * F.col("count")).over(task_window)
            ).alias("share"),
            (zero_if_null(F.sum("count").over(higher_count_window)) + 1)
            .cast("int")
            .alias("reason_rank"),
        )
    )
    return join_on(reason_counts, ranks, ["task_id", "failure_count"])


def validation_trend(progress: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return daily validations and rewards per campaign, with rolling 7-day validations and cumulative rewards."""
    daily_totals = (
        _tasks_in_state(progress, campaigns, VALIDATED, "validated_at", "reward_earned")
        .withColumn("validated_day", utc_day(parse_utc_timestamp("validated_at")))
        .where(F.col("validated_day").isNotNull())
        .groupBy("campaign_id", "validated_day")
        .agg(
            F.count("*").alias("validations"),
            total("reward_earned").alias("reward_sum"),
        )
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy(
        F.unix_date("validated_day")
    )
    return daily_totals.withColumns(
        {
            "validations_7d": F.sum("validations").over(
                campaign_window.rangeBetween(-6, 0)
            ),
            "reward_to_date": F.sum("reward_sum").over(campaign_window),
        }
    )


def open_tasks(
    progress: DataFrame,
    campaigns: DataFrame,
    start: datetime,
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return each in-progress user's unvalidated tasks with a deadline in ``[start, start + horizon)``."""
    deadline = parse_utc_timestamp("task_deadline")
    due_tasks = distinct_offers(campaigns).where(
        (deadline >= F.lit(start)) & (deadline < F.lit(start + horizon))
    )
    attempts = F.arrays_zip(
        F.col("progress_details.task_id").alias("task_id"),
        F.col("progress_details")[TASK_STATE_COLUMN].alias("state"),
    )
    active_items = progress.where(F.col(ITEM_STATE_COLUMN) == IN_PROGRESS).select(
        *ITEM_KEY_COLUMNS, attempts.alias("tries")
    )
    task_attempts = F.filter(
        "tries", lambda attempt: attempt["task_id"] == F.col("task_id")
    )
    return (
        join_on(active_items, due_tasks, ["campaign_id"])
        .where(
            count_where(task_attempts, lambda attempt: attempt["state"] == VALIDATED)
            == 0
        )
        .select(
            *ITEM_KEY_COLUMNS,
            "task_id",
            "task_deadline",
            "reward_amount",
            zero_if_null(F.array_size(task_attempts)).alias("attempts"),
        )
    )


def validation_times(
    progress: DataFrame,
    campaigns: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Compute the mean and exact percentiles of the seconds from enrollment to validation, per task ID.

    Percentiles use a cumulative count over the sorted durations, so no single Spark task holds all the values.
    """
    seconds = F.col("seconds")
    frequency = F.col("count")
    duration_counts = materialize(
        _tasks_in_state(progress, campaigns, VALIDATED, "validated_at")
        .select(
            "task_id",
            seconds_between(
                parse_utc_timestamp("created_at"), parse_utc_timestamp("validated_at")
            ).alias("seconds"),
        )
        .where(seconds.isNotNull())
        .groupBy("task_id", "seconds")
        .count()
    )
    task_stats = duration_counts.groupBy("task_id").agg(
        F.sum(frequency).alias("row_count"),
        (
            F.sum(seconds.cast("decimal(19,0)") * frequency).cast("double")
            / F.sum(frequency)
        ).alias("mean_seconds"),
    )
    cumulative_counts = with_window_columns(
        duration_counts,
        ["task_id"],
        ["seconds"],
        range_partition_id(duration_counts, "seconds"),
        sums={"at_most": "count"},
    )
    percentile_columns = [
        F.min(F.when(F.col("at_most") * 100 >= F.col("row_count") * p, seconds)).alias(
            f"p{p}_seconds"
        )
        for p in percentiles
    ]
    return (
        join_on(cumulative_counts, task_stats, ["task_id"])
        .groupBy(*task_stats.columns)
        .agg(*percentile_columns)
    )


def cohort_retention(progress: DataFrame) -> DataFrame:
    """Compute the share of each weekly new-user cohort with validation activity in each week since enrollment."""
    active_weeks = F.transform(
        "progress_details.validated_at",
        lambda validated_at: utc_week(parse_utc_timestamp(validated_at)),
    )
    # Add a null sentinel week for every user, so users with no activity still count toward the cohort size.
    exploded_week = F.explode(
        F.array_union(
            F.coalesce(active_weeks, F.array()), F.array(F.lit(None).cast("date"))
        )
    )
    user_cohorts = (
        progress.select(
            "user_id",
            utc_week(parse_utc_timestamp("created_at")).alias("joined"),
            exploded_week.alias("week"),
        )
        .groupBy("user_id")
        .agg(F.min("joined").alias("cohort_week"), F.collect_set("week").alias("weeks"))
        .where(F.col("cohort_week").isNotNull())
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    weekly_counts = (
        user_cohorts.select(
            "cohort_week",
            F.explode(F.array_append("weeks", F.lit(None).cast("date"))).alias("week"),
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max(F.when(F.col("week_no").isNull(), F.col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    return (
        weekly_counts.withColumn("cohort_users", cohort_size)
        .where(F.col("week_no") >= 0)
        .select(
            "cohort_week",
            "week_no",
            "cohort_users",
            "active_users",
            (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        )
    )
