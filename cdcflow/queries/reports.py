"""Data quality checks and reports on progress items, campaigns and task rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cdcflow.plans import audits, reports
from cdcflow.plans.curate import task_rows
from cdcflow.sources.datasets import load

EXPORTED_AT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _load_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "user_campaign"), load(
        spark, data_dir, "campaign_info"
    )


def reconcile_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw zone against the source export.

    Returns one row per missing, orphaned, duplicated or mismatched item.
    """
    return audits.reconcile(
        load(spark, data_dir, "progress_items"), load(spark, data_dir, "user_campaign")
    )


def reward_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose stated total differs from the sum of their task rewards.

    The source's total is never validated, so either value could be the amount actually paid.
    """
    return audits.total_mismatches(load(spark, data_dir, "user_campaign"))


def task_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated tasks that exceeded the configured reward or missed the deadline.

    The transform passes values through without validation; this check flags payouts to investigate.
    """
    return audits.rule_violations(*_load_raw_tables(spark, data_dir))


def campaign_definition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality issues in campaign definitions.

    A missing or duplicate task silently drops or duplicates rows in the curated table.
    """
    return audits.definition_problems(load(spark, data_dir, "campaign_info"))


def curated_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each curated column: null, empty-string and distinct counts, and value range.

    Intended as a final check before publishing a build.
    """
    return audits.column_profile(task_rows(*_load_raw_tables(spark, data_dir)))


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participation, completion and rewards paid per campaign.

    Rewards are summed over validated tasks, since the item's total repeats on each of its rows.
    """
    return reports.scorecard(*_load_raw_tables(spark, data_dir))


def campaign_task_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who complete each successive step of a campaign's task funnel.

    A decrease between steps identifies the task where users drop off.
    """
    return reports.task_funnel(*_load_raw_tables(spark, data_dir))


def reward_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rewards paid by month, campaign and task, with subtotals."""
    return reports.reward_rollup(*_load_raw_tables(spark, data_dir))


def top_earners_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by rewards earned in each campaign."""
    return reports.top_earners(*_load_raw_tables(spark, data_dir))


def failure_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure reasons by frequency for each task type.

    Reasons are free text, so case and whitespace are normalized before grouping.
    """
    return reports.failure_reasons(*_load_raw_tables(spark, data_dir))


def daily_validation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily validation counts and payouts per campaign."""
    return reports.validation_trend(*_load_raw_tables(spark, data_dir))


def open_tasks_due_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete tasks due in the week after the export.

    Intended for sending reminders.
    """
    return reports.open_tasks(
        load(spark, data_dir, "progress_items"),
        load(spark, data_dir, "campaign_info"),
        EXPORTED_AT,
    )


def validation_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the time from campaign enrollment to validation for each task type.

    The percentiles are exact and help set realistic deadlines.
    """
    return reports.validation_times(*_load_raw_tables(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates by week for each weekly cohort of new users."""
    return reports.cohort_retention(load(spark, data_dir, "user_campaign"))
