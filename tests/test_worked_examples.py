"""Check history, audits and reports against hand-computed results for boundary cases."""

from collections import Counter
from datetime import date, timedelta

import pytest

from cdcflow.campaigns import PROGRESS_SPEC
from cdcflow.plans import audits, history, reports
from tests.samples import (
    APRIL,
    MARCH,
    START,
    row_multiset,
    campaign,
    campaigns,
    feed,
    items,
    offer,
    progress,
    record,
    task,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def rows(*expected):
    return Counter(expected)


@pytest.fixture(scope="module")
def life(spark):
    """Return a change feed for one item: insert, update, redelivery, delete, and an update that recreates it."""
    completed_item = progress(
        state="COMPLETED",
        total=25,
        tasks=[task("t1", "FAILED"), task("t1"), task("t2")],
    )
    return feed(
        spark,
        record(1, progress(tasks=[task("t1", "PENDING")]), "INSERT"),
        record(2, completed_item, at=HOUR),
        record(2, completed_item, at=HOUR, arrival_no=9),
        record(3, completed_item, "REMOVE", DAY),
        record(4, progress(total=5, tasks=[]), at=2 * DAY),
    )


def test_versions_end_with_the_next_write_or_delete(life):
    assert row_multiset(
        history.version_history(life), "version_no", "seq", "valid_to", "ended_by"
    ) == rows(
        (1, 1, START + HOUR, "write"), (2, 2, START + DAY, "delete"), (3, 4, None, None)
    )
    assert row_multiset(history.latest_progress(life), "seq", "version_count") == rows(
        (4, 3)
    )


def test_table_as_of_excludes_changes_at_the_exact_timestamp(spark, life):
    assert row_multiset(
        history.table_as_of(items(spark), life, PROGRESS_SPEC, START + DAY),
        "total_task_rewards_earned",
    ) == rows((25,))


def test_daily_snapshots_use_end_of_day_state_and_omit_deleted_items(spark, life):
    assert row_multiset(
        history.daily_snapshots(items(spark), life),
        "snapshot_day",
        "state",
        "reward_total",
    ) == rows((date(2025, 7, 1), "COMPLETED", 25), (date(2025, 7, 3), "INPROGRESS", 5))


def test_task_events_use_the_last_attempt_of_a_repeated_task(spark, life):
    events_df = history.task_events(items(spark), life).where("seq = 2")
    assert row_multiset(events_df, "task_id", "old_state", "new_state") == rows(
        ("t1", "PENDING", "VALIDATED"), ("t2", None, "VALIDATED")
    )


def test_sequence_anomalies_depend_on_the_export(spark, life):
    assert row_multiset(
        history.sequence_anomalies(items(spark, progress()), life),
        "seq",
        "anomaly",
        "previous_seq",
    ) == rows((1, "insert_on_live", None), (4, "modify_on_absent", 3))


def test_state_transitions_and_reward_ledger_include_deletes(spark, life):
    assert row_multiset(
        history.state_transitions(life), "from_state", "to_state", "max_seconds"
    ) == rows(
        ("INPROGRESS", "COMPLETED", 3600),
        ("COMPLETED", "(deleted)", 23 * 3600),
        ("(deleted)", "INPROGRESS", 86_400),
    )
    export_df = items(spark, progress(), progress(campaign="102", total=100))
    assert row_multiset(
        history.reward_ledger(export_df, life), "seq", "amount", "balance"
    ) == rows((2, 15, 125), (3, -25, 100), (4, 5, 105))


def test_campaign_revision_takes_effect_at_its_exact_timestamp(spark):
    revised_campaign = campaign(offers=[offer("t1", deadline=APRIL)])
    feed_df = feed(
        spark,
        record(1, progress()),
        record(7, revised_campaign, at=HOUR),
        record(2, progress(), at=HOUR),
    )
    export_df = campaigns(spark, campaign(offers=[offer("t1", deadline=MARCH)]))
    assert row_multiset(
        history.deadlines_as_of(export_df, feed_df), "seq", "task_deadline"
    ) == rows((1, MARCH), (2, APRIL))
    revisions_df = history.task_revisions(
        export_df, feed_df, items(spark, progress(tasks=[task(), task()]))
    )
    assert row_multiset(
        revisions_df, "old_deadline", "new_deadline", "users_affected"
    ) == rows((MARCH, APRIL, 1))


def test_key_collisions_and_stale_objects_use_arrival_order(spark):
    feed_df = feed(
        spark,
        record(5, progress(campaign="102"), arrival_no=1),
        record(4, progress(campaign="101"), arrival_no=2),
    )
    assert row_multiset(
        audits.key_collisions(feed_df), "winner_campaign_id", "lost_campaign_ids"
    ) == rows(("101", "102"))
    assert row_multiset(
        audits.stale_objects(feed_df), "landed_seq", "newest_seq", "versions_behind"
    ) == rows((4, 5, 1))


def test_reconcile_reports_each_discrepancy_type(spark):
    source_df = items(
        spark,
        progress("same"),
        progress("missing"),
        progress("twice"),
        progress("differs"),
    )
    raw_items = [
        progress("same"),
        progress("left"),
        progress("twice"),
        progress("twice", created_at=APRIL),
    ]
    assert row_multiset(
        audits.reconcile(
            source_df, items(spark, *raw_items, progress("differs", total=None))
        ),
        "user_id",
        "finding",
    ) == rows(
        ("missing", "missing"),
        ("left", "leftover"),
        ("twice", "duplicated"),
        ("differs", "differs"),
    )


def test_audits_detect_total_mismatch_excess_reward_and_late_validation(spark):
    deadline = "2025-03-02T10:00:00Z"
    tasks = [
        task("t1", reward=20),
        task("t2", reward=30),
        task("t3", reward=0, validated_at="2025-03-02T10:00:01Z"),
    ]
    items_df = items(
        spark, progress(tasks=tasks, total=20), progress("empty", tasks=[], total=0)
    )
    campaigns_df = campaigns(
        spark,
        campaign(
            offers=[
                offer("t1", 20, deadline),
                offer("t2", 10, deadline),
                offer("t3", 5, deadline),
            ]
        ),
    )
    assert row_multiset(
        audits.total_mismatches(items_df), "user_id", "task_sum", "difference"
    ) == rows(("u1", 50, -30))
    assert row_multiset(
        audits.rule_violations(items_df, campaigns_df),
        "task_id",
        "excess_reward",
        "seconds_late",
    ) == rows(("t2", 20, 0), ("t3", 0, 1))


def test_definition_audit_allows_a_deadline_equal_to_campaign_end(spark):
    offers = [
        offer("t1", deadline="2025-09-30T23:59:59Z"),
        offer("t1", deadline="2025-10-01T00:00:00Z"),
    ]
    offers.append(offer("", deadline=""))
    assert row_multiset(
        audits.definition_problems(campaigns(spark, campaign(offers=offers))),
        "problem",
        "occurrences",
    ) == rows(
        ("repeated_task", 1),
        ("deadline_after_end", 1),
        ("missing_task_id", 1),
        ("bad_time", 1),
    )


@pytest.fixture(scope="module")
def played(spark):
    """Return item and campaign DataFrames: three users in a two-task campaign, and a campaign with no users."""
    all_validated = [
        task("t1", validated_at="2025-03-01T00:00:10Z"),
        task("t2", validated_at="2025-03-07T23:59:59Z"),
    ]
    first_failed = [
        task("t1", "FAILED", reason=" Too  LATE"),
        task("t2", reward=20, validated_at="2025-03-08T00:00:00Z"),
    ]
    all_failed = [
        task("t1", "FAILED", reason="too late"),
        task("t1", "FAILED", reason="blurry"),
    ]
    progress_items = [
        progress("b", tasks=all_validated, state="CLAIMED"),
        progress("a", tasks=first_failed),
        progress("c", tasks=all_failed),
    ]
    return items(spark, *progress_items), campaigns(spark, campaign(), campaign("102"))


def test_scorecard_and_funnel(played):
    scores = row_multiset(
        reports.scorecard(*played),
        "campaign_id",
        "user_count",
        "failed_rows",
        "reward_paid",
        "completion_rate",
    )
    assert scores == rows(("101", 3, 3, 40, 1 / 3), ("102", 0, 0, 0, None))
    funnel_df = reports.task_funnel(*played).where("campaign_id = '101'")
    assert row_multiset(
        funnel_df, "step_no", "tried_users", "validated_users", "through_users"
    ) == rows((1, 3, 1, 1), (2, 2, 2, 1))


def test_ties_break_by_lowest_user_id_and_failure_reasons_ignore_case_and_whitespace(
    played,
):
    assert row_multiset(
        reports.top_earners(*played), "place", "user_id", "reward_sum"
    ) == rows((1, "a", 20), (2, "b", 20))
    assert row_multiset(
        reports.failure_reasons(*played), "reason", "failure_count", "reason_rank"
    ) == rows(("too late", 2, 1), ("blurry", 1, 2))


def test_rolling_window_spans_seven_days_and_rollup_counts_distinct_users(played):
    assert row_multiset(
        reports.validation_trend(*played),
        "validated_day",
        "validations_7d",
        "reward_to_date",
    ) == rows(
        (date(2025, 3, 1), 1, 10), (date(2025, 3, 7), 2, 20), (date(2025, 3, 8), 2, 40)
    )
    assert row_multiset(
        reports.reward_rollup(*played).where("rollup_level = 3"),
        "row_count",
        "user_count",
    ) == rows((3, 2))


def test_percentiles_are_observed_values_and_weeks_start_on_monday(played):
    validation_times_df = reports.validation_times(*played).where("task_id = 't2'")
    assert row_multiset(validation_times_df, "p50_seconds", "p90_seconds") == rows(
        (7 * 86_400 - 1, 7 * 86_400)
    )
    assert row_multiset(
        reports.cohort_retention(played[0]), "cohort_week", "week_no", "active_users"
    ) == rows((date(2025, 2, 24), 0, 3), (date(2025, 2, 24), 1, 2))


def test_open_tasks_excludes_deadlines_at_the_end_of_the_horizon(spark, played):
    offers = [
        offer("t1", deadline="2025-07-01T00:00:00Z"),
        offer("t2", deadline="2025-07-08T00:00:00Z"),
    ]
    due_tasks_df = reports.open_tasks(
        played[0], campaigns(spark, campaign(offers=offers)), START
    )
    assert row_multiset(due_tasks_df, "user_id", "task_id", "attempts") == rows(
        ("a", "t1", 1), ("c", "t1", 2)
    )
