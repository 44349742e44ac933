"""Streaming jobs must deduplicate feeds with sparse sequence numbers while keeping the state store small."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from cdcflow.sources import tables
from cdcflow.streaming.activity import (
    CampaignTotals,
    ReviewTimes,
    StalledItems,
    UserSessions,
)
from cdcflow.streaming.delivery import CleanFeed
from cdcflow.streaming.feed import append_to_feed
from cdcflow.streaming.seen import estimate_range_bits, get_or_create_range_bits
from tests.samples import START, row_multiset, campaign, feed, progress, record, task

COUNT, GAP, LATER = 2500, 10**7, timedelta(days=8)


def make_sparse_records(gap):
    return [
        record(n * gap, progress(f"u{n}", total=1), arrival_no=n) for n in range(COUNT)
    ]


def measure_state_after_restart(spark, root, job_class, state="facts"):
    """Process sparse changes, restart with a conflicting duplicate and one new change, and count state entries."""
    conflicting_duplicate = record(GAP, progress("echo", total=9), arrival_no=COUNT)
    new_record = record(
        GAP + 1, progress("u1", total=5), at=LATER, arrival_no=COUNT + 1
    )
    for records in (
        make_sparse_records(GAP),
        [conflicting_duplicate, new_record, new_record | {"arrival_no": COUNT + 2}],
    ):
        append_to_feed(feed(spark, *records), f"{root}/feed")
        job_class(spark, f"{root}/output").run(f"{root}/feed", f"{root}/checkpoint")
    return spark.read.format("statestore").load(f"{root}/checkpoint/{state}").count()


def test_only_large_sparse_tables_get_wider_ranges(spark):
    assert estimate_range_bits(
        feed(spark, *make_sparse_records(GAP), record(1, campaign()))
    ) == {"user_Campaign": 34}
    assert (
        estimate_range_bits(
            feed(spark, *make_sparse_records(GAP), *make_sparse_records(1))
        )
        == {}
    )


def test_checkpoint_keeps_its_initial_range_bits(spark, tmp_path):
    (tmp_path / "begun" / "offsets").mkdir(parents=True)
    sparse_df = feed(spark, *make_sparse_records(GAP))
    dense_df = feed(spark, *make_sparse_records(1))
    assert get_or_create_range_bits(sparse_df, f"{tmp_path}/begun") == {}
    assert (
        get_or_create_range_bits(sparse_df, f"{tmp_path}/new")
        == get_or_create_range_bits(dense_df, f"{tmp_path}/new")
        == {"user_Campaign": 34}
    )


def test_campaign_totals_with_sparse_feed(spark, root):
    assert measure_state_after_restart(spark, root, CampaignTotals) == 2
    assert row_multiset(CampaignTotals(spark, f"{root}/output").read()) == {
        ("101", COUNT, 0, COUNT + 4): 1
    }


def test_stalled_items_with_sparse_feed(spark, root):
    assert measure_state_after_restart(spark, root, StalledItems) == 2
    expected = Counter(
        (f"u{n}", START + LATER if n == 1 else None) for n in range(COUNT)
    )
    assert (
        row_multiset(
            StalledItems(spark, f"{root}/output").read(), "user_id", "resumed_at"
        )
        == expected
    )


def get_state_sizes(spark, root):
    """Return the number of state store entries for each stateful query in the job."""
    checkpoint_dirs = [
        state_dir.parent for state_dir in Path(root, "checkpoint").glob("*/state")
    ]
    return [
        spark.read.format("statestore").load(str(checkpoint_dir)).count()
        for checkpoint_dir in checkpoint_dirs
    ]


def test_stalled_items_share_state_entries_and_write_only_changed_rows(spark, root):
    measure_state_after_restart(spark, root, StalledItems)
    assert max(get_state_sizes(spark, root)) <= 32
    table = StalledItems(spark, f"{root}/output").table
    assert row_multiset(table.read_folders(table.head.added), "user_id", "facts") == {
        ("u1", 2): 1
    }


def test_review_times_share_state_entries(spark, root):
    pending_records = [
        record(n * GAP, progress(f"u{n}", tasks=[task("t", "PENDING")]), arrival_no=n)
        for n in range(COUNT)
    ]
    verdict_record = record(
        GAP + 1,
        progress("u1", tasks=[task("t", "FAILED")]),
        at=timedelta(hours=1),
        arrival_no=COUNT,
    )
    job = ReviewTimes(spark, f"{root}/output")
    for records in (pending_records, [verdict_record]):
        append_to_feed(feed(spark, *records), f"{root}/feed")
        job.run(f"{root}/feed", f"{root}/checkpoint")
    assert max(get_state_sizes(spark, root)) <= 32
    assert row_multiset(job.read(), "verdict", "review_seconds") == {
        ("FAILED", 3600): 1,
        (None, None): COUNT - 1,
    }


def test_user_sessions_with_sparse_feed(spark, root):
    assert measure_state_after_restart(spark, root, UserSessions) == 2
    expected = Counter(
        [*[(f"u{n}", START, 1) for n in range(COUNT)], ("u1", START + LATER, 1)]
    )
    assert (
        row_multiset(
            UserSessions(spark, f"{root}/output").read(),
            "user_id",
            "session_start",
            "write_count",
        )
        == expected
    )


def test_user_sessions_do_not_create_a_state_entry_per_write(spark, root):
    measure_state_after_restart(spark, root, UserSessions)
    assert get_state_sizes(spark, root) == [2]


@pytest.mark.parametrize("increments", [1, tables.MAX_INCREMENTS])
def test_session_time_bucket_aggregates_across_micro_batches(
    spark, root, monkeypatch, increments
):
    monkeypatch.setattr(tables, "MAX_INCREMENTS", increments)
    job = UserSessions(spark, f"{root}/output")
    for minutes in ([2], [1, 2, 3]):
        records = [
            record(
                n, progress(), at=timedelta(minutes=n), arrival_no=10 * len(minutes) + n
            )
            for n in minutes
        ]
        append_to_feed(feed(spark, *records), f"{root}/feed")
        job.run(f"{root}/feed", f"{root}/checkpoint")
    assert row_multiset(job.read()) == {
        ("u1", START + timedelta(minutes=1), START + timedelta(minutes=3), 3, 1): 1
    }


def test_deduplication_with_sparse_feed(spark, root):
    assert measure_state_after_restart(spark, root, CleanFeed, state="") == 2
    assert row_multiset(
        CleanFeed(spark, f"{root}/output").read(), "arrival_no"
    ) == Counter(zip([*range(COUNT), COUNT + 1]))
