"""Streaming jobs must match hand-computed results across restarts and micro-batch retries."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cdcflow.operators.keyed import latest_by_key
from cdcflow.plans import activity
from cdcflow.plans.capture import RawZone
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.sources import tables as stored_tables
from cdcflow.sources.folders import Folder
from cdcflow.streaming import tables
from cdcflow.streaming.activity import (
    CampaignTotals,
    ReviewTimes,
    StalledItems,
    UserSessions,
)
from cdcflow.streaming.delivery import CleanFeed, FeedHealth, LateSplit
from cdcflow.streaming.feed import append_to_feed, read_feed_stream
from tests.samples import (
    APRIL,
    START,
    row_multiset,
    campaign,
    campaigns,
    expected_curated_rows,
    feed,
    items,
    progress,
    record,
    task,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture
def play(spark, root, monkeypatch):
    """Return a runner that delivers two batches of records, restarting the job for each.

    The second micro-batch fails right after its first output is committed, so Spark retries it.
    """

    def run(start_job, first_batch, second_batch):
        feed_path = f"{root}/feed"
        checkpoint = f"{root}/checkpoint"
        append_to_feed(feed(spark, *first_batch), feed_path)
        start_job(feed_path, checkpoint)
        append_to_feed(feed(spark, *second_batch), feed_path)
        original_reveal = Folder.reveal

        def commit_and_crash(*args):
            original_reveal(*args)
            raise OSError("lost after a commit")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost after a commit"
        ):
            patch.setattr(Folder, "reveal", commit_and_crash)
            start_job(feed_path, checkpoint)
        start_job(feed_path, checkpoint)

    return run


@pytest.fixture
def played(spark, root, play):
    def run(job_class, first_batch, second_batch):
        play(
            lambda *paths: job_class(spark, f"{root}/output").run(*paths),
            first_batch,
            second_batch,
        )
        return job_class(spark, f"{root}/output")

    return run


def test_capture_keeps_the_last_arrival(spark, root, play):
    first_batch = [record(5, progress(total=5), arrival_no=1), record(2, campaign())]
    second_batch = [
        record(4, progress(tasks=[], total=4), arrival_no=3),
        record(6, progress(total=None)),
    ]
    play(
        lambda feed_path, checkpoint: tables.capture_records(
            spark, feed_path, f"{root}/raw", checkpoint
        ),
        first_batch,
        second_batch,
    )
    raw_zone = RawZone(spark, f"{root}/raw")
    assert row_multiset(
        raw_zone.summary(), "arrival_no", "user_id", "task_count"
    ) == Counter([(3, "u1", 0), (2, None, 2)])
    assert row_multiset(raw_zone.quarantined(), "seq") == {(6,): 1}


def test_curated_table_retracts_stale_rows_and_joins_late_campaigns(spark, root, play):
    def start_job(feed_path, checkpoint):
        tables.maintain_curated(
            feed_path,
            CuratedRefresher(spark, f"{root}/t", rules="faithful"),
            checkpoint,
        )

    moved_item = progress("u1", created_at=APRIL)
    early_item = progress("u2", "102")
    first_batch = [
        record(1, progress("u1")),
        record(2, early_item),
        record(3, campaign("101")),
    ]
    play(start_job, first_batch, [record(4, moved_item), record(5, campaign("102"))])
    expected = expected_curated_rows(
        [moved_item, early_item], [campaign("101"), campaign("102")]
    )
    assert (
        row_multiset(
            CuratedRefresher(spark, f"{root}/t", rules="faithful").curated.read()
        )
        == expected
    )


def test_streaming_last_write_wins_matches_batch_result(spark, root, play):
    def make_job():
        return tables.LatestRows(
            read_feed_stream(spark, f"{root}/feed"),
            ["user_id"],
            ["seq"],
            f"{root}/latest",
        )

    first_batch = [
        record(5, progress("u1")),
        record(None, progress("u2"), arrival_no=2),
        record(1, campaign()),
    ]
    second_batch = [
        record(4, progress("u1"), arrival_no=6),
        record(-1, progress("u2")),
        record(8, campaign()),
    ]
    play(lambda _, checkpoint: make_job().run(checkpoint), first_batch, second_batch)
    assert row_multiset(make_job().table.read()) == row_multiset(
        latest_by_key(feed(spark, *first_batch, *second_batch), ["user_id"], ["seq"])
    )
    assert row_multiset(make_job().table.read(), "seq") == {(5,): 1, (-1,): 1, (8,): 1}


def test_task_log_records_each_delivery_once(spark, root):
    for records in (
        [record(1, progress())],
        [record(1, progress(), arrival_no=2), record(3, progress(campaign="x"))],
    ):
        append_to_feed(feed(spark, *records), f"{root}/feed")
        for _ in range(2):
            tables.log_task_rows(
                campaigns(spark, campaign()),
                f"{root}/feed",
                f"{root}/log",
                f"{root}/checkpoint",
            )
    assert row_multiset(tables.read_task_log(spark, f"{root}/log"), "arrival_no") == {
        (1,): 1,
        (2,): 1,
    }


def test_redeliveries_are_dropped_regardless_of_lateness(played):
    first_batch = [
        record(7, progress(), arrival_no=1),
        record(7, progress(), arrival_no=2),
        record(3, progress(), source_arn=""),
    ]
    second_batch = [
        record(7, progress(), at=900 * DAY, arrival_no=4),
        record(7, campaign(), arrival_no=5),
        record(1, progress(), arrival_no=6),
    ]
    job = played(CleanFeed, first_batch, second_batch)
    assert row_multiset(job.read(), "arrival_no") == {(1,): 1, (5,): 1, (6,): 1}
    assert row_multiset(job.set_aside(), "arrival_no") == {(3,): 1}


def test_state_store_has_one_entry_per_sequence_range(spark, root):
    sequence_numbers = [-(2**63), -1, *range(500), 2**63 - 1]
    append_to_feed(
        feed(spark, *[record(seq, campaign()) for seq in sequence_numbers]),
        f"{root}/feed",
    )
    job = CleanFeed(spark, f"{root}/output")
    job.run(f"{root}/feed", f"{root}/checkpoint")
    assert row_multiset(job.read(), "seq") == Counter(zip(sequence_numbers))
    assert spark.read.format("statestore").load(f"{root}/checkpoint").count() == 4


def test_deduplicated_feed_can_be_used_as_a_streaming_source(spark, root):
    append_to_feed(
        feed(spark, record(1, progress()), record(1, progress(), arrival_no=2)),
        f"{root}/feed",
    )
    CleanFeed(spark, f"{root}/deduplicated").run(f"{root}/feed", f"{root}/first")
    health = FeedHealth(spark, f"{root}/health")
    health.run(f"{root}/deduplicated/clean", f"{root}/second")
    assert row_multiset(health.read(), "record_count") == {(1,): 1}


def test_high_watermark_persists_across_restarts(played):
    time_offsets = [
        5 * HOUR,
        4 * HOUR,
        3 * HOUR,
        4 * HOUR - timedelta(seconds=1),
        9 * HOUR,
        7 * HOUR,
    ]
    records = [
        record(n, progress(), at=offset) for n, offset in enumerate(time_offsets)
    ]
    job = played(LateSplit, records[:3], records[3:])
    assert row_multiset(job.late(), "arrival_no", "seconds_behind") == Counter(
        [(2, 7200), (3, 3601), (5, 7200)]
    )
    assert row_multiset(job.timely(), "arrival_no") == {(0,): 1, (1,): 1, (4,): 1}


def test_late_records_are_counted_in_their_event_time_hour(played):
    first_batch = [
        record(1, progress(), "INSERT"),
        record(2, progress(), "odd", 50 * DAY),
    ]
    job = played(
        FeedHealth,
        first_batch,
        [record(3, progress(), "REMOVE", MINUTE, received_at=START + DAY)],
    )
    expected = [
        (START, "user_Campaign", 2, 1, 0, 1, 1, 86_340),
        (START + 50 * DAY, "user_Campaign", 1, 0, 0, 0, 0, 1),
    ]
    assert row_multiset(job.read()) == Counter(expected)


def test_campaign_totals_count_only_the_latest_item_version(spark, root, played):
    CampaignTotals(spark, f"{root}/output").initialize(
        items(spark, progress("u1"), progress("u2", total=None), progress("u3", "102"))
    )
    claimed_record = record(
        5, progress("u1", state="CLAIMED", total=2**31 - 1), arrival_no=1
    )
    second_batch = [
        claimed_record | {"arrival_no": 3},
        record(4, progress("u1", total=3)),
        record(6, progress("u3", "102"), "REMOVE"),
    ]
    job = played(
        CampaignTotals,
        [claimed_record, record(2, progress("u2", total=7))],
        second_batch,
    )
    assert row_multiset(job.read()) == Counter([("101", 2, 1, 2**31 + 6)])


def test_late_write_merges_two_sessions(played, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_INCREMENTS", 1)
    first_batch = [
        record(1, progress()),
        record(3, progress(), at=HOUR),
        record(4, progress("u2")),
    ]
    late_record = record(2, progress(campaign="102"), at=30 * MINUTE, arrival_no=5)
    second_batch = [
        late_record,
        late_record | {"arrival_no": 6},
        first_batch[0] | {"arrival_no": 7},
        record(8, progress("u2"), at=31 * MINUTE),
    ]
    next_session_start = START + 31 * MINUTE
    expected = [
        ("u1", START, START + HOUR, 3, 2),
        ("u2", START, START, 1, 1),
        ("u2", next_session_start, next_session_start, 1, 1),
    ]
    assert row_multiset(
        played(UserSessions, first_batch, second_batch).read()
    ) == Counter(expected)


def test_micro_batch_does_not_read_stored_history(spark, root):
    job = StalledItems(spark, f"{root}/output")
    append_to_feed(
        feed(spark, record(1, progress("old")), record(2, progress("other"))),
        f"{root}/feed",
    )
    job.run(f"{root}/feed", f"{root}/checkpoint")
    # Corrupt the files so that reading any earlier input or output fails.
    for file in [
        *Path(root, "feed").rglob("*.parquet"),
        *Path(root, "output").rglob("*.parquet"),
    ]:
        file.write_bytes(b"gone")
    append_to_feed(
        feed(
            spark,
            record(1, progress("old"), arrival_no=3),
            record(4, progress("old"), at=9 * DAY),
        ),
        f"{root}/feed",
    )
    job.run(f"{root}/feed", f"{root}/checkpoint")
    assert row_multiset(
        job.table.read_folders(job.table.head.added), "user_id", "facts"
    ) == {("old", 2): 1}


@pytest.mark.parametrize("stretch", [4, activity.STRETCH])
def test_late_record_retracts_a_stall_alert(played, monkeypatch, stretch):
    monkeypatch.setattr(activity, "STRETCH", stretch)
    first_batch = [
        record(1, progress("disproved")),
        record(2, progress("resumed")),
        record(3, progress("silent"), at=2 * DAY),
    ]
    first_batch += [
        record(4, progress("exact"), at=3 * DAY),
        record(8, progress("resumed", state="COMPLETED"), at=8 * DAY),
    ]
    second_batch = [
        record(5, progress("disproved"), "REMOVE", 7 * DAY, arrival_no=9),
        record(10, progress("recent"), at=10 * DAY),
    ]
    alerts_df = played(StalledItems, first_batch, second_batch).read()
    assert row_multiset(alerts_df, "user_id", "resumed_at") == Counter(
        [("resumed", START + 8 * DAY), ("silent", None)]
    )


def test_out_of_order_verdict_matches_its_pending_task(played):
    def make_task_record(seq, at, arrival_no, **task_states):
        return record(
            seq,
            progress(
                tasks=[task(task_id, state) for task_id, state in task_states.items()]
            ),
            at=at,
            arrival_no=arrival_no,
        )

    first_batch = [
        make_task_record(2, HOUR, 1, quick="FAILED"),
        make_task_record(3, 8 * DAY, 2, quick="VALIDATED", slow="VALIDATED"),
    ]
    job = played(
        ReviewTimes,
        first_batch,
        [make_task_record(1, timedelta(0), 3, quick="PENDING", slow="PENDING")],
    )
    assert row_multiset(job.read(), "task_id", "verdict", "review_seconds") == Counter(
        [("quick", "FAILED", 3600), ("slow", None, None)]
    )
