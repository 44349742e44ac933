"""Jobs that maintain the curated table avoid redundant reads and recomputation. All users are synthetic."""

from collections import Counter
from datetime import timedelta

import pytest

from cdcflow.plans import repairs
from cdcflow.plans.mirror import Mirror
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.sources.bookmarks import ObjectBookmark
from cdcflow.sources.raw_objects import OBJECT_SCHEMA
from tests.samples import (
    APRIL,
    MAY,
    START,
    row_multiset,
    campaign,
    campaigns,
    expected_curated_rows,
    feed,
    make_df,
    items,
    objects,
    progress,
    record,
)

KEY_SCHEMA = "user_id string, campaign_id string"


def count_reads(monkeypatch, table):
    """Patch the table and return a counter of subsequent reads per folder."""
    read_counts = Counter()
    read_folders = table.read_folders

    def read_and_count(folders):
        read_counts.update(folders)
        return read_folders(folders)

    monkeypatch.setattr(table, "read_folders", read_and_count)
    return read_counts


def make_mirror(spark, root, rules, *stored_items):
    mirror = Mirror(spark, root, rules, buckets=1)
    mirror.restore(items(spark, *stored_items), campaigns(spark, campaign()))
    return mirror


def test_removing_items_reads_the_raw_table_once(spark, root, monkeypatch):
    replica = make_mirror(
        spark, root, "raw", progress("gone"), progress("gone", "102"), progress("other")
    ).progress
    stored_folders = replica.head.folders
    read_counts = count_reads(monkeypatch, replica)
    repairs.remove(replica, make_df(spark, KEY_SCHEMA, [("gone", "101")]))
    assert read_counts == dict.fromkeys(stored_folders, 1)
    assert row_multiset(replica.live(), "user_id", "campaign_id") == {
        ("gone", "102"): 1,
        ("other", "101"): 1,
    }


def test_erasure_rescans_only_partitions_where_it_deleted_no_live_rows(
    spark, root, monkeypatch
):
    stored_items = (
        progress("gone"),
        progress("gone", "102", created_at=APRIL),
        progress("other", created_at=MAY),
    )
    mirror = make_mirror(spark, root, "raw", *stored_items)
    replica = mirror.progress
    march, april, may = replica.head.folders
    # After this removal, April holds only an old version and its tombstone for the user.
    repairs.remove(replica, make_df(spark, KEY_SCHEMA, [("gone", "102")]))
    read_counts = count_reads(monkeypatch, replica)
    repairs.erase(mirror, items(spark, stored_items[0]))
    # After one lookup per partition, March is rewritten, April is scanned and rewritten, and May is only scanned.
    assert [read_counts[folder] for folder in (march, april, may)] == [2, 3, 2]
    assert row_multiset(replica.versions(), "user_id") == {("other",): 1}


@pytest.mark.parametrize("rules", ["raw", "objects", "faithful"])
def test_remove_handles_null_keys_duplicate_keys_and_empty_input(spark, root, rules):
    null_timestamp_items = [
        progress(user_id, campaign_id, created_at=None)
        for user_id, campaign_id in (("u1", "101"), ("u1", "102"), ("u2", "101"))
    ]
    # These two items have the same object key.
    colliding_items = progress("a_b", created_at="c"), progress("a", created_at="b_c")
    mirror = make_mirror(
        spark,
        root,
        rules,
        *null_timestamp_items,
        *colliding_items,
        progress(None),
        progress("u3", None),
    )
    mirror.apply(feed(spark, record(1, progress("u4"))))
    replica = mirror.progress
    version = mirror.progress.head.version
    repairs.remove(replica, make_df(spark, KEY_SCHEMA, []))
    assert replica.head.version == version
    keys_to_remove = [
        ("u1", "101"),
        ("u1", "101"),
        ("a_b", "101"),
        (None, "101"),
        ("u3", None),
        ("unknown", "101"),
    ]
    repairs.remove(replica, make_df(spark, KEY_SCHEMA, keys_to_remove))
    remaining_keys = [
        ("u1", "102"),
        ("u2", "101"),
        ("a", "101"),
        (None, "101"),
        ("u3", None),
        ("u4", "101"),
    ]
    assert row_multiset(replica.live(), "user_id", "campaign_id") == Counter(
        remaining_keys
    )


def run_failing_refresh(spark, root, *records, **options):
    def raise_disk_full(df):
        raise OSError("no space left")

    failing_refresher = CuratedRefresher(spark, root, buckets=1)
    failing_refresher.curated.stage = raise_disk_full
    with pytest.raises(OSError, match="no space left"):
        failing_refresher.refresh(feed(spark, *records), **options)


def test_retry_skips_records_already_stored_by_the_failed_refresh(spark, root):
    written_items = [
        progress("u1"),
        progress("u2", created_at=""),
        progress("u1", total=99),
    ]
    first_record = record(1, written_items[0])
    # A redelivered record and a write with a null user ID.
    edge_cases = first_record | {"arrival_no": 2}, record(4, progress(None))
    records = [
        first_record,
        *edge_cases,
        record(3, written_items[1]),
        record(5, campaign()),
    ]
    run_failing_refresh(spark, root, *records)
    run_failing_refresh(spark, root, *records)
    refresher = CuratedRefresher(spark, root)
    refresher.refresh(feed(spark, *records, record(6, written_items[2])))
    assert row_multiset(refresher.mirror.progress.versions(), "arrival_no") == {
        (2,): 1,
        (3,): 1,
        (6,): 1,
    }
    assert row_multiset(refresher.mirror.quarantine.versions(), "arrival_no") == {
        (4,): 1
    }
    assert row_multiset(refresher.curated.read()) == expected_curated_rows(
        written_items[1:], [campaign()]
    )
    assert refresher.curated.head.notes["bookmark"][1] == 6


def test_retry_starts_over_if_replicas_or_refresh_bounds_have_changed(spark, root):
    records = record(1, progress("u1")), record(2, progress("u2"), at=timedelta(days=2))
    run_failing_refresh(spark, root, *records)
    refresher = CuratedRefresher(spark, root)
    refresher.mirror.restore(items(spark), campaigns(spark, campaign()))
    run_failing_refresh(spark, root, *records)
    refresher.refresh(feed(spark, *records), until=START + timedelta(days=1))
    assert row_multiset(refresher.curated.read(), "user_id") == {("u1",): 1, ("u2",): 1}
    assert refresher.curated.head.notes["bookmark"][1] == 1


def test_bookmark_commit_does_not_rescan_the_raw_zone(spark, root, monkeypatch):
    bookmark = ObjectBookmark(spark, f"{root}/read")
    scanned_files = []
    with bookmark.unread_objects(objects(spark, ("a", 1, "{}"))):
        pass
    objects(spark, ("a", 1, "{}"), ("b", 2, "{}")).write.parquet(f"{root}/zone")
    objects_df = spark.read.parquet(f"{root}/zone")
    stage = bookmark.table.stage
    monkeypatch.setattr(
        bookmark.table,
        "stage",
        lambda df: scanned_files.extend(df.inputFiles()) or stage(df),
    )
    with bookmark.unread_objects(objects_df) as unread_df:
        assert row_multiset(unread_df, "object_key") == {("raw_data/b",): 1}
    assert scanned_files and set(scanned_files).isdisjoint(objects_df.inputFiles())
    assert row_multiset(bookmark.table.read(), "object_key", "run_no") == {
        ("raw_data/a", 1): 1,
        ("raw_data/b", 2): 1,
    }


def test_bookmark_handles_nulls_duplicates_missing_objects_and_failed_runs(spark, root):
    bookmark = ObjectBookmark(spark, root)
    previous_day = START - timedelta(days=1)

    def consume_unread_keys(*versions, **options):
        objects_df = make_df(
            spark, OBJECT_SCHEMA, [(*version, None) for version in versions]
        )
        with bookmark.unread_objects(objects_df, **options) as unread_df:
            return None if unread_df is None else row_multiset(unread_df, "object_key")

    assert consume_unread_keys() == {}
    with pytest.raises(OSError), bookmark.unread_objects(
        make_df(spark, OBJECT_SCHEMA, [("twice", START, None)])
    ):
        raise OSError("no space left")
    edge_cases = [
        ("untimed", None),
        ("twice", START),
        ("twice", START),
        ("twice", previous_day),
        (None, START),
    ]
    assert consume_unread_keys(*edge_cases) == {
        ("untimed",): 1,
        ("twice",): 2,
        (None,): 1,
    }
    assert bookmark.table.versions().count() == 3
    assert consume_unread_keys(*edge_cases) is None
    assert consume_unread_keys(edge_cases[0], with_missing=True) == {
        ("twice",): 1,
        (None,): 1,
    }
    assert consume_unread_keys(edge_cases[0], with_missing=True) is None
    assert consume_unread_keys(("twice", START)) == {("twice",): 1}
