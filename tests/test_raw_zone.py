"""Test that incremental raw zone runs process only changed data. All objects, valid or malformed, are synthetic."""

import json
import os
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cdcflow.campaigns import CURATED_COLUMNS, ITEM_TOTAL_COLUMN
from cdcflow.plans import evolve, repairs, workflows
from cdcflow.plans.capture import RawZone
from cdcflow.plans.crawl import Crawler, IntakeTable
from cdcflow.plans.mirror import TableNames
from cdcflow.sources.bookmarks import ObjectBookmark
from cdcflow.sources.raw_objects import read_object_files
from tests.samples import (
    APRIL,
    MARCH,
    MAY,
    row_multiset,
    batch,
    make_batches_df,
    campaign,
    expected_curated_rows,
    list_data_files,
    feed,
    items,
    objects,
    offer,
    plain,
    get_untruncated_plan,
    progress,
    record,
    unreadable,
)


def landed(item, day=0, key=None):
    """Serialize an item as a raw object, using its default object key unless ``key`` is given."""
    progress_key = (
        f"user_campaign/{item['user_id']}_{item['created_at']}"
        if "user_id" in item
        else None
    )
    return (
        key or f"{progress_key or 'campaign_info/' + item['campaign_id']}.json",
        day,
        json.dumps(plain(item)),
    )


def test_single_update_appends_to_raw_and_rewrites_one_curated_partition(
    spark, root, database
):
    rows = [
        progress(f"u{n}", created_at=day)
        for n, day in enumerate([MARCH, APRIL, MAY] * 4)
    ]
    table_name = f"{database}.t"
    initial_batch = batch(
        1, *[record(n, row) for n, row in enumerate([*rows, campaign()])]
    )
    workflows.feed_to_curated(make_batches_df(spark, initial_batch), root, table_name)
    files_before = list_data_files(root)
    rows[1] |= {ITEM_TOTAL_COLUMN: 7}
    with unreadable(
        file
        for file in files_before
        if re.match("part=2025-0[35]|created_at=", file.parent.name)
    ):
        workflows.feed_to_curated(
            make_batches_df(spark, batch(2, record(20, rows[1]))), root, table_name
        )
    (raw_file,), (curated_file,) = (
        list_data_files(f"{root}/{table}") - files_before
        for table in ("raw", "curated")
    )
    assert len(
        raw_file.read_text().splitlines()
    ) == 1 and curated_file.parent.name.startswith("created_at=2025-04")
    assert row_multiset(spark.table(table_name)) == expected_curated_rows(
        rows, [campaign()]
    )
    assert row_multiset(
        spark.table(f"{database}.user_campaign"), "totalTaskRewardsEarned"
    ) == {(10,): 11, (7,): 1}


def test_lookup_and_erasure_read_only_user_bucket(spark, root, database):
    rows = [
        progress(f"u{n}", created_at=day) for n in range(20) for day in (MARCH, MAY)
    ]
    table_names = TableNames.within(database)
    zone = RawZone(spark, root, table_names, buckets=8)
    user_df = items(spark, rows[0])
    zone.land(feed(spark, *[record(n, row) for n, row in enumerate(rows)]))
    zone.land(feed(spark, record(50, rows[0] | {ITEM_TOTAL_COLUMN: 7})))
    (bucket,) = zone.progress.layout.buckets_of(user_df)
    with unreadable(
        file
        for file in list_data_files(root)
        if not file.parent.name.endswith(f".{bucket}")
    ):
        assert row_multiset(
            zone.progress.lookup(user_df), "created_at", ITEM_TOTAL_COLUMN
        ) == {(MARCH, 7): 1, (MAY, 10): 1}
        by_key_df = spark.table(table_names.progress).where(
            F.col("object_key") == f"raw_data/{landed(rows[0])[0]}"
        )
        assert row_multiset(by_key_df, "totalTaskRewardsEarned") == {(7,): 1}
        assert repairs.erase(zone, user_df) == []
    assert row_multiset(spark.table(table_names.progress), "userID") == {
        (f"u{n}",): 2 for n in range(1, 20)
    }
    assert spark.table(table_names.campaigns).isEmpty()


def test_sql_user_filter_prunes_to_one_bucket(spark, root, database):
    refresher = workflows.build_pipeline(spark, root, f"{database}.t", "raw")
    for total in (1, 2):
        refresher.mirror.apply(
            feed(
                spark,
                *[
                    record(total * 10 + n, progress(f"u{n}", total=total))
                    for n in range(9)
                ],
            )
        )
    refresher.publish()
    (bucket,) = refresher.mirror.progress.layout.buckets_of(
        items(spark, progress("u3"))
    )
    result_df = spark.sql(
        f"SELECT totalTaskRewardsEarned FROM {database}.user_campaign WHERE userID = 'u3'"
    )
    assert re.search(
        rf"PartitionFilters: \[[^\n]*= {bucket}\)", get_untruncated_plan(result_df)
    ) and row_multiset(result_df) == {(2,): 1}


def test_object_key_collision_overwrites_earlier_user_and_supports_lookup(spark, root):
    rows = [progress("a_b"), progress("a", created_at=f"b_{MARCH}")]
    zone = RawZone(spark, root, buckets=64)
    for n, row in enumerate(rows):
        zone.land(feed(spark, record(n, row)))
    assert [zone.progress.lookup(items(spark, row)).count() for row in rows] == [0, 1]
    repairs.erase(zone, items(spark, rows[1]))
    assert zone.progress.live().isEmpty()


def test_overwritten_objects_replace_rows_even_with_older_mtime(
    spark, root, database, monkeypatch
):
    def run_refresh(*raw_objects):
        refresher = workflows.build_pipeline(spark, root, f"{database}.t", traced=True)
        refresher.refresh_objects(objects(spark, *raw_objects), remove_missing=True)
        return refresher

    def simulate_crash(*_, **__):
        raise OSError("lost before the commit")

    idle_object = landed(progress("idle", "102", created_at=MAY))
    moved_item = progress("moved", created_at=APRIL)
    unchanged_objects = [idle_object, landed(campaign("102"))]
    object_to_corrupt = landed(progress("broken"))
    object_to_delete = landed(progress("vanished"))
    run_refresh(
        *unchanged_objects,
        landed(campaign()),
        landed(progress("moved"), key="user_campaign/7"),
        object_to_corrupt,
        object_to_delete,
    )
    second_run_objects = [
        landed(campaign()),
        landed(moved_item, -400, "user_campaign/7"),
        (object_to_corrupt[0], 1, '{"userID": '),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(workflows.CuratedRefresher, "catch_up", simulate_crash)
        run_refresh(*unchanged_objects, *second_run_objects)
    refresher = run_refresh(*unchanged_objects, *second_run_objects)
    assert (
        refresher.curated.partitions() == {APRIL, MAY}
        and len(refresher.curated.head.added) == 1
    )
    assert row_multiset(refresher.mirror.quarantine.read(), "object_key") == {
        (f"raw_data/{object_to_corrupt[0]}",): 1
    }

    postponed_campaign = campaign(offers=[offer(deadline=MAY)])
    # Corrupt the idle object's body but keep its modification time to verify that it is not parsed again.
    run_refresh(
        (*idle_object[:2], "{"),
        unchanged_objects[1],
        landed(postponed_campaign, -1),
        *second_run_objects[1:],
    )
    curated_df = spark.table(f"{database}.t")
    live_items = [moved_item, progress("idle", "102", created_at=MAY)]
    assert row_multiset(curated_df, *CURATED_COLUMNS) == expected_curated_rows(
        live_items, [postponed_campaign, campaign("102")]
    )
    assert row_multiset(
        curated_df, "user_id", "progress_run", "campaign_run"
    ) == Counter([("idle", 1, 1), ("moved", 2, 3)])


def test_bookmark_reads_late_files_once_and_skips_unchanged_files(spark, root):
    def write_and_read_new_files(**mtimes):
        for name, mtime in mtimes.items():
            Path(root, "zone", name).write_text(name)
            os.utime(Path(root, "zone", name), (mtime, mtime))
        with ObjectBookmark(spark, f"{root}/read").unread_objects(
            read_object_files(spark, f"{root}/zone")
        ) as unread_df:
            return (
                (
                    sorted(row_multiset(unread_df, "body")),
                    get_untruncated_plan(unread_df),
                )
                if unread_df
                else None
            )

    Path(root, "zone").mkdir()
    assert write_and_read_new_files(a=1_700_000_000, b=1_700_000_000)[0] == [
        ("a",),
        ("b",),
    ]
    bodies, plan = write_and_read_new_files(late=1_000, b=1_600_000_000)
    assert bodies == [("b",), ("late",)] and re.search(
        r"PushedFilters: \[.*LessThanOrEqual\(modificationTime", plan
    )
    assert write_and_read_new_files(b=1_700_000_000)[0] == [("b",)]
    assert write_and_read_new_files() is None


def test_intake_ingests_object_arriving_one_year_late(spark, root):
    raw_objects = [
        ("campaign_info/a.json", 0, "{}"),
        ("campaign_info/late.json", -365, "{}"),
    ]
    for listing in (raw_objects[:1], raw_objects[:1], raw_objects, raw_objects):
        IntakeTable(spark, root).run(objects(spark, *listing))
    assert row_multiset(IntakeTable(spark, root).table.read(), "run_no") == {
        (1,): 1,
        (3,): 1,
    }


def test_incremental_crawl_skips_unchanged_objects_and_matches_full_crawl(
    spark, root, database
):
    unchanged_object = ("user_campaign/kept", 0, '{"n": 1, "deep": {"x": 1}}')
    initial_objects = [
        unchanged_object,
        ("user_campaign/rewritten", 0, '{"n": "text", "deep": 5}'),
        ("user_campaign/gone", 0, '{"old": 1}'),
    ]
    updated_objects = [
        ("user_campaign/rewritten", -9, '{"n": 2.5}'),
        ("campaign_info/new", 1, '{"title": null}'),
    ]
    Crawler(spark, f"{root}/a").crawl(
        objects(spark, *initial_objects, ("campaign_info/new", 0, "{")), database
    )
    # Replace the body of unchanged_object but keep its modification time to verify that it is not parsed again.
    crawler = Crawler(spark, f"{root}/a")
    fields = row_multiset(
        crawler.crawl(
            objects(
                spark, (*unchanged_object[:2], '{"parsed": "again"}'), *updated_objects
            ),
            database,
        )
    )
    assert row_multiset(
        spark.table(f"{database}.user_campaign"), "n", "deep.x"
    ) == Counter([(1.0, 1), (2.5, None)])
    assert crawler.unreadable().isEmpty()
    assert fields == row_multiset(
        Crawler(spark, f"{root}/b").crawl(
            objects(spark, unchanged_object, *updated_objects), database
        )
    )


def test_overflow_paths_are_listed_and_readable_as_variant(spark, root, database):
    objects_df = objects(
        spark,
        ("user_campaign/1", 0, '{"a": 1, "b": {"c": {"d": 2}}}'),
        ("user_campaign/2", 0, '{"z": 3}'),
    )
    crawler = Crawler(spark, root, max_paths=2, max_depth=1)
    assert crawler.crawl(objects_df, database).count() == 5
    assert set(row_multiset(crawler.left_out.read(), "field_path")) == {
        ("b.c",),
        ("b.c.d",),
        ("z",),
    }
    overflow_df = spark.table(f"{database}.user_campaign").selectExpr(
        "a", "to_json(_overflow) AS rest"
    )
    assert row_multiset(overflow_df) == Counter(
        [(1, '{"b":{"c":{"d":2}}}'), (None, '{"z":3}')]
    )
    Crawler(spark, root).crawl(objects_df, database)
    assert spark.table(f"{database}.user_campaign").columns == ["a", "b", "z"]


def test_incremental_table_replaces_rows_of_overwritten_object(spark, root, database):
    rows = [
        progress("u1", total=1),
        progress("u2"),
        progress("u3", "102", created_at=APRIL),
    ]
    rows.append(progress("u4", created_at=MAY))
    raw_objects = [*map(landed, rows), landed(campaign())]
    table = evolve.IncrementalTaskTable(spark, root)
    table.append(objects(spark, *raw_objects), f"{database}.t")
    unchanged_folders = table.curated.folders_of([MAY])
    rows[0] |= {ITEM_TOTAL_COLUMN: 2}
    for _ in range(2):
        table.append(
            objects(
                spark, landed(rows[0], -5), *raw_objects[1:], landed(campaign("102"), 1)
            ),
            f"{database}.t",
        )
    assert row_multiset(spark.table(f"{database}.t")) == expected_curated_rows(
        rows, [campaign(), campaign("102")]
    )
    assert table.curated.folders_of([MAY]) == unchanged_folders
