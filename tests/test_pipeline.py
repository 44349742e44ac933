"""Test the pipeline from change batches to the curated table. The malformed JSON is synthetic test data."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cdcflow.campaigns import CAMPAIGN_SPEC, PROGRESS_SPEC
from cdcflow.plans import curate, load, maintain, workflows
from cdcflow.plans.capture import (
    RawZone,
    batches_to_replay,
    capture_batches,
    capture_batches_strictly,
)
from cdcflow.plans.crawl import Crawler, IntakeTable
from cdcflow.plans.feed_log import compact_log
from cdcflow.sources.datasets import puts_schema
from tests.samples import (
    APRIL,
    EDGE_CASE_TEXTS,
    MARCH,
    MAY,
    row_multiset,
    batch,
    make_batches_df,
    campaign,
    campaigns,
    expected_curated_rows,
    collect_dicts,
    feed,
    make_df,
    items,
    objects,
    offer,
    plain,
    progress,
    raw_batch,
    record,
    task,
)


def test_one_user_with_two_tasks_end_to_end(spark, root, database):
    """Check a worked example against explicit rows. Its inconsistent total and rewards must pass through unchanged."""
    tasks = [
        task("task002", reward=20, validated_at="2024-01-10T00:00:00Z"),
        task("task005", reward=30, validated_at="2024-05-10T00:00:00Z"),
    ]
    progress_item = progress(
        "user-002", "101", tasks, "2024-01-01T00:00:00Z", total=20
    ) | {"updated_at": "2024-01-19T00:00:00Z"}
    campaign_item = campaign(
        "101",
        [
            offer("task002", 20, "2024-01-20T23:59:59Z"),
            offer("task005", 10, "2024-05-20T23:59:59Z"),
        ],
    )
    put_dfs = [
        make_df(spark, puts_schema(spec), [{"put_no": 1} | row])
        for spec, row in (
            (PROGRESS_SPEC, progress_item),
            (CAMPAIGN_SPEC, campaign_item),
        )
    ]

    user_fields = (
        "user-002",
        "101",
        "INPROGRESS",
        "2024-01-01T00:00:00Z",
        "2024-01-19T00:00:00Z",
        20,
    )
    expected = [
        (
            *user_fields,
            "task002",
            "VALIDATED",
            "2024-01-10T00:00:00Z",
            "",
            20,
            "2024-01-20T23:59:59Z",
        ),
        (
            *user_fields,
            "task005",
            "VALIDATED",
            "2024-05-10T00:00:00Z",
            "",
            30,
            "2024-05-20T23:59:59Z",
        ),
    ]
    for _ in range(2):
        workflows.puts_to_curated(*put_dfs, f"{root}/lake", f"{database}.progress")
        assert row_multiset(spark.sql(f"SELECT * FROM {database}.progress")) == Counter(
            expected
        )
    assert list(
        Path(root).glob("lake/curated/data/*/created_at=2024-01-01T00%3A00%3A00Z/*.csv")
    )
    assert row_multiset(curate.run_log(spark, f"{root}/lake").read(), "status") == {
        ("SUCCEEDED",): 2
    }


def test_last_arrival_per_object_key_wins_across_runs(spark, root, database):
    updated_item = progress("u1", tasks=[task("t2")])
    stale_item = progress("u2", total=1)
    first_records = [
        record(1, progress("u1", tasks=[task("t1"), task("t2")]), "INSERT"),
        record(2, updated_item),
        record(9, progress("u2", total=2)),
        record(3, progress("u3", "101")),
        record(4, progress("u4", created_at=MARCH)),
    ]
    second_records = [
        record(8, stale_item),
        record(5, progress("u3", "102")),
        record(6, progress("u4", created_at=APRIL)),
        record(7, updated_item, "REMOVE"),
        record(1, campaign("101")),
        record(2, campaign("102")),
    ]
    table_name = f"{database}.progress"
    assert workflows.feed_to_curated(
        make_batches_df(spark, batch(1, *first_records)), f"{root}/lake", table_name
    ).isEmpty()
    curated_df = workflows.feed_to_curated(
        make_batches_df(spark, batch(2, *second_records)), f"{root}/lake", table_name
    )

    # A stale write wins if it arrives last, two campaigns with the same user and created_at collide on the
    # object key, and an item whose created_at changed appears twice.
    expected_items = [
        updated_item,
        stale_item,
        progress("u3", "102"),
        progress("u4", created_at=MARCH),
        progress("u4", created_at=APRIL),
    ]
    assert row_multiset(curated_df) == expected_curated_rows(
        expected_items, [campaign("101"), campaign("102")]
    )


def test_capture_writes_plain_json_and_is_idempotent(spark, root):
    item = progress(tasks=[task(reason=text) for text in EDGE_CASE_TEXTS])
    batches_df = make_batches_df(
        spark,
        batch(1, record(1, item), record(2, progress(total="ten"))),
        raw_batch(2, '{"Records": ['),
    )
    for _ in range(2):
        zone = capture_batches(batches_df, root)
        zone.progress.compact()
        (line,) = spark.read.text(
            list(map(zone.progress.location, zone.progress.head.folders))
        ).collect()
        metadata = {
            "object_key": f"raw_data/user_campaign/u1_{MARCH}.json",
            "arrival_no": 1,
            "record_pos": 0,
        }
        assert json.loads(line.value) == metadata | plain(item)
        faults = row_multiset(
            zone.quarantined(), "arrival_no", "record_pos", "fault", "attribute_path"
        )
        assert faults == Counter(
            [
                (1, 1, "bad_attribute", "totalTaskRewardsEarned"),
                (2, None, "bad_payload", None),
            ]
        )


def test_strict_capture_stops_at_invalid_record_and_replays_corrected_batch(
    spark, root
):
    first_record = record(1, progress("before"))
    last_record = record(3, progress("after"))
    failing_batch = batch(
        1, first_record, record(2, progress("bad"), new_image=None), last_record
    )
    zone_path = f"{root}/zone"
    report_path = f"{root}/report"

    report_df = capture_batches_strictly(
        make_batches_df(spark, failing_batch, batch(2)), zone_path, report_path
    )
    assert row_multiset(report_df) == Counter(
        [(1, "failed", 3, 1, 1, 0), (2, "ok", 0, None, 0, 0)]
    )
    assert row_multiset(
        RawZone(spark, zone_path).objects(PROGRESS_SPEC), "user_id"
    ) == Counter([("before",)])
    assert collect_dicts(batches_to_replay(spark, report_path)) == [failing_batch]

    capture_batches_strictly(
        make_batches_df(
            spark, batch(1, first_record, record(2, progress("mended")), last_record)
        ),
        zone_path,
        report_path,
    )
    assert RawZone(spark, zone_path).objects(PROGRESS_SPEC).count() == 3
    assert batches_to_replay(spark, report_path).isEmpty()


def test_seeded_feed_round_trips_through_capture(spark, root):
    valid_items = [
        progress(f"u{n}", tasks=[task(reason=text)])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables = {
        PROGRESS_SPEC: items(spark, *valid_items, progress("holed", state=None)),
        CAMPAIGN_SPEC: campaigns(spark, campaign()),
    }
    zone = capture_batches(
        load.write_feed(load.seed_records(tables), f"{root}/feed").read(),
        f"{root}/zone",
    )
    captured_items = collect_dicts(
        zone.objects(PROGRESS_SPEC).select(*PROGRESS_SPEC.columns)
    )
    assert sorted(captured_items, key=str) == sorted(valid_items, key=str)
    assert collect_dicts(
        zone.objects(CAMPAIGN_SPEC).select(*CAMPAIGN_SPEC.columns)
    ) == [campaign()]
    assert row_multiset(zone.quarantined(), "attribute_path") == Counter(
        [("userCampaignProgressState",)]
    )


def test_load_is_idempotent(spark, root):
    rows = [progress(total=1), progress(total=2), progress(total=2), progress("")]
    puts_df = make_df(
        spark,
        puts_schema(PROGRESS_SPEC),
        [{"put_no": n} | row for n, row in enumerate(rows)],
    )
    table = load.SourceTable(spark, root, PROGRESS_SPEC)
    assert row_multiset(table.changes_from(puts_df), "seq", "event_name") == Counter(
        [(0, "INSERT"), (1, "MODIFY")]
    )
    for _ in range(2):
        table.load(puts_df)
        assert collect_dicts(table.read()) == [{"put_no": 2} | rows[2]]
        assert row_multiset(table.refused.read(), "put_no", "reason") == Counter(
            [(3, "empty_key")]
        )
    assert table.changes_from(puts_df).isEmpty()


def test_failed_transform_is_logged_and_preserves_published_table(
    spark, root, database
):
    table_name = f"{database}.progress"
    campaigns_df = campaigns(spark, campaign())
    table = curate.CuratedTable(spark, f"{root}/curated")
    curate.publish_curated(
        "job", items(spark, progress()), campaigns_df, table, table_name
    )
    failing_df = items(spark, progress()).withColumn(
        "user_id", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        curate.publish_curated("job", failing_df, campaigns_df, table, table_name)

    last_run = curate.run_log(spark, f"{root}/curated").last()
    assert (last_run["status"], last_run["step"]) == (
        "FAILED",
        "transform",
    ) and "disk full" in last_run["error"]
    assert row_multiset(spark.table(table_name)) == expected_curated_rows(
        [progress()], [campaign()]
    )


def test_crawled_tables_support_transform_and_schema_evolution(spark, root, database):
    rows = [
        ("user_campaign/1.json", 0, json.dumps(plain(progress()), indent=2)),
        ("user_campaign/2.json", 0, '{"userID": '),
        ("campaign_info/1.json", 0, json.dumps(plain(campaign()))),
    ]
    crawler = Crawler(spark, f"{root}/lines")
    crawler.crawl(objects(spark, *rows), database)
    assert row_multiset(crawler.unreadable()) == Counter(
        [("raw_data/user_campaign/2.json", '{"userID": ')]
    )
    table = curate.run_transform(
        spark,
        "job",
        f"{database}.user_campaign",
        f"{database}.campaign_info",
        f"{root}/curated",
    )
    assert row_multiset(table.read()) == expected_curated_rows(
        [progress()], [campaign()]
    )

    crawler.crawl(
        objects(
            spark, *rows, ("campaign_info/2.json", 0, '{"budget": {"cap": [1, 2.5]}}')
        ),
        database,
    )
    assert (
        dict(spark.table(f"{database}.campaign_info").dtypes)["budget"]
        == "struct<cap:array<double>>"
    )


def test_intake_ingests_each_object_version_exactly_once(spark, root):
    initial_objects = [
        ("campaign_info/a.json", 0, "{}"),
        ("campaign_info/b.json", 0, "{}"),
    ]
    updated_objects = [
        initial_objects[0],
        ("campaign_info/b.json", 1, "{"),
        ("campaign_info/c.json", 0, "{}"),
    ]
    IntakeTable(spark, root).run(objects(spark, *initial_objects))
    IntakeTable(spark, root).prepare(objects(spark, *updated_objects))
    for _ in range(2):
        IntakeTable(spark, root).run(objects(spark, *updated_objects))
    ingested = {
        (row["object_key"][-6], row["run_no"], row["parsed"])
        for row in collect_dicts(IntakeTable(spark, root).table.read())
    }
    assert ingested == {("a", 1, True), ("b", 1, True), ("b", 2, False), ("c", 2, True)}
    assert IntakeTable(spark, root).table.read().count() == 4


@pytest.fixture
def curated(spark, root):
    rows = [
        progress("u1", created_at=MARCH),
        progress("u1", created_at=APRIL),
        progress("u2", created_at=APRIL),
    ]
    rows += [progress("u3", created_at=MAY), progress("u4", created_at="")]
    return curate.publish_curated(
        "job",
        items(spark, *rows),
        campaigns(spark, campaign()),
        curate.CuratedTable(spark, root),
    )


def test_backfill_overwrites_only_requested_period(spark, curated):
    unchanged_folders = curated.folders_of([MAY, None])
    export_df = items(
        spark, progress("new", created_at=APRIL), progress("outside", created_at=MAY)
    )
    for _ in range(2):
        maintain.backfill_period(
            curated, export_df, campaigns(spark, campaign()), "", "2025-05"
        )
        assert row_multiset(curated.read(), "user_id", "created_at") == Counter(
            [("new", APRIL), ("u3", MAY), ("u4", None)]
        )
    assert curated.partitions() == {APRIL, MAY, None}
    assert curated.folders_of([MAY, None]) == unchanged_folders


def test_purge_rewrites_only_partitions_with_deleted_items(spark, curated):
    unchanged_folders = curated.folders_of([MAY])
    delete_records = [
        record(n, progress(user_id), "REMOVE")
        for n, user_id in enumerate(["u1", "u3", "u4"])
    ]
    deleted_df = maintain.deleted_items(
        feed(spark, *delete_records, record(9, progress("u3"), "INSERT"))
    )
    assert set(maintain.purge_items(curated, deleted_df)) == {MARCH, APRIL, None}
    assert row_multiset(curated.read(), "user_id") == Counter([("u2",), ("u3",)])
    assert (
        curated.partitions() == {APRIL, MAY}
        and curated.folders_of([MAY]) == unchanged_folders
    )
    assert maintain.purge_items(curated, deleted_df) == []


def test_log_can_be_compacted_in_place(spark, root):
    log_df = feed(
        spark,
        record(1, progress()),
        record(2, progress(), "REMOVE"),
        record(1, campaign(), arrival_no=3),
    )
    compacted_df = compact_log(log_df, root).read()
    expected = Counter([("user_Campaign", 2, "REMOVE"), ("campaignInfo", 1, "MODIFY")])
    assert (
        row_multiset(
            compact_log(compacted_df, root).read(), "source_table", "seq", "event_name"
        )
        == expected
    )
    assert row_multiset(compacted_df, "source_table", "seq", "event_name") == expected
