"""Tests that chained and rerun jobs converge on the latest values. All input is synthetic."""

import json
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cdcflow import cli
from cdcflow.campaigns import (
    CAMPAIGN_SPEC,
    CURATED_COLUMNS,
    ITEM_TOTAL_COLUMN,
    PROGRESS_SPEC,
)
from cdcflow.plans import evolve, load, maintain, workflows
from cdcflow.plans.capture import RawZone, capture_batches
from cdcflow.plans.crawl import IntakeTable
from cdcflow.plans.erasure import Erasure
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.sources.catalog import get_backing_table, list_partitions
from cdcflow.sources.datasets import puts_schema
from cdcflow.sources.feed import RECORD_SCHEMA
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming.feed import append_to_feed
from tests.samples import (
    APRIL,
    MARCH,
    MAY,
    START,
    row_multiset,
    batch,
    make_batches_df,
    campaign,
    campaigns,
    expected_curated_rows,
    feed,
    make_df,
    items,
    objects,
    plain,
    progress,
    raw_batch,
    record,
)


def make_progress_items(total):
    return [progress(f"u{n}", total=total) for n in range(20)]


def totals(zone):
    return row_multiset(zone.objects(PROGRESS_SPEC), ITEM_TOTAL_COLUMN)


def puts(spark, *numbered_rows):
    return make_df(
        spark,
        puts_schema(PROGRESS_SPEC),
        [{"put_no": n} | row for n, row in numbered_rows],
    )


def test_snapshot_diff_overrides_seed_and_change_overrides_both(spark, root):
    seed_df = load.write_feed(
        load.seed_records({PROGRESS_SPEC: items(spark, *make_progress_items(1))}),
        f"{root}/seed",
    ).read()
    diff_records_df = load.snapshot_records(
        items(spark, *make_progress_items(1)),
        items(spark, *make_progress_items(2)),
        PROGRESS_SPEC,
    )
    diff_df = load.write_feed(diff_records_df, f"{root}/diff").read()
    changes_df = make_batches_df(
        spark,
        batch(0, *[record(n, item) for n, item in enumerate(make_progress_items(3))]),
    )
    gap_fill_df = load.write_feed(diff_records_df, f"{root}/gap", first_id=1000).read()
    for batches_df, total in (
        (seed_df, 1),
        (diff_df, 2),
        (seed_df, 2),
        (changes_df, 3),
        (diff_df, 3),
        (gap_fill_df, 2),
    ):
        assert totals(capture_batches(batches_df, f"{root}/zone")) == {(total,): 20}


def test_change_overrides_latest_version_of_copied_object(spark, root):
    key = f"user_campaign/u1_{MARCH}.json"
    zone = RawZone(spark, root)
    zone.apply_objects(
        objects(
            spark, *[(key, n, json.dumps(plain(progress(total=n)))) for n in (2, 1)]
        ),
        1,
    )
    assert totals(zone) == {(2,): 1}
    initial_folders = zone.progress.head.folders
    assert totals(
        capture_batches(
            make_batches_df(spark, batch(1, record(1, progress(total=3)))), root
        )
    ) == {(3,): 1}
    assert set(initial_folders) < set(
        zone.progress.head.folders
    ), "landing a record rewrites no file"


def test_later_load_takes_precedence_regardless_of_put_no(spark, root, database):
    first_df = puts(spark, (5, progress(total=1)), (1, progress("")))
    second_df = puts(spark, (2, progress(total=2)), (1, progress(None)))
    campaign_puts_df = make_df(
        spark, puts_schema(CAMPAIGN_SPEC), [{"put_no": 1} | campaign()]
    )
    for puts_df, total in ((first_df, 1), (second_df, 2), (first_df, 2)):
        assert row_multiset(
            workflows.puts_to_curated(puts_df, campaign_puts_df, root, f"{database}.t"),
            ITEM_TOTAL_COLUMN,
        ) == {(total,): 1}
    table = load.SourceTable(
        spark, f"{root}/source/{PROGRESS_SPEC.name}", PROGRESS_SPEC
    )
    assert row_multiset(table.read(), "put_no", ITEM_TOTAL_COLUMN) == {(2, 2): 1}
    assert row_multiset(table.refused.read(), "reason") == {
        ("empty_key",): 1,
        ("null_key",): 1,
    }
    table.load(first_df, load_id="once more, on purpose")
    assert row_multiset(table.read(), ITEM_TOTAL_COLUMN) == {(1,): 1}


def test_load_keeps_items_with_colliding_object_keys(spark, root, database):
    rows = [progress("a_b", created_at="c"), progress("a", created_at="b_c")]
    campaign_puts_df = make_df(
        spark, puts_schema(CAMPAIGN_SPEC), [{"put_no": 1} | campaign()]
    )
    curated_df = workflows.puts_to_curated(
        puts(spark, *enumerate(rows)), campaign_puts_df, root, f"{database}.t"
    )
    assert row_multiset(curated_df) == expected_curated_rows(rows, [campaign()])


def test_batches_without_seq_keep_every_item_and_bad_payloads_are_quarantined(
    spark, root
):
    tables = {
        PROGRESS_SPEC: items(spark, *make_progress_items(1)),
        CAMPAIGN_SPEC: campaigns(spark, campaign()),
    }
    refresher = CuratedRefresher(spark, f"{root}/t", rules="faithful")
    refresher.apply(load.write_feed(load.seed_records(tables), f"{root}/seed").read())
    assert row_multiset(refresher.curated.read(), ITEM_TOTAL_COLUMN) == {(1,): 20}
    changes = [record(None, progress("u0", total=total)) for total in (3, 2)] + [
        record(None, progress("u1"), "REMOVE")
    ]
    refresher.refresh(
        make_batches_df(spark, batch(1, *changes), raw_batch(2, '{"Records": ['))
    )
    assert row_multiset(refresher.curated.read(), ITEM_TOTAL_COLUMN) == {
        (1,): 18,
        (2,): 1,
    }
    assert row_multiset(refresher.mirror.quarantine.read(), "fault", "new_image") == {
        ("bad_payload", '{"Records": ['): 1
    }


def test_capture_reads_late_arriving_files_without_reprocessing(spark, root):
    def run_capture():
        cli.main(f"capture --feed {root}/feed --raw-zone {root}/zone".split())
        return RawZone(spark, f"{root}/zone")

    append_to_feed(
        make_batches_df(spark, batch(9, record(1, progress("u1")))),
        f"{root}/feed/day=a b%[1]",
    )
    run_capture()
    append_to_feed(
        make_batches_df(
            spark,
            batch(1, record(2, progress("u2")))
            | {"received_at": START - timedelta(99)},
        ),
        f"{root}/feed",
    )
    progress_table = run_capture().progress
    assert row_multiset(
        progress_table.read_folders(progress_table.head.added), "user_id"
    ) == {("u2",): 1}
    version = progress_table.head.version
    assert run_capture().progress.head.version == version


def test_intake_ingests_late_arriving_object(spark, root):
    rows = [("campaign_info/a.json", 5, "{}"), ("campaign_info/late.json", 3, "{}")]
    for available_rows in (rows[:1], rows, rows):
        IntakeTable(spark, root).run(objects(spark, *available_rows))
    assert row_multiset(IntakeTable(spark, root).table.read(), "run_no") == {
        (1,): 1,
        (2,): 1,
    }


def test_catalog_syncs_only_changed_partitions_and_every_run_is_logged(
    spark, root, database, monkeypatch
):
    refresher = CuratedRefresher(spark, root, f"{database}.t")
    rows = [
        progress(f"u{n}", created_at=day) for n, day in enumerate((MARCH, APRIL, MAY))
    ]
    refresher.initialize(items(spark, *rows), campaigns(spark, campaign()))
    changes = [
        record(n, rows[1] | {ITEM_TOTAL_COLUMN: n}, at=timedelta(n)) for n in (1, 2)
    ]
    refresher.refresh(feed(spark, changes[0]))

    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    refresher.refresh(feed(spark, *changes))
    assert set(
        re.findall(r"PARTITION \(`created_at` = '(.*?)'", " ".join(statements))
    ) == {APRIL}
    statements.clear()
    refresher.refresh(feed(spark, *changes))
    assert all(statement.startswith("SHOW") for statement in statements)
    assert row_multiset(spark.table(f"{database}.t"), ITEM_TOTAL_COLUMN) == {
        (10,): 2,
        (2,): 1,
    }
    assert row_multiset(refresher.curated.runs.read(), "job", "status") == {
        ("build", "SUCCEEDED"): 1,
        ("refresh", "SUCCEEDED"): 3,
    }


def test_day_grain_partitions_second_precision_timestamps_by_day(spark, root, database):
    table_name = f"{database}.t"
    timestamp_col = F.timestamp_seconds(F.lit(1_740_787_200) + F.col("id"))
    progress_df = (
        spark.range(100_000)
        .join(items(spark, progress()).drop("user_id", "created_at"))
        .withColumns(
            {
                "user_id": F.col("id").cast("string"),
                "created_at": F.date_format(timestamp_col, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            }
        )
    )
    refresher = CuratedRefresher(spark, root, table_name, grain="day")
    refresher.initialize(
        progress_df.select(*PROGRESS_SPEC.columns), campaigns(spark, campaign())
    )
    unchanged_folders = refresher.curated.folders_of(["2025-03-02"])
    refresher.apply(
        feed(
            spark,
            record(1, progress("0", total=7)),
            record(2, progress("new", created_at="")),
        )
    )
    assert list_partitions(spark, get_backing_table(spark, table_name)) == [
        "2025-03-01",
        "2025-03-02",
        "unknown",
    ]
    assert refresher.curated.folders_of(["2025-03-02"]) == unchanged_folders
    changed_df = spark.table(table_name).where("user_id IN ('0', 'new')")
    assert (
        row_multiset(changed_df, "created_at", ITEM_TOTAL_COLUMN)
        == {(MARCH, 7): 1, ("", 10): 1}
        and spark.table(table_name).count() == 100_001
    )

    reopened_table = CuratedRefresher(spark, root).curated
    maintain.backfill_period(
        reopened_table,
        items(spark),
        campaigns(spark),
        MARCH,
        "2025-03-01T12",
        table_name,
    )
    assert spark.table(table_name).count() == 100_001 - 12 * 3600
    with pytest.raises(ValueError, match="partitioned by day"):
        CuratedRefresher(spark, root, grain="month")


def test_refresh_preserves_partition_values_exceeding_directory_name_limit(spark, root):
    rows = [
        progress("u1", created_at="x" * 300),
        progress("u2", created_at="x" * 301),
        progress("u3", created_at=":" * 90),
    ]
    refresher = CuratedRefresher(spark, root)
    refresher.initialize(items(spark, *rows), campaigns(spark, campaign()))
    refresher.apply(feed(spark, record(1, rows[0] | {ITEM_TOTAL_COLUMN: 1})))
    assert row_multiset(refresher.curated.read()) == expected_curated_rows(
        [rows[0] | {ITEM_TOTAL_COLUMN: 1}, *rows[1:]], [campaign()]
    )
    assert len(refresher.curated.partitions()) == 3


def test_schema_evolution_does_not_rewrite_existing_files(spark, root, database):
    def make_body(user, **extra):
        return json.dumps(plain(progress(user)) | extra)

    initial_rows = [
        ("campaign_info/1", 0, json.dumps(plain(campaign()))),
        ("user_campaign/1", 0, make_body("old", boost=1)),
    ]
    new_rows = [
        ("user_campaign/2", 1, make_body("new", boost=2, device={"kind": "tv"})),
        ("user_campaign/3", 1, "{"),
    ]
    new_rows += [("user_campaign/4", 1, make_body("odd", boost="3", device=[1]))]
    new_attributes = [
        evolve.Attribute("boost", "boost", "double"),
        evolve.Attribute("kind", "device.kind", "string"),
    ]
    evolve.IncrementalTaskTable(spark, root).append(
        objects(spark, *initial_rows), f"{database}.t"
    )
    (initial_folder,) = evolve.IncrementalTaskTable(spark, root).curated.head.folders
    for _ in range(2):
        table = evolve.IncrementalTaskTable(spark, root)
        table.append(
            objects(spark, *initial_rows, *new_rows), f"{database}.t", new_attributes
        )
    result_df = spark.table(f"{database}.t")
    assert (
        result_df.columns == [*CURATED_COLUMNS, "boost", "kind"]
        and initial_folder in table.curated.head.folders
    )
    assert row_multiset(result_df, "user_id", "boost", "kind") == Counter(
        [("old", None, None), ("new", 2.0, "tv"), ("odd", None, None)]
    )
    assert row_multiset(table.quarantine.read(), "body") == {("{",): 1}


def test_erasure_removes_user_from_current_run_files_and_reports_earlier_files(
    spark, root
):
    null_key_record = record(3, progress("secret", total=None), "odd", user_id=None)
    previous_log = StoredTable(spark, f"{root}/log", RECORD_SCHEMA, "json")
    previous_log.append(
        feed(spark, record(1, progress("secret")), record(2, progress("Secret")))
    )
    log = StoredTable(spark, f"{root}/log", RECORD_SCHEMA, "json")
    erasure = Erasure(spark, f"{root}/requests")
    log.append(feed(spark, null_key_record))
    erasure.request(items(spark, progress("secret")))
    for _ in range(2):
        assert erasure.erase(log) == [
            previous_log.location(previous_log.commit_at(1).folders[0])
        ]
    log.append(erasure.admit(feed(spark, null_key_record, record(4, campaign()))))
    assert (
        row_multiset(log.read(), "seq") == {(2,): 1, (4,): 1} and log.head.version == 4
    )
    folders_with_user = {
        file.parent.name
        for file in Path(root, "log").rglob("*.json")
        if "secret" in file.read_text()
    }
    assert folders_with_user == set(previous_log.commit_at(1).folders)
