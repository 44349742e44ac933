"""Repairs must persist across refreshes, late writes and replays. All users and malformed JSON are synthetic."""

import pyarrow.parquet as pq
import pytest

from cdcflow.campaigns import ITEM_TOTAL_COLUMN
from cdcflow.plans import maintain, workflows
from cdcflow.plans.erasure import Erasure
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.sources.catalog import get_backing_table, list_partitions
from tests.samples import (
    APRIL,
    MAY,
    row_multiset,
    batch,
    make_batches_df,
    campaign,
    campaigns,
    expected_curated_rows,
    list_data_files,
    feed,
    items,
    progress,
    raw_batch,
    record,
    unreadable,
)

CAMPAIGN_DEFINITIONS = [campaign("101"), campaign("102")]


def deletes(spark, *removals):
    return maintain.deleted_items(
        feed(spark, *[record(seq, item, "REMOVE") for seq, item in removals])
    )


def find_files_containing(root, text):
    def read_content(file):
        return (
            str(pq.ParquetFile(file).read().to_pylist())
            if file.suffix == ".parquet"
            else file.read_text()
        )

    return {
        file
        for file in list_data_files(root)
        if text in read_content(file) and "erased_users" not in file.parts
    }


@pytest.mark.parametrize("rules", ["raw", "objects", "faithful"])
def test_repairs_persist_after_replay_late_writes_and_same_partition_changes(
    spark, root, database, rules
):
    table_name = f"{database}.t"
    corrected_item = progress("stale", created_at=APRIL, total=99)
    stored_items = [
        progress("secret"),
        progress("purged"),
        corrected_item | {ITEM_TOTAL_COLUMN: 1},
        progress("leftover", created_at=APRIL),
    ]
    records = [
        record(n, row) for n, row in enumerate([*stored_items, *CAMPAIGN_DEFINITIONS])
    ]
    refresher = workflows.build_pipeline(spark, root, table_name, rules)
    refresher.apply(feed(spark, *records))
    refresher.purge(deletes(spark, (20, stored_items[1])))
    refresher.erase(items(spark, stored_items[0]))
    refresher.backfill(
        items(spark, corrected_item, *stored_items[:2]), "2025-03", "2025-05"
    )
    assert row_multiset(spark.table(table_name)) == expected_curated_rows(
        [corrected_item], CAMPAIGN_DEFINITIONS
    )
    assert list_partitions(spark, get_backing_table(spark, table_name)) == [APRIL]

    other_items = [progress("other"), progress("other", "102", created_at=APRIL)]
    late_records = [
        record(19, stored_items[1], arrival_no=30),
        record(31, stored_items[0]),
    ]
    restarted = workflows.build_pipeline(spark, root, table_name, rules)
    restarted.apply(
        feed(
            spark,
            *records,
            *late_records,
            record(32, other_items[0]),
            record(33, other_items[1]),
        )
    )
    assert row_multiset(spark.table(table_name)) == expected_curated_rows(
        [corrected_item, *other_items], CAMPAIGN_DEFINITIONS
    )
    assert row_multiset(spark.table(f"{database}.user_campaign"), "userID") == {
        ("stale",): 1,
        ("other",): 2,
    }

    newer_items = [stored_items[1], corrected_item | {ITEM_TOTAL_COLUMN: 100}]
    restarted.apply(
        feed(spark, record(40, newer_items[0], "INSERT"), record(41, newer_items[1]))
    )
    assert row_multiset(spark.table(table_name)) == expected_curated_rows(
        [*newer_items, *other_items], CAMPAIGN_DEFINITIONS
    )


def test_curated_table_repairs_propagate_to_raw_tables(spark, root):
    stored_items = [
        progress("secret"),
        progress("purged"),
        progress("stale", created_at=APRIL, total=1),
    ]
    corrected_item = stored_items[2] | {ITEM_TOTAL_COLUMN: 99}
    other_items = [progress("other"), progress("other", created_at=APRIL)]
    refresher = CuratedRefresher(spark, f"{root}/lake")
    refresher.initialize(
        items(spark, *stored_items), campaigns(spark, *CAMPAIGN_DEFINITIONS)
    )
    erasure = Erasure(spark, f"{root}/requests")
    erasure.request(items(spark, stored_items[0]))
    erasure.erase(refresher.curated)
    maintain.purge_items(refresher.curated, deletes(spark, (1, stored_items[1])))
    maintain.backfill_period(
        refresher.curated,
        items(spark, corrected_item),
        campaigns(spark, *CAMPAIGN_DEFINITIONS),
        "2025-04",
        "2025-05",
    )
    refresher.apply(feed(spark, record(2, other_items[0]), record(3, other_items[1])))
    assert row_multiset(refresher.curated.read()) == expected_curated_rows(
        [corrected_item, *other_items], CAMPAIGN_DEFINITIONS
    )


def test_items_sharing_a_raw_zone_key_are_purged_individually_and_overwritten_together(
    spark, root
):
    colliding_items = [
        progress(user_id, campaign_id)
        for user_id in ("u1", "u2")
        for campaign_id in ("101", "102")
    ]
    overwritten_item, replacement_item = (
        progress("u3", campaign_id, created_at=MAY) for campaign_id in ("101", "102")
    )
    refresher = CuratedRefresher(spark, root, raw_format="json")
    refresher.initialize(
        items(spark, overwritten_item), campaigns(spark, *CAMPAIGN_DEFINITIONS)
    )
    refresher.backfill(items(spark, *colliding_items), "2025-03", "2025-04")
    assert row_multiset(refresher.curated.read()) == expected_curated_rows(
        [*colliding_items, overwritten_item], CAMPAIGN_DEFINITIONS
    )
    refresher.apply(
        feed(spark, record(1, colliding_items[0]), record(2, replacement_item))
    )
    refresher.purge(deletes(spark, (3, colliding_items[2]), (4, replacement_item)))
    assert row_multiset(refresher.curated.read()) == expected_curated_rows(
        [colliding_items[0], colliding_items[3]], CAMPAIGN_DEFINITIONS
    )


def test_erasure_removes_user_from_files_and_reports_files_from_earlier_runs(
    spark, root, database
):
    erased_item = progress('se"cret-user')
    table_name = f"{database}.t"
    truncated_record = record(3, erased_item, user_id=None) | {
        "new_image": record(3, erased_item)["new_image"][:60]
    }
    invalid_records = [
        record(2, erased_item | {ITEM_TOTAL_COLUMN: None}),
        truncated_record,
        record(4, progress("other", total=None)),
    ]
    workflows.build_pipeline(spark, root, table_name).apply(
        feed(spark, record(0, erased_item | {"created_at": MAY}))
    )
    earlier_files = find_files_containing(root, "cret-user")

    refresher = workflows.build_pipeline(spark, root, table_name)
    refresher.apply(
        feed(
            spark,
            record(1, erased_item),
            *invalid_records,
            record(5, progress("other")),
            record(6, CAMPAIGN_DEFINITIONS[0]),
        )
    )
    refresher.purge(deletes(spark, (7, erased_item | {"campaign_id": "102"})))
    remaining_folders = refresher.erase(items(spark, erased_item))
    late_batch = batch(9, record(9, erased_item), invalid_records[0])
    refresher.apply(
        make_batches_df(spark, late_batch, raw_batch(10, late_batch["payload"][:-9]))
    )
    assert find_files_containing(root, "cret-user") == earlier_files
    assert {f"file:{file.parent}" for file in earlier_files} <= set(remaining_folders)
    assert (
        row_multiset(spark.table(table_name), "user_id")
        == row_multiset(refresher.mirror.quarantine.read(), "user_id")
        == {("other",): 1}
    )


def test_resync_repairs_rows_older_than_the_export_even_if_interrupted(
    spark, root, monkeypatch
):
    retained_items = [
        progress("unchanged", created_at=MAY),
        progress("newer", created_at=MAY, total=5),
    ]
    stored_items = [
        retained_items[0],
        progress("removed"),
        progress("moved"),
        progress("deleted"),
        progress("blank", state=None),
    ]
    repaired_items = [
        progress("added", created_at=APRIL),
        progress("moved", created_at=APRIL),
        progress("blank", state=""),
    ]
    repaired_items.append(progress("revived"))
    changes = [
        record(8, stored_items[2]),
        record(9, repaired_items[3], "REMOVE"),
        record(11, retained_items[1]),
    ]
    refresher = CuratedRefresher(spark, root, rules="faithful")
    refresher.initialize(
        items(spark, *stored_items), campaigns(spark, *CAMPAIGN_DEFINITIONS)
    )
    refresher.apply(feed(spark, *changes, record(12, stored_items[3], "REMOVE")))
    export_df = items(
        spark, retained_items[0], progress("newer"), stored_items[3], *repaired_items
    )
    untouched_folders = refresher.curated.folders_of([MAY])

    with monkeypatch.context() as patch:
        patch.setattr(refresher, "catch_up", lambda run: None)
        assert dict(
            row_multiset(refresher.resync(export_df, 10), "user_id", "action").keys()
        ) == {
            **{
                user_id: user_id
                for user_id in ("unchanged", "newer", "removed", "added")
            },
            **{
                "moved": "replaced",
                "blank": "replaced",
                "deleted": "newer",
                "revived": "added",
            },
        }
    restarted = CuratedRefresher(spark, root, rules="faithful")
    assert set(row_multiset(restarted.resync(export_df, 10), "action")) == {
        ("newer",),
        ("unchanged",),
    }
    restarted.apply(feed(spark, record(7, progress("removed"), arrival_no=20)))
    assert row_multiset(restarted.curated.read()) == expected_curated_rows(
        [*retained_items, *repaired_items], CAMPAIGN_DEFINITIONS
    )
    assert restarted.curated.folders_of([MAY]) == untouched_folders
    with pytest.raises(ValueError, match="newer"):
        restarted.resync(export_df, 9)


def test_faithful_rules_read_only_affected_month_partitions_and_index_bucket(
    spark, root
):
    month_starts = [f"2025-0{month}-01T00:00:00Z" for month in range(1, 7)]
    stored_items = [
        progress(f"u{n}", created_at=month_starts[n % 6]) for n in range(30)
    ]
    refresher = CuratedRefresher(spark, root, rules="faithful")
    refresher.initialize(
        items(spark, *stored_items), campaigns(spark, *CAMPAIGN_DEFINITIONS)
    )
    stored_items[2] |= {"created_at": MAY}
    (bucket,) = refresher.mirror.progress.layout.buckets_of(
        items(spark, stored_items[2])
    )
    required_partitions = ("part=2025-03", "part=2025-05", f"part=index.{bucket}")
    files = list_data_files(f"{root}/raw/user_campaign")
    with unreadable(
        file for file in files if not file.parent.name.startswith(required_partitions)
    ):
        refresher.apply(feed(spark, record(1, stored_items[2])))
    refresher.apply(
        feed(spark, record(1, progress("same seq, later arrival"), arrival_no=2))
    )
    assert row_multiset(refresher.curated.read()) == expected_curated_rows(
        stored_items, CAMPAIGN_DEFINITIONS
    )
