"""Test that an incremental refresh of the curated table always matches a full rebuild."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cdcflow.campaigns import CAMPAIGN_SPEC, CURATED_COLUMNS, PROGRESS_SPEC
from cdcflow.operators.changes import decode_records
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.plans.replicas import Replica
from cdcflow.sources import tables
from cdcflow.sources.catalog import get_backing_table, list_partitions
from tests.samples import (
    APRIL,
    MARCH,
    MAY,
    START,
    row_multiset,
    campaign,
    campaigns,
    expected_curated_rows,
    feed,
    items,
    offer,
    progress,
    record,
    get_table_spec,
    task,
)

DAY = timedelta(days=1)
JUNE = "2025-06-01T00:00:00Z"


def test_refresh_rewrites_only_affected_partitions(spark, root, database):
    table_name = f"{database}.progress"
    march_item = progress("u1", "101")
    april_item = progress("u2", "102", created_at=APRIL)
    early_arriving_item = progress("u3", "103", created_at=MAY)
    item_without_tasks = progress("u1", "101", [])
    postponed_campaign = campaign("102", [offer(deadline=JUNE)])
    records_df = feed(
        spark,
        record(1, early_arriving_item),
        record(2, campaign("101", title="Renamed")),
        record(3, campaign("103"), at=DAY),
        record(4, postponed_campaign, at=DAY),
        record(5, item_without_tasks, at=2 * DAY),
        record(6, progress(total=None), at=2 * DAY),
    )
    CuratedRefresher(spark, f"{root}/t", table_name).initialize(
        items(spark, march_item, april_item),
        campaigns(spark, campaign("101"), campaign("102")),
    )
    steps = [
        (
            START + DAY,
            [march_item, april_item],
            [campaign("101"), campaign("102")],
            {MARCH, APRIL},
        ),
        (
            START + 2 * DAY,
            [march_item, april_item, early_arriving_item],
            [campaign("101"), postponed_campaign, campaign("103")],
            {MARCH},
        ),
        (
            None,
            [april_item, early_arriving_item],
            [postponed_campaign, campaign("103")],
            {APRIL, MAY},
        ),
        (
            None,
            [april_item, early_arriving_item],
            [postponed_campaign, campaign("103")],
            {APRIL, MAY},
        ),
    ]
    for cutoff, live_items, live_campaigns, unchanged_partitions in steps:
        refresher = CuratedRefresher(spark, f"{root}/t", table_name)
        folders_before = set(refresher.curated.head.folders)
        refresher.refresh(records_df, cutoff)
        assert row_multiset(spark.table(table_name)) == expected_curated_rows(
            live_items, live_campaigns
        )
        assert folders_before & set(refresher.curated.head.folders) == set(
            refresher.curated.folders_of(unchanged_partitions)
        )
    assert list_partitions(spark, get_backing_table(spark, table_name)) == [APRIL, MAY]
    assert row_multiset(refresher.mirror.quarantine.read(), "seq") == {(6,): 1}


def test_interrupted_refresh_completes_on_next_run(spark, root, monkeypatch):
    moved_item = progress("u1", created_at=APRIL)
    postponed_campaign = campaign("102", [offer(deadline=JUNE)])
    other_item = progress("u2", "102", created_at=MAY)
    records_df = feed(spark, record(1, moved_item), record(2, postponed_campaign))
    refresher = CuratedRefresher(spark, root, rules="faithful")
    refresher.initialize(
        items(spark, progress("u1"), other_item),
        campaigns(spark, campaign("101"), campaign("102")),
    )
    rows_before = row_multiset(refresher.curated.read())

    def simulate_crash(*_, **__):
        raise OSError("lost before the commit")

    monkeypatch.setattr(refresher.curated, "commit", simulate_crash)
    with pytest.raises(OSError):
        refresher.refresh(records_df)
    restarted_refresher = CuratedRefresher(spark, root, rules="faithful")
    assert row_multiset(restarted_refresher.curated.read()) == rows_before

    restarted_refresher.refresh(records_df)
    assert row_multiset(restarted_refresher.curated.read()) == expected_curated_rows(
        [moved_item, other_item], [campaign("101"), postponed_campaign]
    )
    assert restarted_refresher.curated.partitions() == {APRIL, MAY}


def test_faithful_rules_handle_partition_moves_deletes_and_compaction(
    spark, root, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_INCREMENTS", 2)
    colliding_items = [
        progress("u2", "101", created_at=MAY),
        progress("u2", "102", created_at=MAY),
    ]
    moved_item = progress("u1", tasks=[task("t2")], created_at=APRIL)
    all_campaigns = [campaign("101"), campaign("102")]
    steps = [
        (
            [
                record(n, row)
                for n, row in enumerate(
                    [progress("u1"), *colliding_items, *all_campaigns]
                )
            ],
            [progress("u1"), *colliding_items],
            all_campaigns,
        ),
        (
            [record(20, moved_item), record(21, all_campaigns[1], "REMOVE")],
            [moved_item, *colliding_items],
            all_campaigns[:1],
        ),
        (
            [
                record(30, colliding_items[0], "REMOVE"),
                record(10, progress("u1"), arrival_no=31),
            ],
            [moved_item, colliding_items[1]],
            all_campaigns[:1],
        ),
        (
            [
                record(25, colliding_items[0], arrival_no=40),
                record(41, all_campaigns[1], "INSERT"),
            ],
            [moved_item, colliding_items[1]],
            all_campaigns,
        ),
    ]
    for records, live_items, live_campaigns in steps:
        refresher = CuratedRefresher(spark, root, rules="faithful")
        refresher.apply(feed(spark, *records))
        assert row_multiset(refresher.curated.read()) == expected_curated_rows(
            live_items, live_campaigns
        )


def generate_random_changes(rng, count):
    """Generate changes for a small set of keys, with some duplicates and an arrival order independent of ``seq``."""

    def make_random_item():
        campaign_id = rng.choice(["101", "102", "103"])
        task_ids = rng.choices(["t1", "t2", "t3"], k=rng.randrange(4))
        if rng.random() < 0.15:
            return campaign(
                campaign_id,
                [
                    offer(task_id, deadline=rng.choice([MAY, JUNE]))
                    for task_id in task_ids
                ],
            )
        created_at = rng.choice(
            ["", *[f"2025-03-{n:02}T00:00:00Z" for n in range(1, 25)]]
        )
        return progress(
            f"u{rng.randrange(5)}",
            campaign_id,
            [task(task_id) for task_id in task_ids],
            created_at,
            total=rng.randrange(99),
        )

    changes = [
        (
            seq,
            make_random_item(),
            rng.choice(["INSERT", "MODIFY", "MODIFY", "MODIFY", "REMOVE"]),
        )
        for seq in range(count)
    ]
    return rng.sample(changes + changes[::5], count + len(changes[::5]))


def reference_replay(changes, spec, use_faithful_rules):
    items_by_key = {}
    for _, item, event in (
        sorted(changes, key=lambda change: change[0]) if use_faithful_rules else changes
    ):
        if get_table_spec(item) is spec and (use_faithful_rules or event != "REMOVE"):
            key = tuple(
                item[column]
                for column in (spec.keys if use_faithful_rules else spec.object_keys)
            )
            items_by_key[key] = None if event == "REMOVE" else item
    return list(filter(None, items_by_key.values()))


@pytest.mark.parametrize(
    ("rules", "grain"), [("raw", None), ("faithful", None), ("objects", "month")]
)
def test_random_feed_applied_in_batches_matches_full_rebuild(
    spark, root, monkeypatch, rules, grain
):
    use_faithful_rules = rules == "faithful"
    monkeypatch.setattr(tables, "MAX_INCREMENTS", 2)
    changes = generate_random_changes(random.Random(2), 60)
    records = [
        record(seq, item, event, arrival_no=n)
        for n, (seq, item, event) in enumerate(changes)
    ]
    for start, end in ((0, 40), (40, 46), (46, 64), (64, 72)):
        refresher = CuratedRefresher(spark, root, rules=rules, grain=grain)
        refresher.apply(feed(spark, *records[start:end]))
        expected = expected_curated_rows(
            *[
                reference_replay(changes[:end], spec, use_faithful_rules)
                for spec in (PROGRESS_SPEC, CAMPAIGN_SPEC)
            ]
        )
        curated_df = refresher.curated.read().withColumn(
            "created_at", F.nullif("created_at", F.lit(""))
        )
        assert expected and row_multiset(curated_df, *CURATED_COLUMNS) == expected
    with pytest.raises(ValueError, match="don't mix"):
        CuratedRefresher(spark, root, rules="raw" if use_faithful_rules else "faithful")


@pytest.mark.parametrize(
    "order", [(0, 1), (1, 0, 1)], ids=["in order", "newer first and twice"]
)
def test_late_write_does_not_restore_deleted_item(spark, root, order):
    batch_dfs = [
        feed(
            spark,
            record(1, progress("gone", total=1)),
            record(2, progress("back"), "REMOVE"),
        ),
        feed(
            spark,
            record(3, progress("gone"), "REMOVE"),
            record(4, progress("back", total=4), "INSERT"),
        ),
    ]
    replica = Replica(spark, root, PROGRESS_SPEC)
    replica.replace(items(spark, progress("gone"), progress("back"), progress("idle")))
    for batch_index in order:
        replica.apply(decode_records(batch_dfs[batch_index], [PROGRESS_SPEC]))
    assert row_multiset(
        replica.live(), "user_id", "total_task_rewards_earned", "seq"
    ) == {("back", 4, 4): 1, ("idle", 10, None): 1}
