"""Tests for JSON edge cases: wide objects, deep nesting, duplicate keys and type mismatches. All input is synthetic."""

import json
from collections import Counter

import pytest

from cdcflow.campaigns import PROGRESS_SPEC
from cdcflow.operators.changes import writes
from cdcflow.operators.reshape import conform_items
from cdcflow.plans import curate, feed_log, workflows
from cdcflow.plans.crawl import MAX_SCHEMA_PATHS, Crawler
from cdcflow.queries import building_blocks
from tests.samples import (
    APRIL,
    MARCH,
    row_multiset,
    campaign,
    feed,
    image,
    items,
    objects,
    offer,
    plain,
    progress,
    record,
    task,
)


def test_crawl_returns_all_field_paths_and_reports_those_omitted_from_schema(
    spark, root, database
):
    wide_json = json.dumps(
        {"title": "wide", "map": {f"k{n}": n for n in range(25_000)}}
    )
    rows = [
        ("campaign_info/1", 0, wide_json),
        ("user_campaign/1", 0, '{"Note": 1, "note": 2}'),
    ]
    rows.append(("user_campaign/2", 0, '{"Note": 3}'))
    crawler = Crawler(spark, root)
    assert row_multiset(
        crawler.crawl(objects(spark, *rows), database), "table_name"
    ) == {
        ("campaign_info",): 25_002,
        ("user_campaign",): 2,
    }
    assert row_multiset(spark.table(f"{database}.campaign_info"), "title") == {
        ("wide",): 1
    }
    assert row_multiset(spark.table(f"{database}.campaign_info_json")) == {
        (wide_json,): 1
    }
    omitted_paths_df = crawler.left_out.read()
    assert (
        omitted_paths_df.where("table_name = 'campaign_info'").count()
        == 25_002 - MAX_SCHEMA_PATHS
    )
    assert row_multiset(
        omitted_paths_df.where("table_name = 'user_campaign'"), "field_path"
    ) == {("note",): 1}


def test_discovered_columns_reports_catalog_types_and_non_null_counts(spark, root):
    rows = [
        ("user_campaign/1", 0, '{"a": 1, "b": [true]}'),
        ("user_campaign/2", 0, '{"a": 2.5}'),
    ]
    objects(spark, *rows, ("campaign_info/1", 0, '{"c": null}')).write.parquet(
        f"{root}/raw_objects.parquet"
    )
    assert row_multiset(building_blocks.discovered_columns(spark, root)) == Counter(
        [
            ("user_campaign", "a", "double", 2),
            ("user_campaign", "b", "array<boolean>", 1),
            ("campaign_info", "c", "string", 0),
        ]
    )


@pytest.mark.parametrize("depth", [1_200, 60_000])
def test_deeply_nested_image_converts_to_plain_json(spark, depth):
    nested_json = (
        '{"a" : '
        + '{"L": [ {"M":{"b":' * depth
        + '{"N":"1"}'
        + "}} ]}" * depth
        + ', "z": {"SS": ["x", "y"]}} '
    )
    malformed = [
        nested_json + "x",
        nested_json[:-2],
        nested_json.replace('"y"]', '"y",]'),
        nested_json.replace(', "z"', ' "z"'),
    ]
    records_df = feed(
        spark,
        *[
            record(n, progress(), new_image=text)
            for n, text in enumerate([nested_json, *malformed])
        ],
    )
    expected = '{"a":' + '[{"b":' * depth + "1" + "}]" * depth + ',"z":["x","y"]}'
    assert row_multiset(feed_log.untagged_images(records_df)) == {
        (0, 2, 3, expected): 1
    }


def test_both_decoders_reject_type_tag_mismatches(spark):
    invalid_values = [{"S": 5}, {"S": {"a": [1]}}, {"S": "x", "N": "1"}]
    images = [image(progress()) | {"userID": value} for value in invalid_values]
    images += [
        image(progress()) | {"totalTaskRewardsEarned": {"N": 15}},
        image(progress('says "S": 5')),
    ]
    records_df = feed(
        spark,
        *[
            record(n, progress(), new_image=json.dumps(payload))
            for n, payload in enumerate(images)
        ],
    )
    assert row_multiset(writes(records_df, PROGRESS_SPEC), "arrival_no", "user_id") == {
        (4, 'says "S": 5'): 1
    }
    assert row_multiset(feed_log.untagged_images(records_df), "arrival_no") == {(4,): 1}


def test_crawled_and_direct_rewards_match_despite_duplicate_extra_keys(
    spark, root, database
):
    tasks = [task("t1", reward=12.5), task("t2", reward=7), task("t3", reward="8")]
    progress_json = json.dumps(plain(progress(tasks=tasks))).replace(
        '"taskID": "t2"', '"x": 1, "x": 2, "taskID": "t2"'
    )
    campaign_json = json.dumps(plain(campaign(offers=map(offer, ("t1", "t2", "t3")))))
    objects_df = objects(
        spark,
        ("user_campaign/1", 0, progress_json),
        ("campaign_info/1", 0, campaign_json),
    )
    expected = Counter([("t1", None), ("t2", 7), ("t3", None)])
    Crawler(spark, f"{root}/lines").crawl(objects_df, database)
    curated_table = curate.run_transform(
        spark,
        "job",
        f"{database}.user_campaign",
        f"{database}.campaign_info",
        f"{root}/a",
    )
    assert row_multiset(curated_table.read(), "task_id", "reward_earned") == expected
    assert (
        row_multiset(
            workflows.objects_to_curated(objects_df, f"{root}/b", f"{database}.t"),
            "task_id",
            "reward_earned",
        )
        == expected
    )


def test_conform_items_nulls_fractional_values_in_integer_columns(spark):
    lines = [json.dumps(plain(progress(total=total))) for total in (12.5, 12)]
    inferred_df = spark.read.json(spark.sparkContext.parallelize(lines))
    assert row_multiset(
        conform_items(inferred_df, PROGRESS_SPEC), "total_task_rewards_earned"
    ) == {(None,): 1, (12,): 1}


def test_raw_zone_catch_up_handles_object_key_collisions(spark, root):
    raw_zone_rows = [
        progress("u1", "102"),
        progress("u2"),
        progress("u2", created_at=APRIL),
    ]
    items(spark, *raw_zone_rows).write.parquet(f"{root}/user_campaign.parquet")
    export_rows = [
        progress("u1", "101"),
        raw_zone_rows[0],
        progress("u2", created_at=APRIL, total=1),
        progress("u3", created_at=None),
    ]
    items(spark, *export_rows).write.parquet(f"{root}/progress_items.parquet")
    assert row_multiset(building_blocks.raw_zone_catch_up(spark, root)) == Counter(
        [
            ("u1", "101", MARCH, "INSERT", None),
            ("u2", "101", MARCH, "REMOVE", None),
            ("u2", "101", APRIL, "MODIFY", "total_task_rewards_earned"),
            ("u3", "101", None, "INSERT", None),
        ]
    )
