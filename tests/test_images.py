"""Tests for encoding and decoding typed DynamoDB images and plain JSON. The malformed JSON is synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cdcflow.campaigns import PROGRESS_SPEC, SOURCE_TABLES
from cdcflow.functions.identity import object_key, source_table_name
from cdcflow.functions.images import count_nulls, decode_image, encode_image
from cdcflow.functions.json_text import is_json_object, item_to_json, parse_plain_item
from cdcflow.operators.changes import decode_records, fail_on_faults, writes
from cdcflow.plans.feed_log import untagged_images
from tests.samples import (
    EDGE_CASE_TEXTS,
    MARCH,
    collect_dicts,
    feed,
    make_df,
    image,
    items,
    plain,
    progress,
    record,
    source,
    task,
)

TEXTS = st.none() | st.text(st.characters(codec="utf-8"), max_size=8)
NUMBERS = st.none() | st.integers(-(2**31), 2**31 - 1)
TASKS = st.none() | st.builds(task, TEXTS, TEXTS, NUMBERS, TEXTS, TEXTS)
ITEMS = st.builds(
    progress,
    TEXTS,
    TEXTS,
    st.none() | st.lists(TASKS, max_size=3),
    TEXTS,
    TEXTS,
    NUMBERS,
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(ITEMS, min_size=10, max_size=30))
def test_encoding_preserves_all_values(spark, rows):
    encoded_df = items(spark, *rows).select(
        encode_image(PROGRESS_SPEC.fields).alias("image"),
        item_to_json(PROGRESS_SPEC).alias("body"),
        count_nulls(F.struct(*PROGRESS_SPEC.columns), PROGRESS_SPEC.fields).alias(
            "nulls"
        ),
    )
    for item, row in zip(
        rows,
        collect_dicts(
            encoded_df.withColumn("parsed", parse_plain_item("body", PROGRESS_SPEC))
        ),
        strict=True,
    ):
        assert json.loads(row["image"]) == image(item)
        assert json.loads(row["body"]) == plain(item)
        assert row["nulls"] == json.dumps(image(item)).count('{"NULL": true}')
        assert row["parsed"] == item


def test_encode_decode_round_trip(spark):
    rows = [
        progress(tasks=[task(reason=text) for text in EDGE_CASE_TEXTS]),
        progress(tasks=[], total=-(2**31)),
    ]
    decoded_df = items(spark, *rows).select(
        decode_image(encode_image(PROGRESS_SPEC.fields), PROGRESS_SPEC.fields).alias(
            "item"
        )
    )
    assert [row["item"] for row in collect_dicts(decoded_df)] == rows


def test_decoding_ignores_whitespace_key_order_and_extra_attributes(spark):
    reordered_image = dict(reversed(image(progress()).items())) | {
        "extra": {"M": {"userID": {"N": "1"}}}
    }
    writes_df = writes(
        feed(
            spark,
            record(1, progress(), new_image=json.dumps(reordered_image, indent=3)),
        ),
        PROGRESS_SPEC,
    )
    assert collect_dicts(writes_df.select(*PROGRESS_SPEC.columns)) == [progress()]


def make_corrupt_image(**attributes):
    return json.dumps(
        {
            name: value
            for name, value in (image(progress()) | attributes).items()
            if value is not None
        }
    )


def test_decoding_reports_fault_type_and_attribute_path(spark):
    total_attribute = "totalTaskRewardsEarned"
    cases = [
        ({}, None, None),
        (
            {"new_image": make_corrupt_image(**{total_attribute: {"N": "-007"}})},
            None,
            None,
        ),
        ({"event_name": "insert", "new_image": "{"}, None, None),
        ({"source_arn": source("other"), "new_image": "{"}, None, None),
        ({"source_arn": "a:b:c:d:e:table/"}, "bad_source", None),
        ({"new_image": None}, "no_image", None),
        *[
            ({"new_image": text}, "bad_json", None)
            for text in (
                "",
                "[]",
                "null",
                make_corrupt_image()[:-2],
                make_corrupt_image() + "}",
            )
        ],
        (
            {"new_image": make_corrupt_image(createdAt=None)},
            "bad_attribute",
            "createdAt",
        ),
        (
            {"new_image": make_corrupt_image(createdAt=None, createdat={"S": MARCH})},
            "bad_attribute",
            "createdAt",
        ),
        (
            {"new_image": make_corrupt_image(userID={"N": "5"})},
            "bad_attribute",
            "userID",
        ),
        ({"new_image": make_corrupt_image(userID="bare")}, "bad_attribute", "userID"),
        (
            {"new_image": make_corrupt_image(userID={"NULL": True})},
            "bad_attribute",
            "userID",
        ),
        (
            {"new_image": make_corrupt_image(progressDetails={"S": "[]"})},
            "bad_attribute",
            "progressDetails",
        ),
        (
            {"new_image": make_corrupt_image(progressDetails={"L": [{"S": "t1"}]})},
            "bad_attribute",
            "progressDetails[].taskID",
        ),
        *[
            (
                {"new_image": make_corrupt_image(**{total_attribute: {"N": digits}})},
                "bad_attribute",
                total_attribute,
            )
            for digits in (
                "12.5",
                "7.0",
                "1e3",
                "+1",
                " 1",
                "1\n",
                "",
                "2147483648",
                "١",
            )
        ],
    ]
    records_df = feed(
        spark,
        *[
            record(n, progress(), **overrides)
            for n, (overrides, _, _) in enumerate(cases)
        ],
    )
    decoded_rows = collect_dicts(
        decode_records(records_df, SOURCE_TABLES).orderBy("seq")
    )
    assert [(row["fault"], row["attribute_path"]) for row in decoded_rows] == [
        (fault, path) for _, fault, path in cases
    ]
    assert [row["seq"] for row in decoded_rows if row[PROGRESS_SPEC.name]] == [0, 1]


def test_fail_on_faults_raises_despite_column_pruning(spark):
    decoded_df = decode_records(
        feed(spark, record(1, progress()), record(2, progress(total=None))),
        SOURCE_TABLES,
    )
    with pytest.raises(SparkRuntimeException, match="totalTaskRewardsEarned at seq 2"):
        fail_on_faults(decoded_df).select("arrival_no").collect()


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid_texts = ["{}", ' {"a": [1, {"b": null}]}\n', '{"_": {"x": 1}}']
    invalid_texts = [
        None,
        "",
        "1",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]}",
        '{}],"x":[1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a":',
    ]
    result_df = make_df(
        spark, "text string", [(text,) for text in valid_texts + invalid_texts]
    ).select(is_json_object(F.col("text")))
    assert [row[0] for row in result_df.collect()] == [True] * len(valid_texts) + [
        False
    ] * len(invalid_texts)


def test_plain_values_of_the_wrong_type_become_null(spark):
    rewards = ["5", 1.5, 7.0, 2**31, True, [1]]
    body = plain(
        progress(tasks=[task(reward=reward) for reward in rewards], state=7)
    ) | {"USERID": "other"}
    parsed_df = make_df(spark, "body string", [(json.dumps(body),)]).select(
        parse_plain_item("body", PROGRESS_SPEC).alias("item")
    )
    assert collect_dicts(parsed_df) == [
        {"item": progress(tasks=[task(reward=None)] * len(rewards), state=None)}
    ]


def test_source_table_and_object_key(spark):
    tables_by_arn = {
        source("a"): "a",
        "1:2:3:4:5:t/b": "b",
        "1:2:3:4:5:t/c:7/x": "c",
        "1:2:3:4:5:t//x": None,
        "1:2/3": None,
    }
    result_df = make_df(spark, "arn string", [(arn,) for arn in tables_by_arn]).select(
        "arn", source_table_name("arn")
    )
    assert dict(result_df.collect()) == tables_by_arn
    keys_df = items(spark, progress(), progress(created_at=None)).select(
        object_key(PROGRESS_SPEC)
    )
    assert [row[0] for row in keys_df.collect()] == [
        f"raw_data/user_campaign/u1_{MARCH}.json",
        None,
    ]


def test_images_with_valid_type_tags_convert_to_plain_json(spark):
    all_types_image = {
        "s": {"S": 'a "b"'},
        "n": {"N": "12345678901234567890.50"},
        "b": {"B": "AQ=="},
        "flag": {"BOOL": False},
        "none": {"NULL": True},
        "sets": {
            "L": [
                {"SS": ["x", "y"]},
                {"NS": ["-1e3", "007"]},
                {"L": []},
                {"M": {"deep": {"M": {}}}},
            ]
        },
    }
    invalid_images = [
        {"a": "bare"},
        {"a": {"X": 1}},
        {"a": {"S": "x", "N": "1"}},
        {"a": {"N": "ten"}},
        {"a": {"L": [{"S": 1}]}},
    ]
    payloads = [
        json.dumps(all_types_image),
        "{}",
        *map(json.dumps, invalid_images),
        "[]",
        "{",
        None,
    ]
    records_df = feed(
        spark,
        *[
            record(n, progress(), "odd name", new_image=payload)
            for n, payload in enumerate(payloads)
        ],
    )
    all_types_row, empty_row = collect_dicts(
        untagged_images(records_df).orderBy("arrival_no")
    )
    assert json.loads(all_types_row["plain_json"], parse_float=Decimal) == {
        "s": 'a "b"',
        "n": Decimal("12345678901234567890.50"),
        "b": "AQ==",
        "flag": False,
        "none": None,
        "sets": [["x", "y"], [-1000, 7], [], {"deep": {}}],
    }
    assert (all_types_row["attribute_count"], all_types_row["leaf_count"]) == (6, 9)
    assert empty_row == {
        "arrival_no": 1,
        "attribute_count": 0,
        "leaf_count": 0,
        "plain_json": "{}",
    }
