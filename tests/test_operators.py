"""Test the generic operators against plain Python on small datasets with nulls, duplicates and a hot key."""

import random
from collections import Counter
from datetime import date, datetime, timezone
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cdcflow.functions.times import parse_utc_timestamp, utc_week
from cdcflow.operators.joins import composite_key_join, join_on
from cdcflow.operators.keyed import (
    keyed_upsert,
    latest_by_key,
    multiset_delta,
    split_by_key_validity,
    diff_snapshots,
)
from cdcflow.operators.lists import diff_lists
from cdcflow.operators.ordered import (
    composite_range_partition_id,
    range_partition_id,
    with_window_columns,
)
from cdcflow.operators.reshape import (
    apply_mapping,
    explode_rows,
    flatten_structs,
    prefix_columns,
)
from tests.samples import row_multiset, collect_dicts, make_df


def test_only_outer_explode_keeps_null_and_empty_arrays(spark):
    df = make_df(spark, "id int, xs array<int>", [(1, [7, None]), (2, []), (3, None)])
    assert row_multiset(explode_rows(df, "xs")) == Counter([(1, 7), (1, None)])
    outer_df = explode_rows(df, "xs", "x", outer=True, position="pos")
    assert outer_df.columns == ["id", "xs", "pos", "x"]
    assert row_multiset(outer_df, "id", "pos", "x") == Counter(
        [(1, 0, 7), (1, 1, None), (2, None, None), (3, None, None)]
    )


def test_explode_returns_one_row_per_map_entry(spark):
    df = spark.sql("SELECT map('a', 1, 'b', 2) AS m")
    assert row_multiset(explode_rows(df, "m").select("m.*")) == Counter(
        [("a", 1), ("b", 2)]
    )


def test_flatten_prefix_and_mapping_handle_dotted_names(spark):
    nested_df = make_df(
        spark,
        "id int, a struct<b: struct<c: string>, xs: array<int>>",
        [(1, {"b": {"c": "5"}}), (2, None)],
    )
    flat_df = prefix_columns(flatten_structs(nested_df), "right_")
    assert flat_df.columns == ["right_id", "right_a.b.c", "right_a.xs"]
    mapped_df = apply_mapping(
        flat_df,
        [("right_a.b.c", "string", "c", "int"), ("right_a.xs", "array", "xs", "array")],
    )
    assert collect_dicts(mapped_df) == [{"c": 5, "xs": None}, {"c": None, "xs": None}]


def test_reshape_rejects_name_collisions_and_invalid_mappings(spark):
    colliding_df = spark.sql("SELECT named_struct('b', 1) AS a, 2 AS `A.b`")
    with pytest.raises(ValueError, match="several columns"):
        flatten_structs(colliding_df)
    with pytest.raises(ValueError, match="No column"):
        apply_mapping(colliding_df, [("missing", "int", "x", "int")])
    with pytest.raises(ValueError, match="not string"):
        apply_mapping(colliding_df, [("A.b", "string", "x", "int")])


def test_parse_utc_timestamp_requires_exact_format(spark):
    invalid_values = [
        "2025-02-30T00:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T23:59:60Z",
        "2025-03-09",
        "",
        None,
    ]
    invalid_values += [
        "2025-03-09T17:05:00+01:00",
        "2025-03-09T17:05:00.5Z",
        " 2025-03-09T17:05:00Z",
        "2025-03-09T17:05:00Z\n",
    ]
    df = make_df(
        spark,
        "text string",
        [(text,) for text in ["2025-03-09T23:05:00Z", *invalid_values]],
    )
    valid_row, *invalid_rows = collect_dicts(
        df.select(
            parse_utc_timestamp("text").alias("time"),
            utc_week(parse_utc_timestamp("text")).alias("week"),
        )
    )
    assert valid_row == {
        "time": datetime(2025, 3, 9, 23, 5, tzinfo=timezone.utc),
        "week": date(2025, 3, 3),
    }
    assert invalid_rows == [{"time": None, "week": None}] * len(invalid_values)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_join_fans_out_duplicate_keys_and_never_matches_nulls(spark, how):
    left_df = make_df(
        spark,
        "a string, `t.id` string",
        [("1", "x"), ("1", "x"), ("1", None), ("01", "x")],
    )
    right_df = make_df(
        spark, "ra string, rt string", [("1", "x"), ("1", "x"), ("1", None)]
    )
    expected = Counter({("1", "x", "1", "x"): 4})
    if how != "inner":
        expected.update([("1", None, None, None), ("01", "x", None, None)])
    if how == "full":
        expected.update([(None, None, "1", None)])
    assert (
        row_multiset(
            composite_key_join(left_df, right_df, ["a", "t.id"], ["ra", "rt"], how)
        )
        == expected
    )


def test_join_supports_null_safe_equality(spark):
    keys_df = make_df(spark, "k string", [(None,), ("a",)])
    assert row_multiset(join_on(keys_df, keys_df, ["k"], match_nulls=True)) == Counter(
        [(None,), ("a",)]
    )
    assert row_multiset(join_on(keys_df, keys_df, ["k"], "left_anti")) == Counter(
        [(None,)]
    )


def test_latest_by_key_keeps_entire_latest_row_regardless_of_input_order(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 3, None),
        ("a", 2, "late"),
        ("A", 1, "other"),
        (None, 1, "keyless"),
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = latest_by_key(
            make_df(spark, "k string, version int, v string", input_rows),
            ["k"],
            ["version"],
        )
        assert row_multiset(latest_df) == Counter(
            [("a", 3, None), ("A", 1, "other"), (None, 1, "keyless")]
        )


def test_upsert_is_idempotent(spark):
    base_df = make_df(spark, "k string, v string", [("a", "kept"), ("b", "old")])
    updates_df = make_df(
        spark,
        "k string, v string, version int",
        [("b", "new", 2), ("b", "mid", 1), ("c", "added", 3)],
    )
    upserted_df = keyed_upsert(base_df, updates_df, ["k"], ["version"])
    assert row_multiset(upserted_df) == Counter(
        [("a", "kept", None), ("b", "new", 2), ("c", "added", 3)]
    )
    assert row_multiset(
        keyed_upsert(upserted_df, updates_df, ["k"], ["version"])
    ) == row_multiset(upserted_df)


def test_null_and_empty_keys_are_rejected(spark):
    valid_df, rejected_df = split_by_key_validity(
        make_df(spark, "a string, b string", [(" ", "x"), ("", None), ("x", None)]),
        "ab",
    )
    assert row_multiset(valid_df) == Counter([(" ", "x")])
    assert row_multiset(rejected_df) == Counter(
        [("", None, "a", "empty_key"), ("x", None, "b", "null_key")]
    )


def test_snapshot_diff_detects_null_vs_empty_and_array_reordering(spark):
    schema = "k int, text string, xs array<int>"
    before_df = make_df(
        spark,
        schema,
        [(1, None, None), (2, None, [1, 2]), (3, "a", None), (4, None, None)],
    )
    after_df = make_df(
        spark, schema, [(1, None, None), (2, "", [2, 1]), (3, "a", []), (5, None, None)]
    )
    changes = {
        row["k"]: (row["event_name"], row["changed_columns"])
        for row in collect_dicts(diff_snapshots(before_df, after_df, ["k"]))
    }
    assert changes == {
        2: ("MODIFY", ["text", "xs"]),
        3: ("MODIFY", ["xs"]),
        4: ("REMOVE", None),
        5: ("INSERT", None),
    }


def test_multiset_delta_counts_duplicates(spark):
    before_df, after_df = (
        make_df(spark, "v string", [(v,) for v in values])
        for values in (["a", "a", None, "b"], ["a", "", "b"])
    )
    assert row_multiset(multiset_delta(before_df, after_df)) == Counter(
        [("a", -1), (None, -1), ("", 1)]
    )


def test_diff_lists_compares_first_element_per_id(spark):
    def make_elements(*pairs):
        return [{"id": element_id, "v": value} for element_id, value in pairs]

    old = make_elements(("a", 1), ("b", 1), ("c", None), ("a", 9))
    new = make_elements(("d", 1), ("c", 0), ("a", 1), (None, 1))
    array_type = "array<struct<id: string, v: int>>"
    diff_df = diff_lists(
        make_df(
            spark,
            f"old {array_type}, new {array_type}",
            [(old, [None, *new]), (None, [])],
        ),
        "old",
        "new",
        "id",
    )
    assert row_multiset(diff_df, "id", "change_kind") == Counter(
        [("b", "DROPPED"), ("c", "CHANGED"), ("d", "ADDED")]
    )


@pytest.fixture(scope="module")
def timeline():
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-5, 6)])) for n in range(400)
    ] + [("once", 400, 1)]


@pytest.mark.parametrize("cut", ["even", "one range", "one per row"])
@pytest.mark.parametrize("keys", [["k"], []], ids=["per key", "whole table"])
def test_window_columns_match_python_reference_for_any_range_partitioning(
    spark, timeline, keys, cut
):
    df = make_df(spark, "k string, n int, v int", timeline)
    range_id = {
        "even": range_partition_id(df, "n"),
        "one range": F.lit(0),
        "one per row": F.col("n"),
    }[cut]
    windowed_df = with_window_columns(
        df,
        keys,
        ["n"],
        range_id,
        previous={"before": "v"},
        following={"after": "v"},
        sums={"sum": "v"},
        maxima={"max": "v"},
    )

    expected = Counter()
    for group_key in {row[: len(keys)] for row in timeline}:
        rows = [row for row in timeline if row[: len(keys)] == group_key]
        values = [value for _, _, value in rows]
        sums = accumulate(value or 0 for value in values)
        maxima = accumulate(
            values, lambda a, b: max((x for x in (a, b) if x is not None), default=None)
        )
        expected.update(
            (*row, *window_values)
            for row, *window_values in zip(
                rows, [None, *values], [*values[1:], None], sums, maxima
            )
        )
    assert (
        row_multiset(windowed_df, "k", "n", "v", "before", "after", "sum", "max")
        == expected
    )


def test_composite_range_partitions_split_ties_on_first_column(spark):
    df = spark.range(20_000).selectExpr(
        "timestamp_seconds(id div 15000) AS at",
        "if(id % 99 = 0, null, md5(string(id))) AS name",
    )
    sorted_df = df.withColumn(
        "range", composite_range_partition_id(df, ["at", "name"])
    ).orderBy("at", "name")
    range_ids = [row["range"] for row in collect_dicts(sorted_df)]
    assert range_ids == sorted(range_ids)
    assert max(Counter(range_ids).values()) < len(range_ids) / 10


def test_range_partition_ids_are_monotonic_and_balanced(spark):
    df = spark.range(20_000).select((F.col("id") * F.col("id")).alias("n"))
    range_ids = [
        row["range"]
        for row in collect_dicts(
            df.withColumn("range", range_partition_id(df, "n")).orderBy("n")
        )
    ]
    assert range_ids == sorted(range_ids)
    assert max(Counter(range_ids).values()) < len(range_ids) / 16
