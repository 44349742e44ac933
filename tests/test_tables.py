"""Values round-trip through files, stored tables and the catalog, and failed or retried writes are safe."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cdcflow.sources import tables
from cdcflow.sources.catalog import (
    get_backing_table,
    list_partitions,
    publish_table,
    register_folder,
)
from cdcflow.sources.files import read_files, write_partitioned
from cdcflow.sources.raw_objects import read_object_files
from cdcflow.sources.run_log import RunLog
from cdcflow.sources.tables import MAX_INCREMENTS, KeyedTable, StoredTable
from cdcflow.specs import schema_of
from tests.samples import (
    EDGE_CASE_TEXTS,
    MARCH,
    row_multiset,
    make_df,
    get_untruncated_plan,
)

SCHEMA = schema_of(text="string", day="string", number="int")
EDGE_CASE_PARTITION_VALUES = [
    MARCH,
    "2025-03-09",
    "007",
    "a/b=c",
    "50% off",
    "%3A",
    " it's ",
    'q\\"',
    "*?[x]{y}",
    "${x}",
    "é",
]


def rows(spark, *values):
    return make_df(spark, SCHEMA, values)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_values_round_trip_through_storage_and_catalog(
    spark, root, database, file_format
):
    values = [(text, "day", n) for n, text in enumerate([*EDGE_CASE_TEXTS, None])]
    values += [("x", day, None) for day in EDGE_CASE_PARTITION_VALUES] + [
        (None, None, None),
        ("text", None, 1),
    ]
    table = StoredTable(spark, f"{root}/table", SCHEMA, file_format, "day")
    table.replace(rows(spark, *values, ("blank day", "", 0)))
    publish_table(table, f"{database}.t")

    expected = Counter([*values, ("blank day", None, 0)])
    assert (
        row_multiset(table.read())
        == row_multiset(spark.table(f"{database}.t"))
        == expected
    )
    assert set(list_partitions(spark, get_backing_table(spark, f"{database}.t"))) == {
        None,
        "day",
        *EDGE_CASE_PARTITION_VALUES,
    }


def test_partition_values_of_any_length_round_trip_with_every_writer(
    spark, root, database
):
    partition_values = [
        "x" * 300,
        "x" * 300 + "y",
        ":" * 90,
        "🙂" * 70,
        'a,"b"\n' * 15_000,
        "like a key~" + "0" * 64,
        "short",
        None,
    ]
    values = [("text", day, n) for n, day in enumerate(partition_values)]
    table = StoredTable(spark, f"{root}/table", SCHEMA, "csv", "day")
    for batch in (values[:3], values[2:]):
        write_partitioned(
            rows(spark, *batch), f"{root}/plain", "csv", "day", append=True
        )
        table.append(rows(spark, *batch))
        publish_table(table, f"{database}.t")
    for stored_df in (
        read_files(spark, f"{root}/plain", "csv", SCHEMA),
        table.read(),
        spark.table(f"{database}.t"),
    ):
        assert row_multiset(stored_df) == Counter([*values, values[2]])
        assert row_multiset(
            stored_df.where(F.col("day") == partition_values[1]), "number"
        ) == {(1,): 1}
        assert re.search(
            r"PartitionFilters: \[[^\n]*= short",
            get_untruncated_plan(stored_df.where("day = 'short'")),
        )


def test_random_special_characters_round_trip_through_csv_in_every_column(spark, root):
    rng, alphabet = (
        random.Random(1),
        [
            '"',
            '"',
            ",",
            "\\",
            "\n",
            "\r",
            " ",
            "\t",
            "#",
            "a",
            "\0",
            "\ufeff",
            "\u2028",
        ],
    )

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(alphabet, k=rng.randrange(5)))
        )

    values = [
        (generate_text(), generate_text(), generate_text()) for _ in range(20_000)
    ]
    table = StoredTable(
        spark, root, schema_of(first="string", middle="string", last="string"), "csv"
    )
    table.replace(make_df(spark, table.schema, values))
    actual = row_multiset(table.read())
    expected = Counter(values)
    assert (actual - expected, expected - actual) == ({}, {})


def test_register_folder_adds_new_partitions_after_each_load(spark, root, database):
    table_name = f"{database}.t"
    path = f"{root}/table"
    for day, expected_partitions in (("a", ["a"]), ("b", ["a", "b"])):
        write_partitioned(rows(spark, ("007", day, 1)), path, "csv", "day", append=True)
        for _ in range(2):
            register_folder(spark, table_name, path, "csv", SCHEMA, "day")
            assert list_partitions(spark, table_name) == expected_partitions
    assert row_multiset(spark.table(table_name), "text", "day") == Counter(
        [("007", "a"), ("007", "b")]
    )
    assert row_multiset(read_files(spark, path, "csv", SCHEMA)) == Counter(
        [("007", "a", 1), ("007", "b", 1)]
    )


def test_failed_write_leaves_the_table_unchanged(spark, root):
    table = StoredTable(spark, root, SCHEMA, "csv", "day")
    table.replace(rows(spark, ("old", "a", 1)))
    failing_df = spark.range(20).select(
        F.lit("new").alias("text"),
        F.lit("a").alias("day"),
        F.raise_error("lost").alias("number"),
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.withColumn("number", F.col("number").cast("int")))
    uncommitted_folders = table.stage(rows(spark, ("uncommitted", "b", 2)))

    assert row_multiset(
        StoredTable(spark, root, SCHEMA, "csv", "day").read()
    ) == Counter([("old", "a", 1)])
    assert table.unused_folders() == [
        table.location(folder) for folder in uncommitted_folders
    ]


def test_second_concurrent_writer_fails(spark, root):
    first_writer, second_writer = (StoredTable(spark, root, SCHEMA) for _ in range(2))
    base_commit = second_writer.head
    staged_folders = second_writer.stage(rows(spark, ("second", "a", 2)))
    first_writer.replace(rows(spark, ("first", "a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.commit(base_commit, [], staged_folders)
    assert row_multiset(second_writer.read(), "text") == Counter([("first",)])


def test_replace_partitions_drops_emptied_partitions_and_preserves_others(
    spark, root, database
):
    table = StoredTable(spark, f"{root}/table", SCHEMA, "csv", "day")
    table.replace(
        rows(spark, ("old", "a", 1), ("old", "b", 2), ("old", "c", 3), ("old", None, 4))
    )
    publish_table(table, f"{database}.t")
    untouched_folders = table.folders_of(["c"])
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(rows(spark, ("stray", "c", 0)), ["a"])
    table.replace_partitions(rows(spark, ("new", "a", 5)), ["a", "b", None])

    assert (
        spark.table(f"{database}.t").count() == 4
    ), "readers by name see the old state until it is published"
    publish_table(table, f"{database}.t")
    assert row_multiset(spark.table(f"{database}.t")) == Counter(
        [("new", "a", 5), ("old", "c", 3)]
    )
    assert list_partitions(spark, get_backing_table(spark, f"{database}.t")) == [
        "a",
        "c",
    ]
    assert table.folders_of(["c"]) == untouched_folders


def test_publish_does_not_replace_a_table_created_outside_the_library(
    spark, root, database
):
    spark.sql(f"CREATE TABLE {database}.t (x int) USING parquet")
    with pytest.raises(ValueError, match="not published by this library"):
        publish_table(StoredTable(spark, f"{root}/table", SCHEMA), f"{database}.t")


def test_append_once_is_idempotent_per_batch_id(spark, root):
    table = StoredTable(spark, root, SCHEMA)
    for batch_id in ("1", "2", "2"):
        table.append_once(rows(spark, (batch_id, "a", 1)), batch_id)
        assert row_multiset(table.read_folders(table.head.added), "text") == Counter(
            [(batch_id,)]
        )
    assert table.read().count() == 2


def test_keyed_table_compacts_its_increments(spark, root):
    table = KeyedTable(spark, root, SCHEMA, ["day"], ["number"])
    for number in reversed(range(MAX_INCREMENTS + 1)):
        table.upsert(
            rows(spark, (f"v{number}", "odd" if number % 2 else "even", number))
        )
        table.tidy()
    assert len(table.head.folders) == 1
    assert row_multiset(table.read(), "number") == Counter(
        [(MAX_INCREMENTS,), (MAX_INCREMENTS - 1,)]
    )


def test_small_writes_never_rewrite_a_large_load(spark, root, monkeypatch):
    monkeypatch.setattr(tables, "MAX_INCREMENTS", 2)
    table = KeyedTable(spark, root, SCHEMA, ["text"], ["number"])
    table.merge(
        spark.range(20_000).selectExpr("md5(string(id)) AS text", "0 AS number")
    )
    (large_folder,) = table.head.folders
    for number in range(1, 5):
        table.merge(rows(spark, ("new", "a", number), ("new", "b", -number)))
        assert table.head.folders[0] == large_folder and len(table.head.folders) <= 2
    assert table.read().count() == 20_001 and row_multiset(
        table.read().where("text = 'new'")
    ) == {("new", "a", 4): 1}


def test_run_log_records_failure_and_reraises(spark, root):
    log = RunLog(spark, root)
    with log.record("job") as run:
        run.step("only step")
    with pytest.raises(KeyError), log.record("job") as run:
        run.step("transform")
        raise KeyError("gone")
    assert log.last()["status"] == "FAILED"
    expected = [
        ("SUCCEEDED", "only step", None),
        ("FAILED", "transform", "KeyError: 'gone'"),
    ]
    assert row_multiset(log.read(), "status", "step", "error") == Counter(expected)


def test_read_object_files_preserves_object_keys(spark, root):
    keys = [
        f"raw_data/user_campaign/u 1%20_{MARCH}.json",
        "raw_data/campaign_info/007.json",
    ]
    for key in keys:
        path = Path(root, key)
        path.parent.mkdir(parents=True)
        path.write_text('{\n"title": "é"}', encoding="utf-8")
        os.utime(path, (1_000, 1_000))
    objects_df = read_object_files(spark, root).select(
        "object_key", F.unix_seconds("modified_at"), "body"
    )
    assert row_multiset(objects_df) == Counter(
        (key, 1_000, '{\n"title": "é"}') for key in keys
    )
