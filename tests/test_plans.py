"""Check the physical plans for the optimizations that the jobs need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from cdcflow import queries
from cdcflow.campaigns import PROGRESS_SPEC
from cdcflow.operators.changes import decode_records
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import keyed_upsert
from cdcflow.operators.ordered import range_partition_id, with_window_columns
from cdcflow.plans.replicas import Replica
from cdcflow.session import session_settings, get_shared_folder
from tests.samples import APRIL, MARCH, feed, get_executed_plan, items, progress, record

QUERIES = queries.get_queries_by_name()


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    def get_plan(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            return get_executed_plan(QUERIES[name](spark, str(data_root / "sf0.001")))

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "raw_task_rows",
        "latest_progress_by_key",
        "task_deadline_as_of_change",
        "open_tasks_due_soon",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|SinglePartition", plan_of(name)
    )


def test_main_transform_prunes_unused_campaign_fields(plan_of):
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan_of("raw_task_rows"))
    assert (
        "struct<campaign_id:string,campaign_tasks:array<struct<task_id:string,task_deadline:string>>>"
        in read_schemas
    )


def test_decoding_pushes_down_filter_and_parses_json_in_one_operator(plan_of):
    plan = plan_of("decode_progress_images")
    assert re.search(r"PushedFilters: \[[^\]]*In\(event_name", plan)
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_last_write_wins_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan_of("last_record_per_key"))


def test_sql_period_filter_prunes_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2025-05-01\)[^\]]*< 2025-06-01\)",
        plan_of("curated_sql_by_period"),
    )


@pytest.mark.parametrize("rules", ["raw", "objects", "faithful"])
def test_refresh_reads_task_lists_only_for_rebuilt_partitions(spark, root, rules):
    replica = Replica(spark, root, PROGRESS_SPEC, rules)
    replica.replace(items(spark, progress("u1"), progress("u2", created_at=APRIL)))
    replica.apply(
        decode_records(
            feed(spark, record(1, progress("u2", created_at=APRIL))), [PROGRESS_SPEC]
        )
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(
            replica.live_in(["2025-03"], F.col("created_at").isin(MARCH))
        )
    wide_scans = [
        line
        for line in plan.splitlines()
        if re.search("ReadSchema: .*progress_details", line)
    ]
    assert len(wide_scans) == 1 and f"EqualTo(created_at,{MARCH})" in wide_scans[0]
    assert "part=2025-03" in wide_scans[0] and "part=2025-04" not in plan


def test_small_upsert_does_not_shuffle_base_table(spark, root):
    spark.range(0, 50_000, 1, 8).selectExpr(
        "id AS key", "md5(string(id)) AS payload"
    ).write.parquet(f"{root}/base")
    updates_df = spark.range(3).selectExpr("id % 2 AS key", "id AS version")
    upserted_df = keyed_upsert(
        spark.read.parquet(f"{root}/base"), updates_df, ["key"], ["version"]
    )
    join_to_scan_match = re.search(
        r"BroadcastHashJoin[^\n]*LeftAnti(.*?)FileScan",
        get_executed_plan(upserted_df),
        re.DOTALL,
    )
    assert not re.search("Exchange|Sort", join_to_scan_match.group(1))
    assert (
        upserted_df.count() == 50_000
        and upserted_df.where("payload IS NULL").count() == 2
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def test_skew_join_optimization_applies_between_two_aggregations(spark, skewed):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_conf):
        joined_df = (
            join_on(skewed, skewed.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.sum(F.col("id") * F.col("count")))
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_window_columns_distribute_hot_key_across_partitions(spark, skewed):
    windowed_df = with_window_columns(
        skewed,
        ["key"],
        ["id"],
        range_partition_id(skewed, "id"),
        previous={"before": "id"},
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            windowed_df.where("key = 0 AND id - coalesce(before, -3) = 3")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 20_000
    assert max(row["count"] for row in partition_counts) < 20_000 / 3


def test_shared_folder_uses_configured_checkpoint_dir(spark, root):
    get_shared_folder(spark)
    with session_settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": root,
        },
    ):
        assert get_shared_folder(spark) == root
