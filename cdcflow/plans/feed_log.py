"""Operations on the stored change feed: routing, quarantine, compaction and record image inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    CAMPAIGN_SPEC,
    ITEM_KEY_COLUMNS,
    PROGRESS_SPEC,
    SOURCE_TABLES,
)
from cdcflow.functions import json_trees
from cdcflow.functions.times import utc_day
from cdcflow.operators.changes import (
    ARRIVAL_ORDER,
    decode_records,
    filter_changes,
    deduplicate_deliveries,
    is_from,
    is_write_event,
    is_write_or_delete,
    item_key,
    with_source_table,
)
from cdcflow.operators.reshape import with_columns_evaluated_once
from cdcflow.sources.feed import RECORD_SCHEMA, unpack_batches
from cdcflow.sources.tables import KeyedTable, SplitTable
from cdcflow.specs import schema_of

RECORDS, UNREADABLE = "records", "unreadable"

_STORED_RECORD = schema_of(RECORD_SCHEMA, source_table="string")


def decode_batches(batches: DataFrame) -> DataFrame:
    """Unpack batches and decode their records. An unreadable payload yields one row with fault ``bad_payload``."""
    is_unreadable = F.col("record_count").isNull()
    return decode_records(unpack_batches(batches), SOURCE_TABLES).withColumns(
        {
            "arrival_no": F.col("batch_id"),
            "fault": F.when(is_unreadable, "bad_payload").otherwise(F.col("fault")),
            "new_image": F.when(is_unreadable, F.col("unreadable_payload")).otherwise(
                F.col("new_image")
            ),
        }
    )


def decode_feed(feed: DataFrame) -> DataFrame:
    """Decode change batches or change records, with or without ``seq``. Decoded input is returned unchanged."""
    if "fault" in feed.columns:
        return feed
    if "seq" not in feed.columns and "payload" not in feed.columns:
        feed = feed.withColumn("seq", F.lit(None).cast("bigint"))
    return (
        decode_batches(feed)
        if "payload" in feed.columns
        else decode_records(feed, SOURCE_TABLES)
    )


def unpack_to_table(batches: DataFrame, root: str) -> SplitTable:
    """Write one row per record to the ``records`` partition, and each malformed payload to ``unreadable``."""
    df = unpack_batches(batches).where(~F.col("record_count").eqNullSafe(0))
    df = df.withColumn(
        "output", F.when(F.col("record_count").isNull(), UNREADABLE).otherwise(RECORDS)
    )
    table = SplitTable(batches.sparkSession, root, df.schema, partition_by="output")
    table.replace(df)
    return table


def route_records(records: DataFrame, root: str) -> SplitTable:
    """Write every record unchanged, partitioned by a ``route`` that describes how capture handles it.

    Captured records go to ``progress`` or ``campaign``. The rest go to ``skipped_event``, ``bad_source``,
    ``other_table`` or ``bad_image``.
    """
    route = (
        F.when(~F.coalesce(is_write_event(), F.lit(False)), "skipped_event")
        .when(F.col("fault") == "bad_source", "bad_source")
        .when(F.col("fault").isNotNull(), "bad_image")
        .when(is_from(PROGRESS_SPEC), "progress")
        .when(is_from(CAMPAIGN_SPEC), "campaign")
        .otherwise("other_table")
    )
    table = SplitTable(
        records.sparkSession,
        root,
        schema_of(_STORED_RECORD, route="string"),
        partition_by="route",
    )
    table.replace(decode_records(records, SOURCE_TABLES).withColumn("route", route))
    return table


def daily_route_counts(routed: DataFrame) -> DataFrame:
    """Count routed records by day received, source table, event name and route."""
    day = utc_day("received_at").alias("received_day")
    return routed.groupBy(day, "source_table", "event_name", "route").agg(
        F.count("*").alias("record_count")
    )


def quarantine_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table that stores invalid records as received, with their ``fault``, for repair and replay.

    It also holds unreadable payloads and raw objects, with their text in ``new_image``.
    """
    schema = schema_of(
        _STORED_RECORD,
        record_pos="int",
        fault="string",
        attribute_path="string",
        object_key="string",
    )
    return KeyedTable(
        spark,
        root,
        schema,
        [*ARRIVAL_ORDER, "source_table", "object_key"],
        ["received_at"],
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return every invalid INSERT or MODIFY record, including redeliveries, with its ``fault``."""
    return decode_records(filter_changes(records), SOURCE_TABLES).where(
        F.col("fault").isNotNull()
    )


def compact_log(records: DataFrame, root: str) -> SplitTable:
    """Write each item's latest change, partitioned by source table. Deletes are kept so replay gives the same state.

    ``records`` may be read from the table at ``root``, which stays readable until the new version is committed.
    """
    valid_changes = decode_records(records, SOURCE_TABLES).where(
        is_write_or_delete(SOURCE_TABLES)
    )
    keyed_changes = valid_changes.withColumns(
        {key: item_key(key, SOURCE_TABLES) for key in ITEM_KEY_COLUMNS}
    )
    key_columns = ["source_table", *ITEM_KEY_COLUMNS]
    record = F.struct(
        *[name for name in RECORD_SCHEMA.names if name not in key_columns]
    )
    latest_changes = (
        deduplicate_deliveries(keyed_changes)
        .groupBy(*key_columns)
        .agg(
            F.max_by(record, "seq").alias("record"),
            (F.count("*") - 1).alias("superseded_count"),
        )
    )
    table = SplitTable(
        records.sparkSession,
        root,
        schema_of(_STORED_RECORD, superseded_count="bigint"),
        partition_by="source_table",
    )
    table.replace(latest_changes.select(*key_columns, "record.*", "superseded_count"))
    return table


def untagged_images(records: DataFrame) -> DataFrame:
    """Convert images from any table to plain JSON, keeping all attributes. Drop images with invalid type tags."""
    images = records.where(F.col("new_image").isNotNull()).select(
        "arrival_no", "new_image"
    )
    converted = with_columns_evaluated_once(
        images, plain=json_trees.untag_image(F.col("new_image"))
    )
    return converted.where(F.col("plain.plain_json").isNotNull()).select(
        "arrival_no", "plain.attribute_count", "plain.leaf_count", "plain.plain_json"
    )


def attribute_drift(records: DataFrame) -> DataFrame:
    """Report schema drift: record counts and first/last seen times per table, attribute path and type tag."""
    images = with_source_table(records).where(
        F.col("source_table").isNotNull() & F.col("new_image").isNotNull()
    )
    shapes = (
        images.withColumn("shape", json_trees.infer_tagged_shape(F.col("new_image")))
        .groupBy("source_table", "shape")
        .agg(
            F.count("*").alias("records"),
            F.min("changed_at").alias("first_seen"),
            F.max("changed_at").alias("last_seen"),
        )
    )
    return (
        shapes.select(
            "*", F.inline(F.from_json("shape", json_trees.TAGGED_SHAPE_SCHEMA))
        )
        .groupBy("source_table", "attribute_path", "tag")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
