"""Read and convert the two change feed formats: one row per record, and batched JSON payloads."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from cdcflow.campaigns import PROGRESS_SPEC
from cdcflow.functions.identity import build_source_arn
from cdcflow.functions.images import build_image_schema, unwrap_string
from cdcflow.functions.json_text import parse_object
from cdcflow.operators.reshape import with_columns_evaluated_once
from cdcflow.sources.tables import StoredTable
from cdcflow.specs import schema_of

RECORD_SCHEMA = schema_of(
    arrival_no="bigint",
    received_at="timestamp",
    seq="bigint",
    changed_at="timestamp",
    event_name="string",
    source_arn="string",
    user_id="string",
    campaign_id="string",
    new_image="string",
)
BATCH_SCHEMA = schema_of(batch_id="bigint", received_at="timestamp", payload="string")

# One element of a payload's "Records" array, with the feed's field names. The image is left unparsed until
# its source table is known. Key attributes come from the progress table and include the campaign table's keys.
_ENVELOPE_SCHEMA = schema_of(
    eventName="string",
    eventSourceARN="string",
    seq="bigint",
    dynamodb=schema_of(
        Keys=build_image_schema(PROGRESS_SPEC.key_fields), NewImage="string"
    ),
)

RECORDS_PER_BATCH = 100

# Snapshot arrival numbers increase with the snapshot timestamp, starting at the minimum bigint. This reserves
# 2^28 numbers per 100 ms and orders all snapshots before any live batch.
_FIRST_PLACE, _PLACE_BITS = -(2**63), 28
MIN_LIVE_ARRIVAL_NO = -(2**53)


def snapshot_arrival_no(snapshot_time: Column) -> Column:
    """Derive an arrival number from a timestamp, for data from a snapshot rather than the live feed."""
    micros = F.greatest(F.unix_micros(snapshot_time), F.lit(0))
    return (
        F.lit(_FIRST_PLACE)
        + F.shiftleft(F.floor(micros / 100_000), _PLACE_BITS)
        + micros % 100_000
    )


def read_table_or_folder(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files under ``path``. For a :class:`StoredTable`, read only committed files."""
    table = StoredTable(spark, path, schema)
    return (
        table.read()
        if table.exists
        else spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def repartition_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to use all cores if ``df`` has too few partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


@cache
def envelopes() -> Column:
    """Parse the ``Records`` array from ``payload``. The result is null for invalid JSON or a missing array."""
    payload = F.col("payload")
    parsed_records = parse_object(
        payload, schema_of(Records=ArrayType(_ENVELOPE_SCHEMA))
    )["Records"]
    # A non-object element fails the whole typed array. Fall back to per-element parsing to keep the other records.
    raw_records = parse_object(payload, schema_of(Records=ArrayType(StringType())))[
        "Records"
    ]
    return F.coalesce(
        parsed_records,
        F.transform(
            raw_records, lambda record_json: parse_object(record_json, _ENVELOPE_SCHEMA)
        ),
    )


def unpack_batches(batches_df: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with a zero-based ``record_pos``. Supports streaming input.

    A batch without records yields one row with a null ``record_pos``, so no batch is dropped. Its
    ``record_count`` is 0 if the array is empty. If the payload can't be parsed, the count is null and
    ``unreadable_payload`` holds the raw text.
    """
    records = F.col("_records")
    parsed_df = with_columns_evaluated_once(batches_df, _records=envelopes()).select(
        "batch_id",
        "received_at",
        F.array_size(records).alias("record_count"),
        F.when(records.isNull(), F.col("payload")).alias("unreadable_payload"),
        records,
    )
    record = F.col("_record")
    keys = record["dynamodb"]["Keys"]
    return parsed_df.select(
        "*", F.posexplode_outer(records).alias("record_pos", "_record")
    ).select(
        "batch_id",
        "received_at",
        "record_count",
        "unreadable_payload",
        "record_pos",
        record["eventName"].alias("event_name"),
        record["eventSourceARN"].alias("source_arn"),
        record["seq"].alias("seq"),
        *[
            unwrap_string(keys[key.attribute]).alias(key.column)
            for key in PROGRESS_SPEC.key_fields
        ],
        record["dynamodb"]["NewImage"].alias("new_image"),
    )


def _serialize_envelope() -> Column:
    json_options = {"ignoreNullFields": "true"}
    keys = [
        F.when(F.col(k.column).isNotNull(), F.struct(F.col(k.column).alias("S"))).alias(
            k.attribute
        )
        for k in PROGRESS_SPEC.key_fields
    ]
    header = F.struct(
        F.col("event_name").alias("eventName"),
        build_source_arn(F.col("source_table")).alias("eventSourceARN"),
        "seq",
    )
    return F.concat(
        F.rtrim(F.to_json(header, json_options), F.lit("}")),
        F.lit(',"dynamodb":{"Keys":'),
        F.to_json(F.struct(*keys), json_options),
        F.coalesce(F.concat(F.lit(',"NewImage":'), F.col("new_image")), F.lit("")),
        F.lit("}}"),
    )


def pack_batches(
    changes_df: DataFrame,
    range_id: Column | None = None,
    batch_size: int = RECORDS_PER_BATCH,
    first_id: int | None = None,
) -> DataFrame:
    """Group change records into batches of at most ``batch_size``. The inverse of :func:`unpack_batches`.

    ``changes_df`` must have ``source_table``, ``event_name``, ``seq``, the key columns and ``new_image``. Given a
    ``range_id`` over one table's ``seq`` (see ``range_partition_id``), batches preserve that order and use their
    first ``seq`` as their ID. Otherwise, as for a snapshot with a null ``seq``, records are hash-partitioned by key.

    Snapshot batches sort after earlier snapshots and before the live feed, so any live change supersedes
    them. Pass ``first_id`` to order a snapshot later, for example to backfill a gap in the feed.
    """
    key_columns = ["source_table", *PROGRESS_SPEC.keys]
    num_buckets = 4 * int(
        changes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    start_id = (
        snapshot_arrival_no(F.lit(datetime.now(timezone.utc)))
        if first_id is None
        else F.lit(first_id)
    )
    if range_id is None:
        range_id = F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))
    serialized_df = changes_df.select(
        range_id.cast("bigint").alias("_range"),
        "seq",
        *key_columns,
        _serialize_envelope().alias("text"),
    )
    numbered_df = serialized_df.withColumn(
        "_row",
        F.row_number().over(Window.partitionBy("_range").orderBy("seq", *key_columns))
        - 1,
    )
    sorted_records = F.array_sort(F.collect_list(F.struct("_row", "text")))["text"]
    batches_df = numbered_df.groupBy(
        "_range", F.floor(F.col("_row") / batch_size).alias("_batch")
    ).agg(F.min("seq").alias("first_seq"), sorted_records.alias("texts"))
    return batches_df.select(
        F.coalesce(
            "first_seq", start_id + F.col("_batch") * num_buckets + F.col("_range")
        ).alias("batch_id"),
        F.current_timestamp().alias("received_at"),
        F.concat(F.lit('{"Records":['), F.array_join("texts", ","), F.lit("]}")).alias(
            "payload"
        ),
    )
