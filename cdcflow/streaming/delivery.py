"""Streaming jobs for feed delivery: deduplication, late records and hourly health. CDC images are not parsed.

None of these jobs uses a Spark watermark, which would drop late records and make results depend on
micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.times import (
    SECONDS_PER_HOUR,
    gap_exceeds,
    seconds_between,
    utc_hour,
)
from cdcflow.operators.changes import DELETE_EVENT, WRITE_EVENTS, with_source_table
from cdcflow.operators.ordered import range_partition_id, with_window_columns
from cdcflow.sources.feed import RECORD_SCHEMA
from cdcflow.sources.tables import KeyedTable, StoredTable
from cdcflow.specs import schema_of
from cdcflow.streaming.feed import (
    route_to_feeds,
    build_deduplicating_writer,
    read_feed,
    read_feed_stream,
    run_batches,
    run_stream,
)
from cdcflow.streaming.seen import get_or_create_range_bits

_RECORD_WITH_SOURCE_SCHEMA = schema_of(RECORD_SCHEMA, source_table="string")
_RECORD_WITH_WATERMARK_SCHEMA = schema_of(RECORD_SCHEMA, high_mark="timestamp")


class CleanFeed:
    """Deduplicate an at-least-once feed, keeping the full record of each change's first delivery.

    The output is the ``clean`` feed directory under ``root``, which other streams can read. Seen keys are kept
    in Spark's state with no TTL, so duplicates are detected however late they arrive.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def run(self, feed_path: str, checkpoint: str, interval: str | None = None) -> None:
        records = with_source_table(read_feed_stream(self.spark, feed_path))
        range_bits = get_or_create_range_bits(
            read_feed(self.spark, feed_path), checkpoint
        )
        run_stream(
            build_deduplicating_writer(records, self._deliver, range_bits),
            checkpoint,
            interval,
        )

    def _deliver(self, records: DataFrame, batch: str) -> None:
        route_to_feeds(
            records,
            F.when(F.col("source_table").isNull(), "no_source").otherwise("clean"),
            self.root,
            batch,
        )

    def read(self) -> DataFrame:
        return read_feed(self.spark, f"{self.root}/clean", _RECORD_WITH_SOURCE_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Return the records that have no source table and therefore cannot be deduplicated."""
        return read_feed(self.spark, f"{self.root}/no_source")


class LateSplit:
    """Split a feed into the ``timely`` and ``late`` feed directories under ``root``.

    A record is late if its event time is more than ``allowed_seconds`` behind its high-water mark (``high_mark``),
    the maximum event time of all earlier arrivals. This is computed per record, whereas a Spark watermark advances
    only between micro-batches.
    """

    def __init__(
        self, spark: SparkSession, root: str, allowed_seconds: int = SECONDS_PER_HOUR
    ):
        self.spark = spark
        self.root = root
        self.allowed_seconds = allowed_seconds
        # The high-water mark is a single value, so it is stored in the commit metadata of an empty table.
        self.mark = StoredTable(spark, f"{root}/mark", schema_of())

    def run(self, feed_path: str, checkpoint: str, interval: str | None = None) -> None:
        run_batches(
            read_feed_stream(self.spark, feed_path), self.apply, checkpoint, interval
        )

    def apply(self, records: DataFrame, batch: str) -> None:
        last_commit = self.mark.head
        if last_commit.notes.get("batch") == batch:
            return
        previous_high_mark = F.timestamp_micros(
            F.lit(last_commit.notes.get("high_mark")).cast("bigint")
        )
        event_times = records.select("arrival_no", "changed_at")
        partition_id = range_partition_id(event_times, "arrival_no")
        # Including a record's own event time in the running maximum does not affect late records.
        running_max = with_window_columns(
            event_times,
            [],
            ["arrival_no"],
            partition_id,
            maxima={"high_mark": "changed_at"},
        )
        with_high_mark = running_max.withColumn(
            "high_mark", F.greatest("high_mark", previous_high_mark)
        )
        late = with_high_mark.where(
            gap_exceeds("changed_at", "high_mark", self.allowed_seconds)
        )

        flagged = records.join(late.drop("changed_at"), "arrival_no", "left")
        route_to_feeds(
            flagged,
            F.when(F.col("high_mark").isNull(), "timely").otherwise("late"),
            self.root,
            batch,
        )
        high_mark = event_times.agg(
            F.unix_micros(F.greatest(F.max("changed_at"), previous_high_mark))
        ).collect()[0][0]
        self.mark.commit(last_commit, [], [], batch=batch, high_mark=high_mark)

    def timely(self) -> DataFrame:
        return read_feed(self.spark, f"{self.root}/timely")

    def late(self) -> DataFrame:
        late = read_feed(self.spark, f"{self.root}/late", _RECORD_WITH_WATERMARK_SCHEMA)
        return late.withColumn(
            "seconds_behind", seconds_between("changed_at", "high_mark")
        )


def compute_hourly_health(
    records: DataFrame, delay_threshold_seconds: int = 60
) -> DataFrame:
    """Aggregate event type counts and delivery delays by event hour and source table, in batch or streaming mode."""
    return (
        with_source_table(records)
        .groupBy(utc_hour("changed_at").alias("hour_start"), "source_table")
        .agg(
            F.count("*").alias("record_count"),
            *[
                F.count_if(F.col("event_name") == name).alias(f"{name.lower()}_count")
                for name in (*WRITE_EVENTS, DELETE_EVENT)
            ],
            F.count_if(
                gap_exceeds("changed_at", "received_at", delay_threshold_seconds)
            ).alias("delayed_count"),
            F.max(seconds_between("changed_at", "received_at")).alias(
                "max_delay_seconds"
            ),
        )
    )


class FeedHealth:
    """Maintain a table of :func:`compute_hourly_health` metrics, updated after every micro-batch.

    Spark keeps the running counts in state, one small row per hour and table, and emits only the changed rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        metrics = (
            "record_count",
            "insert_count",
            "modify_count",
            "remove_count",
            "delayed_count",
            "max_delay_seconds",
        )
        schema = schema_of(
            hour_start="timestamp",
            source_table="string",
            **dict.fromkeys(metrics, "bigint"),
        )
        # An hour's record count increases monotonically, so it also serves as the version column.
        self.table = KeyedTable(
            spark, root, schema, ["hour_start", "source_table"], ["record_count"]
        )

    def run(self, feed_path: str, checkpoint: str, interval: str | None = None) -> None:
        run_batches(
            compute_hourly_health(read_feed_stream(self.spark, feed_path)),
            self._store,
            checkpoint,
            interval,
            "update",
        )

    def _store(self, counts: DataFrame, batch: str) -> None:
        # Spark commits state only when the batch is evaluated, so retried batches are written again.
        self.table.upsert(counts)
        self.table.tidy()

    def read(self) -> DataFrame:
        return self.table.read()
