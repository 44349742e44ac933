"""Change capture: load change records into a raw zone of plain JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.campaigns import CAMPAIGN_SPEC, PROGRESS_SPEC, SOURCE_TABLES
from cdcflow.functions.counts import array_sum
from cdcflow.operators.changes import is_write
from cdcflow.operators.joins import join_on
from cdcflow.plans.feed_log import decode_batches
from cdcflow.plans.mirror import Mirror, TableNames
from cdcflow.plans.replicas import LINEAGE_COLUMNS
from cdcflow.session import cached
from cdcflow.sources.feed import BATCH_SCHEMA
from cdcflow.sources.tables import KeyedTable
from cdcflow.specs import TableSpec, schema_of

_REPORT_SCHEMA = schema_of(
    BATCH_SCHEMA,
    status="string",
    record_count="int",
    failed_pos="int",
    written_count="int",
    skipped_count="int",
    attempt="int",
)
_REWARD_FIELD = {
    PROGRESS_SPEC.name: "reward_earned",
    CAMPAIGN_SPEC.name: "reward_amount",
}


class RawZone(Mirror):
    """Stores the latest version of each item as JSON Lines, with one dataset per table.

    Object keys are built from the table's ``object_keys``. The last record to arrive for a key replaces the entire
    item, regardless of ``seq``, and deletes are ignored. Ingestion is idempotent and neither reads stored data nor
    rewrites files. If ``names`` is given, both tables are kept up to date in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: TableNames | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, root, "objects", "json", names, buckets)

    def land(self, feed: DataFrame, batch: str | None = None) -> None:
        """Ingest change batches, change records or decoded records, applying each ``batch`` only once."""
        self.apply(feed, batch)
        self.tidy()
        self.publish()

    def objects(self, spec: TableSpec) -> DataFrame:
        """Return a table's current items with their object keys and feed positions."""
        return (
            (self.progress if spec is PROGRESS_SPEC else self.campaigns)
            .live(*LINEAGE_COLUMNS)
            .select(*LINEAGE_COLUMNS, *spec.columns)
        )

    def quarantined(self) -> DataFrame:
        """Return the records that failed ingestion, with their ``fault`` and original ``text``."""
        return self.quarantine.read().withColumnRenamed("new_image", "text")

    def summary(self) -> DataFrame:
        """Return one row per object across both tables, with its task count and total reward."""

        def summarize_table(spec: TableSpec) -> DataFrame:
            tasks = F.col(spec.list_field.column)
            return self.objects(spec).select(
                *LINEAGE_COLUMNS,
                (
                    "user_id"
                    if "user_id" in spec.columns
                    else F.lit(None).cast("string").alias("user_id")
                ),
                "campaign_id",
                "updated_at",
                F.array_size(tasks).alias("task_count"),
                array_sum(tasks[_REWARD_FIELD[spec.name]]).alias("reward_sum"),
            )

        return reduce(DataFrame.unionByName, map(summarize_table, SOURCE_TABLES))


def capture_batches(
    batches: DataFrame, zone_root: str, names: TableNames | None = None
) -> RawZone:
    """Ingest change batches into the raw zone, quarantining invalid payloads and records instead of failing."""
    zone = RawZone(batches.sparkSession, zone_root, names)
    zone.land(batches)
    return zone


def capture_batches_strictly(
    batches: DataFrame, zone: RawZone | str, report_root: str
) -> DataFrame:
    """Ingest each batch up to its first invalid record and return a status report with one row per batch.

    The report is stored in ``report_root`` along with the payloads of failed or unreadable batches,
    for use by :func:`batches_to_replay`. Retrying a batch overwrites its report row.
    """
    spark = batches.sparkSession
    record_pos = F.col("record_pos")
    failed_pos = F.col("failed_pos")
    first_invalid_pos = F.min(F.when(F.col("fault").isNotNull(), record_pos)).over(
        Window.partitionBy("batch_id")
    )
    decoded = decode_batches(batches).withColumn("failed_pos", first_invalid_pos)
    with cached(
        decoded.where(failed_pos.isNull() | (record_pos <= failed_pos))
    ) as records_to_ingest:
        (RawZone(spark, zone) if isinstance(zone, str) else zone).land(
            records_to_ingest
        )
        batch_counts = records_to_ingest.groupBy(
            "batch_id", "record_count", "failed_pos"
        ).agg(F.count_if(is_write(SOURCE_TABLES)).cast("int").alias("written_count"))
        is_readable = F.col("record_count").isNotNull()
        report = batch_counts.withColumns(
            {
                "status": F.when(~is_readable, "unreadable")
                .when(failed_pos.isNull(), "ok")
                .otherwise("failed"),
                "written_count": F.when(is_readable, F.col("written_count")),
                "skipped_count": F.coalesce(failed_pos, "record_count")
                - F.col("written_count"),
            }
        )
        failed_batches = join_on(
            batches, report.where(F.col("status") != "ok"), ["batch_id"]
        )
        table = _strict_report_table(spark, report_root)
        updates = failed_batches.unionByName(
            report.where(F.col("status") == "ok"), allowMissingColumns=True
        )
        table.merge(updates.withColumn("attempt", F.lit(table.head.version + 1)))
    return table.read().drop("received_at", "payload", "attempt")


def _strict_report_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, _REPORT_SCHEMA, ["batch_id"], ["attempt"])


def batches_to_replay(spark: SparkSession, report_root: str) -> DataFrame:
    """Return the original batches that strict capture could not fully process."""
    return (
        _strict_report_table(spark, report_root)
        .read()
        .where(F.col("status") != "ok")
        .select(*BATCH_SCHEMA.names)
    )
