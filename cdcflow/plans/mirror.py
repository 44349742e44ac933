"""Replicas of both source tables, with a single ingestion entry point for feeds, exports and raw objects."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import CAMPAIGN_SPEC, PROGRESS_SPEC, SOURCE_TABLES
from cdcflow.functions.identity import raw_table_name
from cdcflow.functions.json_text import parse_plain_item
from cdcflow.operators.changes import is_from, is_write, is_write_or_delete
from cdcflow.operators.reshape import with_columns_evaluated_once
from cdcflow.plans.feed_log import decode_feed, quarantine_table
from cdcflow.plans.layout import OBJECT_KEY_EXPRS
from cdcflow.plans.replicas import RawFormat, Replica, Rules
from cdcflow.plans.suppression import ErasureRequests, PurgedItems
from cdcflow.session import cached, run_concurrently
from cdcflow.sources.tables import StoredTable


class TableNames(NamedTuple):
    """Catalog names of the two raw tables."""

    progress: str
    campaigns: str

    @classmethod
    def within(cls, database: str) -> TableNames:
        """Return the default table names in ``database``. An empty string means the session's current database."""
        return cls(*[f"{database}.{spec.name}".lstrip(".") for spec in SOURCE_TABLES])


def stored_settings(spark: SparkSession, root: str) -> tuple[Rules, RawFormat] | None:
    """Return the rules and file format of the replicas under ``root``, or None if there are none."""
    table_metadata = [
        StoredTable(spark, f"{root}/{spec.name}", spec.schema).head.notes
        for spec in SOURCE_TABLES
    ]
    return next(
        (
            (metadata["rules"], metadata["format"])
            for metadata in table_metadata
            if "format" in metadata
        ),
        None,
    )


def _fan_out(
    df: DataFrame, *routes: tuple[Column, Callable[[DataFrame], None]]
) -> None:
    """Cache ``df`` and pass the rows matching each route's condition to its writer, skipping empty routes."""
    with cached(df):
        counts = df.agg(*[F.count_if(condition) for condition, _ in routes]).collect()[
            0
        ]
        active_routes = [
            route for route, count in zip(routes, counts, strict=True) if count
        ]
        run_concurrently(
            df.sparkSession,
            *[
                partial(write, df.where(condition))
                for condition, write in active_routes
            ],
        )


class Mirror:
    """Replicas of both source tables under one directory, with records that can't be applied in ``quarantine``.

    All data of ``erased`` users is filtered out, as are changes from before an item was ``purged``. Each table
    commits independently; to recover from a partial failure, reapply the input.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rules = "faithful",
        file_format: RawFormat = "parquet",
        names: TableNames | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.rules = rules
        self.names = names
        self.progress, self.campaigns = (
            Replica(spark, f"{root}/{spec.name}", spec, rules, file_format, buckets)
            for spec in SOURCE_TABLES
        )
        self.quarantine = quarantine_table(spark, f"{root}/quarantine")
        self.erased = ErasureRequests(spark, f"{root}/erased_users")
        self.purged = PurgedItems(spark, f"{root}/purged_items")

    def restore(self, progress: DataFrame, campaigns: DataFrame) -> None:
        """Overwrite each replica from a snapshot. Any change takes precedence over these items."""
        restore_jobs = partial(
            self.progress.replace, self.erased.admit(progress)
        ), partial(self.campaigns.replace, campaigns)
        run_concurrently(self.spark, *restore_jobs)

    def apply(
        self, feed: DataFrame, batch: str | None = None, run_no: int | None = None
    ) -> None:
        """Apply change batches or records, with or without ``seq``. Tables with no changes are left untouched.

        With a new ``run_no``, the writes overwrite stored rows even if those rows arrived later.
        """
        if run_no and self.rules == "faithful":
            raise ValueError(
                "Under faithful rules seq alone decides, so a run can't overwrite"
            )
        is_invalid = F.col("fault").isNotNull()
        is_applicable = (is_write_or_delete if self.rules == "faithful" else is_write)(
            SOURCE_TABLES
        )

        def upsert_changes(replica: Replica, decoded: DataFrame) -> None:
            updates = replica.updates(decoded)
            allowed_updates = (
                self.purged.admit(self.erased.admit(updates))
                if replica is self.progress
                else updates
            )
            replica.upsert(allowed_updates, batch, run_no)

        _fan_out(
            decode_feed(feed)
            .where(is_invalid | is_applicable)
            .withColumn("new_image", F.when(is_invalid, F.col("new_image"))),
            (is_invalid, partial(self._set_aside, batch=batch)),
            *[
                (is_from(replica.spec) & ~is_invalid, partial(upsert_changes, replica))
                for replica in (self.progress, self.campaigns)
            ],
        )

    def apply_objects(self, objects: DataFrame, run_no: int) -> None:
        """Apply raw objects, overwriting rows that earlier runs stored under the same key regardless of timestamps.

        Objects outside the tables' folders are ignored. A malformed object is quarantined and its key is marked
        deleted; a row with no timestamp or body also marks its key deleted. Among multiple versions, the most
        recently modified wins. Any change captured later takes precedence over the loaded object.
        """
        if self.rules != "objects":
            raise ValueError(
                "Raw objects are told apart by their keys, so they need the objects rules"
            )
        table_name = raw_table_name("object_key", SOURCE_TABLES)
        item_columns = {
            spec.name: F.when(table_name == spec.name, parse_plain_item("body", spec))
            for spec in SOURCE_TABLES
        }
        is_empty = (
            F.col(PROGRESS_SPEC.name).isNull() & F.col(CAMPAIGN_SPEC.name).isNull()
        )
        user_id = F.when(
            table_name == PROGRESS_SPEC.name, F.expr(OBJECT_KEY_EXPRS["user_id"])
        )

        def write_objects(replica: Replica, parsed: DataFrame) -> None:
            deleted = F.when(is_empty, True).alias("deleted")
            updates = parsed.select(
                "object_key", "modified_at", f"{replica.spec.name}.*", deleted
            )
            if replica is self.progress:
                key_fallbacks = {
                    column: F.expr(f"if(deleted, {sql}, {column})")
                    for column, sql in OBJECT_KEY_EXPRS.items()
                }
                updates = self.erased.admit(updates.withColumns(key_fallbacks))
            replica.overwrite(updates, run_no)

        def quarantine_objects(parsed: DataFrame) -> None:
            rejected = parsed.withColumnsRenamed(
                {"modified_at": "received_at", "body": "new_image"}
            )
            self._set_aside(
                rejected.withColumns({"user_id": user_id, "fault": F.lit("bad_json")})
            )

        parsed = with_columns_evaluated_once(
            objects.where(table_name.isNotNull()), **item_columns
        )
        _fan_out(
            parsed.withColumn("body", F.when(is_empty, F.col("body"))),
            (is_empty & F.col("modified_at").isNotNull(), quarantine_objects),
            *[
                (table_name == replica.spec.name, partial(write_objects, replica))
                for replica in (self.progress, self.campaigns)
            ],
        )

    def _set_aside(self, rejected: DataFrame, batch: str | None = None) -> None:
        self.quarantine.upsert(
            self.erased.admit_rejects(
                self.quarantine.padded(rejected), self.quarantine.keys
            ),
            batch,
        )

    def tidy(self) -> None:
        for table in (self.progress, self.campaigns, self.quarantine):
            table.tidy()

    def publish(self) -> None:
        """Update the tables in the catalog if ``names`` is set."""
        for replica, name in zip((self.progress, self.campaigns), self.names or ()):
            replica.publish(name)
