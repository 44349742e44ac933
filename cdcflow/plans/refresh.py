"""Incrementally refresh the curated table, so that cost scales with the change volume rather than the table size."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.campaigns import CURATED_PARTITION_COLUMN
from cdcflow.operators.joins import join_on
from cdcflow.plans import repairs
from cdcflow.plans.curate import CuratedTable, Grain, task_rows
from cdcflow.plans.layout import mixed_parts, find_overlapping_parts, stored_month
from cdcflow.plans.mirror import Mirror, TableNames, stored_settings
from cdcflow.plans.replicas import RawFormat, Replica, Rules, is_live
from cdcflow.session import materialize, scratch, run_concurrently
from cdcflow.sources.bookmarks import FileBookmark, ObjectBookmark, rows_after
from cdcflow.sources.catalog import publish_table
from cdcflow.sources.feed import BATCH_SCHEMA, repartition_for_parsing
from cdcflow.sources.files import partition_value, filter_truncated_folders
from cdcflow.sources.run_log import Run
from cdcflow.sources.tables import StoredTable, load_of
from cdcflow.specs import schema_of

_LOCATION_COLUMNS = ["partition", "stored_month"]
_AUDIENCE_SCHEMA = schema_of(
    **dict.fromkeys(["campaign_id", *_LOCATION_COLUMNS], "string")
)
_LINEAGE_COLUMN_TYPES = {"progress_run": "int", "campaign_run": "int"}


class _PendingChanges(NamedTuple):
    """Replica ``folders`` not yet applied to the curated table, their ``rows``, and those already ``reflected``."""

    folders: list[str]
    rows: DataFrame
    reflected: list[str]


class CuratedRefresher:
    """Maintains the curated table in ``<root>/curated`` and replicas of its two source tables in ``<root>/raw``.

    Every refresh or repair job updates the replicas first, then rewrites only the curated partitions affected by the
    new rows. The result always matches a full rebuild. The curated table commits last and records the loads it
    covers, so any run is safe to retry. Each run is logged in the table's ``runs``. ``audiences`` indexes the
    partitions in which each campaign has ever had users, so a campaign update needs no scan of the progress table.

    With ``raw_format`` set to JSON the replicas form a raw zone, and ``raw_tables`` keeps them registered in the
    catalog. If the table is created with ``traced``, each row has lineage columns for the runs that last read its two
    raw objects. Changes spread across all users rewrite nearly every partition, so a ``compression`` codec such as
    gzip for the JSON and CSV files greatly reduces the output of such jobs. The tables persist this setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_name: str | None = None,
        rules: Rules = "raw",
        grain: Grain | None = None,
        measured: bool = False,
        *,
        raw_format: RawFormat = "parquet",
        raw_tables: TableNames | None = None,
        buckets: int | None = None,
        traced: bool = False,
        compression: str | None = None,
    ):
        self.spark = spark
        self.mirror = Mirror(
            spark, f"{root}/raw", rules, raw_format, raw_tables, buckets
        )
        self.curated = CuratedTable(spark, f"{root}/curated", grain, measured)
        self.audiences = StoredTable(spark, f"{root}/audiences", _AUDIENCE_SCHEMA)
        self.files = FileBookmark(spark, f"{root}/raw/files_read")
        self.objects = ObjectBookmark(spark, f"{root}/raw/objects_read")
        self.table_name = table_name
        for table in (self.mirror.progress, self.mirror.campaigns, self.curated):
            table.compression = compression
        if traced:
            self.curated.use_added_columns(
                self.curated.added_columns | _LINEAGE_COLUMN_TYPES
            )

    @classmethod
    def of(
        cls,
        table: StoredTable,
        table_name: str | None = None,
        raw_tables: TableNames | None = None,
    ) -> CuratedRefresher | None:
        """Return the refresher that maintains ``table``, or None if the table is not managed by one."""
        root = table.root.location.removesuffix("/curated")
        settings = (
            stored_settings(table.spark, f"{root}/raw")
            if "covered" in table.head.notes
            else None
        )
        if settings is None:
            return None
        return cls(
            table.spark,
            root,
            table_name,
            settings[0],
            raw_format=settings[1],
            raw_tables=raw_tables,
        )

    # Ingestion

    def initialize(self, progress_df: DataFrame, campaigns_df: DataFrame) -> None:
        """Run the initial load from a snapshot of each source table, unless the curated table already exists."""
        if not self.curated.exists:
            with self.curated.runs.record("build") as run:
                run.step("copy tables")
                self.mirror.restore(progress_df, campaigns_df)
                self.catch_up(run)

    def refresh(
        self,
        records_df: DataFrame,
        until: datetime | None = None,
        overwrite: bool = False,
    ) -> None:
        """Apply the records or batches received since the last committed refresh and before ``until``.

        With ``overwrite`` they replace rows from earlier runs, even those with a higher ``arrival_no``. A retry
        resumes after the changes stored by the failed run, unless another job has modified the replicas since.
        """
        with self.curated.runs.record("refresh") as run:
            run.step("find changes")
            committed_bookmark = self.curated.head.notes.get("bookmark")
            notes = {"run_no": self._next_run()} if overwrite else {}
            attempt = {"after": committed_bookmark, "until": str(until), **notes}
            checkpoint = StoredTable(
                self.spark, self.curated.root.path("applied"), schema_of()
            )
            is_retry = (
                checkpoint.head.notes.get("attempt") == attempt | self._covering()
            )
            start_bookmark = (
                checkpoint.head.notes["bookmark"] if is_retry else committed_bookmark
            )
            order_column = (
                "batch_id" if "payload" in records_df.columns else "arrival_no"
            )
            new_df, bookmark = rows_after(
                records_df, "received_at", order_column, start_bookmark, until
            )
            if bookmark != start_bookmark:
                run.step("apply changes")
                self.mirror.apply(new_df, **notes)
                checkpoint.commit(
                    checkpoint.head,
                    [],
                    [],
                    attempt=attempt | self._covering(),
                    bookmark=bookmark,
                )
            self.catch_up(run, bookmark=bookmark, **notes)

    def refresh_from(self, feed: str, schema: StructType = BATCH_SCHEMA) -> int:
        """Apply feed files that no committed run has read, including late arrivals, and return their row count."""
        with self.curated.runs.record("refresh") as run:
            run.step("find changes")
            with self.files.unread(feed, schema) as new_df:
                if new_df is not None:
                    run.step("apply changes")
                    self.mirror.apply(repartition_for_parsing(new_df, schema.names[0]))
                self.catch_up(run)
            return 0 if new_df is None else new_df.count()

    def refresh_objects(
        self, objects_df: DataFrame, remove_missing: bool = False
    ) -> None:
        """Refresh from a raw zone whose objects are overwritten in place, parsing only new and modified objects.

        An object counts as modified if its modification time has changed, even to an earlier one. With
        ``remove_missing``, rows of objects no longer in the zone are deleted too. Requires the ``objects`` rules.
        """
        with self.curated.runs.record("refresh") as run:
            run.step("find objects")
            with self.objects.unread_objects(objects_df, remove_missing) as changed_df:
                if changed_df is not None:
                    run.step("read objects")
                    self.mirror.apply_objects(changed_df, self._next_run())
                self.catch_up(run, run_no=self._next_run())

    def apply(self, feed: DataFrame, batch: str | None = None) -> None:
        """Apply change records or batches, quarantining invalid ones."""
        with self.curated.runs.record("refresh") as run:
            run.step("apply changes")
            self.mirror.apply(feed, batch)
            self.catch_up(run)

    def _next_run(self) -> int:
        return self.curated.head.notes.get("run_no", 0) + 1

    # Repairs; see :mod:`cdcflow.plans.repairs` for details

    def backfill(self, export_df: DataFrame, start: str, end: str) -> None:
        """Replace progress items created in ``[start, end)``, compared as strings, with those from an export."""
        with self.curated.runs.record("backfill") as run:
            run.step("replace items")
            repairs.backfill(self.mirror, export_df, start, end)
            self.catch_up(run)

    def purge(self, deletes_df: DataFrame) -> None:
        """Delete the items with these keys and, from now on, suppress their writes up to each key's ``seq``."""
        with self.curated.runs.record("purge") as run, scratch(self.spark):
            run.step("remove items")
            repairs.purge(self.mirror, materialize(deletes_df))
            self.catch_up(run)

    def erase(self, users_df: DataFrame) -> list[str]:
        """Permanently erase each given ``user_id`` and return the folders from earlier runs that still need deleting."""
        with self.curated.runs.record("erase") as run, scratch(self.spark):
            run.step("remove items")
            users_df = materialize(users_df.select("user_id").distinct())
            partitions = repairs.suppress_users(self.mirror, users_df)
            self.catch_up(run)
            run.step("rewrite files")
            folders_to_delete = repairs.purge_user_data(
                self.mirror, users_df, partitions
            )
            self._note()
            self.publish()
            self.curated.discard_own_unused()
            return folders_to_delete + self.curated.unused_folders(keep_versions=1)

    def resync(self, export_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Reconcile the tables with a progress export as of the given ``seq`` and return each key's ``action``."""
        with self.curated.runs.record("resync") as run:
            run.step("compare items")
            actions_df = repairs.resync(self.mirror, export_df, as_of)
            self.catch_up(run)
            return actions_df

    # Propagating replica changes to the curated table

    def catch_up(self, run: Run, **notes: Any) -> None:
        """Propagate all pending replica changes, from any job, to the curated table and the catalog."""
        run.step("transform")
        if "covered" in self.curated.head.notes:
            self._rebuild_affected(**notes)
        else:
            self._build(**notes)
        self.audiences.tidy(DataFrame.distinct)
        self.mirror.tidy()
        self._note(**notes)
        run.step("register output")
        self.publish()

    def publish(self) -> None:
        """Register the committed data in the catalog under all configured table names."""
        steps = (
            [partial(publish_table, self.curated, self.table_name)]
            if self.table_name
            else []
        )
        run_concurrently(self.spark, self.mirror.publish, *steps)

    def _covering(self) -> dict[str, Any]:
        return {"covered": self.mirror.progress.loads() + self.mirror.campaigns.loads()}

    def _note(self, **notes: Any) -> None:
        """Mark all replica loads as covered in a metadata-only commit, unless the notes are already up to date."""
        head, notes = self.curated.head, self._covering() | notes
        if any(head.notes.get(name) != value for name, value in notes.items()):
            self.curated.commit(head, head.folders, [], **notes)

    def _task_rows(self, progress_df: DataFrame) -> DataFrame:
        campaigns_df = self.mirror.campaigns.live("run_no").withColumnRenamed(
            "run_no", "campaign_run"
        )
        progress_df = progress_df.withColumnRenamed("run_no", "progress_run")
        return task_rows(progress_df, campaigns_df, campaign_columns=["campaign_run"])

    def _build(self, **notes: Any) -> None:
        progress = self.mirror.progress
        folders, _ = run_concurrently(
            self.spark,
            partial(self.curated.stage, self._task_rows(progress.live("run_no"))),
            partial(
                self.audiences.replace,
                self._audiences_of(
                    progress.versions(progress.parts()).where(is_live())
                ),
            ),
        )
        self.curated.commit(self.curated.head, [], folders, **self._covering(), **notes)

    def _rebuild_affected(self, **notes: Any) -> None:
        locations = self._affected_places(
            self._pending(self.mirror.progress), self._pending(self.mirror.campaigns)
        )
        if locations:
            partitions, months = map(set, zip(*locations, strict=True))
            tasks_df = self._task_rows(
                self.mirror.progress.live_in(months, self._is_in(partitions), "run_no")
            )
            self.curated.replace_partitions(
                tasks_df, partitions, **self._covering(), **notes
            )

    def _is_in(self, partitions: set[str | None]) -> Column:
        """Build a filter for items in these partitions that allows predicate pushdown where possible."""
        values = sorted(partitions - {None})
        can_push_down = (
            self.curated.grain == "created_at" and not filter_truncated_folders(values)
        )
        column = (
            F.col(CURATED_PARTITION_COLUMN)
            if can_push_down
            else self.curated.partition_of()
        )
        return (
            column.isin([*values, ""]) | column.isNull()
            if None in partitions
            else column.isin(values)
        )

    def _audiences_of(self, progress_df: DataFrame) -> DataFrame:
        partition = F.nullif(self.curated.partition_of(), F.lit("")).alias("partition")
        return progress_df.select("campaign_id", partition, stored_month()).distinct()

    def _pending(self, replica: Replica) -> _PendingChanges | None:
        covered_loads = set(self.curated.head.notes["covered"])
        folders = replica.folders_of(replica.parts() if replica.partition_by else None)
        new_folders = [
            folder for folder in folders if load_of(folder) not in covered_loads
        ]
        applied_folders = [
            folder for folder in folders if load_of(folder) in covered_loads
        ]
        return (
            _PendingChanges(
                new_folders, replica.read_folders(new_folders), applied_folders
            )
            if new_folders
            else None
        )

    def _revised_campaigns(self, pending: _PendingChanges) -> DataFrame:
        """Return the IDs of campaigns whose tasks or deadlines may differ from those in the curated table."""
        campaigns = self.mirror.campaigns
        tasks = F.col("campaign_tasks")
        old_df = campaigns.read_folders(pending.reflected).withColumn(
            "is_new", F.lit(False)
        )
        versions_df = old_df.unionByName(pending.rows.withColumn("is_new", F.lit(True)))
        # Compare only the campaign fields that task rows depend on.
        lineage = ["run_no"] if "campaign_run" in self.curated.added_columns else []
        fields = F.struct(
            "campaign_id",
            tasks["task_id"].alias("ids"),
            tasks["task_deadline"].alias("ends"),
            *lineage,
        )
        version = F.struct(*campaigns.version)
        before = F.max_by(fields, F.when(~F.col("is_new"), version))
        after = F.max_by(fields, version)
        is_changed = ~before.eqNullSafe(after)
        if not set(self.curated.head.notes["covered"]).issubset(
            self._covering()["covered"]
        ):
            # Another job has since compacted the loads, so the versions behind the curated table may be gone.
            is_changed = F.bool_or("is_new")
        ids = F.when(
            is_changed, F.array(before["campaign_id"], after["campaign_id"])
        ).alias("ids")
        return (
            versions_df.groupBy(*campaigns.keys)
            .agg(ids)
            .select(F.explode("ids").alias("campaign_id"))
        )

    def _former_versions(self, pending: _PendingChanges, mixed: set[str]) -> DataFrame:
        """Return previously applied versions of changed objects whose key does not determine ``created_at``."""
        progress = self.mirror.progress
        parts = find_overlapping_parts(mixed, map(partition_value, pending.folders))
        stored_df = progress.read_folders(
            [folder for folder in pending.reflected if partition_value(folder) in parts]
        )
        return join_on(
            stored_df,
            pending.rows.select(*progress.keys),
            progress.keys,
            "left_semi",
            match_nulls=True,
        )

    def _affected_places(
        self, progress: _PendingChanges | None, campaigns: _PendingChanges | None
    ) -> list[tuple[str | None, str]]:
        """Return the (partition, month) pairs that hold or held a changed item, or have users of an updated campaign.

        An item that moved out of a partition has a tombstone there. Also appends the changed items to ``audiences``.
        """
        affected_dfs = []
        steps = []
        mixed_partitions = mixed_parts(self.mirror.progress.parts())
        if progress:
            affected_dfs.append(self._audiences_of(progress.rows))
            steps.append(
                partial(
                    self.audiences.append,
                    self._audiences_of(progress.rows.where(is_live())),
                )
            )
            if mixed_partitions:
                affected_dfs.append(
                    self._audiences_of(
                        self._former_versions(progress, mixed_partitions)
                    )
                )
        if campaigns:
            changed_campaigns_df = self._revised_campaigns(campaigns)
            affected_dfs.append(
                join_on(
                    self.audiences.read(),
                    changed_campaigns_df,
                    ["campaign_id"],
                    "left_semi",
                )
            )
        if not affected_dfs:
            return []
        locations_df = reduce(
            DataFrame.union, [df.select(*_LOCATION_COLUMNS) for df in affected_dfs]
        )
        if mixed_partitions:
            # With mixed replica partitions, a curated partition can have source rows in any month.
            sources_df = join_on(
                self.audiences.read(),
                locations_df.select("partition"),
                ["partition"],
                "left_semi",
                True,
            )
            locations_df = locations_df.union(sources_df.select(*_LOCATION_COLUMNS))
        return list(
            map(
                tuple,
                run_concurrently(self.spark, locations_df.distinct().collect, *steps)[
                    0
                ],
            )
        )
