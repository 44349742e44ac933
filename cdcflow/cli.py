"""Command-line interface for the jobs: ``python -m cdcflow <command> --help``.

Each function in ``COMMANDS`` is a subcommand, and its parameters define the options. Paths may be on any
file system that Spark can access. A failed command exits with a non-zero status.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import reduce
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from cdcflow import queries
from cdcflow.campaigns import CAMPAIGN_SPEC, PROGRESS_SPEC
from cdcflow.operators.changes import fail_on_faults
from cdcflow.plans import capture as capturing
from cdcflow.plans import (
    curate,
    evolve,
    feed_log,
    maintain,
    repairs,
    reports,
    workflows,
)
from cdcflow.plans.crawl import MAX_SCHEMA_DEPTH, MAX_SCHEMA_PATHS, Crawler, IntakeTable
from cdcflow.plans.curate import Grain
from cdcflow.plans.erasure import Erasure
from cdcflow.plans.load import SourceTable
from cdcflow.plans.mirror import Mirror, TableNames, stored_settings
from cdcflow.plans.refresh import CuratedRefresher
from cdcflow.plans.replicas import RawFormat, Rules
from cdcflow.session import build_session
from cdcflow.sources.bookmarks import FileBookmark
from cdcflow.sources.catalog import publish_table
from cdcflow.sources.datasets import puts_schema
from cdcflow.sources.feed import BATCH_SCHEMA, RECORD_SCHEMA, read_table_or_folder
from cdcflow.sources.files import write_files
from cdcflow.sources.raw_objects import OBJECT_SCHEMA, read_object_files
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming import activity, delivery, tables

ObjectFormat = Literal["files", "parquet"]


def _read_objects(
    spark: SparkSession, location: str, object_format: ObjectFormat
) -> DataFrame:
    if object_format == "files":
        return read_object_files(spark, location)
    return read_table_or_folder(spark, location, OBJECT_SCHEMA)


def _read_exports(
    spark: SparkSession, progress: str, campaigns: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table_or_folder(spark, progress, PROGRESS_SPEC.schema),
        read_table_or_folder(spark, campaigns, CAMPAIGN_SPEC.schema),
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    if text is None:
        return None
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _open_curated_table(spark: SparkSession, location: str) -> curate.CuratedTable:
    table = curate.CuratedTable(spark, location)
    if not table.exists:
        raise FileNotFoundError(f"There is no curated table at {location}")
    return table


def _get_raw_table_names(database: str | None) -> TableNames | None:
    return TableNames.within(database) if database else None


def _open_mirror(
    spark: SparkSession, location: str, database: str | None = None
) -> Mirror:
    settings = stored_settings(spark, location)
    if settings is None:
        raise FileNotFoundError(f"There are no raw tables at {location}")
    return Mirror(spark, location, *settings, _get_raw_table_names(database))


def _publish_if_requested(stored_table: StoredTable, table: str | None) -> None:
    if table:
        publish_table(stored_table, table)


def _deliver(result_df: DataFrame, output: str | None) -> None:
    if output:
        write_files(result_df, output, "parquet")
    else:
        result_df.show(truncate=60)


def _start_refresher(
    refresher: CuratedRefresher, progress: str | None, campaigns: str | None
) -> CuratedRefresher:
    if bool(progress) != bool(campaigns):
        raise ValueError(
            "Give both --progress and --campaigns to start from exports, or neither to start empty"
        )
    if progress:
        refresher.initialize(*_read_exports(refresher.spark, progress, campaigns))
    return refresher


def load(
    spark: SparkSession,
    source: Literal["progress", "campaign"],
    puts: str,
    target: str,
    load_id: str | None = None,
) -> None:
    """Upsert a bulk load into the keyed table at TARGET and quarantine rejected puts. Loads are idempotent."""
    spec = PROGRESS_SPEC if source == "progress" else CAMPAIGN_SPEC
    SourceTable(spark, target, spec).load(
        read_table_or_folder(spark, puts, puts_schema(spec)), load_id
    )


def capture(
    spark: SparkSession,
    feed: str,
    raw_zone: str,
    on_error: Literal["quarantine", "stop-batch", "fail"] = "quarantine",
    database: str | None = None,
    buckets: int | None = None,
) -> None:
    """Ingest new change batch files into the raw zone and register both raw tables in DATABASE.

    An invalid record is quarantined, stops its batch, or fails the run. BUCKETS sets a new zone's user bucket count.
    """
    zone = capturing.RawZone(spark, raw_zone, _get_raw_table_names(database), buckets)
    with FileBookmark(spark, f"{raw_zone}/files_read").unread(
        feed, BATCH_SCHEMA
    ) as batches:
        if batches is not None and on_error == "stop-batch":
            capturing.capture_batches_strictly(
                batches, zone, f"{raw_zone}/report"
            ).groupBy("status").count().show()
        elif batches is not None:
            zone.land(
                fail_on_faults(feed_log.decode_batches(batches))
                if on_error == "fail"
                else batches
            )
    zone.publish()


def lookup(
    spark: SparkSession, raw_zone: str, users: str, output: str | None = None
) -> None:
    """Show the current items for USERS (a table of user_id) or write them as Parquet. Reads only matching buckets."""
    items_df = _open_mirror(spark, raw_zone).progress.lookup(spark.read.parquet(users))
    _deliver(items_df.select(*PROGRESS_SPEC.columns), output)


def mirror(spark: SparkSession, feed: str, root: str, batches: bool = False) -> None:
    """Apply new files of change records (or --batches), with or without seq, to replicas of both source tables."""
    with FileBookmark(spark, f"{root}/files_read").unread(
        feed, BATCH_SCHEMA if batches else RECORD_SCHEMA
    ) as new_df:
        if new_df is not None:
            replicas = Mirror(spark, root)
            replicas.apply(new_df)
            replicas.tidy()


def crawl(
    spark: SparkSession,
    objects: str,
    output: str,
    database: str,
    object_format: ObjectFormat = "files",
    max_paths: int = MAX_SCHEMA_PATHS,
    max_depth: int = MAX_SCHEMA_DEPTH,
) -> None:
    """Infer the schema of raw JSON objects, parsing only new ones, and register one table per folder in DATABASE."""
    Crawler(spark, output, max_paths, max_depth).crawl(
        _read_objects(spark, objects, object_format), database
    )


def intake(
    spark: SparkSession,
    objects: str,
    output: str,
    until: str | None = None,
    object_format: ObjectFormat = "files",
) -> None:
    """Append the raw objects that arrived since the last committed run to the table at OUTPUT."""
    IntakeTable(spark, output).run(
        _read_objects(spark, objects, object_format), _parse_timestamp(until)
    )


def transform(
    spark: SparkSession,
    job_name: str,
    progress_table: str,
    campaign_table: str,
    output: str,
    table: str | None = None,
    grain: Grain | None = None,
) -> None:
    """Build the curated table at OUTPUT from two catalog tables, partitioned by created_at, day or month."""
    curate.run_transform(
        spark, job_name, progress_table, campaign_table, output, table, grain
    )


def append_objects(
    spark: SparkSession,
    objects: str,
    root: str,
    table: str,
    add: str = "",
    object_format: ObjectFormat = "files",
) -> None:
    """Append task rows from new raw objects to TABLE. ADD lists extra columns as comma-separated column:path:type."""
    extra_attributes = [
        evolve.Attribute(*attribute.split(":"))
        for attribute in add.split(",")
        if attribute
    ]
    evolve.IncrementalTaskTable(spark, root).append(
        _read_objects(spark, objects, object_format), table, extra_attributes
    )


def objects_to_table(
    spark: SparkSession,
    objects: str,
    root: str,
    table: str,
    object_format: ObjectFormat = "files",
    grain: Grain | None = None,
    keep_missing: bool = False,
    traced: bool = False,
) -> None:
    """Refresh the registered curated TABLE to reflect new, modified and deleted raw JSON objects.

    With --traced, a new table tracks row-level lineage: the runs that last read each row's source objects.
    """
    refresher = workflows.build_pipeline(spark, root, table, grain=grain, traced=traced)
    refresher.refresh_objects(
        _read_objects(spark, objects, object_format), remove_missing=not keep_missing
    )


def feed_to_table(
    spark: SparkSession, feed: str, root: str, table: str, grain: Grain | None = None
) -> None:
    """Ingest new change batch files into the raw zone and incrementally refresh the curated TABLE."""
    workflows.build_pipeline(spark, root, table, grain=grain).refresh_from(feed)


def puts_to_table(
    spark: SparkSession, progress_puts: str, campaign_puts: str, root: str, table: str
) -> None:
    """Build and register the curated TABLE from bulk loads, via keyed tables, their change feeds and the raw zone."""
    workflows.puts_to_curated(
        read_table_or_folder(spark, progress_puts, puts_schema(PROGRESS_SPEC)),
        read_table_or_folder(spark, campaign_puts, puts_schema(CAMPAIGN_SPEC)),
        root,
        table,
    )


def refresh(
    spark: SparkSession,
    feed: str,
    root: str,
    table: str | None = None,
    batches: bool = False,
    until: str | None = None,
    rules: Rules = "raw",
    grain: Grain | None = None,
    measured: bool = False,
    progress: str | None = None,
    campaigns: str | None = None,
    raw_format: RawFormat = "parquet",
    database: str | None = None,
    buckets: int | None = None,
) -> None:
    """Apply new files of change records (or --batches). With UNTIL, apply the changes received before that time.

    The first run can be initialized from exports of both source tables. The raw tables are registered in DATABASE.
    """
    raw_opts = {
        "raw_format": raw_format,
        "raw_tables": _get_raw_table_names(database),
        "buckets": buckets,
    }
    refresher = _start_refresher(
        CuratedRefresher(spark, root, table, rules, grain, measured, **raw_opts),
        progress,
        campaigns,
    )
    schema = BATCH_SCHEMA if batches else RECORD_SCHEMA
    if until:
        refresher.refresh(
            read_table_or_folder(spark, feed, schema), _parse_timestamp(until)
        )
    else:
        refresher.refresh_from(feed, schema)


def backfill(
    spark: SparkSession,
    curated: str,
    progress: str,
    start: str,
    end: str,
    campaigns: str | None = None,
    table: str | None = None,
    database: str | None = None,
) -> None:
    """Backfill the curated table and its raw tables from START up to END, using an export of the progress table.

    A curated table without raw tables, such as one built by transform, also requires a CAMPAIGNS export.
    """
    target = _open_curated_table(spark, curated)
    export_df = read_table_or_folder(spark, progress, PROGRESS_SPEC.schema)
    if refresher := CuratedRefresher.of(target, table, _get_raw_table_names(database)):
        refresher.backfill(export_df, start, end)
    elif campaigns:
        maintain.backfill_period(
            target, *_read_exports(spark, progress, campaigns), start, end, table
        )
    else:
        raise ValueError(
            f"The table at {curated} keeps no campaigns of its own, so give --campaigns"
        )


def purge(
    spark: SparkSession,
    curated: str,
    feed: str,
    table: str | None = None,
    database: str | None = None,
) -> None:
    """Remove items marked as deleted in the change feed from the curated table and its raw tables."""
    target = _open_curated_table(spark, curated)
    deleted_df = maintain.deleted_items(
        read_table_or_folder(spark, feed, RECORD_SCHEMA)
    )
    if refresher := CuratedRefresher.of(target, table, _get_raw_table_names(database)):
        refresher.purge(deleted_df)
    else:
        maintain.purge_items(target, deleted_df, table)


def resync(
    spark: SparkSession,
    root: str,
    progress: str,
    as_of: int | None = None,
    table: str | None = None,
    database: str | None = None,
    output: str | None = None,
) -> None:
    """Reconcile the tables under ROOT, which use the "faithful" rules, with an export covering changes up to seq AS_OF.

    Without AS_OF, the export is treated as older than all applied changes. Shows or writes the action taken per item.
    """
    _open_curated_table(spark, f"{root}/curated")
    refresher = CuratedRefresher(
        spark, root, table, "faithful", raw_tables=_get_raw_table_names(database)
    )
    _deliver(
        refresher.resync(
            read_table_or_folder(spark, progress, PROGRESS_SPEC.schema), as_of
        ),
        output,
    )


def erase(
    spark: SparkSession,
    users: str,
    requests: str,
    change_log: str | None = None,
    raw_zone: str | None = None,
    curated: str | None = None,
    table: str | None = None,
    database: str | None = None,
) -> None:
    """Erase USERS (a table of user_id) from stored tables and block re-ingestion. Prints folders pending deletion."""
    erasure = Erasure(spark, requests)
    stale_folders = []
    erasure.request(spark.read.parquet(users))
    if curated:
        stale_folders += erasure.erase(
            _open_curated_table(spark, curated), table, _get_raw_table_names(database)
        )
    for location, schema in (
        (change_log, RECORD_SCHEMA),
        (raw_zone, PROGRESS_SPEC.schema),
    ):
        if location and stored_settings(spark, location):
            stale_folders += repairs.erase(
                _open_mirror(spark, location, database), spark.read.parquet(users)
            )
        elif location:
            stored_table = StoredTable(spark, location, schema)
            if not stored_table.exists or any(
                "/" in folder for folder in stored_table.head.folders
            ):
                raise ValueError(
                    f"There is neither a raw zone nor an unpartitioned stored table at {location}"
                )
            stale_folders += erasure.erase(stored_table)
    for folder in dict.fromkeys(stale_folders):
        print(folder)


def repartition(
    spark: SparkSession, curated: str, output: str, table: str | None = None
) -> None:
    """Copy the curated table to Parquet, partitioned by month."""
    _publish_if_requested(
        maintain.repartition_by_month(_open_curated_table(spark, curated), output),
        table,
    )


def export(spark: SparkSession, curated: str, output: str) -> None:
    """Export the curated table as plain CSV files with the source attribute names, partitioned by createdAt."""
    curate.export_with_source_names(_open_curated_table(spark, curated).read(), output)


def sql(
    spark: SparkSession,
    curated: str,
    start: str,
    end: str,
    text: str = reports.PERIOD_SUMMARY_SQL,
    output: str | None = None,
) -> None:
    """Run SQL on the curated table. TEXT can use IDENTIFIER(:curated), :period_start and :period_end."""
    _open_curated_table(spark, curated).read().createOrReplaceTempView("curated")
    _deliver(reports.query_period(spark, "curated", start, end, text), output)


def runs(spark: SparkSession, root: str) -> None:
    """Show the status of each run that wrote to ROOT, most recent first."""
    logs = [curate.run_log(spark, folder) for folder in (root, f"{root}/curated")]
    log_dfs = [log.read() for log in logs if log.last()]
    if log_dfs:
        reduce(DataFrame.union, log_dfs).orderBy("started_at", ascending=False).show(
            truncate=80
        )


def unused(spark: SparkSession, curated: str) -> None:
    """List the curated table's folders that are not referenced by its last two versions. Nothing is deleted."""
    for folder in _open_curated_table(spark, curated).unused_folders():
        print(folder)


def stream_capture(
    spark: SparkSession,
    feed: str,
    raw_zone: str,
    checkpoint: str,
    batches: bool = False,
    interval: str | None = None,
    database: str | None = None,
) -> None:
    """Stream change records (or --batches) from a folder into the raw zone and its tables in DATABASE."""
    schema = BATCH_SCHEMA if batches else RECORD_SCHEMA
    tables.capture_records(
        spark,
        feed,
        raw_zone,
        checkpoint,
        interval,
        schema,
        _get_raw_table_names(database),
    )


def stream_to_catalog(
    spark: SparkSession,
    feed: str,
    root: str,
    table: str,
    progress_table: str,
    campaign_table: str,
    progress: str | None = None,
    campaigns: str | None = None,
    interval: str | None = None,
    batches: bool = False,
    grain: Grain | None = None,
    buckets: int | None = None,
) -> None:
    """Run the end-to-end streaming pipeline, keeping both raw JSON tables and the curated TABLE registered."""
    raw_opts = {
        "raw_format": "json",
        "raw_tables": TableNames(progress_table, campaign_table),
        "buckets": buckets,
    }
    refresher = _start_refresher(
        CuratedRefresher(spark, root, table, "raw", grain, **raw_opts),
        progress,
        campaigns,
    )
    tables.maintain_curated(
        feed,
        refresher,
        f"{root}/checkpoint",
        interval,
        BATCH_SCHEMA if batches else RECORD_SCHEMA,
    )


def stream_curated(
    spark: SparkSession,
    feed: str,
    root: str,
    checkpoint: str,
    table: str | None = None,
    progress: str | None = None,
    campaigns: str | None = None,
    interval: str | None = None,
    batches: bool = False,
    grain: Grain | None = None,
) -> None:
    """Stream change records (or --batches) to sync the curated table with the source tables, including deletes."""
    refresher = _start_refresher(
        CuratedRefresher(spark, root, table, "faithful", grain), progress, campaigns
    )
    tables.maintain_curated(
        feed,
        refresher,
        checkpoint,
        interval,
        BATCH_SCHEMA if batches else RECORD_SCHEMA,
    )


def stream_task_log(
    spark: SparkSession,
    feed: str,
    campaigns: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Flatten each incoming progress write into task rows and append them to a log."""
    tables.log_task_rows(
        read_table_or_folder(spark, campaigns, CAMPAIGN_SPEC.schema),
        feed,
        output,
        checkpoint,
        interval,
    )


def stream_totals(
    spark: SparkSession,
    feed: str,
    progress: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain running totals of live items, completions and rewards per campaign, seeded from a progress export."""
    totals = activity.CampaignTotals(spark, output)
    totals.initialize(read_table_or_folder(spark, progress, PROGRESS_SPEC.schema))
    totals.run(feed, checkpoint, interval)


def stream_watch(
    spark: SparkSession,
    job: Literal[
        "redeliveries", "late-records", "health", "sessions", "stalls", "reviews"
    ],
    feed: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job that monitors feed delivery or user activity."""
    job_classes = {
        "redeliveries": delivery.CleanFeed,
        "late-records": delivery.LateSplit,
        "health": delivery.FeedHealth,
        "sessions": activity.UserSessions,
        "stalls": activity.StalledItems,
        "reviews": activity.ReviewTimes,
    }
    job_classes[job](spark, output).run(feed, checkpoint, interval)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on the tables in DATA_DIR, then show the first rows or write the result as Parquet."""
    queries_by_name = queries.get_queries_by_name()
    if name not in queries_by_name:
        raise ValueError(
            f"No query {name}; there are {', '.join(sorted(queries_by_name))}"
        )
    _deliver(queries_by_name[name](spark, data_dir), output)


COMMANDS: tuple[Callable[..., None], ...] = (
    load,
    capture,
    lookup,
    mirror,
    crawl,
    intake,
    transform,
    append_objects,
    objects_to_table,
    feed_to_table,
    puts_to_table,
    refresh,
    backfill,
    purge,
    resync,
    erase,
    repartition,
    export,
    sql,
    runs,
    unused,
    stream_capture,
    stream_to_catalog,
    stream_curated,
    stream_task_log,
    stream_totals,
    stream_watch,
    query,
)


class _ListQueries(argparse.Action):
    def __call__(self, parser: argparse.ArgumentParser, *_: object) -> None:
        for name, query_fn in queries.get_queries_by_name().items():
            print(f"{name}: {' '.join(query_fn.__doc__.split())}")
        parser.exit()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    type_hints = (parameter.annotation, *get_args(parameter.annotation))
    choices = next(
        (get_args(hint) for hint in type_hints if get_origin(hint) is Literal), None
    )
    arg_type = int if int in type_hints else str
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=arg_type,
        choices=choices,
        required=is_required,
        default=parameter.default,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cdcflow", description="From change feeds to flat, catalogued tables."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--list-queries",
        action=_ListQueries,
        nargs=0,
        default=argparse.SUPPRESS,
        help="describe the queries and exit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cdcflow").setLevel(logging.INFO)
    command(build_session(f"cdcflow {command.__name__}", master, spark_conf), **options)
