"""Register files as catalog tables. All tables are external, so the catalog never deletes data files."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable
from functools import partial
from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cdcflow.functions.names import quoted, quote_sql_string
from cdcflow.sources.files import (
    NULL_PARTITION,
    READ_OPTIONS,
    TRUNCATED_KEY_PATTERN,
    FULL_VALUES_FOLDER,
    partition_value,
)
from cdcflow.sources.tables import StoredTable
from cdcflow.specs import schema_of

# Suffix of a crawled table's companion table, which exposes each object as JSON text.
JSON_TEXT_SUFFIX = "_json"

_BLUE_GREEN_SUFFIXES = ("__blue", "__green")
_STATE_PROPERTY = "cdcflow.state"
_PARTITIONS_PER_STATEMENT = 500

# Builds the SQL query of a published view from the name of its backing table.
ViewQueryBuilder = Callable[[str], str]


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _create_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: StructType,
    *partition_by: str,
    **read_options: str,
) -> None:
    options = ", ".join(
        f"{key} {quote_sql_string(value)}"
        for key, value in (READ_OPTIONS[file_format] | read_options).items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({schema.toDDL()}) USING {file_format}"
        + (f" OPTIONS ({options})" if options else "")
        + (
            f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        + f" LOCATION {quote_sql_string(path)}"
    )


def register_folder(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: StructType,
    partition_by: str | None = None,
) -> None:
    """Register the files under ``path`` as a table with an explicit schema and discover new partitions.

    Call this after each load. It is idempotent when there are no new files.
    """
    _create_table(spark, name, path, file_format, schema, *filter(None, [partition_by]))
    if partition_by:
        spark.catalog.recoverPartitions(_quote_identifier(name))
    else:
        spark.catalog.refreshTable(_quote_identifier(name))


def get_backing_table(spark: SparkSession, name: str) -> str | None:
    """Return the active backing table of a published view, or None if the view does not exist."""
    if not spark.catalog.tableExists(_quote_identifier(name)):
        return None
    ddl = spark.sql(f"SHOW CREATE TABLE {_quote_identifier(name)}").collect()[0][0]
    for suffix in _BLUE_GREEN_SUFFIXES:
        if quoted(name.rpartition(".")[2] + suffix).lower() in ddl.lower():
            return name + suffix
    raise ValueError(f"{name} exists and was not published by this library")


def _get_standby_table(name: str, active_table: str | None) -> str:
    return next(
        name + suffix
        for suffix in _BLUE_GREEN_SUFFIXES
        if name + suffix != active_table
    )


def _drop_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(_quote_identifier(name)):
        if spark.catalog.getTable(_quote_identifier(name)).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and was not published by this library")
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")


def _select_all_rows(schema: StructType, files: str) -> str:
    return f"SELECT {', '.join(map(quoted, schema.names))} FROM {files}"


def _select_with_full_partition_values(table: StoredTable, files: str) -> str:
    """Build a query that restores truncated partition values, as ``restore_partition_values`` does."""
    base_query = _select_all_rows(table.schema, files)
    load_paths = table.writes_with_long_values(table.head.folders)
    if not load_paths:
        return base_query
    key = quoted(table.partition_by)
    is_truncated = f"({key} RLIKE {quote_sql_string(TRUNCATED_KEY_PATTERN)})"
    lookup_query = " UNION ".join(
        f"SELECT DISTINCT * FROM parquet.{quoted(f'{path}/{FULL_VALUES_FOLDER}')}"
        for path in load_paths
    )
    restored_columns = ", ".join(
        "_whole_value" if name == table.partition_by else quoted(name)
        for name in table.schema.names
    )
    return (
        f"{base_query} WHERE {is_truncated} IS NOT TRUE UNION ALL "
        f"SELECT {restored_columns} FROM {files} LEFT JOIN ({lookup_query}) ON {key} = _folder_key WHERE {is_truncated}"
    )


def _switch_view(
    spark: SparkSession, name: str, active_table: str | None, view: ViewQueryBuilder
) -> None:
    query = view(_quote_identifier(_get_standby_table(name, active_table)))
    spark.sql(
        f"{'ALTER' if active_table else 'CREATE'} VIEW {_quote_identifier(name)} AS {query}"
    )


def publish_folders(
    spark: SparkSession, name: str, path: str, file_format: str, schema: StructType
) -> None:
    """Atomically publish a fully written folder as the view ``name``.

    The view selects from one of two blue/green tables. The standby table is updated before the view switches
    to it, so readers see either the complete old state or the complete new state.
    """
    active_table = get_backing_table(spark, name)
    _drop_external_table(spark, _get_standby_table(name, active_table))
    _create_table(
        spark, _get_standby_table(name, active_table), path, file_format, schema
    )
    _switch_view(spark, name, active_table, partial(_select_all_rows, schema))


def _get_table_state(spark: SparkSession, name: str | None) -> dict:
    """Return the layout and version of a backing table's last completed sync, or an empty dict if unknown."""
    if name is None or not spark.catalog.tableExists(_quote_identifier(name)):
        return {}
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(name)}").collect()
    )
    return json.loads(properties.get(_STATE_PROPERTY, "{}"))


def _set_table_state(spark: SparkSession, name: str, **state: object) -> None:
    state_literal = quote_sql_string(json.dumps(state))
    spark.sql(
        f"ALTER TABLE {_quote_identifier(name)} SET TBLPROPERTIES ('{_STATE_PROPERTY}' = {state_literal})"
    )


def _alter_partitions(
    spark: SparkSession, name: str, action: str, separator: str, clauses: Iterable[str]
) -> None:
    clauses = iter(clauses)
    while chunk := list(islice(clauses, _PARTITIONS_PER_STATEMENT)):
        spark.sql(
            f"ALTER TABLE {_quote_identifier(name)} {action} {separator.join(chunk)}"
        )


def publish_table(
    table: StoredTable, name: str, view: ViewQueryBuilder | None = None
) -> None:
    """Atomically publish a table's latest commit as the view ``name``, like :func:`publish_folders`.

    Partition pruning works through the view. Only partitions that changed since the standby table was last
    active are synced to the catalog, and nothing is synced if the view is up to date. If appends left several
    folders in a partition, each is registered as a sub-partition that the view hides. A custom ``view`` can select
    among stored row versions, so publishing never requires a rewrite.
    """
    spark, head = table.spark, table.head
    if not (table.partition_by or view):
        publish_folders(
            spark, name, table.single_location(), table.file_format, table.schema
        )
        return
    partition_by_load = view is not None or len(table.partitions()) < len(head.folders)
    partition_columns = list(
        filter(None, [partition_by_load and "load", table.partition_by])
    )
    layout = [table.location(), table.file_schema.simpleString(), partition_by_load]
    active_table = get_backing_table(spark, name)
    view = view or partial(_select_with_full_partition_values, table)
    target_state = {
        "layout": layout,
        "version": head.version,
        "view": zlib.crc32(view(name).encode()),
    }
    if _get_table_state(spark, active_table) == target_state:
        return

    def build_partition_spec(folder: str) -> str:
        values = [
            quote_sql_string(partition_value(segment) or NULL_PARTITION)
            for segment in folder.split("/")[-len(partition_columns) :]
        ]
        return f"PARTITION ({', '.join(f'{quoted(column)} = {value}' for column, value in zip(partition_columns, values))})"

    standby_table, registered_folders = _get_standby_table(name, active_table), set()
    state = _get_table_state(spark, standby_table)
    if state.get("layout") == layout and 0 < state["version"] <= head.version:
        registered_folders = set(table.commit_at(state["version"]).folders)
        _set_table_state(spark, standby_table)
    else:
        _drop_external_table(spark, standby_table)
        schema = (
            schema_of(table.file_schema, load="string")
            if partition_by_load
            else table.file_schema
        )
        _create_table(
            spark,
            standby_table,
            table.location(),
            table.file_format,
            schema,
            *partition_columns,
            **table.read_options,
        )
    _alter_partitions(
        spark,
        standby_table,
        "DROP",
        ", ",
        map(build_partition_spec, sorted(registered_folders.difference(head.folders))),
    )
    add_clauses = [
        f"{build_partition_spec(f)} LOCATION {quote_sql_string(table.location(f))}"
        for f in head.folders
        if f not in registered_folders
    ]
    _alter_partitions(spark, standby_table, "ADD", " ", add_clauses)
    _set_table_state(spark, standby_table, **target_state)
    _switch_view(spark, name, active_table, view)


def list_partitions(spark: SparkSession, table_name: str) -> list[str | None]:
    """Return the partition values registered in the catalog for a table."""
    return [
        partition_value(row[0])
        for row in spark.sql(
            f"SHOW PARTITIONS {_quote_identifier(table_name)}"
        ).collect()
    ]
