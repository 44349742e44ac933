"""Schema discovery and bookmarked incremental scans for a raw zone of JSON objects."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cdcflow.campaigns import SOURCE_TABLES
from cdcflow.functions import json_trees
from cdcflow.functions.counts import total
from cdcflow.functions.identity import raw_table_name
from cdcflow.functions.json_text import is_json_object
from cdcflow.functions.names import quote_sql_string
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import latest_by_key, top_per_key
from cdcflow.session import materialize, scratch, run_concurrently
from cdcflow.sources.bookmarks import ENTRY_SCHEMA, unread_objects
from cdcflow.sources.catalog import JSON_TEXT_SUFFIX, publish_table
from cdcflow.sources.raw_objects import OBJECT_SCHEMA
from cdcflow.sources.tables import Commit, KeyedTable, StoredTable
from cdcflow.specs import schema_of

logger = logging.getLogger(__name__)

# Schemas are held in memory and in the catalog, so by default keep only the most frequent paths within these limits.
MAX_SCHEMA_PATHS = 2_000
MAX_SCHEMA_DEPTH = 32
OVERFLOW = "_overflow"

_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
}
_STRING_ARRAY = ArrayType(StringType())
_PATH_COUNTS_SCHEMA = schema_of(
    table_name="string", steps=_STRING_ARRAY, kinds=_STRING_ARRAY, count="bigint"
)
_FIELDS_SCHEMA = schema_of(
    table_name="string", field_path="string", field_type="string", object_count="bigint"
)


def count_paths(shapes: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Count objects per path and set of JSON types by applying the changes in ``shapes`` to ``previous_counts``.

    ``shapes`` has one row per object, with a ``sign`` of 1 if it was added and -1 if it was removed.
    """
    deltas = shapes.groupBy("table_name", "shape").agg(F.sum("sign").alias("count"))
    paths = deltas.select(
        "table_name",
        F.inline(F.from_json("shape", json_trees.PLAIN_SHAPE_SCHEMA)),
        "count",
    )
    merged = (
        paths.union(previous_counts)
        .groupBy("table_name", "steps", "kinds")
        .agg(F.sum("count").alias("count"))
    )
    return merged.where(F.col("count") != 0)


def discover_fields(path_counts: DataFrame) -> DataFrame:
    """Return the field paths of each ``table_name`` with their inferred types and non-null object counts.

    Integers mixed with other numbers widen to ``double``. Other type conflicts and all-null fields fall back to
    ``string``, and paths nested under a string field are excluded. ``steps`` holds the segments of ``field_path``.
    """
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds"))))
    field_type = (
        F.when(F.size(types) == 1, types[0])
        .when(types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    fields = materialize(
        path_counts.groupBy(
            "table_name", F.array_join("steps", "").alias("field_path")
        ).agg(
            field_type.alias("field_type"),
            total(F.when(F.size("kinds") > 0, F.col("count"))).alias("object_count"),
            F.min("steps").alias("steps"),
        )
    )
    ancestors = F.transform(
        F.slice("steps", 2, F.size("steps")),
        lambda _, i: F.array_join(F.slice("steps", 1, i + 1), ""),
    )
    string_fields = fields.where(F.col("field_type") == "string").select(
        "table_name", F.col("field_path").alias("ancestor")
    )
    field_ancestors = fields.select(
        "table_name", "field_path", F.explode(ancestors).alias("ancestor")
    )
    excluded_fields = join_on(
        field_ancestors, string_fields, ["table_name", "ancestor"], "left_semi"
    )
    return join_on(
        fields,
        excluded_fields.drop("ancestor"),
        ["table_name", "field_path"],
        "left_anti",
    )


def schema_paths(schema: DataType, path: str = "") -> list[str]:
    """List the paths of all columns and nested fields in a schema."""
    if isinstance(schema, ArrayType):
        children = {path + json_trees.LIST_PATH_SEGMENT: schema.elementType}
    else:
        fields = schema if isinstance(schema, StructType) else []
        children = {
            f"{path}.{field.name}" if path else field.name: field.dataType
            for field in fields
        }
    return [
        field_path
        for name, dtype in children.items()
        for field_path in (name, *schema_paths(dtype, name))
    ]


def schema_from_fields(fields: Iterable[Row]) -> StructType:
    """Build a Spark schema from one table's discovered fields.

    Column names are case-insensitive, so when attributes differ only in case, the most frequent one is used.
    """
    children: dict[tuple[str, ...], list[Row]] = defaultdict(list)
    for field in sorted(
        fields, key=lambda field: (-field.object_count, field.field_path)
    ):
        children[tuple(field.steps[:-1])].append(field)

    def build_struct(path: tuple[str, ...]) -> StructType:
        struct_fields: dict[str, StructField] = {}
        for child in children[path]:
            name = child.steps[-1][1:] if path else child.steps[-1]
            struct_fields.setdefault(
                name.lower(), StructField(name, resolve_type(child))
            )
        return StructType([struct_fields[key] for key in sorted(struct_fields)])

    def resolve_type(field: Row) -> DataType:
        child_fields = children[tuple(field.steps)]
        if field.field_type == "array":
            return ArrayType(
                resolve_type(child_fields[0]) if child_fields else StringType()
            )
        if field.field_type == "struct":
            return build_struct(tuple(field.steps)) if child_fields else StringType()
        return _SCALAR_TYPES[field.field_type]

    return build_struct(())


def _filter_known_tables(objects: DataFrame) -> DataFrame:
    with_table_name = objects.withColumn(
        "table_name", raw_table_name("object_key", SOURCE_TABLES)
    )
    return with_table_name.where(F.col("table_name").isNotNull())


class Crawler:
    """Loads raw objects into one dataset per folder and registers each with the merged schema of its objects.

    Only new or modified objects are parsed. Their paths are added to the stored counts, and the paths of
    superseded or deleted versions are subtracted, so an incremental crawl gives the same result as a full crawl.

    A schema has at most ``max_paths`` paths of up to ``max_depth`` segments, and no two that differ only in case.
    No data is lost: excluded paths are listed in ``left_out``, and the attributes that contain them are available in
    the variant column ``_overflow``. Each table also has a companion ``<table>_json`` with every ``body`` as text.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_paths: int = MAX_SCHEMA_PATHS,
        max_depth: int = MAX_SCHEMA_DEPTH,
    ):
        self.spark = spark
        self.max_paths = max_paths
        self.max_depth = max_depth
        schema = schema_of(
            ENTRY_SCHEMA, body="string", shape="string", table_name="string"
        )
        self.objects = KeyedTable(
            spark, root, schema, ["object_key"], ["run_no"], partition_by="table_name"
        )
        self.left_out = StoredTable(spark, f"{root}/left_out", _FIELDS_SCHEMA)
        # The objects table's commit records the current folders of these two tables, so all three update atomically.
        self._counts = StoredTable(spark, f"{root}/path_counts", _PATH_COUNTS_SCHEMA)
        self._fields = StoredTable(
            spark, f"{root}/fields", schema_of(_FIELDS_SCHEMA, steps=_STRING_ARRAY)
        )

    def crawl(self, objects: DataFrame, database: str) -> DataFrame:
        """Register or update the tables in ``database`` from all objects in a zone, and return all their fields."""
        stored = self.objects.read()
        with unread_objects(
            _filter_known_tables(objects), stored if self.objects.exists else None, True
        ) as changed:
            if changed is not None:
                self._take_in(_filter_known_tables(changed))
        fields = self._fields.read_folders(self.objects.head.notes["fields"])
        self._register(fields, database)
        return fields.drop("steps")

    def _take_in(self, changed: DataFrame) -> None:
        base = self.objects.head
        parsed = changed.withColumns(
            {
                "shape": json_trees.infer_plain_shape(F.col("body")),
                "run_no": F.lit(base.version + 1),
            }
        )
        added_folders = self.objects.stage(
            latest_by_key(parsed, ["object_key"], ["modified_at"])
        )
        incoming = self.objects.read_folders(added_folders)
        superseded = join_on(
            self.objects.versions(),
            incoming.select("object_key"),
            ["object_key"],
            "left_semi",
        )
        shapes = incoming.withColumn("sign", F.lit(1)).union(
            self.objects.latest(superseded).withColumn("sign", F.lit(-1))
        )
        count_folders = self._counts.stage(
            count_paths(shapes, self._counts.read_folders(base.notes.get("counts", [])))
        )
        with scratch(self.spark):
            field_folders = self._fields.stage(
                discover_fields(self._counts.read_folders(count_folders))
            )
        has_old_versions = self.objects.has_increments or not superseded.isEmpty()
        self.objects.commit(
            base,
            base.folders,
            added_folders,
            increments=int(has_old_versions),
            counts=count_folders,
            fields=field_folders,
        )
        self.objects.tidy()

    def _register(self, fields: DataFrame, database: str) -> None:
        candidates = fields.where(
            (F.size("steps") <= self.max_depth)
            & (F.lower(F.col("steps")[0]) != OVERFLOW)
        )
        frequency_order = [F.desc("object_count"), F.size("steps"), "field_path"]
        top_fields = top_per_key(
            candidates, ["table_name"], frequency_order, self.max_paths, "place"
        )
        field_rows, excluded_count = run_concurrently(
            self.spark, top_fields.collect, fields.count
        )
        schemas, is_registered = {}, F.lit(False)
        for spec in SOURCE_TABLES:
            table_fields = [
                field for field in field_rows if field.table_name == spec.name
            ]
            schemas[spec.name] = (
                schema_from_fields(table_fields) or spec.attribute_schema
            )
            paths = sorted(
                {field.field_path for field in table_fields}
                & set(schema_paths(schemas[spec.name]))
            )
            is_registered |= (F.col("table_name") == spec.name) & F.col(
                "field_path"
            ).isin(paths)
            excluded_count -= len(paths)

        incomplete_columns = {}
        if excluded_count:
            logger.warning(
                "%d paths have no column; read them from %s", excluded_count, OVERFLOW
            )
            excluded_fields = fields.where(~is_registered)
            attribute = F.col("steps")[0]
            self.left_out.replace(excluded_fields)
            column = F.when(
                attribute.isin(
                    [name for schema in schemas.values() for name in schema.names]
                ),
                attribute,
            )
            incomplete_columns = dict(
                excluded_fields.groupBy("table_name")
                .agg(F.collect_set(column))
                .collect()
            )
        elif self.left_out.head.folders:
            self.left_out.commit(self.left_out.head, [], [])
        views = {
            name + JSON_TEXT_SUFFIX: partial(self._bodies, name) for name in schemas
        }
        views |= {
            name: partial(self._typed, name, schema, incomplete_columns.get(name))
            for name, schema in schemas.items()
        }
        tasks = [
            partial(publish_table, self.objects, f"{database}.{name}", view)
            for name, view in views.items()
        ]
        run_concurrently(self.spark, *tasks)

    def _bodies(self, table_name: str, source_sql: str) -> str:
        """Build SQL that selects the bodies of a table's current, valid objects."""
        query = f"SELECT * FROM {source_sql} WHERE table_name = '{table_name}'"
        if self.objects.has_increments:
            row_number = (
                "row_number() OVER (PARTITION BY object_key ORDER BY run_no DESC)"
            )
            query = f"SELECT * FROM (SELECT *, {row_number} AS place FROM ({query})) WHERE place = 1"
        return f"SELECT body FROM ({query}) WHERE shape IS NOT NULL"

    def _typed(
        self,
        table_name: str,
        schema: StructType,
        incomplete_columns: list[str] | None,
        source_sql: str,
    ) -> str:
        """Build SQL that parses objects into columns, with any attributes not fully covered in ``_overflow``."""
        bodies_sql = self._bodies(table_name, source_sql)
        parsed_sql = f"SELECT body, from_json(body, {quote_sql_string(schema.toDDL())}) AS item FROM ({bodies_sql})"
        if incomplete_columns is None:
            return f"SELECT item.* FROM ({parsed_sql})"
        complete_columns = ", ".join(
            quote_sql_string(name)
            for name in schema.names
            if name not in incomplete_columns
        )
        attributes = "CAST(try_parse_json(body) AS map<string, variant>)"
        overflow_map = f"map_filter({attributes}, (name, value) -> NOT array_contains(array({complete_columns}), name))"
        return f"SELECT item.*, to_variant_object({overflow_map}) AS {OVERFLOW} FROM ({parsed_sql})"

    def unreadable(self) -> DataFrame:
        """Return the key and body of each raw object that is not a single valid JSON object."""
        return (
            self.objects.read()
            .where("shape IS NULL AND modified_at IS NOT NULL")
            .select("object_key", "body")
        )


@dataclass(frozen=True)
class PendingScan:
    """A run whose rows are staged but not yet committed to the intake table."""

    base: Commit
    folders: list[str]


class IntakeTable:
    """An append-only table of raw objects in which each run adds only objects that no committed run has read.

    The stored keys and timestamps serve as the bookmark, so an interrupted run has no effect. Late-arriving objects
    are picked up regardless of their modification time, and modified objects are ingested again.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = schema_of(
            OBJECT_SCHEMA,
            run_no="int",
            table_name="string",
            body_bytes="bigint",
            parsed="boolean",
        )
        self.table = StoredTable(spark, root, schema)

    def prepare(self, objects: DataFrame, until: datetime | None = None) -> PendingScan:
        base = self.table.head
        candidates = _filter_known_tables(
            objects
            if until is None
            else objects.where(F.col("modified_at") < F.lit(until))
        )
        bookmark = latest_by_key(
            self.table.read().select(*ENTRY_SCHEMA.names),
            ["object_key"],
            ["run_no", "modified_at"],
        )
        metadata_columns = {
            "run_no": F.lit(base.notes.get("run_no", 0) + 1),
            "body_bytes": F.octet_length("body").cast("bigint"),
            "parsed": is_json_object(F.col("body")),
        }
        with unread_objects(candidates, bookmark if base.folders else None) as changed:
            return PendingScan(
                base,
                (
                    []
                    if changed is None
                    else self.table.stage(changed.withColumns(metadata_columns))
                ),
            )

    def commit(self, scan: PendingScan) -> None:
        self.table.commit(
            scan.base,
            scan.base.folders,
            scan.folders,
            run_no=scan.base.notes.get("run_no", 0) + 1,
        )
        self.table.tidy()

    def run(self, objects: DataFrame, until: datetime | None = None) -> None:
        """Ingest the objects modified before ``until`` that no committed run has read."""
        self.commit(self.prepare(objects, until))
