"""An incrementally loaded curated table with schema evolution for new source attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from cdcflow.campaigns import (
    CAMPAIGN_SPEC,
    CURATED_COLUMNS,
    PROGRESS_SPEC,
    SOURCE_TABLES,
)
from cdcflow.functions.identity import raw_table_name
from cdcflow.functions.json_text import (
    cast_variant_strict,
    is_json_object,
    parse_plain_item,
)
from cdcflow.operators.joins import join_on
from cdcflow.operators.reshape import with_columns_evaluated_once
from cdcflow.plans.curate import CuratedTable, task_rows
from cdcflow.session import materialize
from cdcflow.sources.bookmarks import ENTRY_SCHEMA, unread_objects
from cdcflow.sources.catalog import publish_table
from cdcflow.sources.raw_objects import OBJECT_SCHEMA
from cdcflow.sources.tables import KeyedTable
from cdcflow.specs import TableSpec, schema_of

# JSON types accepted by each column type, using Spark's variant type names.
_JSON_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}
# Columns that identify a progress object's rows in the curated table. Campaign objects have only campaign_id.
_LINEAGE_COLUMNS = ["user_id", "campaign_id", "created_at"]


class Attribute(NamedTuple):
    """A ``column`` extracted from a progress item's dotted, case-sensitive ``path``. A type mismatch yields null."""

    column: str
    path: str
    type: Literal["string", "boolean", "bigint", "double"]

    def value(self, body: Column) -> Column:
        segments = self.path.split(".")
        schema = VariantType()
        for segment in reversed(segments):
            schema = StructType([StructField(segment, schema)])
        value = F.from_json(body, schema)
        for segment in segments:
            value = value[segment]
        return cast_variant_strict(value, _JSON_TYPES[self.type], self.type)


def _is_in(spec: TableSpec) -> Column:
    return F.col("object_key").startswith(spec.raw_folder)


def _parse_items(
    objects: DataFrame, spec: TableSpec, attributes: Sequence[Attribute] = ()
) -> DataFrame:
    added_columns = {
        attribute.column: attribute.value(F.col("body")) for attribute in attributes
    }
    bodies = objects.where(_is_in(spec)).select("body")
    return with_columns_evaluated_once(
        bodies, item=parse_plain_item("body", spec), **added_columns
    ).select("item.*", *added_columns)


def _build_bookmark_entries(objects: DataFrame, run_no: int) -> DataFrame:
    """Build a bookmark entry for each processed object."""
    parsed = with_columns_evaluated_once(
        objects, item=parse_plain_item("body", PROGRESS_SPEC)
    ).select("object_key", "modified_at", "item.*")
    return parsed.withColumns(
        {"run_no": F.lit(run_no), "created_at": F.nullif("created_at", F.lit(""))}
    )


def _find_stale_origins(bookmark: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the lineage keys of stored rows whose source object was modified or whose campaign is new or modified."""
    superseded = join_on(
        bookmark, new_entries.select("object_key"), ["object_key"], "left_semi"
    )
    changed_campaigns = (
        superseded.union(new_entries).where(_is_in(CAMPAIGN_SPEC)).select("campaign_id")
    )
    stale_entries = superseded.union(
        join_on(bookmark, changed_campaigns, ["campaign_id"], "left_semi")
    )
    return (
        stale_entries.where(_is_in(PROGRESS_SPEC)).select(*_LINEAGE_COLUMNS).distinct()
    )


class IncrementalTaskTable:
    """Task rows appended incrementally from raw objects. Adding objects or columns does not rewrite files.

    A modified object replaces its old rows, and a new or modified campaign replaces its users' rows; only the
    affected partitions are rewritten. Objects that match no table or are not JSON objects go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.curated = CuratedTable(spark, f"{root}/curated")
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", OBJECT_SCHEMA, ["object_key"], ["modified_at"]
        )
        # The curated table's commit records the bookmark folders, so the data and bookmark update atomically.
        entry_schema = schema_of(
            ENTRY_SCHEMA, **dict.fromkeys(_LINEAGE_COLUMNS, "string")
        )
        self._read = KeyedTable(
            spark,
            f"{root}/objects_read",
            entry_schema,
            ["object_key"],
            ["run_no", "modified_at"],
        )

    def attributes(self, new_attributes: Sequence[Attribute] = ()) -> list[Attribute]:
        """Return the previously added attributes, followed by any ``new_attributes`` not already present."""
        existing = [
            Attribute(*attribute)
            for attribute in self.curated.head.notes.get("attributes", [])
        ]
        attributes = list(dict.fromkeys([*existing, *new_attributes]))
        names = [
            name.lower()
            for name in (
                *CURATED_COLUMNS,
                *(attribute.column for attribute in attributes),
            )
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                "A column can't be added again with another name's case, path or type"
            )
        return attributes

    def append(
        self,
        objects: DataFrame,
        table_name: str,
        new_attributes: Sequence[Attribute] = (),
        until: datetime | None = None,
    ) -> None:
        """Add new columns and append unprocessed progress modified before ``until``, joined to all campaigns."""
        table = self.curated
        with table.runs.record("append") as run:
            run.step("transform")
            attributes = self.attributes(new_attributes)
            base = table.head
            table.use_added_columns(
                {attribute.column: attribute.type for attribute in attributes}
            )
            if until is not None:
                objects = objects.where(
                    _is_in(CAMPAIGN_SPEC) | (F.col("modified_at") < F.lit(until))
                )
            bookmark = (
                self._read.latest(self._read.read_folders(base.notes["read"]))
                if table.exists
                else None
            )
            with unread_objects(objects, bookmark) as pending:
                if pending is not None:
                    self._store(objects, pending, bookmark, attributes)
                elif attributes != self.attributes():
                    table.commit(base, base.folders, [], attributes=attributes)
            run.step("register output")
            publish_table(table, table_name)

    def _store(
        self,
        objects: DataFrame,
        pending: DataFrame,
        bookmark: DataFrame | None,
        attributes: list[Attribute],
    ) -> None:
        table, base = self.curated, self.curated.head
        is_valid = raw_table_name(
            "object_key", SOURCE_TABLES
        ).isNotNull() & is_json_object(F.col("body"))
        self.quarantine.merge(pending.where(~is_valid))
        bookmark_folders = self._read.stage(
            _build_bookmark_entries(pending, base.version + 1)
        )
        replaced_folders = []
        added_folders = []
        if bookmark is not None:
            new_entries = self._read.read_folders(bookmark_folders)
            stale_keys = materialize(_find_stale_origins(bookmark, new_entries))
            stale_entries = join_on(
                bookmark, stale_keys, _LINEAGE_COLUMNS, "left_semi", match_nulls=True
            )
            join_keys = ["object_key", "modified_at"]
            replaced_folders = table.folders_of(
                key
                for (key,) in stale_keys.select(table.partition_of())
                .distinct()
                .collect()
            )
            if replaced_folders:
                added_folders = table.stage(
                    join_on(
                        table.read_folders(replaced_folders),
                        stale_keys,
                        _LINEAGE_COLUMNS,
                        "left_anti",
                        True,
                    )
                )
            if not stale_keys.isEmpty():
                pending = join_on(
                    objects,
                    self._read.latest(stale_entries.union(new_entries)).select(
                        *join_keys
                    ),
                    join_keys,
                    "left_semi",
                )
        added_folders += table.stage(
            task_rows(
                _parse_items(pending, PROGRESS_SPEC, attributes),
                _parse_items(objects, CAMPAIGN_SPEC),
            )
        )
        retained_folders = sorted(set(base.folders).difference(replaced_folders))
        table.commit(
            base,
            retained_folders,
            added_folders,
            read=base.notes.get("read", []) + bookmark_folders,
            attributes=attributes,
        )
