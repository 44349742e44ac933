"""Source-side jobs: bulk load keyed tables and generate change feeds and exports from tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import ITEM_KEY_COLUMNS
from cdcflow.functions.identity import object_key
from cdcflow.functions.images import count_nulls, encode_image
from cdcflow.functions.json_text import item_to_json
from cdcflow.operators.changes import DELETE_EVENT
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import first_by_key, split_by_key_validity, diff_snapshots
from cdcflow.operators.ordered import range_partition_id, with_window_columns
from cdcflow.sources.datasets import puts_schema
from cdcflow.sources.feed import BATCH_SCHEMA, pack_batches
from cdcflow.sources.tables import KeyedTable, SplitTable, StoredTable
from cdcflow.specs import TableSpec, schema_of

EXPORTED, WITHOUT_KEY = "objects", "without_key"


@dataclass(frozen=True)
class Load:
    """Puts with a ``seq`` that orders them across all of a table's loads, plus the metadata to commit with them."""

    puts: DataFrame
    notes: dict[str, Any]


class SourceTable:
    """A keyed table populated by bulk loads of *puts*: full-item writes ordered by ``put_no``.

    Within a load the highest ``put_no`` wins, and a later load overrides an earlier one regardless of ``put_no``.
    Loads are idempotent: each is identified by its ``load_id``, which defaults to a content hash. The table is
    created on first write.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spec = spec
        item_schema = schema_of(puts_schema(spec), seq="bigint")
        self.items = KeyedTable(spark, f"{root}/items", item_schema, spec.keys, ["seq"])
        rejected_schema = schema_of(item_schema, bad_column="string", reason="string")
        self.refused = KeyedTable(
            spark, f"{root}/refused", rejected_schema, ["seq"], ["seq"]
        )

    def restore(self, export: DataFrame) -> None:
        """Overwrite the table from an export with one row per key. Any put takes precedence over these rows."""
        self.items.replace(export, shifts={})

    def read(self) -> DataFrame:
        """Return the items, each with the ``put_no`` that wrote it."""
        return self.items.read().drop("seq")

    def in_order(self, puts: DataFrame, load_id: str | None = None) -> Load:
        """Assign ``seq`` as ``put_no`` plus the offset needed to order this load after all previous loads."""
        content_hash = F.sum(
            F.xxhash64(*puts_schema(self.spec).names).cast("decimal(38)")
        )
        digest, min_put_no, max_put_no = puts.agg(
            content_hash, F.min("put_no"), F.max("put_no")
        ).collect()[0]
        metadata = self.items.head.notes
        load_id = load_id or str(digest)
        offsets = metadata.get("shifts", {})
        last_seq = metadata.get("last_seq")
        if max_put_no is not None and load_id not in offsets:
            offsets = offsets | {
                load_id: 0 if last_seq is None else max(last_seq + 1 - min_put_no, 0)
            }
            last_seq = max_put_no + offsets[load_id]
        sequenced_puts = puts.withColumn(
            "seq", F.col("put_no") + offsets.get(load_id, 0)
        )
        return Load(sequenced_puts, {"shifts": offsets, "last_seq": last_seq})

    def load(self, puts: DataFrame | Load, load_id: str | None = None) -> None:
        """Upsert the puts with valid keys, and store the rest in ``refused`` with the rejection reason."""
        load = puts if isinstance(puts, Load) else self.in_order(puts, load_id)
        accepted, rejected = split_by_key_validity(load.puts, self.spec.keys)
        self.refused.merge(rejected)
        self.items.merge(accepted, **load.notes)

    def changes_from(self, puts: DataFrame | Load) -> DataFrame:
        """Return the change records that loading ``puts`` would produce, skipping puts that are already applied."""
        puts = (puts if isinstance(puts, Load) else self.in_order(puts)).puts
        existing = self.items.read()
        partition_id = range_partition_id(
            puts.withColumn("put_no", F.col("seq")), "put_no"
        )
        if self.items.exists:
            existing = join_on(
                existing,
                puts.select(*self.spec.keys).distinct(),
                self.spec.keys,
                "left_semi",
            )
            applied_seqs = existing.select(
                *self.spec.keys, F.col("seq").alias("applied")
            )
            puts = join_on(puts, applied_seqs, self.spec.keys, "left").where(
                ~F.coalesce(F.col("seq") <= F.col("applied"), F.lit(False))
            )
        return put_changes(
            existing, puts.withColumn("put_no", F.col("seq")), self.spec, partition_id
        )


def _key_columns(spec: TableSpec) -> list[Column]:
    return [
        F.col(key) if key in spec.keys else F.lit(None).cast("string").alias(key)
        for key in ITEM_KEY_COLUMNS
    ]


def as_change_records(
    items: DataFrame,
    spec: TableSpec,
    event_name: Column,
    seq: Column | None = None,
    **extra: Column,
) -> DataFrame:
    """Convert items to change records with typed images. Records built from a snapshot have a null ``seq``."""
    return items.select(
        F.lit(spec.source_name).alias("source_table"),
        *_key_columns(spec),
        event_name.alias("event_name"),
        (F.lit(None) if seq is None else seq).cast("bigint").alias("seq"),
        F.when(event_name != DELETE_EVENT, encode_image(spec.fields)).alias(
            "new_image"
        ),
        *[value.alias(name) for name, value in extra.items()],
    )


def put_changes(
    existing: DataFrame,
    puts: DataFrame,
    spec: TableSpec,
    partition_id: Column | None = None,
) -> DataFrame:
    """Return one change record per put that modifies the table, with ``put_no`` as its ``seq``.

    Each put is compared with the item's previous version: INSERT if there was none, MODIFY if it
    differs, and no record if it is unchanged. Puts with invalid keys are skipped and the rest are deduplicated.
    """
    partition_id = (
        range_partition_id(puts, "put_no") if partition_id is None else partition_id
    )
    accepted = first_by_key(
        split_by_key_validity(puts, spec.keys)[0], ["put_no"], ["put_no"]
    )
    item = F.struct(
        *[column for column in spec.columns if column not in spec.keys]
    ).alias("item")
    timeline = accepted.select(*spec.keys, "put_no", item).unionByName(
        existing.select(*spec.keys, item), allowMissingColumns=True
    )
    with_previous = with_window_columns(
        timeline, spec.keys, ["put_no"], partition_id, previous={"before": "item"}
    )
    changes = with_previous.where(
        F.col("put_no").isNotNull() & ~F.col("item").eqNullSafe(F.col("before"))
    )
    return as_change_records(
        changes.select(*spec.keys, "put_no", "before", "item.*"),
        spec,
        F.when(F.col("before").isNull(), "INSERT").otherwise("MODIFY"),
        F.col("put_no"),
        task_count=F.array_size(spec.list_field.column),
    )


def seed_records(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Convert full tables to INSERT records. Capture accepts exactly those whose ``null_count`` is 0."""
    insert_dfs = [
        as_change_records(
            items,
            spec,
            F.lit("INSERT"),
            null_count=count_nulls(F.struct(*spec.columns), spec.fields),
        )
        for spec, items in tables.items()
    ]
    return reduce(DataFrame.unionByName, insert_dfs)


def snapshot_records(
    before: DataFrame, after: DataFrame, spec: TableSpec, **extra: Column
) -> DataFrame:
    """Return the diff between two exports as change records. ``extra`` may use the columns of ``diff_snapshots``."""
    diff = diff_snapshots(before, after, spec.keys)
    new_values = {
        column: F.col("new")[column]
        for column in spec.columns
        if column not in spec.keys
    }
    return as_change_records(
        diff.withColumns(new_values), spec, F.col("event_name"), **extra
    )


def feed_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of change batches at ``root``, in the format that capture reads."""
    return StoredTable(spark, root, BATCH_SCHEMA)


def write_feed(
    records: DataFrame,
    root: str,
    partition_id: Column | None = None,
    first_id: int | None = None,
) -> StoredTable:
    """Write change records as a feed of batches. ``partition_id`` and ``first_id`` are passed to ``pack_batches``."""
    feed = feed_table(records.sparkSession, root)
    feed.replace(pack_batches(records, partition_id, first_id=first_id))
    return feed


def rejected_puts(loads: Mapping[str, tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Return each named load's rejected puts, with the invalid key column, the reason and the attempt count."""
    rejected_dfs = [
        split_by_key_validity(puts, spec.keys)[1].select(
            F.lit(name).alias("load_name"),
            "put_no",
            *_key_columns(spec),
            "bad_column",
            "reason",
        )
        for name, (spec, puts) in loads.items()
    ]
    all_rejected = reduce(DataFrame.unionByName, rejected_dfs)
    return all_rejected.groupBy(*all_rejected.columns).agg(
        F.count("*").alias("attempts")
    )


def export_objects(items: DataFrame, spec: TableSpec, root: str) -> DataFrame:
    """Write an export as raw-zone objects and return them with the number of items sharing each object key.

    Items with colliding keys are all kept. Items with no object key go to the ``without_key`` partition.
    """
    schema = schema_of(
        [spec.schema[key] for key in spec.keys],
        object_key="string",
        body="string",
        dataset="string",
    )
    table = SplitTable(items.sparkSession, root, schema, "json", "dataset")
    objects = items.withColumns(
        {"object_key": object_key(spec), "body": item_to_json(spec)}
    )
    table.replace(
        objects.withColumn(
            "dataset",
            F.when(F.col("object_key").isNull(), WITHOUT_KEY).otherwise(EXPORTED),
        )
    )
    key_counts = objects.groupBy("object_key").agg(F.count("*").alias("key_holders"))
    return join_on(table.read([EXPORTED]), key_counts, ["object_key"]).select(
        *spec.keys, "object_key", "key_holders", "body"
    )
