"""A merge-on-read replica of a source table. Changes and repairs are append-only; readers pick the latest version.

Deletes are recorded as *tombstones*: rows with the item's key and ``created_at``, flagged ``deleted``. A tombstone or
repaired item inherits the version of the row it replaces, plus a ``revision``. It therefore supersedes that row, even
when the feed is replayed, and is itself superseded by any later change.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.campaigns import PROGRESS_SPEC
from cdcflow.functions.identity import object_key
from cdcflow.operators.changes import (
    ARRIVAL_ORDER,
    extract_changes,
    drop_already_stored,
    extract_writes,
)
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import latest_by_key
from cdcflow.plans.layout import (
    INDEX,
    PART,
    SEEN,
    Layout,
    Part,
    default_buckets,
    mixed_parts,
)
from cdcflow.session import cached
from cdcflow.sources.catalog import publish_table
from cdcflow.sources.files import write_partitioned
from cdcflow.sources.tables import Commit, KeyedTable
from cdcflow.specs import TableSpec, schema_of

# How a replica applies the change feed:
#
#   faithful  Converges to the source. Items keep their primary key, the highest seq wins, and deletes are applied.
#             Records without a seq count as older than those with one, and among them the last arrival wins.
#   raw       Matches the raw zone: one item per user and created_at, the last arrival wins, and deletes are ignored.
#   objects   Like raw, but keyed by the object key string, on which two (user, created_at) pairs can collide.
Rules = Literal["faithful", "raw", "objects"]
RawFormat = Literal["parquet", "json"]

LINEAGE_COLUMNS = ["object_key", *ARRIVAL_ORDER]

_ORDER_COLUMNS = ["run_no", "seq", *ARRIVAL_ORDER]
_METADATA_SCHEMA = schema_of(
    arrival_no="bigint",
    record_pos="int",
    seq="bigint",
    run_no="int",
    revision="int",
    deleted="boolean",
)


def is_live() -> Column:
    return ~F.col("deleted").eqNullSafe(True)


def _rename_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns and nested fields by position to match ``schema``, which must have the same structure."""
    pairs = zip(df.columns, schema, strict=True)
    return df.selectExpr(
        *[
            f"CAST({old} AS {new.dataType.simpleString()}) AS {new.name}"
            for old, new in pairs
        ]
    )


class Replica(KeyedTable):
    """A replica of a source table. Applying batches is idempotent and order-independent.

    JSON files use the source's attribute names and include each item's object key. Progress is partitioned as
    described in :mod:`cdcflow.plans.layout`. The first commit fixes the rules, format and number of ``buckets``.
    A replica that is only ever read in full is cheaper to maintain with ``partitioned=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        rules: Rules = "faithful",
        file_format: RawFormat = "parquet",
        buckets: int | None = None,
        partitioned: bool = True,
    ):
        keys = {
            "faithful": spec.keys,
            "raw": spec.object_keys,
            "objects": ["object_key"],
        }[rules]
        super().__init__(spark, root, spec.schema, keys, [*_ORDER_COLUMNS, "revision"])
        notes = self.head.notes
        if notes.get("rules", rules) != rules:
            raise ValueError(
                f"The table at {root} is kept by {notes['rules']} rules, and different rules don't mix"
            )
        self.spec = spec
        self.rules = rules
        self.file_format = notes.get("format", file_format)
        self.layout = Layout(
            notes.get("buckets", buckets or default_buckets(spark)), rules == "objects"
        )
        self.partition_by = notes.get(
            "partition_by", PART if spec is PROGRESS_SPEC and partitioned else None
        )
        self.is_indexed = bool(self.partition_by) and rules == "faithful"

        key = (
            schema_of(object_key="string")
            if rules == "objects" or self.file_format == "json"
            else []
        )
        part = schema_of(**{PART: "string"}) if self.partition_by else []
        item = spec.attribute_schema if self.file_format == "json" else spec.schema
        self.schema, self._file_schema = (
            schema_of(key, data, _METADATA_SCHEMA, part) for data in (spec.schema, item)
        )
        self._identity = list(dict.fromkeys([*keys, *spec.keys, "created_at"]))

    @property
    def file_schema(self) -> StructType:
        return self._file_schema

    # Reads

    def parts(self, months: Collection[str] | None = None) -> set[str]:
        """Return the partitions that hold items, optionally limited to the given ``months``."""
        partitions = {
            name for name in self.partitions() if not name.startswith((INDEX, SEEN))
        }
        return (
            partitions
            if months is None
            else {name for name in partitions if Part.of(name).month in months}
        )

    def parts_of_users(self, buckets: Collection[str]) -> set[str]:
        """Return the partitions that may hold items of the users in these buckets."""
        partitions = self.parts()
        return {
            name for name in partitions if Part.of(name).bucket in buckets
        } | mixed_parts(partitions)

    def _rankings(self, aliases: dict[str, str]) -> list[str]:
        """Build SQL window expressions, using column ``aliases``, that rank current rows 1 when applied in order.

        The feed yields one row per key. An export may have several items per raw-zone key, which are kept together.
        """
        keys = [aliases[key] for key in self.keys]
        if self.is_indexed:
            # Keep a tombstone for each of an item's previous created_at values, so each can be read independently.
            created_at = f"if({PART} LIKE '{INDEX}%', NULL, {aliases['created_at']})"
            keys += [PART, created_at, f"if({PART} = '{SEEN}', seq, NULL)"]
        order_by = ", ".join(f"{column} DESC NULLS LAST" for column in self.version)
        if self.is_indexed or not self.partition_by:
            return [
                f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
            ]
        export_keys = [
            f"if(arrival_no IS NULL OR revision IS NOT NULL, {aliases[key]}, NULL)"
            for key in self.spec.keys
        ]
        return [
            f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})",
            f"row_number() OVER (PARTITION BY {', '.join(keys + export_keys)} ORDER BY revision)",
        ]

    def latest(self, df: DataFrame) -> DataFrame:
        for ranking in self._rankings({name: name for name in self.schema.names}):
            df = (
                df.selectExpr("*", f"{ranking} AS _place")
                .where("_place = 1")
                .drop("_place")
            )
        return df

    def current(
        self, parts: set[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest rows and tombstones in ``parts`` that pass a filter on key, user or ``created_at``.

        Where those columns are the same in all versions of a row, ``filter_fn`` is applied before the shuffle.
        """
        mixed_partitions = mixed_parts(parts)
        df = filter_fn(self.versions(parts - mixed_partitions))
        df = self.latest(df) if self.has_increments else df
        return (
            df.union(filter_fn(self.read(mixed_partitions))) if mixed_partitions else df
        )

    def live(self, *extra_columns: str) -> DataFrame:
        """Return the current items. In a ``faithful`` replica, each has the ``seq`` of its last write, if any."""
        df = self.read(self.parts() if self.partition_by else None)
        return df.where(is_live()).select(*self.spec.columns, "seq", *extra_columns)

    def live_in(
        self, months: Collection[str], condition: Column, *extra_columns: str
    ) -> DataFrame:
        """Return the current items that match a condition on ``created_at``, scanning only the given ``months``."""
        current_df = self.current(self.parts(months), lambda df: df.where(condition))
        return current_df.where(is_live()).select(*self.spec.columns, *extra_columns)

    def lookup(self, users_df: DataFrame) -> DataFrame:
        """Return the current items, as stored, for each given ``user_id``, scanning only those users' buckets."""
        ids_df = users_df.select("user_id").distinct()
        parts = self.parts_of_users(self.layout.buckets_of(users_df))
        return self.current(
            parts, lambda df: join_on(df, ids_df, ["user_id"], "left_semi")
        ).where(is_live())

    def index(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Return all stored index entries for these buckets, including superseded ones."""
        return self.versions(
            f"{INDEX}.{n}"
            for n in (range(self.layout.buckets) if buckets is None else buckets)
        )

    def publish(self, name: str) -> None:
        """Register a view of the current items over the existing files. Key filters on it still prune partitions."""
        aliases = dict(zip(self.schema.names, self.file_schema.names, strict=True))
        projection = ", ".join(
            aliases[column]
            for column in (*LINEAGE_COLUMNS, *self.spec.columns)
            if column in aliases
        )

        def build_view_sql(source_table: str) -> str:
            query = f"SELECT * FROM {source_table}"
            if self.partition_by:
                query += f" WHERE {PART} NOT LIKE '{INDEX}%' AND {self.layout.invariant(aliases['user_id'])}"
            for ranking in self._rankings(aliases) if self.has_increments else []:
                query = f"SELECT * EXCEPT (_place) FROM (SELECT *, {ranking} AS _place FROM ({query})) WHERE _place = 1"
            return f"SELECT {projection} FROM ({query}) WHERE deleted IS NOT TRUE"

        publish_table(self, name, build_view_sql)

    # Writes

    def updates(self, decoded: DataFrame) -> DataFrame:
        """Extract the changes that this table needs to store from a decoded feed."""
        if self.rules != "faithful":
            return extract_writes(decoded, self.spec).select(
                *self.spec.columns, "seq", *ARRIVAL_ORDER
            )
        changes_df = extract_changes(decoded, self.spec).select(
            *self.spec.columns, "seq", *ARRIVAL_ORDER, "deleted"
        )
        synced_to = self.head.notes.get("synced_to")
        return (
            changes_df
            if synced_to is None
            else changes_df.where(F.col("seq") > synced_to)
        )

    def apply(self, decoded: DataFrame) -> None:
        self.upsert(self.updates(decoded))

    def upsert(
        self, df: DataFrame, batch: str | None = None, run_no: int | None = None
    ) -> None:
        """Upsert :meth:`updates` once per ``batch``. A higher ``run_no`` wins regardless of arrival order."""
        if self.has_batch(batch):
            return
        if self.is_indexed:
            with cached(self.padded(df).drop(PART)) as changes_df:
                self._add(self._indexed_changes(changes_df), batch)
        elif self.rules == "faithful":
            # Keep every change so that replayed duplicates can be detected.
            self._add(
                join_on(df, self.versions().select("seq"), ["seq"], "left_anti"),
                batch,
                increments=1,
            )
        else:
            run_no = run_no or self.head.notes.get("run_no")
            prepared_df = self.as_stored(
                df.drop("seq").withColumn("run_no", F.lit(run_no).cast("int"))
            )
            self._add(
                latest_by_key(prepared_df, self.keys, ARRIVAL_ORDER),
                batch,
                run_no=run_no,
            )

    def _indexed_changes(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows to append: changes newer than the index, plus tombstones for moved or deleted items."""
        min_seq, buckets = changes_df.agg(
            F.min("seq"), F.collect_set(self.layout.user_bucket())
        ).collect()[0]
        index_df = join_on(
            self.index(buckets),
            changes_df.select(*self.keys).distinct(),
            self.keys,
            "left_semi",
        )
        index_df = latest_by_key(index_df, self.keys, self.version)
        unseen_df = drop_already_stored(
            changes_df, self.versions([SEEN]), ["seq"], min_seq
        )

        previous = index_df.select(
            *self.keys, F.struct(*changes_df.columns).alias("former")
        )
        joined_df = join_on(
            latest_by_key(unseen_df, self.keys, self.version),
            previous,
            self.keys,
            "left",
        )
        previous = F.col("former")
        is_newer = F.struct(*self.version) > F.struct(
            *[previous[column].alias(column) for column in self.version]
        )
        was_live = previous.isNotNull() & ~previous["deleted"].eqNullSafe(True)
        needs_tombstone = was_live & (
            F.col("deleted") | ~previous["created_at"].eqNullSafe(F.col("created_at"))
        )
        tombstone = previous.withField("deleted", F.lit(True)).withField(
            "revision", F.lit(self._revision())
        )
        change = F.struct(*changes_df.columns)
        output_rows = F.when(needs_tombstone, F.array(change, tombstone)).otherwise(
            F.array(change)
        )
        output_df = joined_df.where(is_newer).select(F.inline(output_rows))
        seen_seqs_df = unseen_df.where(F.col("seq").isNotNull()).select(
            "seq", F.lit(SEEN).alias(PART)
        )
        return self.as_stored(output_df).union(self.padded(seen_seqs_df))

    def overwrite(self, objects_df: DataFrame, run_no: int) -> None:
        """Store raw objects as items or tombstones, superseding rows from earlier runs with the same keys."""
        latest_df = latest_by_key(objects_df, ["object_key"], ["modified_at"])
        self._add(
            latest_df.withColumns(
                {"run_no": F.lit(run_no), "revision": F.lit(self._revision())}
            ),
            run_no=run_no,
        )

    def revise(
        self, current_df: DataFrame, replacement_df: DataFrame, **notes: Any
    ) -> None:
        """Replace the rows in ``current_df`` with the items in ``replacement_df`` in a single commit.

        ``current_df`` must contain all the latest rows and tombstones for every key in either DataFrame.
        """
        revision = self._revision()
        versions_df = current_df.select(*self.keys, *_ORDER_COLUMNS).distinct()
        tombstones_df = current_df.where(is_live()).select(
            *self._identity, *_ORDER_COLUMNS, F.lit(True).alias("deleted")
        )
        df = self._with_object_key(replacement_df).drop(*_METADATA_SCHEMA.names, PART)
        df = join_on(df, versions_df, self.keys, "left", match_nulls=True).withColumn(
            "revision", F.lit(revision + 1)
        )
        self._add(
            df.unionByName(tombstones_df.withColumn("revision", F.lit(revision)), True),
            **notes,
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        super().replace(self.as_stored(df), **notes)

    def _revision(self) -> int:
        """Return a revision higher than any stored one. The following number is also free to use."""
        return 2 * self.head.version + 1

    def _add(self, df: DataFrame, batch: str | None = None, **notes: Any) -> None:
        notes = {"increments": int(bool(self.head.folders))} | notes
        self.append_once(self.as_stored(df), batch or uuid.uuid4().hex, **notes)

    # Storage

    def _with_object_key(self, df: DataFrame) -> DataFrame:
        is_missing = (
            "object_key" in self.schema.names and "object_key" not in df.columns
        )
        return df.withColumn("object_key", object_key(self.spec)) if is_missing else df

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the storage schema and add index entries. A feed delete yields only an index entry."""
        padded_df = self.padded(self._with_object_key(df))
        if PART in df.columns or not self.partition_by:
            return padded_df
        if not self.is_indexed:
            return padded_df.withColumn(PART, self.layout.item_part())
        item_partition = F.when(
            is_live() | F.col("revision").isNotNull(), self.layout.item_part()
        )
        exploded_df = padded_df.withColumn(
            PART, F.explode(F.array(item_partition, self.layout.index_part()))
        )
        payload_columns = set(self.schema.names).difference(
            self._identity, _METADATA_SCHEMA.names, [PART]
        )
        payload_exprs = {
            name: F.when(~F.col(PART).startswith(INDEX), F.col(name))
            for name in payload_columns
        }
        return exploded_df.where(F.col(PART).isNotNull()).withColumns(payload_exprs)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        df = super().read_folders(folders)
        return _rename_to_schema(df, self.schema) if self.file_format == "json" else df

    def _write(self, df: DataFrame, path: str) -> None:
        is_json = self.file_format == "json"
        df = _rename_to_schema(df, self.file_schema) if is_json else df
        if self.partition_by:
            # Sorting enables Parquet data skipping, so a read of a few days skips most of the month.
            sort_by = None if is_json else "created_at"
            write_partitioned(
                df, path, self.file_format, PART, sort_by=sort_by, **self._codec()
            )
        else:
            super()._write(df, path)

    def commit(
        self, base: Commit, kept: Sequence[str], added: Sequence[str], **notes: Any
    ) -> None:
        settings = {
            "rules": self.rules,
            "format": self.file_format,
            "buckets": self.layout.buckets,
        }
        super().commit(
            base, kept, added, partition_by=self.partition_by, **settings | notes
        )
