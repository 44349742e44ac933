"""Streaming jobs for user progress: campaign totals, sessions, stalled items and review times.

Each job is a chain of streaming queries. The first parses the CDC images once and writes only the facts the job needs.
If redeliveries would affect the result, the next query deduplicates them. The last applies the facts to the stored
result, using Spark's keyed state for non-additive aggregations. A micro-batch therefore reads only its own records,
except for campaign totals, which also look up each item's previous contribution. Arbitrarily late records can still
update old results, so there is no watermark; instead, no state entry grows with stream age or with hot keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cdcflow.campaigns import (
    COMPLETED_STATES,
    IN_PROGRESS,
    ITEM_KEY_COLUMNS,
    ITEM_STATE_COLUMN,
    ITEM_TOTAL_COLUMN,
    PROGRESS_SPEC,
)
from cdcflow.functions.counts import zero_if_null, total
from cdcflow.operators.changes import decode_change_deliveries, writes
from cdcflow.operators.joins import join_on
from cdcflow.plans import activity
from cdcflow.session import cached
from cdcflow.sources.folders import Folder
from cdcflow.sources.tables import KeyedTable, StoredTable, create_empty_df
from cdcflow.specs import schema_of
from cdcflow.streaming.feed import (
    build_batch_writer,
    route_to_feeds,
    build_deduplicating_writer,
    read_feed,
    read_feed_stream,
    run_streams,
)
from cdcflow.streaming.seen import (
    RangeBits,
    get_or_create_range_bits,
    get_extra_range_bits,
)

_ITEM_KEY_SCHEMA = schema_of(user_id="string", campaign_id="string")
_MEASURE_NAMES = ["item_count", "completed_count", "reward_total"]
_MEASURES_SCHEMA = schema_of(**dict.fromkeys(_MEASURE_NAMES, "bigint"))
_DELIVERY_COLUMNS = ["source_table", "seq", "arrival_no"]

# Sentinel seq for items from the initial export, so that any change supersedes them.
_INITIAL_SEQ = -(2**63)
# Items in a seq range are hashed into this many state entries, so a late record rewrites only a small entry.
_NUM_BUCKETS = 16


class FactStream(ABC):
    """Base class for results updated incrementally through the intermediate ``facts`` feed under ``root``."""

    fact_schema: StructType
    # Checkpoint name of the final query. A different state layout uses a different name and is rebuilt from the facts.
    state_name = "state"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.range_bits: RangeBits = {}

    @abstractmethod
    def fact_writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        """Return named writers, in run order, that extract facts from records and pass them to :meth:`add_facts`."""

    @abstractmethod
    def state_writer(self, facts: DataFrame) -> DataStreamWriter:
        """Return a writer that merges a stream of facts into the stored result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def add_facts(self, facts: DataFrame, batch: str) -> None:
        route_to_feeds(
            facts.select(*self.fact_schema.names), F.lit("facts"), self.root, batch
        )

    def without_repeats(self, deliveries: DataFrame) -> dict[str, DataStreamWriter]:
        """Return writers that append deduplicated facts. The input is staged because deduplication reads it twice."""

        def write_parsed(facts: DataFrame, batch: str) -> None:
            route_to_feeds(facts, F.lit("parsed"), self.root, batch)

        parsed = read_feed_stream(self.spark, f"{self.root}/parsed", deliveries.schema)
        dedup_writer = build_deduplicating_writer(
            parsed, self.add_facts, self.range_bits
        )
        return {
            "parsed": build_batch_writer(deliveries, write_parsed),
            "facts": dedup_writer,
        }

    def run(self, feed_path: str, checkpoint: str, interval: str | None = None) -> None:
        self.range_bits = get_or_create_range_bits(
            read_feed(self.spark, feed_path), checkpoint
        )
        facts = read_feed_stream(self.spark, f"{self.root}/facts", self.fact_schema)
        writers = self.fact_writers(read_feed_stream(self.spark, feed_path)) | {
            self.state_name: self.state_writer(facts)
        }
        run_streams(
            [(writer, f"{checkpoint}/{name}") for name, writer in writers.items()],
            interval,
        )


def _compute_contributions(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute each item version's contribution to its campaign totals. Deletes contribute zero."""
    measures = {
        "item_count": ~F.col("deleted"),
        "completed_count": F.col(ITEM_STATE_COLUMN).isin(*COMPLETED_STATES),
        "reward_total": F.col(ITEM_TOTAL_COLUMN),
    }
    return items.select(
        *ITEM_KEY_COLUMNS,
        *extra_columns,
        *[
            zero_if_null(expr.cast("bigint")).alias(name)
            for name, expr in measures.items()
        ],
    )


def _sum_by_campaign(changes: DataFrame) -> DataFrame:
    return changes.groupBy("campaign_id").agg(
        *[total(name).alias(name) for name in _MEASURE_NAMES]
    )


class CampaignTotals(FactStream):
    """Maintain live item counts, completed item counts and reward totals per campaign.

    The ``items`` table holds each item's latest contribution. When it changes, the delta is added to the stored totals,
    which avoids re-aggregating large campaigns. Each micro-batch scans this narrow table for its own item keys.
    """

    fact_schema = schema_of(_ITEM_KEY_SCHEMA, schema_of(seq="bigint"), _MEASURES_SCHEMA)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.totals = StoredTable(
            spark,
            f"{root}/totals",
            schema_of([_ITEM_KEY_SCHEMA["campaign_id"]], _MEASURES_SCHEMA),
        )
        self.items = KeyedTable(
            spark,
            f"{root}/items",
            self.fact_schema,
            ITEM_KEY_COLUMNS,
            ["seq", *_MEASURE_NAMES],
        )

    def initialize(self, export: DataFrame) -> None:
        """Bootstrap from a table export taken before the feed began, unless an earlier run already did."""
        if not Folder(self.spark, self.root).has("facts/delivery-export"):
            items = export.withColumns(
                {"seq": F.lit(_INITIAL_SEQ), "deleted": F.lit(False)}
            )
            self.add_facts(_compute_contributions(items, "seq"), "export")

    def fact_writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        return self.without_repeats(
            _compute_contributions(
                decode_change_deliveries(records, PROGRESS_SPEC), *_DELIVERY_COLUMNS
            )
        )

    def state_writer(self, facts: DataFrame) -> DataStreamWriter:
        return build_batch_writer(facts, self._add)

    def _winners(self, facts: DataFrame) -> DataFrame:
        """Return each item's latest fact if it is newer than the ``former`` version already counted in the totals."""
        stored = join_on(
            self.items.versions(),
            facts.select(*ITEM_KEY_COLUMNS),
            ITEM_KEY_COLUMNS,
            "left_semi",
            match_nulls=True,
        )
        version = F.struct("seq", *_MEASURE_NAMES)
        combined = facts.select(*ITEM_KEY_COLUMNS, version.alias("newest")).unionByName(
            stored.select(*ITEM_KEY_COLUMNS, version.alias("former")),
            allowMissingColumns=True,
        )
        paired = combined.groupBy(*ITEM_KEY_COLUMNS).agg(
            *[F.max(name).alias(name) for name in ("newest", "former")]
        )
        candidates = paired.select(*ITEM_KEY_COLUMNS, "newest.*", "former")
        return candidates.where(
            F.col("former.seq").isNull() | (F.col("seq") > F.col("former.seq"))
        )

    def _add(self, facts: DataFrame, batch: str) -> None:
        # Commit the items last so that a retried batch computes the same deltas.
        with cached(self._winners(facts)) as updates:
            deltas = {
                name: F.col(name) - zero_if_null(F.col("former")[name])
                for name in _MEASURE_NAMES
            }
            self.totals.append_once(
                _sum_by_campaign(updates.withColumns(deltas)), batch
            )
            self.items.upsert(updates, batch)
        self.totals.tidy(_sum_by_campaign)
        self.items.tidy()

    def read(self) -> DataFrame:
        return _sum_by_campaign(self.totals.read()).where(F.col("item_count") > 0)


class UserSessions(FactStream):
    """Group progress writes into ``sessions``, including open ones. A late write can merge two sessions.

    Slot aggregates are additive, so each micro-batch appends its own partial aggregates without any lookups.
    """

    fact_schema = schema_of(_ITEM_KEY_SCHEMA, changed_at="timestamp")
    state_name = "slots"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = activity.aggregate_session_slots(
            create_empty_df(spark, self.fact_schema)
        ).schema
        self.table = StoredTable(spark, f"{root}/slots", schema)

    def fact_writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        return self.without_repeats(
            writes(records, PROGRESS_SPEC).select(
                *_DELIVERY_COLUMNS, *self.fact_schema.names
            )
        )

    def state_writer(self, facts: DataFrame) -> DataStreamWriter:
        return build_batch_writer(facts, self._add)

    def _add(self, facts: DataFrame, batch: str) -> None:
        self.table.append_once(activity.aggregate_session_slots(facts), batch)
        self.table.tidy(activity.merged_slots)

    def read(self) -> DataFrame:
        return activity.sessions(self.table.read())


class GroupedStream(FactStream):
    """Base class for results built from ``groups``, an aggregation by ``keys`` with a ``facts`` count column.

    Each group belongs to one item and one ``seq`` range. Most groups have a single fact, so per-group state would cost
    a lookup and a write per record. Instead, each state entry holds the facts of many items in a ``seq`` range, and
    groups that receive a new fact are recomputed from it.
    """

    keys: list[str]
    state_name = "ranges"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # A group's fact count increases monotonically, so it also serves as the version column.
        schema = self.groups(create_empty_df(spark, self.fact_schema)).schema
        self.table = KeyedTable(spark, f"{root}/groups", schema, self.keys, ["facts"])

    @abstractmethod
    def groups(self, facts: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame of facts."""

    def state_writer(self, facts: DataFrame) -> DataStreamWriter:
        item_hash = F.xxhash64(*ITEM_KEY_COLUMNS)
        seq_range = activity.stretch()
        state_range = F.shiftright(
            seq_range, get_extra_range_bits(self.range_bits, PROGRESS_SPEC.source_name)
        )
        bucket = F.when(seq_range.isNull(), item_hash).otherwise(
            F.pmod(item_hash, F.lit(_NUM_BUCKETS))
        )
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_time = F.current_timestamp()
        grouped = facts.withColumn("added_at", batch_time).groupBy(
            state_range.alias("range"), bucket.alias("lane")
        )
        state = grouped.agg(
            F.collect_list(F.struct(*facts.columns, "added_at")).alias("held")
        )
        affected_facts = state.select("range", "lane", F.inline("held")).withColumn(
            "is_new", F.col("added_at") == batch_time
        )
        return build_batch_writer(
            affected_facts.drop("added_at"), self._regroup, "update"
        )

    def _regroup(self, affected_facts: DataFrame, batch: str) -> None:
        # Hash collisions are harmless: at worst, an unchanged group is rewritten.
        group_window = Window.partitionBy(F.xxhash64(*self.keys), "range", "lane")
        flagged = affected_facts.withColumn("stretch", activity.stretch()).withColumn(
            "has_grown", F.max("is_new").over(group_window)
        )
        self._store(self.groups(flagged.where("has_grown")), batch)

    def _store(self, groups: DataFrame, batch: str) -> None:
        # Spark commits state only when the batch is evaluated, so retried batches are written again.
        self.table.upsert(groups)
        self.table.tidy()


class StalledItems(GroupedStream):
    """Maintain alerts for in-progress items with no changes for over a week. A late record can retract an alert."""

    keys = [*ITEM_KEY_COLUMNS, "stretch"]
    fact_schema = schema_of(
        _ITEM_KEY_SCHEMA, seq="bigint", changed_at="timestamp", in_progress="boolean"
    )

    def fact_writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        in_progress = (
            F.col(ITEM_STATE_COLUMN).eqNullSafe(IN_PROGRESS).alias("in_progress")
        )
        changes = decode_change_deliveries(records, PROGRESS_SPEC).select(
            *_DELIVERY_COLUMNS, *ITEM_KEY_COLUMNS, "changed_at", in_progress
        )
        return self.without_repeats(changes)

    def groups(self, facts: DataFrame) -> DataFrame:
        return activity.aggregate_changes_by_seq_range(facts)

    def read(self) -> DataFrame:
        return activity.stalls(self.table.read())


class ReviewTimes(GroupedStream):
    """Maintain the feed's ``review_times``. A review decision that arrives before its pending record still matches."""

    keys = [*activity.TASK_KEY, "stretch"]
    fact_schema = schema_of(
        _ITEM_KEY_SCHEMA,
        task_id="string",
        state="string",
        seq="bigint",
        arrival_no="bigint",
        changed_at="timestamp",
    )

    def fact_writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "facts": build_batch_writer(
                activity.extract_task_observations(writes(records, PROGRESS_SPEC)),
                self.add_facts,
            )
        }

    def groups(self, facts: DataFrame) -> DataFrame:
        return activity.aggregate_observations_by_seq_range(facts)

    def read(self) -> DataFrame:
        return activity.review_times(self.table.read())
