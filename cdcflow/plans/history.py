"""Historical views derived from the change feed: versions, snapshots, task events and balances.

These jobs order each item's changes by ``seq``, so out-of-order and duplicate deliveries don't affect
the results. Where a job takes an export, it is the table's initial snapshot from before the feed begins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.campaigns import (
    CAMPAIGN_SPEC,
    ITEM_KEY_COLUMNS,
    ITEM_STATE_COLUMN,
    ITEM_TOTAL_COLUMN,
    PROGRESS_SPEC,
    TASK_STATE_COLUMN,
)
from cdcflow.functions.counts import zero_if_null, total
from cdcflow.functions.times import (
    SECONDS_PER_DAY,
    periods_since_epoch,
    seconds_between,
)
from cdcflow.operators.changes import decode_changes, writes
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import first_by_key, latest_by_key
from cdcflow.operators.lists import diff_lists
from cdcflow.operators.ordered import range_partition_id, with_window_columns
from cdcflow.operators.reshape import explode_rows
from cdcflow.plans.curate import distinct_offers
from cdcflow.session import materialize
from cdcflow.specs import TableSpec

DELETED_STATE = "(deleted)"


def _build_timeline(
    export: DataFrame, records: DataFrame, spec: TableSpec
) -> DataFrame:
    """Union a table's changes with its exported rows, which have a null ``seq`` and therefore sort first."""
    return decode_changes(records, spec).unionByName(
        export.withColumn("deleted", F.lit(False)), allowMissingColumns=True
    )


def latest_progress(records: DataFrame) -> DataFrame:
    """Return the latest write and the version count for each progress item. Deletes are ignored."""
    progress_writes = writes(records, PROGRESS_SPEC).withColumn(
        "task_count", F.array_size("progress_details")
    )
    versions = first_by_key(progress_writes, [*ITEM_KEY_COLUMNS, "seq"], ["arrival_no"])
    value_columns = [
        column
        for column in PROGRESS_SPEC.scalar_columns
        if column not in ITEM_KEY_COLUMNS
    ]
    latest = versions.groupBy(*ITEM_KEY_COLUMNS).agg(
        F.max_by(F.struct(*value_columns, "seq", "task_count"), "seq").alias("item"),
        F.count("*").alias("version_count"),
    )
    return latest.select(*ITEM_KEY_COLUMNS, "item.*", "version_count")


def table_as_of(
    export: DataFrame, records: DataFrame, spec: TableSpec, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of a source table's live items just before ``as_of``."""
    prior_records = records.where(F.col("changed_at") < F.lit(as_of))
    return (
        latest_by_key(_build_timeline(export, prior_records, spec), spec.keys, ["seq"])
        .where(~F.col("deleted"))
        .select(*spec.columns)
    )


def version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per write, with its per-item version, validity period and end reason."""
    changes = decode_changes(records, PROGRESS_SPEC).withColumns(
        {
            "kind": F.when(F.col("deleted"), "delete").otherwise("write"),
            "writes": (~F.col("deleted")).cast("int"),
        }
    )
    versions = with_window_columns(
        changes,
        ITEM_KEY_COLUMNS,
        ["seq"],
        range_partition_id(records, "seq"),
        following={"valid_to": "changed_at", "ended_by": "kind"},
        sums={"version_no": "writes"},
    )
    return versions.where(~F.col("deleted")).select(
        *ITEM_KEY_COLUMNS,
        F.col("version_no").cast("int"),
        "seq",
        F.col(ITEM_STATE_COLUMN).alias("state"),
        ITEM_TOTAL_COLUMN,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "ended_by",
    )


def daily_snapshots(export: DataFrame, records: DataFrame) -> DataFrame:
    """Return end-of-day live item counts and reward totals per campaign and state, for each day the feed spans.

    To avoid exploding items by day, each version contributes a positive delta to its group on its start day
    and a negative one on its end day. Only the groups' running totals are then forward-filled. Every
    window has at most one row per day.
    """
    columns = [
        *ITEM_KEY_COLUMNS,
        F.col(ITEM_STATE_COLUMN).alias("state"),
        F.col(ITEM_TOTAL_COLUMN).cast("bigint").alias("reward"),
    ]
    changes = decode_changes(records, PROGRESS_SPEC).select(
        *columns,
        "seq",
        "deleted",
        periods_since_epoch("changed_at", SECONDS_PER_DAY).alias("day"),
    )
    daily_latest = materialize(
        latest_by_key(changes, [*ITEM_KEY_COLUMNS, "day"], ["seq"])
    )
    first_day, last_day = (
        F.lit(day).cast("bigint")
        for day in daily_latest.agg(F.min("day"), F.max("day")).collect()[0]
    )

    day, seq = F.col("day"), F.col("seq")
    baseline_day = first_day - 1
    baseline = export.where(baseline_day.isNotNull()).select(
        *columns, F.lit(False).alias("deleted"), baseline_day.alias("day")
    )
    item_window = Window.partitionBy(*ITEM_KEY_COLUMNS).orderBy("day")
    versions = (
        daily_latest.unionByName(baseline, allowMissingColumns=True)
        .withColumn("highest_seq", F.max("seq").over(item_window))
        .where(seq.eqNullSafe(F.col("highest_seq")))
        .withColumn("ended", F.lead("day").over(item_window))
        .where(~F.col("deleted"))
    )
    delta_entries = F.array(
        F.struct(F.greatest(day, first_day).alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("ended").alias("day"), F.lit(-1).alias("sign")),
    )
    daily_deltas = (
        versions.select("campaign_id", "state", "reward", F.inline(delta_entries))
        .where(day.isNotNull())
        .groupBy("campaign_id", "state", "day")
        .agg(
            F.sum("sign").alias("items"),
            total(F.col("sign") * F.col("reward")).alias("reward"),
        )
    )
    group_window = Window.partitionBy("campaign_id", "state").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "item_count": F.sum("items").over(group_window),
            "reward_total": F.sum("reward").over(group_window),
            "through": F.coalesce(F.lead("day").over(group_window) - 1, last_day),
        }
    )
    days = F.sequence(
        F.date_from_unix_date(day.cast("int")),
        F.date_from_unix_date(F.col("through").cast("int")),
    )
    return running_totals.where(F.col("item_count") > 0).select(
        F.explode(days).alias("snapshot_day"),
        "campaign_id",
        "state",
        "item_count",
        "reward_total",
    )


def deadlines_as_of(campaign_export: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each task of each progress write to the deadline and offer in effect at write time.

    Write timestamps are unioned into each campaign's timeline, where a running maximum of ``seq``
    identifies the effective version. This reduces the lookup to plain equi-joins.
    """
    progress = decode_changes(records, PROGRESS_SPEC).where(~F.col("deleted"))
    progress_writes = materialize(
        progress.select(
            "seq",
            *ITEM_KEY_COLUMNS,
            "changed_at",
            F.col("progress_details.task_id").alias("task_id"),
        )
    )
    versions = materialize(
        decode_changes(records, CAMPAIGN_SPEC).select(
            "campaign_id",
            "changed_at",
            F.col("seq").alias("campaign_seq"),
            "campaign_tasks",
        )
    )

    join_keys = ["campaign_id", "changed_at"]
    event_times = progress_writes.select(*join_keys).unionByName(
        versions.drop("campaign_tasks"), allowMissingColumns=True
    )
    timeline = event_times.groupBy(*join_keys).agg(
        F.max("campaign_seq").alias("changed_seq")
    )
    effective_versions = with_window_columns(
        timeline,
        ["campaign_id"],
        ["changed_at"],
        range_partition_id(event_times, "changed_at"),
        maxima={"campaign_seq": "changed_seq"},
    )

    tasks = explode_rows(
        join_on(progress_writes, effective_versions.drop("changed_seq"), join_keys),
        "task_id",
        position="pos",
    )
    offers = distinct_offers(
        versions.unionByName(campaign_export, allowMissingColumns=True), "campaign_seq"
    )
    return join_on(
        tasks,
        offers,
        ["campaign_id", "campaign_seq", "task_id"],
        "left",
        match_nulls=True,
    ).select(
        "seq",
        "pos",
        *ITEM_KEY_COLUMNS,
        "task_id",
        "campaign_seq",
        "task_deadline",
        "reward_amount",
    )


def _diff_task_lists(
    export: DataFrame, records: DataFrame, spec: TableSpec, last_counts: bool
) -> DataFrame:
    """Diff each write's task list against the item's previous list, returning ``old`` and ``new`` elements."""
    tasks = F.col(spec.list_field.column)
    task_lists = _build_timeline(export, records, spec).select(
        *spec.keys,
        "seq",
        "deleted",
        (F.reverse(tasks) if last_counts else tasks).alias("new"),
    )
    with_previous = with_window_columns(
        task_lists,
        spec.keys,
        ["seq"],
        range_partition_id(records, "seq"),
        previous={"old": "new"},
    )
    return diff_lists(
        with_previous.where(F.col("seq").isNotNull() & ~F.col("deleted")),
        "old",
        "new",
        "task_id",
    )


def _old_and_new_columns(**fields: str) -> list[Column]:
    return [
        F.col(side)[field].alias(f"{side}_{name}")
        for name, field in fields.items()
        for side in ("old", "new")
    ]


def task_events(export: DataFrame, records: DataFrame) -> DataFrame:
    """Return the tasks each progress write added, changed or dropped. Duplicate tasks use their last attempt."""
    return _diff_task_lists(export, records, PROGRESS_SPEC, last_counts=True).select(
        "seq",
        "task_id",
        *ITEM_KEY_COLUMNS,
        "change_kind",
        *_old_and_new_columns(state=TASK_STATE_COLUMN, reward="reward_earned"),
    )


def task_revisions(
    campaign_export: DataFrame, records: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return every change to campaign tasks, offers and deadlines, with the number of users who attempted the task."""
    revisions = _diff_task_lists(
        campaign_export, records, CAMPAIGN_SPEC, last_counts=False
    )
    attempted_tasks = progress.select(
        "campaign_id",
        F.explode(F.array_distinct("progress_details.task_id")).alias("task_id"),
    )
    user_counts = attempted_tasks.groupBy("campaign_id", "task_id").agg(
        F.count("*").alias("users")
    )
    return join_on(revisions, user_counts, ["campaign_id", "task_id"], "left").select(
        "seq",
        "task_id",
        "campaign_id",
        "change_kind",
        *_old_and_new_columns(amount="reward_amount", deadline="task_deadline"),
        zero_if_null("users").alias("users_affected"),
    )


def sequence_anomalies(export: DataFrame, records: DataFrame) -> DataFrame:
    """Find changes inconsistent with the item's state (e.g. update without insert), which indicate lost records."""
    timeline = with_window_columns(
        _build_timeline(export, records, PROGRESS_SPEC),
        ITEM_KEY_COLUMNS,
        ["seq"],
        range_partition_id(records, "seq"),
        previous={"previous_seq": "seq", "was_deleted": "deleted"},
    )
    was_live = F.col("was_deleted").eqNullSafe(False)
    event = F.col("event_name")
    anomaly = (
        F.when(was_live & (event == "INSERT"), "insert_on_live")
        .when(~was_live & (event == "MODIFY"), "modify_on_absent")
        .when(~was_live & (event == "REMOVE"), "remove_on_absent")
    )
    return timeline.select(
        "seq", *ITEM_KEY_COLUMNS, anomaly.alias("anomaly"), "previous_seq"
    ).where(F.col("anomaly").isNotNull())


def state_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between each pair of states and summarize the time spent in the source state."""
    partition_id = range_partition_id(records, "seq")
    state = F.when(F.col("deleted"), DELETED_STATE).otherwise(F.col(ITEM_STATE_COLUMN))
    changes = decode_changes(records, PROGRESS_SPEC).withColumn("to_state", state)
    with_previous = with_window_columns(
        changes,
        ITEM_KEY_COLUMNS,
        ["seq"],
        partition_id,
        previous={"from_state": "to_state"},
    )
    state_changes = with_previous.where(
        ~F.col("to_state").eqNullSafe(F.col("from_state"))
    )
    with_start_time = with_window_columns(
        state_changes,
        ITEM_KEY_COLUMNS,
        ["seq"],
        partition_id,
        previous={"since": "changed_at"},
    )
    transitions = with_start_time.where(F.col("from_state").isNotNull())
    seconds_in_state = seconds_between("since", "changed_at")
    return transitions.groupBy("from_state", "to_state").agg(
        F.count("*").alias("transition_count"),
        F.count_distinct("campaign_id").alias("campaign_count"),
        F.avg(seconds_in_state).alias("mean_seconds"),
        F.max(seconds_in_state).alias("max_seconds"),
    )


def reward_ledger(export: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per change to an item's reward total, with the user's running balance across campaigns."""
    partition_id = range_partition_id(records, "seq")
    reward_totals = _build_timeline(export, records, PROGRESS_SPEC).withColumn(
        "value", zero_if_null(ITEM_TOTAL_COLUMN).cast("bigint")
    )
    with_previous = with_window_columns(
        reward_totals,
        ITEM_KEY_COLUMNS,
        ["seq"],
        partition_id,
        previous={"old_value": "value"},
    )
    deltas = with_previous.withColumn(
        "amount", F.col("value") - zero_if_null("old_value")
    ).where(F.col("amount") != 0)
    # Aggregate the exported totals of all of a user's items into one opening balance.
    entries = deltas.groupBy("user_id", "seq").agg(
        F.max("campaign_id").alias("campaign_id"),
        F.max("changed_at").alias("changed_at"),
        F.sum("amount").alias("amount"),
    )
    balances = with_window_columns(
        entries, ["user_id"], ["seq"], partition_id, sums={"balance": "amount"}
    )
    return balances.where(F.col("seq").isNotNull()).select(
        "seq", *ITEM_KEY_COLUMNS, "changed_at", "amount", "balance"
    )
