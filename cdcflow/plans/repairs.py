"""Repair operations for stored progress items. Each is idempotent, and none is undone by replaying the feed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.campaigns import CURATED_PARTITION_COLUMN, ITEM_KEY_COLUMNS, PROGRESS_SPEC
from cdcflow.operators.joins import join_on
from cdcflow.plans.layout import PART, Part, mixed_parts, find_overlapping_parts
from cdcflow.plans.mirror import Mirror
from cdcflow.plans.replicas import Replica, is_live
from cdcflow.session import cached, materialize, scratch


def in_period(start: str, end: str) -> Column:
    """Return whether ``created_at`` is in ``[start, end)``, compared as strings. Null and empty values never match."""
    created_at = F.col(CURATED_PARTITION_COLUMN)
    return (
        created_at.isNotNull()
        & (created_at >= start)
        & (created_at < end)
        & (created_at != "")
    )


def backfill(mirror: Mirror, export_df: DataFrame, start: str, end: str) -> None:
    """Replace the items in a period with those from an export, keeping all of them even if they share a raw-zone key.

    Never restores erased users, or items that were purged or deleted and have not been written since.
    """
    replica = mirror.progress
    in_range = in_period(start, end)
    source_df = mirror.erased.admit(
        export_df.select(*PROGRESS_SPEC.columns).where(in_range)
    )
    deleted_df = mirror.purged.deletes.read().select(*ITEM_KEY_COLUMNS)
    if replica.is_indexed:
        index_df = replica.latest(replica.index())
        current_df = index_df.where(in_range).union(
            join_on(index_df.where(~in_range), source_df, ITEM_KEY_COLUMNS, "left_semi")
        )
    else:
        months = {Part.of(name).month for name in replica.parts()}
        candidate_months = {
            month
            for month in months
            if month == "unknown" or start[: len(month)] <= month < end
        }
        current_df = replica.current(
            replica.parts(candidate_months), lambda df: df.where(in_range)
        )
    with scratch(mirror.spark):
        current_df = materialize(current_df.drop(PROGRESS_SPEC.list_field.column))
        deleted_df = deleted_df.union(
            current_df.where("deleted AND revision IS NULL").select(*ITEM_KEY_COLUMNS)
        )
        excluded_df = join_on(
            deleted_df,
            current_df.where(is_live()).select(*ITEM_KEY_COLUMNS),
            ITEM_KEY_COLUMNS,
            "left_anti",
        )
        replica.revise(
            current_df, join_on(source_df, excluded_df, ITEM_KEY_COLUMNS, "left_anti")
        )


def remove(replica: Replica, keys_df: DataFrame) -> set[str]:
    """Tombstone the items matching ``keys_df`` (``user_id``, optionally ``campaign_id``) and return their partitions.

    Reads only those users' buckets, in a single scan. Other items with the same raw-zone key are preserved, and
    items that a deleted item had overwritten are not restored.
    """
    items_df = join_on(
        replica.lookup(keys_df),
        keys_df.distinct().withColumn("is_cancelled", F.lit(True)),
        keys_df.columns,
        "left",
    )
    is_revised = F.bool_or("is_cancelled").over(Window.partitionBy(*replica.keys))
    with scratch(replica.spark):
        current_df = materialize(
            items_df.withColumn("is_revised", is_revised).where("is_revised")
        )
        parts = find_overlapping_parts(
            replica.parts(),
            [name for (name,) in current_df.select(PART).distinct().collect()],
        )
        if mixed := mixed_parts(parts):
            # Only in mixed partitions can a key also hold items of users outside the lookup.
            matched_df = current_df.select(*replica.keys)
            mixed_df = replica.current(
                mixed,
                lambda df: join_on(df, matched_df, replica.keys, "left_semi", True),
            )
            other_items_df = join_on(
                mixed_df.where(is_live()),
                keys_df.select("user_id"),
                ["user_id"],
                "left_anti",
            )
            current_df = current_df.unionByName(
                materialize(other_items_df), allowMissingColumns=True
            )
        if parts:
            replica.revise(current_df, current_df.where(F.col("is_cancelled").isNull()))
        return parts


def purge(mirror: Mirror, deletes_df: DataFrame) -> None:
    """Delete the items with these keys and, from now on, suppress their changes up to each key's ``seq``."""
    mirror.purged.deletes.merge(mirror.erased.admit(deletes_df))
    remove(mirror.progress, deletes_df.drop("seq"))


def suppress_users(mirror: Mirror, users_df: DataFrame) -> set[str]:
    """Permanently suppress these users, tombstone their items and return the affected partitions (erasure step 1)."""
    mirror.erased.request(users_df)
    return remove(mirror.progress, users_df.select("user_id"))


def purge_user_data(
    mirror: Mirror, users_df: DataFrame, known_partitions: Collection[str] = ()
) -> list[str]:
    """Rewrite files that still hold suppressed users' data and return the folders left to delete (erasure step 2).

    ``known_partitions`` are already known to contain such data, so only the other partitions are searched.

    Old versions written by this ``mirror`` instance are deleted here. The library never deletes files from earlier
    runs, so the erasure is complete only once the caller has deleted the returned folders.
    """
    replica = mirror.progress
    erased = mirror.erased
    quarantine = mirror.quarantine
    purged = mirror.purged.deletes
    buckets = replica.layout.buckets_of(users_df)
    candidates = replica.parts_of_users(buckets) | {
        name for name in replica.partitions() if Part.of(name).bucket in buckets
    }
    affected_partitions = list(known_partitions)
    if unchecked_partitions := candidates.difference(affected_partitions):
        user_rows_df = erased.flag(replica.versions(unchecked_partitions)).where(
            "is_requested"
        )
        affected_partitions += [
            name for (name,) in user_rows_df.select(PART).distinct().collect()
        ]
    partitions_to_rewrite = find_overlapping_parts(candidates, affected_partitions)
    if partitions_to_rewrite:
        replica.replace_partitions(
            erased.admit(replica.read(partitions_to_rewrite)), partitions_to_rewrite
        )
    if not erased.mentioning(quarantine.versions(), quarantine.keys).isEmpty():
        quarantine.replace(erased.admit_rejects(quarantine.read(), quarantine.keys))
    if not erased.flag(purged.versions()).where("is_requested").isEmpty():
        purged.replace(erased.admit(purged.read()))

    mirror.publish()
    for table in (replica, quarantine, purged):
        table.discard_own_unused()
    return [
        folder
        for table in (replica, quarantine, purged)
        for folder in table.unused_folders(keep_versions=1)
    ]


def erase(mirror: Mirror, users_df: DataFrame) -> list[str]:
    """Erase each given ``user_id`` from the replicas and their quarantine table; see :func:`purge_user_data`."""
    return purge_user_data(mirror, users_df, suppress_users(mirror, users_df))


def _diff_against_export(
    replica: Replica, export_df: DataFrame, is_newer: Column
) -> DataFrame:
    """Return each key's index entry and ``action``, plus the ``exported`` item if it needs writing, in one shuffle."""
    item = F.struct(*PROGRESS_SPEC.columns)
    index_entry = F.struct(*replica.version, "deleted", "created_at").alias("entry")
    union_df = replica.index().select(*ITEM_KEY_COLUMNS, index_entry)
    for name, items in (("stored", replica.live()), ("exported", export_df)):
        union_df = union_df.unionByName(
            items.select(*ITEM_KEY_COLUMNS, item.alias(name)), allowMissingColumns=True
        )
    items = [F.any_value(name, True).alias(name) for name in ("stored", "exported")]
    paired_df = (
        union_df.groupBy(*ITEM_KEY_COLUMNS)
        .agg(F.max("entry").alias("entry"), *items)
        .select("*", "entry.*")
    )

    stored = F.col("stored")
    exported = F.col("exported")
    action = (
        F.when(is_newer, "newer")
        .when(stored.eqNullSafe(exported), "unchanged")
        .when(stored.isNull(), "added")
        .when(exported.isNull(), "removed")
        .otherwise("replaced")
    )
    diff_df = paired_df.withColumn("action", action).drop("entry", "stored")
    return diff_df.withColumn(
        "exported", F.when(F.col("action").isin("added", "replaced"), exported)
    )


def resync(mirror: Mirror, export_df: DataFrame, as_of: int | None = None) -> DataFrame:
    """Reconcile a ``faithful`` replica that missed changes with an export that is complete up to ``seq`` ``as_of``.

    Without ``as_of``, the export is treated as older than every applied change. Returns the ``action`` for each key:
    ``newer`` if it has a later change and is skipped, otherwise ``added``, ``removed``, ``replaced`` or
    ``unchanged``. Late-arriving changes up to ``as_of`` are ignored afterwards.
    """
    replica = mirror.progress
    synced_to = mirror.progress.head.notes.get("synced_to")
    if not replica.is_indexed:
        raise ValueError(
            "Only a faithful copy knows which of its items are newer than an export"
        )
    if synced_to is not None and (as_of is None or as_of < synced_to):
        raise ValueError(
            f"The copy already reflects an export as of {synced_to}, which is newer"
        )
    is_newer = (
        F.col("arrival_no").isNotNull() if as_of is None else F.col("seq") > as_of
    )
    source_df = export_df.withColumn("seq", F.lit(-(2**63) if as_of is None else as_of))
    with cached(
        _diff_against_export(
            replica, mirror.purged.admit(mirror.erased.admit(source_df)), is_newer
        )
    ) as diff_df:
        actions_df = materialize(diff_df.select(*ITEM_KEY_COLUMNS, "action"))
        changed_df = diff_df.where(~F.col("action").isin("newer", "unchanged"))
        upserts_df = changed_df.where(F.col("exported").isNotNull()).select(
            "exported.*"
        )
        replica.revise(
            changed_df.where("action != 'added' OR deleted"),
            upserts_df,
            synced_to=as_of,
        )
    return actions_df
