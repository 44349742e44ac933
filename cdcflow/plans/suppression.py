"""Persistent suppression lists that filter every ingest, so erased users and purged items are never re-ingested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.campaigns import ITEM_KEY_COLUMNS, PROGRESS_SPEC
from cdcflow.functions.images import parse_image
from cdcflow.operators.joins import join_on
from cdcflow.operators.reshape import with_columns_evaluated_once
from cdcflow.sources.tables import KeyedTable
from cdcflow.specs import schema_of

_USER_FIELD = PROGRESS_SPEC.key_fields[0]
# Captures the user attribute's string value, plain or type-tagged, even if it is truncated.
_USER_ID_PATTERN = rf'"{_USER_FIELD.attribute}"\s*:\s*(?:\{{\s*"\w+"\s*:\s*)?"([^"\\]*+(?:\\.[^"\\]*+)*+)'


def _extract_user_from_image() -> Column:
    return parse_image(F.col("new_image"), (_USER_FIELD,))[_USER_FIELD.attribute]["S"]


def _extract_users_from_text(text_column: str) -> Column:
    """Extract all user IDs from a text column, even if it contains malformed JSON."""

    def unescape_json_string(escaped: Column) -> Column:
        return F.get(
            F.from_json(F.concat(F.lit('["'), escaped, F.lit('"]')), "array<string>"), 0
        )

    return F.transform(
        F.regexp_extract_all(
            F.coalesce(text_column, F.lit("")), F.lit(_USER_ID_PATTERN), 1
        ),
        unescape_json_string,
    )


class ErasureRequests:
    """Suppression list of users who requested erasure, stored under ``root``.

    A row belongs to a user if its ``user_id`` matches, or if its ``new_image`` is a JSON object whose user attribute
    matches, even when the record is otherwise invalid.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.requests = KeyedTable(
            spark, root, schema_of(user_id="string"), ["user_id"], ["user_id"]
        )

    def request(self, users: DataFrame) -> None:
        self.requests.merge(users.select("user_id").where(F.col("user_id").isNotNull()))

    def flag(self, df: DataFrame) -> DataFrame:
        """Add an ``is_requested`` column that flags the rows of users who requested erasure."""
        user_columns, requested_users = ["user_id"], self.requests.read()
        if "new_image" in df.columns:
            df, user_columns = with_columns_evaluated_once(
                df, _image_user=_extract_user_from_image()
            ), ["user_id", "_image_user"]
        for user_column in user_columns:
            flagged_users = requested_users.select(
                F.col("user_id").alias(user_column),
                F.lit(True).alias(f"_{user_column}"),
            )
            df = join_on(df, flagged_users, [user_column], "left")
        flag_columns = [f"_{user_column}" for user_column in user_columns]
        return df.withColumn(
            "is_requested", F.coalesce(*flag_columns, F.lit(False))
        ).drop("_image_user", *flag_columns)

    def admit(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of users who requested erasure. Apply this to every subsequent append."""
        return (
            self.flag(df).where(~F.col("is_requested")).drop("is_requested")
            if self.requests.exists
            else df
        )

    def mentioning(self, rejects: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``keys`` of malformed records, payloads or objects that reference a suppressed user anywhere."""
        referenced_user_id = F.explode(
            F.array_append(_extract_users_from_text("new_image"), F.col("user_id"))
        ).alias("user_id")
        return join_on(
            rejects.select(*keys, referenced_user_id),
            self.requests.read(),
            ["user_id"],
            "left_semi",
        ).drop("user_id")

    def admit_rejects(self, rejects: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rejects that are safe to quarantine.

        Malformed text can't be split by user, so a reject that references any suppressed user is dropped entirely.
        """
        if not self.requests.exists:
            return rejects
        return join_on(
            rejects, self.mentioning(rejects, keys), keys, "left_anti", match_nulls=True
        )


class PurgedItems:
    """Tombstones for purged items, stored under ``root``: each item's key and the ``seq`` of its delete."""

    def __init__(self, spark: SparkSession, root: str):
        schema = schema_of(user_id="string", campaign_id="string", seq="bigint")
        self.deletes = KeyedTable(spark, root, schema, ITEM_KEY_COLUMNS, ["seq"])

    def admit(self, changes: DataFrame) -> DataFrame:
        """Filter out changes at or before their item's tombstone. A change with a null ``seq`` is treated as new."""
        if not self.deletes.exists:
            return changes
        joined = join_on(
            changes,
            self.deletes.read().withColumnRenamed("seq", "_purged_at"),
            ITEM_KEY_COLUMNS,
            "left",
        )
        return joined.where("(seq <= _purged_at) IS NOT TRUE").drop("_purged_at")
