"""Decode change records into items. Only deduplication requires a shuffle; everything else supports streaming.

A *write* is an INSERT or MODIFY record of a known table with a well-formed image: one that has every
attribute of the table, including in each list element, with the correct type tag. A *delete* is a REMOVE
record of a known table with a non-null key. *Changes* are writes and deletes with redeliveries removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.identity import source_table_name
from cdcflow.functions.images import decode_image, find_invalid_attribute
from cdcflow.operators.joins import join_on
from cdcflow.operators.keyed import first_by_key
from cdcflow.operators.reshape import with_columns_evaluated_once
from cdcflow.specs import TableSpec

# Event names as they appear in the feed. Matching is case- and whitespace-sensitive.
WRITE_EVENTS = ("INSERT", "MODIFY")
DELETE_EVENT = "REMOVE"

# Records are ordered by delivery, then by position within a batched delivery.
ARRIVAL_ORDER = ("arrival_no", "record_pos")


def is_write_event() -> Column:
    return F.col("event_name").isin(*WRITE_EVENTS)


def is_from(spec: TableSpec) -> Column:
    return F.col("source_table") == spec.source_name


def is_delete(spec: TableSpec) -> Column:
    return reduce(
        and_,
        [F.col(key).isNotNull() for key in spec.keys],
        (F.col("event_name") == DELETE_EVENT) & is_from(spec),
    )


def with_source_table(records: DataFrame) -> DataFrame:
    return (
        records
        if "source_table" in records.columns
        else records.withColumn("source_table", source_table_name("source_arn"))
    )


def with_record_pos(records: DataFrame) -> DataFrame:
    """Add ``record_pos`` if it is missing. Individually delivered records have position 0."""
    return (
        records
        if "record_pos" in records.columns
        else records.withColumn("record_pos", F.lit(0))
    )


def filter_changes(
    records: DataFrame, event_names: Sequence[str] = WRITE_EVENTS
) -> DataFrame:
    """Filter records to the given event names."""
    return records.where(F.col("event_name").isin(*event_names))


def route_by_table(
    records: DataFrame, specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Split a multi-table feed into one DataFrame per table, keyed by raw table name. Other tables are dropped."""
    records = with_source_table(records)
    return {spec.name: records.where(is_from(spec)) for spec in specs}


@cache
def _build_decode_exprs(spec: TableSpec) -> tuple[Column, Column]:
    """Build expressions to decode a table's images into the column named after it and to find invalid attributes."""
    item = F.col(spec.name)
    return (
        F.when(
            is_write_event() & is_from(spec),
            decode_image(F.col("new_image"), spec.fields),
        ),
        F.when(item.isNotNull(), find_invalid_attribute(item, spec.fields)),
    )


def decode_records(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Decode a multi-table feed in one pass, keeping every record.

    Adds ``source_table``, and for each table a struct column named after it, which holds the item if
    the record is a write to that table. An INSERT or MODIFY that can't be processed gets a ``fault``:
    ``bad_source``, ``no_image``, ``bad_json`` or ``bad_attribute``, the last with an ``attribute_path``.
    """
    table_names = [spec.name for spec in specs]
    decode_exprs, validation_exprs = zip(*map(_build_decode_exprs, specs), strict=True)
    decoded = with_columns_evaluated_once(
        with_record_pos(with_source_table(records)),
        **dict(zip(table_names, decode_exprs, strict=True)),
    )
    validated = with_columns_evaluated_once(
        decoded, attribute_path=F.coalesce(*validation_exprs)
    )
    is_valid = F.col("attribute_path").isNull()
    fault = (
        F.when(F.col("source_table").isNull(), "bad_source")
        .when(~F.col("source_table").isin([spec.source_name for spec in specs]), None)
        .when(F.col("new_image").isNull(), "no_image")
        .when(reduce(and_, map(F.isnull, table_names)), "bad_json")
        .when(~is_valid, "bad_attribute")
    )
    valid_items = {name: F.when(is_valid, F.col(name)) for name in table_names}
    return validated.withColumn("fault", F.when(is_write_event(), fault)).withColumns(
        valid_items
    )


def fail_on_faults(decoded: DataFrame) -> DataFrame:
    """Fail the job on the first invalid record. The check is a filter, so column pruning can't remove it."""
    message = F.concat_ws(
        " ",
        F.lit("Bad change record:"),
        "fault",
        "attribute_path",
        F.lit("at seq"),
        "seq",
    )
    return decoded.where(
        F.when(F.col("fault").isNull(), True).otherwise(
            F.raise_error(message).cast("boolean")
        )
    )


def is_write(specs: Sequence[TableSpec]) -> Column:
    """Return whether a decoded record is a valid write to one of the given tables."""
    return is_write_event() & reduce(or_, map(is_from, specs)) & F.col("fault").isNull()


def is_write_or_delete(specs: Sequence[TableSpec]) -> Column:
    return reduce(or_, map(is_delete, specs), is_write(specs))


def item_key(column: str, specs: Sequence[TableSpec]) -> Column:
    """Return a decoded record's key column, read from the image for writes and from the record for deletes."""
    matching_specs = [spec for spec in specs if column in spec.keys]
    return F.coalesce(
        *[
            value
            for spec in matching_specs
            for value in (
                F.col(spec.name)[column],
                F.when(is_delete(spec), F.col(column)),
            )
        ]
    )


def _with_item_columns(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    item = F.col(spec.name)
    values = {
        column: item_key(column, [spec]) if column in spec.keys else item[column]
        for column in spec.columns
    }
    return decoded.withColumns(values).drop(spec.name, "fault", "attribute_path")


def _decode_table(
    records: DataFrame, spec: TableSpec, event_names: Sequence[str]
) -> DataFrame:
    return decode_records(
        route_by_table(filter_changes(records, event_names), [spec])[spec.name], [spec]
    )


def extract_writes(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract a table's writes from decoded records, flattening item attributes into columns."""
    return _with_item_columns(decoded.where(is_write([spec])), spec)


def writes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a table's writes, including redeliveries, and flatten item attributes into columns."""
    return extract_writes(_decode_table(records, spec, WRITE_EVENTS), spec)


def deduplicate_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate records by source table and ``seq``, keeping the first to arrive.

    Records with a null ``seq`` can't be identified as duplicates and are always kept.
    """
    fallback_key = F.when(F.col("seq").isNull(), F.struct(*ARRIVAL_ORDER))
    keyed_records = with_record_pos(records).withColumn("_own_place", fallback_key)
    return first_by_key(
        keyed_records, ["source_table", "seq", "_own_place"], ARRIVAL_ORDER
    ).drop("_own_place")


def drop_already_stored(
    records: DataFrame, existing: DataFrame, keys: Sequence[str], min_seq: int | None
) -> DataFrame:
    """Drop records that match a row of ``existing`` on ``keys``, which must include ``seq``.

    ``min_seq`` is the lowest ``seq`` in ``records``, so the scan of ``existing`` can skip older rows. If it is None,
    all records are kept.
    """
    if min_seq is None:
        return records
    return join_on(
        records,
        existing.where(F.col("seq") >= min_seq).select(*keys),
        keys,
        "left_anti",
    )


def _select_writes_and_deletes(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    valid_records = _with_item_columns(decoded.where(is_write_or_delete([spec])), spec)
    return valid_records.withColumn("deleted", F.col("event_name") == DELETE_EVENT)


def extract_changes(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract a table's changes from decoded records. Deletes are flagged ``deleted`` and carry only their key."""
    return deduplicate_deliveries(_select_writes_and_deletes(decoded, spec))


def decode_change_deliveries(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a table's writes and deletes like :func:`decode_changes`, but keep redeliveries."""
    return _select_writes_and_deletes(
        _decode_table(records, spec, (*WRITE_EVENTS, DELETE_EVENT)), spec
    )


def decode_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode and deduplicate a table's changes, with item attributes as columns. Deletes are flagged ``deleted``."""
    return deduplicate_deliveries(decode_change_deliveries(records, spec))
