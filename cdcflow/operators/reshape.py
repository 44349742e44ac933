"""Flatten nested records into rows. None of these operations require a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from cdcflow.functions.names import named
from cdcflow.functions.times import parse_utc_timestamp
from cdcflow.specs import Field, IntegerField, Records, TableSpec


def _project_elements(
    df: DataFrame, column: str, fields: Sequence[str] | None
) -> Column:
    if isinstance(df.schema[column].dataType, MapType):
        return F.map_entries(named(column))
    if fields is None:
        return named(column)
    return F.arrays_zip(*[named(column)[field].alias(field) for field in fields])


def explode_rows(
    df: DataFrame,
    column: str,
    new_column: str | None = None,
    *,
    outer: bool = False,
    position: str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Explode an array into one row per element, or a map into one row per ``(key, value)`` entry.

    The element replaces ``column`` unless ``new_column`` is given. Null and empty arrays produce no rows,
    or one row with a null element if ``outer`` is set. ``position`` names a column for the 0-based index.
    ``fields`` selects a subset of each element's fields, allowing Parquet scans to prune the rest.
    """
    new_column = new_column or column
    elements = _project_elements(df, column, fields)
    cols = [named(name) for name in df.columns if name != new_column]
    if position:
        return df.select(
            *cols,
            (F.posexplode_outer if outer else F.posexplode)(elements).alias(
                position, new_column
            ),
        )
    return df.select(
        *cols, (F.explode_outer if outer else F.explode)(elements).alias(new_column)
    )


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten struct fields into columns named ``parent.child``. Arrays are left unchanged."""

    def iter_leaves(
        value: Column, name: str, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    value[field.name], f"{name}{separator}{field.name}", field.dataType
                )
        else:
            yield name, value

    leaves = [
        leaf
        for field in df.schema
        for leaf in iter_leaves(named(field.name), field.name, field.dataType)
    ]
    duplicate_names = [
        name
        for name, count in Counter(name.lower() for name, _ in leaves).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"Flattening would give several columns named {', '.join(duplicate_names)}"
        )
    return df.select(*[value.alias(name) for name, value in leaves])


def list_rows(
    df: DataFrame,
    column: str,
    *,
    outer: bool = False,
    position: str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Explode an array of structs with :func:`explode_rows` and expand the fields into top-level columns."""
    exploded = explode_rows(df, column, outer=outer, position=position, fields=fields)
    return exploded.select("*", f"{column}.*").drop(column)


def item_rows(items: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode each item's list field, with the element index in ``pos``. Items without elements keep one row."""
    return list_rows(items, spec.list_field.column, outer=True, position="pos")


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prepend ``prefix`` to every column name to avoid name collisions in joins."""
    return df.toDF(*[prefix + name for name in df.columns])


class ColumnMapping(NamedTuple):
    """Maps column ``source``, which must have type ``source_type``, to column ``target`` of ``target_type``."""

    source: str
    source_type: str
    target: str
    target_type: str


def _cast_source_column(mapping: ColumnMapping) -> Column:
    if (mapping.source_type, mapping.target_type) == ("string", "timestamp"):
        return parse_utc_timestamp(mapping.source)
    source = named(mapping.source)
    return (
        source
        if mapping.source_type == mapping.target_type
        else source.try_cast(mapping.target_type)
    )


def apply_mapping(
    df: DataFrame, mappings: Iterable[Sequence[str]], failures: str | None = None
) -> DataFrame:
    """Select, rename and cast columns according to ``mappings``, dropping all others.

    Values that fail to cast become null; a string casts to a timestamp only if it is a valid UTC time.
    ``failures`` names an extra column that counts the non-empty values in each row that failed to cast.
    """
    mappings = [ColumnMapping(*mapping) for mapping in mappings]
    types = {field.name: field.dataType for field in df.schema}
    for source, source_type, _, _ in mappings:
        if source not in types:
            raise ValueError(f"No column {source} to map; there are {', '.join(types)}")
        if source_type not in (types[source].simpleString(), types[source].typeName()):
            raise ValueError(
                f"Column {source} is {types[source].simpleString()}, not {source_type}"
            )

    columns = [
        _cast_source_column(mapping).alias(mapping.target) for mapping in mappings
    ]
    if failures:
        failure_flags = [
            F.when(
                (named(m.source).cast("string") != "")
                & _cast_source_column(m).isNull(),
                1,
            ).otherwise(0)
            for m in mappings
            if m.source_type != m.target_type
        ]
        columns.append(sum(failure_flags, F.lit(0)).alias(failures))
    return df.select(*columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse the same
    JSON repeatedly. A generator prevents this, as filters on its output can't be pushed down below it.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def _from_attribute(value: Column, field: Field) -> Column:
    if isinstance(field, Records):
        return F.transform(
            value,
            lambda e: F.when(
                e.isNotNull(),
                F.struct(
                    *[
                        _from_attribute(e[f.attribute], f).alias(f.column)
                        for f in field.fields
                    ]
                ),
            ),
        )
    if isinstance(field, IntegerField):
        return F.when(
            value.try_cast("double") == value.try_cast("int"), value.try_cast("int")
        )
    return value.try_cast("string")


def conform_items(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform items to the spec's schema, placing the ``keep`` columns first.

    The input may already match the schema, or use JSON attribute names and looser types, as crawled tables do.
    Non-integral values in integer fields become null.
    """
    if set(spec.columns) <= set(df.columns):
        return df.select(*keep, *spec.columns)
    return df.select(
        *keep,
        *[
            _from_attribute(named(field.attribute), field).alias(field.column)
            for field in spec.fields
        ],
    )
