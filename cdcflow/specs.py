"""Specifications of keyed source tables, from which all encoders, decoders and schemas are derived."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SCALAR_TYPES = {
    scalar.simpleString(): scalar
    for scalar in (
        StringType(),
        IntegerType(),
        LongType(),
        DoubleType(),
        BooleanType(),
        TimestampType(),
    )
}


def schema_of(*parts: Iterable[StructField], **columns: DataType | str) -> StructType:
    """Build a schema from the fields in ``parts``, then ``columns``. Unlike parsing DDL, this needs no SparkSession."""
    extra_fields = [
        StructField(
            name, _SCALAR_TYPES[data_type] if isinstance(data_type, str) else data_type
        )
        for name, data_type in columns.items()
    ]
    return StructType([field for part in parts for field in part] + extra_fields)


@dataclass(frozen=True)
class Field:
    """A field of an item, named ``column`` in tables and ``attribute`` in JSON."""

    column: str
    attribute: str


@dataclass(frozen=True)
class StringField(Field):
    """A string field."""


@dataclass(frozen=True)
class IntegerField(Field):
    """A 32-bit integer field."""


@dataclass(frozen=True)
class Records(Field):
    """An ordered list of nested records."""

    fields: tuple[Field, ...]


def struct_type(fields: tuple[Field, ...], by_attribute: bool = False) -> StructType:
    """Build a record's Spark schema using column names, or JSON attribute names if ``by_attribute`` is set."""

    def to_spark_type(field: Field) -> DataType:
        if isinstance(field, Records):
            return ArrayType(struct_type(field.fields, by_attribute))
        return IntegerType() if isinstance(field, IntegerField) else StringType()

    return StructType(
        [
            StructField(f.attribute if by_attribute else f.column, to_spark_type(f))
            for f in fields
        ]
    )


@dataclass(frozen=True)
class TableSpec:
    """The specification of a keyed source table.

    ``source_name`` is the table's name in change records, and ``name`` is its name in the raw zone.
    ``keys`` is the source primary key, while ``object_keys`` identifies an item's object in the raw zone.
    If the two differ, distinct items can overwrite each other in the raw zone.
    """

    source_name: str
    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    object_keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def scalar_columns(self) -> list[str]:
        return [field.column for field in self.fields if not isinstance(field, Records)]

    @property
    def key_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.column in self.keys)

    @property
    def list_field(self) -> Records:
        """The item's first nested list field."""
        return next(field for field in self.fields if isinstance(field, Records))

    @property
    def schema(self) -> StructType:
        return struct_type(self.fields)

    @property
    def attribute_schema(self) -> StructType:
        return struct_type(self.fields, by_attribute=True)

    @property
    def raw_folder(self) -> str:
        """The prefix of the table's object keys in the raw zone."""
        return f"raw_data/{self.name}/"
