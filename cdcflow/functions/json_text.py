"""Strict parsing and serialization of plain JSON.

By default, ``from_json`` accepts single quotes, ignores anything after the first value and returns
partial results for malformed input. This module parses the input as the first element of a two-element
array to detect truncated input and trailing content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cdcflow.specs import Field, IntegerField, Records, TableSpec

Conversion = Callable[[Column], Column]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_ANY_OBJECT_SCHEMA = StructType([StructField("_", StringType())])


def _parse_wrapped_json(
    text: Column, schema: StructType, is_valid: Conversion, convert: Conversion
) -> Column:
    wrapper_schema = StructType(
        [StructField("values", ArrayType(schema)), StructField("error", StringType())]
    )
    parsed = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit(",null]}")),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(document: Column) -> Column:
        values = document["values"]
        is_single_object = (F.array_size(values) == 2) & is_valid(document["error"])
        return F.when(
            is_single_object, F.when(values[0].isNotNull(), convert(values[0]))
        )

    # Use a single-element array so the JSON is parsed only once, however often the result is referenced.
    return F.transform(F.array(parsed), extract_object)[0]


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Never returns null."""
    return _parse_wrapped_json(
        text, _ANY_OBJECT_SCHEMA, F.isnull, F.isnotnull
    ).isNotNull()


def parse_object(
    text: Column, schema: StructType, convert: Conversion = lambda record: record
) -> Column:
    """Parse the text into a struct and apply ``convert``. Returns null unless it is exactly one JSON object.

    Attributes that are missing or don't match the schema become null. The text is parsed a second time
    only after a parse error, to distinguish a schema mismatch from a syntax error.
    """
    return _parse_wrapped_json(
        text, schema, lambda error: error.isNull() | is_json_object(text), convert
    )


def _build_variant_schema(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.attribute, VariantType()) for field in fields])


def cast_variant_strict(
    value: Column, json_types: Sequence[str], spark_type: str
) -> Column:
    """Cast a variant to ``spark_type`` if its type is in ``json_types``; otherwise return null."""
    return F.when(
        F.substring_index(F.schema_of_variant(value), "(", 1).isin(*json_types),
        value.try_cast(spark_type),
    )


def _cast_record_strict(
    record: Column, fields: tuple[Field, ...], text: Column | None = None
) -> Column:
    def cast_field(field: Field) -> Column:
        variant = record[field.attribute]
        if isinstance(field, IntegerField):
            return cast_variant_strict(variant, ["BIGINT"], "int")
        if not isinstance(field, Records):
            return cast_variant_strict(variant, ["STRING"], "string")
        array_type = ArrayType(_build_variant_schema(field.fields))
        elements = variant.try_cast(array_type)
        if text is not None:
            # Variants reject duplicate keys, even unused ones, so fall back to parsing only the declared attributes.
            reparsed = F.from_json(
                text, StructType([StructField(field.attribute, array_type)])
            )[field.attribute]
            elements = F.when(variant.isNull(), reparsed).otherwise(elements)
        return F.transform(
            elements,
            lambda e: F.when(e.isNotNull(), _cast_record_strict(e, field.fields)),
        )

    return F.struct(*[cast_field(field).alias(field.column) for field in fields])


@cache
def parse_plain_item(column: str, spec: TableSpec) -> Column:
    """Parse the plain JSON in ``column`` into an item struct. Returns null unless it is exactly one JSON object.

    Types are not coerced: a number in a string field, or a number that is quoted, fractional or
    outside the 32-bit range, becomes null. The rest of the item is preserved.
    """
    text = F.col(column)
    return parse_object(
        text,
        _build_variant_schema(spec.fields),
        lambda record: _cast_record_strict(record, spec.fields, text),
    )


def with_attribute_names(item: Column, spec: TableSpec) -> Column:
    """Rename an item struct's fields, including nested fields, to their JSON attribute names."""
    return item.cast(spec.attribute_schema)


def record_to_json(record: Column) -> Column:
    """Serialize a struct to single-line JSON, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def item_to_json(spec: TableSpec) -> Column:
    """Serialize the table's top-level columns to a plain JSON item."""
    return record_to_json(with_attribute_names(F.struct(*spec.columns), spec))
