"""Encode and decode typed images: JSON items in which every value is wrapped in a type tag.

``{"S": "text"}`` is a string, ``{"N": "15"}`` a number, ``{"L": [...]}`` a list, ``{"M": {...}}`` a
nested record and ``{"NULL": true}`` a null. The top level has no wrapper. All conversions are native
Spark expressions generated from a table's fields.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from cdcflow.functions.counts import array_sum
from cdcflow.functions.json_text import parse_object
from cdcflow.specs import Field, IntegerField, Records, schema_of

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Matches an S or N tag with a non-string value. Quotes inside JSON strings are escaped, so only keys can match.
_NON_STRING_TAG_PATTERN = r'"[SN]"(?=\s*+:\s*+[^"])'


def build_image_schema(fields: tuple[Field, ...]) -> StructType:
    """Build the schema of a typed image. Scalars are tag-to-string maps, which parse faster than structs."""

    def get_tagged_type(field: Field) -> DataType:
        if isinstance(field, Records):
            return schema_of(L=ArrayType(schema_of(M=build_image_schema(field.fields))))
        return MapType(StringType(), StringType())

    return schema_of(**{field.attribute: get_tagged_type(field) for field in fields})


def _mask_non_string_tags(text: Column) -> Column:
    """Replace S and N tags on non-string values with an unknown tag, as Spark would coerce the values to strings."""
    return F.regexp_replace(text, _NON_STRING_TAG_PATTERN, '"?"')


def _get_tag_value(value: Column, tag: str) -> Column:
    return F.when(F.size(value) == 1, value[tag])


def parse_image(text: Column, fields: tuple[Field, ...]) -> Column:
    """Parse an image into a struct, keeping its type tags. Returns null unless the text is a single JSON object."""
    return parse_object(_mask_non_string_tags(text), build_image_schema(fields))


def unwrap_string(value: Column) -> Column:
    """Extract the string from an ``S`` value. Returns null unless ``S`` is the only tag."""
    return _get_tag_value(value, "S")


def unwrap_int(value: Column) -> Column:
    """Parse an ``N`` value as an int. Returns null unless it is digits with an optional minus and fits in 32 bits."""
    return F.when(
        _get_tag_value(value, "N").rlike(_INTEGER_PATTERN), value["N"].try_cast("int")
    )


def unwrap_list_of_maps(value: Column, fields: tuple[Field, ...]) -> Column:
    """Convert an ``L`` of ``M`` values to an array of untagged structs, preserving order."""
    return F.transform(value["L"], lambda element: unwrap_record(element["M"], fields))


def _unwrap(record: Column, field: Field) -> Column:
    value = record[field.attribute]
    if isinstance(field, Records):
        return unwrap_list_of_maps(value, field.fields)
    return (
        unwrap_int(value) if isinstance(field, IntegerField) else unwrap_string(value)
    )


def unwrap_record(record: Column, fields: tuple[Field, ...]) -> Column:
    """Convert a parsed image to an untagged struct with the table's column names. Invalid attributes become null."""
    return F.struct(*[_unwrap(record, field).alias(field.column) for field in fields])


def decode_image(text: Column, fields: tuple[Field, ...]) -> Column:
    """Decode an image into an untagged struct, nulling invalid attributes. Returns null unless it is a JSON object."""
    return parse_object(
        _mask_non_string_tags(text),
        build_image_schema(fields),
        lambda image: unwrap_record(image, fields),
    )


def find_invalid_attribute(
    item: Column, fields: tuple[Field, ...], prefix: str = ""
) -> Column:
    """Return the path of a missing or invalid attribute in a decoded image, or null if the image is valid."""

    def find_invalid_path(field: Field) -> Column:
        path = prefix + field.attribute
        value = item[field.column]
        path_if_null = F.when(value.isNull(), path)
        if not isinstance(field, Records):
            return path_if_null
        nested_paths = F.transform(
            value,
            lambda element: find_invalid_attribute(element, field.fields, f"{path}[]."),
        )
        return path_if_null.otherwise(F.array_min(nested_paths))

    return F.coalesce(*[find_invalid_path(field) for field in fields])


def _wrap_value(value: Column, tag: str, content: Column) -> Column:
    return F.struct(
        F.when(value.isNotNull(), content).alias(tag),
        F.when(value.isNull(), True).alias("NULL"),
    )


def _wrap_record(record: Column, fields: tuple[Field, ...]) -> Column:
    def wrap_field(field: Field) -> Column:
        value = record[field.column]
        if isinstance(field, Records):
            return _wrap_value(
                value,
                "L",
                F.transform(
                    value, lambda e: _wrap_value(e, "M", _wrap_record(e, field.fields))
                ),
            )
        return _wrap_value(
            value, "N" if isinstance(field, IntegerField) else "S", value.cast("string")
        )

    return F.struct(*[wrap_field(field).alias(field.attribute) for field in fields])


@cache
def encode_image(fields: tuple[Field, ...]) -> Column:
    """Serialize the top-level columns for ``fields`` to a typed image JSON string."""
    item = F.struct(*[field.column for field in fields])
    return F.to_json(_wrap_record(item, fields), {"ignoreNullFields": "true"})


def count_nulls(record: Column, fields: tuple[Field, ...]) -> Column:
    """Count the ``NULL`` tags in a record's image. A null array or element counts once."""

    def count_field_nulls(field: Field) -> Column:
        value = record[field.column]
        if not isinstance(field, Records):
            return value.isNull().cast("int")
        element_counts = F.transform(
            value,
            lambda e: F.when(e.isNull(), 1).otherwise(count_nulls(e, field.fields)),
        )
        return F.when(value.isNull(), 1).otherwise(array_sum(element_counts))

    first_count, *other_counts = map(count_field_nulls, fields)
    return sum(other_counts, first_count).cast("int")
