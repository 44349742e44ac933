"""Traversals of JSON with unknown schema and depth, which Spark's built-in functions can't express.

Each is an Arrow-batched pandas UDF that takes one document per row. The path traversals return a document's
*shape* (its paths and types) as a string. Shapes repeat, so Spark groups and counts them before parsing them.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import cache
from json.encoder import encode_basestring_ascii

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAGGED_SHAPE_SCHEMA = "array<struct<attribute_path: string, tag: string>>"
PLAIN_SHAPE_SCHEMA = "array<struct<steps: array<string>, kinds: array<string>>>"
LIST_PATH_SEGMENT = "[]"

PathSegments = tuple[str, ...]

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?")
_SPARK_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "bigint",
    float: "double",
    list: "array",
    dict: "struct",
}
# Maps each of the feed's type tags to the JSON type of its content. SS and NS are lists of S and N contents.
_CONTENT_TYPES = {
    "S": str,
    "N": str,
    "B": str,
    "BOOL": bool,
    "NULL": bool,
    "M": dict,
    "L": list,
    "SS": list,
    "NS": list,
}


def _reject_json_constant(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _decode_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON that is nested too deeply for recursion, using ``decoder`` only for keys and scalars."""
    document: list = []
    parents, position, is_after_value = [document], 0, False

    def consume_token(token: str) -> bool:
        nonlocal position
        position = _WHITESPACE_PATTERN.match(text, position).end()
        matched = text.startswith(token, position)
        position = _WHITESPACE_PATTERN.match(text, position + matched).end()
        return matched

    while len(parents) > 1 or not document:
        parent, key = parents[-1], None
        if parent is not document and consume_token(
            "}" if type(parent) is dict else "]"
        ):
            parents.pop()
            is_after_value = True
            continue
        if is_after_value and not consume_token(","):
            _reject_json_constant(text[position : position + 20])
        if type(parent) is dict:
            key, position = decoder.raw_decode(text, position)
            if type(key) is not str or not consume_token(":"):
                _reject_json_constant(text[position : position + 20])
        value = {} if consume_token("{") else [] if consume_token("[") else None
        is_after_value = value is None
        if is_after_value:
            value, position = decoder.raw_decode(text, position)
        else:
            parents.append(value)
        if key is None:
            parent.append(value)
        else:
            parent[key] = value
    if position < len(text):
        _reject_json_constant(text[position : position + 20])
    return document[0]


def _decode(text: str, decoder: json.JSONDecoder) -> object:
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_iteratively(text, decoder)


def _map_json_objects(
    json_strings: pd.Series, convert: Callable[[dict], object], default: object = None
) -> Iterator:
    """Parse each JSON object and apply ``convert``. Yields ``default`` for any other input or on a ValueError."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    for text in json_strings:
        try:
            document = _decode(text, decoder) if isinstance(text, str) else None
            yield convert(document) if isinstance(document, dict) else default
        except ValueError:
            yield default


def _parse_tagged_value(value: object) -> tuple[str, object]:
    if type(value) is not dict or len(value) != 1:
        raise ValueError("not a tagged value")
    ((tag, content),) = value.items()
    if type(content) is not _CONTENT_TYPES.get(tag):
        raise ValueError(f"{tag} is unknown or has the wrong content")
    return tag, content


def _scalar_to_json(tag: str, content: object) -> str:
    """Serialize a scalar to plain JSON, preserving full numeric precision."""
    if tag in ("S", "B"):
        return encode_basestring_ascii(content)
    if tag == "N" and _NUMBER_PATTERN.fullmatch(content):
        return str(Decimal(content))
    if tag == "BOOL":
        return json.dumps(content)
    if tag == "NULL" and content:
        return "null"
    raise ValueError(f"{tag} has the wrong content")


def _untag_image(image: dict) -> tuple[int, str, int]:
    """Return the image's attribute count, plain JSON and leaf count. Uses a stack to avoid the recursion limit."""
    tokens, leaf_count = ["{"], 0
    stack = [(iter(image.items()), "}")]
    while stack:
        members, closing_token = stack[-1]
        for key, value in members:
            tag, content = _parse_tagged_value(value)
            if tokens[-1] not in ("{", "["):
                tokens.append(",")
            if key is not None:
                tokens.append(encode_basestring_ascii(key) + ":")
            if tag == "M":
                tokens.append("{")
                stack.append((iter(content.items()), "}"))
                break
            if tag in ("L", "SS", "NS"):
                tokens.append("[")
                stack.append(
                    (
                        iter(
                            [(None, e if tag == "L" else {tag[0]: e}) for e in content]
                        ),
                        "]",
                    )
                )
                break
            tokens.append(_scalar_to_json(tag, content))
            leaf_count += 1
        else:
            tokens.append(closing_token)
            stack.pop()
    return len(image), "".join(tokens), leaf_count


def _untag_batch(images: pd.Series) -> pd.DataFrame:
    rows = _map_json_objects(images, _untag_image, default=(0, None, 0))
    return pd.DataFrame(rows, columns=["attribute_count", "plain_json", "leaf_count"])


def _collect_tagged_paths(image: dict) -> frozenset[tuple[str, str]]:
    paths, queue = set(), list(image.items())
    for path, value in queue:
        if type(value) is dict and len(value) == 1:
            ((tag, content),) = value.items()
            paths.add((path, tag))
            if tag == "M" and type(content) is dict:
                queue += [(f"{path}.{key}", child) for key, child in content.items()]
            elif tag == "L" and type(content) is list:
                queue += [(path + LIST_PATH_SEGMENT, child) for child in content]
    return frozenset(paths)


def _serialize_tagged_paths(paths: frozenset[tuple[str, str]]) -> str:
    return json.dumps(
        [{"attribute_path": path, "tag": tag} for path, tag in sorted(paths)]
    )


def _collect_plain_paths(document: dict) -> frozenset[tuple[PathSegments, type]]:
    paths = set()
    queue = [((key,), value) for key, value in document.items()]
    for segments, value in queue:
        value_type = type(value)
        paths.add(
            (
                segments,
                (
                    float
                    if value_type is int and not -(2**63) <= value < 2**63
                    else value_type
                ),
            )
        )
        if value_type is dict:
            queue += [((*segments, f".{key}"), child) for key, child in value.items()]
        elif value_type is list:
            queue += [((*segments, LIST_PATH_SEGMENT), child) for child in value]
    return frozenset(paths)


def _serialize_plain_paths(paths: frozenset[tuple[PathSegments, type]]) -> str:
    entries_by_path: dict[str, tuple[PathSegments, set[str]]] = {}
    for segments, value_type in sorted(paths, key=lambda path: path[0]):
        _, types = entries_by_path.setdefault("".join(segments), (segments, set()))
        if value_type in _SPARK_TYPE_NAMES:
            types.add(_SPARK_TYPE_NAMES[value_type])
    return json.dumps(
        [
            {"steps": segments, "kinds": sorted(types)}
            for segments, types in entries_by_path.values()
        ]
    )


def _infer_shapes(
    json_col: Column,
    collect_paths: Callable[[dict], frozenset],
    serialize: Callable[[frozenset], str],
) -> Column:
    def infer_batch_shapes(batch: pd.Series) -> pd.Series:
        serialize_cached = cache(serialize)
        return pd.Series(
            _map_json_objects(
                batch, lambda document: serialize_cached(collect_paths(document))
            ),
            dtype=object,
        )

    return F.pandas_udf(infer_batch_shapes, "string")(json_col)


def untag_image(image: Column) -> Column:
    """Strip the type tags from any table's image, returning ``attribute_count``, ``plain_json`` and ``leaf_count``.

    ``plain_json`` is null unless every value has exactly one known tag with valid content for that tag.
    """
    return F.pandas_udf(
        _untag_batch, "attribute_count int, plain_json string, leaf_count int"
    )(image)


def infer_tagged_shape(image: Column) -> Column:
    """Return the distinct paths and tags in a typed image, as JSON matching ``TAGGED_SHAPE_SCHEMA``."""
    return _infer_shapes(image, _collect_tagged_paths, _serialize_tagged_paths)


def infer_plain_shape(body: Column) -> Column:
    """Return each path in a plain JSON object with its non-null value types, as JSON matching ``PLAIN_SHAPE_SCHEMA``.

    Concatenating the segments in ``steps`` gives the full path: ``["tasks", "[]", ".id"]`` becomes ``tasks[].id``.
    """
    return _infer_shapes(body, _collect_plain_paths, _serialize_plain_paths)
