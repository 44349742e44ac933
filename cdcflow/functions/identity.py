"""Build and parse the source ARNs and raw zone object keys of change records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcflow.functions.names import as_column, named
from cdcflow.specs import TableSpec

# Captures the second "/" field of the sixth ":" field: <name> in arn:test:kv:local:0:table/<name>/stream/<time>.
_SOURCE_ARN_PATTERN = r"\A(?:[^:]*:){5}[^:/]*/([^:/]+)"


def source_table_name(source_arn: Column | str) -> Column:
    """Extract the table name from a source ARN, or return null if it has none."""
    return F.get(
        F.regexp_extract_all(as_column(source_arn), F.lit(_SOURCE_ARN_PATTERN), 1), 0
    )


def build_source_arn(
    table_name: Column, arn_prefix: str = "arn:cdcflow:kv:local:0"
) -> Column:
    """Build a source ARN for ``table_name`` that round-trips through :func:`source_table_name`."""
    return F.concat(F.lit(f"{arn_prefix}:table/"), table_name, F.lit("/stream"))


def object_key(spec: TableSpec, item: Column | None = None) -> Column:
    """Build an item's raw zone object key from the ``item`` struct or from top-level columns.

    Returns null if any key part is null, so an item with an incomplete key can't overwrite another item.
    """
    parts = [F.lit(spec.raw_folder)]
    for index, key in enumerate(spec.object_keys):
        if index:
            parts.append(F.lit("_"))
        parts.append(named(key) if item is None else item[key])
    return F.concat(*parts, F.lit(".json"))


def raw_table_name(key: Column | str, specs: tuple[TableSpec, ...]) -> Column:
    """Return the raw table name for an object key's folder prefix, or null if no table matches."""
    return F.coalesce(
        *[
            F.when(as_column(key).startswith(spec.raw_folder), spec.name)
            for spec in specs
        ]
    )
