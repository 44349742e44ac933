"""Quote identifiers and string literals so that dots and quotes in them aren't parsed as SQL syntax."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains dots."""
    return F.col(quoted(name))


def as_column(column: Column | str) -> Column:
    return named(column) if isinstance(column, str) else column


def quote_sql_string(value: str) -> str:
    """Escape ``value`` as a SQL string literal for DDL statements, which don't support parameters."""
    return (
        "'"
        + re.sub(
            r"['\\$\x00-\x1f]", lambda match: f"\\u{ord(match.group()):04x}", value
        )
        + "'"
    )
