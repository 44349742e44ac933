"""Operations on arrays of structs with an ID field. All are row-level and require no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(elements: Column, id_field: str) -> Column:
    """Deduplicate an array by ``id_field``, keeping the first occurrence and dropping elements with a null ID."""
    return F.filter(
        elements,
        lambda element, index: F.array_position(elements[id_field], element[id_field])
        == index + 1,
    )


def deduplicate_keep_last(elements: Column, id_field: str) -> Column:
    return deduplicate_keep_first(F.reverse(elements), id_field)


def diff_lists(df: DataFrame, old_col: str, new_col: str, id_field: str) -> DataFrame:
    """Return one row per ID whose element differs between the arrays ``old_col`` and ``new_col``.

    Only the first element per ID is compared, and null arrays are treated as empty. Both columns are replaced
    by the matching element, and ``change_kind`` is ADDED, DROPPED or CHANGED.
    """
    before, after = F.col(old_col), F.col(new_col)
    ids = F.array_union(
        *[F.coalesce(elements[id_field], F.array()) for elements in (before, after)]
    )
    exploded = df.where(~before.eqNullSafe(after)).withColumn(
        id_field, F.explode(F.array_compact(ids))
    )
    paired = exploded.withColumns(
        {
            column: F.get(
                column,
                (F.array_position(F.col(column)[id_field], F.col(id_field)) - 1).cast(
                    "int"
                ),
            )
            for column in (old_col, new_col)
        }
    )
    change_kind = (
        F.when(before.isNull(), "ADDED")
        .when(after.isNull(), "DROPPED")
        .otherwise("CHANGED")
    )
    return paired.where(~before.eqNullSafe(after)).withColumn(
        "change_kind", change_kind
    )
