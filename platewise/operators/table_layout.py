"""Changes of a table's columns: rename, retype, drop, and add with defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ValuesLost(Exception):
    """Raised when values do not fit the type that a column should get."""


def to_layout(rows: DataFrame, layout: StructType, renamed: Mapping[str, str] | None = None,
              defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """``rows`` with exactly the columns and types of ``layout``.

    Columns match by name, never by position; ``renamed`` maps old names to new
    ones.  A missing column is null.  Where a column is missing or null, its
    default counts.  Decimals are rounded half up; a value that does not fit
    its new type becomes null (see ``lost_values``).
    """
    renamed, defaults = renamed or {}, defaults or {}
    source = {renamed.get(name, name): name for name in rows.columns}

    def column(field) -> Column:
        value = F.col(f"`{source[field.name]}`").try_cast(field.dataType) if field.name in source else F.lit(None)
        if field.name in defaults:
            value = F.coalesce(value, defaults[field.name])
        return value.cast(field.dataType).alias(field.name)

    return rows.select(*map(column, layout.fields))


def lost_values(rows: DataFrame, layout: StructType, renamed: Mapping[str, str] | None = None) -> dict[str, int]:
    """Per column of ``layout``, how many values would not fit its type; columns without any are left out."""
    renamed = renamed or {}
    source = {renamed.get(name, name): name for name in rows.columns}
    counts = [F.count_if(F.col(f"`{source[f.name]}`").isNotNull() & F.col(f"`{source[f.name]}`").try_cast(f.dataType).isNull())
              .alias(f.name) for f in layout.fields if f.name in source]
    return {name: lost for name, lost in rows.agg(*counts).first().asDict().items() if lost}


def append_in_layout(stored: DataFrame, delivery: DataFrame, target: str, layout: StructType,
                     renamed: Mapping[str, str] | None = None, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Write a stored table and a delivery, each in its own layout, as one table of ``layout`` to ``target``.

    Refuses with ValuesLost, before it writes anything, if a value fits no more.
    """
    parts = (stored, delivery)
    for part in parts:
        lost = lost_values(part, layout, renamed)
        if lost:
            raise ValuesLost(lost)
    first, second = (to_layout(part, layout, renamed, defaults) for part in parts)
    first.union(second).write.mode("overwrite").parquet(target)
    return stored.sparkSession.read.schema(layout).parquet(target)
