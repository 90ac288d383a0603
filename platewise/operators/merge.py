"""Upsert (MERGE) of a source batch into a target table, as DataFrame operations.

The merge is one full outer join on the key: matched rows take the source
values only when a compared column differs null-safely, unmatched source rows
are inserted and unmatched target rows stay.  A key that occurs twice in the
source is ambiguous and fails the merge, as a SQL MERGE does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AmbiguousMergeSource(Exception):
    """Raised when several source rows match one target key."""


def check_unique(df: DataFrame, keys: Sequence[str]) -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise AmbiguousMergeSource(f"source has several rows for key {dup[0].asDict()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str],
                 columns: Sequence[str], action_col: str = "action") -> DataFrame:
    """Merged rows with an action per key: ``updated``, ``unchanged``, ``inserted`` or ``kept``."""
    keys = list(keys)
    check_unique(source, keys)
    data = [c for c in columns if c not in keys]
    t = target.select(*keys, F.struct(*data).alias("__t"))
    s = source.select(*keys, F.struct(*data).alias("__s"))
    j = t.join(s, keys, "full_outer")
    differs = None
    for c in compare:
        d = ~F.col(f"__t.{c}").eqNullSafe(F.col(f"__s.{c}"))
        differs = d if differs is None else differs | d
    action = F.when(F.col("__t").isNull(), "inserted").when(F.col("__s").isNull(), "kept") \
        .when(differs, "updated").otherwise("unchanged")
    j = j.withColumn(action_col, action)
    take_source = F.col(action_col).isin("inserted", "updated")
    return j.select(*keys, *[F.when(take_source, F.col(f"__s.{c}")).otherwise(F.col(f"__t.{c}")).alias(c)
                             for c in data], action_col)
