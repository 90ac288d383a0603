"""Deduplication operators.

``latest_per_key`` keeps one row per key with an aggregate rather than a
window: ``max`` over a struct whose leading fields are the ordering columns.
The aggregate combines map-side, so a key that holds a large share of the rows
collapses to one row per task before the shuffle instead of sending all of its
rows to one task.  The whole row is the last tie-breaker, which makes the
choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Remove rows that repeat another row in every column (feed resends)."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` values.

    Ordering columns compare left to right; null is the smallest value, so a
    row with a null ordering value only wins when no other row has one.
    """
    ordered = [(F.col(c) if isinstance(c, str) else c).alias(f"__o{i}") for i, c in enumerate(order_by)]
    row = F.struct(*[F.col(c) for c in df.columns]).alias("__row")
    best = F.max(F.struct(*ordered, row)).alias("__best")
    return df.groupBy(*keys).agg(best).select("__best.__row.*")
