"""Change data capture: current state (type 1) and versioned history (type 2).

Both take change rows that carry the full record after each change, a key, a
sequence column that orders the changes of a key, and a delete flag.  Arrival
order and exact resends never matter: the result depends only on the set of
change rows.

``current_state`` is one aggregate per key (the row with the greatest
sequence), so a key with many changes combines map-side.  ``version_history``
needs each row's neighbours; it sorts the rows into ranges of key and sequence,
so that even a key holding a large share of all changes is spread over many
tasks rather than sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.dedup import latest_per_key
from platewise.operators.sequences import range_split


def current_state(changes: DataFrame, keys: Sequence[str], sequence: str, is_delete: Column,
                  columns: Sequence[str]) -> DataFrame:
    """The newest change row per key, unless it is a delete (then the key is absent)."""
    flagged = changes.withColumn("__del", F.coalesce(is_delete, F.lit(False)))
    latest = latest_per_key(flagged, keys, [sequence])
    return latest.where(~F.col("__del")).select(*keys, *[c for c in columns if c not in keys])


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def version_history(changes: DataFrame, keys: Sequence[str], sequence: str, is_delete: Column,
                    tracked: Sequence[str], columns: Sequence[str],
                    start_col: str = "__START_AT", end_col: str = "__END_AT") -> DataFrame:
    """Type 2 history: one row per version with ``[start, end)`` in sequence numbers.

    A row starts a version when it is the key's first, is a delete, follows a
    delete, or differs from the previous row in a tracked column (null-safe).
    Other rows update their version in place, so a version shows its last
    row's values.  ``end`` is the next version's start (null for the open
    version).  Versions that start with a delete are removed; they still close
    the version before them.

    The rows are range-partitioned by key and sequence once.  A row's
    neighbours and the start of its version are found inside its range, or
    across its ends from a table with one row per range, which is broadcast.
    Rows with a null key are versions of their own.
    """
    keys, tracked = list(keys), list(tracked)
    payload = [c for c in columns if c not in keys]
    place = [*keys, sequence]
    rows = changes.select(*place, *payload, F.coalesce(is_delete, F.lit(False)).alias("__del"))
    ranged = range_split(rows.withColumn("__state", F.struct(*tracked, "__del")), place)
    own = Window.partitionBy("__range", *keys).orderBy(sequence)
    ranges = Window.orderBy("__range")
    has_key = reduce(and_, [F.col(k).isNotNull() for k in keys])

    def same_key(other: str) -> Column:
        return reduce(and_, [F.col(f"{other}.{k}") == F.col(k) for k in keys])

    ends = ranged.groupBy("__range").agg(F.max(F.struct(*place, "__state")).alias("__tail"))
    before = ends.select("__range", F.lag("__tail").over(ranges).alias("__before"))
    linked = ranged.join(F.broadcast(before), "__range").withColumn("__prev", F.when(has_key, F.coalesce(
        F.lag("__state").over(own), F.when(same_key("__before"), F.col("__before.__state")))))
    changed = reduce(or_, [_differs(F.col(f"__prev.{c}"), F.col(c)) for c in tracked])
    starts = linked.select("__range", *place, *payload, "__del", (
        F.col("__prev").isNull() | F.col("__del") | F.col("__prev.__del") | changed).alias("__start"))

    # A row without a start in its own range belongs to the last version that starts in an earlier one.
    edges = starts.groupBy("__range").agg(F.min(F.struct(*place, "__start")).alias("__head"),
                                          F.max(F.when(F.col("__start"), F.struct(*place))).alias("__began"))
    around = edges.select("__range", F.lead("__head").over(ranges).alias("__after"), F.max("__began").over(
        ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"))
    here = F.struct(F.col(sequence).alias("at"), F.col("__start").alias("start"))
    following = F.struct(F.col(f"__after.{sequence}").alias("at"), F.col("__after.__start").alias("start"))
    placed = starts.join(F.broadcast(around), "__range", "left").withColumns({
        "__own": F.max(F.when(F.col("__start"), F.col(sequence))).over(own.rowsBetween(Window.unboundedPreceding, 0)),
        "__next": F.when(has_key, F.coalesce(F.lead(here).over(own), F.when(same_key("__after"), following)))})
    return placed.where(~F.col("__del") & (F.col("__next").isNull() | F.col("__next.start"))).select(
        *keys, *payload, F.coalesce("__own", f"__earlier.{sequence}").alias(start_col), F.col("__next.at").alias(end_col))


def as_of(history: DataFrame, point, start_col: str = "__START_AT", end_col: str = "__END_AT") -> DataFrame:
    """Versions valid at sequence ``point``: start <= point < end (open end counts)."""
    p = F.lit(point)
    return history.where((F.col(start_col) <= p) & (F.col(end_col).isNull() | (F.col(end_col) > p)))
