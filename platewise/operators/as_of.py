"""Join rows with what was known at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.dedup import latest_per_key
from platewise.operators.sequences import range_split, sequence_lead


def join_snapshots(rows: DataFrame, key: str, time: str, snapshots: DataFrame, snapshot_key: str, snapshot_time: str,
                   columns: dict[str, str]) -> DataFrame:
    """``rows`` with ``columns`` (name in snapshots: new name) of their key's latest snapshot at or before ``time``.

    For dimensions with few snapshots a key: each is valid until the next one,
    so every row meets at most one.  Spark broadcasts a small dimension, and
    splits a frequent key of ``rows`` otherwise.  Of snapshots with one key and
    time, the greatest row counts.
    """
    single = latest_per_key(snapshots.where(F.col(snapshot_key).isNotNull()), [snapshot_key, snapshot_time], [])
    spans = sequence_lead(single, [snapshot_key], [snapshot_time], snapshot_time, "__until").select(
        F.col(snapshot_key).alias("__key"), F.col(snapshot_time).alias("__from"), "__until",
        *[F.col(old).alias(new) for old, new in columns.items()])
    valid = (F.col(time) >= F.col("__from")) & (F.col("__until").isNull() | (F.col(time) < F.col("__until")))
    return rows.join(spans, (F.col(key) == F.col("__key")) & valid, "left").drop("__key", "__from", "__until")


def join_changes(rows: DataFrame, key: str, time: str, changes: DataFrame, change_key: str, change_time: str,
                 rank: Sequence[str], out: str) -> DataFrame:
    """``rows`` with ``out``: of the changes of their key at or before ``time``, that with the greatest ``rank``, as a struct.

    For large change feeds in which one key may have very many rows and
    changes.  Both sides are dealt together over ranges of key and time; what
    was known at the start of a range is carried over from earlier ones, by a
    table of at most one row a range.  Of changes with equal rank the greatest
    row counts.  A null key matches nothing.
    """
    change = F.struct(F.struct(*rank).alias("rank"), F.struct(*changes.columns).alias("row")).alias("__change")
    known = changes.where(F.col(change_key).isNotNull()).select(
        F.col(change_key).alias("__key"), F.col(change_time).alias("__time"), change)
    keyed = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(time).alias("__time"), F.struct(*rows.columns).alias("__row"))
    ranged = range_split(keyed.unionByName(known, allowMissingColumns=True), ["__key", "__time"])
    greatest = ranged.groupBy("__range", "__key").agg(F.max("__change").alias("__greatest"))
    earlier = Window.partitionBy("__key").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = greatest.select("__range", "__key", F.max("__greatest").over(earlier).alias("__carried")).where("__carried IS NOT NULL")
    until_now = Window.partitionBy("__range", "__key").orderBy("__time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("__here", F.max("__change").over(until_now)).where("__row IS NOT NULL").join(
        F.broadcast(carried), ["__range", "__key"], "left")
    latest = F.greatest("__here", "__carried")["row"].alias(out)
    return found.select("__row.*", latest).unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
