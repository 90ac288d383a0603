"""Type 2 upsert into a stored dimension: a change closes the current version and opens the next."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.sequences import sequence_lag


def apply_snapshots(current: DataFrame, snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """The current versions and all that follow from them once ``snapshots`` are applied.

    ``current`` and ``snapshots`` have the keys, the tracked columns and
    ``valid_from``, at most one row per key and time.  Snapshots no newer than
    their key's current version are already applied, so a repeated batch changes
    nothing.  One key may have any share of the rows: neighbours are found over
    ranges of the sort order.
    """
    columns = [*keys, *tracked, "valid_from"]
    since = current.select(*keys, F.col("valid_from").alias("since"))
    later = snapshots.join(since, list(keys), "left").where("since IS NULL OR valid_from > since")
    events = current.select(*columns, F.lit(True).alias("opens")).union(later.select(*columns, F.lit(False)))
    events = sequence_lag(events.withColumn("state", F.struct(*tracked)), keys, ["valid_from"], "state", "before")
    versions = events.where(F.col("opens") | ~F.col("state").eqNullSafe(F.col("before"))).select(*columns)
    return sequence_lag(versions, keys, ["valid_from"], "valid_from", "valid_to", descending=True)


def upsert_versions(path: str, snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Apply ``snapshots`` to the dimension stored at ``path`` and return it; a new one starts empty.

    The dimension is partitioned by ``is_current``.  One write replaces the
    current versions and adds those that were closed; versions closed earlier
    are neither read nor written.  Snapshots without a key or time are left out.
    """
    spark = snapshots.sparkSession
    snapshots = snapshots.select(*keys, *tracked, "valid_from").dropna(subset=[*keys, "valid_from"])
    parts = ["is_current", "added_by"]
    layout = snapshots.withColumns({"valid_to": F.col("valid_from"), "is_current": F.lit(True), "added_by": F.lit("")}).schema
    spark.createDataFrame([], layout).write.mode("append").partitionBy(*parts).parquet(path)
    stored = spark.read.schema(layout).parquet(path)
    versions = apply_snapshots(stored.where("is_current"), snapshots, keys, tracked)
    current = F.col("valid_to").isNull()
    versions.withColumns({"is_current": current, "added_by": F.when(current, "latest").otherwise(uuid.uuid4().hex)}).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    return spark.read.schema(layout).parquet(path).drop("added_by")
