"""Order-dependent operators that stay balanced when one key is very large.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
restaurant holding a tenth of all orders would then sort a tenth of the table
in a single task.  These operators instead range-partition on the full sort
order ``(keys..., order...)``, so a hot key is spread over as many tasks as
its size needs, work within each range, and repair the range boundaries with
a table that has one row per range (a proven size bound, so it is broadcast).

Range bounds come from a sample, so two evaluations of the same range
partitioning may disagree.  Every later step reads the range number more than
once, so the numbered rows are checkpointed (to the session's shared
checkpoint folder) and all of them see one numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import computed_once


def range_split(df: DataFrame, sort_cols: Sequence, num_ranges: int | None = None,
                name: str = "__range") -> DataFrame:
    """``df`` with ``name``: the number of its range in ``sort_cols`` order.

    Equal sort values always share a range.  The result is checkpointed, so
    the numbering is fixed however often it is read (and the work before it
    survives lost executors).
    """
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return computed_once(df.repartitionByRange(n, *sort_cols).withColumn(name, F.spark_partition_id()))


def sequence_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 out: str, num_ranges: int | None = None, descending: bool = False,
                 null_keys: bool = False) -> DataFrame:
    """``lag(value)`` over rows of the same ``keys`` ordered by ``order``
    (``descending`` reverses ``order``, which makes it a ``lead``).

    ``order`` should make rows of a key unique (end it with an id).  Rows with
    a null key are sequenced together when ``null_keys`` is set, as a window
    would; otherwise they get a null ``out``.
    """
    keys, order = list(keys), list(order)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ranged = range_split(df, [F.col(k) for k in keys] + sort, num_ranges, "__sl_range")
    w = Window.partitionBy("__sl_range", *keys).orderBy(*sort)
    local = ranged.withColumns({out: F.lag(value).over(w), "__sl_first": F.row_number().over(w) == 1,
                                "__sl_tail": F.lead(F.lit(1)).over(w).isNull()})
    # Last row of every range (the tail row of its greatest key; keys are unique among tail rows, so the
    # struct maximum never compares values), and for each range that of the nearest non-empty range before.
    tail = local.where("__sl_tail").groupBy("__sl_range").agg(F.max(F.struct(*keys, value)).alias("__sl_last"))
    bounds = tail.select("__sl_range", F.lag("__sl_last").over(Window.orderBy("__sl_range")).alias("__sl_prev"))
    joined = local.join(F.broadcast(bounds), "__sl_range", "left")
    same_key = None
    for k in keys:
        eq = F.col(f"__sl_prev.{k}").eqNullSafe(F.col(k)) if null_keys else F.col(f"__sl_prev.{k}") == F.col(k)
        same_key = eq if same_key is None else same_key & eq
    carried = F.when(F.col("__sl_first") & F.coalesce(same_key, F.lit(False)), F.col(f"__sl_prev.{value}"))
    fixed = joined.withColumn(out, F.when(F.col("__sl_first"), carried).otherwise(F.col(out)))
    fixed = fixed.drop("__sl_range", "__sl_first", "__sl_tail", "__sl_prev")
    if null_keys:
        return fixed
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    return fixed.withColumn(out, F.when(~null_key, F.col(out)))


def sequence_lead(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  out: str, num_ranges: int | None = None, null_keys: bool = False) -> DataFrame:
    """``lead(value)`` over rows of the same ``keys`` ordered by ``order``; see ``sequence_lag``."""
    return sequence_lag(df, keys, order, value, out, num_ranges, descending=True, null_keys=null_keys)


def sequence_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                     lags: int = 1, num_ranges: int | None = None) -> DataFrame:
    """``df`` with ``__lag1`` .. ``__lag{lags}`` (``lag(value, i)``) and ``__running`` (the
    running ``sum(value)``) over rows of the same ``keys`` ordered by ``order``.

    The same values as a ``Window.partitionBy(keys).orderBy(order)`` frame,
    null keys forming one sequence, but computed on ranges of the full sort
    order.  Only the first key of a range can have rows in earlier ranges, and
    every earlier range holding it ends with it; so one row per range (its
    first and last key, the last key's sum and its last ``lags`` values) is
    all the carrying needs, and that table is broadcast.
    """
    keys, order = list(keys), list(order)
    ranged = range_split(df, keys + order, num_ranges, "__sr_range")
    w = Window.partitionBy("__sr_range", *keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({
        "__sr_pos": F.row_number().over(w),
        "__sr_left": F.count(F.lit(1)).over(Window.partitionBy("__sr_range", *keys)) - F.row_number().over(w),
        "__sr_cum": F.sum(value).over(upto),
        **{f"__lag{i}": F.lag(value, i).over(w) for i in range(1, lags + 1)}})
    # Per range and key: the sum and the last ``lags`` values in order (null values kept).
    per_key = local.groupBy("__sr_range", *keys).agg(
        F.sum(value).alias("__sr_sum"),
        F.sort_array(F.collect_list(F.when(F.col("__sr_left") < lags, F.struct("__sr_pos", F.col(value).alias("v")))))
        .alias("__sr_tail"))
    key = F.struct(*keys)
    per_range = per_key.groupBy("__sr_range").agg(
        F.min(key).alias("__sr_first"),
        F.max_by(F.struct("__sr_sum", F.transform("__sr_tail", lambda t: t["v"]).alias("tail")), key).alias("__sr_last"),
        F.max(key).alias("__sr_last_key"))
    # Chain the ranges that end in the same key: carried sum and the values before each range.
    chain = Window.partitionBy("__sr_last_key").orderBy("__sr_range").rowsBetween(Window.unboundedPreceding, 0)
    carried = per_range.select(
        "__sr_range", "__sr_first", "__sr_last_key",
        F.sum("__sr_last.__sr_sum").over(chain).alias("__sr_carry_sum"),
        F.flatten(F.collect_list("__sr_last.tail").over(chain)).alias("__sr_carry_tail"))
    prev = Window.orderBy("__sr_range")
    bounds = carried.select(
        "__sr_range", "__sr_first",
        F.lag("__sr_last_key").over(prev).alias("__sr_prev_key"),
        F.lag("__sr_carry_sum").over(prev).alias("__sr_prev_sum"),
        F.lag("__sr_carry_tail").over(prev).alias("__sr_prev_tail"))
    j = local.join(F.broadcast(bounds), "__sr_range", "left")
    carries = F.coalesce(F.col("__sr_prev_key").eqNullSafe(key) & F.col("__sr_first").eqNullSafe(key), F.lit(False))
    prev_sum = F.when(carries, F.col("__sr_prev_sum"))
    running = F.when(F.col("__sr_cum").isNull() & prev_sum.isNull(), F.lit(None)) \
        .otherwise(F.coalesce(prev_sum, F.lit(0)) + F.coalesce("__sr_cum", F.lit(0)))
    fixed = {"__running": running.cast(df.schema[value].dataType)}
    for i in range(1, lags + 1):
        back = F.try_element_at(F.col("__sr_prev_tail"), (F.col("__sr_pos") - i - 1).cast("int"))
        fixed[f"__lag{i}"] = F.when(F.col("__sr_pos") > i, F.col(f"__lag{i}")).when(carries, back)
    helpers = ["__sr_range", "__sr_pos", "__sr_left", "__sr_cum", "__sr_first", "__sr_prev_key", "__sr_prev_sum",
               "__sr_prev_tail"]
    return j.withColumns(fixed).drop(*helpers)


def exact_percentile(df: DataFrame, groups: Sequence[str], value: str, p: float = 0.5,
                     out: str = "percentile", num_ranges: int | None = None) -> DataFrame:
    """Exact percentile ``p`` of ``value`` per group, interpolated linearly between
    the two nearest ranks (as SQL ``percentile`` / ``quantile_cont``).

    The values are range-partitioned on ``(groups..., value)``; each range
    numbers its rows locally, per-range counts give every row its global rank
    inside its group, and only the one or two rows at the target ranks are
    kept.  No group is ever gathered into a single task.
    """
    groups = list(groups)
    vals = df.select(*groups, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    ranged = range_split(vals, groups + ["__v"], num_ranges)
    w = Window.partitionBy("__range", *groups).orderBy("__v")
    local = ranged.withColumn("__pos", F.row_number().over(w) - 1)
    counts = ranged.groupBy("__range", *groups).agg(F.count(F.lit(1)).alias("__n"))
    wg = Window.partitionBy(*groups).orderBy("__range")
    offsets = counts.select(
        "__range", *groups,
        F.coalesce(F.sum("__n").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.sum("__n").over(Window.partitionBy(*groups)).alias("__total"))
    on = ["__range", *groups]
    ranked = local.join(offsets, [local[c].eqNullSafe(offsets[c]) for c in on], "inner") \
        .select(*[local[c] for c in groups], "__v", (F.col("__pos") + F.col("__off")).alias("__rank"),
                "__total")
    target = (F.col("__total") - 1) * F.lit(p)
    lo, hi = F.floor(target), F.ceil(target)
    picked = ranked.where((F.col("__rank") == lo) | (F.col("__rank") == hi))
    agg = picked.groupBy(*groups).agg(
        F.max(F.when(F.col("__rank") == lo, F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("__rank") == hi, F.col("__v"))).alias("__hi"),
        F.first((F.col("__total") - 1) * F.lit(p)).alias("__t"))
    frac = F.col("__t") - F.floor(F.col("__t"))
    return agg.select(*groups, (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * frac).alias(out))
