"""Idle time of drivers: how long a shift has no open order between its first and its last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.sources.feeds import read_feed

DAY = 86_400
SHIFT = ["driver_id", "start_time", "end_time"]


def dispatched_orders(events: DataFrame) -> DataFrame:
    """``assigned`` and ``ended`` per driver and order; orders that lack either are left out.

    An order ends when it is first delivered or cancelled, not before it was
    assigned.  Status names compare without case, outer spaces and underscores.
    """
    name = F.lower(F.trim(F.replace("status_name", F.lit("_"), F.lit(" "))))
    events = events.select("driver_id", "order_id", "event_time", name.alias("status"))
    assigned = events.where("status = 'assigned'").groupBy("driver_id", "order_id").agg(F.min("event_time").alias("assigned"))
    ends = events.where("status IN ('delivered', 'cancelled')").join(assigned, ["driver_id", "order_id"])
    return ends.where("event_time >= assigned").groupBy("driver_id", "order_id").agg(
        F.min("assigned").alias("assigned"), F.min("event_time").alias("ended"))


def idle_time(shifts: DataFrame, events: DataFrame) -> DataFrame:
    """Per shift row: its orders, the gaps between them, and their total and longest minutes.

    Shifts meet orders by driver and day, not all orders of a driver.  An order
    belongs to every shift in which it was assigned.
    """
    spans = shifts.select(*SHIFT).where("start_time < end_time").distinct()
    day = F.explode(F.sequence(*(F.floor(F.unix_seconds(time) / DAY) for time in ("start_time", "end_time"))))
    orders = dispatched_orders(events).withColumn("day", F.floor(F.unix_seconds("assigned") / DAY))
    worked = spans.withColumn("day", day).join(orders, ["driver_id", "day"]).where(
        "assigned >= start_time AND assigned < end_time")
    earlier = Window.partitionBy(*SHIFT).orderBy("assigned").rowsBetween(Window.unboundedPreceding, -1)
    gap = (F.unix_micros("assigned") - F.unix_micros(F.max("ended").over(earlier))) / 60e6
    minutes = F.when(F.col("gap") > 0, F.col("gap"))
    found = worked.withColumn("gap", gap).groupBy(*SHIFT).agg(
        F.count("*").alias("orders"), F.count(minutes).alias("gaps"), F.sum(minutes).alias("idle_minutes"),
        F.max(minutes).alias("longest_gap_minutes"))
    measures = ["orders", "gaps", "idle_minutes", "longest_gap_minutes"]
    return shifts.select("shift_id", *SHIFT).join(found, SHIFT, "left").fillna(0, measures).select("shift_id", "driver_id", *measures)


def idle_time_job(spark: SparkSession, base: str) -> DataFrame:
    return idle_time(read_feed(spark, base, "shift_src"), read_feed(spark, base, "dispatch_src"))
