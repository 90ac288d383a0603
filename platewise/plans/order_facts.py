"""One row per order: facts with the parties as they were at the time, and milestones from placement to receipt."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.timestamps import epoch_ms_to_timestamp
from platewise.operators.as_of import join_changes, join_snapshots
from platewise.plans.inputs import load_valid_orders, valid_orders
from platewise.session import work_path
from platewise.sources.bucketed import store_by_key
from platewise.sources.feeds import read_feed
from platewise.sources.files import write

RESTAURANT = {"restaurant_id": "restaurant_id", "cuisine_type": "cuisine_type", "city": "restaurant_city",
              "average_rating": "restaurant_rating"}
DRIVER = {"driver_id": "driver_id", "vehicle_type": "vehicle_type"}
MILESTONES = {"accepted": "accepted_at", "picked up": "picked_up_at", "delivered": "delivered_at", "cancelled": "cancelled_at"}


def fact_orders(valid: DataFrame, restaurants: DataFrame, drivers: DataFrame, users: DataFrame) -> DataFrame:
    """Every valid order with its restaurant, driver and customer as they were when it was placed.

    Snapshots and changes that come later never alter it.  What was not known
    then is null, as is the city of a customer whose account was deleted.
    """
    orders = valid.select("order_id", F.col("dt_current_timestamp").alias("order_event_time"), "total_amount",
                          "restaurant_key", "driver_key", "user_key")
    changes = users.withColumn("customer", F.coalesce("cpf", "user_identifier"))
    placed = join_changes(orders, "user_key", "order_event_time", changes, "customer", "dt_current_timestamp", ["sequenceNum"], "user")
    placed = join_snapshots(placed, "restaurant_key", "order_event_time", restaurants, "cnpj", "dt_current_timestamp", RESTAURANT)
    placed = join_snapshots(placed, "driver_key", "order_event_time", drivers, "license_number", "dt_current_timestamp", DRIVER)
    city = F.when(F.col("user.operation") != "DELETE", F.col("user.city")).alias("customer_city")
    return placed.select("order_id", "order_event_time", "total_amount", *RESTAURANT.values(), *DRIVER.values(), city)


def fact_orders_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the order fact table to ``path`` and return it."""
    facts = fact_orders(load_valid_orders(spark, base), read_feed(spark, base, "restaurant_src"),
                        read_feed(spark, base, "driver_src"), read_feed(spark, base, "app_user_changes"))
    path = path or work_path(spark, "fact_orders")
    write(facts, path)
    return spark.read.schema(facts.schema).parquet(path)


def order_timeline(orders: DataFrame, events: DataFrame, routes: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every valid order with the times of its milestones; null for those it lacks.

    Each feed shrinks to one row an order before the joins.  On feeds stored by
    order none of this moves a row, so the joins ask for a merge rather than a
    broadcast.
    """
    placed = valid_orders(orders, latest=False).groupBy("order_id").agg(F.max("dt_current_timestamp").alias("placed_at"))
    name = F.lower(F.trim(F.translate("status.status_name", "_", " ")))
    named = events.select(F.col("order_identifier").alias("order_id"), "status_id", name.alias("name"), F.col("status.timestamp").alias("ms")) \
        .where("name IS NOT NULL AND ms IS NOT NULL")
    reached = named.groupBy("order_id").agg(
        *[epoch_ms_to_timestamp(F.min(F.when(F.col("name") == status, F.col("ms")))).alias(column) for status, column in MILESTONES.items()],
        F.max(F.struct("ms", "status_id", "name")).alias("last"))
    reached = reached.select("order_id", *MILESTONES.values(), F.col("last.name").alias("last_status"),
                             epoch_ms_to_timestamp("last.ms").alias("last_status_at"))
    driven = routes.groupBy("order_id").agg(F.min("start_time").alias("route_started_at"), F.max("end_time").alias("route_ended_at"))
    paid = receipts.groupBy("order_id").agg(F.min("receipt_generated_at").alias("receipt_at"))
    for milestones in (reached, driven, paid):
        placed = placed.join(milestones.hint("merge"), "order_id", "left")
    return placed


def order_timeline_job(spark: SparkSession, base: str, root: str | None = None, prefix: str | None = None,
                       buckets: int | None = None) -> DataFrame:
    """Store the four feeds by order under ``root``, as tables whose names start with ``prefix``, and join them."""
    root, prefix = root or work_path(spark, "feeds_by_order"), prefix or f"by_order_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = {"order_feed": "order_id", "order_status": "order_identifier", "route_src": "order_id", "receipt_src": "order_id"}
    return order_timeline(*[store_by_key(read_feed(spark, base, feed), f"{prefix}_{feed}", f"{root}/{feed}", key, buckets)
                            for feed, key in keys.items()])
