"""Typed and cleaned inputs shared by many jobs.

``valid_orders`` and ``latest_*`` are the canonical starting points of the
order, restaurant and driver reports.  They are plain DataFrame plans: Catalyst
pushes the reports' column selections and filters down into the feed scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.money import money
from platewise.functions.timestamps import parse_utc_timestamp
from platewise.operators.dedup import drop_exact_copies, latest_per_key
from platewise.sources.feeds import read_feed

ORDER_COLUMNS = ["order_id", "user_key", "restaurant_key", "driver_key", "order_date",
                 "total_amount", "payment_key", "dt_current_timestamp"]


def typed_orders(raw: DataFrame) -> DataFrame:
    """Order feed with a UTC ``order_date``, ``DECIMAL(10,2)`` amount and unified payment key.

    The drifted ``payment_id`` field fills ``payment_key`` when that is missing.
    Works on batch and streaming inputs.
    """
    return raw.select(
        "order_id", "user_key", "restaurant_key", "driver_key",
        parse_utc_timestamp("order_date").alias("order_date"),
        money("total_amount").alias("total_amount"),
        F.coalesce("payment_key", "payment_id").alias("payment_key"),
        F.col("dt_current_timestamp").cast("timestamp").alias("dt_current_timestamp"),
    )


def valid_orders(raw: DataFrame, latest: bool = True, require_date: bool = True) -> DataFrame:
    """Orders fit for reporting: an id, a positive amount and (by default) a parsed date.

    ``latest=True``: one row per order id, the latest ``dt_current_timestamp``
    winning, then the largest amount.  ``latest=False``: only exact resends
    are removed.
    """
    rule = F.col("order_id").isNotNull() & (F.col("total_amount") > 0)
    if require_date:
        rule = rule & F.col("order_date").isNotNull()
    if latest:
        return latest_per_key(typed_orders(raw).where(rule), ["order_id"], ["dt_current_timestamp", "total_amount"])
    return typed_orders(drop_exact_copies(raw)).where(rule)


def load_valid_orders(spark: SparkSession, base: str, latest: bool = True,
                      require_date: bool = True) -> DataFrame:
    return valid_orders(read_feed(spark, base, "order_feed"), latest=latest, require_date=require_date)


def latest_restaurants(raw: DataFrame) -> DataFrame:
    """The newest snapshot of each restaurant (ties: most reviews)."""
    return latest_per_key(raw, ["restaurant_id"], ["dt_current_timestamp", "num_reviews"])


def load_latest_restaurants(spark: SparkSession, base: str) -> DataFrame:
    return latest_restaurants(read_feed(spark, base, "restaurant_src"))


def latest_drivers(raw: DataFrame) -> DataFrame:
    return latest_per_key(raw, ["driver_id"], ["dt_current_timestamp"])


def load_latest_drivers(spark: SparkSession, base: str) -> DataFrame:
    return latest_drivers(read_feed(spark, base, "driver_src"))
