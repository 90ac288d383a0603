"""Order reports and the orders ETL job.

All reports start from ``valid_orders`` (orders with an id, a positive amount
and a parsed date, one row per order id) unless a report says otherwise.
Aggregates are computed first and windows run over the (small) aggregated
tables; order-by-order sequences use the range-partitioned operators so that
the flagship restaurant does not serialise on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.bands import ORDER_VALUE_HISTOGRAM, band, customer_segment, order_value_band
from platewise.functions.money import MONEY, MONEY_SUM, round_money
from platewise.functions.timestamps import utc_date, utc_wall
from platewise.operators.dedup import drop_exact_copies, latest_per_key
from platewise.operators.quality import null_profile
from platewise.operators.ranking import top_k_arrays
from platewise.operators.sequences import exact_percentile, sequence_lag, sequence_lead
from platewise.plans.inputs import load_valid_orders
from platewise.sources.feeds import read_feed
from platewise.sources.files import write_partitioned
from platewise.session import work_path


# ---------------------------------------------------------------- orders ETL

def enrich_orders(orders: DataFrame) -> DataFrame:
    """Value category (High above 50, Medium above 25, else Low) and a 10% delivery fee."""
    return orders.withColumns({
        "value_category": order_value_band("total_amount"),
        "delivery_fee": F.round(F.col("total_amount") * F.lit(Decimal("0.10")), 2).try_cast(MONEY),
    })


def add_eta(orders: DataFrame, minutes_per_km: float = 2.0, base_minutes: float = 15.0) -> DataFrame:
    """Estimated delivery minutes from the route distance; null without a distance."""
    return orders.withColumn("estimated_delivery_minutes",
                             F.col("distance_km") * F.lit(minutes_per_km) + F.lit(base_minutes))


ETL_COLUMNS = ["order_id", "customer_key", "restaurant_key", "driver_key", "order_date", "order_day",
               "total_amount", "distance_km", "value_category", "delivery_fee",
               "estimated_delivery_minutes"]


def orders_etl(valid: DataFrame, routes: DataFrame) -> DataFrame:
    """Valid orders with their route distance, value category, fee and ETA.

    Of several routes of an order, the one with the greatest ``route_id`` counts.
    """
    dist = latest_per_key(routes.select("order_id", "route_id", "distance_km"), ["order_id"], ["route_id"])
    joined = valid.join(dist.drop("route_id"), "order_id", "left")
    out = (joined.withColumnRenamed("user_key", "customer_key")
           .withColumn("order_day", utc_date("order_date"))
           .transform(enrich_orders).transform(add_eta))
    return out.select(*ETL_COLUMNS)


def orders_etl_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Run the ETL and write Parquet partitioned by ``order_day``; returns the written rows.

    Errors propagate to the caller (the job fails rather than reporting False).
    """
    result = orders_etl(load_valid_orders(spark, base), read_feed(spark, base, "route_src"))
    path = target or work_path(spark, "orders_etl")
    write_partitioned(result, path, ["order_day"], sort_within=["order_id"])
    back = spark.read.schema(result.schema).parquet(path)
    return back.select(*ETL_COLUMNS)


# ---------------------------------------------------------------- segments and profiles

def customer_segmentation(receipts: DataFrame) -> DataFrame:
    return receipts.select("receipt_id", "order_id", "total_amount", "item_count",
                           customer_segment("total_amount", "item_count").alias("segment"))


def customer_segmentation_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_segmentation(read_feed(spark, base, "receipt_src"))


def order_monthly_profile(valid: DataFrame) -> DataFrame:
    """Per (year, month, hour) in UTC: orders, plus the month's totals and the hour's share."""
    wall = utc_wall("order_date")
    hourly = valid.groupBy(F.year(wall).alias("year"), F.month(wall).alias("month"),
                           F.hour(wall).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("__sum"),
        F.min("total_amount").alias("__min"), F.max("total_amount").alias("__max"))
    month = Window.partitionBy("year", "month")
    return hourly.select(
        "year", "month", "hour", "orders",
        F.sum("orders").over(month).alias("month_orders"),
        F.sum("__sum").over(month).cast(MONEY_SUM).alias("month_revenue"),
        (F.sum("__sum").over(month) / F.sum("orders").over(month)).cast("double").alias("month_avg"),
        F.min("__min").over(month).cast(MONEY).alias("month_min"),
        F.max("__max").over(month).cast(MONEY).alias("month_max"),
    ).withColumn("hour_share_pct", F.round(F.col("orders") * 100.0 / F.col("month_orders"), 2).cast("double"))


def order_monthly_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return order_monthly_profile(load_valid_orders(spark, base))


def daily_revenue_trend(valid: DataFrame, window_rows: int = 7) -> DataFrame:
    """Daily totals, a mean of the last ``window_rows`` dated rows and a running total.

    The window runs over the daily aggregate (one row per day), so it is small
    whatever the order volume.
    """
    daily = valid.groupBy(utc_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    by_day = Window.orderBy("order_day")
    return daily.select(
        "order_day", "orders", F.col("revenue").cast(MONEY_SUM),
        F.round(F.avg("revenue").over(by_day.rowsBetween(-(window_rows - 1), 0)), 2).cast("double")
        .alias("rolling_7_revenue"),
        F.sum("revenue").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM)
        .alias("cumulative_revenue"))


def daily_revenue_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_revenue_trend(load_valid_orders(spark, base))


def order_to_order_change(valid: DataFrame) -> DataFrame:
    """Each order's amount change from the same restaurant's previous order (by date, then id)."""
    rows = valid.where(F.col("restaurant_key").isNotNull()) \
        .select("order_id", "restaurant_key", "order_date", "total_amount")
    seq = sequence_lag(rows, ["restaurant_key"], ["order_date", "order_id"], "total_amount",
                       "previous_amount")
    return seq.select("order_id", "restaurant_key", "order_date", "total_amount", "previous_amount",
                      (F.col("total_amount") - F.col("previous_amount")).try_cast(MONEY).alias("amount_change"))


def order_to_order_change_job(spark: SparkSession, base: str) -> DataFrame:
    return order_to_order_change(load_valid_orders(spark, base))


def status_transitions(status_raw: DataFrame) -> DataFrame:
    """Counts and gap statistics of consecutive status pairs of each order."""
    ev = drop_exact_copies(status_raw).select(
        "order_identifier", "status_id", F.col("status.status_name").alias("status"),
        F.col("status.timestamp").alias("ms")).where(F.col("status").isNotNull() & F.col("ms").isNotNull())
    # The next event of each order comes from a range-partitioned lead, so one very busy order
    # identifier is spread over several tasks instead of sorting in one.
    ev = ev.withColumn("__event", F.struct("status", "ms"))
    nxt = sequence_lead(ev, ["order_identifier"], ["ms", "status_id"], "__event", "__next", null_keys=True)
    pairs = nxt.select("status", F.col("__next.status").alias("next_status"),
                       ((F.col("__next.ms") - F.col("ms")) / 60000.0).alias("gap")) \
        .where(F.col("next_status").isNotNull())
    stats = pairs.groupBy("status", "next_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.round(F.avg("gap"), 2).alias("avg_minutes"),
        F.round(F.min("gap"), 2).alias("min_minutes"), F.round(F.max("gap"), 2).alias("max_minutes"))
    median = exact_percentile(pairs, ["status", "next_status"], "gap", 0.5, "median_minutes")
    return stats.join(median, ["status", "next_status"], "left") \
        .withColumn("median_minutes", F.round("median_minutes", 2))


def status_transitions_job(spark: SparkSession, base: str) -> DataFrame:
    return status_transitions(read_feed(spark, base, "order_status"))


def city_delivery_stats(valid: DataFrame, restaurants: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per restaurant city (null when unmatched): orders, drivers, restaurants, revenue."""
    r = latest_per_key(restaurants, ["cnpj"], ["dt_current_timestamp"]) \
        .select(F.col("cnpj").alias("__cnpj"), "restaurant_id", "city")
    d = latest_per_key(drivers, ["license_number"], ["dt_current_timestamp"]) \
        .select(F.col("license_number").alias("__lic"), "driver_id")
    j = valid.join(r, valid.restaurant_key == r.__cnpj, "left") \
        .join(d, F.col("driver_key") == d.__lic, "left")
    return j.groupBy("city").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))


def city_delivery_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return city_delivery_stats(load_valid_orders(spark, base), read_feed(spark, base, "restaurant_src"),
                               read_feed(spark, base, "driver_src"))


def order_value_histogram(valid: DataFrame) -> DataFrame:
    """Orders and revenue per value band, with each band's share of all orders."""
    bands = valid.groupBy(band("total_amount", ORDER_VALUE_HISTOGRAM, "High", op="<=").alias("band")) \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    total = bands.agg(F.sum("orders")).scalar()
    return bands.withColumn("share_pct", F.round(F.col("orders") * 100.0 / total, 2).cast("double"))


def order_value_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return order_value_histogram(load_valid_orders(spark, base, latest=False))


def order_amount_outliers(valid: DataFrame, k: float = 2.0, min_orders: int = 3) -> DataFrame:
    """Orders whose amount is more than ``k`` sample deviations from their restaurant's mean.

    Group statistics are an aggregate joined back on the key (partial
    aggregation absorbs a hot restaurant; the statistics side is one row per
    restaurant).
    """
    stats = valid.groupBy("restaurant_key").agg(
        F.count(F.lit(1)).alias("__n"), F.avg(F.col("total_amount").cast("double")).alias("group_mean"),
        F.stddev_samp(F.col("total_amount").cast("double")).alias("group_stddev")) \
        .where(F.col("__n") >= min_orders)
    j = valid.join(stats, "restaurant_key", "inner")
    z = F.try_divide(F.abs(F.col("total_amount").cast("double") - F.col("group_mean")), F.col("group_stddev"))
    out = j.where(F.col("group_stddev") > 0).withColumn("z", z)
    return out.where(F.col("z") > k).select("order_id", "restaurant_key", "total_amount", "group_mean",
                                            "group_stddev", "z")


def order_amount_outliers_job(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    return order_amount_outliers(load_valid_orders(spark, base, latest=False), k)


def null_profile_job(spark: SparkSession, base: str, table: str = "order_feed") -> DataFrame:
    return null_profile(read_feed(spark, base, table))


def largest_orders_by_restaurant(valid: DataFrame, top: int = 5) -> DataFrame:
    """Per restaurant key, its largest orders as arrays of ids and amounts, largest first (ties: smaller id)."""
    return top_k_arrays(valid.where(F.col("restaurant_key").isNotNull()), ["restaurant_key"],
                        [F.desc("total_amount"), F.col("order_id")], top, ["order_id", "total_amount"]) \
        .withColumnsRenamed({"order_id": "order_ids", "total_amount": "amounts"})


def largest_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return largest_orders_by_restaurant(load_valid_orders(spark, base))
