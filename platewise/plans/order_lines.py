"""Reports on order lines: products ordered together, and stock that runs out."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.operators.dedup import latest_per_key
from platewise.sources.feeds import read_feed

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
PRODUCT = ["restaurant_id", "product_id"]


def products_ordered_together(lines: DataFrame, companions: int = 3) -> DataFrame:
    """Per product, its orders and the other products of the restaurant that share most orders with it.

    Orders shrink to the list of their products, which is no longer than the
    menu, and equal lists are counted once with their number of orders.  Each
    pair is counted in one direction only until its total is known.  Lines with
    a quantity of 0 or less were struck off.
    """
    kept = lines.where("quantity IS NULL OR quantity > 0")
    baskets = kept.groupBy("order_id", "restaurant_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")) \
        .groupBy("restaurant_id", "products").agg(F.count("*").alias("orders"))
    orders = baskets.select("restaurant_id", "orders", F.explode("products").alias("product_id")).groupBy(*PRODUCT) \
        .agg(F.sum("orders").alias("orders"))
    first = baskets.where(F.size("products") > 1).select("restaurant_id", "products", "orders", F.posexplode("products").alias("place", "a"))
    others = F.explode(F.expr("slice(products, place + 2, size(products))"))
    pairs = first.select("restaurant_id", "a", "orders", others.alias("b")).groupBy("restaurant_id", "a", "b").agg(F.sum("orders").alias("shared"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("other"))))
    directed = pairs.select("restaurant_id", "shared", both.alias("pair")).select("restaurant_id", "pair.*", "shared")
    place = F.row_number().over(Window.partitionBy(*PRODUCT).orderBy(F.desc("shared"), "other"))
    best = directed.withColumn("place", place).where(F.col("place") <= companions).groupBy(*PRODUCT) \
        .agg(F.array_sort(F.collect_list(F.struct("place", "other", "shared"))).alias("best"))
    return orders.join(best, PRODUCT, "left").select(
        *PRODUCT, "orders", F.coalesce("best.other", F.array().cast("array<string>")).alias("companions"),
        F.coalesce("best.shared", F.array().cast("array<bigint>")).alias("shared_orders"))


def products_ordered_together_job(spark: SparkSession, base: str) -> DataFrame:
    return products_ordered_together(read_feed(spark, base, "order_item_src"))


def stock_runout(stock: DataFrame, lines: DataFrame, as_of: datetime = AS_OF, days: int = 28) -> DataFrame:
    """Per stocked product, the units left and the days until it sells out at the pace of the last ``days``.

    The latest stock row of a product counts, less what was sold since.
    """
    latest = latest_per_key(stock, PRODUCT, ["last_updated", "stock_id"]).select(*PRODUCT, "quantity_available", "last_updated")
    sales = lines.where((F.col("quantity") > 0) & (F.col("dt_current_timestamp") <= F.lit(as_of))).dropDuplicates(["line_id"])
    time, units = F.col("dt_current_timestamp"), F.col("quantity")
    sold = sales.join(latest.select(*PRODUCT, "last_updated"), PRODUCT).groupBy(*PRODUCT).agg(
        F.sum(F.when(time > F.col("last_updated"), units)).alias("since"),
        F.sum(F.when(time > F.lit(as_of - timedelta(days=days)), units)).alias("recent"))
    left, daily = F.col("units_left"), F.col("daily_units")
    return latest.join(sold, PRODUCT, "left").select(
        *PRODUCT, (F.col("quantity_available") - F.coalesce("since", F.lit(0))).alias("units_left"),
        (F.coalesce("recent", F.lit(0)) / F.lit(days)).alias("daily_units")) \
        .withColumn("days_left", F.when(left <= 0, 0.0).otherwise(F.try_divide(left, daily)))


def stock_runout_job(spark: SparkSession, base: str) -> DataFrame:
    return stock_runout(read_feed(spark, base, "stock_src"), read_feed(spark, base, "order_item_src"))
