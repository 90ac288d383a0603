"""Batch lake job and the SQL reporting job.

``three_layer_lake`` writes bronze copies of every feed (with load time and
source file), an enriched silver order table (valid orders with restaurant and
driver attributes and calendar parts), and gold restaurant, cuisine, driver
and time tables, each partitioned for the way it is read.  Gold tables are
aggregates of silver and are computed from the written silver table, so each
layer is a recovery point: a failure in gold never recomputes the feeds.

``sql_reporting_job`` runs an ordered list of view definitions and
parameterised report queries through Spark SQL and saves each report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.money import MONEY_SUM
from platewise.functions.timestamps import utc_wall
from platewise.plans.inputs import latest_drivers, latest_restaurants, valid_orders
from platewise.sources.feeds import FEEDS, read_feed
from platewise.sources.files import write, write_partitioned
from platewise.session import work_path


def bronze_copy(df: DataFrame) -> DataFrame:
    return df.withColumns({"ingestion_timestamp": F.current_timestamp(),
                           "source_file": F.col("_metadata.file_path")})


def silver_orders(orders: DataFrame, restaurants: DataFrame, drivers: DataFrame) -> DataFrame:
    """Valid orders with restaurant and driver attributes and UTC calendar parts."""
    r = latest_restaurants(restaurants).select(
        F.col("cnpj").alias("__cnpj"), "restaurant_id", F.col("name").alias("restaurant_name"), "cuisine_type",
        F.col("city").alias("restaurant_city"), "average_rating")
    d = latest_drivers(drivers).select(F.col("license_number").alias("__lic"), "driver_id", "vehicle_type",
                                       F.col("city").alias("driver_city"))
    v = valid_orders(orders)
    wall = utc_wall("order_date")
    j = v.join(r, v.restaurant_key == r.__cnpj, "left").join(d, F.col("driver_key") == d.__lic, "left")
    return j.drop("__cnpj", "__lic").withColumns({
        "order_day": F.to_date(wall), "order_year": F.year(wall), "order_month": F.month(wall),
        "order_hour": F.hour(wall), "order_weekday": F.date_format(wall, "EEEE")})


def gold_tables(silver: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Gold aggregates of silver orders and the partition columns each is written with."""
    revenue = F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    orders = F.count(F.lit(1)).alias("orders")
    avg_ticket = F.round(F.avg("total_amount"), 2).cast("double").alias("avg_ticket")
    return {
        "gold_restaurant": (silver.groupBy("restaurant_id", "restaurant_name", "cuisine_type", "restaurant_city")
                            .agg(orders, revenue, avg_ticket,
                                 F.approx_count_distinct("user_key").alias("customers")), ["cuisine_type"]),
        "gold_cuisine": (silver.groupBy("cuisine_type").agg(
            orders, revenue, avg_ticket, F.count_distinct("restaurant_id").alias("restaurants")), []),
        "gold_driver": (silver.groupBy("driver_id", "vehicle_type", "driver_city").agg(
            orders, revenue, avg_ticket, F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order")), ["vehicle_type"]),
        "gold_time": (silver.groupBy("order_year", "order_month", "order_day", "order_hour").agg(
            orders, revenue, avg_ticket), ["order_year", "order_month"]),
    }


def three_layer_lake(spark: SparkSession, base: str, root: str, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Write bronze, silver and gold under ``root``; returns (layer, table, rows) of every table written."""
    written = []
    for feed in feeds:
        write(bronze_copy(read_feed(spark, base, feed)), f"{root}/bronze/{feed}", mode="overwrite")
        written.append(("bronze", feed, f"{root}/bronze/{feed}"))
    silver = silver_orders(spark.read.parquet(f"{root}/bronze/order_feed").drop("ingestion_timestamp", "source_file"),
                           spark.read.parquet(f"{root}/bronze/restaurant_src"),
                           spark.read.parquet(f"{root}/bronze/driver_src"))
    write_partitioned(silver, f"{root}/silver/orders", ["order_year", "order_month"], sort_within=["restaurant_key"])
    written.append(("silver", "orders", f"{root}/silver/orders"))
    stored = spark.read.parquet(f"{root}/silver/orders")
    for name, (table, parts) in gold_tables(stored).items():
        path = f"{root}/gold/{name}"
        if parts:
            write_partitioned(table, path, parts)
        else:
            write(table, path, mode="overwrite")
        written.append(("gold", name, path))
    counts = None
    for layer, table, path in written:
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(layer).alias("layer"), F.lit(table).alias("table"), "rows", F.lit(path).alias("path"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def three_layer_lake_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return three_layer_lake(spark, base, root or work_path(spark, "lake"))


# ---------------------------------------------------------------- SQL reporting

# Views the reports read, defined in order (later views use earlier ones).
REPORT_VIEWS = [
    ("valid_orders", """
        SELECT order_id, user_key, restaurant_key, driver_key,
               try_to_timestamp(order_date || ' +00:00', 'yyyy-MM-dd HH:mm:ss[.SSSSSS] XXX') AS order_ts,
               TRY_CAST(total_amount AS DECIMAL(10,2)) AS total_amount
        FROM (SELECT DISTINCT * FROM order_feed)
        WHERE order_id IS NOT NULL AND total_amount > 0 AND TRY_CAST(total_amount AS DECIMAL(10,2)) IS NOT NULL"""),
    ("restaurant_orders", """
        SELECT l.restaurant_id, l.latest.name AS name, l.latest.cuisine_type AS cuisine_type,
               l.latest.city AS city, o.order_id, o.total_amount, o.order_ts
        FROM valid_orders o
        JOIN (SELECT restaurant_id, max_by(struct(cnpj, name, cuisine_type, city),
                                           struct(dt_current_timestamp, num_reviews)) AS latest
              FROM restaurant_src GROUP BY restaurant_id) l
          ON o.restaurant_key = l.latest.cnpj"""),
]

# Report queries with named parameters (bound by Spark SQL, never pasted into the text).
REPORT_QUERIES = [
    ("revenue_by_cuisine", """
        SELECT cuisine_type, count(*) AS orders, sum(total_amount) AS revenue
        FROM restaurant_orders WHERE total_amount >= :min_amount
        GROUP BY cuisine_type""", {"min_amount": 0}),
    ("top_restaurants", """
        SELECT restaurant_id, name, revenue, rank FROM (
            SELECT restaurant_id, name, sum(total_amount) AS revenue,
                   row_number() OVER (ORDER BY sum(total_amount) DESC, restaurant_id) AS rank
            FROM restaurant_orders GROUP BY restaurant_id, name)
        WHERE rank <= :top""", {"top": 10}),
    ("city_monthly_orders", """
        SELECT city, date_trunc('MONTH', order_ts) AS month, count(*) AS orders
        FROM restaurant_orders WHERE year(order_ts) = :year
        GROUP BY city, date_trunc('MONTH', order_ts)""", {"year": 2024}),
]


def sql_reporting_job(spark: SparkSession, base: str, target: str,
                      views: Sequence[tuple[str, str]] = tuple(REPORT_VIEWS),
                      reports: Sequence[tuple[str, str, Mapping]] = tuple(REPORT_QUERIES),
                      tables: Sequence[str] = ("order_feed", "restaurant_src")) -> DataFrame:
    """Register the feeds and views, run each report with its parameters and save it as Parquet.

    Returns one row per report: name, rows written and path.
    """
    for t in tables:
        read_feed(spark, base, t).createOrReplaceTempView(t)
    for name, text in views:
        spark.sql(text).createOrReplaceTempView(name)
    done = []
    for name, text, params in reports:
        path = f"{target}/{name}"
        write(spark.sql(text, args=dict(params)), path, mode="overwrite")
        done.append((name, path))
    out = None
    for name, path in done:
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        out = one if out is None else out.unionByName(one)
    return out


def sql_reporting_job_run(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return sql_reporting_job(spark, base, target or work_path(spark, "reports"))
