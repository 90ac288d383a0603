"""The marketplace feeds and their declared schemas.

Each feed is one Parquet dataset named ``<feed>.parquet`` under a base path.
Batch jobs read them with ``read_feed``; streaming jobs with ``stream_feed``,
which gives the file source a declared schema so that nothing is inferred at
run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

FEEDS = (
    "restaurant_src", "product_src", "stock_src", "driver_src", "order_feed", "order_status",
    "rating_src", "shift_src", "route_src", "receipt_src", "order_item_src", "app_user_changes",
    "profile_user_changes",
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, TS, B, DT = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), BooleanType(), DateType()

# Raw order feed as it arrives (the amount and dates are typed later, in bronze).
ORDER_FEED_SCHEMA = _schema(
    ("order_id", S), ("user_key", S), ("restaurant_key", S), ("driver_key", S), ("order_date", S),
    ("total_amount", D), ("payment_key", S), ("payment_id", S), ("dt_current_timestamp", TS))

ORDER_STATUS_SCHEMA = _schema(
    ("status_id", L), ("order_identifier", S),
    ("status", StructType([StructField("status_name", S), StructField("timestamp", D)])),
    ("dt_current_timestamp", TS))

APP_USER_CHANGES_SCHEMA = _schema(
    ("user_id", L), ("uuid", S), ("cpf", S), ("user_identifier", S), ("email", S),
    ("delivery_address", S), ("city", S), ("country", S), ("phone_number", S), ("operation", S),
    ("sequenceNum", L), ("dt_current_timestamp", TS))

PROFILE_USER_CHANGES_SCHEMA = _schema(
    ("user_id", L), ("uuid", S), ("cpf", S), ("first_name", S), ("last_name", S), ("birthday", DT),
    ("job", S), ("company_name", S), ("country", S), ("phone_number", S), ("operation", S),
    ("sequenceNum", L), ("dt_current_timestamp", TS))

RESTAURANT_SCHEMA = _schema(
    ("restaurant_id", I), ("uuid", S), ("cnpj", S), ("name", S), ("cuisine_type", S), ("address", S),
    ("city", S), ("country", S), ("phone_number", S), ("opening_time", S), ("closing_time", S),
    ("average_rating", D), ("num_reviews", I), ("dt_current_timestamp", TS))

FEED_SCHEMAS = {
    "order_feed": ORDER_FEED_SCHEMA,
    "order_status": ORDER_STATUS_SCHEMA,
    "app_user_changes": APP_USER_CHANGES_SCHEMA,
    "profile_user_changes": PROFILE_USER_CHANGES_SCHEMA,
    "restaurant_src": RESTAURANT_SCHEMA,
}


def feed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(base, name))


def stream_path(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream over ``path``.

    A file source watches a folder; when ``path`` is a single file the stream
    watches the folder around it and admits only that file name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).load(place.getParent().toString())
    return reader.load(path)


def stream_feed(spark: SparkSession, base: str, name: str, **kw) -> DataFrame:
    return stream_path(spark, feed_path(base, name), FEED_SCHEMAS[name], **kw)
