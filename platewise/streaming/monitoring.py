"""Bronze order and status tables, kept up to date by file streams.

The raw feeds are read with declared schemas; typed rows are appended with the
file that each came from.  ``order_tables`` builds the silver and gold tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import delivery
from platewise.sources.feeds import stream_feed
from platewise.streaming.runner import run_to_end, start_file_sink
from platewise.session import work_path


def bronze_order_stream(spark: SparkSession, base: str) -> DataFrame:
    return delivery.typed_orders_with_file(stream_feed(spark, base, "order_feed"))


def bronze_status_stream(spark: SparkSession, base: str) -> DataFrame:
    return delivery.bronze_status(stream_feed(spark, base, "order_status"))


def ingest_bronze_orders(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Append the order feed to ``root/bronze_orders`` incrementally; returns the table."""
    run_to_end(start_file_sink(bronze_order_stream(spark, base), f"{root}/bronze_orders",
                               f"{root}/_checkpoints/bronze_orders"))
    return spark.read.parquet(f"{root}/bronze_orders")


def ingest_bronze_status(spark: SparkSession, base: str, root: str) -> DataFrame:
    run_to_end(start_file_sink(bronze_status_stream(spark, base), f"{root}/bronze_status",
                               f"{root}/_checkpoints/bronze_status"))
    return spark.read.parquet(f"{root}/bronze_status")


# ---------------------------------------------------------------- jobs

def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or work_path(spark, name)


def bronze_orders_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return ingest_bronze_orders(spark, base, _root(spark, "bronze", root))


def bronze_status_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return ingest_bronze_status(spark, base, _root(spark, "bronze", root))
