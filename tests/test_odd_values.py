"""Reports and streams on valid rows that the test tables lack; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.functions.timestamps import utc_hour
from platewise.streaming.monitoring import bronze_orders_job


def test_hours_repeated_by_a_clock_change_stay_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [1730610000 + 1800 * n for n in range(6)]
        frame = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", F.timestamp_seconds("s").alias("t"))
        found = frame.select("s", utc_hour("t").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert all(row.h == row.s // 3600 % 24 for row in found)
