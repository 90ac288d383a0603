"""Clustered layout, routes and receipts on rows made up for the test."""

from datetime import datetime, timezone
from decimal import Decimal

from platewise.plans.maintenance import clustered_layout
from platewise.plans.orders import orders_etl


def test_keys_with_a_common_start_are_told_apart(spark, tmp_path):
    rows = [(n, f"restaurant-{n % 64:03}" if n % 50 else None, f"driver-license-{n * 7 % 61:03}") for n in range(6400)]
    spark.createDataFrame(rows, "n int, restaurant_key string, driver_key string").write.parquet(f"{tmp_path}/orders")
    orders = spark.read.parquet(f"{tmp_path}/orders")
    found = clustered_layout(spark, orders, f"{tmp_path}/clustered", target_file_bytes=1 << 10)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, orders.collect()))
    ranges = spark.read.parquet(f"{tmp_path}/clustered/file_ranges").collect()
    assert len(ranges) >= 16 and sum(row["rows"] for row in ranges) == 6400
    for column, key in (("restaurant_key", "restaurant-010"), ("driver_key", "driver-license-010")):
        holding = [row for row in ranges if (row[f"min_{column}"] or "") <= key <= (row[f"max_{column}"] or "")]
        assert len(holding) <= len(ranges) / 2


VALID = ("order_id string, user_key string, restaurant_key string, driver_key string, order_date timestamp, "
         "total_amount decimal(10,2)")


def valid(spark, *amounts):
    day = datetime(2024, 5, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(f"o{n}", "u", "r", "d", day, Decimal(amount)) for n, amount in enumerate(amounts)], VALID)


def test_an_order_has_one_route(spark):
    routes = spark.createDataFrame([("a", "o0", 1.0), ("c", "o0", 3.0), ("b", "o0", 2.0), (None, "o1", 4.0), ("d", None, 5.0)],
                                   "route_id string, order_id string, distance_km double")
    found = orders_etl(valid(spark, 10, 20, 30), routes).select("order_id", "distance_km", "estimated_delivery_minutes")
    assert sorted(map(tuple, found.collect())) == [("o0", 3.0, 21.0), ("o1", 4.0, 23.0), ("o2", None, None)]
