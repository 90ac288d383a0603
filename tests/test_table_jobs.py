"""Table jobs on small rows with known answers; all rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from platewise.plans import maintenance, orders, orders_sql
from tests.oracle import compare, duck

KEY = ["restaurant_id"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_updates_only_changed_restaurants(spark):
    day = [datetime(2024, 3, n, 12) for n in range(1, 4)]
    snapshots = spark.createDataFrame(
        [(1, "Old", 4.0, 10, day[0]), (1, "New", 4.5, 12, day[2]), (2, "Same", 3.0, 5, day[0]), (2, "Same", 3.0, 5, day[1]),
         (3, "Once", None, None, day[1])],
        "restaurant_id int, name string, average_rating double, num_reviews int, dt_current_timestamp timestamp")
    merged = maintenance.restaurant_merge_upsert(snapshots).select("restaurant_id", "name", "average_rating", "action")
    assert rows_of(merged) == [(1, "New", 4.5, "updated"), (2, "Same", 3.0, "unchanged"), (3, "Once", None, "unchanged")]


@pytest.fixture(scope="module")
def changes(spark):
    day = {n: datetime(2024, n, 1, 12) for n in (1, 2, 3)}
    return spark.createDataFrame(
        [(1, "a", "insert", 1, day[1]), (2, "b", "insert", 1, day[1]), (1, "a", "update_preimage", 2, day[2]),
         (1, "a2", "update_postimage", 2, day[2]), (2, "b", "delete", 2, day[2]), (3, "c", "insert", 3, day[3])],
        "restaurant_id int, name string, _change_type string, _commit_version long, _commit_timestamp timestamp")


def orders_of(spark, *rows):
    return spark.createDataFrame(rows, "order_id string, total_amount double, order_date timestamp")


def test_audited_rows_are_published_once(spark, tmp_path):
    day, table, staging = datetime(2024, 5, 1, 12), str(tmp_path / "table"), str(tmp_path / "staging")
    orders_of(spark, ("a", 1.0, day)).write.parquet(table)
    for _ in range(2):
        checks = maintenance.write_audit_publish(spark, orders_of(spark, ("a", 1.0, day), ("b", 2.0, day)), table, staging)
        assert {row.passed for row in checks.collect()} == {True}
        assert rows_of(spark.read.parquet(table).select("order_id")) == [("a",), ("b",)]
    for bad in ([("c", -1.0, day)], [("c", 1.0, None)], [(None, 1.0, day)], [("c", 1.0, day), ("c", 2.0, day)]):
        with pytest.raises(maintenance.AuditFailed):
            maintenance.write_audit_publish(spark, orders_of(spark, *bad), table, staging)
    assert spark.read.parquet(table).count() == 2


def test_append_is_refused_as_a_whole(spark, tmp_path):
    day, table = datetime(2024, 5, 1, 12), str(tmp_path / "table")
    assert rows_of(maintenance.checked_append(spark, orders_of(spark, ("a", 1.0, day), ("b", None, day)), table)) == [(0, True)]
    assert rows_of(maintenance.checked_append(spark, orders_of(spark, ("c", 1.0, day), ("d", 0.0, day)), table)) == [(1, False)]
    assert spark.read.parquet(table).count() == 2


def test_export_replaces_only_the_days_it_brings(spark, tmp_path):
    table = str(tmp_path / "days")
    first, second = datetime(2024, 5, 1, 12), datetime(2024, 5, 2, 12)
    maintenance.incremental_partitioned_export(spark, orders_of(spark, ("a", 1.0, first), ("b", 1.0, second)), table).count()
    report = maintenance.incremental_partitioned_export(
        spark, orders_of(spark, ("c", 1.0, second), ("d", 1.0, second)), table)
    assert [tuple(row)[:4] for row in report.collect()] == [(2024, 5, 2, 2)]
    assert rows_of(spark.read.parquet(table).select("order_id", "day")) == [("a", 1), ("c", 2), ("d", 2)]


def test_exports_and_copies(spark, tmp_path):
    restaurants = spark.createDataFrame(
        [(1, "thai", 4.0, 9), (2, "thai", 4.0, 10), (3, "thai", None, 99), (4, None, 2.0, 1)],
        "restaurant_id int, cuisine_type string, average_rating double, num_reviews int")
    best = maintenance.export_for_consumers(spark, restaurants, str(tmp_path / "out"), top=2)
    assert rows_of(best.select("cuisine_type", "restaurant_id", "rank")) == [("thai", 1, 2), ("thai", 2, 1), (None, 4, 1)]
    assert rows_of(maintenance.format_conversion(spark, restaurants, str(tmp_path / "orc"))) == [(4, 4, True)]
    restaurants.repartition(4).write.parquet(str(tmp_path / "small"))
    compacted = maintenance.compact_table(spark, str(tmp_path / "small"), str(tmp_path / "large"))
    assert len(compacted.inputFiles()) == 1 and rows_of(compacted) == rows_of(restaurants)


def test_stock_falls_by_the_units_ordered(spark):
    stock = spark.createDataFrame([("s1", 1, "p", 10), ("s2", 1, "q", None), ("s3", 2, "p", 3)],
                                  "stock_id string, restaurant_id long, product_id string, quantity_available long")
    lines = spark.createDataFrame([(1, "p", 2), (1, "p", 3), (9, "p", 1)], "restaurant_id long, product_id string, units long")
    found = maintenance.apply_order_lines(stock, lines).select("stock_id", "ordered_units", "new_quantity")
    assert rows_of(found) == [("s1", 5, 5), ("s2", 0, None), ("s3", 0, 3)]


def test_feed_with_another_type_is_refused(spark, tmp_path):
    feed = orders_of(spark, ("a", 1.0, None))
    with pytest.raises(maintenance.SchemaMismatch):
        maintenance.schema_validated_ingest(spark, feed, str(tmp_path / "orders"),
                                            feed.withColumn("total_amount", F.lit("x")).schema)


def test_largest_orders_match_sql(spark, base):
    compare(orders.largest_orders_job(spark, base), duck(base), orders_sql.LARGEST_ORDERS_BY_RESTAURANT_SQL)
