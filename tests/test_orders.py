"""Order reports against their SQL statements."""

import pytest

from platewise.plans import orders
from platewise.plans import orders_sql as q
from tests.oracle import compare, duck

CASES = [
    (orders.orders_etl_job, q.ORDERS_ETL_SQL, ("order_id",)),
    (orders.customer_segmentation_job, q.CUSTOMER_SEGMENTATION_SQL, ("receipt_id",)),
    (orders.order_monthly_profile_job, q.ORDER_MONTHLY_PROFILE_SQL, ("year", "month", "hour")),
    (orders.daily_revenue_trend_job, q.DAILY_REVENUE_TREND_SQL, ("order_day",)),
    (orders.order_to_order_change_job, q.ORDER_TO_ORDER_CHANGE_SQL, ("order_id",)),
    (orders.status_transitions_job, q.STATUS_TRANSITIONS_SQL, ("status", "next_status")),
    (orders.city_delivery_stats_job, q.CITY_DELIVERY_STATS_SQL, ("city",)),
    (orders.order_value_histogram_job, q.ORDER_VALUE_HISTOGRAM_SQL, ("band",)),
    (orders.order_amount_outliers_job, q.ORDER_AMOUNT_OUTLIERS_SQL, ("order_id",)),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql, key):
    compare(job(spark, base), duck(base), sql, key=key)


def test_null_profile_counts_nan_and_null(spark):
    rows = [(1.0, "a"), (float("nan"), None), (None, "c")]
    df = spark.createDataFrame(rows, "x double, y string")
    got = {r["column"]: (r["rows"], r["nulls"], r["null_pct"]) for r in orders.null_profile(df).collect()}
    assert got == {"x": (3, 2, 66.67), "y": (3, 1, 33.33)}
