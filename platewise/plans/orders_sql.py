r"""DuckDB SQL stating what the order reports return (see ``delivery_sql`` for conventions)."""

from platewise.plans.delivery_sql import TYPED_ORDERS_SQL

# One row per order id: id, positive amount and parsed date; latest event time wins, then the largest amount,
# then the greatest remaining fields in column order (null smallest), so exact ties resolve one way.
VALID_LATEST_SQL = rf"""
SELECT * FROM ({TYPED_ORDERS_SQL})
WHERE order_id IS NOT NULL AND total_amount > 0 AND order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dt_current_timestamp DESC, total_amount DESC,
  user_key DESC NULLS LAST, restaurant_key DESC NULLS LAST, driver_key DESC NULLS LAST,
  order_date DESC NULLS LAST, payment_key DESC NULLS LAST) = 1"""

# Exact resends removed, then id and positive amount required (and optionally a parsed date).
_TYPED_DISTINCT = TYPED_ORDERS_SQL.replace("FROM order_feed", "FROM (SELECT DISTINCT * FROM order_feed)")
VALID_DISTINCT_SQL = rf"""
SELECT * FROM ({_TYPED_DISTINCT}) WHERE order_id IS NOT NULL AND total_amount > 0"""
VALID_DISTINCT_DATED_SQL = rf"""{VALID_DISTINCT_SQL} AND order_date IS NOT NULL"""

ORDERS_ETL_SQL = rf"""
SELECT v.order_id, v.user_key AS customer_key, v.restaurant_key, v.driver_key, v.order_date,
       CAST(v.order_date AS DATE) AS order_day, v.total_amount, r.distance_km,
       CASE WHEN v.total_amount > 50 THEN 'High' WHEN v.total_amount > 25 THEN 'Medium' ELSE 'Low' END
         AS value_category,
       CAST(round(v.total_amount * 0.10, 2) AS DECIMAL(10,2)) AS delivery_fee,
       2 * r.distance_km + 15 AS estimated_delivery_minutes
FROM ({VALID_LATEST_SQL}) v LEFT JOIN (
  SELECT * FROM route_src QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY route_id DESC NULLS LAST) = 1) r
  ON r.order_id = v.order_id"""

CUSTOMER_SEGMENTATION_SQL = r"""
SELECT receipt_id, order_id, total_amount, item_count,
       CASE WHEN total_amount > 75 THEN 'Premium'
            WHEN total_amount > 40 AND coalesce(item_count >= 4, false) THEN 'High Value'
            WHEN total_amount > 25 THEN 'Regular' ELSE 'Basic' END AS segment
FROM receipt_src"""

ORDER_MONTHLY_PROFILE_SQL = rf"""
WITH h AS (
  SELECT year(order_date) AS year, month(order_date) AS month, hour(order_date) AS hour, count(*) AS orders,
         sum(total_amount) AS s, min(total_amount) AS lo, max(total_amount) AS hi
  FROM ({VALID_LATEST_SQL}) GROUP BY 1, 2, 3)
SELECT year, month, hour, orders,
       sum(orders) OVER m AS month_orders, CAST(sum(s) OVER m AS DECIMAL(20,2)) AS month_revenue,
       CAST(sum(s) OVER m AS DOUBLE) / sum(orders) OVER m AS month_avg,
       min(lo) OVER m AS month_min, max(hi) OVER m AS month_max,
       round(orders * 100.0 / sum(orders) OVER m, 2) AS hour_share_pct
FROM h WINDOW m AS (PARTITION BY year, month)"""

DAILY_REVENUE_TREND_SQL = rf"""
WITH d AS (SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders, sum(total_amount) AS revenue
           FROM ({VALID_LATEST_SQL}) GROUP BY 1)
SELECT order_day, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       round(avg(revenue) OVER (ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2)
         AS rolling_7_revenue,
       CAST(sum(revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS cumulative_revenue
FROM d"""

ORDER_TO_ORDER_CHANGE_SQL = rf"""
SELECT order_id, restaurant_key, order_date, total_amount,
       lag(total_amount) OVER w AS previous_amount, total_amount - lag(total_amount) OVER w AS amount_change
FROM ({VALID_LATEST_SQL}) WHERE restaurant_key IS NOT NULL
WINDOW w AS (PARTITION BY restaurant_key ORDER BY order_date, order_id)"""

STATUS_TRANSITIONS_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM order_status),
p AS (
  SELECT status.status_name AS status,
         lead(status.status_name) OVER w AS next_status,
         (lead(status.timestamp) OVER w - status.timestamp) / 60000.0 AS gap
  FROM e WHERE status.status_name IS NOT NULL AND status.timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY order_identifier ORDER BY status.timestamp, status_id))
SELECT status, next_status, count(*) AS transitions, round(avg(gap), 2) AS avg_minutes,
       round(min(gap), 2) AS min_minutes, round(max(gap), 2) AS max_minutes,
       round(quantile_cont(gap, 0.5), 2) AS median_minutes
FROM p WHERE next_status IS NOT NULL GROUP BY 1, 2"""

CITY_DELIVERY_STATS_SQL = rf"""
WITH r AS (SELECT * FROM restaurant_src
           QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY dt_current_timestamp DESC, restaurant_id DESC) = 1),
d AS (SELECT * FROM driver_src
      QUALIFY row_number() OVER (PARTITION BY license_number ORDER BY dt_current_timestamp DESC, driver_id DESC) = 1)
SELECT r.city, count(*) AS orders, count(DISTINCT d.driver_id) AS drivers,
       count(DISTINCT r.restaurant_id) AS restaurants, CAST(sum(v.total_amount) AS DECIMAL(20,2)) AS revenue
FROM ({VALID_LATEST_SQL}) v LEFT JOIN r ON v.restaurant_key = r.cnpj LEFT JOIN d ON v.driver_key = d.license_number
GROUP BY r.city"""

ORDER_VALUE_HISTOGRAM_SQL = rf"""
SELECT CASE WHEN total_amount <= 25 THEN 'Low' WHEN total_amount <= 50 THEN 'Medium' ELSE 'High' END AS band,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS share_pct
FROM ({VALID_DISTINCT_DATED_SQL}) GROUP BY 1"""

ORDER_AMOUNT_OUTLIERS_SQL = rf"""
WITH v AS ({VALID_DISTINCT_DATED_SQL}),
g AS (SELECT restaurant_key, count(*) AS n, avg(CAST(total_amount AS DOUBLE)) AS group_mean,
             stddev_samp(CAST(total_amount AS DOUBLE)) AS group_stddev
      FROM v GROUP BY restaurant_key HAVING count(*) > 2)
SELECT order_id, v.restaurant_key, total_amount, group_mean, group_stddev,
       abs(CAST(total_amount AS DOUBLE) - group_mean) / group_stddev AS z
FROM v JOIN g ON v.restaurant_key = g.restaurant_key
WHERE group_stddev > 0 AND abs(CAST(total_amount AS DOUBLE) - group_mean) / group_stddev > 2"""

LARGEST_ORDERS_BY_RESTAURANT_SQL = rf"""
SELECT restaurant_key, list(order_id ORDER BY total_amount DESC, order_id) AS order_ids,
       list(total_amount ORDER BY total_amount DESC, order_id) AS amounts
FROM (SELECT * FROM ({VALID_LATEST_SQL}) WHERE restaurant_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY restaurant_key ORDER BY total_amount DESC, order_id) <= 5)
GROUP BY restaurant_key"""
