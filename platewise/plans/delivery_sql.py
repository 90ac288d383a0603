r"""DuckDB SQL stating what the delivery-monitoring jobs return.

The statements read the feeds as tables named after them; the test suite runs
them over the same Parquet files and compares with the Spark jobs.  Columns
whose value is the run time (``processed_timestamp``, ``last_updated``...) are
produced as ``now()`` and not compared.
"""

# Typed order rows: UTC order date from the three accepted text shapes, cents-rounded amount.
TYPED_ORDERS_SQL = r"""
SELECT order_id, user_key, restaurant_key, driver_key,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3}|\.\d{6})?')
            THEN try_strptime(order_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS order_date,
       TRY_CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
       coalesce(payment_key, payment_id) AS payment_key,
       dt_current_timestamp
FROM order_feed"""

BRONZE_STATUS_SQL = r"""
SELECT status_id, order_identifier, status.status_name AS status_name,
       to_timestamp(floor(status.timestamp / 1000)) AS status_timestamp, dt_current_timestamp
FROM order_status"""

SILVER_ORDER_STATUS_SQL = rf"""
WITH o AS ({TYPED_ORDERS_SQL}), s AS ({BRONZE_STATUS_SQL}),
j AS (
  SELECT o.order_id, o.order_date, o.restaurant_key, o.driver_key, o.user_key AS customer_key, o.total_amount,
         o.dt_current_timestamp AS order_event_time, s.status_name AS current_status,
         s.status_timestamp AS status_update_time, s.dt_current_timestamp AS status_event_time
  FROM o LEFT JOIN s
    ON s.order_identifier = o.order_id
   AND s.dt_current_timestamp >= o.dt_current_timestamp
   AND s.dt_current_timestamp <= o.dt_current_timestamp + INTERVAL 2 HOUR),
m AS (
  SELECT *, CASE WHEN status_event_time IS NOT NULL THEN
              abs(epoch(date_trunc('second', status_event_time)) - epoch(date_trunc('second', order_event_time))) / 60.0
            END AS delivery_time_minutes
  FROM j WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_amount > 0)
SELECT *, coalesce(delivery_time_minutes > 15, false) AS is_delayed,
       current_status = 'Delivered' AS is_delivered,
       CASE WHEN coalesce(delivery_time_minutes > 15, false) THEN 'CRITICAL'
            WHEN current_status = 'Delivered' THEN 'INFO' ELSE 'NORMAL' END AS event_severity,
       now() AS processed_timestamp
FROM m"""

SILVER_DELAYED_ORDERS_SQL = rf"""
SELECT order_id, order_date, restaurant_key, driver_key, customer_key, current_status, delivery_time_minutes,
       total_amount, event_severity, processed_timestamp
FROM ({SILVER_ORDER_STATUS_SQL})
WHERE delivery_time_minutes > 45 AND delivery_time_minutes < 180 AND NOT coalesce(is_delivered, false)
  AND total_amount >= 20 AND current_status IN ('Preparing', 'Out for Delivery', 'In Transit')"""

ALERT_MONITORING_SUMMARY_SQL = rf"""
SELECT 'DELIVERY_DELAY' AS alert_type, current_status, count(*) AS alert_count,
       count(DISTINCT order_id) AS orders_affected, count(DISTINCT driver_key) AS drivers_affected,
       max(delivery_time_minutes) AS max_delay_minutes, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount_at_risk
FROM ({SILVER_DELAYED_ORDERS_SQL}) GROUP BY current_status"""

_DELIVERY_MEASURES = """
       round(avg(delivery_time_minutes), 2) AS avg_delivery_time,
       round(max(delivery_time_minutes), 2) AS max_delivery_time,
       round(min(delivery_time_minutes), 2) AS min_delivery_time,
       count(*) FILTER (WHERE is_delayed) AS delayed_orders,
       count(*) FILTER (WHERE is_delivered) AS completed_orders,
       count(*) FILTER (WHERE NOT is_delivered) AS pending_orders"""

GOLD_RESTAURANT_PERFORMANCE_SQL = rf"""
SELECT restaurant_key, to_timestamp(w * 600) AS window_start, to_timestamp(w * 600 + 600) AS window_end,
       count(*) AS order_count, count(DISTINCT customer_key) AS unique_customers,
       count(DISTINCT driver_key) AS unique_drivers,
       CAST(round(sum(total_amount), 2) AS DECIMAL(10,2)) AS total_revenue,
       CAST(round(avg(total_amount), 2) AS DECIMAL(10,2)) AS avg_order_value, {_DELIVERY_MEASURES},
       round((count(*) - count(*) FILTER (WHERE is_delayed)) * 100.0 / count(*), 2) AS on_time_rate_pct,
       round(count(*) FILTER (WHERE is_delivered) * 100.0 / count(*), 2) AS completion_rate_pct,
       now() AS last_updated
FROM (SELECT *, floor(epoch(order_event_time) / 600)::BIGINT AS w FROM ({SILVER_ORDER_STATUS_SQL}))
GROUP BY restaurant_key, w"""

GOLD_SYSTEM_HEALTH_SQL = rf"""
SELECT to_timestamp(w * 600) AS window_start, to_timestamp(w * 600 + 600) AS window_end,
       count(*) AS total_orders, count(DISTINCT restaurant_key) AS active_restaurants,
       count(DISTINCT driver_key) AS active_drivers, count(DISTINCT customer_key) AS active_customers,
       CAST(round(sum(total_amount), 2) AS DECIMAL(10,2)) AS total_platform_revenue,
       CAST(round(avg(total_amount), 2) AS DECIMAL(10,2)) AS avg_order_value,
       CAST(min(total_amount) AS DECIMAL(10,2)) AS min_order_value,
       CAST(max(total_amount) AS DECIMAL(10,2)) AS max_order_value, {_DELIVERY_MEASURES},
       round((count(*) - count(*) FILTER (WHERE is_delayed)) * 100.0 / count(*), 2) AS platform_health_score,
       now() AS last_updated
FROM (SELECT *, floor(epoch(order_event_time) / 600)::BIGINT AS w FROM ({SILVER_ORDER_STATUS_SQL}))
GROUP BY w"""

GOLD_DRIVER_PERFORMANCE_SQL = rf"""
SELECT driver_key, count(*) AS total_deliveries, count(DISTINCT restaurant_key) AS restaurants_served,
       count(DISTINCT customer_key) AS customers_served,
       CAST(round(sum(total_amount), 2) AS DECIMAL(10,2)) AS total_order_value,
       CAST(round(avg(total_amount), 2) AS DECIMAL(10,2)) AS avg_order_value,
       round(avg(delivery_time_minutes), 2) AS avg_delivery_time,
       round(min(delivery_time_minutes), 2) AS fastest_delivery,
       round(max(delivery_time_minutes), 2) AS slowest_delivery,
       count(*) FILTER (WHERE is_delayed) AS delayed_deliveries,
       count(*) FILTER (WHERE is_delivered) AS completed_deliveries,
       round((count(*) - count(*) FILTER (WHERE is_delayed)) * 100.0 / count(*), 2) AS on_time_rate_pct,
       now() AS last_updated
FROM ({SILVER_ORDER_STATUS_SQL}) GROUP BY driver_key"""

GOLD_DELIVERY_TIME_DISTRIBUTION_SQL = rf"""
SELECT CASE WHEN delivery_time_minutes < 15 THEN 'Very Fast (<15min)'
            WHEN delivery_time_minutes < 30 THEN 'Fast (15-30min)'
            WHEN delivery_time_minutes < 45 THEN 'Normal (30-45min)' ELSE 'Slow (45+min)' END AS time_bucket,
       count(*) AS order_count, CAST(round(avg(total_amount), 2) AS DECIMAL(10,2)) AS avg_order_value,
       CAST(round(sum(total_amount), 2) AS DECIMAL(10,2)) AS total_revenue,
       CAST(min(total_amount) AS DECIMAL(10,2)) AS min_order_value,
       CAST(max(total_amount) AS DECIMAL(10,2)) AS max_order_value,
       round(avg(delivery_time_minutes), 2) AS avg_delivery_time,
       round(min(delivery_time_minutes), 2) AS min_delivery_time,
       round(max(delivery_time_minutes), 2) AS max_delivery_time, now() AS last_updated
FROM ({SILVER_ORDER_STATUS_SQL}) WHERE delivery_time_minutes IS NOT NULL GROUP BY 1"""

SILVER_DELIVERIES_SQL = rf"""
WITH o AS ({TYPED_ORDERS_SQL})
SELECT o.order_id, o.order_date, o.restaurant_key, o.driver_key, o.total_amount, s.status.status_name AS status_name
FROM o JOIN order_status s ON o.order_id = s.order_identifier
WHERE o.order_id IS NOT NULL AND o.order_date IS NOT NULL AND o.restaurant_key IS NOT NULL
  AND o.driver_key IS NOT NULL AND o.total_amount IS NOT NULL AND s.status.status_name IS NOT NULL
  AND o.order_date >= TIMESTAMP '2020-01-01 00:00:00' AND o.order_date <= TIMESTAMP '2025-01-01 00:00:00'
  AND o.total_amount > 0"""

GOLD_KPIS_SQL = rf"""
SELECT CAST(order_date AS DATE) AS date, status_name, count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, round(sum(total_amount) / count(*), 2) AS avg_ticket
FROM ({SILVER_DELIVERIES_SQL}) GROUP BY 1, 2"""

EXPECTATION_REPORT_SQL = rf"""
WITH o AS ({TYPED_ORDERS_SQL}), s AS ({BRONZE_STATUS_SQL}),
j AS (SELECT o.* FROM o LEFT JOIN s ON s.order_identifier = o.order_id
        AND s.dt_current_timestamp >= o.dt_current_timestamp
        AND s.dt_current_timestamp <= o.dt_current_timestamp + INTERVAL 2 HOUR)
SELECT 'valid_order_id' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS failed FROM j
UNION ALL SELECT 'valid_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM j
UNION ALL SELECT 'valid_total_amount', count(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) FROM j
UNION ALL SELECT 'layer:bronze_orders', count(*) FROM order_feed
UNION ALL SELECT 'layer:bronze_status', count(*) FROM order_status
UNION ALL SELECT 'layer:silver_order_status', count(*) FROM ({SILVER_ORDER_STATUS_SQL})"""

BRONZE_ORDERS_SQL = rf"""
SELECT *, 'order_feed.parquet' AS source_file, now() AS ingestion_timestamp FROM ({TYPED_ORDERS_SQL})"""

BRONZE_STATUS_TABLE_SQL = rf"""
SELECT *, 'order_status.parquet' AS source_file, now() AS ingestion_timestamp FROM ({BRONZE_STATUS_SQL})"""
