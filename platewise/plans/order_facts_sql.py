r"""DuckDB SQL stating what the jobs in ``order_facts`` return (see ``delivery_sql`` for conventions)."""

from platewise.plans.orders_sql import VALID_LATEST_SQL

FACT_ORDERS_SQL = rf"""
WITH v AS ({VALID_LATEST_SQL}),
r AS (SELECT order_id, x.* FROM v JOIN restaurant_src x ON cnpj = restaurant_key AND x.dt_current_timestamp <= v.dt_current_timestamp
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY x.dt_current_timestamp DESC, x DESC) = 1),
d AS (SELECT order_id, x.* FROM v JOIN driver_src x ON license_number = driver_key AND x.dt_current_timestamp <= v.dt_current_timestamp
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY x.dt_current_timestamp DESC, x DESC) = 1),
u AS (SELECT order_id, x.* FROM v JOIN app_user_changes x ON coalesce(cpf, user_identifier) = user_key
        AND x.dt_current_timestamp <= v.dt_current_timestamp
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequenceNum DESC, x DESC) = 1)
SELECT v.order_id, v.dt_current_timestamp AS order_event_time, total_amount, restaurant_id, cuisine_type,
       r.city AS restaurant_city, average_rating AS restaurant_rating, driver_id, vehicle_type,
       CASE WHEN operation <> 'DELETE' THEN u.city END AS customer_city
FROM v LEFT JOIN r USING (order_id) LEFT JOIN d USING (order_id) LEFT JOIN u USING (order_id)"""

ORDER_TIMELINE_SQL = rf"""
WITH e AS (SELECT order_identifier AS order_id, status_id, lower(trim(replace(status.status_name, '_', ' '))) AS name,
                  status.timestamp AS ms, make_timestamptz(CAST(floor(status.timestamp / 1000) AS BIGINT) * 1000000) AS t
           FROM order_status WHERE status.status_name IS NOT NULL AND status.timestamp IS NOT NULL),
s AS (SELECT order_id, min(t) FILTER (name = 'accepted') AS accepted_at, min(t) FILTER (name = 'picked up') AS picked_up_at,
             min(t) FILTER (name = 'delivered') AS delivered_at, min(t) FILTER (name = 'cancelled') AS cancelled_at,
             last(name ORDER BY ms, status_id) AS last_status, max(t) AS last_status_at
      FROM e GROUP BY order_id),
r AS (SELECT order_id, min(start_time) AS route_started_at, max(end_time) AS route_ended_at FROM route_src GROUP BY order_id),
p AS (SELECT order_id, min(receipt_generated_at) AS receipt_at FROM receipt_src GROUP BY order_id)
SELECT order_id, dt_current_timestamp AS placed_at, s.* EXCLUDE (order_id), route_started_at, route_ended_at, receipt_at
FROM ({VALID_LATEST_SQL}) LEFT JOIN s USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN p USING (order_id)"""
