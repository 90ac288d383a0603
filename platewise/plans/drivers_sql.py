r"""DuckDB SQL stating what the driver, shift and route reports return (see ``delivery_sql`` for conventions)."""

from platewise.plans.orders_sql import VALID_DISTINCT_DATED_SQL

# The newest row of each driver id.
LATEST_DRIVERS_SQL = r"""
SELECT * FROM driver_src QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY dt_current_timestamp DESC) = 1"""

_PER_LICENCE_SQL = rf"""
SELECT driver_key, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       min(order_date) AS first_delivery, max(order_date) AS last_delivery
FROM ({VALID_DISTINCT_DATED_SQL}) GROUP BY driver_key"""

DRIVER_PERFORMANCE_SQL = rf"""
SELECT d.driver_id, o.orders AS deliveries, o.revenue AS total_value,
       round(CAST(o.revenue AS DOUBLE) / o.orders, 2) AS avg_value, o.first_delivery, o.last_delivery,
       CAST(rank() OVER (ORDER BY o.revenue DESC) AS INTEGER) AS earnings_rank
FROM ({LATEST_DRIVERS_SQL}) d JOIN ({_PER_LICENCE_SQL}) o ON o.driver_key = d.license_number"""

DRIVER_EFFICIENCY_SQL = rf"""
WITH s AS (
  SELECT driver_id,
         sum(CASE WHEN end_time > start_time THEN (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 END)
           AS shift_hours,
         sum(distance_covered_km) AS km
  FROM shift_src GROUP BY driver_id),
j AS (
  SELECT d.driver_id, d.vehicle_type, o.orders, o.revenue, s.shift_hours, s.km
  FROM ({LATEST_DRIVERS_SQL}) d LEFT JOIN ({_PER_LICENCE_SQL}) o ON o.driver_key = d.license_number
  LEFT JOIN s ON s.driver_id = d.driver_id),
r AS (
  SELECT driver_id, vehicle_type, coalesce(orders, 0) AS orders, revenue, shift_hours,
         CASE WHEN shift_hours <> 0 THEN orders / shift_hours END AS orders_per_hour,
         CASE WHEN shift_hours <> 0 THEN CAST(revenue AS DOUBLE) / shift_hours END AS revenue_per_hour,
         CASE WHEN orders <> 0 THEN CAST(revenue AS DOUBLE) / orders END AS revenue_per_order,
         CASE WHEN orders <> 0 THEN km / orders END AS km_per_order
  FROM j)
SELECT *, CAST(rank() OVER (PARTITION BY vehicle_type ORDER BY revenue_per_hour DESC NULLS LAST) AS INTEGER)
            AS vehicle_rank
FROM r"""

DRIVER_EFFICIENCY_SCORE_SQL = rf"""
SELECT v.order_id, d.driver_id, d.vehicle_year, v.total_amount,
       CAST(v.total_amount AS DOUBLE) / (1 + 0.05 * (2025 - d.vehicle_year)) AS efficiency_score
FROM ({VALID_DISTINCT_DATED_SQL}) v
JOIN (SELECT * FROM ({LATEST_DRIVERS_SQL}) WHERE vehicle_year IS NOT NULL) d ON v.driver_key = d.license_number
ORDER BY efficiency_score DESC, order_id ASC LIMIT 10"""

TOP_EARNERS_SQL = r"""
WITH g AS (
  SELECT driver_id, sum(earnings_brl) AS earnings, sum(num_orders) AS deliveries,
         bool_or(coalesce(available, false)) AS active
  FROM shift_src GROUP BY driver_id)
SELECT driver_id, earnings, deliveries,
       CASE WHEN deliveries <> 0 THEN earnings / deliveries END AS earnings_per_delivery
FROM g WHERE active AND deliveries <> 0 AND earnings IS NOT NULL
ORDER BY earnings_per_delivery DESC, driver_id LIMIT 10"""

DRIVER_EARNINGS_TREND_SQL = r"""
SELECT shift_id, driver_id, start_time, earnings_brl,
       avg(earnings_brl) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3_shifts,
       sum(earnings_brl) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_earnings,
       CASE WHEN rank() OVER w = 1 THEN 0.0 ELSE earnings_brl - lag(earnings_brl) OVER w END AS change_from_previous
FROM shift_src WINDOW w AS (PARTITION BY driver_id ORDER BY start_time, shift_id)"""

ROUTE_DISTANCE_CHECK_SQL = r"""
WITH r AS (
  SELECT route_id, order_id, distance_km,
         2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(end_lat - start_lat) / 2), 2)
           + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - start_lon) / 2), 2))))
           AS straight_km
  FROM route_src)
SELECT route_id, order_id, distance_km, straight_km,
       CASE WHEN straight_km <> 0 THEN distance_km / straight_km END AS detour_ratio,
       distance_km * 2 + 15 AS eta_minutes
FROM r"""
