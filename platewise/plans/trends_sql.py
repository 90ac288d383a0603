r"""DuckDB SQL stating what the reports in ``trends`` return (see ``delivery_sql`` for conventions)."""

from platewise.plans.orders_sql import VALID_LATEST_SQL
from platewise.plans.restaurants_sql import SILVER_RATINGS_SQL

COHORT_RETENTION_SQL = rf"""
WITH v AS (
  SELECT user_key, CAST(date_trunc('month', order_date) AS DATE) AS m FROM ({VALID_LATEST_SQL})
  WHERE user_key IS NOT NULL AND order_date BETWEEN '2020-01-01' AND '2025-01-01'),
f AS (SELECT user_key, min(m) AS cohort_month FROM v GROUP BY user_key),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
g AS (SELECT cohort_month, cohort_size,
             CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM v), INTERVAL 1 MONTH)) AS DATE) AS order_month
      FROM s)
SELECT g.cohort_month, order_month, date_diff('month', g.cohort_month, order_month) AS months_since, cohort_size,
       count(DISTINCT v.user_key) AS active_customers, count(DISTINCT v.user_key) / cohort_size AS retention
FROM g JOIN f ON f.cohort_month = g.cohort_month LEFT JOIN v ON v.user_key = f.user_key AND v.m = order_month
GROUP BY g.cohort_month, order_month, cohort_size"""

RESTAURANT_RATING_DRIFT_SQL = rf"""
WITH r AS (SELECT DISTINCT ON (rating_id) restaurant_identifier AS k, CAST(timestamp AS DATE) AS d, rating
           FROM ({SILVER_RATINGS_SQL})),
days AS (SELECT DISTINCT k, d FROM r),
a AS (SELECT days.k, days.d, count(*) FILTER (r.d > days.d - 30) AS recent_ratings,
             avg(rating) FILTER (r.d > days.d - 30) AS recent_avg, avg(rating) FILTER (r.d <= days.d - 30) AS previous_avg
      FROM days JOIN r ON r.k = days.k AND r.d BETWEEN days.d - 59 AND days.d GROUP BY ALL)
SELECT k AS restaurant_identifier, d AS rating_day, recent_ratings, recent_avg, previous_avg,
       recent_avg - previous_avg AS rating_change, coalesce(round(recent_avg - previous_avg, 9) <= -0.5, false) AS sharp_drop
FROM a"""

ORDER_FUNNEL_BY_HOUR_SQL = rf"""
WITH o AS (SELECT order_id, restaurant_key, hour(order_date) AS order_hour FROM ({VALID_LATEST_SQL})
           WHERE restaurant_key IS NOT NULL),
e AS (SELECT order_identifier AS order_id, lower(trim(replace(status.status_name, '_', ' '))) AS status,
             min(status.timestamp) AS ms
      FROM order_status WHERE status.status_name IS NOT NULL GROUP BY 1, 2),
w AS (SELECT e.order_id, e.status, (min(n.ms) - e.ms) / 60000 AS minutes
      FROM e LEFT JOIN e n ON n.order_id = e.order_id AND n.ms > e.ms GROUP BY e.order_id, e.status, e.ms)
SELECT restaurant_key, order_hour, status, count(*) AS orders,
       (SELECT count(*) FROM o t WHERE t.restaurant_key = o.restaurant_key AND t.order_hour = o.order_hour) AS hour_orders,
       quantile_cont(minutes, 0.5) AS median_minutes_to_next
FROM o JOIN w USING (order_id) GROUP BY restaurant_key, order_hour, status"""

ORDER_RECEIPT_RECONCILIATION_SQL = rf"""
WITH r AS (SELECT order_id, count(*) AS receipts, sum(TRY_CAST(total_amount AS DECIMAL(20,2))) AS receipt_amount
           FROM receipt_src GROUP BY order_id)
SELECT coalesce(v.order_id, r.order_id) AS order_id, total_amount AS order_amount, coalesce(receipts, 0) AS receipts,
       receipt_amount, receipt_amount - total_amount AS difference,
       CASE WHEN v.order_id IS NULL THEN 'NO ORDER' WHEN r.order_id IS NULL THEN 'NO RECEIPT'
            WHEN receipt_amount = total_amount THEN 'MATCH' ELSE 'DIFFERENT' END AS result
FROM ({VALID_LATEST_SQL}) v FULL JOIN r ON v.order_id = r.order_id"""
