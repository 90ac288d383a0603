r"""DuckDB SQL stating what the stacked reports and the idle-time report return (see ``delivery_sql`` for conventions)."""

from platewise.plans.delivery_sql import (GOLD_DRIVER_PERFORMANCE_SQL, GOLD_RESTAURANT_PERFORMANCE_SQL,
                                          SILVER_DELAYED_ORDERS_SQL, SILVER_ORDER_STATUS_SQL)
from platewise.plans.orders_sql import VALID_LATEST_SQL

DELIVERY_MONITORING_SQL = rf"""
WITH now AS (SELECT max(order_event_time) AS t FROM ({SILVER_ORDER_STATUS_SQL})),
r AS (SELECT row_number() OVER (ORDER BY on_time_rate_pct DESC, total_revenue DESC, restaurant_key NULLS LAST, window_start) AS n, *
      FROM ({GOLD_RESTAURANT_PERFORMANCE_SQL}), now WHERE window_start BETWEEN t - INTERVAL 1 HOUR AND t),
d AS (SELECT row_number() OVER (ORDER BY on_time_rate_pct DESC, total_deliveries DESC, driver_key NULLS LAST) AS n, *
      FROM ({GOLD_DRIVER_PERFORMANCE_SQL})),
l AS (SELECT row_number() OVER (ORDER BY delivery_time_minutes DESC, order_id, current_status, total_amount) AS n, *
      FROM ({SILVER_DELAYED_ORDERS_SQL}))
SELECT 'restaurants' AS report, n AS position, restaurant_key AS item, window_start, order_count AS orders,
       total_revenue AS amount, avg_delivery_time AS minutes, on_time_rate_pct, NULL AS current_status FROM r WHERE n <= 10
UNION ALL SELECT 'drivers', n, driver_key, NULL, total_deliveries, NULL, avg_delivery_time, on_time_rate_pct, NULL FROM d WHERE n <= 10
UNION ALL SELECT 'delays', n, order_id, NULL, NULL, total_amount, delivery_time_minutes, NULL, current_status FROM l WHERE n <= 20"""

RESTAURANT_DASHBOARD_SQL = rf"""
WITH r AS (SELECT *, average_rating * sqrt(num_reviews / 1000.0) AS p FROM restaurant_src
           QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY dt_current_timestamp DESC, num_reviews DESC) = 1),
c AS (SELECT * FROM restaurant_src
      QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY dt_current_timestamp DESC, restaurant_id DESC) = 1),
t AS (SELECT * FROM r WHERE p IS NOT NULL ORDER BY p DESC, restaurant_id LIMIT 20)
SELECT 'top' AS section, CAST(restaurant_id AS VARCHAR) AS item, NULL AS restaurants, average_rating AS avg_rating,
       num_reviews AS total_reviews, p AS popularity, NULL AS orders, NULL AS avg_order_value, NULL AS revenue FROM t
UNION ALL SELECT 'cuisine', cuisine_type, count(*), round(avg(average_rating), 2), sum(num_reviews), round(avg(p), 2), NULL, NULL, NULL
FROM r GROUP BY cuisine_type HAVING count(*) >= 2
UNION ALL SELECT 'city', city, count(*), round(avg(average_rating), 2), sum(num_reviews), NULL, NULL, NULL, NULL
FROM r GROUP BY city HAVING count(*) >= 2
UNION ALL SELECT 'rating', printf('%.1f', floor(average_rating * 2) / 2), count(*), NULL, NULL, NULL, NULL, NULL, NULL FROM r GROUP BY 2
UNION ALL SELECT 'orders', c.cuisine_type, NULL, NULL, NULL, NULL, count(*), round(avg(total_amount), 2), sum(total_amount)
FROM ({VALID_LATEST_SQL}) v JOIN c ON v.restaurant_key = c.cnpj GROUP BY c.cuisine_type"""

# A gap starts where an order ends while no other is open, and lasts until the next is assigned.
DRIVER_IDLE_TIME_SQL = r"""
WITH e AS (SELECT driver_id, order_id, event_time AS t, lower(trim(replace(status_name, '_', ' '))) AS n FROM dispatch_src),
a AS (SELECT driver_id, order_id, min(t) AS a FROM e WHERE n = 'assigned' GROUP BY ALL),
o AS (SELECT driver_id, order_id, a, min(t) AS b FROM a JOIN e USING (driver_id, order_id)
      WHERE n IN ('delivered', 'cancelled') AND t >= a GROUP BY ALL),
s AS (SELECT row_number() OVER () AS k, * FROM shift_src),
w AS (SELECT k, order_id, a, b FROM s JOIN o ON s.driver_id = o.driver_id AND a >= start_time AND a < end_time),
g AS (SELECT x.k, x.b, min(y.a) AS next FROM w x JOIN w y ON x.k = y.k AND y.a > x.b
      WHERE NOT EXISTS (SELECT 1 FROM w z WHERE z.k = x.k AND z.a <= x.b AND z.b > x.b) GROUP BY ALL),
m AS (SELECT k, count(*) AS gaps, sum(epoch_us(next) - epoch_us(b)) / 60e6 AS idle, max(epoch_us(next) - epoch_us(b)) / 60e6 AS longest
      FROM g GROUP BY k)
SELECT shift_id, driver_id, (SELECT count(*) FROM w WHERE w.k = s.k) AS orders, coalesce(gaps, 0) AS gaps,
       coalesce(idle, 0) AS idle_minutes, coalesce(longest, 0) AS longest_gap_minutes
FROM s LEFT JOIN m USING (k)"""
