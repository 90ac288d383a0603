r"""DuckDB SQL stating what the reports in ``order_lines`` return."""

PRODUCTS_ORDERED_TOGETHER_SQL = r"""
WITH l AS (SELECT DISTINCT order_id, restaurant_id, product_id FROM order_item_src WHERE quantity IS NULL OR quantity > 0),
p AS (SELECT a.restaurant_id, a.product_id, b.product_id AS other, count(*) AS n
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.restaurant_id = b.restaurant_id AND a.product_id <> b.product_id GROUP BY ALL),
c AS (SELECT restaurant_id, product_id, list(other ORDER BY n DESC, other)[1:3] AS companions,
             list(n ORDER BY n DESC, other)[1:3] AS shared_orders FROM p GROUP BY ALL)
SELECT restaurant_id, product_id, count(*) AS orders, coalesce(any_value(companions), []) AS companions,
       coalesce(any_value(shared_orders), []) AS shared_orders
FROM l LEFT JOIN c USING (restaurant_id, product_id) GROUP BY restaurant_id, product_id"""

STOCK_RUNOUT_SQL = r"""
WITH s AS (SELECT * FROM stock_src
           QUALIFY row_number() OVER (PARTITION BY restaurant_id, product_id ORDER BY last_updated DESC, stock_id DESC) = 1),
l AS (SELECT DISTINCT ON (line_id) restaurant_id, product_id, quantity, dt_current_timestamp AS t FROM order_item_src
      WHERE quantity > 0 AND dt_current_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
u AS (SELECT s.restaurant_id, s.product_id,
             any_value(quantity_available) - coalesce(sum(quantity) FILTER (t > last_updated), 0) AS units_left,
             coalesce(sum(quantity) FILTER (t > TIMESTAMPTZ '2024-12-04 00:00:00+00'), 0) / 28 AS daily_units
      FROM s LEFT JOIN l ON l.restaurant_id = s.restaurant_id AND l.product_id = s.product_id GROUP BY ALL)
SELECT *, CASE WHEN units_left <= 0 THEN 0 WHEN daily_units > 0 THEN units_left / daily_units END AS days_left FROM u"""
