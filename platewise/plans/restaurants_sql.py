r"""DuckDB SQL stating what the restaurant lake and restaurant reports return."""

from platewise.plans.orders_sql import VALID_DISTINCT_SQL

SILVER_RESTAURANTS_SQL = r"""
SELECT restaurant_id, upper(trim(cnpj)) AS cnpj, trim(name) AS name, trim(cuisine_type) AS cuisine_type,
       trim(city) AS city, country, average_rating, num_reviews, dt_current_timestamp
FROM restaurant_src
WHERE restaurant_id IS NOT NULL AND length(trim(name)) > 0 AND average_rating BETWEEN 0 AND 5"""

SILVER_RATINGS_SQL = r"""
SELECT rating_id, upper(trim(restaurant_identifier)) AS restaurant_identifier, rating, timestamp, dt_current_timestamp
FROM rating_src WHERE rating_id IS NOT NULL AND restaurant_identifier IS NOT NULL AND rating BETWEEN 0 AND 5"""

SILVER_PRODUCTS_SQL = r"""
SELECT upper(trim(product_id)) AS product_id, restaurant_id, trim(name) AS name, product_type, cuisine_type,
       price, unit_cost, price - unit_cost AS profit_margin, updated_at
FROM product_src WHERE product_id IS NOT NULL AND restaurant_id IS NOT NULL AND price > 0"""

SILVER_INVENTORY_SQL = r"""
SELECT stock_id, restaurant_id, upper(trim(product_id)) AS product_id, quantity_available, last_updated
FROM stock_src
WHERE stock_id IS NOT NULL AND restaurant_id IS NOT NULL AND product_id IS NOT NULL AND quantity_available >= 0"""

DIM_RESTAURANT_SQL = rf"""
SELECT DISTINCT restaurant_id, cnpj, name, cuisine_type, city, country, now() AS updated_at
FROM ({SILVER_RESTAURANTS_SQL})"""

DIM_PRODUCT_SQL = rf"""
SELECT DISTINCT product_id, restaurant_id, name, product_type, cuisine_type, price, unit_cost, now() AS updated_at
FROM ({SILVER_PRODUCTS_SQL})"""

FACT_RATINGS_SQL = rf"""
SELECT r.rating_id, d.restaurant_id, r.rating, r.timestamp
FROM ({SILVER_RATINGS_SQL}) r JOIN ({DIM_RESTAURANT_SQL}) d ON r.restaurant_identifier = d.cnpj"""

FACT_INVENTORY_SQL = rf"""
SELECT i.stock_id, i.restaurant_id, i.product_id, i.quantity_available, p.price,
       i.quantity_available * p.price AS inventory_value
FROM ({SILVER_INVENTORY_SQL}) i
JOIN ({DIM_PRODUCT_SQL}) p ON i.restaurant_id = p.restaurant_id AND i.product_id = p.product_id
JOIN ({DIM_RESTAURANT_SQL}) d ON i.restaurant_id = d.restaurant_id"""

GOLD_RESTAURANT_SUMMARY_SQL = rf"""
SELECT f.restaurant_id, d.name, d.cuisine_type, d.city, count(f.rating_id) AS total_ratings,
       round(avg(f.rating), 2) AS avg_rating,
       count(*) FILTER (WHERE f.rating >= 4) AS high_ratings, count(*) FILTER (WHERE f.rating <= 2) AS low_ratings,
       round(count(*) FILTER (WHERE f.rating >= 4) * 100.0 / count(f.rating_id), 2) AS high_rating_pct,
       round(count(*) FILTER (WHERE f.rating <= 2) * 100.0 / count(f.rating_id), 2) AS low_rating_pct
FROM ({FACT_RATINGS_SQL}) f JOIN ({DIM_RESTAURANT_SQL}) d ON f.restaurant_id = d.restaurant_id
GROUP BY f.restaurant_id, d.name, d.cuisine_type, d.city"""

GOLD_PRODUCT_SUMMARY_SQL = rf"""
SELECT p.product_type, count(DISTINCT f.restaurant_id) AS restaurants_offering,
       sum(f.quantity_available) AS total_quantity, round(avg(f.quantity_available), 2) AS avg_quantity,
       round(sum(f.inventory_value), 2) AS total_stock_value
FROM ({FACT_INVENTORY_SQL}) f
JOIN ({DIM_PRODUCT_SQL}) p ON f.restaurant_id = p.restaurant_id AND f.product_id = p.product_id
GROUP BY p.product_type"""

GOLD_CUISINE_SUMMARY_SQL = rf"""
SELECT d.cuisine_type, count(DISTINCT f.restaurant_id) AS restaurants, count(f.rating_id) AS total_ratings,
       round(avg(f.rating), 2) AS avg_rating,
       round(count(*) FILTER (WHERE f.rating >= 4) * 100.0 / count(f.rating_id), 2) AS satisfaction_rate
FROM ({FACT_RATINGS_SQL}) f JOIN ({DIM_RESTAURANT_SQL}) d ON f.restaurant_id = d.restaurant_id
GROUP BY d.cuisine_type HAVING count(f.rating_id) >= 10"""

GOLD_RESTAURANT_INVENTORY_SQL = rf"""
SELECT CAST(f.restaurant_id AS BIGINT) AS restaurant_id, d.name, count(DISTINCT f.product_id) AS distinct_products,
       sum(f.quantity_available) AS items_in_stock, round(sum(f.inventory_value), 2) AS total_inventory_value,
       round(avg(f.inventory_value), 2) AS avg_inventory_value
FROM ({FACT_INVENTORY_SQL}) f JOIN ({DIM_RESTAURANT_SQL}) d ON f.restaurant_id = d.restaurant_id
JOIN ({DIM_PRODUCT_SQL}) p ON f.restaurant_id = p.restaurant_id AND f.product_id = p.product_id
GROUP BY 1, 2"""

# The literal star join: every inventory row meets every rating of its restaurant.
GOLD_CITY_SUMMARY_SQL = rf"""
SELECT d.city, count(DISTINCT d.restaurant_id) AS restaurants, count(DISTINCT r.rating_id) AS total_ratings,
       round(avg(r.rating), 2) AS avg_rating, round(avg(i.inventory_value), 2) AS avg_inventory_value
FROM ({DIM_RESTAURANT_SQL}) d
LEFT JOIN ({FACT_RATINGS_SQL}) r ON d.restaurant_id = r.restaurant_id
LEFT JOIN ({FACT_INVENTORY_SQL}) i ON d.restaurant_id = i.restaurant_id
GROUP BY d.city"""

LATEST_RESTAURANTS_SQL = r"""
SELECT * FROM restaurant_src
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY dt_current_timestamp DESC, num_reviews DESC) = 1"""

_RATING_BAND = """CASE WHEN average_rating >= 4.5 THEN 'Excellent' WHEN average_rating >= 4.0 THEN 'Very Good'
            WHEN average_rating >= 3.5 THEN 'Good' WHEN average_rating >= 3.0 THEN 'Average' ELSE 'Poor' END"""

RESTAURANT_POPULARITY_SCORES_SQL = rf"""
SELECT restaurant_id, name, cuisine_type, city, country, average_rating, num_reviews,
       round(average_rating * sqrt(num_reviews / 1000.0), 2) AS popularity_score, {_RATING_BAND} AS rating_category
FROM ({LATEST_RESTAURANTS_SQL}) WHERE average_rating IS NOT NULL AND num_reviews IS NOT NULL"""

RATING_BAND_LEADERS_SQL = rf"""
WITH l AS ({LATEST_RESTAURANTS_SQL})
SELECT 'band' AS kind, CASE WHEN average_rating IS NULL THEN 'Unknown' ELSE {_RATING_BAND} END AS label,
       CAST(NULL AS INTEGER) AS restaurant_id, count(*) AS restaurants,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS share_pct, CAST(NULL AS INTEGER) AS rank
FROM l GROUP BY 2
UNION ALL
SELECT 'top', cuisine_type, restaurant_id, NULL, NULL, rank FROM (
  SELECT cuisine_type, restaurant_id,
         rank() OVER (PARTITION BY cuisine_type ORDER BY average_rating DESC NULLS LAST) AS rank
  FROM l WHERE num_reviews >= 100) WHERE rank <= 3"""

TOP_RATED_RESTAURANTS_SQL = rf"""
SELECT restaurant_id, name, avg_rating, total_ratings,
       rank() OVER (ORDER BY avg_rating DESC, total_ratings DESC) AS rank
FROM ({GOLD_RESTAURANT_SUMMARY_SQL}) WHERE total_ratings >= 50 AND avg_rating >= 4"""

RATING_EVENT_ANALYSIS_SQL = rf"""
WITH e AS (
  SELECT l.restaurant_id, r.rating, dayofweek(r.timestamp) AS dow, hour(r.timestamp) AS hr
  FROM (SELECT DISTINCT * FROM ({SILVER_RATINGS_SQL})) r JOIN ({LATEST_RESTAURANTS_SQL}) l
    ON r.restaurant_identifier = l.cnpj),
d AS (SELECT restaurant_id, dow, count(*) n FROM e GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY n DESC, dow) = 1),
h AS (SELECT restaurant_id, hr, count(*) n FROM e GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY n DESC, hr) = 1)
SELECT s.restaurant_id, s.ratings, s.avg_rating, s.min_rating, s.max_rating,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][d.dow + 1] AS peak_weekday,
       h.hr AS peak_hour
FROM (SELECT restaurant_id, count(*) AS ratings, round(avg(rating), 2) AS avg_rating, min(rating) AS min_rating,
             max(rating) AS max_rating FROM e GROUP BY 1) s
JOIN d USING (restaurant_id) JOIN h USING (restaurant_id)"""

_PER_RESTAURANT = rf"""
SELECT l.*, o.orders, o.revenue FROM ({LATEST_RESTAURANTS_SQL}) l
JOIN (SELECT restaurant_key, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
      FROM ({VALID_DISTINCT_SQL}) GROUP BY 1) o ON o.restaurant_key = l.cnpj"""

REVENUE_WEIGHTED_RANKING_SQL = rf"""
WITH p AS (SELECT *, CAST(revenue AS DOUBLE) / orders * sqrt(num_reviews / 1000.0) AS score FROM ({_PER_RESTAURANT}))
SELECT restaurant_id, cuisine_type, city, orders, revenue, score,
       dense_rank() OVER (PARTITION BY cuisine_type ORDER BY score DESC NULLS LAST) AS cuisine_rank,
       dense_rank() OVER (PARTITION BY city ORDER BY score DESC NULLS LAST) AS city_rank,
       dense_rank() OVER (ORDER BY score DESC NULLS LAST) AS overall_rank
FROM p"""

NORMALIZED_PERFORMANCE_SCORE_SQL = rf"""
WITH p AS (
  SELECT restaurant_id, cuisine_type, revenue, orders, average_rating,
         0.4 * CAST(revenue AS DOUBLE) / max(CAST(revenue AS DOUBLE)) OVER ()
         + 0.3 * average_rating / max(average_rating) OVER () + 0.3 * orders / max(orders) OVER () AS score
  FROM ({_PER_RESTAURANT}))
SELECT *, CASE WHEN score IS NOT NULL THEN
         rank() OVER (PARTITION BY cuisine_type ORDER BY score DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY cuisine_type, score) - 1) / 2.0 END AS cuisine_rank
FROM p"""

CUISINE_ECONOMICS_SQL = rf"""
WITH l AS ({LATEST_RESTAURANTS_SQL}),
o AS (SELECT restaurant_key, count(*) AS orders, sum(total_amount) AS revenue FROM ({VALID_DISTINCT_SQL}) GROUP BY 1)
SELECT cuisine_type, count(*) AS restaurants, avg(average_rating) AS avg_rating,
       stddev_samp(average_rating) AS stddev_rating, quantile_cont(average_rating, 0.5) AS median_rating,
       round(count(*) FILTER (WHERE average_rating >= 4) * 100.0 / count(average_rating), 2) AS high_share_pct,
       coalesce(CAST(sum(revenue) AS DOUBLE), 0) / count(*) AS revenue_per_restaurant,
       coalesce(sum(orders), 0) / count(*) AS orders_per_restaurant
FROM l LEFT JOIN o ON o.restaurant_key = l.cnpj GROUP BY cuisine_type"""

CITY_SCORECARD_SQL = rf"""
WITH l AS ({LATEST_RESTAURANTS_SQL}),
v AS (SELECT v.*, l.restaurant_id, l.city, l.average_rating FROM ({VALID_DISTINCT_SQL}) v
      JOIN l ON v.restaurant_key = l.cnpj),
c AS (SELECT city, count(DISTINCT restaurant_id) AS restaurants, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
             count(DISTINCT driver_key) AS drivers FROM v GROUP BY city),
a AS (SELECT city, avg(average_rating) AS avg_rating FROM (SELECT DISTINCT restaurant_id, city, average_rating FROM v)
      GROUP BY city)
SELECT c.city, restaurants, avg_rating, revenue, drivers,
       (rank() OVER (ORDER BY restaurants DESC NULLS LAST) + rank() OVER (ORDER BY round(avg_rating, 9) DESC NULLS LAST)
        + rank() OVER (ORDER BY revenue DESC NULLS LAST) + rank() OVER (ORDER BY drivers DESC NULLS LAST)) / 4.0
         AS scorecard
FROM c JOIN a ON c.city IS NOT DISTINCT FROM a.city"""

PEER_COMPARISON_SQL = rf"""
WITH l AS (SELECT * FROM ({LATEST_RESTAURANTS_SQL}) WHERE average_rating IS NOT NULL),
o AS (SELECT restaurant_key, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue FROM ({VALID_DISTINCT_SQL}) GROUP BY 1),
p AS (SELECT l.*, coalesce(o.revenue, 0) AS rev FROM l LEFT JOIN o ON o.restaurant_key = l.cnpj)
SELECT restaurant_id, cuisine_type, city, average_rating,
       round((average_rating - avg(average_rating) OVER (PARTITION BY cuisine_type)) * 100.0
             / avg(average_rating) OVER (PARTITION BY cuisine_type), 2) AS pct_above_cuisine,
       CAST(rev AS DECIMAL(20,2)) AS revenue,
       rank() OVER (PARTITION BY cuisine_type ORDER BY rev DESC) AS revenue_rank_cuisine,
       rank() OVER (PARTITION BY city ORDER BY rev DESC) AS revenue_rank_city
FROM p"""

RESTAURANT_KPIS_MART_SQL = rf"""
WITH l AS ({LATEST_RESTAURANTS_SQL}),
k AS (
  SELECT l.restaurant_id, count(DISTINCT date_trunc('month', v.order_date)) AS active_months,
         count(*) FILTER (WHERE year(v.order_date) = 2024) AS orders_year,
         CAST(coalesce(sum(v.total_amount) FILTER (WHERE year(v.order_date) = 2024), 0) AS DECIMAL(20,2)) AS revenue_year,
         count(*) FILTER (WHERE hour(v.order_date) BETWEEN 11 AND 14) AS lunch_orders,
         count(*) FILTER (WHERE hour(v.order_date) BETWEEN 18 AND 21) AS dinner_orders
  FROM ({VALID_DISTINCT_SQL}) v JOIN l ON v.restaurant_key = l.cnpj GROUP BY l.restaurant_id)
SELECT restaurant_id, active_months, orders_year, revenue_year, lunch_orders, dinner_orders,
       CASE WHEN percent_rank() OVER (ORDER BY revenue_year) >= 0.8 THEN 'Top 20%'
            WHEN percent_rank() OVER (ORDER BY revenue_year) >= 0.5 THEN 'Above Median'
            WHEN percent_rank() OVER (ORDER BY revenue_year) >= 0.2 THEN 'Below Median' ELSE 'Bottom 20%' END
         AS percentile_tier,
       CASE WHEN revenue_year > 10000 THEN 'High' WHEN revenue_year > 5000 THEN 'Medium' ELSE 'Low' END AS revenue_tier
FROM k"""

RESTAURANT_DASHBOARD_BY_PERIOD_SQL = rf"""
SELECT l.restaurant_id, year(v.order_date) AS year, month(v.order_date) AS month, dayname(v.order_date) AS weekday,
       count(*) AS orders, CAST(sum(v.total_amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT CAST(v.order_date AS DATE)) AS active_days,
       round(sum(v.total_amount) / count(*), 2) AS revenue_per_order,
       round(count(*) / NULLIF(count(DISTINCT CAST(v.order_date AS DATE)), 0), 2) AS orders_per_day
FROM ({VALID_DISTINCT_SQL}) v JOIN ({LATEST_RESTAURANTS_SQL}) l ON v.restaurant_key = l.cnpj
GROUP BY 1, 2, 3, 4"""

RESTAURANT_PAIRS_SAME_CITY_SQL = rf"""
WITH l AS ({LATEST_RESTAURANTS_SQL})
SELECT a.restaurant_id AS restaurant_a, b.restaurant_id AS restaurant_b, a.city, a.cuisine_type,
       abs(a.average_rating - b.average_rating) AS rating_gap
FROM l a JOIN l b ON a.city = b.city AND a.cuisine_type = b.cuisine_type AND a.restaurant_id < b.restaurant_id
WHERE abs(a.average_rating - b.average_rating) > 1.0"""

RESTAURANTS_WITHOUT_ORDERS_SQL = rf"""
SELECT restaurant_id, cnpj, EXISTS (SELECT 1 FROM order_feed o WHERE o.restaurant_key = l.cnpj) AS has_orders
FROM ({LATEST_RESTAURANTS_SQL}) l"""

CITY_CUISINE_PIVOT_SQL = rf"""
SELECT city, {", ".join(f"nullif(count(*) FILTER (WHERE cuisine_type = '{c}'), 0) AS {c}" for c in (
    "Italian", "Japanese", "Brazilian", "Mexican", "Chinese", "American", "French", "Indian", "Arabic", "Thai",
    "Peruvian", "Vegan"))}
FROM ({LATEST_RESTAURANTS_SQL}) GROUP BY city"""

CUISINE_CITY_CUBE_SQL = rf"""
SELECT CASE WHEN grouping(cuisine_type) = 1 THEN 'All Cuisines' ELSE cuisine_type END AS cuisine_type,
       CASE WHEN grouping(city) = 1 THEN 'All Cities' ELSE city END AS city,
       count(*) AS restaurants, round(avg(average_rating), 2) AS avg_rating
FROM ({LATEST_RESTAURANTS_SQL}) GROUP BY CUBE (cuisine_type, city)"""

CUISINE_WEIGHTED_RATING_SQL = rf"""
SELECT cuisine_type, CASE WHEN sum(num_reviews) > 0 THEN sum(average_rating * num_reviews) / sum(num_reviews)
                          ELSE 0.0 END AS weighted_rating
FROM ({LATEST_RESTAURANTS_SQL}) WHERE average_rating IS NOT NULL AND num_reviews IS NOT NULL GROUP BY cuisine_type"""

RESTAURANT_ADDRESS_PARTS_SQL = rf"""
SELECT restaurant_id, trim(string_split(address, chr(10))[1]) AS street,
       trim(string_split(address, chr(10))[2]) AS city_state, trim(string_split(address, chr(10))[3]) AS postcode,
       split_part(trim(string_split(address, chr(10))[2]), ' - ', 1) AS city_from_address
FROM ({LATEST_RESTAURANTS_SQL})"""
