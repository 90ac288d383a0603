r"""DuckDB SQL stating what the jobs on stored tables return (see ``delivery_sql`` for conventions)."""

from platewise.plans.users_sql import USERS_CURRENT_SCD1_SQL

RESTAURANT_VERSIONS_SQL = r"""
WITH s AS (SELECT restaurant_id, name, cuisine_type, average_rating AS rating, phone_number AS phone, dt_current_timestamp AS t
           FROM restaurant_src QUALIFY row_number() OVER (PARTITION BY restaurant_id, dt_current_timestamp
             ORDER BY uuid DESC NULLS LAST, cnpj DESC NULLS LAST, name DESC NULLS LAST, cuisine_type DESC NULLS LAST,
                      address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, phone_number DESC NULLS LAST,
                      opening_time DESC NULLS LAST, closing_time DESC NULLS LAST, average_rating DESC NULLS LAST,
                      num_reviews DESC NULLS LAST) = 1),
v AS (SELECT * FROM s WINDOW w AS (PARTITION BY restaurant_id ORDER BY t)
      QUALIFY row_number() OVER w = 1 OR (name, cuisine_type, rating, phone) IS DISTINCT FROM
        (lag(name) OVER w, lag(cuisine_type) OVER w, lag(rating) OVER w, lag(phone) OVER w))
SELECT restaurant_id, name, cuisine_type, rating, phone, lead(t) OVER w IS NULL AS is_current, t AS valid_from,
       lead(t) OVER w AS valid_to FROM v WINDOW w AS (PARTITION BY restaurant_id ORDER BY t)"""

ERASED_ORDERS_SQL = rf"""
WITH gone AS (SELECT coalesce(cpf, user_identifier) AS cpf FROM app_user_changes UNION SELECT cpf FROM profile_user_changes
              EXCEPT SELECT cpf FROM ({USERS_CURRENT_SCD1_SQL}))
SELECT o.* REPLACE (CASE WHEN user_key IN (SELECT cpf FROM gone WHERE cpf IS NOT NULL) THEN NULL ELSE user_key END AS user_key)
FROM order_feed o"""

BUSIEST_CUSTOMER_ORDERS_SQL = r"""
SELECT * FROM order_feed WHERE user_key = (SELECT user_key FROM order_feed WHERE user_key IS NOT NULL
                                           GROUP BY user_key ORDER BY count(*) DESC, user_key LIMIT 1)"""
