r"""DuckDB SQL stating what the unified user reports return (see ``delivery_sql`` for conventions)."""

from platewise.plans.orders_sql import VALID_DISTINCT_SQL
from platewise.plans.restaurants_sql import LATEST_RESTAURANTS_SQL

# Per feed and cpf the latest row by event time, then sequence; a latest DELETE leaves the feed without the cpf.
_LATEST_LIVE = r"""
SELECT * FROM ({rows}) WHERE cpf IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY dt_current_timestamp DESC NULLS LAST,
                                                     sequenceNum DESC NULLS LAST) = 1"""

_APP_LATEST = _LATEST_LIVE.format(rows="""
SELECT coalesce(cpf, user_identifier) AS cpf, user_id, uuid, email, delivery_address, city, phone_number, country,
       operation, sequenceNum, dt_current_timestamp FROM app_user_changes""")
_PROFILE_LATEST = _LATEST_LIVE.format(rows="""
SELECT cpf, user_id, uuid, first_name, last_name, birthday, job, company_name, phone_number, country,
       operation, sequenceNum, dt_current_timestamp FROM profile_user_changes""")

USERS_STAGING_SQL = rf"""
WITH a AS (SELECT * FROM ({_APP_LATEST}) WHERE coalesce(operation <> 'DELETE', true)),
p AS (SELECT * FROM ({_PROFILE_LATEST}) WHERE coalesce(operation <> 'DELETE', true))
SELECT coalesce(a.cpf, p.cpf) AS cpf, coalesce(a.user_id, p.user_id) AS user_id, coalesce(a.uuid, p.uuid) AS uuid,
       a.email, a.delivery_address, a.city, p.first_name, p.last_name, p.birthday, p.job, p.company_name,
       coalesce(a.phone_number, p.phone_number) AS phone_number, coalesce(a.country, p.country) AS country,
       greatest(coalesce(a.dt_current_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00'),
                coalesce(p.dt_current_timestamp, TIMESTAMPTZ '1900-01-01 00:00:00+00')) AS dt_current_timestamp
FROM a FULL OUTER JOIN p ON a.cpf = p.cpf"""

USER_EMAIL_DOMAINS_SQL = rf"""
WITH e AS (
  SELECT cpf, CASE WHEN contains(email, '@') THEN lower(trim(string_split(email, '@')[-1])) END AS domain
  FROM ({USERS_STAGING_SQL}) WHERE email IS NOT NULL)
SELECT domain, count(DISTINCT cpf) AS users,
       round(count(DISTINCT cpf) * 100.0 / (SELECT count(DISTINCT cpf) FROM e), 2) AS share_pct
FROM e GROUP BY domain"""

USER_DEMOGRAPHICS_SQL = rf"""
WITH s AS (
  SELECT *, CAST(floor(datediff('day', birthday, DATE '2025-01-01') / 365.25) AS INTEGER) AS age
  FROM ({USERS_STAGING_SQL}))
SELECT cpf, city, age,
       CASE WHEN age BETWEEN 18 AND 25 THEN '18-25 (Young Adults)'
            WHEN age BETWEEN 26 AND 35 THEN '26-35 (Millennials)'
            WHEN age BETWEEN 36 AND 50 THEN '36-50 (Gen X)'
            WHEN age BETWEEN 51 AND 65 THEN '51-65 (Boomers)'
            WHEN age > 65 THEN '65+ (Seniors)' ELSE 'Unknown' END AS age_group,
       CASE WHEN job IS NULL THEN 'Unknown'
            WHEN contains(job, 'Executivo') OR contains(job, 'Diretor') OR contains(job, 'Gerente') THEN 'Leadership'
            WHEN contains(job, 'Coordenador') OR contains(job, 'Supervisor') OR contains(job, 'Especialista')
              THEN 'Management'
            WHEN contains(job, 'Analista') OR contains(job, 'Consultor') OR contains(job, 'Desenvolvedor')
              THEN 'Professional'
            WHEN contains(job, 'Assistente') OR contains(job, 'Associado') OR contains(job, 'Junior')
              THEN 'Entry-Level'
            WHEN contains(job, 'Designer') OR contains(job, 'Arquiteto') OR contains(job, 'Engenheiro')
              THEN 'Technical'
            ELSE 'Other' END AS job_category,
       email IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND birthday IS NOT NULL
         AND job IS NOT NULL AND delivery_address IS NOT NULL AS is_complete_profile
FROM s"""

# Change rows: both feeds with exact resends removed, cpf else user_identifier, rows without cpf dropped.
USER_CHANGES_SQL = r"""
SELECT * FROM (
  SELECT coalesce(cpf, user_identifier) AS cpf, user_id, email, delivery_address, city,
         CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name, CAST(NULL AS VARCHAR) AS job,
         operation, sequenceNum, dt_current_timestamp
  FROM (SELECT DISTINCT * FROM app_user_changes)
  UNION ALL
  SELECT cpf, user_id, NULL, NULL, NULL, first_name, last_name, job, operation, sequenceNum, dt_current_timestamp
  FROM (SELECT DISTINCT * FROM profile_user_changes))
WHERE cpf IS NOT NULL"""

# Newest sequence per cpf (exact ties: the greatest remaining fields in column order, null smallest).
USERS_CURRENT_SCD1_SQL = rf"""
SELECT cpf, user_id, email, delivery_address, city, first_name, last_name, job FROM ({USER_CHANGES_SQL})
QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY sequenceNum DESC NULLS LAST, user_id DESC NULLS LAST,
  email DESC NULLS LAST, delivery_address DESC NULLS LAST, city DESC NULLS LAST, first_name DESC NULLS LAST,
  last_name DESC NULLS LAST, job DESC NULLS LAST, operation DESC NULLS LAST,
  dt_current_timestamp DESC NULLS LAST) = 1
  AND coalesce(operation <> 'DELETE', true)"""

USERS_HISTORY_SCD2_SQL = rf"""
WITH f AS (SELECT *, coalesce(operation = 'DELETE', false) AS del FROM ({USER_CHANGES_SQL})),
s AS (
  SELECT *, row_number() OVER w = 1 OR del OR coalesce(lag(del) OVER w, false)
            OR email IS DISTINCT FROM lag(email) OVER w
            OR delivery_address IS DISTINCT FROM lag(delivery_address) OVER w
            OR city IS DISTINCT FROM lag(city) OVER w
            OR first_name IS DISTINCT FROM lag(first_name) OVER w
            OR last_name IS DISTINCT FROM lag(last_name) OVER w
            OR job IS DISTINCT FROM lag(job) OVER w AS is_start
  FROM f WINDOW w AS (PARTITION BY cpf ORDER BY sequenceNum)),
v AS (
  SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY cpf ORDER BY sequenceNum
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vid
  FROM s),
g AS (
  SELECT *, min(sequenceNum) OVER (PARTITION BY cpf, vid) AS start_at,
         bool_or(del) OVER (PARTITION BY cpf, vid) AS version_del,
         row_number() OVER (PARTITION BY cpf, vid ORDER BY sequenceNum DESC) AS from_end
  FROM v),
h AS (
  SELECT cpf, user_id, email, delivery_address, city, first_name, last_name, job, version_del,
         start_at AS __START_AT, lead(start_at) OVER (PARTITION BY cpf ORDER BY start_at) AS __END_AT
  FROM g WHERE from_end = 1)
SELECT cpf, user_id, email, delivery_address, city, first_name, last_name, job, __START_AT, __END_AT
FROM h WHERE NOT version_del"""

# Versions valid at sequence point 17197920000000 (2024-07-01 00:00 UTC).
USERS_AS_OF_SQL = rf"""
SELECT * FROM ({USERS_HISTORY_SCD2_SQL})
WHERE __START_AT <= 17197920000000 AND (__END_AT IS NULL OR __END_AT > 17197920000000)"""

USER_VERSION_TIMELINE_SQL = rf"""
SELECT cpf, __START_AT, __END_AT,
       CAST(row_number() OVER (PARTITION BY cpf ORDER BY __START_AT) AS INTEGER) AS version_number,
       CAST(count(*) OVER (PARTITION BY cpf) AS INTEGER) AS version_count,
       CASE WHEN __END_AT IS NULL THEN 'CURRENT' ELSE 'HISTORICAL' END AS version_status
FROM ({USERS_HISTORY_SCD2_SQL})"""

USERS_RESTAURANTS_SAME_CITY_SQL = rf"""
WITH u AS (SELECT city, count(DISTINCT cpf) AS users FROM ({USERS_CURRENT_SCD1_SQL}) WHERE city IS NOT NULL
           GROUP BY city),
r AS (SELECT city, count(DISTINCT restaurant_id) AS restaurants FROM ({LATEST_RESTAURANTS_SQL})
      WHERE city IS NOT NULL GROUP BY city)
SELECT u.city, users, restaurants, round(restaurants / users, 2) AS restaurants_per_user
FROM u JOIN r ON u.city = r.city"""

LOCAL_ORDERS_BY_CUISINE_SQL = rf"""
SELECT r.cuisine_type, count(DISTINCT v.user_key) AS users, count(DISTINCT r.restaurant_id) AS restaurants,
       count(*) AS orders, round(avg(v.total_amount), 2) AS avg_amount
FROM ({VALID_DISTINCT_SQL}) v
JOIN ({USERS_CURRENT_SCD1_SQL}) u ON v.user_key = u.cpf
JOIN ({LATEST_RESTAURANTS_SQL}) r ON v.restaurant_key = r.cnpj
WHERE u.city = r.city
GROUP BY r.cuisine_type"""

# Tracked fields of the user history, in output order.
_TRACKED = ("email", "delivery_address", "city", "first_name", "last_name", "job")

_WITH_PREVIOUS = rf"""
SELECT *, {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _TRACKED)}
FROM ({USERS_HISTORY_SCD2_SQL}) WINDOW w AS (PARTITION BY cpf ORDER BY __START_AT)"""

USER_FIELD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT cpf, __START_AT, '{c}' AS field, prev_{c} AS old_value, {c} AS new_value,
       prev_{c} || ' → ' || {c} AS change_text
FROM ({_WITH_PREVIOUS}) WHERE prev_{c} IS NOT NULL AND {c} IS NOT NULL AND prev_{c} <> {c}"""
    for c in _TRACKED)

USER_CHANGE_FREQUENCY_SQL = rf"""
WITH f AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _TRACKED)}) t(field)),
c AS (SELECT field, count(*) AS changes FROM ({USER_FIELD_AUDIT_SQL}) GROUP BY field),
n AS (SELECT count(*) AS total_versions FROM ({USERS_HISTORY_SCD2_SQL}))
SELECT f.field, coalesce(c.changes, 0) AS changes, n.total_versions,
       round(coalesce(c.changes, 0) * 100.0 / n.total_versions, 1) AS change_rate_pct
FROM f LEFT JOIN c ON c.field = f.field CROSS JOIN n"""

VOLATILE_USERS_SQL = rf"""
SELECT cpf, CAST(count(*) AS INTEGER) AS versions, CAST(count(DISTINCT email) AS INTEGER) AS distinct_emails,
       CAST(count(DISTINCT city) AS INTEGER) AS distinct_cities,
       CASE WHEN count(DISTINCT email) > 3 THEN 'EMAIL' ELSE 'CITY' END AS volatility
FROM ({USERS_HISTORY_SCD2_SQL}) GROUP BY cpf
HAVING count(*) > 1 AND (count(DISTINCT email) > 3 OR count(DISTINCT city) > 3)"""

GOLD_USER_DEMOGRAPHICS_SQL = rf"""
SELECT city, count(DISTINCT cpf) AS total_users,
       count(DISTINCT CASE WHEN email IS NOT NULL THEN cpf END) AS users_with_email,
       count(DISTINCT CASE WHEN delivery_address IS NOT NULL THEN cpf END) AS users_with_address,
       count(DISTINCT CASE WHEN first_name IS NOT NULL THEN cpf END) AS users_with_profile
FROM ({USERS_CURRENT_SCD1_SQL}) GROUP BY city"""

CLEAN_USERS_CONTACT_SQL = rf"""
SELECT cpf, lower(trim(email)) AS email_clean, trim(regexp_replace(phone_number, '[()+\-]', '', 'g')) AS phone_clean,
       regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits
FROM ({USERS_STAGING_SQL})"""
