"""User history reports against plain window statements over the same history."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.plans import users
from platewise.plans import users_sql as q
from tests.oracle import compare, duck


def test_version_timeline_matches_window(spark, base):
    history = users.users_history_job(spark, base)
    got = users.version_timeline(history)
    w = Window.partitionBy("cpf").orderBy("__START_AT")
    want = history.select(
        "cpf", "__START_AT", "__END_AT", F.row_number().over(w).cast("int").alias("version_number"),
        F.count(F.lit(1)).over(Window.partitionBy("cpf")).cast("int").alias("version_count"),
        F.when(F.col("__END_AT").isNull(), "CURRENT").otherwise("HISTORICAL").alias("version_status"))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == history.count()


@pytest.mark.parametrize("job,sql", [
    (users.users_staging_job, q.USERS_STAGING_SQL),
    (users.user_email_domains_job, q.USER_EMAIL_DOMAINS_SQL),
    (users.user_demographics_job, q.USER_DEMOGRAPHICS_SQL),
    (users.users_current_job, q.USERS_CURRENT_SCD1_SQL),
    (users.users_history_job, q.USERS_HISTORY_SCD2_SQL),
    (users.users_as_of_job, q.USERS_AS_OF_SQL),
    (users.user_version_timeline_job, q.USER_VERSION_TIMELINE_SQL),
    (users.users_restaurants_same_city_job, q.USERS_RESTAURANTS_SAME_CITY_SQL),
    (users.local_orders_by_cuisine_job, q.LOCAL_ORDERS_BY_CUISINE_SQL),
    (users.user_field_audit_job, q.USER_FIELD_AUDIT_SQL),
    (users.user_change_frequency_job, q.USER_CHANGE_FREQUENCY_SQL),
    (users.volatile_users_job, q.VOLATILE_USERS_SQL),
    (users.gold_user_demographics_job, q.GOLD_USER_DEMOGRAPHICS_SQL),
    (users.clean_users_contact_job, q.CLEAN_USERS_CONTACT_SQL),
], ids=["users_staging", "user_email_domains", "user_demographics", "users_current_scd1", "users_history_scd2",
        "users_as_of", "user_version_timeline", "users_restaurants_same_city", "local_orders_by_cuisine",
        "user_field_audit", "user_change_frequency", "volatile_users", "gold_user_demographics",
        "clean_users_contact"])
def test_matches_sql(spark, base, job, sql):
    compare(job(spark, base), duck(base), sql, ignore=("processed_timestamp",))
