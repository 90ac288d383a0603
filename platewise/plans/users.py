"""Unified users: change feeds, current state, history, snapshots and user reports.

Two stores send user change rows: the delivery app (contact fields) and the
profile store (personal fields).  Each row is the full record of its store
after the change, identified by the cpf (``user_identifier`` under a drifted
name) and ordered by ``sequenceNum``.  The jobs here align both feeds into one
change stream, derive the current users (type 1) and their version history
(type 2), merge the latest row of each store into one staging record, and
report on all three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.bands import band
from platewise.functions.text import clean_phone, email_domain, job_category, phone_digits
from platewise.functions.timestamps import parse_utc_timestamp
from platewise.operators.dedup import drop_exact_copies, latest_per_key
from platewise.operators.history import as_of, current_state, version_history
from platewise.operators.ranking import value_rank
from platewise.operators.sequences import sequence_lag
from platewise.plans.inputs import load_latest_restaurants, load_valid_orders
from platewise.session import work_path
from platewise.sources.feeds import read_feed

USER_COLUMNS = ["cpf", "user_id", "email", "delivery_address", "city", "first_name", "last_name", "job"]
TRACKED = ["email", "delivery_address", "city", "first_name", "last_name", "job"]
CHANGE_COLUMNS = [*USER_COLUMNS, "operation", "sequenceNum", "dt_current_timestamp"]
APP_ONLY = ["email", "delivery_address", "city"]
PROFILE_ONLY = ["first_name", "last_name", "job"]


def _null(name: str, dtype: str = "string") -> Column:
    return F.lit(None).cast(dtype).alias(name)


def _is_delete() -> Column:
    return F.col("operation") == F.lit("DELETE")


def union_changes(app: DataFrame, profile: DataFrame) -> DataFrame:
    """Both feeds as one change stream with the union of their columns (batch or streaming)."""
    a = app.select(F.coalesce("cpf", "user_identifier").alias("cpf"), "user_id", *APP_ONLY,
                   *[_null(c) for c in PROFILE_ONLY], "operation", "sequenceNum", "dt_current_timestamp")
    p = profile.select("cpf", "user_id", *[_null(c) for c in APP_ONLY], *PROFILE_ONLY,
                       "operation", "sequenceNum", "dt_current_timestamp")
    return a.unionByName(p).where(F.col("cpf").isNotNull()).select(*CHANGE_COLUMNS)


def distinct_changes(app: DataFrame, profile: DataFrame) -> DataFrame:
    """The change stream with exact resends of each feed removed."""
    return union_changes(drop_exact_copies(app), drop_exact_copies(profile))


def users_current(changes: DataFrame) -> DataFrame:
    return current_state(changes, ["cpf"], "sequenceNum", _is_delete(), USER_COLUMNS)


def users_history(changes: DataFrame) -> DataFrame:
    return version_history(changes, ["cpf"], "sequenceNum", _is_delete(), TRACKED, USER_COLUMNS) \
        .select(*USER_COLUMNS, "__START_AT", "__END_AT")


class UserFeeds:
    """The two user feeds of a base folder and the plans derived from them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.app = read_feed(spark, base, "app_user_changes")
        self.profile = read_feed(spark, base, "profile_user_changes")

    def changes(self) -> DataFrame:
        return distinct_changes(self.app, self.profile)

    def current(self) -> DataFrame:
        return users_current(self.changes())

    def history(self) -> DataFrame:
        return users_history(self.changes())

    def staging(self, before: Column | None = None) -> DataFrame:
        return users_staging(self.app, self.profile, before)


# ---------------------------------------------------------------- staging

STAGING_COLUMNS = ["cpf", "user_id", "uuid", "email", "delivery_address", "city", "first_name", "last_name",
                   "birthday", "job", "company_name", "phone_number", "country", "dt_current_timestamp",
                   "processed_timestamp"]

FAR_PAST = "1900-01-01 00:00:00"


def _latest_live(rows: DataFrame) -> DataFrame:
    """Per cpf the latest row by event time, then sequence; a latest DELETE leaves no row."""
    latest = latest_per_key(rows, ["cpf"], ["dt_current_timestamp", "sequenceNum"])
    return latest.where(~F.coalesce(_is_delete(), F.lit(False)))


def users_staging(app: DataFrame, profile: DataFrame, before: Column | None = None) -> DataFrame:
    """One record per cpf from the latest live row of each store; the app wins shared fields.

    ``before`` optionally limits both feeds to rows with an earlier event time
    (a snapshot as a past run would have seen it).
    """
    a = app.withColumn("cpf", F.coalesce("cpf", "user_identifier")).where(F.col("cpf").isNotNull())
    p = profile.where(F.col("cpf").isNotNull())
    if before is not None:
        a = a.where(F.col("dt_current_timestamp") < before)
        p = p.where(F.col("dt_current_timestamp") < before)
    a = _latest_live(a.select("cpf", "user_id", "uuid", "email", "delivery_address", "city", "phone_number",
                              "country", "operation", "sequenceNum", "dt_current_timestamp")).alias("a")
    p = _latest_live(p.select("cpf", "user_id", "uuid", "first_name", "last_name", "birthday", "job",
                              "company_name", "phone_number", "country", "operation", "sequenceNum",
                              "dt_current_timestamp")).alias("p")
    j = a.join(p, F.col("a.cpf") == F.col("p.cpf"), "full_outer")
    far = parse_utc_timestamp(F.lit(FAR_PAST))
    shared = {c: F.coalesce(F.col(f"a.{c}"), F.col(f"p.{c}")) for c in ("user_id", "uuid", "phone_number", "country")}
    return j.select(
        F.coalesce("a.cpf", "p.cpf").alias("cpf"), shared["user_id"].alias("user_id"), shared["uuid"].alias("uuid"),
        "a.email", "a.delivery_address", "a.city", "p.first_name", "p.last_name", "p.birthday", "p.job",
        "p.company_name", shared["phone_number"].alias("phone_number"), shared["country"].alias("country"),
        F.greatest(F.coalesce("a.dt_current_timestamp", far), F.coalesce("p.dt_current_timestamp", far))
        .alias("dt_current_timestamp"),
        F.current_timestamp().alias("processed_timestamp"))


# ---------------------------------------------------------------- snapshots

SNAPSHOT_COLUMNS = ["cpf", "user_id", "email", "delivery_address", "city", "first_name", "last_name", "job",
                    "phone_number"]
DEFAULT_RUN_DATES = ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")


def snapshot(staging: DataFrame, run_date: str) -> DataFrame:
    return staging.select(*SNAPSHOT_COLUMNS, F.to_date(F.lit(run_date)).alias("start_date"))


def mark_current(history: DataFrame) -> DataFrame:
    """``is_current`` is true for the rows of the latest snapshot date (a scalar subquery)."""
    latest = history.agg(F.max("start_date")).scalar()
    return history.withColumn("is_current", F.col("start_date") == latest)


def snapshot_runs(feeds: UserFeeds, run_dates: Sequence[str], target: str) -> DataFrame:
    """Run the snapshot job once per run date, appending a partition each time.

    Each run sees only the change rows from before its run date.  A run
    overwrites its own partition, so repeating a run does not duplicate it.
    """
    for run_date in run_dates:
        before = parse_utc_timestamp(F.lit(f"{run_date} 00:00:00"))
        snap = snapshot(feeds.staging(before), run_date)
        snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("start_date").parquet(target)
    stored = feeds.spark.read.parquet(target)
    return mark_current(stored).select(*SNAPSHOT_COLUMNS, "start_date", "is_current")


def compare_snapshots(history: DataFrame) -> DataFrame:
    """Label each user of the latest snapshot against the one before it."""
    latest = history.agg(F.max("start_date")).scalar()
    before = history.where(F.col("start_date") < latest).agg(F.max("start_date")).scalar()
    new = history.where(F.col("start_date") == latest).alias("n")
    old = history.where(F.col("start_date") == before).alias("o")
    j = new.join(old, F.col("n.cpf") == F.col("o.cpf"), "left")

    def differs(c: str) -> Column:
        return F.col(f"n.{c}").isNotNull() & F.col(f"o.{c}").isNotNull() & (F.col(f"n.{c}") != F.col(f"o.{c}"))

    label = (F.when(F.col("o.cpf").isNull(), "NEW USER").when(differs("email"), "EMAIL CHANGED")
             .when(differs("city"), "CITY CHANGED").when(differs("phone_number"), "PHONE CHANGED")
             .when(differs("delivery_address"), "ADDRESS CHANGED").when(differs("job"), "JOB CHANGED")
             .otherwise("NO CHANGE"))
    return j.select(F.col("n.cpf").alias("cpf"), label.alias("change_type"))


# ---------------------------------------------------------------- history reports

def version_timeline(history: DataFrame) -> DataFrame:
    """Number each cpf's versions by start and count them.

    Versions are numbered by a range-partitioned rank and counted by a
    partial aggregate, so a cpf with very many versions never sits in one task.
    """
    counts = history.groupBy(F.col("cpf").alias("__cpf")).agg(F.count(F.lit(1)).cast("int").alias("version_count"))
    numbered = value_rank(history.select("cpf", "__START_AT", "__END_AT"), "__START_AT", ["cpf"],
                          descending=False, kind="rank", out="version_number")
    j = numbered.join(counts, numbered.cpf.eqNullSafe(counts.__cpf), "left")
    return j.select(
        "cpf", "__START_AT", "__END_AT", F.col("version_number").cast("int").alias("version_number"),
        "version_count",
        F.when(F.col("__END_AT").isNull(), "CURRENT").otherwise("HISTORICAL").alias("version_status"))


def _with_previous_version(history: DataFrame) -> DataFrame:
    """Each version with the tracked values of the version before it (by start)."""
    h = history.withColumn("__vals", F.struct(*[F.col(c) for c in TRACKED]))
    return sequence_lag(h, ["cpf"], ["__START_AT"], "__vals", "__old")


def field_audit(history: DataFrame) -> DataFrame:
    """One row per tracked-field change between consecutive versions (both values non-null)."""
    prev = _with_previous_version(history)
    stacked = prev.select(
        "cpf", "__START_AT",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"__old.{c}").alias("old_value"),
                                     F.col(c).alias("new_value")) for c in TRACKED])).alias("__f"))
    changed = stacked.select("cpf", "__START_AT", "__f.*").where(
        F.col("old_value").isNotNull() & F.col("new_value").isNotNull() & (F.col("old_value") != F.col("new_value")))
    return changed.withColumn("change_text", F.concat_ws(" → ", "old_value", "new_value"))


def change_frequency(history: DataFrame) -> DataFrame:
    prev = _with_previous_version(history)
    aggs = [F.count(F.lit(1)).alias("__total")]
    for c in TRACKED:
        o, n = F.col(f"__old.{c}"), F.col(c)
        aggs.append(F.count_if(o.isNotNull() & n.isNotNull() & (o != n)).alias(c))
    wide = prev.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in TRACKED)
    long = wide.selectExpr("__total as total_versions", f"stack({len(TRACKED)}, {stack}) as (field, changes)")
    return long.select("field", F.col("changes").cast("bigint"), F.col("total_versions").cast("bigint"),
                       F.round(F.col("changes") * 100.0 / F.col("total_versions"), 1).cast("double")
                       .alias("change_rate_pct"))


def volatile_users(history: DataFrame, limit: int = 3) -> DataFrame:
    g = history.groupBy("cpf").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.count_distinct("email").cast("int").alias("distinct_emails"),
        F.count_distinct("city").cast("int").alias("distinct_cities"))
    label = F.when(F.col("distinct_emails") > limit, "EMAIL").when(F.col("distinct_cities") > limit, "CITY")
    return g.where(F.col("versions") > 1).withColumn("volatility", label).where(F.col("volatility").isNotNull())


def current_vs_history(current: DataFrame, history: DataFrame) -> DataFrame:
    open_versions = history.where(F.col("__END_AT").isNull()).select(
        "cpf", *[F.col(c).alias(f"h_{c}") for c in ("email", "city", "job")])
    j = current.join(open_versions, "cpf", "inner")
    counts = j.agg(*[F.count_if(~F.col(c).eqNullSafe(F.col(f"h_{c}"))).alias(c) for c in ("email", "city", "job")])
    return counts.selectExpr(
        "stack(3, 'EMAIL_MISMATCH', email, 'CITY_MISMATCH', city, 'JOB_MISMATCH', job) as (check, mismatches)") \
        .select("check", F.col("mismatches").cast("bigint"))


# ---------------------------------------------------------------- profile reports

AGE_GROUPS = [((18, 25), "18-25 (Young Adults)"), ((26, 35), "26-35 (Millennials)"),
              ((36, 50), "36-50 (Gen X)"), ((51, 65), "51-65 (Boomers)")]
DEFAULT_AS_OF_DATE = "2025-01-01"


def age_group(age) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for (lo, hi), label in AGE_GROUPS:
        cond = a.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(a > 65, "65+ (Seniors)").otherwise("Unknown")


def demographics(staging: DataFrame, as_of_date: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    age = F.floor(F.datediff(F.to_date(F.lit(as_of_date)), F.col("birthday")) / 365.25).cast("int")
    complete = F.lit(True)
    for c in ("email", "first_name", "last_name", "birthday", "job", "delivery_address"):
        complete = complete & F.col(c).isNotNull()
    return staging.select("cpf", "city", age.alias("age"), job_category("job").alias("job_category"),
                          complete.alias("is_complete_profile")) \
        .select("cpf", "city", "age", age_group("age").alias("age_group"), "job_category", "is_complete_profile")


# Profile completeness grades (inclusive lower bounds, percent).
QUALITY_GRADES = [(90, "Excellent"), (75, "Good"), (50, "Fair")]


def user_analytics(staging: DataFrame, history: DataFrame, as_of_date: str = DEFAULT_AS_OF_DATE,
                   busy_changes: int = 5) -> DataFrame:
    demo = demographics(staging, as_of_date)
    changes = history.groupBy("cpf").agg((F.count(F.lit(1)) - 1).alias("__changes"))
    s = staging.select("cpf", "email", "first_name", "birthday", "job", "delivery_address")
    j = demo.join(s, "cpf").join(changes, "cpf", "left") \
        .withColumns({"__changes": F.coalesce("__changes", F.lit(0)),
                      "city": F.coalesce("city", F.lit("Unknown"))})
    present = {"users_with_email": "email", "users_with_name": "first_name", "users_with_birthday": "birthday",
               "users_with_job": "job", "users_with_address": "delivery_address"}
    g = j.groupBy("city", "age_group").agg(
        F.count(F.lit(1)).alias("user_count"), F.round(F.avg("age"), 1).cast("double").alias("avg_age"),
        *[F.count(c).alias(name) for name, c in present.items()],
        F.round(F.avg("__changes"), 1).cast("double").alias("avg_changes_per_user"),
        F.count_if(F.col("__changes") > busy_changes).alias("high_activity_users"))
    jobs = j.groupBy("city", "age_group", "job_category").agg(F.count(F.lit(1)).alias("__n")) \
        .groupBy("city", "age_group").agg(F.min(F.struct((-F.col("__n")).alias("__k"), "job_category"))
                                          .alias("__top"))
    total = sum((F.col(n) for n in present), F.lit(0))
    pct = F.round(total * 100.0 / (F.col("user_count") * 5), 1).cast("double")
    return g.join(jobs, ["city", "age_group"]).select(
        "city", "age_group", "user_count", "avg_age", *present, pct.alias("profile_completeness_pct"),
        band(pct, QUALITY_GRADES, "Poor").alias("data_quality_grade"),
        F.col("__top.job_category").alias("top_job_category"), "avg_changes_per_user", "high_activity_users")


def user_demographics_by_city(current: DataFrame) -> DataFrame:
    """Per city: users, and users with an e-mail, an address and a profile name.

    ``current`` has one row per cpf, so distinct users are plain counts: one
    partial aggregate, without the row expansion that several distinct
    aggregates would need.
    """
    has_cpf = F.col("cpf").isNotNull()
    return current.groupBy("city").agg(
        F.count("cpf").alias("total_users"),
        F.count_if(has_cpf & F.col("email").isNotNull()).alias("users_with_email"),
        F.count_if(has_cpf & F.col("delivery_address").isNotNull()).alias("users_with_address"),
        F.count_if(has_cpf & F.col("first_name").isNotNull()).alias("users_with_profile"))


def email_domains(staging: DataFrame) -> DataFrame:
    with_email = staging.where(F.col("email").isNotNull()).select("cpf", email_domain("email").alias("domain"))
    g = with_email.groupBy("domain").agg(F.count_distinct("cpf").alias("users"))
    everyone = with_email.agg(F.count_distinct("cpf")).scalar()
    return g.select(
        "domain", "users", F.round(F.col("users") * 100.0 / everyone, 2).cast("double").alias("share_pct"))


def city_change_activity(staging: DataFrame, changes: DataFrame, as_of_date: str = DEFAULT_AS_OF_DATE,
                         days: int = 7) -> DataFrame:
    """Per city: profile coverage and the share of users whose latest change is recent.

    The latest change time per cpf is one aggregate over both feeds' rows.
    """
    last = changes.groupBy("cpf").agg(F.max("dt_current_timestamp").alias("__last"))
    end = parse_utc_timestamp(F.lit(f"{as_of_date} 00:00:00"))
    recent = (F.col("__last") >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("__last") <= end)
    j = staging.select("cpf", "city", "email", "job").join(last, "cpf", "left")
    g = j.groupBy("city").agg(
        F.count_distinct("cpf").alias("users"),
        F.count_distinct(F.when(F.col("email").isNotNull(), F.col("cpf"))).alias("__email"),
        F.count_distinct(F.when(F.col("job").isNotNull(), F.col("cpf"))).alias("__job"),
        F.count_distinct(F.when(recent, F.col("cpf"))).alias("changed_7d"))

    def pct(c):
        return F.round(F.col(c) * 100.0 / F.col("users"), 1).cast("double")

    return g.select("city", "users", pct("__email").alias("email_pct"), pct("__job").alias("job_pct"),
                    "changed_7d", pct("changed_7d").alias("change_rate_pct"))


def clean_contacts(staging: DataFrame) -> DataFrame:
    return staging.select("cpf", F.lower(F.trim("email")).alias("email_clean"),
                          clean_phone("phone_number").alias("phone_clean"),
                          F.when(F.col("phone_number").isNotNull(), phone_digits("phone_number"))
                          .alias("phone_digits"))


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Before/after change envelopes (``op``, ``before``, ``after`` structs) as flat change rows."""
    ops = F.when(F.col("op") == "c", "INSERT").when(F.col("op") == "u", "UPDATE").when(F.col("op") == "d", "DELETE")
    return envelopes.select(
        F.coalesce("after.id", "before.id").alias("id"), F.coalesce("after.email", "before.email").alias("email"),
        ops.alias("operation"), (F.col("op") == "d").alias("is_delete"))


# ---------------------------------------------------------------- same-city reports

def users_restaurants_same_city(current: DataFrame, latest_restaurants: DataFrame) -> DataFrame:
    u = current.where(F.col("city").isNotNull()).groupBy("city").agg(F.count_distinct("cpf").alias("users"))
    r = latest_restaurants.where(F.col("city").isNotNull()).groupBy("city") \
        .agg(F.count_distinct("restaurant_id").alias("restaurants"))
    return u.join(r, "city").withColumn(
        "restaurants_per_user", F.round(F.col("restaurants") / F.col("users"), 2).cast("double"))


def local_orders_by_cuisine(valid: DataFrame, current: DataFrame, latest_restaurants: DataFrame) -> DataFrame:
    u = current.select(F.col("cpf").alias("__cpf"), F.col("city").alias("__ucity"))
    r = latest_restaurants.select(F.col("cnpj").alias("__cnpj"), "restaurant_id", "cuisine_type",
                                  F.col("city").alias("__rcity"))
    j = valid.join(u, valid.user_key == u.__cpf).join(r, F.col("restaurant_key") == r.__cnpj) \
        .where(F.col("__ucity") == F.col("__rcity"))
    return j.groupBy("cuisine_type").agg(
        F.count_distinct("user_key").alias("users"), F.count_distinct("restaurant_id").alias("restaurants"),
        F.count(F.lit(1)).alias("orders"), F.round(F.avg("total_amount"), 2).cast("double").alias("avg_amount"))


# ---------------------------------------------------------------- jobs

def user_change_union_job(spark, base):
    f = UserFeeds(spark, base)
    return union_changes(f.app, f.profile)


def users_current_job(spark, base):
    return UserFeeds(spark, base).current()


def users_history_job(spark, base):
    return UserFeeds(spark, base).history()


def users_staging_job(spark, base):
    return UserFeeds(spark, base).staging()


def users_snapshot_history_job(spark, base, run_dates: Sequence[str] = DEFAULT_RUN_DATES, target: str | None = None):
    return snapshot_runs(UserFeeds(spark, base), run_dates, target or work_path(spark, "user_snapshots"))


# Sequence point of 2024-07-01 00:00 UTC in the feeds' sequence numbering.
DEFAULT_SEQUENCE_POINT = 17197920000000


def users_as_of_job(spark, base, point: int = DEFAULT_SEQUENCE_POINT):
    return as_of(UserFeeds(spark, base).history(), point)


def user_version_timeline_job(spark, base):
    return version_timeline(UserFeeds(spark, base).history())


def user_field_audit_job(spark, base):
    return field_audit(UserFeeds(spark, base).history())


def user_change_frequency_job(spark, base):
    return change_frequency(UserFeeds(spark, base).history())


def volatile_users_job(spark, base):
    return volatile_users(UserFeeds(spark, base).history())


def user_demographics_job(spark, base):
    return demographics(UserFeeds(spark, base).staging())


def gold_user_analytics_job(spark, base):
    f = UserFeeds(spark, base)
    return user_analytics(f.staging(), f.history())


def gold_user_demographics_job(spark, base):
    return user_demographics_by_city(UserFeeds(spark, base).current())


def user_email_domains_job(spark, base):
    return email_domains(UserFeeds(spark, base).staging())


def city_change_activity_job(spark, base):
    f = UserFeeds(spark, base)
    return city_change_activity(f.staging(), f.changes())


def user_snapshot_comparison_job(spark, base):
    return compare_snapshots(users_snapshot_history_job(spark, base))


def current_vs_history_check_job(spark, base):
    f = UserFeeds(spark, base)
    return current_vs_history(f.current(), f.history())


def clean_users_contact_job(spark, base):
    return clean_contacts(UserFeeds(spark, base).staging())


def users_restaurants_same_city_job(spark, base):
    return users_restaurants_same_city(UserFeeds(spark, base).current(), load_latest_restaurants(spark, base))


def local_orders_by_cuisine_job(spark, base):
    return local_orders_by_cuisine(load_valid_orders(spark, base, latest=False, require_date=False),
                                   UserFeeds(spark, base).current(), load_latest_restaurants(spark, base))
