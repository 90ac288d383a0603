"""Restaurant analytics: scores, bands, rankings, peers, pivots and KPI marts.

Most reports start from the latest snapshot of every restaurant
(``latest_restaurants``).  Order measures are aggregated per restaurant key
first (partial aggregation absorbs the flagship restaurant's volume before the
shuffle) and only the per-restaurant result is joined to the restaurant rows;
rankings then run over one row per restaurant or city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.bands import band, popularity_score, rating_band
from platewise.functions.money import MONEY_SUM
from platewise.functions.text import address_part
from platewise.functions.timestamps import utc_date, utc_hour, utc_wall, utc_weekday_name
from platewise.operators.ranking import value_rank
from platewise.plans.inputs import load_latest_restaurants, load_valid_orders
from platewise.plans.restaurant_lake import RestaurantLake, restaurant_summary
from platewise.sources.feeds import read_feed
from platewise.sources.files import write
from platewise.session import computed_once, work_path


def _r2(c) -> Column:
    return F.round(c, 2).cast("double")


def orders_per_restaurant_key(valid: DataFrame) -> DataFrame:
    """Orders and revenue per restaurant key (one row per key)."""
    return valid.groupBy("restaurant_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))


def with_order_totals(restaurants: DataFrame, valid: DataFrame, how: str = "inner") -> DataFrame:
    """Restaurants with their order count and revenue, matched on ``restaurant_key = cnpj``."""
    per_key = orders_per_restaurant_key(valid)
    return restaurants.join(per_key, restaurants.cnpj == per_key.restaurant_key, how).drop("restaurant_key")


# ---------------------------------------------------------------- scores and bands

SCORED_COLUMNS = ["restaurant_id", "name", "cuisine_type", "city", "country", "average_rating",
                  "num_reviews", "popularity_score", "rating_category"]


def popularity_scores(latest: DataFrame) -> DataFrame:
    rated = latest.where(F.col("average_rating").isNotNull() & F.col("num_reviews").isNotNull())
    return rated.withColumns({
        "popularity_score": popularity_score("average_rating", "num_reviews"),
        "rating_category": rating_band("average_rating"),
    }).select(*SCORED_COLUMNS)


def popularity_scores_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Score restaurants and export the list as JSON and Parquet under ``target``."""
    scored = popularity_scores(load_latest_restaurants(spark, base))
    root = target or work_path(spark, "restaurant_popularity")
    write(scored, f"{root}/json", fmt="json", mode="overwrite")
    write(scored, f"{root}/parquet", fmt="parquet", mode="overwrite")
    return spark.read.parquet(f"{root}/parquet")


def rating_band_leaders(latest: DataFrame, min_reviews: int = 100, top: int = 3) -> DataFrame:
    b = latest.withColumn("__band", rating_band("average_rating", null_label="Unknown"))
    bands = b.groupBy(F.col("__band").alias("label")).agg(F.count(F.lit(1)).alias("restaurants"))
    everyone = bands.agg(F.sum("restaurants")).scalar()
    bands = bands.select(
        F.lit("band").alias("kind"), "label", F.lit(None).cast("int").alias("restaurant_id"), "restaurants",
        _r2(F.col("restaurants") * 100.0 / everyone).alias("share_pct"),
        F.lit(None).cast("int").alias("rank"))
    # A rank filter becomes a partial window group limit: each task sends at most the leaders (and
    # their ties) of every cuisine through the shuffle.
    w = Window.partitionBy("cuisine_type").orderBy(F.col("average_rating").desc_nulls_last())
    leaders = latest.where(F.col("num_reviews") >= min_reviews) \
        .withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    leaders = leaders.select(
        F.lit("top").alias("kind"), F.col("cuisine_type").alias("label"), "restaurant_id",
        F.lit(None).cast("bigint").alias("restaurants"), F.lit(None).cast("double").alias("share_pct"),
        F.col("rank").cast("int"))
    return bands.unionByName(leaders)


def top_rated(summary: DataFrame, min_ratings: int = 50, min_avg: float = 4.0) -> DataFrame:
    keep = summary.where((F.col("total_ratings") >= min_ratings) & (F.col("avg_rating") >= min_avg))
    ranked = value_rank(keep.select("restaurant_id", "name", "avg_rating", "total_ratings"),
                        ["avg_rating", "total_ratings"], out="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_rated_job(spark: SparkSession, base: str) -> DataFrame:
    lake = RestaurantLake(spark, base)
    return top_rated(restaurant_summary(lake.fact_ratings, lake.dim_restaurant))


# Weekday names in calendar order, Sunday first (used to break ties between peak days).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def rating_event_analysis(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Per restaurant: rating statistics plus the weekday and hour with most ratings.

    The peaks come from small (restaurant, weekday) and (restaurant, hour)
    count tables, reduced with a ``max`` over (count, -order) structs.
    """
    r = latest.select("restaurant_id", F.col("cnpj").alias("__cnpj"))
    ev = ratings.dropDuplicates().join(r, ratings.restaurant_identifier == r.__cnpj, "inner") \
        .select("restaurant_id", "rating", F.dayofweek(utc_wall("timestamp")).alias("__dow"),
                utc_hour("timestamp").alias("__hour"))
    stats = ev.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("ratings"), _r2(F.avg("rating")).alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    days = ev.groupBy("restaurant_id", "__dow").agg(F.count(F.lit(1)).alias("__n")) \
        .groupBy("restaurant_id").agg(F.max(F.struct("__n", (-F.col("__dow")).alias("__k"))).alias("__d"))
    hours = ev.groupBy("restaurant_id", "__hour").agg(F.count(F.lit(1)).alias("__n")) \
        .groupBy("restaurant_id").agg(F.max(F.struct("__n", (-F.col("__hour")).alias("__k"))).alias("__h"))
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return stats.join(days, "restaurant_id").join(hours, "restaurant_id").select(
        "restaurant_id", "ratings", "avg_rating", "min_rating", "max_rating",
        F.element_at(names, (-F.col("__d.__k")).cast("int")).alias("peak_weekday"),
        (-F.col("__h.__k")).cast("int").alias("peak_hour"))


def rating_event_analysis_job(spark: SparkSession, base: str) -> DataFrame:
    lake = RestaurantLake(spark, base)
    return rating_event_analysis(lake.silver_ratings, load_latest_restaurants(spark, base))


# ---------------------------------------------------------------- rankings

def revenue_weighted_ranking(latest: DataFrame, valid: DataFrame) -> DataFrame:
    j = with_order_totals(latest, valid)
    score = (F.col("revenue") / F.col("orders")).cast("double") * F.sqrt(F.col("num_reviews") / 1000.0)
    out = computed_once(j.select("restaurant_id", "cuisine_type", "city", "orders", "revenue", score.alias("score")))
    for name, part in (("cuisine_rank", ["cuisine_type"]), ("city_rank", ["city"]), ("overall_rank", [])):
        out = value_rank(out, "score", part, kind="dense_rank", out=name)
    return out.withColumns({c: F.col(c).cast("int") for c in ("cuisine_rank", "city_rank", "overall_rank")})


def normalized_performance(latest: DataFrame, valid: DataFrame) -> DataFrame:
    j = computed_once(with_order_totals(latest, valid))
    top = j.agg(F.struct(F.max(F.col("revenue").cast("double")).alias("revenue"),
                         F.max("average_rating").alias("rating"), F.max("orders").alias("orders"))).scalar()
    score = (F.lit(0.4) * F.col("revenue").cast("double") / top["revenue"]
             + F.lit(0.3) * F.col("average_rating") / top["rating"]
             + F.lit(0.3) * F.col("orders") / top["orders"])
    scored = j.select("restaurant_id", "cuisine_type", "revenue", "orders", "average_rating",
                      score.alias("score"))
    return value_rank(scored, "score", ["cuisine_type"], kind="average", out="cuisine_rank")


def cuisine_economics(latest: DataFrame, valid: DataFrame) -> DataFrame:
    per = with_order_totals(latest, valid, "left")
    g = per.groupBy("cuisine_type").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.avg("average_rating").alias("avg_rating"),
        F.stddev_samp("average_rating").alias("stddev_rating"),
        F.percentile("average_rating", 0.5).alias("median_rating"),
        _r2(F.try_divide(F.count_if(F.col("average_rating") >= 4) * 100.0, F.count("average_rating"))).alias("high_share_pct"),
        (F.coalesce(F.sum("revenue"), F.lit(0)) / F.count(F.lit(1))).cast("double").alias("revenue_per_restaurant"),
        (F.coalesce(F.sum("orders"), F.lit(0)) / F.count(F.lit(1))).cast("double").alias("orders_per_restaurant"))
    return g


def city_scorecard(latest: DataFrame, valid: DataFrame) -> DataFrame:
    """Cities ranked on four measures; the scorecard is the mean rank.

    The driver count is a distinct count per city, computed on a (city,
    driver) table built from per-(restaurant key, driver) pairs, so no city's
    orders are gathered in one place.
    """
    r = latest.select("restaurant_id", "cnpj", "city", "average_rating")
    per = with_order_totals(r, valid)
    cities = per.groupBy("city").agg(
        F.count_distinct("restaurant_id").alias("restaurants"), F.avg("average_rating").alias("avg_rating"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    pairs = valid.where(F.col("driver_key").isNotNull()).select("restaurant_key", "driver_key").distinct()
    rc = r.select(F.col("cnpj").alias("__cnpj"), "city")
    drivers = pairs.join(rc, pairs.restaurant_key == rc.__cnpj, "inner").select("city", "driver_key").distinct() \
        .groupBy("city").agg(F.count(F.lit(1)).alias("drivers"))
    j = cities.join(drivers, cities.city.eqNullSafe(drivers.city), "left").drop(drivers.city) \
        .withColumn("drivers", F.coalesce("drivers", F.lit(0)))
    # Means are ranked after rounding away float noise, so equal means tie whatever the summation order.
    out = computed_once(j.select("city", "restaurants", "avg_rating", "revenue", "drivers",
                                 F.round("avg_rating", 9).alias("__rating")))
    for i, m in enumerate(["restaurants", "__rating", "revenue", "drivers"]):
        out = value_rank(out, m, out=f"__r{i}")
    return out.select("city", "restaurants", "avg_rating", "revenue", "drivers",
                      ((F.col("__r0") + F.col("__r1") + F.col("__r2") + F.col("__r3")) / 4.0).cast("double")
                      .alias("scorecard"))


def peer_comparison(latest: DataFrame, valid: DataFrame) -> DataFrame:
    rated = latest.where(F.col("average_rating").isNotNull())
    per = computed_once(with_order_totals(rated, valid, "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast(MONEY_SUM))))
    # Cuisine means come from a partial aggregate joined back, so a large cuisine never sits in one task.
    means = per.groupBy(F.col("cuisine_type").alias("__cuisine")).agg(F.avg("average_rating").alias("__mean"))
    j = per.join(means, per.cuisine_type.eqNullSafe(means.__cuisine), "inner")
    mean = F.col("__mean")
    out = j.select(
        "restaurant_id", "cuisine_type", "city", "average_rating",
        _r2(F.try_divide((F.col("average_rating") - mean) * 100.0, mean)).alias("pct_above_cuisine"),
        "revenue")
    out = value_rank(out, "revenue", ["cuisine_type"], out="revenue_rank_cuisine")
    out = value_rank(out, "revenue", ["city"], out="revenue_rank_city")
    return out.withColumns({c: F.col(c).cast("int") for c in ("revenue_rank_cuisine", "revenue_rank_city")})


# Percent-rank tiers of yearly revenue (inclusive lower bounds) and absolute revenue tiers (strict).
PERCENTILE_TIERS = [(0.8, "Top 20%"), (0.5, "Above Median"), (0.2, "Below Median")]
REVENUE_TIERS = [(10000, "High"), (5000, "Medium")]


def restaurant_kpis_mart(latest: DataFrame, valid: DataFrame, year: int = 2024) -> DataFrame:
    """Per restaurant KPIs; orders are reduced per restaurant key before the join."""
    wall = utc_wall("order_date")
    hour = F.hour(wall)
    in_year = F.year(wall) == year
    per_key = valid.groupBy("restaurant_key").agg(
        F.count_distinct(F.date_trunc("month", wall)).alias("active_months"),
        F.count_if(in_year).alias("orders_year"),
        F.coalesce(F.sum(F.when(in_year, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM).alias("revenue_year"),
        F.count_if(hour.between(11, 14)).alias("lunch_orders"),
        F.count_if(hour.between(18, 21)).alias("dinner_orders"))
    r = latest.select("restaurant_id", "cnpj")
    j = value_rank(computed_once(r.join(per_key, r.cnpj == per_key.restaurant_key, "inner")), "revenue_year",
                   descending=False, kind="percent_rank", out="__pr")
    pr = F.col("__pr")
    return j.select(
        "restaurant_id", F.col("active_months").cast("int"), "orders_year", "revenue_year", "lunch_orders",
        "dinner_orders", band(pr, PERCENTILE_TIERS, "Bottom 20%").alias("percentile_tier"),
        band("revenue_year", REVENUE_TIERS, "Low", op=">").alias("revenue_tier"))


def restaurant_dashboard_by_period(latest: DataFrame, valid: DataFrame) -> DataFrame:
    wall = utc_wall("order_date")
    per_key = valid.groupBy(
        "restaurant_key", F.year(wall).alias("year"), F.month(wall).alias("month"),
        utc_weekday_name("order_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct(utc_date("order_date")).alias("active_days"))
    r = latest.select("restaurant_id", "cnpj")
    j = r.join(per_key, r.cnpj == per_key.restaurant_key, "inner")
    return j.select("restaurant_id", "year", "month", "weekday", "orders", "revenue", "active_days",
                    _r2(F.col("revenue") / F.col("orders")).alias("revenue_per_order"),
                    _r2(F.try_divide("orders", "active_days")).alias("orders_per_day"))


# ---------------------------------------------------------------- pairs, presence, pivots

def restaurant_pairs_same_city(latest: DataFrame, min_gap: float = 1.0, bins_per_gap: int = 4) -> DataFrame:
    """Pairs of restaurants of one city and cuisine whose ratings differ by more than ``min_gap``.

    A band join, not an all-pairs join: ratings are cut into bins of width
    ``min_gap / bins_per_gap``.  Each restaurant asks only for partners in bins
    at least ``bins_per_gap`` above its own (an equi-join on (city, cuisine,
    bin)); partners ``bins_per_gap + 1`` or more bins up always qualify and
    only the first bin needs the exact test.  Work is proportional to the
    number of pairs returned plus one boundary bin per restaurant.
    """
    width = min_gap / bins_per_gap
    rated = latest.where(F.col("city").isNotNull() & F.col("cuisine_type").isNotNull()
                         & F.col("average_rating").isNotNull()) \
        .select("restaurant_id", "city", "cuisine_type", F.col("average_rating").alias("rating"),
                F.floor(F.col("average_rating") / width).cast("bigint").alias("bin"))
    top = rated.groupBy("city", "cuisine_type").agg(F.max("bin").alias("__top"))
    low = rated.join(top, ["city", "cuisine_type"]) \
        .where(F.col("bin") + bins_per_gap <= F.col("__top")) \
        .select("restaurant_id", "city", "cuisine_type", "rating",
                F.explode(F.sequence(F.col("bin") + bins_per_gap, F.col("__top"))).alias("bin"))
    lo, hi = low.alias("lo"), rated.alias("hi")
    pairs = lo.join(hi, ["city", "cuisine_type", "bin"]) \
        .where(F.col("hi.rating") - F.col("lo.rating") > min_gap)
    return pairs.select(
        F.least("lo.restaurant_id", "hi.restaurant_id").alias("restaurant_a"),
        F.greatest("lo.restaurant_id", "hi.restaurant_id").alias("restaurant_b"),
        "city", "cuisine_type",
        F.abs(F.col("hi.rating") - F.col("lo.rating")).alias("rating_gap"))


def restaurants_without_orders(latest: DataFrame, order_raw: DataFrame) -> DataFrame:
    keys = order_raw.where(F.col("restaurant_key").isNotNull()).select("restaurant_key").distinct()
    r = latest.select("restaurant_id", "cnpj")
    hit = r.join(keys, r.cnpj == keys.restaurant_key, "left")
    return hit.select("restaurant_id", "cnpj", F.col("restaurant_key").isNotNull().alias("has_orders"))


# Cuisines given their own column in the city pivot, in column order.
PIVOT_CUISINES = ["Italian", "Japanese", "Brazilian", "Mexican", "Chinese", "American", "French", "Indian",
                  "Arabic", "Thai", "Peruvian", "Vegan"]


def city_cuisine_pivot(latest: DataFrame, cuisines=PIVOT_CUISINES) -> DataFrame:
    return latest.groupBy("city").pivot("cuisine_type", list(cuisines)).agg(F.count(F.lit(1)))


def cuisine_city_cube(latest: DataFrame) -> DataFrame:
    g = latest.cube("cuisine_type", "city").agg(
        F.count(F.lit(1)).alias("restaurants"), _r2(F.avg("average_rating")).alias("avg_rating"),
        F.grouping("cuisine_type").alias("__gc"), F.grouping("city").alias("__gt"))
    return g.select(
        F.when(F.col("__gc") == 1, F.lit("All Cuisines")).otherwise(F.col("cuisine_type")).alias("cuisine_type"),
        F.when(F.col("__gt") == 1, F.lit("All Cities")).otherwise(F.col("city")).alias("city"),
        "restaurants", "avg_rating")


def cuisine_weighted_rating(latest: DataFrame) -> DataFrame:
    rated = latest.where(F.col("average_rating").isNotNull() & F.col("num_reviews").isNotNull())
    g = rated.groupBy("cuisine_type").agg(
        F.sum(F.col("average_rating") * F.col("num_reviews")).alias("__w"),
        F.sum(F.col("num_reviews").cast("bigint")).alias("__n"))
    return g.select("cuisine_type", F.when(F.col("__n") > 0, F.col("__w") / F.col("__n"))
                    .otherwise(F.lit(0.0)).cast("double").alias("weighted_rating"))


def restaurant_address_parts(latest: DataFrame) -> DataFrame:
    line2 = address_part("address", 1)
    return latest.select(
        "restaurant_id", address_part("address", 0).alias("street"), line2.alias("city_state"),
        address_part("address", 2).alias("postcode"),
        F.when(line2.isNotNull(), F.substring_index(line2, " - ", 1)).alias("city_from_address"))


# ---------------------------------------------------------------- jobs

def _pair(spark: SparkSession, base: str):
    return load_latest_restaurants(spark, base), load_valid_orders(spark, base, latest=False, require_date=False)


def rating_band_leaders_job(spark, base):
    return rating_band_leaders(load_latest_restaurants(spark, base))


def revenue_weighted_ranking_job(spark, base):
    return revenue_weighted_ranking(*_pair(spark, base))


def normalized_performance_job(spark, base):
    return normalized_performance(*_pair(spark, base))


def cuisine_economics_job(spark, base):
    return cuisine_economics(*_pair(spark, base))


def city_scorecard_job(spark, base):
    return city_scorecard(*_pair(spark, base))


def peer_comparison_job(spark, base):
    return peer_comparison(*_pair(spark, base))


def restaurant_kpis_mart_job(spark, base, year: int = 2024):
    return restaurant_kpis_mart(*_pair(spark, base), year=year)


def restaurant_dashboard_by_period_job(spark, base):
    return restaurant_dashboard_by_period(*_pair(spark, base))


def restaurant_pairs_same_city_job(spark, base):
    return restaurant_pairs_same_city(load_latest_restaurants(spark, base))


def restaurants_without_orders_job(spark, base):
    return restaurants_without_orders(load_latest_restaurants(spark, base), read_feed(spark, base, "order_feed"))


def city_cuisine_pivot_job(spark, base):
    return city_cuisine_pivot(load_latest_restaurants(spark, base))


def cuisine_city_cube_job(spark, base):
    return cuisine_city_cube(load_latest_restaurants(spark, base))


def cuisine_weighted_rating_job(spark, base):
    return cuisine_weighted_rating(load_latest_restaurants(spark, base))


def restaurant_address_parts_job(spark, base):
    return restaurant_address_parts(load_latest_restaurants(spark, base))
