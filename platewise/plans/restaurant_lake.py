"""Restaurant lake: silver tables, dimensions, facts and gold summaries.

Silver tables clean one feed each and count the rows every rule drops.
Dimensions keep each distinct attribute combination (a restaurant whose
attributes changed appears once per variant), and facts resolve business keys
through them with plain equi-joins, so variant rows multiply exactly as a SQL
star join would.  Restaurants, products and stock are dimension-sized; Spark
broadcasts them only when their measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platewise.operators.quality import expect
from platewise.sources.feeds import read_feed


def _key(c: str) -> Column:
    """A business key normalised for matching: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c)))


# ---------------------------------------------------------------- silver

def restaurant_rules() -> dict[str, Column]:
    return {
        "restaurant_id_present": F.col("restaurant_id").isNotNull(),
        "name_present": F.coalesce(F.length(F.col("name")) > 0, F.lit(False)),
        "rating_in_range": F.col("average_rating").between(0.0, 5.0),
    }


def silver_restaurants(raw: DataFrame, observation: Observation | str | None = None
                       ) -> tuple[DataFrame, Observation]:
    cleaned = raw.select(
        "restaurant_id", _key("cnpj").alias("cnpj"), F.trim("name").alias("name"),
        F.trim("cuisine_type").alias("cuisine_type"), F.trim("city").alias("city"), "country",
        "average_rating", "num_reviews", "dt_current_timestamp")
    return expect(cleaned, restaurant_rules(), "drop", observation or "silver_restaurants")


def rating_rules() -> dict[str, Column]:
    return {
        "rating_id_present": F.col("rating_id").isNotNull(),
        "restaurant_identifier_present": F.col("restaurant_identifier").isNotNull(),
        "rating_in_range": F.col("rating").between(0, 5),
    }


def silver_ratings(raw: DataFrame, observation: Observation | str | None = None
                   ) -> tuple[DataFrame, Observation]:
    cleaned = raw.select("rating_id", _key("restaurant_identifier").alias("restaurant_identifier"),
                         "rating", "timestamp", "dt_current_timestamp")
    return expect(cleaned, rating_rules(), "drop", observation or "silver_ratings")


def product_rules() -> dict[str, Column]:
    return {
        "product_id_present": F.col("product_id").isNotNull(),
        "restaurant_id_present": F.col("restaurant_id").isNotNull(),
        "price_positive": F.col("price") > 0,
    }


def silver_products(raw: DataFrame, observation: Observation | str | None = None
                    ) -> tuple[DataFrame, Observation]:
    cleaned = raw.select(
        _key("product_id").alias("product_id"), "restaurant_id", F.trim("name").alias("name"),
        "product_type", "cuisine_type", "price", "unit_cost",
        (F.col("price") - F.col("unit_cost")).alias("profit_margin"), "updated_at")
    return expect(cleaned, product_rules(), "drop", observation or "silver_products")


def inventory_rules() -> dict[str, Column]:
    return {
        "stock_id_present": F.col("stock_id").isNotNull(),
        "restaurant_id_present": F.col("restaurant_id").isNotNull(),
        "product_id_present": F.col("product_id").isNotNull(),
        "quantity_not_negative": F.col("quantity_available") >= 0,
    }


def silver_inventory(raw: DataFrame, observation: Observation | str | None = None
                     ) -> tuple[DataFrame, Observation]:
    cleaned = raw.select("stock_id", "restaurant_id", _key("product_id").alias("product_id"),
                         "quantity_available", "last_updated")
    return expect(cleaned, inventory_rules(), "drop", observation or "silver_inventory")


# ---------------------------------------------------------------- dimensions and facts

DIM_RESTAURANT_ATTRS = ["restaurant_id", "cnpj", "name", "cuisine_type", "city", "country"]
DIM_PRODUCT_ATTRS = ["product_id", "restaurant_id", "name", "product_type", "cuisine_type", "price",
                     "unit_cost"]


def dim_restaurant(silver: DataFrame) -> DataFrame:
    return silver.select(*DIM_RESTAURANT_ATTRS).distinct() \
        .withColumn("updated_at", F.current_timestamp())


def dim_product(silver: DataFrame) -> DataFrame:
    return silver.select(*DIM_PRODUCT_ATTRS).distinct() \
        .withColumn("updated_at", F.current_timestamp())


def fact_ratings(ratings: DataFrame, dim_r: DataFrame) -> DataFrame:
    d = dim_r.select("restaurant_id", F.col("cnpj").alias("__cnpj"))
    return ratings.join(d, ratings.restaurant_identifier == d.__cnpj, "inner") \
        .select("rating_id", "restaurant_id", "rating", "timestamp")


def fact_inventory(inventory: DataFrame, dim_p: DataFrame, dim_r: DataFrame) -> DataFrame:
    p = dim_p.select("restaurant_id", "product_id", "price")
    r = dim_r.select("restaurant_id")
    j = inventory.join(p, ["restaurant_id", "product_id"], "inner").join(r, "restaurant_id", "inner")
    return j.select("stock_id", "restaurant_id", "product_id", "quantity_available", "price",
                    (F.col("quantity_available") * F.col("price")).alias("inventory_value"))


class RestaurantLake:
    """The silver, dimension and fact plans of one base folder, built once and shared."""

    def __init__(self, spark: SparkSession, base: str):
        self.silver_restaurants, self.restaurant_obs = silver_restaurants(read_feed(spark, base, "restaurant_src"))
        self.silver_ratings, self.rating_obs = silver_ratings(read_feed(spark, base, "rating_src"))
        self.silver_products, self.product_obs = silver_products(read_feed(spark, base, "product_src"))
        self.silver_inventory, self.inventory_obs = silver_inventory(read_feed(spark, base, "stock_src"))
        self.dim_restaurant = dim_restaurant(self.silver_restaurants)
        self.dim_product = dim_product(self.silver_products)
        self.fact_ratings = fact_ratings(self.silver_ratings, self.dim_restaurant)
        self.fact_inventory = fact_inventory(self.silver_inventory, self.dim_product, self.dim_restaurant)


# ---------------------------------------------------------------- gold

def _r2(c) -> Column:
    return F.round(c, 2).cast("double")


def restaurant_summary(facts: DataFrame, dim_r: DataFrame) -> DataFrame:
    """Per restaurant variant: rating count, mean, and count and share of high and low ratings."""
    d = dim_r.select("restaurant_id", "name", "cuisine_type", "city")
    g = facts.join(d, "restaurant_id", "inner").groupBy("restaurant_id", "name", "cuisine_type", "city").agg(
        F.count("rating_id").alias("total_ratings"), F.avg("rating").alias("__avg"),
        F.count_if(F.col("rating") >= 4).alias("high_ratings"),
        F.count_if(F.col("rating") <= 2).alias("low_ratings"))
    return g.select(
        "restaurant_id", "name", "cuisine_type", "city", "total_ratings", _r2(F.col("__avg")).alias("avg_rating"),
        "high_ratings", "low_ratings",
        _r2(F.col("high_ratings") * 100.0 / F.col("total_ratings")).alias("high_rating_pct"),
        _r2(F.col("low_ratings") * 100.0 / F.col("total_ratings")).alias("low_rating_pct"))


def product_summary(facts: DataFrame, dim_p: DataFrame) -> DataFrame:
    p = dim_p.select("restaurant_id", "product_id", "product_type")
    g = facts.join(p, ["restaurant_id", "product_id"], "inner").groupBy("product_type").agg(
        F.count_distinct("restaurant_id").alias("restaurants_offering"),
        F.sum("quantity_available").alias("total_quantity"),
        _r2(F.avg("quantity_available")).alias("avg_quantity"),
        _r2(F.sum("inventory_value")).alias("total_stock_value"))
    return g


def cuisine_summary(facts: DataFrame, dim_r: DataFrame, min_ratings: int = 10) -> DataFrame:
    d = dim_r.select("restaurant_id", "cuisine_type")
    g = facts.join(d, "restaurant_id", "inner").groupBy("cuisine_type").agg(
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.count("rating_id").alias("total_ratings"), _r2(F.avg("rating")).alias("avg_rating"),
        F.count_if(F.col("rating") >= 4).alias("__high"))
    return g.where(F.col("total_ratings") >= min_ratings).select(
        "cuisine_type", "restaurants", "total_ratings", "avg_rating",
        _r2(F.col("__high") * 100.0 / F.col("total_ratings")).alias("satisfaction_rate"))


def restaurant_inventory(facts: DataFrame, dim_r: DataFrame, dim_p: DataFrame) -> DataFrame:
    d = dim_r.select("restaurant_id", "name")
    p = dim_p.select("restaurant_id", "product_id")
    j = facts.join(d, "restaurant_id", "inner").join(p, ["restaurant_id", "product_id"], "inner")
    return j.groupBy(F.col("restaurant_id").cast("bigint").alias("restaurant_id"), "name").agg(
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("quantity_available").alias("items_in_stock"),
        _r2(F.sum("inventory_value")).alias("total_inventory_value"),
        _r2(F.avg("inventory_value")).alias("avg_inventory_value"))


def city_summary(dim_r: DataFrame, ratings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per city over ``dim LEFT JOIN ratings LEFT JOIN inventory`` on the restaurant id.

    The means are over the joined rows, so every inventory row counts once per
    rating of its restaurant (and the other way round).  Instead of building
    that product, each side is first reduced to per-restaurant sums and counts,
    and each dimension row contributes ``sum * max(count of the other side, 1)``:
    the same means, with work linear in the input.
    """
    r = ratings.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("__nr"), F.sum("rating").alias("__sr"), F.count("rating").alias("__cr"))
    i = inventory.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("__ni"), F.sum("inventory_value").alias("__si"),
        F.count("inventory_value").alias("__ci"))
    d = dim_r.select("restaurant_id", "city").join(r, "restaurant_id", "left").join(i, "restaurant_id", "left")
    wi = F.greatest(F.coalesce("__ni", F.lit(0)), F.lit(1))
    wr = F.greatest(F.coalesce("__nr", F.lit(0)), F.lit(1))
    g = d.groupBy("city").agg(
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.sum(F.col("__sr") * wi).alias("__rating_sum"), F.sum(F.col("__cr") * wi).alias("__rating_n"),
        F.sum(F.col("__si") * wr).alias("__inv_sum"), F.sum(F.col("__ci") * wr).alias("__inv_n"))
    distinct_ratings = ratings.join(dim_r.select("restaurant_id", "city"), "restaurant_id", "inner") \
        .groupBy("city").agg(F.count_distinct("rating_id").alias("total_ratings"))
    out = g.join(distinct_ratings, g.city.eqNullSafe(distinct_ratings.city), "left").drop(distinct_ratings.city)
    return out.select(
        "city", "restaurants", F.coalesce("total_ratings", F.lit(0)).alias("total_ratings"),
        _r2(F.try_divide("__rating_sum", "__rating_n")).alias("avg_rating"),
        _r2(F.try_divide("__inv_sum", "__inv_n")).alias("avg_inventory_value"))


# ---------------------------------------------------------------- jobs

def silver_restaurants_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).silver_restaurants


def silver_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).silver_ratings


def silver_products_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).silver_products


def silver_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).silver_inventory


def dim_restaurant_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).dim_restaurant


def dim_product_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).dim_product


def fact_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).fact_ratings


def fact_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    return RestaurantLake(spark, base).fact_inventory


def restaurant_summary_job(spark: SparkSession, base: str) -> DataFrame:
    lake = RestaurantLake(spark, base)
    return restaurant_summary(lake.fact_ratings, lake.dim_restaurant)


def product_summary_job(spark: SparkSession, base: str) -> DataFrame:
    lake = RestaurantLake(spark, base)
    return product_summary(lake.fact_inventory, lake.dim_product)


def cuisine_summary_job(spark: SparkSession, base: str) -> DataFrame:
    lake = RestaurantLake(spark, base)
    return cuisine_summary(lake.fact_ratings, lake.dim_restaurant)


def restaurant_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    lake = RestaurantLake(spark, base)
    return restaurant_inventory(lake.fact_inventory, lake.dim_restaurant, lake.dim_product)


def city_summary_job(spark: SparkSession, base: str) -> DataFrame:
    lake = RestaurantLake(spark, base)
    return city_summary(lake.dim_restaurant, lake.fact_ratings, lake.fact_inventory)
