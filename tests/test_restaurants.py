"""Restaurant lake and restaurant reports against their SQL statements."""

import pytest

from platewise.plans import restaurant_lake as lake
from platewise.plans import restaurants
from platewise.plans import restaurants_sql as q
from tests.oracle import compare, duck

RUN_TIME = ("updated_at",)

CASES = [
    (lake.silver_restaurants_job, q.SILVER_RESTAURANTS_SQL),
    (lake.silver_ratings_job, q.SILVER_RATINGS_SQL),
    (lake.silver_products_job, q.SILVER_PRODUCTS_SQL),
    (lake.silver_inventory_job, q.SILVER_INVENTORY_SQL),
    (lake.dim_restaurant_job, q.DIM_RESTAURANT_SQL),
    (lake.dim_product_job, q.DIM_PRODUCT_SQL),
    (lake.fact_ratings_job, q.FACT_RATINGS_SQL),
    (lake.fact_inventory_job, q.FACT_INVENTORY_SQL),
    (lake.restaurant_summary_job, q.GOLD_RESTAURANT_SUMMARY_SQL),
    (lake.product_summary_job, q.GOLD_PRODUCT_SUMMARY_SQL),
    (lake.cuisine_summary_job, q.GOLD_CUISINE_SUMMARY_SQL),
    (lake.restaurant_inventory_job, q.GOLD_RESTAURANT_INVENTORY_SQL),
    (lake.city_summary_job, q.GOLD_CITY_SUMMARY_SQL),
    (restaurants.popularity_scores_job, q.RESTAURANT_POPULARITY_SCORES_SQL),
    (restaurants.rating_band_leaders_job, q.RATING_BAND_LEADERS_SQL),
    (restaurants.top_rated_job, q.TOP_RATED_RESTAURANTS_SQL),
    (restaurants.rating_event_analysis_job, q.RATING_EVENT_ANALYSIS_SQL),
    (restaurants.revenue_weighted_ranking_job, q.REVENUE_WEIGHTED_RANKING_SQL),
    (restaurants.normalized_performance_job, q.NORMALIZED_PERFORMANCE_SCORE_SQL),
    (restaurants.cuisine_economics_job, q.CUISINE_ECONOMICS_SQL),
    (restaurants.city_scorecard_job, q.CITY_SCORECARD_SQL),
    (restaurants.peer_comparison_job, q.PEER_COMPARISON_SQL),
    (restaurants.restaurant_kpis_mart_job, q.RESTAURANT_KPIS_MART_SQL),
    (restaurants.restaurant_dashboard_by_period_job, q.RESTAURANT_DASHBOARD_BY_PERIOD_SQL),
    (restaurants.restaurant_pairs_same_city_job, q.RESTAURANT_PAIRS_SAME_CITY_SQL),
    (restaurants.restaurants_without_orders_job, q.RESTAURANTS_WITHOUT_ORDERS_SQL),
    (restaurants.city_cuisine_pivot_job, q.CITY_CUISINE_PIVOT_SQL),
    (restaurants.cuisine_city_cube_job, q.CUISINE_CITY_CUBE_SQL),
    (restaurants.cuisine_weighted_rating_job, q.CUISINE_WEIGHTED_RATING_SQL),
    (restaurants.restaurant_address_parts_job, q.RESTAURANT_ADDRESS_PARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    compare(job(spark, base), duck(base), sql, ignore=RUN_TIME)
