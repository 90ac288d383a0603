"""platewise: Spark-native analytics for a food-delivery marketplace.

The package turns the raw marketplace feeds (orders, status events, restaurants,
products, stock, drivers, shifts, routes, receipts, ratings and two user change
feeds) into bronze, silver and gold tables, reports and maintenance jobs.

Every job is a function from DataFrames (or a base path) to a DataFrame, so
Catalyst plans the whole query: filters and projections reach the Parquet scan,
joins and aggregates shuffle on their keys, and adaptive execution re-plans at
run time.  Streaming jobs reuse the same functions over ``readStream`` inputs.

Sub-packages
------------
``functions``   column expressions: timestamps, money, bands, text, geography
``operators``   reusable relational operators: dedup, expectations, ranking,
                change data capture, history tables, file layout
``sources``     feed readers, file writers and JDBC transfer
``plans``       the marketplace jobs (delivery monitoring, orders, restaurants,
                drivers, users, lake and maintenance jobs)
``streaming``   incremental, checkpointed versions of the pipelines
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
