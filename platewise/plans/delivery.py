"""Live delivery monitoring: bronze -> silver -> delayed orders, alerts and gold.

The transforms take and return DataFrames.  The jobs at the end compute them over
whole feeds; ``platewise.streaming.order_tables`` keeps stored tables up to date
with the same transforms.

* ``bronze_orders`` / ``bronze_status`` type the raw feeds.
* ``silver_order_status`` left-joins every order to its status events that
  arrive within two hours of it (one row per matching pair) and derives the
  delivery time, delay, delivery and severity flags; rows without an order id,
  order date or positive amount are dropped and counted per rule.
* ``delayed_orders`` selects in-progress rows that are seriously late;
  ``alert_messages`` and ``alert_archive`` publish them.
* The gold aggregates summarise silver per restaurant and ten-minute window,
  per platform window, per driver and per delivery-time bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platewise.functions.bands import DELIVERY_TIME_BUCKETS, band
from platewise.functions.money import MONEY, MONEY_SUM, round_money
from platewise.functions.timestamps import epoch_ms_to_timestamp, parse_utc_timestamp, utc_date
from platewise.operators.quality import expect, rule_failures
from platewise.plans.inputs import typed_orders
from platewise.sources.feeds import read_feed

# ---------------------------------------------------------------- bronze


def bronze_orders(raw: DataFrame, lineage: bool = True) -> DataFrame:
    """Typed order rows, one per input row (resends stay), optionally with lineage."""
    return typed_orders_with_file(raw) if lineage else typed_orders(raw)


def typed_orders_with_file(raw: DataFrame) -> DataFrame:
    """Typed order rows plus the file each came from and the load time."""
    return raw.select(
        "order_id", "user_key", "restaurant_key", "driver_key",
        parse_utc_timestamp("order_date").alias("order_date"),
        F.col("total_amount").try_cast(MONEY).alias("total_amount"),
        F.coalesce("payment_key", "payment_id").alias("payment_key"),
        F.col("dt_current_timestamp").cast("timestamp").alias("dt_current_timestamp"),
        F.col("_metadata.file_path").alias("source_file"),
        F.current_timestamp().alias("ingestion_timestamp"),
    )


def bronze_status(raw: DataFrame, lineage: bool = True) -> DataFrame:
    """Status events with the nested status flattened and its epoch milliseconds as an instant."""
    cols = [
        "status_id", "order_identifier",
        F.col("status.status_name").alias("status_name"),
        epoch_ms_to_timestamp("status.timestamp").alias("status_timestamp"),
        F.col("dt_current_timestamp").cast("timestamp").alias("dt_current_timestamp"),
    ]
    if lineage:
        cols += [F.col("_metadata.file_path").alias("source_file"),
                 F.current_timestamp().alias("ingestion_timestamp")]
    return raw.select(*cols)


# ---------------------------------------------------------------- silver

def order_rules() -> dict[str, Column]:
    """Drop rules of the silver order-status table, in the order they are reported."""
    return {
        "valid_order_id": F.col("order_id").isNotNull(),
        "valid_order_date": F.col("order_date").isNotNull(),
        "valid_total_amount": F.col("total_amount") > 0,
    }

SILVER_COLUMNS = [
    "order_id", "order_date", "restaurant_key", "driver_key", "customer_key", "total_amount",
    "order_event_time", "current_status", "status_update_time", "status_event_time",
    "delivery_time_minutes", "is_delayed", "is_delivered", "event_severity", "processed_timestamp",
]


def join_order_status(orders: DataFrame, statuses: DataFrame, max_gap: str = "2 hours",
                      how: str = "left") -> DataFrame:
    """Orders joined to status events of the same order arriving within ``max_gap`` after it.

    Bounds are inclusive; one row per matching pair.  The equality on the order
    id makes this a shuffle join on the id, with the time range as a residual
    condition (and, on streams, the bound that lets state be evicted).
    """
    o = orders.select("order_id", "order_date", "restaurant_key", "driver_key",
                      F.col("user_key").alias("customer_key"), "total_amount",
                      F.col("dt_current_timestamp").alias("order_event_time"))
    s = statuses.select("order_identifier", F.col("status_name").alias("current_status"),
                        F.col("status_timestamp").alias("status_update_time"),
                        F.col("dt_current_timestamp").alias("status_event_time"))
    cond = ((s.order_identifier == o.order_id)
            & (s.status_event_time >= o.order_event_time)
            & (s.status_event_time <= o.order_event_time + F.expr(f"INTERVAL {max_gap}")))
    return o.join(s, cond, how).drop("order_identifier")


def delivery_flags(joined: DataFrame, delay_minutes: float = 15.0) -> DataFrame:
    """Delivery time in minutes (whole seconds between the two event times), delay,
    delivery and severity flags."""
    minutes = F.when(
        F.col("status_event_time").isNotNull(),
        F.abs(F.unix_seconds("status_event_time") - F.unix_seconds("order_event_time")) / 60.0)
    out = joined.withColumn("delivery_time_minutes", minutes.cast("double"))
    out = out.withColumns({
        "is_delayed": F.coalesce(F.col("delivery_time_minutes") > delay_minutes, F.lit(False)),
        "is_delivered": F.col("current_status") == F.lit("Delivered"),
    })
    out = out.withColumns({
        "event_severity": F.when(F.col("is_delayed"), "CRITICAL")
        .when(F.col("is_delivered"), "INFO").otherwise("NORMAL"),
        "processed_timestamp": F.current_timestamp(),
    })
    return out.select(*SILVER_COLUMNS)


def silver_order_status(bronze_o: DataFrame, bronze_s: DataFrame, max_gap: str = "2 hours",
                        delay_minutes: float = 15.0,
                        observation: Observation | str | None = None) -> tuple[DataFrame, Observation]:
    """The silver order-status rows and the observation counting orders dropped per rule."""
    kept, obs = expect(bronze_o, order_rules(), action="drop", observation=observation or "silver_order_status")
    return delivery_flags(join_order_status(kept, bronze_s, max_gap), delay_minutes), obs


IN_PROGRESS_STATUSES = ("Preparing", "Out for Delivery", "In Transit")

DELAYED_COLUMNS = ["order_id", "order_date", "restaurant_key", "driver_key", "customer_key",
                   "current_status", "delivery_time_minutes", "total_amount", "event_severity",
                   "processed_timestamp"]


def delayed_orders(silver: DataFrame, min_minutes: float = 45.0, max_minutes: float = 180.0,
                   min_amount: float = 20.0, statuses=IN_PROGRESS_STATUSES) -> DataFrame:
    """Rows late by more than ``min_minutes`` (and under ``max_minutes``), not delivered,
    worth at least ``min_amount`` and still in one of the in-progress ``statuses``."""
    m = F.col("delivery_time_minutes")
    keep = ((m > min_minutes) & (m < max_minutes)
            & ~F.coalesce(F.col("is_delivered"), F.lit(False))
            & (F.col("total_amount") >= min_amount)
            & F.col("current_status").isin(list(statuses)))
    return silver.where(keep).select(*DELAYED_COLUMNS)


def alert_id(cols=DELAYED_COLUMNS[:-1]) -> Column:
    """Deterministic alert id: a hash of the delayed row (without its processing time), the same in every time zone."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"timeZone": "UTC"}), 256)


def alert_text() -> Column:
    return F.format_string("Order %s is delayed by %.1f minutes (status: %s)",
                           F.col("order_id"), F.col("delivery_time_minutes"), F.col("current_status"))


def alert_messages(delayed: DataFrame) -> DataFrame:
    """Key/value alert messages: key is the order id, value a JSON object."""
    value = F.to_json(F.struct(
        alert_id().alias("alert_id"), "order_id", F.lit("DELIVERY_DELAY").alias("alert_type"),
        F.lit("HIGH").alias("severity"), "restaurant_key", "driver_key", "customer_key",
        "delivery_time_minutes", "current_status", alert_text().alias("alert_message"),
        F.current_timestamp().alias("alert_timestamp")))
    return delayed.select(F.col("order_id").alias("key"), value.alias("value"))


def alert_archive(delayed: DataFrame) -> DataFrame:
    """The delayed row plus alert id, type, severity, readable message and write time."""
    return delayed.select(
        *DELAYED_COLUMNS, alert_id().alias("alert_id"), F.lit("DELIVERY_DELAY").alias("alert_type"),
        F.lit("HIGH").alias("severity"), alert_text().alias("alert_message"),
        F.current_timestamp().alias("sink_timestamp"))


def alert_summary(archive: DataFrame) -> DataFrame:
    """Alert counts, affected orders and drivers, worst delay and amount at risk."""
    return archive.groupBy("alert_type", "current_status").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("order_id").alias("orders_affected"),
        F.count_distinct("driver_key").alias("drivers_affected"),
        F.max("delivery_time_minutes").alias("max_delay_minutes"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount_at_risk"),
    )


# ---------------------------------------------------------------- gold

def _delivery_measures() -> list[Column]:
    m = F.col("delivery_time_minutes")
    return [
        F.round(F.avg(m), 2).alias("avg_delivery_time"),
        F.round(F.max(m), 2).alias("max_delivery_time"),
        F.round(F.min(m), 2).alias("min_delivery_time"),
        F.count_if(F.col("is_delayed")).alias("delayed_orders"),
        F.count_if(F.col("is_delivered")).alias("completed_orders"),
        F.count_if(~F.col("is_delivered")).alias("pending_orders"),
    ]


def _distinct(col: str, approx_rsd: float | None) -> Column:
    """Distinct non-null values: exact when ``approx_rsd`` is None, else an HLL sketch estimate.

    The sketch (``hll_sketch_agg``) keeps a short list of values while a
    group is small and switches to a fixed-size register array of
    ``2**lg_k`` slots, with ``lg_k`` chosen so the relative standard error
    1.04 / sqrt(2**lg_k) is at most ``approx_rsd``.  Exact counting suits many
    small groups; the sketch suits groups of very many values.
    """
    if approx_rsd is None:
        return F.count_distinct(col)
    lg_k = min(21, max(4, math.ceil(math.log2((1.04 / approx_rsd) ** 2))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def _pct(part: str, whole: str) -> Column:
    return F.round((F.col(whole) - F.col(part)) * 100.0 / F.col(whole), 2).cast("double")


def restaurant_performance(silver: DataFrame, time_col: str = "order_event_time",
                           window: str = "10 minutes", approx_rsd: float | None = None) -> DataFrame:
    """Per restaurant and tumbling window: orders, distinct parties, revenue, times, rates.

    (restaurant, window) groups are many and mostly small, so parties are
    counted exactly by default; pass ``approx_rsd`` for sketches.
    """
    g = silver.groupBy("restaurant_key", F.window(time_col, window).alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"),
        _distinct("customer_key", approx_rsd).alias("unique_customers"),
        _distinct("driver_key", approx_rsd).alias("unique_drivers"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        *_delivery_measures())
    return g.select(
        "restaurant_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "order_count", "unique_customers", "unique_drivers",
        round_money("total_revenue"), round_money("avg_order_value"),
        "avg_delivery_time", "max_delivery_time", "min_delivery_time",
        "delayed_orders", "completed_orders", "pending_orders",
        _pct("delayed_orders", "order_count").alias("on_time_rate_pct"),
        F.round(F.col("completed_orders") * 100.0 / F.col("order_count"), 2).cast("double")
        .alias("completion_rate_pct"),
        F.current_timestamp().alias("last_updated"))


def system_health(silver: DataFrame, time_col: str = "order_event_time",
                  window: str = "10 minutes", approx_rsd: float = 0.01) -> DataFrame:
    """Platform-wide tumbling windows: orders, active parties, value range, times and health.

    A platform-wide window holds every party active in it, so parties are
    estimated with sketches (at most 1% relative standard error by default)
    of bounded size.
    """
    g = silver.groupBy(F.window(time_col, window).alias("w")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        _distinct("restaurant_key", approx_rsd).alias("active_restaurants"),
        _distinct("driver_key", approx_rsd).alias("active_drivers"),
        _distinct("customer_key", approx_rsd).alias("active_customers"),
        F.sum("total_amount").alias("total_platform_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        F.min("total_amount").alias("min_order_value"),
        F.max("total_amount").alias("max_order_value"),
        *_delivery_measures())
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "total_orders", "active_restaurants", "active_drivers", "active_customers",
        round_money("total_platform_revenue"), round_money("avg_order_value"),
        round_money("min_order_value"), round_money("max_order_value"),
        "avg_delivery_time", "max_delivery_time", "min_delivery_time",
        "delayed_orders", "completed_orders", "pending_orders",
        _pct("delayed_orders", "total_orders").alias("platform_health_score"),
        F.current_timestamp().alias("last_updated"))


def driver_performance(silver: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Running delivery totals per driver (null driver is a group); parties counted exactly by default."""
    m = F.col("delivery_time_minutes")
    g = silver.groupBy("driver_key").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        _distinct("restaurant_key", approx_rsd).alias("restaurants_served"),
        _distinct("customer_key", approx_rsd).alias("customers_served"),
        F.sum("total_amount").alias("total_order_value"),
        F.avg("total_amount").alias("avg_order_value"),
        F.round(F.avg(m), 2).alias("avg_delivery_time"),
        F.round(F.min(m), 2).alias("fastest_delivery"),
        F.round(F.max(m), 2).alias("slowest_delivery"),
        F.count_if(F.col("is_delayed")).alias("delayed_deliveries"),
        F.count_if(F.col("is_delivered")).alias("completed_deliveries"))
    return g.select(
        "driver_key", "total_deliveries", "restaurants_served", "customers_served",
        round_money("total_order_value"), round_money("avg_order_value"),
        "avg_delivery_time", "fastest_delivery", "slowest_delivery",
        "delayed_deliveries", "completed_deliveries",
        _pct("delayed_deliveries", "total_deliveries").alias("on_time_rate_pct"),
        F.current_timestamp().alias("last_updated"))


def delivery_time_distribution(silver: DataFrame) -> DataFrame:
    """Delivery-time buckets with order counts, values and time statistics."""
    m = F.col("delivery_time_minutes")
    bucket = band(m, DELIVERY_TIME_BUCKETS, "Slow (45+min)", op="<")
    g = silver.where(m.isNotNull()).groupBy(bucket.alias("time_bucket")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("total_amount").alias("avg_order_value"),
        F.sum("total_amount").alias("total_revenue"),
        F.min("total_amount").alias("min_order_value"),
        F.max("total_amount").alias("max_order_value"),
        F.round(F.avg(m), 2).alias("avg_delivery_time"),
        F.round(F.min(m), 2).alias("min_delivery_time"),
        F.round(F.max(m), 2).alias("max_delivery_time"))
    return g.select(
        "time_bucket", "order_count", round_money("avg_order_value"), round_money("total_revenue"),
        round_money("min_order_value"), round_money("max_order_value"),
        "avg_delivery_time", "min_delivery_time", "max_delivery_time",
        F.current_timestamp().alias("last_updated"))


# ---------------------------------------------------------------- daily KPI pipeline

# Status names of the order lifecycle, in lifecycle order.
KNOWN_STATUSES = ("Order Placed", "In Analysis", "Accepted", "Preparing", "Ready for Pickup",
                  "Picked Up", "Out for Delivery", "In Transit", "Delivered", "Cancelled")

EARLIEST_ORDER_DATE = "2020-01-01 00:00:00"
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _utc_literal(text: str) -> Column:
    return parse_utc_timestamp(F.lit(text))


def delivery_rules(as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    c = F.col
    return {
        "order_id_present": c("order_id").isNotNull(),
        "order_date_present": c("order_date").isNotNull(),
        "restaurant_key_present": c("restaurant_key").isNotNull(),
        "driver_key_present": c("driver_key").isNotNull(),
        "total_amount_present": c("total_amount").isNotNull(),
        "status_name_present": c("status_name").isNotNull(),
        "order_date_in_range": (c("order_date") >= _utc_literal(EARLIEST_ORDER_DATE))
        & (c("order_date") <= _utc_literal(as_of)),
        "total_amount_positive": c("total_amount") > 0,
    }


def delivery_warnings(known_statuses=KNOWN_STATUSES) -> dict[str, Column]:
    return {
        "total_amount_plausible": F.col("total_amount") < 10000,
        "status_name_known": F.col("status_name").isin(list(known_statuses)),
    }


def silver_deliveries(order_raw: DataFrame, status_raw: DataFrame, as_of: str = DEFAULT_AS_OF,
                      known_statuses=KNOWN_STATUSES) -> tuple[DataFrame, Observation, Observation]:
    """Orders inner-joined to their status events (no time bound) that pass the rules.

    Returns the rows plus two observations: rows dropped per rule and rows
    warned per warning.
    """
    o = typed_orders(order_raw).select("order_id", "order_date", "restaurant_key", "driver_key",
                                       "total_amount")
    s = status_raw.select(F.col("order_identifier"), F.col("status.status_name").alias("status_name"))
    joined = o.join(s, o.order_id == s.order_identifier, "inner").drop("order_identifier")
    kept, dropped = expect(joined, delivery_rules(as_of), "drop", "silver_deliveries_dropped")
    warned, warnings = expect(kept, delivery_warnings(known_statuses), "warn", "silver_deliveries_warned")
    return warned, dropped, warnings


def daily_kpis(deliveries: DataFrame) -> DataFrame:
    """Per UTC order date and status: orders, revenue and average ticket."""
    g = deliveries.groupBy(utc_date("order_date").alias("date"), "status_name").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("revenue"))
    return g.select("date", "status_name", "total_orders", F.col("revenue").cast(MONEY_SUM),
                    F.round(F.col("revenue") / F.col("total_orders"), 2).cast("double").alias("avg_ticket"))


# ---------------------------------------------------------------- batch jobs

def _bronze_pair(spark: SparkSession, base: str, lineage: bool = False):
    o = read_feed(spark, base, "order_feed")
    s = read_feed(spark, base, "order_status")
    bo = typed_orders_with_file(o) if lineage else typed_orders(o)
    return bo, bronze_status(s, lineage=lineage)


def silver_order_status_batch(spark: SparkSession, base: str) -> DataFrame:
    """Silver order status over the whole feeds, as one batch plan."""
    bo, bs = _bronze_pair(spark, base)
    silver, _ = silver_order_status(bo, bs)
    return silver


def delayed_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return delayed_orders(silver_order_status_batch(spark, base))


def restaurant_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return restaurant_performance(silver_order_status_batch(spark, base))


def system_health_job(spark: SparkSession, base: str) -> DataFrame:
    return system_health(silver_order_status_batch(spark, base))


def driver_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return driver_performance(silver_order_status_batch(spark, base))


def delivery_time_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_time_distribution(silver_order_status_batch(spark, base))


def alert_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return alert_summary(alert_archive(delayed_orders_job(spark, base)))


def silver_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    rows, _, _ = silver_deliveries(read_feed(spark, base, "order_feed"), read_feed(spark, base, "order_status"))
    return rows


def daily_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_kpis(silver_deliveries_job(spark, base))


def expectation_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing each silver drop rule, plus row counts of the three layers."""
    bo, bs = _bronze_pair(spark, base)
    joined = join_order_status(bo, bs)
    failed = rule_failures(joined, order_rules())
    silver, _ = silver_order_status(bo, bs)
    layers = [("layer:bronze_orders", bo), ("layer:bronze_status", bs), ("layer:silver_order_status", silver)]
    counts = None
    for name, df in layers:
        one = df.agg(F.count(F.lit(1)).alias("failed")).select(F.lit(name).alias("rule"), "failed")
        counts = one if counts is None else counts.unionByName(one)
    return failed.select("rule", F.col("failed").cast("bigint")).unionByName(counts)
