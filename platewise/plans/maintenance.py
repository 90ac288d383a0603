"""Table jobs: merges, exports, format copies, versioned restaurant tables,
compaction and clustering, audited and constrained appends.

Jobs that write take a target folder; when none is given they use a fresh
folder under the session's shared checkpoint directory (never a machine-local
path), so a lost executor's work is recomputed and re-written by Spark.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.timestamps import parse_utc_timestamp, utc_wall
from platewise.operators import change_log
from platewise.operators.dedup import latest_per_key
from platewise.operators.layout import compact, file_stats, footprint, write_clustered
from platewise.operators.merge import merge_upsert
from platewise.operators.quality import count_violations, rule_failures, schema_issue_frame, schema_issues
from platewise.operators.ranking import top_k_per_group
from platewise.plans.delivery import typed_orders_with_file
from platewise.plans.inputs import load_latest_restaurants, load_valid_orders
from platewise.session import work_path
from platewise.sources.feeds import ORDER_FEED_SCHEMA, feed_path, read_feed
from platewise.sources.files import read, write, write_partitioned

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- merge

MERGE_COLUMNS = ["restaurant_id", "name", "average_rating", "num_reviews", "dt_current_timestamp"]


def restaurant_merge_upsert(snapshots: DataFrame) -> DataFrame:
    """Merge the latest snapshot of each restaurant into a table holding its first snapshot."""
    target = latest_per_key(snapshots.withColumn("__neg", -F.unix_micros("dt_current_timestamp")),
                            ["restaurant_id"], ["__neg", F.negative(F.col("num_reviews"))])
    source = latest_per_key(snapshots, ["restaurant_id"], ["dt_current_timestamp", "num_reviews"])
    merged = merge_upsert(target.select(*MERGE_COLUMNS), source.select(*MERGE_COLUMNS), ["restaurant_id"],
                          ["name", "average_rating", "num_reviews"], MERGE_COLUMNS)
    return merged


def restaurant_merge_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    return restaurant_merge_upsert(read_feed(spark, base, "restaurant_src"))


# ---------------------------------------------------------------- stock

def apply_order_lines(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock rows with the units ordered of their (restaurant, product) and the remaining quantity.

    Ordered units are summed per (restaurant_id, product_id) before the join.
    """
    ordered = lines.groupBy("restaurant_id", "product_id").agg(F.sum("units").alias("ordered_units"))
    j = stock.join(ordered, ["restaurant_id", "product_id"], "left")
    units = F.coalesce("ordered_units", F.lit(0)).cast("bigint")
    return j.select("stock_id", "restaurant_id", "product_id", "quantity_available", units.alias("ordered_units"),
                    (F.col("quantity_available") - units).alias("new_quantity"))


def apply_orders_to_stock(spark: SparkSession, stock: DataFrame, lines: DataFrame,
                          lines_target: str | None = None) -> DataFrame:
    """Record the order lines (second output) and return the updated stock."""
    write(lines, lines_target or work_path(spark, "order_lines"), mode="overwrite")
    return apply_order_lines(stock, lines)


# ---------------------------------------------------------------- exports

def incremental_partitioned_export(spark: SparkSession, valid: DataFrame, target: str) -> DataFrame:
    """Write orders under year=/month=/day= replacing only the days present in ``valid``.

    Returns one row per day written with its row count and the latest order date.
    """
    wall = utc_wall("order_date")
    dated = valid.withColumns({"year": F.year(wall), "month": F.month(wall), "day": F.dayofmonth(wall)})
    write_partitioned(dated, target, ["year", "month", "day"], sort_within=["order_id"], dynamic=True)
    counts = dated.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"),
                                                       F.max(F.to_date(wall)).alias("__last"))
    latest = counts.agg(F.max("__last")).scalar()
    return counts.select("year", "month", "day", "rows", latest.alias("latest_date"))


def incremental_partitioned_export_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return incremental_partitioned_export(spark, load_valid_orders(spark, base, latest=False),
                                          target or work_path(spark, "orders_by_day"))


def export_for_consumers(spark: SparkSession, restaurants: DataFrame, target: str, top: int = 5) -> DataFrame:
    """Full Parquet copy, per-cuisine CSV summary and the top restaurants per cuisine.

    The input is computed once and kept (memory and disk) for the three outputs.
    """
    kept = restaurants.persist()
    write(kept, f"{target}/restaurants", mode="overwrite")
    summary = kept.groupBy("cuisine_type").agg(F.count(F.lit(1)).alias("restaurants"),
                                               F.round(F.avg("average_rating"), 2).alias("avg_rating"))
    write(summary, f"{target}/cuisine_summary_csv", fmt="csv", mode="overwrite")
    best_first = [F.col("average_rating").desc_nulls_last(), F.col("num_reviews").desc_nulls_last(), F.col("restaurant_id")]
    ranked = top_k_per_group(kept.select("cuisine_type", "restaurant_id", "average_rating", "num_reviews"),
                             ["cuisine_type"], best_first, top)
    write(ranked, f"{target}/top_per_cuisine", mode="overwrite")
    return spark.read.parquet(f"{target}/top_per_cuisine")


def export_for_consumers_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return export_for_consumers(spark, load_latest_restaurants(spark, base),
                                target or work_path(spark, "consumer_exports"))


def format_conversion(spark: SparkSession, df: DataFrame, target: str, fmt: str = "orc") -> DataFrame:
    """Copy ``df`` to ``fmt`` and reconcile the row counts of source and copy."""
    write(df, target, fmt=fmt, mode="overwrite")
    copy = read(spark, target, fmt=fmt, schema=df.schema if fmt in ("json", "csv") else None)
    src = df.agg(F.count(F.lit(1)).alias("source_rows"))
    return src.withColumn("target_rows", copy.agg(F.count(F.lit(1))).scalar()) \
        .withColumn("matched", F.col("source_rows") == F.col("target_rows"))


def format_conversion_job(spark: SparkSession, base: str, fmt: str = "orc", target: str | None = None) -> DataFrame:
    return format_conversion(spark, read_feed(spark, base, "order_feed"), target or work_path(spark, f"order_feed_{fmt}"),
                             fmt)


# ---------------------------------------------------------------- versions of the restaurant table

VERSIONED_COLUMNS = ["restaurant_id", "name", "average_rating", "num_reviews"]


def restaurant_state_before(snapshots: DataFrame, before: str) -> DataFrame:
    """The restaurant table as it stood at an instant: the latest snapshot per id before it."""
    t = parse_utc_timestamp(F.lit(f"{before} 00:00:00"))
    rows = snapshots.where(F.col("dt_current_timestamp") < t)
    return latest_per_key(rows, ["restaurant_id"], ["dt_current_timestamp", "num_reviews"]).select(*VERSIONED_COLUMNS)


def table_change_feed(snapshots: DataFrame, a: str = "2024-04-01", b: str = "2025-01-01") -> DataFrame:
    return change_log.diff_states(restaurant_state_before(snapshots, a), restaurant_state_before(snapshots, b),
                                  ["restaurant_id"], VERSIONED_COLUMNS)


def table_change_feed_job(spark: SparkSession, base: str) -> DataFrame:
    return table_change_feed(read_feed(spark, base, "restaurant_src"))


def table_as_of(changes: DataFrame, version: int = 6) -> DataFrame:
    return change_log.state_as_of(changes, ["restaurant_id"], version) \
        .select(*VERSIONED_COLUMNS, change_log.VERSION)


def table_history(changes: DataFrame) -> DataFrame:
    return change_log.commit_summary(changes)


def table_restore(changes: DataFrame, target: str, version: int = 3) -> DataFrame:
    """Append, at a new version, the change rows that restore the state of ``version``.

    ``changes`` is the change-row table stored at ``target``; older versions stay.
    """
    new_version = change_log.latest_version(changes) + 1
    rows = change_log.restore_changes(changes, ["restaurant_id"], version, new_version)
    # Materialise the new commit first: it is computed from ``target`` and must not see itself.
    staged = work_path(changes.sparkSession, "restore_commit")
    write(rows, staged)
    commit = changes.sparkSession.read.parquet(staged)
    write(commit, target, mode="append")
    return commit.select("restaurant_id", change_log.CHANGE_TYPE, change_log.VERSION)


def compare_versions(changes: DataFrame, old: int, new: int) -> DataFrame:
    """What differs between two versions of the restaurant table, as change rows."""
    return change_log.compare_versions(changes, ["restaurant_id"], old, new)


def prune_history(changes: DataFrame, horizon: int = 6, dry_run: bool = False) -> DataFrame:
    """The change rows after all up to ``horizon`` are folded; a dry run only counts those that would go."""
    if dry_run:
        return change_log.prune_dry_run(changes, horizon)
    return change_log.prune(changes, ["restaurant_id"], horizon) \
        .select("restaurant_id", change_log.CHANGE_TYPE, change_log.VERSION)


# ---------------------------------------------------------------- layout

def compact_table(spark: SparkSession, source: str, target: str, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Compact ``source`` into ``target``; returns the rewritten rows and logs the file counts."""
    report = compact(spark, source, target, target_file_bytes)
    log.info("compacted %s into %s: %s", source, target, report)
    return spark.read.parquet(target)


CLUSTER_KEYS = ["restaurant_key", "driver_key"]


LEAST_FILES = 8


def clustered_layout(spark: SparkSession, orders: DataFrame, target: str, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite orders from files, Z-ordered on restaurant and driver keys, to ``target``/rows; returns the rewritten rows.

    The number of files follows the size of the table.  ``target``/file_ranges
    records the range of both keys in every file.
    """
    files = max(LEAST_FILES, -(-footprint(orders)[1] // target_file_bytes))
    write_clustered(orders, f"{target}/rows", CLUSTER_KEYS, files)
    write(clustered_file_ranges(spark, f"{target}/rows"), f"{target}/file_ranges", mode="overwrite")
    return spark.read.parquet(f"{target}/rows")


def clustered_layout_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return clustered_layout(spark, read_feed(spark, base, "order_feed"), target or work_path(spark, "orders_clustered"))


def clustered_file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Per file of a clustered table: rows, bytes and the range of both cluster keys."""
    return file_stats(spark.read.parquet(path), CLUSTER_KEYS)


def file_stats_job(spark: SparkSession, base: str, table: str = "order_feed",
                   column: str = "dt_current_timestamp") -> DataFrame:
    return file_stats(spark.read.parquet(feed_path(base, table)), [column])


# ---------------------------------------------------------------- guarded writes

class SchemaMismatch(Exception):
    """Raised when a feed lacks an expected field or carries one with another type."""


def schema_validated_ingest(spark: SparkSession, raw: DataFrame, target: str,
                            expected=ORDER_FEED_SCHEMA) -> DataFrame:
    """Check the feed's schema, then write it as bronze orders; returns the issues found.

    Missing or mistyped fields refuse the ingest; extra fields are reported and tolerated.
    """
    issues = schema_issues(raw.schema, expected)
    report = schema_issue_frame(spark, issues)
    if any(kind in ("MISSING", "TYPE") for _, kind, _, _ in issues):
        raise SchemaMismatch(f"feed schema does not match: {issues}")
    write(typed_orders_with_file(raw), target, mode="append")
    return report


def schema_validated_ingest_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return schema_validated_ingest(spark, read_feed(spark, base, "order_feed"),
                                   target or work_path(spark, "bronze_orders"))


class AuditFailed(Exception):
    """Raised when staged rows fail an audit check; nothing is published."""


def audit_checks() -> dict:
    return {
        "order_id_not_null": F.col("order_id").isNotNull(),
        "total_amount_positive": F.col("total_amount") > 0,
        "order_date_not_null": F.col("order_date").isNotNull(),
    }


def write_audit_publish(spark: SparkSession, batch: DataFrame, target: str, staging: str) -> DataFrame:
    """Stage ``batch``, audit the staged rows, and append to ``target`` only the rows it lacks.

    Checks: the rules of ``audit_checks`` plus order ids unique in the batch.
    On any failure the target is left as it was and ``AuditFailed`` is raised
    after the check table is built.
    """
    write(batch, staging, mode="overwrite")
    staged = spark.read.parquet(staging)
    failed = rule_failures(staged, audit_checks()).select(F.col("rule").alias("check"),
                                                          F.col("failed").cast("bigint").alias("failures"))
    dups = staged.where(F.col("order_id").isNotNull()).groupBy("order_id").count() \
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("failures")) \
        .select(F.lit("order_id_unique").alias("check"), "failures")
    checks = failed.unionByName(dups).withColumn("passed", F.col("failures") == 0)
    rows = checks.collect()
    result = spark.createDataFrame(rows, "check string, failures bigint, passed boolean")
    if not all(r["passed"] for r in rows):
        raise AuditFailed([r.asDict() for r in rows if not r["passed"]])
    existing = spark.read.parquet(target).select("order_id")
    new_rows = staged.join(existing, "order_id", "left_anti")
    write(new_rows, target, mode="append")
    return result


def write_audit_publish_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Publish the latest day of valid orders onto a table of all earlier days."""
    valid = load_valid_orders(spark, base)
    day = F.to_date(utc_wall("order_date"))
    last = valid.agg(F.max(day)).first()[0]
    root = target or work_path(spark, "orders_published")
    write(valid.where(day < F.lit(last)), f"{root}/table", mode="overwrite")
    return write_audit_publish(spark, valid.where(day == F.lit(last)), f"{root}/table", f"{root}/staging")


def checked_append(spark: SparkSession, rows: DataFrame, target: str, constraint=None) -> DataFrame:
    """Append all of ``rows`` to ``target`` only when none breaks the constraint (null passes)."""
    rule = constraint if constraint is not None else F.col("total_amount") > 0
    violations = count_violations(rows, rule)
    appended = violations == 0
    if appended:
        write(rows, target, mode="append")
    return spark.createDataFrame([(violations, appended)], "violations bigint, appended boolean")


def checked_append_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return checked_append(spark, read_feed(spark, base, "order_feed"), target or work_path(spark, "orders_checked"))

