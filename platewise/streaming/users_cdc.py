"""Streaming change capture for users: raw changes, current table and history table.

Each micro-batch of the two change feeds is handled by ``apply_batch``:

1. its rows are appended to the raw change table, partitioned by a hash
   bucket of the cpf and the batch id.  The batch's own partitions are
   overwritten, so replaying a batch after a stop rewrites the same files;
2. for every bucket the batch touched, the current and history rows are
   recomputed from all raw rows of that bucket and the bucket's partition of
   each table is overwritten (dynamic partition overwrite).

Because results are recomputed from the set of raw rows, batch boundaries,
late rows and replays never change them.  A marker row (null cpf) per touched
bucket keeps a bucket whose users were all deleted from keeping stale files;
readers drop it.  The number of buckets bounds how much one batch rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.plans.users import USER_COLUMNS, union_changes, users_current, users_history
from platewise.sources.feeds import stream_feed
from platewise.streaming.runner import run_to_end, start_batches
from platewise.session import work_path

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("cpf"), F.lit(buckets)).cast("int")


def _with_markers(rows: DataFrame, touched: DataFrame) -> DataFrame:
    markers = touched.select("bucket", *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                          for c in rows.columns if c != "bucket"])
    return rows.unionByName(markers)


def _overwrite(df: DataFrame, path: str, partition_by) -> None:
    df.write.mode("overwrite").options(**DYNAMIC).partitionBy(*partition_by).parquet(path)


def apply_batch(batch: DataFrame, batch_id: int, paths: dict[str, str], buckets: int) -> None:
    spark = batch.sparkSession
    rows = batch.withColumns({"bucket": _bucket(buckets), "batch_id": F.lit(batch_id).cast("bigint")})
    _overwrite(rows, paths["raw"], ["bucket", "batch_id"])
    touched = spark.read.parquet(paths["raw"]).where(F.col("batch_id") == batch_id).select("bucket").distinct()
    ids = [r["bucket"] for r in touched.collect()]  # at most ``buckets`` values
    if not ids:
        return
    raw = spark.read.parquet(paths["raw"]).where(F.col("bucket").isin(ids)).drop("batch_id", "bucket")
    changes = raw.dropDuplicates()
    marks = spark.createDataFrame([(i,) for i in ids], "bucket int")
    current = users_current(changes).withColumn("bucket", _bucket(buckets))
    history = users_history(changes).withColumn("bucket", _bucket(buckets))
    _overwrite(_with_markers(current, marks), paths["current"], ["bucket"])
    _overwrite(_with_markers(history, marks), paths["history"], ["bucket"])


def run_users_cdc(spark: SparkSession, base: str, root: str, buckets: int = 16,
                  available_now: bool = True) -> dict[str, str]:
    paths = {name: f"{root}/{name}" for name in ("raw", "current", "history")}
    changes = union_changes(stream_feed(spark, base, "app_user_changes"),
                            stream_feed(spark, base, "profile_user_changes"))
    query = start_batches(changes, lambda df, i: apply_batch(df, i, paths, buckets),
                          f"{root}/_checkpoints/users_cdc", available_now=available_now)
    run_to_end(query)
    return paths


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("cpf").isNotNull()).select(*USER_COLUMNS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("cpf").isNotNull()) \
        .select(*USER_COLUMNS, "__START_AT", "__END_AT")


def users_cdc_stream_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    paths = run_users_cdc(spark, base, root or work_path(spark, "users_cdc"))
    return read_current(spark, paths["current"])
