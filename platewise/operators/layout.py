"""Table layout: file statistics, compaction and two-key clustering.

File facts come from the ``_metadata`` columns of the file source
(``file_path``, ``file_size``), so statistics are ordinary aggregates that run
on the executors; nothing lists files on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file of a file-source DataFrame: rows, bytes and min and max of ``columns``.

    Values are reported as text so that one schema serves any column type.
    With one column the min and max are ``min_value`` / ``max_value``; with
    more, each column adds ``min_<c>`` / ``max_<c>``.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")]
    for c in columns:
        suffix = "value" if len(columns) == 1 else c
        aggs += [F.min(c).cast("string").alias(f"min_{suffix}"), F.max(c).cast("string").alias(f"max_{suffix}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)


def table_footprint(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[int, int]:
    """(number of data files, total bytes) of a table, from one aggregate over its file metadata."""
    return footprint(spark.read.format(fmt).load(path))


def footprint(df: DataFrame) -> tuple[int, int]:
    """(number of data files, total bytes) behind a frame read from files."""
    files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("file_size").alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def compact(spark: SparkSession, source: str, target: str, target_file_bytes: int = 128 << 20,
            fmt: str = "parquet") -> dict:
    """Rewrite the table at ``source`` into ``target`` with files near ``target_file_bytes``.

    The number of output files is the source bytes over the target size; the
    rewrite is one ``repartition`` (round-robin, so files come out even).
    Returns the file counts before and after.
    """
    before_files, total = table_footprint(spark, source, fmt)
    n = max(1, math.ceil(total / target_file_bytes))
    df = spark.read.format(fmt).load(source)
    df.repartition(n).write.format(fmt).mode("overwrite").save(target)
    after_files, after_bytes = table_footprint(spark, target, fmt)
    return {"files_before": before_files, "files_after": after_files, "bytes_before": total,
            "bytes_after": after_bytes}


def _range_number(value: Column, bounds: list) -> Column:
    """How many of the bounds do not exceed the value; null lies below all of them."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= value)), F.lit(0))


def _interleave(a: Column, b: Column, bits: int) -> Column:
    z = F.lit(0).cast("bigint")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("bigint"), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("bigint"), 2 * i))
    return z


def z_order_key(df: DataFrame, cols: Sequence[str], bits: int = 8, sample_rows: int = 20_000) -> Column:
    """A Morton (Z-order) value over two columns of any type that can be sorted.

    Each column is cut into up to ``2**bits`` ranges that hold about equally
    many rows; the two range numbers are bit-interleaved, so rows close in both
    columns get close values.  The bounds are whole values from about
    ``sample_rows`` rows, as for Spark's own range partitioning.  They decide
    only where rows are stored.
    """
    if len(cols) != 2:
        raise ValueError("z_order_key takes two columns")
    share = min(1.0, sample_rows / max(1, df.count()))
    sample = df.select(*cols).sample(share, seed=0).collect()
    numbers = []
    for place, name in enumerate(cols):
        values = sorted(row[place] for row in sample if row[place] is not None)
        bounds = sorted({values[k * len(values) >> bits] for k in range(1, 1 << bits)}) if values else []
        numbers.append(_range_number(F.col(name), bounds) if bounds else F.lit(0))
    return _interleave(*numbers, bits)


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], num_files: int,
                    fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` so that each file covers a narrow range of both ``cols`` (Z-order)."""
    z = z_order_key(df, cols)
    laid = df.withColumn("__z", z).repartitionByRange(num_files, "__z", *cols) \
        .sortWithinPartitions("__z", *cols).drop("__z")
    laid.write.format(fmt).mode(mode).save(path)
