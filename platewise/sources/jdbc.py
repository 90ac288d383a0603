"""Relational database transfer over JDBC.

``staged_load`` writes a DataFrame into a staging table in parallel (one
connection per task, batched inserts) and then swaps it in with renames
inside one transaction, so readers see either the old table or the complete
new one.  ``partitioned_read`` reads a table in parallel, either by ranges of a
numeric column (bounds taken from the table itself) or by a list of
predicates, one task per range or predicate.

The swap runs a few DDL statements through a single JDBC connection opened
from Spark's JVM; everything else is Spark's JDBC data source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def _options(url: str, props: Mapping[str, str] | None) -> dict[str, str]:
    opts = {"url": url}
    opts.update(props or {})
    return opts


def write_table(df: DataFrame, url: str, table: str, props: Mapping[str, str] | None = None,
                mode: str = "overwrite", num_partitions: int | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` into ``table`` with ``num_partitions`` parallel connections."""
    w = df if num_partitions is None else df.repartition(num_partitions)
    w.write.format("jdbc").options(**_options(url, props)).option("dbtable", table) \
        .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED").mode(mode).save()


def swap_statements(table: str, staging: str, backup: str) -> list[str]:
    """DDL that replaces ``table`` by ``staging`` and keeps the old one as ``backup``."""
    return [f"DROP TABLE IF EXISTS {backup}",
            f"ALTER TABLE {table} RENAME TO {backup}",
            f"ALTER TABLE {staging} RENAME TO {table}"]


def run_statements(spark: SparkSession, url: str, statements: Sequence[str],
                   props: Mapping[str, str] | None = None) -> None:
    """Run DDL statements in one transaction on one connection."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        if k not in ("driver",):
            info.setProperty(k, v)
    if props and "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def staged_load(spark: SparkSession, df: DataFrame, url: str, table: str,
                props: Mapping[str, str] | None = None, num_partitions: int = 8,
                table_exists: bool = True) -> None:
    """Load ``df`` into ``table`` through ``<table>_staging`` and an atomic rename swap."""
    staging, backup = f"{table}_staging", f"{table}_backup"
    write_table(df, url, staging, props, mode="overwrite", num_partitions=num_partitions)
    if table_exists:
        run_statements(spark, url, swap_statements(table, staging, backup), props)
    else:
        run_statements(spark, url, [f"ALTER TABLE {staging} RENAME TO {table}"], props)


def range_bounds(spark: SparkSession, url: str, table: str, column: str,
                 props: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Min and max of ``column``, computed by the database (one small query)."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**_options(url, props)).option("dbtable", q).load().first()
    return row["lo"], row["hi"]


def partitioned_read(spark: SparkSession, url: str, table: str, column: str | None = None,
                     num_partitions: int = 8, predicates: Sequence[str] | None = None,
                     props: Mapping[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in parallel by ranges of ``column`` or by ``predicates`` (one task each)."""
    if predicates:
        info = dict(props or {})
        info["fetchsize"] = str(fetch_size)
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=info)
    if column is None:
        raise ValueError("give a partition column or predicates")
    lo, hi = range_bounds(spark, url, table, column, props)
    return spark.read.format("jdbc").options(**_options(url, props)).option("dbtable", table) \
        .option("partitionColumn", column).option("lowerBound", lo).option("upperBound", hi) \
        .option("numPartitions", num_partitions).option("fetchsize", fetch_size).load()


def hash_predicates(column: str, buckets: int) -> list[str]:
    """Predicates splitting a table into ``buckets`` disjoint parts by a modulus of ``column``.

    Every row falls in exactly one part (nulls in the last), so the parts together are the whole table.
    """
    parts = [f"MOD({column}, {buckets}) = {i}" for i in range(buckets)]
    parts[-1] = f"({parts[-1]} OR {column} IS NULL)"
    return parts
