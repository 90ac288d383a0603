"""Tables stored by a key, so that joins and aggregates on the key move no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_by_key(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``rows`` as the external table ``table`` at ``path``, in ``buckets`` by ``key``, and read it.

    Tables to be joined need equal ``buckets``; choose them so that one holds
    some hundred megabytes.  Rows without a key are left out: they match none,
    and would fill one bucket.
    """
    rows.where(F.col(key).isNotNull()).repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) \
        .option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)
