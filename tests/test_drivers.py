"""Driver, shift and route reports against their SQL statements, and the
range-partitioned running frame against a plain window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.operators.sequences import sequence_running
from tests.oracle import compare


def test_running_frame_matches_window_across_many_ranges(spark):
    # One hot key spanning many ranges, single-row keys, a null key and null values.
    rows = [(1, i, float(i % 7) if i % 5 else None) for i in range(200)]
    rows += [(k, 0, float(k)) for k in range(2, 40)]
    rows += [(None, i, float(i)) for i in range(6)] + [(40, 0, None), (40, 1, 2.0)]
    df = spark.createDataFrame(rows, "k int, t int, v double")
    got = sequence_running(df, ["k"], ["t"], "v", lags=2, num_ranges=23)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v", 1).over(w).alias("__lag1"), F.lag("v", 2).over(w).alias("__lag2"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__running"))
    cols = ["k", "t", "__lag1", "__lag2", "__running"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)
