"""Range-partitioned ranks and neighbours against plain windows on small hand-made rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from platewise.operators.sequences import sequence_lag, sequence_lead


@pytest.fixture(scope="module")
def rows(spark):
    # A hot group spanning many ranges, heavy ties, null values and a null group.
    data = [(i, "hot", float(i % 9) if i % 11 else None) for i in range(300)]
    data += [(300 + i, f"g{i % 7}", float(i % 4)) for i in range(40)]
    data += [(400 + i, None, float(i % 3)) for i in range(12)]
    data += [(500, "solo", None)]
    return spark.createDataFrame(data, "id int, g string, v double")


def _window_rank(df, kind, partition, descending):
    order = F.col("v").desc() if descending else F.col("v").asc()
    w = Window.partitionBy(*partition).orderBy(order)
    if kind == "average":
        peers = Window.partitionBy(*partition, "v")
        r = F.when(F.col("v").isNotNull(),
                   (F.rank().over(w) + (F.count(F.lit(1)).over(peers) - 1) / 2.0).cast("double"))
    else:
        r = {"rank": F.rank, "dense_rank": F.dense_rank, "percent_rank": F.percent_rank}[kind]().over(w)
    return df.select("id", r.alias("r"))


@pytest.mark.parametrize("null_keys", [True, False])
def test_lag_and_lead_match_window(spark, rows, null_keys):
    w = Window.partitionBy("g").orderBy("v", "id")
    want = rows.select("id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    if not null_keys:
        want = want.join(rows.select("id", "g"), "id").select(
            "id", F.when(F.col("g").isNotNull(), F.col("p")).alias("p"),
            F.when(F.col("g").isNotNull(), F.col("n")).alias("n"))
    lag = sequence_lag(rows, ["g"], ["v", "id"], "v", "p", num_ranges=13, null_keys=null_keys)
    lead = sequence_lead(rows, ["g"], ["v", "id"], "v", "n", num_ranges=13, null_keys=null_keys)
    got = lag.select("id", "p").join(lead.select("id", "n"), "id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("id", "p", "n").collect()))
