"""Type 2 history against a plain loop, and ranked reports that read the orders once; all rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from platewise.operators.history import version_history
from platewise.plans import restaurants


def versions_by_loop(rows):
    """(key, city, note, start, end) per version, walking each key's rows in order."""
    found = []
    for key in {row[0] for row in rows}:
        mine, last = [], None
        for _, at, city, note, deleted in sorted((row for row in rows if row[0] == key), key=lambda row: row[1]):
            if last is None or key is None or deleted or last[1] or last[0] != city:
                if mine and key is not None:
                    mine[-1][4] = at
                mine.append([key, city, note, at, None, deleted])
            else:
                mine[-1][2] = note
            last = (city, deleted)
        found += [tuple(version[:5]) for version in mine if not version[5]]
    return found


@pytest.mark.parametrize("ranges", ["1", "7", "40"])
def test_history_equals_loop(spark, ranges):
    rng = random.Random(4)
    # One key holds half of the rows and spans many ranges; some of its versions do too.
    rows = [("hot", n, "a" if 30 < n < 120 else rng.choice("ab"), f"n{n}", n != 60 and rng.random() < 0.02) for n in range(200)]
    rows += [(f"k{n % 23}", 1000 + n, rng.choice(["a", None]), None, rng.random() < 0.2) for n in range(150)]
    rows += [(None, n, "a", "x", False) for n in range(5)]
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, at long, city string, note string, gone boolean")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = version_history(frame, ["key"], "at", F.col("gone"), ["city"], ["city", "note"])
        assert sorted(map(tuple, found.collect()), key=str) == sorted(versions_by_loop(rows), key=str)
        assert version_history(frame.limit(0), ["key"], "at", F.col("gone"), ["city"], ["city", "note"]).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [
    restaurants.revenue_weighted_ranking_job, restaurants.normalized_performance_job, restaurants.city_scorecard_job,
    restaurants.peer_comparison_job])
def test_ranked_reports_do_not_read_the_orders_again(spark, base, job):
    assert not [path for path in job(spark, base).inputFiles() if "order_feed" in path]
