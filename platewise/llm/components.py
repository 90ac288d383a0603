"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.support import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has two bigint columns, ``a`` and ``b``.  Rounds of two steps turn
    every component into a star: each node first passes its smallest neighbour
    on to its larger neighbours, then to its smaller ones.  The number of rounds
    grows with the logarithm of a component's size.  Minima are stored before
    the join back, so that Spark can split the partition of a hub with very
    many neighbours.
    """
    edges = _stars(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    mark = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "lowest-neighbours")
        outer = _stars(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = stored(outer.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        inner = outer.join(lowest, "a").where("b <> low").select("b", "low").toDF("a", "b")
        edges = _stars(inner.union(lowest))
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def _stars(edges: DataFrame) -> DataFrame:
    return stored(edges.where("a <> b").distinct(), "component-links")


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells whether two edge lists are the same, in one row."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
