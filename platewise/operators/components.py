"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its group, as (node, group).

    ``links`` has two columns of one sortable type.  In each round, nodes first
    link their larger neighbours, then their smaller ones, to the smallest node
    they know; long chains shrink to stars in few rounds.  Rounds are
    checkpointed, and end when one changes nothing.
    """
    checkpoint_root(links.sparkSession)
    edges = _larger_first(links.toDF("a", "b"))
    before = None
    while (mark := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = mark
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).checkpoint()
        edges = _larger_first(both.join(smallest, "a").where("b > a").select("b", "low"))
        smallest = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        edges = _larger_first(edges.join(smallest, "a").select("b", "low").union(smallest))
    return edges.toDF("node", "group").union(edges.select("b", "b").distinct())


def _larger_first(edges: DataFrame) -> DataFrame:
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
