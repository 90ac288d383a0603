"""Near-duplicate groups against brute force over all pairs."""

import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.simhash import (fingerprint, keep_one_per_group, link_fingerprints, near_duplicate_groups)


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def signed(n):
    return n - (1 << 64) if n >> 63 else n


def far(a, b):
    return ((a ^ b) & ((1 << 64) - 1)).bit_count()


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(5, 5)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links.remove((5, 5))
    expected = groups_of({n for link in links for n in link}, links)
    assert found == expected


@pytest.mark.parametrize("crowded", [16_384, 8])
def test_links_connect_all_close_fingerprints(spark, crowded):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:12]:
        for _ in range(25):
            other = start
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                other ^= 1 << bit
            prints.add(other)
    prints = [signed(n) for n in prints]
    frame = spark.createDataFrame([(n,) for n in prints], "print long")
    links = [(r.a, r.b) for r in link_fingerprints(frame, crowded=crowded).collect()]
    assert all(far(a, b) <= 3 for a, b in links)
    every = [(a, b) for a in prints for b in prints if a < b and far(a, b) <= 3]
    assert groups_of(prints, links) == groups_of(prints, every)


def test_fingerprint_matches_spark_hashes(spark):
    text = "Ünder the OLD oak\ttree the old\noak"
    words = ["Ünder", "the", "old", "oak", "tree", "the", "old", "oak"]
    shingles = [" ".join(words[k:k + 3]) for k in range(6)]
    hashes = [r.h for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(
        F.xxhash64("s").alias("h")).collect()]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == signed(expected)
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("Two words") == fingerprint("two  WORDS") != 0


def test_documents_with_copies_nulls_and_repeats(spark):
    rows = [Row(doc_id=9, text="a b c d e", component_id="x"), Row(doc_id=4, text="A b c  d e", component_id="x"),
            Row(doc_id=4, text="A b c  d e", component_id="x"), Row(doc_id=5, text=None, component_id="x"),
            Row(doc_id=6, text="", component_id="x"), Row(doc_id=None, text="quite another text here", component_id="x"),
            Row(doc_id=7, text="and one more that stands alone", component_id="x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {(9, 4), (4, 4), (5, 5), (6, 5), (None, None), (7, 7)}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 7]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e"), (2, "A b c d e"), (2, "a text of its own under the same number"), (3, "first of two texts here"),
            (3, "and the second one is different"), (None, "nobody numbered this text"), (None, "Nobody numbered  this text"),
            (None, "a b c  d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "7 AS first_print", "doc_id", "'x' AS row_print", "text", "'y' AS first_id")
    kept = keep_one_per_group(docs).collect()
    assert {(r.first_print, r.row_print, r.first_id) for r in kept} == {(7, "x", "y")}
    assert sorted((r.doc_id or 0, r.text.lower().split()[0]) for r in kept) == [
        (0, "nobody"), (1, "a"), (2, "a"), (3, "and"), (3, "first")]
