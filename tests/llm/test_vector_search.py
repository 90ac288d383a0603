"""Ball-tree search against all inner products, on made-up vectors with ties and unusable rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from platewise.llm import vector_search


def test_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 8)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 7)
    rng = random.Random(2)
    rows = [(n, [rng.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(4)]) for n in range(300)]
    rows += [(1000, [1.0, 2.0]), (1001, [0.5, -1.0]), (1010, [0.5, 0.5]), rows[10], (20, [0.7] * 4), (21, [0.7] * 4), (None, [0.1] * 4), (2000, None),
             (2010, [0.1, None, 0.2, 0.3]), (2020, [0.1, float("nan"), 0.2, 0.3]), (2030, [float("inf")] * 4)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, rank string")
    found = vector_search.best_matches(frame, F.col("vec_id") % 10 == 0).collect()

    usable = {(n, *(math.floor(256 * x) for x in v)) for n, v in rows
              if n is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for own in usable:
        query, *vector = own
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other[1:], strict=True)), other[0]) for other in usable
                            if other != own and len(other) == len(own))
            expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.best_matches(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_blocks_and_trees_meet_without_passing_the_driver(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 20)
    frame = spark.createDataFrame([(n, [n % 7 / 8, n % 11 / 16]) for n in range(200)], "vec_id long, embedding array<double>")
    found = vector_search.best_matches(frame, F.col("vec_id") % 10 == 0)
    assert found.count() == 100
    capsys.readouterr()
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_trees_find_the_smallest_ids_of_many_copies(monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    for largest in (3, 300, 2 ** 22):
        vectors = rng.integers(-largest, largest, (400, 3))
        vectors[rng.permutation(400)[:150]] = vectors[0]
        ids, rows = rng.permutation(400), np.arange(400)
        asked = vector_search.Queries(5, rows[:60], ids[:60], vectors[:60].astype(float), np.full(60, -np.inf))
        for part in (slice(0, 250), slice(250, 400)):
            stored = vector_search.BallTree(rows[part], ids[part], vectors[part], 5).pack(0)
            vector_search.BallTree.unpack(*stored[1:]).search(asked)
        expected = [(q, *match) for q in range(60)
                    for match in sorted((-int(vectors[q] @ vectors[n]), int(ids[n])) for n in rows if n != q)[:5]]
        assert list(map(tuple, asked.found.T.tolist())) == expected
