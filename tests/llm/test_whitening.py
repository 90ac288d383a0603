"""Whitened vectors against numpy on small rows."""

import numpy as np
from pyspark.sql import functions as F

from platewise.llm.whitening import whiten, whole_numbers


def whole(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    return frame.select("vec_id", whole_numbers(F.col("embedding")).alias("whole"))


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 5)).astype(np.float32) * [1, 2, 3, 4, 5]
    rows = [(k % 290, row.tolist(), "x") for k, row in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 5, "x"), (903, [float("inf")] * 5, "x"),
           (904, [1.0], None)]
    found = whiten(whole(spark, rows + odd), 3).orderBy("vec_id", "deviation", "component").collect()
    x = np.floor(64 * np.float32(vectors).astype(float)).astype(int) + 1_000_000
    centred = x - x.sum(axis=0) / len(x)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, :1:-1] / np.sqrt(variances[:1:-1])
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    order = sorted(range(300), key=lambda k: (k % 290, deviation[k]))
    got = np.array([row.whitened for row in found]).reshape(300, 3)
    got *= np.sign((got * expected[order]).sum(axis=0))
    assert np.abs(got - expected[order]).max() < 1e-9
    assert [int(row.deviation) for row in found[::3]] == deviation[order].tolist()
    assert np.allclose([row.explained for row in found[:3]], variances[:1:-1] / variances.sum())
    assert found[0].n == 300 and found[0].identity_error < 1e-9


def test_vectors_without_variance(spark):
    found = whiten(whole(spark, [(1, [1.0, 2.0], "x"), (2, [1.0, 4.0], "x")])).orderBy("vec_id", "component").collect()
    assert [(row.component, row.whitened is None) for row in found] == [(1, False), (2, True)] * 2
    assert abs(abs(found[0].whitened) - 1) < 1e-9 and found[0].whitened == -found[2].whitened
    same = whiten(whole(spark, [(1, [1.0, 2.0], "x"), (None, [1.0, 2.0], "x")])).collect()
    assert len(same) == 4 and all(row.whitened is None and row.deviation == 0 for row in same)


def test_no_vectors(spark):
    assert whiten(whole(spark, [])).collect() == []
    assert whiten(whole(spark, [(1, None, "x"), (2, [], "x")])).collect() == []
