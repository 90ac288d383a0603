"""Near-duplicate vectors against all pairs."""

import numpy as np

from platewise.llm.vector_duplicates import near_duplicate_vectors


def all_pairs(rows, least=0.95):
    """Number of links and smallest vec_id per row."""
    vectors = np.zeros((len(rows), 8))
    for k, (_, vector, _) in enumerate(rows):
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            vectors[k, :len(vector)] = vector
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = vectors / np.where(lengths > 0, lengths, 1)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    reach = linked | np.eye(len(rows), dtype=bool)
    while (wider := (reach.astype(int) @ reach) > 0).sum() > reach.sum():
        reach = wider
    ids = [row[0] for row in rows]
    return sorted((ids[k], int(linked[k].sum()), min(ids[j] for j in np.flatnonzero(reach[k]))) for k in range(len(rows)))


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    seeds = rng.normal(size=(150, 8))
    near = seeds[:30].repeat(4, axis=0) + rng.normal(size=(120, 8)) * 0.12
    crowd = seeds[40] + rng.normal(size=(150, 8)) * 0.05
    vectors = np.concatenate([seeds, near, crowd, seeds[:20], seeds[:5] * 3])
    rows = [(1000 - k, vector.tolist(), k) for k, vector in enumerate(vectors)]
    rows += [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [None] * 8, 1), (2003, [float("nan")] * 8, 1), (2004, [], 1),
             (2005, [1.0], None), (2006, [2.0, 0.0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    found = near_duplicate_vectors(frame, shard_rows=64).collect()
    expected = all_pairs(rows)
    got = sorted((row.vec_id, row.n_links, row.component_id) for row in found)
    assert len(got) == len(expected)
    assert sum(row[1] for row in got) >= 0.95 * sum(row[1] for row in expected)
    assert all(row[1] <= other[1] for row, other in zip(got, expected, strict=True))
    assert np.mean([row == other for row, other in zip(got, expected, strict=True)]) > 0.9
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(empty).collect() == []
    single = spark.createDataFrame([(None, [1.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    assert {(row.vec_id, row.n_links, row.component_id) for row in near_duplicate_vectors(single).collect()} == {(None, 1, 3), (3, 1, 3)}
