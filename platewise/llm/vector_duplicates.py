"""Near-duplicate embeddings by cosine, found with a flat neighbour graph.

Distinct vectors are dealt over clusters, each to the few nearest ones, so
clusters overlap.  In each shard of a cluster every vector gets links to close
vectors that lie in different directions (robust pruning), and the lists that a
vector has from several shards are united.  A greedy search walks these links
from the shard's medoid towards each vector; from there the search expands
over all links between vectors within the wanted cosine.  Every reported pair
has its cosine computed in double precision.

A sample of vectors is compared with all others to measure the recall.  If it
is too low, the search is repeated with more overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.support import slices, stored, table

LEAST_COSINE = 0.95
SHARD_ROWS = 2048
SAMPLE_ROWS = 20_000
MOST_CLUSTERS = 1024
DEGREE = 24
CANDIDATES = 96
SPREAD = 1.2
BEAM = 16
AUDITED = 2048
LEAST_RECALL = 0.95
BLOCK_ROWS = 256
PAIRS_AT_ONCE = 1 << 18
EDGES_AT_ONCE = 1 << 13


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``: the vector in double precision, scaled to length one.

    Null if it is null, empty or zero, or has a null or non-finite entry.
    Dividing by the largest entry first keeps squares within range.
    """
    doubles = F.col("embedding").cast("array<double>")
    usable = (F.size(doubles) > 0) & F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable &= F.exists(doubles, lambda x: x != 0)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["unit"]
            known = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
            if len(known):
                rows = column.take(pa.array(known))
                sizes, entries = np.diff(rows.offsets.to_numpy()), rows.flatten().to_numpy()
                starts = np.cumsum(sizes) - sizes
                entries = entries / np.repeat(np.maximum.reduceat(np.abs(entries), starts), sizes)
                entries /= np.repeat(np.sqrt(np.add.reduceat(entries * entries, starts)), sizes)
                ends = np.zeros(batch.num_rows + 1, np.int32)
                ends[known + 1] = sizes
                column = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(entries),
                                                  mask=column.is_null())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], column], ["vec_id", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), F.when(usable, doubles).alias("unit")).mapInArrow(
        scale, "vec_id long, unit array<double>")


def fit_centres(sample: np.ndarray, clusters: int, rounds: int = 6) -> np.ndarray:
    """Unit centres of clusters of unit vectors, starting from evenly chosen ones."""
    centres = sample[np.linspace(0, len(sample) - 1, min(clusters, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return centres


def pruned_links(vectors: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Links of each unit vector to close ones, ``degree`` at most, -1 for none.

    A candidate is left out if a closer one already linked is nearer to it by
    the factor SPREAD: a walk can reach it from there.
    """
    count = len(vectors)
    wide = min(CANDIDATES, count - 1)
    links = np.full((count, degree), -1, np.int64)
    if wide < 1:
        return links
    for start in range(0, count, BLOCK_ROWS):
        own = np.arange(start, min(start + BLOCK_ROWS, count))
        cosines = vectors[own] @ vectors.T
        cosines[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-cosines, wide - 1, axis=1)[:, :wide]
        order = np.argsort(-np.take_along_axis(cosines, near, axis=1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, axis=1)
        away = np.maximum(2 - 2 * np.take_along_axis(cosines, near, axis=1), 0)
        between = np.maximum(2 - 2 * np.einsum("ijk,ilk->ijl", vectors[near], vectors[near], optimize=True), 0)
        open_ones = np.ones(near.shape, bool)
        rows = np.arange(len(own))
        for slot in range(degree):
            some = open_ones.any(axis=1)
            if not some.any():
                break
            pick = open_ones.argmax(axis=1)
            links[own[some], slot] = near[rows[some], pick[some]]
            open_ones &= SPREAD ** 2 * between[rows, pick] > away
            open_ones[rows, pick] = False
    return links


class Links:
    """Link lists of a shard's vectors, both ways, as one flat array."""

    def __init__(self, count: int, sources: np.ndarray, targets: np.ndarray):
        pairs = np.unique(np.concatenate([sources * count + targets, targets * count + sources]))
        self.targets = pairs % count
        self.ends = np.searchsorted(pairs, np.arange(count + 1) * count)

    def of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of some nodes: the place in ``nodes`` that each belongs to, and where it leads."""
        starts, sizes = self.ends[nodes], self.ends[nodes + 1] - self.ends[nodes]
        owners = np.repeat(np.arange(len(nodes)), sizes)
        return owners, self.targets[np.arange(len(owners)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _scores(queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Cosines of (query, node) pairs."""
    found = np.empty(len(rows))
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        found[part] = np.einsum("ij,ij->i", queries[rows[part]], vectors[nodes[part]])
    return found


def search_range(queries: np.ndarray, vectors: np.ndarray, links: Links, starts: np.ndarray, medoid: int,
                 least: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with a cosine of at least ``least`` that a walk over the links finds.

    All queries walk together: each opens its closest unopened node until its
    ``beam`` best are open.  Then what is in range opens its links in turn, as
    does the query's own node, which ``starts`` gives (-1 if it is not here).
    """
    count, seen = len(queries), np.zeros((len(queries), len(vectors)), bool)
    every = np.arange(count)

    def meet(rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes that these queries have not met yet, each once, with their cosines, in order of the query."""
        new = ~seen[rows, nodes]
        places = np.unique(rows[new] * len(vectors) + nodes[new])
        rows, nodes = places // len(vectors), places % len(vectors)
        seen[rows, nodes] = True
        return rows, nodes, _scores(queries, rows, vectors, nodes)

    rows, nodes, found = meet(every, np.full(count, medoid))
    best, scores, opened = nodes[:, None], found[:, None], np.zeros((count, 1), bool)
    hits = [np.stack([rows, nodes], 1)[found >= least]]
    while not opened.all():
        active = np.flatnonzero(~opened.all(axis=1))
        pick = np.where(opened[active], -np.inf, scores[active]).argmax(axis=1)
        opened[active, pick] = True
        owners, nodes = links.of(best[active, pick])
        rows, nodes, found = meet(active[owners], nodes)
        hits.append(np.stack([rows, nodes], 1)[found >= least])
        sizes = np.bincount(rows, minlength=count)
        slots = best.shape[1] + np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        wider = ((0, 0), (0, int(sizes.max(initial=0))))
        best = np.pad(best, wider)
        scores, opened = np.pad(scores, wider, constant_values=-np.inf), np.pad(opened, wider, constant_values=True)
        best[rows, slots], scores[rows, slots], opened[rows, slots] = nodes, found, False
        keep = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        best, scores, opened = (np.take_along_axis(part, keep, axis=1) for part in (best, scores, opened))

    own = np.flatnonzero(starts >= 0)
    own = own[~seen[own, starts[own]]]
    rows, nodes, found = meet(own, starts[own])
    edge = np.concatenate([*hits, np.stack([rows, nodes], 1)])
    known = [edge]
    while len(edge):
        parts = []
        for part in np.array_split(edge, len(edge) // EDGES_AT_ONCE + 1):
            owners, nodes = links.of(part[:, 1])
            rows, nodes, found = meet(part[owners, 0], nodes)
            parts.append(np.stack([rows, nodes], 1)[found >= least])
        edge = np.concatenate(parts)
        known.append(edge)
    pairs = np.concatenate(known)
    return pairs[:, 0], pairs[:, 1]


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give what pairs connect one label, the smallest place; labels point to places with their own label."""
    while True:
        high, low = np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        if (high == low).all():
            return
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of an array column, padded with zeros to one width."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def _shard_links(width: int):
    """Function from the vectors of one shard to one row: them, and the links of each."""
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        vectors, nodes = _matrix(group["unit"], width), group["node"].to_numpy()
        home = np.array(group["home"].to_pylist(), bool)
        links = pruned_links(vectors)
        lists = [nodes[row[row >= 0]].tolist() for row in links]
        middle = int(np.argmax(vectors @ vectors.sum(axis=0)))
        return pa.table({"cluster": group["cluster"][:1], "part": group["part"][:1], "medoid": pa.array([middle], pa.int32()),
                         "nodes": pa.array([nodes], pa.list_(pa.int64())),
                         "copies": pa.array([group["copies"].to_numpy()], pa.list_(pa.int64())),
                         "asked": pa.array([nodes[home]], pa.list_(pa.int64())), "queries": [vectors[home].tobytes()],
                         "vectors": [vectors.tobytes()], "links": pa.array([lists], pa.list_(pa.list_(pa.int64())))})
    return build


def _search(width: int, least: float, beam: int):
    """Function from (queries, shard) rows to each query's number of links and to links that connect what was found."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in slices(batches, 1):
            asked, queries, medoid, nodes, copies, vectors, lists = (column[0] for column in columns)
            asked, nodes, copies = np.array(asked, np.int64), np.array(nodes), np.array(copies)
            queries = np.frombuffer(queries).reshape(-1, width)
            vectors = np.frombuffer(vectors).reshape(-1, width)
            sources = np.repeat([item["node"] for item in lists], [len(item["links"]) for item in lists]).astype(np.int64)
            targets = np.array([other for item in lists for other in item["links"]], np.int64)
            here = np.isin(targets, nodes)
            links = Links(len(nodes), np.searchsorted(nodes, sources[here]), np.searchsorted(nodes, targets[here]))
            places = np.searchsorted(nodes, asked).clip(max=len(nodes) - 1)
            own = np.where(nodes[places] == asked, places, -1)
            everyone = np.union1d(asked, nodes)
            labels, counts = np.arange(len(everyone)), np.zeros(len(asked), np.int64)
            for at in range(0, len(asked), BLOCK_ROWS):
                part = slice(at, at + BLOCK_ROWS)
                rows, found = search_range(queries[part], vectors, links, own[part], medoid, least, beam)
                others = nodes[found] != asked[at + rows]
                rows, found = rows[others] + at, found[others]
                np.add.at(counts, rows, copies[found])
                unite(labels, np.searchsorted(everyone, asked[rows]), np.searchsorted(everyone, nodes[found]))
            joined = np.flatnonzero(labels != np.arange(len(labels)))
            some = counts > 0
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([asked[some], everyone[joined]])),
                pa.array([*[None] * int(some.sum()), *everyone[labels[joined]].tolist()], pa.int64()),
                pa.array(np.concatenate([counts[some], np.zeros(len(joined), np.int64)]))], ["node", "other", "links"])
    return search


def _nearest_clusters(centres: np.ndarray, overlap: int):
    """Function that deals vectors to their ``overlap`` nearest clusters; the nearest is their home."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                order = np.argsort(-(_matrix(batch["unit"], centres.shape[1]) @ centres.T), axis=1, kind="stable")[:, :overlap]
                rows = pa.array(np.repeat(np.arange(batch.num_rows), order.shape[1]))
                home = np.tile(np.arange(order.shape[1]) == 0, batch.num_rows)
                yield pa.RecordBatch.from_arrays([*(batch[name].take(rows) for name in ("node", "copies", "unit")), pa.array(
                    order.ravel().astype(np.int32)), pa.array(home)], ["node", "copies", "unit", "cluster", "home"])
    return deal


def _find_links(distinct: DataFrame, centres: np.ndarray, least: float, overlap: int, beam: int, shard_rows: int) -> DataFrame:
    """Rows of (node, null, its number of links) and of (node, connected node, 0)."""
    width = centres.shape[1]
    dealt = stored(distinct.select("node", "copies", "unit").mapInArrow(
        _nearest_clusters(centres, overlap), "node long, copies long, unit array<double>, cluster int, home boolean"), "dealt-vectors")
    parts = [1] * len(centres)
    for cluster, rows in dealt.groupBy("cluster").count().collect():
        parts[cluster] = -(-rows // shard_rows)
    # A crowded cluster has several shards; its vectors are then looked up in all of them.
    of_cluster = F.element_at(F.array(*map(F.lit, parts)), F.col("cluster") + 1)
    split = dealt.withColumn("part", F.pmod(F.xxhash64("node"), of_cluster).cast("int"))
    shards = stored(split.repartition(sum(parts), "cluster", "part").groupBy("cluster", "part").applyInArrow(
        _shard_links(width), "cluster int, part int, medoid int, nodes array<long>, copies array<long>, "
        "asked array<long>, queries binary, vectors binary, links array<array<long>>"), "link-shards")

    lists = shards.select("cluster", "part", F.explode(F.arrays_zip("nodes", "links")).alias("of")).groupBy("of.nodes").agg(
        F.array_distinct(F.flatten(F.collect_list("of.links"))).alias("links"),
        F.collect_list(F.struct("cluster", "part")).alias("shards"))
    united = lists.select(F.explode("shards").alias("shard"), F.struct(F.col("nodes").alias("node"), "links").alias("list"))
    united = united.groupBy("shard.cluster", "shard.part").agg(F.collect_list("list").alias("lists"))
    graph = shards.select("cluster", "part", "medoid", "nodes", "copies", "vectors").join(united, ["cluster", "part"])
    queries = shards.where(F.size("asked") > 0).select("cluster", "asked", "queries", F.col("part").alias("block"), F.explode(
        F.sequence(F.lit(0), of_cluster - 1)).alias("part"))
    pairs = queries.join(graph, ["cluster", "part"]).repartition(sum(count * count for count in parts), "cluster", "part", "block")
    return stored(pairs.select("asked", "queries", "medoid", "nodes", "copies", "vectors", "lists").mapInArrow(
        _search(width, least, beam), "node long, other long, links long"), "found-links")


def _true_links(distinct: DataFrame, audited: DataFrame, width: int, least: float) -> int:
    """Links of some distinct vectors to all others, compared one by one; the vectors fit in a task."""
    asked = audited.select("node", "unit").toArrow()
    nodes, vectors = asked["node"].to_numpy(), _matrix(asked["unit"], width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = 0
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                near = _matrix(part["unit"], width) @ vectors.T >= least
                near &= part["node"].to_numpy()[:, None] != nodes
                total += int(near.sum(axis=1) @ part["copies"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["links"])

    found = distinct.select("node", "copies", "unit").mapInArrow(compare, "links long")
    return found.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, overlap: int = 3, beam: int = BEAM,
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall`` of every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows link if the cosine of
    their vectors is at least ``least``; exact copies link with each other.  A
    vector that is null, empty or zero, or has a null or non-finite entry, links
    with nothing and is its own component.  A shorter vector counts as padded
    with zeros.  Null and repeated vec_ids are rows like any other; a component's
    id is its smallest vec_id, null only if it has none.

    Cluster centres are fitted on about SAMPLE_ROWS distinct vectors.  ``recall``
    is the share of links found for about AUDITED distinct vectors; below
    LEAST_RECALL the search starts again with twice the overlap and beam.
    """
    rows = unit_vectors(vectors).select(
        "vec_id", "unit", F.xxhash64(F.lit(1), "unit").alias("key1"), F.xxhash64(F.lit(2), "unit").alias("key2"))
    rows = stored(rows, "unit-vectors")
    distinct = stored(rows.where("unit IS NOT NULL").groupBy("key1", "key2").agg(
        F.any_value("unit").alias("unit"), F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()), "distinct-vectors")
    count, width = distinct.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"), F.lit(1.0).alias("recall"))

    def some(share: float) -> DataFrame:
        """A repeatable sample of the distinct vectors."""
        return distinct.where(F.pmod("key1", F.lit(1 << 20)) < min(1.0, share / count) * (1 << 20))

    sample = _matrix(some(SAMPLE_ROWS).orderBy("key1", "key2").select("unit").toArrow()["unit"], width)
    clusters = min(MOST_CLUSTERS, -(-count * 2 // shard_rows))
    centres = fit_centres(sample, clusters) if len(sample) else np.eye(1, width)
    audited = stored(some(AUDITED), "audited-vectors")
    true_links = _true_links(distinct, audited, width, least)
    while True:
        found = _find_links(distinct, centres, least, overlap, beam, shard_rows)
        counts = found.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
        known = audited.join(counts, "node").agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]
        recall = min(1.0, known / true_links) if true_links else 1.0
        if recall >= LEAST_RECALL or (overlap >= len(centres) and beam >= shard_rows):
            break
        overlap, beam = 2 * overlap, 2 * beam

    linked = connected_components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = distinct.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "component").join(counts, "node", "left").select(
        "key1", "key2", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    grouped = rows.where("unit IS NOT NULL").join(classes, ["key1", "key2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("unit IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.union(alone).select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(
        F.col("component_id")).alias("kept"), F.lit(recall).alias("recall"))


def near_duplicate_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(table(spark, base, "embeddings"))
