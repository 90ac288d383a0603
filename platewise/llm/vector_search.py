"""Exact nearest vectors by inner product, with ball trees over shards of the data.

Vectors are dealt over shards of bounded size, each with a ball tree.  For a
query no vector in a ball can score more than its centre's inner product plus
the query's length times the radius.  Queries go through a tree in blocks: each
ball is opened only for the queries whose bound reaches their k-th best score so
far.  A first pass over one shard gives every query such a score; the other
shards start from it, and a task carries it on from shard to shard.

Every block of queries meets every tree.  These pairs are formed where they are
searched, from a few blocks and the stored trees; they are never shuffled or
broadcast, as their number grows with the square of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.support import slices, stored, table

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
TASK_BLOCKS = 4
LEAF_ROWS = 256
SCALE = 256
EXACT_IN_SINGLE = 2 ** 24
TREE = "shard int, size int, rows binary, ids binary, kind string, vectors binary, centres binary, radii binary, spans binary"
BLOCK = "block int, size int, query_rows binary, query_ids binary, query_kind string, queries binary, least binary"
FOUND = "query_row long, query_id long, vec_id long, score long"


def whole_components(embedding: Column) -> Column:
    """Components as whole numbers, floor(SCALE * x); null if the vector or a component is null or not finite."""
    doubles = embedding.cast("array<double>")
    usable = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * SCALE)))


def packed(vectors: np.ndarray) -> tuple[str, bytes]:
    """Whole numbers in the smallest type that holds them all: its name and the bytes."""
    kind = np.result_type(np.min_scalar_type(vectors.min(initial=0)), np.min_scalar_type(vectors.max(initial=0)))
    return kind.str, vectors.astype(kind).tobytes()


def unpacked(kind: str, vectors: bytes, size: int, rows: int) -> np.ndarray:
    return np.frombuffer(vectors, kind).reshape(rows, size).astype(float)


def grouped_vectors(group: pa.Table) -> np.ndarray:
    """The vectors of a group of rows, all of one length, as a matrix."""
    return np.concatenate([part.flatten().to_numpy() for part in group["vector"].chunks]).reshape(
        group.num_rows, group["size"][0].as_py())


def places_in_group(groups: np.ndarray) -> np.ndarray:
    """The place of each entry, from 0, among the equal ones of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


class Queries:
    """A block of queries, with the k best matches of each so far and the least score that can still join them."""

    def __init__(self, k: int, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray):
        self.k, self.rows, self.ids, self.vectors, self.least = k, rows, ids, vectors, least.copy()
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.found = np.empty((3, 0), np.int64)
        self.waiting: list[np.ndarray] = []

    def compare(self, asked: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score some of the queries with a few vectors; none is matched with its own row."""
        scores = self.vectors[asked].astype(vectors.dtype, copy=False) @ vectors.T
        new = np.isneginf(self.least[asked])
        if len(ids) > self.k and new.any():
            # One of the k + 1 best may be the query's own row; the k others reach the last of them.
            self.least[asked[new]] = np.partition(scores[new], -self.k - 1, axis=1)[:, -self.k - 1]
        good = np.flatnonzero(scores >= self.least[asked].astype(scores.dtype)[:, None])
        query, other = asked[good // len(ids)], good % len(ids)
        match = np.array([query, -scores.ravel()[good].astype(np.int64), ids[other]])
        self.waiting.append(match[:, self.rows[query] != rows[other]])
        if sum(part.shape[1] for part in self.waiting) > 4 * self.k * len(self.ids):
            self.settle()

    def settle(self) -> None:
        """Keep the k best matches of each query, ties to the smaller id."""
        found = np.concatenate([self.found, *self.waiting], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        places = places_in_group(found[0])
        last = found[:, places == self.k - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], -last[1])
        self.found, self.waiting = found[:, places < self.k], []


class BallTree:
    """Vectors in leaf order, and of each ball its centre, radius, span of rows and first child.

    Equal vectors score the same with every query, so of each only the k + 1
    smallest ids can be among a query's k best besides its own row; a tree
    holds no more of them.
    """

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, same))
        order = order[places_in_group(same[order]) <= k]
        self.spans, centres, radii = [(0, len(order), 0)], [], []
        node = 0
        while node < len(self.spans):
            start, end, _ = self.spans[node]
            own = vectors[order[start:end]].astype(float)
            centres.append(own.mean(axis=0))
            distances = np.linalg.norm(own - centres[-1], axis=1)
            radii.append(distances.max())
            if end - start > LEAF_ROWS and radii[-1] > 0:
                middle = (end - start) // 2
                widest = np.argmax(own.var(axis=0))
                order[start:end] = order[start:end][np.argpartition(own[:, widest], middle)]
                self.spans[node] = (start, end, len(self.spans))
                self.spans += [(start, start + middle, 0), (start + middle, end, 0)]
            node += 1
        self.rows, self.ids, self.vectors = rows[order], ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def pack(self, shard: int) -> list:
        """One row of TREE."""
        return [shard, self.vectors.shape[1], self.rows.tobytes(), self.ids.tobytes(), *packed(self.vectors),
                self.centres.tobytes(), self.radii.tobytes(), np.array(self.spans).tobytes()]

    @classmethod
    def unpack(cls, size: int, rows: bytes, ids: bytes, kind: str, vectors: bytes, centres: bytes, radii: bytes,
               spans: bytes) -> BallTree:
        tree = cls.__new__(cls)
        tree.rows, tree.ids, tree.radii = np.frombuffer(rows, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(radii)
        tree.vectors = unpacked(kind, vectors, size, len(tree.ids))
        tree.centres = np.frombuffer(centres).reshape(len(tree.radii), size)
        tree.spans = np.frombuffer(spans, np.int64).reshape(-1, 3).tolist()
        return tree

    def search(self, queries: Queries) -> None:
        """Add this tree's vectors to the best matches of the queries."""
        reach = np.outer(np.linalg.norm(self.centres, axis=1) + self.radii, queries.lengths)
        bounds = self.centres @ queries.vectors.T + np.outer(self.radii, queries.lengths) + 1e-9 * (1 + reach)
        # No partial sum of a score exceeds the product of the lengths, so small ones are exact in single precision.
        single = reach[0].max() < EXACT_IN_SINGLE
        vectors = self.vectors.astype(np.float32) if single else self.vectors
        balls = [(0, np.arange(len(queries.ids)))]
        while balls:
            node, asked = balls.pop()
            asked = asked[bounds[node, asked] >= queries.least[asked]]
            start, end, child = self.spans[node]
            if len(asked) and child:
                balls += [(child, asked), (child + 1, asked)]
            elif len(asked):
                queries.compare(asked, self.rows[start:end], self.ids[start:end], vectors[start:end])
        queries.settle()


def _search_pairs(k: int):
    """Search pairs of a block of queries and a tree; a task's trees share what they find for a block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[tuple[int, int], Queries] = {}
        for columns in slices(batches, 1):
            block, rows, ids, kind, vectors, least, size, *tree = (column[0] for column in columns)
            if (block, size) not in blocks:
                rows, ids = np.frombuffer(rows, np.int64), np.frombuffer(ids, np.int64)
                blocks[block, size] = Queries(k, rows, ids, unpacked(kind, vectors, size, len(ids)), np.frombuffer(least))
            BallTree.unpack(size, *tree).search(blocks[block, size])
        for queries in blocks.values():
            query, score, other = queries.found
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                queries.rows[query], queries.ids[query], other, -score)], ["query_row", "query_id", "vec_id", "score"])
    return search


def _one_row(values: list, schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array([value], kinds[kind]) for value, (name, kind) in zip(values, fields, strict=True)})


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all rows but its own: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``embedding``.  Ties go to the smaller
    vec_id.  Rows without a vec_id, or whose vector is null or has null or
    non-finite components, take no part.  Rows with equal vec_id and whole
    components count once; different vectors under one vec_id are rows of their
    own, each searched for and found under that vec_id.  Vectors meet only
    others of their length.  Scores are exact up to 2^53.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), whole_components(F.col("embedding")).alias("vector"))
    whole = stored(whole.where("vec_id IS NOT NULL AND vector IS NOT NULL").distinct().withColumns(
        {"size": F.size("vector"), "row": F.monotonically_increasing_id()}), "whole-vectors")
    shards = max(1, -(-whole.count() // SHARD_ROWS))

    def build(group: pa.Table) -> pa.Table:
        tree = BallTree(group["row"].to_numpy(), group["vec_id"].to_numpy(), grouped_vectors(group), k)
        return _one_row(tree.pack(group["shard"][0].as_py()), TREE)

    def pack(group: pa.Table) -> pa.Table:
        columns = [group[name].to_numpy().tobytes() for name in ("row", "vec_id", "least")]
        return _one_row([group["block"][0].as_py(), group["size"][0].as_py(), *columns[:2],
                         *packed(grouped_vectors(group)), columns[2]], BLOCK)

    dealt = whole.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    trees = stored(dealt.groupBy("shard", "size").applyInArrow(build, TREE), "ball-trees")

    queries = whole.where(is_query)
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int"))

    def searched(queries: DataFrame, trees: DataFrame) -> DataFrame:
        asked = stored(queries.groupBy("size", "block").applyInArrow(pack, BLOCK), "query-blocks")
        # Each task keeps its blocks in memory and reads a part of the trees.
        asked = asked.repartition(-(-blocks // TASK_BLOCKS)).hint("shuffle_replicate_nl")
        pairs = trees.join(asked, "size").select(
            "block", "query_rows", "query_ids", "query_kind", "queries", "least", "size", "rows", "ids", "kind", "vectors",
            "centres", "radii", "spans")
        return pairs.mapInArrow(_search_pairs(k), FOUND)

    found = stored(searched(queries.withColumn("least", F.lit(float("-inf"))), trees.where("shard = 0")), "first-matches")
    if shards > 1:
        reached = found.groupBy("query_row").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("least"))
        started = queries.join(reached, queries["row"] == reached["query_row"], "left").drop("query_row")
        found = found.union(searched(started.fillna(float("-inf"), ["least"]), trees.where("shard > 0")))
    ranked = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth vec_id."""
    return best_matches(table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
