"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are numbered and dealt over shards.  A shard keeps vertical
bitmaps: for each (position, turn) the bitset of its conversations that have
this turn there.  A depth-first walk intersects the bitset of a node with the
bitmaps of the next turns, which gives the children; set bits count members.
A node is known by a 126-bit sum of hashes of its turns, so nodes of different
shards that stand for the same turns add up.

Very long conversations are walked in blocks of positions, so a task holds at
most SHARD_CONVERSATIONS x BLOCK_TURNS turns, and no texts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.support import slices, stored
from platewise.operators.sequences import sequence_running

SHARD_CONVERSATIONS = 4096
BLOCK_TURNS = 1024
IDS_AT_ONCE = 256
HASH_BITS = (1 << 63) - 1
NODE = ("shard int, block int, place long, span long, path1 long, path2 long, above1 long, above2 long, depth long, "
        "n_convs long, first long, size long, ended array<long>, passing array<long>")
NODE_KINDS = [pa.int32(), pa.int32(), *[pa.int64()] * 10, pa.list_(pa.int64()), pa.list_(pa.int64())]


def _positive(number: Column) -> Column:
    return number.bitwiseAND(F.lit(HASH_BITS))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 0, ``size`` of the text in UTF-8 and two hashes of each turn, without its text.

    Turns are ordered by ``turn``, null first; ties by role, then by the first
    32 characters of the text, then by hash.  Null roles and texts count as
    empty.  Rows without a conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"),
        F.xxhash64(F.lit(1), role, text).alias("turn1"), F.xxhash64(F.lit(2), role, text).alias("turn2"), F.octet_length(text).cast("long").alias("size"),
        F.lit(1).cast("long").alias("one"))
    counted = sequence_running(slim, ["conv_id"], ["turn", "role", "start", "turn1", "turn2"], "one")
    return counted.select("conv_id", (F.col("__running") - 1).alias("position"), "size", "turn1", "turn2")


def _bits(bitset: int) -> list[int]:
    """Numbers of the set bits, ascending."""
    if bitset & (bitset - 1) == 0:
        return [bitset.bit_length() - 1] if bitset else []
    data = np.frombuffer(bitset.to_bytes(-(-bitset.bit_length() // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


def _walk(begin: int, end: int, members: dict[str, list], turns: dict[str, list]) -> list[tuple]:
    """Nodes of one shard below depth ``begin`` down to ``end``, depth first, as rows of NODE after shard and block."""
    ids, lengths = members["conv_id"], members["length"]
    bit_of = {one: bit for bit, one in enumerate(ids)}
    ended, groups, postings, turn_at = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for bit, length in enumerate(lengths):
        ended[length] |= 1 << bit
        groups[members["start1"][bit], members["start2"][bit]] |= 1 << bit
    for one, position, size, hash1, hash2 in zip(*turns.values(), strict=True):
        turn = (hash1, hash2, size)
        postings[position, turn] |= 1 << bit_of[one]
        turn_at[bit_of[one], position] = turn

    nodes, parents = [], []
    waiting = [(group, begin, start, (0, 0), -1, 0) for start, group in groups.items()]
    while waiting:
        group, depth, path, above, parent, size = waiting.pop()
        done = group & ended[depth]
        going = group ^ done
        node = parent
        if depth > begin or begin == 0:
            node = len(nodes)
            parents.append(parent)
            nodes.append([node, 1, *path, *above, depth, group.bit_count(), ids[(group & -group).bit_length() - 1], size,
                          [ids[bit] for bit in _bits(done)],
                          [ids[bit] for bit in _bits(going)] if depth == end else []])
        while going and depth < end:
            turn = turn_at[(going & -going).bit_length() - 1, depth]
            child = going & postings[depth, turn]
            going ^= child
            below = ((path[0] + turn[0]) & HASH_BITS, (path[1] + turn[1]) & HASH_BITS)
            waiting.append((child, depth + 1, below, path, node, turn[2]))
    for node in range(len(nodes) - 1, -1, -1):
        if parents[node] >= 0:
            nodes[parents[node]][1] += nodes[node][1]
    return nodes


def _shard_walk(block_turns: int):
    """Function from the conversations and turns of one shard and block of positions to its nodes."""
    def nodes(key: tuple, members: pa.Table, turns: pa.Table) -> pa.Table:
        shard, block = (value.as_py() for value in key)
        members = members.sort_by("conv_id").select(["conv_id", "length", "start1", "start2"])
        turns = turns.select(["conv_id", "position", "size", "hash1", "hash2"])
        found = _walk(block * block_turns, (block + 1) * block_turns, members.to_pydict(), turns.to_pydict())
        rows = [(shard, block, *node) for node in found]
        return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(NODE_KINDS)],
                        [field.split()[0] for field in NODE.split(", ")])
    return nodes


def _subtree_sums(nodes: pa.Table, values: pa.Table) -> pa.Table:
    """Sums of the conversations' values over the members of each node of one shard and block."""
    nodes, values = nodes.sort_by("place"), values.sort_by("conv_id")
    leaving = nodes["leaving"].combine_chunks()
    ends = np.cumsum([0, *(len(part) for part in leaving)])
    rows = np.searchsorted(values["conv_id"].to_numpy(), leaving.flatten().to_numpy(zero_copy_only=False))
    places = np.arange(nodes.num_rows)
    found = [nodes["path1"], nodes["path2"]]
    for name in ("owned", "leaves"):
        sums = np.concatenate([[0], np.cumsum(values[name].to_numpy()[rows])]).astype(np.int64)
        found.append(pa.array(sums[ends[places + nodes["span"].to_numpy()]] - sums[ends[places]]))
    return pa.table(found, ["path1", "path2", "owned", "leaves"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over its comma-joined ids, from rows in order of node and id."""
    names, current, digest = ["path1", "path2", "ends_sha256"], None, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], kinds[k]) for k in range(3)], names)

    for path1, path2, ids in slices(batches):
        done = []
        for node, part in zip(zip(path1, path2, strict=True), ids, strict=True):
            if node == current:
                digest.update(b",")
            else:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(",".join(map(str, part)).encode())
        yield rows(done)
    if current:
        yield rows([(*current, digest.hexdigest())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD_CONVERSATIONS, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has the columns of ``numbered_turns``; ``conversations`` may name
    further ``conv_id`` values, of conversations without turns.  ``conv_id`` is
    the smallest member, so (conv_id, depth) names a node.  ``saved_tokens``
    counts bytes of text that members of a subtree share and need only once.
    An empty table has no nodes.

    A node's smallest member owns it.  What a subtree holds is then a sum over
    its members of what each owns, without the owner's nodes further up.
    """
    ids = turns.select("conv_id", F.lit(1).cast("long").alias("turns"))
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0)))
    lengths = ids.groupBy("conv_id").agg(F.sum("turns").alias("length")).select(
        "conv_id", "length", F.lit(0).alias("all"), F.lit(1).cast("long").alias("one"))
    shard = F.floor((F.col("__running") - 1) / shard_conversations).cast("int")
    members = stored(sequence_running(lengths, ["all"], ["conv_id"], "one").select(
        "conv_id", "length", shard.alias("shard")), "trie-members")

    hashed = turns.select("conv_id", "position", "size", F.floor(F.col("position") / block_turns).cast("int").alias("block"),
                          *(_positive(F.xxhash64(F.lit(k), "position", f"turn{k}")).alias(f"hash{k}") for k in (1, 2)))
    hashed = stored(hashed.join(members.select("conv_id", "shard"), "conv_id"), "trie-turns")
    # Hash of all turns before each later block of a long conversation.
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    long_ones = members.where(F.col("length") > block_turns).select("conv_id")
    sums = hashed.join(long_ones, "conv_id").groupBy("conv_id", "block").agg(
        *(F.sum(F.col(f"hash{k}").cast("decimal(38,0)")).alias(f"sum{k}") for k in (1, 2)))
    starts = sums.select("conv_id", (F.col("block") + 1).alias("block"), *(
        (F.sum(f"sum{k}").over(before) % F.lit(Decimal(HASH_BITS + 1))).cast("long").alias(f"start{k}")
        for k in (1, 2)))
    last_block = F.greatest(F.lit(0), F.ceil(F.col("length") / block_turns) - 1).cast("int")
    present = stored(members.withColumn("block", F.explode(F.sequence(F.lit(0), last_block))).join(
        starts, ["conv_id", "block"], "left").fillna(0, ["start1", "start2"]), "trie-blocks")

    parts = stored(present.groupBy("shard", "block").cogroup(hashed.groupBy("shard", "block")).applyInArrow(
        _shard_walk(block_turns), NODE), "trie-parts")
    nodes = parts.groupBy("path1", "path2").agg(
        F.sum("n_convs").alias("n_convs"), F.min("first").alias("conv_id"), *(
            F.max(name).alias(name) for name in ("depth", "above1", "above2", "size")))
    nodes = stored(nodes.withColumn("shared", (F.col("n_convs") - 1) * F.col("size")), "trie-nodes")

    below = nodes.where("depth > 0")
    children = below.groupBy(F.col("above1").alias("path1"), F.col("above2").alias("path2")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("path1").alias("above1"), F.col("path2").alias("above2"), F.col("conv_id").alias("parent_conv_id"))
    named = below.join(parents, ["above1", "above2"]).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    named = sequence_running(named.join(children, ["path1", "path2"], "left").fillna(0, ["n_children"]),
                             ["conv_id"], ["depth"], "shared")

    owned = named.groupBy("conv_id").agg(F.sum("shared").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    values = present.select("shard", "block", "conv_id").join(owned, "conv_id", "left").fillna(0, ["owned", "leaves"])
    walked = parts.select("shard", "block", "place", "span", "path1", "path2", F.concat("ended", "passing").alias("leaving"))
    totals = walked.groupBy("shard", "block").cogroup(values.groupBy("shard", "block")).applyInArrow(
        _subtree_sums, "path1 long, path2 long, owned long, leaves long").groupBy("path1", "path2").agg(
        F.sum("owned").alias("owned"), F.sum("leaves").alias("n_leaves"))

    pieces = F.transform(F.sequence(F.lit(1), F.size("ended"), F.lit(IDS_AT_ONCE)), lambda at: F.slice("ended", at, IDS_AT_ONCE))
    ends = parts.where(F.size("ended") > 0).select("path1", "path2", F.explode(pieces).alias("ids"))
    # The hash reads ids in order, so one task reads those of a node, a few at a time.
    ends = ends.repartition("path1", "path2").sortWithinPartitions("path1", "path2", F.col("ids")[0]).mapInArrow(
        _hash_ids, "path1 long, path2 long, ends_sha256 string")
    return named.join(totals, ["path1", "path2"]).join(ends, ["path1", "path2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("owned") - (F.col("__running") - F.col("shared"))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
