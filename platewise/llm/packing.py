"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are then placed by length.  Those above a third of the capacity go at most two
to a sequence: from the longest down, each is matched with the longest other
one that still fits.  Shorter pieces fill the tightest gap that holds them.

The placement depends only on how many pieces have each length, and a sequence
of 4096 tokens has no more than 4096 lengths.  So a small plan is made from
that histogram, and every piece finds its own place by its length and its
number among the pieces of that length, without sorting or gathering them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.bpe import TEXTS_AT_ONCE, encoder, read_vocabulary
from platewise.llm.support import slices, stored, table, with_columns

CAPACITY = 4096
END_ID = 1
RANK_BITS = 48

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>, "
          "part int, number long")


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece of each tokenized text, numbered per task and length.

    A null text counts as empty: a single end token.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(vocabulary), TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for doc_ids, texts in slices(batches, TEXTS_AT_ONCE):
            rows = []
            for doc_id, ids in zip(doc_ids, coder.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    number = seen.get(length, 0)
                    seen[length] = number + 1
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own),
                                 np.frombuffer(own, "<i4") if with_ids else None, part, number))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(),
                     pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(values), kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                [name.split()[0] for name in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Plan:
    """Where the pieces of each length go, made from their counts.

    ``steps`` holds (length, number of the first piece, first sequence, pieces
    per sequence, offset): consecutive pieces of a length fill consecutive
    sequences.  Each step uses up a length or a set of equal gaps, so there are
    only a few times as many steps as lengths.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.left = capacity, dict(counts)
        self.placed = dict.fromkeys(counts, 0)
        self.steps: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}
        self._match_large([n for n in counts if 3 * n > capacity])
        for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
            self._fill(length)

    def _place(self, length: int, first: int, sequences: int, each: int, gap: int) -> None:
        """Put ``each`` pieces into every one of some sequences that have this gap."""
        self.steps.append((length, self.placed[length], first, each, self.capacity - gap))
        self.placed[length] += sequences * each
        self.left[length] -= sequences * each

    def _leave(self, gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in self.open:
                insort(self.gaps, gap)
            self.open.setdefault(gap, []).append((first, sequences))

    def _new(self, sequences: int) -> int:
        first = self.sequences
        self.sequences += sequences
        return first

    def _match_large(self, lengths: list[int]) -> None:
        lengths = sorted(lengths)
        while lengths:
            longest = lengths[-1]
            if not self.left[longest]:
                lengths.pop()
                continue
            at = bisect_right(lengths, self.capacity - longest) - 1
            while at >= 0 and self.left[lengths[at]] < (2 if lengths[at] == longest else 1):
                if not self.left[lengths[at]]:
                    lengths.pop(at)
                at -= 1
            if at < 0:
                count = self.left[longest]
                if 2 * longest <= self.capacity:
                    count = 1
                first = self._new(count)
                self._place(longest, first, count, 1, self.capacity)
                self._leave(self.capacity - longest, first, count)
                continue
            other = lengths[at]
            if other == longest:
                count = self.left[longest] // 2
                first = self._new(count)
                self._place(longest, first, count, 2, self.capacity)
            else:
                count = min(self.left[longest], self.left[other])
                first = self._new(count)
                self._place(longest, first, count, 1, self.capacity)
                self._place(other, first, count, 1, self.capacity - longest)
            self._leave(self.capacity - longest - other, first, count)

    def _fill(self, length: int) -> None:
        while self.left[length]:
            at = bisect_left(self.gaps, length)
            if at == len(self.gaps):
                each = self.capacity // length
                self._leave(self.capacity, self._new(-(-self.left[length] // each)), -(-self.left[length] // each))
                continue
            gap = self.gaps[at]
            first, sequences = self.open[gap].pop()
            if not self.open[gap]:
                del self.open[gap], self.gaps[at]
            each = gap // length
            full = min(sequences, self.left[length] // each)
            if full:
                self._place(length, first, full, each, gap)
                self._leave(gap - each * length, first, full)
            rest = self.left[length]
            if full < sequences and rest:
                self._place(length, first + full, 1, rest, gap)
                self._leave(gap - rest * length, first + full, 1)
                full += 1
            self._leave(gap, first + full, sequences - full)

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Steps sorted by length and piece number, with that pair as one search key."""
        steps = np.array(sorted(self.steps), np.int64).reshape(-1, 5)
        return (steps[:, 0] << RANK_BITS) + steps[:, 1], steps


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """A sequence and an offset in it for every piece of every document.

    Returns doc_id, piece, start, length, ids_crc32, token_ids (null unless
    ``with_ids``), sequence_id and offset.  Sequences are filled from 0 without
    gaps.  Repeated rows are packed as often as they occur; an empty table
    gives no sequences.
    """
    pieces = stored(cut_documents(docs, vocabulary, capacity, with_ids), "pieces")
    counts = stored(pieces.groupBy("part", "length").count(), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")),
                    "piece-firsts")
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    keys, steps = Plan(histogram, capacity).arrays()

    def place() -> object:
        def find(lengths: list[int], numbers: list[int]) -> list[list]:
            length, number = np.array(lengths, np.int64), np.array(numbers, np.int64)
            step = steps[np.searchsorted(keys, (length << RANK_BITS) + number, "right") - 1]
            sequence, nth = np.divmod(number - step[:, 1], step[:, 3])
            return [step[:, 2] + sequence, step[:, 4] + nth * length]
        return find

    numbered = pieces.join(firsts, ["part", "length"]).withColumn("number", F.col("number") + F.col("first"))
    return with_columns(numbered, ["length", "number"], "sequence_id long, offset long", place).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "token_ids", "sequence_id", "offset")


def packed_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return pack_documents(table(spark, base, "documents"), read_vocabulary()).drop("token_ids")
