"""Score texts with a word pair model learned from the whole corpus.

A word's probability depends on the word before it; absolute discounting smooths
the pair with the word's own frequency.

The model is a trie, dealt over shards by the first word of a pair: the words,
and below each the words that follow it with a quantised log-probability.  All
sorted parts of a level are Elias-Fano lists in one memory-mapped file, and a
follower is found by a successor search within the range of its word.  Totals of
a word lie in its shard; the frequencies of its followers lie in others, which
send them when the trie is built.

Texts travel to the model, not the model to the texts: each task sends the
word pairs of its documents to their shards in packed arrays, and only sums per
document come back.  A shard with very frequent words gets as many copies as
its share of the text needs.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.quality import is_held_out
from platewise.llm.succinct import EliasFano, expand, expand_sorted, open_arrays, pack_arrays, squeeze, squeeze_sorted
from platewise.llm.support import shuffles_dropped, slices, stored, table

END = b"\n"
DISCOUNT = 0.75
UNSEEN = 0.1
QUANTA = 4096
MIN_SHARDS = 32
SHARD_BYTES = 32 << 20
CHUNK_WORDS = 1_000_000
CHUNK_DOCS = 1 << 16
SHARD_WORDS = 3_000_000
FOLLOWER_SHIFT = np.uint64(16)  # The other 48 bits of a hash tell the followers in one shard apart.


class Places(dict):
    """Numbers new words in the order in which they turn up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


class Chunk:
    """Some documents as arrays: of each word its distinct word, and of these the hashes."""

    def __init__(self):
        self.places = Places({END: 0})
        self.texts: list[np.ndarray] = []
        self.docs: list[tuple] = []
        self.size = 0

    def add(self, text: str | None, *doc) -> None:
        words = (text or "").encode().lower().split()
        words.append(END)
        self.texts.append(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
        self.docs.append(doc)
        self.size += len(words)

    def events(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct words; per word of the texts the place of the one before it, its own, and its document."""
        hashes, places = np.unique(np.array([xxhash.xxh64_intdigest(word) for word in self.places], np.uint64),
                                   return_inverse=True)
        words = places[np.concatenate(self.texts)]
        before = np.concatenate([places[:1], words[:-1]])
        return hashes, before, words, np.repeat(np.arange(len(self.docs)), [len(text) for text in self.texts])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Rows of (text, ...) as chunks of bounded size."""
    chunk = Chunk()
    for columns in slices(batches):
        for row in zip(*columns, strict=True):
            chunk.add(*row)
            if chunk.size >= CHUNK_WORDS or len(chunk.docs) >= CHUNK_DOCS:
                yield chunk
                chunk = Chunk()
    if chunk.docs:
        yield chunk


def by_shard(hashes: np.ndarray, words: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Deal events, sorted by word, over shards: the shard, its words' hashes, events per word, and places of the events."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)[words]
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        own, sizes = np.unique(words[part], return_counts=True)
        yield int(shard[part[0]]), hashes[own], sizes, part


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([expand(data, kind) for data in column.to_pylist()])


def _by_home(hashes: np.ndarray, shards: int) -> dict[int, np.ndarray]:
    """Places of the hashes in each shard that has some, in their order."""
    homes = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(homes, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(homes[order])) + 1)
    return {int(homes[part[0]]): part for part in parts if len(part)}


def count_words(docs: DataFrame, shards: int) -> DataFrame:
    """Per shard its words and how often each occurs, and the words that follow each and how often, over all texts.

    ``sizes`` has the number of different followers of each word, ``places``
    where each of them stands among the ``followers`` of the shard.  A text's end
    comes before its first word, so a word occurs as often before others as in all.
    """
    fields = ["shard", "hashes", "sizes", "followers", "places", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, before, words, _ = chunk.events()
            pairs, counts = np.unique(before * len(hashes) + words, return_counts=True)
            before, words = np.divmod(pairs, len(hashes))
            rows = []
            for shard, own, sizes, part in by_shard(hashes, before, shards):
                followers, places = np.unique(words[part], return_inverse=True)
                rows.append((shard, squeeze(own), squeeze(sizes.astype("<u4")), squeeze(hashes[followers]),
                             squeeze(places.astype("<u4")), squeeze(counts[part].astype("<u8"))))
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows, strict=True)], fields)

    def merge(rows: pa.Table) -> pa.Table:
        hashes, own = np.unique(_joined(rows["hashes"], "<u8"), return_inverse=True)
        lists = [expand(data, "<u8") for data in rows["followers"].to_pylist()]
        starts = np.cumsum([0, *map(len, lists[:-1])])
        followers, merged = np.unique(np.concatenate(lists), return_inverse=True)
        places = np.concatenate([merged[start + expand(data, "<u4")] for start, data in
                                 zip(starts, rows["places"].to_pylist(), strict=True)])
        pairs, found = np.unique(np.repeat(own, _joined(rows["sizes"], "<u4")) * len(followers) + places, return_inverse=True)
        counts = np.bincount(found, _joined(rows["counts"], "<u8"))
        words, places = np.divmod(pairs, len(followers))
        totals = np.bincount(words, counts).astype("<u8")
        return pa.table([[rows["shard"][0].as_py()], [squeeze(hashes)], [squeeze(np.bincount(words).astype("<u4"))],
                         [squeeze(followers)], [squeeze(places.astype("<u4"))], [squeeze(counts.astype("<u8"))],
                         [squeeze(totals)], [len(hashes)], [int(totals.sum())]], [*fields, "totals", "words", "tokens"])

    schema = "shard long, hashes binary, sizes binary, followers binary, places binary, counts binary"
    return docs.select("text").mapInArrow(count, schema).groupBy("shard").applyInArrow(
        merge, schema + ", totals binary, words long, tokens long")


def count_followers(counted: DataFrame, shards: int) -> DataFrame:
    """How often the followers in each ``shard`` occur in all texts, as one list from every shard (``home``) that counts some."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in slices(batches, 1):
            shard, followers = columns[0][0], expand(columns[1][0], "<u8")
            rows = [(home, shard, squeeze(followers[part])) for home, part in _by_home(followers, shards).items()]
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows, strict=True)],
                                             ["home", "shard", "followers"])

    def answer(own: pa.Table, asked: pa.Table) -> pa.Table:
        hashes, totals = expand(own["hashes"][0].as_py(), "<u8"), expand(own["totals"][0].as_py(), "<u8")
        found = [squeeze(totals[np.searchsorted(hashes, expand(data, "<u8"))]) for data in asked["followers"].to_pylist()]
        return pa.table([asked["shard"], asked["home"], pa.array(found, pa.binary())], ["shard", "home", "totals"])

    asked = counted.select("shard", "followers").mapInArrow(ask, "home long, shard long, followers binary")
    own = counted.select(F.col("shard").alias("home"), "hashes", "totals")
    return own.groupBy("home").cogroup(asked.groupBy("home")).applyInArrow(answer, "shard long, home long, totals binary")


class Totals:
    """Tokens and distinct words of the whole corpus."""

    def __init__(self, tokens: int, distinct: int):
        self.tokens, self.distinct = tokens, distinct

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts, whatever comes before."""
        return (counts + UNSEEN) / (self.tokens + UNSEEN * (self.distinct + 1))

    @classmethod
    def of(cls, counted: DataFrame) -> Totals:
        return cls(*counted.select(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "words"))).first())


class Trie:
    """One shard of the model: words, their counts, and the words after them with log-probabilities.

    A pair that was seen has the probability of its second word alone, times
    what the first word leaves to pairs that it was not seen in, times a gain.
    The trie holds the gain.
    """

    def __init__(self, data: np.ndarray):
        parts = open_arrays(data)
        self.words, self.counts, self.pointers, self.followers, self.pairs = (
            EliasFano.open(*parts[at:at + 3]) for at in range(0, 15, 3))
        self.codes = parts[15].view("<u2")

    @staticmethod
    def pack(hashes: np.ndarray, sizes: np.ndarray, followers: np.ndarray, places: np.ndarray, counts: np.ndarray,
             alone: np.ndarray) -> bytes:
        """Encode the counts of a shard; ``alone`` has the probability of each follower whatever comes before."""
        pointers = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        summed = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        words = np.repeat(np.arange(len(hashes)), sizes)
        gain = 1 + (counts - DISCOUNT) / (DISCOUNT * sizes[words] * alone[places])
        codes = np.minimum(np.round(np.log10(gain) * QUANTA), 65535).astype("<u2")
        lists = [hashes, summed[pointers], pointers, followers >> FOLLOWER_SHIFT, words * len(followers) + places]
        return pack_arrays([part for values in lists for part in EliasFano.pack(values)] + [codes.view(np.uint8)])

    @staticmethod
    def _find(words: EliasFano, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash in a list, -1 if it is not there."""
        places = words.successor(np.zeros(len(hashes), np.int64), np.full(len(hashes), words.size), hashes)
        known = np.flatnonzero(places < words.size)
        found = np.full(len(hashes), -1)
        known = known[words.at(places[known]) == hashes[known]]
        found[known] = places[known]
        return found

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each word, -1 if it is unknown, its count, and the log-probability that it leaves to unseen pairs."""
        places = self._find(self.words, hashes)
        known = np.flatnonzero(places >= 0)
        own = places[known]
        counts, spare = np.zeros(len(hashes)), np.zeros(len(hashes))
        counts[known] = self.counts.at(own + 1) - self.counts.at(own)
        spare[known] = np.log10(DISCOUNT * (self.pointers.at(own + 1) - self.pointers.at(own)) / counts[known])
        return places, counts, spare

    def log_gains(self, words: np.ndarray, followers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log of the gain of pairs, zero for unseen ones: places of first words, and short hashes of second ones with places there."""
        gains = np.zeros(len(words))
        second = self._find(self.followers, followers)[places]
        known = np.flatnonzero((words >= 0) & (second >= 0))
        own = words[known]
        first, end = self.pointers.at(own).astype(np.int64), self.pointers.at(own + 1).astype(np.int64)
        wanted = (own * self.followers.size + second[known]).astype(np.uint64)
        at = self.pairs.successor(first, end, wanted)
        inside = np.flatnonzero(at < end)
        inside = inside[self.pairs.at(at[inside]) == wanted[inside]]
        gains[known[inside]] = self.codes[at[inside]] / QUANTA
        return gains


EVENTS = ("shard long, copy long, chunk long, hashes binary, followers binary, pairs binary, "
          "repeats binary, places binary, counts binary, doc_ids array<long>")
SUMS = ("chunk long, places binary, n_tokens binary, n_known binary, base_score binary, score binary, "
        "doc_ids array<long>")
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def send_words(docs: DataFrame, copies: np.ndarray) -> DataFrame:
    """Word pairs of whole chunks of documents, packed per shard; frequent shards take turns between their copies.

    ``followers`` has short hashes.  A pair is the place of its first word in
    ``hashes`` times the number of followers, plus the place of its second one
    there.  ``repeats`` has in how many documents each pair stands, ``places``
    which ones and ``counts`` how often.
    """
    names = [field.split()[0] for field in EVENTS.split(", ")]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for turn, chunk in enumerate(chunks(batches), task):
            number = (task << 24) + turn - task
            hashes, before, words, docs = chunk.events()
            keys, counts = np.unique((before * len(hashes) + words << 16) + docs, return_counts=True)
            docs, keys = (keys & 65535).astype("<u2"), keys >> 16
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            repeats = np.diff(starts, append=len(keys))
            before, words = np.divmod(keys[starts], len(hashes))
            home, rows = int(hashes[0] % np.uint64(len(copies))), []
            for shard, own, sizes, part in by_shard(hashes, before, len(copies)):
                followers, seconds = np.unique(words[part], return_inverse=True)
                times = repeats[part]
                events = np.repeat(starts[part] - np.cumsum(times) + times, times) + np.arange(times.sum())
                pairs = np.repeat(np.arange(len(own)), sizes) * len(followers) + seconds
                rows.append((shard, turn % int(copies[shard]), number, squeeze_sorted(own), squeeze_sorted(
                    hashes[followers] >> FOLLOWER_SHIFT), squeeze_sorted(pairs), squeeze(times.astype("<u4")),
                             squeeze(docs[events]), squeeze(counts[events].astype("<u4")),
                             [doc[0] for doc in chunk.docs] if shard == home else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * 6, pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select("text", F.col("doc_id").cast("long")).mapInArrow(send, EVENTS)


def score_documents(docs: DataFrame, learned: DataFrame) -> tuple[DataFrame, Totals]:
    """Log10 probability of every text in ``docs`` by a model of the texts in ``learned``.

    Returns doc_id, n_tokens (words and one end), n_known, base_score (by word
    frequency alone) and score, and the totals of the learned corpus.  A null
    or empty text is just an end.  Repeated rows are scored each.  With nothing
    learned every token has the same probability.
    """
    size = docs.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(MIN_SHARDS, -(-size // SHARD_BYTES))
    with shuffles_dropped(docs.sparkSession):
        counted = stored(count_words(learned, shards), "word-counts")
    totals = Totals.of(counted)

    def build(own: pa.Table, answers: pa.Table) -> pa.Table:
        shard, tokens = own["shard"][0].as_py(), own["tokens"][0].as_py()
        hashes, sizes, followers, places, counts = (expand(own[name][0].as_py(), kind) for name, kind in (
            ("hashes", "<u8"), ("sizes", "<u4"), ("followers", "<u8"), ("places", "<u4"), ("counts", "<u8")))
        found, places_of = np.zeros(len(followers)), _by_home(followers, shards)
        for home, data in zip(answers["home"].to_pylist(), answers["totals"].to_pylist(), strict=True):
            found[places_of[home]] = expand(data, "<u8")
        packed = zstandard.compress(Trie.pack(hashes, sizes, followers, places, counts, totals.alone(found)), 1)
        return pa.table([[shard], [packed], [tokens]], ["shard", "trie", "tokens"])

    model = (counted.select("shard", "hashes", "sizes", "followers", "places", "counts", "tokens").groupBy("shard")
             .cogroup(count_followers(counted, shards).groupBy("shard"))
             .applyInArrow(build, "shard long, trie binary, tokens long"))
    copies = np.ones(shards, np.int64)
    for row in counted.select("shard", "tokens").toLocalIterator():
        copies[row.shard] = max(1, -(-row.tokens // SHARD_WORDS))
    copied = model.select("shard", "trie", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
        F.lit(0).cast("long"), F.ceil(F.col("tokens") / SHARD_WORDS) - 1))).alias("copy"))

    def score(tries: pa.Table, events: pa.Table) -> pa.Table:
        with tempfile.TemporaryFile() as file:
            if tries.num_rows:
                file.write(zstandard.decompress(tries["trie"][0].as_buffer()))
                file.flush()
                trie = Trie(np.memmap(file, np.uint8, "r"))
            rows = []
            for row in events.to_batches(max_chunksize=1):
                _, _, chunk, *packed, doc_ids = (column[0].as_py() for column in row.columns)
                hashes, followers, pairs = map(expand_sorted, packed[:3])
                repeats, places, counts = map(expand, packed[3:], ("<u4", "<u2", "<u4"))
                words, seconds = np.divmod(pairs.astype(np.int64), len(followers))
                if tries.num_rows:
                    own, seen, spare = trie.look_up(hashes)
                    gains = trie.log_gains(own[words], followers, seconds)
                else:
                    seen, spare, gains = np.zeros(len(hashes)), np.zeros(len(hashes)), np.zeros(len(words))
                # A text's words and its end are also what comes before them, so their own frequencies are summed here.
                words, gains = np.repeat(words, repeats), np.repeat(gains, repeats)
                alone = np.log10(totals.alone(seen))[words]
                linked = alone + spare[words] + gains
                docs, of = np.unique(places, return_inverse=True)
                sums = [np.bincount(of, counts * values) for values in (1, seen[words] > 0, alone, linked)]
                rows.append((chunk, squeeze(docs), *(squeeze(part.astype(kind)) for part, kind in
                                                     zip(sums, ("<u4", "<u4", "<f8", "<f8"), strict=True)), doc_ids))
        kinds = [pa.int64(), *[pa.binary()] * 5, pa.list_(pa.int64())]
        return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                        [field.split()[0] for field in SUMS.split(", ")])

    def finish(rows: pa.Table) -> pa.Table:
        doc_ids = next(ids for ids in rows["doc_ids"].to_pylist() if ids is not None)
        places = _joined(rows["places"], "<u2")
        n_tokens, n_known, base_score, score = (
            np.bincount(places, _joined(rows[name], kind), len(doc_ids)) for name, kind in
            (("n_tokens", "<u4"), ("n_known", "<u4"), ("base_score", "<f8"), ("score", "<f8")))
        return pa.table([pa.array(doc_ids, pa.int64()), n_tokens.astype(np.int64), n_known.astype(np.int64), base_score, score],
                        [field.split()[0] for field in SCORES.split(", ")])

    sums = copied.groupBy("shard", "copy").cogroup(send_words(docs, copies).groupBy("shard", "copy")).applyInArrow(score, SUMS)
    return sums.groupBy("chunk").applyInArrow(finish, SCORES), totals


def held_out(doc_id: Column) -> Column:
    """One document in ten is kept from learning."""
    return is_held_out(doc_id, 10)


def language_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Model and baseline log-probability per document, with one document in ten held out."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scores, totals = score_documents(docs, docs.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")
