"""Score how good a document's text is, learned from labelled examples.

Words and runs of marks get vectors by random indexing: each has a fixed sparse
random vector, and its word vector is the sum of those of its neighbours over
the whole corpus.  Words share ``WORD_SLOTS`` hashed places, so the vectors have
a fixed size at any corpus size.  A document is the mean of its word vectors
and the mean change from one word to the next, which shows dull repetition.  A
two-layer network turns that into a probability, and a temperature fitted on
examples that it did not train on calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.support import slices, table, with_columns

WORD_SLOTS = 1 << 14
DIMENSIONS = 32
REACH = 2
SAMPLE_ROWS = 20_000
HIDDEN = 32
ACCEPT = 0.3
WORDS_AT_ONCE = 1 << 16
KNOWN_WORDS = 500_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


class WordSlots(dict):
    """Hashed place of each word, remembered for the words seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = place = crc32(word.encode()) % WORD_SLOTS
        return place

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, TOKEN.findall(text or "")), np.int64)


@lru_cache(maxsize=1)
def word_slots() -> WordSlots:
    """One table per worker process, so tasks share the words it has seen."""
    return WordSlots()


def index_vectors() -> np.ndarray:
    """Fixed random vectors of the places: a few ones of either sign, zeros, and a last row of zeros for gaps."""
    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 0, 1], (WORD_SLOTS, DIMENSIONS), p=[0.1, 0.8, 0.1])
    return np.vstack([signs, np.zeros(DIMENSIONS, int)]).astype(np.int16)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all places, summed over every ``text``; partial sums meet in a tree."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, index = word_slots(), index_vectors()
        total = np.zeros((DIMENSIONS, WORD_SLOTS))
        gap = np.full(REACH, WORD_SLOTS)
        for (texts,) in slices(batches):
            ids = np.concatenate([gap, *(part for text in texts for part in (slots.of(text), gap))])
            for at in range(REACH, len(ids) - REACH, WORDS_AT_ONCE):
                around = ids[at - REACH:at + WORDS_AT_ONCE + REACH]
                words = around[REACH:-REACH]
                near = sum(index[around[k:k + len(words)]] for k in range(2 * REACH + 1) if k != REACH)
                for dimension in range(DIMENSIONS):
                    total[dimension] += np.bincount(words, near[:, dimension], WORD_SLOTS + 1)[:-1]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    partial = docs.select("text").mapInArrow(count, "total binary").rdd.map(lambda row: np.frombuffer(row.total))
    total = partial.treeReduce(lambda a, b: a + b, depth=4) if partial.getNumPartitions() else np.zeros(DIMENSIONS * WORD_SLOTS)
    vectors = total.reshape(DIMENSIONS, WORD_SLOTS).T
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean change between neighbours; zeros for a text without words."""
    sums = np.zeros((2, DIMENSIONS))
    for at in range(0, len(ids), WORDS_AT_ONCE):
        own = vectors[ids[at:at + WORDS_AT_ONCE + 1]]
        sums += own[:WORDS_AT_ONCE].sum(axis=0), np.abs(np.diff(own, axis=0)).sum(axis=0)
    return sums.ravel() / max(1, len(ids))


@dataclass
class Network:
    """Two layers on standardised inputs; ``temperature`` divides the log-odds."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((inputs - self.mean) / self.scale @ first + bias) @ second + last[0]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(inputs) / self.temperature, -30, 30)))


def train_network(inputs: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 256) -> Network:
    """Fit by Adam on four fifths of the examples, then the temperature on the rest.

    Without examples of both kinds the network gives the share of good ones,
    or a half if there are none at all.
    """
    rng = np.random.default_rng(1)
    width = inputs.shape[1]
    layers = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    network = Network(np.zeros(width), np.ones(width), layers)
    if len(set(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        layers[3][0] = np.log(share / (1 - share))
        return network
    network.mean, network.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    layers[2][:] = rng.normal(0, HIDDEN ** -0.5, HIDDEN)
    order = rng.permutation(len(labels))
    held, learned = order[:len(order) // 5], order[len(order) // 5:]
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    for step in range(1, steps + 1):
        rows = rng.choice(learned, batch)
        own = (inputs[rows] - network.mean) / network.scale
        hidden = np.tanh(own @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3][0]))) - labels[rows]) / batch
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [own.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
        for layer, slope, (first, second) in zip(layers, slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            layer -= 0.01 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    odds, truth = network.log_odds(inputs[held]), labels[held]
    loss = {t: np.logaddexp(0, np.where(truth == 1, -odds, odds) / t).mean() for t in np.geomspace(0.25, 8, 61)}
    network.temperature = float(min(loss, key=loss.get)) if len(held) else 1.0
    return network


@dataclass
class QualityModel:
    """Word vectors and the network over them."""

    vectors: np.ndarray
    network: Network

    def scorer(self):
        slots = word_slots()
        return lambda texts: [self.network.probability(
            np.array([pooled(slots.of(text), self.vectors) for text in texts])).tolist()]


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    Word vectors come from all texts.  The network learns from at most
    ``sample_rows`` labelled documents, picked by a hash of their doc_id.  Rows
    without a label or a doc_id teach nothing; of several labels for a
    document the smallest counts.
    """
    vectors = word_vectors(docs)
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def prepare():
        slots = word_slots()
        return lambda texts: [[pooled(slots.of(text), vectors).tolist() for text in texts]]

    examples = with_columns(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["text"],
                            "inputs array<double>", prepare).select("label", "inputs").limit(2 * sample_rows).collect()
    inputs = np.array([row.inputs for row in examples]).reshape(-1, 2 * DIMENSIONS)
    return QualityModel(vectors, train_network(inputs, np.array([row.label for row in examples], float)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a ``text`` is good; null and empty texts are scored as texts without words."""
    return with_columns(docs, ["text"], "score double", model.scorer)


def is_held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from learning: one in ``parts``, by checksum of its id; never one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ACCEPT, with their columns as they came."""
    model = fit_quality_model(docs, labels)
    marked = docs.select("text", *(docs[name].alias(f"in_{name}") for name in docs.columns))
    return score_quality(marked, model).where(F.col("score") >= ACCEPT).drop("text", "score").toDF(*docs.columns)


def quality_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and verdict per document; one in five documents is held out from learning labels."""
    docs, labels = table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "labels")
    model = fit_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"), 5)))
    return score_quality(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id"), 5).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
