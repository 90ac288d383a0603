"""Language model scores against sums in plain Python, and packed lists against their numbers."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from platewise.llm import language_model
from platewise.llm.language_model import score_documents
from platewise.llm.succinct import EliasFano, open_arrays, pack_arrays


@pytest.mark.parametrize("top", [1, 5, 300, 10**6, 2**64 - 1])
def test_packed_lists(top):
    rng = random.Random(top)
    for size in (0, 1, 2, 50, 700):
        values = np.array(sorted(rng.randint(0, top) for _ in range(size)), np.uint64)
        packed = EliasFano.open(*open_arrays(np.frombuffer(pack_arrays(EliasFano.pack(values)), np.uint8)))
        assert (packed.at(np.arange(size)) == values).all()
        wanted = np.array([rng.randint(0, top) for _ in range(40)], np.uint64)
        ends = np.array([rng.randint(0, size) for _ in range(40)])
        firsts = np.array([rng.randint(0, end) for end in ends])
        expected = [a + np.searchsorted(values[a:b], w) for a, b, w in zip(firsts, ends, wanted, strict=True)]
        assert packed.successor(firsts, ends, wanted).tolist() == expected


def expected_scores(texts, learned):
    """The same model with dictionaries."""
    def tokens(text):
        return [*(text or "").encode().lower().split(), b"\n"]

    counts, pairs = Counter(), Counter()
    for text in learned:
        for before, word in zip([b"\n", *tokens(text)], tokens(text), strict=False):
            counts[word] += 1
            pairs[before, word] += 1
    after, followers = Counter(), Counter()
    for (before, _), count in pairs.items():
        after[before] += count
        followers[before] += 1
    for text in texts:
        base = score = 0
        for before, word in zip([b"\n", *tokens(text)], tokens(text), strict=False):
            alone = (counts[word] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))
            pair = alone
            if after[before]:
                pair = (max(0, pairs[before, word] - 0.75) + 0.75 * followers[before] * alone) / after[before]
            base, score = base + math.log10(alone), score + math.log10(pair)
        yield len(tokens(text)), sum(word in counts for word in tokens(text)), base, score


def test_scores_equal_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_WORDS", 50)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "The", "of", "käse", "rare%d" % n, "a"], k=rng.randint(0, 30))) for n in range(60)]
    texts += [None, "", "the the the", texts[0], "unknown words only", "x" * 5000]
    rows = [(n if n != 7 else None, text, "x") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    learned = docs.where("doc_id < 40 OR doc_id IS NULL")
    scores, totals = score_documents(docs, learned)
    found = {r.doc_id: tuple(r)[1:] for r in scores.collect()}
    assert len(found) == len(rows)
    for (doc_id, _, _), expected in zip(rows, expected_scores(texts, texts[:40]), strict=True):
        assert found[doc_id][:2] == expected[:2]
        assert found[doc_id][2] == pytest.approx(expected[2], abs=1e-9)
        assert found[doc_id][3] == pytest.approx(expected[3], abs=expected[0] / 8192 + 1e-9)
    assert totals.tokens == sum(e[0] for e in expected_scores(texts[:40], []))
    assert score_documents(docs.limit(0), docs.limit(0))[0].count() == 0
    assert score_documents(docs, docs.limit(0))[0].count() == len(rows)


def test_every_word_is_a_context_of_its_own(spark):
    """With far more words than any fixed number of classes, each still foretells only its own followers."""
    words = 40_000
    learned = [" ".join(f"w{n} f{n % 7}" for n in range(start, start + 1000)) for start in range(0, words, 1000)]
    texts = [f"w{n} f{(n + shift) % 7}" for n in range(0, words, 1999) for shift in (0, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores, _ = score_documents(docs, spark.createDataFrame([(text,) for text in learned], "text string"))
    found = {row.doc_id: row.score for row in scores.collect()}
    for doc_id, expected in enumerate(expected_scores(texts, learned)):
        assert found[doc_id] == pytest.approx(expected[3], abs=expected[0] / 8192 + 1e-5)
