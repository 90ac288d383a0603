"""Packing: every piece placed once, without gaps or overlaps, close to the fewest sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from platewise.llm.bpe import encoder, read_vocabulary
from platewise.llm.packing import Plan, pack_documents


def places(counts, capacity):
    plan, taken = Plan(counts, capacity), defaultdict(list)
    keys, steps = plan.arrays()
    for length, count in counts.items():
        for number in range(count):
            step = steps[np.searchsorted(keys, (length << 48) + number, "right") - 1]
            assert step[0] == length
            sequence, nth = divmod(number - step[1], step[3])
            taken[int(step[2] + sequence)].append((int(step[4] + nth * length), length))
    return plan, taken


@pytest.mark.parametrize("seed", range(40))
def test_plan_fills_sequences_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100, 4096])
    counts = {rng.randint(1, capacity): rng.choice([1, 2, 3, 50]) for _ in range(rng.randint(0, 60))}
    plan, taken = places(counts, capacity)
    assert len(taken) == plan.sequences
    for parts in taken.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
        assert sum(3 * length > capacity for _, length in parts) <= 2


def test_plan_needs_few_sequences():
    rng = random.Random(1)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(4096, int(rng.lognormvariate(6, 1.2)) + 1)] += 1
    total = sum(length * count for length, count in counts.items())
    assert Plan(counts).sequences <= -(-total // 4096) * 1.01


def test_documents_keep_all_tokens(spark):
    vocabulary = read_vocabulary()
    texts = ["one two three " * 40, "", None, "x", "one two three " * 40, "word " * 64, "word " * 63]
    rows = [Row(doc_id=None if n == 3 else n // 2, text=text, sequence_id="clash") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    found = pack_documents(docs, vocabulary, capacity=64, with_ids=True).collect()
    expected = sorted(np.frombuffer(ids, "<u4").tolist() + [1] for ids in encoder(vocabulary).encode(texts))
    assert sum(row.length for row in found) == sum(map(len, expected))
    assert all(row.length == len(row.token_ids) == min(64, row.length) for row in found)
    spans = sorted((row.sequence_id, row.offset, row.length) for row in found)
    ends = {(s, o + n) for s, o, n in spans}
    assert len(spans) == len({(s, o) for s, o, _ in spans})
    assert all(offset == 0 or (sequence, offset) in ends for sequence, offset, _ in spans)
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
