"""Tries of small conversations against a plain one built turn by turn."""

import hashlib
from collections import defaultdict

import pytest

from platewise.llm.prefix_trie import numbered_turns, prefix_trie

# Chat turns made up for the test: equal openings, null and empty parts, a repeated turn number, a long chat.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hi"), (2, 2, "assistant", "Olá"),
    (3, 1, "user", "Hi"), (3, None, "system", "Be brief."),
    (4, 0, None, None), (5, 0, "", ""), (5, 1, "user", "é"),
    (6, 0, "user", "b"), (6, 0, "user", "a"),
    (11, 0, "system", "Be brief."), (11, 1, "user", "Hi"), (11, 2, "assistant", "Hello"),
    (None, 0, "user", "lost"),
    *((conv, turn, "user", "again") for conv in (12, 13) for turn in range(7 + conv % 2)),
]


def plain_trie(chats: dict[int, list]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[tuple(chats[conv][:depth])].append(conv)
    found = set()
    for path, ids in members.items():
        below = [other for other in members if other[:len(path)] == path]
        children = [other for other in below if len(other) == len(path) + 1]
        leaves = [other for other in below if not any(third[:-1] == other for third in members if third)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(conv) for conv in ids if len(chats[conv]) == len(path))
        found.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children), len(leaves),
                   saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize(("shard", "block"), [(4096, 1024), (3, 2)])
def test_trie_equals_plain_one(spark, shard, block):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    silent = spark.createDataFrame([(7,), (1,), (None,)], "conv_id long")
    chats = defaultdict(list, {7: []})
    for conv, _, role, text in sorted(TURNS, key=lambda row: (row[0] or 0, -1 if row[1] is None else row[1], row[2] or "", row[3] or "")):
        if conv is not None:
            chats[conv].append((role or "", text or ""))
    found = prefix_trie(numbered_turns(turns.selectExpr("*", "1 AS size")), silent, shard, block).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_trie(chats)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(numbered_turns(turns)).collect() == []
