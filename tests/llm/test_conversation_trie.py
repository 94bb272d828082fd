"""The trie against one built in plain Python; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shoptally.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, whole = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        path = tuple(t[2:] for t in sorted(own))
        whole[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path],
                   saved[path], hashlib.sha256(",".join(map(str, sorted(whole[path]))).encode()).hexdigest())
                  for path, convs in members.items())


def test_matches_a_plain_trie(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(120):  # few different turns, so that paths meet and part at every depth
        rows += [(conv * 7, turn, rng.choice(("user", "user", "assistant")), rng.choice("ab"), "x", 1)
                 for turn in range(rng.randint(1, 7))]
    rows += [(2000, turn, "user", "long" * (turn % 3), None, None) for turn in range(150)]  # a chain
    rows += [(2001 + i, turn, "user", "long" * (turn % 3), None, None) for i in range(40) for turn in range(100 + i)]  # one longer each
    rows += [(-5, None, None, None, None, None), (-5, 0, "user", "é\U0001f600", None, None), (-5, 0, "assistant", "z", None, None),
             (None, 0, "user", "no conversation", None, None)] + rows[:3]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect())) == plain_trie(rows)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
