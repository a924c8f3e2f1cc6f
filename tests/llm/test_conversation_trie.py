"""The prefix trie against one built node by node; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from reelhouse.llm import conversation_trie
from reelhouse.llm.conversation_trie import Parentheses, prefix_trie


def plain_trie(conversations):
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = tuple(turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                kids[turns[: d - 1]].add(turns[:d])
        ends[turns].append(conv)

    def below(node):
        words = len(re.findall("[^ \t-\r]+", node[-1][1])) if node else 0
        leaves, saved = int(not kids[node]), (len(members[node]) - 1) * words
        for kid in kids[node]:
            more = below(kid)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(kids[n]), *below(n), hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in list(members.items())
    )


def made_up(count, depth, kinds, seed):
    """Few different turns make many shared beginnings; a third of all conversations are equal."""
    dice = random.Random(seed)
    turns = [("user", "hi"), ("user", ""), ("", "user"), ("assistant", "yes  I\tdo \n"), ("assistant", "no"), ("u", "ser x y z")][:kinds]
    return {i * 3 + 1: [turns[0]] * 3 if i % 3 == 0 else [dice.choice(turns) for _ in range(dice.randrange(depth))] for i in range(count)}


@pytest.mark.parametrize("shard", [1, 40, 10_000])
@pytest.mark.parametrize("shape", [(1, 3, 2), (150, 7, 3), (90, 60, 2), (60, 4, 6)])
def test_equals_plain_trie(spark, monkeypatch, shard, shape):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    conversations = made_up(*shape, seed=shard)
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, i or None, *r) for c, i, *r in rows] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns, ids).collect()))
    assert got == plain_trie(conversations)


@pytest.mark.parametrize("block", [2, 3, 32])
def test_closing_parentheses(monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    dice = random.Random(block)
    for pairs in (1, 2, 7, 500):
        steps, stack, want = [1], [0], {}
        for _ in range(2 * pairs):
            if len(stack) > 1 and dice.random() < 0.5:
                want[stack.pop()] = len(steps)
                steps.append(-1)
            else:
                stack.append(len(steps))
                steps.append(1)
        while stack:
            want[stack.pop()] = len(steps)
            steps.append(-1)
        opened = np.flatnonzero(np.array(steps) == 1)
        assert Parentheses(np.array(steps)).close(opened).tolist() == [want[i] for i in opened.tolist()]


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
