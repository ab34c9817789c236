"""The tree of shared beginnings against a direct count over small, made-up conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cartlens.llm import prefix_trie


def direct(turns, ids):
    """All nodes by plain dictionaries."""
    talks = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text in turns:
        content = hashlib.sha256(f"{len(role or '')}:{role or ''}{text or ''}".encode()).digest()
        talks[conv].append((turn is not None, turn or 0, role or "", content, text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, talk in sorted(talks.items()):
        said = tuple((t[2], t[4]) for t in sorted(talk))
        ends[said].append(str(conv))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
        for node, convs in members.items()
    }


@pytest.mark.parametrize("together", [prefix_trie.TOGETHER, 20])
def test_nodes_match_a_direct_count(spark, monkeypatch, together):
    monkeypatch.setattr(prefix_trie, "TOGETHER", together)  # a small limit makes rounds of joined pairs
    rng = random.Random(together)
    turns = []
    for conv in range(0, 60_000_000, 300_000):
        for turn in range(rng.choice([1, 2, 3, 4, 12])):
            turns.append((conv, turn, rng.choice(["user", "user", "assistant"]), rng.choice(["hé", "yes", "no " * 50])))
    turns += [(7, None, None, None), (7, 1, "user", None), (7, 1, "user", None), (8, 0, "", ""), (8, 0, "user", "hé"), (9, 5, None, "x")]
    ids = {t[0] for t in turns} | {10, -3}  # two conversations without turns
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = prefix_trie.trie(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == direct(turns, ids)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.trie(turns, turns).count() == 0
