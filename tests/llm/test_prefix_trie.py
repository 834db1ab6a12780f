"""The conversation trie against a plain-Python one. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from poolscope.llm import prefix_trie

DDL = "conv_id long, turn long, role string, text string, depth long, node string"


def _expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)

    def total(path):
        below = [total(c) for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *total(p),
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest() if p in ends else None) for p, m in members.items())


def _found(spark, rows, height, ids=None):
    conversations = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([(*r, 1, "x") for r in rows], DDL), conversations, height)
    found = nodes.join(prefix_trie.digest_ends(ends), ["conv_id", "depth"], "left")
    return sorted((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"])
                  for r in found.collect())


def test_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURN_BLOCK", 4)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 8)
    draw = random.Random(0)
    conversations = {c: [(draw.choice(["user", "assistant"]), draw.choice(["", "ab", "\U0001f600 c"])) for _ in range(draw.randrange(7))] for c in range(-5, 60)}
    long = [("user", f"t{i}") for i in range(30)]
    conversations |= {100: long, 101: long[:25], 102: long[:17] + [("user", "other")], 103: long} | {c: [("user", "same")] for c in range(200, 240)}
    rows = [(c, t - 2, r or None, x or None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    expected = _expected(conversations)
    for height in (2, 8):
        assert _found(spark, rows, height, conversations) == expected


def test_odd_rows(spark):
    assert _found(spark, [], 8) == []
    only = _found(spark, [], 8, [7, 7, 9])
    assert [r[:7] for r in only] == [(7, 0, None, 2, 0, 1, 0)] and only[0][7] == hashlib.sha256(b"7,9").hexdigest()
    # A turn without a number comes first; a row without a conversation is left out.
    found = _found(spark, [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 1, "user", "a"), (None, 0, "user", "a")], 8)
    assert [r[:5] for r in found] == [(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 1, 0)]
