"""The trie against one built turn by turn in plain Python.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from consentlake.llm import conversation_trie as trie


def plain_trie(turns, extra=()):
    """Per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved bytes, ends digest."""
    content = lambda role, text: hashlib.sha256(f"{len((role or '').encode())}:{role or ''}{text or ''}".encode()).digest()
    paths = {c: [] for c in extra}
    for c, n, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, content(*t[2:]))):
        paths.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(paths[c]) == len(node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, turns, extra=None, block=3):
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    others = None if extra is None else spark.createDataFrame([(c,) for c in extra], "conv_id long")
    nodes, ends = trie.build(frame, others, block)
    nodes = nodes.join(trie.digest_ends(ends), "node", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    return sorted(map(tuple, nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("block", [1, 3, 8])
def test_equals_plain_trie(spark, block):
    rng = random.Random(block)
    turns = [(c, n, "user" if n % 2 == 0 else "assistant", rng.choice(["ja", "né", "hm"][: 1 + n % 3])) for c in range(80) for n in range(rng.choice([1, 2, 5, 9, 17]))]
    turns += [(c, n, "user", f"copy {n}") for c in range(100, 160) for n in range(7)]  # many copies
    turns += [(200, n, "user", "again") for n in range(300)] + [(201, n, "user", "again") for n in range(260)]  # long ones
    assert built(spark, turns, [5, 300, 301], block) == plain_trie(turns, [5, 300, 301])


def test_odd_turns(spark):
    turns = [(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", None), (2, 0, "", "a"), (2, 1, "user", ""), (None, 0, "user", "lost"), (3, 0, "us", "era"), (4, 0, "user", "a"), (-7, 0, "user", "a")]
    assert built(spark, turns) == plain_trie(turns)


def test_without_turns(spark):
    assert built(spark, []) == []
    assert built(spark, [], [9, 4, 4]) == plain_trie([], [4, 9])


def test_each_text_is_kept_once(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, 0, "user", "hi"), (2, 1, "bot", "no")], "conv_id long, turn long, role string, text string")
    kept = trie.with_texts(trie.build(turns)[0], turns).filter(F.col("depth") > 0)
    assert sorted((r.conv_id, r.depth, r.role, r.text, r.n_convs) for r in kept.collect()) == [(1, 1, "user", "hi", 2), (1, 2, "bot", "yes", 1), (2, 2, "bot", "no", 1)]
