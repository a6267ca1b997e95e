"""Groups against a comparison of all pairs of documents."""

from __future__ import annotations

import random
import re

import pytest

from consentlake.llm import near_duplicates


def plain_groups(docs, words):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


def made_up_documents():
    """Random words, with exact copies, light and heavy edits, chains of edits and texts cut short."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    texts = [None, "", " \t ", "one", "ONE", "one two", "One  two\n", "two one"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 120))]
        texts += [" ".join(base)] * 2
        chain = base
        for _ in range(12):
            edited = [word() if rng.random() < rng.choice([0.01, 0.05, 0.09]) else w for w in base]
            chain = [word() if rng.random() < 0.04 else w for w in chain]
            texts += [" ".join(edited), " ".join(chain), " ".join(base[: int(len(base) * rng.uniform(0.7, 1))])]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "block"), [(2, 256), (2, 4), (5, 256)])
def test_equals_all_pairs(spark, monkeypatch, words, block):
    monkeypatch.setattr(near_duplicates, "_BLOCK", block)
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, node int").repartition(4)
    found = near_duplicates.near_duplicates(frame, words=words).collect()
    assert sorted(map(tuple, found)) == plain_groups(docs, words)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    found = near_duplicates.components(spark.createDataFrame([*chain, *star, (5, 5)], "node long, hub long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_missing_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (6, "a b c")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicates(frame, words=2).collect()), key=str)
    assert found == [(4, 2, 4, True), (4, 2, 4, True), (6, 2, 4, False), (None, 2, None, True)]
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0
