"""Tiled search against a comparison of every query with every row."""

from __future__ import annotations

import math
import random

from consentlake.llm import vector_search


def plain_search(queries, rows, k):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda v: [math.floor(64 * x) for x in v]
    out = []
    for q, a in queries:
        if usable(a):
            found = [(-sum(x * y for x, y in zip(whole(a), whole(b), strict=True)), i) for i, b in rows if i != q and usable(b) and len(a) == len(b)]
            out += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_equals_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.25, 0.3, 1.0]) for _ in range(3)]) for i in range(400)]
    rows += [(i, [0.5, 0.5, 0.5]) for i in range(400, 520)]  # many ties
    rows += [(900, None), (920, [1.0, None, 2.0]), (940, [float("nan")] * 3), (960, [float("inf"), 0.0, 0.0]), (980, [1.0, 2.0]), (1000, [-1.0, 3.5]), (1020, []), (1040, [1e12, 0.0, -1e12])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.search(vectors.filter("vec_id % 20 = 0"), vectors, k=7, stripes=40).collect()
    assert sorted(map(tuple, found)) == plain_search([r for r in rows if r[0] % 20 == 0], rows, 7)


def test_fewer_rows_than_k_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [0.1])], "vec_id long, embedding array<float>")
    found = vector_search.search(vectors.filter("vec_id = 0"), vectors).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 8192), (0, 2, 2, 384)]
    assert vector_search.search(vectors.limit(0), vectors).count() == 0
