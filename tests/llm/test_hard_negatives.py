"""Mined negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from consentlake.llm import hard_negatives
from consentlake.llm.common import meet


def plain_mining(anchors, rows, positives=5, negatives=3, low=50, high=95):
    usable = lambda r: None not in r and all(x is not None and math.isfinite(x) for x in r[2])
    whole = lambda r: (*r[:2], [math.floor(256 * x) for x in r[2]])
    rows, out = [whole(r) for r in rows if usable(r)], []
    for a, label, vector in {r[0]: whole(r) for r in anchors if usable(r)}.values():
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other == label) for i, other, v in rows if i != a and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and low * -minus <= 100 * -s[0] <= high * -minus]
            out += [(a, positive, n, i, -minus, -s) for n, (s, i, _) in enumerate(near[:negatives], 1)]
    return sorted(out)


def compare(spark, rows, dtype="double"):
    frame = spark.createDataFrame(rows, f"vec_id long, label int, embedding array<{dtype}>").repartition(5)
    found = hard_negatives.mine(frame.filter("vec_id % 10 = 0"), frame).collect()
    assert sorted(map(tuple, found)) == plain_mining([r for r in rows if r[0] is not None and r[0] % 10 == 0], rows)
    return len(found)


def test_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, i % 6, (centres[i % 6] + rng.normal(size=12) * (1 + i % 3)).tolist()) for i in range(900)]
    assert compare(spark, rows) > 500


def test_ties_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(4), [rng.choice([-1.0, -0.5, 0.25, 0.5, 1.0]) for _ in range(3)]) for i in range(500)]
    rows += [(i, 2, [0.5, 0.5, 0.5]) for i in range(500, 800)]  # copies
    rows += [(800, None, [1.0] * 3), (810, 1, None), (820, 1, [1.0, None, 2.0]), (830, 1, [float("nan")] * 3), (840, 1, [float("-inf"), 0.0, 0.0]), (850, 1, [1.0, 2.0]), (860, 1, []), (870, 3, [0.0] * 3), (None, 1, [1.0] * 3)]
    rows += [(861, 2, [1.0, 1.0]), (862, 1, [1.0, 1.5]), (880, 1, [1e6, 0.0, -1e6]), (881, 1, [1e6, 1.0, -1e6]), (882, 2, [7e5, 0.0, -1e6])]
    assert compare(spark, rows) > 500


def test_few_rows(spark):
    assert compare(spark, [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.75, 0.0])]) == 1
    assert compare(spark, [(0, 1, [1.0]), (1, 2, [1.0])]) == 0
    assert compare(spark, []) == 0


def test_blocks_are_not_broadcast(spark):
    """Repeated for every part of the grid, blocks outgrow what their files' size promises."""
    rng = np.random.default_rng(4)
    frame = spark.createDataFrame([(i, i % 3, rng.normal(size=4).tolist()) for i in range(300)], "vec_id long, label int, embedding array<double>")
    blocks = lambda rows, name: rows.select(F.size("embedding").alias("dim"), F.col("vec_id").cast("string").cast("binary").alias(name))
    met = meet(blocks(frame.filter("vec_id % 50 = 0"), "ids"), blocks(frame, "other_ids"), ["dim"], 0.02, 16)
    assert met.count() == 6 * 300
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_foremost_scores_keep_the_best():
    rng = np.random.default_rng(6)
    for k in (1, 3, 5):
        anchor = np.sort(rng.choice([0, 2, 3, 7], 200, p=[0.5, 0.3, 0.19, 0.01]))
        score = rng.integers(-4, 5, 200)
        kept = hard_negatives._foremost(anchor, score, k)
        for a in set(anchor):
            at = np.flatnonzero(anchor == a)
            assert kept[at[np.argsort(-score[at], kind="stable")[:k]]].all()
