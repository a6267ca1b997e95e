"""The stored model against a plain-Python statement of the same formulas."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from consentlake.llm import ngram_model
from consentlake.llm.ngram_model import _discounts
from tests.conftest import data_dir


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def plain_scores(training, texts):
    pairs, single = Counter(), Counter()
    for text in training:
        last = ""
        for token in tokens(text):
            pairs[last, token] += 1
            single[token] += 1
            last = token
    n, v = sum(single.values()), len(single)
    after, follows = defaultdict(list), Counter()
    for (first, second), count in pairs.items():
        after[first].append(count)
        follows[second] += 1
    by = lambda counts: [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    d2, d1 = _discounts(by(pairs.values())), _discounts(by(follows.values()))
    cut = lambda d, c: d[min(c, 3) - 1] if c else 0
    rest = sum(cut(d1, c) for c in follows.values()) / len(pairs)
    out = []
    for text in texts:
        last, score, base, known = "", 0.0, 0.0, 0
        for token in tokens(text):
            p = max(follows[token] - cut(d1, follows[token]), 0) / len(pairs) + rest / (v + 1)
            if last in after:
                total, c = sum(after[last]), pairs[last, token]
                p = max(c - cut(d2, c), 0) / total + sum(cut(d2, x) for x in after[last]) / total * p
            score += math.log10(p)
            base += math.log10((single[token] + 0.1) / (n + 0.1 * (v + 1)))
            known += single[token] > 0
            last = token
        out.append((len(tokens(text)), known, base, score))
    return out


TEXTS = ["the cat sat on the mat", "The CAT ran", "a dog sat\ton  the\r\nmat ", None, "", "   ", "the cat sat", "É é the the the", "x" * 3000 + " cat", "the dog\x85ran the cat", "the cat sat on a dog"]


@pytest.mark.parametrize("shards", [1, 8])
def test_scores_equal_the_plain_formulas(spark, shards):
    rows = list(enumerate([*TEXTS, *TEXTS[:5], "an unseen word", "the zebra sat"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    model = ngram_model.train(docs.filter("doc_id < 16"), shards)
    got = {r.doc_id: r for r in ngram_model.score(docs, model, ["doc_id"]).collect()}
    want = plain_scores([t for i, t in rows if i < 16], [t for _, t in rows])
    assert len(got) == len(rows)
    for (i, _), (n, known, base, score) in zip(rows, want, strict=True):
        assert (got[i].n_tokens, got[i].n_known) == (n, known)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(score)


def test_held_out_texts_score_above_the_unigram_base(spark):
    rows = ngram_model.score_documents(spark, data_dir("sf0.001")).filter("held_out").collect()
    assert rows
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_training_table(spark):
    texts = spark.createDataFrame([("a b",)], "text string")
    model = ngram_model.train(texts.filter(F.lit(False)))
    row = ngram_model.score(texts, model, ["text"]).first()
    assert (model.tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert math.isfinite(row.score)
    assert ngram_model.score(texts.filter(F.lit(False)), model, ["text"]).count() == 0
