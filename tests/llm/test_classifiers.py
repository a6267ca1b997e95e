"""Language, quality and toxicity: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import itertools
import math
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from consentlake.llm import language, logistic, quality, toxicity
from tests.conftest import data_dir


def test_language_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = language.identify_documents(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_forward_pass_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    chance = dict(zip(pieces, (0.3, 0.2, 0.25, 0.15, 0.1), strict=True))
    words = language.Words(["x ababa!", "ABABA"])
    codes = lambda p: np.array([ord(c) for c in p], np.uint64)
    keys = {p: int((language.mix(codes(p)) * language._powers(language._BASE, len(p))).sum()) for p in pieces}
    marked = {p: k ^ int(language._WORD_START) for p, k in keys.items()}
    table = sorted((k, chance[p]) for d in (keys, marked) for p, k in d.items())
    model = language.LanguageModel(["one"], np.array([k for k, _ in table], np.uint64), np.array([[c] for _, c in table] + [[1e-7]]), 3)
    want = 0.0
    for cuts in itertools.product((False, True), repeat=4):
        parts, last = [], 0
        for i in [*(i + 1 for i, cut in enumerate(cuts) if cut), 5]:
            parts.append("ababa"[last:i])
            last = i
        want += math.prod(chance.get(p, 0) for p in parts)
    for at, edges in words.lattices(model.pieces, model.longest):
        sums = model.forward(at, edges)[np.arange(len(at)), words.size[at], 0]
        assert sums[words.size[at] == 5] == pytest.approx([want])


def test_long_words_are_summed_whole():
    """By exact fractions; the texts are random letters."""
    pieces, rng = {"a": 0.02, "b": 0.01, "ab": 0.03, "bba": 0.002, "abbbbb": 0.001}, random.Random(3)
    codes = lambda p: np.array([ord(c) for c in p], np.uint64)
    table = sorted((int((language.mix(codes(p)) * language._powers(language._BASE, len(p))).sum()), c) for p, c in pieces.items())
    model = language.LanguageModel(["one"], np.array([k for k, _ in table], np.uint64), np.array([[c] for _, c in table] + [[1e-7]]), 6)
    for size in (41, 64, 65, 900):
        word = "".join(rng.choices("abbc", k=size))
        sums = [Fraction(1)]
        for end in range(1, size + 1):
            found = [(k, pieces.get(word[end - k : end], 1e-7 if k == 1 else 0) if end > k else 1e-7 * (k == 1)) for k in range(1, min(end, 6) + 1)]
            sums.append(sum(sums[end - k] * Fraction(chance) for k, chance in found))
        want = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
        assert model.forward_long(language.Words([word]), 0)[0] == pytest.approx([want])


def test_long_and_short_words_are_learned_alike(spark, monkeypatch):
    rows = [("the cat and the dog wondered about understanding", "en"), ("der hund und die katze verstanden einander", "de"), ("日本語の文章", "ja")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    short = language.train(docs, language.public_vocabulary())
    monkeypatch.setattr(language, "_SHORT_WORD", 0)
    monkeypatch.setattr(language, "_PART", 5)
    long = language.train(docs, language.public_vocabulary())
    assert np.allclose(short.chances, long.chances, rtol=1e-9)
    assert (long.score([r[0] for r in rows])[0] == ["en", "de", "ja"]).all()


def test_language_with_many_copies_of_few_texts(spark):
    rows = [(f"{word} wort und satz", "de") for word in ("ein", "kein", "mein") for _ in range(200)] + [(f"the word {'abc'[i % 3]}", "en") for i in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model, once = (language.train(frame, language.public_vocabulary(), per_language=4) for frame in (docs, docs.distinct()))
    assert model.languages == ["de", "en"]
    assert (abs(model.chances - once.chances) < 1e-9).all()


def test_language_of_odd_rows(spark):
    rows = [("en", "the cat and the dog"), ("fr", "le chat et le chien"), (None, "x"), ("en", None)] * 5
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language.train(docs, language.public_vocabulary())
    probe = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%"), (4, "the dog"), (5, "LE CHIEN ET le chat " * 900), (6, "日本")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(probe, model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "en", "fr"]
    assert found[1].score == 0 and all(0 <= r.score <= 1 for r in found.values())
    assert sorted(r.doc_id for r in language.keep_identified(probe, model).collect() if r.doc_id != 6) == [4, 5]
    nothing = language.train(docs.limit(0), language.public_vocabulary())
    assert {r.lang_pred for r in language.identify(probe, nothing, ["doc_id"]).collect()} == {"und"}


def test_quality_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels.filter("doc_id % 4 > 0"))
    found = quality.score(docs, model).join(labels.filter("doc_id % 4 = 0").withColumnRenamed("quality", "label"), "doc_id")
    share = {(r.label, r.keep): r["count"] for r in found.groupBy("label", "keep").count().collect()}
    assert share[1, True] > 0.97 * (share[1, True] + share.get((1, False), 0))
    assert share[0, False] > 0.7 * (share[0, True] + share[0, False])


def test_views_pass_on_the_surest_of_all_documents(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "".join(rng.choice(list("ab 1.,"), 30)), f"s{i % 7}", "en", 30 + i % 50) for i in range(3000)]
    rows += [(3000 + i, "aaaa 11", "copied", "en", 7) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(6)
    whole = docs.withColumn("key", quality._key()).toArrow().combine_chunks().to_batches()[0]
    views = quality.text_view(whole.column("text")), quality.metadata_view(whole)
    weights, keys = [rng.normal(size=v.shape[1] + 1) * 3 for v in views], whole.column("key").to_numpy()
    seen = [keys[:40], keys[40:90]]
    want = set()
    for teacher in (0, 1):
        odds = views[teacher] @ weights[teacher][:-1] + weights[teacher][-1]
        for value, sign in ((1.0, 1), (0.0, -1)):
            chance = {k: 1 / (1 + np.exp(-sign * o)) for k, o in zip(keys.tolist(), odds, strict=True) if k not in seen[1 - teacher]}
            best = sorted((-c, k) for k, c in chance.items() if c >= 0.6)[:25]
            want |= {(teacher, value, k) for _, k in best}
    got = quality._surest(docs, weights, seen, 25, 0.6).collect()
    assert {(r.teacher, r.value, r.key) for r in got} == want and len(got) == len(want) > 50


def test_byte_pairs_are_counted_in_little_memory():
    long = "".join(random.Random(1).choices("aB3 é.", k=4_000_000))
    texts = pa.array([long, "a", None, "", "ab", *[long[i : i + 2000] for i in range(0, 2_000_000, 2000)]])
    tracemalloc.start()
    view = quality.text_view(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
    for row in (0, 1, 2, 3, 4, 5, 1004):
        data = np.frombuffer((texts[row].as_py() or "").encode(), np.uint8).astype(np.int64)
        count = np.bincount(quality._PAIR[data[:-1] * 256 + data[1:]], minlength=quality._PAIRS)
        assert np.array_equal(view[row], np.sqrt(count / max(len(data) - 1, 1)))


def test_quality_of_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, n_chars long, quality int"
    docs = spark.createDataFrame([(1, None, None, None, None, 1), (None, "", "a", "b", -5, 2), (3, "x" * 50000, "a", None, 9, 3)], schema)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.train(docs, known)
        assert quality.score(docs, model).count() == 3
        kept = quality.keep_good(docs, model)
        assert kept.columns == docs.columns and kept.count() == 3
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.withColumn("junk", 1 - F.col("quality"))
    chain = toxicity.train(docs, labels.filter("doc_id % 4 > 0"), ["junk", "toxic"])
    found = toxicity.score(docs, chain, ["junk", "toxic"]).join(labels.filter("doc_id % 4 = 0").select("doc_id", F.col("toxic").alias("label")), "doc_id")
    share = {(r.label, r.hit): r["count"] for r in found.groupBy("label", (F.col("toxic") >= toxicity.TOXIC).alias("hit")).count().collect()}
    assert share[1, True] > 0.75 * (share[1, True] + share[1, False])
    assert share.get((0, True), 0) < 0.02 * share[0, False]


def test_words_and_dense_columns_are_fitted_alike():
    rng = np.random.default_rng(5)
    x, more = (rng.random((300, 40)) < 0.1).astype(float), rng.random((300, 2))
    y = (x[:, 0] + more[:, 1] + rng.normal(size=300) > 0.8).astype(float)
    for columns in (40, 0):
        row, column = np.nonzero(x[:, :columns])
        assert np.allclose(logistic.fit_words(row, column, columns, more, y), logistic.fit(np.concatenate((x[:, :columns], more), axis=1), y), atol=1e-5)


def test_later_categories_use_earlier_ones():
    """Made-up words: the second category holds where the first does."""
    rng = random.Random(1)
    rows = [(i % 2, [1000 * (i % 2) + rng.randrange(1, 9), *rng.sample(range(5000, 5400), 6)]) for i in range(800)]
    text = np.repeat(np.arange(len(rows)), [len(set(w)) for _, w in rows])
    words = np.concatenate([np.array(sorted(set(w)), np.uint64) for _, w in rows])
    label = np.array([[y, y] for y, _ in rows], float)
    chain = toxicity.fit_chain(text, words, label)
    assert chain[1].weights[-2] > 1
    chances = toxicity.predict_chain(chain, text, words, len(rows))
    assert ((chances > 0.5) == label).mean() > 0.95


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 6), (3, "a " * 30000, 7)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (4, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        chain = toxicity.train(docs, known, ["toxic"])
        assert all(0 <= r.toxic <= 1 for r in toxicity.score(docs, chain, ["toxic"]).collect())
        assert toxicity.score(docs.limit(0), chain, ["toxic"]).count() == 0
