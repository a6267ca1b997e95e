"""Fingerprints: equal for equal texts, alike for shared passages, and compared with the right neighbour."""

from __future__ import annotations

import hashlib
import random

import pytest

from consentlake.llm.fingerprints import compare_edits, fingerprints, likeness, signatures


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))) for _ in range(words))


def test_shared_passages_keep_their_phrases():
    rng = random.Random(2)
    a, b, c = (made_up_text(rng, 800) for _ in range(3))
    texts = [a, "x" + a, c[:501] + a, a + b, b]
    own = fingerprints([t.encode() for t in texts])
    assert likeness(own[0], own[1]) > 0.9
    assert likeness(own[0], own[2]) > 0.7
    assert 0.3 < likeness(own[0], own[3]) < 0.7
    assert likeness(own[0], own[4]) < 0.05


def test_long_texts_show_a_short_passage_they_share(spark):
    rng = random.Random(6)
    a, b, passage = made_up_text(rng, 20000), made_up_text(rng, 20000), made_up_text(rng, 80)
    rows = spark.createDataFrame([(1, a + passage + b[:1000]), (2, b + passage + a[-1000:][::-1]), (3, made_up_text(rng, 20000))], "doc_id long, text string")
    one, two, other = ({r.phrases[i : i + 8] for i in range(0, len(r.phrases), 8)} for r in compare_edits(rows).orderBy("doc_id").collect())
    within = signatures([passage.encode()])[0]
    within = {within[i : i + 8] for i in range(0, len(within), 8)}
    assert len(one & two & within) >= len(within) / 2
    assert not other & within


def test_a_fingerprint_depends_on_its_text_alone():
    rng = random.Random(4)
    texts = [b"", b"a", b"ab", b"aaaa", b"a" * 5000, b"abab" * 300, "é日".encode(), *(made_up_text(rng, rng.randint(1, 60)).encode() for _ in range(60))]
    together = fingerprints([*texts, *reversed(texts)])
    assert together == [fingerprints([t])[0] for t in [*texts, *reversed(texts)]]
    assert together[0] == "" and all(together[1 : len(texts)])
    assert likeness("", "") == 1.0 and likeness("", together[1]) == 0.0


@pytest.mark.parametrize("count", [1, 2, 150])
def test_edited_texts(spark, count):
    rng = random.Random(count)
    rows = [(rng.randrange(10**6) * 1000 + i, rng.choice([None, "", "é日", made_up_text(rng, rng.randint(1, 40))])) for i in range(count)]
    got = {r.doc_id: r for r in compare_edits(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, range int").repartition(3)).collect()}
    assert len(got) == count
    rows.sort()
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % count][1] or ""
        part = len(text) // 4
        edited = (text[: len(text) - part] + following[:part]).encode()
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited).hexdigest()
        assert [got[doc_id].fingerprint, got[doc_id].edited_fingerprint] == fingerprints([text.encode(), edited])
        assert got[doc_id].near_next == likeness(*fingerprints([text.encode(), following.encode()]))


def test_no_rows(spark):
    assert compare_edits(spark.createDataFrame([(None, "a")], "doc_id long, text string")).count() == 0
