"""Packed windows hold every token once, in order, as the tokenizer gives them."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from consentlake.llm import packing

# The same vocabulary as packing's rank file, for another library.
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", "  ", "one", "It's  a\n\n test \t of   spaces ", "word " * 3000, "é日本語 " * 50, "a" * 5000, "x <|endoftext|> y"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    return packing.encoder(packing.public_tokenizer())


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(max_size=40), st.text(st.sampled_from(" \t\n\r\x0b\x1c\x85\xa0\u2028ab1'.é日s"), max_size=40)))
def test_ids_equal_those_of_the_tokenizers_library(tokenizer, encode, text):
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 1_100_000 + "x", "a" + "\n \u3000" * 400_000, "b" + "\t" * 20_000 + "<|endoftext|> y", " " * 10_000 + "\n" + "é" * 1_200_000, "<|endoftext|>" * 3, "-" * 1_100_000])
def test_very_long_runs(tokenizer, encode, text):
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer):
    texts = [*TEXTS, *(f"word{i} " * (i % 90) for i in range(600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = packing.pack(docs, packing.public_tokenizer(), length=128, open_windows=8).collect()
    documents, windows = {}, {}
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        documents.setdefault(row.doc_id, []).append((row.start, list(ids), row.doc_tokens))
        windows.setdefault(row.sequence_id, []).append((row.offset, len(ids)))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted(documents[i])
        assert [t for _, ids, _ in pieces for t in ids] == want
        assert {n for *_, n in pieces} == {len(want)}
    used = 0
    for pieces in windows.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 128
        used += end
    assert used > 0.95 * 128 * len(windows)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string, open int")
    assert packing.digest(packing.pack(docs, packing.public_tokenizer())).count() == 0
