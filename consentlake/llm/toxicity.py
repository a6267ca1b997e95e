"""Toxicity by a classifier chain: each category's model also sees the probabilities of the categories before it.

Later models learn from out-of-fold predictions of the earlier ones, so they
don't trust them more in training than they may on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import logistic
from consentlake.llm.common import read_table, text_bytes, text_slices, word_hashes

# Toxic documents are few, so clean ones score far below a half.
TOXIC = 0.25

# Words here end at any ASCII character that is no letter or digit.
_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[[i for i in range(128) if not chr(i).isalnum()]] = 32


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each text, as (text, word) pairs in order of both."""
    data, offsets = text_bytes(texts)
    words, counts = word_hashes(_TO_SPACE[data], offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (words[1:] != words[:-1])))[: len(text)]
    return text[new], words[new]


@dataclass(frozen=True)
class WordModel:
    """A linear model over some words and over earlier categories' log-odds."""

    words: np.ndarray  # sorted hashes
    weights: np.ndarray  # of the words, the earlier categories, and the constant

    def odds(self, text: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        out = earlier @ self.weights[len(self.words) : -1] + self.weights[-1]
        if len(self.words) and len(words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hit = self.words[place] == words
            out += np.bincount(text[hit], self.weights[place[hit]], len(out))
        return out


def _fit(text: np.ndarray, words: np.ndarray, earlier: np.ndarray, label: np.ndarray, rows: np.ndarray) -> WordModel:
    """Fit on some rows, with all words whose shares in the two classes differ by 4.5 standard errors or more."""
    used = np.zeros(len(label), bool)
    used[rows] = True
    text, words = text[used[text]], words[used[text]]
    names, at = np.unique(words, return_inverse=True)
    yes = np.bincount(at, label[text], len(names))
    no = np.bincount(at, minlength=len(names)) - yes
    n_yes, n_no = label[rows].sum(), (1 - label[rows]).sum()
    both = (yes + no + 1) / (n_yes + n_no + 2)
    gap = np.abs(yes / max(n_yes, 1) - no / max(n_no, 1)) / np.sqrt(both * (1 - both) * (1 / max(n_yes, 1) + 1 / max(n_no, 1)))
    gap[yes + no < 3] = 0
    best = np.flatnonzero(gap >= 4.5)
    column = np.full(len(names), -1)
    column[best] = np.arange(len(best))
    place = np.cumsum(used) - 1
    hit = column[at] >= 0
    return WordModel(names[best], logistic.fit_words(place[text[hit]], column[at[hit]], len(best), earlier[used], label[used]))


def fit_chain(text: np.ndarray, words: np.ndarray, labels: np.ndarray, folds: int = 4) -> list[WordModel]:
    """One model for each column of `labels` (0 or 1), in order."""
    chain, earlier = [], np.zeros((len(labels), 0))
    for label in labels.T:
        everyone = np.arange(len(label))
        chain.append(_fit(text, words, earlier, label, everyone))
        out = np.zeros(len(label))
        for fold in range(folds):
            apart = everyone % folds == fold
            model = _fit(text, words, earlier, label, everyone[~apart])
            out[apart] = model.odds(text, words, earlier)[apart]
        earlier = np.concatenate((earlier, logistic.sigmoid(out)[:, None]), axis=1)
    return chain


def predict_chain(chain: list[WordModel], text: np.ndarray, words: np.ndarray, texts: int) -> np.ndarray:
    chances = np.zeros((texts, 0))
    for model in chain:
        chances = np.concatenate((chances, logistic.sigmoid(model.odds(text, words, chances))[:, None]), axis=1)
    return chances


def train(docs: DataFrame, labels: DataFrame, categories: list[str], most: int = 12000) -> list[WordModel]:
    """Fit a chain over the label columns `categories`, in that order.

    The models are fitted on the driver, on about `most` labelled documents,
    chosen by a hash of doc_id.  Rows that lack a label are left out.
    """
    known = labels.select("doc_id", F.array(*(F.col(c).cast("double") for c in categories)).alias("labels")).dropDuplicates(["doc_id"])
    known = known.filter(~F.exists("labels", lambda x: x.isNull()))

    def reduce(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, words = distinct_words(part.column("text"))
                cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "labels": part.column("labels"), "words": pa.array([words[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})

    # The sample is bounded by `most`, so it may go to every task.
    chosen = F.broadcast(known.filter(logistic.sampled(known, most)))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(reduce, "doc_id bigint, labels array<double>, words binary")
    rows = sorted(sample.collect(), key=lambda r: r["doc_id"])
    if not rows:
        return [WordModel(np.zeros(0, np.uint64), np.array([*[0.0] * i, -30.0])) for i in range(len(categories))]
    words = [np.frombuffer(r["words"], np.uint64) for r in rows]
    return fit_chain(np.repeat(np.arange(len(rows)), [len(w) for w in words]), np.concatenate(words), np.array([r["labels"] for r in rows]))


def score(docs: DataFrame, chain: list[WordModel], categories: list[str]) -> DataFrame:
    """Each row's doc_id and the probability of each category.  A null text counts as empty.

    Repeated rows are each scored.  Whole texts are read, whatever their length.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                chances = predict_chain(chain, *distinct_words(part.column("text")), part.num_rows)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | dict(zip(categories, chances.T, strict=True)))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, " + ", ".join(f"`{c}` double" for c in categories))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probabilities that each document is junk and that it is toxic, and whether it counts as toxic."""
    docs, categories = read_table(spark, folder, "documents"), ["junk", "toxic"]
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return score(docs, train(docs, labels, categories), categories).withColumn("is_toxic", F.col("toxic") >= TOXIC)
