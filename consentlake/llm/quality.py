"""Document quality by co-training of two views: the text, and what is known about the document.

The text view sees how often each pair of bytes occurs, the metadata view the
source, language and length.  In each round, either classifier labels the
unlabelled documents of which it is surest, for the other one to learn from.  A
part of the labelled documents, which neither learns from, calibrates both views
and weighs them against each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm import logistic
from consentlake.llm.common import mix, read_table, text_bytes, text_slices

_PAIRS, _NAMES, _SIZES = 256, 32, 24
_GROUPS, _STRETCH = 256, 1 << 16
# Letters of one case, and digits, count as one kind each, so that pairs show the make-up of a text, not its words.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 128
_PAIR = (mix(_KIND[:, None] * np.uint64(256) + _KIND) % np.uint64(_PAIRS)).astype(np.int64).ravel()


def text_view(texts: pa.Array) -> np.ndarray:
    """The square roots of the shares of hashed byte pairs in each text.

    Pairs are counted one stretch of a text at a time, as their numbers take many times the memory of the text.
    """
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), _PAIRS))
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for begin in range(a, b - 1, _STRETCH):
            part = data[begin : min(begin + _STRETCH + 1, b)].astype(np.int64)
            out[i] += np.bincount(_PAIR[part[:-1] * 256 + part[1:]], minlength=_PAIRS)
        out[i] /= max(b - a - 1, 1)
    return np.sqrt(out, out=out)


def metadata_view(part: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and the length by powers of two."""
    out = np.zeros((part.num_rows, 2 * _NAMES + _SIZES))
    row = np.arange(part.num_rows)
    for i, name in enumerate(("source", "lang")):
        out[row, i * _NAMES + np.array([crc32(str(x).encode()) % _NAMES for x in part.column(name).to_pylist()], np.int64)] = 1
    size = np.array([max(n or 0, 0) for n in part.column("n_chars").to_pylist()], np.float64)
    out[row, 2 * _NAMES + np.minimum(np.log2(size + 1).astype(np.int64), _SIZES - 1)] = 1
    return out


@dataclass(frozen=True)
class QualityModel:
    text: np.ndarray
    metadata: np.ndarray
    both: np.ndarray

    def views(self, part: pa.RecordBatch) -> np.ndarray:
        return np.stack((logistic.apply(text_view(part.column("text")), self.text), logistic.apply(metadata_view(part), self.metadata)), axis=1)

    def score(self, part: pa.RecordBatch) -> np.ndarray:
        return logistic.sigmoid(logistic.apply(self.views(part), self.both))


def _features(view: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in view.astype(np.float32)], pa.binary())


def _read(rows: list, name: str, width: int) -> np.ndarray:
    return np.array([np.frombuffer(r[name], np.float32) for r in rows], np.float64).reshape(len(rows), width)


def _key() -> Column:
    return F.xxhash64("text", "source", "lang", "n_chars").alias("key")


def _surest(docs: DataFrame, weights: list[np.ndarray], seen: list[np.ndarray], most: int, sure: float) -> DataFrame:
    """The `most` documents of each class of which each view is surest, among all that the other view hasn't learned from.

    Every task keeps its own surest.  They are merged in two steps, as at most so
    many count from any group of them.  Repeated documents count once.
    """

    def run(batches):
        best = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                views, keys = (text_view(part.column("text")), metadata_view(part)), part.column("key").to_numpy()
                for teacher in (0, 1):
                    chance = logistic.sigmoid(logistic.apply(views[teacher], weights[teacher]))
                    free = ~np.isin(keys, seen[1 - teacher])
                    for value, certainty in ((1.0, chance), (0.0, 1 - chance)):
                        at = np.flatnonzero(free & (certainty >= sure))
                        new = certainty[at], keys[at], views[1 - teacher][at].astype(np.float32)
                        held = [np.concatenate(x) for x in zip(best[teacher, value], new, strict=True)] if (teacher, value) in best else new
                        order = np.lexsort((held[1], -held[0]))
                        once = np.sort(np.unique(held[1][order], return_index=True)[1])[:most]
                        best[teacher, value] = [x[order[once]] for x in held]
        for (teacher, value), (certainty, keys, view) in best.items():
            n = len(keys)
            yield pa.RecordBatch.from_pydict({"teacher": pa.array([teacher] * n, pa.int32()), "value": pa.array([value] * n, pa.float64()), "certainty": certainty, "key": keys, "view": _features(view)})

    found = docs.select("text", "source", "lang", "n_chars", _key()).mapInArrow(run, "teacher int, value double, certainty double, key bigint, view binary")
    found = found.dropDuplicates(["teacher", "value", "key"])
    for group in ([F.pmod("key", F.lit(_GROUPS))], []):
        order = Window.partitionBy("teacher", "value", *group).orderBy(F.desc("certainty"), "key")
        found = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
    return found


def train(docs: DataFrame, labels: DataFrame, most: int = 6000, rounds: int = 4, passed: int = 300, sure: float = 0.95) -> QualityModel:
    """Co-train on about `most` labelled documents, chosen by a hash of doc_id, and on what the views label for each other.

    `docs` holds doc_id, text, source, lang and n_chars, `labels` doc_id and
    quality (1 good, 0 bad, null unlabelled).  In each round both views score all
    documents, and each hands the other the `passed` of each class of which it is
    surest, at least `sure`.  The views are thus fitted on a bounded number of rows,
    on the driver, while every document can be among them.  Without labels of both
    kinds, the model gives all documents the same score.
    """
    known = docs.select("doc_id").join(labels.select("doc_id", "quality").filter("quality is not null").dropDuplicates(["doc_id"]), "doc_id")
    chosen = known.filter(logistic.sampled(known, most)).select("doc_id", F.col("quality").cast("double")).dropDuplicates(["doc_id"])

    def views(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"key": part.column("key"), "quality": part.column("quality"), "text_view": _features(text_view(part.column("text"))), "metadata_view": _features(metadata_view(part))})

    # The sample is bounded by `most`, so it may go to every task.
    sample = docs.select("doc_id", "text", "source", "lang", "n_chars", _key()).join(F.broadcast(chosen), "doc_id")
    rows = sorted(sample.mapInArrow(views, "key bigint, quality double, text_view binary, metadata_view binary").collect())
    sizes = _PAIRS, 2 * _NAMES + _SIZES
    text, metadata = (_read(rows, name, n) for name, n in zip(("text_view", "metadata_view"), sizes, strict=True))
    label, used = np.array([r["quality"] for r in rows], np.float64), np.arange(len(rows)) % 4 > 0
    if len(np.unique(label[used])) < 2 or len(np.unique(label[~used])) < 2:
        always = float(np.mean(label)) if len(rows) else 1.0
        odds = np.log((always + 1e-3) / (1 - always + 1e-3))
        return QualityModel(np.zeros(sizes[0] + 1), np.zeros(sizes[1] + 1), np.array([0.0, 0.0, odds]))
    lessons = [(text[used], label[used]), (metadata[used], label[used])]
    seen = [np.array([r["key"] for r in rows], np.int64)] * 2
    for turn in range(rounds + 1):
        weights = [logistic.fit(*lesson) for lesson in lessons]
        found = _surest(docs, weights, seen, passed, sure).collect() if turn < rounds else []
        if not found:
            break
        for pupil in (0, 1):
            new = sorted((r for r in found if r["teacher"] != pupil), key=lambda r: (r["value"], r["key"]))
            x, y = lessons[pupil]
            lessons[pupil] = np.concatenate((x, _read(new, "view", sizes[pupil]))), np.concatenate((y, [r["value"] for r in new]))
            seen[pupil] = np.concatenate((seen[pupil], np.array([r["key"] for r in new], np.int64)))
    odds = np.stack([logistic.apply(x[~used], w) for x, w in zip((text, metadata), weights, strict=True)], axis=1)
    return QualityModel(*weights, logistic.fit(odds, label[~used]))


def score(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Each row's doc_id, the two views' log-odds, quality (0 to 1), and keep: whether that is `least` or more.

    Null texts count as empty, null metadata as a value of its own.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                views = model.views(part)
                quality = logistic.sigmoid(logistic.apply(views, model.both))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text_odds": views[:, 0], "metadata_odds": views[:, 1], "quality": quality, "keep": quality >= least})

    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(run, "doc_id bigint, text_odds double, metadata_odds double, quality double, keep boolean")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents with a quality of `least` or more; the columns stay as they are."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(model.score(part) >= least, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels")))
