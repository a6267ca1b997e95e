"""Interpolated modified Kneser-Ney word model: counted in Spark, scored from memory-mapped arrays.

The model is a bigram model.  Each map task counts the word pairs of its texts
and sends them on in packed, sorted arrays, one for each shard of first words.
The reducers merge a shard's arrays and store the counts as sorted hash arrays in
the shared folder.  Scoring tasks map these files into memory, so the workers of
one machine share a single copy and read only the pages that their texts need.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.common import id_bucket, pair_hash, read_table, stage, text_bytes, text_slices, word_hashes
from consentlake.session import new_work_dir

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_FLUSH = 3_000_000
_PACKED = pa.schema([("shard", pa.int32()), ("firsts", pa.binary()), ("runs", pa.binary()), ("seconds", pa.binary()), ("counts", pa.binary())])
_MERGED = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()), ("stats", pa.list_(pa.int64()))])


@dataclass(frozen=True)
class NgramModel:
    """A stored model: its folder, the number of shards (a power of two), and totals over the corpus."""

    folder: str
    shards: int
    tokens: int  # all training tokens, ends included
    ends: int  # training texts
    words: int  # distinct tokens, the end included
    pairs: int  # distinct pairs
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    words_by_count: tuple[int, int, int]  # words that follow 1, 2, and 3 or more different words


def _shard(words: np.ndarray, shards: int) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64) * shards >> 16


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the token before it, text by text, and each text's number of tokens."""
    words, counts = word_hashes(*text_bytes(texts))
    ends = np.cumsum(counts + 1) - 1
    token = np.full(len(words) + len(counts), END)
    rest = np.ones(len(token), bool)
    rest[ends] = False
    token[rest] = words
    before = np.roll(token, 1)
    before[np.concatenate(([0], ends[:-1] + 1))[: len(ends)]] = START
    return before, token, counts + 1


def _sum_pairs(first, second, count):
    """Add up the counts of equal pairs; sorted by first, then second."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1]))))
    return first[new], second[new], np.add.reduceat(count[order], new)


def _count_pairs(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(held):
        first, second, count = _sum_pairs(*(np.concatenate(x) for x in zip(*held, strict=True)))
        cuts = np.searchsorted(_shard(first, shards), np.arange(shards + 1))
        rows = {name: [] for name in _PACKED.names}
        for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                words, runs = np.unique(first[a:b], return_counts=True)
                values = (shard, words.tobytes(), runs.astype("<u4").tobytes(), second[a:b].tobytes(), count[a:b].astype("<u4").tobytes())
                for name, value in zip(_PACKED.names, values, strict=True):
                    rows[name].append(value)
        return pa.RecordBatch.from_pydict(rows, _PACKED)

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                before, token, _ = _tokens(part.column("text"))
                if len(token):
                    held.append(_sum_pairs(before, token, np.ones(len(token), np.int64)))
                    size += len(held[-1][0])
                if size > _FLUSH:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    return count


def _unpack(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Store arrays under final names by renaming, so that a repeated task replaces whole files with equal ones."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    for key, values in arrays.items():
        part = f"{path}/{name}-{key}.{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            np.save(out, values)
        files.move(part, f"{path}/{name}-{key}.npy")


def _load(folder: str, name: str, key: str, kind) -> np.ndarray:
    """A stored array, mapped into memory where the shared folder is a mounted one; empty if the shard has none."""
    files, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}-{key}.npy"
    if files.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with files.open_input_file(path) as source:
        return np.load(io.BytesIO(source.read()))


def _by_count(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def _merge_pairs(folder: str, shards: int) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        first = np.repeat(_unpack(table, "firsts", "<u8"), _unpack(table, "runs", "<u4"))
        first, second, count = _sum_pairs(first, _unpack(table, "seconds", "<u8"), _unpack(table, "counts", "<u4").astype(np.int64))
        words, at = np.unique(first, return_index=True)
        kinds = [np.add.reduceat(x.astype(np.int64), at).astype("<u4") for x in (count == 1, count == 2, count > 2)]
        _save(folder, f"contexts-{shard}", words=words, totals=np.add.reduceat(count, at), kinds=np.stack(kinds))
        keys = pair_hash(first, second)
        order = np.argsort(keys)
        _save(folder, f"pairs-{shard}", keys=keys[order], counts=count[order].astype("<u4"))
        stats = [int(count.sum()), int(count[second == END].sum()), len(count), int((words != START).sum()), *_by_count(count)]
        followed, n = np.unique(second, return_counts=True)
        cuts = np.searchsorted(_shard(followed, shards), np.arange(shards + 1))
        rows = [(-1, b"", b"", stats)]
        rows += [(s, followed[a:b].tobytes(), n[a:b].astype("<u4").tobytes(), None) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pa.Table.from_pylist([dict(zip(_MERGED.names, row, strict=True)) for row in rows], _MERGED)

    return merge


def _merge_words(folder: str) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        words, at = np.unique(_unpack(table, "words", "<u8"), return_inverse=True)
        counts = np.bincount(at, _unpack(table, "counts", "<u4"), len(words)).astype(np.int64)
        _save(folder, f"followers-{shard}", words=words, counts=counts)
        return pa.table({"stats": pa.array([[*_by_count(counts), int((counts > 2).sum())]], pa.list_(pa.int64()))})

    return merge


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """The three discounts from the numbers of items seen 1 to 4 times; halves where a tiny corpus lacks one."""
    if min(n) == 0:
        return (0.5, 1.0, 1.5)
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))


def _totals(df: DataFrame, n: int) -> list[int]:
    row = df.select(*(F.sum(F.get("stats", F.lit(i))).alias(f"s{i}") for i in range(n))).first()
    return [int(x or 0) for x in row]


def train(texts: DataFrame, shards: int | None = None) -> NgramModel:
    """Count a model over the column `text` of all rows.

    A null text counts as an empty one: a single end token.  `shards` defaults
    to the next power of two from spark.sql.shuffle.partitions, the setting that
    follows the size of shuffles.  A frame without rows gives a model that
    knows no word.
    """
    spark = texts.sparkSession
    wanted = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = min(1 << 16, 1 << (wanted - 1).bit_length())
    folder = new_work_dir(spark, "ngram-model")
    packed = texts.select("text").mapInArrow(_count_pairs(shards), "shard int, firsts binary, runs binary, seconds binary, counts binary")
    merged = stage(packed.groupBy("shard").applyInArrow(_merge_pairs(folder, shards), "shard int, words binary, counts binary, stats array<bigint>"), "ngram-words")
    tokens, ends, pairs, words, *seen = _totals(merged.filter("shard = -1"), 8)
    followers = merged.filter("shard >= 0").groupBy("shard").applyInArrow(_merge_words(folder), "stats array<bigint>")
    *met, many = _totals(followers, 5)
    return NgramModel(folder, shards, tokens, ends, words + (ends > 0), pairs, _discounts(seen), _discounts(met), (met[0], met[1], many))


class _Lookup:
    """The arrays of a model, opened shard by shard as texts ask for them."""

    def __init__(self, model: NgramModel) -> None:
        self.model, self.open = model, {}

    def _array(self, name, key, kind):
        if (name, key) not in self.open:
            self.open[name, key] = _load(self.model.folder, name, key, kind)
        return self.open[name, key]

    def find(self, table: str, key: str, wanted: np.ndarray, shard: np.ndarray, values: dict[str, int]) -> list[np.ndarray]:
        """The stored values of each wanted hash, 0 where it isn't stored; values: name and number of rows of each array."""
        out = [np.zeros((rows, len(wanted)), np.int64) for rows in values.values()]
        order = np.lexsort((wanted, shard))
        cuts = np.searchsorted(shard[order], np.arange(self.model.shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            at, name = order[cuts[s] : cuts[s + 1]], f"{table}-{s}"
            stored = self._array(name, key, np.uint64)
            if len(stored):
                place = np.minimum(np.searchsorted(stored, wanted[at]), len(stored) - 1)
                hit = stored[place] == wanted[at]
                for found, value in zip(out, values, strict=True):
                    found[:, at[hit]] = self._array(name, value, np.int64)[..., place[hit]]
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        m = self.model
        before, token, n_tokens = _tokens(texts)
        words, at = np.unique(np.concatenate((token, before)), return_inverse=True)
        now, last = at[: len(token)], at[len(token) :]
        shard = _shard(words, m.shards)
        totals, kinds = self.find("contexts", "words", words, shard, {"totals": 1, "kinds": 3})
        (follows,) = self.find("followers", "words", words, shard, {"counts": 1})
        totals, follows = totals[0], follows[0]
        count = np.where(words == END, m.ends, np.where(words == START, 0, totals))
        discount = np.array([0.0, *m.word_discounts])
        rest = np.dot(m.word_discounts, m.words_by_count) / max(m.pairs, 1) if m.pairs else 1.0
        lower = np.maximum(follows - discount[np.minimum(follows, 3)], 0) / max(m.pairs, 1) + rest / (m.words + 1)
        pairs, place, back = np.unique(pair_hash(before, token), return_index=True, return_inverse=True)
        (seen,) = self.find("pairs", "keys", pairs, shard[last[place]], {"counts": 1})
        seen = seen[0][back]
        discount = np.array([0.0, *m.pair_discounts])
        total = totals[last]
        kept = np.where(total > 0, np.dot(m.pair_discounts, kinds)[last] / np.maximum(total, 1), 1.0)
        p = np.maximum(seen - discount[np.minimum(seen, 3)], 0) / np.maximum(total, 1) + kept * lower[now]
        base = np.log10((count + 0.1) / (m.tokens + 0.1 * (m.words + 1)))
        begin = np.cumsum(n_tokens) - n_tokens  # every text has a token, so no sum is empty
        sums = [np.add.reduceat(x, begin) for x in ((count > 0)[now].astype(np.int64), base[now], np.log10(p))]
        return dict(zip(("n_tokens", "n_known", "base_score", "score"), (n_tokens, *sums), strict=True))


def score(docs: DataFrame, model: NgramModel, keep: list[str]) -> DataFrame:
    """Score the column `text` of all rows; `keep` names the columns to carry along.

    Adds n_tokens, n_known (tokens that training texts hold), base_score (a
    unigram model with 0.1 added to each count) and score (this model), both as
    log10 probabilities of the whole text, and perplexity.  A null or empty
    text is one end token.
    """

    def run(batches):
        lookup = _Lookup(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                columns = {name: part.column(name) for name in keep} | {k: pa.array(v) for k, v in lookup.score(part.column("text")).items()}
                yield pa.RecordBatch.from_pydict(columns)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    scored = docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, f"{kept}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, split by a hash of the id.

    `held_out` marks the other tenth.  Rows without an id are learned from.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_bucket("doc_id", 10) == 0, F.lit(False))
    model = train(docs.filter(~held_out))
    scored = score(docs.select("doc_id", held_out.alias("held_out"), "text"), model, ["doc_id", "held_out"])
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))
