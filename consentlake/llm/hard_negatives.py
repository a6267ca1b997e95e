"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Each row stores its norm and its angles to a few reference directions.  Two rows'
angles to one direction leave an interval for the angle between them; its cosines,
multiplied by the norms, bound their score.  A row is held against a whole block of
anchors, by the range of their angles and norms.  Scores are computed only where these
bounds reach into a window that is still wanted: above an anchor's weakest positive
so far, or between the limits that a positive sets for its negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlake.llm.common import meet, stage, whole_products

_QUERIES, _BYTES, _STANDING = 512, 1 << 21, 64
_NONE = -(2**63) + 1
_SLACK = 1e-6
_BLOCK = "dim int, low int, high int, ids binary, labels binary, vectors binary, norms binary, angles binary, wanted binary"


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to the reference directions; a vector of length 0 has a right angle to all, as its scores are 0."""
    cosines = vectors @ references.T / np.maximum(norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def _directions(references: dict[int, np.ndarray], dim: int) -> np.ndarray:
    """Unit vectors of one length; where the sample held none, the diagonal."""
    return references.get(dim, np.full((1, dim), 1 / max(dim, 1) ** 0.5))


def _pack(references: dict[int, np.ndarray], rows: int | None = None):
    """Pack usable rows into blocks of one vector length, in order of id, with norms and angles."""

    def packed(dim, ids, labels, vectors, wanted):
        order = np.lexsort((ids, labels)) if rows else np.argsort(ids, kind="stable")
        step = rows or max(64, _BYTES // (8 * max(dim, 1)))
        for i in range(0, len(order), step):
            at = order[i : i + step]
            norms = np.sqrt((vectors[at] ** 2).sum(axis=1))
            parts = ids[at], labels[at], vectors[at], norms, _angles(vectors[at], norms, _directions(references, dim)), wanted[at]
            names = "ids", "labels", "vectors", "norms", "angles", "wanted"
            ends = {"dim": dim, "low": labels[at].min(), "high": labels[at].max()}
            yield pa.RecordBatch.from_pydict({k: pa.array([int(v)], pa.int32()) for k, v in ends.items()} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in zip(names, parts, strict=True)})

    def run(batches):
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            lists = batch.column("vector")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            begins = np.concatenate(([0], np.cumsum(lengths)))[:-1]
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            wanted = batch.column("wanted").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                parts = held.setdefault(int(dim), [])
                parts.append((ids[at], labels[at], values[begins[at][:, None] + np.arange(dim)], wanted[at]))
                if sum(len(x[0]) for x in parts) * max(dim, 1) * 8 >= 4 * _BYTES:
                    yield from packed(int(dim), *map(np.concatenate, zip(*held.pop(int(dim)), strict=True)))
        for dim, parts in held.items():
            yield from packed(dim, *map(np.concatenate, zip(*parts, strict=True)))

    return run


def _limits(scores: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest whole numbers s with low * score <= 100 * s <= high * score, without overflow."""
    whole, rest = np.divmod(scores, 100)
    return low * whole + -(-low * rest // 100), high * whole + high * rest // 100


def _foremost(anchor: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Marks scores that may be among their anchor's best k; anchors ascend, and each one's ids do.

    An anchor's scores are cut into k runs.  The least of the runs' highest scores
    is reached by k scores at least, so all below it can go, and all but the first k equal to it.
    """
    counts = np.bincount(anchor)
    many = counts >= k
    inside = many[anchor]
    counts = counts[many]
    if not len(counts):
        return np.ones(len(anchor), bool)
    begins = np.cumsum(counts) - counts
    runs = begins[:, None] + counts[:, None] * np.arange(k) // k
    reached = np.repeat(np.maximum.reduceat(score[inside], runs.ravel()).reshape(-1, k).min(axis=1), counts)
    level = score[inside] == reached
    seen = np.cumsum(level)
    before = np.repeat(seen[begins] - level[begins], counts)
    kept = ~inside
    kept[inside] = (score[inside] > reached) | (level & (seen - before <= k))
    return kept


class _Anchors:
    """A block of anchors and the best rows found so far, `k` for each of an anchor's windows."""

    def __init__(self, row: dict, k: int, limits: tuple[int, int] | None):
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32)
        n = len(self.ids)
        self.vectors, self.norms = np.frombuffer(row["vectors"]).reshape(n, row["dim"]), np.frombuffer(row["norms"])
        self.angles = np.frombuffer(row["angles"]).reshape(n, -1)
        wanted = np.frombuffer(row["wanted"], np.int64).reshape(n, -1)
        if limits:
            self.low, self.high = _limits(wanted, *limits)
            self.high = np.where(wanted == _NONE, _NONE, self.high)
        else:
            self.low, self.high = np.full((n, 1), _NONE + 1), np.full((n, 1), 2**63 - 1)
        self.same = limits is None
        self.scores, self.found = np.full((*self.low.shape, k), _NONE), np.zeros((*self.low.shape, k), np.int64)

    def _within_reach(self, norms: np.ndarray, angles: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The rows whose score bounds, over all angles and norms of the block's anchors, reach into a wanted window."""
        fits = np.ones(len(norms), bool)
        for mine, other in zip(self.angles.T, angles.T, strict=True):
            low, high = mine.min(), mine.max()
            nearest = np.cos(np.maximum(0, np.maximum(low - other, other - high)))
            farthest = np.where((low + other <= np.pi) & (high + other >= np.pi), -1, np.minimum(np.cos(low + other), np.cos(high + other)))
            above = norms * np.maximum(nearest * self.norms.min(), nearest * self.norms.max())
            below = norms * np.minimum(farthest * self.norms.min(), farthest * self.norms.max())
            slack = norms * self.norms.max() * _SLACK + 1
            fits &= (above + slack >= least.min()) & (below - slack <= most.max())
        return np.flatnonzero(fits)

    def meet(self, row: dict) -> None:
        # What a score must reach to enter any of an anchor's windows, and what it must not exceed.
        least = np.maximum(self.low, self.scores[:, :, -1])
        least, most = np.where(self.high >= least, least, 2**63 - 1).min(axis=1), self.high.max(axis=1)
        ids, labels = np.frombuffer(row["other_ids"], np.int64), np.frombuffer(row["other_labels"], np.int32)
        n = len(ids)
        at = self._within_reach(np.frombuffer(row["other_norms"]), np.frombuffer(row["other_angles"]).reshape(n, -1), least, most)
        if not len(at):
            return
        score = whole_products(self.vectors, np.frombuffer(row["other_vectors"]).reshape(n, row["dim"])[at])
        k = self.scores.shape[2]
        if self.same and len(at) >= k:
            # Each of k runs of rows has a score that reaches this, so lower ones can't be among the best k.
            own = np.where((self.labels[:, None] == labels[at]) & (self.ids[:, None] != ids[at]), score, _NONE)
            least = np.maximum(least, np.maximum.reduceat(own, np.arange(k) * len(at) // k, axis=1).min(axis=1))
        anchor, other = np.nonzero((score >= least[:, None]) & (score <= most[:, None]))
        score, ids, labels = score[anchor, other], ids[at[other]], labels[at[other]]
        fits = ((self.labels[anchor] == labels) == self.same) & (self.ids[anchor] != ids) & (score > _NONE)
        anchor, score, ids = anchor[fits], score[fits], ids[fits]
        for window in range(self.low.shape[1]):
            last, last_id = self.scores[anchor, window, -1], self.found[anchor, window, -1]
            better = (score > last) | ((score == last) & (ids < last_id))
            better &= (score >= self.low[anchor, window]) & (score <= self.high[anchor, window])
            if better.any():
                new = anchor[better], score[better], ids[better]
                kept = _foremost(*new[:2], k)
                self._keep(window, *(part[kept] for part in new))

    def _keep(self, window: int, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge new scores into the best so far; of equal scores, the smaller ids."""
        best, found = self.scores[:, window], self.found[:, window]
        k = best.shape[1]
        anchors = np.unique(anchor)
        anchor = np.concatenate((anchor, np.repeat(anchors, k)))
        score = np.concatenate((score, best[anchors].ravel()))
        ids = np.concatenate((ids, found[anchors].ravel()))
        order = np.lexsort((ids, -score, anchor))
        first = np.searchsorted(anchor[order], anchors)
        top = order[first[:, None] + np.arange(k)]
        best[anchors], found[anchors] = score[top], ids[top]

    def results(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > _NONE)
        return pa.RecordBatch.from_pydict({"anchor_id": self.ids[anchor], "window": pa.array(window, pa.int32()), "vec_id": self.found[anchor, window, place], "score": self.scores[anchor, window, place]})


def _scan(k: int, limits: tuple[int, int] | None):
    """The best rows of each tile's anchors; a task holds few blocks of anchors at a time and passes on the oldest."""

    def run(batches):
        standing: dict[bytes, _Anchors] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] not in standing:
                    if len(standing) == _STANDING:
                        yield standing.pop(next(iter(standing))).results()
                    standing[row["ids"]] = _Anchors(row, k, limits)
                standing[row["ids"]].meet(row)
        for anchors in standing.values():
            yield anchors.results()

    return run


def _best(anchors: DataFrame, blocks: DataFrame, ratio: float, k: int, limits: tuple[int, int] | None) -> DataFrame:
    others = blocks.select("dim", *(F.col(c).alias(f"other_{c}") for c in ("low", "high", "ids", "labels", "vectors", "norms", "angles")))
    tiles = meet(anchors, others, ["dim"], ratio, 2 * int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if limits is None:
        tiles = tiles.filter("low <= other_high and other_low <= high")
    else:
        tiles = tiles.filter("not (low = high and other_low = other_high and low = other_low)")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    best = tiles.mapInArrow(_scan(k, limits), "anchor_id bigint, window int, vec_id bigint, score bigint")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector, the whole numbers floor(scale * x), of rows that have all of them."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    return rows.filter(usable).select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), vector.alias("vector"))


def mine(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256, references: int = 8) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score low to high percent of the positive.

    Both frames hold vec_id, label (int) and embedding.  A row's score is its inner
    product with the anchor, both in whole numbers floor(scale * x), kept within
    64 bits.  An anchor's positives are the best `positives` other rows of its
    label.  Higher scores come first, then smaller ids.

    Rows with a null id, label or vector, or a null, NaN or infinite component, take
    no part; rows with an anchor's own id are never its partners, and vectors of
    different lengths don't meet.  Repeated rows are listed each time.  If several
    rows share an anchor's id, the least (label, vector) is the anchor.
    `references` is the number of vectors, the first by a hash of their id, that
    serve as directions; they only decide how much is skipped, not the result.
    """
    rows = _usable(rows, scale)
    anchors = _usable(anchors, scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*")
    anchors = stage(anchors, "anchors")
    sample: dict[int, list] = {}
    for r in rows.filter(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).collect():
        sample.setdefault(len(r.vector), []).append(np.array(r.vector) / np.linalg.norm(r.vector))
    directions = {dim: np.array(v) for dim, v in sample.items()}

    # Neighbours by label lie in one block, so that most blocks can be left out when positives are sought.
    none = F.array().cast("array<bigint>")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(parts, "label", F.xxhash64("vec_id")).withColumn("wanted", none)
    blocks = stage(sorted_rows.mapInArrow(_pack(directions), _BLOCK), "vector-blocks")
    ratio = anchors.count() / max(rows.count(), 1)

    asked = anchors.withColumn("wanted", none).mapInArrow(_pack(directions, _QUERIES), _BLOCK)
    best = stage(_best(asked, blocks, ratio, positives, None), "positives")
    scores = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    # Negatives of a positive below 0 would have to score above it and below it at once: there are none.
    wanted = [F.coalesce(F.get("found", F.lit(i))["score"], F.lit(_NONE)) for i in range(positives)]
    asked = anchors.join(scores, anchors["vec_id"] == scores["anchor_id"]).select("vec_id", "label", "vector", F.array(*wanted).alias("wanted"))
    found = _best(asked.mapInArrow(_pack(directions, _QUERIES), _BLOCK), blocks, ratio, negatives, (low, high))
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
