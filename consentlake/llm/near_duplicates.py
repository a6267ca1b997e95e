"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Signatures need two permutations only: one scatters the shingles, the other gives
every coordinate, shifted by one place each time.  Bands of coordinates deal the
documents into buckets.  Documents with equal shingle sets count once from there on.

Links are confirmed in two passes.  The first compares each document with the one
of its bucket that shares the most buckets, often the text that the others were
copied from.  This joins most groups with one comparison per document.  The second
pass takes the buckets that still hold documents of several groups, cuts them into
blocks, and compares block with block in matrix products, so no link is missed
between documents that share a bucket, and no list of all pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.common import MIX, mix, pair_hash, read_table, stage, text_bytes, text_slices, word_hashes

_ROWS, _BANDS = 5, 40  # a pair at 80% misses all bands once in 8 million
_CHUNK = 1 << 15
_BLOCK = 256


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text; a text with fewer words is one shingle, one without words has none."""
    hashes, counts = word_hashes(*text_bytes(texts))
    grams = hashes
    for i in range(1, words):
        grams = pair_hash(grams[: max(len(hashes) - i, 0)], hashes[i:])
    sets, begin = [], 0
    for n in counts.tolist():
        if n >= words:
            found = np.sort(grams[begin : begin + n - words + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            whole = hashes[begin : begin + n]
            sets.append(mix(np.array([n + sum(int(h) * pow(int(MIX), i + 1, 2**64) for i, h in enumerate(whole)) & (2**64 - 1)], np.uint64)) if n else whole)
        begin += n
    return sets


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """The bucket keys of some non-empty sets, a row for each set."""
    begin = np.cumsum([0, *map(len, sets[:-1])])
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), _BANDS), np.uint64)
    for shift in range(_ROWS * _BANDS):
        x = places + np.uint32(shift)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        band, row = divmod(shift, _ROWS)
        low = np.minimum.reduceat(x, begin).astype(np.uint64)
        keys[:, band] = pair_hash(keys[:, band] if row else np.uint64(band), low)
    return keys


def _features(words: int):
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 22):
                sets = shingle_sets(part.column("text"), words)
                size = np.array([len(s) for s in sets], np.int64)
                keys = np.zeros((len(sets), _BANDS), np.uint64)
                full = np.flatnonzero(size)
                ends = np.cumsum(size[full])
                for at in np.split(full, np.flatnonzero(np.diff(ends // _CHUNK)) + 1) if len(full) else []:
                    keys[at] = _bands([sets[i] for i in at])
                sums = [np.array([int(mix(s + np.uint64(seed)).sum()) for s in sets], np.uint64).view(np.int64) for seed in (1, 2)]
                bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * _BANDS, pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_shingles": size, "set_a": sums[0], "set_b": sums[1], "bands": bands})

    return run


def _linked(same: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int):
    return 100 * same >= percent * (a + b - same)


def _confirm_pairs(words: int, percent: int):
    """Keep the pairs whose full sets are similar enough."""

    def run(batches):
        for batch in batches:
            sets = {}  # a batch holds few different hubs
            for name, text in (("node", "text"), ("hub", "hub_text")):
                ids = batch.column(name).to_numpy()
                _, first = np.unique(ids, return_index=True)
                sets[name] = dict(zip(ids[first].tolist(), shingle_sets(batch.column(text).take(pa.array(first)), words), strict=True))
            found = []
            for node, hub in zip(batch.column("node").to_pylist(), batch.column("hub").to_pylist(), strict=True):
                a, b = sets["node"][node], sets["hub"][hub]
                found.append(bool(_linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)))
            yield batch.select(["node", "hub"]).filter(pa.array(found, pa.bool_()))

    return run


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each left set with each right one."""
    size = [len(s) for s in (*left, *right)]
    values, column, times = np.unique(np.concatenate((*left, *right)), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    row = np.repeat(np.arange(len(size)), size)
    keep = times[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    same = np.zeros((len(left), len(right)), np.float64)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (begin, begin + 4096))
        table = np.zeros((len(size), 4096), np.float32)
        table[row[a:b], column[a:b] - begin] = 1
        same += table[: len(left)] @ table[len(left) :].T
    return same.astype(np.int64)


def _confirm_tiles(words: int, percent: int):
    """Links between groups in a tile of two blocks of one bucket: as many as join all groups that touch."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sides = [row["left"], row["right"]]
                left, right = (shingle_sets(pa.array([m["text"] for m in side], pa.large_string()), words) for side in sides)
                same = _common(left, right)
                size = [np.array([len(s) for s in side]) for side in (left, right)]
                group = [np.array([m["component"] for m in side]) for side in sides]
                hit = _linked(same, size[0][:, None], size[1], percent) & (group[0][:, None] != group[1])
                at, to = np.nonzero(hit)
                _, first = np.unique(np.stack((group[0][at], group[1][to])), axis=1, return_index=True)
                yield pa.RecordBatch.from_pydict({"node": pa.array([sides[0][at[i]]["node"] for i in first], pa.int64()), "hub": pa.array([sides[1][to[i]]["node"] for i in first], pa.int64())})

    return run


def components(links: DataFrame) -> DataFrame:
    """The smallest node (`component`) that each node of some links (node, hub) reaches; nodes without links are left out.

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest node next to it.  The links turn into stars in a few rounds.
    """
    links = stage(links.select("node", "hub").filter("node <> hub").distinct(), "links")
    before = None
    while True:
        for larger in (True, False):
            both = links.select("node", "hub").union(links.select("hub", "node"))
            near = both if larger else both.filter("hub < node")
            least = both.groupBy("node").agg(F.least(F.min("hub"), F.first("node")).alias("least"))
            tied = near.join(least, "node").filter("hub > node" if larger else "hub < node")
            kept = tied.select(F.col("hub").alias("node"), F.col("least").alias("hub"))
            if not larger:
                kept = kept.union(least.select("node", F.col("least").alias("hub")))
            links = kept.filter("node <> hub").distinct()
        links = stage(links, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "hub"))).first()
        if now == before:
            return links.select("node", F.col("hub").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of word shingles are linked by `percent` of their union or more.

    Takes doc_id and text; other columns are ignored.  Returns a row for each
    input row: doc_id, n_shingles, component_id (the smallest id that links
    reach, its own included) and kept (whether that is its own id).  Texts that
    are null or hold no word have no shingles and no links.  Rows that share an
    id count as one document.  Rows without an id have no component and are kept.
    """
    docs = docs.select("doc_id", "text")
    features = stage(docs.mapInArrow(_features(words), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "shingles")
    usable = features.filter("n_shingles > 0 and doc_id is not null")
    sets = stage(usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "sets")

    buckets = usable.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    counts = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stage(buckets.join(counts, "bucket"), "buckets")
    texts = stage(docs.withColumnRenamed("doc_id", "node").join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "texts")

    met = shared.groupBy("node").agg(F.sum("members").alias("met"))
    hubs = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("hub")).select("bucket", "hub.node")
    pairs = shared.select("bucket", "node").join(hubs.withColumnRenamed("node", "hub"), "bucket").filter("node <> hub").select("node", "hub").distinct()
    with_texts = pairs.join(texts, "node").join(texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
    links = stage(with_texts.mapInArrow(_confirm_pairs(words, percent), "node bigint, hub bigint"), "links")

    groups = components(links)
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("node")).alias("who"), F.first("members").alias("members"))
    mixed = mixed.filter("low < high").groupBy("who", "members").agg(F.min("bucket").alias("bucket"))  # equal buckets once
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / _BLOCK)).alias("block")
    members = grouped.join(mixed.select("bucket"), "bucket", "left_semi").select("bucket", block, "node", "component").join(texts, "node")
    blocks = stage(members.groupBy("bucket", "block").agg(F.collect_list(F.struct("node", "component", "text")).alias("members")), "blocks")
    other = blocks.select("bucket", F.col("block").alias("other"), F.col("members").alias("right"))
    tiles = blocks.withColumnRenamed("members", "left").join(other, "bucket").filter("block <= other").select("left", "right")
    links = links.union(tiles.mapInArrow(_confirm_tiles(words, percent), "node bigint, hub bigint"))

    named = sets.join(components(links), "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = features.drop("bands").join(named, ["set_a", "set_b"], "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id; the columns stay as they are.

    Of rows that share an id, one stays.  Rows without an id all stay.
    """
    found = near_duplicates(docs, words, percent)
    kept = found.filter("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.filter("doc_id is null").select(*named.columns)).select(*docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2)
