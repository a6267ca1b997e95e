"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on the few characters
around them, found by deterministic coin tossing.  The phrases' names, hashes of
what they hold, are cut into phrases again, level upon level.  Equal passages thus
get equal phrases, except at their edges, wherever they stand.  A text's signature
has the hashes of all phrase names of one level and those above it, so that texts
of any length show the passages they share.  The fingerprint, a digest of fixed
size for the likeness of whole texts, keeps the smallest of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm.common import mix, pair_hash, read_table, stage

_LEVEL, _KEPT, _DIGITS = 3, 64, 8
_LOWEST_BIT = np.array([(i & -i).bit_length() - 1 if i else 0 for i in range(256)], np.uint8)


def _cut(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group names into phrases and name these; `first` marks where texts begin."""
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(names)))
    names, first = names[at], first[at]  # repeats are one name, so that neighbours differ
    names[times > 1] = pair_hash(names[times > 1], times[times > 1].astype(np.uint64))

    # A name's label is the lowest bit in which it differs from the one before it,
    # with its value there.  Neighbours still differ; a few rounds leave 6 labels.
    before = np.roll(names, 1)
    before[first] = ~names[first]
    differ = names ^ before
    bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    label = (2 * bit + ((names >> bit) & np.uint64(1))).astype(np.uint8)
    for _ in range(3):
        before = np.roll(label, 1)
        before[first] = ~label[first]
        bit = _LOWEST_BIT[label ^ before]
        label = 2 * bit + ((label >> bit) & 1)
    peak = first.copy()
    peak[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~first[2:]

    at = np.flatnonzero(peak)
    size = np.diff(np.append(at, len(names)))
    phrase = names[at]
    for i in range(1, int(size.max(initial=0))):
        longer = np.flatnonzero(size > i)
        phrase[longer] = pair_hash(phrase[longer], names[at[longer] + i])
    return phrase, first[at]


def signatures(texts: list[bytes]) -> list[str]:
    """The phrases of each text: all their hashes, of 8 hexadecimal digits each, in order; empty for an empty text."""
    out = [""] * len(texts)
    full = [i for i, text in enumerate(texts) if text]
    if not full:
        return out
    names = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    first = np.zeros(len(names), bool)
    first[np.cumsum([0, *(len(texts[i]) for i in full[:-1])])] = True
    found = []
    for level in range(1, 64):
        names, first = _cut(names, first)
        if level >= _LEVEL:
            found.append((np.cumsum(first) - 1, names))
        if len(names) == len(full):
            break
    if not found:
        found = [(np.arange(len(full)), names)]
    text, names = (np.concatenate(x) for x in zip(*found, strict=True))
    short = mix(names) >> np.uint64(32)
    keys = np.unique((text.astype(np.uint64) << np.uint64(32)) | short)
    cuts = np.searchsorted(keys, np.arange(len(full) + 1, dtype=np.uint64) << np.uint64(32))
    for i, a, b in zip(full, cuts[:-1], cuts[1:], strict=True):
        out[i] = (keys[a:b] & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    return out


def digest(signature: str) -> str:
    """The fingerprint that a signature gives: its 64 smallest hashes."""
    return signature[: _KEPT * _DIGITS]


def fingerprints(texts: list[bytes]) -> list[str]:
    """A fingerprint of each text: up to 64 hashes of 8 hexadecimal digits, in order; empty for an empty text."""
    return [digest(signature) for signature in signatures(texts)]


def likeness(a: str, b: str) -> float:
    """The share of phrase names that two texts have in common, 0 to 1, as their fingerprints show it."""
    x, y = ({s[i : i + _DIGITS] for i in range(0, len(s), _DIGITS)} for s in (a, b))
    if not x and not y:
        return 1.0
    least = sorted(x | y)[: min(_KEPT, max(len(x), len(y)))] if max(len(x), len(y)) == _KEPT else x | y
    return sum(h in x and h in y for h in least) / len(least)


def with_next(docs: DataFrame) -> DataFrame:
    """Deal the documents out by ranges of doc_id, each range sorted and followed by a copy (`guest`) of the next range's first document.

    The last range is followed by the first document of all.  Only the limits of
    the ranges, a few numbers for each task, pass through the driver.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.col("doc_id").cast("double")
    ids = docs.select("doc_id", place.alias("place"))
    limits = ids.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [float("-inf"), *sorted(set(limits)), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    by_range = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    heads = stage(by_range.transform(ids).groupBy("range").agg(F.min("doc_id").alias("head")), "ranges")
    order, every = Window.orderBy("range"), Window.partitionBy()
    heads = heads.select("head", F.coalesce(F.lag("range").over(order), F.max("range").over(every)).alias("before"))
    # One row for each range, so the heads may go to every task.
    dealt = by_range.transform(docs.withColumn("place", place)).join(F.broadcast(heads), F.col("doc_id") == F.col("head"), "left")
    copies = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))
    dealt = dealt.select("doc_id", "text", F.explode(copies).alias("at")).select("doc_id", "text", "at.*").filter("range is not null")
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "guest", "doc_id")


def _edited(text: str, following: str) -> str:
    part = len(text) // 4
    return text[: len(text) - part] + following[:part]


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, whose last quarter gives way to the start of the next document by doc_id.

    Returns doc_id, n_chars, edited_sha256, both fingerprints, both signatures
    (phrases, edited_phrases), and the likeness of the text's fingerprint to the edited text's (near_edited) and to the next
    document's (near_next).  After the last document comes the first.  A null
    text counts as empty.  Rows without an id are left out: they have no place in
    the order.
    """
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, phrases string, edited_phrases string"

    def run(batches):
        held: list[tuple] = []

        def compared():
            texts = [row[1] for row in held]
            edits = [_edited(a, b) for a, b in zip(texts[:-1], texts[1:], strict=True)]
            encoded = [edit.encode() for edit in edits]
            phrases = signatures([*(text.encode() for text in texts), *encoded])
            own = [digest(signature) for signature in phrases]
            rows = []
            for i, (doc_id, text, place, guest) in enumerate(held[:-1]):
                if not guest and held[i + 1][2] == place:
                    edit = own[len(texts) + i]
                    rows.append((doc_id, len(text), hashlib.sha256(encoded[i]).hexdigest(), own[i], edit, likeness(own[i], edit), likeness(own[i], own[i + 1]), phrases[i], phrases[len(texts) + i]))
            return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], kinds)

        names = [x.split()[0] for x in schema.split(", ")]
        kinds = pa.schema(list(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, *[pa.string()] * 2], strict=True)))
        size = 0
        for batch in batches:
            for doc_id, text, place, guest in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                held.append((doc_id, text or "", place, guest))
                size += len(text or "")
                if size > 1 << 20 and len(held) > 1:
                    yield compared()
                    held, size = held[-1:], len(held[-1][1])
        if held:
            yield compared()

    ordered = with_next(docs.select("doc_id", "text").filter("doc_id is not null"))
    return ordered.select("doc_id", "text", "range", "guest").mapInArrow(run, schema)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edits(read_table(spark, folder, "documents"))
