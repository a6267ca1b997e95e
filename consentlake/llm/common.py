"""Helpers shared by the training-data operators: staging, text slices, word hashes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then start from files that every executor can reach: nothing
    is computed twice, and a lost executor costs no earlier work.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(column: str, buckets: int) -> Column:
    """crc32 of an id's text, modulo buckets: a split that depends on nothing but the id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text each (one long text may exceed it)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(size):
        before = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def whole_products(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Inner products of all rows, which hold whole numbers: by floating point where that is exact, else by Python's integers, kept within 64 bits."""
    most = max(first.shape[1], 1) * np.abs(first).max(initial=0) * np.abs(second).max(initial=0)
    if most < float(1 << 53):
        return (first @ second.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(first) @ whole(second).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def meet(asked: DataFrame, given: DataFrame, keys: list[str], ratio: float, cells: int) -> DataFrame:
    """Join every row of `asked` with every row of `given` that has the same keys, on a grid of about `cells` cells.

    Rows are blocks of vectors with `ids`.  A block goes to the cells of one row or
    one column of the grid, not to every task; `ratio`, the size of `asked` to that
    of `given`, shapes the grid so that the least data moves.  Neither side is ever
    broadcast, however small its files are: unpacked and repeated, it may not fit.
    """
    rows = min(max(round(math.sqrt(cells * ratio)), 1), cells)
    columns = math.ceil(cells / rows)
    place, every = lambda n, ids: F.pmod(F.xxhash64(ids), F.lit(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("row", place(rows, "ids")).withColumn("column", every(columns))
    given = given.withColumn("column", place(columns, "other_ids")).withColumn("row", every(rows))
    keys = ["row", "column", *keys]
    return asked.repartition(cells, *keys).join(given.repartition(cells, *keys).hint("merge"), keys)


MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random odd number for each byte; A to Z share those of a to z.
_BYTE = np.random.default_rng(20240101).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * MIX
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * MIX + second)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


_POWER, _INVERSE = _powers(_BASE, 2 * _WINDOW), _powers(pow(_BASE, -1, 2**64), 2 * _WINDOW)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word (A-Z only), and each text's number of words.

    Words are runs of bytes other than space and \\t to \\r.  The hash is a
    polynomial over the bytes, taken from running sums, so no step runs per word.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin = 0
    while begin < len(data):
        end, width = len(data), _WINDOW
        while begin + width < len(data):  # end the window where a word ends, however long the word
            gaps = np.flatnonzero(cut[begin + 1 : begin + width + 1] | _SPACE[data[begin + 1 : begin + width + 1]])
            if len(gaps):
                end = begin + 1 + int(gaps[-1])
                break
            width *= 2
        part, edge = data[begin:end], cut[begin : end + 1]
        blank = _SPACE[part]
        first = np.flatnonzero(~blank & (edge[:-1] | np.concatenate(([True], blank[:-1]))))
        last = np.flatnonzero(~blank & (edge[1:] | np.concatenate((blank[1:], [True])))) + 1
        power, inverse = _POWER, _INVERSE
        if len(part) > len(power):
            power, inverse = _powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * power[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        places.append(first + begin)
        begin = end
    places = np.concatenate(places)
    return np.concatenate(hashes), np.diff(np.searchsorted(places, offsets))
