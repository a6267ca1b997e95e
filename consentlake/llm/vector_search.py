"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into blocks.  Each block of queries meets each block of
candidates in one matrix product, which keeps only its own best k per query.
The short lists are then merged in a tree, a few stripes of candidates at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm.common import meet, read_table, whole_products

_QUERIES, _CANDIDATES, _FAN_IN = 1024, 8192, 16
_BLOCK = "dim int, ids binary, vectors binary"


def _blocks(rows: int):
    """Pack vec_id and embedding into blocks of up to `rows` vectors of one length, in order of id."""

    def packed(dim, ids, vectors):
        order = np.argsort(ids, kind="stable")
        for i in range(0, len(order), rows):
            at = order[i : i + rows]
            yield pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "ids": pa.array([ids[at].tobytes()], pa.binary()), "vectors": pa.array([vectors[at].tobytes()], pa.binary())})

    def run(batches):
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            ids, lists = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("embedding")
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
            bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
            good = bad[ends[1:]] == bad[ends[:-1]]
            for dim in np.unique(np.diff(ends)[good]):
                rows_at = np.flatnonzero(good & (np.diff(ends) == dim))
                taken = values[ends[rows_at][:, None] + np.arange(dim)]
                held.setdefault(int(dim), []).append((ids[rows_at], np.floor(64 * taken)))
                if sum(len(x[0]) for x in held[dim]) >= rows:
                    yield from packed(dim, *map(np.concatenate, zip(*held.pop(int(dim)), strict=True)))
        for dim, parts in held.items():
            yield from packed(dim, *map(np.concatenate, zip(*parts, strict=True)))

    return run


def _best(k: int):
    """The best k of each tile for each query; of equal scores, the smaller ids."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, others = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["other_ids"], np.int64)
                score = whole_products(np.frombuffer(row["vectors"]).reshape(len(ids), row["dim"]), np.frombuffer(row["other_vectors"]).reshape(len(others), row["dim"]))
                free = ids[:, None] != others
                score[~free] = np.iinfo(np.int64).min
                n = min(k, len(others))
                least = np.partition(score, len(others) - n, axis=1)[:, len(others) - n, None]
                above = score > least
                level = score == least
                level &= np.cumsum(level, axis=1) <= n - above.sum(axis=1, keepdims=True)
                query, other = np.nonzero((above | level) & free)
                yield pa.RecordBatch.from_pydict({"stripe": pa.array(np.full(len(query), row["stripe"]), pa.int32()), "query_id": ids[query], "vec_id": others[other], "score": score[query, other]})

    return run


def search(queries: DataFrame, candidates: DataFrame, k: int = 20, stripes: int | None = None) -> DataFrame:
    """Each query's k best candidates by inner product of floor(64 * x), the query's own id left out.

    Both frames hold vec_id and embedding (array of float or double).  Vectors
    that are null, or hold a null, NaN or infinite component, take no part;
    neither do rows without an id.  Vectors of different lengths don't meet.
    Repeated candidates are listed each time, repeated queries once.  Scores
    beyond 64 bits are held at the limit.  `stripes` is the number of groups of
    blocks that are searched apart, by default spark.sql.shuffle.partitions; each
    holds a share of the queries and a share of the candidates.
    """
    stripes = stripes or int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    asked = queries.filter(usable).select("vec_id", "embedding").dropDuplicates(["vec_id"]).mapInArrow(_blocks(_QUERIES), _BLOCK)
    given = candidates.filter(usable).select("vec_id", "embedding").mapInArrow(_blocks(_CANDIDATES), _BLOCK)
    given = given.select("dim", F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))
    ratio = queries.filter(usable).count() / max(candidates.filter(usable).count(), 1)
    best = meet(asked, given, ["dim"], ratio, stripes).withColumnRenamed("column", "stripe").mapInArrow(_best(k), "stripe int, query_id bigint, vec_id bigint, score bigint")
    while True:
        stripes = math.ceil(stripes / _FAN_IN)
        best = best.withColumn("stripe", F.floor(F.col("stripe") / _FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "stripe").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        if stripes == 1:
            return best.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors.filter("vec_id % 20 = 0"), vectors)
