"""Hot-key handling for joins between the large reading feeds and customer tables.

A single account (a shared front-desk login, a family device) can hold a
large share of all readings.  A plain shuffle join sends all of that key's
rows to one task.  Adaptive execution can split such a partition only when
both join inputs come straight from a shuffle, which chained joins on one
key do not satisfy, so the hot keys are also handled explicitly:

1. :func:`find_hot_keys` counts rows per key with a partial (map-side)
   aggregate and keeps the keys with more rows than an even share of one
   task.  Fewer keys than tasks can exceed that share, so the list is
   bounded at any size of the data;
2. :func:`salted_join` gives each large-side row of a hot key a salt in
   ``[0, salts)``, by the key's own number of salts, derived from the row's place in its
   files (so a retried task reproduces it: the large side is read from files, not from a
   shuffle) and repeats the small side's rows of those
   keys once per salt.  Non-hot keys keep salt 0 and one copy.

Salting never changes a result: every large row still meets exactly the
small rows of its key, once each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HotKeys:
    """Keys holding more rows than one task should process, and each key's number of salts."""

    values: tuple = field(default_factory=tuple)
    salts: tuple[int, ...] = field(default_factory=tuple)

    def __bool__(self) -> bool:
        return bool(self.values)

    def salts_of(self, key: Column) -> Column:
        """The number of salts of a key column: 1 for keys that are not hot."""
        pairs = [F.lit(x) for pair in zip(self.values, self.salts, strict=True) for x in pair]
        return F.when(key.isin(list(self.values)), F.create_map(*pairs)[key]).otherwise(F.lit(1))


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, key: str, min_rows: int | None = None, tasks: int | None = None) -> HotKeys:
    """The keys with more than ``min_rows`` rows, by default an even share of one of ``tasks`` (the shuffle's).

    Reads only the key column; the per-key counts are combined map-side, so
    the hot key itself costs one row per task before the shuffle.  Each key
    gets as many salts as it holds shares.
    """
    if min_rows is None:
        tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        share = Fraction(max(df.count(), 1), tasks)
    else:
        share = Fraction(min_rows)
    counts = (
        df.where(df[key].isNotNull())
        .groupBy(df[key].alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > math.floor(share))
        .orderBy(F.col("n").desc(), "k")
        .collect()
    )
    return HotKeys(tuple(r["k"] for r in counts), tuple(math.ceil(r["n"] / share) for r in counts))


def _salt_large(df: DataFrame, key: Column, hot: HotKeys, by_value: bool = False) -> Column:
    """A row's salt from its place in the files, so that equal rows spread too; in a stream or ``by_value``, from its values."""
    place = F.xxhash64(*[df[c] for c in df.columns]) if by_value or df.isStreaming else F.xxhash64(F.monotonically_increasing_id())
    return F.coalesce(F.pmod(place, hot.salts_of(key)), F.lit(0)).cast("int")


def salt_loads(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """Rows in each salted slice of the hot keys, as :func:`salted_join` deals them over ``tasks``.

    Columns: key, slice (from 0), key_rows, slices, rows, and share (of all rows of ``df``).
    """
    hot, total = find_hot_keys(df, key, tasks=tasks), df.count()
    spark = df.sparkSession
    slices = spark.createDataFrame(list(zip(hot.values, hot.salts, strict=True)), "key string, slices int")
    slices = slices.select("key", "slices", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    rows = df.select(df[key].alias("key"), (_salt_large(df, df[key], hot) if hot else F.lit(0)).alias("slice"))
    rows = rows.where(F.col("key").isin(list(hot.values))).groupBy("key", "slice").agg(F.count(F.lit(1)).alias("rows"))
    found = F.coalesce("rows", F.lit(0))
    return slices.join(rows, ["key", "slice"], "left").select(
        "key",
        "slice",
        F.sum(found).over(Window.partitionBy("key")).alias("key_rows"),
        "slices",
        found.alias("rows"),
        (found / max(total, 1)).alias("share"),
    )


def _salt_small(key: Column, hot: HotKeys) -> Column:
    return F.explode(F.sequence(F.lit(0), hot.salts_of(key) - 1))


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_keys: str | Sequence[str],
    small_keys: str | Sequence[str],
    how: str,
    hot: HotKeys,
    by_value: bool = False,
) -> DataFrame:
    """Join ``large`` to ``small`` with the first key pair's hot values spread over salts.

    ``how`` is ``inner`` or ``left_semi``; the result has the columns the
    plain join would have.  A ``large`` side that comes from a shuffle needs
    ``by_value``, as its rows have no fixed place.
    """
    large_keys = [large_keys] if isinstance(large_keys, str) else list(large_keys)
    small_keys = [small_keys] if isinstance(small_keys, str) else list(small_keys)
    if how not in ("inner", "left_semi"):
        raise ValueError(f"salted_join supports inner and left_semi joins, not {how!r}")
    if not hot:
        cond = None
        for lk, sk in zip(large_keys, small_keys):
            term = large[lk] == small[sk]
            cond = term if cond is None else cond & term
        return large.join(small, cond, how)
    salted_large = large.withColumn("_salt", _salt_large(large, large[large_keys[0]], hot, by_value))
    salted_small = small.select("*", _salt_small(small[small_keys[0]], hot).alias("_salt_s"))
    cond = salted_large["_salt"] == salted_small["_salt_s"]
    for lk, sk in zip(large_keys, small_keys):
        cond = cond & (salted_large[lk] == salted_small[sk])
    joined = salted_large.join(salted_small, cond, how)
    return joined.drop("_salt", "_salt_s")
