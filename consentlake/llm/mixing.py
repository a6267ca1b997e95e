"""Mixing of sources to target weights by pivotal rounding of copy numbers.

Each source's target, divided by its size, is the number of copies that each of
its documents should have: a whole part and a fraction.  The fractions are rounded
in pairs of documents of similar size.  Each pair moves its fraction from one to
the other at random until one of them is whole; what is left meets what other
pairs left, in a tree of small groups, until a source has one fraction.  The sum
of the fractions never changes, so a source's total stays close to its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm.common import WORD, read_table, stage

_GROUP, _RUN = 64, 1 << 16
_UNIT = "struct<size: bigint, doc_id: bigint, fraction: double>"


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")


def _key(size: Column) -> Column:
    """What rows have in common that the mix treats alike: id, source and size, or the content of rows without an id."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text")).otherwise(F.xxhash64("doc_id", "source", size))


def with_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, the number of words (0 for a null text), and key, which rows that repeat each other share."""
    return docs.select("doc_id", "source", _size().alias("size"), _key(_size()).alias("key"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Each source's size and target.

    Sources in order of code points, null last, take the weights in turn and
    share `share` times the total size.  No target exceeds `most` times its
    source's size; what is over goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
    # Sources reach their limits in the order of limit to weight.  `level` is the
    # share of a weight once all sources before this one are at their limits; the
    # largest level is the one that holds for the sources below their limits.
    limit = F.col("source_size") * most
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - before) / left
    sources = sources.withColumn("level", level)
    target = F.least(limit, F.max("level").over(every) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _uniform(*values: Column | str) -> Column:
    """A number from 0 to 1 that depends on the values alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 52)) / float(1 << 52)


def _pair(state: Column, unit: Column) -> Column:
    """One step along a group: the fraction carried so far meets the next document's."""
    held = state["held"]
    a, b = held["fraction"], unit["fraction"]
    both, draw = a + b, _uniform(held["doc_id"], unit["doc_id"])
    first_is_whole = F.when(both < 1, draw * both < b).otherwise(draw < (1 - b) / (2 - both))
    whole, kept = F.when(first_is_whole, held).otherwise(unit), F.when(first_is_whole, unit).otherwise(held)
    done = F.struct(whole["doc_id"].alias("doc_id"), (both >= 1).cast("int").alias("extra"))
    rest = F.struct(kept["size"].alias("size"), kept["doc_id"].alias("doc_id"), F.when(both < 1, both).otherwise(both - 1).alias("fraction"))
    return F.when(held.isNull(), F.struct(unit.alias("held"), state["done"].alias("done"))).otherwise(F.struct(rest.alias("held"), F.concat(state["done"], F.array(done)).alias("done")))


def _round(units: DataFrame, *groups: str | Column) -> DataFrame:
    """Pair the units within each group: `done`, and `held` with what is left of the group's fractions."""
    start = F.struct(F.lit(None).cast(_UNIT).alias("held"), F.array().cast("array<struct<doc_id: bigint, extra: int>>").alias("done"))
    listed = units.groupBy("source", *groups).agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "fraction"))).alias("units"))
    return stage(listed.select("source", F.aggregate("units", start, _pair).alias("state")).select("source", "state.*"), "mixing")


def _plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each key, its `rows`, and the `whole` copies of each of them; `extras` of them get one more.

    If n rows have one key, the whole part of n times their fraction is certain, and
    only the rest is drawn.
    """
    keys = sized.groupBy("key", "doc_id", "source", "size").agg(F.count("*").alias("rows"))
    planned = keys.join(targets, keys["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = planned.withColumn("whole", F.floor(ratio + 1e-12))
    share = F.col("rows") * F.greatest(ratio - F.col("whole"), F.lit(0.0))
    planned = planned.withColumn("extras", F.floor(share + 1e-9)).withColumn("fraction", share - F.col("extras"))
    units = planned.filter("fraction > 1e-9").select("source", "size", F.col("key").alias("doc_id"), "fraction")
    scale = F.floor(F.log2(F.col("size") + 1.0) * 2)
    groups, level, done = math.ceil(units.count() / _GROUP), 0, None
    while True:
        dealt = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(max(groups, 1)))
        state = _round(units, scale, dealt) if groups else _round(units)
        found = state.select(F.explode("done").alias("d")).select("d.*")
        done = found if done is None else done.union(found)
        units = state.select("source", "held.*")
        if not groups:
            break
        groups, level = (math.ceil(groups / _GROUP) if groups > 1 else 0), level + 1
    last = units.select("doc_id", (_uniform("doc_id") < F.col("fraction")).cast("int").alias("extra"))
    extra = done.union(last).groupBy(F.col("doc_id").alias("key")).agg(F.max("extra").alias("extra"))
    return planned.join(extra, "key", "left").withColumn("extras", F.col("extras") + F.coalesce("extra", F.lit(0)))


def copies(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The number of copies of each row of `sized` (see with_sizes), with its source's size and target.

    Reruns give the same copies, however the rows are dealt out: all draws are
    hashes of keys.  Repeated rows share their copies as evenly as whole numbers
    allow.  Sources without words, and empty tables, get no copies.
    """
    numbers = lambda begin, end: F.explode(F.sequence(begin, end))
    rows = _plan(sized, targets).withColumn("_run", numbers(F.lit(0), F.floor((F.col("rows") - 1) / _RUN)))
    rows = rows.withColumn("_row", numbers(F.col("_run") * _RUN, F.least(F.col("_run") * _RUN + _RUN, "rows") - 1))
    number = F.col("whole") + (F.col("_row") < F.col("extras")).cast("int")
    return rows.select("doc_id", "source", "size", "source_size", "target", number.cast("bigint").alias("copies"))


def mix(docs: DataFrame, **targets) -> DataFrame:
    """The documents, each as often as the mix takes it; the columns stay as they are."""
    sized = stage(with_sizes(docs), "sizes")
    planned = _plan(sized, source_targets(sized, **targets)).filter("whole + extras > 0").select("key", "whole", "extras")
    rows = docs.select(_key(_size()).alias("key"), F.xxhash64("text").alias("order"), F.struct(*docs.columns).alias("row"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("order"))
    rows = rows.join(planned, "key").withColumn("number", F.col("whole") + (place <= F.col("extras")).cast("int"))
    return rows.filter("number > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("number").cast("int")))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 150% of all documents takes from each of them."""
    sized = stage(with_sizes(read_table(spark, folder, "documents")), "sizes")
    mixed = copies(sized, source_targets(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
