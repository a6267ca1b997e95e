"""Contiguous shards of near equal size, cut from global running sums.

Rows are put in order over all partitions.  Each partition's total size, summed
over the partitions before it, tells where the partition begins in the whole; a
running sum inside the partition then places every row.  The whole is cut at equal
targets, so no task sees more than its own partition and no row is moved to
balance another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm.common import read_table, stage

_OWN = ("_size", "_part", "_place", "_begin", "_row")


def text_size(text: str = "text") -> Column:
    """What a document takes in a shard file: the UTF-8 bytes of its text (none if null) and 8 for its length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def assign(rows: DataFrame, size: Column, shards: int, order: list[str]) -> DataFrame:
    """The rows with `shard`, from 0 to shards - 1, and `slot`, the row's place in its shard from 0.

    Rows follow the columns of `order`, nulls first; rows that are equal there
    follow their place in the input, so a key that many rows share is spread
    like any other.  A row belongs to the shard in which its middle lies: a
    shard's size differs from an equal share by less than the largest row.  If
    rows are larger than a share, some shards stay empty.  Sizes are whole
    numbers of 0 or more, null counting as 0; if all are 0, every row is in shard 0.
    The columns of `rows` travel along unchanged (a clashing `shard` or `slot`
    is refused), so pass ids alone where texts aren't needed.
    """
    taken = {c.lower() for c in rows.columns} & {"shard", "slot", *_OWN}
    if taken:
        raise ValueError(f"the rows already have columns named {sorted(taken)}")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.withColumns({"_size": F.coalesce(size.cast("bigint"), F.lit(0)), "_place": F.monotonically_increasing_id()})
    # Written once: the partitions' bounds are sampled, and every later step must see the same ones.
    placed = stage(placed.repartitionByRange(parts, *order, "_place").withColumn("_part", F.spark_partition_id()), "shards")

    # One row per partition; their number is a setting and doesn't grow with the data.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum("_size").alias("size"), F.count("*").alias("rows"))
    totals = totals.select("_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_begin"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_row"), F.sum("size").over(Window.partitionBy()).alias("_all"))

    inside = Window.partitionBy("_part").orderBy(*order, "_place")
    middle = 2 * (F.col("_begin") + F.sum("_size").over(inside)) - F.col("_size")
    shard = F.least(F.floor(middle.cast("decimal(28,0)") * shards / (2 * F.greatest("_all", F.lit(1)))), F.lit(shards - 1)).cast("int")
    cut = placed.join(F.broadcast(totals), "_part").withColumns({"shard": shard, "_row": F.col("_row") + F.row_number().over(inside) - 1})
    first = cut.groupBy(F.col("shard").alias("_shard")).agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(first), F.col("shard") == F.col("_shard")).select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents as Parquet, one folder `shard=N` per shard, in order of doc_id and with their slots.

    A shard of many rows is written by several tasks, each a run of its slots.
    """
    placed = assign(docs, text_size(), shards, ["doc_id"])
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, with a checksum of each text (a null text's is that of no bytes)."""
    docs = read_table(spark, folder, "documents")
    light = docs.select("doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign(light, F.col("size"), 24, ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
