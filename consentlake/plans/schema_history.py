"""History of the landing files' schemas, kept up as files arrive.

Each file is parsed once.  What stays of it is a summary: the fields it holds, the
JSON types of their values and the days on which these arrived.  Summaries merge in any
order, so the schema of every day follows from them without reading a file again.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import normalize_key
from ..sources.commits import RUN, finish_run, finished_runs, read_finished
from ..sources.lines import key_types, widest_type

_SUMMARY = "object_key string, entity string, column_name string, json_type string, day date"


def crawl_new_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Summarise the files that no earlier crawl read, and return the summaries of all files.

    ``lines`` holds object_key, value and delivered_at.  A file without fields has one row without a field.
    """
    root = root.rstrip("/")
    crawls = finished_runs(spark, root)
    known = read_finished(spark, root, "summaries", _SUMMARY, crawls)
    new = lines.join(known.select("object_key").distinct(), "object_key", "left_anti")
    day = F.date_add(F.lit(date(1970, 1, 1)), F.floor(F.unix_micros("delivered_at") / 86_400_000_000).cast("int"))
    fields = key_types(new, file=F.col("object_key"), day=day).withColumn("column_name", normalize_key(F.col("key")))
    files = new.select("object_key", F.lit(None).alias("entity"), F.lit(None).alias("column_name"), F.lit(None).alias("json_type"), F.lit(None).alias("day"))
    found = fields.select("file", "entity", "column_name", "json_type", "day").union(files)
    run = uuid.uuid4().hex
    summary = found.withColumnRenamed("file", "object_key").groupBy("object_key", "entity", "column_name", "json_type").agg(F.min("day").alias("day"))
    summary.write.parquet(f"{root}/summaries/run={run}")
    finish_run(spark, root, RUN, run)
    return read_finished(spark, root, "summaries", _SUMMARY, finished_runs(spark, root)).drop("run")


def schema_history(summaries: DataFrame, prefix: str = "raw_", suffix: str = "_landing") -> DataFrame:
    """The days on which a column first stood in a folder's schema, or had another type than the day before.

    A column's type on a day is the widest over all values that arrived until then.
    """
    first = summaries.where("column_name IS NOT NULL").groupBy("entity", "column_name", "json_type").agg(F.min("day").alias("day"))
    days = first.groupBy("entity", "column_name", "day").agg(F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type"))).alias("types"))
    # a column has a handful of JSON types, so its history is a few rows
    order = Window.partitionBy("entity", "column_name").orderBy("day")
    typed = days.withColumn("data_type", widest_type(F.array_distinct(F.flatten(F.collect_list("types").over(order)))))
    typed = typed.withColumn("old_type", F.lag("data_type").over(order))
    changed = typed.where("old_type IS NULL OR old_type <> data_type")
    return changed.select(F.concat(F.lit(prefix), "entity", F.lit(suffix)).alias("table_name"), "column_name", F.col("day").alias("valid_from"), "data_type", "old_type")
