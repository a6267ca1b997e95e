"""The current customer table, kept up by merging each day's delivered records into it.

Current records are stored in buckets by email.  A run rewrites only the buckets that
its delivery touches; the log of runs tells which run wrote each bucket last.  What a
run changed is logged per email, consent changes included.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ..functions.columns import next_run
from ..schemas import CUSTOMER_COLUMNS, CUSTOMER_LANDING, RESEARCH_CONSENT
from ..sources.catalog import register_partitioned_view
from ..sources.commits import RUN, finish_run, finished_runs, read_finished
from .customers import merge_latest

_LOG = f"{RUN}, upto bigint, buckets array<int>"
_CHANGES = "run_at timestamp, email string, change string, records bigint, consented_before boolean, consents_after boolean"
_STORED = StructType(CUSTOMER_LANDING.fields).fields
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _live(log: list[Row], buckets: list[int] | None = None) -> str:
    """SQL condition on run and bucket that holds for the latest copy of each bucket, or of some buckets."""
    last = {b: entry["run"] for entry in log for b in entry["buckets"]}
    parts: dict[str, list[int]] = {}
    for bucket, run in last.items():
        if buckets is None or bucket in buckets:
            parts.setdefault(run, []).append(bucket)
    return " OR ".join(f"(run = '{run}' AND bucket IN ({', '.join(map(str, held))}))" for run, held in parts.items()) or "false"


def _current(spark: SparkSession, root: str, log: list[Row], buckets: list[int] | None = None) -> DataFrame:
    stored = StructType([*_STORED]).add("bucket", IntegerType())
    return read_finished(spark, root, "current", stored, log).where(_live(log, buckets)).select(*CUSTOMER_COLUMNS)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's latest records, as of the last finished run."""
    root = root.rstrip("/")
    return _current(spark, root, finished_runs(spark, root, _LOG))


def _changes(before: DataFrame, after: DataFrame, run_at: Column) -> DataFrame:
    """Emails whose set of current records differs; records are compared one by one, so an email may have any number."""
    sides = before.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(after.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    records = sides.groupBy(*CUSTOMER_COLUMNS).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    consents = F.coalesce(F.col(RESEARCH_CONSENT) > 0, F.lit(False))
    emails = records.groupBy("email").agg(
        F.max(F.col("_old") != F.col("_new")).alias("_changed"),
        F.when(F.max("_old") == 1, "updated").otherwise("added").alias("change"),
        F.sum("_new").alias("records"),
        F.max((F.col("_old") == 1) & consents).alias("consented_before"),
        F.max((F.col("_new") == 1) & consents).alias("consents_after"),
    )
    return emails.where("_changed").select(run_at.alias("run_at"), "email", "change", "records", "consented_before", "consents_after")


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, database: str, hour: int = 4, buckets: int = 64) -> DataFrame:
    """Replay daily merges, at ``hour`` UTC, over customer records with ``delivered_at``; the log of all changes.

    Each run takes the rows that arrived since the one before it, and the current
    table then holds each email's latest records among all rows taken.  Called again
    with the same root, it goes on after the last finished run.  Rows without an email
    or a time of arrival are left out.  ``buckets`` is fixed by a root's first call: at
    most so many files are rewritten a run, and a run with few customers rewrites few.
    """
    root = root.rstrip("/")
    log = finished_runs(spark, root, _LOG)
    arrived = F.unix_micros("delivered_at")
    new = deliveries.where("email IS NOT NULL AND delivered_at IS NOT NULL")
    if log:
        new = new.where(arrived > log[-1]["upto"])
    bucket = F.pmod(F.xxhash64("email"), F.lit(buckets)).cast("int")
    # a row per day and bucket: as many as the calendar and the setting have
    touched: dict[int, list[int]] = {}
    for r in new.select(next_run(arrived, hour).alias("due"), bucket.alias("bucket")).distinct().collect():
        touched.setdefault(r["due"], []).append(r["bucket"])
    for due in sorted(touched):
        after = F.lit(True) if not log else arrived > log[-1]["upto"]
        run = uuid.uuid4().hex
        before = _current(spark, root, log, touched[due])
        merged = merge_latest(before, new.where(after & (arrived <= due))).withColumn("bucket", bucket)
        merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{root}/current/run={run}")
        now = spark.read.schema(StructType([*_STORED])).parquet(f"{root}/current/run={run}").select(*CUSTOMER_COLUMNS)
        at = F.lit(_EPOCH + timedelta(microseconds=due))
        _changes(before, now, at).coalesce(1 + len(touched[due]) // 8).write.parquet(f"{root}/changes/run={run}")
        finish_run(spark, root, _LOG, run, due, sorted(touched[due]))
        log = finished_runs(spark, root, _LOG)
    if log:
        parts = {"run": "string", "bucket": "int"}
        register_partitioned_view(spark, database, "customer_current", CUSTOMER_LANDING, "parquet", f"{root}/current", parts, _live(log))
    return read_finished(spark, root, "changes", _CHANGES, log).drop("run")
