"""Scheduled lake runs: take the newly arrived rows and add to the five zone tables what they bring.

A run never removes rows: the zones are filters, semi joins and inner joins over
feeds that only grow.  So it adds, per zone,

* trusted customers: the new consenting records;
* trusted readings: the new readings of all trusted customers, and earlier readings
  of the customers that are new;
* curated customers: those that now have a reading for the first time, and new records;
* training pairs: those in which a reading or a customer is new.  Both kinds of readings
  are stored by week, and the partners of new readings are sought in their weeks only.

Landed files are sorted by a bucket of the reading's user or device, and what a new
customer brings in from earlier days is read for the buckets of new customers only:
Parquet's statistics let the scan pass over all other pages.

Each zone is stored as ``zones/<zone>/run=<number>/``.  One row in the run log, written
last, makes a run visible, with how far it has read each feed.  A run that was stopped
before that is done again under the same number.  The catalog gets one view per zone.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.columns import next_run
from ..operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from ..schemas import LANDING_TABLES, ZONE_SCHEMAS
from ..sources.catalog import register_partitioned_view
from ..streaming.incremental import file_stream, run_batches
from . import zones

FEEDS = ["customer_landing", "accelerometer_landing", "step_trainer_landing"]
ZONES = list(ZONE_SCHEMAS)

# (feed, after, upto, buckets) -> the feed's rows that arrived after one mark, up to another; None is no limit.
# Rows outside the buckets may be left out.
Reader = Callable[[str, int | None, int | None, list[int] | None], DataFrame]

_LOG_SCHEMA = StructType(
    [StructField("run", IntegerType()), StructField("built_at", TimestampType())]
    + [StructField(f"{feed}_upto", LongType()) for feed in FEEDS]
    + [StructField(f"{zone}_{what}", LongType()) for zone in ZONES for what in ("rows", "added")]
)
_TIMES = {"accelerometer_trusted": "timestamp", "step_trainer_trusted": "sensorReadingTime"}
_WEEK_MS, _LAST_WEEK = 7 * 86_400_000, 6_783
_KEYS = {"accelerometer_landing": "user", "step_trainer_landing": "serialNumber"}
_BUCKETS, _RANGES = 1 << 16, 16
_CUSTOMER_BYTES = 300


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BUCKETS)).cast("int")


def _week(time: Column) -> Column:
    """The week, counted from 1970-01-01, of an epoch time in milliseconds; -1 for null and for times outside 1970 to 2099.

    This bounds the number of week folders, whatever times the readings carry.
    """
    week = F.floor(time / _WEEK_MS)
    return F.when(week.between(0, _LAST_WEEK), week).otherwise(F.lit(-1)).cast("int")


def _read_or_none(spark: SparkSession, schema: StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def land_new_files(
    spark: SparkSession, sources: dict[str, str], root: str, source_format: str = "parquet"
) -> None:
    """Copy every newly delivered file of each feed into ``landing/<feed>/batch=<id>``."""
    for feed in FEEDS:

        def handle(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            _land(batch, root, feed, batch_id)

        stream = file_stream(spark, sources[feed], LANDING_TABLES[feed], source_format)
        run_batches(stream, f"{root}/_checkpoints/{feed}", handle)


def _land(rows: DataFrame, root: str, feed: str, batch: int) -> None:
    """Store a batch of a feed, readings sorted by bucket."""
    if feed in _KEYS:
        rows = rows.withColumn("bucket", _bucket(_KEYS[feed])).sortWithinPartitions("bucket")
    rows.write.mode("overwrite").parquet(f"{root}/landing/{feed}/batch={batch}")


def _within(buckets: list[int]) -> Column:
    """Holds for all given buckets, as a few ranges that a scan can test against a page's statistics.

    Beyond that number, the ranges with the smallest gaps between them are joined.  The
    JVM doesn't compile methods as long as hundreds of ranges make them, and interprets
    them for every row instead.
    """
    ordered = sorted(buckets)
    gaps = sorted(range(1, len(ordered)), key=lambda i: ordered[i - 1] - ordered[i])[: _RANGES - 1]
    starts = [0, *sorted(gaps), len(ordered)]
    ranges = [f"bucket BETWEEN {ordered[i]} AND {ordered[j - 1]}" for i, j in zip(starts, starts[1:], strict=False) if i < j]
    return F.expr(" OR ".join(ranges) or "false")


def landed(
    spark: SparkSession, root: str, feed: str, after: int | None = None, upto: int | None = None, buckets: list[int] | None = None
) -> DataFrame:
    """Landed rows of a feed with their batch, from batches ``after < batch <= upto`` and from some buckets of readings."""
    parts = [StructField("bucket", IntegerType())] * (feed in _KEYS) + [StructField("batch", LongType())]
    schema = StructType(LANDING_TABLES[feed].fields + parts)
    rows = _read_or_none(spark, schema, f"{root}/landing/{feed}")
    rows = _between(spark.createDataFrame([], schema) if rows is None else rows, F.col("batch"), after, upto, F.lit)
    return (rows if buckets is None else rows.where(_within(buckets))).drop("bucket")


def _between(df: DataFrame, mark: Column, after: int | None, upto: int | None, literal: Callable) -> DataFrame:
    df = df if after is None else df.where(mark > literal(after))
    return df if upto is None else df.where(mark <= literal(upto))


def last_run(spark: SparkSession, root: str):
    """The log entry of the newest finished run, or None."""
    log = _read_or_none(spark, _LOG_SCHEMA, f"{root}/_runs")
    return None if log is None else log.orderBy(F.col("run").desc()).first()


def _zone(spark: SparkSession, root: str, zone: str, runs: Column, weeks: list[int] | None = None) -> DataFrame:
    """A zone's rows from some runs, and from some weeks for the zones stored by week."""
    parts = [StructField(name, IntegerType()) for name in ("run", "week")[: 1 + (zone in _TIMES)]]
    rows = _read_or_none(spark, StructType(ZONE_SCHEMAS[zone].fields + parts), f"{root}/zones/{zone}")
    if rows is None:
        return spark.createDataFrame([], ZONE_SCHEMAS[zone])
    rows = rows.where(runs)
    return (rows if weeks is None else rows.where(F.col("week").isin(weeks))).select(*ZONE_SCHEMAS[zone].fieldNames())


def _write_zone(df: DataFrame, root: str, zone: str, run: int) -> int:
    seen = Observation(f"{zone}_{run}")
    df = df.select(*ZONE_SCHEMAS[zone].fieldNames())
    if zone in _TIMES:
        # full files for each week; the planner splits weeks that are large
        df = df.withColumn("week", _week(F.col(_TIMES[zone]))).hint("rebalance", F.col("week"))
    # Counted last: the planner drops all that stands before an exchange without rows.
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    (writer.partitionBy("week") if zone in _TIMES else writer).parquet(f"{root}/zones/{zone}/run={run}")
    return int(seen.get["rows"])


def _union(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def _broadcast_limit(spark: SparkSession) -> int:
    """The size in bytes up to which a side of a join is sent to all tasks."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()).groups()
    return int(number) << (10 * " kmgt".index(unit or " "))


def _add(spark: SparkSession, root: str, run: int, read: Reader, last, upto: dict[str, int]) -> dict[str, int]:
    """Write what the new rows add to each zone; the number of rows added."""
    earlier, this, until_now = F.col("run") < run, F.col("run") == run, F.col("run") <= run
    zone = functools.partial(_zone, spark, root)
    added = {}

    def new(feed: str) -> DataFrame:
        return read(feed, last and last[f"{feed}_upto"], upto[feed], None)

    def write(name: str, parts: list[DataFrame]) -> bool:
        added[name] = _write_zone(_union(parts), root, name, run)
        return added[name] > 0

    new_customers = write("customer_trusted", [zones.customer_trusted(new("customer_landing"))])
    look_back = last is not None and new_customers
    customers = added["customer_trusted"] + (last["customer_trusted_rows"] if last else 0)
    shuffles = customers * _CUSTOMER_BYTES > _broadcast_limit(spark)

    def hot(readings: DataFrame, key: str) -> HotKeys:
        """Hot keys matter only where the readings are shuffled, not where the customers are sent to them."""
        return find_hot_keys(readings, key) if shuffles else NO_HOT_KEYS

    def of_customers(feed: str, owners: DataFrame, marks: dict[str, int]) -> DataFrame:
        """A feed's rows up to a mark, read from the buckets of some customers only."""
        key = "email" if feed == "accelerometer_landing" else "serialNumber"
        buckets = owners.where(F.col(key).isNotNull()).select(_bucket(key).alias("bucket")).distinct().collect()
        return read(feed, None, marks[feed], [r["bucket"] for r in buckets])

    before = {feed: last[f"{feed}_upto"] for feed in FEEDS} if last else {}

    def trusted_readings(readings: DataFrame, runs: Column) -> DataFrame:
        return zones.accelerometer_trusted(readings, zone("customer_trusted", runs), hot(readings, "user"))

    def trusted_steps(readings: DataFrame, owners: DataFrame) -> DataFrame:
        return zones.step_trainer_trusted(readings, owners, hot(readings, "serialNumber"))

    accel = [trusted_readings(new("accelerometer_landing"), until_now)]
    steps = [trusted_steps(new("step_trainer_landing"), zone("customer_trusted", until_now))]
    if look_back:
        accel.append(trusted_readings(of_customers("accelerometer_landing", zone("customer_trusted", this), before), this))
        known = zone("customer_trusted", earlier).select(F.col("serialNumber").alias("_known"))
        devices = zone("customer_trusted", this).join(known, F.col("serialNumber") == F.col("_known"), "left_anti")
        steps.append(trusted_steps(of_customers("step_trainer_landing", devices, before), devices))
    new_accel, new_steps = write("accelerometer_trusted", accel), write("step_trainer_trusted", steps)

    # Every record of an email is curated in the same run, or in a later one if it arrives later.
    curated = zone("customer_curated", earlier).select(F.col("email").alias("_curated"))
    waiting = zone("customer_trusted", earlier).join(curated, F.col("email") == F.col("_curated"), "left_anti")
    parts = [zones.customer_curated(waiting, zone("accelerometer_trusted", this))]
    if new_customers:  # all their readings, new and old, became trusted in this run
        parts.append(zones.customer_curated(zone("customer_trusted", this), zone("accelerometer_trusted", this)))
    new_curated = write("customer_curated", parts)

    def weeks(name: str) -> list[int]:
        """The weeks of this run's readings: at most as many as the calendar has."""
        rows = zone(name, this).select(_week(F.col(_TIMES[name])).alias("week")).distinct().collect()
        return [r["week"] for r in rows]

    def pairs(steps: DataFrame, accel: DataFrame, owners: DataFrame) -> DataFrame:
        return zones.machine_learning_curated(steps, accel, owners, hot(accel, "user"))

    parts = [spark.createDataFrame([], ZONE_SCHEMAS["machine_learning_curated"])]
    if new_accel:
        # all device readings are new in the first run
        partners = zone("step_trainer_trusted", until_now, weeks("accelerometer_trusted") if last else None)
        parts.append(pairs(partners, zone("accelerometer_trusted", this), zone("customer_curated", until_now)))
    if last is not None and new_curated:
        owners = zone("customer_curated", this)
        old = trusted_readings(of_customers("accelerometer_landing", owners, before), earlier)
        devices = trusted_steps(of_customers("step_trainer_landing", owners, upto), zone("customer_trusted", until_now))
        parts.append(pairs(devices, old, owners))
    if last is not None and new_steps:
        partners = zone("accelerometer_trusted", earlier, weeks("step_trainer_trusted"))
        parts.append(pairs(zone("step_trainer_trusted", this), partners, zone("customer_curated", earlier)))
    write("machine_learning_curated", parts)
    return added


def _register(spark: SparkSession, root: str, database: str, run: int) -> None:
    for zone, schema in ZONE_SCHEMAS.items():
        parts = {"run": "int"} | ({"week": "int"} if zone in _TIMES else {})
        register_partitioned_view(spark, database, zone, schema, "parquet", f"{root}/zones/{zone}", parts, f"run <= {run}")


def run_once(spark: SparkSession, root: str, database: str, read: Reader, upto: dict[str, int]):
    """Bring the zones up to the given marks of the feeds and return the run's log entry.

    Without anything new, the zones stay as they are; their views are registered
    all the same, as an earlier run may have stopped just before that.
    """
    last = last_run(spark, root)
    if last is None or any(last[f"{feed}_upto"] != upto[feed] for feed in FEEDS):
        run = 1 if last is None else last["run"] + 1
        added = _add(spark, root, run, read, last, upto)
        counts = [n for zone in ZONES for n in ((last[f"{zone}_rows"] if last else 0) + added[zone], added[zone])]
        entry = (run, datetime.now(timezone.utc), *[upto[feed] for feed in FEEDS], *counts)
        # committing: the run becomes visible with this one row
        spark.createDataFrame([entry], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_runs")
        last = last_run(spark, root)
    _register(spark, root, database, last["run"])
    return last


def build_lake_incremental(
    spark: SparkSession,
    sources: dict[str, str],
    root: str,
    database: str = "consentlake",
    source_format: str = "parquet",
) -> DataFrame:
    """Land the new files of the three feeds and bring the zones up to date; (table_name, rows) after the run."""
    root = root.rstrip("/")
    land_new_files(spark, sources, root, source_format)
    newest = {feed: landed(spark, root, feed).agg(F.max("batch")).first()[0] for feed in FEEDS}
    upto = {feed: -1 if batch is None else batch for feed, batch in newest.items()}
    entry = run_once(spark, root, database, functools.partial(landed, spark, root), upto)
    return spark.createDataFrame([(zone, entry[f"{zone}_rows"]) for zone in ZONES], "table_name string, rows bigint")


def read_zone(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """A zone table as of the last finished run."""
    last = last_run(spark, root)
    return _zone(spark, root, zone, F.col("run") <= (last["run"] if last else 0))


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def run_schedule(
    spark: SparkSession, deliveries: dict[str, DataFrame], root: str, database: str, hour: int = 4
) -> DataFrame:
    """Replay daily runs, at ``hour`` UTC, over rows that carry their time of arrival (``delivered_at``).

    Each run takes the rows that arrived since the one before it.  Called again with
    the same root, the schedule goes on after its last finished run.  The result has a
    row for each run and zone table: run_at, table_name, rows after the run, rows_added.
    Rows without a time of arrival are never taken; days without new rows have no run.
    """
    root = root.rstrip("/")
    due = next_run(F.unix_micros("delivered_at"), hour).alias("due")
    last = last_run(spark, root)
    # one row per day: as many as the calendar has
    runs = _union([df.where("delivered_at is not null").select(due) for df in deliveries.values()]).distinct().collect()

    def time(micros: int) -> Column:
        return F.lit(_EPOCH + timedelta(microseconds=micros))

    for at in sorted(r["due"] for r in runs):
        done = last and last[f"{FEEDS[0]}_upto"]
        if done is None or at > done:
            for feed, df in deliveries.items():
                arrived = _between(df, F.col("delivered_at"), done, at, time)
                _land(arrived.select(*LANDING_TABLES[feed].fieldNames()), root, feed, at)
            last = run_once(spark, root, database, functools.partial(landed, spark, root), dict.fromkeys(FEEDS, at))
    log = _read_or_none(spark, _LOG_SCHEMA, f"{root}/_runs")
    log = spark.createDataFrame([], _LOG_SCHEMA) if log is None else log
    tables = [F.struct(F.lit(z).alias("table_name"), F.col(f"{z}_rows").alias("rows"), F.col(f"{z}_added").alias("rows_added")) for z in ZONES]
    return log.select(F.timestamp_micros(f"{FEEDS[0]}_upto").alias("run_at"), F.inline(F.array(*tables)))
