"""Incremental zone loads over landing folders that keep receiving files.

Each load is a Structured Streaming query over a file source with the
declared schema, run with ``trigger(availableNow=True)`` so that a
scheduled run processes every file that arrived since the last successful
run and then stops.  Read progress lives in the checkpoint folder, and the
file sink only exposes files of committed micro-batches, so a run stopped
at any point and restarted neither loses nor repeats rows.

The customer table is read whole and static while readings stream: new
readings are matched against all trusted customers, never only against
customers of the same run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.skew import NO_HOT_KEYS, HotKeys
from ..plans import zones
from ..schemas import (
    ACCELEROMETER_LANDING,
    CUSTOMER_CURATED_COLUMNS,
    CUSTOMER_LANDING,
    STEP_TRAINER_LANDING,
)
from ..sources.catalog import quote


def exact_file_glob(path: str) -> str:
    """A glob that matches exactly one file (a file source needs a folder or a glob)."""
    head, _, last = path.rstrip("/").rpartition("/")
    if not last:
        raise ValueError(f"not a file path: {path!r}")
    return f"{head}/[{last[0]}]{last[1:]}"


def file_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files under ``source`` (a folder or glob) with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def run_to_folder(df: DataFrame, target: str, checkpoint: str, fmt: str = "json") -> None:
    """Append a stream's rows to a folder until every available file is processed."""
    writer = (
        df.writeStream.format(fmt)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.start().awaitTermination()


def run_batches(
    df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Hand each micro-batch of available files to ``handle(batch, batch_id)``."""
    (
        df.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def register_folder(
    spark: SparkSession, database: str, table: str, path: str, schema: StructType, fmt: str = "json"
) -> None:
    """Register a table over a sink folder once; later runs append under it."""
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(database)}.{quote(table)} ({cols}) "
        f"USING {fmt} LOCATION '{path}'"
    )
    spark.catalog.refreshTable(f"{database}.{table}")


def read_folder(spark: SparkSession, path: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """Rows committed to a sink folder, with the stored schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def incremental_load(
    spark: SparkSession,
    source: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    source_format: str = "parquet",
    target_format: str = "json",
) -> None:
    """Apply ``transform`` to the files that arrived since the last run and append the result."""
    stream = file_stream(spark, source, schema, source_format)
    run_to_folder(transform(stream), target, checkpoint, target_format)


def customer_trusted_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet"
) -> None:
    """Append consenting customer records from newly arrived files to the trusted folder."""
    records = file_stream(spark, source, CUSTOMER_LANDING, fmt)
    run_to_folder(zones.customer_trusted(records), target, checkpoint)


def accelerometer_trusted_stream(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    hot_users: HotKeys = NO_HOT_KEYS,
) -> None:
    """Append newly arrived readings joined to the whole trusted customer table.

    Adaptive execution does not run inside streaming micro-batches, so hot
    users known beforehand (for example from the landed history, see
    :func:`consentlake.operators.skew.find_hot_keys`) are salted explicitly.
    """
    readings = file_stream(spark, source, ACCELEROMETER_LANDING, fmt)
    trusted = zones.customer_trusted(customers)
    run_to_folder(zones.accelerometer_trusted(readings, trusted, hot_users), target, checkpoint)


def step_trainer_trusted_stream(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    hot_serials: HotKeys = NO_HOT_KEYS,
) -> None:
    """Append newly arrived device readings from devices of consenting customers."""
    readings = file_stream(spark, source, STEP_TRAINER_LANDING, fmt)
    kept = zones.step_trainer_trusted(readings, zones.customer_trusted(customers), hot_serials)
    run_to_folder(kept, target, checkpoint)


CUSTOMER_CURATED_SCHEMA = StructType(CUSTOMER_LANDING.fields + [StructField("user", StringType())])
_CURATED_BATCH_SCHEMA = StructType(CUSTOMER_CURATED_SCHEMA.fields + [StructField("batch", LongType())])


def _curated_before(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    """Emails curated by batches before ``batch_id`` (None before the first write)."""
    try:
        written = spark.read.schema(_CURATED_BATCH_SCHEMA).json(target)
        written.limit(0).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return written.where(F.col("batch") < batch_id).select(F.col("email").alias("_done"))


def customer_curated_incremental(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
) -> None:
    """Add the trusted customers that newly arrived readings qualify, each once.

    Every micro-batch is written to its own ``batch=<id>`` folder with
    overwrite, and customers already curated by *earlier* batches are
    excluded, so replaying a batch after a failure rewrites the same rows.
    """
    readings = file_stream(spark, source, ACCELEROMETER_LANDING, fmt)
    trusted = zones.customer_trusted(customers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = zones.customer_curated(trusted, batch)
        earlier = _curated_before(spark, target, batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier, fresh["email"] == F.col("_done"), "left_anti")
        (
            fresh.select(*CUSTOMER_CURATED_COLUMNS)
            .write.mode("overwrite")
            .option("ignoreNullFields", "false")
            .json(f"{target}/batch={batch_id}")
        )

    run_batches(readings, checkpoint, handle)


def read_curated_batches(spark: SparkSession, target: str) -> DataFrame:
    """The curated customers written by :func:`customer_curated_incremental`."""
    return spark.read.schema(_CURATED_BATCH_SCHEMA).json(target).select(*CUSTOMER_CURATED_COLUMNS)
