"""Landing delivered files: typed landing tables, quarantine and a per-file report.

A run takes the delivered lines of files not landed before, parses each
line once into a staging table in the shared folder (which also cuts the
lineage for the writes that follow), appends good lines to the three typed
landing folders and malformed lines to the quarantine folder, and finally
commits by appending the run's files to the ingest log.

Outputs are written under ``run=<id>`` folders and readers keep only runs
found in the log, so a run that stops before its commit leaves nothing
visible and its files are landed again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..schemas import LANDING_SCHEMAS
from ..sources.catalog import declare_table, ensure_database, quote, register_partitioned_view
from ..sources.lines import classify_typed

_LOG_SCHEMA = StructType([StructField("object_key", StringType()), StructField("run", StringType())])
REPORT_COLUMNS = ["object_key", "entity", "lines", "good", "malformed", "blank"]


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_ingest_log"


def ingest_log(spark: SparkSession, root: str) -> DataFrame | None:
    """(object_key, run) of every committed file, or None before the first run."""
    try:
        log = spark.read.parquet(_log_path(root))
        log.limit(0).collect()
        return log
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def committed_runs(spark: SparkSession, root: str) -> DataFrame | None:
    log = ingest_log(spark, root)
    return None if log is None else log.select("run").distinct()


def read_landed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Rows of one typed landing table from committed runs only."""
    schema = LANDING_SCHEMAS[entity]
    runs = committed_runs(spark, root)
    if runs is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_run(schema)).json(f"{root.rstrip('/')}/landing/{entity}")
    return rows.join(runs, "run", "left_semi").select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines (object_key, line_no, text) of committed runs."""
    schema = StructType(
        [
            StructField("object_key", StringType()),
            StructField("line_no", LongType()),
            StructField("text", StringType()),
            StructField("run", StringType()),
        ]
    )
    runs = committed_runs(spark, root)
    if runs is None:
        return spark.createDataFrame([], schema).drop("run")
    q = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/quarantine")
    return q.join(runs, "run", "left_semi").drop("run")


def _with_run(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("run", StringType())])


def ingest_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Land the files not landed before; return the per-file report of this run.

    The report has one row per newly landed file: entity and the counts of
    all, good, malformed and blank lines (repeated lines count each time).
    A run with nothing new lands nothing and reports no rows.
    """
    root = root.rstrip("/")
    run = "r" + uuid.uuid4().hex
    log = ingest_log(spark, root)
    new = lines.select("object_key", "line_no", "value")
    if log is not None:
        new = new.join(log.select("object_key").distinct(), "object_key", "left_anti")

    staging = f"{root}/_staging/run={run}"
    classify_typed(new).write.parquet(staging)
    staged = spark.read.parquet(staging)

    for entity, schema in LANDING_SCHEMAS.items():
        good = staged.where((F.col("entity") == entity) & (F.col("class") == "good"))
        (
            good.select(*schema.fieldNames())
            .write.mode("append")
            .option("ignoreNullFields", "false")
            .json(f"{root}/landing/{entity}/run={run}")
        )
    (
        staged.where(F.col("class") == "malformed")
        .select("object_key", "line_no", F.col("value").alias("text"))
        .write.mode("append")
        .parquet(f"{root}/quarantine/run={run}")
    )
    report = staged.groupBy("object_key", "entity").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("class") == "good").alias("good"),
        F.count_if(F.col("class") == "malformed").alias("malformed"),
        F.count_if(F.col("class") == "blank").alias("blank"),
    )
    report.write.parquet(f"{root}/_reports/run={run}")
    # commit: the run's files enter the log last
    (
        spark.read.parquet(f"{root}/_reports/run={run}")
        .select("object_key", F.lit(run).alias("run"))
        .write.mode("append")
        .parquet(_log_path(root))
    )
    return spark.read.parquet(f"{root}/_reports/run={run}").select(*REPORT_COLUMNS)


QUARANTINE_SCHEMA = StructType(
    [
        StructField("object_key", StringType()),
        StructField("line_no", LongType()),
        StructField("text", StringType()),
    ]
)


def register_ingested(spark: SparkSession, root: str, database: str) -> None:
    """Register the typed landing tables and the quarantine as views over committed runs.

    Each folder gets a table partitioned by ``run``; the view keeps only
    runs found in the ingest log, so files of a stopped run stay invisible.
    """
    root = root.rstrip("/")
    ensure_database(spark, database)
    declare_table(spark, database, "ingest_log", _LOG_SCHEMA, _log_path(root), "parquet", if_not_exists=True)
    spark.catalog.refreshTable(f"{database}.ingest_log")
    committed = f"run IN (SELECT run FROM {quote(database)}.ingest_log)"
    for entity, schema in LANDING_SCHEMAS.items():
        register_partitioned_view(
            spark, database, f"{entity}_landing", schema, "json", f"{root}/landing/{entity}", {"run": "string"}, committed
        )
    register_partitioned_view(
        spark, database, "quarantine", QUARANTINE_SCHEMA, "parquet", f"{root}/quarantine", {"run": "string"}, committed
    )
