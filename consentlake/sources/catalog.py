"""Zone folders and their catalog tables: declare, scan, write, evolve, export."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_JSON_ROWS = 1_000_000


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if missing (names use underscores, not hyphens)."""
    if "-" in database:
        raise ValueError(f"database name {database!r}: use underscores, not hyphens")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def declare_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    location: str,
    fmt: str = "json",
    if_not_exists: bool = False,
    options: dict[str, str] | None = None,
) -> None:
    """Put a typed external table over existing files; no data moves.

    Declaring an existing table fails unless ``if_not_exists`` is set, in
    which case nothing changes.  Landing folders are read recursively so
    dated sub-folders (``yyyy/mm/dd``) are included.
    """
    opts = {"recursiveFileLookup": "true"}
    opts.update(options or {})
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    option_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(
        f"CREATE TABLE {guard}{quote(database)}.{quote(name)} ({cols}) USING {fmt} "
        f"OPTIONS ({option_sql}) LOCATION '{location}'"
    )


def scan_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a registered table by name; files added since are listed afresh."""
    fq = f"{quote(database)}.{quote(name)}"
    spark.catalog.refreshTable(f"{database}.{name}")
    return spark.table(fq)


@dataclass
class Written:
    """Result of a table write: the table read back and the rows written."""

    table: str
    path: str
    rows: int
    frame: DataFrame
    rows_read: int | None = None


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """The frame, and what will hold its number of rows once a query over it has run."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _rows_read(seen: Observation) -> int:
    try:
        return int(seen.get["rows"])
    except Py4JJavaError:  # no metric: the planner left the read out, as none of its rows could pass
        return 0


def write_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    name: str,
    path: str,
    fmt: str = "json",
    mode: str = "append",
    source: Observation | None = None,
) -> Written:
    """Append to a zone folder and register its catalog table; ``overwrite`` replaces both.

    Rows are counted while writing via an observed metric, not by reading
    the output again; with ``source``, from :func:`counted`, the rows read are
    reported too.  JSON is written with explicit nulls and the table keeps
    the frame's schema, so an all-null column survives a round trip.  Its
    text repeats keys and customer data in every row, so it is compressed;
    as such files can't be split for reading, each holds a bounded number of rows.
    """
    obs = Observation(f"rows_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode(mode).option("path", path)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false").option("compression", "gzip").option("maxRecordsPerFile", _JSON_ROWS)
    writer.saveAsTable(f"{quote(database)}.{quote(name)}")
    rows = int(obs.get["rows"])
    rows_read = None if source is None else _rows_read(source)
    log.info("read %s rows, wrote %s rows to %s.%s at %s", "some" if rows_read is None else rows_read, rows, database, name, path)
    return Written(f"{database}.{name}", path, rows, spark.table(f"{quote(database)}.{quote(name)}"), rows_read)


def table_columns(spark: SparkSession, database: str, name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a registered table, in order."""
    schema = spark.table(f"{quote(database)}.{quote(name)}").schema
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def add_missing_columns(spark: SparkSession, database: str, name: str, df: DataFrame) -> list[str]:
    """Add to the table the frame's columns it lacks (``ALTER TABLE ADD COLUMNS``)."""
    existing = {c.lower(): t for c, t in table_columns(spark, database, name)}
    new = [f for f in df.schema.fields if f.name.lower() not in existing]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote(database)}.{quote(name)} ADD COLUMNS ({cols})")
    return [f.name for f in new]


class SchemaConflict(ValueError):
    """A batch retypes a registered column; the append is refused."""


def write_evolving(spark: SparkSession, df: DataFrame, database: str, name: str) -> int:
    """Append a batch, evolving the table's schema first.

    New columns are added to the table, columns the batch lacks are filled
    with nulls, and a column whose type differs from the registered one is
    refused before anything is written, leaving the table unchanged.
    """
    registered = table_columns(spark, database, name)
    reg_types = {c.lower(): t for c, t in registered}
    conflicts = [
        (f.name, reg_types[f.name.lower()], f.dataType.simpleString())
        for f in df.schema.fields
        if f.name.lower() in reg_types and reg_types[f.name.lower()] != f.dataType.simpleString()
    ]
    if conflicts:
        raise SchemaConflict(f"refused retyped column(s) {conflicts} for {database}.{name}")
    add_missing_columns(spark, database, name, df)
    target = spark.table(f"{quote(database)}.{quote(name)}").schema
    by_lower = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (df[by_lower[f.name.lower()]] if f.name.lower() in by_lower else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in target.fields
        ]
    )
    obs = Observation(f"append_{name}")
    aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
        f"{quote(database)}.{quote(name)}"
    )
    return int(obs.get["rows"])


def export_csv(df: DataFrame, path: str) -> None:
    """Write a query result as UTF-8 CSV with a header into a new folder; null is written as ``\\N``.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled, white space around values is kept, and an empty string stays
    distinct from null.
    """
    (
        df.write
        .option("header", "true")
        .option("nullValue", "\\N")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text columns, ``\\N`` as null and ``""`` as empty."""
    from pyspark.sql.types import StringType, StructField

    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.option("header", "true")
        .option("nullValue", "\\N")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )


def export_query(spark: SparkSession, sql: str, path: str) -> None:
    """Run SQL over the lake's registered tables and save the result as CSV."""
    export_csv(spark.sql(sql), path)


def register_partitioned_view(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    fmt: str,
    path: str,
    partitions: dict[str, str],
    keep: str | None = None,
) -> None:
    """Register ``name`` as a view over a folder written in ``<partition>=<value>`` sub-folders.

    A table ``<name>_files`` is put over the folder with its partitions
    recovered from the layout; ``partitions`` names them with their types.
    The view shows the schema's columns.  ``keep`` is an SQL condition on the
    partitions, such as committed runs, that hides files of an unfinished run.
    """
    ensure_database(spark, database)
    files = f"{quote(database)}.{quote(name + '_files')}"
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"{quote(p)} {t}" for p, t in partitions.items())
    spark.sql(f"DROP TABLE IF EXISTS {files}")
    spark.sql(
        f"CREATE TABLE {files} ({cols}, {parts}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(quote(p) for p in partitions)}) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {files} RECOVER PARTITIONS")
    select = ", ".join(quote(n) for n in schema.fieldNames())
    where = f" WHERE {keep}" if keep else ""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(database)}.{quote(name)} AS SELECT {select} FROM {files}{where}")
