"""Crawled table schemas: register, compare with the files, evolve.

Registered columns are a small table (table_name, column_name, data_type,
ordinal, origin).  The schema found in the files comes from
:func:`consentlake.sources.lines.discover_schema`, a distributed pass over
the lines; only the resulting schema (one row per column) is ever
collected, to issue catalog statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.json import END_MARK, NUMBER
from .catalog import declare_table, ensure_database, quote, table_columns
from .lines import DISCOVER_SCHEMA_SQL

_LINES = StructType([StructField("value", StringType())])


def crawled(registered: DataFrame) -> DataFrame:
    """Registered columns of crawled tables."""
    return registered.where(F.col("origin") == "crawled").select(
        "table_name", "column_name", "data_type", "ordinal"
    )


def schema_drift(registered: DataFrame, found: DataFrame) -> DataFrame:
    """Columns that differ between the crawled schemas and the files.

    ``added`` (found, not registered), ``missing`` (registered, in no parsed
    line) or ``retyped``.  Vanished columns are reported, never dropped.
    """
    reg = crawled(registered).select(
        "table_name", "column_name", F.col("data_type").alias("old_type")
    )
    fnd = found.select("table_name", "column_name", F.col("data_type").alias("new_type"))
    joined = reg.join(fnd, ["table_name", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("missing"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return joined.select(
        "table_name", "column_name", change.alias("change"), "old_type", "new_type"
    ).where(F.col("change").isNotNull())


def evolve_schema(registered: DataFrame, found: DataFrame) -> DataFrame:
    """Each crawled table's columns after evolving to accept the current files.

    Registered columns keep ordinal and type: ``kept`` when the files agree
    or lack the column, ``refused`` when the files hold another type.  New
    columns are ``added`` after them in name order with the found type.
    Tables found only in the files are not created.
    """
    reg = crawled(registered)
    fnd = found.select("table_name", "column_name", F.col("data_type").alias("found_type"))
    existing = reg.join(fnd, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        "data_type",
        F.col("ordinal").cast("int"),
        F.when(
            F.col("found_type").isNull() | (F.col("found_type") == F.col("data_type")), F.lit("kept")
        )
        .otherwise(F.lit("refused"))
        .alias("status"),
    )
    last = reg.groupBy("table_name").agg(F.max("ordinal").alias("_last"))
    new = fnd.join(reg.select("table_name", "column_name"), ["table_name", "column_name"], "left_anti")
    new = new.join(last, "table_name", "inner")
    by_name = Window.partitionBy("table_name").orderBy("column_name")
    added = new.select(
        "table_name",
        "column_name",
        F.col("found_type").alias("data_type"),
        (F.col("_last") + F.row_number().over(by_name)).cast("int").alias("ordinal"),
        F.lit("added").alias("status"),
    )
    return existing.unionByName(added)


def _crawled_select(files: str, columns: dict[str, str]) -> str:
    """SQL for typed rows of a folder's lines: any spelling of a key, each line that is one JSON object.

    Of several keys that are one column, the first in the object counts.  Numbers
    in text columns are taken as sent.
    """

    def value(name: str, data_type: str) -> str:
        at = "get({0}_values, array_position({0}_keys, '" + name.replace("\\", "\\\\").replace("'", "\\'") + "') - 1)"
        found = at.format("line")
        text = f"try_variant_get({found}, '$', '{data_type}')"
        if data_type == "string":
            number = f"schema_of_variant({found}) RLIKE '^(BIGINT|DOUBLE|DECIMAL)'"
            text = f"CASE WHEN {number} THEN try_variant_get({at.format('sent')}, '$', 'string') ELSE {text} END"
        return f"{text} AS {quote(name)}"

    def parts(name: str) -> str:
        keys = f"split(lower(replace(array_join(map_keys({name}), '\\u0001'), '.', '_')), '\\u0001')"
        return f"{keys} AS {name}_keys, map_values({name}) AS {name}_values"

    def parsed(text: str, name: str) -> str:
        whole = f"try_parse_json(concat('[', {text}, ',\"{END_MARK}\"]'))"
        one = f"try_variant_get({whole}, '$[1]', 'string') = '{END_MARK}'"
        return f"CASE WHEN {one} THEN try_variant_get({whole}, '$[0]', 'map<string,variant>') END AS {name}"

    sent = f"regexp_replace(value, r'{NUMBER}', '$1\"$2\"')"
    return (
        f"SELECT {', '.join(value(*c) for c in columns.items())} FROM (SELECT {parts('line')}, {parts('sent')} "
        f"FROM (SELECT {parsed('value', 'line')}, {parsed(sent, 'sent')} FROM {files}) WHERE line IS NOT NULL)"
    )


def register_discovered(
    spark: SparkSession,
    discovered: DataFrame,
    database: str,
    folders: dict[str, str],
    prefix: str = "raw_",
    suffix: str = "_landing",
) -> None:
    """Register (or widen) one table per landing folder with the found columns.

    The table is a view that reads the folder's lines with the found types.  An
    existing one keeps every registered column, including those the files no
    longer carry; only new columns are added.
    """
    ensure_database(spark, database)
    schema_rows = discovered.orderBy("table_name", "column_name").collect()
    for entity, folder in folders.items():
        table = f"{prefix}{entity}{suffix}"
        found = {r.column_name: r.data_type for r in schema_rows if r.table_name == table}
        if not found:
            continue
        if spark.catalog.tableExists(f"{database}.{table}"):
            found = found | dict(table_columns(spark, database, table))
        declare_table(spark, database, f"{table}_lines", _LINES, folder, "text", if_not_exists=True)
        files = f"{quote(database)}.{quote(table + '_lines')}"
        spark.sql(f"CREATE OR REPLACE VIEW {quote(database)}.{quote(table)} AS {_crawled_select(files, found)}")


# SQL statements over views registered_columns and landing_lines; ``found`` is
# the schema discovered from the lines.
SCHEMA_DRIFT_SQL = "WITH found AS (" + DISCOVER_SCHEMA_SQL + "), " + """
r AS (SELECT table_name, column_name, data_type AS old_type
           FROM registered_columns WHERE origin = 'crawled'),
f AS (SELECT table_name, column_name, data_type AS new_type FROM found)
SELECT coalesce(r.table_name, f.table_name) AS table_name,
       coalesce(r.column_name, f.column_name) AS column_name,
       CASE WHEN r.old_type IS NULL THEN 'added' WHEN f.new_type IS NULL THEN 'missing'
            ELSE 'retyped' END AS change,
       r.old_type, f.new_type
FROM r FULL OUTER JOIN f ON r.table_name = f.table_name AND r.column_name = f.column_name
WHERE r.old_type IS NULL OR f.new_type IS NULL OR r.old_type <> f.new_type
"""

EVOLVE_SCHEMA_SQL = "WITH found AS (" + DISCOVER_SCHEMA_SQL + "), " + """
r AS (SELECT table_name, column_name, data_type, ordinal
           FROM registered_columns WHERE origin = 'crawled'),
last AS (SELECT table_name, max(ordinal) AS last_ordinal FROM r GROUP BY table_name)
SELECT r.table_name, r.column_name, r.data_type, CAST(r.ordinal AS INTEGER) AS ordinal,
       CASE WHEN f.data_type IS NULL OR f.data_type = r.data_type THEN 'kept' ELSE 'refused' END
         AS status
FROM r LEFT JOIN found f ON r.table_name = f.table_name AND r.column_name = f.column_name
UNION ALL
SELECT f.table_name, f.column_name, f.data_type,
       CAST(last.last_ordinal + row_number() OVER (PARTITION BY f.table_name ORDER BY f.column_name)
            AS INTEGER) AS ordinal,
       'added' AS status
FROM found f JOIN last ON f.table_name = last.table_name
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.table_name = f.table_name AND r.column_name = f.column_name)
"""
