"""File-level entry points: JSON folders read as tables, strictly, normalised or profiled.

These wrap the line readers of :mod:`consentlake.sources.lines` for data
that sits in folders of JSON text files (one object per line) rather than
in a table of delivered lines.  The object key of a line is its file's
path.  A plain text scan doesn't know line numbers, so ``line_no`` is null;
:func:`numbered_lines` finds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_work_dir
from . import lines as raw_lines
from .registry import register_discovered


def scan_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read JSON files and infer the schema (a distributed pass over the files)."""
    return spark.read.option("recursiveFileLookup", "true").json(
        [paths] if isinstance(paths, str) else list(paths)
    )


def text_lines(spark: SparkSession, path: str, folder_name: str | None = None) -> DataFrame:
    """Lines of the files under ``path`` as (object_key, line_no, value).

    ``folder_name`` replaces the first path segment used as the entity, for
    folders whose own path does not start with the entity name.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    key = F.input_file_name()
    if folder_name is not None:
        key = F.concat(F.lit(f"{folder_name}/"), key)
    return text.select(key.alias("object_key"), F.lit(None).cast("bigint").alias("line_no"), "value")


def numbered_lines(spark: SparkSession, path: str, work: str, folder_name: str) -> DataFrame:
    """Lines of the files under ``path`` with their real numbers and times, in the columns of delivered lines.

    Large files are read in parts by several tasks.  A line's number is its place
    in its part plus the lines of the file's earlier parts.  The lines are written
    once to the new folder ``work``, so that places and counts stem from one scan.
    ``folder_name`` is put before each file's path, as its entity.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    key = F.concat(F.lit(f"{folder_name}/"), F.col("_metadata.file_path"))
    part, time = F.col("_metadata.file_block_start"), F.col("_metadata.file_modification_time")
    text.select(
        key.alias("object_key"), part.alias("_part"), F.monotonically_increasing_id().alias("_place"), "value", time.alias("delivered_at")
    ).write.parquet(work)
    lines = spark.read.parquet(work)
    earlier = Window.partitionBy("object_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("object_key", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    parts = parts.select("object_key", "_part", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = lines.join(parts, ["object_key", "_part"])
    return numbered.select("object_key", (F.col("_place") + F.col("_shift")).alias("line_no"), "value", "delivered_at")


def scan_json_strict(
    spark: SparkSession, path: str, schema: StructType, ignore_malformed: bool = False
) -> DataFrame:
    """Read JSON lines against a declared schema with exact keys and JSON types.

    A malformed line (not one object, a repeated key, a value of the wrong
    type) fails the read, whatever columns are selected later; with
    ``ignore_malformed`` it is skipped instead.  Blank lines never count.  The
    error names the first malformed line by its file and number.
    """

    def typed(lines: DataFrame) -> DataFrame:
        return raw_lines.typed_rows(raw_lines.parsed_lines(lines), schema, normalized=False, lenient=True)

    rows, malformed = typed(text_lines(spark, path)), ~F.col("blank") & ~F.col("good")
    if not ignore_malformed and not rows.where(malformed).isEmpty():
        lines = typed(numbered_lines(spark, path, new_work_dir(spark, "numbered-lines"), "file"))
        bad = lines.where(malformed).agg(F.min(F.struct("object_key", "line_no")).alias("first")).first()["first"]
        raise raw_lines.MalformedLines(f"{bad['object_key'].removeprefix('file/')}, line {bad['line_no']} is malformed")
    return rows.where(~F.col("blank") & F.col("good")).select(*schema.fieldNames())


def scan_json_normalized(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with keys in any letter case and dots read as underscores.

    Numbers are also accepted from text holding them; malformed lines are
    skipped.
    """
    rows = raw_lines.typed_rows(
        raw_lines.parsed_lines(text_lines(spark, path)), schema, normalized=True, lenient=False
    )
    return rows.where(~F.col("blank") & F.col("good")).select(*schema.fieldNames())


def profile_schema(spark: SparkSession, path: str, folder_name: str = "files") -> DataFrame:
    """(field, json_type, lines) of the keys found in the JSON lines under ``path``."""
    profile = raw_lines.profile_fields(text_lines(spark, path, folder_name))
    return profile.select("field", "json_type", "lines")


def discover_tables(
    spark: SparkSession, folders: dict[str, str], database: str, prefix: str = "raw_"
) -> DataFrame:
    """Infer each folder's schema from its lines and register ``<prefix><name>`` over it.

    ``folders`` maps a table suffix (for example ``customer_landing``) to
    its folder.  Returns (table_name, column_name, data_type).
    """
    found = None
    for name, path in folders.items():
        lines = text_lines(spark, path, name)
        schema = raw_lines.discover_schema(lines, prefix=prefix, suffix="")
        found = schema if found is None else found.unionByName(schema)
    register_discovered(spark, found, database, folders, prefix=prefix, suffix="")
    return found
