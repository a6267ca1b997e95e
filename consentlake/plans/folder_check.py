"""Checking that a zone folder, read without the catalog, holds its table's rows and columns."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import Written


def _hashed(rows: DataFrame, in_table: bool) -> DataFrame:
    """Two hashes of each row; where its nulls stand counts too, as a hash passes over them."""
    columns = [rows[f"`{c}`"] for c in rows.columns]
    values = [*columns, *[c.isNull() for c in columns]]
    first, second = F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *reversed(values))
    return rows.select(first.alias("_first"), second.alias("_second"), F.lit(in_table).alias("_in_table"))


def compare_folder(name: str, table: DataFrame, folder: DataFrame) -> DataFrame:
    """One row: rows on each side, rows that one side has beyond the other, and columns only the folder has.

    The folder's columns are brought to the table's types; a column that it lacks,
    and a value that doesn't fit its type, is null.  Rows compare as multisets, by
    two 64-bit hashes of all their values, so that whole rows are never shuffled.
    """
    columns = [
        (folder[f"`{f.name}`"] if f.name in folder.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in table.schema
    ]
    sides = _hashed(table, True).union(_hashed(folder.select(*columns), False))
    rows = sides.groupBy("_first", "_second").agg(
        F.count_if("_in_table").alias("t"), F.count_if(~F.col("_in_table")).alias("f")
    )
    counts = {
        "table_rows": F.col("t"),
        "folder_rows": F.col("f"),
        "only_in_table": F.greatest(F.col("t") - F.col("f"), F.lit(0)),
        "only_in_folder": F.greatest(F.col("f") - F.col("t"), F.lit(0)),
    }
    return rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(k) for k, n in counts.items()]).select(
        F.lit(name).alias("table_name"), "*", F.lit(len(set(folder.columns) - set(table.columns))).alias("extra_columns")
    )


def check_folders(written: dict[str, Written]) -> DataFrame:
    """Compare each written table with its folder, whose columns and types are found in its JSON files."""
    checks = [compare_folder(name, w.frame, w.frame.sparkSession.read.json(w.path)) for name, w in written.items()]
    return functools.reduce(DataFrame.unionByName, checks)
