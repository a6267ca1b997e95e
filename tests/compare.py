"""Helpers to compare Spark results with DuckDB SQL or with expected rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "customer_landing",
    "accelerometer_landing",
    "step_trainer_landing",
    "landing_lines",
    "source_objects",
    "lake_objects",
    "registered_columns",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_multiset(actual: list[tuple], expected: list[tuple]) -> None:
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        extra = list((ca - ce).items())[:5]
        missing = list((ce - ca).items())[:5]
        raise AssertionError(
            f"rows differ: {len(actual)} vs {len(expected)}; extra {extra}; missing {missing}"
        )
