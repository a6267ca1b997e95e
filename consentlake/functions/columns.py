"""Column expressions for consent status, key normalisation and path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def consent_status(column: Column | str) -> Column:
    """granted (> 0), zero (= 0), negative (< 0) or missing (null)."""
    c = F.col(column) if isinstance(column, str) else column
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c > 0, F.lit("granted"))
        .when(c == 0, F.lit("zero"))
        .otherwise(F.lit("negative"))
    )


def trim_lower(column: Column | str) -> Column:
    """Leading/trailing white space removed and letters lower-cased."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def first_path_segment(column: Column | str) -> Column:
    """Text before the first slash (the whole text if there is none)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.substring_index(c, "/", 1)


_DAY = 86_400_000_000


def next_run(time: Column, hour: int) -> Column:
    """The first start of a daily run, at ``hour`` UTC, that is not before ``time``; both in epoch microseconds."""
    start = hour * 3_600_000_000
    return F.ceil((time - start) / _DAY) * _DAY + start
