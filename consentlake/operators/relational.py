"""Projections, filters, joins and de-duplication on DataFrames.

Every operator returns a lazy DataFrame; nothing here triggers a job.
Joins compare keys exactly (no trimming or case folding) and null keys
never match, which is what a plain SQL equality does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _require(df: DataFrame, names: Sequence[str], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what}: unknown column(s) {missing}; frame has {df.columns}")


def consent_granted(column: Column | str) -> Column:
    """True where a consent column holds a date (> 0); null and <= 0 are false."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c > 0, F.lit(False))


def filter_consent(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose consent column is above zero (null, 0 and negatives drop).

    Written as a Column predicate so that it reaches the scan as a pushed
    filter instead of running as opaque Python per row.
    """
    _require(df, [column], "filter_consent")
    return df.where(df[column] > 0)


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast: ``(source, source_type, target, target_type)``.

    Unlisted columns are dropped.  Casting uses ``try_cast`` so a value that
    does not fit becomes null instead of failing the job.
    """
    _require(df, [m[0] for m in mappings], "apply_mapping")
    return df.select(
        *[df[src].try_cast(dst_type).alias(dst) for src, _src_type, dst, dst_type in mappings]
    )


def drop_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns; names that do not exist are ignored."""
    return df.drop(*names)


def rename_field(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column, failing if it is missing or the new name clashes."""
    _require(df, [old], "rename_field")
    if new in df.columns and new != old:
        raise ValueError(f"rename_field: column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def _key_condition(left: DataFrame, right: DataFrame, left_keys, right_keys) -> Column:
    left_keys = [left_keys] if isinstance(left_keys, str) else list(left_keys)
    right_keys = [right_keys] if isinstance(right_keys, str) else list(right_keys)
    if len(left_keys) != len(right_keys) or not left_keys:
        raise ValueError("join keys must be non-empty and of equal length")
    _require(left, left_keys, "join (left)")
    _require(right, right_keys, "join (right)")
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = left[lk] == right[rk]
        cond = term if cond is None else cond & term
    return cond


def equi_join(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Inner equi-join that keeps both key columns and multiplies duplicates.

    Column names must not clash: a result with two columns of one name can
    be neither selected nor written.  The physical strategy is left to the
    planner: a side is broadcast only when its measured size is under the
    broadcast threshold, otherwise both sides shuffle on the key and adaptive
    execution splits partitions that a hot key makes oversized.
    """
    clash = sorted(set(left.columns) & set(right.columns))
    if clash:
        raise ValueError(f"equi_join: column names on both sides {clash}; rename first")
    return left.join(right, _key_condition(left, right, left_keys, right_keys), "inner")


def composite_join(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Inner join on several key columns at once (e.g. device and instant)."""
    return equi_join(left, right, left_keys, right_keys)


def semi_join(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right``, never multiplied.

    The right side is reduced to its distinct keys first, so a hot key on
    that side collapses to one row per map task (partial aggregation)
    before anything is shuffled.
    """
    right_keys_list = [right_keys] if isinstance(right_keys, str) else list(right_keys)
    keys = right.select(*[right[k] for k in right_keys_list]).distinct()
    return left.join(keys, _key_condition(left, keys, left_keys, right_keys_list), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (null keys never match)."""
    right_keys_list = [right_keys] if isinstance(right_keys, str) else list(right_keys)
    keys = right.select(*[right[k] for k in right_keys_list]).distinct()
    return left.join(keys, _key_condition(left, keys, left_keys, right_keys_list), "left_anti")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats (null equals null; partial then final aggregate)."""
    return df.distinct()
