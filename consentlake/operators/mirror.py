"""Mirroring an object listing and verifying a copy, as table operators.

The source listing has one row per key; the target (the lake's copy) may
list a key twice as identical rows.  Both operators are joins or set
differences on the listing rows, so they scale with the listings and never
gather a listing on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import first_path_segment

LISTING_COLUMNS = ["object_key", "size_bytes", "last_modified", "etag", "storage_class"]
VALUE_COLUMNS = LISTING_COLUMNS[1:]


def _change_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join of source and de-duplicated target, with an action per key."""
    src = source.select(*[F.col(c).alias(f"s_{c}") for c in LISTING_COLUMNS])
    tgt = target.select(*LISTING_COLUMNS).distinct()
    tgt = tgt.select(*[F.col(c).alias(f"t_{c}") for c in LISTING_COLUMNS])
    joined = src.join(tgt, F.col("s_object_key") == F.col("t_object_key"), "full_outer")
    differs = None
    for c in VALUE_COLUMNS:
        term = ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
        differs = term if differs is None else differs | term
    action = (
        F.when(F.col("t_object_key").isNull(), F.lit("insert"))
        .when(F.col("s_object_key").isNull(), F.lit("delete"))
        .when(differs, F.lit("update"))
    )
    return joined.withColumn("action", action).where(F.col("action").isNotNull())


def mirror_snapshot(source: DataFrame, target: DataFrame) -> DataFrame:
    """The change log that makes ``target`` equal to ``source``.

    One row per key needing a change: ``insert`` (only in the source),
    ``delete`` (only in the target) or ``update`` (values differ, null equal
    to null).  Values are the source's; null for deletes.
    """
    rows = _change_rows(source, target)
    return rows.select(
        F.coalesce("s_object_key", "t_object_key").alias("object_key"),
        "action",
        *[F.col(f"s_{c}").alias(c) for c in VALUE_COLUMNS],
    )


MIRROR_LANDING_SNAPSHOT_SQL = """
WITH t AS (SELECT DISTINCT * FROM lake_objects)
SELECT coalesce(s.object_key, t.object_key) AS object_key,
       CASE WHEN t.object_key IS NULL THEN 'insert'
            WHEN s.object_key IS NULL THEN 'delete' ELSE 'update' END AS action,
       s.size_bytes, s.last_modified, s.etag, s.storage_class
FROM source_objects s FULL OUTER JOIN t ON s.object_key = t.object_key
WHERE t.object_key IS NULL OR s.object_key IS NULL
   OR s.size_bytes IS DISTINCT FROM t.size_bytes
   OR s.last_modified IS DISTINCT FROM t.last_modified
   OR s.etag IS DISTINCT FROM t.etag
   OR s.storage_class IS DISTINCT FROM t.storage_class
"""


def apply_change_log(target: DataFrame, log: DataFrame) -> DataFrame:
    """The target listing after applying a change log (deletes remove the key)."""
    keep = target.select(*LISTING_COLUMNS).distinct().join(
        log.select(F.col("object_key").alias("_k")), F.col("object_key") == F.col("_k"), "left_anti"
    )
    upserts = log.where(F.col("action") != "delete").select(*LISTING_COLUMNS)
    return keep.unionByName(upserts)


def mirror_summary(source: DataFrame, target: DataFrame) -> DataFrame:
    """Objects and bytes to copy or delete per landing folder (entity) and action.

    Bytes are the source size for inserts and updates and the target size
    for deletes; a target key listed twice counts once.
    """
    rows = _change_rows(source, target)
    size = F.when(F.col("action") == "delete", F.col("t_size_bytes")).otherwise(F.col("s_size_bytes"))
    return (
        rows.select(
            first_path_segment(F.coalesce("s_object_key", "t_object_key")).alias("entity"),
            "action",
            size.alias("size"),
        )
        .groupBy("entity", "action")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"))
    )


MIRROR_CHANGE_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM lake_objects),
c AS (
  SELECT coalesce(s.object_key, t.object_key) AS object_key,
         CASE WHEN t.object_key IS NULL THEN 'insert'
              WHEN s.object_key IS NULL THEN 'delete' ELSE 'update' END AS action,
         CASE WHEN s.object_key IS NULL THEN t.size_bytes ELSE s.size_bytes END AS size
  FROM source_objects s FULL OUTER JOIN t ON s.object_key = t.object_key
  WHERE t.object_key IS NULL OR s.object_key IS NULL
     OR s.size_bytes IS DISTINCT FROM t.size_bytes
     OR s.last_modified IS DISTINCT FROM t.last_modified
     OR s.etag IS DISTINCT FROM t.etag
     OR s.storage_class IS DISTINCT FROM t.storage_class)
SELECT split_part(object_key, '/', 1) AS entity, action, count(*) AS objects,
       sum(size)::BIGINT AS bytes
FROM c GROUP BY ALL
"""


def verify_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Multiset differences between two listings, tagged ``source_only`` / ``target_only``.

    An exact copy gives an empty result; a changed object appears once on
    each side and a key listed twice in the target gives an extra
    ``target_only`` row.
    """
    src = source.select(*LISTING_COLUMNS)
    tgt = target.select(*LISTING_COLUMNS)
    return (
        src.exceptAll(tgt)
        .select(F.lit("source_only").alias("side"), *LISTING_COLUMNS)
        .unionByName(tgt.exceptAll(src).select(F.lit("target_only").alias("side"), *LISTING_COLUMNS))
    )


VERIFY_LANDING_COPY_SQL = """
SELECT 'source_only' AS side, * FROM (SELECT * FROM source_objects EXCEPT ALL SELECT * FROM lake_objects)
UNION ALL
SELECT 'target_only' AS side, * FROM (SELECT * FROM lake_objects EXCEPT ALL SELECT * FROM source_objects)
"""
