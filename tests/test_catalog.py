"""Catalog and file operations: declare, evolve, round trips, reruns, export, mirror."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from consentlake.operators import mirror
from consentlake.plans import ingest, lake
from consentlake.schemas import CUSTOMER_LANDING, LANDING_TABLES
from consentlake.sources import catalog
from consentlake.sources.landing import read_landing, read_table, table_path

from .compare import assert_same_multiset, rows_of
from .conftest import data_dir


def test_declare_twice_fails_unless_skipping(spark, workdir):
    catalog.ensure_database(spark, "decl_test", os.path.join(workdir, "db"))
    path = table_path(data_dir("sf0.001"), "customer_landing")
    catalog.declare_table(spark, "decl_test", "customer_landing", CUSTOMER_LANDING, path, fmt="parquet")
    with pytest.raises(AnalysisException):
        catalog.declare_table(spark, "decl_test", "customer_landing", CUSTOMER_LANDING, path, fmt="parquet")
    other = table_path(data_dir("sf0.01"), "customer_landing")
    catalog.declare_table(
        spark, "decl_test", "customer_landing", CUSTOMER_LANDING, other, fmt="parquet", if_not_exists=True
    )
    assert spark.table("decl_test.customer_landing").count() == read_table(
        spark, data_dir("sf0.001"), "customer_landing"
    ).count()


def test_write_evolving_adds_fills_and_refuses(spark, workdir):
    catalog.ensure_database(spark, "evolve_test", os.path.join(workdir, "db"))
    first = spark.createDataFrame([("a", 1)], "k string, n bigint")
    catalog.write_table(spark, first, "evolve_test", "t", os.path.join(workdir, "t"), fmt="parquet")
    second = spark.createDataFrame([("b", "new")], "k string, extra string")
    assert catalog.write_evolving(spark, second, "evolve_test", "t") == 1
    rows = sorted(tuple(r) for r in spark.table("evolve_test.t").collect())
    assert rows == [("a", 1, None), ("b", None, "new")]
    retyped = spark.createDataFrame([("c", "x")], "k string, n string")
    with pytest.raises(catalog.SchemaConflict):
        catalog.write_evolving(spark, retyped, "evolve_test", "t")
    assert spark.table("evolve_test.t").count() == 2


def test_all_null_column_and_empty_frame_keep_schema(spark, workdir):
    catalog.ensure_database(spark, "nulls_test", os.path.join(workdir, "db"))
    schema = StructType([StructField("k", StringType()), StructField("consent", LongType())])
    nulls = spark.createDataFrame([("a", None), ("b", None)], schema)
    w = catalog.write_table(spark, nulls, "nulls_test", "nulls", os.path.join(workdir, "nulls"))
    assert w.rows == 2 and w.frame.schema == schema
    assert spark.read.json(os.path.join(workdir, "nulls")).columns == ["consent", "k"]
    empty = spark.createDataFrame([], schema)
    w = catalog.write_table(spark, empty, "nulls_test", "empty", os.path.join(workdir, "empty"))
    assert w.rows == 0 and w.frame.schema == schema


def test_build_lake_rerun_changes_nothing(spark, workdir):
    landing = read_landing(spark, data_dir("odd"))
    first = {r.table_name: r.rows for r in lake.build_lake(spark, *landing, workdir, "rerun_test").collect()}
    snapshot = rows_of(spark.table("rerun_test.machine_learning_curated"))
    second = {r.table_name: r.rows for r in lake.build_lake(spark, *landing, workdir, "rerun_test").collect()}
    assert first == second and len(first) == 5
    assert_same_multiset(rows_of(spark.table("rerun_test.machine_learning_curated")), snapshot)
    for name, rows in second.items():
        assert spark.table(f"rerun_test.{name}").count() == rows


def test_ingest_lands_each_file_once(spark, workdir):
    lines = read_table(spark, data_dir("odd"), "landing_lines")
    keys = [r.object_key for r in lines.select("object_key").distinct().orderBy("object_key").collect()]
    half = lines.where(F.col("object_key").isin(keys[: len(keys) // 2]))
    r1 = ingest.ingest_lines(spark, half, workdir).collect()
    r2 = ingest.ingest_lines(spark, lines, workdir).collect()
    r3 = ingest.ingest_lines(spark, lines, workdir).collect()
    assert r3 == []
    reports = r1 + r2
    assert sorted(r.object_key for r in reports) == keys
    assert all(r.lines == r.good + r.malformed + r.blank for r in reports)
    landed = sum(ingest.read_landed(spark, workdir, e).count() for e in ("customer", "accelerometer", "step_trainer"))
    assert landed == sum(r.good for r in reports)
    assert ingest.read_quarantine(spark, workdir).count() == sum(r.malformed for r in reports)
    ingest.register_ingested(spark, workdir, "ingest_test")
    registered = sum(spark.table(f"ingest_test.{e}_landing").count() for e in ("customer", "accelerometer", "step_trainer"))
    assert registered == landed
    assert spark.table("ingest_test.quarantine").count() == sum(r.malformed for r in reports)


def test_csv_export_round_trip(spark, workdir):
    # Made-up awkward values for the test: separators, quotes, line breaks,
    # surrounding spaces, empty text, nulls, non-ASCII and negative numbers.
    rows = [
        ('a, "b"', "line\nbreak", "  spaced  ", "", None, 1, -2, None, 0, 5, "x@y"),
        ("Zoë 日本", None, "", "p", "s", None, None, 3, None, None, None),
    ]
    schema = StructType(CUSTOMER_LANDING.fields + [StructField("user", StringType())])
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(workdir, "csv")
    catalog.export_csv(df, path)
    back = catalog.read_exported_csv(spark, path, schema.fieldNames())
    typed = back.select(*[back[f.name].cast(f.dataType) for f in schema.fields])
    assert_same_multiset(rows_of(typed), rows_of(df))


def test_mirror_applies_cleanly(spark):
    source = read_table(spark, data_dir("odd"), "source_objects")
    target = read_table(spark, data_dir("odd"), "lake_objects")
    log = mirror.mirror_snapshot(source, target)
    assert log.count() > 0
    mirrored = mirror.apply_change_log(target, log)
    assert mirror.verify_copy(source, mirrored).count() == 0
    assert mirror.mirror_snapshot(source, mirrored).count() == 0
    assert mirror.verify_copy(target, target).count() == 0


def test_landing_tables_listed():
    assert sorted(LANDING_TABLES) == ["accelerometer_landing", "customer_landing", "step_trainer_landing"]


def test_views_hide_runs_that_never_committed(spark, workdir):
    lines = read_table(spark, data_dir("odd"), "landing_lines")
    ingest.ingest_lines(spark, lines, workdir).collect()
    before = ingest.read_landed(spark, workdir, "accelerometer").count()
    # files of a run that stopped before its commit
    stray = spark.createDataFrame([("stray@x", 1, 0.0, 0.0, 0.0)], "user string, timestamp bigint, x float, y float, z float")
    stray.write.json(os.path.join(workdir, "landing", "accelerometer", "run=runaway"))
    ingest.register_ingested(spark, workdir, "stray_test")
    assert spark.table("stray_test.accelerometer_landing").count() == before
    assert ingest.read_landed(spark, workdir, "accelerometer").count() == before


def test_json_zone_folders_are_compressed(spark, workdir):
    catalog.ensure_database(spark, "packed_test", os.path.join(workdir, "db"))
    rows = spark.range(20_000).selectExpr("id", "'the same customer in every row' AS name", "CAST(NULL AS INT) AS none")
    w = catalog.write_table(spark, rows, "packed_test", "t", os.path.join(workdir, "t"))
    files = [os.path.join(workdir, "t", f) for f in os.listdir(os.path.join(workdir, "t")) if f.startswith("part-")]
    assert sum(map(os.path.getsize, files)) < 20_000 * 20
    assert w.rows == 20_000 and w.frame.exceptAll(rows).isEmpty()
    folder = spark.read.json(w.path)
    assert folder.count() == 20_000 and set(folder.columns) == {"id", "name", "none"}
