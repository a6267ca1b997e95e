"""JSON folders read as tables: inference, strict and normalised reads, profiles, discovery."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from consentlake.plans import reports
from consentlake.schemas import ACCELEROMETER_LANDING, CUSTOMER_LANDING
from consentlake.sources import catalog, files
from consentlake.sources.lines import MalformedLines
from consentlake.streaming import incremental as inc


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


# Made-up readings for the test, including a truncated line and a text time.
GOOD = [
    '{"user": "a@x", "timestamp": 1, "x": 0.5, "y": 1, "z": -2.25}',
    '{"user": "b@x", "timestamp": 2, "x": 1.5, "y": 2, "z": 0}',
]
DIRTY = GOOD + ['{"user": "c@x", "timeStamp": 3, "x": 1}', '{"user": "d@x", "timestamp": "x"}', "", '{"user": "e']


def test_scan_json_infers_bigint_and_double(spark, workdir):
    folder = _write(os.path.join(workdir, "a", "landing"), "part.json", GOOD)
    df = files.scan_json(spark, folder)
    types = dict(df.dtypes)
    assert types["timestamp"] == "bigint" and types["x"] == "double" and types["y"] == "bigint"
    assert df.count() == 2


def test_strict_read_fails_or_skips(spark, workdir):
    folder = _write(os.path.join(workdir, "a", "landing"), "part.json", DIRTY)
    with pytest.raises(MalformedLines, match="part.json, line 4 "):
        files.scan_json_strict(spark, folder, ACCELEROMETER_LANDING).select("user")
    kept = files.scan_json_strict(spark, folder, ACCELEROMETER_LANDING, ignore_malformed=True)
    users = sorted(r.user for r in kept.collect())
    assert users == ["a@x", "b@x", "c@x"]
    timestamps = {r.user: r.timestamp for r in kept.collect()}
    assert timestamps["c@x"] is None


def test_normalized_read_accepts_case_variants(spark, workdir):
    folder = _write(os.path.join(workdir, "a", "landing"), "part.json", DIRTY)
    rows = {r.user: r.timestamp for r in files.scan_json_normalized(spark, folder, ACCELEROMETER_LANDING).collect()}
    assert rows == {"a@x": 1, "b@x": 2, "c@x": 3}


def test_profile_and_discovery(spark, workdir):
    folder = _write(os.path.join(workdir, "a", "landing"), "part.json", DIRTY)
    profile = {(r.field, r.json_type): r.lines for r in files.profile_schema(spark, folder).collect()}
    assert profile[("timestamp", "bigint")] == 2 and profile[("timestamp", "string")] == 1
    assert profile[("timeStamp", "bigint")] == 1
    catalog.ensure_database(spark, "files_test", os.path.join(workdir, "db"))
    found = files.discover_tables(spark, {"accelerometer_landing": folder}, "files_test")
    types = {r.column_name: r.data_type for r in found.collect()}
    assert types == {"user": "string", "timestamp": "string", "x": "double", "y": "bigint", "z": "double"}
    assert spark.catalog.tableExists("files_test.raw_accelerometer_landing")


def test_generic_incremental_load_and_row_counts(spark, workdir):
    src = os.path.join(workdir, "src")
    customers = spark.createDataFrame(
        [("n", "a@x", None, None, "S1", None, None, 5, None, None)], CUSTOMER_LANDING
    )
    customers.write.parquet(os.path.join(src, "d0"))
    target, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    inc.incremental_load(
        spark, f"{src}/*/*.parquet", CUSTOMER_LANDING, lambda df: df.where(F.col("email").isNotNull()), target, ck
    )
    inc.incremental_load(
        spark, f"{src}/*/*.parquet", CUSTOMER_LANDING, lambda df: df.where(F.col("email").isNotNull()), target, ck
    )
    out = inc.read_folder(spark, target, CUSTOMER_LANDING)
    counts = {r.stage: r.rows for r in reports.row_counts({"in": customers, "out": out}).collect()}
    assert counts == {"in": 1, "out": 1}


def test_export_query(spark, workdir):
    spark.createDataFrame([(1, "a,b")], "n bigint, s string").createOrReplaceTempView("export_src")
    path = os.path.join(workdir, "q")
    catalog.export_query(spark, "SELECT n, s FROM export_src", path)
    back = catalog.read_exported_csv(spark, path, ["n", "s"]).collect()
    assert [tuple(r) for r in back] == [("1", "a,b")]


def test_lines_are_numbered_across_parts_of_a_file(spark, workdir):
    texts = {f"f{i}.json": [f"{i}:{n}" + "x" * (n * 37 % 90) for n in range(size)] for i, size in enumerate([3000, 1, 700])}
    texts["f1.json"] = ["", "a", "", ""]
    for name, lines in texts.items():
        _write(os.path.join(workdir, "in"), name, lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = files.numbered_lines(spark, f"{workdir}/in", f"{workdir}/numbered", "step_trainer").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert all(r.object_key.startswith("step_trainer/") and r.delivered_at for r in found)
    got = sorted((r.object_key.rsplit("/", 1)[-1], r.line_no, r.value) for r in found)
    assert got == sorted((name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1))
