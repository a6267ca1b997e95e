"""Zone pipelines against DuckDB SQL over the landing tables, and a hand-checkable fixture."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from consentlake.plans import lake, reports, zones
from consentlake.schemas import (
    ACCELEROMETER_LANDING,
    CUSTOMER_LANDING,
    MACHINE_LEARNING_CURATED_COLUMNS,
    STEP_TRAINER_LANDING,
)
from consentlake.sources.landing import read_landing

from .compare import assert_same_multiset, duckdb_over, rows_of, sql_rows
from .conftest import data_dir

ZONE_SQL = {
    "customer_trusted": zones.CUSTOMER_TRUSTED_SQL,
    "accelerometer_trusted": zones.ACCELEROMETER_TRUSTED_SQL,
    "step_trainer_trusted": zones.STEP_TRAINER_TRUSTED_SQL,
    "customer_curated": zones.CUSTOMER_CURATED_SQL,
    "machine_learning_curated": zones.MACHINE_LEARNING_CURATED_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_zones_match_sql(spark, scale):
    folder = data_dir(scale)
    built = zones.all_zones(*read_landing(spark, folder))
    con = duckdb_over(folder)
    for name, sql in ZONE_SQL.items():
        assert_same_multiset(rows_of(built[name]), sql_rows(con, sql))


def _fixture(spark):
    """Small hand-made landing tables with the edge cases spelled out."""
    def cust(name, email, serial, consent):
        return (name, email, None, None, serial, None, None, consent, None, None)

    customers = spark.createDataFrame(
        [
            cust("A", "a@x", "S1", 1000),
            cust("B", "b@x", "S2", None),
            cust("C", "c@x", "S3", 0),
            cust("D", "d@x", "S4", -1),
            cust("E", "e@x", "S5", 1000),
            cust("F1", "f@x", "S6", 1000),
            cust("F2", "f@x", "S7", 1000),
            cust("G", "g@x", "S1", None),
            cust("H", None, None, 1000),
            cust("I", "i@x", "S1", 1000),
        ],
        CUSTOMER_LANDING,
    )
    accel = spark.createDataFrame(
        [
            ("a@x", 500, 0.0, 0.0, 0.0),
            ("a@x", 2000, 0.0, 0.0, 0.0),
            ("a@x", 2000, 0.0, 0.0, 0.0),
            ("b@x", 2000, 0.0, 0.0, 0.0),
            ("f@x", 3000, 0.0, 0.0, 0.0),
            ("g@x", 4000, 0.0, 0.0, 0.0),
            ("A@X", 2000, 0.0, 0.0, 0.0),
            (None, 2000, 0.0, 0.0, 0.0),
            ("z@x", 2000, 0.0, 0.0, 0.0),
        ],
        ACCELEROMETER_LANDING,
    )
    steps = spark.createDataFrame(
        [
            (500, "S1", 1),
            (2000, "S1", 2),
            (2001, "S1", 3),
            (4000, "S1", 4),
            (2000, "S2", 5),
            (2000, "S5", 6),
            (3000, "S6", 7),
            (2000, None, 8),
            (2000, "S9", 9),
        ],
        STEP_TRAINER_LANDING,
    )
    return customers, accel, steps


def test_edge_fixture(spark):
    built = zones.all_zones(*_fixture(spark))
    counts = {k: v.count() for k, v in built.items()}
    assert counts == {
        "customer_trusted": 6,
        "accelerometer_trusted": 5,
        "step_trainer_trusted": 6,
        "customer_curated": 3,
        "machine_learning_curated": 5,
    }
    names = sorted(r.customerName for r in built["customer_curated"].collect())
    assert names == ["A", "F1", "F2"]
    ml = built["machine_learning_curated"]
    assert ml.columns == MACHINE_LEARNING_CURATED_COLUMNS
    keys = sorted((r.serialNumber, r.sensorReadingTime) for r in ml.collect())
    assert keys == [("S1", 500), ("S1", 2000), ("S1", 2000), ("S6", 3000), ("S6", 3000)]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_plans_have_no_python_or_cartesian(spark):
    landing = read_landing(spark, data_dir("sf0.001"))
    hot = zones.landing_hot_keys(landing[1], landing[2], min_rows=50)
    for built in (zones.all_zones(*landing), zones.all_zones(*landing, *hot)):
        for df in built.values():
            plan = _plan(df)
            assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark):
    landing = read_landing(spark, data_dir("sf0.001"))
    plan = _plan(zones.all_zones(*landing)["customer_trusted"])
    assert "GreaterThan(shareWithResearchAsOfDate,0)" in plan
    plan = _plan(zones.all_zones(*landing)["step_trainer_trusted"])
    assert "ReadSchema: struct<serialNumber:string,shareWithResearchAsOfDate:bigint>" in plan


def test_builds_report_rows_read_and_written(spark, workdir):
    customers, accel, steps = read_landing(spark, data_dir("odd"))
    written = lake.write_zones(spark, customers, accel, steps, workdir, "rows_read_test")
    assert written["accelerometer_trusted"].rows_read == accel.count()
    assert written["step_trainer_trusted"].rows_read == steps.count()
    empty = lake.write_zones(spark, customers.limit(0), accel.limit(0), steps, f"{workdir}/none", "rows_read_none")
    assert empty["accelerometer_trusted"].rows_read == 0 and empty["accelerometer_trusted"].rows == 0


def _shuffled_plan(spark, capsys, make) -> str:
    """The plan over empty landing tables, with every join shuffled."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        landing = [spark.createDataFrame([], schema) for schema in (CUSTOMER_LANDING, ACCELEROMETER_LANDING, STEP_TRAINER_LANDING)]
        spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation,org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
        make(*landing).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    return capsys.readouterr().out


def test_readings_are_shuffled_without_customer_columns(spark, capsys):
    plan = _shuffled_plan(spark, capsys, lambda *landing: zones.all_zones(*landing)["machine_learning_curated"])
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert any("timestamp#" in columns for columns in moved)
    assert not any("timestamp#" in columns and "customerName#" in columns for columns in moved)


def test_partner_times_are_not_made_distinct(spark, capsys):
    plan = _shuffled_plan(spark, capsys, reports.unpaired_step_trainer_readings)
    assert "_time#" in plan and not re.search(r"Keys \[\d+\]: .*_time#", plan)


def test_readings_move_without_their_device_text(spark):
    customer = dict.fromkeys([f.name for f in CUSTOMER_LANDING.fields]) | {"email": "a@x.test", "shareWithResearchAsOfDate": 1}
    owners = [[{**customer, "serialNumber": s}[f.name] for f in CUSTOMER_LANDING.fields] for s in ("one", "two", None)]
    c = spark.createDataFrame(owners, CUSTOMER_LANDING)
    a = spark.createDataFrame([{"user": "a@x.test", "timestamp": 5, "x": 0.0, "y": 0.0, "z": 0.0}], ACCELEROMETER_LANDING)
    s = spark.createDataFrame([{"sensorReadingTime": 5, "serialNumber": n, "distanceFromObject": 1} for n in ("one", "two", "three", None)], STEP_TRAINER_LANDING)
    pairs = zones.machine_learning_curated(s, a, zones.customer_curated(c, a))
    assert sorted((r.serialNumber, r.customer_serialNumber) for r in pairs.collect()) == [("one", "one"), ("two", "two")]
    joins = [line for line in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert any("_device#" in line and "_serial#" in line for line in joins)
