"""Consent periods, erasure after withdrawal, and the check of zone folders."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from consentlake import jobs
from consentlake.plans import consent_history, erasure, lake
from consentlake.plans.folder_check import compare_folder
from consentlake.schemas import ACCELEROMETER_LANDING, CUSTOMER_LANDING, STEP_TRAINER_LANDING

from .compare import assert_same_multiset, duckdb_over, rows_of, sql_rows
from .conftest import data_dir


def _customers(spark, rows):
    """Customer records from (email, serialNumber, lastUpdateDate, research consent)."""
    names = ["email", "serialNumber", "lastUpdateDate", "shareWithResearchAsOfDate"]
    rows = [tuple(dict(zip(names, r, strict=True)).get(f) for f in CUSTOMER_LANDING.fieldNames()) for r in rows]
    return spark.createDataFrame(rows, CUSTOMER_LANDING)


def _stands(records, at):
    """Whether consent stands at an instant, straight from its definition."""
    dates = [d for d, _ in records if d <= at]
    return any(d == max(dates) and c is not None and 0 < c <= at for d, c in records if d <= at)


def test_consent_periods_against_every_instant(spark):
    draw, end = random.Random(5), 30
    records = {
        f"user {i}": [(draw.randrange(1, 20), draw.choice([None, -1, 0, *range(1, 25)])) for _ in range(draw.randrange(1, 7))]
        for i in range(300)
    }
    readings = [(email, draw.randrange(-2, end)) for email in [*records, None, "nobody"] for _ in range(8)] + [("user 1", None)]
    expected = []
    for email, versions in records.items():
        since = None
        for at in range(end + 1):
            stands = _stands(versions, at) and at < end
            if stands and since is None:
                since = at
            elif not stands and since is not None:
                to = None if at == end else at
                expected.append((email, since, to, sum(u == email and t is not None and since <= t < at for u, t in readings)))
                since = None
    rows = [(e, None, *v) for e, versions in records.items() for v in versions]
    customers = _customers(spark, rows + rows[:50] + [(None, None, 3, 3), ("undated", None, None, 3)])
    periods = consent_history.consent_periods(customers)
    found = consent_history.readings_in_periods(periods, spark.createDataFrame(readings, "user string, timestamp bigint"))
    assert found.columns == ["email", "valid_from", "valid_to", "readings"]
    assert_same_multiset(rows_of(found), expected)


def test_consent_periods_of_the_landing_tables(spark):
    for scale in ("sf0.001", "odd"):
        expected = sql_rows(duckdb_over(data_dir(scale)), consent_history.CONSENT_PERIODS_SQL)
        assert_same_multiset(rows_of(jobs.consent_periods(spark, data_dir(scale))), expected)


def test_erasure_keeps_shared_devices_and_rows_without_a_key(spark, workdir):
    customers = _customers(
        spark,
        [
            ("gone", "own", 1, 1), ("gone", "shared", 2, 0), ("stays", "shared", 1, 1), ("never", "other", 1, 0),
            ("Gone", "upper", 1, 1), (None, None, 1, 1), ("gone", None, 1, 1),
        ],
    )
    accel = spark.createDataFrame([(u, 1, 0.0, 0.0, 0.0) for u in ("gone", "gone", "stays", "Gone", None)], ACCELEROMETER_LANDING)
    steps = spark.createDataFrame([(1, s, 1) for s in ("own", "own", "shared", "other", None)], STEP_TRAINER_LANDING)
    report = erasure.erase_withdrawn(spark, customers, accel, steps, f"{workdir}/lake", "erasure_by_hand")
    counts = [("customer_landing", 7, 3, 4), ("accelerometer_landing", 5, 2, 3), ("step_trainer_landing", 5, 2, 3)]
    assert rows_of(report) == counts
    left = [spark.table(f"erasure_by_hand.{name}") for name, *_ in counts]
    again = erasure.erase_withdrawn(spark, *left, f"{workdir}/again", "erasure_again")
    assert rows_of(again) == [(name, n, 0, n) for name, _, _, n in counts]
    texts = spark.read.option("recursiveFileLookup", "true").text(f"{workdir}/lake/builds")
    assert texts.where(F.col("value").contains('"gone"')).count() == 0 < texts.count()


def test_erasure_over_the_landing_tables(spark):
    for scale in ("sf0.001", "odd"):
        expected = sql_rows(duckdb_over(data_dir(scale)), erasure.WITHDRAWN_CUSTOMER_ERASURE_SQL)
        assert_same_multiset(rows_of(jobs.withdrawn_customer_erasure(spark, data_dir(scale))), expected)


def test_zone_folders_hold_their_tables_after_each_build(spark, workdir):
    folder = data_dir("odd")
    for _ in range(2):
        found = rows_of(jobs.verify_zone_folders(spark, folder, f"{workdir}/lake", "folders_checked"))
        rows = dict(sql_rows(duckdb_over(folder), lake.BUILD_LAKE_SQL))
        assert_same_multiset(found, [(name, n, n, 0, 0, 0) for name, n in rows.items()])


def test_folder_differences_are_counted(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, s string")
    folder = spark.createDataFrame([("1", 0), ("2", 0), ("x", 0)], "n string, more int")
    assert rows_of(compare_folder("t", table, folder)) == [("t", 4, 3, 3, 2, 1)]
    assert rows_of(compare_folder("t", table.limit(0), folder.limit(0))) == [("t", 0, 0, 0, 0, 1)]


def test_folders_are_compared_without_shuffling_rows(spark):
    table = spark.createDataFrame([("a", None), (None, "b"), (None, None)], "s string, t string")
    folder = spark.createDataFrame([(None, "a"), ("b", None), (None, None)], "s string, t string")
    compared = compare_folder("t", table, folder)
    assert rows_of(compared) == [("t", 3, 3, 2, 2, 0)]
    keys = [line for line in compared._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line][-1]
    assert "Aggregate [_first" in keys and "s#" not in keys
