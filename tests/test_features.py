"""Feature windows and the audit of salted slices, on hand-made rows and on the landing tables."""

from __future__ import annotations

from consentlake import jobs
from consentlake.operators.skew import salt_loads
from consentlake.plans import features

from .compare import assert_same_multiset, duckdb_over, rows_of, sql_rows
from .conftest import data_dir

_COLUMNS = "user string, serialNumber string, timestamp bigint, distanceFromObject int, x float, y float, z float"


def test_windows_of_hand_made_pairs(spark):
    inf, nan = float("inf"), float("nan")
    pairs = [
        ("a", "s", 1000, 5, 3.0, 4.0, 0.0),
        ("a", "s", 1000, 5, 3.0, 4.0, 0.0),  # a repeat
        ("a", "s", 1999, None, 0.0, 0.0, 1.0),
        ("a", "s", 2000, 7, nan, 0.0, 1.0),
        ("a", "s", 2000, 7, nan, 0.0, 1.0),
        ("a", "s", -1, 7, inf, 0.0, 1.0),
        ("a", "s", -1, 9, None, 0.0, 1.0),
    ]
    assert_same_multiset(
        rows_of(features.training_feature_windows(spark.createDataFrame(pairs, _COLUMNS))),
        [
            ("a", "s", 1000, 2, 5, 5, 5.0, 1.0, 5.0, 3.0),
            ("a", "s", 2000, 1, 7, 7, 7.0, None, None, None),
            ("a", "s", -1000, 2, 7, 9, 8.0, None, None, None),
        ],
    )


def test_windows_of_the_landing_tables(spark):
    folder = data_dir("sf0.001")
    expected = sql_rows(duckdb_over(folder), features.TRAINING_FEATURE_WINDOWS_SQL)
    assert_same_multiset(rows_of(jobs.training_feature_windows(spark, folder)), expected)


def test_equal_rows_of_a_hot_key_are_spread(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, 'hot', if(id % 20 = 1, null, cast(id as string))) AS user", "1 AS x")
    loads = salt_loads(rows, "user", 200).collect()
    assert {r["key"] for r in loads} == {"hot"} and sorted(r["slice"] for r in loads) == list(range(100))
    assert sum(r["rows"] for r in loads) == 10_000 == loads[0]["key_rows"]
    assert max(r["rows"] for r in loads) <= 2 * 100 + 20
