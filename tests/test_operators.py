"""Column operators: mapping with casts, dropping, renaming, join name checks, scans by name."""

from __future__ import annotations

import os

import pytest

from consentlake.operators import relational as R
from consentlake.schemas import CUSTOMER_LANDING
from consentlake.sources import catalog
from consentlake.sources.landing import table_path

from .conftest import data_dir


def test_apply_mapping_selects_renames_and_casts(spark):
    df = spark.createDataFrame([("1", "a", "x"), ("bad", "b", "y")], "n string, s string, dropped string")
    out = R.apply_mapping(df, [("n", "string", "number", "bigint"), ("s", "string", "text", "string")])
    assert out.columns == ["number", "text"]
    assert [tuple(r) for r in out.orderBy("text").collect()] == [(1, "a"), (None, "b")]
    with pytest.raises(ValueError):
        R.apply_mapping(df, [("missing", "string", "m", "string")])


def test_drop_rename_and_join_name_clash(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert R.drop_fields(df, ["b", "not_there"]).columns == ["a"]
    assert R.rename_field(df, "a", "c").columns == ["c", "b"]
    with pytest.raises(ValueError):
        R.rename_field(df, "zzz", "c")
    with pytest.raises(ValueError):
        R.rename_field(df, "a", "b")
    with pytest.raises(ValueError):
        R.equi_join(df, df, "a", "a")


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(None, 1), ("k", 2)], "k string, v int")
    right = spark.createDataFrame([(None,), ("k",), ("k",)], "k2 string")
    assert R.equi_join(left, right, "k", "k2").count() == 2
    assert R.semi_join(left, right, "k", "k2").count() == 1
    assert R.anti_join(left, right, "k", "k2").count() == 1
    assert R.filter_consent(
        spark.createDataFrame([(None,), (0,), (-1,), (5,)], "c bigint"), "c"
    ).count() == 1


def test_scan_table_sees_declared_files(spark, workdir):
    catalog.ensure_database(spark, "scan_test", os.path.join(workdir, "db"))
    path = table_path(data_dir("sf0.001"), "customer_landing")
    catalog.declare_table(spark, "scan_test", "customers", CUSTOMER_LANDING, path, fmt="parquet")
    df = catalog.scan_table(spark, "scan_test", "customers")
    assert df.columns == CUSTOMER_LANDING.fieldNames()
    assert df.count() == spark.read.parquet(path).count()
