"""JSON value types read from the variant encoding, and single-file stream globs."""

from __future__ import annotations

from pyspark.sql import functions as F

from consentlake.functions.json import json_type, parse_object
from consentlake.streaming.incremental import exact_file_glob


def test_number_literals_keep_their_json_type(spark):
    line = '{"a": 1, "b": 1.0, "c": 1e3, "d": 123456789012345678901234, "e": -0, "f": 0.25, "g": "1", "h": null, "i": true, "j": [1], "k": {"x": 1}}'
    df = spark.createDataFrame([(line,)], "value string").select(parse_object(F.col("value")).alias("m"))
    types = {
        r.key: r.t
        for r in df.select(F.explode("m").alias("key", "v")).select("key", json_type(F.col("v")).alias("t")).collect()
    }
    assert types == {
        "a": "bigint",
        "b": "double",
        "c": "double",
        "d": "bigint",
        "e": "bigint",
        "f": "double",
        "g": "string",
        "h": "null",
        "i": "boolean",
        "j": "array",
        "k": "object",
    }


def test_lines_that_are_not_one_object(spark):
    values = ['{"a": 1} tail', '{"a": 1}{"b": 2}', "[1]", '"s"', "{", "", '{"a": 1, "a": 2}', ' {"a": 1} ']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    parsed = [r.m for r in df.select(parse_object(F.col("value")).alias("m")).collect()]
    assert [m is not None for m in parsed] == [False] * 7 + [True]


def test_exact_file_glob():
    assert exact_file_glob("/data/in/customer_landing.parquet") == "/data/in/[c]ustomer_landing.parquet"


def test_a_line_is_one_object_and_nothing_else(spark):
    good = ['{"a":1}', '{"a":1}\r', '{"a":1}\t ', ' {"a":1}', "{}"]
    bad = ['{"a":1}]}', '{"a":1}],[{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', "[1]", "1", "", '{"a":1', '{"a":1},"end"]}']
    lines = spark.createDataFrame([(v, v in good) for v in good + bad], "value string, good boolean")
    found = lines.select("value", "good", parse_object(F.col("value")).isNotNull().alias("found")).collect()
    assert [r.value for r in found if r.good != r.found] == []
