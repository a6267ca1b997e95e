"""Line readers against a plain-Python statement of the rules, on dirty delivered lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from consentlake.schemas import LANDING_SCHEMAS
from consentlake.sources import lines as L
from consentlake.sources import registry

from . import json_rules
from .compare import assert_same_multiset, rows_of
from .conftest import data_dir

# Made-up lines for the test: good, case variants, dotted keys, text numbers,
# truncated text, trailing text, repeated keys and values of the wrong type.
HAND_LINES = [
    ("accelerometer/landing/2024/01/01/a.json", 1, '{"user": "a@x", "timestamp": 5, "x": 1, "y": 0.1, "z": -2.5}'),
    ("accelerometer/landing/2024/01/01/a.json", 2, '{"user": "a@x", "timeStamp": 6, "x": 1.0, "y": 1e2, "z": "3.25"}'),
    ("accelerometer/landing/2024/01/01/a.json", 3, '{"user": "a@x", "Timestamp": 6, "timestamp": 7, "x": 1}'),
    ("accelerometer/landing/2024/01/01/a.json", 4, '{"user": "a@x", "timestamp": "x", "x": 1}'),
    ("accelerometer/landing/2024/01/01/a.json", 5, '{"user": "a@x", "timestamp": 8} trailing'),
    ("accelerometer/landing/2024/01/01/a.json", 6, '{"user": "a@x", "user": "b@x"}'),
    ("accelerometer/landing/2024/01/01/a.json", 7, "   "),
    ("accelerometer/landing/2024/01/01/a.json", 8, ""),
    ("accelerometer/landing/2024/01/01/a.json", 9, '{"user": "a@x", "timestamp": 9, "x": 1'),
    ("accelerometer/landing/2024/01/01/a.json", 10, '{"USER": "c@x", "TIMESTAMP": "10", "meta.source": "app"}'),
    ("accelerometer/landing/2024/01/01/a.json", 11, '[{"user": "a@x"}]'),
    ("accelerometer/landing/2024/01/01/a.json", 12, '{"user": 12, "timestamp": 1.5}'),
    ("accelerometer/landing/2024/01/01/a.json", 13, '{"user": true, "timestamp": 3}'),
    ("accelerometer/landing/2024/01/01/a.json", 14, '{"user": "x", "timestamp": 99999999999999999999}'),
    ("accelerometer/landing/2024/01/01/a.json", 15, '{"user": null, "timestamp": null, "x": null}'),
    ("step_trainer/landing/2024/01/01/s.json", 1, '{"sensorReadingTime": 5, "serialNumber": "S1", "distanceFromObject": "295"}'),
    ("step_trainer/landing/2024/01/01/s.json", 2, '{"sensorReadingTime": 5, "serialNumber": "S1", "distanceFromObject": 2147483648}'),
    ("step_trainer/landing/2024/01/01/s.json", 3, '{"sensorReadingTime": "-7", "serialNumber": "S1", "distanceFromObject": 1, "batteryLevel": 0.5}'),
    ("step_trainer/landing/2024/01/01/s.json", 4, '{"sensorReadingTime": 5, "serialNumber": "S1", "distanceFromObject": "2x"}'),
    ("customer/landing/2024/01/01/c.json", 1, '{"customerName": "B\\u00e9v", "email": "b@x", "registrationDate": 1}'),
    ("customer/landing/2024/01/01/c.json", 2, '{"customerName": "Bév", "email": "b@x ", "shareWithResearchAsOfDate": "12"}'),
]


def _declared(entity):
    return [(f.name, f.dataType.simpleString()) for f in LANDING_SCHEMAS[entity].fields]


def _expected(rows, entity, mode):
    out = Counter()
    for key, line_no, value in rows:
        if key.split("/", 1)[0] != entity:
            continue
        cls, values = json_rules.read_line(value, _declared(entity), mode)
        if cls == "good":
            out[(key, line_no) + values] += 1
    return out


def _actual(df):
    return Counter(tuple(r) for r in df.collect())


def _close(a: Counter, b: Counter):
    def norm(c):
        return Counter(
            {tuple(round(v, 5) if isinstance(v, float) else v for v in k): n for k, n in c.items()}
        )

    assert norm(a) == norm(b)


@pytest.fixture(scope="module")
def odd_lines(spark):
    return spark.read.parquet(f"{data_dir('odd')}/landing_lines.parquet").select(
        "object_key", "line_no", "value"
    )


@pytest.mark.parametrize("mode", ["normalized", "lenient"])
@pytest.mark.parametrize("entity", sorted(LANDING_SCHEMAS))
def test_readers_match_rules_on_dirty_deliveries(spark, odd_lines, entity, mode):
    rows = [tuple(r) for r in odd_lines.collect()]
    _close(_actual(L.read_lines(odd_lines, entity, mode)), _expected(rows, entity, mode))


@pytest.mark.parametrize("mode", ["normalized", "lenient"])
@pytest.mark.parametrize("entity", sorted(LANDING_SCHEMAS))
def test_readers_match_rules_on_hand_lines(spark, entity, mode):
    df = spark.createDataFrame(HAND_LINES, "object_key string, line_no bigint, value string")
    _close(_actual(L.read_lines(df, entity, mode)), _expected(HAND_LINES, entity, mode))


def test_malformed_and_classes(spark, odd_lines):
    rows = [tuple(r) for r in odd_lines.collect()] + HAND_LINES
    df = spark.createDataFrame(rows, "object_key string, line_no bigint, value string")
    got = Counter(
        (r.object_key, r.line_no) for r in L.malformed_lines(df).collect()
    )
    want = Counter()
    for key, line_no, value in rows:
        entity = key.split("/", 1)[0]
        cls, _ = json_rules.read_line(value, _declared(entity), "normalized")
        if cls == "malformed":
            want[(key, line_no)] += 1
    assert got == want
    classes = L.classify_lines(df).groupBy("class").count()
    assert {r["class"] for r in classes.collect()} == {"good", "blank", "malformed"}


def test_profile_matches_rules(spark, odd_lines):
    rows = [tuple(r) for r in odd_lines.collect()] + HAND_LINES
    df = spark.createDataFrame(rows, "object_key string, line_no bigint, value string")
    want = Counter()
    for key, _, value in rows:
        if json_rules.BLANK.fullmatch(value):
            continue
        obj = json_rules.parse(value)
        if obj is None:
            continue
        for k, v in obj.items():
            want[(key.split("/", 1)[0], k, json_rules.json_type(v))] += 1
    got = Counter({(r.entity, r.field, r.json_type): r.lines for r in L.profile_fields(df).collect()})
    assert got == want


def test_case_variants_only_change_lenient_nulls(spark):
    rows = [
        ("accelerometer/landing/a.json", 1, '{"user": "a@x", "timestamp": 5, "x": 1}'),
        ("accelerometer/landing/a.json", 2, '{"user": "a@x", "timeStamp": 6, "x": 1}'),
    ]
    df = spark.createDataFrame(rows, "object_key string, line_no bigint, value string")
    lenient = {r.line_no: r.timestamp for r in L.read_lines(df, "accelerometer", "lenient").collect()}
    normal = {r.line_no: r.timestamp for r in L.read_lines(df, "accelerometer", "normalized").collect()}
    assert lenient == {1: 5, 2: None}
    assert normal == {1: 5, 2: 6}


def test_crawled_tables_hold_what_the_lines_hold(spark, workdir):
    # Lines made up for this test: spellings of one key, numbers as text, text as numbers, broken lines.
    sent = [
        ("step_trainer", '{"sensorReadingTime": 5, "meta.source": "a", "Code": 12.50}'),
        ("step_trainer", '{"SENSORREADINGTIME": 6, "code": "x \\" 1: 2"}\t'),
        ("step_trainer", '{"sensorReadingTime": 7, "code": -0}'),
        ("step_trainer", '{"sensorReadingTime": 8}]}'),
        ("step_trainer", "  "),
        ("customer", '{"email": "a", "phone": 1e3}'),
        ("customer", '{"email": null, "phone": "07", "tags": ["b", 1]}'),
    ]
    rows = [(f"{entity}/landing/2024/01/01/f.json", i, value) for i, (entity, value) in enumerate(sent)]
    lines_df = spark.createDataFrame(rows, "object_key string, line_no bigint, value string")
    folders = L.land_raw_lines(lines_df, f"{workdir}/crawl")
    for _ in range(2):  # registering again keeps the tables
        registry.register_discovered(spark, L.discover_schema(lines_df), "crawl_values_test", folders)
    steps = spark.table("crawl_values_test.raw_step_trainer_landing").select("sensorreadingtime", "meta_source", "code")
    assert_same_multiset(rows_of(steps), [(5, "a", "12.50"), (6, None, 'x " 1: 2'), (7, None, "-0")])
    customers = spark.table("crawl_values_test.raw_customer_landing").select("email", "phone", "tags")
    assert_same_multiset(rows_of(customers), [("a", "1e3", None), (None, "07", '["b",1]')])


def test_numbers_in_text_columns_keep_their_spelling(spark):
    rows = [("customer/landing/f.json", i, f'{{"phone": {n}}}') for i, n in enumerate(("12.50", "1e3", "555.0", "-0", '"7"'))]
    lines_df = spark.createDataFrame(rows, "object_key string, line_no bigint, value string")
    read = L.read_lines(lines_df, "customer", "normalized").orderBy("line_no").collect()
    assert [r["phone"] for r in read] == ["12.50", "1e3", "555.0", "-0", "7"]
