"""Jobs without an SQL statement: brute-force rules, exact counts and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from consentlake import jobs
from consentlake.plans import ingest, model, zones
from consentlake.schemas import LANDING_SCHEMAS
from consentlake.sources import lines as L
from consentlake.sources.landing import read_table

from . import json_rules
from .compare import assert_same_multiset, rows_of
from .conftest import data_dir


def test_ingest_report_matches_line_rules(spark, workdir):
    lines = read_table(spark, data_dir("odd"), "landing_lines")
    report = {r.object_key: r for r in ingest.ingest_lines(spark, lines, workdir).collect()}
    want: dict[str, Counter] = {}
    for key, _, value in lines.select("object_key", "line_no", "value").collect():
        entity = key.split("/", 1)[0]
        columns = [(f.name, f.dataType.simpleString()) for f in LANDING_SCHEMAS[entity].fields]
        cls, _ = json_rules.read_line(value, columns, "normalized")
        want.setdefault(key, Counter())[cls] += 1
    assert set(report) == set(want)
    for key, counts in want.items():
        r = report[key]
        assert (r.good, r.malformed, r.blank) == (counts["good"], counts["malformed"], counts["blank"])
        assert r.lines == sum(counts.values())


def test_distinct_estimates_within_five_percent(spark):
    lines = read_table(spark, data_dir("sf0.01"), "landing_lines")
    estimates = {(r.entity, r.column_name): r.distinct_values for r in L.approx_distinct_values(lines).collect()}
    assert len(estimates) == 18
    for entity, schema in LANDING_SCHEMAS.items():
        rows = L.read_lines(lines, entity)
        exact = rows.agg(*[F.count_distinct(f.name).alias(f.name) for f in schema.fields]).first()
        for f in schema.fields:
            got, want = estimates[(entity, f.name)], exact[f.name]
            assert abs(got - want) <= 0.05 * max(want, 1), (entity, f.name, got, want)


def test_trusted_from_lines_equals_trusted_over_parsed_lines(spark):
    folder = data_dir("odd")
    got = jobs.accelerometer_trusted_from_lines(spark, folder)
    lines = read_table(spark, folder, "landing_lines")
    readings = L.read_lines(lines, "accelerometer").drop("object_key", "line_no")
    customers = read_table(spark, folder, "customer_landing")
    want = zones.accelerometer_trusted(readings, zones.customer_trusted(customers))
    assert_same_multiset(rows_of(got), rows_of(want))


def test_distance_model_recovers_a_known_relation(spark):
    # Made-up training rows for the test: distance = 10 + 3x - 2y + 0.5z plus small noise.
    rng = np.random.default_rng(3)
    x, y, z = rng.normal(size=(3, 2000))
    distance = np.round(10 + 3 * x - 2 * y + 0.5 * z + rng.normal(scale=0.3, size=2000)).astype(int)
    rows = [(f"device{i % 50}", float(a), float(b), float(c), int(d)) for i, (a, b, c, d) in enumerate(zip(x, y, z, distance))]
    table = spark.createDataFrame(rows, "serialNumber string, x double, y double, z double, distanceFromObject int")
    _, summary = model.train_distance_model(table)
    terms = {r.term: r.value for r in summary.collect()}
    assert abs(terms["coef_x"] - 3) < 0.1 and abs(terms["coef_y"] + 2) < 0.1
    assert abs(terms["coef_z"] - 0.5) < 0.1 and abs(terms["intercept"] - 10) < 0.1
    assert terms["r2_test"] > 0.95 and terms["rows_test"] > 0
    none, summary = model.train_distance_model(table.limit(0))
    empty = {r.term: r.value for r in summary.collect()}
    assert none is None and empty.keys() == terms.keys()
    assert {t: v for t, v in empty.items() if v is not None} == {"rows_train": 0.0, "rows_test": 0.0}
