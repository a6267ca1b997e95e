"""Schema history against schemas discovered anew for every day."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from consentlake.plans import schema_history
from consentlake.sources import lines as L

from .compare import assert_same_multiset, rows_of
from .conftest import data_dir
from .json_rules import json_type, parse


def plain_history(rows):
    """From (object_key, value, delivered_at): each column's types day by day."""
    seen, out, old = {}, [], {}
    for day in sorted({r[2].date() for r in rows}):
        for key, value, at in rows:
            if at.date() == day:
                for name, v in (parse(value) or {}).items():
                    column = (f"raw_{key.split('/')[0]}_landing", name.lower().replace(".", "_"))
                    seen.setdefault(column, set()).add(json_type(v))
        for column, types in seen.items():
            types = types - {"null"}
            one = next(iter(types)) if len(types) == 1 else "double" if types == {"bigint", "double"} else "string"
            one = one if one in ("bigint", "double", "boolean") else "string"
            if old.get(column) != one:
                out.append((*column, day, one, old.get(column)))
                old[column] = one
    return out


def test_types_over_days(spark, workdir):
    # Lines made up for this test; a column is null at first, then changes its type twice.
    sent = [("customer/a", '{"n": null}', 0), ("customer/b", '{"N": 1, "b": true}', 1), ("customer/c", '{"n": 2}', 1), ("customer/d", '{"n": 2.5}', 2), ("customer/e", '{"n": "x", "b": false}', 3), ("customer/f", "{", 4), ("other/a", '{"a.b": [1]}', 1), ("customer/a2", '{"n": 7}', 5)]
    rows = [(key, value, datetime(2024, 5, 1, 23, 59) + timedelta(days=day)) for key, value, day in sent]
    lines = spark.createDataFrame(rows, "object_key string, value string, delivered_at timestamp").withColumn("line_no", F.lit(1).cast("long"))
    for part in ("object_key < 'customer/c'", "object_key >= 'customer/b'", "true"):  # crawls overlap
        summaries = schema_history.crawl_new_files(spark, lines.where(part), workdir)
    assert summaries.select("object_key").distinct().count() == len(sent)
    assert_same_multiset(rows_of(schema_history.schema_history(summaries)), plain_history(rows))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivered_lines(spark, workdir, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/landing_lines.parquet")
    history = schema_history.schema_history(schema_history.crawl_new_files(spark, lines, workdir))
    rows = [(r.object_key, r.value, r.delivered_at) for r in lines.collect()]
    assert_same_multiset(rows_of(history), plain_history(rows))
    last = history.groupBy("table_name", "column_name").agg(F.max_by("data_type", "valid_from"))
    assert_same_multiset(rows_of(last), rows_of(L.discover_schema(lines)))


def test_a_second_crawl_parses_only_new_files(spark, workdir, monkeypatch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landing_lines.parquet")
    schema_history.crawl_new_files(spark, lines, workdir)
    parsed = []
    read = schema_history.key_types
    monkeypatch.setattr(schema_history, "key_types", lambda new, **keep: parsed.append(new.count()) or read(new, **keep))
    schema_history.crawl_new_files(spark, lines, workdir)
    assert parsed == [0]
