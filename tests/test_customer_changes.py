"""The stored customer table and its change log against records kept in a dictionary."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from consentlake.plans import customer_changes
from consentlake.plans.customers import customer_latest_record
from consentlake.schemas import CUSTOMER_LANDING

from .compare import assert_same_multiset, rows_of
from .conftest import data_dir

START = datetime(2024, 7, 1)


def latest(rows):
    """Distinct latest records per email; an email without dated rows keeps its undated ones."""
    newest = {}
    for r in rows:
        if r["email"] is not None:
            newest[r["email"]] = max(newest.get(r["email"], -1), -1 if r["lastUpdateDate"] is None else r["lastUpdateDate"])
    kept = {}
    for r in rows:
        if r["email"] is not None and newest[r["email"]] == (-1 if r["lastUpdateDate"] is None else r["lastUpdateDate"]):
            kept.setdefault(r["email"], set()).add(tuple(r[c] for c in CUSTOMER_LANDING.fieldNames()))
    return kept


def plain_changes(rows):
    due = lambda t: datetime(t.year, t.month, t.day, 4) + timedelta(days=t > datetime(t.year, t.month, t.day, 4))
    consents = lambda records: any((r[7] or 0) > 0 for r in records)
    out, before = [], {}
    for at in sorted({due(r["delivered_at"]) for r in rows if r["delivered_at"] and r["email"] is not None}):
        after = latest([r for r in rows if r["delivered_at"] and r["delivered_at"] <= at])
        for email, records in after.items():
            old = before.get(email, set())
            if old != records:
                out.append((at, email, "updated" if old else "added", len(records), consents(old), consents(records)))
        before = after
    return out


def made_up_deliveries(n):
    rng = random.Random(n)
    schema = CUSTOMER_LANDING.fieldNames()
    for _ in range(n):
        values = dict.fromkeys(schema)
        values |= {"email": rng.choice(["a", "b", "B", "c ", None, *"defgh"]), "phone": rng.choice(["1", None]), "lastUpdateDate": rng.choice([None, 1, 2, 3, 4]), "shareWithResearchAsOfDate": rng.choice([None, 0, 5, -1])}
        yield values | {"delivered_at": START + timedelta(hours=rng.randrange(0, 200, 4))}


def test_log_and_table_over_days(spark, workdir):
    rows = list(made_up_deliveries(120))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_LANDING.fields) + ", delivered_at timestamp"
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    early = frame.where("delivered_at <= timestamp'2024-07-04 04:00:00'")  # then a second call goes on
    customer_changes.merge_deliveries(spark, early, workdir, "customer_changes_test", buckets=4)
    changes = customer_changes.merge_deliveries(spark, frame, workdir, "customer_changes_test", buckets=4)
    assert_same_multiset(rows_of(changes), plain_changes(rows))
    want = [r for records in latest(rows).values() for r in records]
    assert_same_multiset(rows_of(customer_changes.current_customers(spark, workdir)), want)
    assert_same_multiset(rows_of(spark.table("customer_changes_test.customer_current")), want)
    again = customer_changes.merge_deliveries(spark, frame, workdir, "customer_changes_test", buckets=4)
    assert again.count() == len(plain_changes(rows))


def test_a_delivery_rewrites_only_its_buckets(spark, workdir):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_LANDING.fields) + ", delivered_at timestamp"
    row = lambda email, day: (None, email, None, None, None, None, day, 1, None, None, START + timedelta(days=day))
    rows = [row(f"{i}@x", 0) for i in range(200)] + [row("7@x", 1)]
    customer_changes.merge_deliveries(spark, spark.createDataFrame(rows, schema), workdir, "customer_buckets_test", buckets=16)
    written = spark.read.parquet(f"{workdir}/current").groupBy("run").agg({"bucket": "max", "email": "count"}).collect()
    counts = sorted(r["count(email)"] for r in written)
    assert counts[1] == 200 and counts[0] < 30
    assert customer_changes.current_customers(spark, workdir).count() == 200


def test_delivered_customers(spark, workdir):
    deliveries = spark.read.parquet(f"{data_dir('odd')}/customer_deliveries.parquet")
    changes = customer_changes.merge_deliveries(spark, deliveries, workdir, "customer_changes_odd")
    assert_same_multiset(rows_of(changes), plain_changes([r.asDict() for r in deliveries.collect()]))
    assert_same_multiset(rows_of(customer_changes.current_customers(spark, workdir)), rows_of(customer_latest_record(deliveries)))
