"""Incremental loads: deliveries in several parts, reruns and restarts equal the batch result."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake import jobs
from consentlake.plans import incremental_lake as lake_runs
from consentlake.plans import zones
from consentlake.schemas import ACCELEROMETER_LANDING, CUSTOMER_LANDING, LANDING_TABLES, STEP_TRAINER_LANDING
from consentlake.sources.landing import read_landing, read_table
from consentlake.streaming import incremental as inc

from .compare import assert_same_multiset, rows_of
from .conftest import data_dir


def _deliver(df: DataFrame, folder: str, name: str, part: int, parts: int) -> None:
    """Write one delivery (a share of the rows, chosen by a hash of the row) as new files."""
    share = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    share.coalesce(1).write.parquet(os.path.join(folder, f"{name}-{part}"))


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last finished batch, as if the run stopped before marking it done."""
    folder = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(folder) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(folder, name)
        if os.path.exists(path):
            os.remove(path)


def _landing(spark):
    return read_landing(spark, data_dir("sf0.001"))


def test_customer_trusted_stream_equals_batch_with_rerun_and_restart(spark, workdir):
    customers, _, _ = _landing(spark)
    src, out, ck = (os.path.join(workdir, p) for p in ("src", "out", "ck"))
    _deliver(customers, src, "d", 0, 2)
    inc.customer_trusted_stream(spark, f"{src}/*/*.parquet", out, ck)
    first = inc.read_folder(spark, out, CUSTOMER_LANDING).count()
    inc.customer_trusted_stream(spark, f"{src}/*/*.parquet", out, ck)
    assert inc.read_folder(spark, out, CUSTOMER_LANDING).count() == first
    _deliver(customers, src, "d", 1, 2)
    inc.customer_trusted_stream(spark, f"{src}/*/*.parquet", out, ck)
    # a stop after the sink wrote but before the run was marked done
    _drop_last_commit(ck)
    inc.customer_trusted_stream(spark, f"{src}/*/*.parquet", out, ck)
    assert_same_multiset(
        rows_of(inc.read_folder(spark, out, CUSTOMER_LANDING)),
        rows_of(zones.customer_trusted(customers)),
    )


def test_reading_streams_match_all_customers(spark, workdir):
    customers, accel, steps = _landing(spark)
    a_src, s_src = os.path.join(workdir, "a"), os.path.join(workdir, "s")
    for part in (2, 0):
        _deliver(accel, a_src, "d", part, 3)
        _deliver(steps, s_src, "d", part, 3)
        inc.accelerometer_trusted_stream(
            spark, f"{a_src}/*/*.parquet", customers, f"{workdir}/at", f"{workdir}/ck-at"
        )
        inc.step_trainer_trusted_stream(
            spark, f"{s_src}/*/*.parquet", customers, f"{workdir}/st", f"{workdir}/ck-st"
        )
    _deliver(accel, a_src, "d", 1, 3)
    _deliver(steps, s_src, "d", 1, 3)
    for _ in range(2):
        inc.accelerometer_trusted_stream(
            spark, f"{a_src}/*/*.parquet", customers, f"{workdir}/at", f"{workdir}/ck-at"
        )
        inc.step_trainer_trusted_stream(
            spark, f"{s_src}/*/*.parquet", customers, f"{workdir}/st", f"{workdir}/ck-st"
        )
    trusted = zones.customer_trusted(customers)
    assert_same_multiset(
        rows_of(inc.read_folder(spark, f"{workdir}/at", ACCELEROMETER_LANDING)),
        rows_of(zones.accelerometer_trusted(accel, trusted)),
    )
    assert_same_multiset(
        rows_of(inc.read_folder(spark, f"{workdir}/st", STEP_TRAINER_LANDING)),
        rows_of(zones.step_trainer_trusted(steps, trusted)),
    )


def test_customer_curated_incremental_adds_each_customer_once(spark, workdir):
    customers, accel, _ = _landing(spark)
    src, out, ck = (os.path.join(workdir, p) for p in ("src", "out", "ck"))
    for part in range(3):
        _deliver(accel, src, "d", part, 3)
        inc.customer_curated_incremental(spark, f"{src}/*/*.parquet", customers, out, ck)
    # replay the last batch as after a stop between writing and committing
    _drop_last_commit(ck)
    inc.customer_curated_incremental(spark, f"{src}/*/*.parquet", customers, out, ck)
    assert_same_multiset(
        rows_of(inc.read_curated_batches(spark, out)),
        rows_of(zones.customer_curated(zones.customer_trusted(customers), accel)),
    )


def test_training_pairs_are_found_whichever_side_arrives_first(spark, workdir):
    customers, accel, steps = _landing(spark)
    folders = {name: os.path.join(workdir, name) for name in lake_runs.FEEDS}
    globs = {name: f"{path}/*/*.parquet" for name, path in folders.items()}
    root = os.path.join(workdir, "lake")
    # device readings arrive first, their phone partners later, in two parts
    _deliver(customers, folders["customer_landing"], "d", 0, 1)
    _deliver(steps, folders["step_trainer_landing"], "d", 0, 2)
    _deliver(steps, folders["step_trainer_landing"], "d", 1, 2)
    os.makedirs(folders["accelerometer_landing"])
    lake_runs.build_lake_incremental(spark, globs, root, "pairs_test")
    for part in range(2):
        _deliver(accel, folders["accelerometer_landing"], "d", part, 2)
        lake_runs.build_lake_incremental(spark, globs, root, "pairs_test")
    expected = zones.all_zones(customers, accel, steps)["machine_learning_curated"]
    assert_same_multiset(rows_of(lake_runs.read_zone(spark, root, "machine_learning_curated")), rows_of(expected))


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["customer_trusted", "step_trainer_trusted", "machine_learning_curated", "register"])
def test_a_stopped_run_is_made_up_for(spark, workdir, monkeypatch, step):
    customers, accel, steps = _landing(spark)
    frames = dict(zip(lake_runs.FEEDS, (customers, accel, steps), strict=True))
    halves = {name: df.withColumn("half", F.pmod(F.xxhash64(*df.columns), F.lit(2))) for name, df in frames.items()}

    def read(feed, after, upto, buckets):
        return lake_runs._between(halves[feed], F.col("half"), after, upto, F.lit)

    root, database = os.path.join(workdir, "lake"), f"stopped_{step}"
    lake_runs.run_once(spark, root, database, read, dict.fromkeys(lake_runs.FEEDS, 0))
    with monkeypatch.context() as patch:
        write = lake_runs._write_zone

        def stop(*args):
            raise Stopped

        def write_and_stop(df, root, zone, run):
            rows = write(df, root, zone, run)
            return stop() if zone == step else rows

        patch.setattr(lake_runs, *(("_register", stop) if step == "register" else ("_write_zone", write_and_stop)))
        with pytest.raises(Stopped):
            lake_runs.run_once(spark, root, database, read, dict.fromkeys(lake_runs.FEEDS, 1))
    lake_runs.run_once(spark, root, database, read, dict.fromkeys(lake_runs.FEEDS, 1))
    for zone, df in zones.all_zones(customers, accel, steps).items():
        assert_same_multiset(rows_of(spark.table(f"{database}.{zone}")), rows_of(df))


def test_a_new_customer_is_sought_in_their_own_buckets(spark, workdir, monkeypatch):
    # Made-up accounts: 40 with consent from the start, one that follows later.
    customers = [(f"{i}@x", f"s{i}", 0) for i in range(40)] + [("late@x", "late", 1)]
    users = [c[0] for c in customers]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_TABLES["customer_landing"].fields)
    at = lambda day: datetime(2024, 7, 1 + day)
    deliveries = {
        "customer_landing": spark.createDataFrame([(None, e, None, None, s, 1, 1, 1, None, None, at(d)) for e, s, d in customers], f"{schema}, delivered_at timestamp"),
        "accelerometer_landing": spark.createDataFrame([(u, t, 0.0, 0.0, 0.0, at(0)) for u in users for t in range(3)], "user string, timestamp long, x float, y float, z float, delivered_at timestamp"),
        "step_trainer_landing": spark.createDataFrame([(t, s, 7, at(0)) for _, s, _ in customers for t in range(3)], "sensorReadingTime long, serialNumber string, distanceFromObject int, delivered_at timestamp"),
    }
    sought, landed = [], lake_runs.landed

    def seen(spark, root, feed, after=None, upto=None, buckets=None):
        sought.extend([buckets] if buckets is not None else [])
        return landed(spark, root, feed, after, upto, buckets)

    monkeypatch.setattr(lake_runs, "landed", seen)
    log = lake_runs.run_schedule(spark, deliveries, workdir, "buckets_test").where("table_name = 'machine_learning_curated'")
    assert sorted(r["rows_added"] for r in log.collect()) == [3, 120]
    assert [len(buckets) for buckets in sought] == [1, 1, 1, 1]


def test_a_scan_passes_over_other_buckets(spark, workdir):
    readings = spark.range(400_000).selectExpr("concat('u', id % 5000) AS user", "id AS timestamp", "0f AS x", "0f AS y", "0f AS z")
    lake_runs._land(readings.coalesce(2), workdir, "accelerometer_landing", 0)
    bucket = readings.where("user = 'u7'").select(lake_runs._bucket("user")).first()[0]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lake_runs.landed(spark, workdir, "accelerometer_landing", buckets=[bucket])
        plan = found._jdf.queryExecution().executedPlan()
        assert plan.execute().count() >= 80
        assert plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value() <= 100_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found.where("user = 'u7'").count() == 80
    many = lake_runs.landed(spark, workdir, "accelerometer_landing", buckets=[r[0] for r in readings.where("id % 5000 < 900").select(lake_runs._bucket("user")).distinct().collect()])
    assert many.where("substr(user, 2) < 900").count() == 900 * 80


def test_jobs_continue_an_earlier_root(spark, workdir):
    folder = data_dir("sf0.001")
    for job in (jobs.customer_trusted_stream, jobs.customer_curated_incremental, jobs.machine_learning_curated_incremental):
        root = os.path.join(workdir, job.__name__)
        first = rows_of(job(spark, folder, root, job.__name__))
        assert_same_multiset(rows_of(job(spark, folder, root, job.__name__)), first)
    root = os.path.join(workdir, "ingest")
    assert jobs.ingest_landing_lines(spark, folder, root, "continued_ingest").count() > 0
    assert jobs.ingest_landing_lines(spark, folder, root, "continued_ingest").count() == 0


def test_schedule_ends_with_the_batch_build(spark, workdir):
    folder = data_dir("sf0.001")
    runs = jobs.scheduled_lake_runs(spark, folder, f"{workdir}/lake", "schedule_test").orderBy("run_at").collect()
    landing = [
        read_table(spark, folder, name.replace("_landing", "_deliveries")).select(*LANDING_TABLES[name].fieldNames())
        for name in lake_runs.FEEDS
    ]
    for zone, df in zones.all_zones(*landing).items():
        assert_same_multiset(rows_of(spark.table(f"schedule_test.{zone}")), rows_of(df))
        counts = [(r["rows"], r["rows_added"]) for r in runs if r["table_name"] == zone]
        assert counts[-1][0] == df.count() == sum(added for _, added in counts)
        assert min(added for _, added in counts) >= 0
    again = jobs.scheduled_lake_runs(spark, folder, f"{workdir}/lake", "schedule_test")
    assert_same_multiset(rows_of(again), [tuple(r) for r in runs])


def test_scheduled_lake_runs_track_batch_builds(spark, workdir):
    customers, accel, steps = _landing(spark)
    srcs = {name: os.path.join(workdir, name) for name in lake_runs.FEEDS}
    globs = {name: f"{path}/*/*.parquet" for name, path in srcs.items()}
    root = os.path.join(workdir, "lake")
    frames = {"customer_landing": customers, "accelerometer_landing": accel, "step_trainer_landing": steps}

    def run_and_check(delivered: dict[str, list[int]], parts: int) -> dict:
        counts = {r.table_name: r.rows for r in lake_runs.build_lake_incremental(spark, globs, root, "runs_test").collect()}
        shares = {
            name: frames[name].where(F.pmod(F.xxhash64(*frames[name].columns), F.lit(parts)).isin(ps))
            for name, ps in delivered.items()
        }
        expected = zones.all_zones(shares["customer_landing"], shares["accelerometer_landing"], shares["step_trainer_landing"])
        for zone, df in expected.items():
            got = lake_runs.read_zone(spark, root, zone)
            assert_same_multiset(rows_of(got), rows_of(df))
            assert counts[zone] == df.count()
            assert spark.table(f"runs_test.{zone}").count() == counts[zone]
        return counts

    # first run: most customers and a part of each feed
    _deliver(customers, srcs["customer_landing"], "d", 0, 3)
    _deliver(customers, srcs["customer_landing"], "d", 1, 3)
    _deliver(accel, srcs["accelerometer_landing"], "d", 0, 3)
    _deliver(steps, srcs["step_trainer_landing"], "d", 1, 3)
    run_and_check({"customer_landing": [0, 1], "accelerometer_landing": [0], "step_trainer_landing": [1]}, 3)
    # readings only: an incremental run, partners found whichever side came first
    _deliver(accel, srcs["accelerometer_landing"], "d", 1, 3)
    _deliver(steps, srcs["step_trainer_landing"], "d", 0, 3)
    first = run_and_check(
        {"customer_landing": [0, 1], "accelerometer_landing": [0, 1], "step_trainer_landing": [0, 1]}, 3
    )
    # nothing new changes nothing
    again = run_and_check(
        {"customer_landing": [0, 1], "accelerometer_landing": [0, 1], "step_trainer_landing": [0, 1]}, 3
    )
    assert again == first
    # late customers bring in their earlier readings
    _deliver(customers, srcs["customer_landing"], "d", 2, 3)
    _deliver(accel, srcs["accelerometer_landing"], "d", 2, 3)
    _deliver(steps, srcs["step_trainer_landing"], "d", 2, 3)
    run_and_check({name: [0, 1, 2] for name in frames}, 3)


def test_salted_streams_equal_batch(spark, workdir):
    from consentlake.operators.skew import find_hot_keys

    customers, accel, steps = _landing(spark)
    hot_users = find_hot_keys(accel, "user", min_rows=200)
    hot_serials = find_hot_keys(steps, "serialNumber", min_rows=100)
    assert hot_users and hot_serials
    a_src, s_src = os.path.join(workdir, "a"), os.path.join(workdir, "s")
    for part in range(2):
        _deliver(accel, a_src, "d", part, 2)
        _deliver(steps, s_src, "d", part, 2)
        inc.accelerometer_trusted_stream(
            spark, f"{a_src}/*/*.parquet", customers, f"{workdir}/at", f"{workdir}/ck-at", hot_users=hot_users
        )
        inc.step_trainer_trusted_stream(
            spark, f"{s_src}/*/*.parquet", customers, f"{workdir}/st", f"{workdir}/ck-st", hot_serials=hot_serials
        )
    built = zones.all_zones(customers, accel, steps)
    assert_same_multiset(
        rows_of(inc.read_folder(spark, f"{workdir}/at", ACCELEROMETER_LANDING)),
        rows_of(built["accelerometer_trusted"]),
    )
    assert_same_multiset(
        rows_of(inc.read_folder(spark, f"{workdir}/st", STEP_TRAINER_LANDING)),
        rows_of(built["step_trainer_trusted"]),
    )


def test_buckets_of_many_customers_are_filtered_by_compiled_code(spark, capsys):
    buckets = list(range(0, 60_000, 7))
    found = spark.range(1 << 16).select(F.col("id").cast("int").alias("bucket")).where(lake_runs._within(buckets))
    assert set(buckets) <= {r.bucket for r in found.collect()}
    found.explain("codegen")
    # the JVM interprets methods of 8000 bytes and more
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))) < 8000
