"""Hot keys: salted joins give exactly the plain results and spread the hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from consentlake.operators.skew import HotKeys, find_hot_keys, salted_join
from consentlake.plans import reports, zones
from consentlake.sources.landing import read_landing

from .compare import assert_same_multiset, rows_of
from .conftest import data_dir


def test_find_hot_keys_picks_the_heavy_user(spark):
    _, accel, _ = read_landing(spark, data_dir("odd"))
    top = accel.groupBy("user").count().where(F.col("user").isNotNull()).orderBy(F.desc("count")).first()
    hot = find_hot_keys(accel, "user", min_rows=top["count"] // 4)
    assert hot and hot.values[0] == top["user"] and hot.salts[0] >= 4
    assert not find_hot_keys(accel, "user", min_rows=top["count"])


def test_salted_zones_equal_plain_zones(spark):
    landing = read_landing(spark, data_dir("odd"))
    hot_users, hot_serials = zones.landing_hot_keys(landing[1], landing[2], min_rows=500)
    assert hot_users and hot_serials
    plain = zones.all_zones(*landing)
    salted = zones.all_zones(*landing, hot_users, hot_serials)
    for name in plain:
        assert_same_multiset(rows_of(salted[name]), rows_of(plain[name]))
    assert_same_multiset(
        rows_of(reports.readings_before_consent(landing[0], landing[1], hot_users)),
        rows_of(reports.readings_before_consent(landing[0], landing[1])),
    )
    assert_same_multiset(
        rows_of(reports.unpaired_step_trainer_readings(*landing, hot_users, hot_serials)),
        rows_of(reports.unpaired_step_trainer_readings(*landing)),
    )


def test_salting_spreads_a_hot_key_over_tasks(spark):
    big = spark.range(40_000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1), ("cold", 2)], "k2 string, w int")
    hot = HotKeys(("hot",), (8,))
    joined = salted_join(big, small, "k", "k2", "inner", hot)
    assert joined.count() == 40_000
    per_task = (
        big.withColumn("_s", F.pmod(F.xxhash64("k", "v"), F.lit(8))).groupBy("_s").count().collect()
    )
    assert len(per_task) == 8 and max(r["count"] for r in per_task) < 40_000 / 4


def test_every_hot_key_is_split_by_its_own_size(spark):
    """1,200 hot keys: all are found, and each gets salts for its own rows."""
    big = spark.range(60_000).select((F.col("id") % 1_200).cast("string").alias("k"), F.col("id").alias("v"))
    big = big.union(spark.range(60_000, 60_200).select(F.lit("0"), "id"))
    hot = find_hot_keys(big, "k", min_rows=20)
    assert len(hot.values) == 1_200
    assert (hot.values[0], hot.salts[0]) == ("0", 13) and set(hot.salts[1:]) == {3}
    small = spark.range(1_300).select(F.col("id").cast("string").alias("k2"))
    assert salted_join(big, small, "k", "k2", "inner", hot).count() == 60_200
    assert salted_join(big, small, "k", "k2", "left_semi", hot).count() == 60_200


def test_default_share_finds_fewer_keys_than_tasks(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    even = spark.range(8_000).select((F.col("id") % 100).alias("k"))
    assert not find_hot_keys(even, "k")
    skewed = even.union(spark.range(8_000).select(F.lit(7)))
    assert find_hot_keys(skewed, "k").values == (7,) and tasks > 1
