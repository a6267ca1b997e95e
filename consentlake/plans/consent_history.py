"""When each customer's research consent stood, and the readings taken meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from ..schemas import RESEARCH_CONSENT


def consent_periods(customers: DataFrame) -> DataFrame:
    """The longest unbroken periods of research consent: email, valid_from, valid_to.

    A record is in force from its ``lastUpdateDate`` until the email's next one.
    Consent stands while a record in force carries a consent date that has come.
    ``valid_to`` is the first instant after the period, null if it never ends.
    Records without an email or a ``lastUpdateDate`` are left out.

    Records of one email and date are combined before the shuffle.  All windows
    share one order, so the versions are sorted once.
    """
    consent = F.col(RESEARCH_CONSENT)
    versions = (
        customers.where("email is not null and lastUpdateDate is not null")
        .groupBy("email", "lastUpdateDate")
        .agg(F.min(F.when(consent > 0, consent)).alias("consented"))
    )
    in_order = Window.partitionBy("email").orderBy("lastUpdateDate")
    parts = (
        versions.withColumn("valid_to", F.lead("lastUpdateDate").over(in_order))
        .withColumn("valid_from", F.greatest("lastUpdateDate", "consented"))
        .where("consented is not null and (valid_to is null or valid_from < valid_to)")
    )
    first = ~F.lag("valid_to").over(in_order).eqNullSafe(F.col("valid_from"))
    return (
        parts.withColumn("first", first.cast("int"))
        .withColumn("period", F.sum("first").over(in_order))
        .groupBy("email", "period")
        .agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"))
        .drop("period")
    )


def readings_in_periods(periods: DataFrame, readings: DataFrame, hot_users: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """The periods with the number of the customer's accelerometer readings in each, 0 if none.

    Periods of an email don't overlap, so a reading counts once at most.
    """
    times = readings.select("user", "timestamp")
    inside = "timestamp >= valid_from and (valid_to is null or timestamp < valid_to)"
    met = salted_join(times, periods, "user", "email", "inner", hot_users).where(inside)
    columns = ["email", "valid_from", "valid_to"]
    counted = met.select(*columns, F.lit(1).alias("n")).union(periods.select(*columns, F.lit(0)))
    return counted.groupBy(*columns).agg(F.sum("n").alias("readings"))


# The same periods over views named after the landing tables.
CONSENT_PERIODS_SQL = """
WITH v AS (
  SELECT email, lastUpdateDate AS d,
         min(CASE WHEN shareWithResearchAsOfDate > 0 THEN shareWithResearchAsOfDate END) AS since
  FROM customer_landing WHERE email IS NOT NULL AND lastUpdateDate IS NOT NULL GROUP BY ALL),
p AS (
  SELECT email, greatest(d, since) AS f, t
  FROM (SELECT *, lead(d) OVER (PARTITION BY email ORDER BY d) AS t FROM v)
  WHERE since IS NOT NULL AND (t IS NULL OR greatest(d, since) < t)),
starts AS (
  SELECT email, f, row_number() OVER (PARTITION BY email ORDER BY f) AS i FROM p
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.email = p.email AND q.t = p.f)),
ends AS (
  SELECT email, t, row_number() OVER (PARTITION BY email ORDER BY f) AS i FROM p
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.email = p.email AND q.f = p.t))
SELECT s.email, s.f AS valid_from, e.t AS valid_to, count(a.timestamp) AS readings
FROM starts s JOIN ends e ON s.email = e.email AND s.i = e.i
LEFT JOIN accelerometer_landing a
  ON a.user = s.email AND a.timestamp >= s.f AND (e.t IS NULL OR a.timestamp < e.t)
GROUP BY ALL
"""
