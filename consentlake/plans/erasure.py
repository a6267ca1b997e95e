"""Erasing the customers who withdrew research consent, landing data included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import write_table
from . import lake, zones
from .customers import CUSTOMER_TRUSTED_LATEST_SQL, customer_trusted_latest


def withdrawn_emails(customers: DataFrame) -> DataFrame:
    """Emails that once gave research consent and whose latest records no longer do."""
    gave = zones.customer_trusted(customers).where("email is not null").select("email").distinct()
    give = customer_trusted_latest(customers).select(F.col("email").alias("_gives"))
    return gave.join(give, F.col("email") == F.col("_gives"), "left_anti")


def without_withdrawn(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> dict[str, DataFrame]:
    """The landing tables without withdrawn customers and their readings.

    A device's readings go only if no remaining customer record names the device.
    Text compares exactly and nulls match nothing, so rows without a key stay.
    """
    gone = withdrawn_emails(customers).select(F.col("email").alias("_gone"))
    is_gone = F.col("email") == F.col("_gone")
    left = customers.join(gone, is_gone, "left_anti")
    devices = customers.join(gone, is_gone, "left_semi").select(F.col("serialNumber").alias("_device")).distinct()
    in_use = left.select(F.col("serialNumber").alias("_in_use"))
    devices = devices.join(in_use, F.col("_device") == F.col("_in_use"), "left_anti")
    return {
        "customer_landing": left,
        "accelerometer_landing": accel.join(gone, F.col("user") == F.col("_gone"), "left_anti"),
        "step_trainer_landing": steps.join(devices, F.col("serialNumber") == F.col("_device"), "left_anti"),
    }


def erase_withdrawn(
    spark: SparkSession, customers: DataFrame, accel: DataFrame, steps: DataFrame, root: str, database: str
) -> DataFrame:
    """Write a new lake, landing tables and zones, that never held the withdrawn customers.

    Returns table_name, rows_before, rows_erased and rows_left for each landing
    table.  Nothing of the erased rows is written, not even for a while.  The
    input tables stay as they are; their owner drops them once the new lake stands.
    """
    lake.prepare(spark, root, database)
    before = {"customer_landing": customers, "accelerometer_landing": accel, "step_trainer_landing": steps}
    report, left = [], []
    for name, rows in without_withdrawn(customers, accel, steps).items():
        written = write_table(spark, rows, database, name, f"{root}/landing/{name}", "parquet", "error")
        count = before[name].count()
        report.append((name, count, count - written.rows, written.rows))
        left.append(written.frame)
    lake.build_lake(spark, *left, root, database)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")


# The same report over views named after the landing tables.
WITHDRAWN_CUSTOMER_ERASURE_SQL = f"""
WITH w AS (
  SELECT email FROM customer_landing WHERE shareWithResearchAsOfDate > 0 AND email IS NOT NULL
  EXCEPT SELECT email FROM ({CUSTOMER_TRUSTED_LATEST_SQL})),
c AS (SELECT serialNumber, coalesce(email IN (FROM w), false) AS gone FROM customer_landing),
d AS (SELECT serialNumber FROM c WHERE gone AND serialNumber IS NOT NULL
      EXCEPT SELECT serialNumber FROM c WHERE NOT gone),
r AS (
  SELECT 'customer_landing' AS table_name, gone FROM c
  UNION ALL SELECT 'accelerometer_landing', coalesce("user" IN (FROM w), false) FROM accelerometer_landing
  UNION ALL SELECT 'step_trainer_landing', coalesce(serialNumber IN (FROM d), false) FROM step_trainer_landing)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_erased,
       count(*) FILTER (WHERE NOT gone) AS rows_left
FROM r GROUP BY table_name
"""
