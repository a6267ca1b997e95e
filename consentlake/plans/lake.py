"""Building the lake: landing tables through trusted and curated zones.

Each stage is written to its zone folder and registered in the catalog,
and every later stage reads what the earlier ones wrote, as the scheduled
jobs do.  Row counts come from metrics observed during the writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..sources.catalog import Written, counted, ensure_database, write_table
from . import customers as customer_versions
from . import zones

# zone table -> folder under the lake root
ZONE_FOLDERS: dict[str, str] = {
    "customer_trusted": "customer/trusted",
    "accelerometer_trusted": "accelerometer/trusted",
    "step_trainer_trusted": "step_trainer/trusted",
    "customer_curated": "customer/curated",
    "machine_learning_curated": "machine_learning/curated",
}

ROW_COUNT_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("rows", LongType(), False)]
)


def prepare(spark: SparkSession, root: str, database: str) -> None:
    ensure_database(spark, database, f"{root.rstrip('/')}/_catalog/{database}.db")


def publish(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    database: str,
    table: str,
    fmt: str = "json",
    version: str | None = None,
    source: Observation | None = None,
) -> Written:
    """Write one zone table into the folder of a new build and point its registration there.

    The table's contents are replaced without deleting anything.  Every build has
    a folder of its own, ``<root>/builds/<version>``, with the zone folders below it:
    each of them holds exactly the rows and columns of its table.
    """
    version = version or uuid.uuid4().hex
    path = f"{root.rstrip('/')}/builds/{version}/{ZONE_FOLDERS[table]}"
    return write_table(spark, df, database, table, path, fmt, "overwrite", source)


def write_zones(
    spark: SparkSession,
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    root: str,
    database: str = "consentlake",
    fmt: str = "json",
    latest_consent: bool = False,
    hot_keys: bool = True,
) -> dict[str, Written]:
    """Write and register the five zone tables; each table's folder, rows and frame by its name.

    Each run writes its zone folders below a new build folder and points the
    catalog tables to them, so a rerun over the same inputs replaces each
    table's contents and one run and several runs leave the same tables.  With ``latest_consent`` the trusted
    customers are those whose latest record consents, so withdrawn
    customers and their readings drop out of every zone.
    """
    prepare(spark, root, database)
    version = uuid.uuid4().hex
    hot_users, hot_serials = (
        zones.landing_hot_keys(accel, steps) if hot_keys else (zones.NO_HOT_KEYS, zones.NO_HOT_KEYS)
    )
    trusted = (
        customer_versions.customer_trusted_latest(customers)
        if latest_consent
        else zones.customer_trusted(customers)
    )
    written: dict[str, Written] = {}
    written["customer_trusted"] = publish(spark, trusted, root, database, "customer_trusted", fmt, version)
    ct = written["customer_trusted"].frame
    accel, accel_rows = counted(accel)
    steps, step_rows = counted(steps)
    written["accelerometer_trusted"] = publish(
        spark,
        zones.accelerometer_trusted(accel, ct, hot_users),
        root,
        database,
        "accelerometer_trusted",
        fmt,
        version,
        accel_rows,
    )
    written["step_trainer_trusted"] = publish(
        spark,
        zones.step_trainer_trusted(steps, ct, hot_serials),
        root,
        database,
        "step_trainer_trusted",
        fmt,
        version,
        step_rows,
    )
    at = written["accelerometer_trusted"].frame
    written["customer_curated"] = publish(
        spark, zones.customer_curated(ct, at), root, database, "customer_curated", fmt, version
    )
    written["machine_learning_curated"] = publish(
        spark,
        zones.machine_learning_curated(
            written["step_trainer_trusted"].frame, at, written["customer_curated"].frame, hot_users
        ),
        root,
        database,
        "machine_learning_curated",
        fmt,
        version,
    )
    return written


def build_lake(
    spark: SparkSession,
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    root: str,
    database: str = "consentlake",
    **options,
) -> DataFrame:
    """Write the five zone tables (with the options of :func:`write_zones`); (table_name, rows) for each."""
    written = write_zones(spark, customers, accel, steps, root, database, **options)
    return spark.createDataFrame([(name, w.rows) for name, w in written.items()], ROW_COUNT_SCHEMA)


# SQL statement of the result: rows per zone table after a build, over the landing views.
BUILD_LAKE_SQL = (
    "WITH "
    + ", ".join(
        f"{name} AS ({sql})"
        for name, sql in [
            ("customer_trusted", zones.CUSTOMER_TRUSTED_SQL),
            ("accelerometer_trusted", zones.ACCELEROMETER_TRUSTED_SQL),
            ("step_trainer_trusted", zones.STEP_TRAINER_TRUSTED_SQL),
            ("customer_curated", zones.CUSTOMER_CURATED_SQL),
            ("machine_learning_curated", zones.MACHINE_LEARNING_CURATED_SQL),
        ]
    )
    + " "
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in ZONE_FOLDERS
    )
)
