"""Reading the lake's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LANDING_TABLES


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; the declared landing tables keep their column order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = LANDING_TABLES.get(name)
    if schema is not None:
        # Crawled copies store widened types (bigint for int, double for
        # float); values outside the declared type become null, not errors.
        types = dict(df.dtypes)
        df = df.select(
            *[
                (
                    df[f.name]
                    if types[f.name] == f.dataType.simpleString()
                    else df[f.name].try_cast(f.dataType)
                ).alias(f.name)
                for f in schema.fields
            ]
        )
    return df


def read_landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The customer, accelerometer and step-trainer landing tables."""
    return (
        read_table(spark, folder, "customer_landing"),
        read_table(spark, folder, "accelerometer_landing"),
        read_table(spark, folder, "step_trainer_landing"),
    )
