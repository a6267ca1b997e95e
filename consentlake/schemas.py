"""Declared schemas of the three landing tables and of the zone tables."""

from __future__ import annotations

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CUSTOMER_LANDING = StructType(
    [
        StructField("customerName", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("birthDay", StringType()),
        StructField("serialNumber", StringType()),
        StructField("registrationDate", LongType()),
        StructField("lastUpdateDate", LongType()),
        StructField("shareWithResearchAsOfDate", LongType()),
        StructField("shareWithPublicAsOfDate", LongType()),
        StructField("shareWithFriendsAsOfDate", LongType()),
    ]
)

ACCELEROMETER_LANDING = StructType(
    [
        StructField("user", StringType()),
        StructField("timestamp", LongType()),
        StructField("x", FloatType()),
        StructField("y", FloatType()),
        StructField("z", FloatType()),
    ]
)

STEP_TRAINER_LANDING = StructType(
    [
        StructField("sensorReadingTime", LongType()),
        StructField("serialNumber", StringType()),
        StructField("distanceFromObject", IntegerType()),
    ]
)

# entity (first folder of a delivered object key) -> declared landing schema
LANDING_SCHEMAS: dict[str, StructType] = {
    "customer": CUSTOMER_LANDING,
    "accelerometer": ACCELEROMETER_LANDING,
    "step_trainer": STEP_TRAINER_LANDING,
}

LANDING_TABLES: dict[str, StructType] = {
    f"{entity}_landing": schema for entity, schema in LANDING_SCHEMAS.items()
}

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_LANDING.fields]
ACCELEROMETER_COLUMNS = [f.name for f in ACCELEROMETER_LANDING.fields]
STEP_TRAINER_COLUMNS = [f.name for f in STEP_TRAINER_LANDING.fields]

# Consent columns of a customer record; a date (> 0) means granted.
RESEARCH_CONSENT = "shareWithResearchAsOfDate"
CONSENT_COLUMNS = {
    "research": "shareWithResearchAsOfDate",
    "public": "shareWithPublicAsOfDate",
    "friends": "shareWithFriendsAsOfDate",
}

# Personal data carried by the customer record (and `user`, equal to email).
PERSONAL_COLUMNS = ["customerName", "email", "phone", "birthDay", "user"]

CUSTOMER_CURATED_COLUMNS = CUSTOMER_COLUMNS + ["user"]

MACHINE_LEARNING_CURATED_COLUMNS = (
    STEP_TRAINER_COLUMNS
    + ACCELEROMETER_COLUMNS
    + [
        "customerName",
        "email",
        "phone",
        "birthDay",
        "customer_serialNumber",
        "registrationDate",
        "lastUpdateDate",
        "shareWithResearchAsOfDate",
        "shareWithPublicAsOfDate",
        "shareWithFriendsAsOfDate",
    ]
)


def spark_type_name(data_type) -> str:
    """Catalog spelling of a simple Spark type (bigint, int, float, ...)."""
    return data_type.simpleString()


CUSTOMER_CURATED = StructType(CUSTOMER_LANDING.fields + [StructField("user", StringType())])

MACHINE_LEARNING_CURATED = StructType(
    STEP_TRAINER_LANDING.fields
    + ACCELEROMETER_LANDING.fields
    + [
        StructField("customer_serialNumber" if f.name == "serialNumber" else f.name, f.dataType)
        for f in CUSTOMER_LANDING.fields
    ]
)

# zone table -> schema as written
ZONE_SCHEMAS: dict[str, StructType] = {
    "customer_trusted": CUSTOMER_LANDING,
    "accelerometer_trusted": ACCELEROMETER_LANDING,
    "step_trainer_trusted": STEP_TRAINER_LANDING,
    "customer_curated": CUSTOMER_CURATED,
    "machine_learning_curated": MACHINE_LEARNING_CURATED,
}
