"""Customer records by their latest version, and the zones rebuilt from them.

A customer (email) may be delivered several times: later versions carry a
new ``lastUpdateDate`` and may change or withdraw consent.  The latest
version is found with an aggregate (max date per email) and a semi join
back to the records, not a window, so an email with very many versions
is still reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import filter_consent
from ..schemas import CUSTOMER_COLUMNS, RESEARCH_CONSENT
from . import zones


def customer_latest_record(customers: DataFrame) -> DataFrame:
    """Each email's latest distinct record(s); ties on the latest date are all kept.

    Null emails are left out.  Rows with a null ``lastUpdateDate`` count only
    when the email has no dated row.  Idempotent: applying it to its own
    output changes nothing.
    """
    rows = customers.where(customers["email"].isNotNull()).select(*CUSTOMER_COLUMNS)
    latest = rows.groupBy("email").agg(F.max("lastUpdateDate").alias("_latest"))
    latest = latest.select(F.col("email").alias("_email"), "_latest")
    kept = rows.join(
        latest,
        (rows["email"] == latest["_email"]) & rows["lastUpdateDate"].eqNullSafe(latest["_latest"]),
        "left_semi",
    )
    return kept.distinct()


def merge_latest(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the current latest-record table by email."""
    return customer_latest_record(
        current.select(*CUSTOMER_COLUMNS).unionByName(delivery.select(*CUSTOMER_COLUMNS))
    )


CUSTOMER_LATEST_RECORD_SQL = """
WITH r AS (SELECT * FROM customer_landing WHERE email IS NOT NULL),
m AS (SELECT email, max(lastUpdateDate) AS latest FROM r GROUP BY email)
SELECT DISTINCT r.* FROM r JOIN m ON r.email = m.email
WHERE r.lastUpdateDate IS NOT DISTINCT FROM m.latest
"""


def customer_trusted_latest(customers: DataFrame) -> DataFrame:
    """Latest records whose research consent is above zero.

    A later withdrawal removes the customer even if an older record consented.
    """
    return filter_consent(customer_latest_record(customers), RESEARCH_CONSENT)


CUSTOMER_TRUSTED_LATEST_SQL = (
    "SELECT * FROM (" + CUSTOMER_LATEST_RECORD_SQL + ") t WHERE shareWithResearchAsOfDate > 0"
)


def zones_from_latest(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> dict[str, DataFrame]:
    """The five zone tables with the trusted customers taken from latest records."""
    ct = customer_trusted_latest(customers)
    at = zones.accelerometer_trusted(accel, ct)
    st = zones.step_trainer_trusted(steps, ct)
    cc = zones.customer_curated(ct, accel)
    return {
        "customer_trusted": ct,
        "accelerometer_trusted": at,
        "step_trainer_trusted": st,
        "customer_curated": cc,
        "machine_learning_curated": zones.machine_learning_curated(st, at, cc),
    }


MACHINE_LEARNING_CURATED_LATEST_CONSENT_SQL = zones.MACHINE_LEARNING_CURATED_SQL.replace(
    "WITH ct AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0)",
    "WITH ct AS (" + CUSTOMER_TRUSTED_LATEST_SQL + ")",
)
