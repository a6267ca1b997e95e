"""Landing -> trusted -> curated, as pure functions of DataFrames.

Each function returns a lazy DataFrame with the zone table's columns in
order.  Multiplicities follow plain relational semantics: repeated rows stay
repeated, an inner join multiplies duplicates on both sides, a semi join
never multiplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import (
    composite_join,
    drop_fields,
    equi_join,
    filter_consent,
    rename_field,
    semi_join,
)
from ..operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from ..schemas import (
    ACCELEROMETER_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_CURATED_COLUMNS,
    MACHINE_LEARNING_CURATED_COLUMNS,
    RESEARCH_CONSENT,
    STEP_TRAINER_COLUMNS,
)


def customer_trusted(customers: DataFrame) -> DataFrame:
    """Customer records that agreed to research use (consent date > 0).

    Null, zero and negative consent values drop.  Emails and serials are
    not checked or de-duplicated; repeated rows stay repeated.
    """
    return filter_consent(customers, RESEARCH_CONSENT).select(*CUSTOMER_COLUMNS)


def accelerometer_trusted(
    readings: DataFrame, trusted_customers: DataFrame, hot_users: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Readings whose user equals the email of a trusted customer row.

    One output row per (reading, trusted row) pair: a user with two trusted
    rows has each reading twice.  Readings taken before the consent date
    are kept, since only the email is compared.  The customer columns are
    dropped; only the reading's five columns remain.  Users in ``hot_users``
    are spread over several tasks (see :mod:`consentlake.operators.skew`).
    """
    emails = trusted_customers.select(trusted_customers["email"].alias("_trusted_email"))
    joined = salted_join(
        readings.select(*ACCELEROMETER_COLUMNS), emails, "user", "_trusted_email", "inner", hot_users
    )
    return drop_fields(joined, ["_trusted_email"]).select(*ACCELEROMETER_COLUMNS)


def step_trainer_trusted(
    readings: DataFrame, trusted_customers: DataFrame, hot_serials: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Device readings whose serial is registered to at least one trusted row.

    A semi join: a reading appears as often as in the input, however many
    trusted rows share its serial, so a shared device passes if any one of
    its owners consents.
    """
    serials = trusted_customers.select(trusted_customers["serialNumber"].alias("_trusted_serial"))
    if hot_serials:
        return salted_join(
            readings.select(*STEP_TRAINER_COLUMNS),
            serials.distinct(),
            "serialNumber",
            "_trusted_serial",
            "left_semi",
            hot_serials,
        )
    return semi_join(
        readings.select(*STEP_TRAINER_COLUMNS), serials, "serialNumber", "_trusted_serial"
    )


def customer_curated(trusted_customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Trusted customer rows with at least one reading, plus ``user`` = email.

    ``readings`` may be the trusted or the landing accelerometer readings:
    for a trusted email both give the same answer, and the landing table
    avoids recomputing the trusted join.  The readings are reduced to their
    distinct users before the semi join, so the hot user costs one row per
    map task instead of one per reading.
    """
    users = readings.select(readings["user"].alias("_reading_user"))
    kept = semi_join(trusted_customers.select(*CUSTOMER_COLUMNS), users, "email", "_reading_user")
    return kept.withColumn("user", kept["email"]).select(*CUSTOMER_CURATED_COLUMNS)


def machine_learning_curated(
    step_trusted: DataFrame,
    accel_trusted: DataFrame,
    curated_customers: DataFrame,
    hot_users: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Each trusted device reading paired with its owner's reading at the same instant.

    Readings match the curated customers on ``user = email`` (which brings the
    owner's serial), then the device readings on ``(serialNumber, instant)``,
    with no time tolerance.  m device readings and n accelerometer rows on
    one key give m x n rows, times the matching customer rows.  The result
    keeps name, email, phone and birthday: it is not anonymised.
    """
    customers = rename_field(
        drop_fields(curated_customers, ["user"]), "serialNumber", "customer_serialNumber"
    )
    return _pair_readings(step_trusted, accel_trusted, curated_customers, customers, hot_users)


def _pair_readings(
    steps: DataFrame, readings: DataFrame, owners: DataFrame, owner_rows: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Device readings with their owners' readings at the same instant, times the matching ``owner_rows``.

    The readings are moved with a hash of the owner's serial only, taken from
    ``owners``; the wide customer columns join the pairs found, by the serial itself.
    """
    owners = owners.where(owners["serialNumber"].isNotNull())
    devices = owners.select(owners["email"].alias("_owner"), F.xxhash64(owners["serialNumber"]).alias("_device")).distinct()
    with_device = salted_join(
        readings.select(*ACCELEROMETER_COLUMNS), devices, "user", "_owner", "inner", hot_users
    ).drop("_owner")
    steps = steps.where(steps["serialNumber"].isNotNull())
    steps = steps.select(*STEP_TRAINER_COLUMNS, F.xxhash64(steps["serialNumber"]).alias("_serial"))
    pairs = composite_join(
        steps, with_device, ["_serial", "sensorReadingTime"], ["_device", "timestamp"]
    ).drop("_serial", "_device")
    keys = ["user", "serialNumber"], ["email", "customer_serialNumber"]
    joined = salted_join(pairs, owner_rows, *keys, "inner", hot_users, by_value=True)
    return joined.select(*MACHINE_LEARNING_CURATED_COLUMNS)


def machine_learning_curated_from_landing(
    readings: DataFrame,
    step_trusted: DataFrame,
    trusted: DataFrame,
    curated: DataFrame,
    hot_users: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """The training table straight from landing readings, without the trusted readings' copies.

    Equal to :func:`machine_learning_curated` over the trusted readings:
    each reading meets its user's trusted rows (the trusted join's copies)
    times the curated rows.  Both customer sides are paired first, among
    customer rows only, so the readings don't pass through two joins on ``user``.
    Users in ``hot_users`` are spread over salted tasks.
    """
    copies = trusted.select(trusted["email"].alias("_trusted_email"))
    owners = rename_field(drop_fields(curated, ["user"]), "serialNumber", "customer_serialNumber")
    owner_rows = equi_join(copies, owners, "_trusted_email", "email").drop("_trusted_email")
    return _pair_readings(step_trusted, readings, trusted, owner_rows, hot_users)


def landing_hot_keys(accel: DataFrame, steps: DataFrame, min_rows: int | None = None):
    """Hot users of the accelerometer feed and hot serials of the device feed (runs two jobs)."""
    kwargs = {} if min_rows is None else {"min_rows": min_rows}
    return find_hot_keys(accel, "user", **kwargs), find_hot_keys(steps, "serialNumber", **kwargs)


def all_zones(
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    hot_users: HotKeys = NO_HOT_KEYS,
    hot_serials: HotKeys = NO_HOT_KEYS,
) -> dict[str, DataFrame]:
    """The five zone tables from the three landing tables, lazily."""
    ct = customer_trusted(customers)
    at = accelerometer_trusted(accel, ct, hot_users)
    st = step_trainer_trusted(steps, ct, hot_serials)
    cc = customer_curated(ct, accel)
    ml = machine_learning_curated_from_landing(accel, st, ct, cc, hot_users)
    return {
        "customer_trusted": ct,
        "accelerometer_trusted": at,
        "step_trainer_trusted": st,
        "customer_curated": cc,
        "machine_learning_curated": ml,
    }


# SQL statements of the zone tables over views named after the landing
# tables; used by the tests to check the DataFrame plans on DuckDB.
CUSTOMER_TRUSTED_SQL = """
SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0
"""

ACCELEROMETER_TRUSTED_SQL = """
SELECT a.user, a.timestamp, a.x, a.y, a.z
FROM accelerometer_landing a
JOIN customer_landing c ON a.user = c.email
WHERE c.shareWithResearchAsOfDate > 0
"""

STEP_TRAINER_TRUSTED_SQL = """
SELECT s.* FROM step_trainer_landing s
WHERE s.serialNumber IN (
  SELECT serialNumber FROM customer_landing WHERE shareWithResearchAsOfDate > 0)
"""

CUSTOMER_CURATED_SQL = """
SELECT c.*, c.email AS user FROM customer_landing c
WHERE c.shareWithResearchAsOfDate > 0
  AND c.email IN (SELECT a.user FROM accelerometer_landing a)
"""

MACHINE_LEARNING_CURATED_SQL = """
WITH ct AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0),
acc_t AS (SELECT a.user, a.timestamp, a.x, a.y, a.z
       FROM accelerometer_landing a JOIN ct ON a.user = ct.email),
st AS (SELECT s.* FROM step_trainer_landing s
       WHERE s.serialNumber IN (SELECT serialNumber FROM ct)),
cc AS (SELECT ct.* FROM ct WHERE ct.email IN (SELECT a.user FROM accelerometer_landing a))
SELECT st.sensorReadingTime, st.serialNumber, st.distanceFromObject,
       acc_t.user, acc_t.timestamp, acc_t.x, acc_t.y, acc_t.z,
       cc.customerName, cc.email, cc.phone, cc.birthDay,
       cc.serialNumber AS customer_serialNumber, cc.registrationDate, cc.lastUpdateDate,
       cc.shareWithResearchAsOfDate, cc.shareWithPublicAsOfDate, cc.shareWithFriendsAsOfDate
FROM acc_t
JOIN cc ON acc_t.user = cc.email
JOIN st ON st.serialNumber = cc.serialNumber AND st.sensorReadingTime = acc_t.timestamp
"""
