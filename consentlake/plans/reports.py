"""Audits and data-quality reports over the landing and zone tables.

All reports aggregate before they join: per-user and per-serial counts are
taken with partial (map-side) aggregation, so a hot account that holds a
large share of the readings shrinks to one row per map task before any
shuffle, and the joins that follow work on one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.columns import consent_status, trim_lower
from ..operators.relational import anti_join
from ..operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from ..schemas import (
    ACCELEROMETER_COLUMNS,
    CONSENT_COLUMNS,
    CUSTOMER_COLUMNS,
    MACHINE_LEARNING_CURATED_COLUMNS,
    PERSONAL_COLUMNS,
    RESEARCH_CONSENT,
    STEP_TRAINER_COLUMNS,
)
from . import zones

CONSENT_STATUSES = ["granted", "zero", "negative", "missing"]


def _frame(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    schema = StructType([StructField(n, StringType(), False) for n in names])
    return spark.createDataFrame(rows, schema)


def consent_status_counts(customers: DataFrame) -> DataFrame:
    """Records and distinct non-null emails per consent and status; twelve rows always."""
    spark = customers.sparkSession
    stacked = customers.select(
        customers["email"],
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("consent"), consent_status(customers[col]).alias("status"))
                    for name, col in CONSENT_COLUMNS.items()
                ]
            )
        ).alias("s"),
    ).select("s.consent", "s.status", "email")
    counts = stacked.groupBy("consent", "status").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("email").alias("emails")
    )
    grid = _frame(
        spark, [(c, s) for c in CONSENT_COLUMNS for s in CONSENT_STATUSES], ["consent", "status"]
    )
    return grid.join(F.broadcast(counts), ["consent", "status"], "left").select(
        "consent",
        "status",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"),
    )


CONSENT_STATUS_COUNTS_SQL = """
WITH s AS (
  SELECT 'research' AS consent, shareWithResearchAsOfDate AS v, email FROM customer_landing
  UNION ALL SELECT 'public', shareWithPublicAsOfDate, email FROM customer_landing
  UNION ALL SELECT 'friends', shareWithFriendsAsOfDate, email FROM customer_landing),
t AS (SELECT consent, CASE WHEN v IS NULL THEN 'missing' WHEN v > 0 THEN 'granted'
                           WHEN v = 0 THEN 'zero' ELSE 'negative' END AS status, email FROM s),
g AS (SELECT c.consent, st.status FROM (VALUES ('research'), ('public'), ('friends')) c(consent),
      (VALUES ('granted'), ('zero'), ('negative'), ('missing')) st(status))
SELECT g.consent, g.status, count(t.consent) AS records, count(DISTINCT t.email) AS emails
FROM g LEFT JOIN t ON g.consent = t.consent AND g.status = t.status
GROUP BY g.consent, g.status
"""


TRUSTED_DROP_OUTCOMES = [
    ("customer_trusted", "kept"),
    ("customer_trusted", "consent_missing"),
    ("customer_trusted", "consent_zero"),
    ("customer_trusted", "consent_negative"),
    ("accelerometer_trusted", "kept"),
    ("accelerometer_trusted", "user_missing"),
    ("accelerometer_trusted", "no_trusted_customer"),
    ("step_trainer_trusted", "kept"),
    ("step_trainer_trusted", "serial_missing"),
    ("step_trainer_trusted", "no_trusted_device"),
]


def _keep_outcome(per_key: DataFrame, key: str, trusted_keys: DataFrame, missing: str, other: str):
    """Outcome per pre-aggregated key: kept if it is among the trusted keys."""
    flagged = per_key.join(
        trusted_keys.select(trusted_keys[key].alias("_k"), F.lit(True).alias("_trusted")).distinct(),
        per_key[key] == F.col("_k"),
        "left",
    )
    return flagged.select(
        F.when(flagged[key].isNull(), F.lit(missing))
        .when(F.col("_trusted"), F.lit("kept"))
        .otherwise(F.lit(other))
        .alias("outcome"),
        "n",
    )


def trusted_drop_audit(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows each trusted job keeps and why it drops the others; ten rows always."""
    spark = customers.sparkSession
    trusted = zones.customer_trusted(customers)
    status = consent_status(customers[RESEARCH_CONSENT])
    cust = customers.select(
        F.when(status == "granted", F.lit("kept"))
        .otherwise(F.concat(F.lit("consent_"), status))
        .alias("outcome"),
        F.lit(1).cast("bigint").alias("n"),
    )
    per_user = accel.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    acc = _keep_outcome(
        per_user, "user", trusted.select(F.col("email").alias("user")), "user_missing", "no_trusted_customer"
    )
    per_serial = steps.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("n"))
    stp = _keep_outcome(
        per_serial, "serialNumber", trusted.select("serialNumber"), "serial_missing", "no_trusted_device"
    )
    counted = (
        cust.withColumn("stage", F.lit("customer_trusted"))
        .unionByName(acc.withColumn("stage", F.lit("accelerometer_trusted")))
        .unionByName(stp.withColumn("stage", F.lit("step_trainer_trusted")))
        .groupBy("stage", "outcome")
        .agg(F.sum("n").alias("rows"))
    )
    grid = _frame(spark, TRUSTED_DROP_OUTCOMES, ["stage", "outcome"])
    return grid.join(F.broadcast(counted), ["stage", "outcome"], "left").select(
        "stage", "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


TRUSTED_DROP_AUDIT_SQL = """
WITH ct AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0),
o AS (
  SELECT 'customer_trusted' AS stage,
         CASE WHEN shareWithResearchAsOfDate IS NULL THEN 'consent_missing'
              WHEN shareWithResearchAsOfDate > 0 THEN 'kept'
              WHEN shareWithResearchAsOfDate = 0 THEN 'consent_zero'
              ELSE 'consent_negative' END AS outcome
  FROM customer_landing
  UNION ALL
  SELECT 'accelerometer_trusted',
         CASE WHEN a.user IS NULL THEN 'user_missing'
              WHEN a.user IN (SELECT email FROM ct) THEN 'kept'
              ELSE 'no_trusted_customer' END
  FROM accelerometer_landing a
  UNION ALL
  SELECT 'step_trainer_trusted',
         CASE WHEN s.serialNumber IS NULL THEN 'serial_missing'
              WHEN s.serialNumber IN (SELECT serialNumber FROM ct) THEN 'kept'
              ELSE 'no_trusted_device' END
  FROM step_trainer_landing s),
g(stage, outcome) AS (VALUES
  ('customer_trusted', 'kept'), ('customer_trusted', 'consent_missing'),
  ('customer_trusted', 'consent_zero'), ('customer_trusted', 'consent_negative'),
  ('accelerometer_trusted', 'kept'), ('accelerometer_trusted', 'user_missing'),
  ('accelerometer_trusted', 'no_trusted_customer'),
  ('step_trainer_trusted', 'kept'), ('step_trainer_trusted', 'serial_missing'),
  ('step_trainer_trusted', 'no_trusted_device'))
SELECT g.stage, g.outcome, count(o.stage) AS rows
FROM g LEFT JOIN o ON g.stage = o.stage AND g.outcome = o.outcome
GROUP BY g.stage, g.outcome
"""


def _unregistered(readings: DataFrame, key: str, registered: DataFrame, registered_key: str) -> DataFrame:
    """The keys of readings that no registered row has, with their number of readings.

    The planner moves an anti join on the key alone below the count, and all readings of
    a key into one task.  The second pair of keys, always 1, comes from the count itself.
    """
    counts = readings.where(readings[key].isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"), F.min(F.lit(1)).alias("_counted")
    )
    known = registered.select(registered[registered_key].alias("_known"), F.lit(1).alias("_one"))
    return anti_join(counts, known.where("_known is not null"), [key, "_counted"], ["_known", "_one"]).drop("_counted")


def orphan_accelerometer_users(accel: DataFrame, customers: DataFrame) -> DataFrame:
    """Users matching no customer email exactly, flagged if a trimmed, lower-cased match exists."""
    orphans = _unregistered(accel, "user", customers, "email")
    near = customers.where("email is not null").select(trim_lower("email").alias("_near")).distinct()
    flagged = orphans.join(near, trim_lower(orphans["user"]) == near["_near"], "left")
    return flagged.select(
        "user", "readings", F.col("_near").isNotNull().alias("near_match")
    )


ORPHAN_ACCELEROMETER_USERS_SQL = """
WITH o AS (
  SELECT a.user AS u, count(*) AS readings FROM accelerometer_landing a
  WHERE a.user IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a.user)
  GROUP BY a.user)
SELECT o.u AS "user", o.readings,
       EXISTS (SELECT 1 FROM customer_landing c
               WHERE lower(regexp_replace(c.email, '^\\s+|\\s+$', '', 'g'))
                   = lower(regexp_replace(o.u, '^\\s+|\\s+$', '', 'g'))) AS near_match
FROM o
"""


def orphan_step_trainer_serials(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Serials in the device feed registered to no customer, with their reading counts."""
    return _unregistered(steps, "serialNumber", customers, "serialNumber")


ORPHAN_STEP_TRAINER_SERIALS_SQL = """
SELECT s.serialNumber, count(*) AS readings
FROM step_trainer_landing s
WHERE s.serialNumber IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.serialNumber = s.serialNumber)
GROUP BY s.serialNumber
"""


def unpaired_step_trainer_readings(
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    hot_users: HotKeys = NO_HOT_KEYS,
    hot_serials: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Trusted device readings with no accelerometer partner at the same instant.

    The partner keys are the (owner serial, reading time) pairs of the owners'
    readings; the trusted device readings are anti-joined to them, so no training
    rows are materialised.  Hardly any pair repeats, so they are not made distinct first.
    """
    trusted = zones.customer_trusted(customers)
    step_t = zones.step_trainer_trusted(steps, trusted, hot_serials)
    owners = zones.customer_curated(trusted, accel).select(
        F.col("email").alias("_email"), F.col("serialNumber").alias("_serial")
    )
    partner = salted_join(
        accel.select("user", "timestamp"), owners.distinct(), "user", "_email", "inner", hot_users
    ).select("_serial", F.col("timestamp").alias("_time"))
    same_instant = (step_t["serialNumber"] == partner["_serial"]) & (step_t["sensorReadingTime"] == partner["_time"])
    return step_t.join(partner, same_instant, "left_anti")


UNPAIRED_STEP_TRAINER_READINGS_SQL = """
WITH ct AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0)
SELECT s.* FROM step_trainer_landing s
WHERE s.serialNumber IN (SELECT serialNumber FROM ct)
  AND NOT EXISTS (
    SELECT 1 FROM accelerometer_landing a JOIN ct c ON a.user = c.email
    WHERE c.serialNumber = s.serialNumber AND a.timestamp = s.sensorReadingTime)
"""


def paired_time_offsets(
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    max_offset_ms: int = 2,
    hot_users: HotKeys = NO_HOT_KEYS,
    hot_serials: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """How many trusted device readings would pair at each small time offset.

    For every offset d from -max_offset_ms to +max_offset_ms, ``paired``
    counts the trusted device readings (repeats included) whose owner has a
    trusted phone reading at exactly ``sensorReadingTime + d``; ``share`` is
    that count over all trusted device readings.  Offset 0 is the exact
    pairing the training table uses; the others size a tolerance before
    anyone changes it.  Each device reading is expanded to the few offsets
    and semi-joined to the distinct (owner serial, reading time) keys, so
    this stays a set of equi-joins.
    """
    spark = customers.sparkSession
    trusted = zones.customer_trusted(customers)
    step_t = zones.step_trainer_trusted(steps, trusted, hot_serials)
    owners = trusted.select(F.col("email").alias("_email"), F.col("serialNumber").alias("_serial"))
    partner = salted_join(
        accel.select("user", "timestamp"), owners.distinct(), "user", "_email", "inner", hot_users
    ).select("_serial", F.col("timestamp").alias("_time")).distinct()
    offsets = list(range(-max_offset_ms, max_offset_ms + 1))
    shifted = step_t.select(
        "serialNumber",
        "sensorReadingTime",
        F.explode(F.array(*[F.lit(d) for d in offsets])).alias("offset_ms"),
    )
    paired = shifted.join(
        partner,
        (shifted["serialNumber"] == partner["_serial"])
        & (F.try_add(shifted["sensorReadingTime"], shifted["offset_ms"]) == partner["_time"]),
        "left_semi",
    )
    counts = paired.groupBy("offset_ms").agg(F.count(F.lit(1)).alias("paired"))
    total = step_t.select(F.count(F.lit(1))).scalar()
    grid = spark.createDataFrame([(d,) for d in offsets], "offset_ms int")
    joined = grid.join(F.broadcast(counts), "offset_ms", "left")
    paired_rows = F.coalesce(F.col("paired"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("offset_ms").cast("int"),
        paired_rows.alias("paired"),
        F.when(total > 0, paired_rows / total).cast("double").alias("share"),
    )


PAIRED_TIME_OFFSETS_SQL = """
WITH ct AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0),
st AS (SELECT s.* FROM step_trainer_landing s WHERE s.serialNumber IN (SELECT serialNumber FROM ct)),
k AS (SELECT DISTINCT c.serialNumber AS serial, a.timestamp AS ts
      FROM accelerometer_landing a JOIN ct c ON a.user = c.email),
o(offset_ms) AS (VALUES (-2), (-1), (0), (1), (2)),
p AS (SELECT o.offset_ms,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM k WHERE k.serial = st.serialNumber
                                            AND k.ts = st.sensorReadingTime + o.offset_ms)) AS paired
      FROM o CROSS JOIN st GROUP BY o.offset_ms)
SELECT o.offset_ms, coalesce(p.paired, 0) AS paired,
       coalesce(p.paired, 0) / nullif((SELECT count(*) FROM st), 0) AS share
FROM o LEFT JOIN p ON o.offset_ms = p.offset_ms
"""


DAY_MS = 86_400_000


def reading_session_gaps(accel: DataFrame, session_gap_ms: int = 1_000) -> DataFrame:
    """Per user and UTC day: readings, sessions and the spacing of readings.

    Readings are the distinct (user, timestamp) pairs with both present.
    Within a user's day, readings more than ``session_gap_ms`` apart start a
    new session.  ``min_period_ms`` is the smallest positive spacing (the
    sampling period) and ``max_gap_ms`` the largest, null for a single
    reading.  The window is partitioned by user *and* day, so even the
    busiest account's work is split into one task per day.
    """
    readings = (
        accel.where(accel["user"].isNotNull() & accel["timestamp"].isNotNull())
        .select("user", "timestamp")
        .distinct()
        .withColumn("_day", F.floor(F.col("timestamp") / F.lit(DAY_MS)).cast("bigint"))
    )
    by_day = Window.partitionBy("user", "_day").orderBy("timestamp")
    gaps = readings.withColumn("_gap", F.try_subtract("timestamp", F.lag("timestamp").over(by_day)))
    return gaps.groupBy("user", "_day").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.lit(1) + F.count_if(F.col("_gap") > session_gap_ms)).cast("bigint").alias("sessions"),
        F.min("_gap").alias("min_period_ms"),
        F.max("_gap").alias("max_gap_ms"),
    ).select(
        "user",
        # null for a day outside the years 1 to 9999
        F.when(F.col("_day").between(-719_162, 2_932_896), F.date_from_unix_date(F.col("_day").try_cast("int"))).alias("day"),
        "readings",
        "sessions",
        "min_period_ms",
        "max_gap_ms",
    )


READING_SESSION_GAPS_SQL = """
WITH r AS (SELECT DISTINCT a.user AS u, a.timestamp AS ts FROM accelerometer_landing a
           WHERE a.user IS NOT NULL AND a.timestamp IS NOT NULL),
d AS (SELECT u, ts, CAST(floor(ts / 86400000) AS BIGINT) AS day_no FROM r),
g AS (SELECT u, day_no, ts - lag(ts) OVER (PARTITION BY u, day_no ORDER BY ts) AS gap FROM d)
SELECT u AS "user", DATE '1970-01-01' + CAST(day_no AS INTEGER) AS day, count(*) AS readings,
       1 + count(*) FILTER (WHERE gap > 1000) AS sessions,
       min(gap) AS min_period_ms, max(gap) AS max_gap_ms
FROM g GROUP BY u, day_no
"""


def shared_device_owners(customers: DataFrame) -> DataFrame:
    """Serials registered under two or more distinct emails, and how many of those consent."""
    pairs = (
        customers.where(customers["serialNumber"].isNotNull() & customers["email"].isNotNull())
        .groupBy("serialNumber", "email")
        .agg(F.max(F.coalesce(F.col(RESEARCH_CONSENT) > 0, F.lit(False))).alias("consents"))
    )
    return (
        pairs.groupBy("serialNumber")
        .agg(
            F.count(F.lit(1)).alias("owners"),
            F.sum(F.col("consents").cast("bigint")).alias("consenting_owners"),
        )
        .where(F.col("owners") >= 2)
        .select("serialNumber", "owners", F.col("consenting_owners").cast("bigint"))
    )


SHARED_DEVICE_OWNERS_SQL = """
SELECT serialNumber, count(DISTINCT email) AS owners,
       count(DISTINCT CASE WHEN shareWithResearchAsOfDate > 0 THEN email END) AS consenting_owners
FROM customer_landing
WHERE serialNumber IS NOT NULL AND email IS NOT NULL
GROUP BY serialNumber
HAVING count(DISTINCT email) >= 2
"""


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Emails with several trusted rows: rows, distinct records and serials per email."""
    trusted = zones.customer_trusted(customers).where(F.col("email").isNotNull())
    records = trusted.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        records.groupBy("email")
        .agg(
            F.sum("n").alias("trusted_rows"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.count_distinct("serialNumber").alias("serials"),
        )
        .where(F.col("trusted_rows") >= 2)
        .select(
            "email",
            F.col("trusted_rows").cast("bigint"),
            F.col("distinct_records").cast("bigint"),
            F.col("serials").cast("bigint"),
        )
    )


DUPLICATE_CUSTOMER_EMAILS_SQL = """
WITH ct AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0 AND email IS NOT NULL),
r AS (SELECT customerName, email, phone, birthDay, serialNumber, registrationDate,
             lastUpdateDate, shareWithResearchAsOfDate, shareWithPublicAsOfDate,
             shareWithFriendsAsOfDate, count(*) AS n FROM ct GROUP BY ALL)
SELECT email, sum(n)::BIGINT AS trusted_rows, count(*) AS distinct_records,
       count(DISTINCT serialNumber) AS serials
FROM r GROUP BY email HAVING sum(n) >= 2
"""


def readings_before_consent(
    customers: DataFrame, accel: DataFrame, hot_users: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Per email: trusted (reading, customer row) pairs and those read before the consent date.

    Trusted rows are first reduced to (email, consent date, copies); each
    reading then meets only the distinct consent dates of its user.
    """
    trusted = zones.customer_trusted(customers)
    dates = trusted.groupBy("email", RESEARCH_CONSENT).agg(F.count(F.lit(1)).alias("copies"))
    pairs = salted_join(accel.select("user", "timestamp"), dates, "user", "email", "inner", hot_users)
    before = F.coalesce(F.col("timestamp") < F.col(RESEARCH_CONSENT), F.lit(False))
    return pairs.groupBy("email").agg(
        F.sum("copies").cast("bigint").alias("pairs"),
        F.sum(F.when(before, F.col("copies")).otherwise(F.lit(0))).cast("bigint").alias("pairs_before"),
    )


READINGS_BEFORE_CONSENT_SQL = """
SELECT c.email, count(*) AS pairs,
       count(*) FILTER (WHERE a.timestamp IS NOT NULL AND a.timestamp < c.shareWithResearchAsOfDate)
         AS pairs_before
FROM accelerometer_landing a
JOIN customer_landing c ON a.user = c.email
WHERE c.shareWithResearchAsOfDate > 0
GROUP BY c.email
"""


def reading_skew_report(accel: DataFrame, k: int = 20) -> DataFrame:
    """Top-k users by reading count with their share of all readings (nulls count in the total)."""
    total = accel.select(F.count(F.lit(1))).scalar()
    top = (
        accel.where(accel["user"].isNotNull())
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("readings"))
        .orderBy(F.col("readings").desc(), F.col("user").asc())
        .limit(k)
    )
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("user").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "user",
        F.col("readings").cast("bigint"),
        (F.col("readings") / total).cast("double").alias("share"),
    )


READING_SKEW_REPORT_SQL = """
WITH c AS (SELECT a.user, count(*) AS readings FROM accelerometer_landing a
           WHERE a.user IS NOT NULL GROUP BY a.user),
r AS (SELECT row_number() OVER (ORDER BY readings DESC, c.user) AS rank, c.user, readings FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.user, readings,
       readings / (SELECT count(*) FROM accelerometer_landing) AS share
FROM r WHERE rank <= 20
"""


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(stage, rows) for each named frame, computed in one job."""
    out = None
    for stage, df in frames.items():
        counted = df.select(F.lit(stage).alias("stage"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


STAGES = [
    "customer_landing",
    "accelerometer_landing",
    "step_trainer_landing",
    "customer_trusted",
    "accelerometer_trusted",
    "step_trainer_trusted",
    "customer_curated",
    "machine_learning_curated",
]


def stage_row_counts(
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    hot_users: HotKeys = NO_HOT_KEYS,
    hot_serials: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Row counts at all eight stages, landing through curated, in one job."""
    frames = {
        "customer_landing": customers,
        "accelerometer_landing": accel,
        "step_trainer_landing": steps,
        **zones.all_zones(customers, accel, steps, hot_users, hot_serials),
    }
    return row_counts({stage: frames[stage] for stage in STAGES})


STAGE_ROW_COUNTS_SQL = (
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
    + " UNION ALL ".join(f"SELECT '{s}' AS stage, count(*) AS rows FROM {s}" for s in STAGES)
)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in ascending order of the given (default: all) columns, nulls first.

    Planned as a distributed top-k (each partition keeps its best n), so
    only n rows per partition travel to the final merge.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def preview_machine_learning_curated(
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    n: int = 20,
    hot_users: HotKeys = NO_HOT_KEYS,
    hot_serials: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """A repeatable first page of the training table."""
    ml = zones.all_zones(customers, accel, steps, hot_users, hot_serials)["machine_learning_curated"]
    return preview(ml, n, MACHINE_LEARNING_CURATED_COLUMNS)


PREVIEW_MACHINE_LEARNING_CURATED_SQL = (
    "SELECT * FROM ("
    + zones.MACHINE_LEARNING_CURATED_SQL
    + ") t ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in MACHINE_LEARNING_CURATED_COLUMNS)
    + " LIMIT 20"
)


def deidentify(df: DataFrame) -> DataFrame:
    """Remove the personal columns (name, email, phone, birthday, user); rows unchanged."""
    return df.drop(*PERSONAL_COLUMNS)


MACHINE_LEARNING_CURATED_DEIDENTIFIED_SQL = (
    "SELECT "
    + ", ".join(c for c in MACHINE_LEARNING_CURATED_COLUMNS if c not in PERSONAL_COLUMNS)
    + " FROM ("
    + zones.MACHINE_LEARNING_CURATED_SQL
    + ") t"
)


def distinct_accelerometer_readings(accel: DataFrame) -> DataFrame:
    """Each distinct accelerometer row once (0.0 equals -0.0, null equals null)."""
    return accel.select(*ACCELEROMETER_COLUMNS).distinct()


DISTINCT_ACCELEROMETER_READINGS_SQL = "SELECT DISTINCT * FROM accelerometer_landing"


def distinct_step_trainer_readings(steps: DataFrame) -> DataFrame:
    """Each distinct step-trainer row once."""
    return steps.select(*STEP_TRAINER_COLUMNS).distinct()


DISTINCT_STEP_TRAINER_READINGS_SQL = "SELECT DISTINCT * FROM step_trainer_landing"
