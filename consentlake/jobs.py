"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds one Parquet table per name (``customer_landing``,
``accelerometer_landing``, ``step_trainer_landing``, ``landing_lines``,
``source_objects``, ``lake_objects``, ``registered_columns``).  Jobs that
write zone tables put them in a fresh folder under the cluster's shared
folder (``spark.checkpoint.dir``) and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import logging
import re
import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .operators import mirror
from .operators.skew import find_hot_keys, salt_loads
from .plans import customers as customer_versions
from .plans import (
    consent_history,
    customer_changes,
    erasure,
    features,
    file_loads,
    folder_check,
    incremental_lake,
    ingest,
    lake,
    model,
    reports,
    schema_history,
    zones,
)
from .schemas import (
    ACCELEROMETER_LANDING,
    CUSTOMER_CURATED_COLUMNS,
    CUSTOMER_LANDING,
    LANDING_TABLES,
    STEP_TRAINER_LANDING,
)
from .session import new_work_dir
from .sources import lines as raw_lines
from .sources import registry
from .sources.catalog import (
    counted,
    declare_table,
    ensure_database,
    export_csv,
    read_exported_csv,
    register_partitioned_view,
    write_table,
)
from .sources.landing import read_landing, read_table, table_path
from .streaming import incremental as streams

log = logging.getLogger(__name__)


def _fresh_lake(
    spark: SparkSession, purpose: str, root: str | None = None, database: str | None = None
) -> tuple[str, str]:
    """A lake root and its catalog database: those given, else new ones under the shared folder."""
    root = root or new_work_dir(spark, purpose)
    database = database or "lake_" + re.sub(r"\W", "_", root.rstrip("/").rsplit("/", 1)[-1].rsplit("-", 1)[-1])
    lake.prepare(spark, root, database)
    return root, database


def customer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing -> trusted customers: write customer/trusted and register it."""
    customers, _, _ = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "customer-trusted")
    return lake.publish(
        spark, zones.customer_trusted(customers), root, database, "customer_trusted"
    ).frame


def accelerometer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing -> trusted accelerometer readings of consenting customers."""
    customers, accel, _ = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "accelerometer-trusted")
    hot_users = find_hot_keys(accel, "user")
    accel, read = counted(accel)
    result = zones.accelerometer_trusted(accel, zones.customer_trusted(customers), hot_users)
    return lake.publish(spark, result, root, database, "accelerometer_trusted", source=read).frame


def step_trainer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing -> trusted step-trainer readings from devices of consenting customers."""
    customers, _, steps = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "step-trainer-trusted")
    hot_serials = find_hot_keys(steps, "serialNumber")
    steps, read = counted(steps)
    result = zones.step_trainer_trusted(steps, zones.customer_trusted(customers), hot_serials)
    return lake.publish(spark, result, root, database, "step_trainer_trusted", source=read).frame


def customer_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted -> curated customers: those with at least one trusted reading."""
    customers, accel, _ = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "customer-curated")
    result = zones.customer_curated(zones.customer_trusted(customers), accel)
    return lake.publish(spark, result, root, database, "customer_curated").frame


def machine_learning_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table, built zone by zone from written trusted/curated tables."""
    customers, accel, steps = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "machine-learning-curated")
    lake.build_lake(spark, customers, accel, steps, root, database)
    return spark.table(f"{database}.machine_learning_curated")


def build_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five zone tables written and registered; rows per table."""
    customers, accel, steps = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "lake")
    return lake.build_lake(spark, customers, accel, steps, root, database)


def verify_zone_folders(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Build the lake, then compare each zone folder, read as plain JSON files, with its table."""
    customers, accel, steps = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "lake-folders", root, database)
    return folder_check.check_folders(lake.write_zones(spark, customers, accel, steps, root, database))


def withdrawn_customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a lake without the customers who withdrew research consent; rows erased per landing table."""
    customers, accel, steps = read_landing(spark, source_dir)
    return erasure.erase_withdrawn(spark, customers, accel, steps, *_fresh_lake(spark, "lake-erasure"))


def consent_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which each customer's research consent stood, with the readings taken in each."""
    customers, accel, _ = read_landing(spark, source_dir)
    periods = consent_history.consent_periods(customers)
    return consent_history.readings_in_periods(periods, accel, find_hot_keys(accel, "user"))


def machine_learning_curated_deidentified(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table without personal columns, written to its own folder."""
    customers, accel, steps = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "machine-learning-deidentified")
    hot = zones.landing_hot_keys(accel, steps)
    ml = zones.all_zones(customers, accel, steps, *hot)["machine_learning_curated"]
    written = write_table(
        spark,
        reports.deidentify(ml),
        database,
        "machine_learning_deidentified",
        f"{root}/machine_learning/deidentified",
    )
    return written.frame


def training_feature_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Motion and distance per user, device and second, written to a folder of their own."""
    customers, accel, steps = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "training-features")
    pairs = zones.all_zones(customers, accel, steps, *zones.landing_hot_keys(accel, steps))["machine_learning_curated"]
    windows = features.training_feature_windows(pairs)
    return write_table(
        spark, windows, database, "training_feature_windows", f"{root}/machine_learning/features", "parquet"
    ).frame


def machine_learning_curated_latest_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones rebuilt from each customer's latest record, so withdrawals drop out."""
    customers, accel, steps = read_landing(spark, source_dir)
    root, database = _fresh_lake(spark, "lake-latest-consent")
    lake.build_lake(spark, customers, accel, steps, root, database, latest_consent=True)
    return spark.table(f"{database}.machine_learning_curated")


def consent_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and distinct emails per consent (research, public, friends) and status."""
    return reports.consent_status_counts(read_table(spark, source_dir, "customer_landing"))


def trusted_drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many landing rows each trusted job keeps, and why it drops the others."""
    return reports.trusted_drop_audit(*read_landing(spark, source_dir))


def orphan_accelerometer_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading users with no customer record, flagged when a trimmed, lower-cased email matches."""
    customers, accel, _ = read_landing(spark, source_dir)
    return reports.orphan_accelerometer_users(accel, customers)


def orphan_step_trainer_serials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device serials registered to no customer, with their reading counts."""
    customers, _, steps = read_landing(spark, source_dir)
    return reports.orphan_step_trainer_serials(steps, customers)


def unpaired_step_trainer_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted device readings that found no phone reading at the same instant."""
    customers, accel, steps = read_landing(spark, source_dir)
    hot = zones.landing_hot_keys(accel, steps)
    return reports.unpaired_step_trainer_readings(customers, accel, steps, *hot)


def paired_time_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted device readings that would pair at each offset from -2 to +2 ms."""
    customers, accel, steps = read_landing(spark, source_dir)
    hot_users, hot_serials = zones.landing_hot_keys(accel, steps)
    return reports.paired_time_offsets(
        customers, accel, steps, hot_users=hot_users, hot_serials=hot_serials
    )


def reading_session_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and day: readings, sessions (gaps over 1 s) and reading spacing."""
    return reports.reading_session_gaps(read_table(spark, source_dir, "accelerometer_landing"))


def shared_device_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices registered under several emails, and how many of those owners consent."""
    return reports.shared_device_owners(read_table(spark, source_dir, "customer_landing"))


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails with several trusted rows, whose readings the trusted joins multiply."""
    return reports.duplicate_customer_emails(read_table(spark, source_dir, "customer_landing"))


def readings_before_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per email, trusted reading pairs and those taken before the consent date."""
    customers, accel, _ = read_landing(spark, source_dir)
    return reports.readings_before_consent(customers, accel, find_hot_keys(accel, "user"))


def reading_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 users by reading count and their share of all readings (hot keys)."""
    return reports.reading_skew_report(read_table(spark, source_dir, "accelerometer_landing"))


def hot_key_salting_audit(spark: SparkSession, source_dir: str, tasks: int = 200) -> DataFrame:
    """Rows per salted slice of the hot users and devices, to check that no task holds a large share."""
    feeds = {"accelerometer": "user", "step_trainer": "serialNumber"}
    loads = [
        salt_loads(read_table(spark, source_dir, f"{feed}_landing"), key, tasks).select(F.lit(feed).alias("feed"), "*")
        for feed, key in feeds.items()
    ]
    return loads[0].unionByName(loads[1])


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts at all eight stages, landing through curated, for the run log."""
    customers, accel, steps = read_landing(spark, source_dir)
    return reports.stage_row_counts(customers, accel, steps, *zones.landing_hot_keys(accel, steps))


def preview_machine_learning_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable first page (20 rows, all columns ascending) of the training table."""
    customers, accel, steps = read_landing(spark, source_dir)
    hot_users, hot_serials = zones.landing_hot_keys(accel, steps)
    return reports.preview_machine_learning_curated(
        customers, accel, steps, hot_users=hot_users, hot_serials=hot_serials
    )


def distinct_accelerometer_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accelerometer landing rows with whole-row repeats removed."""
    return reports.distinct_accelerometer_readings(
        read_table(spark, source_dir, "accelerometer_landing")
    )


def distinct_step_trainer_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step-trainer landing rows with whole-row repeats removed."""
    return reports.distinct_step_trainer_readings(
        read_table(spark, source_dir, "step_trainer_landing")
    )


def customer_latest_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest record by email (ties kept, exact repeats collapsed)."""
    return customer_versions.customer_latest_record(read_table(spark, source_dir, "customer_landing"))


def customer_trusted_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customer records with research consent; later withdrawals win."""
    return customer_versions.customer_trusted_latest(
        read_table(spark, source_dir, "customer_landing")
    )


def mirror_landing_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror the lake listing to the source: store the log, replace the listing, verify.

    Raises if the replaced listing still differs from the source.
    """
    source = read_table(spark, source_dir, "source_objects")
    target = read_table(spark, source_dir, "lake_objects")
    root = new_work_dir(spark, "mirror")
    mirror.mirror_snapshot(source, target).write.parquet(f"{root}/change_log")
    log = spark.read.parquet(f"{root}/change_log")
    mirror.apply_change_log(target, log).write.parquet(f"{root}/lake_listing")
    mirrored = spark.read.parquet(f"{root}/lake_listing")
    differences = mirror.verify_copy(source, mirrored).limit(1).count()
    if differences:
        raise RuntimeError("mirror verification failed: the lake listing differs from the source")
    return log


def verify_landing_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the source listing and the lake's copy, tagged by side."""
    return mirror.verify_copy(
        read_table(spark, source_dir, "source_objects"), read_table(spark, source_dir, "lake_objects")
    )


def mirror_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects and bytes to copy or delete per landing folder and action."""
    return mirror.mirror_summary(
        read_table(spark, source_dir, "source_objects"), read_table(spark, source_dir, "lake_objects")
    )


# --- raw delivered lines -------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landing_lines")


def landing_lines_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all delivered lines, or nothing if any is malformed; the malformed lines, none after a load."""
    root, database = _fresh_lake(spark, "strict-lines")
    try:
        file_loads.load_strictly(spark, _lines(spark, source_dir), root, database)
    except raw_lines.MalformedLines as error:
        log.warning("%s", error)
        return error.lines
    return spark.createDataFrame([], file_loads.MALFORMED_LINES)


def accelerometer_lines_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accelerometer lines read with exact keys and JSON types; misfits skipped."""
    return raw_lines.read_lines(_lines(spark, source_dir), "accelerometer", "lenient")


def step_trainer_lines_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step-trainer lines read with exact keys and JSON types; misfits skipped."""
    return raw_lines.read_lines(_lines(spark, source_dir), "step_trainer", "lenient")


def accelerometer_lines_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accelerometer lines read as the declared table does (any key case, dotted keys, numeric text)."""
    return raw_lines.read_lines(_lines(spark, source_dir), "accelerometer", "normalized")


def step_trainer_lines_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step-trainer lines read as the declared table does (distances sent as text accepted)."""
    return raw_lines.read_lines(_lines(spark, source_dir), "step_trainer", "normalized")


def customer_lines_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lines read as the declared table does; Unicode kept as sent."""
    return raw_lines.read_lines(_lines(spark, source_dir), "customer", "normalized")


def profile_landing_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each key (as spelled) and JSON value type per landing folder."""
    return raw_lines.profile_fields(_lines(spark, source_dir))


def landing_field_cardinality_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of each declared column in the delivered lines."""
    return raw_lines.approx_distinct_values(_lines(spark, source_dir))


def crawl_landing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the delivered lines per folder, discover each folder's schema and register it."""
    lines = _lines(spark, source_dir)
    root, database = _fresh_lake(spark, "crawl")
    folders = raw_lines.land_raw_lines(lines, root)
    discovered = raw_lines.discover_schema(lines)
    discovered.write.parquet(f"{root}/_discovered")
    discovered = spark.read.parquet(f"{root}/_discovered")
    registry.register_discovered(spark, discovered, database, folders)
    return discovered


def landing_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Added, missing and retyped columns between crawled schemas and the files."""
    return registry.schema_drift(
        read_table(spark, source_dir, "registered_columns"),
        raw_lines.discover_schema(_lines(spark, source_dir)),
    )


def evolve_landing_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each crawled table's columns after evolving to accept the current files."""
    return registry.evolve_schema(
        read_table(spark, source_dir, "registered_columns"),
        raw_lines.discover_schema(_lines(spark, source_dir)),
    )


def ingest_landing_lines(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Land delivered files into typed tables and quarantine; per-file report."""
    root, database = _fresh_lake(spark, "ingest", root, database)
    report = ingest.ingest_lines(spark, _lines(spark, source_dir), root)
    ingest.register_ingested(spark, root, database)
    return report


def accelerometer_trusted_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw accelerometer lines to the trusted zone; malformed lines quarantined.

    The lines are parsed and classified once into a staging table in the
    run's folder; the quarantine and the trusted join both read from it.
    """
    lines = _lines(spark, source_dir).where(F.col("object_key").startswith("accelerometer/"))
    customers = read_table(spark, source_dir, "customer_landing")
    root, database = _fresh_lake(spark, "accelerometer-from-lines")
    staging = f"{root}/_staging/accelerometer_lines"
    raw_lines.classify_typed(lines).where(F.col("entity") == "accelerometer").select(
        "object_key", "line_no", "value", "class", *ACCELEROMETER_LANDING.fieldNames()
    ).write.parquet(staging)
    staged = spark.read.parquet(staging)
    (
        staged.where(F.col("class") == "malformed")
        .select("object_key", "line_no", F.col("value").alias("text"))
        .write.mode("append")
        .parquet(f"{root}/quarantine/accelerometer")
    )
    readings = staged.where(F.col("class") == "good").select(*ACCELEROMETER_LANDING.fieldNames())
    result = zones.accelerometer_trusted(
        readings, zones.customer_trusted(customers), find_hot_keys(readings, "user")
    )
    return write_table(
        spark, result, database, "accelerometer_trusted", f"{root}/accelerometer/trusted", mode="append"
    ).frame


# --- catalog, export, model ---------------------------------------------------

_NUMERIC_CUSTOMER_COLUMNS = {
    f.name for f in CUSTOMER_LANDING.fields if not isinstance(f.dataType, StringType)
}

def declare_landing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the three typed landing tables over their files; columns and rows of each."""
    database = f"landing_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, database, f"{new_work_dir(spark, 'declared')}/{database}.db")
    out = None
    for name, schema in LANDING_TABLES.items():
        declare_table(spark, database, name, schema, table_path(source_dir, name), fmt="parquet")
        counted = spark.table(f"{database}.{name}").select(
            F.lit(name).alias("table_name"),
            F.lit(len(schema.fields)).cast("int").alias("columns"),
            F.count(F.lit(1)).alias("rows"),
        )
        out = counted if out is None else out.unionByName(counted)
    return out


DECLARE_LANDING_TABLES_SQL = """
SELECT 'customer_landing' AS table_name, 10 AS columns, count(*) AS rows FROM customer_landing
UNION ALL SELECT 'accelerometer_landing', 5, count(*) FROM accelerometer_landing
UNION ALL SELECT 'step_trainer_landing', 3, count(*) FROM step_trainer_landing
"""


def export_customer_curated_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the curated customers as CSV for analysts and return the files read back as text."""
    customers, accel, _ = read_landing(spark, source_dir)
    path = f"{new_work_dir(spark, 'export')}/customer_curated_csv"
    export_csv(zones.customer_curated(zones.customer_trusted(customers), accel), path)
    return read_exported_csv(spark, path, CUSTOMER_CURATED_COLUMNS)


EXPORT_CUSTOMER_CURATED_CSV_SQL = (
    "SELECT "
    + ", ".join(
        f"CAST(c.{col} AS VARCHAR) AS {col}" if col in _NUMERIC_CUSTOMER_COLUMNS else f"c.{col}"
        for col in CUSTOMER_CURATED_COLUMNS[:-1]
    )
    + ', c.email AS "user" FROM customer_landing c WHERE c.shareWithResearchAsOfDate > 0 '
    + "AND c.email IN (SELECT a.user FROM accelerometer_landing a)"
)


def distance_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit distance ~ x + y + z on the training table; coefficients and held-out error.

    The training table is written once to the run's folder, so the passes
    of fitting and evaluation read it instead of recomputing the joins.
    """
    customers, accel, steps = read_landing(spark, source_dir)
    hot = zones.landing_hot_keys(accel, steps)
    ml = zones.all_zones(customers, accel, steps, *hot)["machine_learning_curated"]
    path = f"{new_work_dir(spark, 'distance-model')}/training_table"
    ml.select("serialNumber", *model.FEATURES, model.LABEL).write.parquet(path)
    _, summary = model.train_distance_model(spark.read.parquet(path))
    return summary


# --- incremental loads: given the root of an earlier run, they go on where it stopped ---


def _stream_source(source_dir: str, name: str) -> str:
    return streams.exact_file_glob(table_path(source_dir, name))


def customer_trusted_stream(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Customer files processed incrementally into the trusted folder and its table."""
    root, database = _fresh_lake(spark, "customer-trusted-stream", root, database)
    target = f"{root}/customer/trusted"
    streams.customer_trusted_stream(
        spark, _stream_source(source_dir, "customer_landing"), target, f"{root}/_checkpoints/customer"
    )
    streams.register_folder(spark, database, "customer_trusted_stream", target, CUSTOMER_LANDING)
    return streams.read_folder(spark, target, CUSTOMER_LANDING)


def accelerometer_trusted_stream(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Accelerometer files processed incrementally against the whole trusted customer table."""
    root, database = _fresh_lake(spark, "accelerometer-trusted-stream", root, database)
    target = f"{root}/accelerometer/trusted"
    streams.accelerometer_trusted_stream(
        spark,
        _stream_source(source_dir, "accelerometer_landing"),
        read_table(spark, source_dir, "customer_landing"),
        target,
        f"{root}/_checkpoints/accelerometer",
        hot_users=find_hot_keys(read_table(spark, source_dir, "accelerometer_landing"), "user"),
    )
    streams.register_folder(spark, database, "accelerometer_trusted_stream", target, ACCELEROMETER_LANDING)
    return streams.read_folder(spark, target, ACCELEROMETER_LANDING)


def step_trainer_trusted_stream(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Step-trainer files processed incrementally; readings of consenting customers' devices kept."""
    root, database = _fresh_lake(spark, "step-trainer-trusted-stream", root, database)
    target = f"{root}/step_trainer/trusted"
    streams.step_trainer_trusted_stream(
        spark,
        _stream_source(source_dir, "step_trainer_landing"),
        read_table(spark, source_dir, "customer_landing"),
        target,
        f"{root}/_checkpoints/step_trainer",
        hot_serials=find_hot_keys(read_table(spark, source_dir, "step_trainer_landing"), "serialNumber"),
    )
    streams.register_folder(spark, database, "step_trainer_trusted_stream", target, STEP_TRAINER_LANDING)
    return streams.read_folder(spark, target, STEP_TRAINER_LANDING)


def customer_curated_incremental(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Curated customers added as new readings qualify them, each customer once."""
    root, database = _fresh_lake(spark, "customer-curated-incremental", root, database)
    target = f"{root}/customer/curated"
    streams.customer_curated_incremental(
        spark,
        _stream_source(source_dir, "accelerometer_landing"),
        read_table(spark, source_dir, "customer_landing"),
        target,
        f"{root}/_checkpoints/accelerometer",
    )
    register_partitioned_view(
        spark, database, "customer_curated", streams.CUSTOMER_CURATED_SCHEMA, "json", target, {"batch": "bigint"}
    )
    return streams.read_curated_batches(spark, target)


def machine_learning_curated_incremental(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Training-table pairs kept current as both feeds arrive, whichever side comes first."""
    root, database = _fresh_lake(spark, "machine-learning-incremental", root, database)
    sources = {name: _stream_source(source_dir, name) for name in incremental_lake.FEEDS}
    incremental_lake.build_lake_incremental(spark, sources, root, database)
    return incremental_lake.read_zone(spark, root, "machine_learning_curated")


def build_lake_incremental(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Scheduled run: land new files of the three feeds, bring the five zones up to date."""
    sources = {name: _stream_source(source_dir, name) for name in incremental_lake.FEEDS}
    root, database = _fresh_lake(spark, "lake-incremental", root, database)
    return incremental_lake.build_lake_incremental(spark, sources, root, database)


def scheduled_lake_runs(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Daily runs over the delivered rows in order of arrival; rows of each zone table after every run."""
    root, database = _fresh_lake(spark, "lake-schedule", root, database)
    deliveries = {
        feed: read_table(spark, source_dir, feed.replace("_landing", "_deliveries")) for feed in incremental_lake.FEEDS
    }
    return incremental_lake.run_schedule(spark, deliveries, root, database)


def append_files_evolving(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Delivered files appended to landing tables that grow with them; the tables' columns after the load."""
    root, database = _fresh_lake(spark, "evolving-landing", root, database)
    return file_loads.append_evolving(spark, _lines(spark, source_dir), root, database)


def strict_delivery_loads(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Daily deliveries appended to the landing tables, or refused whole; lines, rows and first fault of each."""
    root, database = _fresh_lake(spark, "strict-landing", root, database)
    return file_loads.load_deliveries_strictly(spark, _lines(spark, source_dir), root, database)


def customer_change_log(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Each day's delivered customer records merged into the current table; who was added, updated or changed consent."""
    root, database = _fresh_lake(spark, "customer-changes", root, database)
    deliveries = read_table(spark, source_dir, "customer_deliveries")
    return customer_changes.merge_deliveries(spark, deliveries, root, database)


def landing_schema_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The day on which each column of the landing files first arrived or changed its type."""
    root = root or new_work_dir(spark, "schema-history")
    return schema_history.schema_history(schema_history.crawl_new_files(spark, _lines(spark, source_dir), root))
