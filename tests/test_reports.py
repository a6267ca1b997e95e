"""Reports, latest records, mirror and catalog jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from consentlake import jobs
from consentlake.operators import mirror
from consentlake.plans import customers, lake, reports
from consentlake.sources import lines, registry

from .compare import assert_same_multiset, duckdb_over, rows_of, sql_rows
from .conftest import data_dir

CASES = {
    "consent_status_counts": reports.CONSENT_STATUS_COUNTS_SQL,
    "trusted_drop_audit": reports.TRUSTED_DROP_AUDIT_SQL,
    "orphan_accelerometer_users": reports.ORPHAN_ACCELEROMETER_USERS_SQL,
    "orphan_step_trainer_serials": reports.ORPHAN_STEP_TRAINER_SERIALS_SQL,
    "unpaired_step_trainer_readings": reports.UNPAIRED_STEP_TRAINER_READINGS_SQL,
    "shared_device_owners": reports.SHARED_DEVICE_OWNERS_SQL,
    "paired_time_offsets": reports.PAIRED_TIME_OFFSETS_SQL,
    "reading_session_gaps": reports.READING_SESSION_GAPS_SQL,
    "duplicate_customer_emails": reports.DUPLICATE_CUSTOMER_EMAILS_SQL,
    "readings_before_consent": reports.READINGS_BEFORE_CONSENT_SQL,
    "reading_skew_report": reports.READING_SKEW_REPORT_SQL,
    "stage_row_counts": reports.STAGE_ROW_COUNTS_SQL,
    "preview_machine_learning_curated": reports.PREVIEW_MACHINE_LEARNING_CURATED_SQL,
    "distinct_accelerometer_readings": reports.DISTINCT_ACCELEROMETER_READINGS_SQL,
    "distinct_step_trainer_readings": reports.DISTINCT_STEP_TRAINER_READINGS_SQL,
    "machine_learning_curated_deidentified": reports.MACHINE_LEARNING_CURATED_DEIDENTIFIED_SQL,
    "customer_latest_record": customers.CUSTOMER_LATEST_RECORD_SQL,
    "customer_trusted_latest": customers.CUSTOMER_TRUSTED_LATEST_SQL,
    "machine_learning_curated_latest_consent": customers.MACHINE_LEARNING_CURATED_LATEST_CONSENT_SQL,
    "mirror_landing_snapshot": mirror.MIRROR_LANDING_SNAPSHOT_SQL,
    "verify_landing_copy": mirror.VERIFY_LANDING_COPY_SQL,
    "mirror_change_summary": mirror.MIRROR_CHANGE_SUMMARY_SQL,
    "build_lake": lake.BUILD_LAKE_SQL,
    "profile_landing_fields": lines.PROFILE_LANDING_FIELDS_SQL,
    "crawl_landing_tables": lines.DISCOVER_SCHEMA_SQL,
    "landing_schema_drift": registry.SCHEMA_DRIFT_SQL,
    "evolve_landing_schema": registry.EVOLVE_SCHEMA_SQL,
    "declare_landing_tables": jobs.DECLARE_LANDING_TABLES_SQL,
    "export_customer_curated_csv": jobs.EXPORT_CUSTOMER_CURATED_CSV_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    got = rows_of(getattr(jobs, name)(spark, folder))
    assert_same_multiset(got, sql_rows(duckdb_over(folder), CASES[name]))


def test_reading_skew_ranks_are_consecutive(spark):
    rows = jobs.reading_skew_report(spark, data_dir("odd")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.readings >= b.readings for a, b in zip(rows, rows[1:]))


def test_latest_record_is_idempotent_and_ignores_older_rows(spark):
    c = jobs.read_table(spark, data_dir("odd"), "customer_landing")
    once = customers.customer_latest_record(c)
    twice = customers.customer_latest_record(once)
    assert_same_multiset(rows_of(twice), rows_of(once))
    older = c.withColumn("lastUpdateDate", c["lastUpdateDate"] - 1)
    merged = customers.merge_latest(once, older)
    assert_same_multiset(rows_of(merged), rows_of(once))


@pytest.mark.parametrize("name", ["orphan_accelerometer_users", "orphan_step_trainer_serials"])
def test_orphans_are_counted_before_any_join(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Join LeftAnti")[1].splitlines()[1]
