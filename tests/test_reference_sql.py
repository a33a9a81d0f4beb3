"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from paymart import jobs
from paymart.operators import asof, enrich, marts, payrules, profile, quality, reports, settling, staging, versions
from paymart.sources import landing

CASES = {
    "stg_employees": (jobs.stg_employees_job, staging.STG_EMPLOYEES_SQL),
    "stg_pay_periods": (jobs.stg_pay_periods_job, staging.STG_PAY_PERIODS_SQL),
    "stg_transactions": (jobs.stg_transactions_job, staging.STG_TRANSACTIONS_SQL),
    "drop_null_keys": (jobs.drop_null_keys_job, staging.DROP_NULL_KEYS_SQL),
    "flag_successful": (jobs.flag_successful_job, enrich.FLAG_SUCCESSFUL_SQL),
    "attach_employee": (jobs.attach_employee_job, enrich.ATTACH_EMPLOYEE_SQL),
    "attach_period": (jobs.attach_period_job, enrich.ATTACH_PERIOD_SQL),
    "int_payroll_enriched": (jobs.int_payroll_enriched_job, enrich.INT_PAYROLL_ENRICHED_SQL),
    "enrich_point_in_time": (jobs.enrich_point_in_time_job, asof.ENRICH_POINT_IN_TIME_SQL),
    "profile_landed_tables": (jobs.profile_landed_tables_job, profile.PROFILE_LANDED_TABLES_SQL),
    "period_completeness": (jobs.period_completeness_job, settling.PERIOD_COMPLETENESS_SQL),
    "successful_payments": (jobs.successful_payments_job, enrich.SUCCESSFUL_PAYMENTS_SQL),
    "payroll_summary": (jobs.payroll_summary_job, marts.PAYROLL_SUMMARY_SQL),
    "country_totals": (jobs.country_totals_job, marts.COUNTRY_TOTALS_SQL),
    "payroll_summary_by_period": (
        jobs.payroll_summary_by_period_job, marts.PAYROLL_SUMMARY_BY_PERIOD_SQL),
    "check_unique_email": (jobs.check_unique_email_job, quality.CHECK_UNIQUE_EMAIL_SQL),
    "check_unique_transaction_id": (
        jobs.check_unique_transaction_id_job, quality.CHECK_UNIQUE_TRANSACTION_ID_SQL),
    "check_not_null_net_pay": (jobs.check_not_null_net_pay_job, quality.CHECK_NOT_NULL_NET_PAY_SQL),
    "check_accepted_status": (jobs.check_accepted_status_job, quality.CHECK_ACCEPTED_STATUS_SQL),
    "check_accepted_country": (jobs.check_accepted_country_job, quality.CHECK_ACCEPTED_COUNTRY_SQL),
    "check_relationship_employee": (
        jobs.check_relationship_employee_job, quality.CHECK_RELATIONSHIP_EMPLOYEE_SQL),
    "quality_report": (jobs.quality_report_job, quality.QUALITY_REPORT_SQL),
    "orphan_payments": (jobs.orphan_payments_job, quality.ORPHAN_PAYMENTS_SQL),
    "join_fanout_report": (jobs.join_fanout_report_job, quality.JOIN_FANOUT_REPORT_SQL),
    "reconcile_marts": (jobs.reconcile_marts_job, quality.RECONCILE_MARTS_SQL),
    "quarantine_bad_transactions": (
        jobs.quarantine_bad_transactions_job, quality.QUARANTINE_BAD_TRANSACTIONS_SQL),
    "status_breakdown": (jobs.status_breakdown_job, reports.STATUS_BREAKDOWN_SQL),
    "failed_payment_rate_by_country": (
        jobs.failed_payment_rate_by_country_job, reports.FAILED_PAYMENT_RATE_BY_COUNTRY_SQL),
    "payroll_summary_filtered_read": (
        jobs.payroll_summary_filtered_read_job, jobs.PAYROLL_SUMMARY_FILTERED_READ_SQL),
    "pay_period_variance": (jobs.pay_period_variance_job, reports.PAY_PERIOD_VARIANCE_SQL),
    "payroll_cube": (jobs.payroll_cube_job, marts.PAYROLL_CUBE_SQL),
    "employee_year_totals": (jobs.employee_year_totals_job, reports.EMPLOYEE_YEAR_TOTALS_SQL),
    "top_earners_by_country": (jobs.top_earners_by_country_job, reports.TOP_EARNERS_BY_COUNTRY_SQL),
    "department_cost_share": (jobs.department_cost_share_job, reports.DEPARTMENT_COST_SHARE_SQL),
    "country_ytd_net_pay": (jobs.country_ytd_net_pay_job, reports.COUNTRY_YTD_NET_PAY_SQL),
    "deductions_reconciliation": (
        jobs.deductions_reconciliation_job, reports.DEDUCTIONS_RECONCILIATION_SQL),
    "unbalanced_payments": (jobs.unbalanced_payments_job, reports.UNBALANCED_PAYMENTS_SQL),
    "salary_gross_mismatch": (jobs.salary_gross_mismatch_job, reports.SALARY_GROSS_MISMATCH_SQL),
    "assign_currency": (jobs.assign_currency_job, payrules.ASSIGN_CURRENCY_SQL),
    "gross_to_net": (jobs.gross_to_net_job, payrules.GROSS_TO_NET_SQL),
    "currency_mismatch": (jobs.currency_mismatch_job, payrules.CURRENCY_MISMATCH_SQL),
    "pay_calendar_check": (jobs.pay_calendar_check_job, payrules.PAY_CALENDAR_CHECK_SQL),
    "latest_transaction_versions": (
        jobs.latest_transaction_versions_job, versions.LATEST_TRANSACTION_VERSIONS_SQL),
    "latest_employee_records": (
        jobs.latest_employee_records_job, versions.LATEST_EMPLOYEE_RECORDS_SQL),
    "duplicate_payments": (jobs.duplicate_payments_job, versions.DUPLICATE_PAYMENTS_SQL),
    "payments_to_inactive_employees": (
        jobs.payments_to_inactive_employees_job, versions.PAYMENTS_TO_INACTIVE_EMPLOYEES_SQL),
    "pending_payments_aging": (jobs.pending_payments_aging_job, versions.PENDING_PAYMENTS_AGING_SQL),
    "employees_without_payment": (
        jobs.employees_without_payment_job, versions.EMPLOYEES_WITHOUT_PAYMENT_SQL),
    "active_roster_by_country": (
        jobs.active_roster_by_country_job, versions.ACTIVE_ROSTER_BY_COUNTRY_SQL),
    "late_loaded_payments": (jobs.late_loaded_payments_job, versions.LATE_LOADED_PAYMENTS_SQL),
    "employee_history_snapshot": (
        jobs.employee_history_snapshot_job, versions.EMPLOYEE_HISTORY_SNAPSHOT_SQL),
    "landing_audit": (jobs.landing_audit_job, landing.LANDING_AUDIT_SQL),
    "landing_completeness": (jobs.landing_completeness_job, landing.LANDING_COMPLETENESS_SQL),
    "stamp_load": (jobs.stamp_load_job, jobs.STAMP_LOAD_SQL),
    "load_staging": (jobs.load_staging_job, jobs.LOAD_STAGING_SQL),
    "build_models": (jobs.build_models_job, jobs.BUILD_MODELS_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse_job, quality.QUALITY_REPORT_SQL),
    "export_mart_csv": (jobs.export_mart_csv_job, jobs.EXPORT_MART_CSV_SQL),
    "write_enriched_by_year": (jobs.write_enriched_by_year_job, jobs.WRITE_ENRICHED_BY_YEAR_SQL),
    "jdbc_export": (jobs.jdbc_export_job, marts.COUNTRY_TOTALS_SQL),
    "approx_heavy_payees": (jobs.approx_heavy_payees_job, jobs.APPROX_HEAVY_PAYEES_SQL),
    "person_clusters": (jobs.person_clusters_job, jobs.PERSON_CLUSTERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    from tests.oracle import assert_matches_sql

    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
