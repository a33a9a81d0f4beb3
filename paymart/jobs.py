"""Runnable jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables (raw_employees, raw_pay_periods, raw_transactions, pay_runs,
landing_listing) and returns the job's result as a DataFrame. Jobs whose
purpose is to store a model write it to the session catalog first and
return the stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import (
    approx,
    asof,
    clusters,
    enrich,
    headcounts,
    marts,
    payrules,
    profile,
    quality,
    reports,
    risk,
    settling,
    staging,
    versions,
)
from paymart.plans import bucketed, current_records, deliveries, quarantine, refresh, rule_history
from paymart.plans.models import Staged, by_month, stage_landed, store_enriched
from paymart.schemas import COUNTRY_CODES, PAYMENT_STATUSES, RAW_SCHEMAS
from paymart.sources import csvio, jdbc, landing, loads
from paymart.sources.catalog import publish_table
from paymart.sources.landed import read_landed


# --- staging -------------------------------------------------------------

def stg_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_landed(spark, data_dir).employees


def stg_pay_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_landed(spark, data_dir).periods


def stg_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_landed(spark, data_dir).transactions


def drop_null_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_landed(spark, data_dir, "raw_transactions")
    return staging.drop_null_keys(raw, "transaction_id")


# --- enrichment ----------------------------------------------------------

def flag_successful_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.flag_successful(stage_landed(spark, data_dir).transactions)


def attach_employee_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return enrich.attach_employee(s.transactions, s.employees)


def attach_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return enrich.attach_period(s.transactions, s.periods)


def int_payroll_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_enriched(stage_landed(spark, data_dir))


def enrich_point_in_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_landed(spark, data_dir)
    return asof.enrich_point_in_time(staged.transactions, staged.employees)


def successful_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.successful_payments(stage_landed(spark, data_dir).enriched())


# --- marts ---------------------------------------------------------------

def payroll_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = store_enriched(stage_landed(spark, data_dir))
    return publish_table(marts.payroll_summary(enriched), "payroll_summary")


def country_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = store_enriched(stage_landed(spark, data_dir))
    return publish_table(marts.country_totals(enriched), "country_totals")


def payroll_summary_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.payroll_summary_by_period(stage_landed(spark, data_dir).payee_totals())


def payroll_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.payroll_cube(stage_landed(spark, data_dir).enriched())


def payroll_summary_filtered_read_job(
    spark: SparkSession, data_dir: str, year: int = 2025, country: str = "DE"
) -> DataFrame:
    """Monthly summary of one country and year, from a fact stored by year and country.

    The read opens only that year's and country's folder. Rebalancing before
    the write gives each folder few files and splits a large country.
    """
    keys = ["period_year", "country_code"]
    enriched = stage_landed(spark, data_dir).enriched().hint("rebalance", *keys)
    stored = publish_table(enriched, "enriched_by_year_and_country", partition_by=keys)
    wanted = (F.col("period_year") == year) & (F.col("country_code") == country)
    return marts.payroll_summary(stored.where(wanted))


# The books of 2025 close at this load time.
CLOSING_TIME = "2026-01-01 00:00:00"


def restated_payroll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll figures of the closed books that later deliveries have changed."""
    now = stage_landed(spark, data_dir)
    known = f"_loaded_at < TIMESTAMP_NTZ '{CLOSING_TIME}'"
    then = Staged(
        now.employees.where(known), now.periods.where(known), now.transactions.where(known)
    )
    return marts.restated_payroll(
        marts.payroll_summary(then.enriched()), marts.payroll_summary(now.enriched())
    )


# --- quality rules -------------------------------------------------------

def check_unique_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(stage_landed(spark, data_dir).employees, "email")


def check_unique_transaction_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(stage_landed(spark, data_dir).transactions, "transaction_id")


def check_not_null_net_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(stage_landed(spark, data_dir).transactions, "net_pay_usd")


def check_accepted_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(
        stage_landed(spark, data_dir).transactions, "status", PAYMENT_STATUSES
    )


def check_accepted_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(
        stage_landed(spark, data_dir).employees, "country_code", COUNTRY_CODES
    )


def check_relationship_employee_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return quality.check_relationship(s.transactions, "employee_id", s.employees, "employee_id")


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return quality.quality_report(s.employees, s.transactions)


def orphan_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return quality.orphan_payments(s.transactions, s.employees, s.periods)


def join_fanout_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return quality.join_fanout_report(s.transactions, s.employees, s.periods)


def reconcile_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marts read the fact that is stored once."""
    enriched = store_enriched(stage_landed(spark, data_dir))
    return quality.reconcile_marts(marts.payroll_summary(enriched), marts.country_totals(enriched))


def quarantine_bad_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined payments to two tables; return the quarantine."""
    s = stage_landed(spark, data_dir)
    tagged = quality.tag_bad_transactions(s.transactions, s.employees, s.periods)
    _, quarantined = quarantine.publish_quarantine(tagged)
    return quarantined


# --- reports -------------------------------------------------------------

def status_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_breakdown(stage_landed(spark, data_dir).enriched())


def failed_payment_rate_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failed_payment_rate_by_country(stage_landed(spark, data_dir).enriched())


def employee_year_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_year_totals(stage_landed(spark, data_dir).payee_totals())


def top_earners_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_earners_by_country(stage_landed(spark, data_dir).payee_totals())


def pay_period_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return reports.pay_period_variance(s.payee_totals(), s.periods)


def department_cost_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_cost_share(stage_landed(spark, data_dir).enriched())


def country_ytd_net_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_ytd_net_pay(stage_landed(spark, data_dir).enriched())


def deductions_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.deductions_reconciliation(stage_landed(spark, data_dir).enriched())


def unbalanced_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unbalanced_payments(stage_landed(spark, data_dir).transactions)


def salary_gross_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_gross_mismatch(stage_landed(spark, data_dir).enriched())


# --- pay rules -----------------------------------------------------------

def assign_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payrules.assign_currency(stage_landed(spark, data_dir).employees)


def gross_to_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_landed(spark, data_dir, "pay_runs")
    return payrules.gross_to_net(runs, stage_landed(spark, data_dir).employees)


def pay_calendar_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payrules.pay_calendar_check(stage_landed(spark, data_dir).periods)


def currency_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return payrules.currency_mismatch(s.transactions, s.employees)


# --- versions and history ------------------------------------------------

def latest_transaction_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_transaction_versions(stage_landed(spark, data_dir).transactions)


def latest_employee_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_employee_records(stage_landed(spark, data_dir).employees)


def duplicate_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = stage_landed(spark, data_dir).transactions
    return versions.duplicate_payments(versions.latest_transaction_versions(txn))


def payments_to_inactive_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return versions.payments_to_inactive_employees(
        s.transactions, versions.latest_employee_records(s.employees)
    )


def pending_payments_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    latest = versions.latest_transaction_versions(s.transactions)
    return versions.pending_payments_aging(latest, s.periods, s.transactions)


def employees_without_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return versions.employees_without_payment(
        versions.latest_employee_records(s.employees), s.periods, s.transactions
    )


def active_roster_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = stage_landed(spark, data_dir).employees
    return versions.active_roster_by_country(versions.latest_employee_records(emp))


def late_loaded_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_landed(spark, data_dir)
    return versions.late_loaded_payments(s.transactions, s.periods)


def employee_history_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the employee history table (re-running rewrites the same rows)."""
    history = versions.employee_history_snapshot(stage_landed(spark, data_dir).employees)
    return publish_table(history, "employee_history")


# --- landing, loads and the daily refresh --------------------------------

# Load time used by the jobs below, so that re-runs give identical tables.
LOAD_TIME = "2026-05-01 02:00:00"


def _landed_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The landed tables as delivered text, without their earlier load stamps."""
    return {
        "employees": read_landed(spark, data_dir, "raw_employees").drop("_loaded_at"),
        "pay_periods": read_landed(spark, data_dir, "raw_pay_periods").drop("_loaded_at"),
        "transactions": read_landed(spark, data_dir, "raw_transactions").drop("_loaded_at"),
    }


def landing_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_audit(read_landed(spark, data_dir, "landing_listing"))


def landing_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_completeness(read_landed(spark, data_dir, "landing_listing"))


def stamp_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.stamp_load(read_landed(spark, data_dir, "raw_employees"), LOAD_TIME)


def load_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_staging(spark, _landed_batches(spark, data_dir), LOAD_TIME)


def build_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    loads.load_staging(spark, _landed_batches(spark, data_dir), LOAD_TIME)
    return refresh.build_models(spark)


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run, returning its rule report (violations do not raise here)."""
    return refresh.refresh_warehouse(
        spark, _landed_batches(spark, data_dir), LOAD_TIME, strict=False
    )


def export_mart_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary as headed CSV into a new export folder and read it back."""
    summary = payroll_summary_job(spark, data_dir)
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    out = f"{root}/exports/payroll_summary_csv/{uuid.uuid4().hex}"
    csvio.csv_sink(summary, out)
    return csvio.csv_scan(spark, out, tokens=("",))


def write_enriched_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched fact partitioned by period year; rows per year folder."""
    enriched = by_month(stage_landed(spark, data_dir).enriched())
    stored = publish_table(enriched, "enriched_by_year", partition_by=["period_year"])
    return stored.groupBy("period_year").count().withColumnRenamed("count", "row_count")


# An embedded in-process database: nothing listens on a port.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:paymart;create=true"


def jdbc_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country totals into a database table and read it back."""
    totals = country_totals_job(spark, data_dir)
    jdbc.jdbc_load(totals, EMBEDDED_JDBC_URL, "COUNTRY_TOTALS")
    return jdbc.jdbc_scan(spark, EMBEDDED_JDBC_URL, "COUNTRY_TOTALS")


# --- estimates, clusters and risk ----------------------------------------

def approx_headcount_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_headcount_by_month(stage_landed(spark, data_dir).enriched())


def approx_net_pay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_net_pay_quantiles(stage_landed(spark, data_dir).enriched())


def approx_heavy_payees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_payees(stage_landed(spark, data_dir).transactions)


def person_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.person_clusters(stage_landed(spark, data_dir).employees)


def failed_payment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pending payment from the settled ones of earlier years (latest versions only)."""
    s = stage_landed(spark, data_dir)
    latest = enrich.int_payroll_enriched(
        versions.latest_transaction_versions(s.transactions),
        risk.one_row_per_employee(versions.latest_employee_records(s.employees)),
        risk.one_row_per_period(s.periods),
    )
    return risk.score_pending_by_year(risk.payment_features(latest).checkpoint())


# Reference SQL (DuckDB) for the jobs above that fix their own parameters.
STAMP_LOAD_SQL = f"""SELECT * REPLACE (TIMESTAMP '{LOAD_TIME}' AS _loaded_at) FROM raw_employees"""

LOAD_STAGING_SQL = """SELECT 'employees' AS table_name, count(*) AS rows_loaded FROM raw_employees
UNION ALL SELECT 'pay_periods', count(*) FROM raw_pay_periods
UNION ALL SELECT 'transactions', count(*) FROM raw_transactions"""

BUILD_MODELS_SQL = f"""WITH {enrich.ENRICHED_CTES_SQL},
ps AS (SELECT DISTINCT period_year, period_month, country_code, department FROM successful_payments),
ct AS (SELECT DISTINCT country_code, period_year FROM successful_payments)
SELECT 'stg_employees' AS model, 'view' AS kind, (SELECT count(*) FROM stg_employees) AS row_count
UNION ALL SELECT 'stg_pay_periods', 'view', (SELECT count(*) FROM stg_pay_periods)
UNION ALL SELECT 'stg_transactions', 'view', (SELECT count(*) FROM stg_transactions)
UNION ALL SELECT 'int_payroll_enriched', 'table', (SELECT count(*) FROM int_payroll_enriched)
UNION ALL SELECT 'payroll_summary', 'table', (SELECT count(*) FROM ps)
UNION ALL SELECT 'country_totals', 'table', (SELECT count(*) FROM ct)"""

EXPORT_MART_CSV_SQL = f"""WITH s AS ({marts.PAYROLL_SUMMARY_SQL})
SELECT CAST(period_year AS VARCHAR) AS period_year, CAST(period_month AS VARCHAR) AS period_month,
       country_code, department, CAST(headcount AS VARCHAR) AS headcount,
       CAST(transaction_count AS VARCHAR) AS transaction_count,
       CAST(total_gross_usd AS VARCHAR) AS total_gross_usd,
       CAST(total_deductions_usd AS VARCHAR) AS total_deductions_usd,
       CAST(total_net_usd AS VARCHAR) AS total_net_usd, CAST(avg_net_pay_usd AS VARCHAR) AS avg_net_pay_usd,
       CAST(min_net_pay_usd AS VARCHAR) AS min_net_pay_usd, CAST(max_net_pay_usd AS VARCHAR) AS max_net_pay_usd
FROM s"""

WRITE_ENRICHED_BY_YEAR_SQL = f"""WITH {enrich.ENRICHED_CTES_SQL}
SELECT period_year, count(*) AS row_count FROM int_payroll_enriched GROUP BY period_year"""


PERSON_CLUSTERS_SQL = f"WITH RECURSIVE {staging.STAGING_CTES_SQL}{clusters.PERSON_CLUSTERS_SQL_TAIL}"

APPROX_HEAVY_PAYEES_SQL = f"""WITH {staging.STAGING_CTES_SQL},
p AS (SELECT employee_id FROM stg_transactions WHERE employee_id IS NOT NULL)
SELECT employee_id, count(*) AS approx_rows FROM p GROUP BY employee_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM p)"""

PAYROLL_SUMMARY_FILTERED_READ_SQL = f"""SELECT * FROM ({marts.PAYROLL_SUMMARY_SQL})
WHERE period_year = 2025 AND country_code = 'DE'"""


# --- deliveries ------------------------------------------------------------

def load_landed_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows of every complete delivery among the landed files, loaded into new raw tables."""
    database = f"landing_{uuid.uuid4().hex[:8]}"
    deliveries.load_deliveries(spark, read_landed(spark, data_dir, "landed_files"), database=database)
    loaded = spark.table(f"{database}.{deliveries.delivered_table('transactions')}")
    return loaded.drop("_loaded_at")


def catch_up_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll totals per source from the current records of all complete deliveries, in new tables."""
    files = read_landed(spark, data_dir, "landed_files")
    return current_records.catch_up(spark, files, database=f"current_{uuid.uuid4().hex[:8]}")


def profile_landed_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [f"raw_{name}" for name in RAW_SCHEMAS]
    return profile.profile_landed_tables({n: read_landed(spark, data_dir, n) for n in names})


# --- replay of the load history ----------------------------------------------

def quarterly_enrich_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched fact after each quarter of the load history was applied as a batch, to a new table."""
    table = f"replayed_enriched_{uuid.uuid4().hex[:8]}"
    return bucketed.replay_history(spark, stage_landed(spark, data_dir), table, "quarter")


def quality_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of the quality rules after each month's load, counted batch by batch into a new table."""
    employees, payments = (read_landed(spark, data_dir, name) for name in ("raw_employees", "raw_transactions"))
    return rule_history.replay_rules(employees, payments, f"rule_counts_{uuid.uuid4().hex[:8]}")


# --- figures over time -------------------------------------------------------

def trailing_year_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head counts by month, year to date and trailing year, from the stored monthly summary alone."""
    sketches = headcounts.payee_sketches(stage_landed(spark, data_dir).payee_totals())
    return headcounts.trailing_headcounts(publish_table(sketches, "monthly_payees"))


def period_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_landed(spark, data_dir)
    return settling.period_completeness(staged.transactions, staged.periods)
