"""The enriched payment fact: every cleaned payment with its employee and period.

Both joins are left equi-joins on one natural key. Orphan payments are
kept with null dimension fields, and a dimension key delivered k times
repeats its payments k times (the quality rules report such keys).

At scale the payment side is the large one. Spark's planner broadcasts a
dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise falls back to a
sort-merge join; adaptive execution splits the partition of a hot payee
(an off-cycle pool can hold a large share of all payments).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import is_successful
from paymart.operators.staging import STAGING_CTES_SQL
from paymart.schemas import ENRICHED_COLUMNS, STG_TRANSACTION_COLUMNS


def flag_successful(txn: DataFrame) -> DataFrame:
    """Add ``is_successful``: status equals PROCESSED, never null."""
    return txn.withColumn("is_successful", is_successful("status"))


def attach_employee(txn: DataFrame, employees: DataFrame) -> DataFrame:
    """Payment columns, then the employee's name, country, department and salary."""
    emp = employees.select(
        F.col("employee_id").alias("_emp_key"),
        "full_name",
        "country_code",
        "department",
        F.col("salary_usd").alias("annual_salary_usd"),
    )
    joined = txn.join(emp, txn["employee_id"] == emp["_emp_key"], "left")
    return joined.select(
        *[txn[c] for c in txn.columns],
        "full_name",
        "country_code",
        "department",
        "annual_salary_usd",
    )


def attach_period(txn: DataFrame, periods: DataFrame) -> DataFrame:
    """Payment columns, then the period's year, month and pay date."""
    per = periods.select(
        F.col("period_id").alias("_period_key"), "period_year", "period_month", "pay_date"
    )
    joined = txn.join(per, txn["period_id"] == per["_period_key"], "left")
    return joined.select(
        *[txn[c] for c in txn.columns], "period_year", "period_month", "pay_date"
    )


def int_payroll_enriched(
    txn: DataFrame,
    employees: DataFrame,
    periods: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The 17-column enriched fact over cleaned payments, employees and periods.

    ``carry`` names extra payment columns to keep after the 17 (incremental
    upkeep keeps the payment's load stamp this way).
    """
    cols = list(STG_TRANSACTION_COLUMNS) + [c for c in carry if c not in STG_TRANSACTION_COLUMNS]
    with_period = attach_period(txn.select(*cols), periods)
    with_both = attach_employee(with_period, employees)
    return flag_successful(with_both).select(*ENRICHED_COLUMNS, *carry)


def successful_payments(enriched: DataFrame) -> DataFrame:
    """Enriched payments whose status is PROCESSED; the input of both marts."""
    return enriched.where(F.col("is_successful"))


def payee_period_totals(txn: DataFrame, employees: DataFrame, periods: DataFrame) -> DataFrame:
    """Successful payments totalled by payee and period, with employee and period columns.

    Totals come before the joins, so a payee with very many payments enters
    them with one row per period. A repeated employee or period row repeats
    the totals, just as it repeats each payment in the enriched fact.
    """
    totals = (
        successful_payments(flag_successful(txn))
        .groupBy("employee_id", "period_id")
        .agg(
            F.count("transaction_id").alias("payments"),
            F.sum("gross_pay_usd").alias("gross_pay_usd"),
            F.sum("deductions_usd").alias("deductions_usd"),
            F.sum("net_pay_usd").alias("net_pay_usd"),
            F.count("net_pay_usd").alias("net_payments"),
            F.min("net_pay_usd").alias("min_net_pay_usd"),
            F.max("net_pay_usd").alias("max_net_pay_usd"),
        )
    )
    return attach_employee(attach_period(totals, periods), employees)


# Reference SQL (DuckDB): the enriched fact as a CTE over the staging CTEs.
ENRICHED_CTES_SQL = (
    STAGING_CTES_SQL
    + """,
int_payroll_enriched AS (
  SELECT t.transaction_id, t.employee_id, e.full_name, e.country_code, e.department,
         e.salary_usd AS annual_salary_usd, t.period_id, p.period_year, p.period_month, p.pay_date,
         t.gross_pay_usd, t.deductions_usd, t.net_pay_usd, t.currency_code, t.status, t.processed_at,
         coalesce(t.status = 'PROCESSED', false) AS is_successful
  FROM stg_transactions t
  LEFT JOIN stg_employees e ON t.employee_id = e.employee_id
  LEFT JOIN stg_pay_periods p ON t.period_id = p.period_id),
successful_payments AS (SELECT * FROM int_payroll_enriched WHERE is_successful)"""
)

INT_PAYROLL_ENRICHED_SQL = f"WITH {ENRICHED_CTES_SQL}\nSELECT * FROM int_payroll_enriched"
SUCCESSFUL_PAYMENTS_SQL = f"WITH {ENRICHED_CTES_SQL}\nSELECT * FROM successful_payments"
FLAG_SUCCESSFUL_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT *, coalesce(status = 'PROCESSED', false) AS is_successful FROM stg_transactions"""
ATTACH_EMPLOYEE_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT t.*, e.full_name, e.country_code, e.department, e.salary_usd AS annual_salary_usd
FROM stg_transactions t LEFT JOIN stg_employees e ON t.employee_id = e.employee_id"""
ATTACH_PERIOD_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT t.*, p.period_year, p.period_month, p.pay_date
FROM stg_transactions t LEFT JOIN stg_pay_periods p ON t.period_id = p.period_id"""
