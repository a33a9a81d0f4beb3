"""Staging: clean landed text rows into typed relations.

Staging applies one row filter only (a null natural key is dropped).
Nothing is trimmed or deduplicated: repeated ids and repeated rows stay,
so the quality rules downstream can still see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import (
    bool_sql,
    date_sql,
    int_half_up_sql,
    missing_sql,
    money_sql,
    timestamp_ntz_sql,
)
from paymart.schemas import MISSING_TOKENS


def drop_null_keys(raw: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not null after missing-value tokens are nulled.

    All columns are returned unchanged (tokens in other columns stay as text).
    """
    return raw.where(~F.col(key).isin(list(MISSING_TOKENS)))


# Staging is written once, as Spark SQL expressions over the landed text
# columns. The DataFrame operators below apply them with ``selectExpr``, and
# the published staging views use the same text, so a view always reads the
# raw table current when it is queried. Token nulling comes first in every
# expression.
_n = missing_sql


def _int_half_up(col: str) -> str:
    return int_half_up_sql(_n(col))


STAGING_SQL = {
    "employees": (
        f"{_n('employee_id')} IS NOT NULL",
        [
            f"{_n('employee_id')} AS employee_id",
            f"{_n('first_name')} AS first_name",
            f"{_n('last_name')} AS last_name",
            f"concat({_n('first_name')}, ' ', {_n('last_name')}) AS full_name",
            f"lower({_n('email')}) AS email",
            f"upper({_n('country_code')}) AS country_code",
            f"{_n('department')} AS department",
            f"{date_sql(_n('hire_date'))} AS hire_date",
            f"{money_sql(_n('salary_usd'))} AS salary_usd",
            f"{bool_sql(_n('is_active'))} AS is_active",
            f"{timestamp_ntz_sql(_n('created_at'))} AS created_at",
            "_loaded_at",
        ],
    ),
    "pay_periods": (
        f"{_n('period_id')} IS NOT NULL",
        [
            f"{_n('period_id')} AS period_id",
            f"{date_sql(_n('period_start'))} AS period_start",
            f"{date_sql(_n('period_end'))} AS period_end",
            f"{date_sql(_n('pay_date'))} AS pay_date",
            f"{_int_half_up('period_year')} AS period_year",
            f"{_int_half_up('period_month')} AS period_month",
            "_loaded_at",
        ],
    ),
    "transactions": (
        f"{_n('transaction_id')} IS NOT NULL",
        [
            f"{_n('transaction_id')} AS transaction_id",
            f"{_n('employee_id')} AS employee_id",
            f"{_n('period_id')} AS period_id",
            f"{money_sql(_n('gross_pay_usd'))} AS gross_pay_usd",
            f"{money_sql(_n('deductions_usd'))} AS deductions_usd",
            f"{money_sql(_n('net_pay_usd'))} AS net_pay_usd",
            f"upper({_n('currency_code')}) AS currency_code",
            f"upper({_n('status')}) AS status",
            f"{timestamp_ntz_sql(_n('processed_at'))} AS processed_at",
            "_loaded_at",
        ],
    ),
}


def _stage(raw: DataFrame, relation: str) -> DataFrame:
    keep, exprs = STAGING_SQL[relation]
    return raw.where(keep).selectExpr(*exprs)


def staging_view_sql(relation: str, source_table: str) -> str:
    """SELECT text of a staging relation over a landed catalog table."""
    keep, exprs = STAGING_SQL[relation]
    return f"SELECT {', '.join(exprs)} FROM {source_table} WHERE {keep}"


def stg_employees(raw: DataFrame) -> DataFrame:
    """Typed employee rows: full name, lower-case email, upper-case country."""
    return _stage(raw, "employees")


def stg_pay_periods(raw: DataFrame) -> DataFrame:
    """Typed pay calendar rows: three dates, year and month as int."""
    return _stage(raw, "pay_periods")


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Typed payment rows: amounts in cents, upper-case currency and status."""
    return _stage(raw, "transactions")


# Reference SQL (DuckDB) for the three staging relations, written as CTEs
# over the landed tables raw_employees, raw_pay_periods and raw_transactions.
# Other reference queries start from these.
MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {c} END"


STAGING_CTES_SQL = f"""
e0 AS (
  SELECT {_nulled('employee_id')} AS employee_id, {_nulled('first_name')} AS first_name,
         {_nulled('last_name')} AS last_name, {_nulled('email')} AS email,
         {_nulled('country_code')} AS country_code, {_nulled('department')} AS department,
         {_nulled('hire_date')} AS hire_date, {_nulled('salary_usd')} AS salary_usd,
         {_nulled('is_active')} AS is_active, {_nulled('created_at')} AS created_at, _loaded_at
  FROM raw_employees),
stg_employees AS (
  SELECT employee_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
         lower(email) AS email, upper(country_code) AS country_code, department,
         CAST(hire_date AS DATE) AS hire_date, CAST(salary_usd AS DECIMAL(12,2)) AS salary_usd,
         CAST(is_active AS BOOLEAN) AS is_active, CAST(created_at AS TIMESTAMP) AS created_at,
         CAST(_loaded_at AS TIMESTAMP) AS _loaded_at
  FROM e0 WHERE employee_id IS NOT NULL),
p0 AS (
  SELECT {_nulled('period_id')} AS period_id, {_nulled('period_start')} AS period_start,
         {_nulled('period_end')} AS period_end, {_nulled('pay_date')} AS pay_date,
         {_nulled('period_year')} AS period_year, {_nulled('period_month')} AS period_month, _loaded_at
  FROM raw_pay_periods),
stg_pay_periods AS (
  SELECT period_id, CAST(period_start AS DATE) AS period_start, CAST(period_end AS DATE) AS period_end,
         CAST(pay_date AS DATE) AS pay_date,
         CAST(round(CAST(period_year AS DECIMAL(38,9)), 0) AS INTEGER) AS period_year,
         CAST(round(CAST(period_month AS DECIMAL(38,9)), 0) AS INTEGER) AS period_month,
         CAST(_loaded_at AS TIMESTAMP) AS _loaded_at
  FROM p0 WHERE period_id IS NOT NULL),
t0 AS (
  SELECT {_nulled('transaction_id')} AS transaction_id, {_nulled('employee_id')} AS employee_id,
         {_nulled('period_id')} AS period_id, {_nulled('gross_pay_usd')} AS gross_pay_usd,
         {_nulled('deductions_usd')} AS deductions_usd, {_nulled('net_pay_usd')} AS net_pay_usd,
         {_nulled('currency_code')} AS currency_code, {_nulled('status')} AS status,
         {_nulled('processed_at')} AS processed_at, _loaded_at
  FROM raw_transactions),
stg_transactions AS (
  SELECT transaction_id, employee_id, period_id,
         CAST(gross_pay_usd AS DECIMAL(12,2)) AS gross_pay_usd,
         CAST(deductions_usd AS DECIMAL(12,2)) AS deductions_usd,
         CAST(net_pay_usd AS DECIMAL(12,2)) AS net_pay_usd,
         upper(currency_code) AS currency_code, upper(status) AS status,
         CAST(processed_at AS TIMESTAMP) AS processed_at, CAST(_loaded_at AS TIMESTAMP) AS _loaded_at
  FROM t0 WHERE transaction_id IS NOT NULL)"""

STG_EMPLOYEES_SQL = f"WITH {STAGING_CTES_SQL}\nSELECT * FROM stg_employees"
STG_PAY_PERIODS_SQL = f"WITH {STAGING_CTES_SQL}\nSELECT * FROM stg_pay_periods"
STG_TRANSACTIONS_SQL = f"WITH {STAGING_CTES_SQL}\nSELECT * FROM stg_transactions"
DROP_NULL_KEYS_SQL = (
    f"SELECT * FROM raw_transactions WHERE transaction_id NOT IN ({MISSING_TOKENS_SQL})"
)
