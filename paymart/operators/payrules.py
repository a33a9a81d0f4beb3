"""Deterministic payroll rules: pay calendar, gross-to-net and currency labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions import currency_of, round_cents_half_even
from paymart.operators.reports import half_even_div_sql
from paymart.operators.staging import STAGING_CTES_SQL
from paymart.schemas import COUNTRY_CURRENCY, DEFAULT_CURRENCY, MONEY


def period_dates(first_start, index, days: int = 30, lag: int = 5) -> dict:
    """The calendar rule for period ``index`` (from 0): start, end, pay date, year, month."""
    start = F.date_add(first_start, index * days)
    return {
        "period_start": start,
        "period_end": F.date_add(start, days - 1),
        "pay_date": F.date_add(start, days - 1 + lag),
        "period_year": F.year(start),
        "period_month": F.month(start),
    }


def pay_calendar(
    spark: SparkSession,
    n: int = 12,
    start: str | dt.date = "2024-01-01",
    days: int = 30,
    lag: int = 5,
) -> DataFrame:
    """``n`` fixed-length pay periods from ``start``.

    Period ``i`` (from 0) starts ``days * i`` days after ``start``, ends
    ``days - 1`` days later and is paid ``lag`` days after its end. Year and
    month are those of the start, so some months hold two periods.
    """
    i = F.col("id").cast("int")
    rule = period_dates(F.lit(str(start)).cast("date"), i, days, lag)
    return spark.range(n).select(
        F.format_string("PP%04d", i + 1).alias("period_id"),
        *[c.alias(name) for name, c in rule.items()],
    )


def pay_calendar_check(periods: DataFrame, days: int = 30, lag: int = 5) -> DataFrame:
    """Landed periods against the fixed-length calendar rule.

    The rule calendar starts at the earliest landed period start; period
    ``PPnnnn`` is its ``n``-th period. Each landed row gets the rule's dates
    and labels and ``matches_rule``, false when any of them differs or the
    id does not follow the ``PP`` + digits pattern.
    """
    first = periods.agg(F.min("period_start")).scalar()
    number = F.regexp_extract("period_id", r"^PP(\d+)$", 1)
    n = F.when(number != "", number.cast("int"))
    rule = period_dates(first, n - 1, days, lag)
    expected = {f"expected_{k}": v for k, v in rule.items()}
    checked = periods.select(
        "*",
        expected["expected_period_start"].alias("expected_start"),
        expected["expected_period_end"].alias("expected_end"),
        expected["expected_pay_date"].alias("expected_pay_date"),
        expected["expected_period_year"].alias("expected_year"),
        expected["expected_period_month"].alias("expected_month"),
        n.alias("_n"),
    )
    pairs = [
        ("period_start", "expected_start"),
        ("period_end", "expected_end"),
        ("pay_date", "expected_pay_date"),
        ("period_year", "expected_year"),
        ("period_month", "expected_month"),
    ]
    matches = F.col("_n").isNotNull() & (F.col("_n") >= 1)
    for got, want in pairs:
        matches = matches & F.col(got).eqNullSafe(F.col(want))
    return checked.select(
        "period_id",
        "period_start",
        "expected_start",
        "period_end",
        "expected_end",
        "pay_date",
        "expected_pay_date",
        "period_year",
        "expected_year",
        "period_month",
        "expected_month",
        F.coalesce(matches, F.lit(False)).alias("matches_rule"),
    )


def assign_currency(employees: DataFrame, col: str = "country_code") -> DataFrame:
    """Employee id, country code and the country's currency label (USD if unknown)."""
    return employees.select("employee_id", col, currency_of(col).alias("currency_code"))


def gross_to_net(pay_runs: DataFrame, employees: DataFrame) -> DataFrame:
    """Amounts of each pay run from the payee's annual salary and the run's rate.

    gross = salary / 12 and deductions = gross * rate, each rounded to cents
    half to even; net = gross - deductions, so every row balances. Runs
    whose payee is null or unknown are dropped.
    """
    emp = employees.select(
        F.col("employee_id").alias("_emp_key"), "salary_usd", "country_code"
    )
    joined = pay_runs.join(emp, pay_runs["employee_id"] == emp["_emp_key"], "inner")
    gross = round_cents_half_even(F.col("salary_usd") / F.lit(12))
    deductions = round_cents_half_even(F.col("gross_pay_usd") * F.col("deduction_rate"))
    return (
        joined.select(
            "transaction_id",
            "employee_id",
            "period_id",
            gross.alias("gross_pay_usd"),
            "deduction_rate",
            "country_code",
        )
        .withColumn("deductions_usd", deductions)
        .select(
            "transaction_id",
            "employee_id",
            "period_id",
            "gross_pay_usd",
            "deductions_usd",
            (F.col("gross_pay_usd") - F.col("deductions_usd")).cast(MONEY).alias("net_pay_usd"),
            currency_of("country_code").alias("currency_code"),
        )
    )


def currency_mismatch(txn: DataFrame, employees: DataFrame) -> DataFrame:
    """Payments whose currency label differs from the payee country's currency."""
    emp = employees.select(F.col("employee_id").alias("_emp_key"), "country_code")
    joined = txn.join(emp, txn["employee_id"] == emp["_emp_key"], "inner")
    expected = currency_of("country_code")
    return joined.select(
        "transaction_id",
        "employee_id",
        "country_code",
        "currency_code",
        expected.alias("expected_currency"),
    ).where(
        F.col("currency_code").isNull() | (F.col("currency_code") != F.col("expected_currency"))
    )


# Reference SQL (DuckDB) for the pay rules.
_CURRENCY_CASE = (
    "CASE country_code "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_CURRENCY.items())
    + f" ELSE '{DEFAULT_CURRENCY}' END"
)

ASSIGN_CURRENCY_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT employee_id, country_code, {_CURRENCY_CASE} AS currency_code FROM stg_employees"""

CURRENCY_MISMATCH_SQL = f"""WITH {STAGING_CTES_SQL},
x AS (SELECT t.transaction_id, t.employee_id, e.country_code, t.currency_code,
             {_CURRENCY_CASE.replace('country_code', 'e.country_code')} AS expected_currency
      FROM stg_transactions t JOIN stg_employees e ON t.employee_id = e.employee_id)
SELECT * FROM x WHERE currency_code IS NULL OR currency_code <> expected_currency"""

_GROSS_CENTS = half_even_div_sql("CAST(e.salary_usd * 100 AS HUGEINT)", 12)

GROSS_TO_NET_SQL = f"""WITH {STAGING_CTES_SQL},
g AS (SELECT r.transaction_id, r.employee_id, r.period_id, e.country_code,
             {_GROSS_CENTS} AS gross_cents,
             CAST(r.deduction_rate * 100 AS HUGEINT) AS rate_pct
      FROM pay_runs r JOIN stg_employees e ON r.employee_id = e.employee_id),
d AS (SELECT *, {half_even_div_sql('gross_cents * rate_pct', 100)} AS ded_cents FROM g)
SELECT transaction_id, employee_id, period_id,
       CAST(CAST(gross_cents AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) AS gross_pay_usd,
       CAST(CAST(ded_cents AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) AS deductions_usd,
       CAST(CAST(gross_cents - ded_cents AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2))
         AS net_pay_usd,
       {_CURRENCY_CASE} AS currency_code
FROM d"""

PAY_CALENDAR_CHECK_SQL = f"""WITH {STAGING_CTES_SQL},
n AS (SELECT *, CASE WHEN regexp_matches(period_id, '^PP[0-9]+$')
                     THEN CAST(substr(period_id, 3) AS INTEGER) END AS k
      FROM stg_pay_periods),
a AS (SELECT min(period_start) AS first FROM stg_pay_periods),
e AS (SELECT n.*, CAST(a.first + INTERVAL (30 * (n.k - 1)) DAY AS DATE) AS expected_start FROM n, a)
SELECT period_id, period_start, expected_start, period_end,
       CAST(expected_start + INTERVAL 29 DAY AS DATE) AS expected_end,
       pay_date, CAST(expected_start + INTERVAL 34 DAY AS DATE) AS expected_pay_date,
       period_year, CAST(year(expected_start) AS INTEGER) AS expected_year,
       period_month, CAST(month(expected_start) AS INTEGER) AS expected_month,
       coalesce(k IS NOT NULL AND k >= 1
         AND period_start IS NOT DISTINCT FROM expected_start
         AND period_end IS NOT DISTINCT FROM CAST(expected_start + INTERVAL 29 DAY AS DATE)
         AND pay_date IS NOT DISTINCT FROM CAST(expected_start + INTERVAL 34 DAY AS DATE)
         AND period_year IS NOT DISTINCT FROM CAST(year(expected_start) AS INTEGER)
         AND period_month IS NOT DISTINCT FROM CAST(month(expected_start) AS INTEGER), false)
         AS matches_rule
FROM e"""
