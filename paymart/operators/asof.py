"""Payments with the employee record that was known when they were processed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.staging import STAGING_CTES_SQL

# Payments and record intervals are also dealt by the year of processing modulo
# this number, so the payments of one payee are spread over several tasks.
YEAR_SLICES = 4

NEXT_STAMP = """min(_loaded_at) OVER (PARTITION BY employee_id ORDER BY _loaded_at
    RANGE BETWEEN INTERVAL '0.000001' SECOND FOLLOWING AND UNBOUNDED FOLLOWING)"""


def _slice(year: Column) -> Column:
    return F.pmod(year, F.lit(YEAR_SLICES))


def record_intervals(employees: DataFrame) -> DataFrame:
    """Distinct cleaned employee rows with the stamp of the employee's next delivery (null for the latest).

    Differing rows with one stamp share their interval.
    """
    known = employees.where("employee_id IS NOT NULL AND _loaded_at IS NOT NULL").distinct()
    return known.withColumn("_next_loaded_at", F.expr(NEXT_STAMP))


def enrich_point_in_time(transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach to each cleaned payment the employee record in force at its ``processed_at``.

    In force is the record with the greatest load stamp that is not later. If
    differing records share that stamp, the payment appears once with each. A
    payment without such a record appears once, with null employee fields, so
    records loaded afterwards never change a payment's rows.
    """
    first, last = F.year("_loaded_at"), F.year("_next_loaded_at")
    furthest = first + YEAR_SLICES - 1  # then every slice holds the interval
    years = F.sequence(first, F.least(F.coalesce(last, furthest), furthest))
    records = record_intervals(employees).select(
        F.col("employee_id").alias("_payee"),
        F.explode(years).alias("_year"),
        "full_name",
        "country_code",
        "department",
        F.col("salary_usd").alias("annual_salary_usd"),
        F.col("_loaded_at").alias("record_loaded_at"),
        "_next_loaded_at",
    ).withColumn("_record_slice", _slice(F.col("_year")))
    payments = transactions.drop("_loaded_at").withColumn("_slice", _slice(F.year("processed_at")))
    in_force = (
        (F.col("employee_id") == F.col("_payee"))
        & (F.col("_slice") == F.col("_record_slice"))
        & (F.col("record_loaded_at") <= F.col("processed_at"))
        & (F.col("_next_loaded_at").isNull() | (F.col("processed_at") < F.col("_next_loaded_at")))
    )
    return payments.join(records, in_force, "left").select(
        "transaction_id",
        "employee_id",
        "period_id",
        "processed_at",
        "status",
        "gross_pay_usd",
        "net_pay_usd",
        "full_name",
        "country_code",
        "department",
        "annual_salary_usd",
        "record_loaded_at",
    )


ENRICH_POINT_IN_TIME_SQL = f"""WITH {STAGING_CTES_SQL},
records AS (SELECT DISTINCT * FROM stg_employees),
known AS (
  SELECT t.rn, max(e._loaded_at) AS stamp
  FROM (SELECT *, row_number() OVER () AS rn FROM stg_transactions) t
  JOIN records e ON e.employee_id = t.employee_id AND e._loaded_at <= t.processed_at
  GROUP BY t.rn)
SELECT t.transaction_id, t.employee_id, t.period_id, t.processed_at, t.status, t.gross_pay_usd, t.net_pay_usd,
       e.full_name, e.country_code, e.department, e.salary_usd AS annual_salary_usd, e._loaded_at AS record_loaded_at
FROM (SELECT *, row_number() OVER () AS rn FROM stg_transactions) t
LEFT JOIN known k ON k.rn = t.rn
LEFT JOIN records e ON e.employee_id = t.employee_id AND e._loaded_at = k.stamp"""
