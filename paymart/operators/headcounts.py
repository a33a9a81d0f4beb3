"""Paid head counts of any span, estimated from stored monthly summaries.

A head count can't be added up: an employee paid in two months or departments is
one person. The summary therefore keeps a mergeable sketch (HyperLogLog) of the
payees of each year, month, country and department. Its size is fixed, so a group
of a billion payments takes 16 KB at most, and all longer or wider figures come
from merged sketches without a look at the payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.enrich import ENRICHED_CTES_SQL
from paymart.operators.marts import SUMMARY_KEYS

PRECISION = 14  # 2**14 registers: a standard error of 0.8%, so 5% is six of them


def payee_sketches(paid: DataFrame) -> DataFrame:
    """One sketch of the payees per year, month, country and department.

    ``paid`` holds successful payments, or their totals by payee and period. Rows
    without a year or month are left out; a null payee counts nowhere. Sketches of
    separate batches can be stored side by side: readers merge them.
    """
    dated = paid.where(F.col("period_year").isNotNull() & F.col("period_month").isNotNull())
    return dated.groupBy(*SUMMARY_KEYS).agg(F.hll_sketch_agg("employee_id", PRECISION).alias("payees"))


def trailing_headcounts(sketches: DataFrame) -> DataFrame:
    """Head counts of each month, its year to date and the twelve months up to it.

    Rows with ``by_country`` cover one country (null is a country of its own); the
    others cover all. Windows run over one merged sketch per month.
    """
    months = ["period_year", "period_month"]
    merged = F.hll_union_agg("payees").alias("payees")
    by_country = sketches.groupBy("country_code", *months).agg(merged).withColumn("by_country", F.lit(True))
    overall = by_country.groupBy(*months).agg(merged).withColumns(
        {"by_country": F.lit(False), "country_code": F.lit(None).cast("string")}
    )
    place = Window.partitionBy("by_country", "country_code")
    year = Window.partitionBy("by_country", "country_code", "period_year").orderBy("period_month")
    trailing = place.orderBy(F.col("period_year") * 12 + F.col("period_month")).rangeBetween(-11, 0)
    return by_country.unionByName(overall).select(
        "by_country",
        "country_code",
        *months,
        F.hll_sketch_estimate("payees").alias("month_headcount"),
        F.hll_sketch_estimate(F.hll_union_agg("payees").over(year)).alias("year_to_date_headcount"),
        F.hll_sketch_estimate(F.hll_union_agg("payees").over(trailing)).alias("trailing_year_headcount"),
    )


# Reference SQL (DuckDB): the exact figures that the estimates must come close to.
TRAILING_HEADCOUNTS_SQL = f"""WITH {ENRICHED_CTES_SQL},
paid AS (
  SELECT DISTINCT by_country, CASE WHEN by_country THEN country_code END AS country_code,
         period_year, period_month, employee_id
  FROM successful_payments, (VALUES (true), (false)) v(by_country)
  WHERE period_year IS NOT NULL AND period_month IS NOT NULL),
months AS (SELECT DISTINCT by_country, country_code, period_year, period_month FROM paid)
SELECT m.by_country, m.country_code, m.period_year, m.period_month,
       count(DISTINCT p.employee_id) FILTER (p.period_year = m.period_year AND p.period_month = m.period_month)
         AS month_headcount,
       count(DISTINCT p.employee_id) FILTER (p.period_year = m.period_year) AS year_to_date_headcount,
       count(DISTINCT p.employee_id) FILTER (
         (m.period_year - p.period_year) * 12 + m.period_month - p.period_month < 12) AS trailing_year_headcount
FROM months m JOIN paid p ON m.by_country = p.by_country AND m.country_code IS NOT DISTINCT FROM p.country_code
 AND p.period_year * 12 + p.period_month <= m.period_year * 12 + m.period_month
GROUP BY ALL"""
