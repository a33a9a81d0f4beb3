"""Payroll reports over the enriched fact and the cleaned payments.

All are grouped aggregates (partial then final) or windows over already
aggregated rows, so no window ever spans raw payments of one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.payroll import sum_totals
from paymart.operators.enrich import ENRICHED_CTES_SQL, successful_payments
from paymart.operators.staging import STAGING_CTES_SQL


def _ratio(num, den):
    """num / den as double; null when either is null or den is zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def status_breakdown(enriched: DataFrame) -> DataFrame:
    """Payments and gross by year, month and cleaned status (every status)."""
    return enriched.groupBy("period_year", "period_month", "status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("gross_pay_usd").alias("total_gross_usd"),
    )


def failed_payment_rate_by_country(enriched: DataFrame) -> DataFrame:
    """Share of payments whose status is FAILED, by country and year."""
    return (
        enriched.groupBy("country_code", "period_year")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
        )
        .withColumn("failed_rate", _ratio(F.col("failed"), F.col("payments")))
    )


def employee_year_totals(payee_totals: DataFrame) -> DataFrame:
    """Each employee's successful payments and pay totals per period year."""
    return payee_totals.groupBy("employee_id", "period_year").agg(
        F.sum("payments").alias("payments"),
        sum_totals("gross_pay_usd").alias("total_gross_usd"),
        sum_totals("deductions_usd").alias("total_deductions_usd"),
        sum_totals("net_pay_usd").alias("total_net_usd"),
    )


def top_earners_by_country(payee_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employees with the largest successful net pay per country and year.

    Totals are aggregated per employee first; the rank filter lets Spark
    keep only ``k`` rows per group in each task before the final shuffle.
    """
    per_employee = (
        payee_totals.where(F.col("employee_id").isNotNull() & F.col("net_pay_usd").isNotNull())
        .groupBy("country_code", "period_year", "employee_id")
        .agg(sum_totals("net_pay_usd").alias("total_net_usd"))
    )
    w = Window.partitionBy("country_code", "period_year").orderBy(
        F.col("total_net_usd").desc(), F.col("employee_id").asc()
    )
    return (
        per_employee.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "country_code",
            "period_year",
            F.col("rank").cast("int").alias("rank"),
            "employee_id",
            "total_net_usd",
        )
    )


def pay_period_variance(payee_totals: DataFrame, periods: DataFrame) -> DataFrame:
    """How each country's net pay changed between neighbouring pay periods, and through whom.

    A payee's total is compared with the same payee's period before. A payee
    without pay in the next period also gives that period a row, as a leaver.
    Payments without an employee id are left out.
    """
    # One row per pay period: the calendar grows with time, not with payments.
    in_order = Window.orderBy("period_id")
    calendar = periods.select("period_id").distinct().select(
        F.col("period_id").alias("_period"),
        F.lag("period_id").over(in_order).alias("_before"),
        F.lead("period_id").over(in_order).alias("_after"),
    )
    pay = (
        payee_totals.where(F.col("employee_id").isNotNull())
        .groupBy("period_id", "country_code", "employee_id")
        .agg(F.coalesce(sum_totals("net_pay_usd"), F.lit(0).cast("decimal(22,2)")).alias("net"))
        .join(calendar, F.col("period_id") == F.col("_period"))
    )
    of_payee = Window.partitionBy("employee_id", "country_code").orderBy("period_id")
    earlier, later = (f(F.struct("period_id", "net")).over(of_payee) for f in (F.lag, F.lead))
    nothing = F.lit(None).cast("decimal(22,2)")
    here = F.struct(
        "period_id", F.col("net").alias("current"),
        F.when(F.col("earlier.period_id") == F.col("_before"), F.col("earlier.net")).alias("previous"),
    )
    gone = F.struct(F.col("_after").alias("period_id"), nothing.alias("current"), F.col("net").alias("previous"))
    stays = F.col("later.period_id").eqNullSafe(F.col("_after"))
    payees = pay.withColumns({"earlier": earlier, "later": later}).select(
        "country_code",
        F.inline(F.array_compact(F.array(F.when(F.col("_before").isNotNull(), here), F.when(~stays, gone)))),
    )
    joined, left = F.col("previous").isNull(), F.col("current").isNull()

    def total(amount, condition):
        return F.sum(F.when(condition, amount).otherwise(0)).cast("decimal(22,2)")

    return payees.groupBy("period_id", "country_code").agg(
        total(F.col("previous"), ~joined).alias("previous_net_usd"),
        total(F.col("current"), ~left).alias("current_net_usd"),
        F.count_if(joined).alias("joiners"),
        F.count_if(left).alias("leavers"),
        F.count_if(~joined & ~left).alias("stayers"),
        total(F.col("current"), joined).alias("joiners_net_usd"),
        total(F.col("previous"), left).alias("leavers_net_usd"),
        total(F.col("current") - F.col("previous"), ~joined & ~left).alias("stayers_change_usd"),
    )


def department_cost_share(enriched: DataFrame) -> DataFrame:
    """Each department's share of successful gross pay in its country and year."""
    per_dept = (
        successful_payments(enriched)
        .groupBy("country_code", "period_year", "department")
        .agg(F.sum("gross_pay_usd").alias("total_gross_usd"))
    )
    w = Window.partitionBy("country_code", "period_year")
    whole = F.sum("total_gross_usd").over(w)
    return per_dept.withColumn("share", _ratio(F.col("total_gross_usd"), whole))


def country_ytd_net_pay(enriched: DataFrame) -> DataFrame:
    """Monthly successful net pay per country with its year-to-date running total."""
    monthly = (
        successful_payments(enriched)
        .groupBy("country_code", "period_year", "period_month")
        .agg(F.sum("net_pay_usd").alias("month_net_usd"))
    )
    w = (
        Window.partitionBy("country_code", "period_year")
        .orderBy(F.col("period_month").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dated = F.when(F.col("period_month").isNotNull(), F.col("month_net_usd"))
    running = F.sum(dated).over(w)
    ytd = F.when(F.col("period_month").isNull(), F.col("month_net_usd")).otherwise(running)
    return monthly.withColumn("ytd_net_usd", ytd.cast("decimal(32,2)"))


def deductions_reconciliation(enriched: DataFrame) -> DataFrame:
    """Summed deductions against gross minus net, per country and year."""
    return (
        successful_payments(enriched)
        .groupBy("country_code", "period_year")
        .agg(
            F.sum("deductions_usd").alias("summed_deductions"),
            (F.sum("gross_pay_usd") - F.sum("net_pay_usd")).alias("gross_minus_net"),
        )
        .withColumn("difference", F.col("gross_minus_net") - F.col("summed_deductions"))
    )


def unbalanced_payments(txn: DataFrame) -> DataFrame:
    """Payments whose net is not gross minus deductions (all amounts present)."""
    diff = F.col("net_pay_usd") - (F.col("gross_pay_usd") - F.col("deductions_usd"))
    return (
        txn.where(
            F.col("gross_pay_usd").isNotNull()
            & F.col("deductions_usd").isNotNull()
            & F.col("net_pay_usd").isNotNull()
        )
        .select(
            "transaction_id",
            "employee_id",
            "status",
            "gross_pay_usd",
            "deductions_usd",
            "net_pay_usd",
            diff.cast("decimal(14,2)").alias("difference"),
        )
        .where(F.col("difference") != 0)
    )


def salary_gross_mismatch(enriched: DataFrame) -> DataFrame:
    """Payments whose gross is not one twelfth of the annual salary (half-even cents)."""
    expected = F.bround(F.col("annual_salary_usd") / F.lit(12), 2).cast("decimal(12,2)")
    return (
        enriched.where(
            F.col("annual_salary_usd").isNotNull() & F.col("gross_pay_usd").isNotNull()
        )
        .select(
            "transaction_id",
            "employee_id",
            "status",
            "annual_salary_usd",
            expected.alias("expected_gross_usd"),
            "gross_pay_usd",
        )
        .where(F.col("gross_pay_usd") != F.col("expected_gross_usd"))
        .withColumn(
            "difference",
            (F.col("gross_pay_usd") - F.col("expected_gross_usd")).cast("decimal(13,2)"),
        )
    )


# Reference SQL (DuckDB) for the reports.
STATUS_BREAKDOWN_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT period_year, period_month, status, count(*) AS payments,
       CAST(sum(gross_pay_usd) AS DECIMAL(22,2)) AS total_gross_usd
FROM int_payroll_enriched GROUP BY period_year, period_month, status"""

FAILED_PAYMENT_RATE_BY_COUNTRY_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT country_code, period_year, count(*) AS payments,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS failed_rate
FROM int_payroll_enriched GROUP BY country_code, period_year"""

EMPLOYEE_YEAR_TOTALS_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT employee_id, period_year, count(*) AS payments,
       CAST(sum(gross_pay_usd) AS DECIMAL(22,2)) AS total_gross_usd,
       CAST(sum(deductions_usd) AS DECIMAL(22,2)) AS total_deductions_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22,2)) AS total_net_usd
FROM successful_payments GROUP BY employee_id, period_year"""

TOP_EARNERS_BY_COUNTRY_SQL = f"""WITH {ENRICHED_CTES_SQL},
pe AS (SELECT country_code, period_year, employee_id, sum(net_pay_usd) AS total_net_usd
       FROM successful_payments WHERE employee_id IS NOT NULL AND net_pay_usd IS NOT NULL
       GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code, period_year
                                   ORDER BY total_net_usd DESC, employee_id ASC) AS rn FROM pe)
SELECT country_code, period_year, CAST(rn AS INTEGER) AS rank, employee_id,
       CAST(total_net_usd AS DECIMAL(22,2)) AS total_net_usd
FROM r WHERE rn <= 10"""

DEPARTMENT_COST_SHARE_SQL = f"""WITH {ENRICHED_CTES_SQL},
d AS (SELECT country_code, period_year, department, sum(gross_pay_usd) AS g
      FROM successful_payments GROUP BY 1, 2, 3)
SELECT country_code, period_year, department, CAST(g AS DECIMAL(22,2)) AS total_gross_usd,
       CASE WHEN sum(g) OVER (PARTITION BY country_code, period_year) <> 0
            THEN CAST(g AS DOUBLE) / CAST(sum(g) OVER (PARTITION BY country_code, period_year) AS DOUBLE)
       END AS share
FROM d"""

COUNTRY_YTD_NET_PAY_SQL = f"""WITH {ENRICHED_CTES_SQL},
m AS (SELECT country_code, period_year, period_month, sum(net_pay_usd) AS month_net_usd
      FROM successful_payments GROUP BY 1, 2, 3)
SELECT a.country_code, a.period_year, a.period_month, CAST(a.month_net_usd AS DECIMAL(22,2)) AS month_net_usd,
       CAST(CASE WHEN a.period_month IS NULL THEN a.month_net_usd
            ELSE (SELECT sum(b.month_net_usd) FROM m b
                  WHERE b.country_code IS NOT DISTINCT FROM a.country_code
                    AND b.period_year IS NOT DISTINCT FROM a.period_year
                    AND b.period_month <= a.period_month) END AS DECIMAL(32,2)) AS ytd_net_usd
FROM m a"""

DEDUCTIONS_RECONCILIATION_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT country_code, period_year,
       CAST(sum(deductions_usd) AS DECIMAL(22,2)) AS summed_deductions,
       CAST(sum(gross_pay_usd) - sum(net_pay_usd) AS DECIMAL(23,2)) AS gross_minus_net,
       CAST(sum(gross_pay_usd) - sum(net_pay_usd) - sum(deductions_usd) AS DECIMAL(24,2)) AS difference
FROM successful_payments GROUP BY country_code, period_year"""

UNBALANCED_PAYMENTS_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT transaction_id, employee_id, status, gross_pay_usd, deductions_usd, net_pay_usd,
       CAST(net_pay_usd - (gross_pay_usd - deductions_usd) AS DECIMAL(14,2)) AS difference
FROM stg_transactions
WHERE gross_pay_usd IS NOT NULL AND deductions_usd IS NOT NULL AND net_pay_usd IS NOT NULL
  AND net_pay_usd <> gross_pay_usd - deductions_usd"""


def half_even_div_sql(num: str, den: int) -> str:
    """DuckDB text: integer ``num`` / ``den`` rounded half to even (integers only)."""
    q = f"(abs({num}) // {den})"
    r = f"(abs({num}) % {den})"
    up = f"(CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(sign({num}) * ({q} + {up}))"


_EXPECTED_CENTS = half_even_div_sql("CAST(annual_salary_usd * 100 AS HUGEINT)", 12)

SALARY_GROSS_MISMATCH_SQL = f"""WITH {ENRICHED_CTES_SQL},
x AS (SELECT transaction_id, employee_id, status, annual_salary_usd,
             CAST(CAST({_EXPECTED_CENTS} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2))
               AS expected_gross_usd,
             gross_pay_usd
      FROM int_payroll_enriched
      WHERE annual_salary_usd IS NOT NULL AND gross_pay_usd IS NOT NULL)
SELECT *, CAST(gross_pay_usd - expected_gross_usd AS DECIMAL(13,2)) AS difference
FROM x WHERE gross_pay_usd <> expected_gross_usd"""

PAY_PERIOD_VARIANCE_SQL = f"""WITH {ENRICHED_CTES_SQL},
cal AS (SELECT period_id, lag(period_id) OVER (ORDER BY period_id) AS before
        FROM (SELECT DISTINCT period_id FROM stg_pay_periods)),
pay AS (SELECT period_id, country_code, employee_id, coalesce(sum(net_pay_usd), 0) AS net
        FROM successful_payments WHERE employee_id IS NOT NULL GROUP BY ALL),
cur AS (SELECT p.* FROM pay p JOIN cal c ON p.period_id = c.period_id WHERE c.before IS NOT NULL),
prev AS (SELECT c.period_id, p.country_code, p.employee_id, p.net FROM pay p JOIN cal c ON p.period_id = c.before)
SELECT coalesce(cur.period_id, prev.period_id) AS period_id,
       coalesce(cur.country_code, prev.country_code) AS country_code,
       CAST(coalesce(sum(prev.net), 0) AS DECIMAL(22,2)) AS previous_net_usd,
       CAST(coalesce(sum(cur.net), 0) AS DECIMAL(22,2)) AS current_net_usd,
       count(*) FILTER (prev.net IS NULL) AS joiners, count(*) FILTER (cur.net IS NULL) AS leavers,
       count(*) FILTER (cur.net IS NOT NULL AND prev.net IS NOT NULL) AS stayers,
       CAST(coalesce(sum(cur.net) FILTER (prev.net IS NULL), 0) AS DECIMAL(22,2)) AS joiners_net_usd,
       CAST(coalesce(sum(prev.net) FILTER (cur.net IS NULL), 0) AS DECIMAL(22,2)) AS leavers_net_usd,
       CAST(coalesce(sum(cur.net - prev.net), 0) AS DECIMAL(22,2)) AS stayers_change_usd
FROM cur FULL JOIN prev ON cur.period_id = prev.period_id AND cur.employee_id = prev.employee_id
     AND cur.country_code IS NOT DISTINCT FROM prev.country_code
GROUP BY 1, 2"""
