"""Marts: aggregates of successful payments.

Every group key is a plain column, and a null key is its own group, so
orphan payments surface as null-keyed rows rather than vanishing. The
aggregates are partial-then-final (map-side combine), so a hot payee adds
one partial row per task, not one row per payment, to the shuffle.
Distinct head counts cost one extra shuffle on (group, employee_id).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.payroll import mean_half_up, sum_totals
from paymart.operators.enrich import ENRICHED_CTES_SQL, successful_payments

SUMMARY_KEYS = ("period_year", "period_month", "country_code", "department")
COUNTRY_KEYS = ("country_code", "period_year")
CUBE_KEYS = ("period_year", "country_code", "department")
CUBE_FLAGS = ("by_year", "by_country", "by_department")
RESTATED = (
    "headcount", "transaction_count", "total_gross_usd", "total_deductions_usd", "total_net_usd",
)


def _pay_measures(employee: str = "headcount", txns: str = "transaction_count") -> list[Column]:
    return [
        F.count_distinct("employee_id").alias(employee),
        F.count("transaction_id").alias(txns),
    ]


def payroll_summary(enriched: DataFrame) -> DataFrame:
    """Successful payments by year, month, country and department; eight measures.

    Two 30-day periods that start in one month fall into one group.
    ``total_deductions_usd`` sums the deductions column.
    """
    return (
        successful_payments(enriched)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            *_pay_measures(),
            F.sum("gross_pay_usd").alias("total_gross_usd"),
            F.sum("deductions_usd").alias("total_deductions_usd"),
            F.sum("net_pay_usd").alias("total_net_usd"),
            F.avg("net_pay_usd").alias("avg_net_pay_usd"),
            F.min("net_pay_usd").alias("min_net_pay_usd"),
            F.max("net_pay_usd").alias("max_net_pay_usd"),
        )
    )


def country_totals(enriched: DataFrame) -> DataFrame:
    """Successful payments by country and year.

    ``total_deductions_usd`` is total gross minus total net, not the summed
    deductions column, so it differs from :func:`payroll_summary` where an
    amount is null or a payment does not balance.
    """
    agg = (
        successful_payments(enriched)
        .groupBy(*COUNTRY_KEYS)
        .agg(
            *_pay_measures("total_employees", "total_transactions"),
            F.sum("gross_pay_usd").alias("total_gross_usd"),
            F.sum("net_pay_usd").alias("total_net_usd"),
            F.avg("net_pay_usd").alias("avg_net_pay_usd"),
        )
    )
    return agg.withColumn(
        "total_deductions_usd", F.col("total_gross_usd") - F.col("total_net_usd")
    )


def payroll_summary_by_period(payee_totals: DataFrame) -> DataFrame:
    """Like :func:`payroll_summary`, but one row per pay period, country and department.

    Reads payments already totalled by payee and period.
    """
    return (
        payee_totals.groupBy("period_id", "country_code", "department")
        .agg(
            F.min("period_year").alias("period_year"),
            F.min("period_month").alias("period_month"),
            F.min("pay_date").alias("pay_date"),
            F.count_distinct("employee_id").alias("headcount"),
            F.sum("payments").alias("transaction_count"),
            sum_totals("gross_pay_usd").alias("total_gross_usd"),
            sum_totals("deductions_usd").alias("total_deductions_usd"),
            sum_totals("net_pay_usd").alias("total_net_usd"),
            F.sum("net_payments").alias("_net_payments"),
            F.min("min_net_pay_usd").alias("min_net_pay_usd"),
            F.max("max_net_pay_usd").alias("max_net_pay_usd"),
        )
        .withColumn("avg_net_pay_usd", mean_half_up("total_net_usd", "_net_payments"))
        .select(
            "period_id",
            "period_year",
            "period_month",
            "pay_date",
            "country_code",
            "department",
            "headcount",
            "transaction_count",
            "total_gross_usd",
            "total_deductions_usd",
            "total_net_usd",
            "avg_net_pay_usd",
            "min_net_pay_usd",
            "max_net_pay_usd",
        )
    )


def payroll_cube(enriched: DataFrame) -> DataFrame:
    """Successful payments totalled for every combination of year, country and department.

    The ``by_`` flags tell a total over all values of a column (false) from
    the group of its null value (true). A payee counts once in each total: of
    the payee's groups, the first one within that total brings the head. So the
    eight groupings expand a few groups, not payments or payees.
    """
    amounts = ("gross_pay", "deductions", "net_pay")
    per_payee = (
        successful_payments(enriched)
        .groupBy(*CUBE_KEYS, "employee_id")
        .agg(F.count("transaction_id").alias("payments"), *[F.sum(f"{m}_usd").alias(m) for m in amounts])
        .groupBy("employee_id")
        .agg(F.collect_list(F.struct(*CUBE_KEYS, "payments", *amounts)).alias("groups"))
    )
    # The subset with number n has the columns whose bit in n is 0, as in grouping_id().
    subsets = [[k for bit, k in zip((4, 2, 1), CUBE_KEYS) if not n & bit] for n in range(8)]

    def with_heads(group: Column, i: Column) -> Column:
        def seen(subset: list[str]) -> Column:
            same = lambda other: reduce(and_, (other[k].eqNullSafe(group[k]) for k in subset), F.lit(True))
            return F.exists(F.slice("groups", F.lit(1), i), same)

        heads = [(F.col("employee_id").isNotNull() & ~seen(s)).cast("int").alias(f"heads_{n}") for n, s in enumerate(subsets)]
        return F.struct(*[group[c].alias(c) for c in (*CUBE_KEYS, "payments", *amounts)], *heads)

    heads = [f"heads_{n}" for n in range(8)]
    groups = (
        per_payee.select(F.inline(F.transform("groups", with_heads)))
        .groupBy(*CUBE_KEYS)
        .agg(*[F.sum(c).alias(c) for c in ("payments", *heads)], *[sum_totals(m).alias(m) for m in amounts])
    )
    cube = groups.cube(*CUBE_KEYS).agg(
        *[(F.grouping(k) == 0).alias(f) for k, f in zip(CUBE_KEYS, CUBE_FLAGS)],
        F.grouping_id().cast("int").alias("subset"),
        *[F.sum(h).alias(h) for h in heads],
        F.sum("payments").alias("transaction_count"),
        sum_totals("gross_pay").alias("total_gross_usd"),
        sum_totals("deductions").alias("total_deductions_usd"),
        sum_totals("net_pay").alias("total_net_usd"),
    ).withColumn("headcount", F.get(F.array(*heads), F.col("subset")))
    # Without payments, the grand total would still be a row.
    return cube.where("transaction_count IS NOT NULL").select(*CUBE_FLAGS, *CUBE_KEYS, *RESTATED)


def restated_payroll(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Groups of two payroll summaries whose figures differ, with both sides' figures."""
    sides = []
    for name, summary in (("reported", reported), ("current", current)):
        sides.append(
            summary.select(
                *[F.col(k).alias(f"{name}_{k}") for k in SUMMARY_KEYS],
                *[F.col(c).alias(f"{name}_{c}") for c in RESTATED],
                F.lit(True).alias(f"in_{name}"),
            )
        )
    on = [F.col(f"reported_{k}").eqNullSafe(F.col(f"current_{k}")) for k in SUMMARY_KEYS]
    pairs = sides[0].join(sides[1], on, "full")
    change = (
        F.when(F.col("in_reported").isNull(), "added")
        .when(F.col("in_current").isNull(), "removed")
        .when(
            ~F.struct(*[f"reported_{c}" for c in RESTATED]).eqNullSafe(
                F.struct(*[F.col(f"current_{c}").alias(f"reported_{c}") for c in RESTATED])
            ),
            "changed",
        )
    )
    return (
        pairs.withColumn("change", change)
        .where("change IS NOT NULL")
        .select(
            *[F.coalesce(f"current_{k}", f"reported_{k}").alias(k) for k in SUMMARY_KEYS],
            "change",
            *[f"{side}_{c}" for c in RESTATED for side in ("reported", "current")],
        )
    )


def mean_sql(col: str) -> str:
    """DuckDB text for the mean of a cents column, rounded half up to 6 decimals."""
    c = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    units = f"sign({c}) * ((abs({c}) * 20000 + {n}) // (2 * {n}))"
    return (
        f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6))"
    )


# Reference SQL (DuckDB) for the marts.
PAYROLL_SUMMARY_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT period_year, period_month, country_code, department,
       count(DISTINCT employee_id) AS headcount, count(transaction_id) AS transaction_count,
       CAST(sum(gross_pay_usd) AS DECIMAL(22,2)) AS total_gross_usd,
       CAST(sum(deductions_usd) AS DECIMAL(22,2)) AS total_deductions_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22,2)) AS total_net_usd,
       {mean_sql('net_pay_usd')} AS avg_net_pay_usd,
       min(net_pay_usd) AS min_net_pay_usd, max(net_pay_usd) AS max_net_pay_usd
FROM successful_payments
GROUP BY period_year, period_month, country_code, department"""

COUNTRY_TOTALS_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT country_code, period_year,
       count(DISTINCT employee_id) AS total_employees, count(transaction_id) AS total_transactions,
       CAST(sum(gross_pay_usd) AS DECIMAL(22,2)) AS total_gross_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22,2)) AS total_net_usd,
       {mean_sql('net_pay_usd')} AS avg_net_pay_usd,
       CAST(sum(gross_pay_usd) - sum(net_pay_usd) AS DECIMAL(23,2)) AS total_deductions_usd
FROM successful_payments
GROUP BY country_code, period_year"""

PAYROLL_SUMMARY_BY_PERIOD_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT period_id, min(period_year) AS period_year, min(period_month) AS period_month,
       min(pay_date) AS pay_date, country_code, department,
       count(DISTINCT employee_id) AS headcount, count(transaction_id) AS transaction_count,
       CAST(sum(gross_pay_usd) AS DECIMAL(22,2)) AS total_gross_usd,
       CAST(sum(deductions_usd) AS DECIMAL(22,2)) AS total_deductions_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22,2)) AS total_net_usd,
       {mean_sql('net_pay_usd')} AS avg_net_pay_usd,
       min(net_pay_usd) AS min_net_pay_usd, max(net_pay_usd) AS max_net_pay_usd
FROM successful_payments
GROUP BY period_id, country_code, department"""

PAYROLL_CUBE_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT grouping(period_year) = 0 AS by_year, grouping(country_code) = 0 AS by_country,
       grouping(department) = 0 AS by_department, period_year, country_code, department,
       count(DISTINCT employee_id) AS headcount, count(transaction_id) AS transaction_count,
       CAST(sum(gross_pay_usd) AS DECIMAL(22,2)) AS total_gross_usd,
       CAST(sum(deductions_usd) AS DECIMAL(22,2)) AS total_deductions_usd,
       CAST(sum(net_pay_usd) AS DECIMAL(22,2)) AS total_net_usd
FROM successful_payments
GROUP BY CUBE (period_year, country_code, department)
HAVING count(*) > 0"""
