"""Data-quality rules on the cleaned relations.

Each rule returns its violations as a DataFrame; an empty result means
the rule passes. The shapes follow the usual generic column tests:
uniqueness, not-null, accepted values and referential integrity.
:func:`quality_report` evaluates the 13 declared rules with one aggregate
per table for the null and accepted-value rules, one grouped count per
uniqueness rule and one anti join for the relationship.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.enrich import ENRICHED_CTES_SQL
from paymart.operators.marts import COUNTRY_KEYS
from paymart.operators.staging import STAGING_CTES_SQL
from paymart.schemas import COUNTRY_CODES, PAYMENT_STATUSES, STG_TRANSACTION_COLUMNS


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value held by more than one row."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-null value outside ``values``, with its row count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationship(
    child: DataFrame, col: str, parent: DataFrame, field: str
) -> DataFrame:
    """One row per child row whose non-null key matches no parent key.

    Child rows stream past the hashed parent keys. A sort-merge join would sort all
    child rows of a very common key in one task.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).hint("shuffle_hash")
    return (
        child.where(F.col(col).isNotNull())
        .join(keys, child[col] == keys["_parent_key"], "left_anti")
        .select(F.col(col).alias("from_field"))
    )


# The declared rules: (model, column, rule, accepted values).
RULES = (
    ("stg_employees", "employee_id", "unique", None),
    ("stg_employees", "employee_id", "not_null", None),
    ("stg_employees", "email", "unique", None),
    ("stg_employees", "email", "not_null", None),
    ("stg_employees", "country_code", "not_null", None),
    ("stg_employees", "country_code", "accepted_values", COUNTRY_CODES),
    ("stg_employees", "salary_usd", "not_null", None),
    ("stg_transactions", "transaction_id", "unique", None),
    ("stg_transactions", "transaction_id", "not_null", None),
    ("stg_transactions", "employee_id", "not_null", None),
    ("stg_transactions", "employee_id", "relationships", None),
    ("stg_transactions", "status", "accepted_values", PAYMENT_STATUSES),
    ("stg_transactions", "net_pay_usd", "not_null", None),
)


def _table_rule_counts(df: DataFrame, model: str) -> DataFrame:
    """All not_null and accepted_values failures of one model in one aggregate."""
    measures: list[Column] = []
    names: list[tuple[str, str, str]] = []
    for m, col, rule, values in RULES:
        if m != model:
            continue
        if rule == "not_null":
            measures.append(F.count_if(F.col(col).isNull()).alias(f"{col}__{rule}"))
        elif rule == "accepted_values":
            bad = F.when(~F.col(col).isin(list(values)), F.col(col))
            measures.append(F.count_distinct(bad).alias(f"{col}__{rule}"))
        else:
            continue
        names.append((m, col, rule))
    wide = df.agg(*measures)
    stack = ", ".join(f"'{m}', '{c}', '{r}', `{c}__{r}`" for m, c, r in names)
    return wide.selectExpr(
        f"stack({len(names)}, {stack}) AS (model, column_name, rule, failures)"
    )


def _count_row(df: DataFrame, model: str, col: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(col).alias("column_name"),
        F.lit(rule).alias("rule"),
        "failures",
    )


def quality_report(employees: DataFrame, transactions: DataFrame) -> DataFrame:
    """Failures of the 13 declared rules; ``passed`` when a rule has none."""
    parts = [
        _table_rule_counts(employees, "stg_employees"),
        _table_rule_counts(transactions, "stg_transactions"),
        _count_row(check_unique(employees, "employee_id"), "stg_employees", "employee_id", "unique"),
        _count_row(check_unique(employees, "email"), "stg_employees", "email", "unique"),
        _count_row(
            check_unique(transactions, "transaction_id"),
            "stg_transactions",
            "transaction_id",
            "unique",
        ),
        _count_row(
            check_relationship(transactions, "employee_id", employees, "employee_id"),
            "stg_transactions",
            "employee_id",
            "relationships",
        ),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "model",
        "column_name",
        "rule",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def orphan_payments(
    txn: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Payments with no employee or no period, and which side is missing."""
    emp_keys = employees.select(F.col("employee_id").alias("_e")).distinct()
    per_keys = periods.select(F.col("period_id").alias("_p")).distinct()
    t = txn.join(emp_keys, txn["employee_id"] == emp_keys["_e"], "left")
    t = t.join(per_keys, t["period_id"] == per_keys["_p"], "left")
    return t.select(
        "transaction_id",
        "employee_id",
        "period_id",
        "status",
        F.col("_e").isNull().alias("missing_employee"),
        F.col("_p").isNull().alias("missing_period"),
    ).where(F.col("missing_employee") | F.col("missing_period"))


def _fanout(dim: DataFrame, txn: DataFrame, key: str, label: str) -> DataFrame:
    repeated = (
        dim.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("dimension_rows"))
        .where(F.col("dimension_rows") > 1)
    )
    paid = (
        txn.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    return repeated.join(paid, "key_value").select(
        F.lit(label).alias("dimension"),
        "key_value",
        "dimension_rows",
        "payments",
        (F.col("payments") * (F.col("dimension_rows") - 1)).alias("extra_rows"),
    )


def join_fanout_report(
    txn: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Repeated dimension keys that match payments, and the rows they add."""
    return _fanout(employees, txn, "employee_id", "employee").unionByName(
        _fanout(periods, txn, "period_id", "period")
    )


def reconcile_marts(summary: DataFrame, totals: DataFrame) -> DataFrame:
    """Per country and year: do the monthly summary and country totals agree?"""
    s = summary.groupBy(*COUNTRY_KEYS).agg(
        F.sum("transaction_count").alias("summary_transactions"),
        F.sum("total_gross_usd").cast("decimal(22,2)").alias("summary_gross"),
        F.sum("total_net_usd").cast("decimal(22,2)").alias("summary_net"),
    )
    t = totals.select(
        F.col("country_code").alias("_c"),
        F.col("period_year").alias("_y"),
        F.col("total_transactions").alias("totals_transactions"),
        F.col("total_gross_usd").alias("totals_gross"),
        F.col("total_net_usd").alias("totals_net"),
    )
    cond = s["country_code"].eqNullSafe(t["_c"]) & s["period_year"].eqNullSafe(t["_y"])
    j = s.join(t, cond, "full_outer")
    in_summary = F.col("summary_transactions").isNotNull()
    return j.select(
        F.when(in_summary, F.col("country_code")).otherwise(F.col("_c")).alias("country_code"),
        F.when(in_summary, F.col("period_year")).otherwise(F.col("_y")).alias("period_year"),
        "summary_transactions",
        "totals_transactions",
        "summary_gross",
        "totals_gross",
        "summary_net",
        "totals_net",
        (
            F.col("summary_transactions").eqNullSafe(F.col("totals_transactions"))
            & F.col("summary_gross").eqNullSafe(F.col("totals_gross"))
            & F.col("summary_net").eqNullSafe(F.col("totals_net"))
        ).alias("matches"),
    )


QUARANTINE_REASONS = (
    "bad_status",
    "null_employee",
    "null_net",
    "repeated_id",
    "unbalanced",
    "unknown_employee",
    "unknown_period",
)


def tag_bad_transactions(
    txn: DataFrame, employees: DataFrame, periods: DataFrame
) -> DataFrame:
    """Each payment with ``reasons``: the sorted codes of every rule it breaks."""
    emp_keys = employees.select(F.col("employee_id").alias("_e")).distinct()
    per_keys = periods.select(F.col("period_id").alias("_p")).distinct()
    id_counts = (
        txn.groupBy(F.col("transaction_id").alias("_t"))
        .agg(F.count(F.lit(1)).alias("_id_rows"))
        .where(F.col("_id_rows") > 1)
    )
    t = txn.join(emp_keys, txn["employee_id"] == emp_keys["_e"], "left")
    t = t.join(per_keys, t["period_id"] == per_keys["_p"], "left")
    t = t.join(id_counts, t["transaction_id"] == id_counts["_t"], "left")
    amounts = [F.col(c).isNotNull() for c in ("gross_pay_usd", "deductions_usd", "net_pay_usd")]
    checks = {
        "bad_status": F.col("status").isNull() | ~F.col("status").isin(list(PAYMENT_STATUSES)),
        "null_employee": F.col("employee_id").isNull(),
        "null_net": F.col("net_pay_usd").isNull(),
        "repeated_id": F.col("_t").isNotNull(),
        "unbalanced": amounts[0]
        & amounts[1]
        & amounts[2]
        & ((F.col("gross_pay_usd") - F.col("deductions_usd")) != F.col("net_pay_usd")),
        "unknown_employee": F.col("employee_id").isNotNull() & F.col("_e").isNull(),
        "unknown_period": F.col("_p").isNull(),
    }
    reasons = F.array_compact(
        F.array(*[F.when(checks[code], F.lit(code)) for code in QUARANTINE_REASONS])
    )
    return t.select(*STG_TRANSACTION_COLUMNS, reasons.alias("reasons"))


def split_quarantine(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without reasons, quarantined rows with their reasons)."""
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


# Reference SQL (DuckDB) for the rules and rule-driven reports.
CHECK_UNIQUE_EMAIL_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT email AS unique_field, count(*) AS n_records FROM stg_employees
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

CHECK_UNIQUE_TRANSACTION_ID_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT transaction_id AS unique_field, count(*) AS n_records FROM stg_transactions
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""

CHECK_NOT_NULL_NET_PAY_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT * FROM stg_transactions WHERE net_pay_usd IS NULL"""

CHECK_ACCEPTED_STATUS_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT status AS value_field, count(*) AS n_records FROM stg_transactions
WHERE status IS NOT NULL AND status NOT IN ('PROCESSED', 'PENDING', 'FAILED') GROUP BY status"""

CHECK_ACCEPTED_COUNTRY_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT country_code AS value_field, count(*) AS n_records FROM stg_employees
WHERE country_code IS NOT NULL
  AND country_code NOT IN ('NG', 'US', 'GB', 'CA', 'DE', 'FR', 'IN', 'BR', 'ZA', 'AU')
GROUP BY country_code"""

CHECK_RELATIONSHIP_EMPLOYEE_SQL = f"""WITH {STAGING_CTES_SQL}
SELECT t.employee_id AS from_field FROM stg_transactions t
WHERE t.employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_employees e WHERE e.employee_id = t.employee_id)"""

QUALITY_REPORT_SQL = f"""WITH {STAGING_CTES_SQL},
r AS (
  SELECT 'stg_employees' AS model, 'employee_id' AS column_name, 'unique' AS rule,
         (SELECT count(*) FROM (SELECT employee_id FROM stg_employees WHERE employee_id IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_employees', 'employee_id', 'not_null',
         (SELECT count(*) FROM stg_employees WHERE employee_id IS NULL)
  UNION ALL SELECT 'stg_employees', 'email', 'unique',
         (SELECT count(*) FROM (SELECT email FROM stg_employees WHERE email IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_employees', 'email', 'not_null',
         (SELECT count(*) FROM stg_employees WHERE email IS NULL)
  UNION ALL SELECT 'stg_employees', 'country_code', 'not_null',
         (SELECT count(*) FROM stg_employees WHERE country_code IS NULL)
  UNION ALL SELECT 'stg_employees', 'country_code', 'accepted_values',
         (SELECT count(DISTINCT country_code) FROM stg_employees
          WHERE country_code NOT IN ('NG', 'US', 'GB', 'CA', 'DE', 'FR', 'IN', 'BR', 'ZA', 'AU'))
  UNION ALL SELECT 'stg_employees', 'salary_usd', 'not_null',
         (SELECT count(*) FROM stg_employees WHERE salary_usd IS NULL)
  UNION ALL SELECT 'stg_transactions', 'transaction_id', 'unique',
         (SELECT count(*) FROM (SELECT transaction_id FROM stg_transactions
          WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_transactions', 'transaction_id', 'not_null',
         (SELECT count(*) FROM stg_transactions WHERE transaction_id IS NULL)
  UNION ALL SELECT 'stg_transactions', 'employee_id', 'not_null',
         (SELECT count(*) FROM stg_transactions WHERE employee_id IS NULL)
  UNION ALL SELECT 'stg_transactions', 'employee_id', 'relationships',
         (SELECT count(*) FROM stg_transactions t WHERE t.employee_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stg_employees e WHERE e.employee_id = t.employee_id))
  UNION ALL SELECT 'stg_transactions', 'status', 'accepted_values',
         (SELECT count(DISTINCT status) FROM stg_transactions
          WHERE status NOT IN ('PROCESSED', 'PENDING', 'FAILED'))
  UNION ALL SELECT 'stg_transactions', 'net_pay_usd', 'not_null',
         (SELECT count(*) FROM stg_transactions WHERE net_pay_usd IS NULL))
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r"""

ORPHAN_PAYMENTS_SQL = f"""WITH {STAGING_CTES_SQL},
x AS (
  SELECT t.transaction_id, t.employee_id, t.period_id, t.status,
         NOT EXISTS (SELECT 1 FROM stg_employees e WHERE e.employee_id = t.employee_id) AS missing_employee,
         NOT EXISTS (SELECT 1 FROM stg_pay_periods p WHERE p.period_id = t.period_id) AS missing_period
  FROM stg_transactions t)
SELECT * FROM x WHERE missing_employee OR missing_period"""

JOIN_FANOUT_REPORT_SQL = f"""WITH {STAGING_CTES_SQL},
ek AS (SELECT employee_id AS k, count(*) AS n FROM stg_employees WHERE employee_id IS NOT NULL
       GROUP BY 1 HAVING count(*) > 1),
pk AS (SELECT period_id AS k, count(*) AS n FROM stg_pay_periods WHERE period_id IS NOT NULL
       GROUP BY 1 HAVING count(*) > 1),
te AS (SELECT employee_id AS k, count(*) AS m FROM stg_transactions WHERE employee_id IS NOT NULL GROUP BY 1),
tp AS (SELECT period_id AS k, count(*) AS m FROM stg_transactions WHERE period_id IS NOT NULL GROUP BY 1)
SELECT 'employee' AS dimension, ek.k AS key_value, ek.n AS dimension_rows, te.m AS payments,
       te.m * (ek.n - 1) AS extra_rows FROM ek JOIN te ON ek.k = te.k
UNION ALL
SELECT 'period', pk.k, pk.n, tp.m, tp.m * (pk.n - 1) FROM pk JOIN tp ON pk.k = tp.k"""

QUARANTINE_BAD_TRANSACTIONS_SQL = f"""WITH {STAGING_CTES_SQL},
ids AS (SELECT transaction_id FROM stg_transactions GROUP BY 1 HAVING count(*) > 1),
x AS (
  SELECT t.*,
    list_sort(list_filter([
      CASE WHEN t.status IS NULL OR t.status NOT IN ('PROCESSED', 'PENDING', 'FAILED') THEN 'bad_status' END,
      CASE WHEN t.employee_id IS NULL THEN 'null_employee' END,
      CASE WHEN t.net_pay_usd IS NULL THEN 'null_net' END,
      CASE WHEN t.transaction_id IN (SELECT transaction_id FROM ids) THEN 'repeated_id' END,
      CASE WHEN t.gross_pay_usd - t.deductions_usd <> t.net_pay_usd THEN 'unbalanced' END,
      CASE WHEN t.employee_id IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM stg_employees e WHERE e.employee_id = t.employee_id) THEN 'unknown_employee' END,
      CASE WHEN NOT EXISTS
        (SELECT 1 FROM stg_pay_periods p WHERE p.period_id = t.period_id) THEN 'unknown_period' END
    ], lambda r: r IS NOT NULL)) AS reasons
  FROM stg_transactions t)
SELECT * FROM x WHERE len(reasons) > 0"""

_SUMMARY_SUMS_SQL = """
SELECT country_code, period_year,
       sum(transaction_count) AS st, sum(total_gross_usd) AS sg, sum(total_net_usd) AS sn
FROM ps GROUP BY country_code, period_year"""

RECONCILE_MARTS_SQL = f"""WITH {ENRICHED_CTES_SQL},
ps AS (SELECT period_year, period_month, country_code, department,
              count(transaction_id) AS transaction_count,
              sum(gross_pay_usd) AS total_gross_usd, sum(net_pay_usd) AS total_net_usd
       FROM successful_payments GROUP BY 1, 2, 3, 4),
s AS ({_SUMMARY_SUMS_SQL}),
t AS (SELECT country_code, period_year, count(transaction_id) AS tt,
             sum(gross_pay_usd) AS tg, sum(net_pay_usd) AS tn
      FROM successful_payments GROUP BY 1, 2)
SELECT CASE WHEN s.st IS NOT NULL THEN s.country_code ELSE t.country_code END AS country_code,
       CASE WHEN s.st IS NOT NULL THEN s.period_year ELSE t.period_year END AS period_year,
       CAST(s.st AS BIGINT) AS summary_transactions, CAST(t.tt AS BIGINT) AS totals_transactions,
       CAST(s.sg AS DECIMAL(22,2)) AS summary_gross, CAST(t.tg AS DECIMAL(22,2)) AS totals_gross,
       CAST(s.sn AS DECIMAL(22,2)) AS summary_net, CAST(t.tn AS DECIMAL(22,2)) AS totals_net,
       (s.st IS NOT DISTINCT FROM t.tt) AND (s.sg IS NOT DISTINCT FROM t.tg)
         AND (s.sn IS NOT DISTINCT FROM t.tn) AS matches
FROM s FULL OUTER JOIN t
  ON s.country_code IS NOT DISTINCT FROM t.country_code
 AND s.period_year IS NOT DISTINCT FROM t.period_year"""
