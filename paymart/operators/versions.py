"""Re-delivered records: latest versions, history and the reports built on them.

Payments and employees can be delivered again in later load batches. The
latest version of a key is the set of its distinct rows carrying the
greatest load stamp. It is computed as a per-key maximum stamp (partial
aggregation, so a hot key costs one row per task), a semi join back on
(key, stamp) and the distinct rows of what is left; no window spans a
key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.staging import STAGING_CTES_SQL
from paymart.schemas import STG_EMPLOYEE_COLUMNS


def latest_versions(df: DataFrame, key: str, stamp: str = "_loaded_at") -> DataFrame:
    """Distinct rows of each non-null ``key`` that carry its greatest ``stamp``."""
    rows = df.where(F.col(key).isNotNull())
    newest = rows.groupBy(F.col(key).alias("_k")).agg(F.max(stamp).alias("_s"))
    cond = (rows[key] == newest["_k"]) & (rows[stamp] == newest["_s"])
    return rows.join(newest, cond, "left_semi").distinct()


def latest_transaction_versions(txn: DataFrame) -> DataFrame:
    """One row per transaction id: its latest delivered version."""
    return latest_versions(txn, "transaction_id")


def latest_employee_records(employees: DataFrame) -> DataFrame:
    """The latest delivered record of each employee."""
    return latest_versions(employees, "employee_id")


def duplicate_payments(latest_txn: DataFrame) -> DataFrame:
    """Employees paid successfully more than once for one pay period."""
    return (
        latest_txn.where(
            (F.col("status") == "PROCESSED")
            & F.col("employee_id").isNotNull()
            & F.col("period_id").isNotNull()
        )
        .groupBy("employee_id", "period_id")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            F.sum("net_pay_usd").alias("total_net_usd"),
        )
        .where(F.col("payment_count") > 1)
    )


def payments_to_inactive_employees(txn: DataFrame, latest_emp: DataFrame) -> DataFrame:
    """Successful payments to employees whose latest record is inactive."""
    inactive = latest_emp.where(F.col("is_active") == F.lit(False)).select(
        F.col("employee_id").alias("_emp_key")
    )
    paid = txn.where(F.col("status") == "PROCESSED")
    return paid.join(inactive, paid["employee_id"] == inactive["_emp_key"], "inner").select(
        "transaction_id", "employee_id", "period_id", "net_pay_usd", "processed_at"
    )


def pending_payments_aging(
    latest_txn: DataFrame, periods: DataFrame, txn: DataFrame
) -> DataFrame:
    """Payments still pending in their latest version, with days since the pay date.

    The as-of date is the date of the newest load stamp among cleaned
    payments.
    """
    as_of = txn.agg(F.to_date(F.max("_loaded_at"))).scalar()
    pending = latest_txn.where(F.col("status") == "PENDING")
    per = periods.select(F.col("period_id").alias("_p"), "pay_date")
    joined = pending.join(per, pending["period_id"] == per["_p"], "left")
    return joined.select(
        "transaction_id",
        "employee_id",
        "period_id",
        "pay_date",
        F.datediff(as_of, F.col("pay_date")).cast("int").alias("days_pending"),
    )


def employees_without_payment(
    latest_emp: DataFrame, periods: DataFrame, txn: DataFrame
) -> DataFrame:
    """Active employees with no successful payment for a period they were employed in.

    Each employee is paired with the calendar periods ending on or after
    the hire date (a range join against the calendar, which grows with
    time rather than with the data), then paid pairs are removed.
    """
    active = latest_emp.where(F.col("is_active") == F.lit(True)).select(
        "employee_id", "hire_date"
    ).distinct()
    calendar = periods.select("period_id", "period_end").distinct()
    eligible = active.join(
        calendar,
        F.col("hire_date").isNull() | (F.col("hire_date") <= F.col("period_end")),
        "inner",
    )
    paid = (
        txn.where(F.col("status") == "PROCESSED")
        .select(F.col("employee_id").alias("_e"), F.col("period_id").alias("_p"))
        .distinct()
    )
    cond = (eligible["employee_id"] == paid["_e"]) & (eligible["period_id"] == paid["_p"])
    # A conflicting latest delivery can give one pair two qualifying rows: keep the smallest.
    return (
        eligible.join(paid, cond, "left_anti")
        .groupBy("employee_id", "period_id")
        .agg(F.min("period_end").alias("period_end"), F.min("hire_date").alias("hire_date"))
    )


def active_roster_by_country(latest_emp: DataFrame) -> DataFrame:
    """Employees by country and department: active, inactive and unknown."""
    return latest_emp.groupBy("country_code", "department").agg(
        F.count_distinct(F.when(F.col("is_active") == F.lit(True), F.col("employee_id"))).alias(
            "active_employees"
        ),
        F.count_distinct(F.when(F.col("is_active") == F.lit(False), F.col("employee_id"))).alias(
            "inactive_employees"
        ),
        F.count_distinct(F.when(F.col("is_active").isNull(), F.col("employee_id"))).alias(
            "unknown_employees"
        ),
    )


def late_loaded_payments(txn: DataFrame, periods: DataFrame, days: int = 7) -> DataFrame:
    """Payments loaded more than ``days`` days after their period's pay date."""
    per = periods.select(F.col("period_id").alias("_p"), "pay_date")
    joined = txn.join(per, txn["period_id"] == per["_p"], "inner")
    late = F.datediff(F.to_date("_loaded_at"), F.col("pay_date")).cast("int")
    return joined.select(
        "transaction_id",
        "period_id",
        "status",
        "pay_date",
        "_loaded_at",
        late.alias("days_late"),
    ).where(F.col("days_late") > days)


TRACKED_EMPLOYEE_COLUMNS = tuple(c for c in STG_EMPLOYEE_COLUMNS if c != "_loaded_at")


def employee_history_snapshot(employees: DataFrame) -> DataFrame:
    """Validity intervals of each employee's delivered records.

    Per employee and load stamp, the delivered state is the set of distinct
    tracked rows. A stamp whose state equals the previous stamp's state
    continues the versions in force; otherwise each of its rows starts a
    version valid from that stamp until the next change.

    Two states are compared exactly with anti joins (null-safe on every
    tracked column): a stamp changes when it holds a row the previous stamp
    lacks, or lacks one it held. No set of rows is ever gathered into one
    value, so a heavily re-delivered employee stays spread over tasks.
    """
    tracked = list(TRACKED_EMPLOYEE_COLUMNS)
    values = [c for c in tracked if c != "employee_id"]
    rows = employees.select(*tracked, "_loaded_at").distinct()
    by_time = Window.partitionBy("employee_id").orderBy("_loaded_at")
    steps = (
        rows.select("employee_id", "_loaded_at")
        .distinct()
        .withColumn("_prev", F.lag("_loaded_at").over(by_time))
    )

    def aliased(prefix: str) -> DataFrame:
        return rows.select(
            *[F.col(c).alias(f"{prefix}{c}") for c in tracked],
            F.col("_loaded_at").alias(f"{prefix}at"),
        )

    def same_values(left: DataFrame, prefix: str):
        cond = None
        for c in values:
            eq = left[c].eqNullSafe(F.col(f"{prefix}{c}"))
            cond = eq if cond is None else cond & eq
        return cond

    # Rows of a stamp that the previous stamp did not hold (every row of a first stamp).
    current = rows.join(steps, ["employee_id", "_loaded_at"])
    before = aliased("_p_")
    added = current.join(
        before,
        (current["employee_id"] == before["_p_employee_id"])
        & (current["_prev"] == before["_p_at"])
        & same_values(current, "_p_"),
        "left_anti",
    ).select("employee_id", "_loaded_at")
    # Rows of the previous stamp that a stamp no longer holds.
    successor = steps.where(F.col("_prev").isNotNull()).select(
        F.col("employee_id").alias("_s_employee_id"),
        F.col("_prev").alias("_s_prev"),
        F.col("_loaded_at").alias("_s_at"),
    )
    held = rows.join(
        successor,
        (rows["employee_id"] == successor["_s_employee_id"])
        & (rows["_loaded_at"] == successor["_s_prev"]),
    )
    after = aliased("_n_")
    dropped = held.join(
        after,
        (held["employee_id"] == after["_n_employee_id"])
        & (held["_s_at"] == after["_n_at"])
        & same_values(held, "_n_"),
        "left_anti",
    ).select("employee_id", F.col("_s_at").alias("_loaded_at"))

    changes = added.unionByName(dropped).distinct()
    changes = changes.withColumn("valid_to", F.lead("_loaded_at").over(by_time))
    versions = rows.join(changes, ["employee_id", "_loaded_at"])
    return versions.select(
        *tracked,
        F.col("_loaded_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


# Reference SQL (DuckDB).
_LATEST_TXN_CTE = """latest_txn AS (
  SELECT DISTINCT t.* FROM stg_transactions t
  WHERE t._loaded_at = (SELECT max(x._loaded_at) FROM stg_transactions x
                        WHERE x.transaction_id = t.transaction_id))"""

_LATEST_EMP_CTE = """latest_emp AS (
  SELECT DISTINCT e.* FROM stg_employees e
  WHERE e._loaded_at = (SELECT max(x._loaded_at) FROM stg_employees x
                        WHERE x.employee_id = e.employee_id))"""

LATEST_TRANSACTION_VERSIONS_SQL = f"""WITH {STAGING_CTES_SQL}, {_LATEST_TXN_CTE}
SELECT * FROM latest_txn"""

LATEST_EMPLOYEE_RECORDS_SQL = f"""WITH {STAGING_CTES_SQL}, {_LATEST_EMP_CTE}
SELECT * FROM latest_emp"""

DUPLICATE_PAYMENTS_SQL = f"""WITH {STAGING_CTES_SQL}, {_LATEST_TXN_CTE}
SELECT employee_id, period_id, count(*) AS payment_count,
       count(DISTINCT transaction_id) AS distinct_ids,
       CAST(sum(net_pay_usd) AS DECIMAL(22,2)) AS total_net_usd
FROM latest_txn
WHERE status = 'PROCESSED' AND employee_id IS NOT NULL AND period_id IS NOT NULL
GROUP BY employee_id, period_id HAVING count(*) > 1"""

PAYMENTS_TO_INACTIVE_EMPLOYEES_SQL = f"""WITH {STAGING_CTES_SQL}, {_LATEST_EMP_CTE}
SELECT t.transaction_id, t.employee_id, t.period_id, t.net_pay_usd, t.processed_at
FROM stg_transactions t JOIN latest_emp e ON t.employee_id = e.employee_id
WHERE t.status = 'PROCESSED' AND e.is_active = false"""

PENDING_PAYMENTS_AGING_SQL = f"""WITH {STAGING_CTES_SQL}, {_LATEST_TXN_CTE}
SELECT l.transaction_id, l.employee_id, l.period_id, p.pay_date,
       CAST(datediff('day', p.pay_date,
            CAST((SELECT max(_loaded_at) FROM stg_transactions) AS DATE)) AS INTEGER) AS days_pending
FROM latest_txn l LEFT JOIN stg_pay_periods p ON l.period_id = p.period_id
WHERE l.status = 'PENDING'"""

EMPLOYEES_WITHOUT_PAYMENT_SQL = f"""WITH {STAGING_CTES_SQL}, {_LATEST_EMP_CTE},
cal AS (SELECT DISTINCT period_id, period_end FROM stg_pay_periods),
act AS (SELECT DISTINCT employee_id, hire_date FROM latest_emp WHERE is_active = true),
paid AS (SELECT DISTINCT employee_id, period_id FROM stg_transactions WHERE status = 'PROCESSED')
SELECT a.employee_id, c.period_id, min(c.period_end) AS period_end, min(a.hire_date) AS hire_date
FROM act a JOIN cal c ON a.hire_date IS NULL OR a.hire_date <= c.period_end
WHERE NOT EXISTS (SELECT 1 FROM paid x WHERE x.employee_id = a.employee_id AND x.period_id = c.period_id)
GROUP BY a.employee_id, c.period_id"""

ACTIVE_ROSTER_BY_COUNTRY_SQL = f"""WITH {STAGING_CTES_SQL}, {_LATEST_EMP_CTE}
SELECT country_code, department,
       count(DISTINCT CASE WHEN is_active = true THEN employee_id END) AS active_employees,
       count(DISTINCT CASE WHEN is_active = false THEN employee_id END) AS inactive_employees,
       count(DISTINCT CASE WHEN is_active IS NULL THEN employee_id END) AS unknown_employees
FROM latest_emp GROUP BY country_code, department"""

LATE_LOADED_PAYMENTS_SQL = f"""WITH {STAGING_CTES_SQL},
x AS (SELECT t.transaction_id, t.period_id, t.status, p.pay_date, t._loaded_at,
             CAST(datediff('day', p.pay_date, CAST(t._loaded_at AS DATE)) AS INTEGER) AS days_late
      FROM stg_transactions t JOIN stg_pay_periods p ON t.period_id = p.period_id)
SELECT * FROM x WHERE days_late > 7"""

_TRACKED = ", ".join(TRACKED_EMPLOYEE_COLUMNS)
_TRACKED_VALUES = ", ".join(c for c in TRACKED_EMPLOYEE_COLUMNS if c != "employee_id")

EMPLOYEE_HISTORY_SNAPSHOT_SQL = f"""WITH {STAGING_CTES_SQL},
r AS (SELECT DISTINCT {_TRACKED}, _loaded_at FROM stg_employees),
s AS (SELECT employee_id, _loaded_at,
             list(row({_TRACKED_VALUES}) ORDER BY {_TRACKED_VALUES}) AS st
      FROM r GROUP BY employee_id, _loaded_at),
c AS (SELECT employee_id, _loaded_at, st,
             lag(st) OVER (PARTITION BY employee_id ORDER BY _loaded_at) AS prev FROM s),
ch AS (SELECT employee_id, _loaded_at FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM st),
v AS (SELECT employee_id, _loaded_at AS valid_from,
             lead(_loaded_at) OVER (PARTITION BY employee_id ORDER BY _loaded_at) AS valid_to
      FROM ch)
SELECT {", ".join("r." + c for c in TRACKED_EMPLOYEE_COLUMNS)},
       v.valid_from, v.valid_to, v.valid_to IS NULL AS is_current
FROM r JOIN v ON r.employee_id = v.employee_id AND r._loaded_at = v.valid_from"""
