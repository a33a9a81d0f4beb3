"""Small landed tables built by the tests themselves.

All names, emails and amounts here are made up for the tests.
"""

from __future__ import annotations

from paymart.schemas import RAW_EMPLOYEES, RAW_PAY_PERIODS, RAW_TRANSACTIONS

STAMP = "2025-01-01 00:00:00"


def raw_employees(spark, rows, stamp=STAMP):
    """rows: (id, first, last, email, country, department, salary, active[, stamp])."""
    data = []
    for r in rows:
        eid, first, last, email, country, dept, salary, active = r[:8]
        at = r[8] if len(r) > 8 else stamp
        data.append(
            (eid, first, last, email, country, dept, "2020-01-01", salary, active,
             "2020-01-01T09:00:00", at)
        )
    df = spark.createDataFrame(data, _text_schema(RAW_EMPLOYEES))
    return df.withColumn("_loaded_at", df["_loaded_at"].cast("timestamp_ntz"))


def raw_calendar(spark, n=12, stamp=STAMP):
    """The default 30-day calendar from 2024-01-01 as landed text."""
    import datetime as dt

    start = dt.date(2024, 1, 1)
    data = []
    for i in range(n):
        s = start + dt.timedelta(days=30 * i)
        e = s + dt.timedelta(days=29)
        p = e + dt.timedelta(days=5)
        data.append((f"PP{i + 1:04d}", str(s), str(e), str(p), str(s.year), str(s.month), stamp))
    df = spark.createDataFrame(data, _text_schema(RAW_PAY_PERIODS))
    return df.withColumn("_loaded_at", df["_loaded_at"].cast("timestamp_ntz"))


def raw_transactions(spark, rows, stamp=STAMP):
    """rows: (id, employee, period, gross, deductions, net, status[, stamp])."""
    data = []
    for r in rows:
        tid, eid, pid, gross, ded, net, status = r[:7]
        at = r[7] if len(r) > 7 else stamp
        data.append((tid, eid, pid, gross, ded, net, "NGN", status, "2024-02-01 10:00:00", at))
    df = spark.createDataFrame(data, _text_schema(RAW_TRANSACTIONS))
    return df.withColumn("_loaded_at", df["_loaded_at"].cast("timestamp_ntz"))


def _text_schema(schema):
    return ", ".join(f"{f.name} string" for f in schema.fields)


def handworked(spark):
    """The hand-worked case: dirty employees and payments over the default calendar."""
    emp = raw_employees(
        spark,
        [
            ("E1", "Ada", "Obi", "ADA@X.COM", "ng", "Finance", "60000", "true"),
            ("E2", "Bo", None, "ada@x.com", "NG", "Finance", "36000", "false"),
            ("E3", "Cy", "Lee", None, "xx", "HR", None, "true"),
            (None, "Di", "Fox", "di@x.com", "US", "HR", "50000", "true"),
        ],
    )
    txn = raw_transactions(
        spark,
        [
            ("T1", "E1", "PP0001", "5000", "1000", "4000", "processed"),
            ("T2", "E1", "PP0002", "5000", "1000", "3900", "PROCESSED"),
            ("T3", "E2", "PP0001", "3000", "600", None, "PROCESSED"),
            ("T4", "E9", "PP0003", "100", "20", "80", "PROCESSED"),
            ("T5", "E3", "PP0099", "200", "50", "150", "PROCESSED"),
            ("T6", "E1", "PP0003", "5000", "1000", "4000", "FAILED"),
            ("T6", None, "PP0003", "10", "1", "9", None),
            ("T7", "E2", "PP0003", "3000", "600", "2400", "reversed"),
            (None, "E1", "PP0001", "1", "0", "1", "PROCESSED"),
        ],
    )
    return {"employees": emp, "pay_periods": raw_calendar(spark), "transactions": txn}
