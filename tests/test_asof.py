"""Payments with the employee record known at the time, and column profiles."""

import re
from collections import Counter

from paymart.operators.asof import enrich_point_in_time
from paymart.operators.profile import profile_text_columns
from paymart.operators.staging import stg_employees, stg_transactions
from tests.builders import raw_employees, raw_transactions

# Made-up records: later deliveries with another department; two differing records share a stamp.
RECORDS = [
    ("E1", "2024-01-01 00:00:00", "HR"), ("E1", "2024-06-01 12:00:00", "Sales"), ("E1", "2024-06-01 12:00:00", "Legal"),
    ("E1", "2024-06-01 12:00:00", "Legal"), ("E1", "2031-01-01 00:00:00", "Finance"), ("E2", "2025-01-01 00:00:00", "HR"), (None, "2020-01-01 00:00:00", "HR"),
]
TIMES = [None, "2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-06-01 11:59:59.999999", "2024-06-01 12:00:00", "2029-05-05 01:00:00", "2030-12-31 23:59:59", "2044-01-01 00:00:00"]


def tables(spark):
    employees = stg_employees(raw_employees(spark, [(e, "A", "B", "a@x", "NG", d, "100", "true", at) for e, at, d in RECORDS]))
    pays = [(f"T{i}", e, "PP0001", "1", "0", "1", "PROCESSED", t) for e in ("E1", "E2", "E9", None) for i, t in enumerate(TIMES)]
    raw = raw_transactions(spark, [(*p[:7],) for p in pays])
    times = spark.createDataFrame([(p[0], p[7]) for p in pays], "transaction_id string, at string").distinct()
    raw = raw.drop("processed_at").join(times, "transaction_id").withColumnRenamed("at", "processed_at")
    return pays + [pays[2]], employees, stg_transactions(raw.union(raw.where("transaction_id = 'T2' AND employee_id = 'E1'")))


def test_records_in_force_match_a_scan_of_all(spark):
    pays, employees, payments = tables(spark)
    want = Counter()
    for tid, payee, *_, at in pays:
        known = {(stamp, d) for e, stamp, d in RECORDS if e == payee and payee and at and stamp <= at[:19]}
        latest = max((stamp for stamp, _ in known), default=None)
        want.update([(tid, payee, d, stamp) for stamp, d in known if stamp == latest] or [(tid, payee, None, None)])
    rows = enrich_point_in_time(payments, employees).collect()
    assert Counter((r.transaction_id, r.employee_id, r.department, r.record_loaded_at and str(r.record_loaded_at)) for r in rows) == want


def test_a_hot_payee_is_split(spark):
    """Large partitions of the join are divided: both inputs come straight from an exchange of the join's own."""
    employees = stg_employees(raw_employees(spark, [(f"E{i}", "A", "B", "a@x", "NG", "HR", "100", "true") for i in range(50)]))
    rows = spark.range(400_000).selectExpr(
        "concat('T', id) transaction_id", "if(id % 3 = 0, concat('E', id % 50), 'E1') employee_id", "'P' period_id", "1 gross_pay_usd", "1 net_pay_usd",
        "'PROCESSED' status", "make_timestamp_ntz(2025 + id % 3, 2, 1, 0, 0, 0) processed_at", "timestamp_ntz'2025-02-01 00:00:00' _loaded_at")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = enrich_point_in_time(rows.repartition(8), employees)
        assert len(joined.collect()) == 400_000
        plan = joined._jdf.queryExecution().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan


def test_profile_reads_a_table_once(spark):
    table = spark.createDataFrame([("b", None, 1), ("", "NA", 2), ("é\U0001f600", "NA", 3), ("b", "x", 4), (" na", None, 5)], "a string, b string, c int")
    found = profile_text_columns(table)
    assert {tuple(r) for r in found.collect()} == {("a", 5, 0, 1, 3, " na", "é\U0001f600", 3), ("b", 5, 2, 2, 1, "x", "x", 1)}
    assert {tuple(r) for r in profile_text_columns(table.limit(0)).collect()} == {(c, 0, 0, 0, 0, None, None, None) for c in "ab"}


def test_profile_plan_has_one_scan(spark, sf001):
    plan = profile_text_columns(spark.read.parquet(f"{sf001}/raw_transactions.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("FileScan parquet", plan)) == 1
