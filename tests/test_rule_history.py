"""The rules' stored counts give, after every batch, what the full report gives over all rows so far."""

import pytest

from paymart.operators.quality import quality_report
from paymart.operators.staging import stg_employees, stg_transactions
from paymart.plans import rule_history as history
from paymart.sources.catalog import stored_batches
from tests.builders import raw_employees, raw_transactions
from tests.compare import assert_same_rows, rows

DB = "rules_test"
MONTHS = ["2025-01-31 23:59:59", "2025-02-01 00:00:00", "2025-04-10 02:00:00", "2025-05-01 02:00:00"]


@pytest.fixture(scope="module")
def landed(spark):
    # Made-up rows: ids and emails repeated within a month and across months, an employee who
    # arrives after their payments, unknown codes that come again, nulls, a month of only null keys.
    first, second, third, last = MONTHS
    employees = [
        ("E1", "A", "B", "a@x", "us", "HR", "100", "true", first),
        ("E2", "A", "B", "A@X", "xx", "HR", None, "true", second),
        ("E3", "A", "B", None, "XX", "HR", "1", "true", third),
        ("E1", "A", "B", "a@x", None, "HR", "100", "true", third),
        (None, "A", "B", "z@x", "US", "HR", "100", "true", last),
    ]
    payments = [
        ("T1", "E3", "PP0001", "5", "1", "4", "PROCESSED", first),
        ("T1", "E3", "PP0001", "5", "1", "4", "PROCESSED", first),
        ("T2", "E3", "PP0001", "5", "1", None, "held", first),
        ("T3", None, "PP0001", "5", "1", "4", None, first),
        ("T3", "E9", "PP0001", "5", "1", "4", "HELD", second),
        ("T1", "E9", "PP0001", "5", "1", "4", "lost", third),
        ("NA", "E1", "PP0001", "5", "1", "4", "PENDING", last),
    ]
    return raw_employees(spark, employees), raw_transactions(spark, payments)


def report_until(landed, condition):
    employees, payments = (rows.where(condition) for rows in landed)
    return quality_report(stg_employees(employees), stg_transactions(payments))


def test_every_month_equals_the_full_report(spark, landed):
    found = history.replay_rules(*landed, "monthly", DB)
    assert found.count() == 13 * len(MONTHS)
    before = {}
    for stamp in MONTHS:
        month = found.where(f"load_month = trunc('{stamp}', 'MM')")
        assert_same_rows(month.drop("load_month", "new_failures"), report_until(landed, f"_loaded_at <= timestamp_ntz'{stamp}'"))
        now = {(r.model, r.column_name, r.rule): r for r in month.collect()}
        assert all(r.new_failures == r.failures - before.get(key, 0) for key, r in now.items())
        before = {key: r.failures for key, r in now.items()}
    mended = found.where("rule = 'relationships' and new_failures < 0")
    assert [r.new_failures for r in mended.collect()] == [-2]  # three payments find E3, one more names E9


def test_a_batch_counts_once(spark, landed):
    employees, payments = stg_employees(landed[0]), stg_transactions(landed[1])
    history.apply_rule_batch(employees, payments, "2", "repeated", DB)
    once = rows(history.rule_history(spark, "repeated", DB))
    history.apply_rule_batch(employees, payments, "2", "repeated", DB)
    history.apply_rule_batch(employees, payments, "1", "repeated", DB)
    assert rows(history.rule_history(spark, "repeated", DB)) == once
    assert stored_batches(spark, "repeated", DB) == ["2"]


def test_empty_tables(spark, landed):
    employees, payments = (rows.limit(0) for rows in landed)
    history.apply_rule_batch(stg_employees(employees), stg_transactions(payments), "1", "empty", DB)
    found = history.rule_history(spark, "empty", DB).collect()
    assert len(found) == 13 and all(r.passed and r.new_failures == 0 for r in found)


def test_earlier_counts_are_not_shuffled(spark, landed, monkeypatch):
    employees, payments = stg_employees(landed[0]), stg_transactions(landed[1])
    history.apply_rule_batch(employees, payments, "1", "dealt", DB)
    plans = []
    monkeypatch.setattr(history, "append_batch", lambda df, *args, **kwargs: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    history.apply_rule_batch(employees, payments, "2", "dealt", DB)
    assert "ShuffledHashJoin" in plans[0] and "Bucketed: true" in plans[0]
