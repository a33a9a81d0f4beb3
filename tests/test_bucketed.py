"""The bucketed fact equals a rebuild after every batch, and batches leave other buckets' files alone."""

import pytest

from paymart.operators.enrich import int_payroll_enriched
from paymart.plans import bucketed
from paymart.plans.models import Staged, stage
from tests.builders import raw_calendar, raw_employees, raw_transactions
from tests.compare import assert_same_rows

DB = "bucket_test"
DAYS = [f"2025-01-{d:02d} 02:00:00" for d in (1, 2, 13, 27)]


@pytest.fixture(scope="module")
def staged(spark):
    # Made-up history: an employee delivered twice (which repeats their payments), one who arrives
    # after their payments, a calendar delivered again on the last day, repeated and orphan payments.
    employees = [(f"E{i}", "A", "B", "a@x", "US", "HR", "100", "true", DAYS[0]) for i in range(20)]
    employees += [("E1", "A", "B", "a@x", "US", "Sales", "200", "true", DAYS[1]), ("E50", "C", "D", None, "NG", "HR", None, "true", DAYS[2])]
    payments = [(f"T{i}", f"E{i % 20}", "PP0001", "5", "1", "4", "PROCESSED", DAYS[i % 4]) for i in range(60)]
    payments += [("T1", "E1", "PP0001", "5", "1", "4", "PROCESSED", DAYS[0])] * 2 + [("T90", "E50", "PP0009", "5", "1", "4", "failed", DAYS[0]), ("T91", None, None, "1", "0", None, None, DAYS[1])]
    periods = raw_calendar(spark, 3, DAYS[0]).unionByName(raw_calendar(spark, 1, DAYS[3]))
    return stage({"employees": raw_employees(spark, employees), "pay_periods": periods, "transactions": raw_transactions(spark, payments)})


def rows_of(staged: Staged, condition: str) -> Staged:
    return Staged(*[r.where(condition) for r in (staged.employees, staged.periods, staged.transactions)])


def test_every_batch_equals_a_rebuild(spark, staged):
    folders = []
    for day in DAYS:
        known, batch = (rows_of(staged, f"_loaded_at {sign} timestamp_ntz'{day}'") for sign in ("<=", "="))
        stored = bucketed.apply_batch(spark, batch, known.employees, known.periods, day[:10], "daily", DB)
        assert_same_rows(stored, int_payroll_enriched(known.transactions, known.employees, known.periods))
        folders.append(set(bucketed.bucket_folders(spark, "daily", DB)))
        again = bucketed.apply_batch(spark, batch, known.employees, known.periods, day[:10], "daily", DB)
        assert set(bucketed.bucket_folders(spark, "daily", DB)) == folders[-1]
        assert_same_rows(again, stored)
    # No batch writes anew what it doesn't change: all earlier files stay.
    assert folders[0] < folders[1] < folders[2] < folders[3] and len(folders[0]) > 5


def test_a_batch_writes_only_payments_that_it_changes(spark, staged):
    first, everything = (rows_of(staged, f"_loaded_at <= timestamp_ntz'{day}'") for day in DAYS[:2])
    bucketed.apply_batch(spark, first, first.employees, first.periods, "1", "narrow", DB)
    batch = rows_of(staged, f"_loaded_at = timestamp_ntz'{DAYS[1]}'")
    bucketed.apply_batch(spark, batch, everything.employees, everything.periods, "2", "narrow", DB)
    written = spark.table(bucketed.current_version(spark, f"{DB}.narrow")).where("_written = '2'")
    earlier = written.where("_replaces").select("employee_id", "_payment").distinct().collect()
    assert {r.employee_id for r in earlier} == {"E1"}  # the one employee delivered again
    assert written.select("_payment").distinct().count() == batch.transactions.count() + len(earlier)


def test_a_stopped_batch_is_repeated(spark, staged, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    first, everything = (rows_of(staged, f"_loaded_at <= timestamp_ntz'{day}'") for day in (DAYS[0], DAYS[3]))
    rest = rows_of(staged, f"_loaded_at > timestamp_ntz'{DAYS[0]}'")
    bucketed.apply_batch(spark, first, first.employees, first.periods, "1", "halted", DB)
    before = int_payroll_enriched(first.transactions, first.employees, first.periods)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(bucketed, "switch_version", stop)
        bucketed.apply_batch(spark, rest, everything.employees, everything.periods, "2", "halted", DB)
    assert_same_rows(spark.table(f"{DB}.halted"), before)
    stored = bucketed.apply_batch(spark, rest, everything.employees, everything.periods, "2", "halted", DB)
    assert_same_rows(stored, int_payroll_enriched(everything.transactions, everything.employees, everything.periods))


@pytest.mark.parametrize("unit", ["week", "month"])
def test_a_replay_does_not_depend_on_the_batches(spark, staged, monkeypatch, unit):
    monkeypatch.setattr(bucketed, "MOST_FOLDERS", 2)  # also merge buckets that have grown by batches
    stored = bucketed.replay_history(spark, staged, f"by_{unit}", unit, DB)
    assert_same_rows(stored, int_payroll_enriched(staged.transactions, staged.employees, staged.periods))
    assert bucketed.applied_batch(spark, f"by_{unit}", DB) == {"week": "2025-01-27", "month": "2025-01-01"}[unit]
