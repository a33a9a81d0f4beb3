"""Incremental upkeep equals a full rebuild after every batch."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paymart.operators.marts import payroll_summary
from paymart.operators.versions import latest_transaction_versions
from paymart.plans import incremental
from paymart.plans.models import Staged, stage
from tests.builders import raw_calendar, raw_employees, raw_transactions
from tests.compare import assert_same_rows

D1, D2, D3, D4 = "2025-01-01 02:00:00", "2025-01-02 02:00:00", "2025-01-03 02:00:00", "2025-01-04 02:00:00"


def _landed(spark):
    # Made-up employees, calendar and payments spread over four load days, with
    # a re-delivered employee, a re-delivered calendar and a re-delivered payment.
    emp = raw_employees(
        spark,
        [
            ("E1", "Ann", "Lee", "ann@x", "US", "Engineering", "60000", "true", D1),
            ("E2", "Bo", "Obi", "bo@x", "NG", "HR", "36000", "true", D1),
            ("E1", "Ann", "Lee", "ann@x", "US", "Finance", "66000", "true", D3),
            ("E3", "Cy", "Day", "cy@x", "GB", "Sales", "48000", "false", D3),
        ],
    )
    periods = raw_calendar(spark, 4, D1).unionByName(raw_calendar(spark, 2, D4))
    txn = raw_transactions(
        spark,
        [
            ("T1", "E1", "PP0001", "5000", "1000", "4000", "PROCESSED", D1),
            ("T2", "E2", "PP0001", "3000", "600", "2400", "PROCESSED", D1),
            ("T3", "E3", "PP0002", "4000", "800", "3200", "PROCESSED", D1),
            ("T4", "E1", "PP0002", "5000", "1000", "4000", "PENDING", D2),
            ("T1", "E1", "PP0001", "5000", "1000", "4000", "FAILED", D2),
            ("T5", None, "PP0003", "10", "1", "9", "PROCESSED", D2),
            ("T6", "E2", "PP0009", "3000", "600", "2400", "PROCESSED", D3),
            ("T7", "E3", "PP0002", "4000", "800", "3200", "PROCESSED", D4),
        ],
    )
    return stage({"employees": emp, "pay_periods": periods, "transactions": txn})


def _until(staged, day):
    cut = F.to_date("_loaded_at") <= F.lit(day)
    return Staged(
        staged.employees.where(cut), staged.periods.where(cut), staged.transactions.where(cut)
    )


def test_enriched_and_summary_match_rebuild_after_every_batch(spark):
    staged = _landed(spark)
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    lo = None
    for day in days:
        stored = incremental.apply_enrich_batch(
            spark, staged, lo, day, "inc_enriched", "inc_summary", database="inc_test"
        )
        rebuilt = _until(staged, day).enriched()
        assert_same_rows(stored, rebuilt)
        summary = spark.table("inc_test.inc_summary")
        assert_same_rows(summary, payroll_summary(rebuilt))
        lo = day
    # Re-running the last batch changes nothing.
    again = incremental.apply_enrich_batch(
        spark, staged, days[-2], days[-1], "inc_enriched", "inc_summary", database="inc_test"
    )
    assert_same_rows(again, staged.enriched())
    assert_same_rows(spark.table("inc_test.inc_summary"), payroll_summary(staged.enriched()))


def test_upsert_equals_latest_versions_and_is_idempotent(spark):
    txn = _landed(spark).transactions
    cut = F.lit("2025-01-02 00:00:00").cast("timestamp_ntz")
    first, rest = txn.where(F.col("_loaded_at") < cut), txn.where(F.col("_loaded_at") >= cut)
    incremental.upsert_transactions(spark, first, "cur", "inc_test")
    merged = incremental.upsert_transactions(spark, rest, "cur", "inc_test")
    assert_same_rows(merged, latest_transaction_versions(txn))
    again = incremental.upsert_transactions(spark, rest, "cur", "inc_test")
    assert_same_rows(again, latest_transaction_versions(txn))


def test_watermark_never_returns_a_row_twice(spark):
    txn = _landed(spark).transactions
    first = incremental.incremental_load_since(spark, txn, "wm_test", "2025-01-02 00:00:00", "inc_test")
    assert first.count() == 5
    second = incremental.incremental_load_since(spark, txn, "wm_test", "2025-01-02 00:00:00", "inc_test")
    assert second.count() == 0


def test_upsert_rewrites_only_touched_months(spark):
    from tests.builders import raw_transactions
    from paymart.operators.staging import stg_transactions

    old = stg_transactions(
        raw_transactions(
            spark,
            [
                ("A1", "E1", "PP0001", "10", "1", "9", "PENDING", "2024-01-05 02:00:00"),
                ("B1", "E1", "PP0002", "10", "1", "9", "PROCESSED", "2024-02-05 02:00:00"),
            ],
        )
    )
    incremental.reset_current_table(spark, "months", "inc_test")
    incremental.upsert_transactions(spark, old, "months", "inc_test")

    def locations():
        return incremental.current_month_folders(spark, "months", "inc_test")

    before = locations()
    update = stg_transactions(
        raw_transactions(
            spark, [("A1", "E1", "PP0001", "10", "1", "9", "PROCESSED", "2024-03-05 02:00:00")]
        )
    )
    merged = incremental.upsert_transactions(spark, update, "months", "inc_test")
    after = locations()
    assert after["2024-02"] == before["2024-02"]
    assert "2024-01" not in after
    assert sorted((r.transaction_id, r.status) for r in merged.collect()) == [
        ("A1", "PROCESSED"), ("B1", "PROCESSED")]
    months = incremental.current_transactions_months(spark, "months", "inc_test").collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in months) == [("2024-02-01", 1, 1), ("2024-03-01", 1, 1)]


class Stopped(Exception):
    pass


def _stop(*args, **kwargs):
    raise Stopped


def test_stopped_merge_leaves_the_table_whole(spark, monkeypatch):
    txn = _landed(spark).transactions
    cut = F.lit("2025-01-02 00:00:00").cast("timestamp_ntz")
    first, rest = txn.where(F.col("_loaded_at") < cut), txn.where(F.col("_loaded_at") >= cut)
    incremental.upsert_transactions(spark, first, "stopped", "inc_test")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(incremental, "switch_version", _stop)
        incremental.upsert_transactions(spark, rest, "stopped", "inc_test")
    now = incremental.current_transactions(spark, "stopped", "inc_test")
    assert_same_rows(now, latest_transaction_versions(first))
    merged = incremental.upsert_transactions(spark, rest, "stopped", "inc_test")
    assert_same_rows(merged, latest_transaction_versions(txn))


def test_summary_is_whole_after_a_stop_behind_the_fact(spark, monkeypatch):
    """The employee moves, so the old department's group must go, although the stop
    came when the fact no longer showed it."""
    emp = raw_employees(
        spark,
        [
            ("E1", "Ann", "Lee", "ann@x", "US", "HR", "60000", "true", "2025-01-01 00:00:00"),
        ],
    )
    moved = raw_employees(
        spark,
        [
            ("E1", "Ann", "Lee", "ann@x", "US", "Legal", "60000", "true", "2025-01-02 00:00:00"),
        ],
    )
    pay = raw_transactions(spark, [("T1", "E1", "PP0001", "10", "1", "9", "PROCESSED")])
    before = stage({"employees": emp, "pay_periods": raw_calendar(spark), "transactions": pay})
    after = stage({"employees": moved, "pay_periods": raw_calendar(spark), "transactions": pay})
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    names = ("stop_enriched", "stop_summary", "inc_test")
    incremental.apply_enrich_batch(spark, before, None, day1, *names)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(incremental, "_refresh_summary_groups", _stop)
        incremental.apply_enrich_batch(spark, after, day1, day2, *names)
    incremental.apply_enrich_batch(spark, after, day1, day2, *names)
    assert_same_rows(spark.table("inc_test.stop_summary"), payroll_summary(after.enriched()))


def test_an_unreadable_watermark_is_no_first_run(spark):
    from paymart.session import checkpoint_dir

    assert incremental.read_watermark(spark, "never_stored", "start") == "start"
    spark.createDataFrame([("x",)], "value string").write.text(f"{checkpoint_dir(spark)}/paymart/watermarks/damaged")
    with pytest.raises((PySparkException, Py4JJavaError)):
        incremental.read_watermark(spark, "damaged", "start")
