"""Streams stopped and restarted end where one uninterrupted batch run would."""

import tempfile

from paymart.operators.enrich import int_payroll_enriched
from paymart.operators.marts import country_totals
from paymart.operators.staging import stg_transactions
from paymart.operators.versions import latest_transaction_versions
from paymart.plans.incremental import current_transactions
from paymart.sources.catalog import read_table
from paymart.streaming import payments
from tests.builders import raw_transactions
from tests.compare import assert_same_rows
from tests.test_incremental import _landed


def _raw(spark):
    return raw_transactions(
        spark,
        [
            ("T1", "E1", "PP0001", "5000", "1000", "4000", "PROCESSED", "2025-01-01 02:00:00"),
            ("T2", "E2", "PP0001", "3000", "600", None, "PROCESSED", "2025-01-01 02:00:00"),
            ("T3", "E9", "PP0002", "4000", "800", "3200", "PROCESSED", "2025-01-02 02:00:00"),
            ("T1", "E1", "PP0001", "5000", "1000", "4000", "FAILED", "2025-01-03 02:00:00"),
            ("T4", "E1", "PP0003", "5000", "1000", "4000", "PROCESSED", "2025-01-04 02:00:00"),
            ("T5", None, "PP0003", "10", "1", "9", "processed", "2025-01-04 02:00:00"),
        ],
    )


def _deliver(raw, folder, day):
    raw.where(f"to_date(_loaded_at) = '{day}'").coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_parts(spark, start):
    raw = _raw(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    src = f"{root}/landing"
    for day in ("2025-01-01", "2025-01-02"):
        _deliver(raw, src, day)
    payments.run_until_caught_up(start(payments.payments_stream(spark, src, 1), root))
    for day in ("2025-01-03", "2025-01-04"):
        _deliver(raw, src, day)
    payments.run_until_caught_up(start(payments.payments_stream(spark, src, 1), root))
    return root, raw


def test_enriched_stream_restart(spark):
    staged = _landed(spark)

    def start(stream, root):
        return payments.stream_enriched_transactions(
            stream, staged.employees, staged.periods, f"{root}/out", f"{root}/ck"
        )

    root, raw = _run_in_two_parts(spark, start)
    want = int_payroll_enriched(stg_transactions(raw), staged.employees, staged.periods)
    assert_same_rows(spark.read.parquet(f"{root}/out"), want)


def test_country_totals_stream_restart(spark):
    staged = _landed(spark)

    def start(stream, root):
        return payments.stream_country_totals(
            stream, staged.employees, staged.periods, "s_totals", f"{root}/ck", "stream_test"
        )

    _, raw = _run_in_two_parts(spark, start)
    want = country_totals(int_payroll_enriched(stg_transactions(raw), staged.employees, staged.periods))
    assert_same_rows(read_table(spark, "s_totals", "stream_test"), want)


def test_upsert_stream_restart(spark):
    def start(stream, root):
        return payments.stream_upsert_transactions(stream, "s_current", f"{root}/ck", "stream_test")

    _, raw = _run_in_two_parts(spark, start)
    want = latest_transaction_versions(stg_transactions(raw))
    assert_same_rows(current_transactions(spark, "s_current", "stream_test"), want)
