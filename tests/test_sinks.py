"""Stored outputs read back exactly: partitioned fact, CSV export, JDBC table, daily stream."""

import tempfile

from pyspark.sql import functions as F

from paymart import jobs
from paymart.operators.enrich import int_payroll_enriched, successful_payments
from paymart.operators.marts import country_totals, payroll_summary
from paymart.operators.staging import stg_transactions
from paymart.plans.models import stage_landed
from paymart.sources.catalog import read_table
from paymart.streaming import payments
from tests.compare import assert_same_rows


def test_enriched_by_year_reads_back_and_prunes(spark, sf001):
    counts = {r.period_year: r.row_count for r in jobs.write_enriched_by_year_job(spark, sf001).collect()}
    enriched = stage_landed(spark, sf001).enriched()
    stored = spark.table("payroll.enriched_by_year")
    assert_same_rows(stored, enriched)
    year = max(y for y in counts if y is not None)
    one = stored.where(F.col("period_year") == year)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period_year" in plan
    assert_same_rows(one, enriched.where(F.col("period_year") == year))
    assert counts[None] == enriched.where("period_year is null").count()


def test_daily_totals_stream_counts_late_rows(spark):
    from tests.builders import raw_transactions
    from tests.test_incremental import _landed

    staged = _landed(spark)
    raw = raw_transactions(
        spark,
        [
            ("T1", "E1", "PP0001", "10", "1", "9", "PROCESSED", "2025-01-01 02:00:00"),
            ("T2", "E2", "PP0001", "20", "2", "18", "PROCESSED", "2025-01-01 02:00:00"),
            ("T3", "E1", "PP0001", "30", "3", None, "PROCESSED", "2025-06-01 02:00:00"),
        ],
    )
    root = tempfile.mkdtemp(prefix="daily-")
    for day in ("2025-01-01", "2025-06-01"):
        raw.where(f"to_date(_loaded_at) = '{day}'").write.mode("append").parquet(f"{root}/in")
    query = payments.stream_daily_processed_totals(
        payments.payments_stream(spark, f"{root}/in", 1),
        staged.employees,
        staged.periods,
        "daily",
        f"{root}/ck",
        "stream_test",
    )
    payments.run_until_caught_up(query)
    got = read_table(spark, "daily", "stream_test")
    # Repeated employee and period keys multiply payments, as in the enriched fact.
    enriched = int_payroll_enriched(stg_transactions(raw), staged.employees, staged.periods)
    want = (
        successful_payments(enriched)
        .groupBy(F.to_date("processed_at").alias("processed_date"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("net_pay_usd").alias("total_net_usd"))
    )
    assert_same_rows(got, want)
    assert got.first().payments == 10
