"""The daily run: re-runs, restarts after a stop, quarantine and mart agreement."""

from pyspark.sql import functions as F

from paymart.operators import quality
from paymart.plans import refresh
from paymart.plans.models import stage
from paymart.sources.catalog import publish_table
from tests.builders import handworked
from tests.compare import assert_same_rows

T = "2026-05-01 02:00:00"
TABLES = ["int_payroll_enriched", "payroll_summary", "country_totals", "quality_report"]


def _landed(spark):
    raw = handworked(spark)
    return {k: v.drop("_loaded_at") for k, v in raw.items()}


def _snapshot(spark, db):
    return {t: spark.table(f"{db}.{t}") for t in TABLES} | {
        f"raw_{t}": spark.table(f"{db}_raw.{t}") for t in ("employees", "pay_periods", "transactions")
    }


def test_rerun_gives_the_same_tables(spark):
    first = refresh.refresh_warehouse(spark, _landed(spark), T, False, "rr_raw", "rr").collect()
    before = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in _snapshot(spark, "rr").items()}
    second = refresh.refresh_warehouse(spark, _landed(spark), T, False, "rr_raw", "rr").collect()
    after = {k: sorted(map(tuple, v.collect()), key=repr) for k, v in _snapshot(spark, "rr").items()}
    assert sorted(first) == sorted(second)
    assert before == after
    assert all(r._loaded_at.isoformat(sep=" ") == T for r in spark.table("rr_raw.employees").collect())


def test_restart_after_a_stop_inside_a_replacement(spark):
    clean = refresh.refresh_warehouse(spark, _landed(spark), T, False, "ok_raw", "ok")
    want = {k: v for k, v in _snapshot(spark, "ok").items()}
    # First attempt: raw tables loaded, then the enriched replacement dies mid-write.
    from paymart.sources.loads import load_staging

    load_staging(spark, _landed(spark), T, "rs_raw")
    staged = refresh.publish_staging_views(spark, "rs_raw", "rs")
    broken = staged.enriched().withColumn("status", F.raise_error(F.lit("stopped")))
    try:
        publish_table(broken, "int_payroll_enriched", "rs")
    except Exception:  # the stop we simulate
        pass
    report = refresh.refresh_warehouse(spark, _landed(spark), T, False, "rs_raw", "rs")
    assert_same_rows(report, clean)
    got = _snapshot(spark, "rs")
    for name, df in want.items():
        assert_same_rows(got[name], df)


def test_strict_run_fails_after_publishing_marts(spark):
    import pytest

    with pytest.raises(refresh.QualityRulesFailed):
        refresh.refresh_warehouse(spark, _landed(spark), T, True, "st_raw", "st")
    assert spark.table("st.payroll_summary").count() == 3


def test_empty_input_loads_nothing(spark):
    import pytest

    landed = _landed(spark)
    landed["pay_periods"] = landed["pay_periods"].limit(0)
    with pytest.raises(refresh.AuditFailed):
        refresh.refresh_warehouse(spark, landed, T, False, "empty_raw", "empty")
    assert not spark.catalog.databaseExists("empty_raw")


def test_quarantine_splits_every_row_once(spark):
    staged = stage(handworked(spark))
    tagged = quality.tag_bad_transactions(staged.transactions, staged.employees, staged.periods)
    clean, bad = quality.split_quarantine(tagged)
    assert clean.count() + bad.count() == staged.transactions.count()
    reasons = {r.transaction_id: r.reasons for r in bad.collect() if r.transaction_id != "T6"}
    assert reasons["T3"] == ["null_net"]
    assert reasons["T4"] == ["unknown_employee"]
    assert reasons["T5"] == ["unknown_period"]
    assert reasons["T2"] == ["unbalanced"]
    assert reasons["T7"] == ["bad_status"]
    assert "T1" not in reasons
    t6 = sorted(tuple(r.reasons) for r in bad.where("transaction_id = 'T6'").collect())
    assert t6 == [("bad_status", "null_employee", "repeated_id"), ("repeated_id",)]


def test_marts_reconcile_on_every_country_and_year(spark, sf01):
    from paymart import jobs

    result = jobs.reconcile_marts_job(spark, sf01)
    assert result.count() > 0
    assert result.where(~F.col("matches")).count() == 0


def test_views_read_the_current_raw_tables(spark):
    from paymart.sources.loads import load_staging

    landed = _landed(spark)
    load_staging(spark, landed, T, "vw_raw")
    refresh.publish_staging_views(spark, "vw_raw", "vw")
    assert spark.table("vw.stg_transactions").count() == 8
    landed["transactions"] = landed["transactions"].where("transaction_id <> 'T1'")
    load_staging(spark, landed, T, "vw_raw")
    assert spark.table("vw.stg_transactions").count() == 7


def test_enriched_keeps_payment_count_when_dimension_keys_are_unique(spark, sf01):
    from paymart.operators.enrich import int_payroll_enriched
    from paymart.operators.risk import one_row_per_period
    from paymart.operators.versions import latest_employee_records
    from paymart.plans.models import stage_landed

    s = stage_landed(spark, sf01)
    employees = latest_employee_records(s.employees)
    assert employees.count() == employees.select("employee_id").distinct().count()
    enriched = int_payroll_enriched(s.transactions, employees, one_row_per_period(s.periods))
    assert enriched.count() == s.transactions.count()


def test_quarantine_tables_from_one_write(spark, sf001):
    from paymart.plans.quarantine import publish_quarantine
    from paymart.plans.models import stage_landed

    s = stage_landed(spark, sf001)
    tagged = quality.tag_bad_transactions(s.transactions, s.employees, s.periods)
    clean, bad = publish_quarantine(tagged, "q_clean", "q_bad", "q_test")
    want_clean, want_bad = quality.split_quarantine(tagged)
    assert clean.columns == want_clean.columns and bad.columns == want_bad.columns
    assert_same_rows(clean, want_clean)
    assert_same_rows(bad, want_bad)
    assert clean.count() + bad.count() == s.transactions.count()


def test_declared_tables_survive_a_new_catalog_and_changed_columns(spark):
    from paymart.schemas import RAW_SCHEMAS
    from paymart.sources.loads import declare_staging, full_refresh_load

    declare_staging(spark, "used_wh")
    for name in RAW_SCHEMAS:  # what a later session with an empty catalog finds
        spark.sql(f"DROP VIEW used_wh.{name}")
    declare_staging(spark, "used_wh")
    changed = spark.createDataFrame([("a", 1), ("b", 2)], "other string, more int")
    assert full_refresh_load(changed, "employees", "used_wh") == 2
    assert sorted(map(tuple, spark.table("used_wh.employees").collect())) == [("a", 1), ("b", 2)]


def test_partitioned_table_without_rows(spark):
    empty = spark.createDataFrame([], "id int, year int")
    assert publish_table(empty, "no_rows", "used_wh", partition_by=["year"]).count() == 0
