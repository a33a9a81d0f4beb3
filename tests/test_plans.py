"""Physical plans stay JVM-side, never pair every row, and prune the scans."""

import re

import pytest
from pyspark.sql import functions as F

from paymart import jobs
from paymart.plans.models import stage_landed
from tests.builders import raw_calendar, raw_employees, raw_transactions

HEADLINE = [
    jobs.payroll_summary_by_period_job,
    jobs.successful_payments_job,
    jobs.quality_report_job,
    jobs.top_earners_by_country_job,
    jobs.latest_transaction_versions_job,
    jobs.orphan_payments_job,
    jobs.status_breakdown_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", HEADLINE, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.status_breakdown_job(spark, sf001))
    emp_scan = [line for line in plan.splitlines() if "raw_employees" in line]
    assert emp_scan
    for line in emp_scan:
        assert "first_name" not in line and "salary_usd" not in line


def test_top_earners_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_earners_by_country_job(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name",
    ["int_payroll_enriched", "payroll_summary", "orphan_payments", "latest_employee_records",
     "employees_without_payment", "quality_report"],
)
def test_sort_merge_path_gives_the_same_rows(spark, data_root, name):
    """With broadcasts off (dimensions too large to ship), joins sort-merge with skew splits."""
    import os

    from tests.test_reference_sql import CASES
    from tests.oracle import assert_matches_sql

    data_dir = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, data_dir)
        if name == "int_payroll_enriched":
            assert "SortMergeJoin" in _plan(jobs.successful_payments_job(spark, data_dir))
        assert_matches_sql(df, sql, data_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "job",
    [jobs.employee_year_totals_job, jobs.top_earners_by_country_job, jobs.payroll_summary_by_period_job],
    ids=lambda j: j.__name__,
)
def test_payments_are_totalled_before_the_employee_join(spark, sf001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Operators print from the result down to the scans.
    assert "functions=[partial_" in plan[plan.rindex("SortMergeJoin"):]


def test_filtered_summary_reads_one_partition(spark, sf001):
    plan = _plan(jobs.payroll_summary_filtered_read_job(spark, sf001))
    assert "(period_year#" in plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]


@pytest.fixture
def large_dimensions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_payments_stream_past_hashed_employees(spark, sf001, large_dimensions):
    """A task need not sort its payments to find their employees."""
    staged = stage_landed(spark, sf001)
    for df in (staged.enriched(), staged.payee_totals()):
        assert re.search(r"ShuffledHashJoin \[employee_id#\d+\], \[_emp_key#\d+\], LeftOuter, BuildRight", _plan(df))


@pytest.mark.parametrize("job", [jobs.check_relationship_employee_job, jobs.quality_report_job])
def test_employee_rule_does_not_sort_payments(spark, sf001, large_dimensions, job):
    plan = _plan(job(spark, sf001))
    assert re.search(r"ShuffledHashJoin \[employee_id#\d+\], \[_parent_key#\d+\], LeftAnti, BuildRight", plan)
    assert "SortMergeJoin" not in plan


def test_pay_period_variance_totals_payments_once(spark, sf001, large_dimensions):
    assert _plan(jobs.pay_period_variance_job(spark, sf001)).count("raw_transactions.parquet") == 1


def test_payroll_cube_does_not_expand_payees(spark, sf001):
    expanded = [line for line in _plan(jobs.payroll_cube_job(spark, sf001)).splitlines() if "Expand " in line]
    assert expanded and not any("employee_id" in line for line in expanded)


@pytest.fixture
def one_payee(spark, tmp_path, large_dimensions):
    """Made-up landed tables in which one employee holds all payments; small tasks stay apart."""
    payments = [(f"T{i}", "E1", f"PP{i % 12 + 1:04d}", "5", "1", "4", "PROCESSED") for i in range(600)]
    raw_employees(spark, [("E1", "A", "B", "a@x", "us", "HR", "100", "true")]).write.parquet(f"{tmp_path}/raw_employees.parquet")
    raw_transactions(spark, payments).write.parquet(f"{tmp_path}/raw_transactions.parquet")
    raw_calendar(spark).write.parquet(f"{tmp_path}/raw_pay_periods.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield str(tmp_path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.int_payroll_enriched_job, "int_payroll_enriched"),
        (jobs.write_enriched_by_year_job, "enriched_by_year"),
    ],
)
def test_no_task_writes_all_payments_of_a_payee(spark, one_payee, job, table):
    job(spark, one_payee)
    files = spark.table(f"payroll.{table}").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 600 and max(r["count"] for r in files) <= 300
