"""Edge cases of casts, loads, audits and pay rules."""

import datetime as dt
import os
import time
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paymart.functions import to_money
from paymart.operators.enrich import attach_employee
from paymart.operators.marts import country_totals, payroll_summary
from paymart.operators.payrules import assign_currency, gross_to_net, pay_calendar
from paymart.operators.quality import check_unique
from paymart.operators.staging import stg_employees
from paymart.plans.models import stage
from paymart.sources.landing import landing_audit, landing_completeness, list_files
from paymart.sources.loads import full_refresh_load, stamp_load
from tests.builders import handworked, raw_employees


def test_money_cast_rounds_half_away_and_fails_on_overflow(spark):
    df = spark.createDataFrame([("1.005",), ("-0.125",)], "v string")
    assert [r[0] for r in df.select(to_money("v")).collect()] == [D("1.01"), D("-0.13")]
    bad = spark.createDataFrame([("1e10",)], "v string")
    with pytest.raises(Exception):
        bad.select(to_money("v")).collect()


def test_bad_date_fails_the_job(spark):
    emp = raw_employees(spark, [("E1", "A", "B", "a@x", "US", "HR", "1", "true")])
    emp = emp.withColumn("hire_date", F.lit("not a date"))
    with pytest.raises(Exception):
        stg_employees(emp).collect()


def test_landing_audit_size_gate(spark):
    base = "landing/src=S0000001/dt=2026-01-01/"
    listing = spark.createDataFrame(
        [
            (base + "employees.csv", 0, dt.datetime(2026, 1, 1)),
            (base + "pay_periods.csv", 99, dt.datetime(2026, 1, 1)),
            (base + "transactions.csv", 100, dt.datetime(2026, 1, 1)),
            (base + "transactions.csv", 100, dt.datetime(2026, 1, 1)),
            ("landing/src=S0000002/dt=2026-01-01/employees.csv", 500, dt.datetime(2026, 1, 1)),
            ("landing/src=S0000002/dt=2026-01-01/notes.txt", 5, dt.datetime(2026, 1, 1)),
        ],
        "path string, size_bytes bigint, modified_at timestamp_ntz",
    )
    got = {r.path: (r.size_bytes, r.verdict) for r in landing_audit(listing).collect()}
    assert got[base + "employees.csv"] == (0, "too_small")
    assert got[base + "pay_periods.csv"] == (99, "too_small")
    assert got[base + "transactions.csv"] == (100, "ok")
    assert got["landing/src=S0000002/dt=2026-01-01/pay_periods.csv"] == (None, "missing")
    assert len(got) == 6
    ready = {(r.source, r.files_ok, r.files_missing, r.files_too_small, r.ready)
             for r in landing_completeness(listing).collect()}
    assert ready == {("S0000001", 1, 0, 2, False), ("S0000002", 1, 2, 0, False)}


def test_list_files_keeps_empty_files(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, size in (("employees.csv", 0), ("pay_periods.csv", 99), ("transactions.csv", 150)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("x" * size)
    sizes = {os.path.basename(r.path): r.size_bytes for r in list_files(spark, folder).collect()}
    assert sizes == {"employees.csv": 0, "pay_periods.csv": 99, "transactions.csv": 150}


def test_refresh_from_landing_refuses_a_bad_delivery(spark):
    from paymart.plans.refresh import AuditFailed, refresh_from_landing

    folder = tempfile.mkdtemp(prefix="delivery-")
    with open(os.path.join(folder, "employees.csv"), "w") as fh:
        fh.write("employee_id\n" + "E1\n" * 60)
    with pytest.raises(AuditFailed):
        refresh_from_landing(spark, folder, "2026-05-01 02:00:00", database="refused_db")
    assert not spark.catalog.databaseExists("refused_db")


def test_gross_to_net_half_even_and_currency(spark):
    emp = stg_employees(
        raw_employees(
            spark,
            [
                ("E1", "A", "B", "a@x", "DE", "HR", "20000.10", "true"),
                ("E2", "C", "D", "c@x", "XX", "HR", "20000.22", "true"),
                ("E3", "E", "F", "e@x", None, "HR", None, "true"),
            ],
        )
    )
    runs = spark.createDataFrame(
        [("R1", "E1", "PP0001", D("0.15")), ("R2", "E2", "PP0001", D("0.30")),
         ("R3", "E3", "PP0001", D("0.20")), ("R4", "E9", "PP0001", D("0.20")),
         ("R5", None, "PP0001", D("0.20"))],
        "transaction_id string, employee_id string, period_id string, deduction_rate decimal(3,2)",
    )
    got = {r.transaction_id: r for r in gross_to_net(runs, emp).collect()}
    assert set(got) == {"R1", "R2", "R3"}
    assert got["R1"].gross_pay_usd == D("1666.68") and got["R2"].gross_pay_usd == D("1666.68")
    assert got["R1"].deductions_usd == D("250.00")
    assert got["R2"].deductions_usd == D("500.00")
    for r in got.values():
        if r.gross_pay_usd is not None:
            assert r.gross_pay_usd == r.deductions_usd + r.net_pay_usd
    assert got["R3"].gross_pay_usd is None and got["R3"].net_pay_usd is None
    assert (got["R1"].currency_code, got["R2"].currency_code, got["R3"].currency_code) == (
        "EUR", "USD", "USD")
    labels = {r.employee_id: r.currency_code for r in assign_currency(emp).collect()}
    assert labels == {"E1": "EUR", "E2": "USD", "E3": "USD"}


def test_attach_employee_repeated_key_multiplies(spark):
    raw = handworked(spark)
    dup = raw["employees"].where("employee_id = 'E1'")
    raw["employees"] = raw["employees"].unionByName(dup)
    staged = stage(raw)
    assert attach_employee(staged.transactions, staged.employees).count() == 11
    assert check_unique(staged.employees, "employee_id").count() == 1


def test_marts_without_successful_payments_are_empty(spark):
    raw = handworked(spark)
    raw["transactions"] = raw["transactions"].withColumn("status", F.lit("PENDING"))
    enriched = stage(raw).enriched()
    for mart in (payroll_summary(enriched), country_totals(enriched)):
        assert mart.count() == 0
        assert mart.columns


def test_pay_calendar_months(spark):
    cal = pay_calendar(spark).collect()
    assert [r.period_month for r in cal] == [1, 1, 3, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert (str(cal[0].period_start), str(cal[0].period_end), str(cal[0].pay_date)) == (
        "2024-01-01", "2024-01-30", "2024-02-04")
    assert (str(cal[-1].period_end), str(cal[-1].pay_date)) == ("2024-12-25", "2024-12-30")


def test_stamp_load_is_one_value(spark):
    emp = raw_employees(spark, [("E1", "A", "B", "a@x", "US", "HR", "1", "true")] * 3)
    stamped = stamp_load(emp.repartition(3), "2026-05-01 02:00:00")
    assert stamped.select("_loaded_at").distinct().count() == 1
    assert stamped.schema["_loaded_at"].dataType.simpleString() == "timestamp_ntz"


def test_full_refresh_load_replaces_and_survives_failure(spark):
    seven = spark.range(7).selectExpr("cast(id as string) as a")
    three = spark.range(3).selectExpr("cast(id as string) as a", "id as b")
    assert full_refresh_load(seven, "boundary_target", "boundary_db") == 7
    assert spark.table("boundary_db.boundary_target").count() == 7
    assert full_refresh_load(three, "boundary_target", "boundary_db") == 3
    assert spark.table("boundary_db.boundary_target").columns == ["a", "b"]
    broken = three.withColumn("b", F.raise_error(F.lit("source lost")))
    with pytest.raises(Exception):
        full_refresh_load(broken, "boundary_target", "boundary_db")
    assert spark.table("boundary_db.boundary_target").count() == 3


def _write(folder, name, header, rows):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_refresh_from_landing_end_to_end(spark):
    from paymart.plans.refresh import QualityRulesFailed, refresh_from_landing

    # Made-up delivery: two employees, two periods, three payments (one orphan).
    folder = tempfile.mkdtemp(prefix="delivery-")
    _write(folder, "employees.csv",
           ["employee_id", "first_name", "last_name", "email", "country_code", "department",
            "hire_date", "salary_usd", "is_active", "created_at"],
           [["E1", "Ann", "Lee", "ann@x.test", "us", "HR", "2020-01-01", "60000", "True",
             "2020-01-01T09:00:00"],
            ["E2", "Bo", "Obi", "bo@x.test", "NG", "Sales", "2021-02-01", "36000", "False",
             "2021-02-01 09:00:00"]])
    _write(folder, "pay_periods.csv",
           ["period_id", "period_start", "period_end", "pay_date", "period_year", "period_month"],
           [["PP0001", "2024-01-01", "2024-01-30", "2024-02-04", "2024", "1"],
            ["PP0002", "2024-01-31", "2024-02-29", "2024-03-05", "2024", "1"]])
    _write(folder, "transactions.csv",
           ["transaction_id", "employee_id", "period_id", "gross_pay_usd", "deductions_usd",
            "net_pay_usd", "currency_code", "status", "processed_at"],
           [["T1", "E1", "PP0001", "5000", "1000", "4000", "USD", "PROCESSED", "2024-02-04T10:00:00"],
            ["T2", "E2", "PP0002", "3000", "600", "2400", "ngn", "processed", "2024-03-05T10:00:00"],
            ["T3", "E9", "PP0002", "100", "20", "80", "USD", "PENDING", "2024-03-05T10:00:00"]])
    report = refresh_from_landing(
        spark, folder, "2026-05-01 02:00:00", strict=False,
        raw_database="landing_raw", database="landing_models",
    )
    failures = {(r.model, r.column_name, r.rule): r.failures for r in report.collect()}
    assert len(failures) == 13
    assert failures[("stg_transactions", "employee_id", "relationships")] == 1
    assert sum(failures.values()) == 1
    summary = spark.table("landing_models.payroll_summary").collect()
    assert sorted((r.country_code, r.transaction_count) for r in summary) == [("NG", 1), ("US", 1)]
    with pytest.raises(QualityRulesFailed):
        refresh_from_landing(spark, folder, "2026-05-01 02:00:00", strict=True,
                             raw_database="landing_raw", database="landing_models")
    assert spark.table("landing_models.country_totals").count() == 2


def test_republishing_a_table_switches_its_location_in_place(spark):
    from paymart.sources.catalog import publish_table

    df = spark.range(5).selectExpr("id", "count(1) over () as n")
    publish_table(df, "in_place", "switch_db")
    created = spark.sql("DESCRIBE TABLE EXTENDED switch_db.in_place").where(
        "col_name = 'Created Time'").first()[1]
    time.sleep(1.5)  # a re-created entry would show a later creation time
    publish_table(df.where("id < 3"), "in_place", "switch_db")
    again = spark.sql("DESCRIBE TABLE EXTENDED switch_db.in_place").where(
        "col_name = 'Created Time'").first()[1]
    assert created == again
    assert spark.table("switch_db.in_place").count() == 3


def test_switch_words_are_booleans(spark):
    from paymart.functions import to_bool

    words = ["on", "OFF", " On ", "true", "False", "t", "no", "1", None]
    found = spark.createDataFrame([(w,) for w in words], "w string").select(to_bool("w")).collect()
    assert [r[0] for r in found] == [True, False, True, True, False, True, False, True, None]
