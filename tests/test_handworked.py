"""The hand-worked case: every null, orphan and repeat rule on a few rows."""

from decimal import Decimal as D

from paymart.operators.marts import (
    country_totals,
    payroll_cube,
    payroll_summary,
    payroll_summary_by_period,
    restated_payroll,
)
from paymart.operators.quality import RULES, quality_report
from paymart.operators.reports import employee_year_totals, top_earners_by_country
from paymart.plans.models import stage
from tests.builders import handworked, raw_calendar, raw_employees, raw_transactions


def _rows(df, order):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r[:order]))


def test_enriched_rows_and_flags(spark):
    staged = stage(handworked(spark))
    enriched = staged.enriched()
    assert enriched.count() == 8
    assert enriched.where("is_successful").count() == 5
    e2 = enriched.where("employee_id = 'E2'").select("full_name").distinct().collect()
    assert [r[0] for r in e2] == [None]


def test_payroll_summary(spark):
    staged = stage(handworked(spark))
    got = _rows(payroll_summary(staged.enriched()), 4)
    want = sorted(
        [
            (2024, 1, "NG", "Finance", 2, 3, D("13000.00"), D("2600.00"), D("7900.00"),
             D("3950.000000"), D("3900.00"), D("4000.00")),
            (2024, 3, None, None, 1, 1, D("100.00"), D("20.00"), D("80.00"),
             D("80.000000"), D("80.00"), D("80.00")),
            (None, None, "XX", "HR", 1, 1, D("200.00"), D("50.00"), D("150.00"),
             D("150.000000"), D("150.00"), D("150.00")),
        ],
        key=lambda r: tuple(str(v) for v in r[:4]),
    )
    assert got == want


def test_country_totals(spark):
    staged = stage(handworked(spark))
    got = _rows(country_totals(staged.enriched()), 2)
    want = sorted(
        [
            ("NG", 2024, 2, 3, D("13000.00"), D("7900.00"), D("3950.000000"), D("5100.00")),
            (None, 2024, 1, 1, D("100.00"), D("80.00"), D("80.000000"), D("20.00")),
            ("XX", None, 1, 1, D("200.00"), D("150.00"), D("150.000000"), D("50.00")),
        ],
        key=lambda r: tuple(str(v) for v in r[:2]),
    )
    assert got == want


def test_quality_report_failures(spark):
    staged = stage(handworked(spark))
    report = {
        (r.model, r.column_name, r.rule): (r.failures, r.passed)
        for r in quality_report(staged.employees, staged.transactions).collect()
    }
    assert len(report) == 13
    got = [report[(m, c, r)][0] for m, c, r, _ in RULES]
    assert got == [0, 0, 1, 1, 0, 1, 1, 1, 0, 1, 1, 1, 1]
    assert all(report[k][1] == (report[k][0] == 0) for k in report)


def test_reports_on_payee_totals(spark):
    totals = stage(handworked(spark)).payee_totals()
    assert _rows(employee_year_totals(totals), 1) == [
        ("E1", 2024, 2, D("10000.00"), D("2000.00"), D("7900.00")),
        ("E2", 2024, 1, D("3000.00"), D("600.00"), None),
        ("E3", None, 1, D("200.00"), D("50.00"), D("150.00")),
        ("E9", 2024, 1, D("100.00"), D("20.00"), D("80.00")),
    ]
    assert _rows(top_earners_by_country(totals), 1) == [
        ("NG", 2024, 1, "E1", D("7900.00")),
        (None, 2024, 1, "E9", D("80.00")),
        ("XX", None, 1, "E3", D("150.00")),
    ]
    first = payroll_summary_by_period(totals).where("period_id = 'PP0001'").first()
    assert tuple(first)[4:] == (
        "NG", "Finance", 2, 2, D("8000.00"), D("1600.00"), D("4000.00"), D("4000.000000"),
        D("4000.00"), D("4000.00"),
    )


def test_payroll_cube_tells_null_groups_from_totals(spark):
    cube = payroll_cube(stage(handworked(spark)).enriched())
    total = cube.where("NOT by_year AND NOT by_country AND NOT by_department").collect()
    assert [tuple(r)[6:9] for r in total] == [(4, 5, D("13300.00"))]
    unknown = cube.where("by_country AND NOT by_year AND NOT by_department AND country_code IS NULL")
    assert [tuple(r)[6:9] for r in unknown.collect()] == [(1, 1, D("100.00"))]
    assert payroll_cube(stage(handworked(spark)).enriched().where("false")).count() == 0


def test_restated_payroll(spark):
    enriched = stage(handworked(spark)).enriched()
    now = payroll_summary(enriched)
    assert restated_payroll(now, now).count() == 0
    then = payroll_summary(enriched.where("transaction_id NOT IN ('T2', 'T4')"))
    got = {r["change"]: r for r in restated_payroll(then, now).collect()}
    assert set(got) == {"added", "changed"}
    assert tuple(got["added"])[:7] == (2024, 3, None, None, "added", None, 1)
    assert tuple(got["changed"])[5:11] == (2, 2, 2, 3, D("8000.00"), D("13000.00"))
    assert {r["change"] for r in restated_payroll(now, then).collect()} == {"removed", "changed"}


def test_payroll_cube_counts_a_payee_of_several_groups_once(spark):
    # Made-up employee E1, delivered in two countries and departments; paid in two years.
    landed = handworked(spark)
    landed["employees"] = raw_employees(
        spark,
        [("E1", "A", "B", None, country, dept, "1", "true") for country, dept in (("US", "HR"), ("US", "IT"), ("DE", "HR"), (None, "HR"))],
    )
    landed["transactions"] = raw_transactions(
        spark, [(f"T{i}", e, p, "5", "1", "4", "PROCESSED") for i, (e, p) in enumerate([("E1", "PP0001"), ("E1", "PP0013"), ("E7", "PP0001"), (None, "PP0001")])]
    )
    landed["pay_periods"] = raw_calendar(spark, 13)
    enriched = stage(landed).enriched()
    paid, cube = enriched.collect(), payroll_cube(enriched).collect()
    assert len(cube) > 20
    flags = {"by_year": "period_year", "by_country": "country_code", "by_department": "department"}
    for row in cube:
        group = [p for p in paid if all(p[key] == row[key] for flag, key in flags.items() if row[flag])]
        assert row.headcount == len({p.employee_id for p in group} - {None})
        assert row.transaction_count == len(group)
