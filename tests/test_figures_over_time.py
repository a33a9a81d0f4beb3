"""Head counts from merged sketches and the settling of pay periods, on rows worked out by hand."""

import pytest

from paymart.operators.headcounts import TRAILING_HEADCOUNTS_SQL, payee_sketches, trailing_headcounts
from paymart.operators.settling import period_completeness
from paymart.operators.staging import stg_pay_periods, stg_transactions
from paymart.plans.models import stage_landed
from tests.builders import raw_calendar, raw_transactions
from tests.compare import assert_same_rows
from tests.oracle import duck_rows

PAID = "country_code string, department string, period_year int, period_month int, employee_id string"


def test_one_person_counts_once_in_every_span(spark):
    # Made-up payments: one employee in two departments and months, gaps, a null country and payee.
    rows = [
        ("US", "HR", 2024, 1, "E1"), ("US", "IT", 2024, 1, "E1"), ("US", "HR", 2024, 12, "E2"),
        ("US", "HR", 2025, 1, "E1"), ("US", "HR", 2025, 1, "E3"), (None, "HR", 2025, 1, "E1"),
        (None, None, 2025, 1, None), ("DE", "HR", 2025, 2, None), ("US", "HR", None, 1, "E9"),
    ]
    first, later = (payee_sketches(spark.createDataFrame(part, PAID)) for part in (rows[:4], rows[4:]))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in trailing_headcounts(first.unionByName(later)).collect()}
    assert found == {
        (True, "US", 2024, 1): (1, 1, 1),
        (True, "US", 2024, 12): (1, 2, 2),
        (True, "US", 2025, 1): (2, 2, 3),  # E1, E3 and, of the eleven months before, E2
        (True, None, 2025, 1): (1, 1, 1),
        (True, "DE", 2025, 2): (0, 0, 0),
        (False, None, 2024, 1): (1, 1, 1),
        (False, None, 2024, 12): (1, 2, 2),
        (False, None, 2025, 1): (2, 2, 3),
        (False, None, 2025, 2): (0, 2, 3),
    }


@pytest.mark.parametrize("batches", [1, 3])
def test_estimates_stay_close_to_exact_counts(spark, sf01, batches):
    totals = stage_landed(spark, sf01).payee_totals()
    parts = [payee_sketches(totals.where(f"pmod(hash(employee_id), {batches}) = {i}")) for i in range(batches)]
    sketches = parts[0]
    for part in parts[1:]:
        sketches = sketches.unionByName(part)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in trailing_headcounts(sketches).collect()}
    exact = {r[:4]: r[4:] for r in duck_rows(TRAILING_HEADCOUNTS_SQL, sf01)[1]}
    missing = exact.keys() - found.keys()
    assert found.keys() <= exact.keys() and all(exact[k][0] == 0 for k in missing)
    assert all(abs(a - b) <= 0.05 * b + 2 for k in found for a, b in zip(found[k], exact[k]))


def test_versions_enter_and_leave_the_figures(spark):
    # Made-up deliveries for the first period, paid 2024-02-04.
    payments = [
        ("T1", "E1", "PP0001", "5", "1", "4", "PROCESSED", "2024-02-04 08:00:00"),
        ("T1", "E1", "PP0001", "5", "1", "4", "PROCESSED", "2024-02-04 08:00:00"),
        ("T2", "E1", "PP0001", "5", "1", "3", "PROCESSED", "2024-02-04 09:00:00"),
        ("T2", "E1", "PP0001", "5", "1", "3", "FAILED", "2024-02-04 10:00:00"),  # withdrawn on the same day
        ("T3", "E1", "PP0001", "5", "1", None, "PROCESSED", "2024-03-05 23:59:59"),  # known at 30 days
        ("T1", "E1", "PP0002", "5", "1", "4", "PROCESSED", "2024-04-04 00:00:00"),  # moved at 60 days
    ]
    periods = stg_pay_periods(raw_calendar(spark, 2).unionByName(raw_calendar(spark, 1)))
    found = period_completeness(stg_transactions(raw_transactions(spark, payments)), periods)
    rows = {(r.period_id, r.age_days): (r.payments, r.total_net_usd and int(r.total_net_usd)) for r in found.collect()}
    assert rows == {
        ("PP0001", 0): (1, 4), ("PP0001", 30): (2, 4), ("PP0001", 60): (1, None),
        ("PP0002", 0): (0, None), ("PP0002", 30): (1, 4),
    }


def test_later_loads_leave_earlier_days_alone(spark, sf01):
    staged = stage_landed(spark, sf01)
    early = period_completeness(staged.transactions.where("_loaded_at < '2024-09-01'"), staged.periods)
    day = "date_add(pay_date, age_days)"
    last = early.selectExpr(f"max({day})").first()[0]
    assert_same_rows(early, period_completeness(staged.transactions, staged.periods).where(f"{day} <= '{last}'"))
