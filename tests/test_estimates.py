"""Queries without an exact reference: checked against brute force and their bounds."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paymart import jobs
from paymart.operators import approx, clusters, risk, versions
from paymart.operators.enrich import successful_payments
from paymart.plans.models import stage, stage_landed
from paymart.operators.staging import stg_employees
from tests.builders import raw_calendar, raw_employees, raw_transactions


def test_headcount_estimate_within_bound(spark, sf01):
    enriched = stage_landed(spark, sf01).enriched()
    est = approx.approx_headcount_by_month(enriched)
    exact = (
        successful_payments(enriched)
        .groupBy("period_year", "period_month", "country_code", "department")
        .agg(F.count_distinct("employee_id").alias("exact"), F.count("transaction_id").alias("n"))
    )
    keys = ["period_year", "period_month", "country_code", "department"]
    j = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "full_outer").collect()
    assert len(j) == est.count() == exact.count()
    for r in j:
        assert abs(r.approx_headcount - r.exact) <= 0.05 * r.exact + 2
        assert r.transaction_count == r.n


def test_quantiles_rank_error(spark, sf01):
    enriched = stage_landed(spark, sf01).enriched()
    got = {r.country_code: r for r in approx.approx_net_pay_quantiles(enriched).collect()}
    values = defaultdict(list)
    for r in (
        successful_payments(enriched).where("net_pay_usd is not null")
        .select("country_code", F.col("net_pay_usd").cast("double")).collect()
    ):
        values[r[0]].append(r[1])
    assert set(got) == set(values)
    for country, vals in values.items():
        n = len(vals)
        assert got[country].rows == n
        for q, v in zip((0.5, 0.9, 0.99), (got[country].p50_net_usd, got[country].p90_net_usd,
                                            got[country].p99_net_usd)):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_payees_bounds(spark, sf01):
    txn = stage_landed(spark, sf01).transactions.where("employee_id is not null")
    n = txn.count()
    counts = {r.employee_id: r[1] for r in txn.groupBy("employee_id").count().collect()}
    got = {r.employee_id: r.approx_rows for r in approx.heavy_payees(txn).collect()}
    for eid, c in counts.items():
        if c >= 0.01 * n:
            assert eid in got
        if c < 0.005 * n:
            assert eid not in got
    for eid, c in got.items():
        assert abs(c - counts[eid]) <= 0.001 * n


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for i in ids:
        members[find(i)].add(i)
    return {i: (min(members[find(i)]), len(members[find(i)])) for i in ids}


def test_person_clusters_match_union_find(spark, sf01):
    emp = stage_landed(spark, sf01).employees
    _check_clusters(spark, emp)


def test_person_clusters_chain(spark):
    # Made-up ids linked in a chain a-b-c through two emails, plus a loner.
    emp = stg_employees(
        raw_employees(
            spark,
            [
                ("C", "x", "y", "one@x", "US", "HR", "1", "true"),
                ("B", "x", "y", "ONE@x", "US", "HR", "1", "true"),
                ("B", "x", "y", "two@x", "US", "HR", "1", "true"),
                ("A", "x", "y", "two@x", "US", "HR", "1", "true"),
                ("D", "x", "y", None, "US", "HR", "1", "true"),
            ],
        )
    )
    got = {r.employee_id: (r.cluster_id, r.cluster_size) for r in clusters.person_clusters(emp).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def _check_clusters(spark, emp):
    rows = emp.select("employee_id", "email").collect()
    ids = {r.employee_id for r in rows}
    by_email = defaultdict(list)
    for r in rows:
        if r.email is not None:
            by_email[r.email].append(r.employee_id)
    pairs = [(v[0], x) for v in by_email.values() for x in v[1:]]
    want = _union_find(pairs, ids)
    got = {r.employee_id: (r.cluster_id, r.cluster_size) for r in clusters.person_clusters(emp).collect()}
    assert got == want


def _history_brute(rows, tracked):
    """Versions from a plain walk over each employee's stamps."""
    by_emp = defaultdict(lambda: defaultdict(set))
    for r in rows:
        by_emp[r["employee_id"]][r["_loaded_at"]].add(tuple(r[c] for c in tracked))
    out = []
    for eid, stamps in by_emp.items():
        changes = []
        prev = None
        for s in sorted(stamps):
            if stamps[s] != prev:
                changes.append(s)
            prev = stamps[s]
        for i, s in enumerate(changes):
            nxt = changes[i + 1] if i + 1 < len(changes) else None
            for v in stamps[s]:
                out.append(v + (s, nxt, nxt is None))
    return sorted(out, key=repr)


def test_history_snapshot_matches_walk(spark, sf01):
    emp = stage_landed(spark, sf01).employees
    tracked = list(versions.TRACKED_EMPLOYEE_COLUMNS)
    got = sorted((tuple(r) for r in versions.employee_history_snapshot(emp).collect()), key=repr)
    want = _history_brute([r.asDict() for r in emp.collect()], tracked)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failure_model_scores_every_pending_payment(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = jobs.failed_payment_model_job(spark, data_dir).collect()
    assert rows and all(0.0 <= r.failure_risk <= 1.0 for r in rows)
    latest = versions.latest_transaction_versions(stage_landed(spark, data_dir).transactions)
    assert len(rows) == latest.where("status = 'PENDING'").count()


def test_failure_model_finds_a_pattern_in_later_payments(spark):
    # Made-up payments: those to Sales mostly fail, all others mostly succeed.
    emp = raw_employees(
        spark,
        [(f"E{i}", "Ann", "Lee", f"a{i}@x", "US", "Sales" if i % 2 else "HR", "60000", "true")
         for i in range(20)],
    )
    pay = []
    for i in range(20):
        for p in range(1, 25):
            usual = (7 * i + p) % 10 != 0
            status = "FAILED" if usual == bool(i % 2) else "PROCESSED"
            pay.append((f"T{i}-{p}", f"E{i}", f"PP{p:04d}", "5000", "1000", "4000", status))
    pay.append(("T-sales", "E1", "PP0024", "5000", "1000", "4000", "PENDING"))
    pay.append(("T-hr", "E2", "PP0024", "5000", "1000", "4000", "PENDING"))
    pay.append(("T-first", "E1", "PP0001", "5000", "1000", "4000", "PENDING"))
    staged = stage(
        {"employees": emp, "pay_periods": raw_calendar(spark, 24),
         "transactions": raw_transactions(spark, pay)}
    )
    features = risk.payment_features(staged.enriched())
    assert risk.later_year_auc(features) > 0.85
    risks = {r.transaction_id: r.failure_risk for r in risk.score_pending_by_year(features).collect()}
    assert risks["T-sales"] > 0.7 and risks["T-hr"] < 0.3 and risks["T-first"] == 0.5


def test_person_clusters_long_chain(spark):
    # Made-up ids: E00-E01 share m0, E01-E02 share m1, ... one chain of 40 ids.
    rows = []
    for i in range(40):
        rows.append((f"E{i:02d}", "x", "y", f"m{i}@x", "US", "HR", "1", "true"))
        if i:
            rows.append((f"E{i:02d}", "x", "y", f"m{i - 1}@x", "US", "HR", "1", "true"))
    emp = stg_employees(raw_employees(spark, list(reversed(rows))))
    got = {r.employee_id: (r.cluster_id, r.cluster_size) for r in clusters.person_clusters(emp).collect()}
    assert got == {f"E{i:02d}": ("E00", 40) for i in range(40)}


def test_history_snapshot_changes_back_and_forth(spark):
    # Made-up deliveries of one employee: same, changed, changed back, a second
    # differing row added, then removed again.
    def row(dept, stamp):
        return ("E1", "Ann", "Lee", "ann@x", "US", dept, "60000", "true", stamp)

    raw = raw_employees(
        spark,
        [
            row("HR", "2025-01-01 00:00:00"),
            row("HR", "2025-01-02 00:00:00"),
            row("Sales", "2025-01-03 00:00:00"),
            row("HR", "2025-01-04 00:00:00"),
            row("HR", "2025-01-05 00:00:00"),
            row("Legal", "2025-01-05 00:00:00"),
            row("HR", "2025-01-06 00:00:00"),
            row("HR", "2025-01-06 00:00:00"),
        ],
    )
    emp = stg_employees(raw)
    got = sorted(
        (r.department, str(r.valid_from)[:10], str(r.valid_to)[:10] if r.valid_to else None,
         r.is_current)
        for r in versions.employee_history_snapshot(emp).collect()
    )
    assert got == sorted([
        ("HR", "2025-01-01", "2025-01-03", False),
        ("Sales", "2025-01-03", "2025-01-04", False),
        ("HR", "2025-01-04", "2025-01-05", False),
        ("HR", "2025-01-05", "2025-01-06", False),
        ("Legal", "2025-01-05", "2025-01-06", False),
        ("HR", "2025-01-06", None, True),
    ])
    tracked = list(versions.TRACKED_EMPLOYEE_COLUMNS)
    brute = _history_brute([r.asDict() for r in emp.collect()], tracked)
    assert sorted((tuple(r) for r in versions.employee_history_snapshot(emp).collect()), key=repr) == brute
