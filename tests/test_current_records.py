"""Current records of each source, however its deliveries arrive, against a plain calculation."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paymart.operators.marts import country_totals
from paymart.plans import current_records as current
from paymart.plans.deliveries import INCOMPLETE
from paymart.plans.models import stage
from paymart.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows, rows

CALENDAR = "period_id,period_start,period_end,pay_date,period_year,period_month\nP1,2026-01-01,2026-01-30,2026-02-04,2026,1\n"


def delivery(source, date, employees, payments):
    """Made-up files of one delivery; blank lines bring each to the least size."""
    texts = {
        "employees": "employee_id,country_code,salary_usd\n" + "\n".join(employees),
        "pay_periods": CALENDAR,
        "transactions": "transaction_id,employee_id,period_id,gross_pay_usd,net_pay_usd,status\n" + "\n".join(payments),
    }
    return [(f"inbox/src={source}/dt={date}/{name}.csv", text + "\n" * 100) for name, text in texts.items()]


# Both sources use the same ids. A payment is withdrawn, one comes again unchanged, one twice in a delivery.
DELIVERIES = [
    delivery("A", "2026-03-01", ["E1,US,5", "E2,DE,5"], ["T1,E1,P1,9,5,PROCESSED", "T2,E2,P1,9,7,PROCESSED", "T2,E2,P1,9,7,PROCESSED"]),
    delivery("A", "2026-03-02", ["E1,FR,5"], ["T1,E1,P1,9,5,PROCESSED", "T3,E1,P1,2,1,PROCESSED", "T3,E1,P1,2,,PROCESSED"]),
    delivery("A", "2026-03-03", ["E3,US,5"], ["T2,E2,P1,9,7,FAILED", "NA,E1,P1,2,1,PROCESSED"]),
    delivery("B", "2026-03-01", ["E1,US,5"], ["T1,E1,P1,4,3,PROCESSED", "T2,E2,P1,4,3,PROCESSED"]),
]
TOTALS = {
    ("A", "FR", 2026): (1, 3, 13, 6),
    ("B", "US", 2026): (1, 1, 4, 3),
    ("B", None, 2026): (1, 1, 4, 3),  # a payee that only the other source knows
}


def totals(df):
    return {(r.source, r.country_code, r.period_year): (r.total_employees, r.total_transactions, int(r.total_gross_usd), int(r.total_net_usd)) for r in df.collect()}


def files(spark, *deliveries):
    return spark.createDataFrame(list(itertools.chain(*deliveries)), "path string, content string")


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 3, 1, 0)])
def test_the_order_of_arrival_does_not_matter(spark, order):
    database = f"arrived_{order[0]}"
    for n in (2, 4):
        arrived = files(spark, *[DELIVERIES[i] for i in order[:n]])
        found = current.catch_up(spark, arrived, "2026-04-01 00:00:00", database)
    assert totals(found) == TOTALS
    folders = current.date_folders(spark, "transactions", database)
    again = current.catch_up(spark, arrived, "2026-04-02 00:00:00", database)
    assert totals(again) == TOTALS and current.date_folders(spark, "transactions", database) == folders


def test_a_late_delivery_writes_only_its_own_dates_again(spark):
    current.catch_up(spark, files(spark, *DELIVERIES[:3]), database="late")
    before = current.date_folders(spark, "transactions", "late")
    more = delivery("C", "2026-03-09", ["E1,US,5"], ["T1,E1,P1,4,3,PROCESSED"])
    current.catch_up(spark, files(spark, *DELIVERIES[:3], more, DELIVERIES[3][:2]), database="late")
    after = current.date_folders(spark, "transactions", "late")
    assert before.items() < after.items() and after.keys() - before.keys() == {"2026-03-09"}
    assert [r.verdict for r in spark.table(f"late.{INCOMPLETE}").collect()] == ["missing"]


def test_a_stopped_merge_is_repeated(spark, monkeypatch):
    current.catch_up(spark, files(spark, DELIVERIES[0]), database="cut")
    before = rows(spark.table("cut.current_transactions"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(current, "switch_version", stop)
        current.catch_up(spark, files(spark, *DELIVERIES), database="cut")
    assert rows(spark.table("cut.current_transactions")) == before
    assert totals(current.catch_up(spark, files(spark, *DELIVERIES), database="cut")) == TOTALS


def test_each_source_alone_gives_the_same_totals(spark, sf001):
    found = current.catch_up(spark, spark.read.parquet(f"{sf001}/landed_files.parquet"), database="alone").checkpoint()
    latest = {}
    for name, key in current.KEYS.items():
        delivered, newest = spark.table(f"alone.delivered_{name}").collect(), {}
        for r in delivered:
            newest[r.source, r[key]] = max(r.delivery_date, newest.get((r.source, r[key]), r.delivery_date))
        latest[name] = defaultdict(set)
        for r in delivered:
            if newest[r.source, r[key]] == r.delivery_date:
                latest[name][r.source].add(tuple(r)[2:])
    sources = sorted(latest["transactions"])
    assert sources and found.where(~F.col("source").isin(sources)).isEmpty()
    for source in sources[:3]:
        own = {name: spark.createDataFrame(list(latest[name][source]), RAW_SCHEMAS[name]) for name in RAW_SCHEMAS}
        assert_same_rows(found.where(F.col("source") == source).drop("source"), country_totals(stage(own).enriched()))
