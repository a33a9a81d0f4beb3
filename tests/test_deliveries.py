"""Delivered CSV files: own headers, line breaks in quotes, incomplete deliveries, re-runs and stops."""

import csv
import io
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paymart.plans import deliveries
from paymart.schemas import MISSING_TOKENS, RAW_SCHEMAS, RAW_TRANSACTIONS
from paymart.sources import catalog
from paymart.sources.csvtext import parse_csv_files

PAYMENT_COLUMNS = RAW_TRANSACTIONS.fieldNames()[:-1]
# Made-up files: other column orders, an unknown column, quotes, line breaks and commas inside fields.
PAYMENTS = 'status,memo,transaction_id,net_pay_usd\n PAID ,"a, b",T1,NA\n"x ""y""\nz",,T2,"1.50"\n,"",,\n\n"null",m,T3,"5\r\n6",extra\nshort\n'
REORDERED = 'net_pay_usd,transaction_id,memo,status\r\nNA,T1,"a, b", PAID \r\n"1.50",T2,,"x ""y""\nz"\r\n,,"",\r\n"5\r\n6",T3,m,"null"\r\n,,,short'
FILLING = "\n" + "-" * 100


def expected(content: str, columns: list[str]) -> list[tuple]:
    """Rows of one file by the csv module."""
    lines = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    rows = [dict(zip(lines[0], r)) for r in lines[1:]] if lines else []
    return [tuple(None if r.get(c) in (None, *MISSING_TOKENS) else r[c] for c in columns) for r in rows]


def test_each_file_binds_by_its_own_header(spark):
    files = spark.createDataFrame([(1, PAYMENTS), (2, REORDERED), (3, ""), (4, None), (5, "status\n"), (6, 'status,"transaction_id"\r\n"",T9\r\n')], "file int, content string")
    rows = parse_csv_files(files.repartition(3), PAYMENT_COLUMNS).collect()
    found = {k: Counter(tuple(r)[1:] for r in rows if r.file == k) for k in range(1, 7)}
    assert found[1] == found[2] == Counter(expected(PAYMENTS, PAYMENT_COLUMNS)) and sum(found[1].values()) == 5
    assert not found[3] and not found[4] and not found[5] and sum(found[6].values()) == 1


def landed(spark, extra=()):
    rows = []
    for source, date in (("S1", "2026-01-01"), ("S1", "2026-01-02"), ("S2", "2026-01-01"), *extra):
        folder = f"inbox/src={source}/dt={date}"
        rows += [(f"{folder}/{name}.csv", ",".join(schema.fieldNames()[:-1]) + FILLING) for name, schema in RAW_SCHEMAS.items()]
        rows[-1] = (rows[-1][0], (PAYMENTS if source == "S1" else REORDERED) + " " * 100)
    return spark.createDataFrame([r for r in rows if r[0] != "inbox/src=S1/dt=2026-01-02/employees.csv"], "path string, content string")


def payments(spark, database):
    return Counter(map(tuple, spark.table(f"{database}.delivered_transactions").collect()))


def test_only_complete_deliveries_are_loaded_and_only_once(spark):
    aside = deliveries.load_deliveries(spark, landed(spark), "2026-02-01 00:00:00", "delivered")
    assert [tuple(r) for r in aside.collect()] == [("inbox/src=S1/dt=2026-01-02/employees.csv", None, "missing")]
    first = payments(spark, "delivered")
    assert {(r[0], str(r[1])) for r in first} == {("S1", "2026-01-01"), ("S2", "2026-01-01")}
    deliveries.load_deliveries(spark, landed(spark), "2026-02-02 00:00:00", "delivered")
    assert payments(spark, "delivered") == first
    deliveries.load_deliveries(spark, landed(spark, [("S3", "2026-01-01")]), "2026-02-03 00:00:00", "delivered")
    added = payments(spark, "delivered") - first
    assert {r[0] for r in added} == {"S3"} and {str(r[-1]) for r in added} == {"2026-02-03 00:00:00"}


def test_a_stopped_load_is_completed_by_the_next(spark, monkeypatch):
    append = deliveries.append_batch

    def stop(df, table, database):
        if table == "delivered_transactions":
            raise RuntimeError("stopped")
        return append(df, table, database)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(deliveries, "append_batch", stop)
        deliveries.load_deliveries(spark, landed(spark), "2026-02-01 00:00:00", "halted")
    employees = spark.table("halted.delivered_employees").count()
    deliveries.load_deliveries(spark, landed(spark), "2026-02-01 00:00:00", "halted")
    deliveries.load_deliveries(spark, landed(spark), "2026-02-01 00:00:00", "whole")
    assert payments(spark, "halted") == payments(spark, "whole")
    assert spark.table("halted.delivered_employees").count() == employees == 2


def test_landed_files_match_the_csv_module(spark, sf001):
    from paymart.jobs import load_landed_deliveries_job

    files = {r.path: r.content for r in spark.read.parquet(f"{sf001}/landed_files.parquet").collect()}
    want = Counter()
    for path, content in files.items():
        folder, name = path.rsplit("/", 1)
        own = [files.get(f"{folder}/{n}.csv", "") for n in RAW_SCHEMAS]
        if name == "transactions.csv" and all(len(c.encode()) >= 100 for c in own):
            source, date = folder.split("src=")[1].split("/dt=")
            want.update((source, date, *r) for r in expected(content, PAYMENT_COLUMNS))
    found = load_landed_deliveries_job(spark, sf001).withColumn("delivery_date", F.col("delivery_date").cast("string"))
    assert Counter(map(tuple, found.collect())) == want and want


@pytest.mark.parametrize("partition_by", [None, ["year"]])
def test_no_stop_leaves_a_name_without_a_table(spark, monkeypatch, partition_by):
    """Stops before every catalog change of a replacement that also changes columns."""
    name = f"switched_{'parts' if partition_by else 'plain'}"
    old = spark.createDataFrame([(1, 2020)], "id int, year int")
    new = spark.createDataFrame([("a", 2021), ("b", 2022)], "label string, year int")
    catalog.publish_table(old, name, "stops", partition_by)
    run, done = type(spark).sql, False
    for allowed in range(20):
        left = [allowed]

        def limited(self, query, *args, left=left, **more):
            if query.split()[0] in ("CREATE", "ALTER", "DROP"):
                left[0] -= 1
                if left[0] < 0:
                    raise RuntimeError("stopped")
            return run(self, query, *args, **more)

        with monkeypatch.context() as patch:
            patch.setattr(type(spark), "sql", limited)
            try:
                catalog.publish_table(new, name, "stops", partition_by)
                done = True
            except RuntimeError:
                pass
        rows = sorted(map(tuple, spark.table(f"stops.{name}").collect()))
        assert rows in ([(1, 2020)], [("a", 2021), ("b", 2022)])
        if done:
            break
    assert done and allowed >= 2 and spark.table(f"stops.{name}").columns == ["label", "year"]
