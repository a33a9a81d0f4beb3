"""The daily refresh as one Spark application.

Order: audit the inputs, load the raw tables with one load stamp, publish
the three staging views, store the enriched fact once, store both marts
from it, and only then evaluate the quality rules. A failed audit loads
nothing. Every stored table is replaced through a fresh version folder,
so re-running with the same inputs and load time gives the same tables,
and a run restarted after a stop never sees half a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.quality import quality_report
from paymart.plans.models import Staged, store_enriched, store_marts
from paymart.operators.staging import staging_view_sql
from paymart.sources.catalog import DEFAULT_DATABASE, ensure_database, publish_table, qualified
from paymart.sources.csvio import csv_scan
from paymart.sources.landing import landing_audit, list_files
from paymart.sources.loads import RAW_DATABASE, load_staging
from paymart.schemas import RAW_SCHEMAS

STAGING_VIEWS = {
    "employees": "stg_employees",
    "pay_periods": "stg_pay_periods",
    "transactions": "stg_transactions",
}


class AuditFailed(RuntimeError):
    """An input is missing or too small; nothing was loaded."""


class QualityRulesFailed(RuntimeError):
    """At least one quality rule found violations (the marts are published)."""


def publish_staging_views(
    spark: SparkSession,
    raw_database: str = RAW_DATABASE,
    database: str = DEFAULT_DATABASE,
) -> Staged:
    """Publish the three staging views over the raw tables.

    The views are SQL text over the raw catalog tables, so each read sees
    the raw table current at that moment, also after a later load.
    """
    ensure_database(spark, database)
    views = {}
    for relation, view in STAGING_VIEWS.items():
        body = staging_view_sql(relation, qualified(relation, raw_database))
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(view, database)} AS {body}")
        views[relation] = spark.table(qualified(view, database))
    return Staged(
        employees=views["employees"],
        periods=views["pay_periods"],
        transactions=views["transactions"],
    )


def build_models(
    spark: SparkSession,
    raw_database: str = RAW_DATABASE,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Publish the three staging views, the enriched table and both marts.

    Returns (model, kind, row_count) for the six models.
    """
    staged = publish_staging_views(spark, raw_database, database)
    enriched = store_enriched(staged, database)
    stored = store_marts(enriched, database)
    models = [
        ("stg_employees", "view", staged.employees),
        ("stg_pay_periods", "view", staged.periods),
        ("stg_transactions", "view", staged.transactions),
        ("int_payroll_enriched", "table", enriched),
        ("payroll_summary", "table", stored["payroll_summary"]),
        ("country_totals", "table", stored["country_totals"]),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("kind"), "row_count"
        )
        for name, kind, df in models
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    # One job counts all six; the small result is kept so callers do not recount.
    return spark.createDataFrame(result.collect(), result.schema)


def audit_inputs(landed: dict[str, DataFrame]) -> None:
    """Fail before loading anything when an input is absent or holds no rows."""
    for name in RAW_SCHEMAS:
        if name not in landed or landed[name] is None:
            raise AuditFailed(f"input {name} is missing")
        if landed[name].isEmpty():
            raise AuditFailed(f"input {name} is empty")


def refresh_warehouse(
    spark: SparkSession,
    landed: dict[str, DataFrame],
    loaded_at: dt.datetime | str | None = None,
    strict: bool = True,
    raw_database: str = RAW_DATABASE,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Audit, load, build and test; returns the stored 13-rule quality report.

    With ``strict`` a rule with failures fails the run after the marts have
    been published; without it the report is returned either way.
    """
    audit_inputs(landed)
    load_staging(spark, landed, loaded_at, raw_database)
    build_models(spark, raw_database, database)
    report = quality_report(
        spark.table(qualified("stg_employees", database)),
        spark.table(qualified("stg_transactions", database)),
    )
    stored = publish_table(report, "quality_report", database)
    if strict:
        failed = stored.where(~F.col("passed")).select("model", "column_name", "rule").collect()
        if failed:
            names = ", ".join(f"{r.model}.{r.column_name} {r.rule}" for r in failed)
            raise QualityRulesFailed(f"quality rules failed: {names}")
    return stored


def refresh_from_landing(
    spark: SparkSession,
    delivery: str,
    loaded_at: dt.datetime | str | None = None,
    strict: bool = True,
    raw_database: str = RAW_DATABASE,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """The daily refresh over one delivery folder of headed CSV files.

    Each expected name (employees.csv, pay_periods.csv, transactions.csv)
    must exist and hold at least 100 bytes, as one file or as a folder of
    part files, or nothing is loaded.
    """
    folder = delivery.rstrip("/") + "/"
    # A delivered name is a file or a folder of part files; a folder's size is
    # the sum of its files.
    listing = (
        list_files(spark, delivery)
        .withColumn("name", F.split("relative_path", "/").getItem(0))
        .groupBy("name")
        .agg(F.sum("size_bytes").alias("size_bytes"), F.max("modified_at").alias("modified_at"))
        .select(F.concat(F.lit(folder), "name").alias("path"), "size_bytes", "modified_at")
    )
    bad = landing_audit(listing).where(F.col("verdict") != "ok").collect()
    if bad:
        raise AuditFailed("; ".join(f"{r.path}: {r.verdict}" for r in bad))
    landed = {name: csv_scan(spark, f"{folder}{name}.csv") for name in RAW_SCHEMAS}
    return refresh_warehouse(spark, landed, loaded_at, strict, raw_database, database)
