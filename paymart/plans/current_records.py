"""Current employees, pay periods and payments of every source of the landing area.

A source delivers its records again when they change. Of each id, the rows in the
latest delivery that holds it are current. They are stored by that delivery's date:
a run merges only deliveries that were not merged before, and writes again only the
dates that hold earlier rows of the delivered ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.enrich import int_payroll_enriched
from paymart.operators.marts import country_totals
from paymart.operators.staging import STAGING_SQL
from paymart.operators.versions import latest_versions
from paymart.plans.deliveries import delivered_table, load_deliveries
from paymart.sources.catalog import (
    BATCH,
    current_version,
    list_folders,
    new_version_name,
    new_version_path,
    qualified,
    stored_batches,
    switch_version,
)
from paymart.sources.loads import RAW_DATABASE

KEYS = {"employees": "employee_id", "pay_periods": "period_id", "transactions": "transaction_id"}
MERGED = "merged."  # a table property for each load that the table holds
DATE = "delivery_date"


def current_table(name: str) -> str:
    """Table of the current employees, pay_periods or transactions of all sources."""
    return f"current_{name}"


def _latest(rows: DataFrame, key: str) -> DataFrame:
    return latest_versions(rows.withColumn("_id", F.struct("source", key)), "_id", DATE).drop("_id")


def date_folders(spark: SparkSession, name: str, database: str = RAW_DATABASE) -> dict[str, str]:
    """The folder that holds the current records of each delivery date."""
    version = current_version(spark, qualified(current_table(name), database))
    if version is None:
        return {}
    dates = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {version}").collect()]
    place = "DESCRIBE FORMATTED {} PARTITION ({} = '{}')"
    return {d: spark.sql(place.format(version, DATE, d)).where("col_name = 'Location'").first()[1] for d in dates}


def merge_records(spark: SparkSession, name: str, database: str = RAW_DATABASE) -> DataFrame:
    """Bring the current records ``name`` up to date with the delivered ones; returns them.

    Rows that differ only in their load stamp count once. Readers switch to the
    merged table, and the loads are marked as merged, with one catalog change: a
    run that stops leaves the table as it was. Without new loads nothing changes.
    """
    full, key = qualified(current_table(name), database), KEYS[name]
    version = current_version(spark, full)
    properties = spark.sql(f"SHOW TBLPROPERTIES {version}").collect() if version else []
    merged = {r["key"].removeprefix(MERGED) for r in properties if r["key"].startswith(MERGED)}
    loads = stored_batches(spark, delivered_table(name), database)
    fresh = [load for load in loads if load not in merged]
    if version and not fresh:
        return spark.table(full)
    delivered = spark.table(current_version(spark, qualified(delivered_table(name), database)))
    keep, columns = STAGING_SQL[name]
    rows = delivered.where(F.col(BATCH).isin(fresh)).where(keep)
    rows = rows.selectExpr("source", *[c for c in columns if c != "_loaded_at"], DATE)
    dates = {str(r[0]) for r in rows.select(DATE).distinct().collect()}  # days, so few
    folders = date_folders(spark, name, database)
    if version:
        stored = spark.table(version)
        earlier = stored.join(rows.select("source", key), ["source", key], "left_semi")
        dates |= {str(r[0]) for r in earlier.select(DATE).distinct().collect()}
        rows = rows.unionByName(stored.where(F.col(DATE).cast("string").isin(sorted(dates))))
    path = new_version_path(spark, current_table(name), database)
    _latest(rows, key).hint("rebalance", DATE).write.mode("errorifexists").partitionBy(DATE).parquet(path)
    folders = {d: f for d, f in folders.items() if d not in dates}
    folders |= {folder.split("=")[1]: f"{path}/{folder}" for folder in list_folders(spark, path)}

    incoming = new_version_name(full)
    marks = ", ".join(f"'{MERGED}{load}' = ''" for load in loads)
    spark.sql(
        f"CREATE TABLE {incoming} ({rows.schema.toDDL()}) USING parquet PARTITIONED BY ({DATE}) LOCATION '{path}' "
        f"TBLPROPERTIES ({marks})"
    )
    if folders:
        places = " ".join(f"PARTITION ({DATE} = '{d}') LOCATION '{f}'" for d, f in sorted(folders.items()))
        spark.sql(f"ALTER TABLE {incoming} ADD {places}")
    switch_version(spark, full, incoming, rows.columns)
    return spark.table(full)


def source_totals(employees: DataFrame, periods: DataFrame, payments: DataFrame) -> DataFrame:
    """``country_totals`` for each source, whose payments meet only its own employees and periods."""

    def own(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.withColumns({k: F.when(F.col(k).isNotNull(), F.struct("source", k)) for k in keys})

    payments = own(payments, "employee_id", "period_id").withColumn("_loaded_at", F.lit(None).cast("timestamp_ntz"))
    enriched = int_payroll_enriched(payments, own(employees, "employee_id"), own(periods, "period_id"), carry=["source"])
    group = F.struct("source", "country_code")
    totals = country_totals(enriched.withColumn("country_code", group))
    return totals.select("country_code.*", *[c for c in totals.columns if c != "country_code"])


def catch_up(
    spark: SparkSession, files: DataFrame, loaded_at: dt.datetime | str | None = None, database: str = RAW_DATABASE
) -> DataFrame:
    """Load new complete deliveries, merge them into the current records and return each source's totals.

    Incomplete deliveries are reported in ``incomplete_deliveries`` and not loaded.
    A delivery that arrives late replaces no records of later deliveries.
    """
    load_deliveries(spark, files, loaded_at, database)
    return source_totals(*[merge_records(spark, name, database) for name in KEYS])
