"""Incremental upkeep of the stored payment tables.

Landed rows arrive in load batches. Instead of rebuilding everything,
each batch touches only the rows it can change:

* the current-payments table merges a batch by transaction id, rewriting
  only the load months that hold an earlier version of a batch id;
* a load watermark picks up only rows loaded after the last run;
* the enriched fact recomputes payments that are new in the batch or
  whose employee or period was delivered again in it;
* the monthly summary recomputes only the (year, month, country,
  department) groups holding changed enriched rows, and drops groups
  left without successful payments.

After every batch each stored table equals a full rebuild over all rows
loaded so far. Replacements go through fresh version folders, so a batch
that stops part way leaves the previous version in place and re-running
it gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.enrich import int_payroll_enriched
from paymart.operators.marts import SUMMARY_KEYS, payroll_summary
from paymart.operators.versions import latest_versions
from paymart.plans.models import Staged
from paymart.schemas import ENRICHED_COLUMNS, STG_TRANSACTION_COLUMNS
from paymart.sources.catalog import (
    DEFAULT_DATABASE,
    current_version,
    ensure_database,
    folder_exists,
    new_version_name,
    new_version_path,
    publish_table,
    qualified,
    switch_version,
)
from paymart.session import checkpoint_dir

PAYMENT_STAMP = "_payment_loaded_at"


def _load_day() -> F.Column:
    return F.to_date("_loaded_at")


# --- current payments ----------------------------------------------------

VERSION_MONTH = "_load_month"


def _version_month() -> F.Column:
    return F.coalesce(F.date_format("_loaded_at", "yyyy-MM"), F.lit("unknown"))


def current_month_folders(
    spark: SparkSession, table: str = "current_transactions", database: str = DEFAULT_DATABASE
) -> dict[str, str]:
    """The folder holding each load month of the current-payments table."""
    version = current_version(spark, qualified(table, database))
    if version is None:
        return {}
    months = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {version}").collect()]
    return {
        m: spark.sql(f"DESCRIBE FORMATTED {version} PARTITION (`{VERSION_MONTH}` = '{m}')")
        .where("col_name = 'Location'")
        .first()[1]
        for m in months
    }


def reset_current_table(
    spark: SparkSession, table: str = "current_transactions", database: str = DEFAULT_DATABASE
) -> None:
    """Forget the catalog entry of a current-payments table (its files stay)."""
    spark.sql(f"DROP VIEW IF EXISTS {qualified(table, database)}")


def current_transactions(
    spark: SparkSession, table: str = "current_transactions", database: str = DEFAULT_DATABASE
) -> DataFrame:
    """The current-payments table as payment columns, refreshed first (a stream's
    batch writer runs in its own session)."""
    full = qualified(table, database)
    spark.catalog.refreshTable(full)
    return spark.table(full).select(*STG_TRANSACTION_COLUMNS)


def current_transactions_months(
    spark: SparkSession, table: str = "current_transactions", database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Rows and distinct payments in each load month of the current-payments table."""
    version = spark.table(current_version(spark, qualified(table, database)))
    month = F.to_date(F.concat(F.nullif(F.col(VERSION_MONTH), F.lit("unknown")), F.lit("-01")))
    return version.groupBy(month.alias("load_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("transaction_id").alias("transaction_ids"),
    )


def upsert_transactions(
    spark: SparkSession,
    batch: DataFrame,
    table: str = "current_transactions",
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Merge cleaned payment rows into the stored current-payments table.

    New ids are inserted; for known ids the version with the greater load
    stamp wins (distinct rows sharing the greatest stamp are all kept).

    Rows are stored by the load month of each version. A merge rewrites only
    the months that hold an earlier version of a batch id, plus the batch's
    own months, into a fresh folder. A new partition list then names these
    and the untouched months' folders, and a single catalog change makes
    readers use it. A merge that stops at any point leaves the table as it
    was, and running it again gives the same table.
    """
    ensure_database(spark, database)
    full = qualified(table, database)
    batch = batch.select(*STG_TRANSACTION_COLUMNS)
    version = current_version(spark, full)
    # Months are few (one per calendar month of loads), so they are listed on the driver.
    months = {r[0] for r in batch.select(_version_month()).distinct().collect()}
    if version is not None:
        if not months:
            return current_transactions(spark, table, database)
        stored = spark.table(version)
        ids = batch.select(F.col("transaction_id").alias("_id")).distinct()
        earlier = stored.join(ids, stored["transaction_id"] == ids["_id"], "left_semi")
        months |= {r[0] for r in earlier.select(VERSION_MONTH).distinct().collect()}
        touched = stored.where(F.col(VERSION_MONTH).isin(sorted(months))).drop(VERSION_MONTH)
        merged = touched.unionByName(batch)
    else:
        merged = batch
    path = new_version_path(spark, table, database)
    folders = {
        m: f for m, f in current_month_folders(spark, table, database).items() if m not in months
    }
    if months:
        merged = latest_versions(merged, "transaction_id").withColumn(
            VERSION_MONTH, _version_month()
        )
        merged.write.mode("errorifexists").partitionBy(VERSION_MONTH).parquet(path)
        written = spark.read.parquet(path).select(F.col(VERSION_MONTH).cast("string")).distinct()
        folders |= {r[0]: f"{path}/{VERSION_MONTH}={r[0]}" for r in written.collect()}
    incoming = new_version_name(full)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema.fields)
    spark.sql(
        f"CREATE TABLE {incoming} ({columns}, `{VERSION_MONTH}` string) USING parquet "
        f"PARTITIONED BY (`{VERSION_MONTH}`) LOCATION '{path}'"
    )
    if folders:
        partitions = " ".join(
            f"PARTITION (`{VERSION_MONTH}` = '{m}') LOCATION '{f}'"
            for m, f in sorted(folders.items())
        )
        spark.sql(f"ALTER TABLE {incoming} ADD {partitions}")
    switch_version(spark, full, incoming, list(STG_TRANSACTION_COLUMNS))
    return current_transactions(spark, table, database)


# --- load watermark ------------------------------------------------------

def _watermark_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/paymart/watermarks/{name}"


def read_watermark(spark: SparkSession, name: str, initial: str) -> dt.datetime | str:
    """The greatest load stamp already processed, or ``initial`` on a first run."""
    path = _watermark_path(spark, name)
    if not folder_exists(spark, path):
        return initial
    value = spark.read.parquet(path).agg(F.max("watermark")).first()[0]
    return initial if value is None else value


def incremental_load_since(
    spark: SparkSession,
    txn: DataFrame,
    name: str,
    initial: str = "2025-06-01 00:00:00",
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Store and return the payment rows loaded after the stored watermark.

    The rows are written first; only then is the new watermark (their
    greatest stamp) appended to the watermark log. A run that stops before
    that returns the same rows when restarted, and no row is returned by
    two completed runs.
    """
    mark = read_watermark(spark, name, initial)
    fresh = txn.where(F.col("_loaded_at") > F.lit(str(mark)).cast("timestamp_ntz"))
    stored = publish_table(fresh, f"{name}_rows", database)
    newest = stored.agg(F.max("_loaded_at").alias("watermark"))
    if newest.first()["watermark"] is not None:
        newest.write.mode("append").parquet(_watermark_path(spark, name))
    return stored


# --- enriched fact and monthly summary ------------------------------------

def _in_batch(col: F.Column, lo: dt.date | None, hi: dt.date) -> F.Column:
    cond = col <= F.lit(hi)
    return cond if lo is None else cond & (col > F.lit(lo))


def _flag_keys(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[col]`` is among ``keys`` (distinct, so no fan-out)."""
    k = keys.select(F.col(col).alias("_key")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(k, df[col] == k["_key"], "left").drop("_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _until(df: DataFrame, hi: dt.date) -> DataFrame:
    return df.where(_load_day() <= F.lit(hi))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_g_{k}"])
        cond = c if cond is None else cond & c
    return cond


def apply_enrich_batch(
    spark: SparkSession,
    staged: Staged,
    lo: dt.date | None,
    hi: dt.date,
    table: str = "incremental_enriched",
    summary_table: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Bring the stored enriched fact (and optionally the summary) up to load day ``hi``.

    Rows loaded on days in (``lo``, ``hi``] form the batch; ``lo=None``
    builds from scratch. Returns the stored enriched table (17 columns).
    """
    emp = _until(staged.employees, hi)
    per = _until(staged.periods, hi)
    txn = _until(staged.transactions, hi)
    changed_emp = emp.where(_in_batch(_load_day(), lo, hi)).select("employee_id")
    changed_per = per.where(_in_batch(_load_day(), lo, hi)).select("period_id")

    flagged = _flag_keys(txn, changed_emp, "employee_id", "_emp_hit")
    flagged = _flag_keys(flagged, changed_per, "period_id", "_per_hit")
    affected = flagged.where(
        _in_batch(_load_day(), lo, hi) | F.col("_emp_hit") | F.col("_per_hit")
    ).withColumn(PAYMENT_STAMP, F.col("_loaded_at"))
    recomputed = int_payroll_enriched(affected, emp, per, carry=[PAYMENT_STAMP])

    full = qualified(table, database)
    removed = None
    if lo is None or not spark.catalog.tableExists(full):
        new_table = recomputed
    else:
        stored = spark.table(full)
        marked = _flag_keys(stored, changed_emp, "employee_id", "_emp_hit")
        marked = _flag_keys(marked, changed_per, "period_id", "_per_hit")
        hit = (
            _in_batch(F.to_date(PAYMENT_STAMP), lo, hi) | F.col("_emp_hit") | F.col("_per_hit")
        )
        keep = marked.where(~hit).drop("_emp_hit", "_per_hit")
        removed = marked.where(hit).drop("_emp_hit", "_per_hit")
        new_table = keep.unionByName(recomputed)

    if summary_table is None:
        return publish_table(new_table, table, database).select(*ENRICHED_COLUMNS)

    # The groups to recompute are stored before the fact is replaced and emptied
    # after the summary is: a stop in between leaves them for the next run.
    waiting = f"{summary_table}_waiting"
    if removed is not None:
        changed = recomputed.unionByName(removed).select(*SUMMARY_KEYS)
        if spark.catalog.tableExists(qualified(waiting, database)):
            changed = changed.unionByName(spark.table(qualified(waiting, database)))
        touched = publish_table(changed.distinct(), waiting, database)
    stored_new = publish_table(new_table, table, database)
    if removed is None:
        publish_table(payroll_summary(stored_new), summary_table, database)
    else:
        _refresh_summary_groups(spark, stored_new, touched, summary_table, database)
    publish_table(stored_new.select(*SUMMARY_KEYS).limit(0), waiting, database)
    return stored_new.select(*ENRICHED_COLUMNS)


def _refresh_summary_groups(
    spark: SparkSession,
    enriched: DataFrame,
    touched: DataFrame,
    summary_table: str,
    database: str,
) -> DataFrame:
    """Recompute only the touched summary groups; groups left empty disappear."""
    groups = touched.select(*[F.col(k).alias(f"_g_{k}") for k in SUMMARY_KEYS])
    scoped = enriched.join(groups, _null_safe_on(enriched, groups, SUMMARY_KEYS), "left_semi")
    fresh = payroll_summary(scoped)
    full = qualified(summary_table, database)
    if spark.catalog.tableExists(full):
        old = spark.table(full)
        kept = old.join(groups, _null_safe_on(old, groups, SUMMARY_KEYS), "left_anti")
        fresh = kept.unionByName(fresh)
    return publish_table(fresh, summary_table, database)


def load_days(staged: Staged) -> DataFrame:
    """Distinct load days across the three cleaned relations, as a one-column frame."""
    days = [
        d.select(_load_day().alias("day"))
        for d in (staged.employees, staged.periods, staged.transactions)
    ]
    return days[0].unionByName(days[1]).unionByName(days[2]).distinct()


def run_enrich_batches(
    spark: SparkSession,
    staged: Staged,
    days: Iterable[dt.date],
    start_after: dt.date | None = None,
    table: str = "incremental_enriched",
    summary_table: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Apply the load days in order, one batch each, after ``start_after``."""
    lo = start_after
    result = None
    for day in sorted(days):
        result = apply_enrich_batch(spark, staged, lo, day, table, summary_table, database)
        lo = day
    return result
