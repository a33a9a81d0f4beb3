"""The enriched payment fact kept current batch by batch, in hash buckets of the payee.

A batch brings new payments and new rows of employees and pay periods. It is stored
in files of its own, together with those earlier payments whose employee or period was
delivered again. Their earlier rows stay in the files and readers pass over them, so a
batch writes no payment that it doesn't change. A bucket that has grown over many
batches is merged into one file set. Readers switch to the new list of folders with one
catalog change, which also records the batch, so a batch that stops part way is
repeated and one that was applied is skipped.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.plans.models import Staged
from paymart.schemas import ENRICHED_COLUMNS, STG_TRANSACTION_COLUMNS
from paymart.sources.catalog import (
    DEFAULT_DATABASE,
    current_version,
    ensure_database,
    list_folders,
    new_version_name,
    new_version_path,
    qualified,
    switch_version,
)

BUCKETS = 32
MOST_FOLDERS = 12  # a bucket spread over more folders is merged into one
PAYMENT = "_payment"  # tells a payment that repeated employee rows multiplied from a repeated payment
WRITTEN = "_written"  # label of the batch that wrote the row
REPLACES = "_replaces"  # an earlier batch's files still hold a row of the same payment
APPLIED = "applied_batch"


def _bucket(payee: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(payee), F.lit(""))), F.lit(BUCKETS)).cast("int")


def applied_batch(spark: SparkSession, table: str, database: str = DEFAULT_DATABASE) -> str:
    """Label of the last batch that the stored fact holds; empty if there is none."""
    version = current_version(spark, qualified(table, database))
    if version is None:
        return ""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {version}").collect()}
    return found.get(APPLIED, "")


def bucket_folders(
    spark: SparkSession, table: str, database: str = DEFAULT_DATABASE
) -> list[tuple[str, int]]:
    """(folder, bucket) of the stored fact's files; a folder holds what one batch wrote."""
    version = current_version(spark, qualified(table, database))
    if version is None:
        return []
    parts = [dict(p.split("=", 1) for p in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {version}").collect()]
    return [(p["_folder"], int(p["_bucket"])) for p in parts]


def _affected(stored: DataFrame, batch: Staged) -> DataFrame:
    """Stored rows whose employee or period is in the batch."""
    by_payee = stored.join(batch.employees.select("employee_id").distinct(), "employee_id", "left_semi")
    by_period = stored.join(batch.periods.select("period_id").distinct(), "period_id", "left_semi")
    return by_payee.unionByName(by_period)


def _newest(version: str) -> str:
    """Condition for the rows of ``version`` that no later batch has replaced."""
    later = f"SELECT {PAYMENT} AS replaced, max({WRITTEN}) AS newest FROM {version} WHERE {REPLACES} GROUP BY {PAYMENT}"
    return f"NOT EXISTS (SELECT 1 FROM ({later}) WHERE replaced = {PAYMENT} AND newest > {WRITTEN})"


def apply_batch(
    spark: SparkSession,
    batch: Staged,
    employees: DataFrame,
    periods: DataFrame,
    label: str,
    table: str = "bucketed_enriched",
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Bring the stored fact up to date with one batch; returns it.

    ``batch`` holds the cleaned rows that arrived; ``employees`` and ``periods``
    all rows known by now, the batch's included. Labels must ascend in sort
    order: a batch whose label was applied already changes nothing. Afterwards
    the fact equals ``int_payroll_enriched`` over everything loaded so far.
    """
    ensure_database(spark, database)
    full = qualified(table, database)
    version = current_version(spark, full)
    if version and label <= applied_batch(spark, table, database):
        return spark.table(full)
    folders = bucket_folders(spark, table, database)
    fresh = batch.transactions.withColumn(PAYMENT, F.concat(F.lit(f"{label}/"), F.monotonically_increasing_id())).withColumn(REPLACES, F.lit(False))
    crowded = {b for b, n in Counter(b for _, b in folders).items() if n >= MOST_FOLDERS}
    if folders:
        payment = [c for c in STG_TRANSACTION_COLUMNS if c != "_loaded_at"]
        merged = F.col("_bucket").isin(sorted(crowded))
        stored = spark.table(version).select(*payment, PAYMENT, (~merged).alias(REPLACES))
        earlier = _affected(stored.where(REPLACES), batch)
        if crowded:
            earlier = earlier.unionByName(stored.where(~F.col(REPLACES)))
        # All rows of a payment, also replaced ones, agree in the payment's own columns.
        fresh = fresh.unionByName(earlier.dropDuplicates([PAYMENT]), allowMissingColumns=True)
    enriched = Staged(employees, periods, fresh).enriched(carry=[PAYMENT, REPLACES])
    enriched = enriched.withColumns({WRITTEN: F.lit(label), "_bucket": _bucket("employee_id")})
    root = new_version_path(spark, table, database).rsplit("/", 1)[0]
    folder = f"b{label}-{uuid.uuid4().hex[:8]}"
    enriched.hint("rebalance", "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(f"{root}/{folder}")
    written = [(folder, int(name.split("=")[1])) for name in list_folders(spark, f"{root}/{folder}")]
    kept = [(f, b) for f, b in folders if b not in crowded]

    incoming = new_version_name(full)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in enriched.schema if f.name != "_bucket")
    spark.sql(
        f"CREATE TABLE {incoming} ({columns}, _folder string, _bucket int) USING parquet PARTITIONED BY (_folder, _bucket) "
        f"LOCATION '{root}/{folder}' TBLPROPERTIES ('{APPLIED}' = '{label}')"
    )
    if kept or written:
        places = " ".join(f"PARTITION (_folder = '{f}', _bucket = {b}) LOCATION '{root}/{f}/_bucket={b}'" for f, b in [*kept, *written])
        spark.sql(f"ALTER TABLE {incoming} ADD {places}")
    switch_version(spark, full, incoming, list(ENRICHED_COLUMNS), _newest(incoming))
    return spark.table(full)


def store_by_span(spark: SparkSession, rows: DataFrame, unit: str, path: str) -> DataFrame:
    """``rows`` stored in a folder for each span (``_span``, its first day) in which they were loaded."""
    first_day = F.to_date(F.date_trunc(unit, F.col("_loaded_at").cast("timestamp")))
    dated = rows.withColumn("_span", first_day)
    dated.hint("rebalance", "_span").write.partitionBy("_span").parquet(path)
    return spark.read.schema(dated.schema).parquet(path)


def replay_history(
    spark: SparkSession,
    staged: Staged,
    table: str = "bucketed_enriched",
    unit: str = "week",
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Apply the whole load history to the stored fact, the rows of each week (or other ``unit``) as one batch.

    Weeks begin on Monday; any unit of ``date_trunc`` from days up will do, and the
    result doesn't depend on it. The history is first laid out by span, so that a
    batch reads only its own files.
    """
    path = new_version_path(spark, f"{table}_history", database)
    relations = {"employees": staged.employees, "periods": staged.periods, "transactions": staged.transactions}
    history = {name: store_by_span(spark, rows, unit, f"{path}/{name}") for name, rows in relations.items()}
    folders = {name: list_folders(spark, f"{path}/{name}") for name in history}

    def arrived(name: str, folder: str) -> DataFrame:
        # Read by its own path, a batch has its true size, and Spark can send a small one to all tasks.
        rows = history[name].drop("_span")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}/{folder}") if folder in folders[name] else rows.where("false")

    for folder in sorted(set().union(*folders.values())):
        label = folder.split("=")[1]
        batch = Staged(*[arrived(name, folder) for name in history])
        employees, periods = (history[name].where(F.col("_span") <= F.lit(label).cast("date")) for name in ("employees", "periods"))
        apply_batch(spark, batch, employees, periods, label, table, database)
    return spark.table(qualified(table, database))
