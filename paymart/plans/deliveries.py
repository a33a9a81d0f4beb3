"""Loading the deliveries of the landing area into raw tables that keep every delivery.

A delivery is a folder ``.../src=<source>/dt=<date>/`` with three CSV files.
Complete deliveries are loaded once; incomplete ones are set aside and reported
until their missing files arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.schemas import RAW_SCHEMAS
from paymart.sources.catalog import append_batch, publish_table, qualified, table_exists
from paymart.sources.csvtext import parse_csv_files
from paymart.sources.landing import landing_audit
from paymart.sources.loads import RAW_DATABASE, load_time

DELIVERY = ("source", "delivery_date")
INCOMPLETE = "incomplete_deliveries"


def delivered_table(name: str) -> str:
    """Raw table that holds the delivered files ``name`` (employees, pay_periods or transactions)."""
    return f"delivered_{name}"


def _folder() -> Column:
    return F.regexp_extract("path", "^(.*/)[^/]+$", 1)


def complete_folders(audit: DataFrame) -> DataFrame:
    """folder, source and delivery_date of the deliveries whose files all pass ``landing_audit``."""
    folders = audit.groupBy(_folder().alias("folder")).agg(F.every(F.col("verdict") == "ok").alias("complete"))
    return folders.where("complete").select(
        "folder",
        F.regexp_extract("folder", "src=([^/]*)/", 1).alias("source"),
        F.regexp_extract("folder", "dt=([^/]*)/", 1).cast("date").alias("delivery_date"),
    )


def load_deliveries(
    spark: SparkSession,
    files: DataFrame,
    loaded_at: dt.datetime | str | None = None,
    database: str = RAW_DATABASE,
) -> DataFrame:
    """Load all complete deliveries that the raw tables don't hold yet; returns those set aside.

    ``files`` holds the path and content of every landed file. Rows keep their
    delivery (source, delivery_date) and the load time. Each raw table takes a
    run's rows in one step and is compared with the landing area on its own, so
    a run that stopped between two tables is completed by the next one, and a
    run without new deliveries adds nothing.

    The result, also stored as ``incomplete_deliveries``, names each missing or
    too small file: path, size_bytes and verdict.
    """
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("long")
    audit = publish_table(landing_audit(files.select("path", size.alias("size_bytes"))), "landing_audit", database)
    complete = complete_folders(audit)
    stamp = load_time(loaded_at)
    for name, schema in RAW_SCHEMAS.items():
        table = delivered_table(name)
        fresh = complete
        if table_exists(spark, table, database):
            known = spark.table(qualified(table, database)).select(*DELIVERY).distinct()
            fresh = complete.join(known, list(DELIVERY), "left_anti")
            if fresh.isEmpty():
                continue
        own = files.where(F.col("path").endswith(f"/{name}.csv")).withColumn("folder", _folder())
        texts = own.join(fresh, "folder").select(*DELIVERY, "content")
        columns = [c for c in schema.fieldNames() if c != "_loaded_at"]
        append_batch(parse_csv_files(texts, columns).withColumn("_loaded_at", stamp), table, database)
    return publish_table(audit.where("verdict <> 'ok'"), INCOMPLETE, database)
