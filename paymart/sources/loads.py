"""Loading landed batches into raw tables: stamping and full-refresh replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions import null_missing_tokens
from paymart.schemas import DECLARED_TYPES, RAW_SCHEMAS
from paymart.sources.catalog import ensure_database, publish_table, qualified, table_exists

RAW_DATABASE = "staging"


def load_time(value: dt.datetime | str | None = None) -> Column:
    """A timestamp_ntz literal fixed once on the driver (now, in UTC, by default)."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def stamp_load(df: DataFrame, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Add or replace ``_loaded_at`` with one batch load time on every row."""
    return df.withColumn("_loaded_at", load_time(loaded_at))


def full_refresh_load(
    df: DataFrame, table: str, database: str = RAW_DATABASE
) -> int:
    """Replace ``table``'s rows and schema with ``df``; return the rows loaded.

    The count is taken from the new version just written; Parquet answers
    it from file footers without reading the rows again. A load that fails
    while reading its source leaves the previous table contents readable
    (see :mod:`paymart.sources.catalog`).
    """
    return publish_table(df, table, database).count()


def declared_schema(name: str) -> T.StructType:
    """Typed columns of a raw table that nothing has been loaded into yet."""
    types = {column: kind for kind, columns in DECLARED_TYPES.items() for column in columns}
    names = RAW_SCHEMAS[name].fieldNames()
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in names])


def declare_staging(spark: SparkSession, database: str = RAW_DATABASE) -> None:
    """Create the raw namespace and its three empty tables where absent; existing ones stay as they are."""
    ensure_database(spark, database)
    for name in RAW_SCHEMAS:
        if not table_exists(spark, name, database):
            publish_table(spark.createDataFrame([], declared_schema(name)), name, database)


def describe_staging(spark: SparkSession, database: str = RAW_DATABASE) -> DataFrame:
    """One row per column of the raw tables: table_name, column_name, data_type, table_rows."""
    rows = []
    for name in RAW_SCHEMAS:
        table = spark.table(qualified(name, database))
        count = table.count()
        rows += [(name, f.name, f.dataType.simpleString(), count) for f in table.schema.fields]
    schema = "table_name string, column_name string, data_type string, table_rows bigint"
    return spark.createDataFrame(rows, schema)


def load_staging(
    spark: SparkSession,
    landed: dict[str, DataFrame],
    loaded_at: dt.datetime | str | None = None,
    database: str = RAW_DATABASE,
) -> DataFrame:
    """Load the three landed tables as raw text tables stamped with one load time.

    ``landed`` maps employees, pay_periods and transactions to DataFrames
    of the landed text columns. Every landed row is kept; missing-value
    tokens become null. Returns (table_name, rows_loaded).
    """
    declare_staging(spark, database)
    stamp = load_time(loaded_at)
    counts = []
    for name in RAW_SCHEMAS:
        batch = null_missing_tokens(landed[name]).withColumn("_loaded_at", stamp)
        batch = batch.select(*RAW_SCHEMAS[name].fieldNames())
        counts.append((name, full_refresh_load(batch, name, database)))
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")
