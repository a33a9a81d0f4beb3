"""Read the landed (raw) payroll tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("raw_employees", "raw_pay_periods", "raw_transactions")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three landed payroll tables keyed employees, pay_periods, transactions."""
    return {
        "employees": read_landed(spark, data_dir, "raw_employees"),
        "pay_periods": read_landed(spark, data_dir, "raw_pay_periods"),
        "transactions": read_landed(spark, data_dir, "raw_transactions"),
    }
