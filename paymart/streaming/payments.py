"""Streaming jobs over landed payment rows.

The payment rows arrive as a stream (for example new Parquet files in a
landing folder); employees and periods are static tables joined to each
micro-batch. Progress lives in each query's checkpoint folder, so a
restarted query neither repeats nor loses rows:

* the enriched stream appends to a file sink, which commits each
  micro-batch exactly once;
* aggregates keep their running state in the state store and rewrite
  their (small) result table from the complete output of each batch;
* the current-payments table merges each micro-batch by transaction id,
  which gives the same table when a batch is replayed.

No watermark is set: payments can load months after they were processed,
and every late row must still update its group. State therefore grows
with the number of groups (days, or countries x years x payees), not with
the number of payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart.functions import mean_half_up
from paymart.operators.enrich import int_payroll_enriched, successful_payments
from paymart.operators.staging import stg_transactions
from paymart.plans.incremental import upsert_transactions
from paymart.schemas import RAW_TRANSACTIONS
from paymart.sources.catalog import DEFAULT_DATABASE, publish_table


def payments_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed payment rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def enrich_stream(raw: DataFrame, employees: DataFrame, periods: DataFrame) -> DataFrame:
    """Clean and enrich streamed payments against static employees and periods."""
    return int_payroll_enriched(stg_transactions(raw), employees, periods)


def stream_enriched_transactions(
    raw: DataFrame,
    employees: DataFrame,
    periods: DataFrame,
    out_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append enriched payments to a Parquet fact folder as batches complete."""
    return (
        enrich_stream(raw, employees, periods)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start(out_path)
    )


def _country_partials(enriched: DataFrame) -> DataFrame:
    """Running sums per country, year and payee (the payee keeps the head count exact)."""
    return (
        successful_payments(enriched)
        .groupBy("country_code", "period_year", "employee_id")
        .agg(
            F.count("transaction_id").alias("txns"),
            F.sum("gross_pay_usd").alias("gross"),
            F.sum("net_pay_usd").alias("net"),
            F.count("net_pay_usd").alias("net_count"),
        )
    )


def country_totals_from_partials(partials: DataFrame) -> DataFrame:
    """Country totals from per-payee running sums; equals country_totals over the rows."""
    totals = partials.groupBy("country_code", "period_year").agg(
        F.count("employee_id").alias("total_employees"),
        F.sum("txns").alias("total_transactions"),
        F.sum("gross").cast("decimal(22,2)").alias("total_gross_usd"),
        F.sum("net").cast("decimal(22,2)").alias("total_net_usd"),
        F.sum("net_count").alias("_net_count"),
    )
    return totals.select(
        "country_code",
        "period_year",
        "total_employees",
        "total_transactions",
        "total_gross_usd",
        "total_net_usd",
        mean_half_up("total_net_usd", "_net_count").alias("avg_net_pay_usd"),
        (F.col("total_gross_usd") - F.col("total_net_usd")).alias("total_deductions_usd"),
    )


def stream_country_totals(
    raw: DataFrame,
    employees: DataFrame,
    periods: DataFrame,
    table: str,
    checkpoint: str,
    database: str = DEFAULT_DATABASE,
) -> StreamingQuery:
    """Keep the country totals table current as payment batches arrive."""
    partials = _country_partials(enrich_stream(raw, employees, periods))

    def write(batch: DataFrame, _epoch: int) -> None:
        publish_table(country_totals_from_partials(batch), table, database)

    return (
        partials.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .start()
    )


def stream_daily_processed_totals(
    raw: DataFrame,
    employees: DataFrame,
    periods: DataFrame,
    table: str,
    checkpoint: str,
    database: str = DEFAULT_DATABASE,
) -> StreamingQuery:
    """Successful payments and net pay per processing date, late rows included."""
    daily = (
        successful_payments(enrich_stream(raw, employees, periods))
        .where(F.col("processed_at").isNotNull())
        .groupBy(F.to_date("processed_at").alias("processed_date"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("net_pay_usd").alias("total_net_usd"),
        )
    )

    def write(batch: DataFrame, _epoch: int) -> None:
        publish_table(batch, table, database)

    return (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .start()
    )


def stream_upsert_transactions(
    raw: DataFrame,
    table: str,
    checkpoint: str,
    database: str = DEFAULT_DATABASE,
) -> StreamingQuery:
    """Merge each micro-batch of cleaned payments into the current-payments table."""
    cleaned = stg_transactions(raw)

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_transactions(batch.sparkSession, batch, table, database)

    # The batch writer runs in its own session; readers refresh the table (read_table).

    return (
        cleaned.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .start()
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop (batch-style runs and tests)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
