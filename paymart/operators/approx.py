"""Cheap estimates with stated error bounds, and heavy payees.

* Head counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per group instead of a shuffle of every (group, payee) pair.
* Quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``); the result is always a value of the group and
  its rank error is at most ``1 / accuracy``.
* Heavy payees come from a frequent-items sketch of fixed size
  (``approx_top_k``), taken in the same pass as the total.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.enrich import successful_payments
from paymart.operators.marts import SUMMARY_KEYS


def approx_headcount_by_month(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated paid head count per year, month, country and department.

    With the default relative standard deviation of 1% the estimate stays
    well within 5% of the exact distinct count plus 2.
    """
    return (
        successful_payments(enriched)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.approx_count_distinct("employee_id", rsd).alias("approx_headcount"),
            F.count("transaction_id").alias("transaction_count"),
        )
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_net_pay_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful net pay per country."""
    rows = successful_payments(enriched).where(F.col("net_pay_usd").isNotNull())
    q = F.percentile_approx("net_pay_usd", list(QUANTILES), accuracy)
    agg = rows.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "country_code",
        "rows",
        F.col("_q")[0].cast("double").alias("p50_net_usd"),
        F.col("_q")[1].cast("double").alias("p90_net_usd"),
        F.col("_q")[2].cast("double").alias("p99_net_usd"),
    )


def heavy_payees(txn: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Payees holding at least ``min_share`` of all payment rows with a payee.

    One pass keeps a frequent-items sketch per task. ``approx_rows`` is never
    below the payee's row count, so no heavy payee is missed; with
    100 / ``min_share`` tracked payees it exceeds the count by less than a
    twentieth of the threshold.
    """
    most, tracked = math.ceil(2 / min_share), math.ceil(100 / min_share)
    found = txn.where(F.col("employee_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(employee_id, {most}, {tracked})").alias("top"),
    )
    payees = found.select("total", F.inline("top").alias("employee_id", "approx_rows"))
    return payees.where(F.col("approx_rows") >= F.col("total") * F.lit(min_share)).drop("total")
