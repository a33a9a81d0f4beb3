"""How the figures of a pay period settle after pay day.

Payments are delivered again when their status moves on, so a period's totals
change for months. Each delivered version of a payment counts from the day it was
loaded to the day a newer version replaced it. It thus enters the figures once and
may leave them once, and these few changes per period and day are all that the
figures of every later day need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.staging import STAGING_CTES_SQL

AGES = (0, 360, 30)  # first and last age in days, and the step


def _changes(txn: DataFrame) -> DataFrame:
    """Change of payments and net pay per period and day, as versions come and go."""
    paid = F.col("status") == "PROCESSED"
    versions = (
        txn.distinct()
        .groupBy("transaction_id", "_loaded_at", F.when(paid, F.col("period_id")).alias("period_id"))
        .agg(
            F.count_if(paid).alias("payments"),
            F.count(F.when(paid, F.col("net_pay_usd"))).alias("amounts"),
            F.sum(F.when(paid, F.col("net_pay_usd"))).alias("net"),
        )
        .withColumn("day", F.unix_date(F.to_date("_loaded_at")))
    )
    days = Window.partitionBy("transaction_id").orderBy("day")
    lasting = versions.select(
        "*",
        F.max("_loaded_at").over(days.rangeBetween(0, 0)).alias("last_of_day"),
        F.min("day").over(days.rangeBetween(1, Window.unboundedFollowing)).alias("replaced"),
    ).where((F.col("_loaded_at") == F.col("last_of_day")) & F.col("period_id").isNotNull())
    sides = F.array(
        F.struct(F.col("day").alias("changed"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced").alias("changed"), F.lit(-1).alias("sign")),
    )
    signed = lasting.select("period_id", "payments", "amounts", "net", F.inline(sides)).where("changed is not null")
    return signed.groupBy("period_id", "changed").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("payments", "amounts", "net")]
    )


def period_completeness(txn: DataFrame, periods: DataFrame) -> DataFrame:
    """Successful payments and net pay of each period, as known 0, 30, ... 360 days after pay day.

    Days after the last load are left out. A period without payments has 0 and a null
    total. Rows loaded later never change the figures of an earlier day.
    """
    last_day = txn.agg(F.to_date(F.max("_loaded_at"))).scalar()
    ages = F.explode(F.sequence(*[F.lit(n) for n in AGES])).alias("age_days")
    asked = periods.where(F.col("pay_date").isNotNull()).select("period_id", "pay_date").distinct()
    asked = asked.select("period_id", "pay_date", ages).where(F.date_add("pay_date", F.col("age_days")) <= last_day)
    changes = _changes(txn).withColumnRenamed("period_id", "changed_period")
    until = F.col("changed") <= F.unix_date(F.date_add("pay_date", F.col("age_days")))
    known = asked.join(changes, (F.col("period_id") == F.col("changed_period")) & until, "left")
    return known.groupBy("period_id", "pay_date", "age_days").agg(
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.when(F.sum("amounts") > 0, F.sum("net")).cast("decimal(22,2)").alias("total_net_usd"),
    )


# Reference SQL (DuckDB): the latest versions worked out anew for every day asked for.
PERIOD_COMPLETENESS_SQL = f"""WITH {STAGING_CTES_SQL},
asked AS (
  SELECT DISTINCT period_id, pay_date, CAST(a.age AS INTEGER) AS age_days, pay_date + CAST(a.age AS INTEGER) AS day
  FROM stg_pay_periods, range(0, 361, 30) a(age)
  WHERE pay_date + CAST(a.age AS INTEGER) <= (SELECT CAST(max(_loaded_at) AS DATE) FROM stg_transactions)),
newest AS (
  SELECT d.day, t.transaction_id, max(t._loaded_at) AS newest_load
  FROM (SELECT DISTINCT day FROM asked) d JOIN stg_transactions t ON CAST(t._loaded_at AS DATE) <= d.day
  GROUP BY ALL),
known AS (
  SELECT DISTINCT n.day, t.* FROM newest n
  JOIN stg_transactions t ON t.transaction_id = n.transaction_id AND t._loaded_at = n.newest_load)
SELECT a.period_id, a.pay_date, a.age_days, count(k.transaction_id) AS payments,
       CAST(sum(k.net_pay_usd) AS DECIMAL(22,2)) AS total_net_usd
FROM asked a LEFT JOIN known k ON k.day = a.day AND k.period_id = a.period_id AND k.status = 'PROCESSED'
GROUP BY a.period_id, a.pay_date, a.age_days"""
