"""Data-quality rules kept up to date batch by batch.

Each rule fails by how often its values occur: a repeated id, an unknown status,
a payee without an employee row. One stored table therefore holds, for every batch,
how many rows it brought of each value, and by how much that changed the rule's
failures. A batch looks up the earlier counts of its own values only. It never
reads earlier payments or employees. The counts are stored in hash buckets of the
value, so only the batch's own values are shuffled and the earlier counts stream past them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.operators.quality import RULES
from paymart.operators.staging import stg_employees, stg_transactions
from paymart.plans.bucketed import store_by_span
from paymart.sources.catalog import (
    DEFAULT_DATABASE,
    append_batch,
    new_version_path,
    qualified,
    stored_batches,
)

BUCKETS = 24
KEYS = ("rule", "value")
COUNTED = "rule string, value string, n bigint, parents bigint"


def _name(model: str, column: str, rule: str) -> str:
    return f"{model}.{column}.{rule}"


def _counted(name: str, value: Column, n: int = 1, parents: int = 0) -> Column:
    return F.struct(
        F.lit(name).alias("rule"), value.alias("value"), F.lit(n).cast("long").alias("n"), F.lit(parents).cast("long").alias("parents")
    )


def _values(rows: DataFrame, model: str) -> DataFrame:
    """The values that count towards a rule, one row for each; most payments have two."""
    found = []
    for m, column, rule, accepted in RULES:
        value, name = F.col(column), _name(m, column, rule)
        if m == model and rule == "not_null":
            found.append(F.when(value.isNull(), _counted(name, F.lit(""))))
        elif m == model and rule == "accepted_values":
            found.append(F.when(~value.isin(list(accepted)), _counted(name, value)))
        elif m == model:
            found.append(F.when(value.isNotNull(), _counted(name, value)))
        elif rule == "relationships":  # of the other model's rows to this one's
            found.append(F.when(value.isNotNull(), _counted(name, value, 0, 1)))
    return rows.select(F.inline(F.array_compact(F.array(*found))))


def _failures(n: Column, parents: Column) -> Column:
    """Failures that one value brings to its rule, given its rows."""
    kind = F.substring_index("rule", ".", -1)
    return (
        F.when(kind == "unique", (n > 1).cast("long"))
        .when(kind == "accepted_values", (n > 0).cast("long"))
        .when(kind == "relationships", F.when(parents > 0, F.lit(0)).otherwise(n))
        .otherwise(n)
    )


def apply_rule_batch(
    employees: DataFrame,
    transactions: DataFrame,
    label: str,
    table: str = "rule_counts",
    database: str = DEFAULT_DATABASE,
) -> None:
    """Count one batch of cleaned employees and payments into the stored table.

    Labels must ascend in sort order. A label that is not above all stored ones was
    applied before and changes nothing. Repeated rows count as often as they come.
    """
    spark = transactions.sparkSession
    applied = stored_batches(spark, table, database)
    if applied and label <= applied[-1]:
        return
    # A row without a count for every rule: the report then lists rules that a batch didn't touch.
    rules = F.array(*[_counted(_name(*r[:3]), F.lit(""), 0) for r in RULES])
    values = _values(employees, "stg_employees").unionByName(_values(transactions, "stg_transactions"))
    values = values.unionByName(spark.range(1).select(F.inline(rules)))
    # Counted before they are dealt into buckets, so a very frequent value is one row of each task.
    fresh = values.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("parents").alias("parents")).repartition(BUCKETS, *KEYS)
    before = {"n_before": F.lit(0).cast("long"), "parents_before": F.lit(0).cast("long")}
    counts = fresh.withColumns(before)
    if applied:
        stored = spark.table(qualified(table, database)).select(*KEYS, F.col("n").alias("n_before"), F.col("parents").alias("parents_before"))
        found = fresh.hint("shuffle_hash").join(stored, list(KEYS), "left")
        counts = found.groupBy(*KEYS, "n", "parents").agg(*[F.coalesce(F.sum(c), zero).alias(c) for c, zero in before.items()])
    n, parents, n_before, parents_before = (F.col(c) for c in ("n", "parents", "n_before", "parents_before"))
    change = _failures(n + n_before, parents + parents_before) - _failures(n_before, parents_before)
    changes = counts.select(F.lit(label).alias("batch"), *KEYS, "n", "parents", change.alias("new_failures"))
    append_batch(changes, table, database, label, buckets=(BUCKETS, *KEYS))


def rule_history(spark: SparkSession, table: str = "rule_counts", database: str = DEFAULT_DATABASE) -> DataFrame:
    """Failures of every rule after each batch, and their change; 13 rows a batch.

    ``new_failures`` is negative when a batch mends earlier failures, as when an
    employee arrives after their payments.
    """
    changes = spark.table(qualified(table, database)).groupBy("batch", "rule").agg(F.sum("new_failures").alias("new_failures"))
    so_far = F.sum("new_failures").over(Window.partitionBy("rule").orderBy("batch"))
    model, column, rule = (F.split_part("rule", F.lit("."), F.lit(i)).alias(name) for i, name in enumerate(("model", "column_name", "rule"), 1))
    return changes.withColumn("failures", so_far).select(
        "batch", model, column, rule, "failures", (F.col("failures") == 0).alias("passed"), "new_failures"
    )


def replay_rules(
    raw_employees: DataFrame, raw_transactions: DataFrame, table: str = "rule_counts", database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Take in landed rows by the month of their load, each as one batch; returns the rules' history.

    The rows are first cleaned and laid out by month, so a batch reads only its own
    files. A month whose rows all lack a key is a batch too.
    """
    spark = raw_transactions.sparkSession
    path = new_version_path(spark, f"{table}_history", database)
    stamps = raw_employees.select("_loaded_at").unionByName(raw_transactions.select("_loaded_at"))
    months = [str(r[0]) for r in stamps.select(F.trunc("_loaded_at", "month")).distinct().collect()]
    cleaned = {"employees": stg_employees(raw_employees), "transactions": stg_transactions(raw_transactions)}
    history = [store_by_span(spark, rows, "month", f"{path}/{name}") for name, rows in cleaned.items()]
    for month in sorted(months):
        employees, transactions = (rows.where(F.col("_span") == F.lit(month).cast("date")) for rows in history)
        apply_rule_batch(employees, transactions, month, table, database)
    return rule_history(spark, table, database).withColumn("batch", F.col("batch").cast("date")).withColumnRenamed("batch", "load_month")
