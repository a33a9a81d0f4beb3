"""Profiles of landed text columns, before any cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paymart.operators.staging import MISSING_TOKENS_SQL
from paymart.schemas import MISSING_TOKENS, RAW_SCHEMAS


def profile_text_columns(table: DataFrame) -> DataFrame:
    """One row per text column: counts, exact distinct values, first and last value and greatest length.

    Null, missing-value tokens (with empty text) and filled values are counted
    apart; the last four figures cover filled values only. The table is scanned
    once: its cells are first counted by column and value, which also folds a
    frequent value into one row per task before the shuffle.
    """
    names = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])
    values = table.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    token = F.coalesce(F.col("value").isin(*MISSING_TOKENS), F.lit(False))
    filled = F.when(~token, F.col("value"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(token, F.col("n")).otherwise(0)).alias("token_count"),
        F.count(filled).alias("distinct_values"),
        F.min(filled).alias("min_value"),
        F.max(filled).alias("max_value"),
        F.max(F.length(filled)).alias("max_length"),
    )
    # A table without rows still has its columns.
    listed = table.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    counts = ("row_count", "null_count", "token_count", "distinct_values")
    return listed.join(found, "column_name", "left").fillna(0, counts)


def profile_landed_tables(landed: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, keyed by their names (table_name)."""
    profiles = [
        profile_text_columns(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in landed.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql(table: str, column: str) -> str:
    filled = f"CASE WHEN {column} NOT IN ({MISSING_TOKENS_SQL}) THEN {column} END"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count({column}) - count({filled}) AS token_count,
       count(DISTINCT {filled}) AS distinct_values, min({filled}) AS min_value, max({filled}) AS max_value,
       CAST(max(length({filled})) AS INTEGER) AS max_length FROM {table}"""


PROFILE_LANDED_TABLES_SQL = "\nUNION ALL ".join(
    _profile_sql(f"raw_{name}", column)
    for name, schema in RAW_SCHEMAS.items()
    for column in schema.fieldNames()
    if column != "_loaded_at"
)
