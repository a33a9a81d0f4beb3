"""Store clean and quarantined payments from one pass over the tagged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.sources.catalog import DEFAULT_DATABASE, new_version_path, point_table_at

FLAG = "_quarantined"


def publish_quarantine(
    tagged: DataFrame,
    clean_table: str = "clean_transactions",
    quarantine_table: str = "quarantined_transactions",
    database: str = DEFAULT_DATABASE,
) -> tuple[DataFrame, DataFrame]:
    """Write payments tagged with ``reasons`` once, split into two tables.

    The rows are written a single time, partitioned by whether they carry a
    reason. The clean table then points at one partition folder and the
    quarantine table at the other. The tagged rows are computed once and
    never cached. Returns (clean, quarantined).
    """
    spark = tagged.sparkSession
    path = new_version_path(spark, quarantine_table, database)
    tagged.withColumn(FLAG, F.size("reasons") > 0).write.mode("errorifexists").partitionBy(
        FLAG
    ).parquet(path)
    clean_schema = tagged.drop("reasons").schema
    clean = point_table_at(spark, clean_table, f"{path}/{FLAG}=false", clean_schema, database)
    bad = point_table_at(spark, quarantine_table, f"{path}/{FLAG}=true", tagged.schema, database)
    return clean, bad
