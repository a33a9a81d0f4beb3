"""People behind several employee ids, linked through shared email addresses.

Connected components of the bipartite graph employee id - email, found by
min-label propagation: every id starts with its own id as label; each
round gives every email the smallest label of its ids and every id the
smallest label of its emails, then the label of that label (pointer
jumping). Rounds repeat until no label changes; their number grows with
the logarithm of the longest chain, not with the data. No
step expands the ids sharing an email into pairs, so an email shared by
many ids costs one grouped minimum, not a quadratic join. Labels are
checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.session import checkpoint_dir


def person_clusters(employees: DataFrame) -> DataFrame:
    """One row per distinct employee id: cluster_id (smallest id) and cluster_size."""
    spark = employees.sparkSession
    checkpoint_dir(spark)
    ids = employees.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    edges = (
        employees.where(F.col("employee_id").isNotNull() & F.col("email").isNotNull())
        .select("employee_id", "email")
        .distinct()
        .checkpoint()
    )
    labels = ids.select("employee_id", F.col("employee_id").alias("label")).checkpoint()
    while True:  # labels only fall, so the rounds end
        by_email = (
            edges.join(labels, "employee_id")
            .groupBy("email")
            .agg(F.min("label").alias("email_label"))
        )
        offered = (
            edges.join(by_email, "email")
            .groupBy("employee_id")
            .agg(F.min("email_label").alias("offered"))
        )
        stepped = labels.join(offered, "employee_id", "left").select(
            "employee_id",
            "label",
            F.least("label", F.coalesce("offered", "label")).alias("_new"),
        )
        # Pointer jumping: take the label of the new label too, so long chains
        # collapse in a logarithmic number of rounds.
        parents = stepped.select(
            F.col("employee_id").alias("_pid"), F.col("_new").alias("_plabel")
        )
        jumped = stepped.join(parents, stepped["_new"] == parents["_pid"], "left")
        updated = jumped.select(
            "employee_id",
            F.least("_new", F.coalesce("_plabel", "_new")).alias("label_next"),
            "label",
        ).select(
            "employee_id",
            F.col("label_next").alias("label"),
            (F.col("label_next") < F.col("label")).alias("_changed"),
        ).checkpoint()
        labels = updated.select("employee_id", "label")
        if not updated.where(F.col("_changed")).take(1):
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "employee_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


# Reference SQL (DuckDB): transitive closure by a recursive query; fine for
# checking small tables, quadratic in the size of a cluster.
PERSON_CLUSTERS_SQL_TAIL = """,
links AS (SELECT DISTINCT a.employee_id AS src, b.employee_id AS dst
          FROM stg_employees a JOIN stg_employees b ON a.email = b.email),
ids AS (SELECT DISTINCT employee_id FROM stg_employees),
reach(src, dst) AS (
  SELECT employee_id, employee_id FROM ids
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS employee_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src"""
