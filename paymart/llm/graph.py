"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """node and label (smallest node reachable) for all nodes of ``links`` (a, b).

    Each round gives every node the smallest label among its neighbours, then
    that label's own label. A round that changes nothing ends it; because labels
    only fall, it always ends. A node with many neighbours costs a grouped
    minimum, never pairs.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("label")).checkpoint()
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("offer"))
        lower = labels.join(offered, labels["node"] == offered["a"]).select("node", F.col("label").alias("old"), F.least("label", "offer").alias("new"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        stepped = lower.join(jump, lower["new"] == jump["via"], "left").select("node", "old", F.least("new", "beyond").alias("label")).checkpoint()
        labels = stepped.select("node", "label")
        if stepped.where("label < old").isEmpty():
            return labels
